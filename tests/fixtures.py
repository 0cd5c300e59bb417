"""Small catalogues built by the tests.

The eight-game catalogue mixes a repeated edge, a target outside the
catalogue, a non-ASCII title, a self-loop, a sink, a NULL list, a real game
titled "Unknown" and an isolated game.  Titles and numbers are made up.
"""

from __future__ import annotations

from recograph.sources.catalog import RECORD_SCHEMA


def record(i, title, rank, rating, liked, year=2016, reviews=1200, players=(2, 4), times=(45, 90), age=12,
           categories=((10, "Economic"),), mechanics=((20, "Drafting"),)):
    return (
        i, title, year, rank, players[0], players[1], times[0], times[1], age,
        (rating, reviews), (list(liked) if liked is not None else None,),
        ([tuple(c) for c in categories], [tuple(m) for m in mechanics]),
    )


EIGHT_GAMES = [
    record(1, "Alpha", 3, 8.0, [2, 3, 3]),
    record(2, 'Beta, "Deluxe"', 1, 7.0, [1, 99]),
    record(3, "Gamma – Édition", 2, 6.0, [1, 5]),
    record(4, "Delta", 5, 5.99, [4, 1, 6]),
    record(5, None, 4, 7.99, []),
    record(6, "Zeta", 7, None, None),
    record(7, "Unknown", 6, 6.5, [1]),
    record(8, "Theta", 8, 9.1, []),
]

# Scores of the eight-game graph: converged at tolerance 0.001, 30 static rounds, 1 static round.
CONVERGED = {1: 2.14136278, 2: 1.04895304, 3: 1.65463666, 4: 0.61738609, 5: 1.14649000,
             6: 0.61738609, 7: 0.44326942, 8: 0.44326942, 99: 0.88724652}
STATIC_30 = {1: 2.14250727, 2: 1.04916787, 3: 1.65621229, 4: 0.61691644, 5: 1.14601323,
             6: 0.61691644, 7: 0.44212345, 8: 0.44212345, 99: 0.88801957}
STATIC_1 = {1: 3.42857143, 2: 0.69642857, 3: 1.15178571, 4: 0.69642857, 5: 0.92410714,
            6: 0.69642857, 7: 0.24107143, 8: 0.24107143, 99: 0.92410714}


def records_frame(spark, rows=None):
    return spark.createDataFrame(rows if rows is not None else EIGHT_GAMES, RECORD_SCHEMA)


def graph_frames(spark, vertices, edges):
    from recograph.operators.graph import Graph

    v = spark.createDataFrame([(i,) for i in vertices], "id long")
    e = spark.createDataFrame([(a, b, 1.0) for a, b in edges], "src long, dst long, weight double")
    return Graph(v, e)
