"""PageRank variants as iterative DataFrame jobs.

The two variants the ranking job uses keep the catalogue's conventions:
a reset probability of 0.15, scores that sum to the vertex count, and rank
that reaches a sink is not redistributed each round (there is one rescale at
the end).  Neither is textbook PageRank run to convergence, so they are
implemented exactly as specified rather than by a generic solver.

Layout for scale: rounds run over blocks of vertices that exchange bare values
(``recograph.operators.blocks``).  Only if a single vertex has more edges than
a task can take, the edges are hash-partitioned by ``src`` once, before the
loop, and that vertex is split.  There repeated edges are folded into one weighted edge
``w = multiplicity / out(src)``, and every vertex gets an edge to itself whose
column ``own`` is 1 (0 on all others), which carries its state into the next
round.  The result is persisted, so a round
ships only the per-vertex state to the edges, never the edges themselves,
and sums contributions per target with map-side partial aggregation, which
absorbs heavily recommended targets.  Each round refers to the previous
state once, so rounds run lazily in short batches between reliable
checkpoints, with one stop test per batch.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recograph.operators.blocks import Blocks, Inbox, State
from recograph.operators.loop_edges import EDGES_PER_COPY, LoopEdges, hot_vertices
from recograph.session import cut_lineage, graph_loop, iterate, loop_settings

RESET = 0.15
DAMPING = 1.0 - RESET


def weighted_edges(edges: DataFrame, vertex_ids: DataFrame, hot: DataFrame | None) -> LoopEdges:
    """The distinct edges with w = multiplicity / out(src), laid out for a loop.

    Folding and counting happen where the edges lie, without further
    shuffles; only for hot vertices are the edges of all copies counted apart.
    """

    def weigh(laid: DataFrame) -> DataFrame:
        keys = ["src"] if hot is None else ["src", "copy"]
        folded = laid.groupBy(*keys, "dst").agg(F.count_if(~F.col("own")).alias("mult"), F.max("own").cast("double").alias("own"))
        out = F.sum("mult").over(Window.partitionBy(*keys))
        if hot is not None:
            every = edges.join(F.broadcast(hot.select(F.col("id").alias("src"))), "src").groupBy("src").agg(F.count(F.lit(1)).alias("every"))
            folded, out = folded.join(F.broadcast(every), "src", "left"), F.coalesce("every", out)
        return folded.select(*keys, "dst", "own", (F.col("mult") / F.greatest(out, F.lit(1))).alias("w"))

    return LoopEdges(edges.select("src", "dst"), vertex_ids, hot, weigh)


def _scale_to_count(raw: DataFrame, value: str, out_name: str) -> DataFrame:
    """``value * count / sum(value)``: scores summing to the number of rows."""
    stats = raw.agg(F.count(F.lit(1)).cast("double").alias("n"), F.sum(value).alias("s"))
    n = stats.select("n").scalar()
    s = stats.select("s").scalar()
    return raw.select("id", (F.col(value) * n / s).alias(out_name))


def per_edge(state: State, value: str) -> np.ndarray:
    """What each vertex sends over one of its edges, repeated edges counted apart."""
    return state[value] / np.maximum(state["out"], 1)


def _scaled_scores(blocks: Blocks, value: str, out_name: str) -> DataFrame:
    """``value * count / sum(value)`` from the state of ``blocks``."""
    n, total = (sum(x) for x in zip((0, 0.0), *blocks.ask(lambda state: (len(state["id"]), float(state[value].sum())))))
    return blocks.frame(f"id bigint, {out_name} double", lambda state: [state["id"], state[value] * n / total])


def _converged_in_blocks(vertex_ids: DataFrame, edges: DataFrame, t: float, max_rounds: int | None) -> DataFrame:
    def passed_on(state: State, d: np.ndarray) -> State:
        sent = np.where(d > t, d, 0.0)
        return {"sent": sent, "changed": (sent > 0) & (state["out"] > 0)}

    def start(state: State) -> State:
        raw = np.full(len(state["id"]), RESET)
        return {"raw": raw} | passed_on(state, raw)

    def receive(state: State, inbox: Inbox) -> State:
        d = DAMPING * inbox.gather(np.add, 0.0)
        return {"raw": state["raw"] + d} | passed_on(state, d)

    with Blocks(vertex_ids.select("id"), edges) as b:
        b.change(start)
        b.until_settled(lambda state: (per_edge(state, "sent"), state["changed"]), receive, np.float64(0), "changed", max_rounds, "PageRank")
        return _scaled_scores(b, "raw", "pageRankScore")


@graph_loop
def pagerank_converged(
    vertex_ids: DataFrame,
    edges: DataFrame,
    tolerance: float = 0.001,
    batch: int = 3,
    max_rounds: int | None = None,
) -> DataFrame:
    """Delta PageRank, run until no change above ``tolerance`` is passed on.

    d_0(v) = 0.15 for every vertex; d_{k+1}(v) = 0.85 * sum d_k(u) * w(u, v)
    over edges whose source has d_k(u) > tolerance; raw = sum of all d_k;
    score = raw * |V| / sum raw.  A delta at or below the tolerance is added
    to its own vertex but never forwarded.  ``vertex_ids`` has column ``id``
    and must include every edge endpoint.  Returns (id, pageRankScore).

    The state is (id, raw, sent): raw sums the deltas so far, and sent is the
    last one if it is above the tolerance, else 0.  Once nothing is sent,
    further rounds change nothing.
    """
    if tolerance <= 0:
        raise ValueError("tolerance must be positive; use pagerank_static for a fixed number of rounds")
    t = float(tolerance)
    hot = hot_vertices(edges)
    if hot is None:
        return _converged_in_blocks(vertex_ids, edges, t, max_rounds)

    target, kept = F.col("dst").alias("id"), F.sum(F.col("own") * F.col("raw")).alias("kept")
    delta = (DAMPING * F.sum(F.col("w") * F.col("sent"))).alias("d")
    after = ["id", (F.col("kept") + F.col("d")).alias("raw"), F.when(F.col("d") > t, F.col("d")).otherwise(0.0).alias("sent")]

    def step(state: DataFrame, _: int) -> DataFrame:
        return e.leaving(state).groupBy(target).agg(kept, delta).select(*after)

    def done(state: DataFrame, _: int) -> bool:
        return state.filter("sent > 0").isEmpty()

    start = vertex_ids.select("id", F.lit(RESET).alias("raw"), F.lit(RESET if RESET > t else 0.0).alias("sent"))
    with weighted_edges(edges, vertex_ids, hot) as e:
        state, _ = iterate(start, step, done, batch, max_rounds, "PageRank")
        result = cut_lineage(_scale_to_count(state, "raw", "pageRankScore"))
    return result


@graph_loop
def pagerank_static(
    vertex_ids: DataFrame,
    edges: DataFrame,
    max_iterations: int = 30,
    batch: int = 3,
) -> DataFrame:
    """PageRank by exactly ``max_iterations`` power-iteration rounds.

    r_0 = 1; r_{k+1}(v) = 0.15 + 0.85 * sum r_k(u) * w(u, v), 0.15 with no
    incoming edge; score = r_n * |V| / sum r_n.  The self-edge keeps every
    vertex in the state, so a vertex without incoming edges gets 0.15.
    Returns (id, pageRankScore).
    """
    if max_iterations is None or int(max_iterations) <= 0:
        raise ValueError("max_iterations must be positive")
    n = int(max_iterations)
    hot = hot_vertices(edges)
    if hot is None:
        with Blocks(vertex_ids.select("id"), edges) as b:
            b.change(lambda state: {"r": np.ones(len(state["id"]))})
            for _ in range(n):
                b.round(lambda state: (per_edge(state, "r"), None), lambda _, inbox: {"r": RESET + DAMPING * inbox.gather(np.add, 0.0)}, np.float64(0))
            return _scaled_scores(b, "r", "pageRankScore")
    target, rank = F.col("dst").alias("id"), (RESET + DAMPING * F.sum(F.col("r") * F.col("w"))).alias("r")

    def step(state: DataFrame, _: int) -> DataFrame:
        return e.leaving(state).groupBy(target).agg(rank)

    state = vertex_ids.select("id", F.lit(1.0).alias("r"))
    with weighted_edges(edges, vertex_ids, hot) as e:
        done_rounds = 0
        with loop_settings(state.sparkSession):
            while done_rounds < n:
                for _ in range(min(max(1, int(batch)), n - done_rounds)):
                    state = step(state, done_rounds)
                    done_rounds += 1
                state = cut_lineage(state)
        result = cut_lineage(_scale_to_count(state, "r", "pageRankScore"))
    return result


@graph_loop
def personalized_pagerank(
    edges: DataFrame,
    seed: int = 101,
    tolerance: float = 1e-6,
    batch: int = 3,
    max_rounds: int = 5000,
) -> DataFrame:
    """PageRank whose random jumps always return to ``seed``.

    Solves p(v) = 0.15 * [v = seed] + 0.85 * sum p(u) * w(u, v) by summing the
    propagated deltas d_0 = 0.15 at the seed, d_{k+1} = 0.85 * W d_k.  Mass
    reaching a sink is lost.  The remaining error after round k is at most
    mass(d_k) * 0.85 / 0.15; iteration stops once that bound is below
    ``tolerance`` times the mass found so far and the last rounds reached no
    new vertex.  Returns (id, score) for every
    vertex reachable from the seed, the seed included.
    """
    spark = edges.sparkSession
    ends = edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id"))).distinct()
    tol = float(tolerance)

    target, found = F.col("dst").alias("id"), F.sum(F.col("own") * (F.col("p") + F.col("d"))).alias("p")
    delta = (DAMPING * F.sum(F.col("w") * F.col("d"))).alias("d")

    def step(state: DataFrame, _: int) -> DataFrame:
        return e.leaving(state).groupBy(target).agg(found, delta)

    reached = 0

    def done(state: DataFrame, _: int) -> bool:
        nonlocal reached
        row = state.agg(F.sum("d").alias("m"), F.sum("p").alias("p"), F.count(F.lit(1)).alias("n")).first()
        mass, found = row["m"] or 0.0, row["p"] or 0.0
        grown, reached = row["n"] > reached, row["n"]
        return not grown and mass * DAMPING / RESET <= tol * max(found, RESET)

    start = spark.range(1).select(F.lit(seed).cast("long").alias("id"), F.lit(0.0).alias("p"), F.lit(RESET).alias("d"))
    with weighted_edges(edges, ends, hot_vertices(edges, EDGES_PER_COPY)) as e:
        state, _ = iterate(start, step, done, batch, max_rounds, "personalized PageRank")
        # A seed with no edges has no self-edge and would drop out; it keeps its reset mass.
        scores = state.select("id", (F.col("p") + F.col("d")).alias("score"))
        seed_row = spark.range(1).select(F.lit(seed).cast("long").alias("id"), F.lit(RESET).alias("score"))
        result = cut_lineage(
            scores.unionByName(seed_row.join(scores.select("id"), "id", "left_anti"))
        )
    return result


def _walks_in_blocks(vertex_ids: DataFrame, edges: DataFrame, r: float, seed: int, tail: float, max_rounds: int) -> DataFrame:
    def receive(state: State, inbox: Inbox) -> State:
        # Seeded by block and round, so that a task that runs again moves the same walkers.
        rng = np.random.default_rng([seed, int(state["round"][0]), int(state["id"][0]) & 0xFFFFFFFF])

        def rounded(flow: np.ndarray, _: np.ndarray) -> np.ndarray:
            whole = np.floor(flow)
            return whole + (rng.random(len(flow)) < flow - whole)

        return {"visits": state["visits"] + state["alive"], "alive": inbox.gather(np.add, 0.0, each=rounded), "round": state["round"] + 1}

    with Blocks(vertex_ids.select("id"), edges) as b:
        begun = lambda state: {"visits": np.zeros(len(state["id"])), "alive": np.full(len(state["id"]), r), "round": np.zeros(1, np.int64)}
        started = sum(b.change(begun, lambda state: float(state["alive"].sum())))
        for _ in range(max_rounds):
            send = lambda state: (DAMPING * per_edge(state, "alive"), state["alive"] > 0)
            if sum(b.round(send, receive, np.float64(0), lambda state: float(state["alive"].sum()))) <= tail * started:
                break
        else:
            raise RuntimeError(f"random walks did not converge in {max_rounds} rounds")
        b.change(lambda state: {"visits": state["visits"] + state["alive"] / RESET})
        return _scaled_scores(b, "visits", "est_score")


@graph_loop
def pagerank_walks(
    vertex_ids: DataFrame,
    edges: DataFrame,
    walks_per_vertex: int = 200,
    seed: int = 11,
    tail: float = 0.05,
    batch: int = 3,
    max_rounds: int = 1000,
) -> DataFrame:
    """PageRank estimated by simulating random walks from every vertex.

    ``walks_per_vertex`` walkers start at each vertex; at every step a walker
    stops with probability 0.15, otherwise follows an out-edge chosen in
    proportion to its multiplicity, and a walker at a sink stops.  Walkers
    are moved in aggregate: the number crossing edge (u, v) is 0.85 * c(u) *
    w(u, v) rounded up or down at random so that its expectation is exact,
    which keeps each round one join and one aggregation however many walkers
    there are.  The visits of vertex v, times 0.15 / walks_per_vertex,
    estimate the fixed point r(v) = 0.15 + 0.85 * sum r(u) * w(u, v); the
    estimates are rescaled to sum to |V|.  Walking stops once fewer than
    ``tail`` of the walkers are still moving; each remaining walker is
    credited with its expected future visits to its current vertex.
    Returns (id, est_score).
    """
    r = float(walks_per_vertex)
    hot = hot_vertices(edges)
    if hot is None:
        return _walks_in_blocks(vertex_ids, edges, r, seed, tail, max_rounds)

    def step(state: DataFrame, k: int) -> DataFrame:
        j = e.leaving(state)
        flow = F.lit(DAMPING) * F.col("alive") * F.col("w")
        moved = j.select(
            "dst",
            (F.col("own") * (F.col("visits") + F.col("alive"))).alias("v"),
            (F.floor(flow) + (F.rand(seed + k) < flow - F.floor(flow)).cast("double")).alias("a"),
        )
        return moved.groupBy(F.col("dst").alias("id")).agg(F.sum("v").alias("visits"), F.sum("a").alias("alive"))

    started = vertex_ids.agg(F.count(F.lit(1))).first()[0] * r

    def done(state: DataFrame, _: int) -> bool:
        alive = state.agg(F.sum("alive")).first()[0] or 0.0
        return alive <= tail * started

    start = vertex_ids.select("id", F.lit(0.0).alias("visits"), F.lit(r).alias("alive"))
    with weighted_edges(edges, vertex_ids, hot) as e:
        state, _ = iterate(start, step, done, batch, max_rounds, "random walks")
        est = state.select("id", (F.col("visits") + F.col("alive") / F.lit(RESET)).alias("visits"))
        result = cut_lineage(_scale_to_count(est, "visits", "est_score"))
    return result
