"""The influence-ranking job: catalogue in, ranked CSV out.

Steps: flatten the nested records, validate (fail and write nothing if the
catalogue is unusable), enrich, build the recommendation graph with
placeholder vertices, score it with PageRank (converged when the tolerance
is positive, a fixed number of rounds otherwise), attach metadata, drop rows
titled ``Unknown``, label and number the rows, write the CSV folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recograph.operators.catalog import enrich_catalog, flatten_catalog, validate_catalog
from recograph.operators.graph import Graph, persisted_graph
from recograph.operators.pagerank import pagerank_converged, pagerank_static
from recograph.operators.ranking import final_ranking, scores_with_metadata
from recograph.sources.catalog import read_catalog_json
from recograph.sources.sinks import read_ranking_csv, write_ranking_csv, write_results_json


class InvalidCatalog(ValueError):
    """The catalogue failed validation; the job wrote nothing."""


def require_valid(catalog: DataFrame) -> None:
    report = validate_catalog(catalog).first()
    if not report["is_valid"]:
        raise InvalidCatalog(report["message"])


def score_graph(graph: Graph, tolerance: float = 0.001, max_iterations: int = 30) -> DataFrame:
    """PageRank of every vertex: converged if ``tolerance > 0``, else ``max_iterations`` rounds."""
    if tolerance > 0:
        return pagerank_converged(graph.ids(), graph.edges, tolerance=tolerance)
    return pagerank_static(graph.ids(), graph.edges, max_iterations=max_iterations)


def rank_catalog(
    catalog: DataFrame,
    tolerance: float = 0.001,
    max_iterations: int = 30,
    csv_path: str | None = None,
    json_path: str | None = None,
) -> DataFrame:
    """Run the job on a flat catalogue; returns the ranked rows (position order).

    Raises ``InvalidCatalog`` before any output if validation fails, and
    ``ValueError`` for a non-positive round count when the tolerance is not
    positive.
    """
    if tolerance <= 0 and (max_iterations is None or int(max_iterations) <= 0):
        raise ValueError("max_iterations must be positive when the tolerance is not")
    require_valid(catalog)
    enriched = enrich_catalog(catalog)
    graph = persisted_graph(enriched)
    scores = score_graph(graph, tolerance, max_iterations)
    ranking = final_ranking(scores_with_metadata(graph, scores))
    if csv_path:
        write_ranking_csv(ranking, csv_path)
    if json_path:
        write_results_json(ranking, json_path)
    return ranking


def run_influence_ranking(
    records: DataFrame,
    csv_path: str | None = None,
    tolerance: float = 0.001,
    max_iterations: int = 30,
    json_path: str | None = None,
) -> DataFrame:
    """The job on nested catalogue records (Parquet or JSON)."""
    return rank_catalog(flatten_catalog(records), tolerance, max_iterations, csv_path, json_path)


def rank_json_catalog(spark: SparkSession, json_path: str, csv_path: str, tolerance: float = 0.001, record_per_line: bool = False) -> DataFrame:
    """The job from file to file: JSON files in, the ranked CSV out and read back.

    Each file holds an array of records.  With ``record_per_line``, every
    record is on a line of its own, in an array or as JSON Lines, and many
    tasks read a large file together.
    """
    run_influence_ranking(read_catalog_json(spark, json_path, multiline=not record_per_line), csv_path, tolerance)
    return read_ranking_csv(spark, csv_path)
