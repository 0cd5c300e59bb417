"""The corpus operators applied to whole tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recograph.llm import decontaminate, licenses, mixing, periodic, quality, repeats, search, sharding, simhash, spelling, token_store, toxicity, warc
from recograph.llm.frames import table


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(table(spark, folder, "documents"))
    return found.withColumnRenamed("id", "doc_id")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of near equal size, equal texts together."""
    placed = sharding.assign_shards(table(spark, folder, "documents"))
    return placed.select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC archives and read back."""
    return warc.read_archives(warc.write_archives(table(spark, folder, "pages")))


def tokenized_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and checksums of all documents, read back from the token files written."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_store.read_tokens(token_store.write_tokens(table(spark, folder, "documents"), vocabulary)).withColumnRenamed("id", "doc_id")


#: Scores from here on count as a prediction of label 1.
ACCEPTED = 0.3


def held_out(folds: int, fold: int, id_column: str = "doc_id") -> Column:
    """Whether a document's labels are kept for testing, by the checksum of its id."""
    return F.crc32(F.col(id_column).cast("string")) % folds == fold


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is good text, with a fifth of the labels held out."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    tested = held_out(5, 0)
    labels = quality.training_labels(table(spark, folder, "labels"), "quality", ~tested)
    scored = quality.with_quality(docs, quality.fit_quality(docs, labels))
    return scored.select("doc_id", tested.alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is toxic, with a quarter of the labels held out."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    tested = held_out(4, 2)
    labels = quality.training_labels(table(spark, folder, "labels"), "toxic", ~tested)
    scored = toxicity.with_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    return scored.select("doc_id", tested.alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark passage found in a document, edited ones included."""
    found = decontaminate.benchmark_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")


#: The mixture to train on: names that aren't listed weigh 1.
MIX_WEIGHTS = {"domain": {"crawl": 2.0, "reference": 3.0}, "lang": {"en": 3.0}}


def mix_levels() -> dict:
    """Domain, language and source of a document: the first source is the open crawl, the next nine are reference sites."""
    number = F.regexp_extract("source", r"^src(\d+)$", 1)
    domain = F.when(number == "0", "crawl").when(F.length(number) == 1, "reference").otherwise("community")
    return {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}


def weighted_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and epochs that meet the target weights with 1.5 times the corpus's tokens."""
    mixed = mixing.mix(table(spark, folder, "documents"), mix_levels(), MIX_WEIGHTS, share=1.5, epochs=4)
    return mixed.withColumnRenamed("id", "doc_id")


def repeated_strings_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that occur elsewhere too."""
    kept = repeats.without_repeats(table(spark, folder, "documents"), 200)
    return kept.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches among all documents for the text of every fiftieth one."""
    found = search.search(table(spark, folder, "documents"), F.col("doc_id") % 50 == 0, k=10)
    return found.select(F.col("query").alias("query_id"), "position", F.col("id").alias("doc_id"), "score")


def spelling_variants_of(docs: DataFrame) -> DataFrame:
    """Words of at least seven letters with their near words and usual forms."""
    return spelling.spelling_variants(docs, shortest=7, least=2, ratio=10)


def periodic_runs_of(docs: DataFrame) -> DataFrame:
    """Per document: its periodic runs in numbers and checksums, and the checksum of the text without repetitions."""
    found = periodic.with_runs(docs.select("doc_id", "text"), "found", shortest=24, times=3)
    # The ratio of two word counts is exact enough to tell any two runs of one text apart.
    ranked = F.transform("found.runs", lambda r: F.struct((r.length / r.period).alias("times"), -r.start, -r.period, r.alias("run")))
    lines = F.transform("found.runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    rows = found.select(
        "doc_id", F.size("found.runs").cast("long").alias("n_runs"), F.array_max(ranked)["run"].alias("best"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size(lines) > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2("found.kept", 256).alias("collapsed_sha256"),
    )
    return rows.select(
        "doc_id", "n_runs", "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256",
    )


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document names or quotes, with the share of the best matching notice as the score."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = licenses.with_licenses(docs, "found")
    starts, named = F.col("found.phrases.start"), F.array_sort(F.array_distinct("found.phrases.label"))
    labels = F.array_sort(F.array_union("found.phrases.label", "found.notices.label"))
    return found.select(
        "doc_id", "found.n_words", F.size(starts).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        F.array_join(named, ",").alias("base_labels"), F.array_join(labels, ",").alias("labels"),
        F.when(F.size(starts) > 0, F.lit(1.0)).otherwise(F.coalesce(F.array_max("found.notices.share"), F.lit(0.0))).alias("score"),
    )
