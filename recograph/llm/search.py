"""Exact top-k search by BM25 over an inverted index in shards.

Documents are written to shards of about ``shard_words`` words, however the
input is partitioned.  A shard puts documents side by side that have their
commonest word and their length in common, and cuts the postings of each term
into blocks of ``BLOCK`` neighbouring documents, with the term's largest impact
in each block.  Document frequencies and lengths are counted over the whole
corpus first, so that scores from different shards compare.

A task takes a block of queries through several shards and keeps the k best
documents of each query.  A query skips every block of documents whose bound,
the sum of its terms' largest impacts there, is below the k-th best score so
far.  The results are therefore the same as if every document had been scored.
Terms that many documents hold are scored for all queries of a block together,
as a matrix product; the others by their postings.  At last the best of all
groups of shards are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recograph.llm.frames import saved, spread
from recograph.llm.rolling import word_hashes
from recograph.llm.stores import new_file, opened
from recograph.session import work_path

K1, B = 1.2, 0.75
BLOCK = 512
#: A term is common in a shard if at least one in so many of its documents hold it.
COMMON = 12
#: A shard is full at so many documents, however short they are.
MOST_DOCS = 32_000
#: Scores are rounded to this many decimals, so that equal texts tie wherever they lie.
DECIMALS = 6
_NO_ID = np.iinfo(np.int64).min


def _write_arrays(path: str, **arrays: np.ndarray) -> str:
    with opened(path, write=True) as out:
        np.savez(out, **arrays)
    return path


def _read_arrays(path: str) -> dict[str, np.ndarray]:
    with opened(path) as file, np.load(file) as found:
        return {name: found[name] for name in found.files}


def counted_terms(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(term, text, times) for each term of each text, by term and text."""
    text = np.repeat(np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds))
    order = np.argsort(hashes, kind="stable")
    terms, text = hashes[order], text[order]
    first = np.flatnonzero(np.r_[True, (terms[1:] != terms[:-1]) | (text[1:] != text[:-1])]) if len(terms) else np.zeros(0, int)
    return terms[first], text[first], np.diff(np.r_[first, len(terms)]).astype(np.int32)


def by_likeness(doc: np.ndarray, times: np.ndarray, common: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Order of the documents by their commonest word and length.

    ``doc``, ``times`` and ``common`` describe the postings: document, count
    and a number for the term that is larger for more frequent terms.
    """
    order = np.lexsort((common, times, doc))
    last = order[np.r_[doc[order][1:] != doc[order][:-1], True]] if len(order) else order
    top = np.full(len(length), -1)
    top[doc[last]] = common[last]
    return np.lexsort((length, top))


def build_index(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shard_words: int = 4_000_000) -> DataFrame:
    """Write the inverted index of all documents; returns its catalogue.

    One row per shard (``file``, ``n_docs``, ``n_words``) and one per shard
    and term (``term``, ``n_docs``).
    """
    spark = docs.sparkSession
    folder = work_path(spark, "index")
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    # Small partitions are joined, or each would end in a small shard of its own. A word and its space take six letters or so.
    letters = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    rows = rows.coalesce(max(spark.sparkContext.defaultParallelism, -(-letters // (6 * shard_words))))

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, hashes, lengths, words = [], [], [], 0

        def shard() -> pa.RecordBatch:
            length = np.concatenate(lengths)
            term, doc, times = counted_terms(np.concatenate(hashes), np.cumsum(np.r_[0, length]))
            first = np.flatnonzero(np.r_[True, term[1:] != term[:-1]]) if len(term) else np.zeros(0, int)
            seen = np.diff(np.r_[first, len(term)])
            frequency = np.empty(len(seen), np.int64)
            frequency[np.argsort(seen, kind="stable")] = np.arange(len(seen))
            order = by_likeness(doc, times, np.repeat(frequency, seen), length)
            place = np.empty(len(order), np.int32)
            place[order] = np.arange(len(order))
            doc = place[doc]
            sort = np.lexsort((doc, np.repeat(np.arange(len(seen)), seen)))
            own = np.array([_NO_ID if i is None else i for i in ids], np.int64)
            file = _write_arrays(
                new_file(folder, ".npz"), ids=own[order], length=length[order], term=term[first], first=np.r_[first, len(term)], doc=doc[sort], times=times[sort]
            )
            return pa.record_batch(
                [pa.array([file] + [None] * len(first)), pa.array(np.r_[0, term[first].view(np.int64)]), pa.array(np.r_[len(ids), seen].astype(np.int64)), pa.array(np.r_[length.sum(), np.zeros(len(first), np.int64)])],
                ["file", "term", "n_docs", "n_words"],
            )

        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found, bounds = word_hashes([t or "" for t in part.column(1).to_pylist()])
                ids += part.column(0).to_pylist()
                hashes.append(found)
                lengths.append(np.diff(bounds))
                words += len(found)
                if words >= shard_words or len(ids) >= MOST_DOCS:
                    yield shard()
                    ids, hashes, lengths, words = [], [], [], 0
        if ids:
            yield shard()

    return saved(rows.mapInArrow(written, "file string, term long, n_docs long, n_words long"), "index-catalogue")


def _query_files(queries: DataFrame, catalogue: DataFrame, n_docs: int, block: int) -> DataFrame:
    """Weighted terms of the queries in files of ``block`` queries or so."""
    folder = work_path(queries.sparkSession, "search-queries")

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                term, text, times = counted_terms(*word_hashes([t or "" for t in part.column(1).to_pylist()]))
                yield pa.record_batch([part.column(0).take(pa.array(text)), pa.array(term.view(np.int64)), pa.array(times)], ["query", "term", "times"])

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        paths = []

        def put() -> None:
            rows = pa.Table.from_batches(held)
            ids = rows["query"].to_numpy()
            sizes = pc.list_value_length(rows["terms"]).to_numpy()
            terms = rows["terms"].combine_chunks().flatten()
            paths.append(_write_arrays(new_file(folder, ".npz"), ids=ids, first=np.cumsum(np.r_[0, sizes]), term=terms.field("term").to_numpy().view(np.uint64), weight=terms.field("weight").to_numpy()))

        for batch in batches:
            for at in range(0, batch.num_rows, block):
                held.append(batch.slice(at, block))
                count += held[-1].num_rows
                if count >= block:
                    put()
                    held, count = [], 0
        if held:
            put()
        yield pa.record_batch([pa.array(paths, pa.string())], ["queries"])

    rows = queries.mapInArrow(terms, "query long, term long, times int")
    seen = catalogue.where("file is null").groupBy("term").agg(F.sum("n_docs").alias("df"))
    rarity = F.log(F.lit(1.0) + (F.lit(float(n_docs)) - F.col("df") + 0.5) / (F.col("df") + 0.5))
    weighted = rows.join(seen, "term").groupBy("query").agg(F.sort_array(F.collect_list(F.struct("term", (rarity * F.col("times")).alias("weight")))).alias("terms"))
    # Joined partitions give full files, each of which is taken through the shards once.
    weighted = weighted.coalesce(max(1, -(-queries.count() // block)))
    return saved(weighted.mapInArrow(written, "queries string"), "query-files")


class Best:
    """The k best documents found so far for each query, by score and then by id."""

    def __init__(self, queries: int, k: int):
        self.k, self.ids, self.scores = k, [np.zeros(0, np.int64)] * queries, [np.zeros(0)] * queries
        self.floor = np.zeros(queries)

    def add(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.r_[self.ids[query], ids], np.r_[self.scores[query], np.round(scores, DECIMALS)]
        best = np.lexsort((ids, -scores))[: self.k]
        self.ids[query], self.scores[query] = ids[best], scores[best]
        if len(best) == self.k:
            # What rounds to the k-th best score can still win by its id.
            self.floor[query] = scores[best[-1]] - 10.0**-DECIMALS


class Shard:
    """One shard of the index, with impacts for the corpus's mean length."""

    def __init__(self, path: str, mean_length: float):
        found = _read_arrays(path)
        self.ids, self.terms, first, self.doc = found["ids"], found["term"], found["first"], found["doc"]
        times, sizes = found["times"], np.diff(first)
        self.impact = times * (K1 + 1) / (times + (K1 * (1 - B + B * found["length"] / mean_length))[self.doc])
        # Postings by term and block of documents: where they start, and their largest impact.
        term, block = np.repeat(np.arange(len(self.terms)), sizes), self.doc // BLOCK
        self.start = np.flatnonzero(np.r_[True, (term[1:] != term[:-1]) | (block[1:] != block[:-1])]) if len(term) else np.zeros(0, int)
        self.most = np.maximum.reduceat(self.impact, self.start) if len(term) else np.zeros(0)
        self.block, self.end = block[self.start], np.r_[self.start[1:], len(term)]
        self.first = np.searchsorted(self.start, first)
        # Common terms as rows of two matrices: impacts by document, and largest impacts by block.
        common = np.flatnonzero(sizes * COMMON >= len(self.ids))
        self.row = np.full(len(self.terms), -1)
        self.row[common] = np.arange(len(common))
        self.impacts, self.bounds = np.zeros((len(common), len(self.ids))), np.zeros((len(common), -(-len(self.ids) // BLOCK)))
        for i, t in enumerate(common):
            own, lists = slice(first[t], first[t + 1]), slice(self.first[t], self.first[t + 1])
            self.impacts[i, self.doc[own]], self.bounds[i, self.block[lists]] = self.impact[own], self.most[lists]

    def search(self, first: np.ndarray, terms: np.ndarray, weights: np.ndarray, best: Best) -> None:
        """Add the shard's documents to the best of each query; query i has the terms from ``first[i]`` on."""
        if not len(self.terms):
            return
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        at[self.terms[at] != terms] = -1
        step = max(1, 4_000_000 // len(self.ids))
        for a in range(0, len(first) - 1, step):
            z = min(a + step, len(first) - 1)
            own = slice(first[a], first[z])
            self._search_some(np.repeat(np.arange(z - a), np.diff(first[a : z + 1])), at[own], weights[own], a, z, best)

    def _search_some(self, query: np.ndarray, at: np.ndarray, weights: np.ndarray, a: int, z: int, best: Best) -> None:
        """Search for queries ``a`` to ``z``; ``query`` counts from ``a``, ``at`` is the term's number or -1."""
        common = (at >= 0) & (self.row[at] >= 0)
        rare = (at >= 0) & ~common
        matrix = np.zeros((z - a, len(self.impacts)))
        matrix[query[common], self.row[at[common]]] = weights[common]
        starts, ends = self.first[at[rare]], self.first[at[rare] + 1]
        lists, of, weight = _ranges(starts, ends), np.repeat(query[rare], ends - starts), np.repeat(weights[rare], ends - starts)
        blocks = self.bounds.shape[1]
        bound = matrix @ self.bounds + np.bincount(of * blocks + self.block[lists], weight * self.most[lists], minlength=(z - a) * blocks).reshape(-1, blocks)
        wanted = (bound > 0) & (bound * (1 + 1e-9) >= best.floor[a:z, None])
        scores = np.zeros((z - a, len(self.ids)))
        for b in np.flatnonzero(wanted.any(axis=0)):
            some, docs = np.flatnonzero(wanted[:, b]), slice(b * BLOCK, (b + 1) * BLOCK)
            scores[some, docs] = matrix[some] @ self.impacts[:, docs]
        keep = wanted[of, self.block[lists]]
        lists, of, weight = lists[keep], of[keep], weight[keep]
        bounds = np.searchsorted(of, np.arange(z - a + 1))
        for i in np.flatnonzero(wanted.any(axis=1)):
            own, total = slice(bounds[i], bounds[i + 1]), scores[i]
            start, end = self.start[lists[own]], self.end[lists[own]]
            postings = _ranges(start, end)
            total += np.bincount(self.doc[postings], np.repeat(weight[own], end - start) * self.impact[postings], minlength=len(total))
            docs = np.flatnonzero((total > 0) & (total >= best.floor[a + i]))
            if len(docs) > 4 * best.k:
                found = total[docs]
                docs = docs[found >= np.partition(found, len(docs) - best.k)[len(docs) - best.k] - 10.0**-DECIMALS]
            if len(docs):
                best.add(a + i, self.ids[docs], total[docs])


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers from each start up to its end, in a row."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def search(
    docs: DataFrame, is_query: Column, k: int = 10, id_column: str = "doc_id", text_column: str = "text", shard_words: int = 4_000_000, query_block: int = 1000, shards_a_task: int = 16
) -> DataFrame:
    """The ``k`` documents that match each query best, itself included.

    Queries are the whole texts of the documents for which ``is_query`` holds.
    Columns: ``query``, ``position`` (from 1), ``id`` and ``score``, ties in
    id order.  Only documents that share a word with the query are returned.
    Null texts have no words; documents with a null id can be found but not
    be queries; rows that repeat an id are found each, and as queries they
    count as one text.
    """
    catalogue = build_index(docs, id_column, text_column, shard_words)
    shards = catalogue.where("file is not null")
    n_docs, n_words = shards.agg(F.sum("n_docs"), F.sum("n_words")).first()
    mean_length = max(1.0, (n_words or 0) / max(1, n_docs or 0))
    queries = docs.where(is_query & F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("query"), F.col(text_column).cast("string").alias("text"))
    blocks = _query_files(queries, catalogue, n_docs or 0, query_block)

    def answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for files, wanted in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                block = _read_arrays(wanted)
                best = Best(len(block["ids"]), k)
                for file in files:
                    Shard(file, mean_length).search(block["first"], block["term"], block["weight"], best)
                ids = np.concatenate(best.ids)
                found = [np.repeat(block["ids"], [len(i) for i in best.ids]), pa.array(ids, mask=ids == _NO_ID), np.concatenate(best.scores)]
                yield pa.record_batch([pa.array(f) for f in found], ["query", "id", "score"])

    # Files, not documents, are paired: each block of queries with each group of shards.
    group = F.floor((F.row_number().over(Window.orderBy("file")) - 1) / shards_a_task)
    groups = shards.select("file", group.alias("group")).groupBy("group").agg(F.sort_array(F.collect_list("file")).alias("files"))
    files = blocks.agg(F.collect_list("queries").alias("all"))
    pairs = groups.join(F.broadcast(files)).select("files", F.explode("all").alias("queries"))
    best = saved(spread(pairs).mapInArrow(answered, "query long, id long, score double"), "best-of-shards")
    position = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return best.withColumn("position", position).where(F.col("position") <= k).select("query", "position", "id", "score")
