"""Graph rounds over blocks of vertices that exchange bare values.

Vertices are hashed into blocks, one a task.  A block keeps the edges that
arrive at its vertices as NumPy arrays, and knows once and for all which
vertices of every other block they leave from.  A round then sends each value
once to every block that needs it, without ids, and leaves out vertices that
have nothing new to say.  So a round shuffles a few bytes per vertex and block
instead of a row per edge, and a loop's traffic fades as it settles.
"""

from __future__ import annotations

import base64
import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recograph.session import checkpoint_dir, cut_lineage, loop_partitions

#: Some 160 MB of edges in a task; fewer, larger blocks need each vertex's value in fewer places.
EDGES_PER_BLOCK = 40_000_000
ROWS_PER_PIECE = 2_000_000
EDGES_AT_ONCE = 4_000_000
#: Rounds after which the state is checkpointed, which cuts the recovery chain.
ROUNDS_KEPT = 10

State = dict[str, np.ndarray]


class Inbox:
    """What the vertices of a block receive in a round."""

    def __init__(self, ways: list[tuple], values: np.ndarray, size: int):
        self.ways, self.values, self.size = ways, values, size

    def gather(self, how: np.ufunc, none, way: int = 0, each: Callable | None = None) -> np.ndarray:
        """Per vertex, the values that arrive over edges of a way, joined by ``how``; ``none`` without such edges.

        ``each`` may change the values of single edges first; it is given them and the places of their targets.
        """
        slots, starts, targets = self.ways[way]
        out = np.full((self.size, *np.shape(none)), none)
        for first, last in self._pieces(starts):
            begin, end = starts[first], starts[last]
            values = self.values[slots[begin:end]]
            if each is not None:
                values = each(values, np.repeat(targets[first:last], np.diff(starts[first : last + 1])))
            out[targets[first:last]] = how.reduceat(values, starts[first:last] - begin)
        return out

    def grouped(self, way: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(targets, values, starts) in pieces: the values of ``targets[i]`` begin at ``starts[i]``."""
        slots, starts, targets = self.ways[way]
        for first, last in self._pieces(starts):
            yield targets[first:last], self.values[slots[starts[first] : starts[last]]], starts[first:last] - starts[first]

    def _pieces(self, starts: np.ndarray) -> Iterator[tuple[int, int]]:
        """Ranges of targets with about ``EDGES_AT_ONCE`` edges, or fewer if values are vectors."""
        first, ends = 0, len(starts) - 1
        most = EDGES_AT_ONCE // max(1, self.values[:1].size)
        while first < ends:
            last = int(np.searchsorted(starts, starts[first] + most, side="right")) - 1
            last = min(max(last, first + 1), ends)
            yield first, last
            first = last


def _dealt(df: DataFrame, blocks: int, tag: str) -> RDD:
    """Rows of ``df`` in its blocks (first column), as (block, (tag, arrays of the other columns))."""

    def packed(held: list) -> pa.RecordBatch:
        to, *columns = (np.concatenate(c) for c in zip(*held))
        order = np.argsort(to, kind="stable")
        bounds = np.searchsorted(to[order], np.arange(blocks + 1))
        full = [b for b in range(blocks) if bounds[b] < bounds[b + 1]]
        # As text, because rows hand long byte arrays to Python far more slowly.
        data = [base64.b64encode(pickle.dumps([c[order[bounds[b] : bounds[b + 1]]] for c in columns], 5)).decode() for b in full]
        return pa.RecordBatch.from_arrays([pa.array(full, pa.int32()), pa.array(data, pa.string())], ["block", "data"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            held.append([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            rows += batch.num_rows
            if rows >= ROWS_PER_PIECE:
                yield packed(held)
                held, rows = [], 0
        if rows:
            yield packed(held)

    pieces = df.mapInArrow(pack, "block int, data string").rdd
    return pieces.map(lambda r: (r[0], (tag, pickle.loads(base64.b64decode(r[1]))))).partitionBy(blocks, int)


def _opened(items: Iterator) -> tuple[int | None, dict[str, list]]:
    """The block of a partition and what lies there, by tag."""
    block, found = None, {}
    for block, (tag, value) in items:
        found.setdefault(tag, []).append(value)
    return block, found


class Blocks:
    """A graph laid out for rounds; use as a context manager, which releases it at its end.

    ``vertices`` has ``id``, with every end of an edge, and columns of numbers
    that the first state takes over.  ``edges`` has (src, dst), and ``way``
    from 0 to ``ways - 1`` if there are edges of several kinds.  With
    ``distinct``, repeated edges count once.
    """

    def __init__(self, vertices: DataFrame, edges: DataFrame, ways: int = 1, distinct: bool = False):
        spark = edges.sparkSession
        checkpoint_dir(spark)
        self.spark, self.n = spark, loop_partitions(spark, edges, EDGES_PER_BLOCK)
        n, names = self.n, [c for c in vertices.columns if c != "id"]
        block = lambda of: F.pmod(F.hash(of), F.lit(n)).cast("smallint")
        way = F.col("way") if ways > 1 else F.lit(0)
        members = _dealt(vertices.select(block("id"), "id", *names), n, "vertices")
        arriving = _dealt(edges.select(block("dst"), block("src"), "src", "dst", way.cast("tinyint")), n, "edges")

        def order(items: Iterator) -> Iterator:
            at, found = _opened(items)
            if at is None:
                return
            ids, *columns = (np.concatenate(c) for c in zip(*found["vertices"]))
            by_id = np.argsort(ids)
            ids = ids[by_id]
            yield at, ("state", {"id": ids} | {name: c[by_id] for name, c in zip(names, columns)})
            yield from _arranged(at, ids, found.get("edges", []), n, ways, distinct)

        def route(items: Iterator) -> Iterator:
            at, found = _opened(items)
            if at is None:
                return
            ids = found["state"][0]["id"]
            out, routes = np.zeros(len(ids), np.int64), {}
            for to, wanted, times in found.get("wanted", []):
                routes[to] = np.searchsorted(ids, wanted).astype(np.int32)
                out[routes[to]] += times
            yield at, ("routes", routes)
            yield at, ("state", found["state"][0] | {"out": out})
            yield at, ("arriving", found["arriving"][0])

        laid = self.spark.sparkContext.union([members, arriving]).mapPartitions(order).partitionBy(n, int)
        self._laid = laid.mapPartitions(route, preservesPartitioning=True).persist(StorageLevel.MEMORY_AND_DISK)
        self._routes, self._arriving, self.state = (self._only(tag).persist(StorageLevel.MEMORY_AND_DISK) for tag in ("routes", "arriving", "state"))
        for part in (self._routes, self._arriving, self.state):
            part.count()
        self._laid.unpersist()
        self._rounds, self._held = 0, [self.state]

    def _only(self, tag: str) -> RDD:
        return self._laid.filter(lambda item: item[1][0] == tag)

    def __enter__(self) -> Blocks:
        return self

    def __exit__(self, *_) -> None:
        for part in (self._routes, self._arriving, *self._held):
            part.unpersist()

    def _advance(self, new: RDD, measure: Callable[[State], object]) -> list:
        """Make ``new`` the state; returns what ``measure`` says of every block."""
        new = new.persist(StorageLevel.MEMORY_AND_DISK)
        self._rounds += 1
        if self._rounds % ROUNDS_KEPT == 0:
            new.checkpoint()
        measures = new.map(lambda item: measure(item[1][1])).collect()
        for old in self._held:
            old.unpersist()
        self.state, self._held = new, [new]
        return measures

    def change(self, how: Callable[[State], State], measure: Callable[[State], object] = lambda _: None) -> list:
        """Change the state of every block by itself; ``how`` returns the changed columns."""
        return self._advance(self.state.mapValues(lambda value: ("state", value[1] | how(value[1]))), measure)

    def ask(self, measure: Callable[[State], object]) -> list:
        """What ``measure`` says of every block."""
        return self.state.map(lambda item: measure(item[1][1])).collect()

    def round(
        self,
        send: Callable[[State], tuple[np.ndarray, np.ndarray | None]],
        receive: Callable[[State, Inbox], State],
        none: np.generic,
        measure: Callable[[State], object] = lambda _: None,
    ) -> list:
        """One round; returns what ``measure`` says of every block's new state.

        ``send`` gives a value per vertex and a mask of those that send (None:
        all); others count as ``none``.  A value may be a vector, as ``none`` is
        then.  ``receive`` returns the changed columns of the state.
        """

        def sending(items: Iterator) -> Iterator:
            at, found = _opened(items)
            if at is None:
                return
            values, active = send(found["state"][0])
            for to, places in found["routes"][0].items():
                sent, mask = values[places], None
                if active is not None:
                    some = active[places]
                    if not some.any():
                        continue
                    if not some.all():
                        sent, mask = sent[some], np.packbits(some)
                yield to, ("sent", (at, mask, sent))

        def receiving(items: Iterator) -> Iterator:
            at, found = _opened(items)
            if at is None:
                return
            state, (bounds, ways) = found["state"][0], found["arriving"][0]
            values = np.full((bounds[-1], *np.shape(none)), none)
            for sender, mask, sent in found.get("sent", []):
                here = values[bounds[sender] : bounds[sender + 1]]
                here[slice(None) if mask is None else np.unpackbits(mask, count=len(here)).view(bool)] = sent
            yield at, ("state", state | receive(state, Inbox(ways, values, len(state["id"]))))

        sc = self.spark.sparkContext
        sent = sc.union([self._routes, self.state]).mapPartitions(sending).partitionBy(self.n, int)
        return self._advance(sc.union([self._arriving, self.state, sent]).mapPartitions(receiving, preservesPartitioning=True), measure)

    def until_settled(self, send: Callable, receive: Callable, none: np.generic, changed: str = "changed", max_rounds: int | None = None, what: str = "iteration") -> None:
        """Rounds until no vertex is marked in the column ``changed``; raises if ``max_rounds`` don't suffice."""
        rounds = 0
        while any(self.round(send, receive, none, lambda state: bool(state[changed].any()))):
            rounds += 1
            if max_rounds is not None and rounds >= max_rounds:
                raise RuntimeError(f"{what} did not converge in {max_rounds} rounds")

    def frame(self, schema: str, pick: Callable[[State], list[np.ndarray]]) -> DataFrame:
        """A checkpointed frame of the arrays that ``pick`` takes from each block's state."""

        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for data in batch.column(0):
                    columns = pickle.loads(data.as_buffer())
                    whole = pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)
                    for first in range(0, len(columns[0]), 100_000):
                        yield whole.slice(first, 100_000)

        names = [field.split()[0] for field in schema.split(", ")]
        packed = self.state.map(lambda item: (bytearray(pickle.dumps(pick(item[1][1]), 5)),))
        return cut_lineage(self.spark.createDataFrame(packed, "data binary").mapInArrow(rows, schema))


def _arranged(at: int, ids: np.ndarray, edges: list, blocks: int, ways: int, distinct: bool) -> Iterator:
    """The edges that arrive at a block, and what it wants from each block, in the order in which it keeps the values."""
    by_sender: list[list] = [[] for _ in range(blocks)]
    while edges:
        sender, *columns = edges.pop()
        order = np.argsort(sender, kind="stable")
        bounds = np.searchsorted(sender[order], np.arange(blocks + 1))
        for b in range(blocks):
            if bounds[b] < bounds[b + 1]:
                by_sender[b].append([c[order[bounds[b] : bounds[b + 1]]] for c in columns])
    bounds, kept = np.zeros(blocks + 1, np.int64), [[] for _ in range(ways)]
    for b, pieces in enumerate(by_sender):
        bounds[b + 1] = bounds[b]
        if not pieces:
            continue
        src, dst, way = (np.concatenate(c) for c in zip(*pieces))
        by_sender[b] = pieces = None
        wanted, slots = np.unique(src, return_inverse=True)
        bounds[b + 1] += len(wanted)
        # One number an edge, which sorts by target: the target's place and that of the value.
        keys = np.searchsorted(ids, dst) << 32 | (slots + bounds[b])
        for w in range(ways):
            mine = keys if ways == 1 else keys[way == w]
            kept[w].append(np.unique(mine) if distinct else mine)
        yield b, ("wanted", (at, wanted, np.bincount(slots).astype(np.int32)))
    laid = []
    for w in range(ways):
        keys = np.concatenate(kept[w]) if kept[w] else np.empty(0, np.int64)
        kept[w] = None
        keys.sort()
        slots, keys = (keys & 0xFFFFFFFF).astype(np.uint32), (keys >> 32).astype(np.int32)
        starts = np.flatnonzero(np.diff(keys, prepend=-1))
        laid.append((slots, np.append(starts, len(keys)), keys[starts]))
    yield at, ("arriving", (bounds, laid))
