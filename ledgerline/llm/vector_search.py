"""Exact top-k inner products by a bit-sliced index.

The vectors' whole-number components are cut into bit slices: a bitmap over the
rows for every bit of every dimension, without the lowest bits.  A query's
approximate scores are the weighted sum of these slices, which is computed for
all rows at once by adding bitmaps with full adders; the result is bit-sliced
too.  Going from its most significant slice down gives the k-th best approximate
score.  The rows that the dropped bits could still lift among the best are the
boundary, and are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Low bits of the components that the slices leave out.
_DROPPED = 3


class BitSlicedIndex:
    """Bit slices of a block of vectors (rows by dimensions, whole numbers)."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.rows, self.dimensions = vectors.shape
        self.low = int(vectors.min(initial=0))
        coarse = (vectors - self.low) >> _DROPPED
        self.bits = max(1, int(coarse.max(initial=0)).bit_length())
        self.all = _bitmap(np.ones((1, self.rows), dtype=bool))[0]
        #: slices[d, b]: the rows whose component d has bit b set.
        self.slices = np.stack([_bitmap((coarse >> b & 1).astype(bool).T) for b in range(self.bits)], axis=1)

    def _sum(self, weights: np.ndarray) -> list[np.ndarray]:
        """Slices, lowest first, of the sum of |weight| * component; for negative weights of the component's complement."""
        size = np.abs(weights)
        waiting: list[list[np.ndarray]] = [[] for _ in range(self.bits + int(size.max(initial=0)).bit_length())]
        signed = np.where((weights < 0)[:, None, None], self.slices ^ self.all, self.slices)
        for bit in range(int(size.max(initial=0)).bit_length()):
            chosen = signed[(size >> bit & 1).astype(bool)]
            for b in range(self.bits):
                waiting[bit + b].append(chosen[:, b])
        result, carries, place = [], np.zeros((0, len(self.all)), dtype=np.uint64), 0
        while place < len(waiting) or len(carries):
            maps = np.concatenate([carries, *(waiting[place] if place < len(waiting) else [])])
            up = []
            while len(maps) > 1:  # a full adder turns three bitmaps into one here and one a place higher
                third = max(1, len(maps) // 3)
                a, b = maps[:third], maps[third: 2 * third]
                c = maps[2 * third: 3 * third] if len(maps) >= 3 else np.zeros_like(a)
                either = a ^ b
                up.append(a & b | c & either)
                maps = np.concatenate([either ^ c, maps[3 * third:]])
            result.append(maps[0] if len(maps) else np.zeros_like(self.all))
            carries = np.concatenate(up) if up else carries[:0]
            place += 1
        return result

    def _kth_largest(self, sums: list[np.ndarray], k: int) -> int:
        """The k-th largest value of a bit-sliced attribute, from its most significant slice down."""
        value, equal = 0, self.all
        for place in range(len(sums) - 1, -1, -1):
            ones = equal & sums[place]
            n = int(np.bitwise_count(ones).sum())
            if n >= k:
                value, equal = value | 1 << place, ones
            else:
                k, equal = k - n, equal & ~sums[place]
        return value

    def _at_least(self, sums: list[np.ndarray], value: int) -> np.ndarray:
        """Row numbers whose bit-sliced attribute is ``value`` or more."""
        more, equal = np.zeros_like(self.all), self.all
        for place in range(len(sums) - 1, -1, -1):
            if value >> place & 1:
                equal = equal & sums[place]
            else:
                more, equal = more | equal & sums[place], equal & ~sums[place]
        return np.flatnonzero(np.unpackbits((more | equal).view(np.uint8), bitorder="little")[: self.rows])

    def best(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows, in ascending order, among which the ``k`` best surely are, ties included, and their exact scores."""
        rows = np.arange(self.rows)
        if k < self.rows and query.any():
            sums = self._sum(query)
            # A dropped part is at most 2**_DROPPED - 1, so each approximate score is this close to the exact one.
            error = int(np.abs(query).sum()) * ((1 << _DROPPED) - 1)
            rows = self._at_least(sums, max(0, self._kth_largest(sums, k) - (error >> _DROPPED) - 1))
        return rows, self.vectors[rows] @ query


def _bitmap(rows: np.ndarray) -> np.ndarray:
    """Booleans packed into 64-bit words along the last axis."""
    packed = np.packbits(rows, axis=-1, bitorder="little")
    return np.ascontiguousarray(np.pad(packed, [(0, 0), (0, -packed.shape[-1] % 8)])).view(np.uint64)


def usable(embedding: str | Column) -> Column:
    """Whether a vector is not null and all its components are finite numbers."""
    embedding = F.col(embedding) if isinstance(embedding, str) else embedding
    return embedding.isNotNull() & F.forall(
        embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


class _Block:
    """A block of rows, indexed once, and the answers that it gives."""

    def __init__(self, rows: list[pa.RecordBatch], scale: int):
        table = pa.Table.from_batches(rows)
        self.ids, self.index = table["vec_id"].to_numpy(), BitSlicedIndex(_whole(table, scale))

    def answer(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query id, row id and score of the ``k`` best rows other than the query itself."""
        at, scores = self.index.best(query, k + int((self.ids == query_id).sum()))
        other = self.ids[at] != query_id
        at, scores = at[other], scores[other]
        first = np.argsort(-scores, kind="stable")[:k]  # rows are in the order of their ids
        return np.full(len(first), query_id), self.ids[at[first]], scores[first]


def _stretches(batch: pa.RecordBatch, columns: list[str]) -> Iterator[pa.RecordBatch]:
    """Consecutive rows that agree in some columns."""
    if batch.num_rows:
        values = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in columns])
        edges = [0, *(np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1).tolist(), batch.num_rows]
        for i, j in zip(edges, edges[1:]):
            yield batch.slice(i, j - i)


def top_scores(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, block_rows: int = 16_384) -> DataFrame:
    """For each query vector the ``k`` other vectors with the highest whole-number inner products.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` marks the queries among
    them.  Each component x counts as floor(scale * x).  Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller ``vec_id``.
    Vectors that are null or hold null or non-finite components take no part, and
    vectors of different lengths are not compared.  Rows with the query's own
    ``vec_id`` are left out.  Further columns are ignored.

    Rows are dealt into blocks of about ``block_rows``.  Each block is moved and indexed
    once, and the queries, a copy for every block, stream past it.  So a task holds one
    block and one batch of queries, however many there are.
    """
    good = vectors.where(usable("embedding")).select(
        "vec_id", "embedding", F.size("embedding").alias("length"), is_query.alias("is_query"))
    blocks = -(-good.count() // block_rows) or 1
    rows = good.select("vec_id", "embedding", "length", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"),
                       F.lit(False).alias("asks"))
    queries = good.where("is_query").select(
        "vec_id", "embedding", "length", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("asks"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, waiting, block = None, [], None
        for batch in batches:
            found = []
            for part in _stretches(batch, ["length", "block", "asks"]):
                own = part.column("length")[0].as_py(), part.column("block")[0].as_py()
                if own != key:
                    key, waiting, block = own, [], None
                if not part.column("asks")[0].as_py():
                    waiting.append(part)
                elif block or waiting:  # all rows of a block come before its queries
                    block, waiting = block or _Block(waiting, scale), []
                    found += [block.answer(i, query, k) for i, query in
                              zip(part.column("vec_id").to_pylist(), _whole(pa.Table.from_batches([part]), scale))]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["query_id", "vec_id", "score"])

    best = rows.unionByName(queries).repartition("length", "block").sortWithinPartitions(
        "length", "block", "asks", "vec_id").mapInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    in_order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _whole(table: pa.Table, scale: int) -> np.ndarray:
    """Embeddings as rows of whole numbers."""
    flat = table["embedding"].combine_chunks()
    values = (flat.chunk(0) if isinstance(flat, pa.ChunkedArray) else flat).flatten().to_numpy(zero_copy_only=False)
    return np.floor(scale * values.astype(np.float64)).astype(np.int64).reshape(table.num_rows, -1)
