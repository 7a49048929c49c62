"""Exact search for the vectors with the highest inner products.

Vectors are sorted by length, longest first, and turned so that their first coordinates hold most of what
varies.  A task compares blocks of them with a block of queries: no product exceeds the product of the two
lengths, and none exceeds the sum over the first coordinates plus the product of what remains of both lengths
(Cauchy-Schwarz).  Only pairs whose bound reaches the query's k-th best score so far are multiplied out, in
whole numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentlake.session import materialize

#: Queries sent to the tasks in one pass over the vectors, and compared at once.
PASS_QUERIES, BLOCK_QUERIES = 16_384, 1024
#: Vectors compared at once, and the longest ones, which give each query its first k-th best score.
BLOCK_VECTORS = 4096
#: Share of the variation that the first coordinates hold.
HELD = 0.7
#: Components beyond this (after scaling) could overflow 64-bit scores.
LARGEST = 2**26
_ROW, _FOUND = "id long, vector binary, length double", "query_id long, id long, score long"


def _whole_vectors(vectors: DataFrame, id_column: str, vector: str, scale: int) -> DataFrame:
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False)))
    return vectors.where(F.col(vector).isNotNull() & usable).select(
        F.col(id_column).cast("long").alias("id"), scaled.alias("vector"))


def _pack(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Vectors as bytes of 32-bit integers, filled up with zeros, and their lengths."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            rows = np.zeros((len(batch), width), np.int32)
            rows[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
            lengths = np.sqrt((rows.astype(float) ** 2).sum(axis=1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([r.tobytes() for r in rows], pa.binary()), pa.array(lengths)], ["id", "vector", "length"])
    return run


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int32).reshape(len(column), width)


def _moments(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sums of products of all pairs of components over a task's vectors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = _matrix(batch.column(1), width).astype(float)
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.ravel())], ["cell", "value"])
    return run


def _turn(packed: DataFrame, width: int) -> tuple[np.ndarray, int]:
    """Rotation onto the right singular vectors of all vectors, and how many coordinates hold ``HELD``."""
    cells = packed.mapInArrow(_moments(width), "cell long, value double").groupBy("cell").agg(F.sum("value")).collect()
    square = np.zeros(width * width)
    for cell, value in cells:
        square[cell] = value
    axes, weights, _ = np.linalg.svd(square.reshape(width, width))
    held = np.cumsum(weights) >= HELD * weights.sum()
    return axes, int(np.argmax(held)) + 1


class _Queries:
    """A block of queries and the best ``k`` vectors that each has met so far."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, floors: np.ndarray, axes: np.ndarray, first: int, k: int):
        self.ids, self.rows, self.floors, self.k = ids, rows.astype(float), floors.copy(), k
        turned = self.rows @ axes
        self.head, self.lengths = turned[:, :first], np.linalg.norm(self.rows, axis=1)
        self.rest = np.linalg.norm(turned[:, first:], axis=1)
        self.best = np.zeros((0, 3), np.int64)  # place of the query, minus score, id

    def meet(self, ids: np.ndarray, rows: np.ndarray, head: np.ndarray, rest: np.ndarray, longest: float) -> None:
        live = np.flatnonzero(self.lengths * longest * (1 + 1e-9) >= self.floors)
        if not len(live):
            return
        bound = self.head[live] @ head.T + np.outer(self.rest[live], rest)
        slack = 1e-9 * self.lengths[live] * longest + 1e-6
        query, other = np.nonzero(bound + slack[:, None] >= self.floors[live][:, None])
        query = live[query]
        different = self.ids[query] != ids[other]
        query, other = query[different], other[different]
        scores = np.empty(len(query), np.int64)
        for a in range(0, len(query), 1 << 16):
            part = slice(a, a + (1 << 16))
            scores[part] = np.einsum("ij,ij->i", self.rows[query[part]].astype(np.int64), rows[other[part]].astype(np.int64))
        good = scores >= self.floors[query]
        found = np.concatenate([self.best, np.stack([query[good], -scores[good], ids[other[good]]], axis=1)])
        found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
        begins = np.searchsorted(found[:, 0], found[:, 0])
        place = np.arange(len(found)) - begins
        self.best = found[place < self.k]
        full = found[place == self.k - 1]
        self.floors[full[:, 0]] = np.maximum(self.floors[full[:, 0]], -full[:, 1])


def _search(queries, axes: np.ndarray, first: int, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Best ``k`` of a task's vectors for each query, if they reach the query's floor."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, rows, floors = queries.value
        blocks = [_Queries(ids[a:a + BLOCK_QUERIES], rows[a:a + BLOCK_QUERIES], floors[a:a + BLOCK_QUERIES], axes, first, k)
                  for a in range(0, len(ids), BLOCK_QUERIES)]
        for batch in batches:
            for a in range(0, len(batch), BLOCK_VECTORS):
                part = batch.slice(a, BLOCK_VECTORS)
                own = _matrix(part.column(1), len(axes))
                turned = own @ axes
                rest, longest = np.linalg.norm(turned[:, first:], axis=1), float(np.max(part.column(2).to_numpy()))
                for block in blocks:
                    block.meet(part.column(0).to_numpy(), own, turned[:, :first], rest, longest)
        for block in blocks:
            query, score, near = block.best.T
            yield pa.RecordBatch.from_arrays([pa.array(block.ids[query]), pa.array(near), pa.array(-score)],
                                             ["query_id", "id", "score"])
    return run


def _floors(longest: tuple[np.ndarray, np.ndarray], k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each query's ``k``-th best score among the ``longest`` vectors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, rows = longest
        for batch in batches:
            for a in range(0, len(batch), BLOCK_QUERIES):
                part = batch.slice(a, BLOCK_QUERIES)
                scores = _matrix(part.column(1), rows.shape[1]).astype(float) @ rows.T.astype(float)
                scores[part.column(0).to_numpy()[:, None] == ids] = -np.inf
                floor = np.partition(scores, -k, axis=1)[:, -k] if len(ids) >= k else np.full(len(part), -np.inf)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(floor)], ["id", "vector", "floor"])
    return run


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id", vector: str = "embedding",
                 scale: int = 256) -> DataFrame:
    """For each row that ``is_query`` selects, the ``k`` other rows with the highest inner products.

    Components count as whole numbers of 1/``scale``, rounded down, so that scores are exact.  Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id.  Vectors that are null or
    hold a null, non-finite or huge component (2**26 or more after scaling) take no part.  Shorter vectors are
    filled up with zeros.  Ids are integers; rows with the same id aren't compared with each other, and a query
    that is repeated is answered once.

    Queries are sent to the vectors in passes of a fixed size, so memory is bounded for any number of them.
    """
    spark = vectors.sparkSession
    whole = _whole_vectors(vectors, id_column, vector, scale)
    width = max(1, whole.agg(F.max(F.size("vector"))).first()[0] or 1)
    # Ties in length are broken by id, so that equal vectors spread over partitions.
    packed = materialize(whole.mapInArrow(_pack(width), _ROW).repartitionByRange(F.desc("length"), "id")
                         .sortWithinPartitions(F.desc("length"), "id"))
    axes, first = _turn(packed, width)
    longest = packed.orderBy(F.desc("length"), "id").limit(BLOCK_VECTORS).select("id", "vector").toArrow()
    head = (longest.column(0).to_numpy(), _matrix(longest.column(1), width))
    asked = vectors.where(is_query).select(F.col(id_column).cast("long").alias("id")).distinct()
    queries = materialize(packed.join(asked, "id").dropDuplicates(["id"]).select("id", "vector")
                          .mapInArrow(_floors(head, k), "id long, vector binary, floor double"))
    passes = -(-queries.count() // PASS_QUERIES)
    found = spark.createDataFrame([], _FOUND)
    for number in range(passes):
        block = queries.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == number).toArrow()
        sent = spark.sparkContext.broadcast(
            (block.column(0).to_numpy(), _matrix(block.column(1), width), block.column(2).to_numpy()))
        found = found.union(materialize(packed.mapInArrow(_search(sent, axes, first, k), _FOUND)))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias("vec_id"), "score"))
