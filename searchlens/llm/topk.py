"""Exact top-k search by inner product, with block bounds.

Vectors lie in blocks of neighbouring ids.  The largest and smallest value of
each component in a block bound every score a query can reach there.  A query
visits blocks by falling bound and stops when the next bound is below its k-th
best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from searchlens.llm.common import cut, read_table

#: Vectors of a block, blocks that travel together, and queries searched at a time.
BLOCK = 512
SEGMENT = 8 * BLOCK
QUERIES = 256
#: Parts into which the vectors are dealt at least, where there are that many segments, and most segments of a part.
LEAST_PARTS = 32
PART_SEGMENTS = 16
#: Sums of products stay exact in double precision below this magnitude.
EXACT = 2.0 ** 53


def _pack(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """Rows ``dim, ids, data``: up to ``size`` neighbouring vectors of one length, as whole numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lists = batch.column("vec_id").to_numpy(), batch.column("embedding")
            lengths = lists.value_lengths().to_numpy()
            rows = []
            for dim in np.unique(lengths):
                own = np.flatnonzero(lengths == dim)
                flat = lists.take(pa.array(own)).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
                data = np.floor(flat.reshape(len(own), dim) * scale)
                rows += [(int(dim), ids[own[i:i + size]].tobytes(), data[i:i + size].tobytes())
                         for i in range(0, len(own), size)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(
                    zip(*rows), (pa.int32(), pa.binary(), pa.binary()))], ["dim", "ids", "data"])

    ranges = vectors.repartitionByRange("vec_id").sortWithinPartitions("vec_id")
    return ranges.mapInArrow(run, "dim int, ids binary, data binary")


def products(queries: np.ndarray, block: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors; beyond 64 bits they stop at the largest number."""
    largest = np.abs(queries).max(initial=0) * np.abs(block).max(initial=0) * max(1, block.shape[1])
    if largest < EXACT:
        return (queries @ block.T).astype(np.int64)
    whole = lambda x: np.array([[int(v) for v in row] for row in x.tolist()], object).reshape(x.shape)
    found = whole(queries) @ whole(block).T
    return np.clip(found, -2 ** 63, 2 ** 63 - 1).astype(np.int64)


def search_segment(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, data: np.ndarray,
                   k: int) -> list[tuple[int, int, int]]:
    """``(query id, id, score)`` of each query's best ``k`` in the segment, its own row left out."""
    starts = range(0, len(ids), BLOCK)
    high = np.array([data[i:i + BLOCK].max(axis=0) for i in starts])
    low = np.array([data[i:i + BLOCK].min(axis=0) for i in starts])
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    bounds *= 1 + 1e-12 * np.sign(bounds)  # rounding of huge sums must not hide a block
    order = np.argsort(-bounds, axis=1, kind="stable")
    best: list[list[tuple[int, int]]] = [[] for _ in query_ids]  # (-score, id), best first
    open_ = np.arange(len(query_ids))
    for step in range(order.shape[1]):
        # Equal scores go to the smaller id, so a bound that equals the k-th score still counts.
        open_ = np.array([q for q in open_ if len(best[q]) < k or bounds[q, order[q, step]] >= -best[q][-1][0]], int)
        for block in np.unique(order[open_, step]):
            own = open_[order[open_, step] == block]
            rows = slice(starts[block], starts[block] + BLOCK)
            scores = products(queries[own], data[rows])
            for q, row in zip(own, scores):
                others = ids[rows] != query_ids[q]
                row, near = row[others], ids[rows][others]
                least = -best[q][-1][0] if len(best[q]) == k else np.iinfo(np.int64).min
                if len(row) > k:
                    least = max(least, np.partition(row, len(row) - k)[len(row) - k])
                hits = np.flatnonzero(row >= least)
                hits = hits[np.lexsort((near[hits], -row[hits]))[:k]]
                best[q] = sorted([*best[q], *zip((-row[hits]).tolist(), near[hits].tolist())])[:k]
    return [(int(query_ids[q]), i, -score) for q, found in enumerate(best) for score, i in found]


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*(batch.column(name) for name in ("dim", "query_ids", "query_data", "ids", "data"))):
                dim, query_ids, queries, ids, data = (x.as_py() for x in row)
                ids_of = lambda x: np.frombuffer(x, np.int64)
                found = search_segment(
                    ids_of(query_ids), np.frombuffer(queries).reshape(-1, dim) if dim else np.zeros(
                        (len(query_ids) // 8, 0)), ids_of(ids), np.frombuffer(data).reshape(-1, dim) if dim else
                    np.zeros((len(ids) // 8, 0)), k)
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x, pa.int64()) for x in zip(*found)], ["query_id", "vec_id", "score"])

    return run


def top_k(vectors: DataFrame, is_query, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` highest inner products of each query with all other vectors.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition on
    its rows.  Components count as ``floor(scale * x)``.  Equal scores go to the
    smaller id.  Vectors that are null, lack an id or hold a null or non-finite
    component take no part; vectors of different lengths don't meet.  Of rows
    that repeat an id each is a candidate, though none for its own id; as
    queries they share one answer.
    """
    value = F.col("embedding")
    finite = F.forall(value, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    usable = vectors.where(F.col("vec_id").isNotNull() & value.isNotNull() & finite)
    asked = _pack(usable.where(is_query).select("vec_id", "embedding").dropDuplicates(["vec_id"]), QUERIES, scale).select(
        "dim", F.col("ids").alias("query_ids"), F.col("data").alias("query_data"))
    # Every segment meets every block of queries.  The parts that deal these meetings out grow with the table.
    segments = cut(_pack(usable.select("vec_id", "embedding"), SEGMENT, scale))
    n_segments = segments.count()
    parts = max(min(LEAST_PARTS, n_segments), -(-n_segments // PART_SEGMENTS), 1)
    dealt = asked.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    pairs = segments.withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(parts)).cast("int")).join(dealt, ["dim", "part"])
    found = pairs.select("dim", "query_ids", "query_data", "ids", "data").mapInArrow(
        _search(k), "query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (found.withColumn("rank", place).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str, every: int = 50, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each vector whose id is divisible by ``every``."""
    return top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % every == 0, k)
