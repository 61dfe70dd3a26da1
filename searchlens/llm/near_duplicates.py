"""Near-duplicate documents: MinHash signatures joined through posting lists, then exact links.

1.  Each document's set of word shingles gets a signature.  A coordinate of it
    holds the minima of ``ROWS`` hash functions; two sets of similarity s agree on
    it with probability s ** ROWS.
2.  Documents are posted under each pair of coordinate and value.  The members of a
    list are tied to its first document only, so a list of any length gives as
    many rows as it has members.  Tied documents form families, outside of which
    no two sets can be linked, but for a chance near one in ten million a link.
3.  Families are dealt out in small blocks, and every two blocks of a family meet in one
    task.  It counts on how many coordinates two signatures agree, skips pairs
    below ``LEAST_MATCHES``, and confirms the rest on the full sets.  A task
    reports just enough links to connect what belongs together.
4.  The connected components of these links are the groups of near duplicates.

Equal sets are reduced to one representative before step 2.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from searchlens.llm.common import cut, read_table, text_bytes
from searchlens.llm.components import connected_components

COORDINATES = 64
ROWS = 7
#: A pair is confirmed if its signatures agree on at least this many coordinates.
LEAST_MATCHES = 1
#: Aimed-at size of a block of a family: documents, and shingles in all.
BLOCK_DOCS = 96
BLOCK_SHINGLES = 200_000
#: Shingles hashed, or compared, at a time.
CHUNK = 60_000

MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def hash_functions() -> tuple[np.ndarray, np.ndarray]:
    """Parameters ``(x ^ flip) * odd`` of the signature's hash functions, the same everywhere."""
    steps = np.arange(1, 2 * COORDINATES * ROWS + 1, dtype=np.uint64) * MIX[0]
    steps = (steps ^ (steps >> np.uint64(31))) * MIX[1]
    flips, odds = ((steps >> np.uint64(32)).astype(np.uint32)).reshape(2, -1)
    return flips, odds | np.uint32(1)


def shingles(text: bytes, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``words`` words, A-Z in lower case.

    A text with fewer words is one shingle; one without words has none.
    """
    split = text.lower().split()
    if not split:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, split), np.uint64, len(split))
    width = min(words, len(split))
    found = np.full(len(hashes) - width + 1, np.uint64(width))
    for i in range(width):
        found = (found ^ hashes[i:len(hashes) - width + 1 + i]) * MIX[0]
        found ^= found >> np.uint64(32)
    return np.unique(found * MIX[1])


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One 64-bit value per coordinate and non-empty set."""
    flips, odds = hash_functions()
    starts = np.cumsum([0, *(len(s) for s in sets[:-1])])
    folded = np.concatenate(sets)
    folded = (folded ^ (folded >> np.uint64(32))).astype(np.uint32)
    values = np.zeros((len(sets), COORDINATES), np.uint64)
    for i in range(COORDINATES * ROWS):
        lowest = np.minimum.reduceat((folded ^ flips[i]) * odds[i], starts)
        column = values[:, i // ROWS]
        column ^= lowest
        column *= MIX[2]
        column ^= column >> np.uint64(29)
    return (values ^ np.arange(1, COORDINATES + 1, dtype=np.uint64)) * MIX[0]


def _describe(words: int):
    """Arrow step: texts to ``doc_id, n_shingles, high, low`` (a hash of the set) and ``signature``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column("doc_id"), batch.column("text")
            start = 0
            while start < len(texts):
                sets, size, end = [], 0, start
                while end < len(texts) and size < CHUNK:
                    sets.append(shingles(text_bytes(texts[end].as_py()), words))
                    size, end = size + len(sets[-1]), end + 1
                full = [s for s in sets if len(s)]
                found = iter(signatures(full).view(np.int64) if full else ())
                whole = np.frombuffer(b"".join(xxh3_128_digest(s.tobytes()) for s in sets), np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(start, end - start), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(whole[:, 0]), pa.array(whole[:, 1]),
                     pa.array([next(found) if len(s) else None for s in sets], pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "high", "low", "signature"])
                start = end

    return run


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Matrix of which sets overlap by at least ``percent`` of their union."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(every := np.concatenate(sets), kind="stable")
    every, owner = every[order], owner[order]
    again = np.append(False, every[1:] == every[:-1])
    shared = again | np.append(again[1:], False)  # shingles of one set alone add to no overlap
    column, owner = np.cumsum(~again)[shared], owner[shared]
    column = np.unique(column, return_inverse=True)[1]
    both = np.zeros((len(sets), len(sets)), np.float32)
    width = max(1, 4_000_000 // len(sets))
    for first in range(0, int(column.max(initial=-1)) + 1, width):
        a, b = np.searchsorted(column, [first, first + width])
        holds = np.zeros((len(sets), width), np.float32)
        holds[owner[a:b], column[a:b] - first] = 1
        both += holds @ holds.T
    return 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)


def spanning_links(links: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that connect just what ``links`` connects, one fewer than documents in each group."""
    waiting = np.ones(len(links), bool)
    for first in range(len(links)):
        if waiting[first]:
            waiting[first] = False
            open_ = [first]
            while open_:
                i = open_.pop()
                for j in np.flatnonzero(links[i] & waiting).tolist():
                    waiting[j] = False
                    open_.append(j)
                    yield i, j


def _confirm(percent: int):
    """Grouped Arrow step: the documents of two blocks of a family to links ``a, b``."""

    def run(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        values = table.column("signature").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        matches = sum((column[:, None] == column[None, :]).astype(np.int16) for column in values.T)
        close = matches >= LEAST_MATCHES
        np.fill_diagonal(close, False)
        own = np.flatnonzero(close.any(axis=1))
        if not len(own):
            found = []
        else:
            sets = [np.frombuffer(x.as_py(), np.uint64) for x in table.column("shingles").take(pa.array(own))]
            found = [(ids[own[i]], ids[own[j]]) for i, j in spanning_links(
                linked(sets, percent) & close[np.ix_(own, own)])]
        return pa.table([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    return run


def _shingle_bytes(words: int):
    @F.arrow_udf("binary")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([shingles(text_bytes(t.as_py()), words).tobytes() for t in texts], pa.binary())

    return run


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Two documents are linked if their sets of ``words``-word shingles overlap by
    at least ``percent`` of the union.  ``component_id`` is the smallest id
    reachable over links, and the document of that id is ``kept``.  Texts without
    words link with nothing.  Rows without an id are compared with nothing, get
    no component and are kept; rows that repeat an id are one document with the
    links of all their texts.
    """
    described = cut(docs.select("doc_id", "text").mapInArrow(
        _describe(words), "doc_id long, n_shingles long, high long, low long, signature array<long>"))
    whole = ["n_shingles", "high", "low"]
    filled = described.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    firsts = cut(filled.groupBy(*whole).agg(F.min("doc_id").alias("first")))

    unique = filled.join(firsts.select(F.col("first").alias("doc_id"), *whole), ["doc_id", *whole], "left_semi")
    posts = unique.select("doc_id", F.explode("signature").alias("value"))
    lists = posts.groupBy("value").agg(F.min("doc_id").alias("head"), F.max("doc_id").alias("last")).where(
        F.col("head") != F.col("last")).drop("last")
    ties = posts.join(lists, "value").where(F.col("doc_id") != F.col("head")).select(
        F.col("head").alias("a"), F.col("doc_id").alias("b")).distinct()
    families = connected_components(ties)

    members = cut(unique.join(families.withColumnRenamed("id", "doc_id"), "doc_id").select(
        "doc_id", "n_shingles", "signature", F.col("component").alias("family")))
    blocks = members.groupBy("family").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_DOCS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("n_blocks"))
    block = F.pmod(F.xxhash64("doc_id"), F.col("n_blocks")).cast("int")
    texts = docs.select("doc_id", "text").join(members, "doc_id").withColumn(
        "shingles", _shingle_bytes(words)("text")).drop("text", "n_shingles")
    meetings = texts.join(blocks, "family").withColumn("block", block).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))).select(
        "doc_id", "signature", "shingles", "family",
        F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"))
    links = meetings.groupBy("family", "one", "two").applyInArrow(_confirm(percent), "a long, b long")

    # Equal sets under different ids, and one id with several sets, are links as well.
    copies = filled.join(firsts, whole).where(F.col("doc_id") != F.col("first")).select(
        F.col("first").alias("a"), F.col("doc_id").alias("b"))
    groups = connected_components(cut(links.union(copies)))
    group = F.coalesce("component", "doc_id")
    return described.join(groups, F.col("doc_id") == F.col("id"), "left").select(
        "doc_id", "n_shingles", group.alias("component_id"),
        F.coalesce(F.col("doc_id") == group, F.lit(True)).alias("kept"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of two-word shingles overlap by 80% or more."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words=2)
