"""Importance resampling: draw the documents whose words look most like a target collection.

Hashed word n-grams are counted over all documents and over the target texts.  A
bucket gains as much as it is likelier in the target, and a document weighs the
gains of its n-grams.  Random (Gumbel) noise on the weights turns the highest scores
into a draw without replacement by importance.

Texts are read in batches: joined with a separator, one regular expression finds
the words of all of them, and the places of the separators tell which word belongs to
which text, so that n-grams across two texts can be left out.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import repeat
from operator import add
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.llm.common import cut, read_table

#: Letters A-Z become lower case; ASCII characters that belong to no word become spaces.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
SEPARATOR = b"\n"
WORDS = re.compile(rb"[^ \n]+|\n")
#: Bytes of text read at a time.
BATCH = 2_000_000


class Ngrams:
    """The hashed n-grams of a batch of texts: ``bucket`` and ``owner`` (number of the text) of each."""

    def __init__(self, texts: list[bytes | None], longest: int, buckets: int):
        found = WORDS.findall(SEPARATOR.join([(text or b"").translate(FOLD) for text in texts]))
        ends = np.flatnonzero(np.fromiter(map(SEPARATOR.__eq__, found), bool, len(found)))
        owner = np.searchsorted(ends, np.arange(len(found)))
        is_word = np.ones(len(found), bool)
        is_word[ends] = False
        self.n_words = np.bincount(owner[is_word], minlength=len(texts))
        hashes = list(map(crc32, found))
        every, owners = [np.array(hashes, np.int64)[is_word]], [owner[is_word]]
        following = list(map(add, repeat(b" "), found)) if longest > 1 else []
        for n in range(1, longest):
            # One word more: the checksum of what came before goes on over a space and the next word.
            hashes = list(map(crc32, following[n:], hashes))
            whole = owner[n:] == owner[:-n]  # a separator counts as the last place of the text before it
            whole &= is_word[n:]
            every.append(np.array(hashes, np.int64)[whole])
            owners.append(owner[n:][whole])
        self.bucket, self.owner = np.concatenate(every) % buckets, np.concatenate(owners)


def _batches(texts: pa.Array) -> Iterator[tuple[int, list[bytes | None]]]:
    """The texts as bytes, some megabytes at a time, each part with the place of its first text."""
    part: list[bytes | None] = []
    first = size = 0
    for value in texts.cast(pa.large_binary()):
        part.append(value.as_py())
        size += len(part[-1] or b"")
        if size >= BATCH:
            yield first, part
            first, part, size = first + len(part), [], 0
    if part:
        yield first, part


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many n-grams of the column ``text`` fall into each bucket.

    Each task sums up its own share first; the driver receives ``buckets`` numbers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, part in _batches(batch.column("text")):
                total += np.bincount(Ngrams(part, longest, buckets).bucket, minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[row[0]] = row[1]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in target and source, rounded down."""
    buckets, all_source, all_target = len(source), int(source.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log(float((t + 1) * (all_source + buckets)) / float((s + 1) * (all_target + buckets))))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def noise(seed: int, id_column: str = "doc_id") -> Column:
    """Thousandths of standard Gumbel noise, drawn from the id, so that every run draws alike."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / F.lit(4294967296.0))))


def importance_ranks(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 2, buckets: int = 10_000,
                     least_words: int = 20, seed: int = 2024) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score, rank`` for every row of ``docs``.

    ``rank`` numbers the drawn documents from 1 by falling score, equal scores by
    rising id; it is null for all others.  ``percent`` of the documents with at
    least ``least_words`` words are drawn, rounded down.  Features are the runs
    of 1 to ``longest`` words of ``text``.

    Null and empty texts have no features, weigh 0 and are not drawn as long as
    ``least_words`` is above 0.  Each row is judged by itself, also where ids
    repeat; null ids share one noise and come first among equals.  Other columns of
    ``docs`` and ``target`` are ignored.  ``docs`` is read twice, so it should be stored.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in _batches(batch.column("text")):
                found, n = Ngrams(part, longest, buckets), len(part)
                # Sums of whole numbers stay exact in double precision.
                weight = np.bincount(found.owner, shared.value[found.bucket], n).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, n), pa.array(found.n_words.astype(np.int64)),
                     pa.array(np.bincount(found.owner, minlength=n).astype(np.int64)), pa.array(weight)],
                    ["doc_id", "n_words", "n_features", "weight"])

    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_words long, n_features long, weight long").withColumn(
        "score", F.col("weight") + noise(seed)).withColumn("eligible", F.col("n_words") >= least_words)
    # In ranges of the final order, a row's place is its place in its range plus the sizes of the ranges before.
    order = [F.desc("eligible"), F.desc("score"), F.asc("doc_id"), F.asc("n_features"), F.asc("n_words")]
    placed = cut(cut(scored).repartitionByRange(*order).sortWithinPartitions(*order)
                 .withColumn("at", F.monotonically_increasing_id()))
    part, within = F.shiftright("at", 33), F.col("at").bitwiseAND((1 << 33) - 1)
    sizes = sorted(tuple(row) for row in placed.groupBy(part.alias("part")).agg(
        F.count("*"), F.count_if("eligible")).collect())  # one row for each range
    drawn = sum(row[2] for row in sizes) * percent // 100
    offset, before = F.lit(None).cast("long"), 0
    starts = {}
    for number, size, _ in sizes:
        if before < drawn:
            starts[number] = before
        before += size
    if starts:
        offset = F.create_map(*(F.lit(x).cast("long") for pair in starts.items() for x in pair))[part]
    rank = offset + within + 1
    return placed.select("doc_id", "n_words", "n_features", "weight", "score",
                         F.when(rank <= drawn, rank).alias("rank"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its likeness to the benchmark texts, and its rank if it is among the tenth drawn."""
    return importance_ranks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"),
                            longest=1)
