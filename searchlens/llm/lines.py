"""Removing lines that many documents share, with levelled sorted runs of line hashes.

Documents are taken in batches, newest ids first.  A run is a sorted table of the
hashes of all lines one batch saw for the first time.  Each batch is joined with the
runs so far: lines they lack are new, stay with this batch's newest document and form
its own run; lines they hold are repeats.  Whenever a level has gathered ``FAN_IN``
runs, they are merged into one of the next level, so a batch meets few runs however
many came before.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_128_digest

from searchlens.llm.common import cut, read_table, text_bytes

WHITE = b" \t\n\x0b\x0c\r"
BATCHES = 4
FAN_IN = 2
KEY = ["high", "low"]


def line_hashes(text: bytes, least: int) -> list[bytes | None]:
    """A 128-bit hash of each line's key; ``None`` for keys under ``least`` characters.

    The key is the line without white space at its ends, A-Z in lower case.
    """
    found = []
    for line in text.split(b"\n"):
        key = line.strip(WHITE).lower()
        short = len(key) < least or not key.isascii() and len(key.decode("utf-8", "surrogatepass")) < least
        found.append(None if short else xxh3_128_digest(key))
    return found


def _distinct_lines(docs: DataFrame, least: int) -> DataFrame:
    """One row ``doc_id, high, low`` for each distinct line key of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column("doc_id").to_numpy(zero_copy_only=False), batch.column("text")
            for start in range(0, len(ids), 1000):
                found = [set(line_hashes(text_bytes(t.as_py()), least)) - {None} for t in texts.slice(start, 1000)]
                hashes = np.frombuffer(b"".join(h for of_text in found for h in of_text), np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(ids[start:start + 1000], list(map(len, found))), pa.int64()),
                     pa.array(hashes[:, 0]), pa.array(hashes[:, 1])], ["doc_id", *KEY])

    return docs.select("doc_id", "text").where("doc_id is not null").mapInArrow(
        run, "doc_id long, high long, low long")


class LineRuns:
    """The runs, by level.  Each is a sorted, checkpointed table ``high, low, keeper`` of distinct lines."""

    def __init__(self):
        self.levels: list[list[DataFrame]] = []

    def all(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def unseen(self, keys: DataFrame) -> DataFrame:
        """Those of ``keys`` that no run holds: a merge anti-join with each run."""
        return reduce(lambda left, run: left.join(run.hint("merge"), KEY, "left_anti"), self.all(), keys)

    def add(self, keys: DataFrame, level: int = 0) -> None:
        """Keep ``keys`` (in no run so far) as a new run, and merge its level if that is full."""
        if len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(cut(keys.select(*KEY, "keeper").sortWithinPartitions(*KEY)))
        if len(self.levels[level]) == FAN_IN:
            merged = reduce(DataFrame.union, self.levels[level])
            self.levels[level] = []
            self.add(merged.repartition(*KEY), level + 1)


def _shared_lines(lines: DataFrame, edges: list[int], least_docs: int) -> DataFrame:
    """Lines of at least ``least_docs`` documents: ``high, low`` and ``keeper``, the largest id holding it.

    ``edges`` are the ids, largest first, at which a new batch begins.
    """
    runs, counted = LineRuns(), []
    for below, from_ in zip([None, *edges], [*edges, None]):
        batch = lines
        if below is not None:
            batch = batch.where(F.col("doc_id") < below)
        if from_ is not None:
            batch = batch.where(F.col("doc_id") >= from_)
        keys = cut(batch.groupBy(*KEY).agg(F.max("doc_id").alias("keeper"), F.count("*").alias("n_docs")))
        runs.add(runs.unseen(keys))
        counted.append(keys)
    totals = reduce(DataFrame.union, counted).groupBy(*KEY).agg(F.sum("n_docs").alias("n_docs"))
    # Ids only fall from batch to batch, so the batch that saw a line first also holds its keeper.
    return reduce(DataFrame.union, runs.all()).join(totals.where(F.col("n_docs") >= least_docs), KEY)


def _remover(least: int):
    """A column function ``(text, hashes to drop)`` giving ``kept_text, n_lines, n_dropped``."""

    @F.arrow_udf(T.StructType([T.StructField("kept_text", T.StringType()), T.StructField("n_lines", T.LongType()),
                               T.StructField("n_dropped", T.LongType())]))
    def run(texts: pa.Array, drops: pa.Array) -> pa.Array:
        kept, n_lines, n_dropped = [], [], []
        for value, drop in zip(texts, drops):
            text = text_bytes(value.as_py())
            n_lines.append(text.count(b"\n") + 1)
            if drop.is_valid:
                pairs = np.stack([drop.values.field(name).to_numpy() for name in KEY], axis=1).tobytes()
                gone = {pairs[i:i + 16] for i in range(0, len(pairs), 16)}
                lines = [line for line, key in zip(text.split(b"\n"), line_hashes(text, least)) if key not in gone]
                n_dropped.append(n_lines[-1] - len(lines))
                text = b"\n".join(lines)
            else:
                n_dropped.append(0)
            kept.append(text.decode("utf-8", "surrogatepass"))
        return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(n_lines, pa.int64()),
                                           pa.array(n_dropped, pa.int64())], ["kept_text", "n_lines", "n_dropped"])

    return run


def drop_shared_lines(docs: DataFrame, result: str = "lines", least_docs: int = 5, least_length: int = 40,
                      batches: int = BATCHES) -> DataFrame:
    """``docs`` with a struct column ``kept_text, n_lines, n_dropped``, without the lines that documents share.

    A line counts by its key: white space stripped at both ends, A-Z in lower
    case.  Keys of at least ``least_length`` characters that at least
    ``least_docs`` documents hold lose all their lines except in the document
    with the largest id.  A null or empty text is one empty line.  Rows without
    an id keep every line and don't count; rows that repeat an id count each
    and are treated alike.  A column named like ``result`` is replaced.
    """
    lines = cut(_distinct_lines(docs, least_length))
    bounds = docs.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.01) if batches > 1 else []
    shared = _shared_lines(lines, sorted(set(map(int, bounds)), reverse=True), least_docs)
    drops = (lines.join(shared, KEY).where(F.col("doc_id") != F.col("keeper"))
             .groupBy(F.col("doc_id").alias("of_doc")).agg(F.collect_set(F.struct(*KEY)).alias("drop_hashes")))
    joined = docs.drop(result).alias("d").join(drops.alias("x"), F.col("d.doc_id") == F.col("x.of_doc"), "left")
    return joined.select("d.*", _remover(least_length)(F.col("d.text"), F.col("x.drop_hashes")).alias(result))


def documents_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document, how many went because five or more documents share them, and a digest of the rest."""
    docs = drop_shared_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "lines.n_lines", "lines.n_dropped",
                       F.sha2("lines.kept_text", 256).alias("kept_sha256"))
