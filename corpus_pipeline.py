"""Prepare a corpus for training: filter, deduplicate, mix and encode ``documents``.

Each stage takes what the one before kept, as ``(spark, docs, data_dir)``, and
its result is stored as Parquet before the next begins.  All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.llm.bpe import Codec
from searchlens.llm.common import read_table
from searchlens.llm.lines import drop_shared_lines
from searchlens.llm.mixing import mixed_copies
from searchlens.llm.near_duplicates import near_duplicates
from searchlens.llm.quality import judge_quality
from searchlens.plans.common import store


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return judge_quality(docs, "quality_verdict").where("quality_verdict.kept").select(*docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that five or more of them share."""
    text = F.col("line_result.kept_text")
    changed = F.col("line_result.n_dropped") > 0
    return drop_shared_lines(docs, "line_result").select(*(
        F.when(changed, text).otherwise(F.col("text")).alias("text") if name == "text" else
        F.when(changed, F.length(text).cast("long")).otherwise(F.col("n_chars")).alias("n_chars")
        if name == "n_chars" else F.col(name) for name in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    copies = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Whole documents of each source up to its share; those of small sources with large shares repeat."""
    return mixed_copies(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with their number, ready to be packed into sequences."""
    codec = Codec(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return codec.encode(docs.select("doc_id", "source", "lang", "text")).select(
        "doc_id", "source", "lang", F.size("tokens").cast("long").alias("n_tokens"), "tokens")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", keep_good),
    ("line_dedup", drop_lines),
    ("near_dedup", drop_near_duplicates),
    ("source_mix", mix),
    ("bpe_encode", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each stored in the shared folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
