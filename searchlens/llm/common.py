"""Shared pieces of the corpus operators: table reading, checkpoints, word bytes."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from searchlens.session import shared_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def cut(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` in the shared folder, so that later steps read it instead of redoing it."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def share(spark: SparkSession, *parts: Any) -> Broadcast:
    """Broadcast ``parts``, small files read on the driver, for use with ``built``."""
    return spark.sparkContext.broadcast({"parts": parts})


def built(shared: Broadcast, make: Callable[..., Any]) -> Any:
    """``make(*parts)``, made once in each worker process and kept with the broadcast value between tasks."""
    held = shared.value
    if "made" not in held:
        held["made"] = make(*held["parts"])
    return held["made"]


def text_bytes(text: str | None) -> bytes:
    """UTF-8 bytes of a text; none for null.

    ``bytes.split()`` and ``bytes.lower()`` treat exactly the six ASCII white-space
    characters and the letters A-Z, which is how this package defines words.
    """
    return (text or "").encode("utf-8", "surrogatepass")
