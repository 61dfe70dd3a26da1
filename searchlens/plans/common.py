"""Helpers shared by the jobs: storing results under the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from searchlens.session import new_output_path


def store(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder for job ``name``; return it read back.

    The folder lies under the shared checkpoint folder and is never reused,
    so a rerun cannot mix its files with an earlier run's.
    """
    path = new_output_path(df.sparkSession, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)
