"""Graph jobs over clicks: query clusters and a random-walk URL rank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searchlens.operators import graph as ops
from searchlens.sources.tables import search_log


def query_clusters_by_shared_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queries grouped into clusters linked by the URLs they led users to click."""
    return ops.query_clusters(search_log(spark, data_dir))


def url_rank_by_coclick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicked URLs scored by PageRank over users' click-to-click transitions."""
    return ops.url_rank(search_log(spark, data_dir))
