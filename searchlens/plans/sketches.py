"""Approximate jobs: sketch-based distinct counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searchlens.operators import sketches as ops
from searchlens.plans.common import store
from searchlens.sources.tables import search_log


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per day (relative error well under 2%)."""
    return ops.approx_daily_active_users(search_log(spark, data_dir))


def approx_popular_urls(spark: SparkSession, data_dir: str, min_users: int = 10) -> DataFrame:
    """URLs clicked by at least ``min_users`` users, with estimated user counts."""
    return ops.approx_popular_urls(search_log(spark, data_dir), min_users)


def url_users_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks and users of each URL per week and month, from stored daily summaries instead of the log."""
    return ops.url_users_by_period(store(ops.daily_url_users(search_log(spark, data_dir)), "daily_url_users"))
