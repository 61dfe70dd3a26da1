"""Approximate aggregates with bounded error, and heavy hitters.

Distinct users are estimated with HyperLogLog sketches (``hll_sketch_agg``).
A sketch is built per group on the map side and merged after the shuffle, so
a group's cost no longer grows with its number of distinct values: at most
``2^lg_k`` registers per group, and small groups stay in a compact exact
list of hashed values.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.functions.text import date_part
from searchlens.operators.keywords import keyword_counts
from searchlens.operators.logs import clicks
from searchlens.session import shared_dir
from searchlens.sources.tables import LOG_COLUMNS

# Sketch precision (log2 of registers).  Relative standard error is about
# 1.04 / sqrt(2^lg_k): 0.4% at 16, 0.8% at 14.
DAILY_USERS_LG_K = 16
URL_USERS_LG_K = 14


def approx_distinct(column: str, lg_k: int):
    """Estimated number of distinct values of ``column`` (a bigint)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k))


def approx_daily_active_users(log: DataFrame, lg_k: int = DAILY_USERS_LG_K) -> DataFrame:
    """Estimated distinct users per date of timed rows."""
    return (log.where(F.col("query_time").isNotNull())
               .groupBy(date_part("query_time").alias("search_date"))
               .agg(approx_distinct("anon_id", lg_k).alias("users")))


def approx_popular_urls(log: DataFrame, min_users: int = 10,
                        lg_k: int = URL_USERS_LG_K) -> DataFrame:
    """URLs whose estimated number of distinct clicking users is at least ``min_users``.

    A sketch of few values keeps a list of their hashes, so counts near a
    small threshold are exact in practice.
    """
    return (clicks(log).groupBy("click_url")
                       .agg(approx_distinct("anon_id", lg_k).alias("users"))
                       .where(F.col("users") >= min_users))


def heavy_hitter_keywords(log: DataFrame, stopwords: DataFrame, share: float = 0.001) -> DataFrame:
    """Non-stop query words whose share of all occurrences exceeds ``share``, with exact counts."""
    shared_dir(log.sparkSession)
    counts = keyword_counts(log, stopwords).select("keyword", "occurrences").checkpoint()
    total = counts.agg(F.sum("occurrences")).first()[0] or 0
    return counts.where(F.col("occurrences") > F.lit(share) * total)


def daily_url_users(log: DataFrame, lg_k: int = URL_USERS_LG_K) -> DataFrame:
    """One small summary per date and clicked URL: exact clicks and a sketch of their users."""
    complete = [F.col(c).isNotNull() for c in LOG_COLUMNS]
    return (log.where(reduce(and_, complete)).groupBy(date_part("query_time").alias("click_date"), "click_url")
               .agg(F.count(F.lit(1)).alias("clicks"), F.hll_sketch_agg("anon_id", lg_k).alias("users")))


def url_users_by_period(daily: DataFrame, periods: tuple[str, ...] = ("week", "month")) -> DataFrame:
    """Clicks and estimated users per URL and calendar period, from daily summaries.

    Sketches of several days merge into one that counts a returning user once.
    """
    start = F.explode(F.array(*(F.struct(F.lit(p).alias("period"), F.trunc("click_date", p).alias("period_start"))
                                for p in periods))).alias("of")
    return (daily.select("*", start).groupBy("of.period", "of.period_start", "click_url")
                 .agg(F.sum("clicks").alias("clicks"), F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users")))
