"""Search-log aggregates: volume, outcomes, clicks, users and queries.

All are single-pass group-bys.  Counts and min/max are partially aggregated
before the shuffle; exact distinct counts are planned by Spark as a
two-level aggregation (first on ``(key, value)``, then on ``key``), which
spreads a hot key such as a robot account over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchlens.functions.text import (
    date_part,
    hour_start,
    normalised_query,
    query_words,
    url_host,
)
from searchlens.session import shared_dir
from searchlens.sources.tables import LOG_COLUMNS

SUCCESSFUL = "successful"
UNSUCCESSFUL = "unsuccessful"


def _rows() -> Column:
    return F.count(F.lit(1))


def share_of_total(value: str) -> Column:
    """``100 * value / sum(value)`` over the whole (small) result, as a double.

    Used only on results with a bounded number of rows (outcomes, hours,
    ranks, buckets), where a single-partition window is cheap.
    """
    return F.try_divide(F.lit(100.0) * F.col(value), F.sum(value).over(Window.partitionBy()))


def with_search_date(log: DataFrame) -> DataFrame:
    """Add ``search_date``: the date part of ``query_time``, no time-zone shift."""
    return log.withColumn("search_date", date_part("query_time"))


def is_successful() -> Column:
    """A search is successful when it has a clicked rank or a clicked URL."""
    return F.col("item_rank").isNotNull() | F.col("click_url").isNotNull()


def with_outcome(log: DataFrame) -> DataFrame:
    """Add ``outcome``: ``successful`` or ``unsuccessful``."""
    return log.withColumn("outcome", F.when(is_successful(), SUCCESSFUL).otherwise(UNSUCCESSFUL))


def clicks(log: DataFrame) -> DataFrame:
    """Click rows (all five columns present), projected to ``click_url, anon_id``."""
    return log.dropna(subset=LOG_COLUMNS).select("click_url", "anon_id")


def searches_per_day(log: DataFrame) -> DataFrame:
    """Rows per date of ``query_time``; rows without a time form a NULL date."""
    return (log.groupBy(date_part("query_time").alias("search_date"))
               .agg(_rows().alias("searches")))


def search_outcomes(log: DataFrame) -> DataFrame:
    """Count and percentage of successful and unsuccessful rows."""
    counts = with_outcome(log).groupBy("outcome").agg(_rows().alias("searches"))
    return counts.select("outcome", "searches", share_of_total("searches").alias("pct"))


def daily_outcome_shares(log: DataFrame) -> DataFrame:
    """Per day: rows, successful rows and the success percentage."""
    return (log.groupBy(date_part("query_time").alias("search_date"))
               .agg(_rows().alias("searches"),
                    F.count(F.when(is_successful(), 1)).alias("successful"))
               .withColumn("success_pct",
                           F.try_divide(F.lit(100.0) * F.col("successful"), F.col("searches"))))


def popular_urls(log: DataFrame, min_users: int = 10) -> DataFrame:
    """Clicked URLs with at least ``min_users`` distinct users (exact)."""
    return (clicks(log).groupBy("click_url")
            .agg(F.count_distinct("anon_id").alias("users"))
            .where(F.col("users") >= min_users))


def click_rank_distribution(log: DataFrame) -> DataFrame:
    """Rows per clicked rank, rows that also have a URL, and the share of all ranked rows."""
    counts = (log.where(F.col("item_rank").isNotNull())
                 .groupBy("item_rank")
                 .agg(_rows().alias("clicks"), F.count("click_url").alias("with_url")))
    return counts.withColumn("pct", share_of_total("clicks"))


def hourly_search_profile(log: DataFrame) -> DataFrame:
    """Rows and distinct users per hour of day, with each hour's share of rows."""
    counts = (log.where(F.col("query_time").isNotNull())
                 .groupBy(F.hour("query_time").alias("hour"))
                 .agg(_rows().alias("searches"), F.count_distinct("anon_id").alias("users")))
    return counts.withColumn("pct", share_of_total("searches"))


def daily_active_users(log: DataFrame) -> DataFrame:
    """Per day: distinct users, rows and distinct query strings (exact)."""
    return (log.where(F.col("query_time").isNotNull())
               .groupBy(date_part("query_time").alias("search_date"))
               .agg(F.count_distinct("anon_id").alias("users"), _rows().alias("searches"),
                    F.count_distinct("query").alias("queries")))


def query_word_count() -> Column:
    """Number of words of ``query``; 0 for a null or blank query."""
    return F.coalesce(F.size(query_words("query")), F.lit(0)).cast("int")


def query_length_distribution(log: DataFrame) -> DataFrame:
    """Rows, distinct queries and click rows per number of query words."""
    return (log.groupBy(F.when(F.col("query").isNull(), F.lit(0))
                         .otherwise(query_word_count()).alias("words"))
               .agg(_rows().alias("searches"), F.count_distinct("query").alias("distinct_queries"),
                    F.count("click_url").alias("click_rows")))


def duplicate_rows(log: DataFrame) -> DataFrame:
    """Rows that occur at least twice, with their number of copies (NULLs equal)."""
    return (log.groupBy(*LOG_COLUMNS).agg(_rows().alias("copies"))
               .where(F.col("copies") >= 2))


def dedupe(log: DataFrame) -> DataFrame:
    """One copy of each distinct row (all five columns, NULLs equal)."""
    return log.select(*LOG_COLUMNS).distinct()


def url_click_stats(log: DataFrame) -> DataFrame:
    """Per clicked URL: rows, distinct users, distinct queries, first and last click."""
    return (log.where(F.col("click_url").isNotNull())
               .groupBy("click_url")
               .agg(_rows().alias("clicks"), F.count_distinct("anon_id").alias("users"),
                    F.count_distinct("query").alias("queries"),
                    F.min("query_time").alias("first_click"),
                    F.max("query_time").alias("last_click")))


def host_popularity(log: DataFrame) -> DataFrame:
    """Distinct users, clicks and URL spellings per web host.

    Clicks are counted per URL and user first, so that hosts are worked out, and users
    and URLs told apart, on far fewer rows.
    """
    return (log.where(F.col("click_url").isNotNull())
               .groupBy("click_url", "anon_id").agg(_rows().alias("clicks"))
               .withColumn("host", url_host("click_url"))
               .where(F.col("host") != "")
               .groupBy("host")
               .agg(F.count_distinct("anon_id").alias("users"), F.sum("clicks").alias("clicks"),
                    F.count_distinct("click_url").alias("urls")))


def host_daily_clicks(log: DataFrame) -> DataFrame:
    """Clicks and distinct users per web host and day; clicks without a time form a NULL date."""
    return (log.where(F.col("click_url").isNotNull())
               .select(url_host("click_url").alias("host"), date_part("query_time").alias("click_date"), "anon_id")
               .where(F.col("host") != "")
               .groupBy("host", "click_date")
               .agg(_rows().alias("clicks"), F.count_distinct("anon_id").alias("users")))


def query_url_click_pairs(log: DataFrame) -> DataFrame:
    """Per (query, clicked URL): rows, distinct users and mean clicked rank."""
    return (log.where(F.col("query").isNotNull() & F.col("click_url").isNotNull())
               .groupBy("query", "click_url")
               .agg(_rows().alias("clicks"), F.count_distinct("anon_id").alias("users"),
                    F.avg("item_rank").alias("mean_rank")))


def user_activity_summary(log: DataFrame) -> DataFrame:
    """One activity profile per user.

    ``searches`` counts distinct ``(query, query_time)`` pairs, NULLs equal,
    by counting distinct structs (a struct with NULL fields is itself not NULL).
    """
    return (log.groupBy("anon_id")
               .agg(_rows().alias("log_rows"),
                    F.count_distinct(F.struct("query", "query_time")).alias("searches"),
                    F.count("click_url").alias("clicks"),
                    F.count_distinct("query").alias("distinct_queries"),
                    F.min("query_time").alias("first_time"),
                    F.max("query_time").alias("last_time"),
                    F.count_distinct(date_part("query_time")).alias("active_days")))


def new_users_per_day(log: DataFrame) -> DataFrame:
    """Per day: users seen for the first time and returning users.

    Works on the distinct ``(user, day)`` table, which has at most one row
    per user per day, so even a robot account contributes few rows.
    """
    user_days = (log.where(F.col("query_time").isNotNull())
                    .select("anon_id", date_part("query_time").alias("search_date")).distinct())
    first = user_days.groupBy("anon_id").agg(F.min("search_date").alias("first_date"))
    return (user_days.join(first, "anon_id")
                     .groupBy("search_date")
                     .agg(F.count(F.when(F.col("search_date") == F.col("first_date"), 1)).alias("new_users"),
                          F.count(F.when(F.col("search_date") > F.col("first_date"), 1)).alias("returning_users")))


def robot_users(log: DataFrame, max_per_hour: int = 60) -> DataFrame:
    """Users with some clock hour holding more than ``max_per_hour`` rows.

    Returns the peak hourly row count, the earliest hour with it, and all
    rows of the user (including rows without a time).
    """
    hourly = log.groupBy("anon_id", hour_start("query_time").alias("hour")).agg(_rows().alias("rows"))
    # Most rows first, then the earliest hour; rows without a time only add to the total.
    busiest = F.min(F.when(F.col("hour").isNotNull(), F.struct((-F.col("rows")).alias("less"), "hour")))
    users = hourly.groupBy("anon_id").agg(busiest.alias("peak"), F.sum("rows").alias("total_rows"))
    return users.where(-F.col("peak.less") > max_per_hour).select(
        "anon_id", (-F.col("peak.less")).alias("peak_rows"), F.col("peak.hour").alias("peak_hour"), "total_rows")


def top_queries(log: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent normalised queries, with rows and distinct users.

    Rows are counted for every query (partially aggregated), but distinct
    users only for the ``k`` kept queries, found by a semi-join against the
    bounded ranking.
    """
    normal = (log.select("anon_id", normalised_query("query").alias("query"))
                 .where(F.col("query").isNotNull() & (F.col("query") != "")))
    counts = normal.groupBy("query").agg(_rows().alias("searches"))
    # The ranking (k rows) is used twice; checkpointing it keeps the count
    # aggregation from running twice.
    shared_dir(log.sparkSession)
    top = counts.orderBy(F.col("searches").desc(), F.col("query")).limit(k).checkpoint()
    users = (normal.join(top.select("query"), "query", "left_semi")
                   .groupBy("query").agg(F.count_distinct("anon_id").alias("users")))
    order = Window.orderBy(F.col("searches").desc(), F.col("query"))
    return (top.join(users, "query")
               .select(F.row_number().over(order).cast("int").alias("rank"),
                       "query", "searches", "users"))


def query_prefix_completions(log: DataFrame, k: int = 5, prefix_length: int = 3) -> DataFrame:
    """Per query prefix, the ``k`` normalised queries with the most distinct users.

    Spark's window group limit keeps only the top ``k`` per prefix in each
    task before the shuffle, so a popular prefix does not flood one task.
    """
    normal = (log.select("anon_id", normalised_query("query").alias("query"))
                 .where(F.char_length("query") >= prefix_length))
    users = normal.groupBy("query").agg(F.count_distinct("anon_id").alias("users"))
    ranked = users.withColumn("prefix", F.substring("query", 1, prefix_length))
    order = Window.partitionBy("prefix").orderBy(F.col("users").desc(), F.col("query"))
    return (ranked.withColumn("rank", F.row_number().over(order).cast("int"))
                  .where(F.col("rank") <= k)
                  .select("prefix", "rank", "query", "users"))


def _shared_values(log: DataFrame, column: str, min_users: int) -> DataFrame:
    """Values of ``column`` that at least ``min_users`` distinct users have."""
    return (log.where(F.col(column).isNotNull()).select(column, "anon_id").distinct()
               .groupBy(column).agg(F.count("anon_id").alias("_users"))
               .where(F.col("_users") >= min_users).select(column))


def shareable_rows(log: DataFrame, min_users: int = 10) -> DataFrame:
    """The log without users and times of day, reduced to what at least ``min_users`` users share.

    Rows whose query fewer users have are left out; a URL that fewer users clicked
    becomes null.  Values compare exactly, and repeated rows stay.  Log rows stream
    past the shared values: a sort would hold all rows without a click in one task.
    """
    urls = _shared_values(log, "click_url", min_users).select(F.col("click_url").alias("shared_url"))
    rows = log.join(_shared_values(log, "query", min_users).hint("shuffle_hash"), "query", "left_semi")
    return rows.join(urls.hint("shuffle_hash"), F.col("click_url") == F.col("shared_url"), "left").select(
        "query", date_part("query_time").alias("search_date"), "item_rank", F.col("shared_url").alias("click_url"))


def weekly_user_retention(log: DataFrame) -> DataFrame:
    """Of the users who first searched in a week, how many search in each week from then on.

    Weeks start on Monday.  The log is cut to one row per user and week first, so a
    robot account weighs no more than a person.
    """
    weeks = (log.where(F.col("query_time").isNotNull())
                .select("anon_id", F.date_trunc("week", "query_time").cast("date").alias("week")).distinct())
    first = F.min("week").over(Window.partitionBy("anon_id"))
    later = (F.datediff("week", "first_week") / 7).cast("int")
    active = (weeks.withColumn("first_week", first).groupBy("first_week", later.alias("weeks_later"))
                   .agg(F.count(F.lit(1)).alias("active_users")))
    new = F.max(F.when(F.col("weeks_later") == 0, F.col("active_users"))).over(Window.partitionBy("first_week"))
    return (active.withColumn("new_users", new)
                  .select("first_week", "weeks_later", "new_users", "active_users",
                          (100 * F.col("active_users") / F.col("new_users")).alias("pct")))
