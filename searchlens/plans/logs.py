"""Jobs over the search log: volume, outcomes, clicks, users and queries.

Each job takes a session and the folder holding the tables, and returns its
result as a DataFrame.  Jobs whose result is published as files write it
under the shared folder first and return what they wrote.  The SQL constants
state the same results in plain SQL over tables named as in the data
folder; the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.functions.text import date_part
from searchlens.operators import logs as ops
from searchlens.plans.common import store
from searchlens.session import new_output_path
from searchlens.sources.tables import LOG_COLUMNS, SEARCH_LOG_SCHEMA, search_log
from searchlens.sources.tsv import read_tsv, write_tsv


def daily_search_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches per calendar day; rows without a time form a NULL date. Written to a folder."""
    return store(ops.searches_per_day(search_log(spark, data_dir)), "daily_search_counts")


DAILY_SEARCH_COUNTS_SQL = """
SELECT CAST(query_time AS DATE) AS search_date, count(*) AS searches
FROM search_log GROUP BY 1
"""


def search_outcome_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of successful and unsuccessful searches. Written to a folder."""
    return store(ops.search_outcomes(search_log(spark, data_dir)), "search_outcome_shares")


SEARCH_OUTCOME_SHARES_SQL = """
SELECT outcome, count(*) AS searches, 100.0::DOUBLE * count(*) / sum(count(*)) OVER () AS pct
FROM (SELECT CASE WHEN item_rank IS NOT NULL OR click_url IS NOT NULL
                  THEN 'successful' ELSE 'unsuccessful' END AS outcome FROM search_log)
GROUP BY 1
"""


def popular_urls(spark: SparkSession, data_dir: str, min_users: int = 10) -> DataFrame:
    """Clicked URLs with at least ``min_users`` distinct users. Written to a folder."""
    return store(ops.popular_urls(search_log(spark, data_dir), min_users), "popular_urls")


POPULAR_URLS_SQL = """
SELECT click_url, count(DISTINCT anon_id) AS users FROM search_log
WHERE anon_id IS NOT NULL AND query IS NOT NULL AND query_time IS NOT NULL
  AND item_rank IS NOT NULL AND click_url IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT anon_id) >= 10
"""


def daily_outcome_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: searches, successful searches and the success percentage."""
    return ops.daily_outcome_shares(search_log(spark, data_dir))


DAILY_OUTCOME_SHARES_SQL = """
SELECT CAST(query_time AS DATE) AS search_date, count(*) AS searches,
       count(*) FILTER (WHERE item_rank IS NOT NULL OR click_url IS NOT NULL) AS successful,
       100.0::DOUBLE * count(*) FILTER (WHERE item_rank IS NOT NULL OR click_url IS NOT NULL)
         / count(*) AS success_pct
FROM search_log GROUP BY 1
"""


def click_rank_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How clicks spread over result ranks."""
    return ops.click_rank_distribution(search_log(spark, data_dir))


CLICK_RANK_DISTRIBUTION_SQL = """
SELECT item_rank, count(*) AS clicks, count(click_url) AS with_url,
       100.0::DOUBLE * count(*) / sum(count(*)) OVER () AS pct
FROM search_log WHERE item_rank IS NOT NULL GROUP BY 1
"""


def hourly_search_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches and users by hour of day."""
    return ops.hourly_search_profile(search_log(spark, data_dir))


HOURLY_SEARCH_PROFILE_SQL = """
SELECT CAST(hour(query_time) AS INTEGER) AS hour, count(*) AS searches,
       count(DISTINCT anon_id) AS users,
       100.0::DOUBLE * count(*) / sum(count(*)) OVER () AS pct
FROM search_log WHERE query_time IS NOT NULL GROUP BY 1
"""


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct users, searches and distinct queries per day."""
    return ops.daily_active_users(search_log(spark, data_dir))


DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(query_time AS DATE) AS search_date, count(DISTINCT anon_id) AS users,
       count(*) AS searches, count(DISTINCT query) AS queries
FROM search_log WHERE query_time IS NOT NULL GROUP BY 1
"""


def query_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches, distinct queries and click rows per number of query words."""
    return ops.query_length_distribution(search_log(spark, data_dir))


QUERY_LENGTH_DISTRIBUTION_SQL = """
SELECT CAST(coalesce(len(list_filter(string_split(query, ' '), lambda x: x <> '')), 0) AS INTEGER) AS words,
       count(*) AS searches, count(DISTINCT query) AS distinct_queries,
       count(click_url) AS click_rows
FROM search_log GROUP BY 1
"""


def duplicate_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows occurring more than once, with their number of copies."""
    return ops.duplicate_rows(search_log(spark, data_dir))


DUPLICATE_LOG_ROWS_SQL = """
SELECT anon_id, query, query_time, item_rank, click_url, count(*) AS copies
FROM search_log GROUP BY ALL HAVING count(*) >= 2
"""


def dedupe_search_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log without exact repeated rows, written as a new table."""
    return store(ops.dedupe(search_log(spark, data_dir)), "dedupe_search_log")


DEDUPE_SEARCH_LOG_SQL = """
SELECT DISTINCT anon_id, query, query_time, item_rank, click_url FROM search_log
"""


def url_click_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks, users, queries and time range per clicked URL."""
    return ops.url_click_stats(search_log(spark, data_dir))


URL_CLICK_STATS_SQL = """
SELECT click_url, count(*) AS clicks, count(DISTINCT anon_id) AS users,
       count(DISTINCT query) AS queries, min(query_time) AS first_click,
       max(query_time) AS last_click
FROM search_log WHERE click_url IS NOT NULL GROUP BY 1
"""


def host_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, clicks and URL spellings per web host."""
    return ops.host_popularity(search_log(spark, data_dir))


HOST_POPULARITY_SQL = """
WITH h AS (
  SELECT anon_id, click_url,
         regexp_replace(lower(split_part(regexp_replace(click_url, '^[hH][tT][tT][pP][sS]?://', ''), '/', 1)),
                        '^www\\.', '') AS host
  FROM search_log WHERE click_url IS NOT NULL)
SELECT host, count(DISTINCT anon_id) AS users, count(*) AS clicks, count(DISTINCT click_url) AS urls
FROM h WHERE host <> '' GROUP BY 1
"""


def host_daily_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks and distinct users per web host and day, for host trends."""
    return ops.host_daily_clicks(search_log(spark, data_dir))


HOST_DAILY_CLICKS_SQL = """
WITH h AS (
  SELECT anon_id, CAST(query_time AS DATE) AS click_date,
         regexp_replace(lower(split_part(regexp_replace(click_url, '^[hH][tT][tT][pP][sS]?://', ''), '/', 1)),
                        '^www\\.', '') AS host
  FROM search_log WHERE click_url IS NOT NULL)
SELECT host, click_date, count(*) AS clicks, count(DISTINCT anon_id) AS users
FROM h WHERE host <> '' GROUP BY 1, 2
"""


def query_url_click_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks, users and mean rank per (query, clicked URL)."""
    return ops.query_url_click_pairs(search_log(spark, data_dir))


QUERY_URL_CLICK_PAIRS_SQL = """
SELECT query, click_url, count(*) AS clicks, count(DISTINCT anon_id) AS users,
       avg(item_rank) AS mean_rank
FROM search_log WHERE query IS NOT NULL AND click_url IS NOT NULL GROUP BY 1, 2
"""


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One activity profile per user."""
    return ops.user_activity_summary(search_log(spark, data_dir))


USER_ACTIVITY_SUMMARY_SQL = """
SELECT anon_id, count(*) AS log_rows,
       count(DISTINCT struct_pack(q := query, t := query_time)) AS searches,
       count(click_url) AS clicks, count(DISTINCT query) AS distinct_queries,
       min(query_time) AS first_time, max(query_time) AS last_time,
       count(DISTINCT CAST(query_time AS DATE)) AS active_days
FROM search_log GROUP BY 1
"""


def new_users_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, first-time and returning users."""
    return ops.new_users_per_day(search_log(spark, data_dir))


NEW_USERS_PER_DAY_SQL = """
WITH d AS (SELECT DISTINCT anon_id, CAST(query_time AS DATE) AS search_date
           FROM search_log WHERE query_time IS NOT NULL),
     f AS (SELECT anon_id, min(search_date) AS first_date FROM d GROUP BY 1)
SELECT search_date, count(*) FILTER (WHERE search_date = first_date) AS new_users,
       count(*) FILTER (WHERE search_date > first_date) AS returning_users
FROM d JOIN f USING (anon_id) GROUP BY 1
"""


def robot_users(spark: SparkSession, data_dir: str, max_per_hour: int = 60) -> DataFrame:
    """Users with an implausible number of searches within a clock hour."""
    return ops.robot_users(search_log(spark, data_dir), max_per_hour)


ROBOT_USERS_SQL = """
WITH h AS (SELECT anon_id, date_trunc('hour', query_time) AS hour, count(*) AS n
           FROM search_log WHERE query_time IS NOT NULL GROUP BY 1, 2),
     p AS (SELECT anon_id, max(n) AS peak_rows FROM h GROUP BY 1 HAVING max(n) > 60),
     ph AS (SELECT h.anon_id, p.peak_rows, min(h.hour) AS peak_hour
            FROM h JOIN p ON h.anon_id = p.anon_id AND h.n = p.peak_rows GROUP BY 1, 2),
     t AS (SELECT anon_id, count(*) AS total_rows FROM search_log GROUP BY 1)
SELECT ph.anon_id, peak_rows, peak_hour, total_rows FROM ph JOIN t USING (anon_id)
"""


def top_queries(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The most frequent normalised queries."""
    return ops.top_queries(search_log(spark, data_dir), k)


TOP_QUERIES_SQL = """
WITH n AS (SELECT anon_id, regexp_replace(trim(lower(query), ' '), ' +', ' ', 'g') AS q FROM search_log),
     c AS (SELECT q AS query, count(*) AS searches, count(DISTINCT anon_id) AS users
           FROM n WHERE q IS NOT NULL AND q <> '' GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY searches DESC, query) AS INTEGER) AS rank, query, searches, users
FROM c ORDER BY searches DESC, query LIMIT 100
"""


def query_prefix_completions(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Top query completions per three-character prefix."""
    return ops.query_prefix_completions(search_log(spark, data_dir), k)


QUERY_PREFIX_COMPLETIONS_SQL = """
WITH n AS (SELECT anon_id, regexp_replace(trim(lower(query), ' '), ' +', ' ', 'g') AS q FROM search_log),
     u AS (SELECT q AS query, count(DISTINCT anon_id) AS users FROM n
           WHERE length(q) >= 3 GROUP BY 1),
     r AS (SELECT substr(query, 1, 3) AS prefix, query, users,
                  row_number() OVER (PARTITION BY substr(query, 1, 3) ORDER BY users DESC, query) AS rank
           FROM u)
SELECT prefix, CAST(rank AS INTEGER) AS rank, query, users FROM r WHERE rank <= 5
"""


def partition_search_log_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log stored as a table partitioned by search day, read back.

    Rewrites use dynamic partition overwrite, so writing rows of some dates
    replaces only those dates; the same write twice gives the same table.
    """
    path = new_output_path(spark, "partition_search_log_by_day")
    log = search_log(spark, data_dir).withColumn("search_date", date_part("query_time"))
    write_partitioned_by_day(log, path)
    return read_partitioned_by_day(spark, path)


def write_partitioned_by_day(log: DataFrame, path: str) -> None:
    """Write ``log`` (with ``search_date``) partitioned by day, replacing only its days.

    Rows are rebalanced on the day: adaptive execution splits a busy day
    over several writer tasks and merges quiet days, so each day's folder
    gets a few well-sized files.
    """
    (log.hint("rebalance", "search_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("search_date")
        .parquet(path))


def read_partitioned_by_day(spark: SparkSession, path: str) -> DataFrame:
    """Read a day-partitioned log; filters on ``search_date`` prune folders."""
    return spark.read.parquet(path).select(*LOG_COLUMNS, F.col("search_date").cast("date"))


PARTITION_SEARCH_LOG_BY_DAY_SQL = """
SELECT *, CAST(query_time AS DATE) AS search_date FROM search_log
"""


def export_search_log_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log as tab-separated text, then read it back typed."""
    path = new_output_path(spark, "export_search_log_tsv")
    write_tsv(search_log(spark, data_dir), path)
    return read_tsv(spark, path, SEARCH_LOG_SCHEMA)


EXPORT_SEARCH_LOG_TSV_SQL = """
SELECT anon_id, nullif(query, '') AS query, query_time, item_rank, nullif(click_url, '') AS click_url
FROM search_log
"""


def shareable_search_log(spark: SparkSession, data_dir: str, min_users: int = 10) -> DataFrame:
    """Publish a log for others to study: no users, and only queries and URLs that many users share."""
    return store(ops.shareable_rows(search_log(spark, data_dir), min_users), "shareable_search_log")


SHAREABLE_SEARCH_LOG_SQL = """
WITH q AS (SELECT query FROM search_log GROUP BY 1 HAVING count(DISTINCT anon_id) >= 10),
u AS (SELECT click_url AS shared FROM search_log GROUP BY 1 HAVING count(DISTINCT anon_id) >= 10)
SELECT query, CAST(query_time AS DATE) AS search_date, item_rank, shared AS click_url
FROM search_log JOIN q USING (query) LEFT JOIN u ON click_url = shared
"""


def weekly_user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the users who first searched in a given week come back in each later week."""
    return ops.weekly_user_retention(search_log(spark, data_dir))


WEEKLY_USER_RETENTION_SQL = """
WITH w AS (SELECT DISTINCT anon_id, CAST(date_trunc('week', query_time) AS DATE) AS week
           FROM search_log WHERE query_time IS NOT NULL),
f AS (SELECT anon_id, min(week) AS first_week FROM w GROUP BY 1),
n AS (SELECT first_week, count(*) AS new_users FROM f GROUP BY 1)
SELECT first_week, CAST((week - first_week) // 7 AS INTEGER) AS weeks_later, new_users, count(*) AS active_users,
       100.0::DOUBLE * count(*) / new_users AS pct
FROM w JOIN f USING (anon_id) JOIN n USING (first_week) GROUP BY 1, 2, 3
"""
