"""Jobs over user sessions (30 minutes of inactivity end a session)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searchlens.operators import sessions as ops
from searchlens.sources.tables import search_log

_SESSIONS_CTE = """
r AS (SELECT * FROM search_log WHERE query_time IS NOT NULL),
d AS (SELECT DISTINCT anon_id, query_time FROM r),
g AS (SELECT anon_id, query_time,
             CASE WHEN lag(query_time) OVER w IS NULL
                    OR query_time - lag(query_time) OVER w > INTERVAL 30 MINUTE
                  THEN query_time END AS st
      FROM d WINDOW w AS (PARTITION BY anon_id ORDER BY query_time)),
s AS (SELECT anon_id, query_time,
             max(st) OVER (PARTITION BY anon_id ORDER BY query_time ROWS UNBOUNDED PRECEDING) AS session_start
      FROM g),
us AS (SELECT r.anon_id, s.session_start, max(r.query_time) AS session_end, count(*) AS log_rows,
              count(DISTINCT struct_pack(q := r.query, t := r.query_time)) AS searches,
              count(r.click_url) AS clicks
       FROM r JOIN s USING (anon_id, query_time) GROUP BY 1, 2)
"""


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's searches split into sessions, one row per session."""
    return ops.user_sessions(search_log(spark, data_dir))


USER_SESSIONS_SQL = f"""
WITH {_SESSIONS_CTE}
SELECT * FROM us
"""


def session_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many sessions (and users) have each number of searches."""
    return ops.session_length_distribution(search_log(spark, data_dir))


SESSION_LENGTH_DISTRIBUTION_SQL = f"""
WITH {_SESSIONS_CTE}
SELECT searches AS session_searches, count(*) AS sessions, count(DISTINCT anon_id) AS users
FROM us GROUP BY 1
"""


def query_reformulations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive different queries within a session, with how often each occurs."""
    return ops.query_reformulations(search_log(spark, data_dir))


QUERY_REFORMULATIONS_SQL = """
WITH r AS (SELECT anon_id, query, query_time FROM search_log
           WHERE query IS NOT NULL AND query_time IS NOT NULL),
o AS (SELECT anon_id, query, query_time, lag(query) OVER w AS pq, lag(query_time) OVER w AS pt
      FROM r WINDOW w AS (PARTITION BY anon_id ORDER BY query_time, query))
SELECT pq AS from_query, query AS to_query, count(*) AS times, count(DISTINCT anon_id) AS users
FROM o WHERE pt IS NOT NULL AND query_time - pt <= INTERVAL 30 MINUTE AND pq <> query
GROUP BY 1, 2
"""


def session_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the share of sessions that end without any click, to watch search quality over time."""
    return ops.session_abandonment(search_log(spark, data_dir))


SESSION_ABANDONMENT_SQL = f"""
WITH {_SESSIONS_CTE},
c AS (SELECT r.anon_id, s.session_start, bool_or(item_rank IS NOT NULL OR click_url IS NOT NULL) AS clicked
      FROM r JOIN s USING (anon_id, query_time) GROUP BY 1, 2)
SELECT CAST(session_start AS DATE) AS session_date, count(*) AS sessions, count(*) FILTER (NOT clicked) AS abandoned,
       100.0::DOUBLE * count(*) FILTER (NOT clicked) / count(*) AS abandoned_pct
FROM c GROUP BY 1
"""


def related_searches(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For every search, the ``k`` other searches that most users make in the same session, as suggestions."""
    return ops.related_searches(search_log(spark, data_dir), k)


RELATED_SEARCHES_SQL = f"""
WITH {_SESSIONS_CTE},
q AS (SELECT DISTINCT anon_id, session_start, regexp_replace(trim(lower(query), ' '), ' +', ' ', 'g') AS search
      FROM r JOIN s USING (anon_id, query_time) WHERE trim(query, ' ') <> ''),
p AS (SELECT a.search, b.search AS related, count(DISTINCT a.anon_id) AS users
      FROM q a JOIN q b USING (anon_id, session_start) WHERE a.search <> b.search GROUP BY 1, 2)
SELECT search, CAST(row_number() OVER (PARTITION BY search ORDER BY users DESC, related) AS INTEGER) AS rank, related, users
FROM p QUALIFY rank <= 5
"""
