"""User sessions, computed without one task per user.

A session is a run of a user's timed rows in which no gap to the previous
row exceeds 30 minutes; rows with equal times share a session.  The usual
plan (a window partitioned by user) puts every row of one user into one
task, and a robot account can hold a large share of the log.  Here the
window is partitioned by ``(user, clock hour)`` instead.  What a row needs
from earlier hours (the previous row, the last session start) is carried
in from a per-``(user, hour)`` summary table, which has at most one row per
user per active hour.  Only that small table is ordered per user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchlens.functions.text import date_part, hour_index, normalised_query
from searchlens.session import shared_dir

# Inactivity that ends a session, as an interval string for streaming windows.
SESSION_GAP = "30 minutes"


def _gap(minutes: int) -> Column:
    return F.expr(f"INTERVAL {int(minutes)} MINUTES")


def with_previous(df: DataFrame, user: str, order: list[str], values: list[str],
                  chunk: str = "_chunk") -> DataFrame:
    """Add ``prev_<value>`` columns: the values of the previous row in user order.

    Rows are ordered by ``order`` within each user.  ``chunk`` must be a
    column that never decreases along that order (the hour of the first
    order column).  Order columns must be non-NULL.  ``df`` is read twice
    (rows and per-hour summary), so pass a checkpointed or cheap input.
    """
    in_chunk = Window.partitionBy(user, chunk).orderBy(*order)
    if len(order) == 1 and values == order:
        # The last value is the maximum of a fixed-width column: a hash
        # aggregate, with no sort of the rows.
        last_value = F.struct(F.max(order[0]).alias(f"_v_{order[0]}"))
    else:
        last_value = F.max(F.struct(*[F.col(c) for c in order],
                                    *[F.col(v).alias(f"_v_{v}") for v in values]))
    last = df.groupBy(user, chunk).agg(last_value.alias("_last"))
    carry = last.select(user, chunk, F.lag("_last").over(
        Window.partitionBy(user).orderBy(chunk)).alias("_carry"))
    out = df.join(carry, [user, chunk], "left").withColumn("_first", F.row_number().over(in_chunk) == 1)
    for v in values:
        out = out.withColumn(f"prev_{v}", F.when(F.col("_first"), F.col("_carry")[f"_v_{v}"])
                                           .otherwise(F.lag(v).over(in_chunk)))
    return out.drop("_carry", "_first")


def assign_sessions(times: DataFrame, user: str = "anon_id", time: str = "query_time",
                    gap_minutes: int = 30) -> DataFrame:
    """Add ``session_start`` to a table with one row per ``(user, time)``.

    A row starts a session when it is the user's first or follows the
    previous time by more than the gap; every row takes the latest start at
    or before it.  The input is checkpointed once, and so is the table of
    start marks, because each is read twice (rows and per-hour summary).
    """
    shared_dir(times.sparkSession)
    rows = times.withColumn("_chunk", hour_index(time)).checkpoint()
    rows = with_previous(rows, user, [time], [time])
    in_chunk = Window.partitionBy(user, "_chunk").orderBy(time)
    marked = (rows.withColumn("_start", F.when(
                  F.col(f"prev_{time}").isNull()
                  | (F.col(f"prev_{time}") + _gap(gap_minutes) < F.col(time)), F.col(time)))
                  .withColumn("_local", F.max("_start").over(in_chunk))
                  .drop(f"prev_{time}")
                  .checkpoint())
    per_chunk = marked.groupBy(user, "_chunk").agg(F.max("_start").alias("_cs"))
    earlier = Window.partitionBy(user).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_chunk.select(user, "_chunk", F.max("_cs").over(earlier).alias("_carry"))
    return (marked.join(carry, [user, "_chunk"], "left")
                  .withColumn("session_start", F.coalesce("_local", "_carry"))
                  .drop("_chunk", "_start", "_local", "_carry"))


def _per_time(log: DataFrame) -> DataFrame:
    """One row per ``(anon_id, query_time)`` of timed rows, with what sessions count.

    ``searches`` is the number of distinct queries at that time, a NULL
    query counting as one more value.  Collapsing repeated rows and the
    click rows of one search first shrinks every later shuffle.
    """
    return (log.where(F.col("query_time").isNotNull())
               .groupBy("anon_id", "query_time")
               .agg(F.count(F.lit(1)).alias("log_rows"),
                    (F.count_distinct("query")
                     + F.max(F.col("query").isNull().cast("int"))).alias("searches"),
                    F.count("click_url").alias("clicks")))


def user_sessions(log: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per session: start, end, rows, distinct searches and clicks.

    ``searches`` counts distinct ``(query, query_time)`` pairs, NULL queries
    equal to each other.
    """
    return (assign_sessions(_per_time(log), gap_minutes=gap_minutes)
            .groupBy("anon_id", "session_start")
            .agg(F.max("query_time").alias("session_end"),
                 F.sum("log_rows").cast("bigint").alias("log_rows"),
                 F.sum("searches").cast("bigint").alias("searches"),
                 F.sum("clicks").cast("bigint").alias("clicks")))


def session_length_distribution(log: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Number of sessions, and of distinct users, per session search count."""
    return (user_sessions(log, gap_minutes)
            .groupBy(F.col("searches").alias("session_searches"))
            .agg(F.count(F.lit(1)).alias("sessions"), F.count_distinct("anon_id").alias("users")))


def query_reformulations(log: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Pairs of consecutive different queries within a session, with counts.

    Rows are ordered by time, then query; consecutive equal queries collapse,
    so a pair is counted wherever the query changes between two consecutive
    rows no more than the session gap apart.  Exact repeats of
    ``(user, time, query)`` are consecutive in that order and collapse
    anyway, so the rows are made distinct first.
    """
    shared_dir(log.sparkSession)
    rows = (log.where(F.col("query").isNotNull() & F.col("query_time").isNotNull())
               .select("anon_id", "query", "query_time").distinct()
               .withColumn("_chunk", hour_index("query_time"))
               .checkpoint())
    rows = with_previous(rows, "anon_id", ["query_time", "query"], ["query_time", "query"])
    pairs = rows.where(F.col("prev_query_time").isNotNull()
                       & (F.col("prev_query_time") + _gap(gap_minutes) >= F.col("query_time"))
                       & (F.col("prev_query") != F.col("query")))
    return (pairs.groupBy(F.col("prev_query").alias("from_query"), F.col("query").alias("to_query"))
                 .agg(F.count(F.lit(1)).alias("times"), F.count_distinct("anon_id").alias("users")))


def session_abandonment(log: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Per date on which sessions start: how many, and how many of them end without any click.

    A rank or a URL counts as a click.  A session past midnight belongs to its first date only.
    """
    clicked = F.col("item_rank").isNotNull() | F.col("click_url").isNotNull()
    times = (log.where(F.col("query_time").isNotNull()).groupBy("anon_id", "query_time")
                .agg(F.max(clicked).alias("clicked")))
    found = (assign_sessions(times, gap_minutes=gap_minutes).groupBy("anon_id", "session_start")
             .agg(F.max("clicked").alias("clicked")))
    return (found.groupBy(date_part("session_start").alias("session_date"))
            .agg(F.count(F.lit(1)).alias("sessions"), F.count_if(~F.col("clicked")).alias("abandoned"))
            .withColumn("abandoned_pct", 100 * F.col("abandoned") / F.col("sessions")))


def related_searches(log: DataFrame, k: int = 5, gap_minutes: int = 30) -> DataFrame:
    """For every search, the ``k`` other searches that most users make in the same session.

    Searches are compared in lower case with single spaces.  A user counts once for
    each pair, so the pairs of a user's sessions are made distinct before they are counted.
    Both happen where the rows of a pair meet, so that they are shuffled once.  Pairs are made
    where the searches of a session are brought together, with no join of the sessions with themselves.
    """
    search = normalised_query("query")
    times = (log.where(F.col("query_time").isNotNull()).groupBy("anon_id", "query_time")
                .agg(F.collect_set(F.when(search != "", search)).alias("searches")))
    held = (assign_sessions(times, gap_minutes=gap_minutes)
            .select("anon_id", "session_start", F.explode("searches").alias("search"))
            .groupBy("anon_id", "session_start").agg(F.collect_set("search").alias("searches")))
    later = F.filter("searches", lambda other: other > F.col("search"))
    pairs = (held.select("anon_id", "searches", F.explode("searches").alias("search"))
             .select("anon_id", "search", F.explode(later).alias("related"))
             .repartition("search", "related").distinct().groupBy("search", "related").agg(F.count("*").alias("users")))
    both = pairs.select(F.explode(F.array(F.struct("search", "related"), F.struct(
        F.col("related").alias("search"), F.col("search").alias("related")))).alias("pair"), "users")
    best = Window.partitionBy("search").orderBy(F.desc("users"), "related")
    return (both.select("pair.*", "users").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("search", "rank", "related", "users"))
