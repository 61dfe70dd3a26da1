"""Query keywords: word occurrences, stop-word removal, counts and rankings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchlens.functions.text import date_part, query_words
from searchlens.session import shared_dir


def query_keywords(log: DataFrame, lowercase: bool = False,
                   keep: list[str] | None = None) -> DataFrame:
    """One row per word occurrence of each non-null query, with a ``keyword`` column.

    Repeated words within a query and repeated rows each count.  The ``keep``
    columns of the log ride along (all of them by default; Catalyst prunes
    the ones a later step does not use).
    """
    keep = log.columns if keep is None else keep
    return log.select(*keep, F.explode(query_words("query", lowercase)).alias("keyword"))


def remove_stopwords(words: DataFrame, stopwords: DataFrame, column: str = "keyword",
                     fold_case: bool = False) -> DataFrame:
    """Drop rows whose word equals a stop word; duplicates of other words stay.

    The match is exact (case-sensitive, no trimming) unless ``fold_case``, in
    which case the word is lower-cased before the comparison.  The stop list
    is a few hundred rows, so the planner broadcasts it and the anti-join runs
    without a shuffle of the words.
    """
    probe: Column = F.lower(F.col(column)) if fold_case else F.col(column)
    stops = stopwords.select(F.col("word").alias("_stop"))
    return words.join(stops, probe == F.col("_stop"), "left_anti")


def non_stop_keywords(log: DataFrame, stopwords: DataFrame, lowercase: bool = False,
                      keep: list[str] | None = None) -> DataFrame:
    """Query word occurrences that are not stop words."""
    return remove_stopwords(query_keywords(log, lowercase, keep), stopwords)


def keyword_counts(log: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Occurrences of every non-stop query word: ``keyword, occurrences``.

    The count is partially aggregated on the map side, so each task ships
    one row per distinct word it saw, however common the word.
    """
    return (non_stop_keywords(log, stopwords)
            .groupBy("keyword").agg(F.count(F.lit(1)).alias("occurrences")))


def rank_top(counts: DataFrame, k: int, value: str = "occurrences",
             key: str = "keyword") -> DataFrame:
    """The ``k`` rows with the largest ``value``, ties by ``key`` ascending, ranked 1..k.

    The limit runs as a per-partition top-k followed by a merge of at most
    k rows per partition, never a full sort; the rank is numbered after the
    limit, over at most k rows.
    """
    top = counts.orderBy(F.col(value).desc(), F.col(key).asc()).limit(k)
    order = Window.orderBy(F.col(value).desc(), F.col(key).asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), *counts.columns)


def top_keywords(log: DataFrame, stopwords: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` most frequent non-stop query words: ``rank, keyword, occurrences``."""
    return rank_top(keyword_counts(log, stopwords), k)


def keyword_daily_counts(log: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Occurrences of each non-stop query word per day of timed rows."""
    timed = log.where(F.col("query_time").isNotNull()).select(
        date_part("query_time").alias("search_date"), "query")
    words = non_stop_keywords(timed, stopwords, keep=["search_date"])
    return words.groupBy("search_date", "keyword").agg(F.count(F.lit(1)).alias("occurrences"))


def trending_keywords(log: DataFrame, stopwords: DataFrame, k: int = 20) -> DataFrame:
    """Per week (from Monday), the ``k`` keywords whose occurrences rose most.

    The increase is measured against the week before (0 if the keyword was
    absent).  Only positive increases are ranked; ties go by keyword.  The
    per-week top-k is pushed below the shuffle by Spark's window group limit,
    so each task ships at most ``k`` rows per week.
    """
    timed = log.where(F.col("query_time").isNotNull()).select(
        F.date_trunc("week", F.col("query_time")).cast("date").alias("week_start"), "query")
    weekly = (non_stop_keywords(timed, stopwords, keep=["week_start"])
              .groupBy("week_start", "keyword").agg(F.count(F.lit(1)).alias("occurrences")))
    previous = weekly.select(
        F.date_add("week_start", 7).alias("week_start"), "keyword",
        F.col("occurrences").alias("prev_occurrences"))
    rising = (weekly.join(previous, ["week_start", "keyword"], "left")
              .withColumn("prev_occurrences", F.coalesce("prev_occurrences", F.lit(0)).cast("bigint"))
              .withColumn("increase", F.col("occurrences") - F.col("prev_occurrences"))
              .where(F.col("increase") > 0))
    order = Window.partitionBy("week_start").orderBy(F.col("increase").desc(), F.col("keyword"))
    return (rising.withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= k)
            .select("week_start", "rank", "keyword", "occurrences", "prev_occurrences", "increase"))


#: Pairs of a query and a user whose keyword pairs are counted by one task.
ROWS_PER_PARTITION = 100_000


def keyword_pair_cooccurrence(log: DataFrame, stopwords: DataFrame) -> DataFrame:
    """How often two distinct non-stop words appear in the same log row.

    Rows are first reduced to ``(query, anon_id, rows)``; each distinct query
    is tokenised once and its sorted distinct words turned into ordered pairs
    with array functions.  Pair counts are then summed per user and per pair,
    each step partially aggregated before its shuffle.  The reduced rows are
    checkpointed, so the log is read once.  They are dealt over as many partitions
    as they fill, which bounds the pairs that a task adds up.
    """
    shared_dir(log.sparkSession)
    queried = log.where(F.col("query").isNotNull())
    per_user = queried.groupBy("query", "anon_id").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    parts = max(log.sparkSession.sparkContext.defaultParallelism, -(-per_user.count() // ROWS_PER_PARTITION))
    per_user = per_user.repartition(parts, "query")
    words = non_stop_keywords(per_user.select("query").distinct(), stopwords, keep=["query"])
    word_sets = (words.groupBy("query")
                 .agg(F.array_sort(F.collect_set("keyword")).alias("w"))
                 .where(F.size("w") >= 2))
    pairs = word_sets.select("query", F.explode(F.expr(
        "flatten(transform(sequence(1, size(w) - 1), i -> "
        "transform(slice(w, i + 1, size(w) - i), b -> named_struct('a', w[i - 1], 'b', b))))"
    )).alias("p"))
    per_pair_user = (pairs.join(per_user, "query")
                     .groupBy(F.col("p.a").alias("word_a"), F.col("p.b").alias("word_b"), "anon_id")
                     .agg(F.sum("n").alias("n")))
    return (per_pair_user.groupBy("word_a", "word_b")
            .agg(F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("users")))


def user_top_keywords(log: DataFrame, stopwords: DataFrame, k: int = 3) -> DataFrame:
    """Each user's ``k`` most used non-stop words, ties by keyword."""
    counts = (non_stop_keywords(log, stopwords, keep=["anon_id"])
              .groupBy("anon_id", "keyword").agg(F.count(F.lit(1)).alias("occurrences")))
    order = Window.partitionBy("anon_id").orderBy(F.col("occurrences").desc(), F.col("keyword"))
    return (counts.withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= k)
            .select("anon_id", "rank", "keyword", "occurrences"))
