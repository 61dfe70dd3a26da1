"""Which searches could article titles answer?

A search is resolvable when one of its lower-cased words equals a
lower-cased title word; no stop list is used.  Resolvability depends only on
the query string, so it is computed once per distinct query (a
word-level join against the distinct title vocabulary) and then attached to
search rows by an equi-join on the query.  Rows equal in all five columns
are one search; searches without words are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.functions.text import date_part, query_words, title_words
from searchlens.operators.index import title_word_set
from searchlens.operators.keywords import rank_top, remove_stopwords
from searchlens.operators.logs import share_of_total
from searchlens.session import shared_dir
from searchlens.sources.tables import LOG_COLUMNS


def _title_vocabulary_marked(titles: DataFrame) -> DataFrame:
    return title_word_set(titles, lowercase=True).withColumn("_title", F.lit(True))


def match_keywords(log: DataFrame, titles: DataFrame) -> DataFrame:
    """Each lower-cased query word occurrence of each log row, flagged ``matched``.

    Keeps the log columns and adds ``keyword`` and ``matched`` (the word is
    a lower-cased word of some title).  The distinct words of distinct queries
    are matched, so that each log row moves once, by its query, and not once
    for each word.  Log rows stream past the matches and are never sorted.
    """
    queries = log.select("query").distinct()
    words = queries.select("query", F.explode(F.array_distinct(query_words("query", True))).alias("keyword"))
    known = (words.join(title_word_set(titles, lowercase=True), "keyword")
                  .groupBy("query").agg(F.collect_set("keyword").alias("_known")))
    return (log.join(known.hint("shuffle_hash"), "query", "left")
               .select(*log.columns, "_known", F.explode(query_words("query", True)).alias("keyword"))
               .select(*log.columns, "keyword",
                       F.coalesce(F.array_contains("_known", F.col("keyword")), F.lit(False)).alias("matched")))


def query_resolvability(log: DataFrame, titles: DataFrame) -> DataFrame:
    """``query, resolvable`` for every distinct query having at least one word.

    Works on distinct queries and their distinct words, so a query repeated
    in many rows is matched once.
    """
    queries = log.select("query").where(F.col("query").isNotNull()).distinct()
    words = queries.select("query", F.explode(F.array_distinct(query_words("query", True))).alias("keyword"))
    return (words.join(_title_vocabulary_marked(titles), "keyword", "left")
                 .groupBy("query").agg(F.bool_or(F.col("_title").isNotNull()).alias("resolvable")))


def _without_one(word: str) -> F.Column:
    """Every ``(position, rest)`` of ``word`` with the character at that position taken out."""
    return F.transform(F.sequence(F.lit(1), F.length(word)), lambda i: F.struct(
        i.alias("at"), F.concat(F.substr(word, F.lit(1), i - 1), F.substr(word, i + 1)).alias("rest")))


def _slips(word: str, whole: str, shorter: str) -> F.Column:
    """Keys under which two words meet that are one typing error apart.

    A replaced character leaves the same rest at the same position.  An inserted or
    deleted one turns one word into the other's rest, so search words and title
    words give ``whole`` and ``shorter`` the opposite marks.  Keys are hashed to keep
    those of long words small.
    """
    rests = _without_one(word)
    keys = F.concat(F.array(F.concat(F.lit(whole), F.col(word))),
                    F.transform(rests, lambda r: F.concat(F.lit(shorter), r["rest"])),
                    F.transform(rests, lambda r: F.concat(r["at"].cast("string"), F.lit(":"), r["rest"])))
    return F.explode(F.array_distinct(F.transform(keys, F.md5)))


def spelling_suggestions(log: DataFrame, titles: DataFrame) -> DataFrame:
    """For searched words that no title has, the most common title word one typing error away.

    One error is a character inserted, deleted or replaced.  Of the title words that
    share a key only the best is kept before the join, so common keys make no pairs.  Words
    too long for any word on the other side get no keys, whose size grows with the square of the word's.
    """
    longest = lambda df, words: df.select(F.max(F.array_max(F.transform(words, F.length)))).first()[0] or 0
    limit = 1 + min(longest(titles, title_words(lowercase=True)), longest(log, query_words(lowercase=True)))
    title_counts = (titles.select("title").distinct()
                    .select(F.explode(F.array_distinct(title_words(lowercase=True))).alias("word"))
                    .groupBy("word").agg(F.count(F.lit(1)).alias("articles")))
    searched = (log.select(F.explode(query_words(lowercase=True)).alias("keyword"))
                .groupBy("keyword").agg(F.count(F.lit(1)).alias("occurrences")))
    unknown = searched.join(title_counts, F.col("keyword") == F.col("word"), "left_anti")
    # Smallest first: most articles, then binary order of the words.
    best = F.min(F.struct((-F.col("articles")).alias("rank"), F.col("word"))).alias("best")
    candidates = title_counts.where(F.length("word") <= limit).select("word", "articles", _slips("word", "+", "-").alias("key")).groupBy("key").agg(best)
    return (unknown.where(F.length("keyword") <= limit).select("keyword", "occurrences", _slips("keyword", "-", "+").alias("key")).join(candidates, "key")
            .groupBy("keyword", "occurrences").agg(F.min("best").alias("best"))
            .select("keyword", "occurrences", F.col("best.word").alias("suggestion"),
                    (-F.col("best.rank")).alias("articles")))


def resolvable_searches(log: DataFrame, titles: DataFrame) -> DataFrame:
    """Each distinct search row with at least one word, flagged ``resolvable``."""
    rows = log.select(*LOG_COLUMNS).distinct()
    return rows.join(query_resolvability(log, titles), "query").select(*LOG_COLUMNS, "resolvable")


def _distinct_rows_per(log: DataFrame, *keys) -> DataFrame:
    """Number of distinct search rows per query (and extra keys)."""
    return (log.select(*LOG_COLUMNS).distinct()
               .groupBy("query", *keys).agg(F.count(F.lit(1)).alias("rows")))


def resolvable_summary(log: DataFrame, titles: DataFrame) -> DataFrame:
    """Count and share of distinct searches that titles can and cannot answer.

    Distinct rows are counted per query before the join, so the join sees
    one row per distinct query.
    """
    per_query = _distinct_rows_per(log).join(query_resolvability(log, titles), "query")
    counts = per_query.groupBy("resolvable").agg(F.sum("rows").cast("bigint").alias("searches"))
    return counts.select("resolvable", "searches", share_of_total("searches").alias("pct"))


def daily_resolvable_share(log: DataFrame, titles: DataFrame) -> DataFrame:
    """Per date of ``query_time``: distinct searches, resolvable ones and their share."""
    per_query = (_distinct_rows_per(log, date_part("query_time").alias("search_date"))
                 .join(query_resolvability(log, titles), "query"))
    return (per_query.groupBy("search_date")
                     .agg(F.sum("rows").cast("bigint").alias("searches"),
                          F.sum(F.when(F.col("resolvable"), F.col("rows")).otherwise(0))
                           .cast("bigint").alias("resolvable"))
                     .withColumn("pct", F.try_divide(F.lit(100.0) * F.col("resolvable"),
                                                     F.col("searches"))))


def unresolvable_top_keywords(log: DataFrame, stopwords: DataFrame, titles: DataFrame,
                              k: int = 50) -> DataFrame:
    """The ``k`` most searched lower-cased non-stop words that no title contains.

    Occurrences are counted per word first (partially aggregated), and only
    the distinct words are checked against the title vocabulary, so word
    occurrences are never shuffled for the anti-join.  Users are counted
    only for the ``k`` kept words, by a semi-join against the bounded
    ranking.
    """
    words = remove_stopwords(
        log.select("anon_id", F.explode(query_words("query", True)).alias("keyword")), stopwords)
    counts = words.groupBy("keyword").agg(F.count(F.lit(1)).alias("occurrences"))
    missing = counts.join(title_word_set(titles, lowercase=True), "keyword", "left_anti")
    # The ranking (k rows) is used twice; a checkpoint keeps the word count
    # from running twice.
    shared_dir(log.sparkSession)
    top = rank_top(missing, k).checkpoint()
    users = (words.join(top.select("keyword"), "keyword", "left_semi")
                  .groupBy("keyword").agg(F.count_distinct("anon_id").alias("users")))
    return (top.join(users, "keyword")
               .select("rank", "keyword", "occurrences", "users"))
