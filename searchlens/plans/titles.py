"""Jobs over article titles: histogram, equal-depth ranges, vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.operators import index as idx
from searchlens.operators import lexicon as ops
from searchlens.plans.common import store
from searchlens.session import new_output_path
from searchlens.sources.tables import read_table, stop_word_set, stop_words, titles

# Title words as SQL: the text before any tab, empty titles skipped, split at
# underscores with empty pieces dropped.
_TITLES_CTE = """
t AS (SELECT split_part(title, chr(9), 1) AS title FROM titles
      WHERE split_part(title, chr(9), 1) <> '')
"""

_BUCKETS = """
labels AS (SELECT CAST(i + 1 AS INTEGER) AS position,
                  CASE WHEN i < 26 THEN chr(CAST(65 + i AS INTEGER)) || '*'
                       WHEN i = 26 THEN '0...9' ELSE 'other' END AS bucket
           FROM range(28) r(i)),
b AS (SELECT CASE WHEN regexp_matches(substr(keyword, 1, 1), '^[A-Za-z]$') THEN upper(substr(keyword, 1, 1)) || '*'
                  WHEN regexp_matches(substr(keyword, 1, 1), '^[0-9]$') THEN '0...9'
                  ELSE 'other' END AS bucket
      FROM w WHERE lower(keyword) NOT IN (SELECT word FROM stop_words)),
c AS (SELECT bucket, count(*) AS n FROM b GROUP BY 1)
SELECT position, bucket, coalesce(n, 0) AS words,
       100.0::DOUBLE * coalesce(n, 0) / nullif(sum(coalesce(n, 0)) OVER (), 0) AS pct
FROM labels LEFT JOIN c USING (bucket)
"""


def initial_letter_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of non-stop title words by first character over all titles. Written to a folder."""
    hist = ops.initial_histogram(titles(spark, data_dir), stop_words(spark, data_dir))
    return store(hist, "initial_letter_histogram")


INITIAL_LETTER_HISTOGRAM_SQL = f"""
WITH {_TITLES_CTE},
w AS (SELECT unnest(list_filter(string_split(title, '_'), lambda x: x <> '')) AS keyword FROM t),
{_BUCKETS}
"""


def initial_letter_histogram_sample(spark: SparkSession, data_dir: str, n: int = 1000,
                                    seed: int = 42) -> DataFrame:
    """First-character histogram over a seeded sample of ``n`` titles."""
    return ops.initial_histogram(titles(spark, data_dir), stop_words(spark, data_dir), n, seed)


INITIAL_LETTER_HISTOGRAM_SAMPLE_SQL = f"""
WITH {_TITLES_CTE},
s AS (SELECT title FROM t ORDER BY md5('42:' || title), title LIMIT 1000),
w AS (SELECT unnest(list_filter(string_split(title, '_'), lambda x: x <> '')) AS keyword FROM s),
{_BUCKETS}
"""


def initial_letter_histogram_sample_50(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-character histogram over a seeded sample of 50 titles."""
    return initial_letter_histogram_sample(spark, data_dir, n=50)


INITIAL_LETTER_HISTOGRAM_SAMPLE_50_SQL = INITIAL_LETTER_HISTOGRAM_SAMPLE_SQL.replace("LIMIT 1000", "LIMIT 50")


def range_split_points(spark: SparkSession, data_dir: str, ranges: int = 10, n: int = 50,
                       seed: int = 42) -> DataFrame:
    """Equal-depth boundaries from a seeded sample of titles, written for the sort job."""
    bounds = ops.split_points(titles(spark, data_dir), ranges, n, seed)
    return store(bounds, "range_split_points")


_SPLITS = """
o AS (SELECT keyword, row_number() OVER (ORDER BY keyword) AS pos, count(*) OVER () AS n FROM w)
SELECT CAST(pos // (n // 10 + 1) AS INTEGER) AS split_no, keyword AS boundary
FROM o WHERE pos % (n // 10 + 1) = 0
"""

RANGE_SPLIT_POINTS_SQL = f"""
WITH {_TITLES_CTE},
s AS (SELECT title FROM t ORDER BY md5('42:' || title), title LIMIT 50),
w AS (SELECT lower(unnest(list_filter(string_split(title, '_'), lambda x: x <> ''))) AS keyword FROM s),
{_SPLITS}
"""


def range_split_points_all_titles(spark: SparkSession, data_dir: str, ranges: int = 10) -> DataFrame:
    """Equal-depth boundaries over all title words, without sampling."""
    return ops.split_points(titles(spark, data_dir), ranges, sample_size=None)


RANGE_SPLIT_POINTS_ALL_TITLES_SQL = f"""
WITH {_TITLES_CTE},
w AS (SELECT lower(unnest(list_filter(string_split(title, '_'), lambda x: x <> ''))) AS keyword FROM t),
{_SPLITS}
"""


def approx_range_split_points(spark: SparkSession, data_dir: str, ranges: int = 10) -> DataFrame:
    """Boundaries of equal-depth ranges over all lower-cased title words (exact positions)."""
    return ops.approx_split_points(titles(spark, data_dir), ranges)


def title_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lower-cased title words, minus the stop list."""
    return ops.vocabulary(titles(spark, data_dir), stop_words(spark, data_dir))


TITLE_VOCABULARY_SQL = f"""
WITH {_TITLES_CTE}
SELECT DISTINCT lower(unnest(list_filter(string_split(title, '_'), lambda x: x <> ''))) AS keyword FROM t
EXCEPT SELECT word FROM stop_words
"""


def sorted_title_vocabulary(spark: SparkSession, data_dir: str, ranges: int = 10) -> DataFrame:
    """The vocabulary in total binary order, written as one sorted file per range.

    Boundaries come from a seeded sample of 50 titles.  Rows are shuffled on
    their range and sorted within each partition, so every range lands in one
    task and is written as one ordered file under ``range_id=<n>``; reading
    the ranges in order gives the whole vocabulary in order.
    """
    all_titles = titles(spark, data_dir)
    bounds = ops.split_points(all_titles, ranges, 50, 42)
    words = ops.assign_ranges(ops.vocabulary(all_titles, stop_words(spark, data_dir)), bounds)
    path = new_output_path(spark, "sorted_title_vocabulary")
    (words.repartitionByRange(ranges, "range_id")
          .sortWithinPartitions("range_id", "keyword")
          .write.mode("errorifexists").partitionBy("range_id").parquet(path))
    return (spark.read.parquet(path)
                 .select("keyword", F.col("range_id").cast("int"))
                 .orderBy("range_id", "keyword"))


SORTED_TITLE_VOCABULARY_SQL = f"""
WITH {_TITLES_CTE},
s AS (SELECT title FROM t ORDER BY md5('42:' || title), title LIMIT 50),
w AS (SELECT lower(unnest(list_filter(string_split(title, '_'), lambda x: x <> ''))) AS keyword FROM s),
o AS (SELECT keyword, row_number() OVER (ORDER BY keyword) AS pos, count(*) OVER () AS n FROM w),
bounds AS (SELECT keyword AS boundary FROM o WHERE pos % (n // 10 + 1) = 0),
v AS (SELECT DISTINCT lower(unnest(list_filter(string_split(title, '_'), lambda x: x <> ''))) AS keyword FROM t
      EXCEPT SELECT word FROM stop_words)
SELECT keyword, CAST((SELECT count(*) FROM bounds WHERE boundary <= keyword) AS INTEGER) AS range_id
FROM v
"""


def stop_word_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stop-word list as a clean set: distinct non-empty words exactly as stored."""
    return stop_word_set(read_table(spark, data_dir, "stop_words"))


STOP_WORD_LIST_SQL = """
SELECT DISTINCT word FROM stop_words WHERE word <> ''
"""


def title_case_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of distinct titles that differ only in letter case."""
    return idx.title_case_collisions(titles(spark, data_dir))


TITLE_CASE_COLLISIONS_SQL = f"""
WITH {_TITLES_CTE}, d AS (SELECT DISTINCT title FROM t)
SELECT lower(title) AS folded_title, count(*) AS variants, list_sort(list(title)) AS titles
FROM d GROUP BY 1 HAVING count(*) >= 2
"""
