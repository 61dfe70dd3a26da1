"""Jobs over query keywords: counts, rankings, trends and co-occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searchlens.operators import keywords as ops
from searchlens.operators.sketches import heavy_hitter_keywords
from searchlens.session import new_output_path
from searchlens.sources.tables import search_log, stop_words
from searchlens.sources.tsv import read_tsv, write_tsv

# Query words as SQL: non-null queries split at single spaces, empty pieces
# dropped, words equal to a stop word removed.
_WORDS_CTE = """
w AS (SELECT s.*, unnest(list_filter(string_split(s.query, ' '), lambda x: x <> '')) AS keyword
      FROM search_log s WHERE s.query IS NOT NULL),
k AS (SELECT * FROM w WHERE keyword NOT IN (SELECT word FROM stop_words))
"""


def keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every non-stop query keyword over the whole log."""
    return ops.keyword_counts(search_log(spark, data_dir), stop_words(spark, data_dir))


KEYWORD_COUNTS_SQL = f"""
WITH {_WORDS_CTE}
SELECT keyword, count(*) AS occurrences FROM k GROUP BY 1
"""


def top_keywords(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The ``k`` most frequent non-stop query keywords, written as one ordered TSV file."""
    top = ops.top_keywords(search_log(spark, data_dir), stop_words(spark, data_dir), k)
    path = new_output_path(spark, "top_keywords")
    write_tsv(top.select("keyword", "occurrences"), path, order_by=["rank"], single_file=True)
    return read_tsv(spark, path, "keyword string, occurrences bigint", line_number="rank")


TOP_KEYWORDS_SQL = f"""
WITH {_WORDS_CTE}, c AS (SELECT keyword, count(*) AS occurrences FROM k GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, keyword) AS INTEGER) AS rank,
       keyword, occurrences
FROM c ORDER BY occurrences DESC, keyword LIMIT 50
"""


def ranked_keyword_file(spark: SparkSession, data_dir: str, k: int = 1000) -> DataFrame:
    """The ``k`` most frequent keywords saved as one ordered TSV file, read back with ranks."""
    return top_keywords(spark, data_dir, k)


RANKED_KEYWORD_FILE_SQL = TOP_KEYWORDS_SQL.replace("LIMIT 50", "LIMIT 1000")


def keyword_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each non-stop query keyword per day."""
    return ops.keyword_daily_counts(search_log(spark, data_dir), stop_words(spark, data_dir))


KEYWORD_DAILY_COUNTS_SQL = f"""
WITH {_WORDS_CTE}
SELECT CAST(query_time AS DATE) AS search_date, keyword, count(*) AS occurrences
FROM k WHERE query_time IS NOT NULL GROUP BY 1, 2
"""


def trending_keywords(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Per week, the keywords whose occurrences rose most over the previous week."""
    return ops.trending_keywords(search_log(spark, data_dir), stop_words(spark, data_dir), k)


TRENDING_KEYWORDS_SQL = f"""
WITH {_WORDS_CTE},
c AS (SELECT CAST(date_trunc('week', query_time) AS DATE) AS week_start, keyword, count(*) AS occurrences
      FROM k WHERE query_time IS NOT NULL GROUP BY 1, 2),
j AS (SELECT c.week_start, c.keyword, c.occurrences, coalesce(p.occurrences, 0) AS prev_occurrences,
             c.occurrences - coalesce(p.occurrences, 0) AS increase
      FROM c LEFT JOIN c p ON p.keyword = c.keyword AND p.week_start + INTERVAL 7 DAY = c.week_start),
r AS (SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY increase DESC, keyword) AS rank
      FROM j WHERE increase > 0)
SELECT week_start, CAST(rank AS INTEGER) AS rank, keyword, occurrences, prev_occurrences, increase
FROM r WHERE rank <= 20
"""


def keyword_pair_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often two non-stop keywords appear in the same query row."""
    return ops.keyword_pair_cooccurrence(search_log(spark, data_dir), stop_words(spark, data_dir))


KEYWORD_PAIR_COOCCURRENCE_SQL = """
WITH r AS (SELECT row_number() OVER () AS rid, anon_id, query FROM search_log WHERE query IS NOT NULL),
w AS (SELECT DISTINCT rid, anon_id,
             unnest(list_filter(string_split(query, ' '), lambda x: x <> '')) AS keyword FROM r),
k AS (SELECT * FROM w WHERE keyword NOT IN (SELECT word FROM stop_words))
SELECT a.keyword AS word_a, b.keyword AS word_b, count(*) AS rows, count(DISTINCT a.anon_id) AS users
FROM k a JOIN k b ON a.rid = b.rid AND a.keyword < b.keyword
GROUP BY 1, 2
"""


def user_top_keywords(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Each user's ``k`` most used non-stop keywords."""
    return ops.user_top_keywords(search_log(spark, data_dir), stop_words(spark, data_dir), k)


USER_TOP_KEYWORDS_SQL = f"""
WITH {_WORDS_CTE},
c AS (SELECT anon_id, keyword, count(*) AS occurrences FROM k GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY anon_id ORDER BY occurrences DESC, keyword) AS rank FROM c)
SELECT anon_id, CAST(rank AS INTEGER) AS rank, keyword, occurrences FROM r WHERE rank <= 3
"""


def approx_heavy_hitter_keywords(spark: SparkSession, data_dir: str,
                                 share: float = 0.001) -> DataFrame:
    """Non-stop keywords whose share of all occurrences exceeds ``share``."""
    return heavy_hitter_keywords(search_log(spark, data_dir), stop_words(spark, data_dir), share)


APPROX_HEAVY_HITTER_KEYWORDS_SQL = f"""
WITH {_WORDS_CTE}, c AS (SELECT keyword, count(*) AS occurrences FROM k GROUP BY 1)
SELECT keyword, occurrences FROM c WHERE occurrences > 0.001 * (SELECT sum(occurrences) FROM c)
"""
