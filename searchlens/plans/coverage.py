"""Jobs measuring which searches article titles can answer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searchlens.operators import coverage as ops
from searchlens.operators.mentions import article_mentions
from searchlens.plans.common import store
from searchlens.sources.tables import search_log, stop_words, titles

# Distinct search rows with their lower-cased words, and the lower-cased
# title vocabulary, as SQL.
_RESOLVABLE_CTE = """
tw AS (SELECT DISTINCT lower(unnest(list_filter(string_split(split_part(title, chr(9), 1), '_'),
                                                lambda x: x <> ''))) AS word
       FROM titles WHERE split_part(title, chr(9), 1) <> ''),
rows AS (SELECT DISTINCT anon_id, query, query_time, item_rank, click_url FROM search_log),
qw AS (SELECT DISTINCT query, unnest(list_filter(string_split(lower(query), ' '), lambda x: x <> '')) AS word
       FROM (SELECT DISTINCT query FROM search_log WHERE query IS NOT NULL)),
qr AS (SELECT query, bool_or(tw.word IS NOT NULL) AS resolvable
       FROM qw LEFT JOIN tw USING (word) GROUP BY 1),
r AS (SELECT rows.*, qr.resolvable FROM rows JOIN qr USING (query))
"""


def resolvable_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct search flagged by whether it shares a word with some title."""
    return ops.resolvable_searches(search_log(spark, data_dir), titles(spark, data_dir))


RESOLVABLE_SEARCHES_SQL = f"""
WITH {_RESOLVABLE_CTE}
SELECT anon_id, query, query_time, item_rank, click_url, resolvable FROM r
"""


def resolvable_search_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of distinct searches titles can and cannot answer. Written to a folder."""
    summary = ops.resolvable_summary(search_log(spark, data_dir), titles(spark, data_dir))
    return store(summary, "resolvable_search_share")


RESOLVABLE_SEARCH_SHARE_SQL = f"""
WITH {_RESOLVABLE_CTE}
SELECT resolvable, count(*) AS searches, 100.0::DOUBLE * count(*) / sum(count(*)) OVER () AS pct
FROM r GROUP BY 1
"""


def daily_resolvable_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the share of distinct searches some title can answer."""
    return ops.daily_resolvable_share(search_log(spark, data_dir), titles(spark, data_dir))


DAILY_RESOLVABLE_SHARE_SQL = f"""
WITH {_RESOLVABLE_CTE}
SELECT CAST(query_time AS DATE) AS search_date, count(*) AS searches,
       count(*) FILTER (WHERE resolvable) AS resolvable,
       100.0::DOUBLE * count(*) FILTER (WHERE resolvable) / count(*) AS pct
FROM r GROUP BY 1
"""


def unresolvable_top_keywords(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The most searched keywords that no title contains: a content gap list."""
    return ops.unresolvable_top_keywords(search_log(spark, data_dir), stop_words(spark, data_dir),
                                         titles(spark, data_dir), k)


UNRESOLVABLE_TOP_KEYWORDS_SQL = """
WITH tw AS (SELECT DISTINCT lower(unnest(list_filter(string_split(split_part(title, chr(9), 1), '_'),
                                                     lambda x: x <> ''))) AS word
            FROM titles WHERE split_part(title, chr(9), 1) <> ''),
w AS (SELECT anon_id, unnest(list_filter(string_split(lower(query), ' '), lambda x: x <> '')) AS keyword
      FROM search_log WHERE query IS NOT NULL),
k AS (SELECT * FROM w WHERE keyword NOT IN (SELECT word FROM stop_words)
                        AND keyword NOT IN (SELECT word FROM tw)),
c AS (SELECT keyword, count(*) AS occurrences, count(DISTINCT anon_id) AS users FROM k GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, keyword) AS INTEGER) AS rank,
       keyword, occurrences, users
FROM c ORDER BY occurrences DESC, keyword LIMIT 50
"""


def match_query_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each word of every search, marked by whether some article title contains it."""
    return ops.match_keywords(search_log(spark, data_dir), titles(spark, data_dir))


MATCH_QUERY_WORDS_SQL = """
WITH t AS (SELECT DISTINCT lower(unnest(string_split(split_part(title, chr(9), 1), '_'))) AS word FROM titles),
w AS (SELECT *, lower(unnest(string_split(query, ' '))) AS keyword FROM search_log)
SELECT w.*, keyword IN (SELECT word FROM t) AS matched FROM w WHERE keyword <> ''
"""


def keyword_spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every searched word that no title contains, the likeliest title word one typing error away."""
    return ops.spelling_suggestions(search_log(spark, data_dir), titles(spark, data_dir))


def link_searches_to_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The articles that each distinct search mentions by name, with the place of the mention."""
    return article_mentions(search_log(spark, data_dir), titles(spark, data_dir))


LINK_SEARCHES_TO_ARTICLES_SQL = """
WITH t AS (SELECT DISTINCT split_part(title, chr(9), 1) AS title FROM titles),
n AS (SELECT title, list_filter(string_split(replace(lower(title), '_', ' '), ' '), lambda x: x <> '') AS words FROM t),
q AS (SELECT DISTINCT list_filter(string_split(lower(query), ' '), lambda x: x <> '') AS words FROM search_log
      WHERE query IS NOT NULL),
p AS (SELECT words, unnest(range(1, len(words) + 1)) AS position FROM q),
r AS (SELECT words, position, unnest(range(position + 1, len(words) + 2)) AS stop FROM p),
m AS (SELECT array_to_string(r.words, ' ') AS search, position, stop, title
      FROM r JOIN n ON array_to_string(r.words[position:stop - 1], ' ') = array_to_string(n.words, ' '))
SELECT search, CAST(position AS INTEGER) AS position, md5(title) AS article_id, title
FROM m WHERE NOT EXISTS (
    SELECT 1 FROM m AS o WHERE o.search = m.search AND o.position <= m.position AND o.stop >= m.stop
                           AND o.stop - o.position > m.stop - m.position)
"""
