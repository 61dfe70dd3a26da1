"""Keyword jobs against their SQL statements."""

from __future__ import annotations

import pytest
from conftest import assert_same

from searchlens.plans import keywords

CASES = [
    (keywords.keyword_counts, keywords.KEYWORD_COUNTS_SQL),
    (keywords.top_keywords, keywords.TOP_KEYWORDS_SQL),
    (keywords.ranked_keyword_file, keywords.RANKED_KEYWORD_FILE_SQL),
    (keywords.keyword_daily_counts, keywords.KEYWORD_DAILY_COUNTS_SQL),
    (keywords.trending_keywords, keywords.TRENDING_KEYWORDS_SQL),
    (keywords.keyword_pair_cooccurrence, keywords.KEYWORD_PAIR_COOCCURRENCE_SQL),
    (keywords.user_top_keywords, keywords.USER_TOP_KEYWORDS_SQL),
    (keywords.approx_heavy_hitter_keywords, keywords.APPROX_HEAVY_HITTER_KEYWORDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_tables(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_top_keywords_break_ties_by_keyword(spark):
    rows = [(1, "b a", None, None, None), (2, "a b c", None, None, None), (3, "c", None, None, None)]
    log = spark.createDataFrame(rows, "anon_id bigint, query string, query_time timestamp_ntz, "
                                      "item_rank int, click_url string")
    stops = spark.createDataFrame([("zz",)], "word string")
    from searchlens.operators.keywords import top_keywords
    got = [tuple(r) for r in top_keywords(log, stops, 2).orderBy("rank").collect()]
    assert got == [(1, "a", 2), (2, "b", 2)]
