"""Title, index and look-up jobs against their SQL statements."""

from __future__ import annotations

import pytest
from conftest import assert_same, duck

from searchlens.plans import index, titles

CASES = [
    (titles.initial_letter_histogram, titles.INITIAL_LETTER_HISTOGRAM_SQL),
    (titles.initial_letter_histogram_sample, titles.INITIAL_LETTER_HISTOGRAM_SAMPLE_SQL),
    (titles.initial_letter_histogram_sample_50, titles.INITIAL_LETTER_HISTOGRAM_SAMPLE_50_SQL),
    (titles.range_split_points, titles.RANGE_SPLIT_POINTS_SQL),
    (titles.range_split_points_all_titles, titles.RANGE_SPLIT_POINTS_ALL_TITLES_SQL),
    (titles.title_vocabulary, titles.TITLE_VOCABULARY_SQL),
    (titles.sorted_title_vocabulary, titles.SORTED_TITLE_VOCABULARY_SQL),
    (titles.stop_word_list, titles.STOP_WORD_LIST_SQL),
    (titles.title_case_collisions, titles.TITLE_CASE_COLLISIONS_SQL),
    (index.build_content_table, index.BUILD_CONTENT_TABLE_SQL),
    (index.build_keyword_index, index.BUILD_KEYWORD_INDEX_SQL),
    (index.build_folded_keyword_index, index.BUILD_FOLDED_KEYWORD_INDEX_SQL),
    (index.keyword_posting_lists, index.KEYWORD_POSTING_LISTS_SQL),
    (index.lookup_keyword, index.LOOKUP_KEYWORD_SQL),
    (index.answer_lookup_requests, index.ANSWER_LOOKUP_REQUESTS_SQL),
    (index.popular_keyword_lookup_draws, index.POPULAR_KEYWORD_LOOKUP_DRAWS_SQL),
    (index.load_title_batches, index.LOAD_TITLE_BATCHES_SQL),
    (index.update_keyword_index, index.UPDATE_KEYWORD_INDEX_SQL),
    (index.search_stored_titles, index.SEARCH_STORED_TITLES_SQL),
    (index.keyword_lookup_from_ranked_file, index.KEYWORD_LOOKUP_FROM_RANKED_FILE_SQL),
    (index.article_title_demand, index.ARTICLE_TITLE_DEMAND_SQL),
    (index.conjunctive_title_search, index.CONJUNCTIVE_TITLE_SEARCH_SQL),
    (index.top_keyword_article_counts, index.TOP_KEYWORD_ARTICLE_COUNTS_SQL),
    (index.lookup_hit_rate_per_day, index.LOOKUP_HIT_RATE_PER_DAY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_tables(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def _sorted_words(data_dir):
    sql = """
    SELECT lower(unnest(list_filter(string_split(split_part(title, chr(9), 1), '_'), lambda x: x <> ''))) AS w
    FROM titles ORDER BY w"""
    return [r[0] for r in duck(data_dir).execute(sql).fetchall()]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_split_points_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    words = _sorted_words(data_dir)
    n = len(words)
    got = sorted(tuple(r) for r in titles.approx_range_split_points(spark, data_dir).collect())
    assert [g[0] for g in got] == list(range(1, 10))
    previous = ""
    for split_no, boundary in got:
        before = sum(1 for w in words if w < boundary)
        at_or_before = sum(1 for w in words if w <= boundary)
        assert before <= split_no * n / 10 + 0.005 * n
        assert at_or_before >= split_no * n / 10 - 0.005 * n
        assert boundary >= previous
        previous = boundary


def test_sorted_vocabulary_writes_one_ordered_file_per_range(spark, sf001):
    import glob
    import os

    import pyarrow.parquet as pq

    from searchlens.session import shared_dir
    before = set(glob.glob(f"{shared_dir(spark)}/searchlens/sorted_title_vocabulary/*"))
    titles.sorted_title_vocabulary(spark, sf001)
    (folder,) = set(glob.glob(f"{shared_dir(spark)}/searchlens/sorted_title_vocabulary/*")) - before
    ranges = sorted(glob.glob(os.path.join(folder, "range_id=*")), key=lambda p: int(p.rsplit("=", 1)[1]))
    assert len(ranges) >= 2
    previous = b""
    for range_folder in ranges:
        files = glob.glob(os.path.join(range_folder, "*.parquet"))
        assert len(files) == 1
        words = [w.encode() for w in pq.read_table(files[0]).column("keyword").to_pylist()]
        assert words == sorted(words) and (not previous or previous < words[0])
        previous = words[-1]
