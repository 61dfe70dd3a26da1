"""Search-log jobs against their SQL statements, on the shared tables and the odd ones."""

from __future__ import annotations

import pytest
from conftest import assert_same

from searchlens.plans import logs

CASES = [
    (logs.daily_search_counts, logs.DAILY_SEARCH_COUNTS_SQL),
    (logs.search_outcome_shares, logs.SEARCH_OUTCOME_SHARES_SQL),
    (logs.popular_urls, logs.POPULAR_URLS_SQL),
    (logs.daily_outcome_shares, logs.DAILY_OUTCOME_SHARES_SQL),
    (logs.click_rank_distribution, logs.CLICK_RANK_DISTRIBUTION_SQL),
    (logs.hourly_search_profile, logs.HOURLY_SEARCH_PROFILE_SQL),
    (logs.daily_active_users, logs.DAILY_ACTIVE_USERS_SQL),
    (logs.query_length_distribution, logs.QUERY_LENGTH_DISTRIBUTION_SQL),
    (logs.duplicate_log_rows, logs.DUPLICATE_LOG_ROWS_SQL),
    (logs.dedupe_search_log, logs.DEDUPE_SEARCH_LOG_SQL),
    (logs.url_click_stats, logs.URL_CLICK_STATS_SQL),
    (logs.host_popularity, logs.HOST_POPULARITY_SQL),
    (logs.query_url_click_pairs, logs.QUERY_URL_CLICK_PAIRS_SQL),
    (logs.user_activity_summary, logs.USER_ACTIVITY_SUMMARY_SQL),
    (logs.new_users_per_day, logs.NEW_USERS_PER_DAY_SQL),
    (logs.robot_users, logs.ROBOT_USERS_SQL),
    (logs.top_queries, logs.TOP_QUERIES_SQL),
    (logs.query_prefix_completions, logs.QUERY_PREFIX_COMPLETIONS_SQL),
    (logs.partition_search_log_by_day, logs.PARTITION_SEARCH_LOG_BY_DAY_SQL),
    (logs.export_search_log_tsv, logs.EXPORT_SEARCH_LOG_TSV_SQL),
    (logs.shareable_search_log, logs.SHAREABLE_SEARCH_LOG_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_tables(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)
