"""Shape of the physical plans: what must hold for the jobs to scale."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from searchlens.functions.text import hour_index
from searchlens.operators import graph
from searchlens.operators import keywords as kops
from searchlens.operators import logs as lops
from searchlens.operators import sessions as sops
from searchlens.plans import coverage, index, keywords, logs, titles
from searchlens.sources.tables import search_log, stop_words

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                "MapInPandas")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


BATCH_JOBS = [
    logs.daily_outcome_shares, logs.hourly_search_profile, logs.host_popularity,
    logs.user_activity_summary, logs.new_users_per_day, logs.robot_users, logs.top_queries,
    logs.query_prefix_completions, keywords.keyword_counts, keywords.trending_keywords,
    keywords.keyword_pair_cooccurrence, keywords.user_top_keywords,
    titles.initial_letter_histogram_sample, titles.title_vocabulary, titles.title_case_collisions,
    index.keyword_posting_lists, index.answer_lookup_requests, index.conjunctive_title_search,
    index.lookup_hit_rate_per_day, coverage.resolvable_searches, coverage.daily_resolvable_share,
]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_python_evaluation(spark, sf0001, job):
    text = plan(job(spark, sf0001))
    assert not any(node in text for node in PYTHON_NODES)


def test_keyword_counts_broadcast_stop_list_and_partial_count(spark, sf0001):
    text = plan(kops.keyword_counts(search_log(spark, sf0001), stop_words(spark, sf0001)))
    assert "BroadcastHashJoin" in text and "LeftAnti" in text
    assert "partial_count" in text
    assert "ReadSchema: struct<query:string>" in text


def test_top_keywords_without_full_sort(spark, sf0001):
    text = plan(kops.top_keywords(search_log(spark, sf0001), stop_words(spark, sf0001)))
    assert "TakeOrderedAndProject" in text


@pytest.mark.parametrize("make", [
    lambda log, stops: lops.query_prefix_completions(log),
    lambda log, stops: kops.user_top_keywords(log, stops),
    lambda log, stops: kops.trending_keywords(log, stops),
], ids=["prefix_completions", "user_top_keywords", "trending_keywords"])
def test_per_group_top_k_limited_before_shuffle(spark, sf0001, make):
    text = plan(make(search_log(spark, sf0001), stop_words(spark, sf0001)))
    assert "WindowGroupLimit" in text


@pytest.mark.parametrize("job", [sops.query_reformulations, graph.click_transitions],
                         ids=["query_reformulations", "click_transitions"])
def test_row_windows_are_split_by_hour(spark, sf0001, job):
    text = plan(job(search_log(spark, sf0001)))
    # A window over all of one user's rows in time order would put a robot
    # account's rows into one task; row windows must also split by hour.
    assert not re.search(r"windowspecdefinition\(anon_id#\d+L?, query_time#\d+ ASC", text)
    assert re.search(r"windowspecdefinition\(anon_id#\d+L?, _chunk#\d+, query_time#\d+ ASC", text)


def test_session_marks_are_split_by_hour(spark, sf0001):
    times = search_log(spark, sf0001).select("anon_id", "query_time").where("query_time IS NOT NULL")
    rows = sops.with_previous(times.distinct().withColumn("_chunk", hour_index("query_time")),
                              "anon_id", ["query_time"], ["query_time"])
    text = plan(rows)
    assert not re.search(r"windowspecdefinition\(anon_id#\d+L?, query_time#\d+ ASC", text)
    assert re.search(r"windowspecdefinition\(anon_id#\d+L?, _chunk#\d+, query_time#\d+ ASC", text)


def test_log_scan_reads_only_needed_columns(spark, sf0001):
    text = plan(lops.searches_per_day(search_log(spark, sf0001)))
    assert "ReadSchema: struct<query_time:timestamp_ntz>" in text


def test_top_lists_count_users_only_for_kept_rows(spark, sf0001):
    from searchlens.operators import coverage as cops
    from searchlens.sources.tables import titles as read_titles_table
    log = search_log(spark, sf0001)
    for df in [lops.top_queries(log),
               cops.unresolvable_top_keywords(log, stop_words(spark, sf0001), read_titles_table(spark, sf0001))]:
        text = plan(df)
        assert "LeftSemi" in text
