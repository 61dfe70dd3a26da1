"""Session quality, retention, ranked search, and results kept up to date with deliveries."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from conftest import assert_same, duck
from pyspark.sql import functions as F

from searchlens.operators import graph
from searchlens.operators import logs as log_ops
from searchlens.operators import sessions as session_ops
from searchlens.operators.ranking import ranked_title_search
from searchlens.plans import gains, index, logs, sessions, sketches
from searchlens.sources.tables import LOG_LINES_SCHEMA, SEARCH_LOG_SCHEMA, search_log

CASES = [
    (sessions.session_abandonment, sessions.SESSION_ABANDONMENT_SQL),
    (sessions.related_searches, sessions.RELATED_SEARCHES_SQL),
    (logs.weekly_user_retention, logs.WEEKLY_USER_RETENTION_SQL),
    (index.ranked_title_search, index.RANKED_TITLE_SEARCH_SQL),
    (gains.title_load_gains, gains.TITLE_LOAD_GAINS_SQL),
    (gains.update_daily_report, gains.UPDATE_DAILY_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_matches_sql(spark, request, tables, job, sql):
    data_dir = request.getfixturevalue(tables)
    assert_same(job(spark, data_dir), data_dir, sql)


def _log(spark, rows):
    return spark.createDataFrame(rows, SEARCH_LOG_SCHEMA)


def test_abandoned_sessions_around_midnight_and_at_thirty_minutes(spark):
    late, step = datetime(2019, 3, 1, 23, 50), timedelta(minutes=30)
    rows = [(1, "a", late, None, None), (1, "b", late + step, None, "u"),  # one session, past midnight, with a click
            (2, "a", late, None, None), (2, "b", late + step + timedelta(seconds=1), None, None),  # two sessions
            (3, None, late, None, None), (3, None, late, 4, None), (3, "c", None, 1, "u"), (4, "d", None, None, None)]
    found = session_ops.session_abandonment(_log(spark, rows + rows[:3])).collect()
    assert {tuple(r) for r in found} == {(date(2019, 3, 1), 3, 1, 100 / 3), (date(2019, 3, 2), 1, 1, 100.0)}


def test_related_searches_by_hand(spark):
    at = lambda minute: datetime(2019, 3, 1, 10) + timedelta(minutes=minute)
    rows = [(u, q, at(m), None, None) for u, q, m in [
        (1, "Fox", 0), (1, " hen ", 10), (1, "fox", 20), (2, "hen", 0), (2, "FOX", 0), (2, "owl", 30), (2, None, 31),
        (3, "fox", 0), (3, "owl", 40), (4, "alone", 0)]]
    found = session_ops.related_searches(_log(spark, rows), k=1).collect()
    assert {tuple(r) for r in found} == {("fox", 1, "hen", 2), ("hen", 1, "fox", 2), ("owl", 1, "fox", 1)}


def test_users_who_skip_weeks_count_again_on_return(spark):
    day = lambda d: datetime(2019, 3, d, 12)
    rows = [(u, "q", d, None, None) for u, d in [(1, day(3)), (1, day(4)), (2, day(4)), (2, day(10)), (2, day(18)), (3, None)]]
    found = log_ops.weekly_user_retention(_log(spark, rows)).collect()
    assert {tuple(r) for r in found} == {
        (date(2019, 2, 25), 0, 1, 1, 100.0), (date(2019, 2, 25), 1, 1, 1, 100.0),
        (date(2019, 3, 4), 0, 1, 1, 100.0), (date(2019, 3, 4), 2, 1, 1, 100.0)}


def test_period_users_are_close_to_exact_and_clicks_are_exact(spark, sf001):
    found = {tuple(r)[:3]: (r.clicks, r.users) for r in sketches.url_users_by_period(spark, sf001).collect()}
    want = duck(sf001).execute("""
        SELECT period, CAST(date_trunc(period, query_time) AS DATE), click_url, count(*), count(DISTINCT anon_id)
        FROM search_log, (VALUES ('week'), ('month')) p(period)
        WHERE anon_id + item_rank IS NOT NULL AND query IS NOT NULL AND query_time IS NOT NULL AND click_url IS NOT NULL
        GROUP BY ALL""").fetchall()
    assert len(found) == len(want)
    for *key, clicks, users in want:
        assert found[tuple(key)][0] == clicks and abs(found[tuple(key)][1] - users) <= 0.05 * users


def test_busy_urls_are_spread_and_change_no_result(spark, sf0001, monkeypatch):
    log = search_log(spark, sf0001)
    clusters, ranks = ({tuple(r)[0]: tuple(r)[1:] for r in job(log).collect()} for job in (graph.query_clusters, graph.url_rank))
    monkeypatch.setattr(graph, "BUSY", 3)
    assert {r["query"]: (r["cluster_id"], r["cluster_queries"]) for r in graph.query_clusters(log).collect()} == clusters
    found = {r["click_url"]: r["score"] for r in graph.url_rank(log).collect()}
    assert found.keys() == ranks.keys() and all(abs(found[u] - ranks[u][0]) < 1e-8 for u in found)
    monkeypatch.setattr(graph, "BUSY", 100)
    one = spark.range(1000).selectExpr("id AS qid", "'u' AS click_url")
    parts = graph.split_busy_urls(one).repartition(8, "click_url").groupBy(F.spark_partition_id()).count().collect()
    assert len(parts) > 3 and max(r["count"] for r in parts) < 600


def test_host_users_and_clicks_by_hand(spark):
    rows = [(1, "q", None, 1, "http://www.A.com/x"), (1, "q", None, 1, "http://a.com"), (2, "q", datetime(2019, 3, 1), 1, "http://a.com"),
            (2, "q", datetime(2019, 3, 1), 1, "http://a.com"), (3, "q", None, 1, "http://"), (3, "q", None, 1, None)]
    assert [tuple(r) for r in log_ops.host_popularity(_log(spark, rows)).select("host", "users", "clicks", "urls").collect()] == [
        ("a.com", 2, 4, 2)]
    assert {tuple(r) for r in log_ops.host_daily_clicks(_log(spark, rows)).select("host", "click_date", "clicks", "users").collect()} == {
        ("a.com", None, 2, 1), ("a.com", date(2019, 3, 1), 2, 1)}


def test_the_common_word_of_a_request_alone_gives_only_its_best_titles(spark):
    titles = spark.createDataFrame([(f"The_{i:03}" + "_x" * (i % 7),) for i in range(300)] + [("Red_the_fox",), ("the",), ("_",)], "title string")
    requests = spark.createDataFrame([(1, "fox THE"), (2, "the the"), (3, "the fox"), (4, "owl"), (5, None), (6, " ")],
                                     "request_id long, keyword string")
    found = {}
    for row in sorted(ranked_title_search(titles, requests, k=3).collect()):
        found.setdefault(row.request_id, []).append(row.title)
    assert found == {1: ["Red_the_fox", "the", "The_000"], 3: ["Red_the_fox", "the", "The_000"], 2: ["the", "The_000", "The_007"]}


def test_a_delivery_again_changes_nothing_and_other_dates_stay_untouched(spark, tmp_path):
    # Log lines made up for this test.
    history = _log(spark, [(1, "q", datetime(2019, 3, d, 9), None, None) for d in (1, 1, 2)])
    report = gains.DailyReport(history, str(tmp_path))
    untouched = {p: p.stat().st_mtime_ns for p in (tmp_path / "report" / "search_date=2019-03-02").iterdir()}
    lines = spark.createDataFrame([("f", 1, "AnonID\tQuery"), ("f", 2, "2\tx\t2019-03-01 10:00:00\t1\tu"), ("f", 3, "3\ty\tnever")],
                                  LOG_LINES_SCHEMA)
    for _ in range(2):
        report.deliver(lines)
        assert {tuple(r) for r in report.read().collect()} == {
            (date(2019, 3, 1), 3, 1, 2, 1), (date(2019, 3, 2), 1, 0, 1, 0), (None, 1, 0, 1, 1)}
    assert untouched == {p: p.stat().st_mtime_ns for p in (tmp_path / "report" / "search_date=2019-03-02").iterdir()}


def test_a_repeated_title_load_changes_no_gain(spark, tmp_path):
    titles = lambda *names: spark.createDataFrame([(n,) for n in names], "title string")
    log = _log(spark, [(i, q, None, None, None) for i, q in enumerate(["red fox", "FOX", "hen", "owl", None, " "])])
    kept = gains.SearchGains(log, str(tmp_path / "gains"))
    kept.add(titles("Red_Hen"), 0, first=True)
    for load_no in (1, 1, 2, 2):
        kept.add([titles("Red_Hen", "Fox"), titles("fox", "fox")][load_no - 1], load_no)
    assert sorted(map(tuple, kept.report([1, 2]).collect())) == [(1, 1, 1, 3, 75.0), (2, 1, 0, 3, 75.0)]
    # Each query's text is stored once; the other tables hold its number.
    assert [name for name in ("searches", "words", "answered") if "query" in spark.read.parquet(f"{kept.path}/{name}").columns] == ["searches"]
