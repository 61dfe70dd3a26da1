"""Coverage, ingestion, session, graph and sketch jobs."""

from __future__ import annotations

import pytest
from conftest import assert_same, duck

from searchlens.plans import coverage, graphs, ingest, sessions, sketches

CASES = [
    (coverage.resolvable_searches, coverage.RESOLVABLE_SEARCHES_SQL),
    (coverage.resolvable_search_share, coverage.RESOLVABLE_SEARCH_SHARE_SQL),
    (coverage.daily_resolvable_share, coverage.DAILY_RESOLVABLE_SHARE_SQL),
    (coverage.unresolvable_top_keywords, coverage.UNRESOLVABLE_TOP_KEYWORDS_SQL),
    (coverage.link_searches_to_articles, coverage.LINK_SEARCHES_TO_ARTICLES_SQL),
    (ingest.ingest_log_lines, ingest.INGEST_LOG_LINES_SQL),
    (ingest.log_line_quality_report, ingest.LOG_LINE_QUALITY_REPORT_SQL),
    (ingest.merge_new_log_lines, ingest.MERGE_NEW_LOG_LINES_SQL),
    (sessions.user_sessions, sessions.USER_SESSIONS_SQL),
    (sessions.session_length_distribution, sessions.SESSION_LENGTH_DISTRIBUTION_SQL),
    (sessions.query_reformulations, sessions.QUERY_REFORMULATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_tables(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def _click_edges(data_dir):
    return duck(data_dir).execute(
        "SELECT DISTINCT query, click_url FROM search_log "
        "WHERE query IS NOT NULL AND click_url IS NOT NULL").fetchall()


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for q, u in edges:
        a, b = find(("q", q)), find(("u", u))
        if a != b:
            parent[a] = b
    groups = {}
    for q, _ in edges:
        groups.setdefault(find(("q", q)), set()).add(q)
    return {q: (min(g, key=lambda s: s.encode()), len(g)) for g in groups.values() for q in g}


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_query_clusters_match_union_find(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    want = _components(_click_edges(data_dir))
    got = {r["query"]: (r["cluster_id"], r["cluster_queries"])
           for r in graphs.query_clusters_by_shared_clicks(spark, data_dir).collect()}
    assert got == want


def _pagerank(data_dir, damping=0.85):
    import numpy as np
    rows = duck(data_dir).execute("""
        WITH r AS (SELECT anon_id, query_time, click_url, item_rank FROM search_log
                   WHERE click_url IS NOT NULL AND query_time IS NOT NULL),
        o AS (SELECT click_url, lag(click_url) OVER (PARTITION BY anon_id
                     ORDER BY query_time, click_url, item_rank NULLS FIRST) AS prev FROM r)
        SELECT prev, click_url, count(*) FROM o WHERE prev IS NOT NULL AND prev <> click_url GROUP BY 1, 2
    """).fetchall()
    nodes = sorted(r[0] for r in duck(data_dir).execute(
        "SELECT DISTINCT click_url FROM search_log WHERE click_url IS NOT NULL AND query_time IS NOT NULL"
    ).fetchall())
    pos = {u: i for i, u in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for a, b, w in rows:
        m[pos[b], pos[a]] += w
    out = m.sum(axis=0)
    score = np.full(n, 1.0 / n)
    for _ in range(1000):
        flow = m @ np.divide(score, out, out=np.zeros(n), where=out > 0)
        dangling = score[out == 0].sum()
        new = (1 - damping) / n + damping * (flow + dangling / n)
        if np.abs(new - score).sum() < 1e-14:
            score = new
            break
        score = new
    return dict(zip(nodes, score))


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_url_rank_matches_power_iteration(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    want = _pagerank(data_dir)
    got = {r["click_url"]: r["score"] for r in graphs.url_rank_by_coclick(spark, data_dir).collect()}
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for url, score in want.items():
        assert got[url] == pytest.approx(score, rel=1e-6, abs=1e-12)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_daily_active_users_within_two_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = dict(duck(data_dir).execute(
        "SELECT CAST(query_time AS DATE), count(DISTINCT anon_id) FROM search_log "
        "WHERE query_time IS NOT NULL GROUP BY 1").fetchall())
    got = {r["search_date"]: r["users"] for r in sketches.approx_daily_active_users(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for day, users in exact.items():
        assert abs(got[day] - users) <= 0.02 * users


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_popular_urls_threshold(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = dict(duck(data_dir).execute(
        "SELECT click_url, count(DISTINCT anon_id) FROM search_log WHERE anon_id IS NOT NULL "
        "AND query IS NOT NULL AND query_time IS NOT NULL AND item_rank IS NOT NULL "
        "AND click_url IS NOT NULL GROUP BY 1").fetchall())
    got = {r["click_url"]: r["users"] for r in sketches.approx_popular_urls(spark, data_dir).collect()}
    for url, users in exact.items():
        if users >= 11:
            assert url in got
        if users <= 9:
            assert url not in got
    for url, users in got.items():
        assert abs(users - exact[url]) <= 0.05 * exact[url]


def test_query_clusters_on_a_long_chain(spark):
    # Made-up clicks forming one chain q000 - u0 - q001 - u1 - ... of 300
    # queries, listed from the far end, plus a separate pair.
    from datetime import datetime
    from searchlens.operators.graph import query_clusters
    n = 300
    rows = []
    for i in reversed(range(n - 1)):
        rows.append((1, f"q{i:03d}", datetime(2019, 3, 1), 1, f"http://u{i}.example"))
        rows.append((1, f"q{i + 1:03d}", datetime(2019, 3, 1), 1, f"http://u{i}.example"))
    rows += [(2, "zz", datetime(2019, 3, 1), 1, "http://solo.example"),
             (2, "zy", datetime(2019, 3, 1), 1, "http://solo.example")]
    log = spark.createDataFrame(rows, "anon_id bigint, query string, query_time timestamp_ntz, "
                                      "item_rank int, click_url string")
    got = {r["query"]: (r["cluster_id"], r["cluster_queries"]) for r in query_clusters(log).collect()}
    assert len(got) == n + 2
    assert all(got[f"q{i:03d}"] == ("q000", n) for i in range(n))
    assert got["zz"] == ("zy", 2) and got["zy"] == ("zy", 2)
