"""Small hand-built cases, including odd rows, with exact expected results.

All rows here are made up for the tests.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from searchlens.operators import coverage, index, keywords, lexicon, logs, sessions
from searchlens.sources.rawlog import drop_header, parse_log_lines, read_log_text, read_search_log
from searchlens.sources.tables import (
    LOG_COLUMNS,
    SEARCH_LOG_SCHEMA,
    clean_titles,
    read_stopwords,
    read_titles,
    stop_word_set,
)
from searchlens.sources.tsv import read_tsv, write_tsv

# A made-up raw log: a header, two identical rows, a rank without URL,
# a double space in a query, a three-field line and a leading quote.
RAW_LOG = [
    "AnonID\tQuery\tQueryTime\tItemRank\tClickURL",
    "1\tred fox\t2006-03-01 08:00:00\t1\thttp://a.example",
    "1\tred fox\t2006-03-01 08:00:00\t1\thttp://a.example",
    "2\tthe fox\t2006-03-01 23:59:59\t2\thttp://a.example",
    "2\tFox  den\t2006-03-02 00:00:00\t\t",
    "3\tzzz\t2006-03-02 09:00:00",
    "3\tthe\t2006-03-02 09:01:00\t3\t",
    "4\t\"qq qq qq\t2006-03-03 10:00:00\t1\thttp://b.example",
]
TITLES = ["Red_Fox", "Red_Fox", "The_fox", "Bora_Bora", "1984_(novel)", "Élan", "Den__of_fox"]
STOPS = ["the", "of", "of"]


@pytest.fixture(scope="module")
def fixture_log(spark):
    lines = spark.createDataFrame([("f", i + 1, line) for i, line in enumerate(RAW_LOG)],
                                  "file_name string, line_no bigint, line string")
    return parse_log_lines(lines)


@pytest.fixture(scope="module")
def fixture_titles(spark):
    return clean_titles(spark.createDataFrame([(t,) for t in TITLES], "title string"))


@pytest.fixture(scope="module")
def fixture_stops(spark):
    return stop_word_set(spark.createDataFrame([(w,) for w in STOPS], "word string"))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_parse_keeps_quote_and_drops_header(fixture_log):
    got = fixture_log.collect()
    assert len(got) == 7
    assert any(r["query"] == '"qq qq qq' for r in got)
    ranked_no_url = [r for r in got if r["query"] == "the"][0]
    assert ranked_no_url["item_rank"] == 3 and ranked_no_url["click_url"] is None


def test_parse_odd_lines(spark):
    # Made-up delivery: a header in the middle, a blank line, an empty query,
    # an impossible date, a sixth field, a carriage return and a bad rank.
    lines = ["1\ta\t2006-03-01 08:00:00", "AnonID\tQuery", "   ", "2\t\t2006-03-01 08:00:00",
             "3\tb\t2006-02-30 08:00:00", "4\tc\t2006-03-01 08:00:00\t1\thttp://x\textra",
             "5\td\t2006-03-01 08:00:00\r", "6\te\t2006-03-01 08:00:00\tx3\t"]
    df = spark.createDataFrame([("f", i + 1, s) for i, s in enumerate(lines)],
                               "file_name string, line_no bigint, line string")
    got = {r["anon_id"]: r for r in parse_log_lines(df).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 6]
    assert got[2]["query"] is None
    assert got[3]["query_time"] is None
    assert got[4]["click_url"] == "http://x"
    assert got[5]["query_time"] == datetime(2006, 3, 1, 8)
    assert got[6]["item_rank"] is None


def test_daily_counts_and_outcomes(fixture_log):
    assert rows(logs.searches_per_day(fixture_log), "search_date", "searches") == [
        (datetime(2006, 3, 1).date(), 3), (datetime(2006, 3, 2).date(), 3),
        (datetime(2006, 3, 3).date(), 1)]
    assert rows(logs.search_outcomes(fixture_log), "outcome", "searches") == [
        ("successful", 5), ("unsuccessful", 2)]


def test_popular_urls_threshold(fixture_log, spark):
    assert logs.popular_urls(fixture_log).count() == 0
    assert rows(logs.popular_urls(fixture_log, 1), "click_url", "users") == [
        ("http://a.example", 2), ("http://b.example", 1)]
    # Made-up clicks: URLs with 9, 10 and 11 users, each user clicking twice.
    data = [(u, "q", datetime(2019, 3, 1), 1, f"http://{n}.example")
            for n in (9, 10, 11) for u in range(n) for _ in range(2)]
    log = spark.createDataFrame(data, SEARCH_LOG_SCHEMA)
    assert rows(logs.popular_urls(log), "click_url", "users") == [
        ("http://10.example", 10), ("http://11.example", 11)]


def test_top_keywords(fixture_log, fixture_stops):
    got = rows(keywords.top_keywords(fixture_log, fixture_stops), "rank", "keyword", "occurrences")
    assert got == [(1, "fox", 3), (2, "qq", 2), (3, "red", 2), (4, '"qq', 1), (5, "Fox", 1),
                   (6, "den", 1), (7, "zzz", 1)]


def test_initial_counts(fixture_titles, fixture_stops):
    got = dict(rows(lexicon.initial_counts(fixture_titles, fixture_stops), "bucket", "words"))
    expected = {"B*": 2, "D*": 1, "F*": 4, "R*": 2, "0...9": 1, "other": 2}
    assert len(got) == 28
    assert {k: v for k, v in got.items() if v} == expected


def test_histogram_of_only_stop_words(spark, fixture_stops):
    only_stops = clean_titles(spark.createDataFrame([("The_of",), ("of",)], "title string"))
    hist = lexicon.initial_histogram(only_stops, fixture_stops).collect()
    assert len(hist) == 28
    assert all(r["words"] == 0 and r["pct"] is None for r in hist)


def test_split_points_and_ranges(fixture_titles, fixture_stops):
    bounds = lexicon.split_points(fixture_titles, 10, sample_size=50)
    assert [r[1] for r in rows(bounds, "split_no", "boundary")] == [
        "1984", "bora", "fox", "fox", "of", "red", "élan"]
    vocab = rows(lexicon.sorted_vocabulary(fixture_titles, fixture_stops, bounds), "keyword", "range_id")
    assert dict(vocab) == {"(novel)": 0, "1984": 1, "bora": 2, "den": 2, "fox": 4, "red": 6,
                           "élan": 7}


def test_sample_does_not_depend_on_partitioning(spark):
    titles = [f"T_{i}" for i in range(500)]
    one = clean_titles(spark.createDataFrame([(t,) for t in titles], "title string").coalesce(1))
    many = clean_titles(spark.createDataFrame([(t,) for t in titles], "title string").repartition(7))
    assert rows(lexicon.sample_titles(one, 20), "title") == rows(lexicon.sample_titles(many, 20), "title")


def test_resolvable_summary(fixture_log, fixture_titles):
    got = rows(coverage.resolvable_summary(fixture_log, fixture_titles), "resolvable", "searches")
    assert got == [(False, 2), (True, 4)]


def test_resolvable_rows_keep_distinct_clicks(spark, fixture_titles):
    # Made-up log: one search with two different clicks, and a query of only spaces.
    data = [(1, "red", datetime(2019, 3, 1), 1, "http://a"), (1, "red", datetime(2019, 3, 1), 2, "http://b"),
            (1, "red", datetime(2019, 3, 1), 2, "http://b"), (2, "   ", datetime(2019, 3, 1), None, None)]
    log = spark.createDataFrame(data, SEARCH_LOG_SCHEMA)
    got = coverage.resolvable_searches(log, fixture_titles).collect()
    assert len(got) == 2 and all(r["resolvable"] for r in got)


def test_content_and_index(fixture_titles):
    content = index.build_content(fixture_titles)
    ids = dict(rows(content, "title", "article_id"))
    assert len(ids) == 6
    assert ids["Red_Fox"] == "96ecf177efb7c03fa7464068cf61c15b"
    idx = index.build_index(content)
    assert idx.count() == 11
    postings = {(r["keyword"], r["article_id"]): r["posting_id"] for r in idx.collect()}
    assert postings[("Fox", ids["Red_Fox"])] == "4c82410843eca7967090ca38717439f4"
    lists = {r["keyword"]: r["articles"] for r in index.posting_lists(idx).collect()}
    assert len(lists) == 10 and lists["fox"] == 2
    assert all(v == 1 for k, v in lists.items() if k != "fox")


def test_lookup_top_keywords(fixture_log, fixture_stops, fixture_titles):
    idx = index.build_index(index.build_content(fixture_titles))
    top = keywords.top_keywords(fixture_log, fixture_stops, 5)
    hits = index.lookup_keywords(idx, top.select("rank", "keyword"))
    assert sorted(r["keyword"] for r in hits.collect()) == ["Fox", "fox", "fox"]


def test_draws_from_short_and_empty_heads(spark, fixture_titles):
    idx = index.build_index(index.build_content(fixture_titles))
    three = spark.createDataFrame([(1, "fox"), (2, "Red"), (3, "Bora")], "rank int, keyword string")
    draws = index.lookup_popular_sample(idx, three, head=5, draws=10)
    assert {r["keyword"] for r in draws.collect()} <= {"fox", "Red", "Bora"}
    assert draws.select("draw_id").distinct().count() == 10
    empty = spark.createDataFrame([], "rank int, keyword string")
    assert index.lookup_popular_sample(idx, empty).count() == 0


def test_tsv_round_trip(spark, tmp_path):
    # Made-up rows with a NULL, leading and trailing spaces, a quote and accents.
    data = [(1, " lead", datetime(2019, 3, 1, 1, 2, 3), None, None),
            (2, 'say "hi" ', None, 5, "http://é.example"), (2, 'say "hi" ', None, 5, "http://é.example")]
    log = spark.createDataFrame(data, SEARCH_LOG_SCHEMA)
    path = str(tmp_path / "tsv")
    write_tsv(log, path)
    back = read_tsv(spark, path, SEARCH_LOG_SCHEMA)
    assert rows(back, *LOG_COLUMNS) == rows(log, *LOG_COLUMNS)


def _brute_sessions(events, gap=timedelta(minutes=30)):
    out = {}
    for user in {u for u, _ in events}:
        times = sorted({t for u, t in events if u == user})
        start = prev = None
        for t in times:
            if prev is None or t - prev > gap:
                start = t
            out[(user, t)] = start
            prev = t
    return out


def test_sessions_match_brute_force(spark):
    # Made-up events: a busy user with gaps just under, at and over 30 minutes
    # across many hours, equal times, and a few quiet users.
    rnd = random.Random(7)
    base = datetime(2019, 3, 1)
    events = []
    t = base
    for _ in range(600):
        t += timedelta(seconds=rnd.choice([0, 5, 600, 1799, 1800, 1801, 3600, 7200]))
        events.append((1, t))
    for user in (2, 3):
        for _ in range(30):
            events.append((user, base + timedelta(seconds=rnd.randrange(0, 3 * 86400))))
    data = [(u, "q", t, None, None) for u, t in events]
    log = spark.createDataFrame(data, SEARCH_LOG_SCHEMA)
    want = _brute_sessions(events)
    got = sessions.assign_sessions(log.select("anon_id", "query_time").distinct())
    got = {(r["anon_id"], r["query_time"]): r["session_start"] for r in got.collect()}
    assert got == want
    counted = sessions.user_sessions(log).collect()
    assert len(counted) == len({(user, start) for (user, _), start in want.items()})
    assert sum(r["log_rows"] for r in counted) == len(events)


def test_reformulations_within_session(spark):
    # Made-up session: a, a, b within minutes, then c after an hour, then d.
    t = datetime(2019, 3, 1, 10)
    data = [(1, "a", t, None, None), (1, "a", t + timedelta(minutes=1), None, None),
            (1, "b", t + timedelta(minutes=30, seconds=60), None, None),
            (1, "c", t + timedelta(hours=2), None, None),
            (1, "d", t + timedelta(hours=2, minutes=30), None, None)]
    log = spark.createDataFrame(data, SEARCH_LOG_SCHEMA)
    got = rows(sessions.query_reformulations(log), "from_query", "to_query", "times")
    assert got == [("a", "b", 1), ("c", "d", 1)]


def test_read_log_text_numbers_lines_across_splits(spark, tmp_path):
    # Made-up raw files: one large enough to be read as several splits.
    big = [f"{i}\tq{i}\t2019-03-01 00:00:00" for i in range(20000)]
    (tmp_path / "a.txt").write_text("\n".join(big) + "\n")
    (tmp_path / "b.txt").write_text("AnonID\tQuery\n7\tx\t2019-03-01 00:00:00\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        got = read_log_text(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_file = {}
    for r in got:
        by_file.setdefault(r["file_name"].rsplit("/", 1)[-1], []).append((r["line_no"], r["line"]))
    assert sorted(by_file["a.txt"]) == [(i + 1, line) for i, line in enumerate(big)]
    assert sorted(by_file["b.txt"]) == [(1, "AnonID\tQuery"), (2, "7\tx\t2019-03-01 00:00:00")]


def test_text_readers(spark, tmp_path):
    (tmp_path / "log").mkdir()
    (tmp_path / "log" / "part.txt").write_text("\n".join(RAW_LOG) + "\n\n")
    log = read_search_log(spark, str(tmp_path / "log"))
    assert log.count() == 7 and log.columns == LOG_COLUMNS
    (tmp_path / "titles.txt").write_text("\n".join(TITLES + ["", "X_y\textra"]) + "\n")
    assert rows(read_titles(spark, str(tmp_path / "titles.txt")), "title") == sorted(
        [(t,) for t in TITLES + ["X_y"]])
    (tmp_path / "stops.txt").write_text("the\nof\nof\n\nAnd \n")
    assert rows(read_stopwords(spark, str(tmp_path / "stops.txt")), "word") == [
        ("And ",), ("of",), ("the",)]


def test_drop_header_anywhere(spark):
    lines = spark.createDataFrame([("AnonID\tQuery",), ("1\ta",), ("AnonID\tQuery\r",), ("2\tb",)],
                                  "line string")
    assert rows(drop_header(lines), "line") == [("1\ta",), ("2\tb",)]


def test_vocabulary_in_total_order_without_boundaries(fixture_titles, fixture_stops):
    ordered = lexicon.sorted_vocabulary(fixture_titles, fixture_stops, ranges=3)
    parts = ordered.rdd.glom().collect()
    flat = [r["keyword"] for part in parts for r in part]
    assert flat == sorted(flat, key=lambda w: w.encode())
    assert sorted(flat) == sorted(["(novel)", "1984", "bora", "den", "fox", "red", "élan"])


def test_delivery_restart_adds_each_line_once(spark, tmp_path):
    from searchlens.plans.ingest import (
        append_delivery,
        create_log_table,
        read_log_table,
        write_delivery_rows,
    )
    table = str(tmp_path / "log")
    history = spark.createDataFrame([(9, "old", datetime(2019, 3, 1), None, None)], SEARCH_LOG_SCHEMA)
    create_log_table(history, table)
    lines = spark.createDataFrame(
        [("a.txt", i + 1, line) for i, line in enumerate(RAW_LOG)]
        + [("b.txt", 1, "5\tnew\t2006-03-04 00:00:00")],
        "file_name string, line_no bigint, line string")
    # A job that stops after writing rows but before recording the files.
    write_delivery_rows(lines, table)
    assert append_delivery(lines, table) is True
    assert append_delivery(lines, table) is False
    got = read_log_table(spark, table)
    assert got.count() == 1 + 7 + 1
    assert got.where("query = 'red fox'").count() == 2


def test_heavy_hitters_match_brute_force_over_uneven_partitions(spark):
    from collections import Counter

    from searchlens.operators.sketches import heavy_hitter_keywords
    # Made-up queries: a Zipf-like vocabulary, with one word concentrated in a
    # single partition and another spread thinly over all of them.
    rnd = random.Random(3)
    queries = [" ".join(f"w{min(int(rnd.paretovariate(1.1)), 5000)}" for _ in range(rnd.randint(1, 4)))
               for _ in range(6000)]
    queries += ["burst"] * 40 + [f"thin w{i}" for i in range(30)]
    data = [(i, q, datetime(2019, 3, 1), None, None) for i, q in enumerate(queries)]
    log = spark.createDataFrame(data, SEARCH_LOG_SCHEMA).repartition(7)
    stops = spark.createDataFrame([("w1",)], "word string")
    words = Counter(w for q in queries for w in q.split(" ") if w and w != "w1")
    total = sum(words.values())
    for share in (0.001, 0.01):
        want = {w: c for w, c in words.items() if c > share * total}
        got = {r["keyword"]: r["occurrences"] for r in heavy_hitter_keywords(log, stops, share).collect()}
        assert got == want


def test_match_keywords_flags_each_word_of_each_row(fixture_log, fixture_titles):
    flagged = coverage.match_keywords(fixture_log, fixture_titles)
    assert flagged.columns == LOG_COLUMNS + ["keyword", "matched"]
    got = sorted((r["query"], r["keyword"], r["matched"]) for r in flagged.collect())
    assert ("red fox", "red", True) in got and got.count(("red fox", "fox", True)) == 2
    assert ('"qq qq qq', "qq", False) in got and ("zzz", "zzz", False) in got
    assert len(got) == 2 * 2 + 2 + 2 + 1 + 1 + 3


def test_read_search_log_from_gzip(spark, tmp_path):
    import gzip
    # Made-up delivery compressed as the original log files are.
    with gzip.open(tmp_path / "part-01.txt.gz", "wt", encoding="utf-8") as out:
        out.write("\n".join(RAW_LOG) + "\n")
    lines = read_log_text(spark, str(tmp_path))
    assert sorted(r["line_no"] for r in lines.collect()) == list(range(1, len(RAW_LOG) + 1))
    log = read_search_log(spark, str(tmp_path))
    assert log.count() == 7
    assert rows(logs.searches_per_day(log), "searches") == [(1,), (3,), (3,)]
