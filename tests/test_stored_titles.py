"""Stored indexes, spelling suggestions, released logs and reports from raw files."""

from __future__ import annotations

import re
from datetime import date, datetime
from pathlib import Path

from conftest import duck
from pyspark.sql import functions as F

from searchlens.operators import keywords
from searchlens.operators.coverage import match_keywords, spelling_suggestions
from searchlens.operators.index import build_content, title_demand
from searchlens.operators.mentions import article_mentions
from searchlens.operators.lexicon import word_positions
from searchlens.operators.logs import shareable_rows
from searchlens.operators.sessions import related_searches
from searchlens.plans import coverage, index
from searchlens.plans.ingest import daily_report, ingest_log_files
from searchlens.session import shared_dir
from searchlens.sources.rawlog import read_search_log
from searchlens.sources.tables import SEARCH_LOG_SCHEMA


def _log(spark, rows):
    return spark.createDataFrame(rows, SEARCH_LOG_SCHEMA)


def _searches(spark, *queries):
    return _log(spark, [(i, q, None, None, None) for i, q in enumerate(queries)])


def _titles(spark, *titles):
    return spark.createDataFrame([(t,) for t in titles], "title string")


def test_a_stored_index_answers_without_the_titles(spark, sf001, capsys):
    path = index.store_keyword_index(spark, sf001)
    found = index.lookup_keyword(spark, "/no/such/folder", "The", stored_index=path)
    assert sorted(found.collect()) == sorted(index.lookup_keyword(spark, sf001, "The").collect())
    found.explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(keyword,The)" in plan and "Exchange" not in plan


def test_titles_are_found_without_moving_their_ids(spark, capsys):
    content = build_content(_titles(spark, "Red_Fox", "Fox_Fox", "Hen")).checkpoint()
    requests = spark.createDataFrame([("Fox",), ("Fox",), ("Hen",), ("hen",), (None,), ("",)], "keyword string")
    found = index.ops.search_titles(index.ops.build_index(content), content, requests)
    assert sorted((r["keyword"], r["title"], r["requests"]) for r in found.collect()) == [
        ("Fox", "Fox_Fox", 2), ("Fox", "Red_Fox", 2), ("Hen", "Hen", 1)]
    ids = {r["title"]: r["article_id"] for r in content.collect()}
    assert all(ids[r["title"]] == r["article_id"] for r in found.collect())
    found.explain("formatted")
    moved = [x for x in capsys.readouterr().out.split("\n\n") if "Exchange\n" in x and "title#" in x]
    assert moved and not any("article_id" in x for x in moved)


def test_the_raw_log_is_parsed_where_it_is_read(spark, tmp_path, capsys):
    # A log line made up for this test.
    (tmp_path / "a.txt").write_text("AnonID\tQuery\n1\tred fox\t2019-03-01 10:00:00\t2\tu\r\n")
    read_search_log(spark, str(tmp_path)).explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("Scan text") == 2 and "Exchange" not in plan and "Join" not in plan  # tree and details
    assert [tuple(r) for r in ingest_log_files(spark, str(tmp_path)).collect()] == [
        (1, "red fox", datetime(2019, 3, 1, 10), 2, "u")]


def test_suggestions_for_each_kind_of_error(spark):
    titles = _titles(spark, "House", "Mouse", "mouse", "Über_house", "house_boat", "a")
    found = spelling_suggestions(_searches(
        spark, "hose housse", "touse touse", "uber", "house xyzzy", "b", None, " ", "boatss"), titles)
    assert {tuple(r) for r in found.collect()} == {
        ("hose", 1, "house", 3), ("housse", 1, "house", 3), ("touse", 2, "house", 3), ("uber", 1, "über", 1),
        ("b", 1, "a", 1)}


def _one_error(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_suggestions_match_a_comparison_of_all_words(spark, odd):
    con = duck(odd)
    counts = dict(con.execute("""
        WITH t AS (SELECT DISTINCT split_part(title, chr(9), 1) AS title FROM titles)
        SELECT word, count(DISTINCT title) FROM (SELECT title, unnest(string_split(lower(title), '_')) AS word FROM t)
        WHERE word <> '' GROUP BY 1""").fetchall())
    searched = con.execute("""
        SELECT word, count(*) FROM (SELECT unnest(string_split(lower(query), ' ')) AS word FROM search_log)
        WHERE word <> '' GROUP BY 1 ORDER BY hash(word) LIMIT 150""").fetchall()
    want = set()
    for word, n in searched:
        near = [(-c, t.encode(), t) for t, c in counts.items() if abs(len(t) - len(word)) < 2 and _one_error(word, t)]
        if word not in counts and near:
            want.add((word, n, min(near)[2], -min(near)[0]))
    words = {w for w, _ in searched}
    got = {tuple(r) for r in coverage.keyword_spelling_suggestions(spark, odd).collect() if r["keyword"] in words}
    assert got == want


def test_searches_that_spell_a_title(spark):
    log = _log(spark, [(u, q, None, None, None) for u, q in [
        (1, "red  fox"), (1, "Red Fox"), (2, " RED fox "), (None, "red fox"), (3, "fox red"), (3, None), (3, " ")]])
    found = title_demand(log, _titles(spark, "Red_Fox", "red__fox", "Fox", "_"))
    assert {tuple(r)[1:] for r in found.collect()} == {("Red_Fox", 4, 2), ("red__fox", 4, 2)}


def test_released_rows_are_shared_by_enough_users(spark):
    at = datetime(2019, 3, 1, 23, 59)
    rows = [(1, "q", at, 1, "u"), (2, "q", None, 2, "v"), (2, "q", None, 2, "v"), (3, "own", at, 1, "u"),
            (1, "Q", at, None, None), (1, "Q", at, None, None), (4, None, at, 1, "u")]
    found = sorted((tuple(r) for r in shareable_rows(_log(spark, rows), min_users=2).collect()), key=repr)
    assert found == sorted([("q", date(2019, 3, 1), 1, "u"), ("q", None, 2, None), ("q", None, 2, None)], key=repr)


def test_report_from_raw_files_sets_unreadable_lines_aside(spark, tmp_path):
    # Log lines made up for this test, some of them deliberately damaged.
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.txt").write_bytes(
        b"AnonID\tQuery\tQueryTime\tItemRank\tClickURL\r\n1\tx\t2019-03-01 10:00:00\r1\tx\t2019-03-01 11:00:00\t2\tu\n"
        b" \t \n\n2\ty\t2019-03-01 10:00:00\t\t\nbad\ty\t2019-03-01 10:00:00\n3\ty\t2019-02-30 10:00:00\n")
    (tmp_path / "in" / "b.txt").write_bytes(b"3\tz\t2019-03-02 10:00:00\tfirst\tu\n3\tz\t2019-03-02 10:00:00\t\tu\tmore\n")
    folder = Path(shared_dir(spark).removeprefix("file:")) / "searchlens" / "daily_report_rejected"
    before = set(folder.glob("*"))
    report = daily_report(spark, str(tmp_path / "in"))
    assert sorted(tuple(r) for r in report.collect()) == [(date(2019, 3, 1), 3, 1, 2), (date(2019, 3, 2), 1, 1, 1)]
    (rejected,) = set(folder.glob("*")) - before
    assert sorted(r["file_name"][-5:] for r in spark.read.parquet(str(rejected)).collect()) == ["a.txt", "a.txt", "b.txt"]


def test_positions_among_words_with_one_long_prefix(spark):
    words = spark.range(1000).selectExpr("concat('prefix-', lpad(string(id), 4, '0')) AS keyword")
    found = word_positions(words.union(words), lambda n: [(1, 1), (2, n // 2), (3, n)])
    assert {tuple(r) for r in found.collect()} == {(1, "prefix-0000"), (2, "prefix-0499"), (3, "prefix-0999")}
    assert word_positions(words.limit(0), lambda n: []).count() == 0


def test_mentions_inside_longer_ones_are_dropped_and_overlaps_stay(spark):
    queries = ["old  Red fox", "old red fox", "red fox red", "fox den fox", "redfox", " ", None]
    log = spark.createDataFrame([(1, q, None, None, None) for q in queries], SEARCH_LOG_SCHEMA)
    found = article_mentions(log, _titles(spark, "Red_Fox", "red_fox", "Fox", "Fox Den", "Den_Fox", "Red", "Fox", "_"))
    assert sorted((r.search, r.position, r.title) for r in found.collect()) == [
        ("fox den fox", 1, "Fox Den"), ("fox den fox", 2, "Den_Fox"), ("old red fox", 2, "Red_Fox"),
        ("old red fox", 2, "red_fox"), ("red fox red", 1, "Red_Fox"), ("red fox red", 1, "red_fox"), ("red fox red", 3, "Red")]
    assert article_mentions(log, _titles(spark, "_")).isEmpty()


def test_words_that_name_no_article_are_dropped_before_the_shuffle(spark, capsys):
    log = _searches(spark, "old red fox", "old red fox", "Red  Fox", "hen", None, "", " ")
    found = article_mentions(log, _titles(spark, "Red_Fox", "Red_Fox", "_", "Owl"))
    assert sorted((r.search, r.position, r.title) for r in found.collect()) == [("old red fox", 2, "Red_Fox"), ("red fox", 1, "Red_Fox")]
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with large tables
    try:
        found.select("*").explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    plan = capsys.readouterr().out
    # The plan lists a step's inputs below it: the runs of words are picked, then dealt by name.
    assert re.search(r"Exchange hashpartitioning\(name#.*\n.*Project.*\n.*BroadcastHashJoin .*LeftSemi", plan)


def _dealt_by_range(stored, capsys):
    """The shuffle of ``stored`` in its plan, with the columns that it moves."""
    stored.explain("formatted")
    return next(x for x in capsys.readouterr().out.split("\n\n") if "rangepartitioning" in x)


def test_stored_titles_get_their_ids_after_the_shuffle(spark, capsys):
    made = build_content(_titles(spark, "Red_Fox", "Fox_Fox", "Red_Fox"))
    stored = index.ops.content_by_id(made.select("title"))
    assert sorted(stored.collect()) == sorted(made.collect())
    assert "article_id" not in _dealt_by_range(stored, capsys)


def test_stored_postings_get_their_ids_after_the_shuffle(spark, capsys):
    made = index.ops.build_index(build_content(_titles(spark, "Red_Fox", "Fox_Fox", "Red_Fox")))
    stored = index.ops.index_by_keyword(made)
    assert sorted(stored.collect()) == sorted(made.collect())
    dealt = _dealt_by_range(stored, capsys)
    assert "article_id" not in dealt and "posting_id" not in dealt


def test_words_are_marked_without_moving_a_log_row_for_each(spark, capsys):
    log = _searches(spark, "Red fox fox", "red  hen", "hen", None, " ")
    found = match_keywords(log, _titles(spark, "Red_Fox", "Fox"))
    assert sorted((r["query"], r["keyword"], r["matched"]) for r in found.collect()) == [
        ("Red fox fox", "fox", True), ("Red fox fox", "fox", True), ("Red fox fox", "red", True),
        ("hen", "hen", False), ("red  hen", "hen", False), ("red  hen", "red", True)]
    found.explain("formatted")
    moved = [x for x in capsys.readouterr().out.split("\n\n") if ") Exchange" in x and "query_time" in x]
    assert moved and not any("keyword" in x for x in moved)


def test_released_rows_are_not_sorted(spark, capsys):
    shareable_rows(_searches(spark, "a", "b"), min_users=1).explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("ShuffledHashJoin") >= 2 and "SortMergeJoin" not in plan


def test_pairs_of_related_searches_are_shuffled_once(spark, capsys):
    at = datetime(2019, 3, 1, 10)
    log = _log(spark, [(u, q, at, None, None) for u in (1, 2) for q in ("a", "b")] + [(1, "c", at, None, None)])
    found = related_searches(log)
    assert sorted(map(tuple, found.collect())) == [
        ("a", 1, "b", 2), ("a", 2, "c", 1), ("b", 1, "a", 2), ("b", 2, "c", 1), ("c", 1, "a", 1), ("c", 2, "b", 1)]
    found.explain("formatted")
    plan = capsys.readouterr().out
    assert "hashpartitioning(anon_id" in plan and not re.search(r"hashpartitioning\(anon_id#\w+, search#\w+, related", plan)


def test_searches_of_a_session_are_brought_together_once(spark, capsys):
    first, again = datetime(2019, 3, 1, 10), datetime(2019, 3, 2, 10)
    log = _log(spark, [(1, q, at, None, None) for at in (first, again) for q in ("a", "B", " b ", "a", None, " ")]
               + [(2, "a", first, None, None), (2, "b", None, None, None), (2, None, again, None, None), (3, "a", again, 1, "u")])
    found = related_searches(log)
    assert sorted(map(tuple, found.collect())) == [("a", 1, "b", 1), ("b", 1, "a", 1)]
    found.select("*").explain()
    assert len(re.findall(r"Exchange hashpartitioning\(anon_id#\w+, session_start#", capsys.readouterr().out)) == 1


def test_more_rows_of_keyword_pairs_give_more_tasks(spark, monkeypatch, capsys):
    monkeypatch.setattr(keywords, "ROWS_PER_PARTITION", 2)
    log = _log(spark, [(i, "red fox", None, None, None) for i in range(39)] + [(1, "red hen", None, None, None)])
    found = keywords.keyword_pair_cooccurrence(log, spark.createDataFrame([("the",)], "word string"))
    assert sorted(map(tuple, found.collect())) == [("fox", "red", 39, 39), ("hen", "red", 1, 1)]
    found.explain("formatted")
    assert re.search(r"hashpartitioning\(query#\w+, 20\)", capsys.readouterr().out)


def test_requests_for_an_article_follow_each_other(spark):
    folded = index.ops.build_index(build_content(_titles(spark, *[f"Red_Fox_{i}" for i in range(20)])), lowercase=True)
    asked = [(i, "Red" if i < 30 else "fox  red") for i in range(60)] + [(60, "red hen"), (61, " "), (62, None)]
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with large tables
    try:
        found = index.ops.conjunctive_search(folded, spark.createDataFrame(asked, "request_id long, keyword string")).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert len(found) == len(set(found)) == 60 * 20 and {r.request_id for r in found} == set(range(60))
    changes = sum(a.article_id != b.article_id for a, b in zip(found, found[1:]))
    assert changes < 2 * 20  # one run of rows for each article and set of words


def test_answers_shuffle_only_compact_postings_of_requested_keywords(spark, tmp_path, capsys):
    _titles(spark, "Red_Fox", "Red_Fox", "Fox_Fox", "Hen", *[f"Den_{i}" for i in range(500)]).write.parquet(
        str(tmp_path / "titles.parquet"))
    asked = [(1, "Fox"), (2, "Fox"), (3, "Hen"), (4, "hen"), (5, None), (6, ""), (7, "Red Fox")]
    requests = spark.createDataFrame(asked, "request_id long, keyword string")
    requests.withColumn("requested_at", F.lit(datetime(2019, 3, 1)).cast("timestamp_ntz")).write.parquet(
        str(tmp_path / "lookup_requests.parquet"))
    ids = {r["title"]: r["article_id"] for r in build_content(_titles(spark, "Red_Fox", "Fox_Fox", "Hen")).collect()}
    found = index.answer_lookup_requests(spark, str(tmp_path))
    assert sorted(map(tuple, found.collect())) == sorted(
        [(i, "Fox", ids[t]) for i in (1, 2) for t in ("Red_Fox", "Fox_Fox")] + [(3, "Hen", ids["Hen"])])
    found.explain("formatted")
    moved = [x for x in capsys.readouterr().out.split("\n\n") if ") Exchange" in x]
    assert moved and not any("title#" in x or "article_id#" in x for x in moved)
    postings = index.ops.build_index(build_content(spark.read.parquet(str(tmp_path / "titles.parquet"))))
    assert index.ops.requested_postings(postings.union(postings), requests).count() < 100  # of 1,004 distinct ones
    assert index.ops.requested_postings(postings, requests.limit(0)).count() < 1004
