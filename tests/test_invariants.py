"""Laws the results obey on the shared tables, and properties of the column functions."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from searchlens.functions.parse import parse_time
from searchlens.functions.text import query_words, title_words
from searchlens.operators import index, keywords, lexicon, logs
from searchlens.sources.tables import search_log, stop_words, titles


def test_counts_sum_to_rows(spark, sf001):
    log = search_log(spark, sf001)
    rows = log.count()
    assert logs.searches_per_day(log).agg(F.sum("searches")).first()[0] == rows
    assert logs.search_outcomes(log).agg(F.sum("searches")).first()[0] == rows
    assert logs.query_length_distribution(log).agg(F.sum("searches")).first()[0] == rows
    shares = logs.daily_outcome_shares(log).agg(F.sum("searches")).first()[0]
    assert shares == rows


@pytest.mark.parametrize("make", [
    lambda s, d: logs.search_outcomes(search_log(s, d)),
    lambda s, d: logs.hourly_search_profile(search_log(s, d)),
    lambda s, d: logs.click_rank_distribution(search_log(s, d)),
    lambda s, d: lexicon.initial_histogram(titles(s, d), stop_words(s, d)),
], ids=["outcomes", "hours", "ranks", "histogram"])
def test_percentages_sum_to_100(spark, sf001, make):
    total = make(spark, sf001).agg(F.sum("pct")).first()[0]
    assert math.isclose(total, 100.0, rel_tol=1e-9)


def test_vocabulary_ranges_are_ordered(spark, sf001):
    all_titles = titles(spark, sf001)
    bounds = lexicon.split_points(all_titles, 10, 50)
    vocab = lexicon.sorted_vocabulary(all_titles, stop_words(spark, sf001), bounds).collect()
    words = [(r["range_id"], r["keyword"].encode()) for r in vocab]
    assert words == sorted(words)
    per_range = {}
    for range_id, word in words:
        low, high = per_range.get(range_id, (word, word))
        per_range[range_id] = (min(low, word), max(high, word))
    ids = sorted(per_range)
    for a, b in zip(ids, ids[1:]):
        assert per_range[a][1] < per_range[b][0]


def test_lookup_equals_direct_search(spark, sf001):
    all_titles = titles(spark, sf001)
    idx = index.build_index(index.build_content(all_titles))
    for word in ["The", "of", "the", "nothing-like-this"]:
        found = {r["article_id"] for r in index.lookup_keyword(idx, word).collect()}
        direct = {r["id"] for r in all_titles.where(F.array_contains(title_words("title"), word))
                  .select(F.md5("title").alias("id")).distinct().collect()}
        assert found == direct


def test_results_do_not_depend_on_partitioning(spark, sf001):
    log = search_log(spark, sf001)
    stops = stop_words(spark, sf001)
    one = keywords.top_keywords(log.coalesce(1), stops, 100).collect()
    many = keywords.top_keywords(log.repartition(13), stops, 100).collect()
    assert one == many
    sample_one = lexicon.sample_titles(titles(spark, sf001).coalesce(1), 200).collect()
    sample_many = lexicon.sample_titles(titles(spark, sf001).repartition(9), 200).collect()
    assert sorted(sample_one) == sorted(sample_many)


# Made-up strings: queries with spaces in odd places, punctuation and accents.
texts = st.lists(st.one_of(st.none(), st.text(alphabet=" _ab\"'-éΣ1\t", max_size=12)), max_size=40)


@settings(max_examples=15, deadline=None)
@given(values=texts)
def test_words_match_python_split(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [(r["q"], r["t"]) for r in df.select(query_words("s").alias("q"),
                                                title_words("s").alias("t")).collect()]
    want = [(None, None) if v is None else ([w for w in v.split(" ") if w], [w for w in v.split("_") if w])
            for v in values]
    assert got == want


def _python_time(text):
    if text is None or len(text) != 19:
        return None
    try:
        value = dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return value if value.strftime("%Y-%m-%d %H:%M:%S") == text else None


# Made-up time strings around valid and impossible dates.
times = st.lists(st.one_of(
    st.builds(lambda y, m, d, h, mi, s: f"{y:04d}-{m:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}",
              st.integers(1990, 2030), st.integers(0, 13), st.integers(0, 32),
              st.integers(0, 25), st.integers(0, 61), st.integers(0, 61)),
    st.text(alphabet="0123456789-: x", max_size=20)), max_size=40)


@settings(max_examples=40, deadline=None)
@given(values=times)
def test_time_parsing_is_strict(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r["t"] for r in df.select(parse_time("s").alias("t")).collect()]
    assert got == [_python_time(v) for v in values]


def test_time_parsing_edges(spark):
    # Made-up times: leap second, year zero, hour 24, leap days, a trailing space.
    values = ["2019-03-01 10:59:60", "0000-01-01 00:00:00", "2019-03-01 24:00:00",
              "2019-02-29 00:00:00", "2020-02-29 00:00:00", "2019-03-01 10:59:59 ", "0001-01-01 00:00:00"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r["t"] for r in df.select(parse_time("s").alias("t")).collect()]
    assert got == [None, None, None, None, dt.datetime(2020, 2, 29), None, dt.datetime(1, 1, 1)]


def _python_host(url):
    if url is None:
        return None
    rest = url
    for scheme in ("http://", "https://"):
        if rest.lower().startswith(scheme):
            rest = rest[len(scheme):]
            break
    host = rest.split("/", 1)[0].lower()
    return host[4:] if host.startswith("www.") else host


# Made-up URLs: schemes in odd case, repeated www, paths and empty hosts.
urls = st.lists(st.one_of(st.none(), st.builds(
    lambda scheme, www, host, path: scheme + www + host + path,
    st.sampled_from(["", "http://", "HTTPS://", "hTtP://", "ftp://"]),
    st.sampled_from(["", "www.", "WWW.", "www.www."]),
    st.text(alphabet="abcXYZ.-é", max_size=8),
    st.sampled_from(["", "/", "/a/b", "/www.x"]))), max_size=40)


@settings(max_examples=30, deadline=None)
@given(values=urls)
def test_url_host_matches_rule(spark, values):
    from searchlens.functions.text import url_host
    df = spark.createDataFrame([(v,) for v in values], "u string")
    got = [r["h"] for r in df.select(url_host("u").alias("h")).collect()]
    assert got == [_python_host(v) for v in values]


def _python_bucket(word):
    first = word[:1]
    if first.isascii() and first.isalpha():
        return first.upper() + "*"
    if first.isascii() and first.isdigit():
        return "0...9"
    return "other"


# Made-up queries and words: mixed case, accents, Greek, digits, punctuation.
phrases = st.lists(st.text(alphabet=" aBcÉéΣσ9_-'\"", min_size=1, max_size=12), max_size=40)


@settings(max_examples=30, deadline=None)
@given(values=phrases)
def test_normalised_query_and_bucket_match_rules(spark, values):
    import re as regex

    from searchlens.functions.text import initial_bucket, normalised_query
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [(r["n"], r["b"]) for r in df.select(normalised_query("s").alias("n"),
                                                initial_bucket("s").alias("b")).collect()]
    want = [(regex.sub(" +", " ", v.lower().strip(" ")), _python_bucket(v)) for v in values]
    assert got == want
