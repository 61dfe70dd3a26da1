"""Corpus operators that compare rows with each other, against brute force on rows built here."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np

import corpus_pipeline
from searchlens.llm import common, components, licenses, mixing, topk
from searchlens.llm.components import connected_components
from searchlens.llm.licenses import scan_licenses
from searchlens.llm.lines import drop_shared_lines
from searchlens.llm.mixing import mix_sources, source_targets
from searchlens.llm.near_duplicates import near_duplicates
from searchlens.llm.topk import products, top_k
from searchlens.llm.urls import RULES, filter_urls

DOCS = "doc_id long, text string, source string"


def ascii_lower(text: str) -> str:
    return text.translate({c: c + 32 for c in range(65, 91)})


def test_shared_lines_stay_only_with_the_largest_id(spark):
    draw = random.Random(1)
    shared = [f"{'Shared' * 7} line {i}é" for i in range(6)] + ["short line", ""]
    rows = [(i, "\n".join(f"{draw.choice(['', ' ', chr(9)])}{line.upper() if draw.random() < .2 and line.isascii() else line}"
                          for line in draw.choices(shared, k=draw.choice([1, 4, 30])))) for i in range(60)]
    rows += [(100, None), (101, ""), (None, shared[0])]
    holders = defaultdict(set)
    key = lambda line: ascii_lower(line.strip(" \t\n\x0b\x0c\r"))
    for i, text in rows:
        for line in (text or "").split("\n"):
            if i is not None and len(key(line)) >= 40:
                holders[key(line)].add(i)
    want = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        keep = [x for x in lines if i is None or len(h := holders.get(key(x), ())) < 5 or max(h) == i]
        want[i] = ("\n".join(keep), len(lines), len(lines) - len(keep))
    docs = spark.createDataFrame([(i, t, 7) for i, t in rows], "doc_id long, text string, high long")
    found = drop_shared_lines(docs).collect()
    assert {r.doc_id: tuple(r.lines) for r in found} == want
    assert {r.high for r in found} == {7}
    assert drop_shared_lines(docs.limit(0)).count() == 0


def brute_groups(texts: dict[int, str | None], words: int, percent: int) -> dict[int, int]:
    sets = {}
    for i, text in texts.items():
        split = ascii_lower(text or "").split()
        width = min(words, len(split))
        sets[i] = {tuple(split[j:j + width]) for j in range(len(split) - width + 1)} if split else set()
    group = {i: i for i in texts}
    for i in sorted(texts):
        for j in sorted(texts):
            if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = {k: low if v == high else v for k, v in group.items()}
    return group


def test_near_duplicate_groups_equal_brute_force(spark):
    draw = random.Random(3)
    texts: dict[int, str | None] = {0: None, 1: "", 2: "one", 3: "One", 4: "one two"}
    for _ in range(12):
        base = [f"w{draw.randrange(4000)}" for _ in range(draw.choice([3, 20, 60]))]
        for _ in range(draw.choice([1, 2, 30])):
            copy = [w if draw.random() > draw.choice([0, .02, .1]) else f"x{draw.randrange(9999)}" for w in base]
            texts[len(texts)] = " ".join(copy)
    rows = [*texts.items(), (None, "one"), (4, "one two")]
    for words in (2, 5):
        found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words).collect()
        want = brute_groups(texts, words, 80)
        assert Counter((r.doc_id, r.component_id) for r in found) == Counter((i, want.get(i)) for i, _ in rows)
        assert all(r.kept == (r.doc_id == r.component_id or r.doc_id is None) for r in found)
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_large_group_of_near_copies_equals_brute_force(spark):
    """Enough altered copies of one text for several blocks, some too far from most others, among texts that share a passage."""
    draw = random.Random(8)
    base, passage = ([f"{name}{i}" for i in range(60)] for name in "wp")
    texts: dict[int, str | None] = {}
    for i in range(400):
        if i % 8:
            words = [w if draw.random() > draw.choice([.01, .04, .08]) else f"x{draw.randrange(9999)}" for w in base]
        else:
            words = passage + [f"y{draw.randrange(9999)}" for _ in range(draw.choice([3, 40]))]
        texts[(i * 37) % 400] = " ".join(words)
    found = near_duplicates(spark.createDataFrame([*texts.items()], "doc_id long, text string"), 2).collect()
    assert {r.doc_id: r.component_id for r in found} == brute_groups(texts, 2, 80)


def test_components_of_chains_stars_and_pairs(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(5, i) for i in range(10, 40)] + [(9, 8), (7, 7)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 141)}, **{i: 5 for i in [5, *range(10, 40)]}, 8: 8, 9: 8}


def test_labels_of_components_are_not_broadcast(spark, monkeypatch, capsys):
    def cut(df):
        done = common.cut(df)
        df.explain()
        return done

    monkeypatch.setattr(components, "cut", cut)
    assert connected_components(spark.range(50).selectExpr("id AS a", "id + 1 AS b")).where("component = 0").count() == 51
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans


def test_top_k_equals_brute_force(spark):
    draw = np.random.default_rng(5)
    vectors = {i: draw.normal(size=4).round(1).tolist() for i in range(300)}
    vectors |= {i: [0.5, 0.5, 0.5, 0.5] for i in range(300, 320)}
    odd = [(400, None), (401, [1.0, None, 0.0, 0.0]), (402, [math.nan] * 4), (403, [1.0, 2.0]), (None, [1.0] * 4)]
    rows = [*vectors.items(), *odd]
    found = top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id % 10 = 0").collect()
    whole = {i: [math.floor(256 * x) for x in v] for i, v in vectors.items()}
    want = []
    for q in (i for i in whole if i % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        want += [(q, n + 1, i, -score) for n, (score, i) in enumerate(scores[:5])]
    assert sorted(map(tuple, found)) == sorted(want)


def test_top_k_over_many_blocks_skips_blocks_and_equals_brute_force(spark, monkeypatch):
    """Clustered vectors in small blocks: near ids are alike, so most blocks can't hold a query's best."""
    for name, size in {"BLOCK": 16, "SEGMENT": 64, "QUERIES": 20}.items():
        monkeypatch.setattr(topk, name, size)
    draw = np.random.default_rng(8)
    centres = draw.normal(size=(25, 12))
    vectors = np.round(np.repeat(centres, 40, axis=0) + draw.normal(size=(1000, 12)) * .05, 2)
    found = top_k(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>"),
                  "vec_id % 25 = 0").collect()
    whole = np.floor(256 * vectors).astype(np.int64)
    scores, want = whole @ whole.T, []
    for q in range(0, 1000, 25):
        best = [i for i in np.lexsort((np.arange(1000), -scores[q])).tolist() if i != q][:5]
        want += [(q, n + 1, i, int(scores[q, i])) for n, i in enumerate(best)]
    assert sorted(map(tuple, found)) == want

    met = []
    monkeypatch.setattr(topk, "products", lambda queries, block: met.append(len(queries) * len(block)) or products(queries, block))
    topk.search_segment(np.arange(0, 1000, 25), whole[::25].astype(float), np.arange(1000), whole.astype(float), 5)
    assert sum(met) < 40 * 1000 / 3
    assert top_k(spark.createDataFrame([], "vec_id long, embedding array<double>"), "vec_id = 1").count() == 0


def test_products_of_huge_numbers_stay_exact():
    big = np.array([[2.0 ** 31, 1.0]])
    assert products(big, np.array([[2.0 ** 31, 3.0], [2.0 ** 40, 0.0]])).tolist() == [[2 ** 62 + 3, 2 ** 63 - 1]]


def test_targets_stop_at_three_times_a_source_and_share_the_excess(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 1000), (None, 40), ("d", 0)], "source string, source_size long")
    found = {r.source: r.target for r in source_targets(sizes).collect()}
    # Weights 5, 2, 1, 5, 2 in order a, b, c, d, null: a, b and null stop at three times their size.
    assert found == {"a": 30.0, "b": 300.0, "d": 0.0, None: 120.0, "c": 700.0}


def test_mix_takes_each_budget_and_agrees_when_repeated(spark):
    draw = random.Random(6)
    rows = [(i, " ".join(["w\u2003x"] * draw.choice([0, 1, 7, 50])), draw.choice(["a", "a", "a", "b", "é", None]))
            for i in range(500)] + [(900, None, "a"), (901, "\x85 \t", "b")]
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    found = mix_sources(docs).collect()
    source, taken, target = {i: s for i, _, s in rows}, Counter(), {}
    for row in found:
        assert row.size == len(re.findall("[^\x20\x09-\x0D]+", dict((i, t) for i, t, _ in rows)[row.doc_id] or ""))
        assert 0 <= row.taken <= 3 * row.size
        taken[source[row.doc_id]] += row.taken
        target[source[row.doc_id]] = row.target
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert sorted(map(tuple, found)) == sorted(map(tuple, mix_sources(docs.repartition(3)).collect()))
    whole = mix_sources(docs, whole_documents=True).where("size > 0 and taken % size != 0")
    assert whole.count() == 0 and mix_sources(docs.limit(0)).count() == 0


def test_mix_equals_a_running_sum_over_the_same_order(spark, monkeypatch):
    """Every source of small ranges gives its budget in one random order, whatever the ids are."""
    monkeypatch.setattr(mixing, "RANGE_ROWS", 20)
    draw = random.Random(11)
    rows = [(draw.choice([None, i]), f"{i} " + "w " * draw.choice([0, 3, 40]), draw.choice(["a", "b", "b", "b", None])) for i in range(900)]
    docs = spark.createDataFrame(rows, DOCS)
    keys = {r.text: r.key & (2 ** 64 - 1) for r in docs.selectExpr("text", "xxhash64('mix', doc_id, text) AS key").collect()}
    found = {r.document.text: r for r in mixing._shares(docs, (5, 2, 1), 3, False, ["text"]).collect()}
    for source in ("a", "b", None):
        own = sorted((keys[text] >> 1, text) for _, text, s in rows if s == source)
        size = sum(len(text.split()) for *_, text in own)
        first = found[own[0][1]]
        epochs, left = int(first.target // size), round(first.target - first.target // size * size)
        for _, text in own:
            words = len(text.split())
            assert found[text].taken == epochs * words + max(0, min(words, left))
            left -= words


def test_corpus_mix_keeps_rows_with_null_and_repeated_ids(spark):
    small = [(None, "one", "a"), (None, "two two", "a"), (7, "x", "a"), (7, "y y", "a"), (7, "y y", "a")]
    large = [(i % 9 or None, f"w{i} w", "b") for i in range(100)]
    docs = spark.createDataFrame(small + large, DOCS)
    alone = corpus_pipeline.mix(spark, docs.where("source = 'b'"), "")
    assert alone.columns == docs.columns and Counter(map(tuple, alone.collect())) == Counter(large)
    # The small source stops at three times its 8 words, which leaves 184 of the 208 words to the other.
    found = Counter(map(tuple, corpus_pipeline.mix(spark, docs, "").collect()))
    assert {row: n for row, n in found.items() if row[2] == "a"} == {row: 3 * n for row, n in Counter(small).items()}
    assert sum(n for row, n in found.items() if row[2] == "b") == 92 and max(found[row] for row in large) == 1


def test_url_rules_by_hand(spark):
    urls = {1: (None, "", "", None), 2: ("no scheme", "", "", None), 3: ("http://EXAMPLE.com/en/1?q", "example.com", "/en/1", "example.com/en/"),
            4: ("http://www.example.com/en/1", "www.example.com", "/en/1", "www.example.com/en/"),
            5: ("https://a.b.net/es/x#y", "a.b.net", "/es/x", "net/es/"), 6: ("http://x.org", "x.org", "", None),
            7: ("http://telecom/", "telecom", "/", None), 8: ("http://com", "com", "", None), 9: ("x://y.com/a://b", "y.com", "/a://b", "com/")}
    rows = [(i, u[0]) for i, u in urls.items()] + [(6, "http://x.org")]
    found = filter_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()
    assert len(found) == len(rows)
    for row in found:
        assert (row.host, row.path, row.rule) == urls[row.page_id][1:]
        assert row.verdict == (RULES[row.rule] if row.rule else "allow")


def test_mined_url_rules_judge_what_the_list_leaves_open(spark):
    # Made-up sites: nearly all pages of one are blocked by the list.
    rows = [(i, f"http://bad.example.net/{'es' if i < 95 else 'xx'}/{i}") for i in range(100)]
    rows += [(i, f"http://good.example.org/xx/{i}") for i in range(100, 200)]
    found = {r.page_id: r for r in filter_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert {found[i].verdict for i in range(95, 100)} == {"block"} and found[96].rule is None
    assert {found[i].verdict for i in range(100, 200)} == {"allow"}


def test_licences_are_found_and_inherited_from_the_nearest_folder(spark):
    gpl = "This work is licensed under the GNU General Public License, version 3."
    files = [(1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/COPYING.txt", f"text\n{gpl}"), (3, "a/x.py", "code"),
             (4, "a/b/c/y.py", None), (5, "a/b/z.py", "# Licensed under the Apache License, Version 2.0"), (6, "other/q", ""),
             (7, None, "copyright somebody else entirely, all rights reserved"), (8, "ab/r", "x")]
    found = {r.doc_id: (r.license, r.found_in) for r in scan_licenses(
        spark.createDataFrame(files, "doc_id long, path string, text string")).collect()}
    assert found == {1: ("MIT", "a/LICENSE"), 2: ("GPL-3.0", "a/b/COPYING.txt"), 3: ("MIT", "a"), 4: ("GPL-3.0", "a/b"),
                     5: ("Apache-2.0", "a/b/z.py"), 6: (None, None), 7: (None, None), 8: (None, None)}


def test_licence_files_and_wrapped_headers_are_compared_as_a_whole(spark):
    folder = Path(licenses.__file__).with_name("license_texts")
    text = {path.stem: path.read_text("utf-8") for path in folder.iterdir()}
    bsd = text["BSD-3-Clause"].replace("The Regents of the University of California", "2020 Some Body")
    header = ["This file is part of a tool.", "", "This program is free software: you can redistribute it and/or modify",
              "it under the terms of the GNU {}General Public License as published by", "the Free Software Foundation, either version {} of the License, or",
              "(at your option) any later version.", "", "This program is distributed in the hope that it will be useful."]
    wrapped = lambda mark, name, n: "\n".join(f"{mark} {line}" for line in header).format(name, n) + "\ncode()\n"
    affero = text["GPL-3.0"].replace("GNU GENERAL PUBLIC LICENSE", "GNU AFFERO GENERAL PUBLIC LICENSE", 1)
    other = text["CC-BY-SA-4.0"].replace("Attribution-ShareAlike", "Attribution-NonCommercial-ShareAlike")
    files = {"bsd/LICENSE": (bsd, "BSD-3-Clause"), "bsd/x.py": ("code()", "BSD-3-Clause"), "agpl/COPYING": (affero, "AGPL-3.0"),
             "h/two.py": (wrapped("#", "", 2), "GPL-2.0"), "h/three.c": (f"/*\n{wrapped(' *', '', 3)[:-8]} */\ncode();", "GPL-3.0"),
             "h/lesser.js": (wrapped("//", "Lesser ", 3), "LGPL-3.0"), "h/mit.py": (f'"""\n{text["MIT"]}"""\ncode()', "MIT")}
    files |= {f"{name}/LICENSE.txt": (value, name) for name, value in text.items()}
    rows = [(i, path, value) for i, (path, (value, _)) in enumerate(files.items())] + [(99, "nc/LICENSE", other)]
    found = {r.path: r.license for r in licenses.scan_licenses(
        spark.createDataFrame(rows, "doc_id long, path string, text string")).collect()}
    assert found.pop("nc/LICENSE") not in ("CC-BY-4.0", "CC-BY-NC-4.0")
    assert found == {path: name for path, (_, name) in files.items()}


def test_whole_licence_texts_are_weighed_by_how_few_templates_hold_their_words(spark):
    folder = Path(licenses.__file__).with_name("license_texts")
    read = lambda name: folder.joinpath(f"{name}.txt").read_text("utf-8")
    templates = [(name, read(file)) for name, _, file in licenses.FULL_TEXTS] + [(x[0], x[2]) for x in licenses.HEADERS]

    def triples(text):
        words = re.findall(r"[a-z0-9]+(?:[.-][a-z0-9]+)*", text.lower())
        return {tuple(words[i:i + 3]) for i in range(len(words))}  # the last two are shorter

    known = [triples(text) for _, text in templates]
    holders = Counter(term for terms in known for term in terms)
    squares = lambda terms: sum((math.log(len(known) / max(1, holders[t])) + 1) ** 2 for t in terms)
    half = read("GPL-3.0")[:20000] + " and then some words of our own " * 3
    changed = read("MIT").replace("sell", "lend").replace("Software", "Work")
    rows = [(1, "a/COPYING", half), (2, "b/LICENSE", changed), (3, "c/LICENSE", ""), (4, "d/LICENSE", None), (1, "a/COPYING", half)]
    found = defaultdict(float)
    for r in licenses.match_whole_texts(spark.createDataFrame(rows, "doc_id long, path string, text string"), least=0.0).collect():
        found[r.doc_id, r.license] = max(found[r.doc_id, r.license], r.similarity)
    for key, text in {(1, "GPL-3.0"): half, (2, "MIT"): changed}.items():
        own = triples(text)
        want = max(squares(own & terms) / math.sqrt(squares(own) * squares(terms))
                   for (name, _), terms in zip(templates, known) if name == key[1])
        assert 0.3 < want < 0.99 and abs(found[key] - want) < 1e-6, (key, found[key], want)
