"""Importance resampling, fingerprint groups and hard negatives, against brute force on rows built here."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from searchlens.llm import negatives
from searchlens.llm.negatives import hard_negatives
from searchlens.llm.resampling import importance_ranks


def ascii_lower(text: str) -> str:
    return text.translate({c: c + 32 for c in range(65, 91)})


@pytest.mark.parametrize("longest", [1, 3])
def test_importance_ranks_equal_brute_force(spark, longest):
    draw, buckets = random.Random(4), 50
    words = ["alpha", "Beta", "Γάμμα", "x y", "d3", "é", "The", "the"]
    text = lambda n: "".join(draw.choice(words) + draw.choice([" ", "-", "\n", ", ", "\x00"]) for _ in range(n))
    rows = [(i, text(draw.choice([0, 1, 4, 5, 30]))) for i in range(200)] + [(500, None), (501, " -\n"), (7, "repeated id " * 9)]
    target = [text(20) for _ in range(5)] + [None, ""]

    def features(value):
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(value or ""))
        return len(found), [crc32(" ".join(found[i:i + n]).encode()) % buckets
                            for n in range(1, longest + 1) for i in range(len(found) - n + 1)]

    source, wanted = (Counter(b for t in texts for b in features(t)[1]) for texts in ([t for _, t in rows], target))
    all_source, all_target = source.total(), wanted.total()
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (all_source + buckets) / ((source[b] + 1) * (all_target + buckets))))
            for b in range(buckets)]
    want = []
    for i, value in rows:
        n_words, found = features(value)
        h = int(hashlib.sha256(f"9:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        want.append([i, n_words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + .5) / 2 ** 32))), None])
    eligible = sorted((row for row in want if row[1] >= 5), key=lambda row: (-row[4], row[0]))
    for place, row in enumerate(eligible[:25 * len(eligible) // 100]):
        row[5] = place + 1

    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, bucket int").repartition(4)
    texts = spark.createDataFrame([(t,) for t in target], "text string")
    ranks = lambda d, t: importance_ranks(d, t, 25, longest, buckets, least_words=5, seed=9)
    assert Counter(map(tuple, ranks(docs, texts).collect())) == Counter(map(tuple, want))
    assert ranks(docs.limit(0), texts).count() == 0
    assert ranks(docs, texts.limit(0)).where("rank is not null").count() == 25 * len(eligible) // 100


def brute_components(prints: list[int], most_bits: int) -> dict[int, int]:
    """The smallest member of each fingerprint's group."""
    group = {p: p for p in prints}
    for i, a in enumerate(prints):
        for b in prints[:i]:
            if (a ^ b).bit_count() <= most_bits and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {p: low if g == high else g for p, g in group.items()}
    return group


def brute_negatives(rows: list[tuple], window: tuple[int, int]) -> list[tuple]:
    found = []
    for i, label, vector in (row for row in rows if row[0] % 10 == 0):
        score = lambda row: sum(a * b for a, b in zip(vector, row[2]))
        others = sorted((-score(row), row[0], row[1]) for row in rows if row[0] != i)
        for s, positive, _ in [x for x in others if x[2] == label][:5]:
            fitting = [x for x in others if x[2] != label and window[0] * -s <= 100 * -x[0] <= window[1] * -s]
            found += [(i, positive, n + 1, x[1], -s, -x[0]) for n, x in enumerate(fitting[:3])]
    return sorted(found)


@pytest.mark.parametrize("scale", [1, 2 ** 25])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, scale):
    """Several small blocks and cells, many equal scores, and numbers beyond double precision."""
    for name, size in {"BLOCK_VECTORS": 40, "BLOCK_ANCHORS": 3, "CELL_VECTORS": 100, "CELL_ANCHORS": 9, "SPREAD": 2}.items():
        monkeypatch.setattr(negatives, name, size)
    draw = np.random.default_rng(3)
    centres = draw.integers(-6, 7, (4, 20))
    rows = [(i, i % 3, (centres[i % 4] + draw.integers(-3, 4, 20)).tolist()) for i in range(300)]
    rows += [(300 + i, i % 3, [0] * 20) for i in range(12)]
    odd = [(400, 1, None), (410, 1, []), (420, None, [1.0] * 20), (430, 1, [1.0, None]), (440, 1, [math.nan] * 20), (None, 1, [1.0] * 20)]
    given = [(i, x, [float(c) for c in v], 5) for i, x, v in rows + rows[:30]] + [(*row, 5) for row in odd]
    vectors = spark.createDataFrame(given, "vec_id long, label int, embedding array<double>, score int")
    found = hard_negatives(vectors, "vec_id % 10 = 0", scale=scale).collect()
    want = brute_negatives([(i, x, [scale * c for c in v]) for i, x, v in rows], (50, 95))
    assert sorted(map(tuple, found)) == want and len(want) > 100
    assert hard_negatives(vectors.limit(0), "vec_id % 10 = 0").count() == 0
