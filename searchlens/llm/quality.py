"""Quality rules for documents, from a suffix array over their words.

The suffix array of each text gives its longest-common-prefix intervals, and
with them every maximal repeated run of words.  The union of those runs tells
which share of the text is repetition; the longest one tells whether a whole
section was pasted twice.  Texts of a batch share one sort, each kept apart by
its number.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from searchlens.llm.common import read_table, text_bytes

WHITE = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
#: Words handled in one sort, which bounds a worker's memory.
WORDS_AT_ONCE = 150_000
#: Repeated runs shorter than this are ordinary phrases and don't count as copied passages.
PASSAGE_WORDS = 8
#: A text is repetitive if copied passages cover more than this share of it,
MOST_COVERED = 0.25
#: or if one passage that occurs twice holds more than this share of its words.  Of 8,482 texts
#: without a repeated line, none has over 0.07 of its words in passages, or over 0.06 in the longest.
LONGEST_PASSAGE = 0.1

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_passage_words",
          "longest_repeat"]


def longest_repeats(words: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest run starting there that its text holds elsewhere too.

    ``words`` numbers the words, ``owner`` their texts; the texts lie one after
    the other.  Suffixes are sorted by prefix doubling.  The ranks of each
    doubling step then give the common prefix of neighbours by binary lifting.
    """
    n = len(words)
    if not n:
        return np.zeros(0, np.int64)
    ends = np.searchsorted(owner, owner, side="right")  # where each word's text ends
    place = np.arange(n)
    rank = np.unique(owner * (int(words.max()) + 1) + words, return_inverse=True)[1]
    steps, span = [rank], 1
    while rank.max() < n - 1:
        follow = np.minimum(place + span, n - 1)
        second = np.where(place + span < ends, rank[follow] + 1, 0)
        rank = np.unique(rank * (n + 1) + second, return_inverse=True)[1]
        steps.append(rank)
        span *= 2
    order = np.empty(n, np.int64)
    order[rank] = place
    one, two = order[:-1].copy(), order[1:].copy()
    common = np.zeros(n - 1, np.int64)
    for level in range(len(steps) - 1, -1, -1):
        inside = (one < ends[order[:-1]]) & (two < ends[order[1:]])
        same = inside & (steps[level][np.minimum(one, n - 1)] == steps[level][np.minimum(two, n - 1)])
        # Ranks of runs cut short by the end of the text differ from all others, so equal ranks mean full runs.
        common += same * (1 << level)
        one += same * (1 << level)
        two += same * (1 << level)
    longest = np.zeros(n, np.int64)
    longest[order[:-1]] = common
    longest[order[1:]] = np.maximum(longest[order[1:]], common)
    return longest


def covered(longest: np.ndarray, owner: np.ndarray, least: int, whole: bool) -> np.ndarray:
    """Which words lie in a repeated run of at least ``least`` words.

    With ``whole`` the entire run counts, else its first ``least`` words; runs
    start at every word, so both cover the same words.
    """
    n = len(longest)
    starts = np.flatnonzero(longest >= least)
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + (longest[starts] if whole else least), -1)
    return np.cumsum(change[:-1]) > 0


def text_counts(texts: list[bytes]) -> np.ndarray:
    """The ``COUNTS`` of each text, one row each."""
    split = [text.split() for text in texts]
    sizes = np.fromiter(map(len, split), np.int64, len(split))
    owner = np.repeat(np.arange(len(split)), sizes)
    flat = np.empty(len(owner), object)
    flat[:] = [word for words in split for word in words]
    longest = longest_repeats(pd.factorize(flat)[0].astype(np.int64), owner)
    counts = np.zeros((len(texts), len(COUNTS)), np.int64)
    counts[:, 0] = sizes
    counts[:, 4] = np.bincount(owner, covered(longest, owner, 3, False), len(texts))
    counts[:, 5] = np.bincount(owner, covered(longest, owner, PASSAGE_WORDS, True), len(texts))
    np.maximum.at(counts[:, 6], owner, longest)
    for i, text in enumerate(texts):
        letters = text.translate(None, WHITE)
        counts[i, 1] = len(letters.decode("utf-8", "surrogatepass"))
        counts[i, 2] = len(letters) - len(letters.translate(None, SYMBOLS))
        lines = [line for line in text.split(b"\n") if line.strip(WHITE)]
        counts[i, 3] = len(lines) - len(set(lines))
    return counts


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in COUNTS]))
def repetition(texts: pa.Array) -> pa.Array:
    """The ``COUNTS`` of each text as a struct."""
    found = [np.zeros((0, len(COUNTS)), np.int64)]
    part: list[bytes] = []
    size = 0
    for value in texts:
        part.append(text_bytes(value.as_py()))
        size += len(part[-1])
        if size > 6 * WORDS_AT_ONCE:
            found.append(text_counts(part))
            part, size = [], 0
    if part:
        found.append(text_counts(part))
    table = np.concatenate(found)
    return pa.StructArray.from_arrays([pa.array(column) for column in table.T], COUNTS)


def judge_quality(docs: DataFrame, verdict: str = "quality") -> DataFrame:
    """``docs`` with a struct column of counts, ``base_failed`` and ``kept`` for every row.

    A document fails at once with fewer than 50 words or with over half of its
    words in repeated three-word runs.  Of the others, those are dropped whose
    copied passages cover too much of the text, or whose longest one is too
    long.  Null and empty texts have no words and fail.  Rows are judged one by
    one; a column named like ``verdict`` is replaced.
    """
    q = F.col(verdict)
    failed = (q.n_words < 50) | (100 * q.n_repeat_words > 50 * q.n_words)
    repetitive = ((q.n_passage_words > MOST_COVERED * q.n_words)
                  | (q.longest_repeat >= PASSAGE_WORDS) & (q.longest_repeat > LONGEST_PASSAGE * q.n_words))
    return (docs.withColumn(verdict, repetition("text"))
            .withColumn(verdict, q.withField("base_failed", failed).withField("kept", ~failed & ~repetitive)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, with the verdict of the quality rules."""
    docs = judge_quality(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", *(f"quality.{name}" for name in [*COUNTS, "base_failed", "kept"]))
