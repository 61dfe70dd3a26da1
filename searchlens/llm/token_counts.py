"""Token counts of whole texts under a SentencePiece BPE vocabulary.

Texts are split where no vocabulary piece can reach across: before a run of
spaces and around line breaks.  The distinct pieces of text of a batch lie in
one flat numpy array, and in each step every sequence merges its own pair of
lowest rank at the same time; the symbols that survive are the tokens.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.llm.common import built, read_table, share
from searchlens.llm.merges import merge_pairs

CHUNK = re.compile(" *[^ \n]+| +")
NO_MERGE = np.iinfo(np.int64).max
#: Longer sequences would need as many steps as symbols; they are merged one by one with a heap.
LONGEST_IN_STEP = 256
#: Distinct chunks whose counts a worker remembers before it starts afresh.
REMEMBERED = 400_000


class PieceCounter:
    """Counts tokens as the ``sentencepiece`` library does for an identity-normalised BPE model."""

    def __init__(self, model: bytes):
        import sentencepiece

        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        if library.normalize("ﬁ  Ａ") != "▁ﬁ▁▁Ａ":
            raise ValueError("only models that keep the text as it is (and add one leading space) are supported")
        ids = [i for i in range(library.vocab_size())
               if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i))]
        if any(library.is_unused(i) for i in ids):
            raise ValueError("models with unused pieces are not supported")
        scores = {library.id_to_piece(i).replace("▁", " "): library.get_score(i) for i in ids}
        if any("\n" in piece or " " in piece.lstrip(" ") for piece in scores):
            raise ValueError("models whose pieces reach across words are not supported")
        ranks = {score: rank for rank, score in enumerate(sorted(set(scores.values()), reverse=True))}
        names = list(dict.fromkeys([*scores, *(c for piece in scores for c in piece)]))
        number = {name: i + 1 for i, name in enumerate(names)}  # 0: a character of no piece
        self.base = len(names) + 1
        self.rank_of, self.merged_of = {}, {}
        for piece, score in scores.items():
            for i in range(1, len(piece)):
                if piece[:i] in number and piece[i:] in number:
                    pair = number[piece[:i]], number[piece[i:]]
                    self.rank_of[pair], self.merged_of[pair] = ranks[score], number[piece]
        pairs = sorted((a * self.base + b, rank, self.merged_of[a, b]) for (a, b), rank in self.rank_of.items())
        self.keys, self.ranks, self.merged = (np.array(x, np.int64) for x in zip(*pairs))
        # A character outside the vocabulary costs one token for each of its bytes.
        points = np.arange(0x110000)
        self.symbol_of = np.zeros(0x110000, np.int32)
        self.cost = np.ones(self.base, np.int64)
        self.bytes_of = 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)
        for name, i in number.items():
            if len(name) == 1:
                self.symbol_of[ord(name)] = i
                if name not in scores:
                    self.cost[i] = len(name.encode("utf-8", "surrogatepass"))
        self.known: dict[str, int] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged symbol of each pair; ``NO_MERGE`` where the vocabulary has none."""
        key = left.astype(np.int64) * self.base + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        found = (self.keys[at] == key) & (left > 0) & (right > 0)
        return np.where(found, self.ranks[at], NO_MERGE), self.merged[at]

    def count_chunks(self, chunks: list[str]) -> np.ndarray:
        """Tokens of each non-empty chunk."""
        lengths = np.fromiter(map(len, chunks), np.int64, len(chunks))
        points = np.frombuffer("".join(chunks).encode("utf-32-le", "surrogatepass"), np.uint32)
        owner = np.repeat(np.arange(len(chunks)), lengths)
        symbols = self.symbol_of[points].astype(np.int64)
        totals = np.bincount(owner, np.where(symbols == 0, self.bytes_of[points] - 1, 0), len(chunks)).astype(np.int64)
        ends = np.cumsum(lengths)
        for i in np.flatnonzero(lengths > LONGEST_IN_STEP):
            merged = merge_pairs(symbols[ends[i] - lengths[i]:ends[i]].tolist(), self.rank_of, self.merged_of)
            totals[i] += int(self.cost[np.array(merged)].sum())
        keep = lengths[owner] <= LONGEST_IN_STEP
        symbols, owner = symbols[keep], owner[keep]
        rank, merged = self._rank(symbols, np.append(symbols[1:], 0))
        rank[np.append(owner[1:] != owner[:-1], True)[:len(rank)]] = NO_MERGE
        while len(symbols):
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            sizes = np.diff(np.append(starts, len(symbols)))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            done = lowest == NO_MERGE
            np.add.at(totals, owner[done], self.cost[symbols[done]])
            hits = np.flatnonzero((rank == lowest) & ~done)
            if not len(hits):
                break
            first = hits[np.append(True, owner[hits[1:]] != owner[hits[:-1]])]
            symbols[first] = merged[first]
            stay = ~done
            stay[first + 1] = False
            at = np.cumsum(stay)[first] - 1  # where the merged symbols come to lie
            symbols, owner, rank, merged = symbols[stay], owner[stay], rank[stay], merged[stay]
            left = np.concatenate([at, at[at > 0] - 1])  # only pairs beside a merged symbol change
            right = np.minimum(left + 1, len(symbols) - 1)
            new, merged[left] = self._rank(symbols[left], symbols[right])
            rank[left] = np.where((owner[left] == owner[right]) & (left < right), new, NO_MERGE)
        return totals

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text; 0 for null or empty ones."""
        split = [CHUNK.findall(" " + text.replace("▁", " ")) if text else [] for text in texts]
        if len(self.known) > REMEMBERED:
            self.known = {}
        new = list({chunk for chunks in split for chunk in chunks} - self.known.keys())
        if new:
            self.known.update(zip(new, self.count_chunks(new).tolist()))
        return [sum(map(self.known.__getitem__, chunks)) + (text.count("\n") if text else 0)
                for text, chunks in zip(texts, split)]


def slices(texts: pa.Array, most: int = 4_000_000) -> Iterator[list[str | None]]:
    """The texts in turn, some megabytes at a time, so that a batch of long ones stays small."""
    part: list[str | None] = []
    size = 0
    for value in texts:
        text = value.as_py()
        part.append(text)
        size += len(text or "")
        if size >= most:
            yield part
            part, size = [], 0
    if part:
        yield part


def token_counter(spark: SparkSession, model_path: str):
    """A column function: tokens of a text column under the SentencePiece model file.

    The driver reads the file (under a megabyte) and broadcasts it, so executors
    need no copy of their own.
    """
    with open(model_path, "rb") as file:
        model = share(spark, file.read())

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        counter = built(model, PieceCounter)
        return pa.array([n for part in slices(texts) for n in counter.count(part)], pa.int64())

    return count


def count_tokens(docs: DataFrame, model_path: str, limit: int) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_tokens`` and ``over_limit`` for every row.

    Null and empty texts have no bytes and no tokens.  Rows are judged one by
    one, so repeated rows give repeated results; columns of these names are
    replaced and all others stay.
    """
    counter = token_counter(docs.sparkSession, model_path)
    return (docs.withColumn("n_tokens", counter("text"))
            .withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None,
                          limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, marking those that overflow a context of ``limit`` tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return (count_tokens(docs, os.path.join(folder, "piece_bpe_32k.model"), limit)
            .select("doc_id", "n_bytes", "n_tokens", "over_limit"))
