"""Byte-level BPE encoding and decoding of whole texts: propose tokens, then verify them.

A greedy longest match proposes the tokens of each distinct word.  The proposal
is the true encoding exactly when every two neighbouring tokens are compatible,
that is, when their joint bytes encode to just those two.  One vectorised look-up
tests all pairs of a batch; only words with an incompatible pair are merged
pair by pair.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.llm.common import built, read_table, share
from searchlens.llm.merges import NEVER, merge_pairs

def word_pattern(letter: str, digit: str, symbol: str) -> str:
    """How texts are split into words before merging, given what counts as a letter, digit and symbol."""
    return (rf"'s|'t|'re|'ve|'m|'ll|'d| ?{letter}+| ?{digit}+| ?{symbol}+|\s+(?!\S)|\s+")


ASCII_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+"
                         r"|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+")
#: After this many distinct words a worker forgets those that it has not met since it last did so.
REMEMBERED = 250_000
#: Bytes of text encoded at a time.
SLICE = 1_000_000


def byte_names() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = count(256)
    return {chr(b if b in printable else next(spare)): b for b in range(256)}


def token_bytes(spec: dict) -> list[bytes]:
    """The bytes of each token id of a byte-level BPE definition, all that decoding needs."""
    names = byte_names()
    found = {i: bytes(map(names.__getitem__, token)) for token, i in spec["model"]["vocab"].items()}
    found |= {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
    return [found.get(i, b"") for i in range(max(found) + 1)]


def decode(tokens: list[bytes], ids: list[int]) -> str:
    """The text of token ids; bytes that form no character become U+FFFD."""
    return b"".join(map(tokens.__getitem__, ids)).decode("utf-8", "replace")


class ByteBpe:
    """Encodes as the ``tokenizers`` library does for a byte-level BPE file."""

    def __init__(self, definition: str, newer_letters: str = ""):
        import regex

        spec = json.loads(definition)
        model, split = spec["model"], spec["pre_tokenizer"]
        if (model["type"], split["type"], split["add_prefix_space"], spec["normalizer"]) != (
                "BPE", "ByteLevel", False, None) or model.get("ignore_merges"):
            raise ValueError("only plain byte-level BPE definitions are supported")
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"]):
            raise ValueError("added tokens that take in their surroundings are not supported")
        names = byte_names()
        as_bytes = lambda token: bytes(map(names.__getitem__, token))
        self.ids = {as_bytes(token): i for token, i in model["vocab"].items()}
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.size = size = max([*self.ids.values(), *self.added.values()]) + 1
        self.ranks, self.merged = {}, {}
        for rank, pair in enumerate(model["merges"]):
            left, right = map(as_bytes, pair.split(" ") if isinstance(pair, str) else pair)
            pair = self.ids[left], self.ids[right]
            self.ranks[pair], self.merged[pair] = rank, self.ids[left + right]
        pairs = sorted((left * size + right, rank) for (left, right), rank in self.ranks.items())
        self.pair_keys, self.pair_ranks = (np.array(x, np.int64) for x in zip(*pairs))
        # How each token came about: its two halves and their rank; -1 for single bytes.
        self.rank, self.left, self.right = (np.full(size, -1) for _ in range(3))
        for pair, token in self.merged.items():
            self.rank[token], self.left[token], self.right[token] = self.ranks[pair], *pair
        self.single = [self.ids[bytes([b])] for b in range(256)]
        self.prefixes = {token[:n]: -1 for token in self.ids for n in range(1, len(token) + 1)} | self.ids
        self.added_split = re.compile(
            "(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None
        # Letters and digits that the tokenizer's older character tables do not know count as symbols.
        self.words = regex.compile(word_pattern(r"\p{L}", r"\p{N}", r"[^\s\p{L}\p{N}]"))
        self.newer = re.compile(f"[{newer_letters}]") if newer_letters else None
        if newer_letters:
            self.all_words = regex.compile(word_pattern(
                rf"(?:(?![{newer_letters}])\p{{L}})", rf"(?:(?![{newer_letters}])\p{{N}})",
                rf"(?:[^\s\p{{L}}\p{{N}}]|[{newer_letters}])"))
        self.known: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}

    def exact(self, data: bytes) -> list[int]:
        """The encoding of one word by merging pairs in order of rank."""
        return merge_pairs([self.single[b] for b in data], self.ranks, self.merged)

    def propose(self, data: bytes) -> list[int]:
        """Tokens of one word by greedy longest match."""
        found, at, prefixes, end = [], 0, self.prefixes, len(data)
        while at < end:
            stop, best, best_stop = at + 1, -1, at
            while stop <= end and (token := prefixes.get(data[at:stop])) is not None:
                if token >= 0:
                    best, best_stop = token, stop
                stop += 1
            found.append(best)
            at = best_stop
        return found

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether the two tokens of each pair stay apart when their bytes are encoded together.

        Undoes the merges of both tokens beside their border, latest first.  They
        would have joined if a merge across the border ever came before the one undone.
        """
        left, right, size = left.copy(), right.copy(), self.size
        agree, open_, limit = np.ones(len(left), bool), np.arange(len(left)), np.full(len(left), NEVER)
        while len(open_):
            a, b = left[open_], right[open_]
            key = a * size + b
            at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
            joins = (self.pair_keys[at] == key) & (self.pair_ranks[at] < limit[open_])
            agree[open_[joins]] = False
            of_left = self.rank[a] > self.rank[b]
            # Of equal ranks the leftmost merges first, so a border merge beats the right token's own.
            limit[open_] = np.where(of_left, self.rank[a], self.rank[b] + 1)
            left[open_] = np.where(of_left, self.right[a], a)
            right[open_] = np.where(of_left, b, self.left[b])
            open_ = open_[~joins & (np.maximum(self.rank[a], self.rank[b]) >= 0)]
        return agree

    def encode_words(self, words: list[str]) -> list[tuple[int, ...]]:
        """The tokens of each word."""
        data = [word.encode("utf-8", "surrogatepass") for word in words]
        found = [self.propose(word) for word in data]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter(chain.from_iterable(found), np.int64, int(lengths.sum()))
        owner = np.repeat(np.arange(len(found)), lengths)
        inside = owner[1:] == owner[:-1]
        agree = self.compatible(flat[:-1][inside], flat[1:][inside])
        for i in np.unique(owner[1:][inside][~agree]).tolist():
            found[i] = self.exact(data[i])
        return list(map(tuple, found))

    def split(self, text: str) -> list[str]:
        """The words of a text without added tokens."""
        if text.isascii():
            return ASCII_WORDS.findall(text)
        if self.newer and self.newer.search(text):
            return self.all_words.findall(text)
        return self.words.findall(text)

    def encode(self, texts: list[str | None]) -> list[list[int]]:
        """Token ids of each text; none for null."""
        split = []
        for text in texts:
            parts = self.added_split.split(text or "") if self.added_split else [text or ""]
            split.append([word for i, part in enumerate(parts)
                          for word in ((self.added[part],) if i % 2 else self.split(part))]
                         if len(parts) > 1 else self.split(parts[0]))
        if len(self.known) > REMEMBERED:
            self.older, self.known = self.known, {}
        self.known.update((i, (i,)) for i in self.added.values())  # added tokens stand in the text as their ids
        new = {word for words in split for word in words} - self.known.keys()
        again = new & self.older.keys()
        self.known.update((word, self.older[word]) for word in again)
        if new := list(new - again):
            self.known.update(zip(new, self.encode_words(new)))
        return [list(chain.from_iterable(map(self.known.__getitem__, words))) for words in split]


def newer_letters(path: str) -> str:
    """Letters and digits of today's Unicode that the tokenizer file's library takes for symbols.

    They come as the inside of a regular-expression class.  The library itself
    is asked, once per job, with one text that holds every letter and digit.
    """
    import regex
    from tokenizers import Tokenizer

    every = "".join(map(chr, chain(range(128, 0xD800), range(0xE000, 0x110000))))
    beside = {c: near for near, kind in (("a", r"\p{L}"), ("1", r"\p{N}")) for c in regex.findall(kind, every)}
    lines = "".join(f"{near}{c}\n" for c, near in beside.items())
    pieces = Tokenizer.from_file(path).pre_tokenizer.pre_tokenize_str(lines)
    starts = {start for _, (start, _) in pieces}
    odd = sorted(ord(c) for i, c in enumerate(beside) if 3 * i + 1 in starts)
    runs: list[list[int]] = []
    for point in odd:
        if runs and runs[-1][1] == point - 1:
            runs[-1][1] = point
        else:
            runs.append([point, point])
    return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in runs)


class Codec:
    """A tokenizer file as column operations: the driver reads it once and broadcasts it (a few MB)."""

    def __init__(self, spark: SparkSession, path: str):
        with open(path, encoding="utf-8") as file:
            definition = file.read()
        self.parts = share(spark, definition, newer_letters(path))
        self.tokens = spark.sparkContext.broadcast(token_bytes(json.loads(definition)))

    def encode(self, docs: DataFrame, text: str = "text", tokens: str = "tokens") -> DataFrame:
        """``docs`` with the token ids of column ``text`` as the array column ``tokens``.

        A column of that name is replaced, all others stay.  Null and empty texts
        have no tokens.  Every row is encoded by itself, so repeated rows repeat.
        """
        parts = self.parts
        docs = docs.drop(tokens)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            codec = built(parts, ByteBpe)
            for batch in batches:
                for part in _slices(batch, text):
                    found = codec.encode(part.column(text).to_pylist())
                    ends = np.cumsum([0, *map(len, found)])
                    flat = np.fromiter(chain.from_iterable(found), np.int32, int(ends[-1]))
                    yield part.append_column(
                        tokens, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat)))

        schema = ", ".join([*(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema),
                            f"`{tokens}` array<int>"])
        return docs.mapInArrow(run, schema)

    def decode(self, tokens: str = "tokens"):
        """A column: the text of an array of token ids; empty for null."""
        shared = self.tokens

        @F.arrow_udf("string")
        def run(ids: pa.Array) -> pa.Array:
            known = shared.value
            return pa.array((decode(known, x.values.to_numpy().tolist() if x.is_valid else []) for x in ids), pa.string())

        return run(tokens)


def _slices(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with about ``SLICE`` bytes of text each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    run = np.cumsum(sizes) // SLICE
    cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(sizes)]
    for start, stop in zip(cuts, cuts[1:]):
        if stop > start:
            yield batch.slice(start, stop - start)


def bpe_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and return digests of both with the token count.

    ``ids_sha256`` is over the decimal ids joined by commas, ``decoded_sha256``
    over the decoded text in UTF-8.
    """
    codec = Codec(spark, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = codec.encode(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
    return encoded.select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(codec.decode(), 256).alias("decoded_sha256"))
