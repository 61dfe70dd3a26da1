"""The corpus pipeline: what each stage decides, and the whole run, on documents built here."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
needs_tokenizers = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")


def _words(seed: int, n: int = 120) -> str:
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(10 ** 6)}" for _ in range(n))


def _docs(spark, texts: dict):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in texts.items()], SCHEMA)


def test_quality_stage_drops_short_and_repetitive_documents_only(spark):
    docs = _docs(spark, {1: _words(1), 2: "too short", 3: "again and again " * 60, 4: None, 5: ""})
    kept = corpus_pipeline.keep_good(spark, docs, "")
    assert kept.columns == docs.columns and kept.collect() == docs.where("doc_id = 1").collect()


def test_line_stage_changes_text_and_length_together(spark):
    notice = "This notice stands at the foot of every single page of the site."
    docs = _docs(spark, {i: f"{_words(i, 5)}\n{notice}" for i in range(6)} | {9: None})
    found = {r.doc_id: r for r in corpus_pipeline.drop_lines(spark, docs, "").collect()}
    assert [found[i].text for i in range(5)] == [_words(i, 5) for i in range(5)]
    assert found[5].text.endswith(notice) and found[9].text is None
    assert all(r.n_chars == len(r.text or "") for r in found.values())


def test_duplicate_stage_keeps_the_first_of_each_group_and_rows_without_an_id(spark):
    docs = _docs(spark, {1: _words(1), 5: _words(1) + " one more", 3: _words(1).upper(), 4: _words(4), None: _words(4)})
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 4, None}


@needs_tokenizers
def test_the_whole_run_hands_on_what_each_stage_kept(spark, tmp_path):
    from tokenizers import Tokenizer

    texts = {i: _words(i) for i in range(20)}
    docs = _docs(spark, texts | {50: _words(3) + " copy", 51: "too short", 52: None})
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    # One source takes its whole size, each document once.
    assert {r.doc_id: r.tokens for r in found} == {i: library.encode(t, add_special_tokens=False).ids for i, t in texts.items()}
    assert len(found) == 20 and all(r.n_tokens == len(r.tokens) for r in found)
    assert [name for name, _ in corpus_pipeline.STAGES] == ["quality_rules", "line_dedup", "near_dedup", "source_mix", "bpe_encode"]


def test_stages_take_an_empty_table(spark):
    docs = _docs(spark, {1: "x"}).limit(0)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, "").count() == 0, name
