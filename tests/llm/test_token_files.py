"""Packed ids come back as they were, and files hold documents in order."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from propensity.llm import token_files
from propensity.llm.pieces import Remembered

MODEL = (Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text()


@pytest.mark.parametrize("most", [1, 2, 300, 50_000, 1 << 20, 1 << 32])
@pytest.mark.parametrize("n", [0, 1, 59, 1023, 1024, 1025, 9000])
def test_pack_round_trip(n, most):
    ids = np.random.default_rng(n).integers(0, most, n).astype(np.uint64)
    packed = token_files.pack(ids)
    assert (token_files.unpack(*packed, n) == ids).all()


def test_small_ids_take_little_room():
    assert token_files.pack(np.ones(60_000, np.uint64))[0].nbytes < 60_000 / 6


def test_words_have_the_tokenizers_ids():
    model = Tokenizer.from_str(MODEL)
    known = token_files.word_ids(MODEL)
    texts = "The the, don't a.b. ... x.., 3rd. Été, İx U.S.A. …, ΣΣ. <|ENDOFTEXT|> straße 漢字。".split()
    known.learn(t.encode() for t in texts)
    for text in texts:
        assert np.frombuffer(known[text.encode()], np.uint32).tolist() == model.encode(text, add_special_tokens=False).ids


def test_random_words_with_stops_have_the_tokenizers_ids():
    """Letters of all kinds, also those that lower case or normal forms turn into several characters."""
    rng = np.random.default_rng(12)
    letters = [chr(i) for i in range(33, 0x3100) if chr(i).isprintable() and not chr(i).isspace()]
    special = "İıßẞǅŉΐﬁΣςÅéñ한漢"
    texts = ["TARİHİ,", "DENİZLİ.", "İ."]
    for _ in range(6000):
        pool = special if rng.random() < 0.3 else letters
        word = "".join(pool[rng.integers(len(pool))] if rng.random() < 0.5 else "aBcdE"[rng.integers(5)] for _ in range(rng.integers(1, 6)))
        texts.append(word + ["", ".", ",", "..", ".,"][rng.integers(5)])
    model, known = Tokenizer.from_str(MODEL), token_files.word_ids.__wrapped__(MODEL)
    known.learn(t.encode() for t in texts)
    expected = [e.ids for e in model.encode_batch(texts, add_special_tokens=False)]
    found = [np.frombuffer(known[t.encode()], np.uint32).tolist() for t in texts]
    assert [t for t, f, e in zip(texts, found, expected, strict=True) if f != e] == []


def test_words_that_bring_no_new_letters():
    model = Tokenizer.from_str(MODEL)
    known = token_files.word_ids.__wrapped__(MODEL)
    for batch in (["1984", "..."], ["word"], ["Word,"], ["word", "Word,"], []):
        known.learn(t.encode() for t in batch)
        for text in batch:
            ids = model.encode(text, add_special_tokens=False).ids
            assert np.frombuffer(known[text.encode()], np.uint32).tolist() == ids


def test_texts_have_the_tokenizers_ids():
    texts = pa.array(["not in the slice", None, " Été!!  été*** ÉTÉ\n", "", "\t", "a\u00a0b \u3000 \0 İ!! (word) it's'", None])[1:]
    model, known = Tokenizer.from_str(MODEL), token_files.word_ids.__wrapped__(MODEL)
    for part in (texts, texts[:1]):
        expected = [[*model.encode(t or "", add_special_tokens=False).ids, 1] for t in part.to_pylist()]
        ids, lengths = token_files.encode_texts(part, known, 1)
        assert ids.tolist() == sum(expected, [])
        assert lengths.tolist() == [len(e) for e in expected]


def test_repeated_words_are_looked_up_once(monkeypatch):
    known, asked = token_files.word_ids.__wrapped__(MODEL), []
    look_up = known.look_up
    monkeypatch.setattr(known, "look_up", lambda keys: asked.extend(keys) or look_up(keys))
    token_files.encode_texts(pa.array(["one two one", "two one two"] * 50), known, 1)
    assert sorted(asked) == [b"one", b"two"]


def test_remembered_words_beyond_the_limit():
    made = []
    known = Remembered(lambda keys: made.extend(keys) or [k * 2 for k in keys], most=3)
    for keys in (["a", "b"], ["b", "c", "d", "c"], ["a", "e"], ["e", "f", "a"]):
        assert known.look_up(keys) == [k * 2 for k in keys]
    assert len(known) == 3 and made.count("a") == 1


def test_files_hold_documents_in_order(spark, tmp_path):
    texts = {3: "one two", 1: None, 2: "", 9: "long words " * 3000, 4: "Tab\tand\nline"}
    rows = [*texts.items(), (3, "one two")]
    token_files.write_tokens(spark.createDataFrame(rows, "doc_id long, text string"), MODEL, 1, f"{tmp_path}/tokens")
    found = token_files.read_tokens(spark, f"{tmp_path}/tokens").orderBy("start").collect()
    model, start = Tokenizer.from_str(MODEL), 0
    assert [r.doc_id for r in found] == [1, 2, 3, 3, 4, 9]
    for row in found:
        assert row.token_ids == [*model.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 1]
        assert (row.start, row.n_tokens) == (start, len(row.token_ids))
        start += row.n_tokens


def test_empty_table(spark, tmp_path):
    token_files.write_tokens(spark.createDataFrame([], "doc_id long, text string"), MODEL, 1, f"{tmp_path}/tokens")
    assert token_files.read_tokens(spark, f"{tmp_path}/tokens").count() == 0
