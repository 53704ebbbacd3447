"""The parallel encoder gives the SentencePiece library's own ids, however a text is cut."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pytest
import sentencepiece

from propensity.llm import pieces, queries

MODEL = (Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model").read_bytes()
CODER = pieces.PieceCoder(MODEL)
LIBRARY = sentencepiece.SentencePieceProcessor(model_proto=MODEL)

TEXTS = [
    "a",
    " ",
    "   leading and   inner  spaces ",
    "one\ntwo\n\n three\t\tfour\r\n",
    "unbrokenstringofcharacterswithoutanyspaceinternationalizationcounterrevolutionaries" * 3,
    "ünïcödé 漢字かな交じり文 \U0001f600\U0001f600 done",
    "=" * 50 + "-" * 37 + " " * 40,
    "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa",
]


def split_encode(text: str, size: int) -> list[int]:
    text = CODER.prepare(text)
    chunks = []
    for at in range(0, len(text), size):
        lead, end = min(at, 64), min(len(text), at + size)
        chunks.append((text[at - lead : end + 64], lead, lead + end - at))
    matrices = [CODER.transfers(*c) for c in chunks]
    stretches = [matrices[i : i + 3] for i in range(0, len(matrices), 3)]
    ends = pieces.best_states([pieces.multiply(s) for s in stretches])
    states = [state for s, e in zip(stretches, ends, strict=True) for state in pieces.best_states(s, *e)]
    assert states == pieces.best_states(matrices)
    found = b"".join(CODER.trace(*c, *s) for c, s in zip(chunks, states, strict=True))
    return pieces.np.frombuffer(found, pieces.np.int32).tolist()


@pytest.mark.parametrize("size", [1, 3, 7, 20, 64])
def test_chunks_give_the_librarys_ids(size):
    for text in TEXTS:
        assert split_encode(text, size) == LIBRARY.encode(text), (text, size)


def test_random_texts_in_chunks_of_random_size():
    rng = random.Random(5)
    for _ in range(150):
        text = "".join(rng.choice("aabcdeinorst   \n=é") for _ in range(rng.randint(1, 60)))
        size = rng.randint(2, 30)
        assert split_encode(text, size) == LIBRARY.encode(text), (text, size)


def test_whole_texts_give_the_librarys_ids_and_come_back():
    rng = random.Random(8)
    texts = ["".join(rng.choice("abcdeinorst    \n\t=é▁") for _ in range(rng.randint(0, 40))) for _ in range(500)]
    texts += [" ".join(rng.choice(["the", "then\nand", "x", "", "né.", "\n"]) for _ in range(30)) for _ in range(200)]
    found = [pieces.np.frombuffer(i, pieces.np.int32).tolist() for i in CODER.encode_whole(texts)]
    assert found == [LIBRARY.encode(t) for t in texts]
    decoded = CODER.decode_whole(pieces.pa.array([*found, None], pieces.pa.list_(pieces.pa.int32())))
    assert decoded.to_pylist() == [*[t.replace("▁", " ") for t in texts], ""]


def test_ids_that_are_no_text_decode_alike():
    rng = random.Random(9)
    ids = [[rng.randrange(LIBRARY.get_piece_size()) for _ in range(rng.randint(0, 5))] for _ in range(300)]
    decoded = CODER.decode_whole(pieces.pa.array(ids, pieces.pa.list_(pieces.pa.int32()))).to_pylist()
    assert decoded == [CODER.decode(i) for i in ids]


@pytest.mark.parametrize("stretch", [1, 4, 4000])
def test_table_of_short_and_long_texts(spark, monkeypatch, stretch):
    monkeypatch.setattr(pieces.math, "isqrt", lambda _: stretch - 1)
    texts = [*TEXTS, "", None, "word " * 400, "nospace" * 200, "twice " * 90, "twice " * 90]
    rows = [(i if i % 5 else None, t, "x") for i, t in enumerate(texts)] + [(77, "same " * 60, "y")] * 2
    documents = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    encoded = pieces.encode_texts(documents, MODEL, chunk_chars=100)
    found = pieces.decode_texts(encoded, MODEL).collect()
    assert len(found) == len(rows)
    expected = sorted((r[0] or -1, r[1] or "", LIBRARY.encode(r[1] or "")) for r in rows)
    assert sorted((r.doc_id or -1, r.text, r.token_ids) for r in found) == expected


def test_every_text_of_a_table_is_restored(spark, tmp_path):
    rows = [(1, None), (2, ""), (3, "some  text\n"), (None, "x")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.encode_documents(spark, str(tmp_path)).collect()
    assert len(found) == 4 and all(r.restored for r in found)


def test_empty_table(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert pieces.decode_texts(pieces.encode_texts(documents, MODEL), MODEL).count() == 0
