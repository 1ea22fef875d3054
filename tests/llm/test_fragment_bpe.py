"""Byte-level BPE by forced boundaries, against the tokenizers library."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from typewise.llm import fragment_bpe as bpe
from typewise.llm.queries import document_fragment_ids

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD_TEXTS = ["", " ", "\n\t x", "'s don't I'LL", "a<|endoftext|> b  c", "<|endoftext|><|endoftext|>", "é—è 日本語", "a\x00b\x85c",
             "x" * 3000, "=-" * 900, "՘aᲊ1", "\U0001f600\U0001f601"]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.read_tokenizer(PATH)


def _library(texts):
    tokenizer = Tokenizer.from_file(PATH)
    ids = [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    return ids, [tokenizer.decode(i, skip_special_tokens=False) for i in ids]


def test_encoding_and_decoding_equal_the_library(spark, vocabulary):
    rng = random.Random(2)
    letters = [*"abcdehinorst \n\t!=-'012", "äö", "я", "中", "  ", "\U0001f600", "<|endoftext|>"]
    texts = ODD_TEXTS + ["".join(rng.choices(letters, k=rng.randint(1, 90))) for _ in range(300)]
    frame = spark.createDataFrame([(i, t, "clash") for i, t in enumerate([*texts, None])], "doc_id long, text string, token_ids string")
    encoded = bpe.encode_fragments(frame, vocabulary)
    rows = encoded.withColumn("decoded", bpe.decoded_text(encoded, vocabulary)).orderBy("doc_id").collect()
    ids, decoded = _library(texts)
    assert [r.token_ids for r in rows] == [*ids, []]
    assert [r.decoded for r in rows] == [*decoded, ""]


def test_long_texts_are_cut_without_a_trace(vocabulary, monkeypatch):
    text = " ".join(["eins zwei", "\n\n  drei", "<|endoftext|> ", "vier's"] * 60)
    monkeypatch.setattr(bpe, "SEGMENT", 50)
    assert np.frombuffer(bpe.TextEncoder(vocabulary).encode([text])[0], np.int32).tolist() == _library([text])[0][0]


def test_forgetting_pieces_changes_nothing(vocabulary):
    texts = [f"word{i} {i * 7919} again" for i in range(200)]
    encoder = bpe.TextEncoder(vocabulary, remembered=20)
    found = [np.frombuffer(encoder.encode([t])[0], np.int32).tolist() for t in texts]
    assert found == _library(texts)[0]


def test_no_merge_crosses_a_cut(vocabulary):
    merger = bpe.FragmentMerger(vocabulary)
    raw = np.frombuffer("Straße №5, naïve—日本".encode(), np.uint8)
    starts = merger.cuts(raw, np.array([0]))
    assert len(starts) > 1
    pairs = {bytes(raw[s - 1:s + 1]) for s in starts[1:]}
    assert not any(pair in token for token in vocabulary.tokens.values() for pair in pairs)


def test_query_returns_digests_of_every_document(spark, odd):
    rows = {r.doc_id: r for r in document_fragment_ids(spark, odd).collect()}
    docs = spark.read.parquet(f"{odd}/documents.parquet").collect()
    ids, decoded = _library([d.text or "" for d in docs])
    assert len(rows) == len(docs)
    for doc, i, text in zip(docs, ids, decoded):
        row = rows[doc.doc_id]
        assert row.n_tokens == len(i)
        assert row.ids_sha256 == hashlib.sha256(np.array(i, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_an_empty_table_stays_empty(spark, vocabulary):
    assert bpe.encode_fragments(spark.createDataFrame([], "doc_id long, text string"), vocabulary).collect() == []
