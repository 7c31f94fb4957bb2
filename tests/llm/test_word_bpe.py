"""Token ids of words against the tokenizers library.  The texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyhouse.llm import word_bpe

TEXTS = [
    None,
    "",
    " \n\t ",
    "Hello  World's  DON'T I'LL 12345 ½²3",
    "a<|endoftext|>B <|startoftext|><|endoftext|> x <|endoftext|",
    "ΣΑΣ ΟΔΟΣ İstanbul ẞ ǅ",
    "\x1ca\x1db c\x85d\xa0e a　b \x00z\x00",
    "é ́a q̣̇",
    "日本語テキスト" * 60,
    "ab" * 300 + "é" * 200,
    "x" * 5000,
    "many words, " * 30_000,
]


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library(path) -> Tokenizer:
    return Tokenizer.from_file(path)


def digest(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_ids_and_texts_equal_the_library(spark, path, library):
    rows = [(i % 9, text, "clash", 1) for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids string, n_tokens int")
    encoded = word_bpe.encode_documents(docs, path)
    expected = [library.encode(text or "", add_special_tokens=False).ids for text in TEXTS]
    got = sorted((r.doc_id, list(r.ids)) for r in encoded.collect())
    assert got == sorted((i % 9, ids) for i, ids in enumerate(expected))
    texts = sorted((r.doc_id, r.text) for r in word_bpe.decode_documents(encoded, path).collect())
    decoded = [library.decode(ids, skip_special_tokens=False) for ids in expected]
    assert texts == sorted((i % 9, text) for i, text in enumerate(decoded))
    digests = word_bpe.digest_documents(docs, path).collect()
    assert sorted(tuple(r) for r in digests) == sorted(
        (i % 9, len(ids), digest(np.array(ids, "<u4").tobytes()), digest(text.encode()))
        for i, (ids, text) in enumerate(zip(expected, decoded))
    )


def test_random_texts_equal_the_library(path, library):
    rng = random.Random(3)
    letters = "aeinrstABC '’<|>.,!%12é ß Σ я 語́\n\t"
    texts = ["".join(rng.choices(letters, k=rng.randint(1, 150))) for _ in range(3000)]
    with open(path, encoding="utf-8") as file:
        encoder = word_bpe.TextEncoder(word_bpe.WordVocabulary(file.read()))
    expected = library.encode_batch(texts, add_special_tokens=False)
    got = [np.frombuffer(ids, "<i4").tolist() for ids in encoder.encode(texts)]
    assert got == [one.ids for one in expected]


def test_forgetting_changes_nothing(path, library, monkeypatch):
    monkeypatch.setattr(word_bpe, "REMEMBERED", 3)
    with open(path, encoding="utf-8") as file:
        encoder = word_bpe.TextEncoder(word_bpe.WordVocabulary(file.read()))
    for text in ["one two three four", "four five <|endoftext|>", "one five six"] * 2:
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode([text])[0], "<i4").tolist() == ids


def test_empty_table_and_other_vocabularies(spark, path):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert word_bpe.digest_documents(docs, path).count() == 0
    other = os.path.join(os.path.dirname(path), "byte_bpe_50k.json")
    with open(other, encoding="utf-8") as file, pytest.raises(ValueError):
        word_bpe.WordVocabulary(file.read())
