"""Byte-level encoding against the public library, on made-up texts."""

import base64
import hashlib
import random

import numpy as np
import pytest
import tiktoken

from barwatch.llm import byte_bpe


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.rank_text()


@pytest.fixture(scope="module")
def library(ranks):
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=table, special_tokens={})


def packed(library, text):
    return np.array(library.encode_ordinary(text), "<u4").tobytes()


def test_texts_encode_as_in_the_library_and_come_back(ranks, library):
    rng, encoder = random.Random(1), byte_bpe.ByteEncoder(ranks)
    alphabets = ["ab", "abc ", " \n\t'sx", "éèça", "ACGT", "012 ", "日本語", "<|endoftext|>", "\x1c\x85　 x", "🙂👍 "]
    texts = ["".join(rng.choices(rng.choice(alphabets) + rng.choice(alphabets), k=rng.choice([0, 1, 3, 20, 300]))) for _ in range(3000)]
    ids = list(encoder.encode(texts))
    assert ids == [packed(library, text) for text in texts]
    assert [encoder.decode(x).decode() for x in ids] == texts


def test_very_long_words_and_texts(ranks, library, monkeypatch):
    monkeypatch.setattr(byte_bpe, "LONG_TEXT", 1000)
    rng, encoder = random.Random(2), byte_bpe.ByteEncoder(ranks)
    texts = ["a" * 50_000, "".join(rng.choices("ACGT", k=20_000)), "".join(rng.choices("qwertyuiop", k=20_000)), " " * 9999 + "x", "one two " * 5000]
    assert list(encoder.encode(texts)) == [packed(library, text) for text in texts]


def test_documents_get_digests(spark, ranks, library):
    rows = [(0, None, "x"), (1, "", "x"), (2, "It's 3 o'clock", "x"), (2, "It's 3 o'clock", "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    digest = lambda raw: hashlib.sha256(raw).hexdigest()
    expected = [(i, len(library.encode_ordinary(t or "")), digest(packed(library, t or "")), digest((t or "").encode())) for i, t, _ in rows]
    assert sorted(map(tuple, byte_bpe.encoded_documents(documents, ranks).collect())) == expected
    assert byte_bpe.encoded_documents(documents.limit(0), ranks).collect() == []
