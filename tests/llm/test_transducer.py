"""The transducer against the tiktoken library, and the stream decoder against Python's own."""

import hashlib
import os
import random

import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from servicebay.llm import transducer as T

# Made up for the test: special tokens as plain text, white space of all kinds, halves of words.
ODD = ["", " ", "It's WE'LL 12,345 a\x1cb\x85c d  \n\n e", "<|endoftext|>x", "漢字かな交じり文 🚗🚗 ‍﻿", "a" * 20_000, "\t\r\n x", "né €5 — ﬁ"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], T.RANKS)


@pytest.fixture(scope="module")
def both(path):
    return T.Encoder(path), tiktoken.Encoding("own", pat_str=T.SPLIT, mergeable_ranks=T.read_ranks(path), special_tokens={})


def test_documents_and_odd_texts(both, sf01):
    texts = [*ODD, *pq.read_table(f"{sf01}/documents.parquet")["text"].to_pylist()]
    assert list(both[0].encode(texts)) == [both[1].encode_ordinary(text or "") for text in texts]


def test_every_character(both):
    text = [f"a{chr(c)}1 {chr(c)}" for c in range(0x20000) if not 0xD800 <= c < 0xE000]
    assert list(both[0].encode(text)) == [both[1].encode_ordinary(t) for t in text]


@given(st.text(alphabet="abtheinrs  \n'\té€😀ñ0189.,-_", max_size=60))
@settings(max_examples=500, deadline=None)
def test_any_text(both, text):
    assert list(both[0].encode([text])) == [both[1].encode_ordinary(text)]


def test_a_small_memory_changes_nothing(path):
    ranks, pick = T.read_ranks(path), random.Random(3)
    word = "".join(pick.choices("etaoinshrdlu", k=3000)).encode()
    own = tiktoken.Encoding("own", pat_str=r"[^ ]+", mergeable_ranks=ranks, special_tokens={})
    assert T.MergeTransducer(ranks, limit=50).encode(word) == own.encode_ordinary(word.decode())


@given(st.lists(st.sampled_from([b"\xf0\x9f", b"\x98\x80", b"\xed\xa0", b"a", b"\xc3", b"\xa9", b"\xff", b"\xe2\x82\xac", b"\xc0"])))
@settings(max_examples=500, deadline=None)
def test_streamed_bytes_decode_as_whole_ones(tokens):
    decoder = T.StreamDecoder(dict(enumerate(tokens)))
    ids = list(range(len(tokens)))
    parts = [*decoder.feed(ids[:3]), *decoder.feed(ids[3:]), decoder.finish()]
    assert "".join(parts) == b"".join(tokens).decode("utf-8", "replace")


def test_in_spark(spark, path, both, odd):
    rows = [(k, t) for k, t in enumerate([*ODD, None, ODD[2]])]
    table = spark.createDataFrame(rows, "k long, text string").select("k", T.encode("text", path).alias("ids"))
    for k, ids, text in table.select("k", "ids", T.decode("ids", path)).collect():
        assert ids == both[1].encode_ordinary(rows[k][1] or "") and text == (rows[k][1] or "")
    texts = {r["doc_id"]: r["text"] or "" for r in pq.read_table(f"{odd}/documents.parquet", columns=["doc_id", "text"]).to_pylist()}
    found = T.round_trips(spark, odd).collect()
    assert len(found) >= len(texts)
    for row in found:
        if row.doc_id is not None:
            ids = both[1].encode_ordinary(texts[row.doc_id])
            assert row.n_tokens == len(ids)
            assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
            assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
