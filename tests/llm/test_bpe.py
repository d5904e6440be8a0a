"""The encoder against the tokenizers library, text by text."""

import hashlib
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from servicebay.llm import bpe

# Made up for the test: case pairs, composed and decomposed accents, special tokens, odd white space.
ODD = ["", " ", "It's WE'LL 'S 12,345 a\x1cb\x85c d", "J̌ H̱ İİ ΟΔΟΣ ẞ ﬁ", "<|endoftext|>x <|startoftext|",
       "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "漢字かな交じり文 🚗🚗 ‍﻿", "!!!???... ---- ####", "\tx\n\n y\r\x0b", "a" * 30_000 + "b c" * 9]


@pytest.fixture(scope="module", params=[bpe.MatchEncoder, bpe.PieceEncoder])
def both(request):
    path = bpe.vocabulary_path()
    return request.param(path), Tokenizer.from_file(path)


def same(texts, both):
    ids, offsets = bpe.encode_texts(pa.array(texts, pa.string()), both[0])
    for k, text in enumerate(texts):
        assert ids[offsets[k]:offsets[k + 1]].tolist() == both[1].encode(text or "", add_special_tokens=False).ids, text


def test_documents_and_odd_texts(both, sf01):
    same([*ODD, None, *pq.read_table(f"{sf01}/documents.parquet")["text"].to_pylist()], both)


def test_random_words_of_token_parts(both):
    pick = random.Random(5)
    tokens = [t.removesuffix("</w>") for t in both[1].get_vocab() if t.isascii()]
    same([" ".join("".join(pick.choices(tokens, k=pick.randint(1, 4))) for _ in range(40)) for _ in range(500)], both)


@given(st.lists(st.text(max_size=30), max_size=5))
@settings(max_examples=300, deadline=None)
def test_any_text(both, texts):
    same([t.encode("utf-8", "ignore").decode() for t in texts], both)


def test_round_trip_in_spark(spark, both):
    path = bpe.vocabulary_path()
    rows = [(k, t) for k, t in enumerate([*ODD, None, ODD[2]])]
    out = spark.createDataFrame(rows, "k long, text string").select("k", bpe.encode("text", path).alias("ids"))
    for k, ids, text in out.select("k", "ids", bpe.decode("ids", path)).collect():
        want = both[1].encode(rows[k][1] or "", add_special_tokens=False).ids
        assert ids == want and text == both[1].decode(want, skip_special_tokens=False)


def test_digests(spark, odd, both):
    got = {r.doc_id: r for r in bpe.encoded_documents(spark, odd).collect()}
    for row in pq.read_table(f"{odd}/documents.parquet", columns=["doc_id", "text"]).slice(0, 50).to_pylist():
        ids = both[1].encode(row["text"] or "", add_special_tokens=False).ids
        own = got[row["doc_id"]]
        assert own.n_tokens == len(ids)
        assert own.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert own.decoded_sha256 == hashlib.sha256(both[1].decode(ids, skip_special_tokens=False).encode()).hexdigest()
