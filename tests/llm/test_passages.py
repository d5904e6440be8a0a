"""Removed bytes against a dictionary of all windows."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from servicebay.llm import passages

SIZE = passages.LENGTH


def brute(texts):
    """Per text: covered bytes as a mask, from counting every window."""
    data = [(t or "").encode() for t in texts]
    counts = Counter(hash(d[i:i + SIZE]) for d in data for i in range(len(d) - SIZE + 1))
    masks = []
    for d in data:
        mask = np.zeros(len(d) + 1, int)
        for i in range(len(d) - SIZE + 1):
            if counts[hash(d[i:i + SIZE])] > 1:
                mask[i] += 1
                mask[min(i + SIZE, len(d))] -= 1
        masks.append(np.cumsum(mask)[:-1] > 0)
    return data, masks


def expected(ids, texts):
    out = []
    for i, d, m in zip(ids, *brute(texts)):
        kept = np.frombuffer(d, np.uint8)[~m].tobytes()
        out.append((i, len(d), int(m.sum()), int((np.diff(m.astype(int), prepend=0) == 1).sum()),
                    hashlib.sha256(kept).hexdigest()))
    return Counter(out)


def result(df, folder):
    out = passages.cut_repeats(df, folder).select("doc_id", "cut.*").collect()
    return Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in out)


def odd_texts():
    pick = random.Random(4)
    prose = lambda n: "".join(pick.choices("abcdé \n", k=n))
    shared, long = prose(450), prose(3000)
    texts = [prose(200) + shared + prose(300), shared[:399], shared[10:430], prose(50) + shared + prose(900) + shared, long, long,
             long[:1500] + "x" + long[1501:], long[700:1400] + long[100:900], "a" * 1200, "ab" * 700, None, "", prose(400)]
    return texts + [prose(pick.randrange(700)) + shared[k:] + prose(pick.randrange(700)) for k in range(0, 60, 3)]


@pytest.mark.parametrize("crowd", [passages.MAX_STRINGS, 3])
def test_matches_a_count_of_all_windows(spark, scratch, monkeypatch, crowd):
    monkeypatch.setattr(passages, "MAX_STRINGS", crowd)
    monkeypatch.setattr(passages, "BLOCK_BYTES", 2048)
    texts = odd_texts()
    ids = [None, *range(1, len(texts))]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in zip(ids, texts)], "doc_id long, text string, cut string, row int")
    assert result(docs, scratch + "/a") == expected(ids, texts)


def test_repeated_rows_and_empty_table(spark, scratch):
    text = "".join(random.Random(1).choices("abcd ", k=500))
    docs = spark.createDataFrame([(1, text, 500), (1, text, 500), (2, text[:300], 300)], "doc_id long, text string, n_chars long")
    assert [tuple(r) for r in passages.without_repeats(docs, scratch + "/a").collect()] == [(2, text[:300], 300)]
    assert passages.without_repeats(docs.where("doc_id > 5"), scratch + "/b").count() == 0


def test_characters_are_never_halved(spark, scratch):
    pick = random.Random(7)
    shared = "".join(pick.choices("abcd ", k=500))
    # é and è begin with the same byte, ç and a do not
    docs = spark.createDataFrame([(1, "x é" + shared), (2, "y aé" + shared + "ü"), (3, "z è" + shared + "ç")], "doc_id long, text string")
    kept = {r.doc_id: r.text for r in passages.without_repeats(docs, scratch + "/a").collect()}
    assert kept == {1: "x ", 2: "y a", 3: "z è"}


def test_shared_passages_that_are_too_short_stay(spark, scratch):
    pick = random.Random(6)
    prose = lambda n: "".join(pick.choices("abcd ", k=n))
    shared = prose(390)
    docs = spark.createDataFrame([(k, prose(500) + shared + prose(500)) for k in range(6)], "doc_id long, text string")
    assert [r.cut.n_removed for r in passages.cut_repeats(docs, scratch + "/a").collect()] == [0] * 6


def test_documents(spark, scratch, odd):
    rows = pq.read_table(f"{odd}/documents.parquet", columns=["doc_id", "text"]).to_pylist()
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    assert result(docs, scratch + "/a") == expected([r["doc_id"] for r in rows], [r["text"] for r in rows])


def test_documents_come_with_what_is_left_of_them(spark, scratch):
    # made up for the test
    shared = "".join(chr(97 + i * i % 23) + str(i) for i in range(200))
    texts = [(1, "one " + shared), (2, shared + " two é"), (3, "three"), (4, None)]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: r.text for r in passages.documents_without_repeats(spark, scratch).collect()}
    assert got == {1: "one ", 2: " two é", 3: "three", 4: ""}
