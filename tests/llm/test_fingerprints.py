"""Local consistency, likeness of edited texts, and the order of documents."""

import hashlib
import random

import numpy as np
import pyarrow.parquet as pq

from servicebay.llm import fingerprints as fp


def prose(pick, n):
    return "".join(pick.choices("abcdefgh é\n", k=n))


def phrases(text, levels):
    names, owner = np.frombuffer(text.encode(), np.uint8).astype(np.uint64), np.zeros(len(text.encode()), np.int64)
    for level in range(1, levels + 1):
        names, owner = fp.parse(fp.mixed(names + np.uint64(level)), owner)
    return names.tolist()


def test_equal_substrings_share_their_inner_phrases():
    pick = random.Random(2)
    for _ in range(30):
        shared = prose(pick, 600)
        a, b = (phrases(prose(pick, pick.randrange(200)) + shared + prose(pick, 50), 2) for _ in range(2))
        assert len(set(a) & set(b)) >= 0.6 * len(phrases(shared, 2))


def test_phrases_are_short():
    text = prose(random.Random(3), 20_000)
    assert len(text) / 12 < len(phrases(text, 1)) < len(text) / 1.9
    assert len(phrases("a" * 5000, 1)) == 1


def test_likeness_follows_shared_text():
    pick = random.Random(4)
    texts = [prose(pick, 4000) for _ in range(20)]
    own, halves = fp.fingerprints(texts), fp.fingerprints([t[:2000] + prose(pick, 2000) for t in texts])
    assert (fp.likeness(own, own) == 1).all() and (fp.likeness(own, own[::-1])[:5] < 0.2).all()
    assert abs(fp.likeness(own, halves).mean() - 1 / 3) < 0.1
    assert (fp.fingerprints(["x", "", texts[0]])[2] == own[0]).all()


def test_documents_follow_in_order_of_ids(spark, sf01):
    rows = sorted((r["doc_id"], r["text"]) for r in pq.read_table(f"{sf01}/documents.parquet", columns=["doc_id", "text"]).to_pylist())
    got = {r.doc_id: r for r in fp.document_fingerprints(spark, sf01).collect()}
    assert len(got) == len(rows)
    for (i, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        k = len(text) // 4
        assert got[i].n_chars == len(text)
        assert got[i].edited_sha256 == hashlib.sha256((text[:len(text) - k] + following[:k]).encode()).hexdigest()
    long = [r for r in got.values() if r.n_chars > 400]
    assert sum(r.near_edited > r.near_next for r in long) >= 0.97 * len(long)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "abc", 1), (3, None, 1), (3, None, 1), (5, "x" * 9, 1)], "doc_id long, text string, part int")
    out = fp.with_successors(docs).collect()
    assert sorted((str(r.doc_id), r.n_chars) for r in out) == [("3", 0), ("3", 0), ("5", 9), ("None", 3)]
    assert {r.fingerprint for r in out if r.doc_id == 3} == {"00" * fp.BINS}
    assert fp.with_successors(docs.where("doc_id > 5")).count() == 0
