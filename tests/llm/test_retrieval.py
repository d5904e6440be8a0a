"""The dual-tree search against scoring every document for every query."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from servicebay.llm import retrieval as R


def words(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in found]


def plain(docs, queries, best=10):
    docs = [(i, Counter(words(t))) for i, t in docs]
    docs = [(i, c) for i, c in docs if c]
    n, total = len(docs), sum(c.total() for _, c in docs)
    found_in = Counter(w for _, c in docs for w in c)
    out = []
    for query, text in queries:
        scores = []
        for i, c in docs:
            share = 25 + 75 * c.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * found_in[w] + 1)))
                        * (10**9 * c[w] // (1000 * c[w] + 8 * share)) for w in words(text) if c[w])
            if score > 0:
                scores.append((-score, i is None, i or 0))
        out += [(query, k + 1, None if none else i, -s) for k, (s, none, i) in enumerate(sorted(scores)[:best])]
    return out


def rows(frame):
    return sorted((tuple(r) for r in frame.collect()), key=str)


def test_tables(spark, sf01, odd):
    for root in (sf01, odd):
        docs, queries = ([tuple(r) for r in spark.read.parquet(f"{root}/{name}.parquet").select(key, "text").collect()]
                         for name, key in (("documents", "doc_id"), ("benchmark", "item_id")))
        assert rows(R.benchmark_matches(spark, root)) == sorted(plain(docs, queries), key=str)


# Made up for the test: few words, so that many scores are equal; copies, capitals, empty and null texts.
def made_up(seed):
    pick = random.Random(seed)
    vocabulary = ["oil", "Öl", "wash", "TYRE", "tyre", "wax", "5w30", "brake", "é", "x"]
    return [None, "", " .,- "] + [" ".join(pick.choices(vocabulary, k=pick.randint(1, 9))) for _ in range(300)]


@pytest.mark.parametrize("block_terms", [R.BLOCK_TERMS, 3])
def test_ties_nulls_and_small_blocks(spark, scratch, monkeypatch, block_terms):
    monkeypatch.setattr(R, "BLOCK_TERMS", block_terms)
    docs = [(None if k % 50 == 9 else k // 2 * 2, text) for k, text in enumerate(made_up(1))]
    queries = list(enumerate(made_up(2)[:14]))
    found = R.search(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                     spark.createDataFrame(queries, "item_id long, text string"), f"{scratch}/a", best=4)
    assert rows(found) == sorted(plain(docs, queries, 4), key=str)


def test_empty_tables(spark, scratch):
    some, none = ([(1, "oil")], []), "doc_id long, text string"
    for k, (docs, queries) in enumerate([some, some[::-1], ([], [])]):
        found = R.search(spark.createDataFrame(docs, none), spark.createDataFrame(queries, "item_id long, text string"), f"{scratch}/{k}")
        assert found.collect() == []


def test_branches_are_left_out_without_losing_any():
    pick = np.random.default_rng(1)
    weights = pick.integers(0, 50, (20, 300)) * (pick.random((20, 300)) < 0.03)
    weights[:, 0] += 1
    search, scored = R.Search(weights, 5), []
    plain_score = search._score
    search._score = lambda queries, documents, docs: (scored.append(1), plain_score(queries, documents, docs))
    values = pick.integers(1, 1000, (4000, 300)) * (pick.random((4000, 300)) < 0.02)
    row, code = np.nonzero(values)
    search.add(R.Documents(np.arange(4000), row, code, values[row, code], search.weight))
    want = np.sort(weights[search.order] @ values.T, axis=1)[:, :-6:-1]
    assert (search.scores == want).all()
    assert len(scored) < 20 * len(range(0, 4000, R.DOCUMENT_LEAF))
