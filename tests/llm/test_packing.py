"""Placements replayed against every capacity, and pieces against the tokenizers library."""

import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from servicebay.llm import packing
from servicebay.llm.bpe import vocabulary_path


def check_places(pieces, capacity):
    """Every sequence is filled without gaps and within all capacities; returns the number of sequences."""
    bins = defaultdict(list)
    for length, sequence, offset in pieces:
        bins[sequence].append((offset, length))
    for own in bins.values():
        ends = 0
        for offset, length in sorted(own):
            assert offset == ends
            ends += length
        assert ends <= capacity.tokens and len(own) <= capacity.documents
        assert sum(n * n for _, n in own) <= capacity.attention
    return len(bins)


def places(runs, counts):
    ends = [*runs[1:, 0].tolist(), sum(counts.values())]
    for (start, length, used, first, offset), end in zip(runs.tolist(), ends):
        for k in range(end - start):
            yield length, first + k % used, offset + k // used * length


@given(st.dictionaries(st.integers(1, 64), st.integers(1, 50), max_size=30), st.integers(2, 64), st.integers(4096, 9000))
@settings(max_examples=200, deadline=None)
def test_runs_respect_every_capacity(counts, documents, attention):
    capacity = packing.Capacity(64, documents, attention)
    placed = list(places(packing.plan_runs(counts, capacity), counts))
    assert sorted(p[0] for p in placed) == sorted(n for n, c in counts.items() for _ in range(c))
    check_places(placed, capacity)


def test_few_sequences():
    rng = np.random.default_rng(3)
    lengths, many = np.unique(rng.integers(20, 1500, 200_000), return_counts=True)
    counts = dict(zip(lengths.tolist(), many.tolist()))
    runs = packing.plan_runs(counts, packing.Capacity())
    bins = len({s for _, s, _ in places(runs, counts)})
    assert bins <= 1.01 * -(-sum(n * c for n, c in counts.items()) // 2048)


def test_documents(spark, odd):
    docs = pq.read_table(f"{odd}/documents.parquet", columns=["doc_id", "text"]).to_pylist()
    out = packing.packed_documents(spark, odd).collect()
    check_places([(r.length, r.sequence_id, r.offset) for r in out], packing.Capacity())
    rules, found = Tokenizer.from_file(vocabulary_path()), defaultdict(list)
    for r in out:
        found[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
    want = defaultdict(list)
    for d in docs:
        ids = np.array([*rules.encode(d["text"] or "", add_special_tokens=False).ids, 0], dtype="<u4")
        want[d["doc_id"]] += [(k, s, len(ids[s:s + 2048]), zlib.crc32(ids[s:s + 2048].tobytes()))
                              for k, s in enumerate(range(0, len(ids), 2048))]
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in want.items()}


def test_odd_rows(spark):
    rows = [(None, None, 1), (1, "", 1), (2, "wash", 1), (2, "wash", 1), (3, "polish " * 5000, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length long")
    out = packing.packed(docs, vocabulary_path()).collect()
    check_places([(r.length, r.sequence_id, r.offset) for r in out], packing.Capacity())
    assert sum(r.length for r in out) == 1 + 1 + 2 + 2 + 5001
    assert packing.packed(docs.where("doc_id > 9"), vocabulary_path()).count() == 0
