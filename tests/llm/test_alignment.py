"""The alignment against a plain one that compares the byte ranges of all tokens of whole texts."""

import hashlib
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from servicebay.llm import alignment as A

# Made up for the test: characters that tokens share, white space of all kinds, a text that one model changes.
PARTS = ["a", "b", "th", "ing", " ", "  ", "\n", "\t", "é", "€", "😀", "𠮷", "0", ".", "\x1c", "\x85", "　", "▁", "<s>", "<|endoftext|>", "\r", "\x00"]


@pytest.fixture(scope="module")
def aligner():
    folder = os.environ["TOKENIZER_DIR"]
    return A.Aligner(os.path.join(folder, A.BYTE_LEVEL), os.path.join(folder, A.PIECES))


def ranges(tokens):
    out, at = [], 0
    for token in tokens:
        out.append((at, at + len(token)))
        at += len(token)
    return out


def plain(aligner, text):
    """(ids of A, ids of B, groups, linked ids), or None."""
    a, b = aligner.a.encode(" " + text, add_special_tokens=False).ids, aligner.b.encode(text)
    a_bytes, b_bytes = [aligner.a_bytes[i] for i in a], [aligner.b_bytes[i] for i in b]
    if not text or {b"".join(a_bytes), b"".join(b_bytes)} != {(" " + text).encode()}:
        return None
    a_at, b_at = ranges(a_bytes), ranges(b_bytes)
    groups, start = [], 0
    for end in sorted({e for _, e in a_at} & {e for _, e in b_at}):
        groups.append("|".join(",".join(str(i) for i, (x, y) in zip(ids, at) if start <= x and y <= end)
                               for ids, at in ((a, a_at), (b, b_at))))
        start = end
    return a, b, groups, [(i, j) for i, (x, y) in zip(a, a_at) for j, (u, v) in zip(b, b_at) if x < v and u < y]


def same(aligner, text):
    chunks, want = aligner.align([text])[0], plain(aligner, text)
    if want is None:
        assert chunks is None
    else:
        assert (sum(c.n_a for c in chunks), sum(c.n_b for c in chunks)) == (len(want[0]), len(want[1]))
        assert ";".join(c.groups for c in chunks) == ";".join(want[2])
        assert [(link >> 32, link & A.LOW_BITS) for c in chunks for link in c.links] == want[3]


@given(st.lists(st.sampled_from(PARTS), max_size=14).map("".join))
@settings(max_examples=1000, deadline=None)
def test_any_text(aligner, text):
    same(aligner, text)


def test_many_chunks_go_to_the_tokenizers_as_one_text(aligner, monkeypatch):
    # made up for the test; one chunk is changed by a model
    chunks = [f" {part}{i}" for i in range(300) for part in ("wash", "é€", "😀", "o,")]
    want = list(aligner._align_single(chunks + [" \x00x"]))
    calls = []
    monkeypatch.setattr(aligner, "_align_single", lambda some: calls.append(len(some)) or type(aligner)._align_single(aligner, some))
    assert list(aligner.align_chunks(chunks)) == want[:-1] and not calls
    assert list(aligner.align_chunks(chunks + [" \x00x"])) == want and sum(calls) <= A.FEW


def test_chunks_in_use_are_remembered(aligner, monkeypatch):
    monkeypatch.setattr(A, "REMEMBERED", 4)
    for text in ("a b c", "a d e", "a f g", "a b c d e f g h"):
        same(aligner, text)


def test_whole_texts_where_tokens_span_spaces(aligner):
    aligner.separable = False
    try:
        same(aligner, "The car 😀 was washed  twice.\n")
    finally:
        aligner.separable = True


@pytest.mark.parametrize("rows", ["odd", "none"])
def test_corpus_counts(spark, aligner, odd, scratch, rows):
    table = pq.read_table(f"{odd}/documents.parquet", columns=["doc_id", "text"]).to_pylist() if rows == "odd" else []
    table = [r for r in table if len(r["text"] or "") < 3000]
    table += table[:2]
    spark.createDataFrame([(r["doc_id"], r["text"]) for r in table], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = [plain(aligner, r["text"] or "") for r in table]
    counts = Counter(link for f in found if f for link in f[3])
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    want = []
    for row, f in zip(table, found):
        want.append((row["doc_id"], 0, 0, 0, 0, 0, 0, "") if f is None else
                    (row["doc_id"], len(f[0]), len(f[1]), len(f[2]), len(f[3]), sum(counts[x] == best[x[1]] for x in f[3]),
                     sum(counts[x] for x in f[3]), hashlib.sha256(";".join(f[2]).encode()).hexdigest()))
    got = [tuple(r) for r in A.aligned_documents(spark, scratch).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
