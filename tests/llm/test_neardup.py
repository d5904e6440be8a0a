"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

import pytest

from servicebay.llm import neardup

WORD = re.compile("[^\x20\x09-\x0d]+")
LOWER = str.maketrans({c: chr(c + 32) for c in range(65, 91)})


def shingles(text):
    words = WORD.findall((text or "").translate(LOWER))
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def groups(rows):
    """doc_id -> (set size, smallest reachable id), comparing every pair."""
    sets = {i: shingles(t) for i, t in rows if i is not None}
    label = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    return {i: (len(sets[i]), label[i]) for i in sets}


def edited(words, places, pick):
    words = list(words)
    for k in pick.sample(range(len(words)), places):
        words[k] = f"w{pick.randrange(10 ** 6)}"
    return " ".join(words)


def made_up_documents():
    pick = random.Random(8)
    rows, common = [], [f"c{k}" for k in range(60)]
    for base in range(12):
        words = [f"b{base}_{k}" for k in range(pick.choice([80, 200, 400]))] + common
        rows += [edited(words, places, pick) for places in (0, 0, 1, 1, 2, 3, 5, 30)]
    rows += [None, "", " \n\t", "one two", "One TWO ", "one two three", "É a b c d e", "é a b c d e"]
    return list(enumerate(rows, 1))


@pytest.mark.parametrize("block", [neardup.BLOCK_SHINGLES, 900])
def test_groups_match_all_pairs(spark, scratch, monkeypatch, block):
    monkeypatch.setattr(neardup, "BLOCK_SHINGLES", block)
    rows = made_up_documents()
    docs = spark.createDataFrame([(i, t, i) for i, t in rows], "doc_id long, text string, label long")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in neardup.near_duplicates(docs, scratch + "/a").collect()}
    assert got == groups(rows)
    kept = neardup.without_near_duplicates(docs, scratch + "/b")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [i for i, (_, c) in groups(rows).items() if i == c]


def test_null_ids_repeated_rows_and_empty_table(spark, scratch):
    text = " ".join(f"w{k}" for k in range(40))
    docs = spark.createDataFrame([(None, text), (4, text), (4, text), (7, text)], "doc_id long, text string")
    out = sorted((tuple(r) for r in neardup.near_duplicates(docs, scratch + "/a").collect()), key=str)
    assert out == [(4, 36, 4, True), (4, 36, 4, True), (7, 36, 4, False), (None, 36, None, True)]
    assert neardup.near_duplicates(docs.where("doc_id > 9"), scratch + "/b").count() == 0


def test_one_row_of_each_group_stays(spark, scratch):
    text, other = (" ".join(f"{c}{k}" for k in range(90)) for c in "ab")
    rows = [(4, text, "x"), (4, text, "x"), (4, other, "x"), (None, other, "x"), (None, other, "x"), (None, text + " end", None),
            (None, "wash and wax", None), (None, "wash and wax", None), (5, None, "x"), (6, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = sorted((tuple(r) for r in neardup.without_near_duplicates(docs, scratch + "/a").collect()), key=str)
    assert kept == [(4, text, "x"), (4, other, "x"), (5, None, "x"), (6, None, "x"), (None, "wash and wax", None)]
