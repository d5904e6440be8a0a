"""Line-first cleaning against a plain count of windows, and on odd rows."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from servicebay.llm import quality

PROSE = "The workshop opens early and closes late on most days of the week."


def covered_by_repeats(words):
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    return len({i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)})


@given(st.lists(st.sampled_from("ab"), max_size=40))
@settings(max_examples=200, deadline=None)
def test_repeated_words_match_a_plain_count(words):
    assert quality.repeated_words(words) == covered_by_repeats(words)


def test_failing_lines_are_removed_and_judged():
    menu = "Home | Shop | Cart | Help"
    kept = quality.judge(f"{PROSE}\n{menu}\nCars are washed by hand.")
    assert kept[6] and kept[7:9] == (1, 7) and menu not in kept[9]
    lost = quality.judge("\n".join([PROSE, *(f"{w}*** {w}### other$$$ thing%%%" for w in "abcdefgh")]))
    assert not lost[5] and not lost[6]


def test_clean_text_is_left_alone():
    text = f"{PROSE}\n\nAll prices include tax; see the list below.\n1. Wash\n2. Polish"
    assert quality.judge(text)[6:] == (True, 0, 0, text)


def test_counts():
    n_words, chars, symbols, dup_lines, repeats, failed, kept = quality.judge("a b\x0bc #\na b\x0bc #\n\n\n")[:7]
    assert (n_words, chars, symbols, dup_lines, repeats, failed, kept) == (8, 8, 2, 1, 0, True, False)


def test_odd_rows(spark):
    rows = [(1, None, 5), (2, "", 5), (3, PROSE, 5), (3, PROSE, 5), (None, PROSE + "\nx | y | z", None),
            (4, "word " * 50_000, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _verdict long")
    out = quality.clean_documents(docs)
    assert out.columns == docs.columns
    assert sorted(out.collect(), key=str) == sorted([(3, PROSE, 5), (3, PROSE, 5), (None, PROSE, None)], key=str)
    assert quality.clean_documents(docs.where("doc_id > 9")).count() == 0


def test_every_document_gets_a_verdict(spark, odd):
    assert quality.document_quality(spark, odd).count() == spark.read.parquet(f"{odd}/documents.parquet").count()
