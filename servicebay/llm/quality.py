"""Line-first cleaning of documents.

Rules look at one line at a time: its symbols, stuttering words, navigation
separators and boilerplate phrases. Lines that fail are removed; a document is
rejected when the removed lines held too large a share of its words, or when
the whole text is too short or mostly repeats itself.

Everything is computed from the whole text inside one task per row, so neither
a long document nor a source with a third of the rows needs a shuffle.

Defined results: a null text counts as an empty one and is rejected with all
counts 0; repeated rows are judged alike; an empty table gives an empty table.
"""

from __future__ import annotations

import re
from collections import Counter
from operator import eq

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from servicebay.llm.tables import read_corpus

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MAX_REMOVED_PERCENT = 50
WINDOW = 5

# Phrases of site furniture that say nothing about the text around them.
BOILERPLATE = (
    "accept all cookies", "back to top", "click here to", "enable javascript",
    "privacy policy", "share this", "sign up for our newsletter", "skip to content", "terms of use",
    "we use cookies",
)

WORD = re.compile("[^\x20\x09-\x0d]+")
SYMBOLS = "#*$%&|<>"
LETTER_OR_DIGIT = re.compile(r"[^\W_]")
SEPARATOR = re.compile(r"(?:^|\s)(?:[|>»•·/]|&gt;|::)(?=\s|$)")
BOILERPLATE_LINE = re.compile("|".join(map(re.escape, BOILERPLATE)))

VERDICT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "base_failed boolean, kept boolean, n_removed_lines long, n_removed_words long, clean_text string")


def count_symbols(text: str) -> int:
    """Characters of ``SYMBOLS`` in ``text``."""
    return sum(map(text.count, SYMBOLS))


def line_fault(line: str, words: list[str], symbols: int) -> str | None:
    """The first rule that a line breaks, or None. Lines without words break none."""
    n = len(words)
    if not n:
        return None
    if n >= 3 and 10 * symbols > 3 * n:
        return "navigation" if len(SEPARATOR.findall(line)) * 3 >= n else "symbols"
    if n >= 6 and 10 * sum(map(eq, words, words[1:])) > 4 * n:
        return "stutter"
    if not LETTER_OR_DIGIT.search(line):
        return "punctuation"
    if n <= 12 and BOILERPLATE_LINE.search(line.lower()):
        return "boilerplate"
    return None


def repeated_words(words: list[str], size: int = WINDOW) -> int:
    """Words covered by windows of ``size`` words that occur at least twice."""
    starts = len(words) - size + 1
    if starts < 2 or len(set(map(hash, zip(*(words[k:] for k in range(size)))))) == starts:
        return 0  # hashes alone show that no window comes twice
    windows = list(zip(*(words[k:] for k in range(size))))
    counts = Counter(windows)
    covered = end = 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            covered += start + size - max(start, end)
            end = start + size
    return covered


def judge(text: str | None) -> tuple:
    """One document's counts, verdict and cleaned text, in the order of ``VERDICT``."""
    text = text or ""
    words: list[str] = []
    seen: set[str] = set()
    n_symbols = count_symbols(text)
    kept_lines, dup_lines, removed_lines, removed_words = [], 0, 0, 0
    for line in text.split("\n"):
        own = WORD.findall(line)
        if own:
            words += own
            dup_lines += line in seen
            seen.add(line)
        if line_fault(line, own, n_symbols and count_symbols(line)):
            removed_lines += 1
            removed_words += len(own)
        else:
            kept_lines.append(line)
    n = len(words)
    repeats = repeated_words(words)
    failed = n < MIN_WORDS or 100 * repeats > MAX_REPEATED_PERCENT * n
    kept = not failed and 100 * removed_words <= MAX_REMOVED_PERCENT * n
    return (n, sum(map(len, words)), n_symbols, dup_lines, repeats, failed, kept,
            removed_lines, removed_words, "\n".join(kept_lines) if removed_lines else text)


def line_quality(text: Column | str) -> Column:
    """A struct with the fields of ``VERDICT`` for every text."""

    @F.arrow_udf(VERDICT)
    def assess(texts: pa.Array) -> pa.Array:
        columns = list(zip(*(judge(t.as_py()) for t in texts))) or [()] * 10
        kinds = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.int64()] * 2 + [pa.string()]
        names = [field.split()[0] for field in VERDICT.split(", ")]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    # evaluated once per row even where a later filter refers to it
    return assess.asNondeterministic()(text)


def clean_documents(docs: DataFrame) -> DataFrame:
    """The accepted documents with all their columns, failing lines cut from ``text``.

    ``n_chars`` follows the new text where the table has that column.
    """
    verdict = "_verdict"
    while verdict in docs.columns:
        verdict += "_"
    judged = docs.select("*", line_quality(docs["text"]).alias(verdict)).where(F.col(verdict)["kept"])
    text = F.col(verdict)["clean_text"]
    new = {"text": text, "n_chars": F.char_length(text).cast("long")}
    return judged.select(*[new[c].alias(c) if c in new else F.col(f"`{c}`") for c in docs.columns])


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of every document: what it holds, whether it is kept and what cleaning removes."""
    docs = read_corpus(spark, root, "documents", "doc_id", "text")
    return docs.select("doc_id", line_quality("text").alias("v")).select("doc_id", "v.*").drop("clean_text")
