"""Document fingerprints by locally consistent parsing.

A text is cut into phrases at places that only its nearest symbols decide, phrases
get names, and the names are parsed again, level by level. Equal substrings are
thus cut alike inside, whatever stands before them, and share their phrase names.

The cut comes from deterministic coin tossing: a symbol's label is the lowest bit
in which it differs from the one before, with that bit's value. A few repetitions
leave six labels, never two equal ones side by side, and phrases begin at local
maxima. The names of two levels are sampled into a fixed number of bins, so a
fingerprint has one length and two of them can be compared anywhere.

Defined results: a null text is an empty one, whose fingerprint is all zeros; empty
fingerprints are fully alike. Repeated rows are neighbours in the order of ids, null
ids come first; a single document is followed by itself; an empty table gives an
empty table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servicebay.llm.tables import read_corpus
from servicebay.workspace import cut_lineage

BINS = 128
LEVELS = (2, 3)
SLICE_BYTES = 1 << 20


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def phrase_names(names: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Name of each phrase that starts at ``begins``, from its symbols in order."""
    place = np.arange(len(names)) - np.repeat(begins, np.diff(np.append(begins, len(names))))
    return mixed(np.add.reduceat(mixed(names + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), begins))


def parse(names: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One level: the names of the phrases of all texts, and the text each belongs to."""
    first = np.concatenate([[True], text[1:] != text[:-1]])
    # runs of one symbol become one, so that neighbours differ
    begins = np.flatnonzero(first | np.concatenate([[True], names[1:] != names[:-1]]))
    if len(begins) < len(names):
        single = np.diff(np.append(begins, len(names))) == 1
        names = np.where(single, names[begins], phrase_names(names, begins))
        text, first = text[begins], first[begins]
    label = names
    for _ in range(4):
        before = np.concatenate([~label[:1], label[:-1]])
        before[first] = ~label[first]
        differs = label ^ before
        lowest = differs & (~differs + np.uint64(1))
        label = (np.uint64(2) * np.bitwise_count(lowest - np.uint64(1)).astype(np.uint64)
                 + ((label & lowest) != 0).astype(np.uint64))
    higher = np.concatenate([[False], label[1:] > label[:-1]])
    falls = np.concatenate([label[:-1] > label[1:], [False]]) & ~np.concatenate([first[1:], [True]])
    begins = np.flatnonzero(first | (higher & falls))
    return phrase_names(names, begins), text[begins]


def fingerprints(texts: list[str]) -> np.ndarray:
    """One row of ``BINS`` bytes per text; 0 marks an empty bin."""
    out = np.full((len(texts), BINS), np.iinfo(np.uint64).max, np.uint64)
    data = [t.encode() for t in texts]
    sizes = np.fromiter(map(len, data), np.int64, len(data))
    start = 0
    while start < len(data):
        stop = start + 1 + int(np.searchsorted(np.cumsum(sizes[start + 1:]), SLICE_BYTES - sizes[start], side="right"))
        names = np.frombuffer(b"".join(data[start:stop]), np.uint8).astype(np.uint64)
        text = np.repeat(np.arange(start, stop), sizes[start:stop])
        for level in range(1, max(LEVELS) + 1):
            if len(names):
                names, text = parse(mixed(names + np.uint64(level)), text)
            if level in LEVELS:
                np.minimum.at(out, (text, (names % np.uint64(BINS)).astype(np.int64)), names // np.uint64(BINS))
        start = stop
    return np.where(out == np.iinfo(np.uint64).max, 0, out % np.uint64(255) + np.uint64(1)).astype(np.uint8)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of the bins in use, of either side, that agree: about the share of common phrases."""
    used = (a != 0) | (b != 0)
    return np.where(used.any(axis=1), (used & (a == b)).sum(axis=1) / np.maximum(1, used.sum(axis=1)), 1.0)


def spliced(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as much of the start of ``following``."""
    end = len(text) // 4
    return text[:len(text) - end] + following[:end]


RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def compared(ids: list, texts: list[str], marks: np.ndarray) -> dict[str, list]:
    """The fields of ``RESULT`` for all texts but the last, which only follows."""
    edited = [spliced(a, b) for a, b in zip(texts, texts[1:])]
    changed = fingerprints(edited)
    return {"doc_id": ids[:-1], "n_chars": [len(t) for t in texts[:-1]],
            "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in edited],
            "fingerprint": [m.tobytes().hex() for m in marks[:-1]],
            "edited_fingerprint": [m.tobytes().hex() for m in changed],
            "near_edited": likeness(marks[:-1], changed), "near_next": likeness(marks[:-1], marks[1:])}


def with_successors(docs: DataFrame) -> DataFrame:
    """Fingerprints of ``docs`` (doc_id, text), of their edits, and how alike they and their successors are.

    Texts are range-sorted by id and compared in order within each task. Only the
    last text of a task and the first of the next one meet in a second step.
    """
    def in_order(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        schema = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                            ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()),
                            ("near_next", pa.float64()), ("part", pa.int32()), ("head", pa.string()), ("tail", pa.string())])
        last_id, last_text, last_mark, head = [], [], np.zeros((0, BINS), np.uint8), None
        for batch in batches:
            if not len(batch):
                continue
            ids, texts = last_id + batch["doc_id"].to_pylist(), last_text + batch["text"].to_pylist()
            marks = np.concatenate([last_mark, fingerprints(texts[len(last_text):])])
            head = texts[0] if head is None else head
            yield pa.RecordBatch.from_pydict(compared(ids, texts, marks) | {
                c: [None] * (len(ids) - 1) for c in ("part", "head", "tail")}, schema=schema)
            last_id, last_text, last_mark = ids[-1:], texts[-1:], marks[-1:]
        if last_id:
            yield pa.RecordBatch.from_pylist([{"doc_id": last_id[0], "part": part, "head": head, "tail": last_text[0]}], schema=schema)

    def at_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                pair = [row["tail"], row["next_head"]]
                yield pa.RecordBatch.from_pydict(compared([row["doc_id"], None], pair, fingerprints(pair)))

    order = [F.col("doc_id").asc_nulls_first(), F.col("tie")]
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("tie", F.xxhash64("text"))
    done = cut_lineage(texts.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")
                       .mapInArrow(in_order, RESULT + ", part int, head string, tail string"))
    edges = done.where("part is not null")
    # one row per task: the tasks that had rows, each with the one before it
    parts = sorted(r["part"] for r in edges.select("part").collect())
    before = docs.sparkSession.createDataFrame(list(zip(parts, parts[-1:] + parts[:-1])), "part int, previous int")
    heads = edges.select("part", F.col("head").alias("next_head")).join(before, "part").drop("part")
    tails = edges.select("doc_id", "tail", F.col("part").alias("previous")).join(heads, "previous")
    names = [f.split()[0] for f in RESULT.split(", ")]
    return done.where("part is null").select(names).union(tails.mapInArrow(at_edges, RESULT))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, with their likeness."""
    return with_successors(read_corpus(spark, root, "documents", "doc_id", "text"))
