"""Best-fit packing of tokenised documents into training sequences.

A sequence has three capacities: tokens, documents and attention cost (the sum
of squared piece lengths). A piece goes to the open sequence that it fits under
every capacity and that is left with the smallest weighted residual norm,
longest pieces first.

All pieces of one length are alike, so the choice is made for counts: the table
of lengths has at most ``tokens`` rows however large the corpus is, and groups of
sequences with equal residuals are filled together. The outcome is a short list
of runs over the pieces in order of length. Each piece then finds its run by its
exact position in that order, so no bin, document or source is gathered anywhere.

Defined results: a null text is an empty document of one end token; repeated
rows are packed one by one; an empty table gives no sequences. Only documents
longer than a sequence are cut.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servicebay.functions.ranking import global_position
from servicebay.llm.bpe import PieceEncoder, encode_texts, slices, vocabulary_path
from servicebay.llm.tables import read_corpus
from servicebay.workspace import cut_lineage

END_OF_DOCUMENT = 0
PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


@dataclass(frozen=True)
class Capacity:
    """What one sequence may hold, and how much an unused share of each capacity counts."""

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048 * 2048
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)


def token_pieces(docs: DataFrame, path: str, size: int, with_ids: bool = False) -> DataFrame:
    """The documents' ids with an end token each, cut into pieces of at most ``size`` (fields of ``PIECE``).

    ``with_ids`` adds the ids themselves (array<int>).
    """
    schema = PIECE + ", ids array<int>" * with_ids

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(path)
        for batch in batches:
            row = 0
            for texts in slices(batch["text"]):
                ids, ends = encode_texts(texts, encoder)
                names = batch["doc_id"].slice(row, len(texts)).to_pylist()
                row += len(texts)
                ids, out = ids.astype("<u4"), []
                for name, a, b in zip(names, ends.tolist(), ends[1:].tolist()):
                    own = np.append(ids[a:b], np.uint32(END_OF_DOCUMENT)).astype("<u4")
                    for k, start in enumerate(range(0, len(own), size)):
                        part = own[start:start + size]
                        out.append((name, k, start, len(part), zlib.crc32(part), *([part.astype("i4")] * with_ids)))
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)],
                                                 [f.split()[0] for f in schema.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def plan_runs(counts: dict[int, int], capacity: Capacity) -> np.ndarray:
    """Sequences for ``counts`` pieces of each length, as runs over the pieces from long to short.

    A run is (first position, length, sequences, first sequence, offset): its
    pieces are dealt over the sequences in turn, each turn behind the last.
    """
    full = np.array([capacity.tokens, capacity.documents, capacity.attention], dtype=np.int64)
    scale = np.sqrt(capacity.weights) / full
    # groups of sequences with equal residuals: residual capacities, number of sequences, first sequence
    left, many, first = np.zeros((0, 3), np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    runs, position, opened = [], 0, 0
    shortest = min(counts, default=0)
    for length in sorted(counts, reverse=True):
        need, rest = np.array([length, 1, length * length], dtype=np.int64), counts[length]
        if (need > full).any():
            raise ValueError(f"a piece of {length} tokens exceeds the capacity of a sequence")
        while rest:
            fitting = np.flatnonzero((left >= need).all(axis=1))
            if len(fitting):
                norms = (((left[fitting] - need) * scale) ** 2).sum(axis=1)
                best = int(fitting[norms.argmin()])
            else:
                best, new = len(many), -(-rest // int((full // need).min()))
                left, many, first = np.vstack([left, full]), np.append(many, new), np.append(first, opened)
                opened += new
            used = min(rest, int(many[best]))
            turns = max(1, min(int((left[best] // need).min()), rest // used))
            runs.append((position, length, used, int(first[best]), capacity.tokens - int(left[best, 0])))
            position, rest = position + used * turns, rest - used * turns
            if used < many[best]:
                left, many, first = (np.vstack([left, left[best]]), np.append(many, many[best] - used),
                                     np.append(first, first[best] + used))
                many[best] = used
            left[best] -= turns * need
        open_still = (left >= [shortest, 1, shortest * shortest]).all(axis=1)
        left, many, first = left[open_still], many[open_still], first[open_still]
    return np.array(runs, dtype=np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: Capacity = Capacity()) -> DataFrame:
    """``pieces`` (with ``doc_id``, ``piece`` and ``length``) plus ``sequence_id`` and ``offset`` in the sequence."""
    pieces = cut_lineage(pieces)
    # one row per length, at most as many as a sequence has tokens
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs = plan_runs(counts, capacity)

    @F.arrow_udf("sequence_id long, offset long")
    def place(positions: pa.Array) -> pa.Array:
        at = positions.to_numpy(zero_copy_only=False).astype(np.int64) - 1
        start, length, used, first, offset = runs[np.searchsorted(runs[:, 0], at, side="right") - 1].T
        return pa.StructArray.from_arrays([pa.array(first + (at - start) % used),
                                           pa.array(offset + (at - start) // used * length)], ["sequence_id", "offset"])

    ordered = global_position(pieces, [F.desc("length"), F.col("doc_id"), F.col("piece")], "_position")
    return ordered.withColumn("_place", place("_position")).select(*pieces.columns, "_place.*")


def packed(docs: DataFrame, path: str, capacity: Capacity = Capacity()) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and place every piece: fields of ``PIECE``, ``sequence_id`` and ``offset``."""
    return pack(token_pieces(docs, path, capacity.tokens), capacity)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return packed(read_corpus(spark, root, "documents", "doc_id", "text"), vocabulary_path())
