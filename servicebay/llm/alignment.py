"""Alignment of two tokenizers over the same text.

Both tokenizers read the same bytes: a space and the text. The spans that each
library reports are the coarse cuts. Where several tokens share one character
(parts of a multibyte character, byte-fallback tokens), the tokens' own decoded
bytes place them inside it. Where tokens of both end at one byte, the text is cut
into groups; two tokens are linked if their bytes overlap.

Texts are aligned in chunks that start at a space behind a word. Neither tokenizer
has a token that spans such a place, so every chunk stands for itself and a task
aligns repeated ones once. A vocabulary that has such tokens is handled in whole
texts.

How well a pair of ids fits is counted over the whole corpus. Links go to a table,
one row per document with its different pairs; the pair counts meet them in an
ordinary join, which Spark broadcasts only when it finds the counts small.

Defined results: texts that are null or empty, and texts that one of the tokenizers
changes (so that its bytes differ), have no tokens: all counts are 0 and the digest is
empty. Repeated rows each count; an empty table gives an empty table.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.window import Window
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from servicebay.llm.bpe import byte_characters, slices
from servicebay.llm.tables import read_corpus
from servicebay.llm.workers import collect_rarely
from servicebay.workspace import new_output_dir

BYTE_LEVEL = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
SPACE_MARK = "▁"
# In a pair, the id of B
LOW_BITS = (1 << 32) - 1
# A chunk runs from a space to the next space that follows other text; white space at the end belongs to the last one.
CHUNK = re.compile(r" \s*\S+(?:[^\S ]\s*\S+)*(?:\s+\Z)?| \s*\Z")
# Chunks a task remembers (twice as many at most), and the longest worth remembering.
REMEMBERED = 1 << 17
LONG_CHUNK = 100
# Chunks that are given to the tokenizers as one text, and so few that each is given for itself if one is changed.
JOINED = 1000
FEW = 8
# Texts are aligned in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 1 << 20


class Aligned(NamedTuple):
    """The tokens of one chunk."""

    n_a: int
    n_b: int
    n_groups: int
    groups: str  # decimal ids of A and B up to each common end: ``a1,a2|b1;a3|b2,b3``
    links: tuple[int, ...]  # an id of A, shifted by 32 bits, and an id of B whose bytes overlap


def token_ends(spans: list[tuple[int, int]], tokens: list[bytes]) -> list[int]:
    """The byte at which each token ends. ``spans`` are in bytes, widened to whole characters."""
    ends, at = [], 0
    for k, (start, end) in enumerate(spans):
        shared = start < at or (k + 1 < len(spans) and spans[k + 1][0] < end) or start == end
        at = at + len(tokens[k]) if shared else end
        ends.append(at)
    return ends


def match(a: list[int], a_ends: list[int], b: list[int], b_ends: list[int]) -> Aligned:
    """Link tokens whose bytes overlap, and cut groups where both sides end."""
    groups, links, i, j, x, y = [], [], 0, 0, 0, 0
    while x < len(a):
        links.append(a[x] << 32 | b[y])
        a_end, b_end = a_ends[x], b_ends[y]
        if a_end <= b_end:
            x += 1
        if b_end <= a_end:
            y += 1
            if a_end == b_end:
                groups.append(f"{a[i]}|{b[j]}" if x - i == y - j == 1 else
                              f"{','.join(map(str, a[i:x]))}|{','.join(map(str, b[j:y]))}")
                i, j = x, y
    return Aligned(len(a), len(b), len(groups), ";".join(groups), tuple(links))


def joined_ends(spans: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``token_ends`` of many tokens, given how many bytes each has."""
    start, end = spans.T
    shared = start == end
    shared[1:] |= start[1:] < end[:-1]
    shared[:-1] |= start[1:] < end[:-1]
    return np.where(shared, np.cumsum(lengths), end)


def match_joined(a: np.ndarray, a_ends: np.ndarray, b: np.ndarray, b_ends: np.ndarray, chunk_ends: np.ndarray) -> Iterator[Aligned]:
    """``match`` for every chunk of a text; tokens of both sides end where a chunk does."""
    # between two successive ends lie the bytes that one pair of tokens shares
    own = b_ends[np.searchsorted(b_ends, a_ends)] != a_ends
    common, ends = a_ends[~own], np.sort(np.concatenate([a_ends[own], b_ends]), kind="stable")
    links = (a[np.searchsorted(a_ends, ends)] << 32 | b[np.searchsorted(b_ends, ends)]).tolist()
    a_names, b_names = list(map(str, a.tolist())), list(map(str, b.tolist()))
    groups, i, j = [], 0, 0
    for x, y in zip((np.searchsorted(a_ends, common) + 1).tolist(), (np.searchsorted(b_ends, common) + 1).tolist()):
        groups.append(f"{a_names[i]}|{b_names[j]}" if x - i == y - j == 1 else
                      f"{','.join(a_names[i:x])}|{','.join(b_names[j:y])}")
        i, j = x, y
    i = j = g = k = 0
    for x, y, h, m in zip(*((np.searchsorted(e, chunk_ends) + 1).tolist() for e in (a_ends, b_ends, common, ends))):
        yield Aligned(x - i, y - j, h - g, ";".join(groups[g:h]), tuple(links[k:m]))
        i, j, g, k = x, y, h, m


class Aligner:
    """Aligns a byte-level vocabulary (A) with a sentencepiece model (B)."""

    def __init__(self, byte_level: str, pieces: str):
        self.a = Tokenizer.from_file(byte_level)
        self.a.no_truncation()
        self.a.no_padding()
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=pieces)
        letters = {ord(character): byte for byte, character in byte_characters().items()}
        self.a_bytes = {i: token.translate(letters).encode("latin-1")
                        for token, i in self.a.get_vocab(with_added_tokens=False).items()}
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes((int(name[3:5], 16),)) if self.b.is_byte(i) else name.replace(SPACE_MARK, " ").encode()
                        for i, name in enumerate(names)]
        self.a_lengths = np.zeros(max(self.a_bytes) + 1, np.int64)
        self.a_lengths[list(self.a_bytes)] = [len(token) for token in self.a_bytes.values()]
        self.b_lengths = np.array([len(token) for token in self.b_bytes])
        self.separable = not any(re.search(r"\S ", t) for t in
                                 [n.replace(SPACE_MARK, " ") for n in names]
                                 + [b.decode("latin-1") for b in self.a_bytes.values()])
        self.known: dict[str, Aligned | None] = {}
        self.before: dict[str, Aligned | None] = {}

    def chunks(self, text: str) -> list[str]:
        """Parts of a space and the text that can be aligned each for itself."""
        return CHUNK.findall(" " + text) if self.separable else [" " + text]

    def align(self, texts: list[str | None]) -> list[list[Aligned] | None]:
        """The aligned chunks of every text; None for a text without tokens."""
        parts = [self.chunks(text) if text else [] for text in texts]
        wanted = set(chain.from_iterable(parts))
        if len(self.known) + len(wanted) > REMEMBERED:
            # those used since the last time stay
            self.before, self.known = self.known, {}
        known = self.known
        for chunk in self.before.keys() & wanted:
            known[chunk] = self.before.pop(chunk)
        missing = list(wanted - known.keys())
        # white space at the end of a text would run into another chunk, so those chunks come last and apart
        missing.sort(key=lambda chunk: chunk[-1].isspace())
        known.update(zip(missing, self.align_chunks(missing)))
        found = []
        for chunks in parts:
            aligned = [known[chunk] for chunk in chunks]
            found.append(aligned if aligned and None not in aligned else None)
        for chunk in missing:
            if len(chunk) > LONG_CHUNK:
                del known[chunk]
        return found

    def align_chunks(self, chunks: list[str]) -> Iterator[Aligned | None]:
        """Align texts that start with a space, which model B adds itself."""
        for start in range(0, len(chunks), JOINED):
            some = chunks[start:start + JOINED]
            joined = self.separable and not any(chunk[-1].isspace() for chunk in some)
            yield from self._align_joined(some) if joined else self._align_single(some)

    def _align_joined(self, chunks: list[str]) -> Iterable[Aligned | None]:
        """Align chunks as one text, which spares the libraries' work for each call."""
        text = "".join(chunks)
        data = text.encode()
        one, two = self.a.encode(text, add_special_tokens=False), self.b.encode(text[1:], return_type="offset_mapping")
        a, b = np.array(one.ids), np.array(two["ids"])
        chunk_ends = np.cumsum([len(chunk) for chunk in chunks])
        places = np.arange(len(text) + 1)
        if len(data) > len(text):
            first = (np.frombuffer(data, np.uint8) & 0xC0) != 0x80
            places = np.append(np.flatnonzero(first), len(data))
            chunk_ends = places[chunk_ends]
        if b"".join([self.a_bytes[i] for i in one.ids]) == data == b"".join([self.b_bytes[i] for i in two["ids"]]):
            a_spans, b_spans = (np.fromiter(chain.from_iterable(spans), np.int64, 2 * len(spans)).reshape(-1, 2)
                                for spans in (one.offsets, two["offsets"]))
            b_spans += 1
            b_spans[0, 0] = 0
            a_ends = joined_ends(places[a_spans], self.a_lengths[a])
            b_ends = joined_ends(places[b_spans], self.b_lengths[b])
            if all((ends[np.searchsorted(ends, chunk_ends)] == chunk_ends).all() for ends in (a_ends, b_ends)):
                return match_joined(a, a_ends, b, b_ends, chunk_ends)
        if len(chunks) <= FEW:
            return self._align_single(chunks)
        # some chunk is changed by a tokenizer: find it
        half = len(chunks) // 2
        return chain(self._align_joined(chunks[:half]), self._align_joined(chunks[half:]))

    def _align_single(self, chunks: list[str]) -> Iterator[Aligned | None]:
        first = self.a.encode_batch(chunks, add_special_tokens=False)
        second = self.b.encode([chunk[1:] for chunk in chunks], return_type="offset_mapping", num_threads=1)
        for chunk, one, two in zip(chunks, first, second):
            yield self._align(chunk, one.ids, one.offsets, two["ids"], two["offsets"])

    def _align(self, chunk: str, a: list[int], a_spans: list[tuple[int, int]],
               b: list[int], b_spans: list[tuple[int, int]]) -> Aligned | None:
        data = chunk.encode()
        a_tokens, b_tokens = [self.a_bytes[i] for i in a], [self.b_bytes[i] for i in b]
        if b"".join(b_tokens) != data or b"".join(a_tokens) != data:
            return None
        a_ends, b_ends = [end for _, end in a_spans], [end + 1 for _, end in b_spans]
        if len(set(a_ends)) < len(a) or len(set(b_ends)) < len(b) or sum(a_ends) - sum([x for x, _ in a_spans]) > len(chunk):
            # some tokens share a character: go on in bytes
            places = [0]
            for character in chunk:
                places.append(places[-1] + len(character.encode()))
            a_ends = token_ends([(places[x], places[y]) for x, y in a_spans], a_tokens)
            b_ends = token_ends([(places[x + 1 if k else 0], places[y + 1]) for k, (x, y) in enumerate(b_spans)], b_tokens)
        return match(a, a_ends, b, b_ends)


ALIGNED = pa.schema({"doc_id": pa.int64(), "n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "n_links": pa.int64(),
                     "groups_sha256": pa.string(), "pairs": pa.list_(pa.int64()), "times": pa.list_(pa.int32())})


def align(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Per document (doc_id, text): its numbers of tokens, groups and links, and its different pairs with their times."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        collect_rarely()
        aligner = Aligner(byte_level, pieces)
        for batch in batches:
            start = 0
            for texts in slices(batch["text"], SLICE_BYTES):
                out = []
                for chunks in aligner.align(texts.to_pylist()):
                    if chunks is None:
                        out.append((0, 0, 0, 0, "", (), ()))
                        continue
                    pairs = Counter(chain.from_iterable([c.links for c in chunks]))
                    digest = hashlib.sha256(";".join([c.groups for c in chunks]).encode()).hexdigest()
                    out.append((sum([c.n_a for c in chunks]), sum([c.n_b for c in chunks]), sum([c.n_groups for c in chunks]),
                                pairs.total(), digest, list(pairs), list(pairs.values())))
                ids = batch["doc_id"].slice(start, len(texts))
                start += len(texts)
                yield pa.RecordBatch.from_arrays(
                    [ids, *(pa.array(column, field.type) for column, field in zip(zip(*out), list(ALIGNED)[1:]))],
                    schema=ALIGNED)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, from_arrow_schema(ALIGNED))


def pair_counts(pairs: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in the corpus, and whether no id of A meets this id of B more often."""
    counts = pairs.groupBy("pair").agg(F.sum("times").alias("count"))
    # at most one row per id of A in each window
    return counts.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy(F.col("pair").bitwiseAND(LOW_BITS))))


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """Tokens, groups and links of every document, with how common its links are in the whole corpus."""
    folder = os.environ["TOKENIZER_DIR"]
    out = new_output_dir(spark, "alignment")
    docs = read_corpus(spark, root, "documents", "doc_id", "text")
    # the row number is written with the row, so it stays the same however often the table is read
    (align(docs, os.path.join(folder, BYTE_LEVEL), os.path.join(folder, PIECES))
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(out))
    stored = spark.read.parquet(out)
    pairs = (stored.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("p"))
             .select("row", F.col("p.pairs").alias("pair"), "p.times"))
    fit = (pairs.join(pair_counts(pairs), "pair").groupBy("row")
           .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                F.sum(F.col("times") * F.col("count")).alias("count_sum")))
    return stored.join(fit, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).cast("long").alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).cast("long").alias("count_sum"), "groups_sha256")
