"""Ranked lexical search of many queries at once, by a dual-tree search.

Queries and documents are points with one coordinate per term: a query's weights, and
how much each term counts in a document. Both sides are arranged in trees whose nodes
hold the largest value of every coordinate. The product of two nodes bounds the score of
every query below one with every document below the other. If that is less than the
weakest of the queries' best scores so far, the whole pair of branches is left out, and
no result is lost.

A first pass reads the texts and keeps, per document, its length and the counts of the
queries' terms. The corpus statistics and the search read only these. Every task
returns its best documents per query, and the best of those are the result. Queries are
taken in blocks with a bounded number of terms, so what a task holds does not grow with
the number of queries or of documents.

Defined results: a null or empty text has no terms; it is not found, and as a query it
finds nothing. Repeated documents are ranked each for itself, and repeated queries are
answered each for itself. Documents with equal scores are in the order of their ids,
null last. Empty tables give an empty table.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from servicebay.llm.tables import read_corpus
from servicebay.workspace import new_output_dir

BEST = 10
# Terms are runs of letters, digits and characters beyond ASCII; only A to Z are lower-cased.
TERM_BYTES = bytes(b if b >= 0x80 else ord(chr(b).lower()) if chr(b).isalnum() else 0x20 for b in range(256))
# How far a document's length, in percent, takes part in how much a term counts.
LENGTH_SHARE = 75
# The limit that a term's value in a document nears as the term repeats.
MOST = 1_000_000
# Bounds of one block of queries. A query with more terms is a block of its own.
BLOCK_TERMS = 1 << 13
BLOCK_QUERIES = 1 << 10
QUERY_LEAF, DOCUMENT_LEAF = 1, 64
# Documents in one tree
TREE = 4096
NO_ID = np.iinfo(np.int64).max


def terms(text: str | None) -> list[bytes]:
    return text.encode().translate(TERM_BYTES).split() if text else []


@dataclass
class Queries:
    """A block of queries: their ids, their terms' counts, and a number for every different term."""

    ids: list[int | None] = field(default_factory=list)
    counts: list[Counter] = field(default_factory=list)
    vocabulary: dict[bytes, int] = field(default_factory=dict)

    def add(self, query_id: int | None, counts: Counter) -> None:
        self.ids.append(query_id)
        self.counts.append(counts)
        for term in counts:
            self.vocabulary.setdefault(term, len(self.vocabulary))

    def full_with(self, counts: Counter) -> bool:
        return bool(self.ids) and (len(self.ids) >= BLOCK_QUERIES or len(self.vocabulary) + len(counts) > BLOCK_TERMS)

    def weights(self, documents: int, found_in: dict[int, int]) -> np.ndarray:
        """One row per query: the weight of each term, times its count in the query."""
        rare = [math.floor(1000 * math.log((2 * documents + 2) / (2 * found_in.get(code, 0) + 1)))
                for code in range(len(self.vocabulary))]
        rows = np.zeros((len(self.ids), len(rare)), np.int64)
        for row, counts in zip(rows, self.counts):
            for term, times in counts.items():
                code = self.vocabulary[term]
                row[code] = times * rare[code]
        return rows


def query_blocks(queries: Iterable[tuple[int | None, str | None]]) -> Iterator[Queries]:
    """Blocks of a bounded number of queries and terms; queries without terms are left out."""
    block = Queries()
    for query_id, text in queries:
        counts = Counter(terms(text))
        if not counts:
            continue
        if block.full_with(counts):
            yield block
            block = Queries()
        block.add(query_id, counts)
    if block.ids:
        yield block


COUNTED = pa.schema({"doc_id": pa.int64(), "n_terms": pa.int64(),
                     "codes": pa.list_(pa.int32()), "counts": pa.list_(pa.int32())})


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document with any term: its number of terms, and how often it has each term of ``vocabulary``."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, codes, counts = [], [], [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                words = terms(text.as_py())
                if words:
                    found = Counter(map(vocabulary.get, words))
                    found.pop(None, None)
                    ids.append(doc_id)
                    sizes.append(len(words))
                    codes.append(list(found))
                    counts.append(list(found.values()))
            yield pa.RecordBatch.from_arrays([pa.array(column, f.type) for column, f in
                                              zip((ids, sizes, codes, counts), COUNTED)], schema=COUNTED)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        rows, "doc_id bigint, n_terms bigint, codes array<int>, counts array<int>")


@dataclass
class Node:
    """Consecutive rows with the largest value of every coordinate among them."""

    start: int
    stop: int
    largest: np.ndarray
    children: tuple[Node, ...] = ()


def grow(leaves: list[Node]) -> Node:
    """A binary tree over consecutive leaves."""
    while len(leaves) > 1:
        pairs = [leaves[k:k + 2] for k in range(0, len(leaves), 2)]
        leaves = [Node(p[0].start, p[-1].stop, np.maximum(p[0].largest, p[-1].largest), tuple(p)) if len(p) > 1 else p[0]
                  for p in pairs]
    return leaves[0]


class Documents:
    """A batch of documents in leaves; each leaf's values are held for its own terms only."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, codes: np.ndarray, values: np.ndarray, weight: np.ndarray):
        values = values.astype(weight.dtype)
        # documents whose weightiest term is the same stand together, so that the largest values of a leaf stay low
        order = np.lexsort((values * weight[codes], rows))
        last = np.append(rows[order][1:] != rows[order][:-1], True)
        leading = np.full(len(ids), -1)
        leading[rows[order][last]] = codes[order][last]
        place = np.empty(len(ids), np.int64)
        place[np.argsort(leading, kind="stable")] = np.arange(len(ids))
        self.ids = np.empty_like(ids)
        self.ids[place] = ids
        rows = place[rows]
        order = np.argsort(rows, kind="stable")
        rows, codes, values = rows[order], codes[order], values[order]
        self.blocks: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        leaves = []
        for start in range(0, len(ids), DOCUMENT_LEAF):
            stop = min(start + DOCUMENT_LEAF, len(ids))
            part = slice(*np.searchsorted(rows, (start, stop)))
            own, at = np.unique(codes[part], return_inverse=True)
            block = np.zeros((len(own), stop - start), weight.dtype)
            block[at, rows[part] - start] = values[part]
            self.blocks[start] = own, block
            largest = np.zeros_like(weight)
            largest[own] = block.max(axis=1, initial=0)
            leaves.append(Node(start, stop, largest))
        self.root = grow(leaves)


class Search:
    """The best documents of every query so far, and the search that betters them."""

    def __init__(self, weights: np.ndarray, best: int):
        # queries with the same weightiest term stand together
        self.order = np.argsort(weights.argmax(axis=1), kind="stable")
        # doubles multiply faster and are exact below 2^53; no value of a document reaches MOST
        exact = weights.sum(axis=1).max() * MOST < 1 << 53
        self.weights = weights[self.order].astype(np.float64 if exact else np.int64)
        self.weight = self.weights.max(axis=0)
        self.scores = np.zeros((len(weights), best), np.int64)
        self.found = np.full((len(weights), best), NO_ID)
        self.root = grow([Node(k, min(k + QUERY_LEAF, len(weights)), self.weights[k:k + QUERY_LEAF].max(axis=0))
                          for k in range(0, len(weights), QUERY_LEAF)])

    def add(self, documents: Documents) -> None:
        pairs = [(self.root, documents.root)]
        while pairs:
            queries, docs = pairs.pop()
            bound = int(queries.largest @ docs.largest)
            # an equal score may still count, by a lower id
            if bound <= 0 or bound < self.scores[queries.start:queries.stop, -1].min():
                continue
            if docs.children and (not queries.children or docs.stop - docs.start >= queries.stop - queries.start):
                # the more promising branch is taken from the stack first
                pairs += sorted(((queries, d) for d in docs.children), key=lambda p: int(p[0].largest @ p[1].largest))
            elif queries.children:
                pairs += [(q, docs) for q in queries.children]
            else:
                self._score(queries, documents, docs)

    def _score(self, queries: Node, documents: Documents, docs: Node) -> None:
        own, block = documents.blocks[docs.start]
        scores = self.weights[queries.start:queries.stop, own] @ block
        ids = documents.ids[docs.start:docs.stop]
        weakest = np.maximum(self.scores[queries.start:queries.stop, -1], 1)
        for k in np.flatnonzero((scores >= weakest[:, None]).any(axis=1)):
            row, good = queries.start + k, scores[k] >= weakest[k]
            both = np.append(self.scores[row], scores[k][good])
            whose = np.append(self.found[row], ids[good])
            order = np.lexsort((whose, -both))[:self.scores.shape[1]]
            self.scores[row], self.found[row] = both[order], whose[order]


def best_documents(counted: DataFrame, block: Queries, best: int) -> DataFrame:
    """(query, item_id, rank, doc_id, score) of the best documents of every query in ``block``."""
    size = counted.agg(F.count(F.lit(1)).alias("n"), F.sum("n_terms").alias("terms")).first()
    # one row per term of the block
    found_in = counted.select(F.explode("codes").alias("code")).groupBy("code").count().collect()
    documents, all_terms = size["n"], size["terms"] or 1
    weights = block.weights(documents, {r["code"]: r["count"] for r in found_in})

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(weights, best)
        for batch in batches:
            for start in range(0, batch.num_rows, TREE):
                part = batch.slice(start, TREE)
                codes, counts = part["codes"], part["counts"].flatten().to_numpy().astype(np.int64)
                row = np.repeat(np.arange(len(part)), np.diff(codes.offsets.to_numpy()))
                share = 100 - LENGTH_SHARE + LENGTH_SHARE * part["n_terms"].to_numpy() * documents // all_terms
                values = 1000 * MOST * counts // (1000 * counts + 8 * share[row])
                ids = part["doc_id"].fill_null(NO_ID).to_numpy()
                search.add(Documents(ids, row, codes.flatten().to_numpy(), values, search.weight))
        query, place = np.nonzero(search.scores)
        ids = search.found[query, place]
        yield pa.RecordBatch.from_arrays([pa.array(search.order[query], pa.int32()), pa.array(ids, mask=ids == NO_ID),
                                          pa.array(search.scores[query, place])], names=["query", "doc_id", "score"])

    candidates = counted.mapInArrow(rows, "query int, doc_id bigint, score bigint")
    # at most `best` rows per task and query
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    names = counted.sparkSession.createDataFrame(list(enumerate(block.ids)), "query int, item_id bigint")
    return (candidates.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
            .join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))


def search(docs: DataFrame, queries: DataFrame, out_dir: str, best: int = BEST) -> DataFrame:
    """The ``best`` documents (doc_id, text) for every query (item_id, text), the highest score first.

    Term counts are written under ``out_dir``, a new folder.
    """
    spark, results = docs.sparkSession, []
    asked = ((row["item_id"], row["text"]) for row in queries.select("item_id", "text").toLocalIterator())
    for k, block in enumerate(query_blocks(asked)):
        count_terms(docs, block.vocabulary).write.parquet(f"{out_dir}/{k}")
        results.append(best_documents(spark.read.parquet(f"{out_dir}/{k}"), block, best))
    empty = spark.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    return reduce(DataFrame.unionByName, results or [empty])


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(read_corpus(spark, root, "documents", "doc_id", "text"),
                  read_corpus(spark, root, "benchmark", "item_id", "text"), new_output_dir(spark, "search"))
