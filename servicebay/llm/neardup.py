"""Near-duplicate groups by tensored MinHash, confirmed on whole shingle sets.

Table keys are pairs: one of ``halves`` short keys from a first collection of
minhashes with one from a second. ``halves``² tables thus need only 2 * ``halves``
short keys, about the square root of the minhashes that separate tables take.

1. Every text becomes its set of shingles; equal sets are one class from here on.
2. Rows (table key, further minhashes, class) are range-sorted, so a bucket of any
   size spreads over tasks, and neighbours in a bucket are candidates: one pair per row.
3. Candidates with alike sketches join into loose clusters.
4. In each cluster the full sets decide: every member is compared until its
   linked group is known. A cluster too large for a task is compared block by block.

Defined results: a null, empty or blank text has no shingles and is linked with
nothing, as is a null id; repeated rows share their group; an empty table gives an
empty table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servicebay.llm.bpe import slices
from servicebay.llm.membership import flagged
from servicebay.llm.tables import read_corpus, unused
from servicebay.operators.linkage import connected_components
from servicebay.workspace import new_output_dir

# Shingles that one task compares at once; larger clusters are split into blocks.
BLOCK_SHINGLES = 4_000_000


@dataclass(frozen=True)
class Settings:
    """Linked from ``percent`` similarity on sets of ``words`` successive words.

    With 10 halves of 4 minhashes a pair at 85 % shares a table in 99.9 % of
    cases, and more surely the more alike it is.
    """

    words: int = 5
    percent: int = 85
    halves: int = 10
    rows: int = 4
    sketch_percent: int = 68


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def odd_numbers(n: int, seed: int) -> np.ndarray:
    return mixed(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)) | np.uint64(1)


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """(shingles, offsets): each text's different shingles as sorted 64-bit hashes, one text after the other.

    A text with fewer than ``words`` words is one shingle; one without words has none.
    """
    pieces = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    ends = pieces.offsets.to_numpy().astype(np.int64)
    found = pieces.values.slice(ends[0], ends[-1] - ends[0]).dictionary_encode()
    codes = np.fromiter((xxhash.xxh3_64_intdigest(w) if w else 0 for w in found.dictionary.to_pylist()), np.uint64,
                        len(found.dictionary))[found.indices.to_numpy()]
    row = np.repeat(np.arange(len(texts)), np.diff(ends))
    real = codes != 0  # white space at either end of a text leaves an empty piece
    codes, row = codes[real], row[real]
    counts = np.bincount(row, minlength=len(texts))
    # zeros behind each text, so that windows never reach into the next one
    padded = np.zeros(len(codes) + (words - 1) * len(texts) + words, np.uint64)
    padded[np.arange(len(codes)) + (words - 1) * row] = codes
    windows = np.zeros(len(padded) - words + 1, np.uint64)
    for k, factor in enumerate(odd_numbers(words, 1)):
        windows += padded[k:k + len(windows)] * factor
    windows = mixed(windows)
    starts = np.cumsum(counts + words - 1) - counts - words + 1
    sets = [np.unique(windows[s:s + max(1, n - words + 1)]) if n else windows[:0]
            for s, n in zip(starts.tolist(), counts.tolist())]
    return (np.concatenate(sets) if sets else windows[:0],
            np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64))


def signatures(docs: DataFrame, how: Settings) -> DataFrame:
    """Per document: id, set size, a 128-bit name of the set, the short keys of both collections, and a sketch."""
    n_hashes = 2 * how.halves * how.rows
    schema = "doc_id long, n_shingles long, name_a long, name_b long, keys array<long>, sketch binary"

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = odd_numbers(n_hashes, 7)
        spread = odd_numbers(how.rows, 11)
        for batch in batches:
            at = 0
            for texts in slices(batch["text"]):
                ids = batch["doc_id"].slice(at, len(texts))
                at += len(texts)
                shingles, ends = shingle_sets(texts, how.words)
                sizes = np.diff(ends)
                full = np.flatnonzero(sizes)
                least = np.zeros((n_hashes, len(texts)), np.uint64)
                names = np.zeros((2, len(texts)), np.uint64)
                if len(full):
                    for k, factor in enumerate(factors):
                        least[k, full] = np.minimum.reduceat(shingles * factor, ends[:-1][full])
                    names[0, full] = np.add.reduceat(mixed(shingles + np.uint64(3)), ends[:-1][full])
                    names[1, full] = np.add.reduceat(mixed(shingles * np.uint64(5)), ends[:-1][full])
                keys = (mixed(least).reshape(-1, how.rows, len(texts)) * spread[:, None]).sum(axis=1, dtype=np.uint64)
                sketch = np.ascontiguousarray((mixed(least) >> np.uint64(56)).astype(np.uint8).T)
                yield pa.RecordBatch.from_arrays([
                    ids, pa.array(sizes), *(pa.array(n.view(np.int64)) for n in names),
                    pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32) * len(keys),
                                             np.ascontiguousarray(keys.T).view(np.int64).ravel()),
                    pa.array([s.tobytes() for s in sketch], pa.binary())],
                    ["doc_id", "n_shingles", "name_a", "name_b", "keys", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(sign, schema)


def neighbours(classes: DataFrame, how: Settings) -> DataFrame:
    """Pairs (a, b) of classes that stand side by side in a bucket of some table."""
    n = how.halves
    table = F.sequence(F.lit(0), F.lit(n * n - 1))
    t = F.col("t")
    first, second = F.element_at("keys", (t / n).cast("int") + 1), F.element_at("keys", t % n + n + 1)
    # within a bucket, classes that also share a short key of other tables come together
    near = F.element_at("keys", (t * 7 + 3) % n + 1)
    rows = (classes.select("doc_id", "keys", F.explode(table).alias("t"))
            .select(F.xxhash64(t, first, second).alias("key"), near.alias("near"), "doc_id"))

    def pair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key = last_doc = np.zeros(0, np.int64)
        for batch in batches:
            key = np.concatenate([last_key, batch["key"].to_numpy()])
            doc = np.concatenate([last_doc, batch["doc_id"].to_numpy()])
            same = np.flatnonzero(key[1:] == key[:-1])
            pairs = np.unique(np.sort(np.stack([doc[same], doc[same + 1]], axis=1), axis=1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])
            last_key, last_doc = key[-1:], doc[-1:]

    ordered = rows.repartitionByRange("key", "near", "doc_id").sortWithinPartitions("key", "near", "doc_id")
    return ordered.select("key", "doc_id").mapInArrow(pair, "a long, b long").distinct()


def alike(pairs: DataFrame, classes: DataFrame, how: Settings) -> DataFrame:
    """The pairs whose sketches agree in at least ``sketch_percent`` of their places."""
    @F.arrow_udf("boolean")
    def close(a: pa.Array, b: pa.Array) -> pa.Array:
        x, y = (np.frombuffer(b"".join(s.to_pylist()), np.uint8).reshape(len(s), -1) for s in (a, b))
        return pa.array((x == y).mean(axis=1) * 100 >= how.sketch_percent) if len(a) else pa.array([], pa.bool_())

    sketch = classes.select("doc_id", "sketch")
    return (pairs.join(sketch.toDF("a", "x"), "a").join(sketch.toDF("b", "y"), "b")
            .where(close("x", "y")).select("a", "b"))


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Number of each set's group, where sets of at least ``percent`` similarity are linked."""
    group = np.full(len(sets), -1)
    sizes = np.array([len(s) for s in sets])
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    own = np.split(flat, np.cumsum(sizes)[:-1])
    marked = np.zeros(len(flat) and flat.max() + 1, bool)
    for seed in range(len(sets)):
        if group[seed] >= 0:
            continue
        group[seed], queue = seed, [seed]
        while queue:
            member = queue.pop()
            open_still = group[owner] < 0
            flat, owner = flat[open_still], owner[open_still]
            marked[own[member]] = True
            shared = np.bincount(owner[marked[flat]], minlength=len(sets))
            marked[own[member]] = False
            new = np.flatnonzero((group < 0) & (shared > 0)
                                 & (100 * shared >= percent * (sizes + sizes[member] - shared)))
            group[new] = seed
            queue += new.tolist()
    return group


def confirmed(docs: DataFrame, clusters: DataFrame, how: Settings) -> DataFrame:
    """(doc_id, label): linked groups within loose clusters, judged on the full sets of shingles.

    ``clusters`` has doc_id, cluster and n_shingles. A cluster of several blocks is
    compared in every pair of its blocks, and the partial groups are joined.
    """
    sizes = clusters.groupBy("cluster").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"), F.count(F.lit(1)).alias("n"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    members = (clusters.join(sizes.where("n > 1"), "cluster").select("doc_id", "cluster", "blocks", own.alias("own"))
               .select("doc_id", "cluster", "blocks", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
               .where("blocks = 1 or own != other")
               .groupBy("doc_id", "cluster", "blocks")
               .agg(F.collect_list(F.struct(F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))).alias("tasks")))

    @F.arrow_udf("binary")
    def shingles(texts: pa.Array) -> pa.Array:
        out = []
        for part in slices(texts):
            found, ends = shingle_sets(part, how.words)
            out += [found[a:b].tobytes() for a, b in zip(ends.tolist(), ends[1:].tolist())]
        return pa.array(out, pa.binary())

    def compare(table: pa.Table) -> pa.Table:
        ids = table["doc_id"].to_numpy()
        group = linked_groups([np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()], how.percent)
        least = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(least, group, ids)
        return pa.table({"doc_id": ids, "label": least[group], "blocks": table["blocks"]})

    clustered = clusters.join(sizes.where("n > 1"), "cluster").select("doc_id")
    return (flagged(docs.select("doc_id", "text"), "doc_id", clustered, "likely").where("likely").drop("likely").join(members, "doc_id")
            .select("doc_id", "cluster", "blocks", "tasks", shingles("text").alias("shingles"))
            .select("doc_id", "cluster", "blocks", "shingles", F.inline("tasks"))
            .groupBy("cluster", "i", "j").applyInArrow(compare, "doc_id long, label long, blocks int"))


def components(pairs: DataFrame) -> DataFrame:
    """(doc_id, label) for all ids in ``pairs`` (a, b): the smallest id that is reachable."""
    # all links of one a meet in one hub: a row per link, and one for a itself
    hubs = pairs.select(F.explode(F.array("a", "b")).alias("client_id"), F.col("a").alias("key")).distinct()
    return connected_components(hubs).toDF("doc_id", "label")


def near_duplicates(docs: DataFrame, folder: str, how: Settings = Settings()) -> DataFrame:
    """Per document of ``docs`` (doc_id, text): doc_id, n_shingles, component_id and kept.

    ``component_id`` is the smallest id reachable by links; ``kept`` marks its
    document. Intermediate tables are written under ``folder``.
    """
    spark = docs.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    signed = stored(signatures(docs, how), "signatures")
    name = ["n_shingles", "name_a", "name_b"]
    usable = signed.where("n_shingles > 0 and doc_id is not null")
    # one document stands for all with an equal set
    first = usable.groupBy(*name).agg(F.min("doc_id").alias("doc_id"))
    classes = stored(usable.join(first, [*name, "doc_id"], "left_semi").dropDuplicates(["doc_id"]), "classes")
    close = stored(alike(neighbours(classes, how), classes, how), "candidates")
    clusters = stored(components(close).withColumnRenamed("label", "cluster")
                      .join(classes.select("doc_id", "n_shingles"), "doc_id"), "clusters")
    groups = stored(confirmed(docs, clusters, how), "groups")
    split = groups.where("blocks > 1 and doc_id != label")
    if split.limit(1).count():
        joined = components(split.select(F.col("label").alias("a"), F.col("doc_id").alias("b")))
        groups = groups.where("blocks = 1").select("doc_id", "label").union(joined)
    labels = groups.select("doc_id", "label").where("doc_id != label").distinct()
    linked = first.join(labels, "doc_id", "left").select(*name, F.coalesce("label", "doc_id").alias("component_id"))
    return (signed.select("doc_id", *name).join(linked, name, "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def without_near_duplicates(docs: DataFrame, folder: str, how: Settings = Settings()) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, all columns kept: the one with the smallest id.

    Rows are judged by their own texts, also where they share an id or have none. Of
    rows that are equal in all columns one stays.
    """
    row = unused(docs, "_row")
    # a hash passes over nulls, so it also takes where they are
    columns = [F.col(f"`{c}`") for c in docs.columns]
    named = docs.withColumn(row, F.xxhash64(*columns, *map(F.isnull, columns)))
    groups = near_duplicates(named.select(F.col(row).alias("doc_id"), "text"), folder, how)
    rows = named.groupBy(F.col(row).alias("row")).agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"))
    (groups.select(F.col("doc_id").alias("row"), "component_id").distinct().join(rows, "row")
     .write.parquet(f"{folder}/members"))
    members = docs.sparkSession.read.parquet(f"{folder}/members")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "row"))["row"].alias("row"))
    dropped = members.join(first, "row", "left_anti").select("row")
    # only rows that may have a copy move; the others stay where they are
    likely = unused(named, "_likely")
    marked = flagged(named, row, dropped.union(members.where("copies > 1").select("row")), likely)
    single = marked.where(F.col(likely)).dropDuplicates([row]).join(dropped.withColumnRenamed("row", row), row, "left_anti")
    return marked.where(~F.col(likely)).unionByName(single).select(columns)


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates(read_corpus(spark, root, "documents", "doc_id", "text"), new_output_dir(spark, "near-duplicates"))
