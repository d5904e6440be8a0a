"""Removal of passages that occur more than once, by column-wise suffix sorting.

A byte goes if it lies in a string of ``length`` bytes that also starts anywhere
else. Passages can also be measured in words: each word then stands as ``CODE``
bytes of its hash, so a number of words is a number of bytes. Comparing all suffixes of a corpus is out of reach, so they are first dealt
into small collections that can be sorted on their own:

1. Each window of ``length`` bytes is anchored at the smallest hashed gram within
   it. Equal windows have equal anchors at equal places. Successive windows with
   one anchor form a run, so a text has about one run per 170 bytes at a length of 400.
2. Runs are counted by their content. Runs that occur twice are repeated as a
   whole; anchors that occur once cannot lie in a repeated window.
3. What remains are anchors with different surroundings, at the edges of shared
   passages. Their runs, lined up at the anchor, form a collection of short strings.
   It is suffix-sorted column by column: each round inserts one symbol per
   string, updating the order (the column of the Burrows-Wheeler transform)
   and the common prefixes of neighbours. Windows whose common prefix reaches
   ``length`` are repeated.

Copies are counted before they move, so a passage in a third of all documents is
one row per task. An anchor with more than ``MAX_STRINGS`` different surroundings
is not gathered: its windows are counted one by one instead.

Defined results: a null text is an empty one and loses nothing; a repeated row is a
copy, so its long texts are removed from both; an empty table gives an empty table.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from servicebay.llm.bpe import slices
from servicebay.llm.membership import flagged
from servicebay.llm.tables import read_corpus, unused
from servicebay.workspace import new_output_dir

LENGTH = 400
GRAM = 64
# Bytes that stand for a word where passages are measured in words.
CODE = 4
WORD = re.compile(rb"[^\x20\x09-\x0d]+")
BLOCK_BYTES = 1 << 19
MAX_STRINGS = 20_000
ABSENT = 256
View = Callable[[pa.Array], pa.Array]
RUN = "row long, at long, windows int, lead int, anchor long, content long"


def places(length: int) -> int:
    """Number of places where a gram can start in a window."""
    return length - GRAM + 1


def width(length: int) -> int:
    """Bytes of a run with all its windows."""
    return places(length) - 1 + length


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def gram_hashes(data: np.ndarray, size: int = GRAM) -> np.ndarray:
    """A hash of the ``size`` bytes from every place on; ``size`` is a power of two."""
    h, step = mixed(data.astype(np.uint64) + np.uint64(1)), 1
    while step < size:
        h = mixed(h[:-step] * np.uint64(0x9E3779B97F4A7C15) + h[step:])
        step *= 2
    return h


def joined_hash(grams: np.ndarray, starts: np.ndarray, lengths: np.ndarray, longest: int) -> np.ndarray:
    """One hash per stretch of bytes, from the grams that cover it."""
    out = lengths.astype(np.uint64)
    for k in range(0, longest, GRAM):
        out = mixed(out * np.uint64(0x9E3779B97F4A7C15) + grams[starts + np.minimum(k, lengths - GRAM)])
    return out


def smallest_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` successive values."""
    n = len(values) - width + 1
    rows = np.full((-(-len(values) // width), width), np.iinfo(values.dtype).max, values.dtype)
    rows.ravel()[:len(values)] = values
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def runs_of(data: np.ndarray, ends: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(text number, place in the text, windows, lead, anchor, content) of the runs of texts that lie end to end.

    ``ends`` holds where each text begins and ends. Blocks bound the memory; a run that
    crosses them comes in two parts.
    """
    for begin in range(0, len(data) - length + 1, BLOCK_BYTES):
        grams = gram_hashes(data[begin:begin + BLOCK_BYTES + length - 1])
        # the low half holds the place, so the first of equal grams is taken
        ranked = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
        anchor = (smallest_in_windows(ranked, places(length)) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        place = np.arange(len(anchor)) + begin
        text = np.searchsorted(ends, place, side="right") - 1
        whole = place + length <= ends[text + 1]
        starts = np.flatnonzero(whole & np.concatenate([[True], (anchor[1:] != anchor[:-1]) | ~whole[:-1] | (text[1:] != text[:-1])]))
        # a run lasts until the next one starts or its text has no more windows
        last = np.minimum(np.append(starts[1:], len(anchor)), ends[text[starts] + 1] - length + 1 - begin)
        windows = last - starts
        content = joined_hash(grams, starts, windows - 1 + length, width(length))
        yield (text[starts], place[starts] - ends[text[starts]], windows, anchor[starts] - starts,
               grams[anchor[starts]].view(np.int64), content.view(np.int64))


def row_name(docs: DataFrame) -> Column:
    """Names a row by its id and text; equal rows share a name."""
    return F.xxhash64(docs["doc_id"], docs["text"])


def in_bytes(texts: pa.Array) -> pa.Array:
    """The bytes of each text."""
    return texts.cast(pa.binary())


def in_words(texts: pa.Array) -> pa.Array:
    """The words of each text, as ``CODE`` bytes each."""
    out = []
    for part in slices(texts):
        pieces = pc.ascii_split_whitespace(part)
        ends = pieces.offsets.to_numpy().astype(np.int64)
        found = pieces.values.slice(ends[0], ends[-1] - ends[0]).dictionary_encode()
        words, at = found.dictionary.to_pylist(), found.indices.to_numpy()
        codes = np.fromiter(map(xxhash.xxh32_intdigest, words), np.uint32, len(words))[at]
        # white space at either end of a text leaves an empty piece
        real = np.array([w != "" for w in words], bool)[at]
        ends -= ends[0]
        out += [codes[a:b][real[a:b]].tobytes() for a, b in zip(ends.tolist(), ends[1:].tolist())]
    return pa.array(out, pa.binary())


def text_runs(docs: DataFrame, length: int, view: View) -> DataFrame:
    """The runs of all texts (fields of ``RUN``)."""
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, rows = view(batch["text"]), batch["row"].to_numpy()
            ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
            data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
            for text, *own in runs_of(data, ends - ends[0], length):
                kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(rows[text]), *(pa.array(c).cast(k) for c, k in zip(own, kinds))],
                                                 ["row", "at", "windows", "lead", "anchor", "content"])

    return docs.select(row_name(docs).alias("row"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(find, RUN)


def repeated_columns(strings: list[bytes], leads: np.ndarray, collection: np.ndarray, length: int) -> np.ndarray:
    """For every string and window place (by its distance to the anchor), whether the window recurs in the collection.

    Entry [i, c] tells of the window that starts ``places(length) - 1 - c`` bytes before the
    anchor of string i. Several collections are sorted at once and never mix.
    """
    n, n_places, n_columns = len(strings), places(length), width(length)
    columns = np.full((n, n_columns), ABSENT, np.int16)
    for k, (s, lead) in enumerate(zip(strings, leads.tolist())):
        columns[k, n_places - 1 - lead:n_places - 1 - lead + len(s)] = np.frombuffer(s, np.uint8)
    columns = np.ascontiguousarray(columns.T)
    order = np.argsort(collection, kind="stable")
    bucket = np.unique(collection, return_inverse=True)[1] * (ABSENT + 1)
    common = np.zeros(n + 1, np.int64)  # with the string before it in the order
    found = np.zeros((n_places, n), bool)
    for c in range(n_columns - 1, -1, -1):
        # insert this column's symbols: order by symbol, then by the order of what follows
        symbol = columns[c, order] + bucket[order]
        moved = np.argsort(symbol, kind="stable")
        order, symbol = order[moved], symbol[moved]
        between = np.minimum.reduceat(common, moved + 1)
        same = (symbol[1:] == symbol[:-1]) & (columns[c, order[1:]] != ABSENT)
        common = np.zeros(n + 1, np.int64)
        common[1:n] = np.where(same, between[:-1] + 1, 0)
        if c < n_places:
            found[c, order] = np.maximum(common[:-1], common[1:]) >= length
    return found.T


def sorted_spans(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Repeated stretches (row, start, end) of runs that come ordered by anchor."""
    def spans(table: pa.Table) -> pa.RecordBatch:
        at, windows, lead, anchor, row = (table[c].to_numpy() for c in ("at", "windows", "lead", "anchor", "row"))
        found = repeated_columns(table["string"].to_pylist(), lead, anchor, length)
        string, column = np.nonzero(found)
        start = column - (places(length) - 1 - lead[string])
        inside = (start >= 0) & (start < windows[string])
        string, start = string[inside], start[inside]
        new = np.flatnonzero(np.diff(string * (2 * width(length)) + start, prepend=-9) != 1)
        last = np.append(new[1:], len(string))[:len(new)] - 1
        return pa.RecordBatch.from_arrays([pa.array(row[string[new]]), pa.array(at[string[new]] + start[new]),
                                           pa.array(at[string[new]] + start[last] + length)], ["row", "start", "end"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= MAX_STRINGS // 4:
            # whole collections only: the last one may go on in the next batch
            table = pa.Table.from_batches(held)
            anchors = table["anchor"].to_numpy()
            whole = int(np.flatnonzero(anchors != anchors[-1])[-1]) + 1 if anchors[0] != anchors[-1] else 0
            if whole:
                yield spans(table.slice(0, whole))
                held = table.slice(whole).to_batches()
    if held and sum(map(len, held)):
        yield spans(pa.Table.from_batches(held))


def edge_strings(docs: DataFrame, edges: DataFrame, length: int, view: View) -> DataFrame:
    """The bytes of runs that share an anchor but differ in content.

    ``edges`` has the fields of ``RUN`` but ``content``, and ``crowded``: whether the anchor has too many runs to
    be gathered. Those get the hashes of their windows (``names``) instead of the bytes (``string``).
    """
    wanted = edges.groupBy("row").agg(F.collect_list(F.struct("at", "windows", "lead", "anchor", "crowded")).alias("runs"))
    texts = (flagged(docs.select(row_name(docs).alias("row"), "text"), "row", edges.select("row"), "likely")
             .where("likely").drop("likely").join(wanted, "row"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.schema([("row", pa.int64()), ("at", pa.int64()), ("windows", pa.int32()), ("lead", pa.int32()),
                          ("anchor", pa.int64()), ("string", pa.binary()), ("names", pa.list_(pa.int64()))])
        for batch in batches:
            for row, text, runs in zip(batch["row"], view(batch["text"]), batch["runs"]):
                data, out = text.as_py(), []
                for run in runs.as_py():
                    own, names = data[run["at"]:run["at"] + run["windows"] - 1 + length], None
                    if run.pop("crowded"):
                        starts = np.arange(run["windows"])
                        grams = gram_hashes(np.frombuffer(own, np.uint8))
                        names = joined_hash(grams, starts, np.full(len(starts), length), length).view(np.int64)
                        own = None
                    out.append({"row": row.as_py(), **run, "string": own, "names": names})
                yield pa.RecordBatch.from_pylist(out, schema=kind)

    return texts.mapInArrow(cut, "row long, at long, windows int, lead int, anchor long, string binary, names array<long>")


def repeated_spans(docs: DataFrame, folder: str, length: int = LENGTH, view: View = in_bytes) -> DataFrame:
    """(row, start, end): stretches of the texts that are covered by repeated strings of ``length`` bytes of their ``view``.

    They may overlap. ``length`` is at least ``GRAM``.
    """
    spark = docs.sparkSession
    text_runs(docs, length, view).write.parquet(f"{folder}/runs")
    runs = spark.read.parquet(f"{folder}/runs")
    first = F.min(F.struct("row", "at", "windows", "lead")).alias("first")
    runs.groupBy("anchor", "content").agg(F.count(F.lit(1)).alias("n"), first).write.parquet(f"{folder}/contents")
    contents = spark.read.parquet(f"{folder}/contents")
    copies = runs.join(contents.where("n > 1").select("anchor", "content"), ["anchor", "content"])
    whole = copies.select("row", F.col("at").alias("start"), (F.col("at") + F.col("windows") - 1 + length).alias("end"))
    shared = contents.groupBy("anchor").agg(F.count(F.lit(1)).alias("strings")).where("strings > 1")
    edges = contents.join(shared, "anchor").select("first.*", "anchor", (F.col("strings") > MAX_STRINGS).alias("crowded"))
    edge_strings(docs, edges, length, view).write.parquet(f"{folder}/pieces")
    pieces = spark.read.parquet(f"{folder}/pieces")
    parts = (pieces.where("string is not null").select("row", "at", "windows", "lead", "anchor", "string")
             .repartition("anchor").sortWithinPartitions("anchor").mapInArrow(lambda batches: sorted_spans(batches, length), "row long, start long, end long"))
    single = pieces.where("string is null").select("row", "at", F.posexplode("names").alias("k", "name"))
    twice = single.groupBy("name").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("name")
    counted = single.join(twice, "name").select("row", (F.col("at") + F.col("k")).alias("start"),
                                                (F.col("at") + F.col("k") + length).alias("end"))
    return whole.union(parts).union(counted)


def merged(spans: np.ndarray) -> np.ndarray:
    """Disjoint stretches that cover the same places as ``spans`` (start, end)."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.flatnonzero(np.concatenate([[True], spans[1:, 0] > reach[:-1]]))
    return np.stack([spans[new, 0], reach[np.append(new[1:], len(spans)) - 1]], axis=1)


def words_as_bytes(data: bytes, spans: np.ndarray) -> np.ndarray:
    """Stretches of coded words as stretches of ``data``, each with the white space behind it."""
    starts = [m.start() for m in WORD.finditer(data)]
    edges = np.array([0, *starts[1:], len(data)])
    # an equal byte of the next word's code is no word
    first, end = -(-spans[:, 0] // CODE), spans[:, 1] // CODE
    return np.stack([edges[first], edges[end]], axis=1)


CUT = "n_bytes long, n_removed long, n_spans long, kept binary"


def cut_repeats(docs: DataFrame, folder: str, over_words: int | None = None, column: str = "cut",
                as_text: bool = False) -> DataFrame:
    """``docs`` with a column ``cut``: the fields of ``CUT``, ``kept`` being the remaining bytes.

    With ``as_text``, ``kept`` is their text instead; characters that a cut splits go whole.

    Repeated stretches of ``LENGTH`` bytes go, and with ``over_words`` also those of more words than that (15 at least),
    however short the words are. Needs the columns doc_id and text. ``column`` names the new column, which replaces one of that name.
    Intermediate tables are written under ``folder``.
    """
    found = repeated_spans(docs, folder).withColumn("words", F.lit(False))
    if over_words is not None:
        found = found.union(repeated_spans(docs, f"{folder}/words", (over_words + 1) * CODE, in_words)
                            .withColumn("words", F.lit(True)))
    (found.groupBy("row").agg(F.sort_array(F.collect_set(F.struct("start", "end", "words"))).alias("spans"))
     .write.parquet(f"{folder}/spans"))
    row, own_spans, likely = (unused(docs, name) for name in ("_row", "_spans", "_likely"))
    spans = docs.sparkSession.read.parquet(f"{folder}/spans").withColumnsRenamed({"row": row, "spans": own_spans})

    @F.arrow_udf(CUT.replace("binary", "string") if as_text else CUT)
    def remove(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, own in zip(texts, spans):
            data = (text.as_py() or "").encode()
            if not own.is_valid:
                out.append((len(data), 0, 0, data))
                continue
            start, end, words = (f.to_numpy(zero_copy_only=False) for f in own.values.flatten())
            gone = np.stack([start, end], axis=1)
            if words.any():
                gone = np.concatenate([gone[~words], words_as_bytes(data, gone[words])])
            gone = merged(gone)
            edges = [0, *gone.ravel().tolist(), len(data)]
            out.append((len(data), int((gone[:, 1] - gone[:, 0]).sum()), len(gone),
                        b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))))
        kinds = [pa.int64()] * 3 + [pa.binary()]
        if as_text:
            out = [(*counts, kept.decode("utf-8", "ignore")) for *counts, kept in out]
            kinds[-1] = pa.string()
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*out)) or [()] * 4, kinds)],
                                          [f.split()[0] for f in CUT.split(", ")])

    # only rows that may have lost something meet the spans; the others stay where they are
    named = flagged(docs.withColumn(row, row_name(docs)), row, spans.select(row), likely)
    moved = named.where(F.col(likely)).join(spans, row, "left")
    others = named.where(~F.col(likely)).withColumn(own_spans, F.lit(None).cast(spans.schema[own_spans].dataType))
    return (moved.unionByName(others).withColumn(column, remove.asNondeterministic()("text", own_spans))
            .drop(row, own_spans, likely))


def without_repeats(docs: DataFrame, folder: str, over_words: int | None = None) -> DataFrame:
    """``docs`` without repeated passages, all columns kept; characters that a cut splits go whole.

    ``over_words`` is that of ``cut_repeats``. Documents of which nothing is left are dropped. ``n_chars`` follows the new text where the table has it.
    """
    column = unused(docs, "cut")
    cut, own = cut_repeats(docs, folder, over_words, column, as_text=True), F.col(column)
    new = {"text": own["kept"], "n_chars": F.char_length(own["kept"]).cast("long")}
    return (cut.where((own["n_removed"] == 0) | (own["n_removed"] < own["n_bytes"]))
            .select(*[new[c].alias(c) if c in new else F.col(f"`{c}`") for c in docs.columns]))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is cut from every document: bytes, stretches, a digest of the remaining bytes, and their text.

    What a cut leaves of a split character is U+FFFD in the text.
    """
    docs = read_corpus(spark, root, "documents", "doc_id", "text")
    return cut_repeats(docs, new_output_dir(spark, "passages")).select(
        "doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans", F.sha2("cut.kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("cut.kept").cast("string")).alias("text"))
