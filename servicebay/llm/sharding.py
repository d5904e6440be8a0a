"""Runs of rows along a Hilbert curve, so that files can be pruned by several columns.

Each ordering column is quantised into equally filled cells; the cell numbers
form a point, and the point's index on a Hilbert curve orders the rows.
Neighbours on the curve are neighbours in every dimension, so a file holding
one run of the order covers a small box: its minimum and maximum values let
readers skip it whichever of the columns they filter on.

The order is a range sort with a unique tie-breaker and exact positions, so a
value shared by a third of the rows spreads over many tasks, and runs differ by
at most one row. Only DataFrame functions are used.

Defined results: null ordering values sort first; rows that are equal in all
columns take neighbouring places in either order; an empty table gives an
empty table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from servicebay.functions.ranking import global_position
from servicebay.llm.tables import read_corpus, unused

CELL_BITS = 5


def ranked(df: DataFrame, column: str) -> DataFrame:
    """``df`` with the text ``column`` replaced by its value's place among all different values, in order."""
    place = unused(df, "place")
    values = global_position(df.select(column).where(F.col(column).isNotNull()).distinct(), [F.col(column)], place)
    return df.join(values, column, "left").withColumn(column, F.col(place)).drop(place)


def curve_steps(dims: int) -> list[int]:
    """One refinement of a ``dims``-dimensional Hilbert curve as a lookup table.

    A state is the corner where the curve enters a cube and the axis along which
    it leaves. Entry ``state * 2**dims + octant`` holds the next state times
    ``2**dims`` plus the octant's place on the curve.
    """
    size, mask = 1 << dims, (1 << dims) - 1

    def left(x: int, k: int) -> int:
        k %= dims
        return ((x << k) | (x >> (dims - k))) & mask

    def gray(x: int) -> int:
        return x ^ (x >> 1)

    place = {gray(i): i for i in range(size)}

    def ones(x: int) -> int:
        return (~x & (x + 1)).bit_length() - 1

    table = []
    for entry in range(size):
        for axis in range(dims):
            for octant in range(size):
                w = place[left(octant ^ entry, dims - axis - 1)]
                corner = gray(2 * ((w - 1) // 2)) if w else 0
                turn = 0 if not w else ones(w if w % 2 else w - 1) % dims
                state = (entry ^ left(corner, axis + 1)) * dims + (axis + turn + 1) % dims
                table.append(state * size + w)
    return table


def hilbert_index(cells: list[Column], bits: int = CELL_BITS) -> Column:
    """Position on the curve of a point whose coordinates have ``bits`` bits each."""
    dims = len(cells)
    steps = F.array(*map(F.lit, curve_steps(dims)))
    octants = F.array(*[sum((F.shiftright(c, bit).bitwiseAND(1) * (1 << k) for k, c in enumerate(cells)), F.lit(0))
                        for bit in reversed(range(bits))])

    def refine(so_far: Column, octant: Column) -> Column:
        # so_far holds the index above the state, which takes the low 16 bits
        step = F.element_at(steps, (so_far.bitwiseAND(0xFFFF) * (1 << dims) + octant + 1).cast("int"))
        index = F.shiftleft(F.shiftright(so_far, 16), dims) + step.bitwiseAND((1 << dims) - 1)
        return F.shiftleft(index, 16) + F.shiftright(step, dims)

    return F.shiftright(F.aggregate(octants, F.lit(0).cast("long"), refine), 16)


def quantised(df: DataFrame, values: list[Column], bits: int = CELL_BITS) -> list[Column]:
    """Cell number of every value: how many of the 2**bits - 1 quantiles lie below it."""
    shares = [k / (1 << bits) for k in range(1, 1 << bits)]
    cuts = df.agg(*[F.percentile_approx(v, shares, 1000).alias(f"c{k}") for k, v in enumerate(values)]).first()
    return [sum((F.coalesce((v > cut).cast("int"), F.lit(0)) for cut in own or []), F.lit(0)).cast("int")
            for v, own in zip(values, cuts)]


def hilbert_runs(df: DataFrame, dimensions: list[Column], runs: int, ties: list[Column]) -> DataFrame:
    """``df`` with ``run`` (0 to ``runs`` - 1) and ``slot`` (place in the run, from 0).

    ``dimensions`` are numeric; ``ties`` order the rows of one cell. Existing
    columns of these two names are replaced. Write the result with
    ``partitionBy("run")`` to get one folder per run.
    """
    curve, place = unused(df, "curve"), unused(df, "place")
    ordered = df.withColumn(curve, hilbert_index(quantised(df, dimensions)))
    placed = global_position(ordered, [F.col(curve), *ties], place)
    total = max(1, placed.count())
    run = F.expr(f"(`{place}` - 1) * {runs} div {total}")
    first = F.expr(f"(run * {total}L + {runs - 1}) div {runs}")
    return (placed.withColumn("run", run.cast("int")).withColumn("slot", F.col(place) - 1 - first)
            .drop(curve, place))


def document_shards(spark: SparkSession, root: str, shards: int = 8) -> DataFrame:
    """Every document's shard and slot, in runs over language, source and length.

    Shards differ by at most one row. Equal texts of one cell lie side by side.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read_corpus(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        "lang", "source", "n_chars")
    runs = hilbert_runs(ranked(ranked(docs, "lang"), "source"), [F.col("lang"), F.col("source"), F.col("n_chars")], shards,
                        [F.col("text_crc32"), F.col("doc_id")])
    return runs.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("run").alias("shard"),
                       "slot", F.lit(None).cast("int").alias("grown_shard"))
