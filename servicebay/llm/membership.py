"""A bounded test that spares rows without a partner the way through a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from servicebay.llm.tables import unused

# With very many ids more rows pass, but none is lost.
BITS = 1 << 23


def flagged(df: DataFrame, value: str, ids: DataFrame, flag: str, bits: int = BITS) -> DataFrame:
    """``df`` with a column ``flag``: true where column ``value`` is in the one column of ``ids``, and rarely elsewhere.

    Put it before a join with ``ids``; the join still decides.
    """
    def place(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(bits))

    word, held = unused(df, "word"), unused(df, "held")
    # at most bits / 64 rows, so this side is always small
    words = (ids.select(place(ids.columns[0]).alias("at")).groupBy(F.shiftright("at", 6).alias(word))
             .agg(F.expr("bit_or(shiftleft(1L, int(at % 64)))").alias(held)))
    return (df.withColumn(word, F.shiftright(place(value), 6)).join(F.broadcast(words), word, "left")
            .withColumn(flag, F.coalesce(F.getbit(held, (place(value) % 64).cast("int")) == 1, F.lit(False))).drop(word, held))
