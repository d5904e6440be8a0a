"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from servicebay.schema import ORDER_STATUSES

MONEY = T.DecimalType(38, 2)

# Latin capitals that look like Cyrillic ones on Russian plates, and their Cyrillic twins,
# position by position: A B E K M H O P C T Y X -> А В Е К М Н О Р С Т У Х.
PLATE_LATIN_LOOKALIKES = "ABEKMHOPCTYX"
PLATE_CYRILLIC_LETTERS = "АВЕКМНОРСТУХ"


def col(c: str | Column) -> Column:
    """A column from a name, or the column itself."""
    return F.col(c) if isinstance(c, str) else c


def text_length(c: str | Column) -> Column:
    """Length in code points with trailing spaces not counted."""
    return F.char_length(F.rtrim(col(c)))


def too_long(c: str | Column, limit: int) -> Column:
    """TRUE when a non-NULL text is longer than ``limit`` (trailing spaces free)."""
    return col(c).isNotNull() & (text_length(c) > F.lit(limit))


def fails(rule: Column) -> Column:
    """A declared rule fails only when it is FALSE; NULL passes."""
    return ~F.coalesce(rule, F.lit(True))


def is_valid_status(c: str | Column = "status") -> Column:
    """TRUE for exactly one of the four order states (case and spaces matter); NULL stays NULL."""
    return col(c).isin(ORDER_STATUSES)


def is_completed(c: str | Column = "status") -> Column:
    """Exactly 'completed': case and spaces matter."""
    return col(c) == F.lit("completed")


def money_sum(c: str | Column) -> Column:
    """SUM of a decimal column as decimal(38,2); NULL when every value is NULL."""
    return F.sum(col(c)).cast(MONEY)


def money_sum_or_zero(c: str | Column) -> Column:
    """SUM of a decimal column as decimal(38,2), 0.00 when there is nothing to add."""
    return F.coalesce(money_sum(c), F.lit(0).cast(MONEY))


def line_cost(quantity: str | Column = "quantity_used", price: str | Column = "price_per_unit") -> Column:
    """quantity x unit price rounded to cents, halves away from zero (decimal HALF_UP)."""
    return F.round(col(quantity) * col(price), 2)


def sorted_distinct_join(c: str | Column, sep: str = ", ") -> Column:
    """Aggregate: distinct non-NULL values in code-point order joined by ``sep``; NULL when none."""
    values = F.array_sort(F.collect_set(col(c)))
    return F.when(F.size(values) > 0, F.array_join(values, sep))


def exact_mean_tenths(total: Column, n: Column) -> Column:
    """Mean total/n rounded to one decimal, halves away from zero, without a double.

    Uses integer arithmetic on tenths so no intermediate rounding can move a
    value across a half: sign(t) * ((20|t| + n) div 2n) / 10.
    """
    tenths = F.signum(total).cast("long") * floor_div(F.abs(total) * 20 + n, n * 2)
    return F.when(n > 0, (tenths.cast(T.DecimalType(20, 0)) / F.lit(10)).cast(T.DecimalType(10, 1)))


def floor_div(a: Column, b: Column) -> Column:
    """Exact floor(a / b) for longs with b > 0: a double estimate corrected by its remainder."""
    a = a.cast("long")
    b = b.cast("long")
    q = F.floor(a / b).cast("long")
    r = a - q * b
    return F.when(r < 0, q - 1).when(r >= b, q + 1).otherwise(q)


def normalized_phone(c: str | Column = "phone") -> Column:
    """Digits only; an 11-digit number starting with 8 is rewritten to start with 7.

    NULL when the phone is NULL or has no digits.
    """
    digits = F.regexp_replace(col(c), r"[^0-9]", "")
    fixed = F.when((F.length(digits) == 11) & digits.startswith("8"),
                   F.concat(F.lit("7"), F.substring(digits, 2, 10))).otherwise(digits)
    return F.when(F.length(digits) > 0, fixed)


def normalized_plate(c: str | Column = "license_plate") -> Column:
    """Upper case, no white space, Latin look-alike letters replaced by Cyrillic ones."""
    squeezed = F.regexp_replace(F.upper(col(c)), r"(?U)\s+", "")
    return F.translate(squeezed, PLATE_LATIN_LOOKALIKES, PLATE_CYRILLIC_LETTERS)


def normalized_email(c: str | Column = "email") -> Column:
    """Surrounding white space (any kind) removed, lower case."""
    return F.lower(F.regexp_replace(col(c), r"(?U)^\s+|\s+$", ""))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact copies once (re-delivered usage rows)."""
    return df.distinct()


def usage_rows(usages: DataFrame, *cols: str) -> DataFrame:
    """Distinct usage rows projected to ``usage_id`` plus ``cols``.

    Re-delivered usage rows are exact copies that share their usage_id, so
    deduplicating a projection that keeps usage_id equals deduplicating whole
    rows, while the scan reads only the columns a job needs.
    """
    keep = ["usage_id"] + [c for c in cols if c != "usage_id"]
    return usages.select(*keep).distinct()


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end``, rounded down (negative when end < start)."""
    return F.floor(micros_between(start, end) / F.lit(86_400_000_000)).cast("long")


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (truncated toward zero)."""
    return (micros_between(start, end) / F.lit(1_000_000)).cast("long")


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end``; wall-clock arithmetic, no time zone involved."""
    return F.timestamp_diff("MICROSECOND", start, end)


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast(T.TimestampNTZType())


def as_utc_instant(c: Column) -> Column:
    """A wall-clock time without zone read as that instant in UTC, whatever the session zone."""
    return F.timestamp_micros(micros_between(_epoch(), c))


def as_wall_clock(c: Column) -> Column:
    """An instant back as its UTC wall-clock time without zone (inverse of ``as_utc_instant``)."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), _epoch())


def ts_literal(value) -> Column:
    """A timestamp without time zone literal.

    Built from its text so that neither the Python process's zone nor the
    session zone can shift it.
    """
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast(T.TimestampNTZType())
