"""Copies of the business tables in which nobody can be recognised.

Every personal value is replaced by a keyed digest of it, so equal values stay equal, within
a column and between tables that share it, and joins, counts and exact duplicates come out
as before. Without the secret a replacement cannot be traced to its value, nor tried out.
"""

from __future__ import annotations

import hashlib
import hmac
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from servicebay.schema import TABLES
from servicebay.sources.tables import Tables

PERSONAL = {"client": ["full_name", "phone", "email"], "employee": ["full_name", "phone", "email"], "car": ["license_plate"]}
# Digests in base 64 have 6 bits a character; 43 characters hold all 256.
DIGEST_LENGTH = 43


def _replacement(table: str, column: str, secret: str, attempt: int) -> Column:
    # the query plan shows a key derived from the secret, never the secret itself
    key = hmac.new(secret.encode(), f"{column} {attempt}".encode(), hashlib.sha256).hexdigest()
    digest = F.base64(F.unhex(F.sha2(F.concat(F.lit(key), F.col(column)), 256)))
    return F.substring(digest, 1, min(DIGEST_LENGTH, TABLES[table].lengths[column]))


def _stored_already(t: Tables, table: str, column: str, secret: str, attempt: int) -> bool:
    """Whether any replacement equals a stored value of its column."""
    stored = t.get(table).select(column)
    new = stored.select(_replacement(table, column, secret, attempt).alias(column))
    return not new.join(stored, column, "left_semi").isEmpty()


def pseudonymised(t: Tables, secret: str) -> Tables:
    """The nine tables with personal values replaced; NULLs, all other columns and the number of rows stay.

    No replacement equals a value stored in its column: should one do so, all are drawn anew, for every table that
    has the column.
    """
    columns = {column for names in PERSONAL.values() for column in names}
    attempts = {column: next(k for k in count() if not any(
        _stored_already(t, table, column, secret, k) for table, names in PERSONAL.items() if column in names)) for column in columns}
    return t.with_tables(**{table: t.get(table).withColumns(
        {column: _replacement(table, column, secret, attempts[column]) for column in names}) for table, names in PERSONAL.items()})


def replacements(copy: Tables) -> DataFrame:
    """table_name, row_key, column_name and replacement of every personal value in a pseudonymised copy."""
    frames = [copy.get(table).select(
        F.lit(table).alias("table_name"), F.col(TABLES[table].key).alias("row_key"),
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("replacement")) for c in names])))
        for table, names in PERSONAL.items()]
    return reduce(DataFrame.unionByName, frames).where(F.col("replacement").isNotNull())
