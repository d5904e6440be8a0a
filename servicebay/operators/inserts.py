"""Validated bulk inserts: the set-at-a-time form of ``INSERT ... VALUES``.

A batch of new rows (any subset of a table's non-key columns plus a unique
``request_seq`` for call order) is completed with the declared defaults for
the columns it omits, conformed to the declared types and text lengths,
checked against the table's rules, references and unique keys (both against
the existing table and within the batch, where the earliest otherwise valid
request keeps a value), and the accepted rows are numbered after the largest
existing key in call order.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from servicebay.functions.expressions import fails, ts_literal
from servicebay.operators.changes import Change
from servicebay.operators.quality import assign_keys, key_value, max_key, vehicle_problem
from servicebay.schema import DEFAULT_AS_OF, TABLES
from servicebay.sources.tables import Tables
from servicebay.workspace import cut_lineage


def _now(as_of: dt.datetime | Column) -> Column:
    if isinstance(as_of, Column):
        return as_of.cast(T.TimestampNTZType())
    return ts_literal(as_of)


def _today(as_of: dt.datetime | Column) -> Column:
    return F.to_date(_now(as_of))


# The declared column defaults; CURRENT_DATE and CURRENT_TIMESTAMP read the job's ``as_of``.
DEFAULTS = {
    "client": {"registration_date": _today, "is_regular": lambda a: F.lit(False),
               "discount_percent": lambda a: F.lit(0)},
    "car": {"is_active": lambda a: F.lit(True), "created_at": _now},
    "employee": {"hire_date": _today, "is_active": lambda a: F.lit(True)},
    "service": {"is_active": lambda a: F.lit(True)},
    "service_order": {"order_date": _now, "status": lambda a: F.lit("pending"),
                      "total_amount": lambda a: F.lit(0)},
    "material": {"stock_quantity": lambda a: F.lit(0), "is_active": lambda a: F.lit(True)},
    "order_service": {"quantity": lambda a: F.lit(1)},
    "material_usage": {"usage_date": _now},
    "service_material": {"is_required": lambda a: F.lit(True)},
}


def apply_defaults(rows: DataFrame, table: str, as_of: dt.datetime | Column = DEFAULT_AS_OF) -> DataFrame:
    """Add every omitted non-key column: its declared default, or NULL when it has none.

    A column that is present keeps its values, so an explicit NULL stays NULL.
    ``as_of`` stands for the clock: a fixed time, or a column such as the
    time each request was made.
    """
    spec = TABLES[table]
    out = rows
    for field in spec.schema.fields[1:]:
        if field.name not in rows.columns:
            default = DEFAULTS.get(table, {}).get(field.name)
            value = default(as_of) if default else F.lit(None)
            out = out.withColumn(field.name, value.cast(field.dataType))
    return out


def fill_defaults(order_requests: DataFrame) -> DataFrame:
    """Order rows from opening requests: omitted columns take their declared defaults.

    The time of the call stands in for the clock, so order_date is the
    request's requested_at; an explicit NULL (e.g. employee_id) stays NULL.
    """
    opened = order_requests.where(F.col("action") == "open").select(
        "request_seq", "client_id", "car_id", "employee_id", "requested_at")
    return apply_defaults(opened, "service_order", F.col("requested_at")).drop("requested_at")


FILL_DEFAULTS_SQL = """
SELECT request_seq, client_id, car_id, employee_id, requested_at AS order_date, 'pending' AS status,
       CAST(0 AS DECIMAL(12,2)) AS total_amount
FROM order_request WHERE action = 'open'
"""


def conform_row_types(rows: DataFrame, table: str) -> tuple[DataFrame, list[Column]]:
    """Cast every non-key column to its declared type.

    Returns the conformed rows and violation codes: ``<col>_type`` when a
    non-NULL value cannot be represented (bad text, decimal overflow), and
    ``<col>_too_long`` for text over its declared length; an excess made only
    of spaces is cut instead. Decimals are rounded to their declared scale.
    """
    spec = TABLES[table]
    out = rows
    codes: list[Column] = []
    for field in spec.schema.fields[1:]:
        c = field.name
        cast = F.col(c).try_cast(field.dataType)
        out = out.withColumn(f"_bad_{c}", F.col(c).isNotNull() & cast.isNull()).withColumn(c, cast)
        codes.append(F.when(F.col(f"_bad_{c}"), F.lit(f"{c}_type")))
        if c in spec.lengths:
            n = spec.lengths[c]
            over = F.char_length(F.col(c)) > n
            spaces_only = F.char_length(F.rtrim(F.col(c))) <= n
            out = out.withColumn(f"_long_{c}", over & ~spaces_only).withColumn(
                c, F.when(over & spaces_only, F.substring(F.col(c), 1, n)).otherwise(F.col(c)))
            codes.append(F.when(F.col(f"_long_{c}"), F.lit(f"{c}_too_long")))
    return out, codes


def unique_values(rows: DataFrame, table: str, id_col: str) -> DataFrame:
    """(``id_col``, rule, value) of every non-NULL unique value that ``rows`` hold, the primary key aside."""
    values = [F.struct(F.lit("_".join(cols) + "_unique").alias("rule"),
                       F.when(reduce(and_, [F.col(c).isNotNull() for c in cols]), key_value(cols)).alias("value"))
              for cols in TABLES[table].unique[1:]]
    return rows.select(id_col, F.inline(F.array(*values))).where(F.col("value").isNotNull())


def first_come(claims: DataFrame) -> DataFrame:
    """The requests that get all of their values when every value goes to its first accepted claimant.

    ``claims`` holds (request_seq, rule, value). Each pass accepts the requests
    that come first for all of their values and refuses those that share a
    value with them. Most logs are settled in one pass; a further one is needed
    only where a refused request had stood before others.
    """
    left = cut_lineage(claims)
    accepted = left.select("request_seq").limit(0)
    while not left.isEmpty():
        first = left.groupBy("rule", "value").agg(F.min("request_seq").alias("first"))
        winners = cut_lineage(left.join(first, ["rule", "value"]).groupBy("request_seq")
                              .agg(F.bool_and(F.col("first") == F.col("request_seq")).alias("wins"))
                              .where("wins").select("request_seq"))
        taken = left.join(winners, "request_seq", "left_semi").select("rule", "value").distinct()
        settled = left.join(taken, ["rule", "value"], "left_semi").select("request_seq").distinct()
        left = cut_lineage(left.join(settled, "request_seq", "left_anti"))
        accepted = accepted.unionByName(winners)
    return accepted


def append_rows(t: Tables, table: str, rows: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> Change:
    """Insert a batch of new rows into ``table``: verdicts per request and the grown table.

    The existing table and its parents are narrowed to the batch's values
    before anything is compared, so a small batch never shuffles them whole.
    """
    spec = TABLES[table]
    key = spec.key
    given = apply_defaults(rows, table, as_of)
    df, codes = conform_row_types(given, table)
    codes += [F.when(F.col(c).isNull(), F.lit(f"{c}_null")) for c in spec.required]
    codes += [F.when(fails(r.condition(as_of)), F.lit(r.name)) for r in spec.rules]
    for ref in spec.references:
        flag = f"_has_{ref.column}"
        parent = (t.get(ref.parent).select(F.col(ref.parent_key).alias(ref.column))
                  .join(given.select(F.col(ref.column).try_cast("long").alias(ref.column)).distinct(), ref.column)
                  .distinct().withColumn(flag, F.lit(True)))
        df = df.join(parent, ref.column, "left")
        codes.append(F.when(F.col(ref.column).isNotNull() & F.col(flag).isNull(), F.lit(f"{ref.column}_fk")))
    if table == "service_order":
        cars = t.car.select("car_id", F.col("client_id").alias("_owner"), F.col("is_active").alias("_active"),
                            F.lit(True).alias("_found"))
        df = df.join(cars, "car_id", "left")
        bad = vehicle_problem(F.col("client_id"), F.coalesce(F.col("_found"), F.lit(False)),
                              F.col("_owner"), F.col("_active"))
        codes.insert(0, F.when(bad.isNotNull(), F.lit("order_vehicle_invalid")))
    judged = cut_lineage(df.withColumn("reasons", F.array_compact(F.array(*codes))))

    if spec.unique[1:]:
        claims = unique_values(judged, table, "request_seq")
        held = (unique_values(t.get(table), table, key).select("rule", "value")
                .join(claims.select("rule", "value").distinct(), ["rule", "value"]).distinct())
        held = cut_lineage(held)
        refused = claims.join(held, ["rule", "value"], "left_semi").select("request_seq").distinct()
        open_claims = (unique_values(judged.where(F.size("reasons") == 0), table, "request_seq")
                       .join(refused, "request_seq", "left_anti"))
        holders = held.withColumn("since", F.lit(None).cast("long")).unionByName(
            claims.join(first_come(open_claims), "request_seq", "left_semi").withColumnRenamed("request_seq", "since"))
        taken = (claims.join(holders, ["rule", "value"]).where("since IS NULL OR since < request_seq")
                 .groupBy("request_seq").agg(F.collect_set("rule").alias("_taken")))
        in_order = F.array(*[F.lit("_".join(cols) + "_unique") for cols in spec.unique[1:]])
        judged = judged.join(taken, "request_seq", "left").withColumn("reasons", F.concat(
            "reasons", F.coalesce(F.array_intersect(in_order, "_taken"), F.array().cast("array<string>"))))
    judged = cut_lineage(judged.withColumn("accepted", F.size("reasons") == 0))
    keyed = assign_keys(judged.where("accepted").select("request_seq"), "request_seq",
                        max_key(t.get(table), key), key)
    out = judged.join(keyed, "request_seq", "left")
    verdicts = out.select("request_seq", "accepted", "reasons", key)
    new_rows = out.where("accepted").select(*spec.columns)
    return Change(verdicts, {table: t.get(table).unionByName(new_rows), f"new_{table}": new_rows})


def register_clients(t: Tables, requests: DataFrame | None = None) -> Change:
    """Insert the clients of the registration log; each verdict names the first check that failed.

    The day of the request is the registration date. Reasons: value_too_long,
    required_missing, valid_discount, phone_unique, email_unique.
    """
    requests = t.client_request if requests is None else requests
    rows = apply_defaults(requests, "client", F.col("requested_at"))
    change = append_rows(t, "client", rows)
    first = F.get("reasons", F.lit(0))
    reason = (F.when(first.endswith("_too_long"), "value_too_long").when(first.endswith("_null"), "required_missing")
              .otherwise(first))
    dates = change.tables["new_client"].select("client_id", "registration_date")
    verdicts = (change.verdicts.join(dates, "client_id", "left")
                .select("request_seq", "accepted", reason.alias("reason"), "client_id", "registration_date"))
    return Change(verdicts, change.tables)
