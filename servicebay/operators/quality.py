"""Table-wide data-quality checks, re-aimed from per-row constraints.

The workshop database enforced its rules one row at a time on write. Here
each rule is a set job over a whole table (or a batch of incoming rows) that
returns its violations as ``(table_name, row_key, rule)`` rows:

* row-local rules (required values, declared text lengths, row rules) are
  evaluated together in a single scan per table and exploded into rows;
* uniqueness is a partial-aggregated count per key value followed by a semi
  join back to the rows, never a window over a possibly hot key;
* references are anti joins against the parent keys (catalogue parents are
  broadcast after a size check);
* the order-vehicle rule (an order's car must be its client's and active) is
  one join of orders with cars.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from servicebay.functions.expressions import fails, line_cost, too_long, usage_rows
from servicebay.functions.ranking import global_position
from servicebay.schema import CATALOGUES, DEFAULT_AS_OF, TABLES, TableSpec
from servicebay.sources.tables import Tables

VIOLATION_COLUMNS = ["table_name", "row_key", "rule"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _explode_codes(spec: TableSpec, df: DataFrame, codes: list[Column]) -> DataFrame | None:
    if not codes:
        return None
    return (df.select(F.col(spec.key).alias("row_key"), F.array_compact(F.array(*codes)).alias("_codes"))
            .where(F.size("_codes") > 0)
            .select(F.lit(spec.name).alias("table_name"), "row_key", F.explode("_codes").alias("rule")))


def null_codes(spec: TableSpec) -> list[Column]:
    """``<col>_null`` codes for the table's required columns."""
    return [F.when(F.col(c).isNull(), F.lit(f"{c}_null")) for c in spec.required]


def length_codes(spec: TableSpec) -> list[Column]:
    """``<col>_too_long`` codes for the table's declared text lengths."""
    return [F.when(too_long(c, n), F.lit(f"{c}_too_long")) for c, n in spec.lengths.items()]


def rule_codes(spec: TableSpec, as_of: dt.datetime) -> list[Column]:
    """Codes of the table's row rules that fail (only FALSE fails)."""
    return [F.when(fails(r.condition(as_of)), F.lit(r.name)) for r in spec.rules]


def row_violations(t: Tables, kinds=("null", "length", "rule"), as_of: dt.datetime = DEFAULT_AS_OF,
                   tables=None) -> DataFrame:
    """Row-local violations of the chosen kinds, one scan per table, exact copies once."""
    frames = []
    for name in tables or TABLES:
        spec = TABLES[name]
        codes: list[Column] = []
        if "null" in kinds:
            codes += null_codes(spec)
        if "length" in kinds:
            codes += length_codes(spec)
        if "rule" in kinds:
            codes += rule_codes(spec, as_of)
        frame = _explode_codes(spec, t.get(name), codes)
        if frame is not None:
            frames.append(frame)
    return _union(frames).distinct()


def check_not_null(t: Tables) -> DataFrame:
    """Every NULL in a required column: rule ``<column>_null``."""
    return row_violations(t, kinds=("null",))


def check_rules(t: Tables, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every row breaking one of the ten declared row rules; NULL passes."""
    return row_violations(t, kinds=("rule",), as_of=as_of)


def check_lengths(t: Tables, tables=None) -> DataFrame:
    """Every text longer than its declared limit (trailing spaces not counted)."""
    return row_violations(t, kinds=("length",), tables=tables)


def key_value(key_cols: tuple[str, ...]) -> Column:
    """One exact, comparable value for a (possibly composite) key."""
    if len(key_cols) == 1:
        return F.col(key_cols[0]).cast("string")
    return F.to_json(F.struct(*key_cols))


def check_unique(t: Tables, tables=None) -> DataFrame:
    """Every row sharing a primary or unique key value with another row.

    For primary keys a count per key is the answer. The other keys of a table
    are emitted by one scan, and those of all tables are counted together.
    """
    found, stacked = [], []
    for name in tables or TABLES:
        spec = TABLES[name]
        primary, *others = spec.unique
        df = t.get(name)
        found.append(df.where(F.col(spec.key).isNotNull()).groupBy(spec.key).agg(F.count(F.lit(1)).alias("_n"))
                     .where("_n >= 2").select(F.lit(name).alias("table_name"), F.col(spec.key).alias("row_key"),
                                              F.lit("_".join(primary) + "_unique").alias("rule")))
        if others:
            values = []
            for key_cols in others:
                present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key_cols])
                values.append(F.struct(F.lit("_".join(key_cols) + "_unique").alias("rule"),
                                       F.when(present, key_value(key_cols)).alias("_value")))
            stacked.append(df.select(F.lit(name).alias("table_name"), F.col(spec.key).alias("row_key"),
                                     F.inline(F.array(*values))).where(F.col("_value").isNotNull()))
    if stacked:
        keys = ["table_name", "rule", "_value"]
        rows = _union(stacked)
        shared = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where("_n >= 2").drop("_n")
        found.append(rows.join(shared, keys, "left_semi").select(*VIOLATION_COLUMNS).distinct())
    return _union([f.select(*VIOLATION_COLUMNS) for f in found])


def _parent_keys(t: Tables, parent: str, parent_key: str) -> DataFrame:
    if parent in CATALOGUES:
        return t.small(parent).select(parent_key)
    return t.get(parent).select(parent_key)


def check_foreign_keys(t: Tables, tables=None) -> DataFrame:
    """Every non-NULL reference that matches no parent key: rule ``<column>_fk``."""
    frames = []
    for name in tables or TABLES:
        spec = TABLES[name]
        for ref in spec.references:
            child = t.get(name).select(spec.key, ref.column).where(F.col(ref.column).isNotNull())
            parent = _parent_keys(t, ref.parent, ref.parent_key).withColumnRenamed(ref.parent_key, ref.column)
            if ref.parent not in CATALOGUES:
                parent = t.dealt(parent, ref.column, name)
            frames.append(child.join(parent, ref.column, "left_anti").select(
                F.lit(name).alias("table_name"), F.col(spec.key).alias("row_key"),
                F.lit(f"{ref.column}_fk").alias("rule")))
    return _union(frames).distinct()


def vehicle_problem(order_client: Column, car_found: Column, car_client: Column, car_active: Column) -> Column:
    """Why an order fails 'its car exists, is its client's and is active'; NULL when it passes."""
    return (F.when(~car_found, F.lit("car_unknown"))
            .when(order_client.isNull() | car_client.isNull() | (order_client != car_client), F.lit("car_not_owned"))
            .when(~F.coalesce(car_active, F.lit(False)), F.lit("car_inactive")))


def check_order_vehicle(t: Tables, orders: DataFrame | None = None) -> DataFrame:
    """Orders whose car is unknown, belongs to another client, or is not active."""
    orders = t.service_order if orders is None else orders
    cars = t.car.select("car_id", F.col("client_id").alias("_car_client"), F.col("is_active").alias("_car_active"),
                        F.lit(True).alias("_car_found"))
    joined = orders.select("order_id", "client_id", "car_id", "status").join(cars, "car_id", "left")
    problem = vehicle_problem(F.col("client_id"), F.coalesce(F.col("_car_found"), F.lit(False)),
                              F.col("_car_client"), F.col("_car_active"))
    return (joined.withColumn("problem", problem).where(F.col("problem").isNotNull())
            .select("order_id", "client_id", "car_id", "status", "problem"))


CAR_TEXT_LIMITS = {"brand": 50, "model": 50, "color": 30, "license_plate": 15}


def conform_text(c: str, limit: int) -> tuple[Column, Column]:
    """(conformed value, violation code or NULL) for one declared text length."""
    v = F.col(c)
    over = F.char_length(v) > limit
    spaces_only = F.char_length(F.rtrim(v)) <= limit
    value = F.when(over & spaces_only, F.substring(v, 1, limit)).otherwise(v)
    code = F.when(over & ~spaces_only, F.lit(f"{c}_too_long"))
    return value, code


def conform_types(requests: DataFrame, limits: dict | None = None) -> DataFrame:
    """Fit car registration values to the car table's text lengths.

    A value within its limit is kept; a longer one whose excess is only
    spaces is cut to the limit; anything else stays and is flagged.
    """
    limits = limits or CAR_TEXT_LIMITS
    values, codes = {}, []
    for c, n in limits.items():
        values[c], code = conform_text(c, n)
        codes.append(code)
    return requests.select(
        "request_seq",
        values["brand"].alias("brand"), values["model"].alias("model"), "year",
        values["color"].alias("color"), values["license_plate"].alias("license_plate"),
        F.array_compact(F.array(*codes)).alias("violations"))


def assign_keys(df: DataFrame, order_col: str, start: Column | int, key_name: str) -> DataFrame:
    """Number rows start+1, start+2, ... by ascending ``order_col`` (unique), in parallel.

    The numbering is each row's exact position in the sort order
    (``global_position``): rows are range-sorted on sampled boundaries, so a
    dense run of values is spread over many tasks, and the result depends
    only on the values, never on how the data is split or stored.
    """
    start_col = F.lit(start) if isinstance(start, int) else start
    positioned = global_position(df, [F.asc(order_col)], "_position")
    return positioned.withColumn(key_name, (start_col + F.col("_position")).cast("long")).drop("_position")


def max_key(df: DataFrame, key: str) -> int:
    """Largest existing key, 0 for an empty table (one small aggregate)."""
    v = df.agg(F.max(key)).first()[0]
    return int(v) if v is not None else 0


def usage_cost(t: Tables) -> DataFrame:
    """Each distinct usage row with cost = quantity x current unit price, as decimal(10,2)."""
    prices = t.small("material").select("material_id", "price_per_unit")
    return (usage_rows(t.material_usage, "order_id", "material_id", "quantity_used").join(prices, "material_id", "left")
            .select("usage_id", "order_id", "material_id", "quantity_used",
                    line_cost().try_cast(T.DecimalType(10, 2)).alias("cost")))


def data_quality_report(t: Tables, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every violation in the nine business tables, one row per (table, row, rule)."""
    vehicle = check_order_vehicle(t).select(
        F.lit("service_order").alias("table_name"), F.col("order_id").alias("row_key"),
        F.lit("order_vehicle_invalid").alias("rule"))
    return _union([
        row_violations(t, kinds=("null", "length", "rule"), as_of=as_of),
        check_unique(t), check_foreign_keys(t), vehicle,
    ]).distinct()


def data_quality_summary(t: Tables, report: DataFrame | None = None,
                         as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Violating rows per (table, rule) beside the table's distinct row count."""
    report = data_quality_report(t, as_of) if report is None else report
    counts = report.groupBy("table_name", "rule").agg(F.count_distinct("row_key").alias("violating_rows"))
    sizes = _union([
        (usage_rows(t.get(n)) if n == "material_usage" else t.get(n))
        .agg(F.count(F.lit(1)).alias("table_rows")).select(F.lit(n).alias("table_name"), "table_rows")
        for n in TABLES
    ])
    return counts.join(F.broadcast(sizes), "table_name").select(
        "table_name", "rule", "violating_rows", "table_rows")


def write_violations(report: DataFrame, out_dir: str) -> str:
    """Write the violations under ``out_dir/violations``, partitioned by table_name.

    A rerun into the same folder replaces that table; nothing else under
    ``out_dir`` is touched. Returns the table's folder.
    """
    path = os.path.join(out_dir, "violations")
    report.write.mode("overwrite").partitionBy("table_name").parquet(path)
    return path


# ---------------------------------------------------------------------------
# DuckDB statements stating the same results, for the test suite.

CHECK_NOT_NULL_SQL = " UNION ".join(
    f"SELECT '{n}' AS table_name, {s.key} AS row_key, '{c}_null' AS rule FROM {n} WHERE {c} IS NULL"
    for n, s in TABLES.items() for c in s.required)

_RULE_SQL = {
    ("client", "valid_discount"): "NOT (discount_percent BETWEEN 0 AND 50)",
    ("car", "valid_year"): "NOT (year BETWEEN 1990 AND 2028)",
    ("employee", "positive_salary"): "NOT (salary > 0)",
    ("service", "positive_price"): "NOT (price > 0)",
    ("service_order", "valid_status"): "NOT (status IN ('pending','in_progress','completed','cancelled'))",
    ("material", "positive_price"): "NOT (price_per_unit > 0)",
    ("material", "positive_stock"): "NOT (stock_quantity >= 0)",
    ("order_service", "positive_quantity"): "NOT (quantity > 0)",
    ("order_service", "positive_actual_price"): "NOT (actual_price > 0)",
    ("material_usage", "positive_quantity_used"): "NOT (quantity_used > 0)",
}

CHECK_RULES_SQL = " UNION ".join(
    f"SELECT '{n}' AS table_name, {TABLES[n].key} AS row_key, '{r}' AS rule FROM {n} WHERE {cond}"
    for (n, r), cond in _RULE_SQL.items())

CHECK_UNIQUE_SQL = " UNION ".join(
    f"SELECT '{n}' AS table_name, {s.key} AS row_key, '{'_'.join(k)}_unique' AS rule FROM "
    f"(SELECT {s.key}, COUNT(*) OVER (PARTITION BY {', '.join(k)}) AS c FROM {n} "
    f"WHERE {' AND '.join(x + ' IS NOT NULL' for x in k)}) WHERE c > 1"
    for n, s in TABLES.items() for k in s.unique)

CHECK_FOREIGN_KEYS_SQL = " UNION ".join(
    f"SELECT '{n}' AS table_name, {s.key} AS row_key, '{r.column}_fk' AS rule FROM {n} x "
    f"WHERE {r.column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {r.parent} p WHERE p.{r.parent_key} = x.{r.column})"
    for n, s in TABLES.items() for r in s.references)

CHECK_ORDER_VEHICLE_SQL = """
SELECT o.order_id, o.client_id, o.car_id, o.status,
       CASE WHEN c.car_id IS NULL THEN 'car_unknown'
            WHEN o.client_id IS NULL OR c.client_id IS NULL OR o.client_id <> c.client_id THEN 'car_not_owned'
            ELSE 'car_inactive' END AS problem
FROM service_order o LEFT JOIN car c ON o.car_id = c.car_id
WHERE NOT EXISTS (SELECT 1 FROM car k WHERE k.car_id = o.car_id AND k.client_id = o.client_id AND k.is_active)
"""

CONFORM_TYPES_SQL = """
SELECT request_seq,
  CASE WHEN length(brand) > 50 AND length(rtrim(brand, ' ')) <= 50 THEN left(brand, 50) ELSE brand END AS brand,
  CASE WHEN length(model) > 50 AND length(rtrim(model, ' ')) <= 50 THEN left(model, 50) ELSE model END AS model,
  year,
  CASE WHEN length(color) > 30 AND length(rtrim(color, ' ')) <= 30 THEN left(color, 30) ELSE color END AS color,
  CASE WHEN length(license_plate) > 15 AND length(rtrim(license_plate, ' ')) <= 15 THEN left(license_plate, 15)
       ELSE license_plate END AS license_plate,
  list_filter([CASE WHEN length(rtrim(brand, ' ')) > 50 THEN 'brand_too_long' END,
               CASE WHEN length(rtrim(model, ' ')) > 50 THEN 'model_too_long' END,
               CASE WHEN length(rtrim(color, ' ')) > 30 THEN 'color_too_long' END,
               CASE WHEN length(rtrim(license_plate, ' ')) > 15 THEN 'license_plate_too_long' END],
              lambda x: x IS NOT NULL) AS violations
FROM car_request
"""

ASSIGN_KEYS_SQL = """
SELECT request_seq, (SELECT COALESCE(MAX(car_id), 0) FROM car) + ROW_NUMBER() OVER (ORDER BY request_seq) AS car_id
FROM car_request
"""

USAGE_COST_SQL = """
SELECT u.usage_id, u.order_id, u.material_id, u.quantity_used,
       TRY_CAST(ROUND(u.quantity_used * m.price_per_unit, 2) AS DECIMAL(10,2)) AS cost
FROM (SELECT DISTINCT * FROM material_usage) u LEFT JOIN material m ON u.material_id = m.material_id
"""

_LENGTH_SQL = " UNION ".join(
    f"SELECT '{n}' AS table_name, {s.key} AS row_key, '{c}_too_long' AS rule FROM {n} "
    f"WHERE length(rtrim({c}, ' ')) > {lim}"
    for n, s in TABLES.items() for c, lim in s.lengths.items())

DATA_QUALITY_REPORT_SQL = " UNION ".join([
    CHECK_NOT_NULL_SQL, CHECK_RULES_SQL, CHECK_UNIQUE_SQL, CHECK_FOREIGN_KEYS_SQL, _LENGTH_SQL,
    "SELECT 'service_order' AS table_name, order_id AS row_key, 'order_vehicle_invalid' AS rule "
    "FROM (" + CHECK_ORDER_VEHICLE_SQL + ")",
])

DATA_QUALITY_SUMMARY_SQL = f"""
WITH r AS ({DATA_QUALITY_REPORT_SQL}),
sizes AS ({" UNION ALL ".join(f"SELECT '{n}' AS table_name, COUNT(*) AS table_rows FROM (SELECT DISTINCT * FROM {n})"
                              for n in TABLES)})
SELECT r.table_name, r.rule, COUNT(DISTINCT r.row_key) AS violating_rows, s.table_rows
FROM r JOIN sizes s USING (table_name) GROUP BY r.table_name, r.rule, s.table_rows
"""
