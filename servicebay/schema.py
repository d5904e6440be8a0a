"""Declared shape of the workshop database.

Nine business tables in third normal form plus three request logs. Each
business table carries the metadata that the checks, ingest jobs and cascades
are driven by: required columns, declared text lengths, row rules, unique keys
and references. Nothing here touches data; it is plain Python consumed by the
operators.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
BOOL = T.BooleanType()
DATE = T.DateType()
TS = T.TimestampNTZType()


def dec(p: int, s: int) -> T.DecimalType:
    """A decimal type of precision ``p`` and scale ``s``."""
    return T.DecimalType(p, s)


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


# The four order states; anything else (case or spacing variants included) is invalid.
ORDER_STATUSES = ["pending", "in_progress", "completed", "cancelled"]
# Statuses that keep an order open and block retiring its car.
OPEN_STATUSES = ["pending", "in_progress"]

# "Now" for rules that depend on the clock (valid_year); every job takes it as a parameter.
DEFAULT_AS_OF = dt.datetime(2027, 1, 1, 0, 0, 0)


@dataclass(frozen=True)
class Rule:
    """A row rule that fails only when its condition is FALSE (NULL passes)."""

    name: str
    condition: object  # callable(as_of: datetime) -> Column


@dataclass(frozen=True)
class Reference:
    column: str
    parent: str
    parent_key: str
    on_delete: str = "cascade"  # or "set_null"


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    required: tuple[str, ...] = ()
    lengths: dict = field(default_factory=dict)
    rules: tuple[Rule, ...] = ()
    unique: tuple[tuple[str, ...], ...] = ()
    references: tuple[Reference, ...] = ()

    @property
    def key(self) -> str:
        return self.schema.fieldNames()[0]

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


def _between(c: str, lo, hi) -> object:
    return lambda as_of: F.col(c).between(F.lit(lo), F.lit(hi))


def _year_rule(as_of: dt.datetime) -> Column:
    return F.col("year").between(F.lit(1990), F.lit(as_of.year + 1))


TABLES: dict[str, TableSpec] = {}


def _add(spec: TableSpec) -> None:
    TABLES[spec.name] = spec


_add(TableSpec(
    "client",
    _struct(("client_id", LONG), ("full_name", STR), ("phone", STR), ("email", STR),
            ("registration_date", DATE), ("is_regular", BOOL), ("discount_percent", dec(5, 2))),
    required=("full_name", "phone"),
    lengths={"full_name": 100, "phone": 20, "email": 100},
    rules=(Rule("valid_discount", _between("discount_percent", 0, 50)),),
    unique=(("client_id",), ("phone",), ("email",)),
))

_add(TableSpec(
    "car",
    _struct(("car_id", LONG), ("client_id", LONG), ("brand", STR), ("model", STR), ("year", INT),
            ("color", STR), ("license_plate", STR), ("is_active", BOOL), ("created_at", TS)),
    required=("client_id", "brand", "model", "year", "license_plate"),
    lengths={"brand": 50, "model": 50, "color": 30, "license_plate": 15},
    rules=(Rule("valid_year", _year_rule),),
    unique=(("car_id",), ("license_plate",)),
    references=(Reference("client_id", "client", "client_id"),),
))

_add(TableSpec(
    "employee",
    _struct(("employee_id", LONG), ("full_name", STR), ("position", STR), ("phone", STR),
            ("email", STR), ("hire_date", DATE), ("salary", dec(10, 2)), ("is_active", BOOL)),
    required=("full_name", "position", "phone", "salary"),
    lengths={"full_name": 100, "position": 50, "phone": 20, "email": 100},
    rules=(Rule("positive_salary", lambda as_of: F.col("salary") > 0),),
    unique=(("employee_id",), ("phone",), ("email",)),
))

_add(TableSpec(
    "service",
    _struct(("service_id", LONG), ("service_name", STR), ("price", dec(10, 2)), ("is_active", BOOL)),
    required=("service_name", "price"),
    lengths={"service_name": 100},
    rules=(Rule("positive_price", lambda as_of: F.col("price") > 0),),
    unique=(("service_id",), ("service_name",)),
))

_add(TableSpec(
    "service_order",
    _struct(("order_id", LONG), ("client_id", LONG), ("car_id", LONG), ("employee_id", LONG),
            ("order_date", TS), ("status", STR), ("total_amount", dec(12, 2))),
    required=("client_id", "car_id"),
    lengths={"status": 20},
    rules=(Rule("valid_status", lambda as_of: F.col("status").isin(ORDER_STATUSES)),),
    unique=(("order_id",),),
    references=(
        Reference("client_id", "client", "client_id"),
        Reference("car_id", "car", "car_id"),
        Reference("employee_id", "employee", "employee_id", "set_null"),
    ),
))

_add(TableSpec(
    "material",
    _struct(("material_id", LONG), ("material_name", STR), ("unit", STR), ("price_per_unit", dec(10, 2)),
            ("stock_quantity", dec(10, 2)), ("supplier", STR), ("is_active", BOOL)),
    required=("material_name", "unit", "price_per_unit"),
    lengths={"material_name": 100, "unit": 20, "supplier": 100},
    rules=(
        Rule("positive_price", lambda as_of: F.col("price_per_unit") > 0),
        Rule("positive_stock", lambda as_of: F.col("stock_quantity") >= 0),
    ),
    unique=(("material_id",), ("material_name",)),
))

_add(TableSpec(
    "order_service",
    _struct(("order_service_id", LONG), ("order_id", LONG), ("service_id", LONG), ("employee_id", LONG),
            ("quantity", INT), ("actual_price", dec(10, 2))),
    required=("order_id", "service_id", "actual_price"),
    rules=(
        Rule("positive_quantity", lambda as_of: F.col("quantity") > 0),
        Rule("positive_actual_price", lambda as_of: F.col("actual_price") > 0),
    ),
    unique=(("order_service_id",), ("order_id", "service_id")),
    references=(
        Reference("order_id", "service_order", "order_id"),
        Reference("service_id", "service", "service_id"),
        Reference("employee_id", "employee", "employee_id", "set_null"),
    ),
))

_add(TableSpec(
    "material_usage",
    _struct(("usage_id", LONG), ("order_id", LONG), ("material_id", LONG), ("employee_id", LONG),
            ("quantity_used", dec(10, 2)), ("usage_date", TS)),
    required=("order_id", "material_id", "quantity_used"),
    rules=(Rule("positive_quantity_used", lambda as_of: F.col("quantity_used") > 0),),
    unique=(("usage_id",),),
    references=(
        Reference("order_id", "service_order", "order_id"),
        Reference("material_id", "material", "material_id"),
        Reference("employee_id", "employee", "employee_id", "set_null"),
    ),
))

_add(TableSpec(
    "service_material",
    _struct(("service_material_id", LONG), ("service_id", LONG), ("material_id", LONG),
            ("required_quantity", dec(10, 3)), ("is_required", BOOL)),
    required=("service_id", "material_id", "required_quantity"),
    unique=(("service_material_id",), ("service_id", "material_id")),
    references=(
        Reference("service_id", "service", "service_id"),
        Reference("material_id", "material", "material_id"),
    ),
))

# Request logs: request_seq is the call order.
REQUEST_SCHEMAS: dict[str, T.StructType] = {
    "car_request": _struct(("request_seq", LONG), ("client_id", LONG), ("brand", STR), ("model", STR),
                           ("year", INT), ("color", STR), ("license_plate", STR), ("requested_at", TS)),
    "order_request": _struct(("request_seq", LONG), ("action", STR), ("order_id", LONG), ("client_id", LONG),
                             ("car_id", LONG), ("employee_id", LONG), ("status", STR), ("requested_at", TS)),
    "client_request": _struct(("request_seq", LONG), ("full_name", STR), ("phone", STR), ("email", STR),
                              ("is_regular", BOOL), ("discount_percent", dec(5, 2)), ("requested_at", TS)),
    "removal_request": _struct(("request_seq", LONG), ("action", STR), ("entity", STR), ("entity_id", LONG),
                               ("requested_at", TS)),
}

# Small reference tables that do not grow with business volume.
CATALOGUES = ("employee", "service", "material", "service_material")


def schema_of(name: str) -> T.StructType:
    """Declared schema of a business table or request log."""
    if name in TABLES:
        return TABLES[name].schema
    return REQUEST_SCHEMAS[name]

