"""Bulk lookups, re-aimed from the database's secondary indexes.

The indexes served one-row searches (a client by phone, a car by plate or
owner, orders by client and car or by status). Here each search takes a whole
set of probes and is a semi (or inner) join of the table with the probes, so
a million lookups cost one shuffle, or none when the probe set is small
enough to broadcast. Values match exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servicebay.schema import OPEN_STATUSES, TABLES
from servicebay.functions.expressions import normalized_plate
from servicebay.sources.tables import Tables


def lookup_clients_by_phone(t: Tables, probes: DataFrame) -> DataFrame:
    """Clients whose phone equals some probe (column ``phone``) exactly; each client once."""
    wanted = probes.select("phone").where(F.col("phone").isNotNull()).distinct()
    return t.client.join(wanted, "phone", "left_semi").select(*TABLES["client"].columns)


def phone_probes_from_requests(t: Tables) -> DataFrame:
    """Phones of the clients named in the registration log: the callers to look up."""
    callers = t.car_request.select("client_id").where(F.col("client_id").isNotNull()).distinct()
    return t.client.join(callers, "client_id", "left_semi").select("phone")


def lookup_cars_by_plate(t: Tables, requests: DataFrame | None = None) -> DataFrame:
    """For each registration request, the existing cars bearing exactly its plate."""
    requests = t.car_request if requests is None else requests
    req = requests.select("request_seq", "license_plate").where(F.col("license_plate").isNotNull())
    cars = t.car.select("car_id", "client_id", "is_active", "license_plate").where(
        F.col("license_plate").isNotNull())
    return req.join(cars, "license_plate", "inner").select("request_seq", "car_id", "client_id", "is_active")


def with_gaps(df: DataFrame, plate: str) -> DataFrame:
    """``df`` once per ``gapped`` form of its plate: whole, and without each of its characters."""
    n = F.length(plate)
    cut = F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
                      lambda k: F.concat(F.substring(F.col(plate), F.lit(1), k - 1), F.substring(F.col(plate), k + 1, n)))
    return df.withColumn("gapped", F.explode(F.array_distinct(F.array_append(cut, F.col(plate)))))


def find_misread_plates(t: Tables, readings: DataFrame) -> DataFrame:
    """Cars whose plate is a reading (reading_of, reading) but for one character missing, added or misread.

    Plates within one error of each other are equal once one character of each, or of one, is left out. So all
    candidates meet in an ordinary join on such shortened forms, and the edit distance decides. Only different
    texts are compared; cars with the same plate join afterwards.
    """
    cars = t.car.select("car_id", "license_plate", normalized_plate().alias("plate")).where("plate IS NOT NULL")
    readings = readings.where("reading IS NOT NULL")
    pairs = (with_gaps(readings.select("reading").distinct(), "reading")
             .join(with_gaps(cars.select("plate").distinct(), "plate"), "gapped")
             .select("reading", "plate").distinct()
             .withColumn("errors", F.levenshtein("reading", "plate")).where("errors <= 1"))
    return (readings.join(pairs, "reading").join(cars, "plate")
            .select("reading_of", "car_id", "license_plate", "errors"))


def sample_misreadings(t: Tables) -> DataFrame:
    """One misread plate per car: a character, chosen by car_id, is lost (even ids) or read as 7 (odd ids)."""
    plate, n = F.col("plate"), F.length("plate")
    at = (F.col("car_id") % n).cast("int") + 1
    read = F.when(F.col("car_id") % 2 == 0, "").otherwise("7")
    return (t.car.select("car_id", normalized_plate().alias("plate")).where(n > 1)
            .select(F.col("car_id").alias("reading_of"),
                    F.concat(F.substring(plate, F.lit(1), at - 1), read, F.substring(plate, at + 1, n)).alias("reading")))


def lookup_cars_by_client(t: Tables, requests: DataFrame | None = None) -> DataFrame:
    """All cars, active or not, of the clients who appear in the registration log."""
    requests = t.car_request if requests is None else requests
    probes = requests.select("client_id").where(F.col("client_id").isNotNull()).distinct()
    return (t.car.join(probes, "client_id", "left_semi")
            .select("car_id", "client_id", "brand", "model", "license_plate", "is_active"))


def lookup_orders_by_client_car(t: Tables, requests: DataFrame | None = None) -> DataFrame:
    """Existing orders for the (client, car) pairs named in order-opening requests."""
    requests = t.order_request if requests is None else requests
    probes = (requests.where((F.col("action") == "open") & F.col("client_id").isNotNull()
                             & F.col("car_id").isNotNull())
              .select("client_id", "car_id").distinct())
    return (t.service_order.join(probes, ["client_id", "car_id"], "left_semi")
            .select("order_id", "client_id", "car_id", "status", "order_date"))


def lookup_orders_by_status(t: Tables, statuses: list[str] | None = None) -> DataFrame:
    """Orders whose status is exactly one of ``statuses`` (default: the open ones)."""
    statuses = OPEN_STATUSES if statuses is None else statuses
    return (t.service_order.where(F.col("status").isin(statuses))
            .select("order_id", "client_id", "car_id", "employee_id", "order_date", "status"))


LOOKUP_CLIENTS_BY_PHONE_SQL = """
SELECT * FROM client WHERE phone IN (SELECT c.phone FROM client c WHERE c.client_id IN (SELECT client_id FROM car_request))
"""

LOOKUP_CARS_BY_PLATE_SQL = """
SELECT r.request_seq, c.car_id, c.client_id, c.is_active FROM car_request r JOIN car c ON r.license_plate = c.license_plate
"""

LOOKUP_CARS_BY_CLIENT_SQL = """
SELECT car_id, client_id, brand, model, license_plate, is_active FROM car
WHERE client_id IN (SELECT client_id FROM car_request WHERE client_id IS NOT NULL)
"""

LOOKUP_ORDERS_BY_CLIENT_CAR_SQL = """
SELECT order_id, client_id, car_id, status, order_date FROM service_order o
WHERE EXISTS (SELECT 1 FROM order_request r WHERE r.action = 'open' AND r.client_id = o.client_id AND r.car_id = o.car_id)
"""

LOOKUP_ORDERS_BY_STATUS_SQL = """
SELECT order_id, client_id, car_id, employee_id, order_date, status FROM service_order
WHERE status IN ('pending', 'in_progress')
"""

# DuckDB compares bytes, so letters are written in Latin here.
FIND_MISREAD_PLATES_SQL = r"""
WITH c AS (SELECT car_id, license_plate, translate(regexp_replace(upper(license_plate), '\s+', '', 'g'),
                                                   'АВЕКМНОРСТУХ', 'ABEKMHOPCTYX') AS plate FROM car WHERE license_plate IS NOT NULL),
r AS (SELECT car_id AS reading_of, substr(plate, 1, (car_id % length(plate))::INT) || CASE WHEN car_id % 2 = 0 THEN '' ELSE '7' END
             || substr(plate, (car_id % length(plate))::INT + 2) AS reading FROM c WHERE length(plate) > 1)
SELECT reading_of, car_id, license_plate, levenshtein(reading, plate) AS errors
FROM r JOIN c ON abs(length(reading) - length(plate)) <= 1 AND levenshtein(reading, plate) <= 1
"""
