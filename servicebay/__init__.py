"""servicebay: Spark jobs for a chain of car-care workshops.

Reports, table-wide data-quality checks, validated ingest, batch changes
(registering and retiring cars, opening and updating orders, cascading
deletes), analytics and streaming jobs over clients, cars, staff, orders,
services and materials, all built from Spark's own DataFrame expressions.
"""

__version__ = "0.1.0"
