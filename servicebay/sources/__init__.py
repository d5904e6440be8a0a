"""Readers for the workshop tables and request logs."""

from servicebay.sources.tables import Tables, bounded_broadcast, read_table, table_path

__all__ = ["Tables", "bounded_broadcast", "read_table", "table_path"]
