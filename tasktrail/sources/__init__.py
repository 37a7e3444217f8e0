"""Readers for the service's raw tables and streams."""

from tasktrail.sources.tables import read_table, read_stream, table_path, SCHEMAS

__all__ = ["SCHEMAS", "read_stream", "read_table", "table_path"]
