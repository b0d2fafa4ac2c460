"""Readers and writers for the raw extract tables."""

from cardlens.sources.tables import SCHEMAS, read_delimited, read_table, run_sql_file

__all__ = ["SCHEMAS", "read_delimited", "read_table", "run_sql_file"]
