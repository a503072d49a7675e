"""Schemas, readers and writers for the shop tables."""

from .readers import (POSITION, MissingColumnError, read_csv_table, read_json_table, read_raw_tables,
                      read_table)
from .schemas import RAW_TABLES, TableSpec

__all__ = ["POSITION", "RAW_TABLES", "MissingColumnError", "TableSpec", "read_csv_table",
           "read_json_table", "read_raw_tables", "read_table"]
