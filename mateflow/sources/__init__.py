"""Typed scans of the farm tables and the store for tables the jobs write."""

from mateflow.sources.schemas import SCHEMAS, TABLE_KEYS
from mateflow.sources.tables import load_table, load_tables, read_stream
from mateflow.sources.store import TableStore
from mateflow.sources.farm import FarmTables

__all__ = ["SCHEMAS", "TABLE_KEYS", "load_table", "load_tables", "read_stream", "FarmTables", "TableStore"]
