"""Reading the platform's tables and writing immutable snapshots of them."""

from castwise.sources.tables import load_tables, read_table, table_path
from castwise.sources.snapshot import write_snapshot, write_table

__all__ = ["load_tables", "read_table", "table_path", "write_snapshot", "write_table"]
