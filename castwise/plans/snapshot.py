"""Loading raw tables into a snapshot, and exposing a snapshot to SQL users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from castwise.schema import TABLES
from castwise.session import new_run_dir
from castwise.sources import load_tables, write_snapshot


def load_snapshot(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Read the twelve tables with their declared schema and write them as a new snapshot.

    Rows are kept as they are; defaulted columns missing from a file are filled. The
    snapshot goes to ``target`` (a folder no one reads yet) or a fresh folder, and its
    manifest (table_name, row_count) is written last and returned.
    """
    if target and target.rstrip("/") == folder.rstrip("/"):
        raise ValueError("a snapshot can't replace the tables it is read from")
    tables = load_tables(spark, folder, list(TABLES))
    return write_snapshot(spark, tables, target or new_run_dir(spark, "load_snapshot"))


# Reference SQL (DuckDB dialect): rows per table as read.
LOAD_SNAPSHOT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}" for name in TABLES)
