"""Compare two snapshot folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from castwise.operators import changes
from castwise.schema import PRIMARY_KEYS, SNAPSHOT_TABLES
from castwise.session import new_run_dir
from castwise.sources import load_tables, table_path, write_snapshot


def snapshot_changes(spark: SparkSession, old_folder: str, new_folder: str, names: list[str] | None = None) -> DataFrame:
    """What to insert, update and delete to bring a database from the old snapshot to the new one.

    Returns table_name, row_key and change. The rows to load are written as one table per name, all columns
    and ``change``.
    """
    names = names or SNAPSHOT_TABLES
    old, new = load_tables(spark, old_folder, names), load_tables(spark, new_folder, names)
    run = new_run_dir(spark, "snapshot_changes")
    write_snapshot(spark, {n: changes.rows_to_load(old[n], new[n], PRIMARY_KEYS[n]) for n in names}, run)
    return changes.change_report({n: spark.read.parquet(table_path(run, n)) for n in names})
