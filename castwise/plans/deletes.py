"""Delete jobs: ``(spark, folder, ...) -> report DataFrame``; the new snapshot is written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from castwise.operators import deletes
from castwise.schema import SNAPSHOT_TABLES
from castwise.session import new_run_dir
from castwise.sources import load_tables, read_table, write_snapshot, write_table


def _apply(spark: SparkSession, tables: dict[str, DataFrame], table: str, keys: DataFrame,
           job: str) -> DataFrame:
    run = new_run_dir(spark, job)
    result = deletes.cascade_delete(
        tables, table, keys, stage=lambda df, name: write_table(df, f"{run}/_stages", name))
    report = write_table(result.report, run, "_deletes")
    write_snapshot(spark, result.tables, run)
    return report


def cascade_delete(spark: SparkSession, folder: str, table: str, keys: DataFrame) -> DataFrame:
    """Delete ``keys`` (a DataFrame with column ``key``) from ``table`` with all dependants."""
    return _apply(spark, load_tables(spark, folder, SNAPSHOT_TABLES), table, keys, "cascade_delete")


def delete_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Delete the accounts named by delete commands with everything that depends on them."""
    keys = deletes.deleted_accounts(read_table(spark, folder, "action_log"))
    return _apply(spark, load_tables(spark, folder, SNAPSHOT_TABLES), "app_user", keys, "delete_accounts")
