"""Merge duplicate users, categories and teams of a snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from castwise.operators import merges
from castwise.schema import SNAPSHOT_TABLES
from castwise.session import new_run_dir
from castwise.sources import load_tables, write_snapshot, write_table


def merge_duplicates(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write all tables with duplicates merged; return each removed row, the row that stays and what moved to it."""
    tables = load_tables(spark, folder, SNAPSHOT_TABLES)
    run = target or new_run_dir(spark, "merge_duplicates")

    def stage(df: DataFrame, name: str) -> DataFrame:
        return write_table(df, f"{run}/_stages", name)

    removed = {name: merges.duplicates(tables[name], name, stage) for name in merges.MERGED}
    write_snapshot(spark, merges.merge(tables, removed, stage), run)
    return merges.merge_report(tables, removed)
