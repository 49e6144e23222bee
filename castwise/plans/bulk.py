"""Loading rows in bulk: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from castwise.operators.bulk import bulk_insert
from castwise.schema import SNAPSHOT_TABLES, TABLES
from castwise.session import new_run_dir
from castwise.sources import load_tables, write_snapshot, write_table


def insert_into(spark: SparkSession, stored: dict[str, DataFrame], new: dict[str, DataFrame], run: str) -> DataFrame:
    """Write the tables with the new rows appended to ``run``, and return the violations.

    Rejected rows go to ``<run>/rejected``. Stored tables are only read, so a load that stopped can simply be
    started again with another ``run``.
    """
    tables, rejected, violations = bulk_insert(
        stored, new, stage=lambda df, name: write_table(df, f"{run}/_stages", name))
    violations = write_table(violations, run, "violations")
    write_snapshot(spark, rejected, f"{run}/rejected")
    write_snapshot(spark, tables, run)
    return violations


def initial_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load all rows of a folder into empty tables."""
    empty = {t: spark.createDataFrame([], TABLES[t]) for t in SNAPSHOT_TABLES}
    return insert_into(spark, empty, load_tables(spark, folder, SNAPSHOT_TABLES), new_run_dir(spark, "bulk_insert"))
