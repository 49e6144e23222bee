"""Data-quality jobs over one table folder or snapshot: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from castwise.operators import constraints
from castwise.schema import SNAPSHOT_TABLES
from castwise.session import new_run_dir
from castwise.sources import load_tables, table_path, write_snapshot


def _snapshot(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return load_tables(spark, folder, SNAPSHOT_TABLES)


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return constraints.check_not_null(_snapshot(spark, folder))


def check_enum(spark: SparkSession, folder: str) -> DataFrame:
    return constraints.check_enum(_snapshot(spark, folder))


def check_length(spark: SparkSession, folder: str) -> DataFrame:
    return constraints.check_length(_snapshot(spark, folder))


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    return constraints.check_primary_key(_snapshot(spark, folder))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return constraints.check_unique(_snapshot(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return constraints.check_foreign_keys(_snapshot(spark, folder))


def orphan_summary(spark: SparkSession, folder: str) -> DataFrame:
    return constraints.orphan_summary(_snapshot(spark, folder))


def validate_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Run every check and write the violations as a table; return it."""
    run = new_run_dir(spark, "validate_snapshot")
    write_snapshot(spark, {"violations": constraints.validate(_snapshot(spark, folder))}, run)
    return spark.read.parquet(table_path(run, "violations"))
