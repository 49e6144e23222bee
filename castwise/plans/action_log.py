"""Apply the whole action log to a snapshot and write the resulting snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from castwise.operators import replay
from castwise.schema import SNAPSHOT_TABLES
from castwise.session import new_run_dir
from castwise.sources import load_tables, read_table, write_snapshot, write_table


def apply_action_log(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Replay every command in seq order; write decisions, then the new snapshot.

    Returns the manifest (table_name, row_count) of the written snapshot. Intermediate
    stages, the chat and friend decisions among them, are kept in its ``_stages`` folder.
    """
    run = target or new_run_dir(spark, "apply_action_log")
    tables = load_tables(spark, folder, SNAPSHOT_TABLES)

    def stage(df: DataFrame, name: str) -> DataFrame:
        return write_table(df, f"{run}/_stages", name)

    result = replay.replay(tables, read_table(spark, folder, "action_log"), stage)
    return write_snapshot(spark, result.tables, run)
