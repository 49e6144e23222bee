"""Write a copy of the tables that analysts may see."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from castwise.operators import pseudonyms
from castwise.session import new_run_dir
from castwise.sources import load_tables, read_table, write_snapshot

TABLES = ["app_user", "media", "follow_user", "subscribe", "friend", "chat_message", "action_log"]


def pseudonymize_snapshot(spark: SparkSession, folder: str, secret: str | None = None, target: str | None = None) -> DataFrame:
    """Write the copy and return, per account, what the copy holds about it.

    Copies made with the same secret have the same ids. Without one, a new secret is drawn and not kept.
    """
    secret = secret or secrets.token_hex(32)
    run = target or new_run_dir(spark, "pseudonymize_snapshot")
    write_snapshot(spark, {name: pseudonyms.pseudonymize(df, name, secret)
                           for name, df in load_tables(spark, folder, TABLES).items()}, run)
    return pseudonyms.user_activity(*[read_table(spark, run, t) for t in (
        "app_user", "media", "follow_user", "chat_message", "action_log")])
