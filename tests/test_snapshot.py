"""Snapshots are written whole and never replaced; sketched counts keep their error bound."""

import pytest
from pyspark.sql import functions as F

from castwise.operators.chat import approx_chat_senders
from castwise.plans.snapshot import load_snapshot
from castwise.sources import load_tables


def test_snapshot_reads_back_and_is_not_replaced(spark, folder, tmp_path):
    target = str(tmp_path / "copy")
    counts = {r.table_name: r.row_count for r in load_snapshot(spark, folder, target).collect()}
    assert counts == {name: df.count() for name, df in load_tables(spark, target).items()}
    with pytest.raises(FileExistsError):
        load_snapshot(spark, folder, target)
    with pytest.raises(ValueError):
        load_snapshot(spark, folder, folder + "/")


def test_sender_estimates_of_many_small_chats(spark):
    # Made-up chats: broadcast m has 2 to 20 senders.
    lines = (spark.range(4000).withColumnRenamed("id", "media_id")
             .withColumn("sender", F.explode(F.sequence(F.lit(1), 2 + F.col("media_id") % 19)))
             .select("media_id", F.xxhash64("media_id", "sender").alias("sender_id")))
    assert approx_chat_senders(lines).where(
        F.abs(F.col("senders") / (2 + F.col("media_id") % 19) - 1) > 0.05).count() == 0
