"""Reading corpus tables and staging intermediate results in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from castwise.session import new_run_dir
from castwise.sources.tables import table_path


def read(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    """Columns of one corpus table."""
    return spark.read.parquet(table_path(folder, name)).select(*columns)


_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def staged(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back.

    Later steps then start from stored files, whichever executors are lost, and values that a
    rerun would number differently stay as they are. What was shuffled to make ``df`` is freed.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, job)
    before = spark.conf.get(_FREE_SHUFFLES)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)
