"""Write tables as an immutable snapshot folder.

Parquet tables cannot be updated in place, so every job that changes data writes a new
folder. Tables are written first; a small manifest of row counts is written last and marks
the snapshot complete. A folder without a manifest is an unfinished run and is never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castwise.sources.tables import table_path, written

MANIFEST = "_manifest"


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write one table into the folder and return a DataFrame that reads it back.

    Reading back cuts the lineage, so later steps start from stored files instead of
    recomputing the plan that produced them. Zstandard makes the files about a quarter smaller than the default does.
    """
    path = table_path(folder, name)
    df.write.mode("overwrite").parquet(path, compression="zstd")
    return df.sparkSession.read.parquet(path)


def write_snapshot(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write every table, then the manifest; return the manifest (table_name, row_count).

    A folder that holds a complete snapshot is refused, because others may be reading it.
    """
    if is_complete(spark, folder):
        raise FileExistsError(f"{folder} holds a complete snapshot")
    stored = {name: write_table(df, folder, name) for name, df in tables.items()}
    counts = spark.createDataFrame([], "table_name string, row_count bigint")
    for name, df in stored.items():
        one = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        counts = counts.unionByName(one)
    path = f"{folder.rstrip('/')}/{MANIFEST}"
    counts.coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    return written(spark, f"{folder.rstrip('/')}/{MANIFEST}") is not None
