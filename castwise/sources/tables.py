"""Read tables with their declared columns and types.

A table lives at ``<folder>/<name>.parquet`` (one file or a folder of part files), both for
the raw inputs and for snapshots castwise writes, so every job reads either alike.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castwise.schema import DEFAULTS, TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there yet.

    Any other failure to read is raised: it must not pass for missing data.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns with their declared types.

    Extra columns are dropped. A defaulted column that is absent is filled with its
    default; a present one keeps its values, nulls included. Any other missing column
    fails the job.
    """
    present = set(df.columns)
    defaults = DEFAULTS.get(name, {})
    cols = []
    for field in TABLES[name].fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name in defaults:
            cols.append(F.lit(defaults[field.name]).cast(field.dataType).alias(field.name))
        else:
            raise ValueError(f"table {name} lacks required column {field.name}")
    return df.select(*cols)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder, with its declared schema."""
    return conform(spark.read.parquet(table_path(folder, name)), name)


def load_tables(spark: SparkSession, folder: str, names=None) -> dict[str, DataFrame]:
    """A name -> DataFrame mapping of the folder's tables (all declared ones by default)."""
    return {name: read_table(spark, folder, name) for name in (names or TABLES)}
