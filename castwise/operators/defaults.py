"""Declared defaults for columns a producer omits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castwise.schema import DEFAULTS, TABLES


def apply_defaults(df: DataFrame, table: str) -> DataFrame:
    """Add each defaulted column of ``table`` that ``df`` lacks, filled with its default.

    A column that is present keeps its values, explicit nulls included: only absence means
    "use the default".
    """
    types = {f.name: f.dataType for f in TABLES[table].fields}
    missing = {c: F.lit(v).cast(types[c]) for c, v in DEFAULTS.get(table, {}).items() if c not in df.columns}
    return df.withColumns(missing) if missing else df
