"""Order-dependent building blocks that stay balanced when one key holds much of the data.

A window partitioned by a key sends all of that key's rows to one task. The platform has
hot keys (one broadcast draws a tenth of all commands), so these helpers split each key's
rows into ranges of the ordering column, work inside each (key, range) and carry results
across ranges through a small per-(key, range) summary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width of an ordering range. Command sequence numbers are unique, so a (key, range)
# group holds at most this many rows, however hot the key.
RANGE_WIDTH = 1 << 22


def carry_forward(df: DataFrame, keys: list[str], order: str, value: str, out: str,
                  include_self: bool = False, width: int = RANGE_WIDTH, ranges: Column | None = None,
                  backward: bool = False) -> DataFrame:
    """Add ``out``: the last non-null ``value`` among the earlier rows of the same key.

    Rows are ordered by the unique column ``order``. With ``include_self`` the row's own
    value counts too. ``value`` may be a struct, so several fields travel together; a
    null struct means "nothing to carry". Null keys form their own group. ``backward`` takes the
    first non-null value among the later rows instead. An ``order`` that is not a number needs
    ``ranges``, a number that never falls as ``order`` grows.
    """
    bucket = "_cf_bucket"
    direction, nearest = (F.desc, F.min_by) if backward else (F.asc, F.max_by)
    # A null-safe join compares keys in this form, so the rows stay where the window has put them.
    parts = [p for k in keys for p in (F.coalesce(F.col(k), F.lit(0).cast(df.schema[k].dataType)), F.col(k).isNull())]
    d = df.withColumn(bucket, F.floor(F.col(order) / F.lit(width)) if ranges is None else ranges)
    upper = 0 if include_self else -1
    inside = (Window.partitionBy(*parts, bucket).orderBy(direction(order))
              .rowsBetween(Window.unboundedPreceding, upper))
    d = d.withColumn("_cf_inside", F.last(value, ignorenulls=True).over(inside))
    summary = (d.groupBy(*keys, bucket)
               .agg(nearest(value, F.when(F.col(value).isNotNull(), F.col(order)))
                    .alias("_cf_last")))
    before = (Window.partitionBy(*keys).orderBy(direction(bucket))
              .rowsBetween(Window.unboundedPreceding, -1))
    summary = summary.select(
        *[F.col(k).alias(f"_cf_k_{k}") for k in keys], F.col(bucket).alias("_cf_b"),
        F.last("_cf_last", ignorenulls=True).over(before).alias("_cf_prev"))
    cond = F.col(bucket) == F.col("_cf_b")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_cf_k_{k}"))
    joined = d.join(summary, cond, "left")
    return (joined.withColumn(out, F.coalesce("_cf_inside", "_cf_prev"))
            .drop("_cf_inside", "_cf_prev", "_cf_b", bucket, *[f"_cf_k_{k}" for k in keys]))


def dense_ids(df: DataFrame, order: str, base, out: str, width: int = 1 << 20) -> DataFrame:
    """Add ``out`` = base + k for the row with the k-th smallest ``order`` (unique).

    No global sequence: rows are numbered inside ranges of ``order`` and each range is
    offset by the row counts of the ranges before it, from a per-range count table.
    ``base`` is a column or a number.
    """
    bucket = "_di_bucket"
    d = df.withColumn(bucket, F.floor(F.col(order) / F.lit(width)))
    d = d.withColumn("_di_rn", F.row_number().over(Window.partitionBy(bucket).orderBy(order)))
    counts = d.groupBy(bucket).agg(F.count(F.lit(1)).alias("_di_n"))
    # One row per range; the running total is over this small table only.
    running = Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(F.col(bucket).alias("_di_b"),
                            F.coalesce(F.sum("_di_n").over(running), F.lit(0)).alias("_di_off"))
    joined = d.join(offsets, d[bucket] == offsets["_di_b"], "left")
    base_col = base if isinstance(base, Column) else F.lit(base)
    return (joined.withColumn(out, (base_col + F.col("_di_off") + F.col("_di_rn")).cast("long"))
            .drop(bucket, "_di_rn", "_di_b", "_di_off"))


def latest_per_key(df: DataFrame, keys: list[str], order: str, cols: list[str]) -> DataFrame:
    """One row per key with ``cols`` taken from the row of largest ``order``.

    A plain aggregate (``max_by`` of a struct), so Spark combines partial results before
    the shuffle and a hot key costs no more than a cold one.
    """
    packed = F.struct(*[F.col(c) for c in cols])
    return (df.groupBy(*keys).agg(F.max_by(packed, F.col(order)).alias("_lp"))
            .select(*keys, *[F.col(f"_lp.{c}").alias(c) for c in cols]))
