"""What changed between two snapshots of the tables, row by row, for loading into a database."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from castwise.functions import row_key
from castwise.schema import PRIMARY_KEYS


def _digest(df: DataFrame) -> Column:
    """A hash of a row, which tells nulls of different columns apart."""
    return F.xxhash64(*[F.col(c).isNull() for c in df.columns], *df.columns).cast("decimal(20,0)")


def table_changes(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """The key columns and ``change`` of every key whose rows differ: 'insert', 'update' or 'delete'.

    Rows of a key are compared as a whole, whatever their order, nulls as values and repeated rows by their
    number. Sums of signed row hashes decide, so both tables are shuffled once, with partial sums: a key, a hash and
    two counts a row. A change goes unseen once in 2^64 changed keys.
    """
    sides = [df.select(*keys, (_digest(df) * sign).cast("decimal(20,0)").alias("_hash"), F.lit(int(sign < 0)).alias("_old"),
                       F.lit(int(sign > 0)).alias("_new")) for df, sign in ((old, -1), (new, 1))]
    before, after = F.sum("_old"), F.sum("_new")
    kind = (F.when(before == 0, "insert").when(after == 0, "delete")
            .when((before != after) | (F.sum("_hash") != 0), "update"))
    return sides[0].union(sides[1]).groupBy(*keys).agg(kind.alias("change")).where("change IS NOT NULL")


def changed_rows(old: DataFrame, new: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """All columns and ``change`` of the rows to load: new rows of inserted and updated keys, old rows of deleted ones."""
    def of(rows: DataFrame, which: DataFrame) -> DataFrame:
        look = which.select(*[F.col(k).alias(f"_{k}") for k in keys], "change")
        same = reduce(lambda a, b: a & b, [rows[k].eqNullSafe(look[f"_{k}"]) for k in keys])
        return rows.join(look, same).select(*rows.columns, "change")
    return of(new, changes.where("change != 'delete'")).union(of(old, changes.where("change = 'delete'")))


def rows_to_load(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """The ``changed_rows`` of all ``table_changes``, found in one pass that shuffles every row once."""
    # Shuffled before they are hashed, rows travel without their hashes.
    rows = old.withColumn("_side", F.lit(-1)).union(new.withColumn("_side", F.lit(1))).repartition(*keys)
    same_key = Window.partitionBy(*keys)
    total = lambda c: F.sum(c).over(same_key)
    kind = (F.when(F.min("_side").over(same_key) == 1, "insert").when(F.max("_side").over(same_key) == -1, "delete")
            .when((total(F.col("_side")) != 0) | (total(_digest(old) * F.col("_side")) != 0), "update"))
    return (rows.withColumn("change", kind).where((F.col("change") == "delete") | (F.col("_side") == 1))
            .where("change IS NOT NULL").drop("_side"))


def change_report(changes: dict[str, DataFrame]) -> DataFrame:
    """table_name, row_key and change for the changed rows of every table, once for each key."""
    return reduce(DataFrame.union, [
        df.select(*PRIMARY_KEYS[name], "change").distinct().select(
            F.lit(name).alias("table_name"), row_key(*PRIMARY_KEYS[name]).alias("row_key"), "change")
        for name, df in changes.items()])
