"""Merging users, categories and teams that share a value which should be unique."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castwise.functions import fold
from castwise.operators.constraints import key_part
from castwise.schema import PRIMARY_KEYS, REFERENCES, UNIQUE

Stage = Callable[[DataFrame, str], DataFrame]

MERGED = list(dict.fromkeys(table for table, _ in UNIQUE))
MOVING = [r for r in REFERENCES if r.parent in MERGED]

# Which of several link rows with the same key stays: the accepted friendship, the oldest follow.
FIRST = {
    "friend": "accepted IS NOT TRUE",
    "follow_user": "struct(begin IS NULL, begin)",
    "subscribe": "struct(begin IS NULL, begin, tier)",
    "attach_category": "tag_name",
}


def duplicates(df: DataFrame, table: str, stage: Stage) -> DataFrame:
    """id and kept_id of every row to remove: kept_id is the lowest id that shared values lead to.

    Each row that shares a value is linked to the lowest id with it. Then each round tells every row, and
    the row it would be merged into, the lowest id known to its neighbours, and follows that id one step
    further, so whole groups join at once and long chains take few rounds.
    """
    values = reduce(DataFrame.union, [df.select("id", F.lit(c).alias("column"), fold(c).alias("value"))
                                      for t, c in UNIQUE if t == table]).where("value IS NOT NULL")
    least = values.groupBy("column", "value").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    links = values.join(stage(least, f"{table}_shared"), ["column", "value"]).where("id != least").select("id", "least")
    links = stage(links.union(links.select("least", "id")).toDF("id", "other").distinct(), f"{table}_links")
    known = stage(links.groupBy("id").agg(F.min("other").alias("m")).select("id", F.least("id", "m").alias("kept_id")),
                  f"{table}_kept_0")
    total, before, step = known.agg(F.sum(F.col("kept_id").cast("decimal(38,0)"))).first()[0], None, 0
    while total != before:
        step += 1
        near = (links.join(known.withColumnRenamed("id", "other"), "other").groupBy("id")
                .agg(F.min("kept_id").alias("via")))
        told = near.join(known, "id").select(F.col("kept_id").alias("id"), "via")
        near = near.union(told).union(known).groupBy("id").agg(F.min("via").alias("via"))
        known = stage(near.join(known.select(F.col("id").alias("via"), "kept_id"), "via")
                      .select("id", F.least("via", "kept_id").alias("kept_id")), f"{table}_kept_{step}")
        before, total = total, known.agg(F.sum(F.col("kept_id").cast("decimal(38,0)"))).first()[0]
    return known.where("id != kept_id")


def merge_report(tables: dict[str, DataFrame], removed: dict[str, DataFrame]) -> DataFrame:
    """table_name, id, kept_id and moved: the stored references that name each removed row."""
    named = reduce(DataFrame.union, [tables[r.table].select(F.lit(r.parent).alias("table_name"), F.col(r.column).alias("id"))
                                     for r in MOVING]).where("id IS NOT NULL")
    gone = reduce(DataFrame.union, [removed[t].select(F.lit(t).alias("table_name"), "id", "kept_id") for t in MERGED])
    return (gone.join(named.groupBy("table_name", "id").agg(F.count("*").alias("moved")), ["table_name", "id"], "left")
            .select("table_name", "id", "kept_id", F.coalesce("moved", F.lit(0)).alias("moved")))


def move_references(df: DataFrame, table: str, removed: dict[str, DataFrame]) -> DataFrame:
    """The table with its references to removed rows naming the rows that stay, and ``_moved`` where one did."""
    columns, moved = df.columns, F.lit(False)
    for r in [r for r in MOVING if r.table == table]:
        new = f"_new_{r.column}"
        df = df.join(removed[r.parent].select(F.col("id").alias(r.column), F.col("kept_id").alias(new)), r.column, "left")
        moved = moved | F.col(new).isNotNull()
    df = df.withColumn("_moved", moved)
    return df.select(*[F.coalesce(f"_new_{c}", c).alias(c) if f"_new_{c}" in df.columns else F.col(c) for c in columns],
                     "_moved")


def reduce_links(df: DataFrame, table: str) -> DataFrame:
    """One row for each key that a moved row has; other rows stay as they are, repeated ones too.

    ``df`` is read more than once, so it should be stored.
    """
    columns = [c for c in df.columns if c != "_moved"]
    keys = [f"_key_{i}" for i, _ in enumerate(PRIMARY_KEYS[table])]
    rows = df.withColumns(dict(zip(keys, [key_part(table, c) for c in PRIMARY_KEYS[table]])))
    touched = rows.where("_moved").select(*keys)
    one = (rows.join(touched, keys, "left_semi").groupBy(*keys)
           .agg(F.min_by(F.struct(*columns), F.expr(FIRST[table])).alias("row")).select("row.*"))
    return rows.join(touched, keys, "left_anti").select(*columns).union(one)


def _followers(follow_user: DataFrame, name: str) -> DataFrame:
    return (follow_user.select("follower_id", "streamer_id").distinct()
            .groupBy(F.col("streamer_id").alias("id")).agg(F.count("*").alias(name)))


def merge(tables: dict[str, DataFrame], removed: dict[str, DataFrame], stage: Stage) -> dict[str, DataFrame]:
    """All tables without the removed rows, with every reference to them moved.

    Stored counters change by as much as the rows they count: a streamer gains the followers of its duplicates,
    an account that followed twice counts once, and a removed account stops watching. The row that stays keeps
    its own other values.
    """
    merged = dict(tables)
    for table in dict.fromkeys(r.table for r in MOVING):
        merged[table] = move_references(tables[table], table, removed)
        if table in FIRST:
            merged[table] = stage(reduce_links(stage(merged[table], f"{table}_moved"), table), f"{table}_reduced")
        else:
            merged[table] = merged[table].drop("_moved")
    for table in MERGED:
        merged[table] = merged[table].join(removed[table], "id", "left_anti").select(*tables[table].columns)

    users = (merged["app_user"].join(_followers(tables["follow_user"], "_before"), "id", "left")
             .join(_followers(merged["follow_user"], "_after"), "id", "left"))
    merged["app_user"] = users.withColumn("followers", F.expr(
        "followers + coalesce(_after, 0) - coalesce(_before, 0)")).select(*tables["app_user"].columns)
    left = (tables["app_user"].join(removed["app_user"], "id", "left_semi")
            .groupBy(F.col("watching_id").alias("id")).agg(F.count("*").alias("_left")))
    merged["media"] = (merged["media"].join(left, "id", "left")
                       .withColumn("viewers", F.expr("viewers - coalesce(_left, 0)")).select(*tables["media"].columns))
    return merged
