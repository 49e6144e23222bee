"""Declared constraints as table-wide data-quality checks.

Instead of refusing a write, each check scans whole tables and returns every violation as
(table_name, rule, column_name, row_key). The rules come from ``castwise.schema``; each
table is scanned once per check, with all of its columns tested in the same pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castwise.functions import fold, row_key
from castwise.schema import (CASE_FOLDED_KEYS, ENUMS, LIMITS, NOT_NULL, PRIMARY_KEYS, REFERENCES,
                             ROW_KEY_COLUMNS, UNIQUE)

VIOLATION_COLUMNS = ["table_name", "rule", "column_name", "row_key"]


def _empty(spark) -> DataFrame:
    return spark.createDataFrame([], "table_name string, rule string, column_name string, row_key string")


def _union(frames: list[DataFrame], spark) -> DataFrame:
    if not frames:
        return _empty(spark)
    return reduce(lambda a, b: a.unionByName(b), frames).distinct()


def _key(table: str):
    return row_key(*ROW_KEY_COLUMNS[table])


def row_tests(table: str) -> list[tuple[str, str, Column]]:
    """(rule, column, failing condition) of every rule that a row can break by itself."""
    tests = [("not_null", c, F.col(c).isNull()) for c in NOT_NULL.get(table, [])]
    tests += [("enum", c, F.col(c).isNotNull() & ~fold(c).isin(*allowed))
              for (t, c), allowed in ENUMS.items() if t == table]
    sizes = {"chars": F.char_length, "bytes": F.octet_length}
    return tests + [("length", lim.column, sizes[lim.unit](lim.column) > lim.size)
                    for lim in LIMITS if lim.table == table]


def _check_rows(tables: dict[str, DataFrame], rule: str) -> DataFrame:
    """Violations of one rule, found in one pass over each table."""
    frames = []
    for t, df in tables.items():
        failing = [F.when(cond, F.lit(c)) for r, c, cond in (row_tests(t) if t in PRIMARY_KEYS else []) if r == rule]
        if failing:
            frames.append(df.select(_key(t).alias("row_key"),
                                    F.explode(F.array_compact(F.array(*failing))).alias("column_name"))
                          .select(F.lit(t).alias("table_name"), F.lit(rule).alias("rule"), "column_name", "row_key"))
    return _union(frames, next(iter(tables.values())).sparkSession)


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    return _check_rows(tables, "not_null")


def check_enum(tables: dict[str, DataFrame]) -> DataFrame:
    return _check_rows(tables, "enum")


def check_length(tables: dict[str, DataFrame]) -> DataFrame:
    return _check_rows(tables, "length")


def key_part(table: str, column: str):
    return fold(column) if (table, column) in CASE_FOLDED_KEYS else F.col(column)


def check_primary_key(tables: dict[str, DataFrame]) -> DataFrame:
    frames = []
    for t, cols in PRIMARY_KEYS.items():
        if t not in tables:
            continue
        parts = [key_part(t, c).alias(c) for c in cols]
        complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
        dup = (tables[t].where(complete).groupBy(*parts).count().where(F.col("count") > 1))
        frames.append(dup.select(F.lit(t).alias("table_name"), F.lit("primary_key").alias("rule"),
                                 F.lit(",".join(cols)).alias("column_name"),
                                 row_key(*cols).alias("row_key")))
    return _union(frames, next(iter(tables.values())).sparkSession)


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    frames = []
    for t, c in UNIQUE:
        if t not in tables:
            continue
        df = tables[t].select("id", fold(c).alias("_v")).where(F.col("_v").isNotNull())
        shared = df.groupBy("_v").count().where(F.col("count") > 1).select("_v")
        frames.append(df.join(shared, "_v", "left_semi").select(
            F.lit(t).alias("table_name"), F.lit("unique").alias("rule"), F.lit(c).alias("column_name"),
            row_key("id").alias("row_key")))
    return _union(frames, next(iter(tables.values())).sparkSession)


def orphans(tables: dict[str, DataFrame], ref) -> DataFrame:
    """Child rows of one reference whose non-null value has no parent: row_key and value."""
    child = tables[ref.table]
    parent = tables[ref.parent]
    folded = (ref.table, ref.column) in CASE_FOLDED_KEYS
    value = fold(ref.column) if folded else F.col(ref.column)
    pval = fold(ref.parent_column) if folded else F.col(ref.parent_column)
    # Repeated parents do not matter to an anti join, and without an aggregate hot keys can be split.
    keys = parent.select(pval.alias("_p")).where(F.col("_p").isNotNull())
    c = child.where(F.col(ref.column).isNotNull()).select(
        _key(ref.table).alias("row_key"), value.alias("_v"), F.col(ref.column).alias("value"))
    return c.join(keys, c["_v"] == keys["_p"], "left_anti").drop("_v")


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    frames = [orphans(tables, r).select(
        F.lit(r.table).alias("table_name"), F.lit("foreign_key").alias("rule"),
        F.lit(r.column).alias("column_name"), "row_key")
        for r in REFERENCES if r.table in tables and r.parent in tables]
    return _union(frames, next(iter(tables.values())).sparkSession)


def orphan_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Per reference, all present: orphaned child rows and distinct orphan values.

    The orphans of all references are labelled and counted in one aggregate, so the job is
    one pass of anti joins and a single grouped count rather than one job per reference.
    """
    spark = next(iter(tables.values())).sparkSession
    labels = spark.createDataFrame([(r.table, r.column) for r in REFERENCES],
                                   "table_name string, column_name string")
    found = [orphans(tables, r).select(F.lit(r.table).alias("table_name"), F.lit(r.column).alias("column_name"),
                                       F.col("value").cast("string").alias("value"))
             for r in REFERENCES if r.table in tables and r.parent in tables]
    if not found:
        found = [spark.createDataFrame([], "table_name string, column_name string, value string")]
    counts = (reduce(lambda a, b: a.unionByName(b), found).groupBy("table_name", "column_name")
              .agg(F.count(F.lit(1)).alias("orphans"), F.countDistinct("value").alias("distinct_values")))
    # One row per declared reference: a small fixed list, broadcast to the counts.
    return F.broadcast(labels).join(counts, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", F.coalesce("orphans", F.lit(0)).cast("long").alias("orphans"),
        F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"))


CHECKS = [check_not_null, check_enum, check_length, check_primary_key, check_unique, check_foreign_keys]


def validate(tables: dict[str, DataFrame]) -> DataFrame:
    """Every violation of every check, once each: a check repeats none, and no two share a rule."""
    return reduce(DataFrame.unionByName, [check(tables) for check in CHECKS])


# Reference SQL (DuckDB dialect): one SELECT per rule and column, built from the same
# declarations, unioned.

def _sql_key(table: str) -> str:
    cols = ROW_KEY_COLUMNS[table]
    parts = [f"coalesce(CAST({_q(c)} AS VARCHAR), '')" for c in cols]
    return parts[0] if len(parts) == 1 else "concat_ws('|', " + ", ".join(parts) + ")"


def _q(column: str) -> str:
    return f'"{column}"'


def _sql_union(selects: list[str]) -> str:
    return "SELECT DISTINCT * FROM (" + "\nUNION ALL\n".join(selects) + ")"


CHECK_NOT_NULL_SQL = _sql_union([
    f"SELECT '{t}' AS table_name, 'not_null' AS rule, '{c}' AS column_name, {_sql_key(t)} AS row_key "
    f"FROM {t} WHERE {_q(c)} IS NULL"
    for t, cols in NOT_NULL.items() for c in cols])

CHECK_ENUM_SQL = _sql_union([
    f"SELECT '{t}', 'enum', '{c}', {_sql_key(t)} FROM {t} "
    f"WHERE {_q(c)} IS NOT NULL AND lower({_q(c)}) NOT IN ({', '.join(repr(v) for v in vals)})"
    for (t, c), vals in ENUMS.items()])

CHECK_LENGTH_SQL = _sql_union([
    f"SELECT '{lim.table}', 'length', '{lim.column}', {_sql_key(lim.table)} FROM {lim.table} WHERE "
    + (f"length({_q(lim.column)}) > {lim.size}" if lim.unit == "chars" else
       (f"octet_length({_q(lim.column)}) > {lim.size}" if lim.column == "profile_picture" else
        f"strlen({_q(lim.column)}) > {lim.size}"))
    for lim in LIMITS])


def _sql_pk(t: str, cols: list[str]) -> str:
    exprs = [f"lower({c})" if (t, c) in CASE_FOLDED_KEYS else c for c in cols]
    key = exprs[0] if len(exprs) == 1 else "concat_ws('|', " + ", ".join(
        f"CAST({e} AS VARCHAR)" for e in exprs) + ")"
    where = " AND ".join(f"{c} IS NOT NULL" for c in cols)
    return (f"SELECT '{t}', 'primary_key', '{','.join(cols)}', CAST({key} AS VARCHAR) FROM {t} "
            f"WHERE {where} GROUP BY {', '.join(exprs)} HAVING count(*) > 1")


CHECK_PRIMARY_KEY_SQL = _sql_union([_sql_pk(t, cols) for t, cols in PRIMARY_KEYS.items()])

CHECK_UNIQUE_SQL = _sql_union([
    f"SELECT '{t}', 'unique', '{c}', CAST(a.id AS VARCHAR) FROM {t} a "
    f"WHERE a.{c} IS NOT NULL AND (SELECT count(*) FROM {t} b WHERE lower(b.{c}) = lower(a.{c})) > 1"
    for t, c in UNIQUE])


def _sql_orphan_where(r) -> str:
    folded = (r.table, r.column) in CASE_FOLDED_KEYS
    v = f"lower(c.{r.column})" if folded else f"c.{r.column}"
    p = f"lower(p.{r.parent_column})" if folded else f"p.{r.parent_column}"
    return f"c.{r.column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {r.parent} p WHERE {p} = {v})"


CHECK_FOREIGN_KEYS_SQL = _sql_union([
    f"SELECT '{r.table}', 'foreign_key', '{r.column}', "
    f"{_sql_key(r.table).replace(chr(34), '')} FROM {r.table} c WHERE {_sql_orphan_where(r)}"
    for r in REFERENCES])

ORPHAN_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{r.table}' AS table_name, '{r.column}' AS column_name, count(*) AS orphans, "
    f"count(DISTINCT CAST(c.{r.column} AS VARCHAR)) AS distinct_values FROM {r.table} c WHERE {_sql_orphan_where(r)}"
    for r in REFERENCES)

VALIDATE_SNAPSHOT_SQL = _sql_union([
    CHECK_NOT_NULL_SQL, CHECK_ENUM_SQL, CHECK_LENGTH_SQL, CHECK_PRIMARY_KEY_SQL, CHECK_UNIQUE_SQL,
    CHECK_FOREIGN_KEYS_SQL])
