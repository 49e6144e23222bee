"""Bulk insert: append new rows to the tables and set apart those that break a declared rule.

All tables are given at once, so rows may refer to each other in any order. Every new row gets a
number when it is staged, and later steps decide by number which rows stay: a repeated key
keeps one of its rows without ever bringing them together in one task.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castwise.functions import fold, row_key
from castwise.operators.constraints import key_part, row_tests
from castwise.schema import PRIMARY_KEYS, REFERENCES, ROW_KEY_COLUMNS, UNIQUE

Stage = Callable[[DataFrame, str], DataFrame]

VIOLATION = "rule string, column_name string, rejected boolean"


def _named(table: str, faults: DataFrame) -> DataFrame:
    """The violations in ``faults``, an array column beside the row's columns."""
    key = row_key(*[key_part(table, c) for c in ROW_KEY_COLUMNS[table]])
    return faults.select(key.alias("row_key"), F.explode("_faults").alias("f")).select(
        F.lit(table).alias("table_name"), "f.rule", "f.column_name", "row_key", "f.rejected")


def _faults(tests: list[tuple]):
    """Array of (rule, column_name, rejected) of the conditions that hold."""
    found = [F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name"),
                                   F.lit(rejected).alias("rejected"))) for rule, column, cond, rejected in tests]
    return F.array_compact(F.array(*found)) if found else F.array().cast(f"array<struct<{VIOLATION}>>")


def _repeated(table: str, stored: DataFrame, new: DataFrame, stage: Stage) -> tuple[list[DataFrame], DataFrame]:
    """Numbers of the new rows whose key or unique values are not free, and their violations."""
    columns = PRIMARY_KEYS[table]
    parts = [key_part(table, c).alias(c) for c in columns]
    taken = stored.select(*parts).distinct().withColumn("_taken", F.lit(True))
    rows = new.select("_row", *parts)
    keys = stage(rows.groupBy(*columns).agg(F.count("*").alias("_n"), F.min("_row").alias("_first"))
                 .join(taken, columns, "left").where("_taken OR _n > 1"), f"keys_{table}")
    violations = [keys.withColumn("_faults", _faults([("primary_key", ",".join(columns), F.lit(True), True)]))]
    late = [stage(rows.join(keys, columns).where("_taken OR _row > _first").select("_row"), f"late_{table}")]
    for t, column in UNIQUE:
        if t != table:
            continue
        value = fold(column).alias("_v")
        held = stored.select(value).where("_v IS NOT NULL").distinct().withColumn("_taken", F.lit(True))
        values = new.select("_row", "id", value).where("_v IS NOT NULL")
        shared = stage(values.groupBy("_v").agg(F.min("id").alias("_low"), F.max("id").alias("_high"))
                       .join(held, "_v", "left").where("_taken OR _low < _high"), f"values_{table}_{column}")
        late.append(stage(values.join(shared, "_v").where("_taken OR id > _low").select("_row", "id"),
                          f"late_{table}_{column}"))
        violations.append(late[-1].withColumn("_faults", _faults([("unique", column, F.lit(True), True)])))
    return [df.select("_row") for df in late], reduce(DataFrame.union, [_named(table, v) for v in violations])


def _load_order() -> list[str]:
    """Tables after all tables whose rows theirs cannot do without."""
    needs: dict[str, set[str]] = {t: set() for t in PRIMARY_KEYS}
    for ref in REFERENCES:
        if ref.on_delete == "cascade":
            needs[ref.table].add(ref.parent)
    return list(TopologicalSorter(needs).static_order())


def _lost(table: str, refs: list, rows: DataFrame, present: dict[str, DataFrame], stage: Stage) -> DataFrame:
    """The rows with a reference that no present row answers: _row, the key columns and ``_faults``.

    Different values are looked up, not rows, so a value that many rows have is moved once.
    """
    found = rows
    for ref in refs:
        value = key_part(ref.table, ref.column)
        lost = stage(rows.select(value.alias("_value")).where("_value IS NOT NULL").distinct()
                     .join(present[ref.parent].select(F.col("_id").alias("_value")), "_value", "left_anti"),
                     f"lost_{table}_{ref.column}")
        lost = lost.select(F.col("_value").alias(f"_lost_{ref.column}"))
        found = found.join(lost, value == lost[f"_lost_{ref.column}"], "left")
    tests = [("foreign_key", r.column, F.col(f"_lost_{r.column}").isNotNull(), r.on_delete == "cascade") for r in refs]
    return stage(found.select("_row", *ROW_KEY_COLUMNS[table], _faults(tests).alias("_faults"))
                 .where(F.size("_faults") > 0), f"{refs[0].on_delete}_{table}")


def bulk_insert(stored: dict[str, DataFrame], new: dict[str, DataFrame],
                stage: Stage) -> tuple[dict[str, DataFrame], dict[str, DataFrame], DataFrame]:
    """Tables with the new rows that keep all rules, the rejected rows, and the violations.

    Both arguments hold all snapshot tables, and ``stored`` keeps the rules already. A row is rejected at the first
    of three stages that it fails: rules of its own (nulls, enumerations, lengths); its key or a unique value is
    stored or held by another new row (one row of a key stays, and the lowest id of a unique value); a
    reference finds no row that is stored or stays. References that may be null are cleared instead.
    ``stage`` writes an intermediate table and reads it back. Whole rows are staged once; after that only keys,
    references and the numbers of rejected rows are.
    """
    violations, numbered, sound, late, present = [], {}, {}, {}, {}
    for t, df in new.items():
        tests = [(rule, column, cond, True) for rule, column, cond in row_tests(t)]
        numbered[t] = stage(df.withColumn("_row", F.monotonically_increasing_id())
                            .withColumn("_faults", _faults(tests)), f"new_{t}")
        sound[t] = numbered[t].where(F.size("_faults") == 0).drop("_faults")
        late[t], repeated = _repeated(t, stored[t], sound[t], stage)
        violations += [_named(t, numbered[t]), repeated]

    def kept(table: str) -> DataFrame:
        return sound[table].join(reduce(DataFrame.union, late[table]), "_row", "left_anti")

    for t in _load_order():
        refs = [r for r in REFERENCES if r.table == t and r.on_delete == "cascade"]
        if refs:
            lost = _lost(t, refs, kept(t), present, stage)
            violations.append(_named(t, lost))
            late[t].append(lost.select("_row"))
        if any(r.parent == t for r in REFERENCES):
            key = key_part(t, PRIMARY_KEYS[t][0]).alias("_id")
            present[t] = stage(stored[t].select(key).union(kept(t).select(key)), f"present_{t}")

    tables = {t: kept(t) for t in new}
    for t in new:
        refs = [r for r in REFERENCES if r.table == t and r.on_delete == "set_null"]
        if refs:
            lost = _lost(t, refs, tables[t], present, stage)
            violations.append(_named(t, lost))
            cleared = lost.select("_row", F.col("_faults.column_name").alias("_cleared"))
            tables[t] = tables[t].join(cleared, "_row", "left").withColumns({
                r.column: F.when(~F.coalesce(F.array_contains("_cleared", r.column), F.lit(False)), F.col(r.column))
                for r in refs})
    rejected = {t: numbered[t].where(F.size("_faults") > 0).select(*new[t].columns).union(
        sound[t].join(reduce(DataFrame.union, late[t]), "_row", "left_semi").select(*new[t].columns)) for t in new}
    tables = {t: stored[t].unionByName(df.select(*new[t].columns)) for t, df in tables.items()}
    return tables, rejected, reduce(DataFrame.union, violations).distinct()
