import pytest

from castwise.operators import constraints, counters, deletes
from castwise.plans import deletes as jobs
from castwise.schema import SNAPSHOT_TABLES
from castwise.sources import load_tables
from tests.helpers import assert_same, duck, rows


def test_delete_accounts_matches_reference_sql(spark, folder):
    assert_same(jobs.delete_accounts(spark, folder), duck(folder), deletes.DELETE_ACCOUNTS_SQL)


# Keys chosen per table: ids present in the data plus one that matches nothing.
KEY_SQL = {
    "app_user": "SELECT id FROM app_user WHERE id % 97 = 3 UNION ALL SELECT -5",
    "media": "SELECT id FROM media WHERE id % 53 = 1",
    "category": "SELECT id FROM category WHERE lower(name) IN "
                "(SELECT lower(name) FROM category GROUP BY 1 HAVING count(*) > 1)",
    "team": "SELECT id FROM team WHERE id % 3 = 0",
    "tag": "SELECT upper(name) FROM tag WHERE length(name) % 4 = 0",
}


@pytest.mark.parametrize("table", sorted(KEY_SQL))
def test_cascade_delete_matches_reference_sql(spark, folder, table):
    con = duck(folder)
    keys = [r[0] for r in con.execute(KEY_SQL[table]).fetchall()]
    dtype = "string" if table == "tag" else "bigint"
    key_df = spark.createDataFrame([(k,) for k in keys], f"key {dtype}")
    report = jobs.cascade_delete(spark, folder, table, key_df)
    assert_same(report, con, deletes.cascade_report_sql(table, KEY_SQL[table]))


def test_cascade_delete_leaves_no_new_orphans_or_drift(spark, folder):
    tables = load_tables(spark, folder, SNAPSHOT_TABLES)
    keys = spark.createDataFrame([(k,) for k in range(0, 400, 7)], "key bigint")
    result = deletes.cascade_delete(tables, "app_user", keys)
    before = {r[1:] for r in rows(constraints.check_foreign_keys(tables))}
    after = {r[1:] for r in rows(constraints.check_foreign_keys(result.tables))}
    assert after <= before
    drift_before = {(r[0], r[1]): r[2] - r[3] for r in rows(counters.reconcile_counters(
        tables["app_user"], tables["media"], tables["follow_user"]))}
    drift_after = {(r[0], r[1]): r[2] - r[3] for r in rows(counters.reconcile_counters(
        result.tables["app_user"], result.tables["media"], result.tables["follow_user"]))}
    for key, value in drift_after.items():
        assert drift_before.get(key, 0) == value
