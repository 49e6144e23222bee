import pytest

from castwise.operators import constraints
from castwise.plans import quality as jobs
from tests.helpers import assert_same, duck

CASES = [
    ("check_not_null", constraints.CHECK_NOT_NULL_SQL),
    ("check_enum", constraints.CHECK_ENUM_SQL),
    ("check_length", constraints.CHECK_LENGTH_SQL),
    ("check_primary_key", constraints.CHECK_PRIMARY_KEY_SQL),
    ("check_unique", constraints.CHECK_UNIQUE_SQL),
    ("check_foreign_keys", constraints.CHECK_FOREIGN_KEYS_SQL),
    ("orphan_summary", constraints.ORPHAN_SUMMARY_SQL),
    ("validate_snapshot", constraints.VALIDATE_SNAPSHOT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, sql):
    assert_same(getattr(jobs, name)(spark, folder), duck(folder), sql)
