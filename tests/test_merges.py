"""Merged tables break no rule that the merge is for, and what is removed equals a plain search."""

from collections import Counter, defaultdict

from castwise.operators import constraints, merges
from castwise.plans.merges import merge_duplicates
from castwise.schema import SNAPSHOT_TABLES
from castwise.session import new_run_dir
from castwise.sources import load_tables, write_table


def _removed(tables):
    """(table, id) -> lowest id reachable over shared values."""
    found = {}
    for table, columns in (("app_user", ["username", "email"]), ("category", ["name"]), ("team", ["name"])):
        near = defaultdict(set)
        for r in tables[table].select("id", *[constraints.fold(c).alias(c) for c in columns]).collect():
            for c in columns:
                if r[c] is not None:
                    near["id", r.id].add((c, r[c]))
                    near[c, r[c]].add(("id", r.id))
        seen = set()
        for start in sorted(n for n in near if n[0] == "id"):
            queue = [start]
            while queue:
                node = queue.pop()
                if node not in seen:
                    seen.add(node)
                    queue.extend(near[node])
                    if node[0] == "id" and node != start:
                        found[table, node[1]] = start[1]
    return found


def _drift(tables):
    """Stored minus counted followers and viewers, per id."""
    followers = Counter(s for _, s in {tuple(r) for r in tables["follow_user"].select("follower_id", "streamer_id").collect()})
    watching = Counter(r[0] for r in tables["app_user"].select("watching_id").collect())
    return ({r.id: r.followers - followers[r.id] for r in tables["app_user"].select("id", "followers").collect()},
            {r.id: r.viewers - watching[r.id] for r in tables["media"].select("id", "viewers").collect()})


def test_merge_keeps_rules_references_and_counters(spark, folder):
    old = load_tables(spark, folder, SNAPSHOT_TABLES)
    target = new_run_dir(spark, "merge_test")
    report = merge_duplicates(spark, folder, target).collect()
    want = _removed(old)
    assert want and {(r.table_name, r.id): r.kept_id for r in report} == want and len(report) == len(want)
    named = Counter((r.parent, x[0]) for r in merges.MOVING for x in old[r.table].select(r.column).collect())
    assert all(r.moved == named[r.table_name, r.id] for r in report)

    new = load_tables(spark, target, SNAPSHOT_TABLES)
    assert constraints.check_unique(new).count() == 0
    for r in merges.MOVING:
        kept, known = ({x[0] for x in t[r.parent].select("id").collect()} for t in (new, old))
        lost = {x[0] for x in new[r.table].select(r.column).distinct().collect()} - kept - {None}
        assert not lost & known
    before, after = _drift(old), _drift(new)
    assert all(before[i][k] == v for i in (0, 1) for k, v in after[i].items())


def test_chains_of_shared_values_are_one_group(spark):
    # Made-up accounts: each shares its name with the one before or its address with the one after.
    people = spark.createDataFrame([(i * 37 % 101, f"N{i // 2}", f"m{(i + 1) // 2}") for i in range(1, 60)]
                                   + [(500, "other", None), (501, "Other ", None)], "id long, username string, email string")
    run = new_run_dir(spark, "chain_test")
    found = merges.duplicates(people, "app_user", lambda df, name: write_table(df, run, name))
    got = {r.id: r.kept_id for r in found.collect()}
    ids = sorted(i * 37 % 101 for i in range(1, 60))
    assert got == {i: ids[0] for i in ids[1:]}
