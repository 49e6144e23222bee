import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq

from castwise.operators import chat, constraints, counters, follows, friends, replay, watching
from castwise.schema import SNAPSHOT_TABLES, TABLES
from castwise.sources import load_tables, read_table
from tests.helpers import rows


def _without(folder: str, kinds: list[str]) -> str:
    """A copy of the folder whose action log lacks the given kinds; other tables are links."""
    out = tempfile.mkdtemp(prefix="castwise-replay-")
    for name in TABLES:
        if name != "action_log":
            os.symlink(os.path.join(folder, f"{name}.parquet"), os.path.join(out, f"{name}.parquet"))
    log = pq.read_table(os.path.join(folder, "action_log.parquet"))
    keep = pc.invert(pc.is_in(log["kind"], value_set=__import__("pyarrow").array(kinds)))
    pq.write_table(log.filter(keep), os.path.join(out, "action_log.parquet"))
    return out


def _drift(t):
    return {(r[0], r[1]): r[2] - r[3] for r in rows(counters.reconcile_counters(
        t["app_user"], t["media"], t["follow_user"]))}


def test_replay_keeps_drift_and_leaves_no_new_orphans(spark, folder):
    tables = load_tables(spark, folder, SNAPSHOT_TABLES)
    result = replay.replay(tables, read_table(spark, folder, "action_log"))
    before, after = _drift(tables), _drift(result.tables)
    for key, value in after.items():
        assert before.get(key, 0) == value, key
    old = {r[1:] for r in rows(constraints.check_foreign_keys(tables))}
    new = {r[1:] for r in rows(constraints.check_foreign_keys(result.tables))}
    assert new <= old


def test_replay_without_deletes_and_ends_equals_single_kind_jobs(spark, folder):
    src = _without(folder, ["delete_user", "end_live"])
    tables = load_tables(spark, src, SNAPSHOT_TABLES)
    log = read_table(spark, src, "action_log")
    result = replay.replay(tables, log)
    users, media, fu = tables["app_user"], tables["media"], tables["follow_user"]

    applied = watching.applied_watch_changes(log, users, media)
    viewers = {r[0]: r[2] for r in rows(watching.update_watching_counter(
        watching.effective_watch_changes(applied), media))}
    got_media = {r[0]: r[1] for r in rows(result.tables["media"].select("id", "viewers"))}
    for media_id, value in viewers.items():
        assert got_media[media_id] == value

    eff_f = follows.effective_follow_changes(follows.applied_follow_changes(log, users, fu))
    fol = {r[0]: r[2] for r in rows(follows.update_followers_counter(eff_f, users))}
    got_users = {r[0]: (r[1], r[2]) for r in rows(result.tables["app_user"].select("id", "followers", "watching_id"))}
    for user_id, value in fol.items():
        assert got_users[user_id][0] == value
    for r in rows(watching.watching_after_changes(applied)):
        assert got_users[r[0]][1] == r[2]

    ends = watching.valid_end_commands(log, media)
    in_order = chat.post_message_in_order(chat.chat_attempts(log), ends, eff_f, media, fu,
                                          tables["subscribe"], users, tables["chat_message"])
    assert rows(result.chat_decisions.select(*chat.DECISION_COLUMNS)) == rows(
        in_order.select(*chat.DECISION_COLUMNS))
    assert rows(result.friend_decisions) == rows(
        friends.send_friend_request(friends.friend_requests(log), tables["friend"], users))


def test_replay_stages_changes_not_whole_rows(spark):
    staged = {}
    empty = {t: spark.createDataFrame([], schema) for t, schema in TABLES.items()}
    replay.replay({t: empty[t] for t in SNAPSHOT_TABLES}, empty["action_log"],
                  lambda df, name: staged.setdefault(name, spark.createDataFrame([], df.schema)))
    assert not [name for name, df in staged.items() if {"password", "title"} & set(df.columns)]
    assert [name for name, df in staged.items() if "text" in df.columns] == ["commands", "chat_decisions"]
