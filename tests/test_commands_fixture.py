"""Hand-built command batches. All rows here are made up for the test."""

import datetime as dt

from castwise.operators import follows, friends, watching
from castwise.schema import TABLES

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def _df(spark, name, rows):
    return spark.createDataFrame(rows, TABLES[name])


def _users(spark, watching_ids, followers=None):
    return _df(spark, "app_user", [
        (i, f"u{i}", f"u{i}@example.test", "pw", None, None, "online", 0, (followers or {}).get(i, 0),
         None, watching_ids.get(i), None) for i in range(1, 9)])


def _log(spark, rows):
    """rows: (seq, kind, actor, media, target, publish), all at T0 + seq seconds."""
    return _df(spark, "action_log", [
        (seq, T0 + dt.timedelta(seconds=seq), T0, kind, actor, media, target, None, publish)
        for seq, kind, actor, media, target, publish in rows])


def test_friend_requests_first_per_pair_wins(spark):
    users = _users(spark, {})
    friend = _df(spark, "friend", [(7, 5, True), (6, 8, False), (99, 3, True)])
    log = _log(spark, [
        (1, "friend_request", 5, None, 7, None),   # stored as (7, 5): exists
        (2, "friend_request", 8, None, 6, None),   # stored pending (6, 8): exists
        (3, "friend_request", 4, None, 4, None),   # a self-request is a pair like any other
        (4, "friend_request", 5, None, 8, None),   # new pair: created
        (5, "friend_request", 8, None, 5, None),   # same pair reversed, later: exists
        (6, "friend_request", 1, None, 42, None),  # unknown receiver: invalid
        (7, "friend_request", 3, None, 99, None),  # stored pair with an unknown sender: exists
        (8, "friend_request", 2, None, None, None),  # no receiver: invalid
        (4, "friend_request", 5, None, 8, None),   # a redelivered copy
    ])
    got = {r["seq"]: r["reason"] for r in friends.send_friend_request(
        friends.friend_requests(log), friend, users).collect()}
    assert got == {1: "exists", 2: "exists", 3: "ok", 4: "ok", 5: "exists", 6: "invalid",
                   7: "exists", 8: "invalid"}


def test_watch_changes_move_counters_and_skip_bad_rows(spark):
    users = _users(spark, {1: 12, 2: 12, 5: 11, 7: 14})
    media = _df(spark, "media", [
        (m, f"f{m}", f"t{m}", T0, None, False, 0, v, None, None, 1, 1) for m, v in [(11, 1), (12, 2), (13, 5), (14, 0)]])
    log = _log(spark, [
        (1, "watch", 5, 12, None, None),   # 11 -> 12
        (2, "watch", 1, 12, None, None),   # stays on 12: nothing
        (3, "watch", 2, None, None, None),  # stops watching 12
        (4, "watch", 7, 77, None, None),   # unknown media: skipped
        (5, "watch", 99, 13, None, None),  # unknown user: skipped
        (6, "watch", 5, 11, None, None),   # back 12 -> 11
        (7, "watch", 3, 13, None, None),   # starts watching 13
    ])
    applied = watching.applied_watch_changes(log, users, media)
    eff = {r["seq"]: (r["old_id"], r["new_id"]) for r in watching.effective_watch_changes(applied).collect()}
    assert eff == {1: (11, 12), 3: (12, None), 6: (12, 11), 7: (None, 13)}
    after = {r["media_id"]: (r["viewers_before"], r["viewers_after"]) for r in
             watching.update_watching_counter(watching.effective_watch_changes(applied), media).collect()}
    assert after == {11: (1, 1), 12: (2, 1), 13: (5, 6)}


def test_follow_and_unfollow_change_real_edges_only(spark):
    users = _users(spark, {}, followers={3: 1, 6: 5})
    fu = _df(spark, "follow_user", [(8, 3, T0), (8, 3, T0), (1, 6, T0)])
    log = _log(spark, [
        (1, "follow", 2, None, 3, None),    # new edge: +1
        (2, "unfollow", 8, None, 3, None),  # stored edge (twice): -1, both rows go
        (3, "follow", 8, None, 3, None),    # again: +1
        (4, "follow", 8, None, 3, None),    # already following: nothing
        (5, "unfollow", 4, None, 6, None),  # no such edge: nothing
        (6, "follow", 5, None, 5, None),    # a self-follow is an edge like any other
    ])
    applied = follows.applied_follow_changes(log, users, fu)
    eff = follows.effective_follow_changes(applied)
    assert sorted(r["seq"] for r in eff.collect()) == [1, 2, 3, 6]
    counts = {r["streamer_id"]: (r["followers_before"], r["followers_after"]) for r in
              follows.update_followers_counter(eff, users).collect()}
    assert counts == {3: (1, 2), 5: (0, 1)}
    edges, _ = follows.apply_follows(fu, users, eff, follows.update_followers_counter(eff, users))
    pairs = sorted((r["follower_id"], r["streamer_id"], r["begin"]) for r in edges.collect())
    assert pairs == [(1, 6, T0), (2, 3, T0 + dt.timedelta(seconds=1)), (5, 5, T0 + dt.timedelta(seconds=6)),
                     (8, 3, T0 + dt.timedelta(seconds=3))]


def test_end_live_detaches_watchers_and_keeps_drift(spark):
    users = _users(spark, {2: 12, 6: 12, 7: 12, 8: 14})
    media = _df(spark, "media", [
        (m, f"f{m}", f"t{m}", T0, None, False, 0, v, None, None, 1, 1) for m, v in [(12, 4), (13, 1), (14, 1)]])
    log = _log(spark, [
        (1, "end_live", 1, 12, None, True),
        (2, "end_live", 1, 12, None, False),   # ending twice: the later command's values win
        (3, "end_live", 1, 42, None, True),   # unknown media: nothing
        (4, "end_live", 1, 14, None, None),    # no publish flag: nothing
    ])
    got = {r["media_id"]: (r["end"], r["published"], r["detached"], r["viewers"]) for r in
           watching.end_live(watching.end_commands(log, media), media, users).collect()}
    assert got == {12: (T0 + dt.timedelta(seconds=2), False, 3, 1)}
