"""Sessions are compared with a plain replay of the log, overlaps with reference SQL."""

from collections import defaultdict
from datetime import datetime

import pytest

from castwise.functions.joins import pairs_within
from castwise.operators import activity, chat, follows, reports, sessions, similar, suggestions
from castwise.plans import audience as jobs
from castwise.sources import read_table
from tests.helpers import assert_same, duck


def _replayed(log, users, media):
    """All sessions, by applying the commands one after the other."""
    watching = {u.id: [u.id, u.watching_id, None, None, None] for u in users if u.watching_id in media}
    known, done, deleted = {u.id for u in users}, [], set()
    acts = {r.seq: r for r in log if r.ts is not None and r.kind in ("watch", "end_live", "delete_user")}

    def stop(user, ts):
        if user in watching:
            done.append((*watching.pop(user)[:4], ts))

    for r in sorted(acts.values(), key=lambda r: (r.ts, r.seq)):
        if r.kind == "end_live":
            if r.publish is not None:
                for user in [u for u, s in watching.items() if s[1] == r.media_id]:
                    stop(user, r.ts)
        elif r.actor_id in known and r.actor_id not in deleted:
            if r.kind == "delete_user":
                stop(r.actor_id, r.ts)
                deleted.add(r.actor_id)
            elif r.media_id is None or r.media_id in media:
                if r.actor_id not in watching or watching[r.actor_id][1] != r.media_id:
                    stop(r.actor_id, r.ts)
                    if r.media_id is not None:
                        watching[r.actor_id] = [r.actor_id, r.media_id, r.seq, r.ts, None]
    return done + [tuple(s) for s in watching.values()]


def _audience(sessions, times):
    """Viewers, seconds and peak per media, counted session by session."""
    found, by_media = set(), defaultdict(list)
    for s in sessions:
        by_media[s[1]].append((s[0], s[3] or min(times), s[4] or max(times), s[4] is None))
    for m, rows in by_media.items():
        peak, at = 0, None
        for moment in sorted({r[1] for r in rows}):
            n = sum(a <= moment and (still or moment < b) for _, a, b, still in rows)
            peak, at = (n, moment) if n > peak else (peak, at)
        seconds = sum((b - a).total_seconds() for _, a, b, _ in rows)
        found.add((m, len({r[0] for r in rows}), round(seconds, 3), peak, at))
    return found


def test_sessions_and_audience_match_a_replay(spark, folder):
    log = read_table(spark, folder, "action_log").select("seq", "ts", "kind", "actor_id", "media_id", "publish").collect()
    users = read_table(spark, folder, "app_user").select("id", "watching_id").collect()
    media = {r.id for r in read_table(spark, folder, "media").select("id").collect()}
    want = _replayed(log, users, media)
    got = [tuple(r) for r in jobs.viewing_sessions(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == set(want)
    result = {(r[0], r[1], round(r[2], 3), r[3], r[4]) for r in jobs.broadcast_audience(spark, folder).collect()}
    assert result == _audience(want, [r.ts for r in log if r.ts])


@pytest.mark.parametrize("name,sql", [("similar_streamers", similar.SIMILAR_STREAMERS_SQL),
                                      ("recommend_streamers", similar.RECOMMEND_STREAMERS_SQL),
                                      ("suggest_friends", suggestions.SUGGEST_FRIENDS_SQL),
                                      ("active_users", activity.ACTIVE_USERS_SQL)])
def test_matches_reference_sql(spark, folder, name, sql):
    assert_same(getattr(jobs, name)(spark, folder), duck(folder), sql)


def test_daily_report_matches_reference_sql(spark, folder):
    con = duck(folder)
    con.register("session", jobs.viewing_sessions(spark, folder).toArrow())
    con.execute(f"CREATE TABLE decision AS {chat.POST_MESSAGE_IN_ORDER_SQL}")
    con.execute(f"CREATE TABLE follow_change AS {follows.EFFECTIVE_FOLLOW_SQL}")
    assert_same(jobs.streamer_daily_report(spark, folder), con, reports.STREAMER_DAILY_REPORT_SQL)


def test_long_sessions_are_joined_whole_and_count_on_each_day(spark):
    at = lambda day, hour: datetime(2026, 3, day, hour)
    found = spark.createDataFrame([
        (1, 10, at(1, 12), at(4, 6)), (1, 11, at(4, 6), at(4, 8)), (2, 11, at(2, 0), at(3, 0)), (2, 10, at(5, 1), at(5, 1)),
        (3, 12, None, at(2, 1)), (3, 10, at(6, 23), None)],
        "user_id long, media_id long, started_at timestamp_ntz, ended_at timestamp_ntz")
    log = spark.createDataFrame([(at(1, 0),), (at(7, 2),)], "ts timestamp_ntz")
    media = spark.createDataFrame([(10, 7), (11, 7), (12, 8)], "id long, streamer_id long")
    result = sessions.daily_audience(found, log, media)
    assert {(r[0], r[1].day, r[2] / 3600, r[3]) for r in result.collect()} == {
        (7, 1, 12, 1), (7, 2, 48, 2), (7, 3, 24, 1), (7, 4, 8, 1), (7, 6, 1, 1), (7, 7, 2, 1), (8, 1, 24, 1), (8, 2, 1, 1)}
    # Days are spread out last, from sums: above that step no plan node works on users.
    plan = result._jdf.queryExecution().optimizedPlan().toString()
    assert "sequence(" in plan and "user_id" not in plan[:plan.index("sequence(")]


def test_pairs_of_a_large_group_are_whole(spark):
    rows = spark.createDataFrame([("large", i) for i in range(40)] + [("small", 3), ("small", 5), ("one", 1)],
                                 "team string, person long")
    got = sorted(tuple(r) for r in pairs_within(rows, "team", "person", lambda df, name: df, tile=7).collect())
    assert got == sorted([(a, b) for a in range(40) for b in range(a + 1, 40)] + [(3, 5)])
