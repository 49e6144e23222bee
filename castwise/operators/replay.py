"""Replaying the whole action log, all command kinds interleaved in seq order.

Commands interact only through a few kinds of state, and each interaction is an "as of
seq" lookup that Spark can answer for all commands at once:

- an account deleted at seq d is no user for any command after d, and its broadcasts are
  gone from then on (its cascade is applied once, at the end, to the final tables);
- a watcher stays on its broadcast until its next watch command, unless the broadcast is
  ended or deleted first: each watch interval looks up the first such event after its
  start, which also counts the watchers each end detaches;
- chat decisions see the ends and follow changes of lower seq (``chat.post_message_in_order``);
- friend requests and follows use the batch rules with users checked as of their seq.

No loop runs per command or per batch of commands; the lookups are joins, aggregates and
skew-safe carry-forwards.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castwise.functions import carry_forward, latest_per_key
from castwise.operators import chat, deletes, follows, friends, watching
from castwise.operators.actions import commands, known_ids, with_flag
from castwise.session import output_root

# Stands for "before every command" and "after every command" in seq comparisons.
BEFORE_ALL = -(1 << 62)
AFTER_ALL = 1 << 62


@dataclass
class Replay:
    tables: dict[str, DataFrame]
    chat_decisions: DataFrame
    friend_decisions: DataFrame


def deletions(log: DataFrame, app_user: DataFrame) -> DataFrame:
    """(user_id, deleted_at): the first delete command of each existing account."""
    d = (log.where("kind = 'delete_user'").groupBy(F.col("actor_id").alias("user_id"))
         .agg(F.min("seq").alias("deleted_at")))
    return d.join(app_user.select(F.col("id").alias("user_id")).distinct(), "user_id", "left_semi")


def _alive(df: DataFrame, col: str, dels: DataFrame, flag: str) -> DataFrame:
    """Add ``flag``: ``col`` is not an account deleted before the row's seq."""
    d = dels.select(F.col("user_id").alias(f"{flag}_u"), F.col("deleted_at").alias(f"{flag}_d"))
    return (df.join(d, df[col] == d[f"{flag}_u"], "left")
            .withColumn(flag, ~F.coalesce(F.col(f"{flag}_d") < F.col("seq"), F.lit(False)))
            .drop(f"{flag}_u", f"{flag}_d"))


def media_deletions(media: DataFrame, dels: DataFrame) -> DataFrame:
    """(media_id, deleted_at): broadcasts removed with their streamer's account."""
    return media.join(dels, media["streamer_id"] == dels["user_id"]).select(
        F.col("id").alias("media_id"), "deleted_at")


def _watch_intervals(log: DataFrame, users: DataFrame, media: DataFrame, dels: DataFrame,
                     media_dels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Applied watch commands (seq, actor_id, new_id) and every watch interval.

    An interval is (actor_id, w, start, end): the account watches w from ``start`` (a
    command's seq, or before all for the stored value) until its next applied command, its
    deletion, or forever.
    """
    cmds = commands(log, "watch", columns=["seq", "actor_id", F.col("media_id").alias("new_id")], copies=False)
    cmds = cmds.join(users.select(F.col("id").alias("actor_id")), "actor_id")
    cmds = _alive(cmds, "actor_id", dels, "_a_ok")
    cmds = with_flag(cmds, "new_id", known_ids(media), "_m_known")
    md = media_dels.select(F.col("media_id").alias("_md"), F.col("deleted_at").alias("_mdat"))
    cmds = (cmds.join(md, cmds["new_id"] == md["_md"], "left")
            .where(F.col("_a_ok") & (F.col("new_id").isNull() | (
                F.col("_m_known") & ~F.coalesce(F.col("_mdat") < F.col("seq"), F.lit(False)))))
            .select("seq", "actor_id", "new_id"))
    # Next applied command of the same account: carry forward in descending seq order.
    nxt = carry_forward(cmds.withColumn("_neg", -F.col("seq")).withColumn("_v", F.struct(F.col("seq").alias("s"))),
                        ["actor_id"], "_neg", "_v", "_next").select(
        "seq", "actor_id", "new_id", F.col("_next.s").alias("_next_seq"))
    first = cmds.groupBy("actor_id").agg(F.min("seq").alias("_first"))
    d = dels.select(F.col("user_id").alias("actor_id"), "deleted_at")
    initial = (users.select(F.col("id").alias("actor_id"), F.col("watching_id").alias("w"))
               .join(first, "actor_id", "left")
               .select("actor_id", "w", F.lit(BEFORE_ALL).cast("long").alias("start"),
                       F.coalesce("_first", F.lit(AFTER_ALL)).cast("long").alias("end")))
    later = nxt.select("actor_id", F.col("new_id").alias("w"), F.col("seq").alias("start"),
                       F.coalesce("_next_seq", F.lit(AFTER_ALL)).cast("long").alias("end"))
    intervals = (initial.unionByName(later).join(d, "actor_id", "left")
                 .withColumn("end", F.least("end", F.coalesce("deleted_at", F.lit(AFTER_ALL))))
                 .drop("deleted_at"))
    return cmds, intervals


def _detach(intervals: DataFrame, events: DataFrame) -> DataFrame:
    """Add to each interval the first end or deletion of its broadcast after its start.

    ``events`` are (seq, media_id, is_end). The interval is cut short (detached) when that
    event comes before its end. Stored-value intervals all start before every command, so
    they take each broadcast's first event from an aggregate; command intervals have
    distinct starts and use a carry-forward in descending seq order.
    """
    ev = F.struct(F.col("seq").alias("s"), "is_end")
    first = events.groupBy(F.col("media_id").alias("_fm")).agg(F.min_by(ev, F.col("seq")).alias("_ev"))
    initial = intervals.where(F.col("start") == BEFORE_ALL)
    initial = initial.join(first, initial["w"] == first["_fm"], "left").drop("_fm")

    later = intervals.where(F.col("start") != BEFORE_ALL)
    asks = later.where(F.col("w").isNotNull()).select(
        F.col("start").alias("seq"), F.col("w").alias("media_id"),
        F.lit(None).cast("struct<s:bigint,is_end:boolean>").alias("_v"), F.lit(True).alias("_ask"))
    marks = events.select("seq", "media_id", ev.alias("_v"), F.lit(False).alias("_ask"))
    found = carry_forward(asks.unionByName(marks).withColumn("_neg", -F.col("seq")),
                          ["media_id"], "_neg", "_v", "_ev")
    found = found.where("_ask").select(F.col("seq").alias("_start"), "_ev")
    later = later.join(found, later["start"] == found["_start"], "left").drop("_start")

    j = initial.unionByName(later)
    cut = F.col("_ev").isNotNull() & (F.col("_ev.s") < F.col("end"))
    return j.select("actor_id", "w", "start", "end", cut.alias("detached"),
                    F.when(cut, F.col("_ev.s")).alias("detached_at"),
                    F.when(cut, F.col("_ev.is_end")).alias("by_end"))


def replay(tables: dict[str, DataFrame], log: DataFrame, stage=None) -> Replay:
    """Apply every command of ``log`` to the snapshot ``tables`` in seq order.

    ``stage(df, name)`` stores an intermediate table and returns a DataFrame reading it
    (the job writes into its run folder; by default a reliable checkpoint in the shared
    checkpoint folder). It keeps each stage's plan small and lets a lost executor cost
    one stage, not the whole replay.
    """
    if stage is None:
        output_root(log.sparkSession)
    keep = stage or (lambda df, name: df.checkpoint())
    users, media, fu, sub, friend, msgs = (tables[n] for n in (
        "app_user", "media", "follow_user", "subscribe", "friend", "chat_message"))
    log = keep(commands(log, "watch", "follow", "unfollow", "end_live", "chat", "friend_request", "delete_user", columns=[
        "seq", "ts", "kind", "actor_id", "media_id", "target_user_id", "text", "publish"]), "commands")
    dels = keep(deletions(log, users), "deletions")
    mdels = keep(media_deletions(media, dels), "media_deletions")
    md = mdels.select(F.col("media_id").alias("_md"), F.col("deleted_at").alias("_mdat"))

    # Ends of broadcasts that still exist at the command.
    ends = watching.valid_end_commands(log, media, copies=False)
    ends = keep(ends.join(md, ends["media_id"] == md["_md"], "left")
                .where(~F.coalesce(F.col("_mdat") < F.col("seq"), F.lit(False))).drop("_md", "_mdat"), "ends")

    # Follows, with both accounts checked as of the command.
    applied_f = follows.applied_follow_changes(log, users, fu, copies=False)
    applied_f = _alive(_alive(applied_f, "follower_id", dels, "_fa"), "streamer_id", dels, "_sa")
    eff_f = keep(follows.effective_follow_changes(
        applied_f.where(F.col("_fa") & F.col("_sa")).drop("_fa", "_sa")), "follow_changes")
    followers = keep(follows.update_followers_counter(eff_f, users), "followers")
    edges, followed = follows.apply_follows(fu, users, eff_f, followers)
    edges = keep(edges, "follow_user")

    # Watching: each command's old value is where the previous interval left the account.
    cmds, intervals = _watch_intervals(log, users, media, dels, mdels)
    cmds, intervals = keep(cmds, "watch_commands"), keep(intervals, "watch_intervals")
    events = ends.select("seq", "media_id", F.lit(True).alias("is_end")).unionByName(
        mdels.select(F.col("deleted_at").alias("seq"), "media_id", F.lit(False).alias("is_end")))
    iv = keep(_detach(intervals, events).withColumn(
        "value_at_end", F.when(F.col("detached"), F.lit(None).cast("long")).otherwise(F.col("w"))),
        "watch_detached")
    prev = iv.select("actor_id", F.col("end").alias("seq"), F.col("value_at_end").alias("old_id"))
    moves = cmds.join(prev, ["actor_id", "seq"]).where(~F.col("old_id").eqNullSafe(F.col("new_id")))
    # Only what changes is stored; whole rows of both tables are joined with it once, when the snapshot is written.
    delta = watching.deltas(moves.select(F.lit("viewers").alias("counter"), "old_id", "new_id")).select("id", "delta")
    detached = iv.where(F.col("detached") & F.col("by_end")).select(F.col("w").alias("id"), F.lit(-1).alias("delta"))
    last_end = latest_per_key(ends, ["media_id"], "seq", ["end", "published"]).select(
        F.col("media_id").alias("id"), F.struct("end", "published").alias("_end"))
    changed = keep(delta.unionByName(detached).groupBy("id").agg(F.sum("delta").alias("_net"))
                   .join(last_end, "id", "full"), "media_changes")
    new_media = (media.join(changed, "id", "left")
                 .withColumn("viewers", F.col("viewers") + F.coalesce("_net", F.lit(0)))
                 .withColumn("end", F.when(F.col("_end").isNotNull(), F.col("_end.end")).otherwise(F.col("end")))
                 .withColumn("published", F.when(F.col("_end").isNotNull(), F.col("_end.published"))
                             .otherwise(F.col("published")))
                 .select(*media.columns))
    final = latest_per_key(iv, ["actor_id"], "start", ["value_at_end"]).select(
        F.col("actor_id").alias("id"), F.struct("value_at_end").alias("_last"))
    moved = keep(users.select("id", "watching_id").join(final, "id")
                 .where(~F.col("watching_id").eqNullSafe(F.col("_last.value_at_end"))).select("id", "_last"), "users_moved")
    new_users = (followed.join(moved, "id", "left")
                 .withColumn("watching_id", F.when(F.col("_last").isNotNull(), F.col("_last.value_at_end"))
                             .otherwise(F.col("watching_id")))
                 .select(*users.columns))

    # Chat sees ends and follow changes before it; requests see accounts as of their seq.
    chat_dec = keep(chat.post_message_in_order(chat.chat_attempts(log, copies=False), ends, eff_f, media, fu, sub,
                                               tables["app_user"], msgs, deletions=dels, stage=keep),
                    "chat_decisions")
    friend_dec = keep(friends.send_friend_request(friends.friend_requests(log, copies=False), friend, tables["app_user"],
                                                  deletions=dels, stage=keep), "friend_decisions")
    updated = dict(tables)
    updated.update({
        "app_user": new_users, "media": new_media, "follow_user": edges,
        "friend": friend.unionByName(friends.created_requests(friend_dec)),
        "chat_message": msgs.unionByName(chat.new_messages(chat_dec)),
    })
    # Deleted accounts go last, with all they left behind.
    result = deletes.cascade_delete(updated, "app_user", dels.select(F.col("user_id").alias("key")), stage=keep)
    return Replay(result.tables, chat_dec, friend_dec)
