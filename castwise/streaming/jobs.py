"""Streaming jobs over the action log: ``(spark, folder, work=None, ...) -> DataFrame``.

``folder`` holds the snapshot tables and the action log; ``work`` is the job's folder
for its checkpoint, state and sinks (a fresh one under ``spark.checkpoint.dir`` unless
given; pass the same folder again to resume a stopped stream). Each job runs until the
data available at start is processed (``availableNow``) and returns its result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castwise.functions import latest_per_key
from castwise.operators import chat, counters, follows, friends, reads, watching
from castwise.schema import TABLES
from castwise.session import new_run_dir
from castwise.sources import read_table, table_path, write_snapshot, write_table
from castwise.sources.snapshot import is_complete
from castwise.sources.tables import conform
from castwise.streaming.state import BatchState, read_sink, write_batch_output


def action_stream(spark: SparkSession, folder: str, kinds: list[str] | None = None,
                  files_per_trigger: int | None = None, deduplicate: bool = True) -> DataFrame:
    """The action log as a stream, in file order, one row per seq.

    Deduplication keeps every seen seq (and nothing else) in the state store, so a copy is dropped
    however late it comes; no watermark is used because lateness is not bounded. Jobs that a
    repeated command does not change go without it.
    """
    reader = spark.readStream.schema(TABLES["action_log"])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # A pattern that only the log's own name matches: streams read single files by pattern only.
    df = conform(reader.parquet(table_path(folder, "action_log")[:-1] + "[t]"), "action_log")
    if kinds:
        df = df.where(F.col("kind").isin(*kinds))
    return df.dropDuplicates(["seq"]) if deduplicate else df


def _run(stream: DataFrame, work: str, process, trigger: dict | None = None) -> None:
    writer = (stream.writeStream.foreachBatch(process)
              .option("checkpointLocation", f"{work}/checkpoint"))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    writer.start().awaitTermination()


def stream_dedupe_actions(spark: SparkSession, folder: str, work: str | None = None,
                          files_per_trigger: int | None = None) -> DataFrame:
    """Append each seq once to a Parquet sink (exactly once through the sink's log)."""
    work = work or new_run_dir(spark, "stream_dedupe_actions")
    sink = f"{work}/sink/action_log"
    q = (action_stream(spark, folder, None, files_per_trigger).writeStream.format("parquet")
         .option("path", sink).option("checkpointLocation", f"{work}/checkpoint")
         .outputMode("append").trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.schema(TABLES["action_log"]).parquet(sink)


COUNTER_STATE = {
    "last": "counter string, key_a bigint, key_b bigint, seq bigint, old_id bigint, new_id bigint",
    "counters": "counter string, id bigint, value bigint",
    "category_views": "id bigint, name string, views bigint",
}
COUNTER_KEYS = {"last": counters.MOVE_KEY, "counters": ["counter", "id"], "category_views": ["id"]}


def _counter_stream(spark: SparkSession, folder: str, work: str, kinds: list[str],
                    files_per_trigger: int | None, by_category: bool = False) -> BatchState:
    """Counters from watch (and follow) commands, whatever order the commands arrive in.

    Only the command of highest seq decides where an account (watch) or a pair (follow) ends up. So
    the state is that command per account or pair, and the counters that any command touched. A batch
    takes back what the commands it replaces did to the counters and adds what its own do; a copy
    delivered later changes nothing.
    """
    users, media, fu, category = (read_table(spark, folder, n)
                                  for n in ("app_user", "media", "follow_user", "category"))
    state = BatchState(spark, work, COUNTER_STATE, COUNTER_KEYS)
    stored = counters.stored_counters(users, media)

    def process(batch: DataFrame, batch_id: int) -> None:
        moves = counters.watch_moves(watching.applied_watch_changes(batch, users, media))
        if "follow" in kinds:
            moves = moves.unionByName(counters.follow_moves(follows.applied_follow_changes(batch, users, fu)))
        moves = state.step(batch_id, "moves", moves)
        before = state.before(batch_id, "last", like=moves)
        last = state.put(batch_id, "last", counters.last_moves(before.unionByName(moves)))
        changes = state.step(batch_id, "changes", counters.counter_changes(before, last, moves))
        held = state.before(batch_id, "counters", like=changes)
        state.put(batch_id, "counters", counters.changed_counters(held, changes, stored))
        if by_category:
            views = state.step(batch_id, "views", changes.where("counter = 'viewers'").join(
                media.select("id", "category_id"), "id").groupBy(F.col("category_id").alias("id")).agg(
                F.sum("delta").alias("delta")))
            first = state.latest_before(batch_id) is None
            held = reads.category_viewers(media, category) if first else state.before(
                batch_id, "category_views", like=views)
            state.put(batch_id, "category_views", held.join(views, "id", "left").select(
                "id", "name", (F.col("views") + F.coalesce("delta", F.lit(0))).alias("views")))
        state.commit(batch_id)

    _run(action_stream(spark, folder, kinds, files_per_trigger, deduplicate=False), work, process)
    return state


def stream_counters(spark: SparkSession, folder: str, work: str | None = None,
                    files_per_trigger: int | None = None) -> DataFrame:
    """Viewer and follower counters kept current from watch, follow and unfollow commands."""
    work = work or new_run_dir(spark, "stream_counters")
    return _counter_stream(spark, folder, work, ["watch", "follow", "unfollow"],
                           files_per_trigger).final("counters")


def stream_category_viewers(spark: SparkSession, folder: str, work: str | None = None,
                            files_per_trigger: int | None = None) -> DataFrame:
    """Per-category viewer totals kept current from watch commands."""
    work = work or new_run_dir(spark, "stream_category_viewers")
    state = _counter_stream(spark, folder, work, ["watch"], files_per_trigger, by_category=True)
    if state.latest_before(1 << 62) is None:
        return reads.category_viewers(read_table(spark, folder, "media"), read_table(spark, folder, "category"))
    return state.final("category_views")


def _tables_after(spark: SparkSession, work: str, rows: DataFrame) -> str:
    """The folder for tables made from all batches of a sink; a later batch gets another one."""
    return f"{work}/tables/after={rows.agg(F.max('batch_id')).first()[0]}"


UNNUMBERED = ("seq bigint, actor_id bigint, media_id bigint, ts timestamp_ntz, text string, "
              "reason string, allowed boolean")


def stream_post_message(spark: SparkSession, folder: str, work: str | None = None,
                        files_per_trigger: int | None = None) -> DataFrame:
    """Decide chat attempts as they arrive against the snapshot at start; append allowed ones.

    A decision depends only on its own attempt, so each batch's decisions are appended
    once. Message ids rank allowed attempts by seq above the largest stored id. They are final once
    the available input is read; then the chat_message table is written with them.
    """
    work = work or new_run_dir(spark, "stream_post_message")
    media, fu, sub, users, msgs = (read_table(spark, folder, n) for n in
                                   ("media", "follow_user", "subscribe", "app_user", "chat_message"))

    def process(batch: DataFrame, batch_id: int) -> None:
        decided = chat.post_message(chat.chat_attempts(batch), media, fu, sub, users, msgs, unnumbered=True)
        write_batch_output(decided, work, "decisions", batch_id)

    _run(action_stream(spark, folder, ["chat"], files_per_trigger), work, process)
    decided = read_sink(spark, work, "decisions", UNNUMBERED)
    run = _tables_after(spark, work, decided)
    if not is_complete(spark, run):
        decided = write_table(chat.number_allowed(decided.drop("batch_id"), chat.id_base(msgs)), run, "decisions")
        write_snapshot(spark, {"chat_message": msgs.unionByName(chat.new_messages(decided))}, run)
    return spark.read.parquet(table_path(run, "decisions")).select(*chat.DECISION_COLUMNS)


def stream_chat_messages(spark: SparkSession, work: str) -> DataFrame:
    """The chat_message table that the last stream_post_message run wrote."""
    return read_table(spark, _tables_after(spark, work, read_sink(spark, work, "decisions", UNNUMBERED)), "chat_message")


CHECKED = ("seq bigint, sender_id bigint, receiver_id bigint, lo bigint, hi bigint, _valid boolean, "
           "_exists boolean, _alive boolean")
PAIR_STATE = {"pairs": "lo bigint, hi bigint, _first bigint"}
PAIR_KEYS = {"pairs": ["lo", "hi"]}


def stream_friend_requests(spark: SparkSession, folder: str, work: str | None = None,
                           files_per_trigger: int | None = None) -> DataFrame:
    """Apply friend requests as they arrive; the first valid seq per pair is the state.

    Each batch appends its requests' order-free facts and folds its valid requests into the
    per-pair first valid seq; decisions follow from the two once the available input is read, so
    the lowest seq wins even if it arrives last. Then the friend table is written with the created rows.
    """
    work = work or new_run_dir(spark, "stream_friend_requests")
    friend, users = (read_table(spark, folder, n) for n in ("friend", "app_user"))
    state = BatchState(spark, work, PAIR_STATE, PAIR_KEYS)

    def process(batch: DataFrame, batch_id: int) -> None:
        checked = friends.check_requests(friends.friend_requests(batch), friend, users)
        new = friends.first_valid(write_batch_output(checked, work, "requests", batch_id))
        held = state.before(batch_id, "pairs", like=new)
        state.put(batch_id, "pairs", held.unionByName(new).groupBy("lo", "hi").agg(F.min("_first").alias("_first")))
        state.commit(batch_id)

    _run(action_stream(spark, folder, ["friend_request"], files_per_trigger), work, process)
    checked = read_sink(spark, work, "requests", CHECKED)
    run = _tables_after(spark, work, checked)
    if not is_complete(spark, run):
        decided = write_table(friends.decide_requests(checked, state.final("pairs")), run, "decisions")
        write_snapshot(spark, {"friend": friend.unionByName(friends.created_requests(decided))}, run)
    return spark.read.parquet(table_path(run, "decisions"))


def stream_friends(spark: SparkSession, work: str) -> DataFrame:
    """The friend table that the last stream_friend_requests run wrote."""
    return read_table(spark, _tables_after(spark, work, read_sink(spark, work, "requests", CHECKED)), "friend")


ENDED_SCHEMA = ("media_id bigint, end timestamp_ntz, published boolean, detached bigint, viewers bigint, "
                "seq bigint")
ENDED_KEYS = {"ended": ["media_id"]}


def stream_end_live(spark: SparkSession, folder: str, work: str | None = None,
                    files_per_trigger: int | None = None) -> DataFrame:
    """End broadcasts as commands arrive; the ended media and their counters are the state.

    The command of highest seq sets end and published, whatever order commands arrive in.
    Watchers are detached by the first end to arrive; they no longer watch, so a later end
    of the same media detaches nobody twice.
    """
    work = work or new_run_dir(spark, "stream_end_live")
    media, users = (read_table(spark, folder, n) for n in ("media", "app_user"))
    state = BatchState(spark, work, {"ended": ENDED_SCHEMA}, ENDED_KEYS)

    def process(batch: DataFrame, batch_id: int) -> None:
        cmds = state.step(batch_id, "commands", watching.valid_end_commands(batch, media))
        prev = state.before(batch_id, "ended", like=cmds)
        gone = prev.select(F.col("media_id").alias("_g"))
        users_now = users.join(gone, users["watching_id"] == gone["_g"], "left_anti")
        pv = prev.select(F.col("media_id").alias("_m"), F.col("viewers").alias("_v"),
                         F.col("detached").alias("_d"), F.col("seq").alias("_s"),
                         F.col("end").alias("_e"), F.col("published").alias("_p"))
        media_now = (media.join(pv, media["id"] == pv["_m"], "left")
                     .withColumn("viewers", F.coalesce("_v", "viewers")).select(*media.columns))
        last = latest_per_key(cmds, ["media_id"], "seq", ["end", "published", "seq"])
        res = watching.end_live(last.select("media_id", "end", "published"), media_now, users_now)
        res = res.join(last.select("media_id", "seq"), "media_id")
        newer = F.col("_s").isNull() | (F.col("seq") > F.col("_s"))
        merged = (res.join(pv, res["media_id"] == pv["_m"], "left")
                  .select("media_id",
                          F.when(newer, F.col("end")).otherwise(F.col("_e")).alias("end"),
                          F.when(newer, F.col("published")).otherwise(F.col("_p")).alias("published"),
                          (F.col("detached") + F.coalesce("_d", F.lit(0))).cast("long").alias("detached"),
                          "viewers", F.greatest("seq", "_s").alias("seq")))
        state.put(batch_id, "ended", prev.join(res.select("media_id"), "media_id", "left_anti").unionByName(merged))
        state.commit(batch_id)

    _run(action_stream(spark, folder, ["end_live"], files_per_trigger), work, process)
    return state.final("ended").drop("seq")


def stream_ended_tables(spark: SparkSession, folder: str, work: str) -> tuple[DataFrame, DataFrame]:
    """The media and app_user tables after a stream_end_live run."""
    ended = BatchState(spark, work, {"ended": ENDED_SCHEMA}, ENDED_KEYS).final("ended")
    return watching.apply_end_live(ended, read_table(spark, folder, "media"), read_table(spark, folder, "app_user"))
