"""Jobs that apply the action log's commands: ``(spark, folder) -> DataFrame``.

Jobs that change tables write them as a new snapshot folder under the session's shared
output folder (``spark.checkpoint.dir``), result first: derived tables are built from the
written result, so no plan runs twice, and the manifest written last marks the run
complete. A rerun writes a fresh folder, so nothing is appended twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from castwise.operators import actions, chat, counters, follows, friends, watching
from castwise.session import new_run_dir
from castwise.sources import read_table, table_path, write_snapshot, write_table


def _t(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


def dedupe_actions(spark: SparkSession, folder: str) -> DataFrame:
    (log,) = _t(spark, folder, "action_log")
    return actions.dedupe_actions(log)


def quarantine_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Report unappliable commands; the full rows go to a quarantine table."""
    log, users = _t(spark, folder, "action_log", "app_user")
    run = new_run_dir(spark, "quarantine_actions")
    write_snapshot(spark, {"quarantine": actions.quarantine_actions(log, users)}, run)
    return spark.read.parquet(table_path(run, "quarantine")).select("seq", "kind", "reason")


def _stager(run: str):
    """Store an intermediate table under the run folder and read it back."""
    def stage(df: DataFrame, name: str) -> DataFrame:
        return write_table(df, f"{run}/_stages", name)
    return stage


def _decisions(spark: SparkSession, folder: str, run: str | None = None) -> tuple[DataFrame, DataFrame]:
    log, media, fu, sub, users, msgs = _t(
        spark, folder, "action_log", "media", "follow_user", "subscribe", "app_user", "chat_message")
    stage = _stager(run or new_run_dir(spark, "chat_decisions"))
    return chat.post_message(chat.chat_attempts(log), media, fu, sub, users, msgs, stage=stage), msgs


def post_message(spark: SparkSession, folder: str) -> DataFrame:
    """Decide all chat attempts and write chat_message with the allowed ones appended."""
    run = new_run_dir(spark, "post_message")
    decisions, msgs = _decisions(spark, folder, run)
    decided = write_table(decisions, run, "decisions")
    write_snapshot(spark, {"chat_message": msgs.unionByName(chat.new_messages(decided))}, run)
    return decided.select(*chat.DECISION_COLUMNS)


def post_message_in_order(spark: SparkSession, folder: str) -> DataFrame:
    """Decide chat attempts in log order and write chat_message with the allowed ones appended."""
    log, media, fu, sub, users, msgs = _t(
        spark, folder, "action_log", "media", "follow_user", "subscribe", "app_user", "chat_message")
    ends = watching.valid_end_commands(log, media)
    changes = follows.effective_follow_changes(follows.applied_follow_changes(log, users, fu))
    run = new_run_dir(spark, "post_message_in_order")
    decisions = chat.post_message_in_order(chat.chat_attempts(log), ends, changes, media, fu, sub, users, msgs,
                                           stage=_stager(run))
    decided = write_table(decisions, run, "decisions")
    write_snapshot(spark, {"chat_message": msgs.unionByName(chat.new_messages(decided))}, run)
    return decided.select(*chat.DECISION_COLUMNS)


def chat_decision_summary(spark: SparkSession, folder: str) -> DataFrame:
    decisions, _ = _decisions(spark, folder)
    return chat.chat_decision_summary(decisions)


def chat_messages_per_media(spark: SparkSession, folder: str) -> DataFrame:
    decisions, msgs = _decisions(spark, folder)
    return chat.chat_messages_per_media(msgs, chat.new_messages(decisions))


def assign_ids(spark: SparkSession, folder: str, high_water: int | None = None) -> DataFrame:
    """Ids for every chat command taken as a new chat_message row."""
    log, msgs = _t(spark, folder, "action_log", "chat_message")
    return chat.assign_ids(chat.chat_attempts(log), msgs, high_water)


def approx_chat_senders(spark: SparkSession, folder: str) -> DataFrame:
    (msgs,) = _t(spark, folder, "chat_message")
    return chat.approx_chat_senders(msgs)


def _friend_decisions(spark: SparkSession, folder: str, run: str | None = None) -> tuple[DataFrame, DataFrame]:
    log, friend, users = _t(spark, folder, "action_log", "friend", "app_user")
    stage = _stager(run or new_run_dir(spark, "friend_decisions"))
    return friends.send_friend_request(friends.friend_requests(log), friend, users, stage=stage), friend


def send_friend_request(spark: SparkSession, folder: str) -> DataFrame:
    """Decide all friend requests and write friend with the created ones appended."""
    run = new_run_dir(spark, "send_friend_request")
    decisions, friend = _friend_decisions(spark, folder, run)
    decided = write_table(decisions, run, "decisions")
    write_snapshot(spark, {"friend": friend.unionByName(friends.created_requests(decided))}, run)
    return decided


def friend_request_summary(spark: SparkSession, folder: str) -> DataFrame:
    decisions, _ = _friend_decisions(spark, folder)
    return friends.friend_request_summary(decisions)


def friend_pair_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    (friend,) = _t(spark, folder, "friend")
    return friends.friend_pair_conflicts(friend)


def end_live(spark: SparkSession, folder: str) -> DataFrame:
    """End broadcasts; write media and app_user with watchers detached."""
    log, media, users = _t(spark, folder, "action_log", "media", "app_user")
    run = new_run_dir(spark, "end_live")
    result = write_table(watching.end_live(watching.end_commands(log, media), media, users), run, "ended")
    new_media, new_users = watching.apply_end_live(result, media, users)
    write_snapshot(spark, {"media": new_media, "app_user": new_users}, run)
    return result


def _applied_watch(spark: SparkSession, folder: str):
    log, users, media = _t(spark, folder, "action_log", "app_user", "media")
    return watching.applied_watch_changes(log, users, media), users, media


def update_watching_counter(spark: SparkSession, folder: str) -> DataFrame:
    """Apply watch changes; write app_user (final watching) and media (new viewers)."""
    applied, users, media = _applied_watch(spark, folder)
    run = new_run_dir(spark, "update_watching_counter")
    applied = write_table(applied, run, "applied")
    result = write_table(
        watching.update_watching_counter(watching.effective_watch_changes(applied), media), run, "counters")
    new_users, new_media = watching.apply_watching(users, media, applied, result)
    write_snapshot(spark, {"app_user": new_users, "media": new_media}, run)
    return result


def watching_after_changes(spark: SparkSession, folder: str) -> DataFrame:
    applied, _, _ = _applied_watch(spark, folder)
    return watching.watching_after_changes(applied)


def update_followers_counter(spark: SparkSession, folder: str) -> DataFrame:
    """Apply follows and unfollows; write follow_user and app_user (new followers)."""
    log, users, fu = _t(spark, folder, "action_log", "app_user", "follow_user")
    run = new_run_dir(spark, "update_followers_counter")
    effective = write_table(
        follows.effective_follow_changes(follows.applied_follow_changes(log, users, fu)), run, "effective")
    result = write_table(follows.update_followers_counter(effective, users), run, "counters")
    edges, new_users = follows.apply_follows(fu, users, effective, result)
    write_snapshot(spark, {"follow_user": edges, "app_user": new_users}, run)
    return result


def effective_changes(spark: SparkSession, folder: str) -> DataFrame:
    log, users, media, fu = _t(spark, folder, "action_log", "app_user", "media", "follow_user")
    return counters.effective_changes(log, users, media, fu)


def reconcile_counters(spark: SparkSession, folder: str) -> DataFrame:
    users, media, fu = _t(spark, folder, "app_user", "media", "follow_user")
    return counters.reconcile_counters(users, media, fu)


def counter_drift_summary(spark: SparkSession, folder: str) -> DataFrame:
    return counters.counter_drift_summary(reconcile_counters(spark, folder))
