"""Chat: deciding chat attempts by the chat rules, numbering new messages, chat volumes.

Rules, first match wins: 'invalid' (no time, or text over 128 characters);
'unknown_media'; 'ended'; 'ok' for open chat (no chat mode); for follow-only chat the
sender must follow the streamer, for any other mode subscribe ('not_follower' /
'not_subscriber'); 'too_recent' when the follow or subscription is younger than the chat's
minimum age; else 'ok'. An 'ok' with null text, text over 255 bytes or an unknown sender
becomes 'invalid'. Streamers get no exemption in their own chat.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from castwise.functions import carry_forward, dense_ids, fold, trunc_seconds
from castwise.operators.actions import commands, known_ids, with_flag

MAX_PARAM_CHARS = 128
MAX_TEXT_BYTES = 255


def chat_attempts(action_log: DataFrame, copies: bool = True) -> DataFrame:
    """Distinct chat commands: seq, ts, actor_id, media_id, text."""
    return commands(action_log, "chat", columns=["seq", "ts", "actor_id", "media_id", "text"], copies=copies)


def earliest_since(edges: DataFrame, alias: str) -> DataFrame:
    """Per (follower, streamer): the earliest non-null begin."""
    return (edges.where(F.col("begin").isNotNull())
            .groupBy(F.col("follower_id").alias(f"{alias}_f"), F.col("streamer_id").alias(f"{alias}_s"))
            .agg(F.min("begin").alias(alias)))


def with_text_faults(attempts: DataFrame) -> DataFrame:
    """Add what the rules ask of the text, so that a decision that nobody stores can leave the text behind."""
    return attempts.withColumns({
        "_long_text": F.coalesce(F.char_length("text") > MAX_PARAM_CHARS, F.lit(False)),
        "_bad_text": F.col("text").isNull() | (F.octet_length("text") > MAX_TEXT_BYTES)})


def decide(follow_since: Column, sub_since: Column, actor_known: Column) -> Column:
    """The reason of an attempt row (``with_text_faults``) joined with its media's state (m_id, end, chat_mode,
    chat_mode_age) and the since times of its follow and its subscription."""
    mode = fold("chat_mode")
    is_follow = mode == "follow_only"
    since = F.when(is_follow, follow_since).otherwise(sub_since)
    age = F.timestamp_diff("SECOND", since, trunc_seconds("ts"))
    first = (F.when(F.col("ts").isNull() | F.col("_long_text"), "invalid")
             .when(F.col("m_id").isNull(), "unknown_media")
             .when(F.col("end").isNotNull(), "ended")
             .when(F.col("chat_mode").isNull(), "ok")
             .when(since.isNull(), F.when(is_follow, "not_follower").otherwise("not_subscriber"))
             .when(F.col("chat_mode_age").isNotNull() & (age < F.col("chat_mode_age")), "too_recent")
             .otherwise("ok"))
    return F.when((first == "ok") & (F.col("_bad_text") | ~actor_known), "invalid").otherwise(first)


def id_base(chat_message: DataFrame) -> DataFrame:
    """One row, column _base: the largest stored message id (0 if none)."""
    return chat_message.agg(F.coalesce(F.max("id"), F.lit(0).cast("long")).alias("_base"))


def number_allowed(decided: DataFrame, base: DataFrame) -> DataFrame:
    """Give allowed attempts message ids above ``base`` (one row, column _base), in seq order."""
    base = F.broadcast(base)
    allowed = dense_ids(decided.where(F.col("allowed")).crossJoin(base), "seq", F.col("_base"),
                        "message_id").drop("_base")
    refused = decided.where(~F.col("allowed")).withColumn("message_id", F.lit(None).cast("long"))
    return allowed.unionByName(refused)


def post_message(attempts: DataFrame, media: DataFrame, follow_user: DataFrame,
                 subscribe: DataFrame, app_user: DataFrame, chat_message: DataFrame,
                 base: DataFrame | None = None, stage=None, unnumbered: bool = False) -> DataFrame:
    """Decide every attempt against the snapshot.

    Returns seq, actor_id, media_id, allowed, reason, message_id, plus ts and text for
    building the appended messages. Message ids continue from ``base`` (one row, column
    _base) when given, else from the largest stored id. ``stage(df, name)``, when given,
    stores the decisions before numbering, which reads them more than once. With
    ``unnumbered`` the decisions are returned before numbering (no message_id).
    """
    m = media.select(F.col("id").alias("m_id"), "end", "chat_mode", "chat_mode_age",
                     F.col("streamer_id").alias("m_streamer"))
    a = with_text_faults(attempts).join(m, attempts["media_id"] == m["m_id"], "left")
    fs = earliest_since(follow_user, "f_since")
    ss = earliest_since(subscribe, "s_since")
    a = (a.join(fs, (F.col("actor_id") == F.col("f_since_f")) & (F.col("m_streamer") == F.col("f_since_s")), "left")
         .join(ss, (F.col("actor_id") == F.col("s_since_f")) & (F.col("m_streamer") == F.col("s_since_s")), "left"))
    a = with_flag(a, "actor_id", known_ids(app_user), "_actor_known")
    reason = decide(F.col("f_since"), F.col("s_since"), F.col("_actor_known"))
    decided = a.select("seq", "actor_id", "media_id", "ts", "text", reason.alias("reason")) \
        .withColumn("allowed", F.col("reason") == "ok")
    if unnumbered:
        return decided
    if stage is not None:
        decided = stage(decided, "unnumbered")
    return number_allowed(decided, base if base is not None else id_base(chat_message)).select(
        "seq", "actor_id", "media_id", "allowed", "reason", "message_id", "ts", "text")


DECISION_COLUMNS = ["seq", "actor_id", "media_id", "allowed", "reason", "message_id"]


def decide_in_order(attempts: DataFrame, ends: DataFrame, follow_changes: DataFrame, media: DataFrame,
                    follow_user: DataFrame, subscribe: DataFrame, app_user: DataFrame,
                    deletions: DataFrame | None = None) -> DataFrame:
    """Decide attempts in log order: each sees the ends and follow changes of lower seq.

    ``ends`` are the applicable end commands (seq, media_id, end) and ``follow_changes``
    the effective follow changes (seq, follower_id, streamer_id, is_follow, ts). An
    attempt's media state is the last end before it (else the stored one), found by a
    skew-safe carry-forward, so the hot broadcast's attempts are spread over many tasks. Its follow is
    the last effective change of its pair before it: a follow inserted the edge at that
    second, an unfollow removed it; without one, the stored edge counts. One account's attempts and
    follows with one streamer are few, so a window per pair stays small. Attempts go through both timelines themselves.

    ``deletions`` (user_id, deleted_at) are accounts deleted by earlier commands: after its
    deletion an account is no user, and its broadcasts no longer exist.
    """
    # Media state as of each attempt.
    asks = with_text_faults(attempts).withColumns({
        "_v": F.lit(None).cast("struct<end:timestamp_ntz>"), "_attempt": F.lit(True)})
    marks = ends.select("seq", "media_id", F.struct("end").alias("_v"))
    a = (carry_forward(asks.unionByName(marks, allowMissingColumns=True), ["media_id"], "seq", "_v", "_end_asof")
         .where("_attempt").drop("_v"))
    m = media.select(F.col("id").alias("m_id"), F.col("end").alias("_stored_end"), "chat_mode",
                     "chat_mode_age", F.col("streamer_id").alias("m_streamer"))
    a = a.join(m, a["media_id"] == m["m_id"], "left")

    # Follow edge as of each attempt.
    marks = follow_changes.select(
        "seq", F.col("follower_id").alias("actor_id"), F.col("streamer_id").alias("m_streamer"),
        F.struct(F.when(F.col("is_follow"), trunc_seconds("ts")).alias("since")).alias("_change"))
    pair = Window.partitionBy("actor_id", "m_streamer").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    a = (a.withColumn("_change", F.lit(None).cast("struct<since:timestamp_ntz>"))
         .unionByName(marks, allowMissingColumns=True)
         .withColumn("_follow_asof", F.last("_change", ignorenulls=True).over(pair)).where("_attempt").drop("_change"))

    fs = earliest_since(follow_user, "f_since0")
    ss = earliest_since(subscribe, "s_since")
    a = (a.join(fs, (F.col("actor_id") == F.col("f_since0_f")) & (F.col("m_streamer") == F.col("f_since0_s")), "left")
         .join(ss, (F.col("actor_id") == F.col("s_since_f")) & (F.col("m_streamer") == F.col("s_since_s")), "left"))
    a = a.withColumn("end", F.when(F.col("_end_asof").isNotNull(), F.col("_end_asof.end"))
                     .otherwise(F.col("_stored_end")))
    f_since = F.when(F.col("_follow_asof").isNotNull(), F.col("_follow_asof.since")).otherwise(F.col("f_since0"))
    a = with_flag(a, "actor_id", known_ids(app_user), "_actor_known")
    if deletions is not None:
        gone = deletions.select(F.col("user_id").alias("_du"), F.col("deleted_at").alias("_dat"))
        a = (a.join(gone, a["actor_id"] == gone["_du"], "left")
             .withColumn("_actor_known", F.col("_actor_known") & ~F.coalesce(F.col("_dat") < F.col("seq"), F.lit(False)))
             .drop("_du", "_dat"))
        a = (a.join(gone, a["m_streamer"] == gone["_du"], "left")
             .withColumn("m_id", F.when(F.coalesce(F.col("_dat") < F.col("seq"), F.lit(False)), F.lit(None))
                         .otherwise(F.col("m_id")))
             .drop("_du", "_dat"))
    reason = decide(f_since, F.col("s_since"), F.col("_actor_known"))
    return a.select("seq", "actor_id", "media_id", "ts", "text", reason.alias("reason")) \
        .withColumn("allowed", F.col("reason") == "ok")


def post_message_in_order(attempts: DataFrame, ends: DataFrame, follow_changes: DataFrame,
                          media: DataFrame, follow_user: DataFrame, subscribe: DataFrame,
                          app_user: DataFrame, chat_message: DataFrame,
                          deletions: DataFrame | None = None, stage=None) -> DataFrame:
    """The decisions of ``decide_in_order``, with ids for the allowed messages.

    Texts are joined to the finished decisions, so that they are moved once.
    """
    decided = decide_in_order(attempts, ends, follow_changes, media, follow_user, subscribe, app_user,
                              deletions).drop("text")
    if stage is not None:
        decided = stage(decided, "unnumbered")
    return number_allowed(decided, id_base(chat_message)).join(attempts.select("seq", "text"), "seq").select(
        "seq", "actor_id", "media_id", "allowed", "reason", "message_id", "ts", "text")


def new_messages(decisions: DataFrame) -> DataFrame:
    """chat_message rows for the allowed attempts."""
    return decisions.where(F.col("allowed")).select(
        F.col("message_id").alias("id"), "text", trunc_seconds("ts").alias("sent_at"),
        F.col("actor_id").alias("sender_id"), "media_id")


def assign_ids(new_rows: DataFrame, chat_message: DataFrame, high_water: int | None = None) -> DataFrame:
    """Ids for new chat rows: base + k for the k-th smallest seq.

    base is the larger of the largest stored id and the optional high-water mark, so ids
    are never reused even after the top rows were deleted.
    """
    top = chat_message.agg(F.max("id").alias("_m"))
    mark = F.lit(high_water if high_water is not None else 0).cast("long")
    base = F.greatest(F.coalesce(F.col("_m"), F.lit(0).cast("long")), mark)
    rows = new_rows.select("seq").crossJoin(F.broadcast(top.select(base.alias("_base"))))
    return dense_ids(rows, "seq", F.col("_base"), "id").select("seq", "id")


def chat_decision_summary(decisions: DataFrame) -> DataFrame:
    """Attempts and distinct senders per media and reason."""
    return decisions.groupBy("media_id", "reason").agg(
        F.count("seq").alias("attempts"), F.countDistinct("actor_id").alias("senders"))


def chat_messages_per_media(chat_message: DataFrame, appended: DataFrame) -> DataFrame:
    """Messages, distinct senders and the latest time per media, stored plus appended."""
    allm = chat_message.select("media_id", "sender_id", "sent_at").unionByName(
        appended.select("media_id", "sender_id", "sent_at"))
    return allm.groupBy("media_id").agg(
        F.count(F.lit(1)).alias("messages"), F.countDistinct("sender_id").alias("senders"),
        F.max("sent_at").alias("last_sent_at"))


# Base-2 logarithm of the registers of the distinct-sender sketch; small counts stay exact and small.
SENDER_SKETCH_SIZE = 14


def approx_chat_senders(chat_message: DataFrame) -> DataFrame:
    """Exact message counts and sketched distinct senders per media.

    The sketch merges partial results before the shuffle, so the hot broadcast costs one
    small sketch per task instead of a set of all its senders.
    """
    return chat_message.groupBy("media_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("sender_id", SENDER_SKETCH_SIZE)), F.lit(0))
        .cast("double").alias("senders"))


# Reference SQL (DuckDB dialect): each attempt decided by correlated lookups.

_DECISION_TAIL_SQL = """
d1 AS (
  SELECT *, CASE
    WHEN ts IS NULL OR length(text) > 128 THEN 'invalid'
    WHEN m_id IS NULL THEN 'unknown_media'
    WHEN "end" IS NOT NULL THEN 'ended'
    WHEN chat_mode IS NULL THEN 'ok'
    WHEN lower(chat_mode) = 'follow_only' AND fs IS NULL THEN 'not_follower'
    WHEN lower(chat_mode) <> 'follow_only' AND ss IS NULL THEN 'not_subscriber'
    WHEN chat_mode_age IS NOT NULL AND date_diff('second',
         CASE WHEN lower(chat_mode) = 'follow_only' THEN fs ELSE ss END,
         date_trunc('second', ts)) < chat_mode_age THEN 'too_recent'
    ELSE 'ok' END AS r0
  FROM d0),
d AS (
  SELECT seq, actor_id, media_id, ts, text,
    CASE WHEN r0 = 'ok' AND (text IS NULL OR strlen(text) > 255
                             OR actor_id NOT IN (SELECT id FROM app_user)) THEN 'invalid'
         ELSE r0 END AS reason
  FROM d1)
SELECT seq, actor_id, media_id, reason = 'ok' AS allowed, reason,
  CASE WHEN reason = 'ok' THEN (SELECT coalesce(max(id), 0) FROM chat_message)
       + row_number() OVER (PARTITION BY reason = 'ok' ORDER BY seq) END AS message_id
FROM d
"""

POST_MESSAGE_SQL = """
WITH a AS (SELECT DISTINCT seq, ts, actor_id, media_id, text FROM action_log WHERE kind = 'chat'),
d0 AS (
  SELECT a.*, m.id AS m_id, m."end", m.chat_mode, m.chat_mode_age,
    (SELECT min(begin) FROM follow_user f WHERE f.follower_id = a.actor_id AND f.streamer_id = m.streamer_id) AS fs,
    (SELECT min(begin) FROM subscribe s WHERE s.follower_id = a.actor_id AND s.streamer_id = m.streamer_id) AS ss
  FROM a LEFT JOIN media m ON m.id = a.media_id),
""" + _DECISION_TAIL_SQL

# In log order: the last end and the last effective follow change before each attempt.
POST_MESSAGE_IN_ORDER_SQL = """
WITH a AS (SELECT DISTINCT seq, ts, actor_id, media_id, text FROM action_log WHERE kind = 'chat'),
ends AS (SELECT DISTINCT seq, media_id, date_trunc('second', ts) AS e FROM action_log
         WHERE kind = 'end_live' AND ts IS NOT NULL AND publish IS NOT NULL AND media_id IN (SELECT id FROM media)),
fc AS (SELECT DISTINCT seq, ts, kind, actor_id AS f, target_user_id AS s FROM action_log
       WHERE kind IN ('follow', 'unfollow')),
fa AS (SELECT fc.*, EXISTS (SELECT 1 FROM follow_user x WHERE x.follower_id = fc.f AND x.streamer_id = fc.s) AS initial
       FROM fc WHERE s IS NOT NULL AND NOT (kind = 'follow' AND ts IS NULL)
         AND f IN (SELECT id FROM app_user) AND s IN (SELECT id FROM app_user)),
fo AS (SELECT fa.*, coalesce(lag(kind = 'follow') OVER (PARTITION BY f, s ORDER BY seq), initial) AS before FROM fa),
fe AS (SELECT * FROM fo WHERE before <> (kind = 'follow')),
d0 AS (
  SELECT a.*, m.id AS m_id, m.chat_mode, m.chat_mode_age,
    coalesce((SELECT x.e FROM ends x WHERE x.media_id = a.media_id AND x.seq < a.seq
              ORDER BY x.seq DESC LIMIT 1), m."end") AS "end",
    CASE WHEN EXISTS (SELECT 1 FROM fe WHERE fe.f = a.actor_id AND fe.s = m.streamer_id AND fe.seq < a.seq)
         THEN (SELECT CASE WHEN fe.kind = 'follow' THEN date_trunc('second', fe.ts) END FROM fe
               WHERE fe.f = a.actor_id AND fe.s = m.streamer_id AND fe.seq < a.seq ORDER BY fe.seq DESC LIMIT 1)
         ELSE (SELECT min(begin) FROM follow_user f WHERE f.follower_id = a.actor_id AND f.streamer_id = m.streamer_id)
    END AS fs,
    (SELECT min(begin) FROM subscribe s WHERE s.follower_id = a.actor_id AND s.streamer_id = m.streamer_id) AS ss
  FROM a LEFT JOIN media m ON m.id = a.media_id),
""" + _DECISION_TAIL_SQL

CHAT_DECISION_SUMMARY_SQL = f"""
SELECT media_id, reason, count(seq) AS attempts, count(DISTINCT actor_id) AS senders
FROM ({POST_MESSAGE_SQL}) GROUP BY media_id, reason
"""

CHAT_MESSAGES_PER_MEDIA_SQL = """
WITH a AS (SELECT DISTINCT seq, ts, actor_id, media_id, text FROM action_log WHERE kind = 'chat'),
p AS (""" + POST_MESSAGE_SQL + """),
allm AS (
  SELECT media_id, sender_id, sent_at FROM chat_message
  UNION ALL
  SELECT p.media_id, p.actor_id, date_trunc('second', a.ts) FROM p JOIN a ON a.seq = p.seq WHERE p.allowed)
SELECT media_id, count(*) AS messages, count(DISTINCT sender_id) AS senders, max(sent_at) AS last_sent_at
FROM allm GROUP BY media_id
"""

ASSIGN_IDS_SQL = """
SELECT seq, (SELECT coalesce(max(id), 0) FROM chat_message) + row_number() OVER (ORDER BY seq) AS id
FROM (SELECT DISTINCT seq FROM action_log WHERE kind = 'chat')
"""
