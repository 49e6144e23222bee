"""Friend requests and friend-pair checks.

A pair is unordered: it is keyed by (least, greatest) of its two ids, which turns the
either-direction lookup into one equi-join instead of an OR join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castwise.operators.actions import commands, known_ids, with_flag


def _pair(a: str, b: str):
    both = F.col(a).isNotNull() & F.col(b).isNotNull()
    return (F.when(both, F.least(a, b)).alias("lo"), F.when(both, F.greatest(a, b)).alias("hi"))


def friend_requests(action_log: DataFrame, copies: bool = True) -> DataFrame:
    """Distinct friend-request commands: seq, sender_id, receiver_id."""
    return commands(action_log, "friend_request", columns=[
        "seq", F.col("actor_id").alias("sender_id"), F.col("target_user_id").alias("receiver_id")],
        copies=copies)


def existing_pairs(friend: DataFrame) -> DataFrame:
    return friend.select(*_pair("sender_id", "receiver_id")).distinct().withColumn("_exists", F.lit(True))


def check_requests(requests: DataFrame, friend: DataFrame, app_user: DataFrame,
                   deletions: DataFrame | None = None) -> DataFrame:
    """Per request, the facts that do not depend on order.

    seq, sender_id, receiver_id, lo, hi (the unordered pair), _valid (receiver given, both
    sides users and not deleted before it) and _exists (the pair is stored in ``friend``
    and no side was deleted before it), _alive (no side was deleted before it).
    ``deletions`` are (user_id, deleted_at).
    """
    users = known_ids(app_user)
    r = requests.select("seq", "sender_id", "receiver_id", *_pair("sender_id", "receiver_id"))
    r = with_flag(r, "sender_id", users, "_s_ok")
    r = with_flag(r, "receiver_id", users, "_r_ok")
    r = r.withColumn("_gone", F.lit(False))
    if deletions is not None:
        for side in ("sender_id", "receiver_id"):
            d = deletions.select(F.col("user_id").alias("_du"), F.col("deleted_at").alias("_dat"))
            r = (r.join(d, r[side] == d["_du"], "left")
                 .withColumn("_gone", F.col("_gone") | F.coalesce(F.col("_dat") < F.col("seq"), F.lit(False)))
                 .drop("_du", "_dat"))
    r = r.join(existing_pairs(friend), ["lo", "hi"], "left")
    return r.select("seq", "sender_id", "receiver_id", "lo", "hi",
                    (F.col("receiver_id").isNotNull() & F.col("_s_ok") & F.col("_r_ok") & ~F.col("_gone"))
                    .alias("_valid"),
                    (F.coalesce("_exists", F.lit(False)) & ~F.col("_gone")).alias("_exists"),
                    (~F.col("_gone")).alias("_alive"))


def first_valid(checked: DataFrame) -> DataFrame:
    """Per pair: the smallest seq of a valid request (lo, hi, _first)."""
    return checked.where(F.col("_valid")).groupBy("lo", "hi").agg(F.min("seq").alias("_first"))


def decide_requests(checked: DataFrame, firsts: DataFrame) -> DataFrame:
    """Reasons in seq order: only the first valid request of a new pair creates it."""
    r = checked.join(firsts, ["lo", "hi"], "left")
    earlier = (F.col("_first") < F.col("seq")) & F.col("_alive")
    reason = (F.when(F.col("_exists") | earlier, "exists")
              .when(~F.col("_valid"), "invalid").otherwise("ok"))
    return r.select("seq", "sender_id", "receiver_id", (reason == "ok").alias("created"),
                    reason.alias("reason"))


def send_friend_request(requests: DataFrame, friend: DataFrame, app_user: DataFrame,
                        deletions: DataFrame | None = None, stage=None) -> DataFrame:
    """Decide requests in seq order: 'exists', 'invalid' or 'ok' (which creates the pair).

    Only the first valid request of a new pair creates it; later ones find it existing. So
    the order-dependent rule reduces to one aggregate per pair, the smallest valid seq.
    ``deletions`` (user_id, deleted_at) are accounts deleted by earlier commands: their
    pairs are gone and they are no users from then on. ``stage(df, name)``, when given,
    stores the checked requests, which the decision reads twice.
    """
    checked = check_requests(requests, friend, app_user, deletions)
    if stage is not None:
        checked = stage(checked, "checked_requests")
    return decide_requests(checked, first_valid(checked))


def created_requests(decisions: DataFrame) -> DataFrame:
    """friend rows for created requests: pending."""
    return decisions.where(F.col("created")).select(
        "sender_id", "receiver_id", F.lit(False).alias("accepted"))


def friend_request_summary(decisions: DataFrame) -> DataFrame:
    return decisions.groupBy("sender_id").agg(
        F.count("seq").alias("requests"),
        F.count(F.when(F.col("reason") == "ok", 1)).alias("created"),
        F.count(F.when(F.col("reason") == "exists", 1)).alias("existing"),
        F.count(F.when(F.col("reason") == "invalid", 1)).alias("invalid"))


def friend_pair_conflicts(friend: DataFrame) -> DataFrame:
    """Pairs of two different ids stored in both directions, with row counts."""
    f = friend.where(F.col("sender_id") != F.col("receiver_id")).select(
        *_pair("sender_id", "receiver_id"), "sender_id", "accepted")
    g = f.groupBy("lo", "hi").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(F.col("accepted") == F.lit(True), 1)).alias("accepted_rows"),
        F.max(F.col("sender_id") == F.col("lo")).alias("_fwd"),
        F.max(F.col("sender_id") == F.col("hi")).alias("_bwd"))
    return g.where(F.col("_fwd") & F.col("_bwd")).select(
        F.col("lo").alias("low_id"), F.col("hi").alias("high_id"), "row_count", "accepted_rows")


# Reference SQL (DuckDB dialect): each request checked against the table and all earlier requests.

SEND_FRIEND_REQUEST_SQL = """
WITH r AS (SELECT DISTINCT seq, actor_id AS s, target_user_id AS t FROM action_log WHERE kind = 'friend_request'),
v AS (SELECT r.*, (t IS NOT NULL AND s IN (SELECT id FROM app_user) AND t IN (SELECT id FROM app_user)) AS valid FROM r),
d AS (
  SELECT v.*, CASE
    WHEN EXISTS (SELECT 1 FROM friend f WHERE (f.sender_id = v.s AND f.receiver_id = v.t)
                                         OR (f.sender_id = v.t AND f.receiver_id = v.s))
      OR EXISTS (SELECT 1 FROM v v2 WHERE v2.valid AND v2.seq < v.seq
                 AND ((v2.s = v.s AND v2.t = v.t) OR (v2.s = v.t AND v2.t = v.s))) THEN 'exists'
    WHEN NOT valid THEN 'invalid' ELSE 'ok' END AS reason
  FROM v)
SELECT seq, s AS sender_id, t AS receiver_id, reason = 'ok' AS created, reason FROM d
"""

FRIEND_REQUEST_SUMMARY_SQL = f"""
SELECT sender_id, count(*) AS requests, count(*) FILTER (WHERE reason = 'ok') AS created,
       count(*) FILTER (WHERE reason = 'exists') AS existing,
       count(*) FILTER (WHERE reason = 'invalid') AS invalid
FROM ({SEND_FRIEND_REQUEST_SQL}) GROUP BY sender_id
"""

FRIEND_PAIR_CONFLICTS_SQL = """
SELECT least(sender_id, receiver_id) AS low_id, greatest(sender_id, receiver_id) AS high_id,
       count(*) AS row_count, count(*) FILTER (WHERE accepted) AS accepted_rows
FROM friend WHERE sender_id <> receiver_id
GROUP BY 1, 2 HAVING count(DISTINCT sender_id) = 2
"""
