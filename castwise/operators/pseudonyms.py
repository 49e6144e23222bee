"""Tables for analysts: no names, addresses, passwords or written texts, and new user ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castwise.schema import REFERENCES

# Columns that hold user ids.
USER_IDS = {"app_user": ["id"], "action_log": ["actor_id", "target_user_id"]}
for _r in REFERENCES:
    if _r.parent == "app_user":
        USER_IDS.setdefault(_r.table, []).append(_r.column)

EMPTIED = {"app_user": ["password"], "chat_message": ["text"], "action_log": ["text"]}
REMOVED = {"app_user": ["biography", "profile_picture"]}
INVENTED = {"app_user": {"username": "user-", "email": "mail-"}}
ROUNDS = 6
HALF = (1 << 32) - 1


def new_id(old: Column, secret: str) -> Column:
    """Another id for each id, which can't be found or undone without the secret.

    The halves of the id take turns: each round changes one by a keyed digest of the other (a Feistel
    network). Every round can be undone with the secret, so different ids stay different.
    """
    def mixed(state: Column, turn: Column) -> Column:
        digest = F.sha2(F.concat_ws(":", F.lit(secret), turn, state["right"], F.lit(secret)), 256)
        change = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
        return F.struct(state["right"].alias("left"), state["left"].bitwiseXOR(change).alias("right"))

    start = F.struct(F.shiftrightunsigned(old, 32).alias("left"), old.bitwiseAND(F.lit(HALF)).alias("right"))
    return F.when(old.isNotNull(), F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)), start, mixed, lambda s: F.shiftleft(s["left"], 32).bitwiseOR(s["right"])))


def pseudonymize(df: DataFrame, table: str, secret: str) -> DataFrame:
    """The table with new user ids, made-up names, and empty passwords and texts; nulls stay null."""
    ids = {c: new_id(F.col(c), secret) for c in USER_IDS.get(table, [])}
    empty = {c: F.when(F.col(c).isNotNull(), "") for c in EMPTIED.get(table, [])}
    gone = {c: F.lit(None).cast(df.schema[c].dataType) for c in REMOVED.get(table, [])}
    names = {c: F.when(F.col(c).isNotNull(), F.concat(F.lit(prefix), F.hex("id")))
             for c, prefix in INVENTED.get(table, {}).items()}
    return df.withColumns(ids | empty | gone).withColumns(names)


def user_activity(app_user: DataFrame, media: DataFrame, follow_user: DataFrame, chat_message: DataFrame,
                  action_log: DataFrame) -> DataFrame:
    """Per account: its status and counters, and the rows of other tables that name it."""
    rows = lambda df, column, out: df.groupBy(F.col(column).alias("id")).agg(F.count("*").alias(out))
    users = app_user.select("id", "status", "views", "followers")
    for counted in (rows(follow_user, "streamer_id", "follower_rows"), rows(media, "streamer_id", "media_rows"),
                    rows(chat_message, "sender_id", "messages"),
                    rows(action_log.select("seq", "actor_id").distinct(), "actor_id", "commands")):
        users = users.join(counted, "id", "left")
    return users.withColumnRenamed("id", "user_id").fillna(0, ["follower_rows", "media_rows", "messages", "commands"])
