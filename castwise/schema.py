"""Declared tables of the platform: columns, types, defaults and constraints, as plain data.

Everything the loaders and the validation jobs need is here, so a rule changes in one place.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
BOOL = T.BooleanType()
BIN = T.BinaryType()
TS = T.TimestampNTZType()


def _struct(*cols):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


# Declared columns and Spark types of the platform's tables, in declared order.
TABLES: dict[str, T.StructType] = {
    "app_user": _struct(
        ("id", LONG), ("username", STR), ("email", STR), ("password", STR),
        ("biography", STR), ("profile_picture", BIN), ("status", STR), ("views", LONG),
        ("followers", LONG), ("streaming_id", LONG), ("watching_id", LONG), ("team_id", LONG)),
    "media": _struct(
        ("id", LONG), ("file_id", STR), ("title", STR), ("begin", TS), ("end", TS),
        ("published", BOOL), ("views", LONG), ("viewers", LONG), ("chat_mode", STR),
        ("chat_mode_age", INT), ("streamer_id", LONG), ("category_id", LONG)),
    "category": _struct(("id", LONG), ("name", STR)),
    "team": _struct(("id", LONG), ("name", STR), ("description", STR)),
    "tag": _struct(("name", STR)),
    "follow_user": _struct(("follower_id", LONG), ("streamer_id", LONG), ("begin", TS)),
    "subscribe": _struct(("follower_id", LONG), ("streamer_id", LONG), ("begin", TS), ("tier", STR)),
    "friend": _struct(("sender_id", LONG), ("receiver_id", LONG), ("accepted", BOOL)),
    "attach_media": _struct(("tag_name", STR), ("media_id", LONG)),
    "attach_category": _struct(("tag_name", STR), ("category_id", LONG)),
    "chat_message": _struct(
        ("id", LONG), ("text", STR), ("sent_at", TS), ("sender_id", LONG), ("media_id", LONG)),
    "action_log": _struct(
        ("seq", LONG), ("ts", TS), ("received_at", TS), ("kind", STR), ("actor_id", LONG),
        ("media_id", LONG), ("target_user_id", LONG), ("text", STR), ("publish", BOOL)),
}

# The snapshot tables, i.e. everything but the command log.
SNAPSHOT_TABLES = [t for t in TABLES if t != "action_log"]

# Declared defaults of columns a producer may omit.
DEFAULTS: dict[str, dict[str, object]] = {
    "app_user": {"status": "offline", "views": 0, "followers": 0},
    "media": {"published": False, "views": 0, "viewers": 0},
    "friend": {"accepted": False},
}

# Columns that may not hold null.
NOT_NULL: dict[str, list[str]] = {
    "app_user": ["id", "username", "email", "password", "status", "views", "followers"],
    "media": ["id", "file_id", "title", "begin", "published", "views", "viewers",
              "streamer_id", "category_id"],
    "category": ["id", "name"],
    "team": ["id", "name"],
    "follow_user": ["follower_id", "streamer_id", "begin"],
    "subscribe": ["follower_id", "streamer_id", "begin", "tier"],
    "friend": ["sender_id", "receiver_id", "accepted"],
    "tag": ["name"],
    "attach_media": ["tag_name", "media_id"],
    "attach_category": ["tag_name", "category_id"],
    "chat_message": ["id", "text", "sent_at", "sender_id", "media_id"],
}

# Allowed values of the enumerated columns, compared after lower-casing.
ENUMS: dict[tuple[str, str], list[str]] = {
    ("app_user", "status"): ["online", "offline", "invisible"],
    ("media", "chat_mode"): ["follow_only", "sub_only"],
    ("subscribe", "tier"): ["1", "2", "3"],
}


@dataclass(frozen=True)
class Limit:
    table: str
    column: str
    size: int
    unit: str  # "chars" (code points) or "bytes"


# Declared size limits of strings and binaries.
LIMITS: list[Limit] = [
    Limit("app_user", "username", 128, "chars"),
    Limit("app_user", "email", 128, "chars"),
    Limit("app_user", "password", 254, "chars"),
    Limit("app_user", "biography", 255, "bytes"),
    Limit("app_user", "profile_picture", 65535, "bytes"),
    Limit("media", "file_id", 255, "chars"),
    Limit("media", "title", 255, "chars"),
    Limit("category", "name", 128, "chars"),
    Limit("team", "name", 128, "chars"),
    Limit("team", "description", 255, "bytes"),
    Limit("tag", "name", 128, "chars"),
    Limit("attach_media", "tag_name", 128, "chars"),
    Limit("attach_category", "tag_name", 128, "chars"),
    Limit("chat_message", "text", 255, "bytes"),
]

# Primary keys. Tag names are compared case-insensitively wherever they are keys.
PRIMARY_KEYS: dict[str, list[str]] = {
    "app_user": ["id"],
    "media": ["id"],
    "category": ["id"],
    "team": ["id"],
    "chat_message": ["id"],
    "tag": ["name"],
    "follow_user": ["follower_id", "streamer_id"],
    "subscribe": ["follower_id", "streamer_id"],
    "friend": ["sender_id", "receiver_id"],
    "attach_media": ["tag_name", "media_id"],
    "attach_category": ["tag_name", "category_id"],
}

# Columns whose values compare after lower-casing when used as keys.
CASE_FOLDED_KEYS = {("tag", "name"), ("attach_media", "tag_name"), ("attach_category", "tag_name")}

# Unique columns, compared case-insensitively.
UNIQUE: list[tuple[str, str]] = [
    ("app_user", "username"), ("app_user", "email"), ("category", "name"), ("team", "name"),
]


@dataclass(frozen=True)
class Reference:
    table: str
    column: str
    parent: str
    parent_column: str
    on_delete: str  # "cascade" or "set_null"


# The references among the tables and what a delete of the parent does to the child.
REFERENCES: list[Reference] = [
    Reference("app_user", "streaming_id", "media", "id", "set_null"),
    Reference("app_user", "watching_id", "media", "id", "set_null"),
    Reference("app_user", "team_id", "team", "id", "set_null"),
    Reference("media", "streamer_id", "app_user", "id", "cascade"),
    Reference("media", "category_id", "category", "id", "cascade"),
    Reference("follow_user", "follower_id", "app_user", "id", "cascade"),
    Reference("follow_user", "streamer_id", "app_user", "id", "cascade"),
    Reference("subscribe", "follower_id", "app_user", "id", "cascade"),
    Reference("subscribe", "streamer_id", "app_user", "id", "cascade"),
    Reference("friend", "sender_id", "app_user", "id", "cascade"),
    Reference("friend", "receiver_id", "app_user", "id", "cascade"),
    Reference("chat_message", "sender_id", "app_user", "id", "cascade"),
    Reference("chat_message", "media_id", "media", "id", "cascade"),
    Reference("attach_media", "media_id", "media", "id", "cascade"),
    Reference("attach_media", "tag_name", "tag", "name", "cascade"),
    Reference("attach_category", "category_id", "category", "id", "cascade"),
    Reference("attach_category", "tag_name", "tag", "name", "cascade"),
]

# How a row is named in reports: its id, its tag name, or its key columns joined by '|'.
ROW_KEY_COLUMNS: dict[str, list[str]] = {
    "app_user": ["id"],
    "media": ["id"],
    "category": ["id"],
    "team": ["id"],
    "chat_message": ["id"],
    "tag": ["name"],
    "follow_user": ["follower_id", "streamer_id"],
    "subscribe": ["follower_id", "streamer_id"],
    "friend": ["sender_id", "receiver_id"],
    "attach_media": ["tag_name", "media_id"],
    "attach_category": ["tag_name", "category_id"],
}

# Command kinds of the action log.
ACTION_KINDS = ["chat", "watch", "friend_request", "search", "follow", "unfollow",
                "end_live", "delete_user", "heartbeat"]
