"""Hand-built cases for rule boundaries. All rows here are made up for the test."""

import datetime as dt
import re

from pyspark.sql import functions as F

from castwise.operators import chat, search
from castwise.schema import TABLES


def _df(spark, name, rows):
    return spark.createDataFrame(rows, TABLES[name])


T0 = dt.datetime(2025, 11, 4, 18, 30, 0)


def _snapshot(spark):
    users = _df(spark, "app_user", [
        (i, f"u{i}", f"u{i}@example.test", "pw", None, None, "online", 0, 0, None, None, None)
        for i in range(11, 18)])
    media = _df(spark, "media", [
        # id, file, title, begin, end, published, views, viewers, mode, age, streamer, category
        (21, "f21", "t21", T0, None, False, 0, 0, "sub_only", 45, 11, 3),
        (22, "f22", "t22", T0, None, False, 0, 0, "follow_only", None, 12, 3),
        (23, "f23", "t23", T0, None, False, 0, 0, "FOLLOW_ONLY", 240, 13, 2),
        (24, "f24", "t24", T0, None, False, 0, 0, None, None, 14, 1),
        (25, "f25", "t25", T0, None, False, 0, 0, "", None, 11, 1),
        (26, "f26", "t26", T0, T0, True, 0, 0, None, None, 15, 1),
    ])
    follows = _df(spark, "follow_user", [
        (16, 12, None), (16, 12, T0 - dt.timedelta(days=3)), (17, 13, T0)])
    subs = _df(spark, "subscribe", [(15, 11, T0 + dt.timedelta(seconds=10), "2")])
    msgs = _df(spark, "chat_message", [(40, "hello", T0, 16, 22)])
    return users, media, follows, subs, msgs


def _decide(spark, attempts):
    users, media, follows, subs, msgs = _snapshot(spark)
    a = spark.createDataFrame(attempts, "seq long, ts timestamp_ntz, actor_id long, media_id long, text string")
    out = chat.post_message(a, media, follows, subs, users, msgs)
    return {r["seq"]: (r["reason"], r["message_id"]) for r in out.collect()}


def test_chat_rules_and_boundaries(spark):
    at = T0 + dt.timedelta(hours=1)
    got = _decide(spark, [
        (1, at, 16, 22, "ok: follows for three days"),
        (2, at, 17, 22, "follows another streamer"),
        (3, at, 12, 22, "streamer in own follow-only chat"),
        (4, at, 15, 26, "ended"),
        (5, at, 11, 99, "no such media"),
        (6, T0 + dt.timedelta(seconds=239), 17, 23, "one second short"),
        (7, T0 + dt.timedelta(seconds=240, microseconds=999), 17, 23, "exactly 240 s after truncation"),
        (8, at, 14, 24, None),
        (9, at, 99, 24, "unknown sender"),
        (10, at, 15, 25, "empty mode needs a subscription, which user 15 has"),
        (11, at, 16, 25, "empty mode and no subscription"),
        (12, T0 + dt.timedelta(seconds=54), 15, 21, "subscribed 44 s before"),
        (13, None, 14, 24, "no time"),
        (14, at, 14, 24, "x" * 129),
        (15, at, 14, 24, "é" * 128),
    ])
    assert got[1] == ("ok", 41)
    assert got[2][0] == "not_follower" and got[3][0] == "not_follower"
    assert got[4][0] == "ended" and got[5][0] == "unknown_media"
    assert got[6][0] == "too_recent" and got[7] == ("ok", 42)
    assert got[8][0] == "invalid" and got[9][0] == "invalid"
    assert got[10] == ("ok", 43) and got[11][0] == "not_subscriber"
    assert got[12][0] == "too_recent"
    assert got[13][0] == "invalid" and got[14][0] == "invalid"
    # 128 two-byte characters are 256 bytes: allowed by the rules, too long to store.
    assert got[15][0] == "invalid"
    assert all(mid is None for reason, mid in got.values() if reason != "ok")


def _brute_like(word: str, title: str) -> bool:
    """LIKE semantics written out: % any run, _ one character, backslash escapes."""
    out, i = "", 0
    w = word.lower()
    while i < len(w):
        ch = w[i]
        if ch == "\\":
            out += re.escape(w[i + 1]) if i + 1 < len(w) else re.escape("\\")
            i += 2
            continue
        out += ".*" if ch == "%" else "." if ch == "_" else re.escape(ch)
        i += 1
    return re.fullmatch(".*" + out + ".*", title.lower(), flags=re.S) is not None


def test_search_patterns_match_brute_force(spark):
    titles = ["A calm gameboard", "GAME of wool", "100% fun_run", "back\\slash", "Ünïcode Straße", "ab", "a",
              "the thing", "  padded  "]
    words = ["game", "GAME", "wo", "", "%", "_", "__", "100\\%", "fun\\_r", "fun_r", "back\\\\s",
             "\\a", "x\\", "straße", "ÜNÏ", "a%b", "th_ng", " padded", "zz", "t"]
    media = _df(spark, "media", [
        (i + 1, f"f{i}", t, T0, None, False, 0, 0, None, None, 1, 1) for i, t in enumerate(titles)])
    log = _df(spark, "action_log", [
        (i + 1, T0, T0, "search", 1, None, None, w, None) for i, w in enumerate(words)])
    tags = _df(spark, "attach_media", [("ZZ", 2), ("zz", 2)])
    got = {(r["word"], r["id"]) for r in search.search_media(log, media, tags).collect()}
    want = {(w, i + 1) for w in words for i, t in enumerate(titles) if _brute_like(w, t)}
    want |= {("zz", 2)}
    assert got == want


def test_titles_are_cut_into_distinct_ngrams_without_a_shuffle_of_titles(spark):
    titles = spark.createDataFrame([(1, "abcabcabc"), (2, "a\n😀b"), (3, "ab")], "id long, lt string")
    grams = spark.createDataFrame([("abc",), ("a\n😀",), ("\n😀b",), ("ab",), ("",)], "gram string")
    index = search.title_index(titles, {0, 2, 3}, grams)
    assert sorted(tuple(r) for r in index.collect()) == [
        (1, ""), (1, "ab"), (1, "abc"), (2, ""), (2, "\n😀b"), (2, "a\n😀"), (3, ""), (3, "ab")]
    assert "hashpartitioning(id" not in index._jdf.queryExecution().executedPlan().toString()


def test_search_stores_one_ngram_per_word(spark):
    media = _df(spark, "media", [
        (i, f"f{i}", t, T0, None, False, 0, 0, None, None, 1, 1) for i, t in enumerate(["game on", "gamma", "some 😀 day"])])
    log = _df(spark, "action_log", [
        (i, T0, T0, "search", 1, None, None, w, None) for i, w in enumerate(["game", "AM", "😀", "_", "%e 😀"])])
    stored = {}

    def stage(df, name):
        stored[name] = {r["word"]: r["gram"] for r in df.collect()}
        return df

    found = search.search_media(log, media, _df(spark, "attach_media", []), stage)
    assert {(r["word"], r["id"]) for r in found.collect()} == {
        ("game", 0), ("AM", 0), ("AM", 1), ("😀", 2), ("_", 0), ("_", 1), ("_", 2), ("%e 😀", 2)}
    assert stored == {"word_keys": {"game": "ame", "AM": "am", "😀": "😀", "_": "", "%e 😀": "e 😀"}}
