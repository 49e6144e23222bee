import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from castwise.operators import reads as ops
from castwise.operators.chat import POST_MESSAGE_SQL
from castwise.operators.friends import SEND_FRIEND_REQUEST_SQL
from castwise.plans import commands
from castwise.sources import read_table
from castwise.schema import TABLES
from castwise.streaming import jobs
from castwise.streaming.state import BatchState
from tests.helpers import assert_same, duck, rows


def _stream_copy(folder: str, parts: int, keep: int | None = None) -> str:
    """A folder whose action log is split into ``parts`` files in log order (oldest first),
    of which the first ``keep`` are present; other tables are links to the originals."""
    out = tempfile.mkdtemp(prefix="castwise-stream-")
    for name in TABLES:
        if name != "action_log":
            os.symlink(os.path.join(folder, f"{name}.parquet"), os.path.join(out, f"{name}.parquet"))
    log = pq.read_table(os.path.join(folder, "action_log.parquet"))
    os.makedirs(os.path.join(out, "action_log.parquet"))
    add_parts(out, log, parts, range(keep if keep is not None else parts))
    return out


def add_parts(out: str, log, parts: int, which) -> None:
    n = log.num_rows
    for i in which:
        lo, hi = i * n // parts, (i + 1) * n // parts
        path = os.path.join(out, "action_log.parquet", f"part-{i:05d}.parquet")
        pq.write_table(log.slice(lo, hi - lo), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))


def _counters_from_batch(spark, folder):
    viewers = [("viewers",) + r[::2] for r in rows(commands.update_watching_counter(spark, folder))]
    followers = [("followers",) + r[::2] for r in rows(commands.update_followers_counter(spark, folder))]
    return sorted(viewers + followers)


def _category_from_batch(spark, folder):
    counters = commands.update_watching_counter(spark, folder)
    media = read_table(spark, folder, "media")
    c = counters.select(F.col("media_id").alias("_m"), F.col("viewers_after").alias("_v"))
    media = media.join(c, media["id"] == c["_m"], "left").withColumn(
        "viewers", F.coalesce("_v", "viewers")).drop("_m", "_v")
    return rows(ops.category_viewers(media, read_table(spark, folder, "category")))


BATCH = {
    "stream_dedupe_actions": lambda s, f: rows(commands.dedupe_actions(s, f)),
    "stream_post_message": lambda s, f: rows(commands.post_message(s, f)),
    "stream_friend_requests": lambda s, f: rows(commands.send_friend_request(s, f)),
    "stream_end_live": lambda s, f: rows(commands.end_live(s, f)),
    "stream_counters": _counters_from_batch,
    "stream_category_viewers": _category_from_batch,
}


@pytest.mark.parametrize("name", sorted(BATCH))
def test_stream_in_batches_equals_batch_job(spark, folder, name):
    src = _stream_copy(folder, parts=3)
    got = rows(getattr(jobs, name)(spark, src, files_per_trigger=1))
    want = BATCH[name](spark, folder)
    if name == "stream_counters":
        got = sorted(got)
    assert got == want


@pytest.mark.parametrize("name", ["stream_counters", "stream_post_message", "stream_dedupe_actions",
                                  "stream_friend_requests", "stream_end_live"])
def test_restart_resumes_without_repeats(spark, folder, name):
    src = _stream_copy(folder, parts=4, keep=2)
    work = tempfile.mkdtemp(prefix="castwise-work-")
    getattr(jobs, name)(spark, src, work=work, files_per_trigger=1)
    log = pq.read_table(os.path.join(folder, "action_log.parquet"))
    add_parts(src, log, 4, range(2, 4))
    got = rows(getattr(jobs, name)(spark, src, work=work, files_per_trigger=1))
    want = BATCH[name](spark, folder)
    assert sorted(got) == sorted(want)


CHAT_TABLE_SQL = f"""
SELECT id, text, sent_at, sender_id, media_id FROM chat_message UNION ALL
SELECT d.message_id, a.text, date_trunc('second', a.ts), a.actor_id, a.media_id
FROM ({POST_MESSAGE_SQL}) d JOIN (SELECT DISTINCT * FROM action_log) a USING (seq) WHERE d.allowed"""

FRIEND_TABLE_SQL = f"""
SELECT sender_id, receiver_id, accepted FROM friend UNION ALL
SELECT sender_id, receiver_id, false FROM ({SEND_FRIEND_REQUEST_SQL}) WHERE created"""


@pytest.mark.parametrize("job, read, sql", [
    (jobs.stream_post_message, jobs.stream_chat_messages, CHAT_TABLE_SQL),
    (jobs.stream_friend_requests, jobs.stream_friends, FRIEND_TABLE_SQL)])
def test_written_tables_are_whole_after_a_restart(spark, folder, job, read, sql):
    src = _stream_copy(folder, parts=3, keep=2)
    work = tempfile.mkdtemp(prefix="castwise-work-")
    job(spark, src, work=work, files_per_trigger=1)
    first = read(spark, work).count()
    add_parts(src, pq.read_table(os.path.join(folder, "action_log.parquet")), 3, [2])
    for _ in range(2):  # the second time nothing new has arrived
        job(spark, src, work=work, files_per_trigger=1)
        assert_same(read(spark, work), duck(folder), sql)
    assert read(spark, work).count() > first


def test_tables_after_a_stream_equal_batch_tables(spark, folder):
    src = _stream_copy(folder, parts=2)
    table = lambda name: read_table(spark, folder, name)
    work = tempfile.mkdtemp(prefix="castwise-work-")
    decided = jobs.stream_friend_requests(spark, src, work=work, files_per_trigger=1)
    created = decided.where("created").count()
    friends = jobs.stream_friends(spark, work)
    assert created and friends.count() == table("friend").count() + created

    work = tempfile.mkdtemp(prefix="castwise-work-")
    ended = jobs.stream_end_live(spark, src, work=work, files_per_trigger=1)
    media, users = jobs.stream_ended_tables(spark, src, work)
    assert media.count() == table("media").count() and users.count() == table("app_user").count()
    assert rows(media.join(ended, media["id"] == ended["media_id"]).select(
        "media_id", media["end"], media["published"], media["viewers"])) == rows(
        ended.select("media_id", "end", "published", "viewers"))
    assert users.join(ended, users["watching_id"] == ended["media_id"]).count() == 0


def test_a_batch_that_failed_halfway_is_done_again(spark, folder, monkeypatch):
    src = _stream_copy(folder, parts=3)
    work = tempfile.mkdtemp(prefix="castwise-work-")
    commit = BatchState.commit

    def fail(self, batch_id):
        if batch_id == 1:
            raise OSError("made up for the test")
        commit(self, batch_id)

    monkeypatch.setattr(BatchState, "commit", fail)
    with pytest.raises(StreamingQueryException):
        jobs.stream_counters(spark, src, work=work, files_per_trigger=1)
    monkeypatch.undo()
    assert sorted(rows(jobs.stream_counters(spark, src, work=work, files_per_trigger=1))) == _counters_from_batch(
        spark, folder)
