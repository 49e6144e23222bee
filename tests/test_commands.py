import pytest

from castwise.operators import actions, chat, counters, follows, friends, watching
from castwise.plans import commands as jobs
from tests.helpers import assert_same, duck, rows

CASES = [
    ("dedupe_actions", actions.DEDUPE_ACTIONS_SQL),
    ("quarantine_actions", actions.QUARANTINE_ACTIONS_SQL),
    ("post_message", chat.POST_MESSAGE_SQL),
    ("post_message_in_order", chat.POST_MESSAGE_IN_ORDER_SQL),
    ("chat_decision_summary", chat.CHAT_DECISION_SUMMARY_SQL),
    ("chat_messages_per_media", chat.CHAT_MESSAGES_PER_MEDIA_SQL),
    ("assign_ids", chat.ASSIGN_IDS_SQL),
    ("send_friend_request", friends.SEND_FRIEND_REQUEST_SQL),
    ("friend_request_summary", friends.FRIEND_REQUEST_SUMMARY_SQL),
    ("friend_pair_conflicts", friends.FRIEND_PAIR_CONFLICTS_SQL),
    ("end_live", watching.END_LIVE_SQL),
    ("update_watching_counter", watching.UPDATE_WATCHING_COUNTER_SQL),
    ("watching_after_changes", watching.WATCHING_AFTER_CHANGES_SQL),
    ("update_followers_counter", follows.UPDATE_FOLLOWERS_COUNTER_SQL),
    ("effective_changes", counters.EFFECTIVE_CHANGES_SQL),
    ("reconcile_counters", counters.RECONCILE_COUNTERS_SQL),
    ("counter_drift_summary", counters.COUNTER_DRIFT_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, sql):
    assert_same(getattr(jobs, name)(spark, folder), duck(folder), sql)


def test_approx_chat_senders_within_five_percent(spark, folder):
    got = {r[0]: (r[1], r[2]) for r in rows(jobs.approx_chat_senders(spark, folder))}
    exact = duck(folder).execute(
        "SELECT media_id, count(*), count(DISTINCT sender_id) FROM chat_message GROUP BY 1").fetchall()
    assert len(got) == len(exact)
    for media_id, messages, senders in exact:
        assert got[media_id][0] == messages
        assert abs(got[media_id][1] - senders) <= 0.05 * senders
