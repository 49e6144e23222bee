import pytest

from castwise.operators import reads, search
from castwise.plans import reads as jobs
from tests.helpers import assert_same, duck

CASES = [
    ("category_viewers", reads.CATEGORY_VIEWERS_SQL),
    ("category_viewers_live_only", reads.CATEGORY_VIEWERS_LIVE_ONLY_SQL),
    ("top_categories_by_viewers", reads.TOP_CATEGORIES_BY_VIEWERS_SQL),
    ("accepted_friends", reads.ACCEPTED_FRIENDS_SQL),
    ("search_friends_watching", reads.SEARCH_FRIENDS_WATCHING_SQL),
    ("friends_watching_popular", reads.FRIENDS_WATCHING_POPULAR_SQL),
    ("search_top_followed_live", reads.SEARCH_TOP_FOLLOWED_LIVE_SQL),
    ("search_top_live_by_category", reads.SEARCH_TOP_LIVE_BY_CATEGORY_SQL),
    ("search_top_live_by_category_live_only", reads.SEARCH_TOP_LIVE_BY_CATEGORY_LIVE_ONLY_SQL),
    ("streamer_audience", reads.STREAMER_AUDIENCE_SQL),
    ("search_media", search.SEARCH_MEDIA_SQL),
    ("search_hit_counts", search.SEARCH_HIT_COUNTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, sql):
    assert_same(getattr(jobs, name)(spark, folder), duck(folder), sql)
