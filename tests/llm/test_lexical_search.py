"""Ranked lexical search, on made-up rows scored by a plain loop and on corpus tables."""

import math
import os
import random
import re
from collections import Counter

import pytest

from castwise.llm import lexical_search
from castwise.llm.lexical_search import BEST_DOCUMENTS_SQL, best_documents, documents_best_for_items
from tests.helpers import assert_same, duck

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS, ITEMS = "doc_id bigint, text string, score double, item_id string", "item_id bigint, text string, rank int"


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def best(docs, items, k):
    counts = [(i, Counter(terms(t))) for i, t in docs if i is not None and terms(t)]
    length = sum(c.total() for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    weight = lambda t: math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * holders[t] + 1)))
    found = []
    for item, text in items:
        scores = []
        for doc, count in counts:
            m = 75 + 25 * count.total() * len(counts) // length
            score = sum(weight(t) * (10**9 * count[t] // (1000 * count[t] + 12 * m)) for t in terms(text))
            scores += [(-score, doc)] if score else []
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return found


def searched(spark, docs, items, k):
    docs = spark.createDataFrame([(i, t, 1.0, "x") for i, t in docs], DOCS).repartition(4)
    items = spark.createDataFrame([(i, t, 1) for i, t in items], ITEMS)
    return sorted(map(tuple, best_documents(docs, items, k).collect()))


@pytest.fixture(scope="module")
def made_up():
    pick = random.Random(3)
    text = lambda n: " ".join(f"W{int(pick.paretovariate(0.5)) % 300}" for _ in range(n))
    docs = [(i, text(pick.randrange(1, 80))) for i in range(400)]
    docs += [(1000 + i, docs[7][1]) for i in range(300)]  # ties
    docs += [(2000, None), (2001, ""), (2002, "?!"), (None, "w1 w2"), (2003, text(40_000)), (2004, "Été ÉTÉ é_t")]
    items = [(i, text(12)) for i in range(30)] + [(90, docs[7][1]), (91, "été w3 W3"), (92, "unheard"), (93, "ÉTÉ")]
    return docs, items


def test_equals_a_full_scan(spark, made_up):
    docs, items = made_up
    assert searched(spark, docs, items, 20) == best(docs, items, 20)


def test_few_coordinates_and_small_blocks_change_nothing(spark, made_up, monkeypatch):
    docs, items = made_up
    monkeypatch.setattr(lexical_search, "BLOCK", 300)
    assert searched(spark, docs, items, 5) == best(docs, items, 5)


def test_odd_items(spark):
    docs = [(1, "one two"), (2, "two three")]
    items = [(1, None), (2, ""), (3, "..."), (None, "one"), (4, "two"), (4, "one"), (4, "two")]
    assert searched(spark, docs, items, 20) == best(docs, [(4, "one")], 20)
    assert searched(spark, [], items, 20) == searched(spark, docs, [], 20) == []


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_tables(spark, data_root, name):
    folder = os.path.join(data_root, name)
    assert_same(documents_best_for_items(spark, folder), duck(folder, ["documents", "benchmark"]), BEST_DOCUMENTS_SQL)
