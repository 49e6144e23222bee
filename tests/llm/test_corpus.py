"""Corpus operators on small made-up rows, compared with brute force where SQL can't state the result."""

import hashlib
import random
import re

import pytest
import tiktoken

from castwise.llm import bpe, decontamination, exact_dedup, near_dedup, personal_data, quality
from castwise.llm import repeated_passages, substring_dedup, token_counts, warc

SCHEMA = "doc_id bigint, text string, component string, score double"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> list[str | None]:
    """Random words with exact copies, near copies, shared passages, and odd texts."""
    pick = random.Random(5)
    words = lambda n: [f"w{pick.randrange(5000)}" for _ in range(n)]
    base, passage = words(200), words(70)
    near = [base[:i * 20] + ["new"] + base[i * 20 + 1:] for i in range(1, 8)]
    texts = [" ".join(w) for w in [base, *near, *(words(120) for _ in range(10))]]
    texts += [" ".join(words(30) + passage + words(30)) for _ in range(4)]
    return [*texts, texts[0], texts[3].replace(" ", "\n\t"), None, "", " ", "one", "one two", "One", "é",
            " ".join(words(30_000)), " ".join(passage[:20] * 3)]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1.0) for i, t in texts.items()], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {row[0]: tuple(row)[1:] for row in df.collect()}


def windows(text, size):
    words = WORD.findall(text or "")
    return [tuple(words[i:i + size]) for i in range(len(words) - size + 1)]


def test_exact_duplicates(docs, texts, none):
    alike = {}
    for i, text in texts.items():
        alike.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    want = {i: (ids[0], len(ids), i == ids[0], hashlib.sha256(text.encode()).hexdigest())
            for text, ids in alike.items() for i in ids}
    assert by_id(exact_dedup.exact_duplicates(docs)) == want
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(alike)
    assert exact_dedup.exact_duplicates(none).count() == 0


def test_near_duplicates(docs, texts, none):
    sets = {i: set(windows(t, 5)) or set(windows(t, len(WORD.findall(t or "")) or 1))
            for i, t in ((i, (t or "").lower()) for i, t in texts.items())}
    part = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((part[a], part[b]))
                part = {i: low if p == high else p for i, p in part.items()}
    found = by_id(near_dedup.near_duplicates(docs))
    assert found == {i: (len(sets[i]), part[i], part[i] == i) for i in sets}
    assert near_dedup.near_duplicates(none).count() == 0


def test_words_of_earlier_documents_go(docs, texts, none):
    first = {}
    for i, text in texts.items():
        for window in windows(text, 13):
            first.setdefault(window, i)
    want = {}
    for i, text in texts.items():
        words, gone = WORD.findall(text or ""), set()
        for at, window in enumerate(windows(text, 13)):
            if first[window] < i:
                gone.update(range(at, at + 13))
        want[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    assert by_id(substring_dedup.remove_repeats(docs)) == want
    assert substring_dedup.remove_repeats(none).count() == 0


def test_texts_that_repeat_an_id_lose_their_own_words(spark):
    words = lambda name, n: " ".join(f"{name}{k}" for k in range(n))
    rows = [(1, words("a", 40)), (2, f"x y {words('a', 20)} z"), (2, words("b", 15)), (None, words("a", 20)),
            (2, words("b", 15))]
    found = substring_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [(1, 40, 0, rows[0][1]), (2, 23, 20, "x y z"), (2, 15, 0, rows[2][1]), (None, 20, 0, rows[3][1]),
         (2, 15, 0, rows[2][1])], key=str)


def test_segments_of_a_frequent_anchor_are_dealt_to_several_shards(spark, docs, monkeypatch):
    words = lambda name, n: [f"{name}-{k}" for k in range(n)]
    rows = [(i, " ".join(words(f"a{i}", 20) + words("shared", 30) + words(f"b{i}", 20))) for i in range(60)]
    data = spark.createDataFrame(rows, "doc_id bigint, text string")
    dealt, seen = substring_dedup.deal, []
    monkeypatch.setattr(substring_dedup, "deal", lambda *a: seen.append(dealt(*a)) or seen[-1])
    found = by_id(substring_dedup.remove_repeats(data, most=5))
    assert {i: r[1] for i, r in found.items()} == {i: 30 if i else 0 for i, _ in rows}
    sizes = seen[0].select("shard", "segment").distinct().groupBy("shard").count()
    assert sizes.agg({"count": "max"}).first()[0] <= 5
    assert by_id(substring_dedup.remove_repeats(docs, most=1)) == by_id(substring_dedup.remove_repeats(docs))


def test_repeated_passages(docs, texts, none):
    holders = {}
    for i, text in texts.items():
        for window in windows(text, 50):
            holders.setdefault(window, set()).add(i)
    want = {(i, k) for i, text in texts.items() for at, window in enumerate(windows(text, 50))
            if len(holders[window]) > 1 for k in range(at, at + 50)}
    found = repeated_passages.repeated_passages(docs).collect()
    assert {(r.doc_id, k) for r in found for k in range(r.start, r.end)} == want
    assert repeated_passages.repeated_passages(none).count() == 0


def test_passages_are_found_among_documents_that_share_one_side(spark):
    pick = random.Random(3)
    words = lambda n: [f"w{pick.randrange(10**6)}" for _ in range(n)]
    rows, want = [], set()
    for _ in range(40):
        passage = words(54)
        parts = [passage, passage, *[passage[:37]] * 40, *[passage[-37:]] * 40]
        want |= {(len(rows) + i, 20, 74) for i in range(2)}
        rows += [(len(rows) + i, " ".join(words(20) + part + words(20))) for i, part in enumerate(parts)]
    pick.shuffle(ids := list(range(len(rows))))
    docs = spark.createDataFrame([(ids[i], text) for i, text in rows], "doc_id bigint, text string")
    found = repeated_passages.repeated_passages(docs).collect()
    assert {tuple(r) for r in found} == {(ids[i], a, b) for i, a, b in want}


def test_benchmark_items_are_found(spark, docs, texts, none):
    passage = texts[18].split()[40:80]
    items = spark.createDataFrame(
        [(1, " ".join(passage).upper() + "."), (2, "not in any text at all, really"), (3, None), (4, "")],
        "item_id bigint, text string")
    found = decontamination.benchmark_matches(docs, items, block=1).collect()
    assert {(r.doc_id, r.item_id, r.similarity) for r in found} == {(i, 1, 1.0) for i in range(18, 22)}
    assert decontamination.drop_contaminated(docs, items).count() == len(texts) - 4
    assert decontamination.benchmark_matches(none, items).count() == 0
    assert decontamination.benchmark_matches(docs, items.limit(0)).count() == 0


def test_benchmark_items_in_capitals_are_found(spark):
    item = "Die größte Brücke überquert den Fluß, où l'été éclaire ταχύς δρόμος ёлка"
    docs = spark.createDataFrame([(1, f"before {item.upper()} after"), (2, item.lower()), (3, "other words " * 9)],
                                 "doc_id bigint, text string")
    for text in (item, item.upper()):
        found = decontamination.benchmark_matches(
            docs, spark.createDataFrame([(7, text)], "item_id bigint, text string")).collect()
        assert {(r.doc_id, r.similarity) for r in found} == {(1, 1.0), (2, 1.0)}


def test_encoding_matches_the_library_and_decodes(docs, texts, none):
    path = bpe.default_ranks()
    with open(path, "rb") as file:
        ranks = bpe.Encoder(file.readlines()).ranks
    library = tiktoken.Encoding("test", pat_str=token_counts._PATTERN, mergeable_ranks=ranks, special_tokens={})
    ids = bpe.encode(docs, path)
    assert {i: r[0] for i, r in by_id(ids).items()} == {i: library.encode_ordinary(t or "") for i, t in texts.items()}
    assert {i: bytes(r[0]) for i, r in by_id(bpe.decode(ids, path)).items()} == {
        i: (t or "").encode() for i, t in texts.items()}
    assert bpe.encode(none, path).count() == 0


def test_token_counts_are_cached(docs, texts, none, tmp_path):
    path, cache = token_counts.default_tokenizer(), str(tmp_path / "cache")
    library = token_counts.tokenizers.Tokenizer.from_file(path)
    want = {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False)))
            for i, t in texts.items()}
    for _ in range(2):
        assert by_id(token_counts.count_tokens(docs, path, cache)) == want
        assert docs.sparkSession.read.parquet(cache).count() == len({t or "" for t in texts.values()})
    assert token_counts.count_tokens(none, path, cache).count() == 0


def test_personal_data(spark, none):
    # Made-up addresses and numbers.
    text = "é a.b@c.example, 10.0.0.1 and 300.1.1.1; 4111 1111 1111 1111, +49 (30) 1234567"
    docs = spark.createDataFrame([(1, text), (2, None), (3, ""), (3, "")], "doc_id bigint, text string")
    found = personal_data.personal_data(docs).collect()
    spans = next(r.found for r in found if r.doc_id == 1)
    assert [(s.kind, text[s.start:s.end]) for s in spans] == [
        ("email", "a.b@c.example"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+49 (30) 1234567")]
    assert len(found) == 4 and personal_data.personal_data(none).count() == 0


def test_archives_round_trip(spark, tmp_path):
    pages = {1: "a" * 200, 2: "b" * 99, 3: "a" * 200, 4: "b" * 99, 5: None, 6: "é\r\n\r\nWARC/1.1 " * 50}
    table = spark.createDataFrame([(i, "http://a.example/", h) for i, h in pages.items()],
                                  "page_id bigint, url string, html string").repartition(3)
    folder = str(tmp_path)
    records = warc.staged(warc.write_archives(table, folder), "test")
    archives = warc.staged(warc.normalise(records, warc.find_revisits(records), folder), "test")
    found = {r.page_id: r for r in warc.read_archives(archives, folder).collect()}
    assert {i: r.html for i, r in found.items()} == {i: None if i == 3 else h or "" for i, h in pages.items()}
    assert [i for i, r in found.items() if r.record_type == "revisit"] == [3] and found[3].refers_to == 1


def test_quality_learns_and_scores_every_row(spark, docs, texts, none):
    pick = random.Random(1)
    rows = [(i, " ".join(pick.choice(["good", "fine", "text"] if i % 2 else ["$$$", "BUY", "now!!!"])
                         for _ in range(40)), i % 2) for i in range(400)]
    data = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    model = quality.fit_quality(data.drop("quality"), data.drop("text"))
    scored = quality.score_quality(data, model).where(quality.held_out()).collect()
    assert scored and all((r.score >= 0.7) == (r.quality == 1) for r in scored)
    every = quality.score_quality(docs, model)
    assert every.columns == ["doc_id", "text", "component", "score"]
    assert every.where("score BETWEEN 0 AND 1").count() == len(texts)
    assert quality.score_quality(none, model).count() == 0
