"""Corpus operators on rows with clashing names, null and repeated ids; each stage of the pipeline."""

import os

import pytest

import corpus_pipeline
from castwise.llm import bpe, decontamination, personal_data
from castwise.llm.tables import staged

ITEM = "the quick brown fox jumps over the lazy dog near the old river bank today"
# Made-up texts. The columns have names that the operators might use themselves.
ROWS = [(1, f"before {ITEM} after"), (None, f"{ITEM}"), (2, "clean text " * 9), (2, f"x {ITEM} y"), (None, "also clean " * 9),
        (3, None), (4, "")]
SCHEMA = "doc_id bigint, text string, _found bigint, key1 bigint, score double, bytes string, quality_score string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 1, 2, 0.5, "b", "q") for i, t in ROWS], SCHEMA)


def test_contaminated_documents_go_whatever_their_id(spark, docs):
    items = spark.createDataFrame([(1, ITEM), (2, "unheard of words in no text at all")], "item_id bigint, text string")
    kept = decontamination.drop_contaminated(docs, items, block=1)
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(
        [ROWS[i] for i in (2, 4, 5, 6)], key=str)
    assert decontamination.benchmark_matches(docs, items, block=1).count() == 3


def test_similar_items_are_found_as_brute_force_finds_them(spark):
    words = [f"w{i}" for i in range(60)]
    texts = {k: " ".join(["a", "b", *words[:20], *[f"new{j}" for j in range(k)], *words[20 + k:], "c"]) for k in range(14)}

    def best(text):
        grams = lambda ws: {tuple(ws[i:i + 5]) for i in range(len(ws) - 4)}
        item, ws = grams(words), text.split()
        return max(len(item & g) / len(item | g) for g in (grams(ws[i:i + 60]) for i in range(len(ws) - 59)))

    found = decontamination.benchmark_matches(
        spark.createDataFrame(list(texts.items()), "doc_id bigint, text string"),
        spark.createDataFrame([(1, " ".join(words))], "item_id bigint, text string")).collect()
    want = {k: round(best(t), 6) for k, t in texts.items() if best(t) >= 0.75}
    assert {r.doc_id: round(r.similarity, 6) for r in found} == want and 1 < len(want) < 14


def test_decoding_replaces_a_column_of_that_name(docs):
    ids = bpe.encode(docs, bpe.default_ranks())
    again = bpe.decode(ids.selectExpr("*", "'old' AS bytes"), bpe.default_ranks())
    assert again.columns == ["doc_id", "bytes"]
    assert sorted(bytes(r.bytes).decode() for r in again.collect()) == sorted(t or "" for _, t in ROWS)


def test_account_numbers_in_any_case_with_right_check_digits(spark):
    # Made-up accounts; the second has wrong check digits.
    texts = ["Account Number: DE89 3704 0044 0532 0130 00", "IBAN DE88370400440532013000", "Passport: X1234567", "aCCt 12-34567"]
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.found if s.kind == "account"]
             for r in personal_data.personal_data(spark.createDataFrame(
                 list(enumerate(texts)), "doc_id bigint, text string")).collect()}
    assert found == {0: [("account", "DE89 3704 0044 0532 0130 00")], 1: [], 2: [("account", "X1234567")],
                     3: [("account", "12-34567")]}


def test_every_stage_keeps_clean_rows_and_all_columns(spark, docs, data_root):
    folder = os.path.join(data_root, "sf0.001")
    good = spark.read.parquet(f"{folder}/documents.parquet").join(
        spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1"), "doc_id", "left_semi").select("doc_id", "text")
    rows = staged(good.selectExpr("doc_id", "text", "1L AS _found", "2L AS key1", "0.5D AS score", "'b' AS bytes",
                                  "'q' AS quality_score").union(docs.where("doc_id IS NULL")), "test")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = staged(stage(spark, rows, folder), "test")
        assert kept.columns == rows.columns, name
        assert 0 < kept.count() <= rows.count(), name
        assert kept.where("score != 0.5 OR _found != 1").count() == 0, name
        assert stage(spark, rows.limit(0), folder).count() == 0, name
    name, last = corpus_pipeline.STAGES[-1]
    assert last(spark, rows, folder).count() == rows.count()
