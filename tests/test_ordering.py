"""The skew-safe ordering helpers against brute force, with ranges small enough that every
key spans many of them (as a hot key does at full scale)."""

import random

from pyspark.sql import functions as F

from castwise.functions import carry_forward, dense_ids


def _rows(seed=7, n=400):
    rnd = random.Random(seed)
    seqs = rnd.sample(range(1, 5000), n)
    # Key 0 is hot; None is a key of its own; values are often missing.
    return [(s, rnd.choice([0, 0, 0, 1, 2, None]), rnd.choice([None, None, rnd.randint(0, 9)])) for s in seqs]


def _brute(rows, include_self):
    out = {}
    for seq, key, _ in rows:
        earlier = [(s, v) for s, k, v in rows if k == key and (s < seq or (include_self and s == seq))
                   and v is not None]
        out[seq] = max(earlier)[1] if earlier else None
    return out


def test_carry_forward_across_ranges(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "seq long, k long, v long").withColumn(
        "sv", F.when(F.col("v").isNotNull(), F.struct(F.col("v").alias("x"))))
    for include_self in (False, True):
        got = carry_forward(df, ["k"], "seq", "sv", "out", include_self=include_self, width=16)
        got = {r["seq"]: (r["out"]["x"] if r["out"] is not None else None) for r in got.collect()}
        assert got == _brute(rows, include_self)


def test_dense_ids_across_ranges(spark):
    rows = _rows(seed=11)
    df = spark.createDataFrame(rows, "seq long, k long, v long")
    got = {r["seq"]: r["id"] for r in dense_ids(df, "seq", 100, "id", width=8).collect()}
    want = {s: 100 + i + 1 for i, s in enumerate(sorted(r[0] for r in rows))}
    assert got == want
