"""State tables of streams: what a batch reads and rewrites."""

import os

from castwise.streaming.state import BatchState


def buckets(root, version):
    return {d for d in os.listdir(f"{root}/state/v={version}/sums") if d.startswith("bucket=")}


def test_a_batch_rewrites_only_the_buckets_of_its_keys(spark, tmp_path):
    root, schema = str(tmp_path), "id bigint, value bigint"
    state = BatchState(spark, root, {"sums": schema}, {"sums": ["id"]}, buckets=16)

    def add(batch_id, rows):
        new = spark.createDataFrame(rows, schema)
        held = state.before(batch_id, "sums", like=new)
        seen = held.count()
        state.put(batch_id, "sums", held.union(new).groupBy("id").sum("value").toDF("id", "value"))
        state.commit(batch_id)
        return seen

    assert add(0, [(i, 1) for i in range(200)]) == 0 and len(buckets(root, 0)) == 16
    assert 0 < add(1, [(3, 10), (500, 7)]) < 100 and len(buckets(root, 1)) <= 2
    want = {i: 1 for i in range(200)} | {3: 11, 500: 7}
    assert dict(state.final("sums").collect()) == want
    # Done again after its own commit, a batch starts from the batch before it.
    add(1, [(3, 10), (500, 7)])
    assert dict(state.final("sums").collect()) == want
    assert add(2, []) == 0 and dict(BatchState(spark, root, {"sums": schema}, {"sums": ["id"]}, 16).final("sums").collect()) == want
