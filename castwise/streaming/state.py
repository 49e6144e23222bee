"""Per-batch state tables and sinks kept next to a stream's checkpoint."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from castwise.sources.tables import written

COMMITTED = "_committed"
# Choose more for a larger state: a bucket is the least that a batch rewrites.
BUCKETS = 16


class BatchState:
    """State tables cut into buckets by key; a batch rewrites only the buckets that its keys fall into.

    ``schemas`` gives each table's columns and ``keys`` its key columns. The buckets that batch ``n``
    rewrote are stored under version ``v=n``. A list of all buckets with the version that holds each is
    written last and commits the batch. A batch starts from the newest list before its own id, so a
    batch replayed after a stop makes the same state and overwrites its version.
    """

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, str], keys: dict[str, list[str]],
                 buckets: int = BUCKETS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = schemas
        self.keys = keys
        self.buckets = buckets
        self._rewritten: dict[int, dict[tuple[str, int], int]] = {}
        self._start: tuple[int, dict[tuple[str, int], int]] | None = None

    def _version(self, v: int) -> str:
        return f"{self.root}/state/v={v}"

    def _committed(self, v: int) -> DataFrame | None:
        return written(self.spark, f"{self._version(v)}/{COMMITTED}")

    def _pointer(self) -> int | None:
        latest = written(self.spark, f"{self.root}/state/latest")
        return None if latest is None else latest.agg(F.max("batch_id")).first()[0]

    def latest_before(self, batch_id: int) -> int | None:
        """The newest committed version below ``batch_id``.

        The pointer names the newest committed version; only a batch replayed after its
        own commit needs to look further back, normally one step.
        """
        p = self._pointer()
        if p is None or p < batch_id:
            return p
        for v in range(batch_id - 1, -1, -1):
            if self._committed(v) is not None:
                return v
        return None

    def _versions(self, batch_id: int) -> dict[tuple[str, int], int]:
        """The version that holds each bucket before ``batch_id``; its size is fixed by the number of buckets."""
        if self._start is None or self._start[0] != batch_id:
            v = self.latest_before(batch_id)
            held = {} if v is None else {(r.name, r.bucket): r.version for r in self._committed(v).collect()}
            self._start = batch_id, held
        return self._start[1]

    def _bucket(self, name: str) -> Column:
        return F.pmod(F.xxhash64(*self.keys[name]), F.lit(self.buckets)).cast("int")

    def before(self, batch_id: int, name: str, like: DataFrame | None = None) -> DataFrame:
        """A table as it was before the batch; with ``like``, only the buckets that its keys fall into."""
        held = {bucket: v for (table, bucket), v in self._versions(batch_id).items() if table == name}
        if like is not None:
            hit = {r[0] for r in like.select(self._bucket(name)).distinct().collect()}
            held = {bucket: v for bucket, v in held.items() if bucket in hit}
        if not held:
            return self.spark.createDataFrame([], self.schemas[name])
        return self.spark.read.schema(self.schemas[name]).parquet(
            *[f"{self._version(v)}/{name}/bucket={bucket}" for bucket, v in held.items()])

    def put(self, batch_id: int, name: str, df: DataFrame) -> DataFrame:
        """Rewrite the buckets that ``df`` has rows of, and return them as stored.

        ``df`` must hold all rows of these buckets.
        """
        path = f"{self._version(batch_id)}/{name}"
        columns = self.spark.createDataFrame([], self.schemas[name]).columns
        (df.select(*columns, self._bucket(name).alias("bucket")).repartition("bucket")
         .write.mode("overwrite").partitionBy("bucket").parquet(path))
        stored = written(self.spark, path)
        buckets = [] if stored is None else [r[0] for r in stored.select("bucket").distinct().collect()]
        self._rewritten.setdefault(batch_id, {}).update({(name, bucket): batch_id for bucket in buckets})
        if not buckets:
            return self.spark.createDataFrame([], self.schemas[name])
        return self.spark.read.schema(self.schemas[name]).parquet(*[f"{path}/bucket={bucket}" for bucket in buckets])

    def step(self, batch_id: int, name: str, df: DataFrame) -> DataFrame:
        """Store rows that only this batch uses, so that they are computed once."""
        path = f"{self._version(batch_id)}/_steps/{name}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def commit(self, batch_id: int) -> None:
        """Make the buckets rewritten by the batch part of the state."""
        held = self._versions(batch_id) | self._rewritten.pop(batch_id, {})
        self.spark.createDataFrame([(*key, v) for key, v in held.items()], "name string, bucket int, version bigint").coalesce(
            1).write.mode("overwrite").parquet(f"{self._version(batch_id)}/{COMMITTED}")
        # Appended, never overwritten, so a stop in the middle cannot lose the pointer.
        self.spark.createDataFrame([(batch_id,)], "batch_id long").coalesce(1).write.mode("append").parquet(
            f"{self.root}/state/latest")

    def final(self, name: str) -> DataFrame:
        """A table as the newest committed batch left it."""
        self._start = None
        return self.before((self._pointer() or 0) + 1, name)


def write_batch_output(df: DataFrame, root: str, name: str, batch_id: int) -> DataFrame:
    """Write a batch's sink rows to their own folder and return them; a replay overwrites, never appends."""
    path = f"{root.rstrip('/')}/sink/{name}/batch_id={batch_id}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_sink(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """All batches' rows of a sink with their ``batch_id``, or an empty table before the first batch."""
    rows = written(spark, f"{root.rstrip('/')}/sink/{name}")
    return spark.createDataFrame([], f"{schema}, batch_id int") if rows is None else rows
