"""The store of newest review versions, compacted by buckets of review ids.

Every micro-batch adds a folder with its newest version of each review. Compaction merges these with the rows kept so
far, bucket by bucket, and writes only the buckets that changed. A bucket is a folder that never changes; the commit log
says which folders and which batches are the store. One appended log file makes a compaction take effect, so readers see
all of it or none, and one that stops midway leaves only folders that nobody reads.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewlens.functions.json import REVIEW_DDL
from reviewlens.operators import records as R
from reviewlens.sources.stores import read_written, write_batch

ORDER = ["timestamp", "partition", "offset"]
ROW_DDL = f"{REVIEW_DDL}, partition int, offset bigint, timestamp timestamp"
LOG_DDL = "version bigint, through_batch bigint, folders array<string>"


class Version(NamedTuple):
    """A state of the store: the folder of each bucket (None: no rows) and the last batch they hold."""
    number: int
    through_batch: int
    folders: list[str | None]


class LatestStore:
    """One row per review, its newest message by time, then partition, then offset.

    ``buckets`` is set when the store is first compacted: choose it so that one bucket's rows fit a task. Compactions
    must not overlap each other; readers and the stream may run meanwhile.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64):
        self.spark, self.root, self.buckets = spark, root.rstrip("/"), buckets
        self._made: set[str] = set()

    # ---- adding ----------------------------------------------------------------------------------------------

    def append(self, reviews: DataFrame, batch_id: int) -> None:
        """Add a batch of decoded messages; a repeated batch replaces its earlier attempt."""
        newest = R.dedup_latest(reviews.filter(F.col("review_id").isNotNull()), ["review_id"], ORDER)
        write_batch(newest, f"{self.root}/batches", batch_id)
        self._made.add(f"{self.root}/batches/batch_id={batch_id}")

    def follow(self, messages: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        """Keep the store current from a stream of topic messages."""
        return (R.decode_typed(messages, keep=R.MESSAGE_META).writeStream.foreachBatch(self.append)
                .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())

    # ---- reading ---------------------------------------------------------------------------------------------

    def version(self) -> Version:
        """The state that the last finished compaction left."""
        log = read_written(self.spark, f"{self.root}/log", LOG_DDL).orderBy(F.desc("version")).first()
        return Version(*log) if log else Version(0, -1, [None] * self.buckets)

    def read(self) -> DataFrame:
        """One row per review. Only buckets with rows that no compaction has seen yet are reduced."""
        now = self.version()
        added = self._added(now)
        changed = self._changed(added)
        quiet = self._kept(now, [b for b in range(len(now.folders)) if b not in changed])
        return quiet.unionByName(self._merged(now, added, changed)) if changed else quiet

    def _added(self, now: Version) -> DataFrame:
        """Rows of the batches after those that the version holds, with their bucket."""
        bucket = F.pmod(F.xxhash64("review_id"), F.lit(len(now.folders))).cast("int")
        return (read_written(self.spark, f"{self.root}/batches", f"{ROW_DDL}, batch_id bigint").filter(F.col("batch_id") > now.through_batch)
                .withColumn("bucket", bucket))

    @staticmethod
    def _changed(added: DataFrame) -> list[int]:
        return sorted(r.bucket for r in added.select("bucket").distinct().collect())

    def _kept(self, now: Version, buckets: list[int]) -> DataFrame:
        folders = [now.folders[b] for b in buckets if now.folders[b]]
        reader = self.spark.read.schema(ROW_DDL)
        return reader.parquet(*[f"{self.root}/{f}" for f in folders]) if folders else self.spark.createDataFrame([], ROW_DDL)

    def _merged(self, now: Version, added: DataFrame, changed: list[int]) -> DataFrame:
        kept = self._kept(now, changed)
        return R.dedup_latest(kept.unionByName(added.select(*kept.columns)), ["review_id"], ORDER)

    # ---- compacting ------------------------------------------------------------------------------------------

    def merge(self) -> Version:
        """Write the changed buckets anew. The store stays as it is until :meth:`commit` gets the result."""
        now = self.version()
        added = self._added(now)
        changed = self._changed(added)
        if not changed:
            return now
        through = added.agg(F.max("batch_id")).first()[0]
        name = f"merged/{uuid.uuid4().hex}"
        self._made |= {f"{self.root}/{name}/bucket={b}" for b in changed}
        bucket = F.pmod(F.xxhash64("review_id"), F.lit(len(now.folders))).cast("int")
        (self._merged(now, added, changed).withColumn("bucket", bucket).repartition(len(changed), "bucket")
         .write.partitionBy("bucket").parquet(f"{self.root}/{name}"))
        folders = [f"{name}/bucket={b}" if b in changed else f for b, f in enumerate(now.folders)]
        return Version(now.number + 1, through, folders)

    def commit(self, version: Version) -> None:
        """Make a merged version the store."""
        if version.number > self.version().number:
            self.spark.createDataFrame([version], LOG_DDL).coalesce(1).write.mode("append").parquet(f"{self.root}/log")

    def compact(self) -> Version:
        """Merge all batches so far into the store; one without new batches stays as it is."""
        version = self.merge()
        self.commit(version)
        return version

    def drop_superseded(self) -> list[str]:
        """Delete the folders that this object wrote and the store no longer needs; returns them.

        Call it when no reader still uses an earlier version. Folders from earlier runs are left to the retention rules
        of the storage: whatever the newest log entry does not name, and batches up to its last one.
        """
        now = self.version()
        used = {f"{self.root}/{f}" for f in now.folders if f}
        old = sorted(p for p in self._made - used
                     if "/batches/batch_id=" not in p or int(p.rsplit("=", 1)[1]) <= now.through_batch)
        context = self.spark.sparkContext
        for path in old:
            folder = context._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
        self._made -= set(old)
        return old
