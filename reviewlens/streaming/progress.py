"""How far a process has read the topic, written by the process itself with every batch it stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.sources.stores import read_written, write_batch

PROGRESS = ("process_name string, partition int, idx bigint, last_processed_review_id string, last_time timestamp, "
            "messages bigint, batch_id bigint")


def record_progress(messages: DataFrame, path: str, batch_id: int, process_name: str) -> None:
    """Add a stored batch of messages (partition, offset, key, timestamp) to the position its process had reached.

    Call it after the batch is stored: a position then never runs ahead of the store. A retried batch starts from the same
    earlier position and so gives the same result. Every batch holds one row for each partition read so far.
    """
    before = read_written(messages.sparkSession, f"{path}/batch_id={batch_id - 1}", PROGRESS).drop("batch_id")
    here = messages.select(F.lit(process_name).alias("process_name"), "partition", F.col("offset").alias("idx"),
                           F.col("key").cast("string").alias("last_processed_review_id"), F.col("timestamp").alias("last_time"),
                           F.lit(1).cast("bigint").alias("messages"))
    last = F.max_by(F.struct("idx", "last_processed_review_id", "last_time"), "idx").alias("last")
    now = before.unionByName(here).groupBy("process_name", "partition").agg(last, F.sum("messages").alias("messages"))
    write_batch(now.select("process_name", "partition", "last.*", "messages"), path, batch_id)


def read_progress(spark: SparkSession, path: str) -> DataFrame:
    """Per topic partition: the last position reached (idx), the review id and time there, and the messages consumed."""
    rows = read_written(spark, path, PROGRESS)
    newest = rows.agg(F.max("batch_id")).first()[0]
    return rows.filter(F.col("batch_id") == F.lit(newest)).drop("batch_id")


def position(progress: DataFrame, partition: int) -> int:
    """Last offset reached in a partition, or -1 before any message."""
    row = progress.filter(F.col("partition") == partition).select("idx").first()
    return -1 if row is None else row.idx
