"""The daily sentiment trend without lost messages: late ones are set aside, and published days are corrected by them.

A topic partition's clock is the greatest message time seen in it. A day is closed for a partition one day after its end
by that clock. Messages that arrive later go to a store of their own. A day is published once it is closed for all
partitions seen so far; what a partition that starts later still adds shows in the corrected trend. Since each partition
has its own clock, that trend does not depend on how messages fall into batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewlens.operators.records import decode_typed
from reviewlens.operators.reports import latest_before
from reviewlens.operators.sentiment import lexicon_sentiment
from reviewlens.sources.stores import read_written, write_batch

SUMS = "day timestamp, messages bigint, scored bigint, score double, batch_id bigint"
CLOCKS = "partition int, clock timestamp"
LATE = ("partition int, offset bigint, timestamp timestamp, arrival timestamp, day timestamp, review_id string, "
        "sentiment_score double, sentiment_label string, batch_id bigint")
PUBLISHED = "day timestamp, messages bigint, avg_score double, batch_id bigint"


def day_of(timestamp: Column | str) -> Column:
    """First instant of the UTC day, in any session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(timestamp) / 86_400) * 86_400)


def _daily(rows: DataFrame) -> DataFrame:
    return rows.groupBy("day").agg(F.count("*").alias("messages"), F.count("sentiment_score").alias("scored"),
                                   F.coalesce(F.sum("sentiment_score"), F.lit(0.0)).alias("score"))


def _closes(day: str) -> Column:
    return F.col(day) + F.expr("INTERVAL 48 HOURS")


def follow_trend(messages: DataFrame, lexicon: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the trend under ``root`` current from a stream of topic messages, each partition in offset order.

    Each batch adds the sums of its messages that are on time, its late messages, the partitions' clocks and the days that
    it closes, all under its batch id, so a retried batch replaces its earlier attempt.
    """
    decoded = decode_typed(messages, keep=("partition", "offset", "timestamp"))
    scored = lexicon_sentiment(decoded, "text", lexicon).select(
        "partition", "offset", "timestamp", "review_id", "sentiment_score", "sentiment_label")

    def add(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        clocks = read_written(spark, f"{root}/clocks/batch_id={batch_id - 1}", CLOCKS)  # one row per partition
        rows = (latest_before(batch.persist(), "before").join(clocks, "partition", "left")
                .withColumns({"arrival": F.greatest("timestamp", "before", "clock"), "day": day_of("timestamp")})
                .withColumn("late", F.col("arrival") >= _closes("day")).drop("before", "clock").persist())
        write_batch(_daily(rows.filter("not late")), f"{root}/on_time", batch_id)
        write_batch(rows.filter("late").drop("late"), f"{root}/late", batch_id)
        now = clocks.unionByName(rows.select("partition", F.col("arrival").alias("clock"))).groupBy("partition").agg(F.max("clock").alias("clock"))
        write_batch(now, f"{root}/clocks", batch_id)
        slowest = read_written(spark, f"{root}/clocks/batch_id={batch_id}", CLOCKS).agg(F.min("clock")).first()[0]
        earlier = read_written(spark, f"{root}/published", PUBLISHED).filter(F.col("batch_id") < batch_id)
        closed = _summed(spark, root, batch_id).filter(F.lit(slowest) >= _closes("day")).join(earlier, "day", "left_anti")
        write_batch(closed.select("day", "messages", _mean("score", "scored").alias("avg_score")), f"{root}/published", batch_id)
        rows.unpersist()
        batch.unpersist()

    return (scored.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def _mean(total: str, rows: str) -> Column:
    return F.when(F.col(rows) > 0, F.col(total) / F.col(rows))


def _summed(spark: SparkSession, root: str, through: int) -> DataFrame:
    return (read_written(spark, f"{root}/on_time", SUMS).filter(F.col("batch_id") <= through)
            .groupBy("day").agg(*[F.sum(c).alias(c) for c in ("messages", "scored", "score")]))


def published_days(spark: SparkSession, root: str) -> DataFrame:
    """Each day as it was published when it closed: day, messages and avg_score."""
    return read_written(spark, f"{root}/published", PUBLISHED).drop("batch_id")


def late_messages(spark: SparkSession, root: str) -> DataFrame:
    """The messages that came after their day had closed, with their arrival time and score."""
    return read_written(spark, f"{root}/late", LATE).drop("batch_id")


def corrected_trend(spark: SparkSession, root: str) -> DataFrame:
    """Every day with its messages on time and late, its mean score without the late ones and with them."""
    on_time = read_written(spark, f"{root}/on_time", SUMS).select("day", "messages", "scored", "score", F.lit(False).alias("late"))
    both = on_time.unionByName(_daily(late_messages(spark, root)).withColumn("late", F.lit(True)))
    total = lambda c, kept: F.coalesce(F.sum(F.when(kept, F.col(c))), F.lit(0))
    days = both.groupBy("day").agg(total("messages", ~F.col("late")).alias("on_time"), total("messages", F.col("late")).alias("late"),
                                   total("scored", ~F.col("late")).alias("n"), total("score", ~F.col("late")).alias("s"),
                                   F.sum("scored").alias("all_n"), F.sum("score").alias("all_s"))
    return days.select("day", "on_time", "late", _mean("s", "n").alias("published_score"), _mean("all_s", "all_n").alias("corrected_score"))
