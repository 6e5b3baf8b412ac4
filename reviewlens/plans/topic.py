"""Jobs over the ``raw_reviews`` topic as stored: decoding, bad-message triage, topic health, sentiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import records as R
from reviewlens.operators import reports as RP
from reviewlens.operators.sentiment import lexicon_sentiment
from reviewlens.runtime import fresh_path, spread
from reviewlens.sources.tables import read_table


def sentiment_by_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does the lexicon sentiment of review text follow the star rating?

    Every message on the topic (repeats included) is decoded; messages without a rating are left out. One row
    per distinct rating with the number of messages and the mean lexicon score of their text.
    """
    messages = read_table(spark, data_dir, "review_messages")
    lexicon = read_table(spark, data_dir, "lexicon")
    reviews = R.decode_typed(spread(messages), keep=()).select("stars", "text").filter(F.col("stars").isNotNull())
    scored = lexicon_sentiment(reviews, "text", lexicon)
    return scored.groupBy("stars").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("sentiment_score").alias("avg_score"),
    )


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "review_messages")


def decode_typed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message decoded with the fixed nine-field review schema, with partition, offset and time."""
    return R.decode_typed(messages(spark, data_dir), keep=R.MESSAGE_META)


def decode_schemaless_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per top-level field of each message that is one JSON object, with its JSON type."""
    return R.decode_schemaless(messages(spark, data_dir))


def message_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message with the reason it cannot be used, or null for a good one."""
    return R.tag_bad_messages(messages(spark, data_dir).select("partition", "offset", "key", "value"))


def split_bad_messages(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Messages with the reason each bad one cannot be used (null for good ones); the bad messages are
    written with their reason to the quarantine folder (fresh under the checkpoint root by default)."""
    target = quarantine or fresh_path(spark, "quarantine_messages")
    tagged = message_reasons(spark, data_dir)
    tagged.filter(F.col("reason").isNotNull()).write.mode("append").parquet(target)
    return tagged.select("partition", "offset", "reason")


def topic_partition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health of each topic partition."""
    return RP.topic_partition_summary(messages(spark, data_dir))


TOPIC_PARTITION_SUMMARY_SQL = """
WITH m AS (
  SELECT partition, "offset", timestamp, key, value,
         max(timestamp) OVER (PARTITION BY partition ORDER BY "offset"
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before_max
  FROM review_messages)
SELECT partition, count(*) AS messages, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing_offsets,
       count(*) FILTER (WHERE timestamp < before_max) AS late_messages,
       count(*) FILTER (WHERE key IS NULL) AS null_keys,
       count(*) FILTER (WHERE value IS NULL) AS null_values
FROM m GROUP BY partition
"""


def duplicate_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated deliveries and superseded review versions per topic partition."""
    m = messages(spark, data_dir)
    ids = R.decode_typed(m, keep=("partition", "offset", "timestamp")).select("partition", "offset", "timestamp", "review_id")
    return RP.duplicate_message_audit(m, ids)
