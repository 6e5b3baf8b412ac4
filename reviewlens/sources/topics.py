"""The review topic: a Kafka topic in production, or a folder of Parquet files with the same columns.

Both forms yield Spark's Kafka source schema, so every operator downstream is the same. Kafka needs the
``spark-sql-kafka`` package on the classpath; the folder form needs nothing and serves backfills and tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TOPIC = "raw_reviews"

MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])


def kafka_options(servers: str, topic: str = TOPIC, starting: str = "earliest", max_offsets: int | None = None) -> dict:
    """Options for Spark's Kafka source: subscribe to one topic from the earliest offset by default."""
    opts = {"kafka.bootstrap.servers": servers, "subscribe": topic, "startingOffsets": starting}
    if max_offsets:
        opts["maxOffsetsPerTrigger"] = str(max_offsets)
    return opts


def read_topic(spark: SparkSession, path: str | None = None, servers: str | None = None, topic: str = TOPIC,
               max_files: int | None = None) -> DataFrame:
    """The topic as a stream: Kafka when ``servers`` is given, else the Parquet message folder ``path``."""
    if servers:
        return spark.readStream.format("kafka").options(**kafka_options(servers, topic)).load()
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(path)
