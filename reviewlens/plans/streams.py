"""Streaming jobs run over the stored topic and review files, each to the end of its input.

Each job reads its source as a stream (``availableNow``), writes its store and checkpoint under fresh folders
beneath the session's checkpoint root (or the folders given), and returns the store as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import records as R
from reviewlens.runtime import fresh_path
from reviewlens.sources.files import LINE_SCHEMA
from reviewlens.sources.tables import read_table
from reviewlens.sources.topics import MESSAGE_SCHEMA
from reviewlens.streaming import jobs as J
from reviewlens.streaming import trend as TD
from reviewlens.streaming.progress import read_progress


def table_stream(spark: SparkSession, data_dir: str, name: str, schema, max_files: int | None = None) -> DataFrame:
    """A stored table, one file or a folder of files, read as a stream of its files. A stream takes no path of a
    single file, but it takes a pattern, on any file system."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parq*")


def topic_stream(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """The stored ``review_messages`` table read as the topic stream."""
    return table_stream(spark, data_dir, "review_messages", MESSAGE_SCHEMA, max_files)


def lines_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored ``review_files`` lines read as a stream of arriving files."""
    return table_stream(spark, data_dir, "review_files", LINE_SCHEMA)


def _folders(spark: SparkSession, job: str, root: str | None) -> str:
    return root.rstrip("/") if root else fresh_path(spark, job)


def enrich_stream_lexicon(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Decode each topic message, label it with the lexicon scorer and append it to the enriched store."""
    base = _folders(spark, "enrich_lexicon", root)
    enriched = J.enrich_lexicon(topic_stream(spark, data_dir), read_table(spark, data_dir, "lexicon"))
    J.run_to_end(J.stream_enrich(enriched, f"{base}/store", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/store")


def archive_raw_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Archive every message with all its fields into the raw store; bad payloads go to quarantine."""
    base = _folders(spark, "archive_raw", root)
    query = J.stream_archive_raw(topic_stream(spark, data_dir), f"{base}/raw", f"{base}/quarantine", f"{base}/checkpoint")
    J.run_to_end(query)
    return J.read_raw_store(spark, f"{base}/raw")


def ingest_progress(spark: SparkSession, data_dir: str, process_name: str = "raw_archive", root: str | None = None) -> DataFrame:
    """Archive the topic and report the last position that this process reached in each topic partition."""
    base = _folders(spark, "ingest_progress", root)
    J.run_to_end(J.stream_archive_raw(topic_stream(spark, data_dir), f"{base}/raw", f"{base}/quarantine", f"{base}/checkpoint",
                                      progress=f"{base}/progress", process_name=process_name))
    return read_progress(spark, f"{base}/progress")


def publish_review_files(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Publish review-file lines to the topic as keyed messages; malformed lines go to quarantine."""
    base = _folders(spark, "publish", root)
    query = J.stream_publish(lines_stream(spark, data_dir), f"{base}/topic", f"{base}/quarantine", f"{base}/checkpoint")
    J.run_to_end(query)
    return spark.read.parquet(f"{base}/topic").drop("batch_id")


def stream_dedup_latest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The newest version of each review, kept current as messages arrive."""
    base = _folders(spark, "dedup_stream", root)
    J.run_to_end(J.stream_dedup_latest(topic_stream(spark, data_dir), f"{base}/store", f"{base}/checkpoint"))
    return J.read_latest(spark, f"{base}/store").select(*R.REVIEW_COLUMNS, *R.MESSAGE_META)


def stream_business_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Running count of messages and mean stars per business."""
    base = _folders(spark, "business_counts", root)
    counts = J.business_counts(topic_stream(spark, data_dir))
    J.run_to_end(J.stream_business_counts(counts, f"{base}/store", f"{base}/checkpoint"))
    return J.read_running(spark, f"{base}/store", ["business_id"])


def sentiment_trend_store(spark: SparkSession, messages: DataFrame, lexicon: DataFrame, root: str | None = None) -> DataFrame:
    """Run the live sentiment trend over a message stream and return the closed windows it appended."""
    base = _folders(spark, "sentiment_trend", root)
    trend = J.sentiment_trend(messages, lexicon)
    J.run_to_end(J.stream_sentiment_trend(trend, f"{base}/store", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/store")


def correct_trend_for_late_messages(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Daily sentiment as published live, and corrected by the messages that came after their day had closed."""
    base = _folders(spark, "corrected_trend", root)
    J.run_to_end(TD.follow_trend(topic_stream(spark, data_dir), read_table(spark, data_dir, "lexicon"), f"{base}/trend", f"{base}/checkpoint"))
    return TD.corrected_trend(spark, f"{base}/trend")
