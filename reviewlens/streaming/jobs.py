"""The streaming jobs: archive, enrich, publish, deduplicate, trend and running counts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewlens.operators import records as R
from reviewlens.operators.sentiment import lexicon_sentiment
from reviewlens.sources import files as FL
from reviewlens.sources import stores as ST
from reviewlens.streaming.progress import record_progress

EMPTY_OR_INVALID = "Empty or Invalid"


def _start(writer, trigger: dict | None) -> StreamingQuery:
    trig = trigger or {"availableNow": True}
    return writer.trigger(**trig).start()


def run_to_end(query: StreamingQuery, timeout_s: int | None = None) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure, if any."""
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# ---- enrichment -------------------------------------------------------------------------------------------

def enrich_lexicon(messages: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Decode each message and label its text with the lexicon scorer: ``Empty or Invalid`` for null or empty
    text, the lexicon label otherwise (neutral where the scorer gives none), stamped with processing time."""
    decoded = R.decode_typed(messages, keep=("partition", "offset"))
    scored = lexicon_sentiment(decoded, "text", lexicon, score_col="_score", label_col="_label")
    sentiment = (F.when(F.col("text").isNull() | (F.col("text") == ""), F.lit(EMPTY_OR_INVALID))
                 .otherwise(F.coalesce(F.col("_label"), F.lit("neutral"))))
    out = scored.withColumn("sentiment", sentiment).drop("_score", "_label")
    return R.stamp_processing_time(out)


def enrich_with(messages: DataFrame, scorer: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Decode each message and add the ``sentiment`` column that ``scorer`` computes from ``text``."""
    decoded = R.decode_typed(messages, keep=("partition", "offset"))
    return R.stamp_processing_time(scorer(decoded))


def stream_enrich(enriched: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append enriched rows to the store; the checkpoint makes a restart resume after the last batch."""
    writer = (enriched.writeStream.format("parquet").outputMode("append")
              .option("path", sink).option("checkpointLocation", checkpoint))
    return _start(writer, trigger)


# ---- raw archive ------------------------------------------------------------------------------------------

def archive_rows(messages: DataFrame) -> DataFrame:
    """Messages tagged for the raw store: stable ``_id`` from topic, partition and offset, the review id when
    it is a string, the payload text, and a reason for bad payloads (null for good ones)."""
    staged = R.parse_objects(messages, "value", keep=("topic", "partition", "offset", "key", "value", "timestamp"))
    reason = (F.when(F.col("value").isNull(), "null_value").when(F.col("_text").isNull(), "bad_encoding")
              .when(F.col("_obj").isNull(), "not_object"))
    rid = F.when(F.schema_of_variant(F.try_variant_get("_obj", "$.review_id", "variant")) == "STRING",
                 F.try_variant_get("_obj", "$.review_id", "string"))
    return staged.select(
        F.concat_ws(":", F.coalesce("topic", F.lit("raw_reviews")), F.col("partition").cast("string"),
                    F.col("offset").cast("string")).alias("_id"),
        rid.alias("review_id"), F.col("_text").alias("payload"), "partition", "offset", "key", "value",
        "timestamp", reason.alias("reason"))


def stream_archive_raw(messages: DataFrame, raw_store: str, quarantine: str, checkpoint: str,
                       trigger: dict | None = None, progress: str | None = None, process_name: str = "raw_archive") -> StreamingQuery:
    """Archive every good message with its ingest time; bad ones go to quarantine whole, with their reason. Each
    batch is written under its batch id, so a retried batch replaces its earlier attempt. With ``progress``, the position
    reached in each topic partition is kept in that folder."""
    tagged = archive_rows(messages)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        good = R.stamp_ingest_time(batch.filter(F.col("reason").isNull()).select("_id", "review_id", "payload"))
        ST.write_batch(good, raw_store, batch_id)
        ST.write_batch(batch.filter(F.col("reason").isNotNull()).select("_id", "partition", "offset", "key", "value", "reason"),
                       quarantine, batch_id)
        if progress:
            record_progress(batch, progress, batch_id, process_name)
        batch.unpersist()

    writer = tagged.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _start(writer, trigger)


RAW_STORE = "_id string, review_id string, payload string, timestamp double, batch_id bigint"


def read_raw_store(spark: SparkSession, raw_store: str, after: int = -1) -> DataFrame:
    """The archived rows, one per message: a replayed batch replaced its earlier attempt.

    A job that reads the store again and again passes the last batch it has seen as ``after`` (see :func:`last_batch`)
    and gets only the rows of later ones; older files are not opened.
    """
    rows = ST.read_written(spark, raw_store, RAW_STORE)
    return rows.filter(F.col("batch_id") > after).select("_id", "review_id", "payload", "timestamp")


def last_batch(spark: SparkSession, raw_store: str) -> int:
    """Number of the newest batch in the raw store, -1 if it has none. Ask for it before reading: rows of batches that
    arrive meanwhile are then read twice rather than never."""
    newest = ST.read_written(spark, raw_store, RAW_STORE).agg(F.max("batch_id")).first()[0]
    return -1 if newest is None else newest


# ---- publishing review files -------------------------------------------------------------------------------

def publish_rows(lines: DataFrame) -> DataFrame:
    """Review-file lines classified for publishing: well-formed lines become a message (key is the object's
    review id when it is a string; value is the object re-serialized with every field kept), malformed lines
    keep their text for quarantine, blank lines are skipped."""
    classified = FL.classify_lines(lines).filter(~F.col("is_blank"))
    rid = F.when(F.schema_of_variant(F.try_variant_get("_obj", "$.review_id", "variant")) == "STRING",
                 F.try_variant_get("_obj", "$.review_id", "string"))
    return classified.select(
        "file_name", "line_no", "line", "is_malformed",
        rid.cast("binary").alias("key"),
        F.to_json(F.col("_obj")).cast("binary").alias("value"),
    )


def stream_publish(lines: DataFrame, topic_path: str, quarantine: str, checkpoint: str,
                   servers: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Publish review-file lines to the topic as they arrive; malformed lines go to quarantine with their file
    name and line number. The checkpoint records which input files were read, so a restart neither skips nor
    repeats lines; a retried batch replaces its earlier attempt in the folder-backed topic."""
    rows = publish_rows(lines)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        good = batch.filter(~F.col("is_malformed")).select("file_name", "line_no", "key", "value")
        if servers:
            good.select("key", "value").write.format("kafka").option("kafka.bootstrap.servers", servers).option(
                "topic", "raw_reviews").save()
        else:
            ST.write_batch(good, topic_path, batch_id)
        ST.write_batch(batch.filter(F.col("is_malformed")).select("file_name", "line_no", "line"), quarantine, batch_id)
        batch.unpersist()

    writer = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _start(writer, trigger)


# ---- latest version per review -----------------------------------------------------------------------------

LATEST_ORDER = ("timestamp", "partition", "offset")


def stream_dedup_latest(messages: DataFrame, store: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the newest version of each review as messages arrive.

    Each micro-batch is reduced to its newest message per review id and written under its batch id; readers
    apply the same reduction across batches (:func:`read_latest`). The order (message time, then partition,
    then offset) is total, so the result is the same for any split into batches and after restarts.
    """
    decoded = R.decode_typed(messages, keep=R.MESSAGE_META).filter(F.col("review_id").isNotNull())

    def write(batch: DataFrame, batch_id: int) -> None:
        ST.write_batch(R.dedup_latest(batch, ["review_id"], list(LATEST_ORDER)), store, batch_id)

    writer = decoded.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _start(writer, trigger)


def read_latest(spark: SparkSession, store: str) -> DataFrame:
    """One row per review: its newest message across all written batches."""
    rows = spark.read.parquet(store).drop("batch_id")
    return R.dedup_latest(rows, ["review_id"], list(LATEST_ORDER))


# ---- live sentiment trend ----------------------------------------------------------------------------------

def sentiment_trend(messages: DataFrame, lexicon: DataFrame, width: str = "1 day", lateness: str = "1 day") -> DataFrame:
    """Volume and mean lexicon score per window of message time and label, with a watermark so windows close
    and late messages beyond the allowed lateness are dropped."""
    decoded = R.decode_typed(messages, keep=("timestamp",))
    scored = lexicon_sentiment(decoded, "text", lexicon)
    return (scored.withWatermark("timestamp", lateness)
            .groupBy(F.window("timestamp", width).alias("w"), F.col("sentiment_label").alias("label"))
            .agg(F.count(F.lit(1)).alias("messages"), F.avg("sentiment_score").alias("avg_score"))
            .select(F.col("w.start").alias("window_start"), "label", "messages", "avg_score"))


def stream_sentiment_trend(trend: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append each window to the trend store once the watermark closes it."""
    writer = (trend.writeStream.format("parquet").outputMode("append")
              .option("path", sink).option("checkpointLocation", checkpoint))
    return _start(writer, trigger)


# ---- running counts per business ---------------------------------------------------------------------------

def business_counts(messages: DataFrame) -> DataFrame:
    """Running message count and mean stars per business (null business as its own row)."""
    decoded = R.decode_typed(messages, keep=())
    return decoded.groupBy("business_id").agg(F.count(F.lit(1)).alias("messages"), F.avg("stars").alias("avg_stars"))


def stream_business_counts(counts: DataFrame, store: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Maintain the running table in the state store and write the rows each batch changed under its batch id;
    :func:`read_running` takes each key's latest row."""
    def write(batch: DataFrame, batch_id: int) -> None:
        ST.write_batch(batch, store, batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return _start(writer, trigger)


def read_running(spark: SparkSession, store: str, keys: list[str]) -> DataFrame:
    """The latest row per key of an update-mode store written by batch id."""
    rows = spark.read.parquet(store)
    cols = [c for c in rows.columns if c != "batch_id"]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("_r"))
    return latest.select(*[F.col(f"_r.{c}").alias(c) for c in cols])
