"""Reports over the archive, model labels and the topic: comparisons, evaluations and health checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reviewlens.operators.records import SENTINELS, normalize_label, star_label

CLASSES = ("negative", "neutral", "positive")


def sentiment_distribution(latest: DataFrame) -> DataFrame:
    """Count and share of each normalized label per model."""
    counts = latest.groupBy("model", normalize_label("label").alias("label")).agg(F.count(F.lit(1)).alias("reviews"))
    # The share window sees one row per (model, label): a handful of rows per model.
    total = F.sum("reviews").over(Window.partitionBy("model"))
    return counts.withColumn("share", F.col("reviews") / total)


def model_agreement(latest: DataFrame, a: str = "baseline", b: str = "bert") -> DataFrame:
    """One model's normalized label against the other's, per review that both scored, with shares."""
    pairs = (latest.filter(F.col("model").isin(a, b))
             .groupBy("review_id")
             .agg(F.max(F.when(F.col("model") == a, normalize_label("label"))).alias(f"{a}_label"),
                  F.max(F.when(F.col("model") == b, normalize_label("label"))).alias(f"{b}_label"),
                  F.count_if(F.col("model") == a).alias("_na"), F.count_if(F.col("model") == b).alias("_nb"))
             .filter((F.col("_na") > 0) & (F.col("_nb") > 0)))
    counts = pairs.groupBy(f"{a}_label", f"{b}_label").agg(F.count(F.lit(1)).alias("reviews"))
    return counts.withColumn("share", F.col("reviews") / F.sum("reviews").over(Window.partitionBy()))


def model_evaluation(latest: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per model and class: support, predicted, correct, precision, recall and F1 against star-derived labels,
    plus a class ``all`` row whose precision, recall and F1 are the accuracy.

    Model labels are joined to the deduplicated reviews on review id; the confusion counts are one small
    aggregate per (model, truth, prediction).
    """
    truth = reviews.select("review_id", star_label("stars").alias("truth")).filter(F.col("truth").isNotNull())
    preds = latest.select("review_id", "model", normalize_label("label").alias("pred")).filter(~F.col("pred").isin(*SENTINELS))
    joined = preds.join(truth, "review_id")
    cells = joined.groupBy("model", "truth", "pred").agg(F.count(F.lit(1)).alias("n"))
    per_class = cells.select("model", F.explode(F.array(*[F.lit(c) for c in CLASSES])).alias("class"), "truth", "pred", "n")
    stats = per_class.groupBy("model", "class").agg(
        F.sum(F.when(F.col("truth") == F.col("class"), F.col("n")).otherwise(0)).cast("bigint").alias("support"),
        F.sum(F.when(F.col("pred") == F.col("class"), F.col("n")).otherwise(0)).cast("bigint").alias("predicted"),
        F.sum(F.when((F.col("pred") == F.col("class")) & (F.col("truth") == F.col("class")), F.col("n")).otherwise(0)).cast("bigint").alias("correct"),
    )
    overall = cells.groupBy("model").agg(
        F.lit("all").alias("class"),
        F.sum("n").cast("bigint").alias("support"),
        F.sum("n").cast("bigint").alias("predicted"),
        F.sum(F.when(F.col("truth") == F.col("pred"), F.col("n")).otherwise(0)).cast("bigint").alias("correct"),
    )
    both = stats.unionByName(overall)
    p = F.try_divide(F.col("correct").cast("double"), F.col("predicted"))
    r = F.try_divide(F.col("correct").cast("double"), F.col("support"))
    out = both.withColumn("precision", p).withColumn("recall", r)
    f1 = F.when(F.col("class") == "all", F.col("precision")).when(F.col("precision").isNull() | F.col("recall").isNull(), None).otherwise(
        F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))
    return out.withColumn("f1", f1).select("model", "class", "support", "predicted", "correct", "precision", "recall", "f1")


def latest_before(messages: DataFrame, out_col: str, block: int = 1 << 20) -> DataFrame:
    """Add the greatest time among the smaller offsets of each message's partition, null for the first.

    A topic partition can hold a large share of all messages, so the running maximum is not one window over
    a whole partition. Offsets are cut into blocks of ``block``: the maximum time of every earlier block
    comes from a prefix maximum over per-block maxima (one row per block), and only the running maximum
    inside a block is a window. No task sorts more than one block.
    """
    m = messages.withColumn("_block", F.floor(F.col("offset") / F.lit(block)))
    per_block = m.groupBy("partition", "_block").agg(F.max("timestamp").alias("_bmax"))
    carry = per_block.withColumn("_carry", F.max("_bmax").over(
        Window.partitionBy("partition").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1))).drop("_bmax")
    inner = F.max("timestamp").over(
        Window.partitionBy("partition", "_block").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1))
    with_inner = m.withColumn("_inner", inner).join(carry, ["partition", "_block"], "left")
    return with_inner.withColumn(out_col, F.greatest("_inner", "_carry")).drop("_block", "_inner", "_carry")


def late_flags(messages: DataFrame, block: int = 1 << 20) -> DataFrame:
    """Flag messages whose time is before the greatest time among smaller offsets of the same partition."""
    return latest_before(messages, "_before", block).withColumn(
        "is_late", F.coalesce(F.col("timestamp") < F.col("_before"), F.lit(False))).drop("_before")


def topic_partition_summary(messages: DataFrame) -> DataFrame:
    """Per topic partition: messages, offset range and gaps, late messages, null keys and null values."""
    flagged = late_flags(messages.select("partition", "offset", "timestamp", F.col("key").isNull().alias("no_key"),
                                         F.col("value").isNull().alias("no_value")))
    return flagged.groupBy("partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        (F.max("offset") - F.min("offset") + 1 - F.count(F.lit(1))).alias("missing_offsets"),
        F.count_if("is_late").alias("late_messages"),
        F.count_if("no_key").alias("null_keys"),
        F.count_if("no_value").alias("null_values"),
    )


def duplicate_message_audit(messages: DataFrame, decoded_ids: DataFrame) -> DataFrame:
    """Per topic partition: messages, exact repeats (key and value equal to an earlier offset's, nulls equal)
    and superseded messages (a review's messages other than the one kept as its newest version).

    ``decoded_ids`` has ``partition``, ``offset``, ``timestamp`` and the decoded ``review_id``. Repeats are
    counted by the SHA-256 digests of key and value, so no payload is shuffled; the kept message per review is a
    ``max_by`` aggregate. Both reduce their rows before the shuffle.
    """
    groups = messages.groupBy("partition", F.sha2("key", 256).alias("key"), F.sha2("value", 256).alias("value")).agg(
        F.count(F.lit(1)).alias("n"))
    repeats = groups.groupBy("partition").agg(
        F.sum("n").cast("bigint").alias("messages"), F.sum(F.col("n") - 1).cast("bigint").alias("exact_repeats"))
    ids = decoded_ids.filter(F.col("review_id").isNotNull())
    kept = ids.groupBy("review_id").agg(
        F.max_by(F.col("partition"), F.struct("timestamp", "partition", "offset")).alias("partition"))
    kept_per = kept.groupBy("partition").agg(F.count(F.lit(1)).alias("_kept"))
    with_id = ids.groupBy("partition").agg(F.count(F.lit(1)).alias("_ided"))
    superseded = with_id.join(kept_per, "partition", "left").select(
        "partition", (F.col("_ided") - F.coalesce("_kept", F.lit(0))).cast("bigint").alias("superseded"))
    return repeats.join(superseded, "partition", "left").select(
        "partition", "messages", "exact_repeats", F.coalesce("superseded", F.lit(0)).cast("bigint").alias("superseded"))


def confusion_by_length_bucket(scored: DataFrame) -> DataFrame:
    """Rows per (length bucket, star label, lexicon label), nulls as their own values."""
    return scored.groupBy("length_bucket", "star_label", "sentiment_label").agg(F.count(F.lit(1)).alias("reviews"))
