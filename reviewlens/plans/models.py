"""Jobs over model labels: current labels, comparisons, evaluation, enrichment, the search index, model
scoring, fill-mask, tagging, subword encoding and the trained classifier."""

from __future__ import annotations

import json

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import inference as M
from reviewlens.operators import records as R
from reviewlens.operators import reports as RP
from reviewlens.operators import subwords as SW
from reviewlens.operators import training as TR
from reviewlens.operators.sentiment import lexicon_sentiment
from reviewlens.runtime import fresh_path, spread
from reviewlens.sources import stores as ST
from reviewlens.sources.tables import read_table
from reviewlens.plans.reviews import latest_reviews
from reviewlens.plans.streams import topic_stream
from reviewlens.plans.text import cleaned_tokens
from reviewlens.streaming import jobs as SJ


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_scores")


def latest_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current label per review and model."""
    return R.latest_model_scores(scores(spark, data_dir))


LATEST_MODEL_SCORES_SQL = """
SELECT review_id, model, label, score, scored_at FROM (
  SELECT *, row_number() OVER (PARTITION BY review_id, model
                               ORDER BY scored_at DESC, label DESC, score DESC NULLS LAST) AS rn
  FROM model_scores) WHERE rn = 1
"""


def sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each label per model."""
    return RP.sentiment_distribution(latest_model_scores(spark, data_dir))


SENTIMENT_DISTRIBUTION_SQL = f"""
WITH latest AS ({LATEST_MODEL_SCORES_SQL}),
counts AS (SELECT model, lower(trim(label)) AS label, count(*) AS reviews FROM latest GROUP BY 1, 2)
SELECT model, label, reviews, reviews / sum(reviews) OVER (PARTITION BY model) AS share FROM counts
"""


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """The baseline model's label against the transformer model's label."""
    return RP.model_agreement(latest_model_scores(spark, data_dir))


MODEL_AGREEMENT_SQL = f"""
WITH latest AS ({LATEST_MODEL_SCORES_SQL}),
pairs AS (SELECT a.review_id, lower(trim(a.label)) AS baseline_label, lower(trim(b.label)) AS bert_label
          FROM latest a JOIN latest b ON a.review_id = b.review_id AND a.model = 'baseline' AND b.model = 'bert'),
counts AS (SELECT baseline_label, bert_label, count(*) AS reviews FROM pairs GROUP BY 1, 2)
SELECT baseline_label, bert_label, reviews, reviews / sum(reviews) OVER () AS share FROM counts
"""


def model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall and F1, and accuracy, of each model against star-derived labels."""
    return RP.model_evaluation(latest_model_scores(spark, data_dir), latest_reviews(spark, data_dir, "stars"))


def enriched_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per review: stored rating, lexicon baseline label, the hosted model's latest label, and the
    processing time."""
    reviews = latest_reviews(spark, data_dir, "stars", "text")
    base = lexicon_sentiment(reviews, "text", read_table(spark, data_dir, "lexicon"), row_key="review_id")
    bert = (scores(spark, data_dir).filter(F.col("model") == "bert")
            .groupBy("review_id").agg(F.max_by("label", F.struct("scored_at", "label")).alias("bert_sentiment")))
    joined = base.join(bert, "review_id", "left")
    out = joined.select("review_id", F.col("stars").cast("float").alias("stars"),
                        F.col("sentiment_label").alias("baseline_sentiment"), "bert_sentiment")
    return R.stamp_processing_time(out)


def enrich_two_models(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the ``enriched_reviews`` table (replacing the previous one) and return it."""
    target = output or fresh_path(spark, "enriched_reviews")
    ST.replace_table(enriched_reviews(spark, data_dir), target)
    return spark.read.parquet(target)


def export_search_index(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Bulk-load the two-model enrichment into the search index, one document per review, and return the
    loaded documents. Loading twice leaves one document per id."""
    target = output or fresh_path(spark, "search_index")
    docs = ST.search_documents(enriched_reviews(spark, data_dir))
    ST.write_search_index(docs, target)
    return ST.read_search_index(spark, target)


def save_sentiment_model(spark: SparkSession, data_dir: str, path: str | None = None) -> str:
    """Train a sentiment model on the archive's star labels, save it, and return its path."""
    path = path or f"{fresh_path(spark, 'sentiment_model')}/model"
    rows = labelled_reviews(spark, data_dir).withColumnRenamed("star_label", "label")
    TR.train(rows, "text", "label").write().save(path)
    return path


def sentiment_model(spark: SparkSession, data_dir: str, path: str | None = None) -> PipelineModel:
    """The saved sentiment model at ``path``; without a path, one is trained on the archive first."""
    return PipelineModel.load(path or save_sentiment_model(spark, data_dir))


def classify_sentiment(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Label every review's raw text with the saved sentiment model, ``Empty or Invalid`` for null or empty text."""
    return classify_with_confidence(spark, data_dir, model_path).select("_id", "label")


def classify_with_confidence(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Label of every review from the saved sentiment model, with the probability the model gives it."""
    df = spread(read_table(spark, data_dir, "raw_reviews").select("_id", "text"))
    model = sentiment_model(spark, data_dir, model_path)
    return TR.label_texts(model, df, out_col="label", confidence_col="confidence").select("_id", "label", "confidence")


def train_and_label_stream(spark: SparkSession, data_dir: str, root: str | None = None, model_path: str | None = None) -> DataFrame:
    """Label every topic message with the saved sentiment model as it arrives, and append it to the enriched store.

    The checkpoint makes a restart go on after the last batch; no message is lost or stored twice.
    """
    base = root.rstrip("/") if root else fresh_path(spark, "enrich_model")
    model = sentiment_model(spark, data_dir, model_path)
    enriched = SJ.enrich_with(topic_stream(spark, data_dir), lambda df: TR.label_texts(model, df))
    SJ.run_to_end(SJ.stream_enrich(enriched, f"{base}/store", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/store")


def compare_trained_with_bert(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Label of the project's own model and of the hosted BERT model for the same held-out reviews.

    Only reviews rated negative or positive count, since BERT has no neutral class. Both accuracies are written as
    ``metrics`` under ``output``.
    """
    target = output or fresh_path(spark, "model_comparison")
    rows, held_out = labelled_reviews(spark, data_dir), F.col("review_id").rlike("^[0-9]")
    model = TR.train(rows.filter(~held_out).withColumnRenamed("star_label", "label"), "text", "label")
    bert = (latest_model_scores(spark, data_dir).filter("model = 'bert'")
            .select("review_id", R.normalize_label("label").alias("bert_label")).filter(F.col("bert_label").isin("negative", "positive")))
    tested = rows.filter(held_out & (F.col("text") != "") & (F.col("star_label") != "neutral")).join(bert, "review_id")
    chance = vector_to_array("probability")
    own = F.when(chance[0] > chance[2], "negative").otherwise("positive")
    labelled = model.transform(tested.withColumn("weight", F.lit(1.0))).select("review_id", "star_label", own.alias("own_label"), "bert_label")
    labelled.write.mode("overwrite").parquet(f"{target}/labels")
    labelled = spark.read.parquet(f"{target}/labels")
    right = [F.avg((F.col("star_label") == F.col(c)).cast("double")).alias(n) for n, c in (("own", "own_label"), ("bert", "bert_label"))]
    labelled.agg(F.count("*").alias("reviews"), *right).write.mode("overwrite").json(f"{target}/metrics")
    return labelled


def current_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest version of each review across the archive and the topic, taken whole; the topic wins a tie."""
    archived = R.dedup_latest_reviews(read_table(spark, data_dir, "raw_reviews").drop("extra")).select(
        *R.REVIEW_COLUMNS, F.timestamp_micros(F.round(F.col("timestamp") * 1_000_000).cast("bigint")).alias("version_time"),
        F.lit("archive").alias("source"))
    messages = R.decode_typed(read_table(spark, data_dir, "review_messages"), keep=R.MESSAGE_META).filter("review_id is not null")
    arrived = R.dedup_latest(messages, ["review_id"], ["timestamp", "partition", "offset"]).select(
        *[F.col(c).cast(archived.schema[c].dataType) for c in R.REVIEW_COLUMNS], F.col("timestamp").alias("version_time"),
        F.lit("topic").alias("source"))
    return R.dedup_latest(archived.unionByName(arrived), ["review_id"], ["version_time", "source"])


def refresh_current_reviews(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the table of current reviews, one row per review of archive or topic, replacing the previous one."""
    target = output or fresh_path(spark, "current_reviews")
    ST.replace_table(current_reviews(spark, data_dir), target)
    return spark.read.parquet(target)


def reviews_to_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews the hosted BERT model must still label, with the reason: never scored, failed, or changed since."""
    latest = latest_model_scores(spark, data_dir).filter("model = 'bert'").select(
        "review_id", R.normalize_label("label").alias("label"), "scored_at")
    reason = (F.when(F.col("scored_at").isNull(), "unscored").when(F.col("label") == "error", "failed")
              .when(F.col("scored_at") < F.col("version_time"), "changed"))
    return (current_reviews(spark, data_dir).select("review_id", "text", "version_time").join(latest, "review_id", "left")
            .select("review_id", reason.alias("reason"), "text", "version_time").filter("reason is not null"))


def word_count(text: str) -> int:
    """Example user function: number of white-space separated words."""
    return len(text.split())


def apply_text_function(spark: SparkSession, data_dir: str, fn=word_count, return_type: str = "int") -> DataFrame:
    """Apply a user's own text function to every review text, null-safe."""
    df = spread(read_table(spark, data_dir, "raw_reviews").select("_id", "text"))
    return M.apply_text_function(df, "text", fn, return_type).select("_id", "result")


def fill_mask(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Ranked candidate words for each ``[MASK]`` slot of the probe sentences, from the archive's word pairs."""
    probes = read_table(spark, data_dir, "mask_probes")
    corpus = read_table(spark, data_dir, "raw_reviews").select(cleaned_tokens().alias("tokens"))
    return M.fill_mask(probes, corpus, k)


def tag_pos(spark: SparkSession, data_dir: str) -> DataFrame:
    """A part-of-speech tag for every token of the probe sentences."""
    return M.tag_tokens(read_table(spark, data_dir, "mask_probes"), read_table(spark, data_dir, "word_forms"))


def encode_subwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """WordPiece encoding of every review text with a vocabulary built from the archive."""
    texts = read_table(spark, data_dir, "raw_reviews").select("_id", "text")
    vocab = SW.build_vocabulary(texts)
    return SW.encode_subwords(spread(texts), "text", vocab)


def labelled_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return (latest_reviews(spark, data_dir, "text", "stars").select("review_id", "text", R.star_label("stars").alias("star_label"))
            .filter(F.col("text").isNotNull() & F.col("star_label").isNotNull()))


def train_sentiment_model(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Train the classifier on star-derived labels, save it, and predict the held-out reviews (those whose id
    starts with a digit). The predictions, test accuracy and per-class recall are written as ``predictions`` and
    ``metrics`` beside the saved model."""
    target = output or fresh_path(spark, "sentiment_model")
    rows = labelled_reviews(spark, data_dir)
    held_out = F.col("review_id").rlike("^[0-9]")
    model = TR.train(rows.filter(~held_out).withColumnRenamed("star_label", "label"), "text", "label")
    model.write().overwrite().save(f"{target}/model")
    pred = TR.predict(model, rows.filter(held_out)).select("review_id", "star_label", "predicted")
    pred.write.mode("overwrite").parquet(f"{target}/predictions")
    pred = spark.read.parquet(f"{target}/predictions")
    metrics = json.dumps(TR.accuracy(pred, "star_label"))
    spark.createDataFrame([(metrics,)], "value string").coalesce(1).write.mode("overwrite").text(f"{target}/metrics")
    return pred
