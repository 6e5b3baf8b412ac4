"""The optimizer shuffles one gradient per partition and step, so models are trained on few partitions, whatever the job."""

from datetime import datetime

import pytest
from pyspark.ml import Pipeline

from reviewlens.operators import training as TR
from reviewlens.plans import models
from reviewlens.sources.topics import MESSAGE_SCHEMA

# Made-up reviews whose words decide the class.
WORDS = {1.0: "awful cold rude", 3.0: "average usual fine", 5.0: "great tasty lovely"}


@pytest.fixture()
def archive(spark, scratch):
    """A folder with 180 made-up reviews, a third of them held out by their id."""
    rows = [(f"d{i}-{s}", f"{'7' if i % 3 == 0 else 'a'}{i}-{s}", s, f"{words} {i % 9} visit", float(i))
            for s, words in WORDS.items() for i in range(60)]
    spark.createDataFrame(rows, "_id string, review_id string, stars double, text string, timestamp double").write.parquet(
        f"{scratch}/raw_reviews.parquet")
    return scratch


@pytest.fixture()
def fitted(monkeypatch):
    """Partitions and rows of every frame that a model is fitted on."""
    seen, fit = [], Pipeline.fit

    def watched(self, frame, *args):
        seen.append((frame.rdd.getNumPartitions(), frame.count()))
        return fit(self, frame, *args)

    monkeypatch.setattr(Pipeline, "fit", watched)
    return seen


def test_train_sentiment_model_on_few_partitions(spark, archive, fitted):
    found = models.train_sentiment_model(spark, archive).collect()
    assert len(found) == 60 and all(r.predicted == r.star_label for r in found)
    assert fitted[-1][1] == 120 and max(n for n, _ in fitted) <= spark.sparkContext.defaultParallelism


def test_held_out_reviews_are_scored_once(spark, archive, scratch):
    found = models.train_sentiment_model(spark, archive, f"{scratch}/trained")
    assert found.count() == 60 and all("/trained/predictions/" in f for f in found.inputFiles())


def test_more_text_gets_more_partitions(spark, monkeypatch):
    rows = spark.createDataFrame([("x" * 100,)] * 40, "text string").repartition(20)
    monkeypatch.setattr(TR, "PARTITION_BYTES", 250)
    gathered = TR.gather(rows, "text")
    assert gathered.rdd.getNumPartitions() == max(16, spark.sparkContext.defaultParallelism) and gathered.count() == 40


def test_compare_trained_with_bert_on_few_partitions(spark, archive, fitted):
    scores = [(f"7{i}-{s}", "bert", " Positive", 0.9, float(i)) for s in (1.0, 5.0) for i in range(0, 60, 3)]
    spark.createDataFrame(scores, "review_id string, model string, label string, score double, scored_at double").write.parquet(
        f"{archive}/model_scores.parquet")
    found = models.compare_trained_with_bert(spark, archive).collect()
    assert len(found) == 40 and all(r.own_label == r.star_label and r.bert_label == "positive" for r in found)
    assert fitted[-1][1] == 120 and max(n for n, _ in fitted) <= spark.sparkContext.defaultParallelism


def test_only_held_out_reviews_are_deduplicated_for_scoring(spark, archive):
    held_out = models.labelled_reviews(spark, archive).filter("review_id rlike '^[0-9]'")
    plan = held_out._jdf.queryExecution().optimizedPlan().toString()
    assert held_out.count() == 60 and plan.index("Aggregate") < plan.index("RLIKE")


def test_train_and_label_stream_on_few_partitions(spark, archive, fitted):
    messages = [(None, f'{{"review_id": "m{i}", "text": "{words}"}}'.encode(), "raw_reviews", 0, i, datetime(2024, 1, 1), 0)
                for i, words in enumerate(WORDS.values())]
    spark.createDataFrame(messages, MESSAGE_SCHEMA).write.parquet(f"{archive}/review_messages.parquet")
    found = models.train_and_label_stream(spark, archive).orderBy("offset").collect()
    assert [r.sentiment for r in found] == ["negative", "neutral", "positive"]
    assert fitted[-1][1] == 180 and max(n for n, _ in fitted) <= spark.sparkContext.defaultParallelism


def test_classify_sentiment_on_few_partitions(spark, archive, fitted):
    found = models.classify_sentiment(spark, archive).groupBy("label").count().collect()
    assert {r.label: r["count"] for r in found} == {"negative": 60, "neutral": 60, "positive": 60}
    assert fitted[-1][1] == 180 and max(n for n, _ in fitted) <= spark.sparkContext.defaultParallelism


def test_classify_with_confidence_on_few_partitions(spark, archive, fitted):
    found = models.classify_with_confidence(spark, archive).collect()
    assert len(found) == 180 and all(1 / 3 < r.confidence <= 1 for r in found)
    assert fitted[-1][1] == 180 and max(n for n, _ in fitted) <= spark.sparkContext.defaultParallelism
