import os

from pyspark.sql import functions as F

from reviewlens.llm.toxicity import score_toxicity, toxicity_scores, train_toxicity_model


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held = toxicity_scores(spark, folder).filter("held_out").join(labels, "doc_id").filter("toxic is not null")
    row = held.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int")).alias("accuracy"),
                   F.avg(F.when(F.col("toxic") == 1, F.col("predicted"))).alias("recall")).first()
    assert row.accuracy > 0.95 and row.recall > 0.75


def test_odd_rows(spark, odd, empty):
    # Made-up texts in which one word decides the class.
    rows = [(f"a {w} remark number {i}", int(w == "vile")) for i in range(60) for w in ("vile", "kind")]
    model = train_toxicity_model(spark.createDataFrame(rows, "text string, label int"))
    score = lambda df: {r.text: r.score for r in score_toxicity(df, model).collect()}
    found = score(spark.createDataFrame([("what a vile thing", 3), ("what a kind thing", 3)], "text string, score int"))
    assert found["what a vile thing"] > 0.5 > found["what a kind thing"]
    assert all(0 <= s <= 1 for s in score(odd).values())
    assert score_toxicity(empty, model).count() == 0
    one_class = train_toxicity_model(spark.createDataFrame([("x", 0)], "text string, label int"))
    assert score_toxicity(odd, one_class).count() == odd.count()
