"""A trained sentiment classifier: Spark ML pipeline from text to a three-class label.

Features are word unigrams and bigrams hashed into a fixed-width vector and weighted by IDF; a multinomial
logistic regression is trained with class weights inversely proportional to class frequency, so the rarer
negative and neutral classes are not drowned by positive reviews. Everything runs in Spark ML.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, NGram, RegexTokenizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

LABELS = ("negative", "neutral", "positive")
EMPTY_OR_INVALID = "Empty or Invalid"
PARTITION_BYTES = 128 << 20


def class_weights(df: DataFrame, label_col: str, power: float = 1.0) -> DataFrame:
    """Add ``weight`` = (rows / (classes * rows of the class)) ** power, from one aggregate with a row per class."""
    counts = df.groupBy(label_col).count().collect()
    n, k = sum(c["count"] for c in counts), len(counts)
    weights = [(c[0], (n / (k * c["count"])) ** power) for c in counts]
    schema = StructType([df.schema[label_col], StructField("weight", DoubleType())])
    return df.join(F.broadcast(df.sparkSession.createDataFrame(weights, schema)), label_col)


def gather(rows: DataFrame, text_col: str) -> DataFrame:
    """The same rows in one partition per core, or in more once these would hold over ``PARTITION_BYTES`` of text each.

    Every step of the optimizer shuffles a gradient of up to 1.5 MB per partition, however few rows that holds. ``rows``
    should be cached, since their text is measured first."""
    size = rows.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    return rows.coalesce(max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(size / PARTITION_BYTES)))


def sentiment_pipeline(text_col: str = "text", label_col: str = "label", features: int = 1 << 16,
                       reg: float = 0.02, iterations: int = 50,
                       thresholds: tuple[float, float, float] = (1.0, 1.0, 1.0)) -> Pipeline:
    """Words and bigrams, hashed and IDF-weighted, into a class-weighted multinomial logistic regression.

    ``thresholds`` (negative, neutral, positive) scale the class probabilities before the arg-max; a lower
    negative threshold trades a little precision for recall on complaints, which matter most to a business."""
    words = RegexTokenizer(inputCol=text_col, outputCol="_words", pattern=r"[\p{L}\p{N}_']+", gaps=False, toLowercase=True)
    bigrams = NGram(n=2, inputCol="_words", outputCol="_bigrams")
    merged = SQLTransformer(statement="SELECT *, concat(_words, _bigrams) AS _terms FROM __THIS__")
    tf = HashingTF(inputCol="_terms", outputCol="_tf", numFeatures=features)
    idf = IDF(inputCol="_tf", outputCol="_features", minDocFreq=2)
    lr = LogisticRegression(featuresCol="_features", labelCol="_label", weightCol="weight", family="multinomial",
                            regParam=reg, elasticNetParam=0.0, maxIter=iterations, predictionCol="_pred",
                            thresholds=list(thresholds))
    return Pipeline(stages=[words, bigrams, merged, tf, idf, lr])


def label_index(label: str) -> F.Column:
    """Class name to its index in ``LABELS`` (null for anything else)."""
    out = None
    for i, name in enumerate(LABELS):
        cond = F.col(label) == name
        out = F.when(cond, float(i)) if out is None else out.when(cond, float(i))
    return out


def negative_threshold(scored: DataFrame, candidates: tuple[float, ...] = (0.3, 0.4, 0.5, 0.6, 0.8, 1.0)) -> float:
    """The threshold of the negative class with the best mean of accuracy and negative recall on scored rows."""
    p = vector_to_array("probability")
    rows = scored.select("_label", p[0].alias("p0"), p[1].alias("p1"), p[2].alias("p2"))
    other = F.when(F.col("p1") > F.col("p2"), 1.0).otherwise(2.0)
    right = [F.when(F.col("p0") / t > F.greatest("p1", "p2"), 0.0).otherwise(other) == F.col("_label") for t in candidates]
    counts = rows.agg(F.count("*"), F.count_if(F.col("_label") == 0.0), *[F.count_if(r) for r in right],
                      *[F.count_if(r & (F.col("_label") == 0.0)) for r in right]).first()
    n, negatives, found = max(1, counts[0]), max(1, counts[1]), counts[2:]
    scores = [(found[i] / n + found[i + len(candidates)] / negatives, t) for i, t in enumerate(candidates)]
    return max(scores)[1]


def train(train_df: DataFrame, text_col: str = "text", label_col: str = "label") -> PipelineModel:
    """Fit the pipeline on labelled rows.

    The negative threshold is chosen on a fifth of these rows that a first fit has not seen. The labelled texts are
    cached before anything is counted, so their source is computed once, and released afterwards."""
    labelled = train_df.select(text_col, label_col, label_index(label_col).alias("_label")).filter(F.col("_label").isNotNull()).persist()
    try:
        rows = class_weights(gather(labelled, text_col), label_col)
        tuning = F.pmod(F.xxhash64(text_col), F.lit(5)) == 0  # equal texts fall on one side
        first = sentiment_pipeline(text_col, label_col).fit(rows.filter(~tuning))
        threshold = negative_threshold(first.transform(rows.filter(tuning)))
        return sentiment_pipeline(text_col, label_col, thresholds=(threshold, 1.0, 1.0)).fit(rows)
    finally:
        labelled.unpersist()


def predict(model: PipelineModel, df: DataFrame, out_col: str = "predicted", confidence_col: str | None = None) -> DataFrame:
    """Add the predicted class name and, if asked for, its probability."""
    scored = model.transform(df.withColumn("weight", F.lit(1.0)))
    names = F.array(*[F.lit(n) for n in LABELS])
    scored = scored.withColumn(out_col, F.element_at(names, F.col("_pred").cast("int") + 1))
    if confidence_col:
        scored = scored.withColumn(confidence_col, F.get(vector_to_array("probability"), F.col("_pred").cast("int")))
    return scored.drop("_words", "_bigrams", "_terms", "_tf", "_features", "_label", "rawPrediction", "probability", "_pred", "weight")


def label_texts(model: PipelineModel, df: DataFrame, text_col: str = "text", out_col: str = "sentiment",
                confidence_col: str | None = None) -> DataFrame:
    """Add the model's label of each text; null and empty texts are labelled ``Empty or Invalid``, without confidence."""
    missing = F.col(text_col).isNull() | (F.col(text_col) == "")
    filled = df.withColumn("_text", F.col(text_col)).withColumn(text_col, F.coalesce(text_col, F.lit("")))
    out = predict(model, filled, out_col, confidence_col).withColumn(text_col, F.col("_text")).drop("_text")
    out = out.withColumn(out_col, F.when(missing, EMPTY_OR_INVALID).otherwise(F.col(out_col)))
    return out.withColumn(confidence_col, F.when(~missing, F.col(confidence_col))) if confidence_col else out


def accuracy(pred: DataFrame, truth_col: str, pred_col: str = "predicted") -> dict:
    """Accuracy and per-class recall on scored rows, from one aggregate."""
    row = pred.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(truth_col) == F.col(pred_col)).alias("correct"),
        *[F.count_if(F.col(truth_col) == c).alias(f"{c}_n") for c in LABELS],
        *[F.count_if((F.col(truth_col) == c) & (F.col(pred_col) == c)).alias(f"{c}_ok") for c in LABELS],
    ).first()
    out = {"rows": row["n"], "accuracy": (row["correct"] / row["n"]) if row["n"] else None}
    for c in LABELS:
        out[f"recall_{c}"] = (row[f"{c}_ok"] / row[f"{c}_n"]) if row[f"{c}_n"] else None
    return out
