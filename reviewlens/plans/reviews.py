"""Sentiment jobs over the archive: the lexicon baseline and the reports built on it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reviewlens.functions.dates import parse_review_date
from reviewlens.functions.text import clean_default, length_bucket, text_length
from reviewlens.functions.tokens import tokenize_punct
from reviewlens.operators import records as R
from reviewlens.operators import reports as RP
from reviewlens.operators.sentiment import NEGATIVE_AT, POSITIVE_AT
from reviewlens.operators.sentiment import lexicon_sentiment as score_lexicon
from reviewlens.runtime import spread
from reviewlens.sources.tables import read_table


def latest_reviews(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """review_id and ``columns`` of the newest stored version of each review (see ``dedup_latest_reviews`` for the
    written table). Other columns are neither read nor shuffled."""
    needed = dict.fromkeys(["_id", "review_id", "timestamp", *columns])
    latest = R.dedup_latest_reviews(read_table(spark, data_dir, "raw_reviews").select(*needed))
    return latest.select(*dict.fromkeys(["review_id", *columns]))


def scored(df: DataFrame, spark: SparkSession, data_dir: str, row_key: str) -> DataFrame:
    return score_lexicon(df, "text", read_table(spark, data_dir, "lexicon"), row_key=row_key)


def utc_month(time: Column) -> Column:
    """First instant of the UTC calendar month of a timestamp, whatever the session's time zone."""
    zone = F.current_timezone()
    utc = F.convert_timezone(zone, F.lit("UTC"), time.cast("timestamp_ntz"))
    first = F.make_timestamp_ntz(F.year(utc), F.month(utc), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return F.convert_timezone(F.lit("UTC"), zone, first).cast("timestamp")


def lexicon_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based baseline: signed score and three-class label for every stored review."""
    df = spread(read_table(spark, data_dir, "raw_reviews").select("_id", "text"))
    return scored(df, spark, data_dir, "_id").select("_id", "sentiment_score", "sentiment_label")


def sentiment_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review volume and lexicon sentiment per UTC calendar month of the review date, over the newest version of each review; reviews without a parseable date are left out."""
    df = latest_reviews(spark, data_dir, "text", "date").select("review_id", "text", parse_review_date("date").alias("review_ts"))
    df = scored(df.filter(F.col("review_ts").isNotNull()), spark, data_dir, "review_id")
    return df.groupBy(utc_month(F.col("review_ts")).alias("month"), F.col("sentiment_label").alias("label")).agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("sentiment_score").alias("avg_score"))


def business_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per business: reviews, mean stars, mean lexicon score and share of positive labels.

    Grouping by business is a hash aggregate with partial aggregation, so the business holding a large share
    of reviews is pre-reduced in every task and never gathered in one place.
    """
    df = latest_reviews(spark, data_dir, "business_id", "stars", "text").filter(F.col("business_id").isNotNull())
    df = scored(df, spark, data_dir, "review_id")
    return df.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("stars").alias("avg_stars"),
        F.avg("sentiment_score").alias("avg_score"),
        F.try_divide(F.count_if(F.col("sentiment_label") == "positive").cast("double"),
                     F.count("sentiment_label")).alias("positive_share"),
    )


def rating_sentiment_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews whose lexicon label contradicts their star label (positive against negative)."""
    df = latest_reviews(spark, data_dir, "stars", "text")
    df = scored(df, spark, data_dir, "review_id").withColumn("star_label", R.star_label("stars"))
    # Spark computes the score inside this filter. The label compares it up to three times, each with a new scoring of
    # the text, so the filter compares the score itself, by the label's own bounds.
    clash = (((F.col("star_label") == "positive") & (F.col("sentiment_score") <= NEGATIVE_AT))
             | ((F.col("star_label") == "negative") & (F.col("sentiment_score") >= POSITIVE_AT)))
    return df.filter(clash).select("review_id", "stars", "sentiment_score", "sentiment_label")


def confusion_by_length_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star label against lexicon label per length bucket, nulls as their own values."""
    df = latest_reviews(spark, data_dir, "stars", "text")
    df = scored(df, spark, data_dir, "review_id").select(
        length_bucket(text_length("text")).alias("length_bucket"),
        R.star_label("stars").alias("star_label"), "sentiment_label")
    return RP.confusion_by_length_bucket(df)


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewer: reviews, mean stars, distinct businesses, and first and last review time."""
    df = latest_reviews(spark, data_dir, "user_id", "business_id", "stars", "date").filter(F.col("user_id").isNotNull()).select(
        "user_id", "business_id", "stars", parse_review_date("date").alias("review_ts"))
    return df.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("stars").alias("avg_stars"),
        F.count_distinct("business_id").alias("businesses"),
        F.min("review_ts").alias("first_ts"),
        F.max("review_ts").alias("last_ts"),
    )


def sentiment_by_business_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly review volume and mean lexicon score of every business, with the business's total, to follow the trend
    of each place. Months are UTC; reviews without business or parseable date are left out."""
    df = latest_reviews(spark, data_dir, "business_id", "text", "date").select(
        "review_id", "business_id", "text", utc_month(parse_review_date("date")).alias("month"))
    df = scored(df.filter("business_id is not null and month is not null"), spark, data_dir, "review_id")
    monthly = df.groupBy("business_id", "month").agg(F.count("*").alias("reviews"), F.avg("sentiment_score").alias("avg_score"))
    # A business has one row per month, so this window is small however many reviews it has.
    return monthly.withColumn("business_reviews", F.sum("reviews").over(Window.partitionBy("business_id")))


def audit_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each word's lexicon valence beside the mean rating of the reviews that use it, to find words that the lexicon
    lacks or scores wrongly. Lexicon terms that no review uses are listed with 0 reviews."""
    rated = latest_reviews(spark, data_dir, "stars", "text").filter(
        F.col("text").isNotNull() & R.star_label("stars").isNotNull())
    used = (rated.select("stars", F.explode(F.array_distinct(tokenize_punct(clean_default("text")))).alias("token"))
            .groupBy("token").agg(F.count("*").alias("reviews"), F.avg("stars").alias("avg_stars")))
    terms = read_table(spark, data_dir, "lexicon").select(F.col("term").alias("token"), "valence")
    return used.join(terms, "token", "full").select("token", F.coalesce("reviews", F.lit(0)).alias("reviews"), "avg_stars", "valence")


def vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document frequency of each token per insert month, and how much its share changes over the archive.

    ``drift`` is the mean, over all documents, of the distance between the token's share in the document's month and
    in the whole archive; the greatest drift marks the greatest change.
    """
    docs = read_table(spark, data_dir, "raw_reviews").filter("text is not null").select(
        utc_month(F.timestamp_micros((F.col("timestamp") * 1_000_000).cast("bigint"))).alias("month"), "text")
    months = docs.groupBy("month").agg(F.count("*").alias("docs"))
    months = months.withColumn("all_docs", F.sum("docs").over(Window.partitionBy()))  # one row per month
    counts = (docs.select("month", F.explode(F.array_distinct(tokenize_punct(clean_default("text")))).alias("token"))
              .groupBy("token", "month").agg(F.count("*").alias("df")).join(F.broadcast(months), "month"))
    token = Window.partitionBy("token")
    overall = F.sum("df").over(token) / F.col("all_docs")
    apart = F.sum(F.abs(F.col("share") - F.col("overall")) * F.col("docs")).over(token)
    absent = (F.col("all_docs") - F.sum("docs").over(token)) * F.col("overall")
    return (counts.withColumn("share", F.col("df") / F.col("docs")).withColumn("overall", overall)
            .withColumn("drift", (apart + absent) / F.col("all_docs")).select("token", "month", "df", "share", "drift"))
