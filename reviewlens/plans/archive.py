"""Jobs over the raw archive: deduplication, profiles, projections, labels and date parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.dates import parse_review_date
from reviewlens.functions.text import text_length
from reviewlens.operators import profiling as A
from reviewlens.operators import records as R
from reviewlens.runtime import fresh_path
from reviewlens.sources.stores import replace_table
from reviewlens.sources.tables import read_table

NUMERIC_COLUMNS = ("stars", "useful", "funny", "cool", "timestamp")


def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_reviews")


def dedup_latest_reviews(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Keep only the newest stored version of each review and write it as the deduplicated table.

    Reviews without an id are dropped; among a review's stored rows the greatest insert time wins, ties to the
    greatest document id. The table at ``output`` (a fresh folder under the checkpoint root by default) is
    replaced, and the written table is returned.
    """
    target = output or fresh_path(spark, "dedup_latest_reviews")
    replace_table(R.dedup_latest_reviews(raw(spark, data_dir)), target)
    return spark.read.parquet(target)


DEDUP_LATEST_REVIEWS_SQL = """
SELECT _id, review_id, user_id, business_id, stars, useful, funny, cool, text, date, timestamp, extra
FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY timestamp DESC, _id DESC) AS rn
      FROM raw_reviews WHERE review_id IS NOT NULL) WHERE rn = 1
"""


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count and column names of the archive."""
    return A.table_shape(raw(spark, data_dir))


TABLE_SHAPE_SQL = """
SELECT count(*) AS rows, 12 AS columns,
       ['_id','review_id','user_id','business_id','stars','useful','funny','cool','text','date','timestamp','extra'] AS column_names
FROM raw_reviews
"""


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, minimum, quartiles and maximum of each numeric column."""
    return A.describe_numeric(raw(spark, data_dir), NUMERIC_COLUMNS)


DESCRIBE_NUMERIC_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count, avg({c}::DOUBLE) AS mean, stddev_samp({c}::DOUBLE) AS stddev,
       min({c})::DOUBLE AS min, quantile_cont({c}::DOUBLE, 0.25) AS p25, quantile_cont({c}::DOUBLE, 0.5) AS p50,
       quantile_cont({c}::DOUBLE, 0.75) AS p75, max({c})::DOUBLE AS max FROM raw_reviews"""
    for c in NUMERIC_COLUMNS)


def value_counts_useful(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each useful-vote value, most frequent first."""
    return A.value_counts(raw(spark, data_dir).select("useful"), "useful")


VALUE_COUNTS_USEFUL_SQL = """
SELECT useful, count(*) AS count, CAST(row_number() OVER (ORDER BY count(*) DESC, useful ASC) AS INTEGER) AS rank
FROM raw_reviews WHERE useful IS NOT NULL GROUP BY useful
"""


def length_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Distribution of stripped text length in equal-width bins."""
    df = raw(spark, data_dir)
    return A.length_histogram(df.select(text_length("text").alias("n")), "n", bins)


def stars_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows per star rating, null included."""
    return A.count_by(raw(spark, data_dir), "stars")


STARS_DISTRIBUTION_SQL = "SELECT stars, count(*) AS reviews FROM raw_reviews GROUP BY stars"


def length_by_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text length summary per star rating."""
    return A.length_by_stars(raw(spark, data_dir))


def emoji_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per emoji count."""
    return A.emoji_count_distribution(raw(spark, data_dir))


def missing_text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews whose text is null, empty or only white space."""
    return A.missing_text_audit(raw(spark, data_dir))


MISSING_TEXT_AUDIT_SQL = r"""
SELECT count(*) AS rows, count(*) FILTER (WHERE text IS NULL) AS null_text,
       count(*) FILTER (WHERE text = '') AS empty_text,
       count(*) FILTER (WHERE text <> '' AND regexp_full_match(text, '[\t-\r\x{1C}-\x{1F}\x{85}\pZ]+')) AS blank_text
FROM raw_reviews
"""


def project_review_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six analysis columns the notebooks work on."""
    return R.project_columns(raw(spark, data_dir))


PROJECT_REVIEW_COLUMNS_SQL = "SELECT _id, review_id, business_id, stars, text, date FROM raw_reviews"


def star_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ground-truth sentiment class of each rating."""
    return raw(spark, data_dir).select("_id", "stars", R.star_label("stars").alias("star_label"))


STAR_LABEL_SQL = """
SELECT _id, stars, CASE WHEN stars IN (1, 2) THEN 'negative' WHEN stars = 3 THEN 'neutral'
                        WHEN stars IN (4, 5) THEN 'positive' END AS star_label
FROM raw_reviews
"""


def first_n_reviews(spark: SparkSession, data_dir: str, n: int = 2500) -> DataFrame:
    """The first ``n`` stored rows in insert order, as a preview or working set."""
    return R.first_n(raw(spark, data_dir), n, ["timestamp", "_id"])


FIRST_N_REVIEWS_SQL = "SELECT * FROM raw_reviews ORDER BY timestamp, _id LIMIT 2500"


def normalize_review_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review date parsed to a UTC instant; unparseable dates give null."""
    return raw(spark, data_dir).select("_id", "date", parse_review_date("date").alias("review_ts"))


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive rows as keyed topic messages: UTF-8 review id as key, JSON review as value."""
    return R.encode_messages(raw(spark, data_dir), keep=["_id"])


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of stripped text length, from mergeable sketches."""
    df = raw(spark, data_dir)
    return A.approx_length_quantiles(df.select(text_length("text").alias("n")), "n")


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimates of distinct reviews, users and businesses."""
    return A.approx_distinct(raw(spark, data_dir), {"reviews": "review_id", "users": "user_id", "businesses": "business_id"})
