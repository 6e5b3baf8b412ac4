"""Jobs against their reference SQL, run by DuckDB over the same tables at sf0.01."""

import math
import os

import duckdb
import pytest

from reviewlens.plans import archive, models, text, topic

TABLES = ("raw_reviews", "review_messages", "model_scores", "lexicon", "word_forms")

CASES = [
    (archive.dedup_latest_reviews, archive.DEDUP_LATEST_REVIEWS_SQL),
    (archive.table_shape, archive.TABLE_SHAPE_SQL),
    (archive.describe_numeric, archive.DESCRIBE_NUMERIC_SQL),
    (archive.value_counts_useful, archive.VALUE_COUNTS_USEFUL_SQL),
    (archive.stars_distribution, archive.STARS_DISTRIBUTION_SQL),
    (archive.project_review_columns, archive.PROJECT_REVIEW_COLUMNS_SQL),
    (archive.star_label, archive.STAR_LABEL_SQL),
    (archive.first_n_reviews, archive.FIRST_N_REVIEWS_SQL),
    (text.flatten_newlines, text.FLATTEN_NEWLINES_SQL),
    (models.latest_model_scores, models.LATEST_MODEL_SCORES_SQL),
    (models.sentiment_distribution, models.SENTIMENT_DISTRIBUTION_SQL),
    (models.model_agreement, models.MODEL_AGREEMENT_SQL),
    (archive.missing_text_audit, archive.MISSING_TEXT_AUDIT_SQL),
    (topic.topic_partition_summary, topic.TOPIC_PARTITION_SUMMARY_SQL),
]


def normal(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(normal(x) for x in v)
    return v


def rows_key(rows):
    return sorted((tuple(normal(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf001, t + '.parquet')}')")
    return con


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, duck, sf001, job, sql):
    got = job(spark, sf001)
    want = duck.execute(sql).fetchall()
    cols = [d[0] for d in duck.description]
    assert got.columns == cols
    assert rows_key(got.collect()) == rows_key(want)
