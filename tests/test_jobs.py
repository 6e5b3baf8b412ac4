"""Named jobs over a small made-up archive and topic, with results worked out by hand."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from reviewlens.operators import features as FE
from reviewlens.operators import inference as M
from reviewlens.operators import records as R
from reviewlens.plans import archive, reviews, text, topic

RAW = ("_id string, review_id string, user_id string, business_id string, stars double, useful long, funny long, cool long, "
       "text string, date string, timestamp double, extra string")
STORED = [  # _id, review_id, stars, text, date, timestamp
    ("a1", "r1", 4.0, "Good food", "2024-01-05 10:00:00", 1.0),
    ("a2", "r1", 5.0, "Good food, not bad \U0001F600", "2024-01-05 10:00:00", 2.0),
    ("a3", "r2", 1.0, "The mice  were bad", "2024-01-31 23:30:00", 1.0),
    ("a4", "r3", 3.0, None, "yesterday", 1.0),
    ("a5", "r4", None, "  ", "2024-02-01 00:00:00", 1.0),
]
MESSAGES = [b'{"review_id": "r1", "stars": 5, "text": "good"}', b'{"review_id": "r1", "stars": 5.0, "text": "GOOD soup", "more": {"a": [1]}}',
            b'{"review_id": "r2", "stars": 1, "text": "bad"}', b'{"stars": 3, "text": null}', b'{"stars": null, "text": "good"}', b'{"stars": 5', None]
LINES = ['﻿{"review_id": "r1", "stars": 4, "meta": {"lang": "en"}}', "  ", '{"review_id": 7}', '{"stars": NaN}', '{"a": 1} {"a": 2}']
SCORES = [("r1", "bert", "POSITIVE", 0.9, 1), ("r2", "bert", "NEGATIVE", 0.8, 1), ("r2", "bert", "POSITIVE", 0.7, 2),
          ("r3", "bert", "Error", None, 1), ("r9", "bert", "POSITIVE", 0.9, 1), ("r1", "baseline", " positive", 0.5, 1)]
POSITIVE, NEGATIVE = 4 / math.sqrt(31), -2 / math.sqrt(19)


def rows(df, *columns):
    """Rows as tuples in a fixed order, floats rounded."""
    found = df.select(*columns).collect() if columns else df.collect()
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in found), key=str)


def near(*values):
    return tuple(round(v, 9) if isinstance(v, float) else v for v in values)


def test_vocabulary_and_stop_words(spark):
    df = spark.createDataFrame([(["the", "food", "was", "not", "good"],), (["the", "food"],), (["the", "the"],), (None,)], "tokens array<string>")
    assert rows(FE.vocabulary(df, "tokens", min_count=2, max_size=5)) == [near("food", 2, 2, 2, 3 / 9), near("the", 1, 4, 3, 3 / 9)]
    assert rows(FE.stopword_impact(df)) == [(9, 3, 4, 5, 2, 3)]


def test_time_stamps(spark):
    one, clock = spark.range(1), F.lit("2024-03-01 12:00:00.25").cast("timestamp")
    assert R.stamp_ingest_time(one, clock=clock).first().timestamp == 1_709_294_400.25
    assert R.stamp_processing_time(one, clock=clock).first().timestamp == dt.datetime(2024, 3, 1, 12, 0, 0, 250_000)
    before = dt.datetime.now()
    assert before <= R.stamp_processing_time(one).first().timestamp <= dt.datetime.now()


def test_user_function(spark):
    df = spark.createDataFrame([("ab",), ("",), (None,)], "text string")
    assert [r.result for r in M.apply_text_function(df, "text", len, "int").collect()] == [2, 0, None]
