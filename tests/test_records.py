"""Message decoding and encoding, deduplication and labels on built rows with odd cases."""

import json

from pyspark.sql import functions as F

from reviewlens.operators import records as R

# Made-up review payloads for the test, including broken ones.
GOOD = {"review_id": "r1", "user_id": "u1", "business_id": "b1", "stars": 4, "useful": 2, "funny": 0, "cool": 1,
        "text": "Good food", "date": "2024-01-02 03:04:05", "lang": "en"}
PAYLOADS = [
    json.dumps(GOOD).encode(),
    json.dumps({**GOOD, "useful": "2", "stars": "4"}).encode(),
    json.dumps({**GOOD, "useful": 3.5, "review_id": 7}).encode(),
    b'{"review_id": "r1", "text": "cut',
    json.dumps(GOOD).encode() + b" " + json.dumps(GOOD).encode(),
    json.dumps(GOOD).encode() + b",",
    b'{"review_id": "r1", "stars": NaN}',
    b"[1, 2]",
    b"\xff\xfe{}",
    None,
    b"",
]


def messages(spark):
    rows = [(i % 2, i, p) for i, p in enumerate(PAYLOADS)]
    return spark.createDataFrame(rows, "partition int, offset long, value binary").withColumn(
        "timestamp", F.current_timestamp())


def test_decode_typed(spark):
    out = {r.offset: r for r in R.decode_typed(messages(spark)).collect()}
    assert out[0].review_id == "r1" and out[0].stars == 4.0 and out[0].useful == 2 and out[0].text == "Good food"
    assert out[1].useful is None and out[1].stars is None and out[1].review_id == "r1"
    assert out[2].useful is None and out[2].review_id is None and out[2].user_id == "u1"
    for bad in range(3, 11):
        assert all(out[bad][c] is None for c in R.REVIEW_COLUMNS), bad


def test_bad_message_reasons(spark):
    df = R.tag_bad_messages(messages(spark)).select("offset", F.col("reason").alias("r"))
    got = {r.offset: r.r for r in df.collect()}
    assert got[0] is None and got[1] is None
    assert got[2] == "no_review_id"
    assert got[3] == got[4] == got[5] == got[6] == got[7] == got[10] == "not_object"
    assert got[8] == "bad_encoding" and got[9] == "null_value"


def test_encode_then_decode_is_identity(spark):
    rows = [("a", "u", "b", 3.5, 1, None, 0, 'He said "hi"\n寿司 👍', None), (None, None, None, None, None, None, None, None, None)]
    df = spark.createDataFrame(rows, "review_id string, user_id string, business_id string, stars double, useful long, "
                                     "funny long, cool long, text string, date string")
    enc = R.encode_messages(df, keep=["review_id"])
    back = R.decode_typed(enc.withColumnRenamed("review_id", "rid"), keep=("rid",)).collect()
    first = [r for r in back if r.rid == "a"][0]
    assert first.text == 'He said "hi"\n寿司 👍' and first.stars == 3.5 and first.funny is None and first.useful == 1
    assert enc.filter(F.col("review_id").isNull()).first().key is None


def test_dedup_latest_is_idempotent_and_partition_free(spark):
    rows = [("1", "r", 1.0, "a"), ("2", "r", 2.0, "b"), ("3", "r", 2.0, "c"), ("4", None, 9.0, "z"), ("5", "s", 1.0, "d")]
    df = spark.createDataFrame(rows, "_id string, review_id string, timestamp double, text string")
    once = R.dedup_latest_reviews(df)
    assert sorted((r.review_id, r._id) for r in once.collect()) == [("r", "3"), ("s", "5")]
    assert sorted(once.collect()) == sorted(R.dedup_latest_reviews(once).collect())
    assert sorted(once.collect()) == sorted(R.dedup_latest_reviews(df.repartition(5)).collect())


def test_latest_model_scores_ties(spark):
    ts = "2024-01-01 00:00:00"
    rows = [("r", "bert", "NEGATIVE", 0.9, ts), ("r", "bert", "POSITIVE", None, ts), ("r", "bert", "POSITIVE", 0.7, ts)]
    df = spark.createDataFrame(rows, "review_id string, model string, label string, score double, scored_at string").withColumn(
        "scored_at", F.to_timestamp("scored_at"))
    got = R.latest_model_scores(df).collect()
    assert len(got) == 1 and got[0].label == "POSITIVE" and got[0].score == 0.7


def test_star_label(spark):
    df = spark.createDataFrame([(2.0,), (3.0,), (4.0,), (3.5,), (None,)], "s double")
    assert [r[0] for r in df.select(R.star_label("s")).collect()] == ["negative", "neutral", "positive", None, None]
