"""Reports over the archive and the topic, against values worked out by hand or in plain Python."""

import datetime as dt
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reviewlens.operators import features as FE
from reviewlens.operators import inference as M
from reviewlens.operators import profiling as PR
from reviewlens.operators import reports as RP
from reviewlens.operators import training as TR
from reviewlens.plans import models, reviews, streams
from reviewlens.runtime import fresh_path
from reviewlens.sources import stores as ST


def write_table(df, folder, name):
    df.write.parquet(f"{folder}/{name}.parquet")


def archive_rows(spark, rows):
    return spark.createDataFrame(rows, "_id string, review_id string, user_id string, business_id string, stars double, "
                                       "useful long, funny long, cool long, text string, date string, timestamp double, extra string")


@pytest.fixture(scope="module")
def small(spark):
    """An archive of made-up reviews; r1 is stored twice."""
    folder = fresh_path(spark, "test_tables")
    first, second = 1_690_000_000.0, 1_700_000_000.0  # July and November 2023
    write_table(archive_rows(spark, [
        ("a", "r1", "u1", "b1", 1.0, 0, 0, 0, "bad food", "2020-01-31 23:30:00", first, None),
        ("b", "r1", "u1", "b1", 2.0, 1, 0, 0, "bad bad service", "2020-01-31 23:30:00", second, None),
        ("c", "r2", "u1", "b1", 5.0, 0, 0, 0, "good", "2020-01-05", second, None),
        ("d", "r3", "u2", "b1", 4.0, 0, 0, 0, None, "2020-02-01 00:00:00", second, None),
        ("e", "r4", "u2", None, 4.0, 0, 0, 0, "good food", "2020-02-01 00:00:00", second, None),
        ("f", "r5", "u2", "b2", 3.0, 0, 0, 0, "", "yesterday", second, None),
    ]), folder, "raw_reviews")
    write_table(spark.createDataFrame([("good", 3), ("bad", -3), ("unused", 1)], "term string, valence int"), folder, "lexicon")
    return folder


def test_sentiment_by_business_month_in_any_time_zone(spark, small):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = reviews.sentiment_by_business_month(spark, small).withColumn("month", F.unix_seconds("month")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    utc = lambda month: int(dt.datetime(2020, month, 1, tzinfo=dt.timezone.utc).timestamp())
    assert {(r.business_id, r.month, r.reviews, r.business_reviews) for r in rows} == {("b1", utc(1), 2, 3), ("b1", utc(2), 1, 3)}
    assert [r.avg_score for r in rows if r.month == utc(2)] == [None]


def test_audit_lexicon(spark, small):
    rows = {r.token: (r.reviews, r.avg_stars, r.valence) for r in reviews.audit_lexicon(spark, small).collect()}
    assert rows == {"bad": (1, 2.0, -3), "service": (1, 2.0, None), "good": (2, 4.5, 3), "food": (1, 4.0, None), "unused": (0, None, 1)}


def test_vocabulary_drift(spark, small):
    rows = {(r.token, r.month.month): r for r in reviews.vocabulary_drift(spark, small).collect()}
    assert {k: r.df for k, r in rows.items()} == {
        ("bad", 7): 1, ("food", 7): 1, ("bad", 11): 1, ("service", 11): 1, ("good", 11): 2, ("food", 11): 1}
    # "bad": share 1 of 1 in July, 1 of 4 in November, 2 of 5 overall
    assert rows["bad", 7].drift == pytest.approx((1 * 0.6 + 4 * 0.15) / 5)
    # "good" is absent in July: 0 of 1, 2 of 4, 2 of 5 overall
    assert rows["good", 11].drift == pytest.approx((1 * 0.4 + 4 * 0.1) / 5)


def test_user_activity_reads_no_text(spark, small):
    df = reviews.user_activity_summary(spark, small)
    assert {(r.user_id, r.reviews, r.businesses) for r in df.collect()} == {("u1", 2, 1), ("u2", 3, 2)}
    scan = [line for line in df._jdf.queryExecution().toString().splitlines() if "ReadSchema" in line]
    assert scan and all("text" not in line for line in scan)


def test_current_reviews_and_reviews_to_score(spark, small, tmp_path):
    folder = fresh_path(spark, "test_tables")
    spark.read.parquet(f"{small}/raw_reviews.parquet").write.parquet(f"{folder}/raw_reviews.parquet")
    at = lambda seconds: dt.datetime.fromtimestamp(seconds, dt.timezone.utc).replace(tzinfo=None)
    write_table(spark.createDataFrame([
        (b"r1", b'{"review_id": "r1", "stars": 5}', "raw_reviews", 0, 1, at(1_710_000_000), 0),
        (b"r2", b'{"review_id": "r2", "text": "old"}', "raw_reviews", 0, 2, at(1_600_000_000), 0),
        (b"r9", b'{"review_id": "r9", "text": "reviewlens:end-of-payload"}', "raw_reviews", 0, 3, at(1_710_000_000), 0),
    ], "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"),
        folder, "review_messages")
    write_table(spark.createDataFrame([
        ("r1", "bert", "POSITIVE", 0.9, at(1_705_000_000)), ("r2", "bert", "Error ", None, at(1_705_000_000)),
        ("r3", "bert", "NEGATIVE", 0.9, at(1_705_000_000)), ("r4", "baseline", "positive", 0.9, at(1_705_000_000)),
    ], "review_id string, model string, label string, score double, scored_at timestamp"), folder, "model_scores")
    current = {r.review_id: (r.source, r.stars, r.text) for r in models.refresh_current_reviews(spark, folder).collect()}
    assert current["r1"] == ("topic", 5.0, None)
    assert current["r2"] == ("archive", 5.0, "good")
    assert current["r9"] == ("topic", None, "reviewlens:end-of-payload")
    reasons = {r.review_id: r.reason for r in models.reviews_to_score(spark, folder).collect()}
    assert reasons == {"r1": "changed", "r2": "failed", "r4": "unscored", "r5": "unscored", "r9": "unscored"}


def test_search_index_holds_one_document_per_review(spark):
    docs = spark.createDataFrame([("r1", 5, "positive", None), ('r"2', None, None, "NEGATIVE")],
                                 "doc_id string, stars int, baseline_label string, bert_label string").withColumn("timestamp", F.current_timestamp())
    target = fresh_path(spark, "test_index")
    for _ in range(2):
        ST.write_search_index(docs, target)
    rows = ST.read_search_index(spark, target).collect()
    assert {(r.doc_id, r.stars, r.baseline_label, r.bert_label) for r in rows} == {("r1", 5, "positive", None), ('r"2', None, None, "NEGATIVE")}
    assert all(r.timestamp for r in rows)


def test_streams_read_a_table_that_is_a_folder(spark, sf001):
    folder = fresh_path(spark, "test_tables")
    messages = spark.read.parquet(f"{sf001}/review_messages.parquet")
    messages.repartition(3).write.parquet(f"{folder}/review_messages.parquet")
    good = streams.archive_raw_stream(spark, folder, root=f"{folder}/out")
    bad = spark.read.parquet(f"{folder}/out/quarantine")
    assert good.count() + bad.count() == messages.count()
    whole = ["partition", "offset", "key", "value"]
    assert bad.select(whole).subtract(messages.select(whole)).count() == 0


@pytest.mark.parametrize("ordered_rows", [1_000_000, 20])
def test_describe_numeric_quartiles(spark, ordered_rows):
    """Also with few rows to order at once, one far outlier, and columns where one or two values fill most rows."""
    columns = {"spread": [float(i * i % 1013) for i in range(500)] + [7.0] * 300, "outlier": [i / 7 for i in range(799)] + [1e300],
               "halves": [1.0] * 400 + [2.0] * 400, "sparse": [3.5, None, None, -1.0] + [None] * 796, "none": [None] * 800}
    df = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"{c} double" for c in columns))
    for row in PR.describe_numeric(df, list(columns), ordered_rows).collect():
        ordered = sorted(v for v in columns[row.column_name] if v is not None)
        last = len(ordered) - 1
        at = lambda q: ordered[int(q)] + (q % 1) * (ordered[min(int(q) + 1, last)] - ordered[int(q)])
        assert row["count"] == len(ordered)
        if ordered:
            assert (row["min"], row["max"]) == (ordered[0], ordered[-1])
            assert [row.p25, row.p50, row.p75] == pytest.approx([at(0.25 * last), at(0.5 * last), at(0.75 * last)])
        else:
            assert (row["min"], row.p25, row.p50, row.p75, row["max"], row["mean"]) == (None,) * 6


def test_length_histogram_bins_by_whole_numbers(spark):
    rows = PR.length_histogram(spark.createDataFrame([(0,), (33,), (44,)], "n int"), "n").collect()
    assert [r.bin for r in rows if r.reviews] == [1, 16, 20]


def test_fill_mask_with_neighbouring_masks(spark):
    corpus = spark.createDataFrame([(["very", "good", "food"],), (["very", "good"],), (["so", "good"],)], "tokens array<string>")
    probes = spark.createDataFrame([(1, "[MASK] [MASK] good"), (2, "good [MASK] [MASK]"), (3, "[MASK]")], "probe_id long, text string")
    best = {(r.probe_id, r.mask_index): r.token for r in M.fill_mask(probes, corpus, k=1).collect()}
    assert best == {(1, 0): "very", (1, 1): "very", (2, 0): "food", (2, 1): "food", (3, 0): "good"}


def test_fill_mask_equals_brute_force(spark):
    """A made-up corpus in which one word has hundreds of neighbours, most of them equally frequent."""
    rng = random.Random(8)
    texts = [["the" if rng.random() < 0.3 else f"w{int(rng.random() ** 3 * 300)}" for _ in range(12)] for _ in range(400)]
    pairs = Counter(p for t in texts for p in zip(t, t[1:]))
    sides = [(rng.choice(["the", "w1", "w250", "unseen"]), rng.choice(["the", "w2", "w299", None])) for _ in range(60)]
    probes = [(i, f"{left} [MASK] {right or ''}") for i, (left, right) in enumerate(sides)]
    found = {}
    for r in sorted(M.fill_mask(spark.createDataFrame(probes, "probe_id long, text string"),
                                spark.createDataFrame([(t,) for t in texts], "tokens array<string>"), k=2).collect(), key=lambda r: r["rank"]):
        found.setdefault(r.probe_id, []).append((r.token, round(r.score, 9)))
    for i, (left, right) in enumerate(sides):
        score = Counter()
        for (a, b), n in pairs.items():
            score[b] += n * (a == left)
            score[a] += n * (b == right)
        best = sorted((w for w in score if score[w]), key=lambda w: (-score[w], w))[:2]
        assert found.get(i, []) == [(w, round(score[w] / score.total(), 9)) for w in best]


@pytest.mark.parametrize("tracked", [1_000_000, 2_000])
def test_frequent_tokens(spark, tracked):
    """Made-up tokens: 30 frequent ones among 20,000 that occur once."""
    exact = {f"top{i}": 3_000 - 60 * i for i in range(30)}
    tokens = [t for t, n in exact.items() for _ in range(n)] + [f"rare{i}" for i in range(20_000)]
    random.Random(1).shuffle(tokens)
    df = spark.createDataFrame([(tokens[i::40],) for i in range(40)] + [(None,), ([None],)], "t array<string>").repartition(4)
    found = {r.token: r.approx_count for r in FE.frequent_tokens(df, "t", 20, tracked).collect()}
    error = 0 if tracked > 20_030 else 4 * len(tokens) / tracked
    assert len(found) == 20 and all(abs(n - exact[t]) <= error for t, n in found.items())
    assert {t for t, n in exact.items() if n > exact["top19"] + 2 * error} <= set(found)


def test_tags_of_contractions(spark):
    forms = spark.createDataFrame([("n't", "PART"), ("'s", "AUX"), ("do", "AUX")], "word string, tag string")
    rows = M.tag_tokens(spark.createDataFrame([(1, "Don't. It's [mask]")], "probe_id long, text string"), forms).orderBy("position").collect()
    assert [(r.token, r.tag) for r in rows] == [("Do", "AUX"), ("n't", "PART"), (".", "PUNCT"), ("It", "PROPN"), ("'s", "AUX"), ("[MASK]", "X")]


def test_duplicate_audit_shuffles_no_payload(spark, sf001):
    messages = spark.read.parquet(f"{sf001}/review_messages.parquet")
    for df in (RP.topic_partition_summary(messages),
               RP.duplicate_message_audit(messages, messages.select("partition", "offset", "timestamp", F.lit("r").alias("review_id")))):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        moving = [x for x in plan.splitlines() if "Window" in x or "Aggregate" in x]
        assert moving and all("sha2(" in x for x in moving if re.search(r"(?<!\w)value#", x))


def test_labels_of_a_trained_model(spark):
    # Made-up reviews whose words decide the class.
    words = {"negative": "awful cold rude", "neutral": "average usual fine", "positive": "great tasty lovely"}
    rows = [(f"{t} {i % 9} visit", label) for label, t in words.items() for i in range(60)]
    model = TR.train(spark.createDataFrame(rows, "text string, label string"))
    texts = spark.createDataFrame([("awful rude place",), ("great lovely",), ("",), (None,)], "text string")
    found = {r.text: (r.sentiment, r.sure) for r in TR.label_texts(model, texts, confidence_col="sure").collect()}
    assert found["awful rude place"][0] == "negative" and found["great lovely"][0] == "positive"
    assert 1 / 3 < found["great lovely"][1] <= 1
    assert found[""] == found[None] == ("Empty or Invalid", None)


def test_rating_sentiment_mismatch_on_odd_rows(spark):
    """Made-up reviews: only the newest version counts, and a missing id, rating or text is no mismatch."""
    folder = fresh_path(spark, "test_tables")
    row = lambda _id, review_id, stars, text, time: (_id, review_id, "u", "b", stars, 0, 0, 0, text, None, time, None)
    write_table(archive_rows(spark, [
        row("a", "praised", 1.0, "good", 1.0), row("b", "panned", 5.0, "not good", 1.0),
        row("c", "mended", 1.0, "good", 1.0), row("d", "mended", 5.0, "good", 2.0),
        row("e", "turned", 3.0, "good", 1.0), row("f", "turned", 2.0, "good", 1.0),
        row("g", None, 1.0, "good", 1.0), row("h", "unrated", None, "good", 1.0), row("i", "half", 1.5, "good", 1.0),
        row("j", "silent", 1.0, None, 1.0), row("k", "empty", 1.0, "", 1.0), row("l", "blank", 5.0, " \n ", 1.0),
        row("m", "even", 1.0, "good bad", 1.0), row("n", "agreed", 1.0, "bad", 1.0),
    ]), folder, "raw_reviews")
    write_table(spark.createDataFrame([("good", 1), ("bad", -1)], "term string, valence int"), folder, "lexicon")
    found = reviews.rating_sentiment_mismatch(spark, folder)
    assert {tuple(r) for r in found.collect()} == {
        ("praised", 1.0, 0.25, "positive"), ("panned", 5.0, -0.25, "negative"), ("turned", 2.0, 0.25, "positive")}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("aggregate(") == 3  # the text is scored once for either kind of mismatch, and once for the result
