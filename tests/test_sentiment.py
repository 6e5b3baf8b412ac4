"""The lexicon scorer against a brute-force Python version on built rows."""

import math
import re

import pytest
from pyspark.sql import functions as F

from reviewlens.operators.sentiment import lexicon_sentiment
from reviewlens.streaming.jobs import run_to_end, stream_enrich

# A small made-up lexicon for the test.
LEXICON = {"good": 2, "great": 3, "bad": -2, "rude": -2, "café": 1}
TEXTS = ["The food was good", "Not good at all", "It wasn't bad, never rude", "GOOD good Good", "No, the food... was good",
         "", "   ", None, "😀", "<b>great</b> café", "meh"]


def brute_force(text):
    if text is None:
        return None, None
    cleaned = re.sub(r"\s{2,}", " ", text.strip().lower())
    cleaned = re.sub(r"<(\w+)[^>\n]*>[^\n]*?</\1>", "", cleaned)
    cleaned = re.sub("[\U0001F300-\U0001FAFF]", "", cleaned)
    if cleaned == "":
        return None, None
    tokens = re.findall(r"[\w']+|[^\w\s]+", cleaned)
    s = 0
    for i, t in enumerate(tokens):
        v = LEXICON.get(t, 0)
        if any(p in ("not", "no", "never") or p.endswith("n't") for p in tokens[max(0, i - 3):i]):
            v = -v
        s += v
    score = s / math.sqrt(s * s + 15)
    return score, "positive" if score >= 0.05 else "negative" if score <= -0.05 else "neutral"


@pytest.mark.parametrize("sizes", [{}, {"max_inline": 2}, {"max_inline": 2, "max_bytes": 2}], ids=["in the plan", "shipped", "joined"])
def test_matches_brute_force(spark, sizes):
    lex = spark.createDataFrame([*LEXICON.items(), ("good", 4), (None, 1)], "term string, valence int")  # the smaller value counts
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(TEXTS)], "id string, text string")
    out = {r.id: r for r in lexicon_sentiment(df, "text", lex, row_key="id", **sizes).collect()}
    assert len(out) == len(TEXTS)
    for i, t in enumerate(TEXTS):
        score, label = brute_force(t)
        got = out[str(i)]
        assert got.sentiment_label == label, t
        assert (got.sentiment_score is None and score is None) or abs(got.sentiment_score - score) < 1e-12, t


def test_case_does_not_matter(spark):
    lex = spark.createDataFrame(list(LEXICON.items()), "term string, valence int")
    df = spark.createDataFrame([("a", "Great but RUDE"), ("b", "great but rude")], "id string, text string")
    rows = lexicon_sentiment(df, "text", lex).select("sentiment_score").collect()
    assert rows[0][0] == rows[1][0]


def test_a_score_walks_the_tokens_once(spark):
    lex = spark.createDataFrame(list(LEXICON.items()), "term string, valence int")
    df = spark.createDataFrame([("a", "good")], "id string, text string")
    plan = lexicon_sentiment(df, "text", lex).select("sentiment_score")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("aggregate(") == 1


def test_large_lexicon_scores_alike_in_batch_and_stream(spark, scratch):
    """200,000 made-up terms beside the known ones."""
    small = spark.createDataFrame(list(LEXICON.items()), "term string, valence int")
    large = small.unionByName(spark.range(200_000).selectExpr("concat('zz', id) AS term", "4 AS valence"))
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(TEXTS)], "id string, text string").repartition(3)
    rows = lambda scored: sorted((r.id, r.sentiment_score, r.sentiment_label) for r in scored.collect())
    expected = rows(lexicon_sentiment(df, "text", small))
    assert rows(lexicon_sentiment(df, "text", large)) == expected
    df.write.parquet(f"{scratch}/in")
    stream = lexicon_sentiment(spark.readStream.schema(df.schema).parquet(f"{scratch}/in"), "text", large)
    run_to_end(stream_enrich(stream, f"{scratch}/out", f"{scratch}/checkpoint"))
    assert rows(spark.read.parquet(f"{scratch}/out")) == expected
