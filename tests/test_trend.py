"""The corrected trend against plain Python, in one batch and in many."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reviewlens.operators import records as R
from reviewlens.operators.sentiment import lexicon_sentiment
from reviewlens.sources.tables import read_table
from reviewlens.sources.topics import MESSAGE_SCHEMA
from reviewlens.streaming.jobs import run_to_end
from reviewlens.streaming.trend import corrected_trend, follow_trend, late_messages, published_days

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module")
def topic(spark, sf001):
    return read_table(spark, sf001, "review_messages")


def expected(spark, topic, lexicon):
    """Per day: [scores on time, scores late], and the clock of each partition at the end."""
    scored = lexicon_sentiment(R.decode_typed(topic), "text", lexicon).select("partition", "offset", "timestamp", "sentiment_score").collect()
    days, clocks = {}, {}
    for r in sorted(scored, key=lambda r: (r.partition, r.offset)):
        clocks[r.partition] = max(clocks.get(r.partition, r.timestamp), r.timestamp)
        day = r.timestamp.replace(hour=0, minute=0, second=0, microsecond=0)
        days.setdefault(day, ([], []))[clocks[r.partition] >= day + 2 * DAY].append(r.sentiment_score)
    return days, clocks


def mean(scores):
    scores = [s for s in scores if s is not None]
    return pytest.approx(sum(scores) / len(scores)) if scores else None


@pytest.mark.parametrize("parts", [1, 4])
def test_equals_plain_python(spark, sf001, topic, scratch, parts):
    lexicon = read_table(spark, sf001, "lexicon")
    days, clocks = expected(spark, topic, lexicon)
    dealt = topic.withColumn("dealt", F.ntile(parts).over(Window.partitionBy("partition").orderBy("offset")))
    for i in range(parts):  # a restart after each part
        dealt.filter(F.col("dealt") == i + 1).drop("dealt").write.parquet(f"{scratch}/topic/part={i}")
        stream = spark.readStream.schema(MESSAGE_SCHEMA).parquet(f"{scratch}/topic")
        run_to_end(follow_trend(stream, lexicon, f"{scratch}/trend", f"{scratch}/checkpoint"))
    found = {r.day: r for r in corrected_trend(spark, f"{scratch}/trend").collect()}
    assert found.keys() == days.keys() and sum(r.on_time + r.late for r in found.values()) == topic.count()
    for day, (on_time, late) in days.items():
        r = found[day]
        assert (r.on_time, r.late) == (len(on_time), len(late))
        assert (r.published_score, r.corrected_score) == (mean(on_time), mean(on_time + late))
    assert late_messages(spark, f"{scratch}/trend").count() == sum(len(late) for _, late in days.values()) > 0
    closed = {d: on_time for d, (on_time, _) in days.items() if min(clocks.values()) >= d + 2 * DAY and on_time}
    published = published_days(spark, f"{scratch}/trend").collect()
    assert sorted((r.day, r.messages) for r in published) == sorted((d, len(s)) for d, s in closed.items())
    assert all(r.avg_score == mean(closed[r.day]) for r in published)
