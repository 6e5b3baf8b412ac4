"""The compacted store equals one reduction of all messages, whatever happens between the batches."""

import pytest
from pyspark.sql import functions as F

from reviewlens.operators import records as R
from reviewlens.sources.tables import read_table
from reviewlens.sources.topics import MESSAGE_SCHEMA
from reviewlens.streaming.jobs import run_to_end
from reviewlens.streaming.latest import ORDER, ROW_DDL, LatestStore


def rows(df):
    return sorted(map(str, df.collect()))


def versions(spark, *reviews):
    """Made-up versions of reviews: (review id, hour of the message, text)."""
    return spark.createDataFrame(reviews, "review_id string, h int, text string").selectExpr(
        "review_id", "CAST(NULL AS string) AS user_id", "CAST(NULL AS string) AS business_id", "CAST(1 AS float) AS stars",
        "1 AS useful", "1 AS funny", "1 AS cool", "text", "CAST(NULL AS string) AS date", "0 AS partition",
        "CAST(h AS bigint) AS offset", "timestamp_seconds(h * 3600) AS timestamp")


def texts(store):
    return {r.review_id: r.text for r in store.read().collect()}


def test_follows_a_stream_between_compactions(spark, sf001, scratch):
    messages = read_table(spark, sf001, "review_messages")
    decoded = R.decode_typed(messages, keep=R.MESSAGE_META).select(*R.REVIEW_COLUMNS, *R.MESSAGE_META).filter("review_id is not null")
    expected = rows(R.dedup_latest(decoded, ["review_id"], ORDER))
    for i in range(3):
        messages.filter(F.col("offset") % 3 == i).write.parquet(f"{scratch}/topic/part={i}")
        store = LatestStore(spark, f"{scratch}/store", buckets=8)  # as after a restart
        run_to_end(store.follow(spark.readStream.schema(MESSAGE_SCHEMA).parquet(f"{scratch}/topic"), f"{scratch}/checkpoint"))
        before = rows(store.read())
        store.merge()  # stops before its commit
        assert rows(store.read()) == before
        store.compact()
        assert rows(store.read()) == before
    assert before == expected


def test_late_versions_and_repeated_batches(spark, scratch):
    store = LatestStore(spark, scratch, buckets=4)
    assert texts(store) == {} and store.compact().number == 0
    store.append(versions(spark, ("a", 5, "a5"), ("b", 1, "b1"), (None, 9, "nobody")), 0)
    first = store.compact()
    store.append(versions(spark, ("a", 4, "late"), ("b", 2, "b2"), ("c", 1, "c1")), 1)
    store.append(versions(spark, ("a", 4, "late"), ("b", 2, "b2"), ("c", 1, "c1")), 1)
    assert texts(store) == {"a": "a5", "b": "b2", "c": "c1"}
    assert store.compact().number == first.number + 1
    assert store.compact() == store.version() and store.version().number == 2
    store.append(versions(spark, ("b", 2, "b2")), 1)  # replayed after the compaction that holds it
    assert texts(store) == {"a": "a5", "b": "b2", "c": "c1"}


def test_only_changed_buckets_are_written_and_old_folders_go(spark, scratch):
    store = LatestStore(spark, scratch, buckets=50)
    store.append(versions(spark, *((str(i), 1, "old") for i in range(300))), 0)
    first = store.compact()
    store.append(versions(spark, ("7", 2, "new")), 1)
    second = store.compact()
    assert sum(a != b for a, b in zip(first.folders, second.folders)) == 1
    assert len(store.drop_superseded()) == 3 and not store.drop_superseded()  # two batches and one bucket
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(f"{scratch}/batches/batch_id=0")
    left = spark.read.schema(ROW_DDL).parquet(f"{scratch}/merged/*/*")
    assert left.count() == left.select("review_id").distinct().count() == 300 == len(texts(store))
    assert texts(store)["7"] == "new"
