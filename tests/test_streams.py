"""Streams over several micro-batches and restarts equal the batch result."""

from pyspark.sql import functions as F

from reviewlens.operators import records as R
from reviewlens.sources.tables import read_table
from reviewlens.sources.topics import MESSAGE_SCHEMA
from reviewlens.streaming import jobs as J
from reviewlens.streaming.progress import position, read_progress


def stage(spark, sf001, scratch, parts):
    messages = read_table(spark, sf001, "review_messages")
    for i in range(parts):
        messages.filter(F.col("offset") % parts == i).write.parquet(f"{scratch}/topic/slice={i}")
    return messages


def test_enrich_resumes_without_loss_or_repeat(spark, sf001, scratch):
    messages = read_table(spark, sf001, "review_messages")
    lexicon = read_table(spark, sf001, "lexicon")
    lo, hi = messages.agg(F.min("offset"), F.max("offset")).first()
    step = (hi - lo) // 3 + 1
    for i in range(4):
        if i < 3:
            messages.filter((F.col("offset") >= lo + i * step) & (F.col("offset") < lo + (i + 1) * step)).write.parquet(
                f"{scratch}/topic/installment={i}")
        stream = spark.readStream.schema(MESSAGE_SCHEMA).parquet(f"{scratch}/topic")
        J.run_to_end(J.stream_enrich(J.enrich_lexicon(stream, lexicon), f"{scratch}/store", f"{scratch}/ckpt"))
    store = spark.read.parquet(f"{scratch}/store").select("partition", "offset", "review_id", "sentiment")
    batch = J.enrich_lexicon(messages, lexicon).select("partition", "offset", "review_id", "sentiment")
    assert store.count() == messages.count()
    assert sorted(store.collect()) == sorted(batch.collect())


def test_dedup_stream_equals_batch(spark, sf001, scratch):
    messages = stage(spark, sf001, scratch, 3)
    stream = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/topic")
    J.run_to_end(J.stream_dedup_latest(stream.drop("slice"), f"{scratch}/store", f"{scratch}/ckpt"))
    got = J.read_latest(spark, f"{scratch}/store").select("review_id", "partition", "offset")
    decoded = R.decode_typed(messages, keep=R.MESSAGE_META).filter(F.col("review_id").isNotNull())
    want = R.dedup_latest(decoded, ["review_id"], list(J.LATEST_ORDER)).select("review_id", "partition", "offset")
    assert sorted(got.collect()) == sorted(want.collect())


def test_business_counts_stream_equals_batch(spark, sf001, scratch):
    messages = stage(spark, sf001, scratch, 2)
    stream = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/topic")
    J.run_to_end(J.stream_business_counts(J.business_counts(stream.drop("slice")), f"{scratch}/store", f"{scratch}/ckpt"))
    got = {r.business_id: (r.messages, round(r.avg_stars or 0, 9)) for r in J.read_running(spark, f"{scratch}/store", ["business_id"]).collect()}
    want = {r.business_id: (r.messages, round(r.avg_stars or 0, 9)) for r in J.business_counts(messages).collect()}
    assert got == want


def test_archive_progress_and_new_rows_only(spark, sf001, scratch):
    """After each restart the position equals what the stores hold, and a reader gets only what it has not seen."""
    messages = read_table(spark, sf001, "review_messages")
    seen, ids = -1, []
    for i in range(3):
        messages.filter(F.col("offset") % 3 == i).write.parquet(f"{scratch}/topic/part={i}")
        stream = spark.readStream.schema(MESSAGE_SCHEMA).parquet(f"{scratch}/topic")
        J.run_to_end(J.stream_archive_raw(stream, f"{scratch}/raw", f"{scratch}/bad", f"{scratch}/checkpoint", progress=f"{scratch}/progress"))
        newest = J.last_batch(spark, f"{scratch}/raw")
        ids.append([r[0] for r in J.read_raw_store(spark, f"{scratch}/raw", after=seen).select("_id").collect()])
        seen = newest
        arrived = {}
        for r in messages.filter(F.col("offset") % 3 <= i).collect():
            arrived.setdefault(r.partition, []).append((r.offset, r.key.decode() if r.key else None, r.timestamp))
        progress = read_progress(spark, f"{scratch}/progress")
        assert {r.partition: (r.idx, r.last_processed_review_id, r.last_time, r.messages) for r in progress.collect()} == {
            p: (*max(rows), len(rows)) for p, rows in arrived.items()}
    assert position(progress, 0) == max(arrived[0])[0] and position(progress, 99) == -1
    assert all(ids) and sorted(sum(ids, [])) == sorted(r[0] for r in J.read_raw_store(spark, f"{scratch}/raw").select("_id").collect())
