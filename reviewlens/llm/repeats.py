"""Removal of passages that an earlier document already holds, by longest-previous-factor arrays.

A passage counts from ``depth`` bytes on. Sorting all suffixes of a corpus at once is out of reach, so suffixes are
brought together only where a match is possible. Every run of ``depth`` bytes has an anchor, the smallest hash of the
shorter runs in it; equal runs have equal anchors.

1. Count in how many documents each anchor occurs, and mark the repeated ones in a filter of fixed size. Another
   anchor that falls on a marked bit is compared in vain, nothing else.
2. Each task sorts the suffixes with marked anchors by their bytes and removes later copies among its own documents. What is left
   goes out with its text to the bucket of its anchor, where suffixes are sorted again. Suffixes of
   very common anchors travel by their own hash instead, so a passage that a third of all documents hold does not
   gather in one task.
3. The removed stretches return to their documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.llm.textblocks import BLOCK_BYTES, mix, ranges, rolling_hash, sliding_minimum, text_blocks
from reviewlens.runtime import fresh_path

MARKED_BITS = 27
COMMON_BITS = 20
TOUCHED_SLOTS = 1 << 20
BUCKET_BYTES = 4 << 20
PART_BITS = 6  # a bucket is compared in up to 64 parts
PARTS = 1 << PART_BITS
KEPT_HASH_BYTES = 5
PIECES = "bucket int, doc_ids binary, tags binary, starts binary, sizes binary, parts binary, texts binary"


def later_copies(data: np.ndarray, starts: np.ndarray, documents: np.ndarray, depth: int,
                 hashes: np.ndarray) -> np.ndarray:
    """Tell which suffixes of ``data`` have a longest previous factor of ``depth`` bytes or more.

    ``starts`` are the suffixes, ``documents`` their document numbers and ``hashes`` those of their first ``depth``
    bytes. The longest previous factor of a suffix is what it shares with the nearest suffix of a smaller document
    before or after it in suffix order. Factors shorter than ``depth`` do not count, so suffixes are compared up to there,
    those without an equal hash are left out, and the search for smaller documents ends where neighbours differ.
    """
    copied = np.zeros(len(starts), bool)
    by_hash = np.argsort(hashes)
    alike = np.append(hashes[by_hash[1:]] == hashes[by_hash[:-1]], False)[:len(by_hash)]
    alike[1:] |= alike[:-1].copy()
    suffixes = by_hash[alike]
    if not len(suffixes):
        return copied
    order, differs = suffix_order(data, starts[suffixes], depth)
    suffixes = suffixes[order]
    document, heads = documents[suffixes], np.flatnonzero(differs)
    # Between two heads all neighbours share depth bytes: a smaller document stands before or after there, or nowhere.
    smallest = np.minimum.reduceat(document, heads)
    copied[suffixes[document > np.repeat(smallest, np.diff(np.append(heads, len(suffixes))))]] = True
    return copied


def suffix_order(data: np.ndarray, starts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Order suffixes by their first ``depth`` bytes, and tell where one differs from its predecessor in them."""
    words = np.lib.stride_tricks.sliding_window_view(data, 8)
    order, differs = np.arange(len(starts)), np.append(True, np.zeros(len(starts) - 1, bool))
    for i in [*range(0, depth - 7, 8), depth - 8]:
        word = words[starts[order] + i].view(">u8").ravel().astype(np.uint64)
        group = np.cumsum(differs)
        falls = np.append(False, (word[1:] < word[:-1]) & ~differs[1:])
        if falls.any():  # sort again, but only groups that are out of order
            moved = np.flatnonzero(np.isin(group, group[falls]))
            within = moved[np.lexsort((word[moved], group[moved]))]
            order[moved], word[moved] = order[within], word[within]
        differs[1:] |= word[1:] != word[:-1]
    return order, differs


class Anchors:
    """The stretches of neighbouring ``depth``-byte runs with one anchor in a block of texts; none crosses texts."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, depth: int):
        grams = depth * 2 // 5
        values = sliding_minimum(rolling_hash(data, grams), depth - grams + 1)
        changes = np.flatnonzero(values[1:] != values[:-1]) + 1
        cuts = np.unique(np.concatenate([changes, offsets, np.maximum(offsets[1:] - depth + 1, offsets[:-1])]))
        start, size = cuts[:-1], np.diff(cuts)
        text = np.searchsorted(offsets, start, "right") - 1
        whole = start + depth <= offsets[text + 1]
        self.text, self.start, self.size = text[whole], start[whole], size[whole]
        self.anchor = mix(values[self.start])  # smallest values are not evenly spread by themselves


def _slots(anchors: np.ndarray, bits: int) -> np.ndarray:
    return (anchors >> np.uint64(64 - bits)).astype(np.int64)


def _by_bucket(buckets: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each bucket of a sorted array with the slice it fills."""
    heads = np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1])) if len(buckets) else buckets
    for i, j in zip(heads, [*heads[1:], len(buckets)]):
        yield int(buckets[i]), slice(i, j)


def _count_anchors(depth: int, bucket_bits: int):
    """Arrow function: for each block of texts and bucket of anchors, the anchors and their numbers of documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_blocks(batch.column(0)):
                a = Anchors(data, offsets, depth)
                order = np.argsort(a.anchor, kind="stable")
                anchor, text = a.anchor[order], a.text[order]
                first = np.append(True, anchor[1:] != anchor[:-1])
                heads = np.flatnonzero(first)
                count = np.add.reduceat(first | np.append(True, text[1:] != text[:-1]), heads, dtype=np.uint32)
                anchor = anchor[heads]
                # The leading bytes are enough: an unlikely mix-up marks one anchor too many.
                kept = anchor.byteswap().view(np.uint8).reshape(-1, 8)[:, :KEPT_HASH_BYTES]
                rows = [(b, kept[at].tobytes(), count[at].tobytes()) for b, at in _by_bucket(_slots(anchor, bucket_bits))]
                yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))],
                                      ["bucket", "anchors", "counts"])

    return run


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[bytes]]]:
    """Join the binary columns of all rows of a bucket; rows come sorted by their first column, the bucket."""
    bucket, held = None, []
    for batch in batches:
        for key, *row in zip(*(c.to_pylist() for c in batch.columns)):
            if key != bucket and held:
                yield bucket, [b"".join(x) for x in zip(*held)]
                held = []
            bucket = key
            held.append(row)
    if held:
        yield bucket, [b"".join(x) for x in zip(*held)]


def _mark_repeated(bucket_bits: int, common: int):
    """Arrow function over rows sorted by bucket: the filter slots of repeated and of very common anchors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = 1 << (MARKED_BITS - bucket_bits)
        for bucket, (anchors, counts) in _grouped(batches):
            whole = np.zeros((len(anchors) // KEPT_HASH_BYTES, 8), np.uint8)
            whole[:, :KEPT_HASH_BYTES] = np.frombuffer(anchors, np.uint8).reshape(-1, KEPT_HASH_BYTES)
            anchor = whole.view(np.uint64).ravel().byteswap()
            order = np.argsort(anchor)
            anchor = anchor[order]
            heads = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
            total = np.add.reduceat(np.frombuffer(counts, np.uint32)[order], heads, dtype=np.int64)
            marked = np.zeros(size, bool)
            marked[_slots(anchor[heads[total > 1]], MARKED_BITS) - bucket * size] = True
            very = np.unique(_slots(anchor[heads[total > common]], COMMON_BITS)).tolist()
            yield pa.record_batch([pa.array([bucket], pa.int32()), pa.array([np.packbits(marked).tobytes()]),
                                   pa.array([very], pa.list_(pa.int32()))], ["bucket", "marked", "common"])

    return run


def repeated_anchors(texts: DataFrame, depth: int, bucket_bits: int, common: int) -> tuple[np.ndarray, np.ndarray]:
    """Fixed-size filters over all anchors: those of two documents or more, and those of over ``common`` documents."""
    found = (texts.select("text").mapInArrow(_count_anchors(depth, bucket_bits),
                                             "bucket int, anchors binary, counts binary")
             .repartition("bucket").sortWithinPartitions("bucket")
             .mapInArrow(_mark_repeated(bucket_bits, common), "bucket int, marked binary, common array<int>"))
    marked = np.zeros((1 << bucket_bits, 1 << (MARKED_BITS - bucket_bits - 3)), np.uint8)
    very = np.zeros(1 << COMMON_BITS, bool)
    for row in found.collect():
        marked[row.bucket] = np.frombuffer(row.marked, np.uint8)
        very[row.common] = True
    return marked.reshape(-1), very


def _stretches(flags: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and length of the runs of true ``flags``; a run also ends before each true break."""
    head = flags.copy()
    head[1:] &= ~flags[:-1] | breaks[1:]
    heads = np.flatnonzero(head)
    return heads, np.add.reduceat(flags, heads, dtype=np.int64) if len(heads) else heads


def _compare_within_task(marked, very, depth: int, bucket_bits: int):
    """Arrow function: remove copies within each block of texts and send out what others may hold.

    Rows without texts carry stretches that are already known to go.
    """
    types = [pa.int32(), *[pa.binary()] * 6]
    names = [c.split()[0] for c in PIECES.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, tags = (batch.column(i).to_numpy() for i in (1, 2))
            for row, data, offsets in text_blocks(batch.column(0)):
                a = Anchors(data, offsets, depth)
                slot = _slots(a.anchor, MARKED_BITS)
                hit = (marked.value[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8) & 1).astype(bool)
                if not hit.any():
                    continue
                size = a.size[hit]
                text, anchor, start = np.repeat(a.text[hit], size), np.repeat(a.anchor[hit], size), ranges(a.start[hit], size)
                hashes = rolling_hash(data, depth)[start]
                doc_id, tag, within = ids[row + text], tags[row + text], start - offsets[text]
                gone = later_copies(data, start, doc_id, depth, hashes)
                apart = np.ones(len(start), bool)
                apart[1:] = (start[1:] != start[:-1] + 1) | (text[1:] != text[:-1])
                heads, sizes = _stretches(gone, apart)
                rows = [(int(hashes[0] >> np.uint64(64 - bucket_bits)), *(x.tobytes() for x in (
                    doc_id[heads], tag[heads], within[heads], sizes.astype(np.int32))), b"", b"")] if len(heads) else []
                common = very.value[_slots(anchor, COMMON_BITS)]
                apart[1:] |= (anchor[1:] != anchor[:-1]) | common[1:]
                heads, sizes = _stretches(~gone, apart)
                bucket = _slots(np.where(common[heads], hashes[heads], anchor[heads]), bucket_bits + PART_BITS)
                order = np.argsort(bucket, kind="stable")
                heads, sizes, bucket = heads[order], sizes[order], bucket[order]
                spans = sizes + depth - 1
                texts, ends = data[ranges(start[heads], spans)], np.append(0, np.cumsum(spans))
                columns = doc_id[heads], tag[heads], within[heads], sizes.astype(np.int32), bucket.astype(np.uint8) % PARTS
                rows += [(b, *(x[at].tobytes() for x in columns), texts[ends[at.start]:ends[at.stop]].tobytes())
                         for b, at in _by_bucket(bucket >> PART_BITS)]
                yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)

    return run


def _compare_between_tasks(depth: int):
    """Arrow function over rows sorted by bucket: the stretches that an earlier document holds.

    A stretch is one number, its first place times 2 ** 31 plus its number of runs.
    """
    def result(doc_id: np.ndarray, tag: np.ndarray, within: np.ndarray, sizes: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([pa.array(doc_id), pa.array(tag), pa.array((within << 31) + sizes)], ["doc_id", "tag", "gone"])

    def parse(row: list[bytes]) -> list[np.ndarray]:
        return [np.frombuffer(x, t) for x, t in zip(row, (np.int64, np.int32, np.int64, np.int32, np.uint8, np.uint8))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pieces_only(settled: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                known = pc.equal(pc.binary_length(batch["texts"]), 0)
                for row in batch.filter(known).to_pylist():
                    settled.append(result(*parse([*row.values()][1:])[:4]))
                yield batch.filter(pc.invert(known))

        settled: list[pa.RecordBatch] = []
        for _, row in _grouped(pieces_only(settled)):
            doc_id, tag, first, size, part, texts = parse(row)
            size = size.astype(np.int64)
            spans = size + depth - 1
            at = np.cumsum(spans) - spans
            shift = max(0, PART_BITS - (len(texts) // BLOCK_BYTES).bit_length())
            for number in range(PARTS >> shift):
                own = np.flatnonzero(part >> shift == number)
                if len(own) < 2:
                    continue
                data = texts[ranges(at[own], spans[own])]
                begin = np.cumsum(spans[own]) - spans[own]
                start = ranges(begin, size[own])
                piece = np.repeat(np.arange(len(own)), size[own])
                gone = later_copies(data, start, doc_id[own][piece], depth, rolling_hash(data, depth)[start])
                heads, sizes = _stretches(gone, np.append(True, piece[1:] != piece[:-1]))
                within, source = start[heads] - begin[piece[heads]], own[piece[heads]]
                yield result(doc_id[source], tag[source], first[source] + within, sizes)
            yield from settled
            settled.clear()
        yield from settled

    return run


def _cut(schema: T.StructType, text: str, depth: int):
    """Arrow function: drop the removed stretches from each text and describe the rest."""
    names = [f.name for f in schema.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            result = {"text": [], "n_bytes": [], "n_removed": [], "n_spans": [], "kept_sha256": []}
            for value, gone in zip(batch.column(text), batch.column("_gone")):
                body, gone = (value.as_py() or "").encode(), sorted(gone.as_py() or [])
                kept, at, spans = [], 0, 0
                for stretch in gone:
                    start = stretch >> 31
                    end = start + (stretch & 0x7FFFFFFF) + depth - 1
                    if start > at or not spans:
                        kept.append(body[at:start])
                        spans += 1
                    at = max(at, end)
                rest = b"".join([*kept, body[at:]])
                result["text"].append(value.as_py() if not gone else rest.decode("utf-8", "ignore"))
                for name, x in (("n_bytes", len(body)), ("n_removed", len(body) - len(rest)), ("n_spans", spans),
                                ("kept_sha256", hashlib.sha256(rest).hexdigest())):
                    result[name].append(x)
            result[text] = result.pop("text")
            columns = [pa.array(result[n], pa.string() if n in (text, "kept_sha256") else pa.int64())
                       if n in result else batch.column(n) for n in names]
            yield pa.record_batch(columns, names)

    return run


def remove_repeated_passages(docs: DataFrame, text: str = "text", depth: int = 50,
                             common: int = 2_000) -> DataFrame:
    """Remove every byte that lies in a run of ``depth`` bytes which also starts in a document with a smaller doc_id.

    Returns the input rows and columns with ``text`` cut, followed by n_bytes (before), n_removed, n_spans (removed
    stretches) and kept_sha256 (of the bytes left). A character that a cut splits is left out of ``text``; the digest
    covers its bytes. Matches never cross documents and are judged on the texts as given.

    Null and empty texts lose nothing. Rows of one doc_id do not remove each other's text. Rows without doc_id are
    kept whole and cause no removal. Input columns that bear the name of a result column are replaced. An anchor of
    more than ``common`` documents is dealt over many tasks.
    """
    spark = docs.sparkSession
    added = ["n_bytes", "n_removed", "n_spans", "kept_sha256"]
    docs = docs.drop(*[c for c in docs.columns if c.lower() in added or c.startswith("_")])
    tag = F.xxhash64(text).bitwiseAND(F.lit(0x7FFFFFFF)).cast("int")  # tells apart texts that share a doc_id
    texts = docs.filter(f"doc_id is not null and octet_length(`{text}`) >= {depth}").select(
        F.col(text).alias("text"), F.col("doc_id").cast("long").alias("doc_id"), tag.alias("tag"))
    # A task holds one bucket at a time, so their number grows with the text.
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bucket_bits = min(24, max(8, (n_bytes // BUCKET_BYTES).bit_length()))
    marked, very = map(spark.sparkContext.broadcast, repeated_anchors(texts, depth, min(18, bucket_bits), common))
    found = (texts.mapInArrow(_compare_within_task(marked, very, depth, bucket_bits), PIECES)
             .repartition("bucket").sortWithinPartitions("bucket")
             .mapInArrow(_compare_between_tasks(depth), "doc_id long, tag int, gone long")
             .groupBy(F.col("doc_id").alias("_id"), F.col("tag").alias("_of")).agg(F.collect_list("gone").alias("_gone")))
    path = fresh_path(spark, "repeated_passages")
    found.write.parquet(path)
    found = spark.read.parquet(path)
    # Texts that lose nothing need not be moved. At most TOUCHED_SLOTS numbers tell which may lose something.
    touched = F.broadcast(found.select(F.pmod(F.xxhash64("_id"), F.lit(TOUCHED_SLOTS)).alias("_slot")).distinct())
    docs_by_slot = docs.withColumn("_slot", F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(TOUCHED_SLOTS)))
    cut = docs_by_slot.join(touched, "_slot", "left_semi").withColumn("_tag", tag).join(
        found, (F.col("doc_id") == F.col("_id")) & (F.col("_tag") == F.col("_of")), "left")
    whole = docs_by_slot.join(touched, "_slot", "left_anti").withColumn("_gone", F.lit(None).cast("array<long>"))
    joined = cut.select(*docs.columns, "_gone").unionByName(whole.select(*docs.columns, "_gone"))
    schema = T.StructType([*docs.schema.fields, *(T.StructField(n, T.LongType()) for n in added[:3]),
                           T.StructField(added[3], T.StringType())])
    return joined.mapInArrow(_cut(schema, text, depth), schema)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses to passages of 50 bytes or more that an earlier document holds."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs).drop("text")
