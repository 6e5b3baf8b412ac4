"""Near-duplicate documents by SimHash fingerprints, linked through a Gray-ordered hierarchical index.

Two fingerprints with at most four differing bits agree wholly on two of six bit blocks, so each fingerprint is
sent to the fifteen buckets its pairs of blocks name. Within a bucket the fingerprints stand in Gray order, where
neighbours share most bits; runs of neighbours form nodes that hold the bits all their members share. A search adds
up the differences against the shared bits on its way down and drops a whole node once they exceed the limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.llm.components import connected_components
from reviewlens.runtime import fresh_path

HASH_SEED = 42
FANOUT = 8
PAIRS_AT_ONCE = 2_000_000


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """SimHash of a text's word shingles; 0 for a text without words. Only ASCII letters are lower-cased."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[:n].tolist()
    joined = b" ".join(words)
    parts = map(joined.__getitem__, map(slice, starts, ends[-n:].tolist()))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, parts, repeat(HASH_SEED)), np.uint64, n)
    counts = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.uint64)[0])


def with_fingerprints(docs: DataFrame, text: str, shingle_words: int) -> DataFrame:
    """doc_id and the fingerprint (a long that holds the 64 bits) of each row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64, len(batch))
            yield pa.record_batch([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), F.col(text).cast("string")).mapInArrow(run, "doc_id long, bits long")


def bucket_masks(max_distance: int) -> list[int]:
    """Masks of all pairs of ``max_distance + 2`` bit blocks; close fingerprints agree on at least one of them."""
    edges = [round(i * 64 / (max_distance + 2)) for i in range(max_distance + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def gray_rank(bits: Column) -> Column:
    """Place of a bit pattern in the reflected Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(F.shiftrightunsigned(bits, shift))
    return bits


def _close_pairs(bits: np.ndarray, starts: np.ndarray, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs within ``max_distance`` among the groups that begin at ``starts``; each group is in Gray order."""
    # Build upwards: a node covers up to FANOUT neighbours of its group and keeps the bits they all share.
    ones, zeros, firsts = bits, ~bits, starts
    levels = []
    while True:
        levels.append((ones, zeros))
        sizes = np.diff(np.append(firsts, len(ones)))
        if (sizes == 1).all():
            break
        runs = -(-sizes // FANOUT)
        above = np.cumsum(runs) - runs
        heads = np.repeat(firsts, runs) + FANOUT * (np.arange(runs.sum()) - np.repeat(above, runs))
        levels[-1] += (np.append(heads, len(ones)),)
        ones, zeros, firsts = np.bitwise_and.reduceat(ones, heads), np.bitwise_and.reduceat(zeros, heads), above
    group = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(bits))))
    largest = int(np.diff(np.append(starts, len(bits))).max())
    step = max(1, PAIRS_AT_ONCE // largest)
    for at in range(0, len(bits), step):
        query = np.arange(at, min(at + step, len(bits)))
        node, differ = group[query], np.zeros(len(query), np.uint8)
        for level in range(len(levels) - 2, -1, -1):
            low_ones, low_zeros, heads = levels[level]
            known = levels[level + 1][0][node] | levels[level + 1][1][node]
            fan = heads[node + 1] - heads[node]
            first = np.repeat(heads[node] - (np.cumsum(fan) - fan), fan)
            query, known, differ = np.repeat(query, fan), np.repeat(known, fan), np.repeat(differ, fan)
            node = first + np.arange(len(query))
            wrong = ((low_ones[node] & ~bits[query]) | (low_zeros[node] & bits[query])) & ~known
            differ = differ + np.bitwise_count(wrong)
            near = differ <= max_distance
            if level == 0:
                near &= node > query
            query, node, differ = query[near], node[near], differ[near]
        if len(levels) > 1:
            yield query, node


def linked_to(bits: np.ndarray, starts: np.ndarray, max_distance: int) -> np.ndarray:
    """For each fingerprint, the first index of those it is linked with, directly or through others of its group."""
    label = np.arange(len(bits))
    for a, b in _close_pairs(bits, starts, max_distance):
        a, b = label[a], label[b]
        while (apart := a != b).any():
            a, b = a[apart], b[apart]
            parent = np.arange(len(bits))
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            while (parent[parent] != parent).any():
                parent = parent[parent]
            label, a, b = parent[label], parent[a], parent[b]
    return label


def _links(max_distance: int):
    """Arrow function over rows sorted by unit and Gray rank: links within each unit, as a forest of stars."""
    def solve(unit: np.ndarray, gray: np.ndarray, node: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.append(True, unit[1:] != unit[:-1]))
        sizes = np.diff(np.append(starts, len(unit)))
        keep = np.repeat(sizes > 1, sizes)
        gray, node, sizes = gray[keep], node[keep], sizes[sizes > 1]
        if not len(gray):
            return pa.record_batch([pa.array([], pa.int64())] * 2, ["a", "b"])
        bits = gray ^ (gray >> np.uint64(1))
        label = linked_to(bits, np.cumsum(sizes) - sizes, max_distance)
        far = label != np.arange(len(label))
        return pa.record_batch([pa.array(node[far]), pa.array(node[label[far]])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []
        for batch in batches:
            now = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            if not len(now[0]):
                continue
            now[1] = now[1].view(np.uint64)
            if held and now[0][-1] == held[0][0][0]:
                held.append(now)
                continue
            cut = int(np.flatnonzero(now[0] != now[0][-1])[-1]) + 1 if now[0][0] != now[0][-1] else 0
            yield solve(*(np.concatenate(x) for x in zip(*held, [c[:cut] for c in now])))
            held = [[c[cut:] for c in now]]
        if held:
            yield solve(*(np.concatenate(x) for x in zip(*held)))

    return run


def hamming_links(prints: DataFrame, max_distance: int, max_bucket: int = 20_000) -> DataFrame:
    """Links (a, b) that connect all rows of ``prints`` (node, bits; both unique) within ``max_distance`` bits.

    Links that others imply are left out. A bucket with more than ``max_bucket`` fingerprints is dealt into parts,
    and each pair of parts is searched by itself, so no task holds a bucket of unlimited size and no link is lost.
    """
    spark = prints.sparkSession
    masks = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m) for m in bucket_masks(max_distance)])
    rows = (prints.select("node", "bits", F.posexplode(masks).alias("band", "mask"))
            .select("node", "bits", F.xxhash64("band", F.col("bits").bitwiseAND(F.col("mask"))).alias("bucket")))
    path = fresh_path(spark, "large_buckets")
    (rows.groupBy("bucket").count().filter(F.col("count") > max_bucket)
     .select("bucket", F.ceil(F.col("count") / max_bucket).cast("int").alias("parts"))).write.parquet(path)
    own = F.pmod(F.xxhash64("bits"), F.col("parts")).cast("int")
    pair = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                       lambda other: F.xxhash64("bucket", F.least(own, other), F.greatest(own, other)))
    units = (rows.join(spark.read.parquet(path), "bucket", "left")
             .select("node", gray_rank(F.col("bits")).alias("gray"),
                     F.explode(F.when(F.col("parts").isNull(), F.array("bucket")).otherwise(pair)).alias("unit")))
    return (units.select("unit", "gray", "node").repartition("unit").sortWithinPartitions("unit", "gray")
            .mapInArrow(_links(max_distance), "a long, b long"))


def group_near_duplicates(docs: DataFrame, text: str = "text", shingle_words: int = 4,
                          max_distance: int = 4) -> DataFrame:
    """Fingerprint every document and group those that links of at most ``max_distance`` differing bits connect.

    Returns doc_id, ``bits`` (the fingerprint as a long) and ``component_id``, the smallest doc_id of the group. Null
    and empty texts have fingerprint 0 and form groups like any other. Repeated rows are returned as often as they
    occur. Rows without doc_id get a null component and link nothing. Other columns are ignored.
    """
    spark = docs.sparkSession
    root = fresh_path(spark, "simhash")
    with_fingerprints(docs, text, shingle_words).write.parquet(f"{root}/prints")
    prints = spark.read.parquet(f"{root}/prints")
    (prints.filter("doc_id is not null").groupBy("bits").agg(F.min("doc_id").alias("node"))
     .write.parquet(f"{root}/nodes"))
    nodes = spark.read.parquet(f"{root}/nodes")
    found = connected_components(hamming_links(nodes, max_distance))
    groups = nodes.join(found, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return (prints.join(groups, "bits", "left")
            .select("doc_id", "bits", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")))


def keep_one_per_group(docs: DataFrame, **options) -> DataFrame:
    """The documents without near duplicates: of each group only the smallest doc_id stays, once.

    Rows without doc_id are dropped, since no group can be told for them.
    """
    kept = group_near_duplicates(docs, **options).filter("doc_id = component_id").select("doc_id").distinct()
    first = Window.partitionBy("doc_id").orderBy("doc_id")
    return (docs.join(kept, "doc_id", "left_semi").withColumn("_copy", F.row_number().over(first))
            .filter("_copy = 1").select(*docs.columns))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate group of every document."""
    found = group_near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
