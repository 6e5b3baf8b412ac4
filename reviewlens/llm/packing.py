"""Best-fit packing of documents into fixed-length training sequences, with conflicts.

No sequence holds two pieces of one source or of one cluster of duplicates, so a batch is never dominated by either.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.simhash import group_near_duplicates
from reviewlens.runtime import fresh_path

SPACE_CHARS = " \t\n\x0b\f\r"
SPACES = r"[\x20\x09-\x0D]+"
RESULT = "group int, bin int, slot int, place int, doc_id long, piece int, first_word int, n_words int, text string"


class BestFitBins:
    """Open bins by room left. Bins with equal room and equal contents in sources form one class.

    A bin carries two bitmaps: the sources and the duplicate clusters of its pieces. Each room size also keeps the
    sources that all its bins have in common, so a search passes over a whole size at once where none can take a piece.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.rooms: list[int] = []
        self.by_room: dict[int, dict[int, list[int]]] = {}  # room left -> source bitmap -> bins
        self.clusters: list[int] = []
        self.used: list[int] = []

    def place(self, size: int, source: int, cluster: int) -> tuple[int, int]:
        """Put a piece into the tightest bin without a conflict, or into a new one; returns bin and first place."""
        for room in self.rooms[bisect_left(self.rooms, size):]:
            for sources, bins in self.by_room[room].items():
                if sources & source:
                    continue
                for i in range(len(bins) - 1, -1, -1):
                    if not self.clusters[bins[i]] & cluster:
                        number = bins.pop(i)
                        if not bins:
                            self._forget(room, sources)
                        return self._put(number, room, sources, size, source, cluster)
        self.clusters.append(0)
        self.used.append(0)
        return self._put(len(self.used) - 1, self.capacity, 0, size, source, cluster)

    def _forget(self, room: int, sources: int) -> None:
        del self.by_room[room][sources]
        if not self.by_room[room]:
            del self.by_room[room]
            del self.rooms[bisect_left(self.rooms, room)]

    def _put(self, number: int, room: int, sources: int, size: int, source: int, cluster: int) -> tuple[int, int]:
        first = self.used[number]
        self.used[number] += size
        self.clusters[number] |= cluster
        if room > size:
            if room - size not in self.by_room:
                self.by_room[room - size] = {}
                insort(self.rooms, room - size)
            self.by_room[room - size].setdefault(sources | source, []).append(number)
        return number, first


def pack_pieces(sizes: np.ndarray, sources: np.ndarray, clusters: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and first place in it of each piece, largest pieces first."""
    bins, bits = BestFitBins(capacity), [{}, {}]
    found = np.zeros((2, len(sizes)), np.int32)
    for i in np.argsort(-sizes, kind="stable").tolist():
        source, cluster = (1 << known.setdefault(x[i], len(known)) for known, x in zip(bits, (sources, clusters)))
        found[:, i] = bins.place(int(sizes[i]), source, cluster)
    return found[0], found[1]


def _pack_groups(capacity: int):
    """Arrow function over rows sorted by group: pack each group by itself."""
    def solve(table: pa.Table) -> Iterator[pa.RecordBatch]:
        table = table.combine_chunks()
        size, source, cluster = (table[c].to_numpy() for c in ("n_words", "source_key", "cluster_key"))
        number, place = pack_pieces(size, source, cluster, capacity)
        order = np.lexsort((place, number))
        number, place = number[order], place[order]
        heads = np.flatnonzero(np.append(True, number[1:] != number[:-1]))
        slot = np.arange(len(number)) - np.repeat(heads, np.diff(np.append(heads, len(number))))
        table = table.take(pa.array(order))
        names = [c.split()[0] for c in RESULT.split(", ")]
        new = {"bin": number, "slot": slot.astype(np.int32), "place": place}
        yield from pa.table({n: pa.array(new[n]) if n in new else table[n] for n in names}).to_batches(10_000)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            group = batch["group"].to_numpy()
            cuts = np.flatnonzero(np.append(True, group[1:] != group[:-1])) if len(group) else []
            for at, to in zip(cuts, [*cuts[1:], len(group)]):
                if held and held[0]["group"][0].as_py() != group[at]:
                    yield from solve(pa.Table.from_batches(held))
                    held = []
                held.append(batch.slice(at, to - at))
        if held:
            yield from solve(pa.Table.from_batches(held))

    return run


def cut_into_pieces(docs: DataFrame, text: str, source: str, cluster: str | None, capacity: int) -> DataFrame:
    """One row per piece of at most ``capacity`` words, with its words joined by single spaces."""
    words = F.split(F.btrim(F.coalesce(F.col(text), F.lit("")), F.lit(SPACE_CHARS)), SPACES)
    starts = F.sequence(F.lit(0), F.size("_words") - 1, F.lit(capacity))
    joined = F.array_join("_words", " ")
    same = F.xxhash64(F.col(cluster)) if cluster else F.xxhash64(F.lower(joined))
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(source).alias("_source"), words.alias("_words"),
                        *([F.col(cluster)] if cluster else []))
            .filter(F.get("_words", F.lit(0)) != "")
            .select("doc_id", F.xxhash64("_source").alias("source_key"), same.alias("cluster_key"), "_words",
                    F.posexplode(starts).alias("piece", "first_word"))
            .select("doc_id", "source_key", "cluster_key", "piece", "first_word",
                    F.slice("_words", F.col("first_word") + 1, capacity).alias("_words"))
            .select("doc_id", "source_key", "cluster_key", "piece", "first_word", F.size("_words").alias("n_words"),
                    F.array_join("_words", " ").alias("text")))


def pack_documents(docs: DataFrame, text: str = "text", source: str = "source", cluster: str | None = None,
                   capacity: int = 2048, group_rows: int = 5_000) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` words.

    A longer document is cut into pieces. Returns one row per piece: the sequence it is in (``group`` and ``bin``),
    its number in the sequence (``slot``), its first word's place there, doc_id, its number and first word in the
    document, its number of words and its text. Every word of every document is in exactly one piece.

    Documents are dealt evenly into groups of about ``group_rows`` and each group is packed by itself: memory stays
    bounded, a source with a third of all rows is spread like the others, and only a group's last sequences stay
    part-filled. ``cluster`` names a column with the duplicate cluster; without it, texts that differ in case and
    white space alone form a cluster. Null and empty texts have no words and no piece. A null source is a source of
    its own. Repeated rows are packed as often as they occur, in different sequences. Other columns are ignored.
    """
    groups = max(1, -(-docs.count() // group_rows))
    pieces = cut_into_pieces(docs, text, source, cluster, capacity)
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", F.lit("deal")), F.lit(groups)).cast("int"))
    return (dealt.repartition("group").sortWithinPartitions("group", "doc_id", "piece", "cluster_key")
            .mapInArrow(_pack_groups(capacity), RESULT))


def with_clusters(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``cluster``, the near-duplicate group of each row; without doc_id, rows of equal text form a cluster."""
    path = fresh_path(docs.sparkSession, "clusters")
    (group_near_duplicates(docs, text).filter("doc_id is not null")
     .groupBy(F.col("doc_id").alias("_id")).agg(F.min("component_id").alias("_component")).write.parquet(path))
    return (docs.join(docs.sparkSession.read.parquet(path), F.col("doc_id") == F.col("_id"), "left")
            .select(*docs.columns, F.coalesce("_component", F.xxhash64(F.lower(text))).alias("cluster")))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source")
    return pack_documents(with_clusters(docs), cluster="cluster").drop("text")
