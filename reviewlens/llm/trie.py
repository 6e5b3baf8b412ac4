"""The prefix tree of all conversations: what they share, and what caching the shared turns would save.

A turn becomes a key of fixed width, so a conversation becomes a string of keys, and prefixes of conversations are
prefixes of these strings. Sorted by them, the conversations are dealt to range shards. Each shard builds a ternary
search tree over its turns. Only the nodes on a shard's first and last path can go on in the next shard; these are added
up in the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.runtime import fresh_path

WIDTH = 20  # bytes of a turn's key: digest of role and text, then the code points of the text
IDS_AT_ONCE = 4_096
SHARD_BYTES = 4 << 20  # of keys in one search tree
PARTITION_BYTES = 64 << 20
NOTHING = hashlib.sha256().hexdigest()

ROW = pa.schema([("key", pa.binary()), ("parent_key", pa.binary()), ("depth", pa.int64()), ("conv_id", pa.int64()),
                 ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()),
                 ("saved_tokens", pa.int64()), ("ends_sha256", pa.string()), ("part", pa.int64()), ("first", pa.binary()), ("last", pa.binary())])
ROW_SQL = ("key binary, parent_key binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
           "saved_tokens long, ends_sha256 string, part long, first binary, last binary")


def turn_keys(path: bytes) -> list[bytes]:
    return [path[i:i + WIDTH] for i in range(0, len(path), WIDTH)]


def text_length(key: bytes) -> int:
    return int.from_bytes(key[-4:], "big")


def node_keys(path: list[bytes]) -> list[bytes]:
    """A digest for each node on a path, from the root on."""
    digest, keys = hashlib.md5(usedforsecurity=False), []
    for key in [b"", *path]:
        digest.update(key)
        keys.append(digest.digest())
    return keys


def median_order(size: int) -> Iterator[int]:
    """The numbers below ``size``: the middle one, then the middle ones of both halves, and so on."""
    spans = [(0, size)]
    for start, end in spans:
        if start < end:
            middle = (start + end) // 2
            yield middle
            spans += [(start, middle), (middle + 1, end)]


class SearchTree:
    """A ternary search tree over turn numbers. Every node but the root is one turn after one prefix."""

    def __init__(self):
        self.turn, self.lower, self.higher, self.down, self.parent, self.depth = [-1], [0], [0], [0], [0], [0]

    def _add(self, turn: int, parent: int) -> int:
        for column, value in ((self.turn, turn), (self.lower, 0), (self.higher, 0), (self.down, 0), (self.parent, parent),
                              (self.depth, self.depth[parent] + 1)):
            column.append(value)
        return len(self.turn) - 1

    def insert(self, path: Iterable[int]) -> list[int]:
        """Add a path; returns its nodes, from the root on."""
        nodes, numbers = [0], self.turn
        for turn in path:
            above, side, at = nodes[-1], self.down, nodes[-1]
            while (below := side[at]) and numbers[below] != turn:
                at, side = below, self.lower if turn < numbers[below] else self.higher
            if not below:
                below = side[at] = self._add(turn, above)
            nodes.append(below)
        return nodes


def shard_nodes(sequences: list[tuple[bytes, int, int, str]]) -> dict[str, list]:
    """Nodes of the tree over some different sequences (path, conversations, smallest conv_id, digest of all), in order.

    Nodes on the first and the last path have a ``key``, their children a ``parent_key``, since they may go on in the
    shards before and after this one.
    """
    paths = [turn_keys(s[0]) for s in sequences]
    names = sorted({key for path in paths for key in path})
    numbers = {key: i for i, key in enumerate(names)}
    tree, ends = SearchTree(), {}
    edges: dict[int, list[int]] = {}
    for i in median_order(len(paths)):
        nodes = tree.insert(map(numbers.__getitem__, paths[i]))
        ends[nodes[-1]] = sequences[i]
        if i in (0, len(paths) - 1):
            edges[i] = nodes
    size = len(tree.turn)
    members, smallest, children, leaves, saved = [0] * size, [None] * size, [0] * size, [0] * size, [0] * size
    for node, (_, count, least, _) in ends.items():
        members[node], smallest[node] = count, least
    for node in range(size - 1, 0, -1):  # a node is younger than the one above it, so all below it are done
        above = tree.parent[node]
        leaves[node] = leaves[node] or 1
        saved[node] += (members[node] - 1) * text_length(names[tree.turn[node]])
        members[above] += members[node]
        children[above] += 1
        leaves[above] += leaves[node]
        saved[above] += saved[node]
        if smallest[above] is None or smallest[node] < smallest[above]:
            smallest[above] = smallest[node]
    leaves[0] = leaves[0] or 1
    keys: list[bytes | None] = [None] * size
    for i, nodes in edges.items():
        for node, key in zip(nodes, node_keys(paths[i])):
            keys[node] = key
    above = tree.parent
    return {"key": keys, "parent_key": [None, *(keys[a] for a in above[1:])], "depth": tree.depth, "conv_id": smallest,
            "parent_conv_id": [None, *(smallest[a] for a in above[1:])], "n_convs": members, "n_children": children,
            "n_leaves": leaves, "saved_tokens": saved,
            "ends_sha256": [ends[i][3] if i in ends else None for i in range(size)]}


def seam_nodes(last: bytes, first: bytes) -> dict[str, list]:
    """What two neighbouring shards counted twice, for each node that both hold.

    ``last`` is the last path of one shard, ``first`` the first path of the next one.
    """
    left, right = turn_keys(last), turn_keys(first)
    shared = next((i for i, (a, b) in enumerate(zip(left, right)) if a != b), min(len(left), len(right)))
    saved = [0] * (shared + 1)
    for depth in range(shared, 0, -1):
        saved[depth] += text_length(left[depth - 1])
        saved[depth - 1] = saved[depth]
    return {"key": node_keys(left[:shared]), "depth": list(range(shared + 1)), "n_convs": [0] * (shared + 1),
            "n_children": [-1] * shared + [0], "saved_tokens": saved,
            # The last path seemed to end in a leaf, but the next shard goes on from there.
            "n_leaves": [-1 if shared == len(left) else 0] * (shared + 1)}


def _batch(columns: dict[str, list]) -> pa.RecordBatch:
    size = len(next(iter(columns.values())))
    return pa.record_batch([pa.array(columns.get(f.name, [None] * size), f.type) for f in ROW], schema=ROW)


def _build_shards(shard_bytes: int):
    """Arrow function: nodes and seams of one sorted partition, then one row with its first and last path."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("part", "path", "ids"))))
        held: list[tuple[bytes, int, int, str]] = []
        size, part, first, last = 0, None, None, None
        for (part, path), same in groupby(rows, itemgetter(0, 1)):
            digest, count, least = hashlib.sha256(), 0, None
            for _, _, ids in same:
                digest.update(f"{',' if count else ''}{','.join(map(str, ids))}".encode())
                count, least = count + len(ids), ids[0] if least is None else least
            if size > shard_bytes:
                yield _batch(shard_nodes(held))
                yield _batch(seam_nodes(last, path))
                held, size = [], 0
            held.append((path, count, least, digest.hexdigest()))
            first, last, size = path if first is None else first, path, size + len(path) + WIDTH
        if held:
            yield _batch(shard_nodes(held))
            yield _batch({"part": [part], "first": [first], "last": [last]})

    return run


def _join_partitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for last, first in zip(batch["last"].to_pylist(), batch["first"].to_pylist()):
            yield _batch(seam_nodes(last, first))


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """conv_id and the path of each conversation: the keys of its turns, one after the other."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    key = F.concat(F.md5(F.concat_ws(":", F.length(role), role, text).cast("binary")), F.lpad(F.hex(F.length(text)), 8, "0"))
    rows = turns.select("conv_id", F.struct(F.col("turn").alias("turn"), key.alias("key")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    return (rows.filter("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
            .select("conv_id", F.unhex(F.array_join("turns.key", "")).alias("path")))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """All different prefixes of the conversations in ``turns`` (conv_id, turn, role, text), one row for each.

    A prefix of d turns is a node of depth d; the root has none. Members are the conversations that begin with it.
    Returns conv_id (the smallest member), depth, parent_conv_id (that of the prefix one turn shorter), n_convs
    (members), n_children (different next turns), n_leaves (prefixes below it, itself included, that nothing follows),
    saved_tokens (code points that need no second pass if every shared turn below it is computed once) and ends_sha256,
    the digest of the members that end here, as ascending numbers joined by commas.

    Turns are ordered by ``turn``, nulls first; turns of equal number by a digest of role and text, so in the same order
    wherever they occur. Null and empty roles or texts are the same. Rows without conv_id belong to no conversation.
    ``conversations`` (conv_id) adds conversations that have no turns; these end at the root. Other columns are ignored.
    An empty table has no nodes. ``shard_bytes`` bounds the keys in one search tree. A conversation is one unit: the keys of its turns must fit one task's memory, its texts
    need not.
    """
    spark = turns.sparkSession
    root = fresh_path(spark, "prefix_trie")
    # Many equal conversations are one sequence; their numbers come in lists of bounded length.
    (conversation_paths(turns, conversations).groupBy("path", F.floor(F.col("conv_id") / IDS_AT_ONCE).alias("block"))
     .agg(F.sort_array(F.collect_list("conv_id")).alias("ids")).write.parquet(f"{root}/sequences"))
    sequences = spark.read.parquet(f"{root}/sequences")
    size = sequences.agg(F.sum(F.octet_length("path") + 8 * F.size("ids"))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // PARTITION_BYTES)
    (sequences.repartitionByRange(parts, "path").sortWithinPartitions("path", "block")
     .select(F.spark_partition_id().cast("long").alias("part"), "path", "ids")
     .mapInArrow(_build_shards(shard_bytes), ROW_SQL).write.parquet(f"{root}/nodes"))
    nodes = spark.read.parquet(f"{root}/nodes")
    # One row for each partition, so one task can line them up.
    edges = nodes.filter("part is not null").select("first", F.lag("last").over(Window.orderBy("part")).alias("last"))
    seams = edges.filter("last is not null").mapInArrow(_join_partitions, ROW_SQL)
    (nodes.filter("key is not null").unionByName(seams).groupBy("key")
     .agg(F.max("parent_key").alias("parent_key"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
          *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")], F.max("ends_sha256").alias("ends_sha256"))
     .write.parquet(f"{root}/shared"))
    shared = spark.read.parquet(f"{root}/shared")
    inner = nodes.filter("key is null and part is null")
    below = (inner.filter("parent_key is not null").drop("parent_conv_id").unionByName(shared, allowMissingColumns=True)
             .join(shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id")), "parent_key", "left"))
    return inner.filter("parent_key is null").unionByName(below).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(NOTHING)).alias("ends_sha256"))
