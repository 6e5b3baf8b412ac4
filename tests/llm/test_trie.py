import hashlib
import random

import pytest

from reviewlens.llm.trie import SHARD_BYTES, prefix_trie

TURNS = "conv_id long, turn long, role string, text string"


def brute_force(conversations):
    """Node rows from every prefix of every conversation."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = []
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        ends = ",".join(map(str, sorted(i for i in ids if len(conversations[i]) == len(node))))
        rows.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
                     sum(len(n) == len(node) + 1 for n in below),
                     sum(not any(m[:-1] == n for m in below if m) for n in below),
                     sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def nodes(df):
    return sorted(map(tuple, df.collect()), key=str)


def made_up(rng, conversations):
    """Invented chats over few different turns, so that many share a beginning."""
    texts = ["", "hi", "hello\nthere", "é\U0001F600", "no" * 40]
    return {i * 977 - 5000: [(rng.choice(("user", "bot")), rng.choice(texts)) for _ in range(rng.choice((0, 1, 2, 3, 3, 9)))]
            for i in range(conversations)}


def frames(spark, conversations):
    rows = [(c, i, *turn) for c, turns in conversations.items() for i, turn in enumerate(turns)]
    return spark.createDataFrame(rows, TURNS), spark.createDataFrame([(c,) for c in conversations], "conv_id long")


@pytest.mark.parametrize("shard_bytes", [SHARD_BYTES, 0, 100])
def test_equals_brute_force(spark, shard_bytes):
    """Also with one and with few sequences to a shard, so that most nodes go on in other shards."""
    conversations = made_up(random.Random(shard_bytes), 150) | {9_000_001: [("user", "hi")] * 200, 9_000_002: [("user", "hi")] * 190}
    assert nodes(prefix_trie(*frames(spark, conversations), shard_bytes=shard_bytes)) == brute_force(conversations)


def test_many_copies(spark):
    copies = {i: [("user", "same"), ("bot", "answer")] for i in range(10_000)} | {-3: [("user", "same")]}
    assert nodes(prefix_trie(*frames(spark, copies))) == brute_force(copies)


def test_odd_rows(spark):
    rows = [(1, None, "user", "first"), (1, 0, "user", None), (1, 0, "user", None), (2, 5, "user", "first"), (2, 7, None, ""),
            (None, 1, "user", "nobody"), (3, 1, None, None)]
    turns = spark.createDataFrame(rows, TURNS).selectExpr("*", "'x' AS path", "1 AS Depth")
    first = ("user", "first")
    expected = {1: [first, ("user", ""), ("user", "")], 2: [first, ("", "")], 3: [("", "")]}
    assert nodes(prefix_trie(turns)) == brute_force(expected)
    assert prefix_trie(spark.createDataFrame([], TURNS)).count() == 0
