import hashlib
import random

import numpy as np

from reviewlens.llm.repeats import later_copies, remove_repeated_passages, suffix_order
from reviewlens.llm.textblocks import rolling_hash
from tests.llm.conftest import documents


def plain_removal(rows, depth=50):
    """(n_removed, n_spans, digest) of each row, by looking at every window."""
    first = {}
    for doc_id, text in rows:
        body = (text or "").encode()
        for i in range(len(body) - depth + 1):
            w = body[i:i + depth]
            first[w] = min(first.get(w, doc_id), doc_id)
    found = []
    for doc_id, text in rows:
        body = (text or "").encode()
        keep = np.ones(len(body), bool)
        for i in range(len(body) - depth + 1):
            if first[body[i:i + depth]] < doc_id:
                keep[i:i + depth] = False
        spans = int((np.diff(np.append(1, keep.astype(int))) == -1).sum())
        found.append((doc_id, int((~keep).sum()), spans, hashlib.sha256(np.frombuffer(body, np.uint8)[keep].tobytes()).hexdigest()))
    return found


def made_texts():
    """Invented texts that share passages of 49 to 120 bytes, some with characters of several bytes."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeéß漢") for _ in range(rng.randint(1, 9)))
    text = lambda n: " ".join(word() for _ in range(n))
    shared = [text(40).encode()[:n].decode("utf-8", "ignore") for n in (49, 50, 51, 70, 120)]
    texts = []
    for _ in range(60):
        parts = [text(rng.randint(0, 30))] + [rng.choice(shared) + text(rng.randint(0, 5)) for _ in range(rng.randint(0, 3))]
        texts.append("".join(parts))
    return texts + [texts[7], texts[7][:80], "ab" * 400, "ab" * 300, "a" * 49, "a" * 50, "a" * 60]


def test_suffix_order_and_previous_factors():
    rng = np.random.default_rng(4)
    passages = [rng.integers(0, 256, n, np.uint8) for n in (60, 75, 50, 49)]
    data = np.concatenate([p for i in rng.integers(0, 4, 60) for p in (passages[i], rng.integers(0, 2, 9, np.uint8))])
    starts, depth = np.arange(len(data) - 49), 50
    prefix = [data[i:i + depth].tobytes() for i in starts]
    order, differs = suffix_order(data, starts, depth)
    ordered = [prefix[i] for i in order]
    assert ordered == sorted(prefix)
    assert differs.tolist() == [i == 0 or ordered[i] != ordered[i - 1] for i in range(len(ordered))]
    documents = rng.permutation(30)[starts * 30 // len(data)]
    first = {}
    for p, d in zip(prefix, documents):
        first[p] = min(d, first.get(p, d))
    copied = later_copies(data, starts, documents, depth, rolling_hash(data, depth))
    assert copied.any() and copied.tolist() == [first[p] < d for p, d in zip(prefix, documents)]


def test_equals_brute_force(spark):
    texts = made_texts()
    expected = plain_removal(list(enumerate(texts)))
    assert any(x[1] for x in expected)
    for common in (2_000, 1):  # with 1, every repeated anchor counts as very common
        rows = remove_repeated_passages(documents(spark, texts).repartition(5), common=common).collect()
        assert sorted((r.doc_id, r.n_removed, r.n_spans, r.kept_sha256) for r in rows) == expected


def test_odd_rows(spark, odd, empty):
    rows = remove_repeated_passages(odd).collect()
    assert len(rows) == odd.count()
    assert all(r.n_removed == 0 for r in rows)
    assert remove_repeated_passages(empty).count() == 0
    clash = documents(spark, ["a" * 60, "a" * 60]).selectExpr("*", "'x' AS n_bytes")
    assert {r.doc_id: (r.n_bytes, r.text) for r in remove_repeated_passages(clash).collect()} == {0: (60, "a" * 60), 1: (60, "")}
