import numpy as np
import pytest
import xxhash

from reviewlens.llm.components import connected_components
from reviewlens.llm.simhash import fingerprint, group_near_duplicates, hamming_links, keep_one_per_group
from tests.llm.conftest import documents


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text).split()
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", ["", "One", "a b c d", "To be OR not to be or not to be", "ÀÉ straße x y z İ q", "tie one two three four"])
def test_fingerprint(text):
    assert fingerprint(text) == plain_fingerprint(text)


def closure(close):
    label = np.arange(len(close))
    while True:
        new = np.where(close, label[None], len(close)).min(axis=1)
        if (new == label).all():
            return label
        label = new


@pytest.mark.parametrize("max_bucket", [20_000, 40])
def test_groups_equal_brute_force(spark, max_bucket):
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 1 << 63, 30, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (30, 50, 3)).astype(np.uint64)
    bits = np.unique(np.append(np.uint64(0), centres[:, None] ^ np.bitwise_xor.reduce(flips, axis=2)))
    rows = spark.createDataFrame([(i, int(b)) for i, b in enumerate(bits.view(np.int64))], "node long, bits long")
    found = {r.node: r.component for r in connected_components(hamming_links(rows, 4, max_bucket)).collect()}
    expected = closure(np.bitwise_count(bits[:, None] ^ bits[None]) <= 4)
    assert [found.get(i, i) for i in range(len(bits))] == expected.tolist()


def test_components_of_a_long_path_and_a_hub(spark):
    path = [(i, i + 1) for i in range(200)]
    hub = [(1000, 1001 + i) for i in range(500)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(path + hub, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 201)} | {1001 + i: 1000 for i in range(500)}


def test_odd_rows(spark, odd, empty):
    rows = group_near_duplicates(odd).collect()
    assert len(rows) == odd.count()
    assert {r.component_id for r in rows if r.doc_id in (1, 2, 3)} == {1}  # no words: fingerprint 0
    assert {r.component_id for r in rows if r.doc_id is None} == {None}
    kept = keep_one_per_group(odd)
    assert kept.columns == odd.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4, 5, 6]
    assert keep_one_per_group(empty).count() == 0
    text = " ".join(map(str, range(300)))
    assert [r.doc_id for r in keep_one_per_group(documents(spark, [text, text, text + " end"])).collect()] == [0]
