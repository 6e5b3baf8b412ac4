import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from reviewlens.llm.sharding import assign_shards, document_number, permute
from tests.llm.conftest import documents


@pytest.mark.parametrize("size", [1, 2, 3, 5, 1000, 4097])
def test_permutation_and_its_inverse(size):
    there = permute(np.arange(size), size, key=9)
    assert sorted(there) == list(range(size))
    assert permute(there, size, key=9, inverse=True).tolist() == list(range(size))


def test_layout(spark, odd, empty):
    for docs in (documents(spark, [f"text {i}" for i in range(101)]), odd):
        rows = assign_shards(docs, shards=4).collect()
        slots = defaultdict(list)
        for r in rows:
            slots[r.shard].append(r.slot)
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        sizes = [len(slots[i]) for i in range(4)]
        assert max(sizes) - min(sizes) <= 1
        assert all(document_number(r.shard, r.slot, len(rows), 4, 42) == r.number for r in rows)
        text = lambda t: (t or "").encode()
        assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == Counter(
            (r.doc_id, len(text(r.text)) + 1, zlib.crc32(text(r.text))) for r in docs.collect())
        again = assign_shards(docs.repartition(7), shards=4).collect()
        place = lambda found: sorted(str((r.doc_id, r.text_crc32, r.shard, r.slot)) for r in found)
        assert place(again) == place(rows)
    assert assign_shards(empty).count() == 0
