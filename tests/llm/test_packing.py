from collections import defaultdict

from reviewlens.llm.packing import pack_documents, packed_sequences, with_clusters
from tests.llm.conftest import documents


def bins_of(rows):
    bins = defaultdict(list)
    for r in rows:
        bins[r.group, r.bin].append(r)
    return bins


def test_every_word_is_packed_once_without_conflicts(spark):
    texts = [" ".join(f"d{i}w{j}" for j in range(i * 37 % 230)) for i in range(150)] + ["Same text", "same  TEXT"]
    docs = documents(spark, texts).selectExpr("doc_id", "text", "if(doc_id % 3 = 0, 'big', 's' || doc_id % 40) AS source")
    rows = pack_documents(docs, capacity=100, group_rows=60).collect()
    sources = {r.doc_id: r.source for r in docs.collect()}
    words = defaultdict(dict)
    for r in rows:
        words[r.doc_id].update(enumerate(r.text.split(" "), r.first_word))
    assert all([w[i] for i in sorted(w)] == texts[d].split() for d, w in words.items())
    assert sum(r.n_words for r in rows) == sum(len(t.split()) for t in texts)
    for pieces in bins_of(rows).values():
        pieces.sort(key=lambda r: r.slot)
        assert [r.slot for r in pieces] == list(range(len(pieces)))
        assert [r.place for r in pieces] == [sum(p.n_words for p in pieces[:i]) for i in range(len(pieces))]
        assert sum(r.n_words for r in pieces) <= 100
        assert len({sources[r.doc_id] for r in pieces}) == len(pieces)
        assert len({r.text.lower() for r in pieces}) == len(pieces)


def test_the_tightest_bin_is_chosen(spark):
    docs = spark.createDataFrame([(i, " ".join(["w%d" % i] * n), f"s{i}") for i, n in enumerate([6, 7, 3, 4])], "doc_id long, text string, source string")
    found = bins_of(pack_documents(docs, capacity=10).collect())
    assert sorted(sorted(r.n_words for r in b) for b in found.values()) == [[3, 7], [4, 6]]


def test_near_copies_of_different_sources_are_kept_apart(spark, scratch):
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(words), " ".join([*words[:200], "edited", *words[201:]]), " ".join(f"x{i}" for i in range(400))]
    rows = [(i, t, f"s{i}") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{scratch}/documents.parquet")
    found = bins_of(packed_sequences(spark, scratch).collect())
    assert len(found) == 2 and not any({0, 1} <= {r.doc_id for r in b} for b in found.values())


def test_odd_rows(spark, odd, empty):
    assert with_clusters(odd).drop("cluster").exceptAll(odd).count() == 0 and with_clusters(odd).count() == odd.count()
    rows = pack_documents(odd).collect()
    assert sum(r.n_words for r in rows) == sum(len((r.text or "").split()) for r in odd.collect())
    assert sum(r.doc_id is None for r in rows) == 1
    assert pack_documents(empty).count() == 0
