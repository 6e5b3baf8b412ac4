import corpus_pipeline
from tests.llm.conftest import documents


def prose(seed, words):
    return " ".join(f"w{(seed * 7919 + i * i * 31) % 9000}" for i in range(words))


def test_stages_take_effect(spark, tmp_path):
    shared = prose(1, 60)
    texts = ["too short", prose(2, 300), prose(2, 300), f"{prose(3, 90)} {shared} {prose(4, 90)}", f"{prose(5, 90)} {shared} mail me@example.org {prose(6, 90)}"]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r.text for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(rows) == {1, 3, 4}
    assert shared in rows[3] and shared not in rows[4]
    assert "<email>" in rows[4] and "example.org" not in rows[4]


def test_odd_and_empty_documents(spark, odd, empty, tmp_path):
    for name, docs in (("odd", odd), ("empty", empty)):
        docs.write.parquet(str(tmp_path / name / "documents.parquet"))
        corpus_pipeline.run(spark, str(tmp_path / name)).collect()
