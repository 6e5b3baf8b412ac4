"""Word forms at every size of dictionary give the same lemmas."""

import pytest

from reviewlens.operators.features import lemmatize, stem_vs_lemma

FORMS = [("mice", "mouse"), ("went", "go"), ("went", "wend")]  # a repeated word takes its smaller lemma


@pytest.mark.parametrize("more", [0, 30_000])
def test_lemmas(spark, more):
    forms = spark.createDataFrame(FORMS, "word string, lemma string").unionByName(
        spark.range(more).selectExpr("concat('zz', id) AS word", "'x' AS lemma"))
    df = spark.createDataFrame([(1, ["mice", "went", "Mice", "x"]), (2, []), (3, None)], "id int, t array<string>")
    got = {r.id: r.lemmas for r in lemmatize(df, "t", "lemmas", forms).collect()}
    assert got == {1: ["mouse", "go", "Mice", "x"], 2: [], 3: None}
    texts = spark.createDataFrame([("Mice went, mice",)], "text string")
    assert {tuple(r) for r in stem_vs_lemma(texts, forms).collect()} == {("mice", "mice", "mouse", 2), ("went", "went", "go", 1)}
