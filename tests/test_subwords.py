from reviewlens.operators.subwords import SPECIAL, build_vocabulary, encode_subwords


def encoded(spark, rows, vocab, **options):
    df = spark.createDataFrame(rows, "_id string, text string, reply string")
    return {r._id: r for r in encode_subwords(df, "text", vocab, **options).collect()}


def test_vocabulary_holds_every_character_and_frequent_words(spark):
    texts = spark.createDataFrame([("Good food, good!",), ("漢 food",), (None,), ("",)], "text string")
    vocab = build_vocabulary(texts, max_words=2)
    assert tuple(vocab[:5]) == SPECIAL and len(set(vocab)) == len(vocab)
    assert set(vocab[5:]) == {p + c for c in "godf,!漢" for p in ("", "##")} | {"food", "good"}


def test_longest_pieces_first(spark):
    vocab = [*SPECIAL, "good", "go", "##ness", "##n", "##e", "##s", "!", "a", "##a"]
    rows = [("1", "Goodness!  GOODNES", None), ("2", "good x", None), ("3", None, "good"), ("4", "", None), ("5", "a" * 5_000, None)]
    found = encoded(spark, rows, vocab)
    assert found["1"].tokens == ["[CLS]", "good", "##ness", "!", "good", "##n", "##e", "##s", "[SEP]"]
    assert found["1"].input_ids == [vocab.index(t) for t in found["1"].tokens]
    assert found["1"].type_ids == [0] * 9
    assert found["2"].tokens == ["[CLS]", "good", "[UNK]", "[SEP]"]
    assert (found["3"].tokens, found["3"].input_ids, found["3"].type_ids) == (None, None, None)
    assert found["4"].tokens == ["[CLS]", "[SEP]"]
    assert found["5"].tokens == ["[CLS]", "a"] + ["##a"] * 4_999 + ["[SEP]"]


def test_pairs_get_a_second_segment(spark):
    vocab = [*SPECIAL, "good", "food"]
    found = encoded(spark, [("1", "good", "food food"), ("2", "good", None), ("3", None, "food")], vocab, pair_col="reply")
    assert found["1"].tokens == ["[CLS]", "good", "[SEP]", "food", "food", "[SEP]"]
    assert found["1"].type_ids == [0, 0, 0, 1, 1, 1]
    assert found["2"].tokens == ["[CLS]", "good", "[SEP]"]
    assert found["3"].tokens is None
