"""Column transforms on hand-written cases, including odd rows (null, empty, blank, emoji, CJK)."""

from tests.conftest import one_col

from reviewlens.functions import text as X
from reviewlens.functions import tokens as K


def test_strip_text(spark):
    assert one_col(spark, ["\t a b \n", "　x ", "", None, " "], X.strip_text) == ["a b", "x", "", None, ""]


def test_text_length_counts_code_points(spark):
    assert one_col(spark, [" 👍🏽 ", "ab", "", None, " 　"], X.text_length) == [2, 2, 0, None, 0]


def test_length_bucket_right_closed(spark):
    got = one_col(spark, [0, 1, 250, 251, 1000, 1001, None], X.length_bucket, "int")
    assert got == [None, "0-249", "0-249", "250-499", "500-999", "1000+", None]


def test_lowercase_unicode(spark):
    assert one_col(spark, ["İx", "ΟΔΟΣ", "ABC"], X.lowercase) == ["i̇x", "οδος", "abc"]


def test_drop_html_elements(spark):
    got = one_col(spark, ["a <b>bold</b> c<br>", "<p>a\nb</p>", "<i><i>x</i>y</i>", "<B>x</b>", None], X.drop_html_elements)
    assert got == ["a  c<br>", "<p>a\nb</p>", "y</i>", "<B>x</b>", None]


def test_flatten_newlines(spark):
    assert one_col(spark, ["a\r\n\nb"], X.flatten_newlines) == ["a\r  b"]


def test_collapse_whitespace(spark):
    assert one_col(spark, ["a  b\tc", "a \r\n b", "x　　y"], X.collapse_whitespace) == ["a b\tc", "a b", "x y"]
    assert one_col(spark, ["a  b {2, }c"], lambda c: X.collapse_whitespace(c, compat=True)) == ["a  b c"]


def test_emoji(spark):
    assert one_col(spark, ["ok 👍🏽 寿司"], X.drop_emoji) == ["ok  寿司"]
    assert one_col(spark, ["👍🏽 🇫🇷 7", "1️⃣ 👨‍👩‍👧", "", None], X.emoji_count) == [2, 2, 0, None]


def test_symbol_ranges_and_punctuation(spark):
    assert one_col(spark, ["ok 寿司 😀"], X.drop_symbol_ranges) == ["ok  "]
    assert one_col(spark, ["Café A+ 10/10, it's_ok!"], X.drop_punctuation) == ["Café A+ 1010 its_ok"]


def test_clean_basic_and_default(spark):
    assert one_col(spark, ["Nice! 寿司"], X.clean_basic) == ["nice 寿司"]
    assert one_col(spark, ["Nice! 寿司"], lambda c: X.clean_basic(c, compat=True)) == ["nice "]
    assert one_col(spark, [" Hi <B>x</b>\nYou 😀 ", None], X.clean_default) == ["hi you ", None]


def test_drop_numbers(spark):
    s = "Paid $12.50 for 2 at 7pm"
    assert one_col(spark, [s], X.drop_numbers) == ["Paid $. for  at pm"]
    assert one_col(spark, [s], lambda c: X.drop_numbers(c, whole_words=True)) == ["Paid $12.50 for  at 7pm"]


def test_tokenizers(spark):
    assert one_col(spark, [" a  b\tc ", ""], K.tokenize_space) == [["a", "", "b\tc"], [""]]
    assert one_col(spark, ["We'd pay $1,200?!", ""], K.tokenize_punct) == [["We'd", "pay", "$", "1", ",", "200", "?!"], []]
    assert one_col(spark, ["it's ok?!"], K.tokenize_single_punct) == [["it's", "ok", "?", "!"]]
    assert one_col(spark, ["it's ok?!"], K.tokenize_split_contractions) == [["it", "'", "s", "ok", "?!"]]
    assert one_col(spark, ["it's ok?!"], K.tokenize_words) == [["it", "s", "ok"]]
    assert one_col(spark, ["a👍🏽", ""], K.tokenize_chars) == [["a", "👍", "🏽"], []]


def test_treebank(spark):
    got = one_col(spark, ["I don't know, they'll pay $3.88."], K.tokenize_treebank)[0]
    assert got == ["I", "do", "n't", "know", ",", "they", "'ll", "pay", "$", "3.88", "."]


def test_sentences(spark):
    got = one_col(spark, ["Great! Paid $3.50.\nBye", "  ", "10/10 ok"], K.split_sentence_array)
    assert got == [["Great!", "Paid $3.50.", "Bye"], [], ["10/10 ok"]]


def test_ngrams_and_phrases(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(["a", "b", "c"],), (["a"],), (None,)], "t array<string>")
    rows = df.select(K.ngrams("t", 2).alias("b"), K.ngrams("t", 3).alias("c")).collect()
    assert [r.b for r in rows] == [["a b", "b c"], [], None]
    assert [r.c for r in rows] == [["a b c"], [], None]
    phrases = ["come back", "come back for the", "in town"]
    df = spark.createDataFrame([("i will come back for the pie in town".split(),), ([],)], "t array<string>")
    got = [r[0] for r in df.select(K.merge_phrases(F.col("t"), phrases)).collect()]
    assert got == [["i", "will", "come_back_for_the", "pie", "in_town"], []]


def test_stopwords(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([("the soup is not good".split(),)], "t array<string>")
    row = df.select(K.remove_stopwords("t").alias("f"), K.remove_stopwords(F.col("t"), keep=K.KEEP_WORDS).alias("k")).first()
    assert row.f == ["soup", "good"] and row.k == ["soup", "not", "good"]


def test_porter_stems():
    from reviewlens.functions.stemmer import porter_stem
    cases = {"studies": "studi", "walked": "walk", "caresses": "caress", "ponies": "poni", "relational": "relat",
             "generalizations": "gener", "hopping": "hop", "a": "a", "café": "café", "x1y": "x1y"}
    assert {w: porter_stem(w) for w in cases} == cases


def test_review_dates(spark):
    from reviewlens.functions.dates import parse_review_date
    got = one_col(spark, ["2024-01-02 03:04:05", "2024-01-02T03:04:05", "2024-01-02T03:04:05+02:00", "2024-01-02",
                          "yesterday", "", None, "2024-13-45 25:61:00", " 2024-01-02"], parse_review_date)
    assert [None if g is None else g.isoformat() for g in got] == [
        "2024-01-02T03:04:05", "2024-01-02T03:04:05", "2024-01-02T01:04:05", "2024-01-02T00:00:00",
        None, None, None, None, None]
