"""Jobs that clean, measure and tokenize every archived review text.

Each returns one row per stored review (``_id``) unless it says otherwise; null text gives null results.
The text work is narrow: it runs where the rows are read, with no shuffle, and the scan is spread over the
cluster first when it arrives in fewer splits than there are cores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions import text as X
from reviewlens.functions import tokens as K
from reviewlens.functions.stemmer import stem_tokens as porter_stems
from reviewlens.operators import features as FE
from reviewlens.operators import profiling as A
from reviewlens.runtime import fresh_path, spread
from reviewlens.sources.stores import replace_table
from reviewlens.sources.tables import read_table


def texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``_id`` and ``text`` of every stored review, spread for text work."""
    return spread(read_table(spark, data_dir, "raw_reviews").select("_id", "text"))


def _per_review(spark: SparkSession, data_dir: str, **cols: Column) -> DataFrame:
    return texts(spark, data_dir).select("_id", *[c.alias(name) for name, c in cols.items()])


def strip_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text without leading and trailing Unicode white space."""
    return _per_review(spark, data_dir, stripped=X.strip_text("text"))


def text_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code-point length of the stripped text."""
    return _per_review(spark, data_dir, text_length=X.text_length("text").cast("int"))


def length_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stripped length bucketed at 250, 500 and 1000, closed on the right, with the bucket's ordinal."""
    b = X.length_bucket(X.text_length("text"))
    return _per_review(spark, data_dir, length_bucket=b).withColumn("length_order", X.length_order("length_bucket"))


def lowercase_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locale-independent Unicode lower case."""
    return _per_review(spark, data_dir, lowered=X.lowercase("text"))


def drop_html_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paired HTML elements deleted together with their content."""
    return _per_review(spark, data_dir, no_html=X.drop_html_elements("text"))


def flatten_newlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line feeds turned into spaces."""
    return _per_review(spark, data_dir, flat=X.flatten_newlines("text"))


FLATTEN_NEWLINES_SQL = "SELECT _id, replace(text, chr(10), ' ') AS flat FROM raw_reviews"


def collapse_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of two or more white-space characters collapsed into one space."""
    return _per_review(spark, data_dir, collapsed=X.collapse_whitespace("text"))


def drop_emoji(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole emoji sequences deleted."""
    return _per_review(spark, data_dir, no_emoji=X.drop_emoji("text"))


def drop_symbol_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The second notebook's fixed code-point ranges deleted (CJK, kana and Hangul included)."""
    return _per_review(spark, data_dir, no_symbols=X.drop_symbol_ranges("text"))


def drop_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only letters, numbers, '_', '+' and white space kept."""
    return _per_review(spark, data_dir, no_punct=X.drop_punctuation("text"))


def emoji_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of emoji sequences in each text."""
    return _per_review(spark, data_dir, emoji_count=X.emoji_count("text"))


def clean_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The second notebook's basic cleaning."""
    return _per_review(spark, data_dir, cleaned=X.clean_basic("text"))


def clean_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first notebook's ordered cleaning steps."""
    return _per_review(spark, data_dir, cleaned=X.clean_default("text"))


def drop_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """All digit runs removed, and separately only standalone numbers removed."""
    return _per_review(spark, data_dir, no_digits=X.drop_numbers("text"),
                       no_numbers=X.drop_numbers("text", whole_words=True))


def tokenize_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """The notebooks' word tokenizer: strip, then split at single spaces."""
    return _per_review(spark, data_dir, tokens=K.tokenize_space("text"))


def tokenize_punct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words with apostrophes and runs of punctuation."""
    return _per_review(spark, data_dir, tokens=K.tokenize_punct("text"))


def tokenize_punct_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single punctuation marks, split contractions, and words only."""
    return _per_review(spark, data_dir, single_tokens=K.tokenize_single_punct("text"),
                       split_tokens=K.tokenize_split_contractions("text"), word_tokens=K.tokenize_words("text"))


def tokenize_treebank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Penn Treebank tokens of each sentence, concatenated in order.

    Sentences are split first because the Treebank rules split only a text's final period.
    """
    sentences = F.transform(K.split_sentence_array("text"), K.tokenize_treebank)
    return _per_review(spark, data_dir, tokens=F.flatten(sentences))


def split_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per sentence with its position; empty texts give no rows."""
    df = texts(spark, data_dir)
    return df.select("_id", F.posexplode(K.split_sentence_array("text")).alias("position", "sentence")).select(
        "_id", F.col("position").cast("int"), "sentence")


def cleaned_tokens(col: str = "text") -> Column:
    """Punctuation-aware tokens of the default-cleaned text: the input of the sentiment and vocabulary jobs."""
    return K.tokenize_punct(X.clean_default(col))


def lemmatize_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Space tokens of the cleaned text and their dictionary forms, unknown words kept."""
    forms = read_table(spark, data_dir, "word_forms")
    df = _per_review(spark, data_dir, tokens=K.tokenize_space(X.clean_default("text")))
    return FE.lemmatize(df, "tokens", "lemmas", forms, row_key="_id")


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned tokens without stop words, and without stop words except the keep-list."""
    df = _per_review(spark, data_dir, tokens=cleaned_tokens())
    return df.select("_id", K.remove_stopwords("tokens").alias("filtered"),
                     K.remove_stopwords("tokens", keep=K.KEEP_WORDS).alias("kept"))


def stem_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased words and their Porter stems."""
    df = _per_review(spark, data_dir, words=K.tokenize_words(X.lowercase("text")))
    return df.select("_id", "words", porter_stems("words").alias("stems"))


def tokenize_chars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One token per code point."""
    return _per_review(spark, data_dir, chars=K.tokenize_chars("text"))


def token_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bigrams and trigrams of the cleaned tokens."""
    df = _per_review(spark, data_dir, tokens=cleaned_tokens())
    return df.select("_id", K.ngrams("tokens", 2).alias("bigrams"), K.ngrams("tokens", 3).alias("trigrams"))


# Multi-word expressions worth keeping as one token in review text.
REVIEW_PHRASES = ("five stars", "never again", "come back", "in town", "can't wait", "come back for the")


def merge_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned tokens with each listed multi-word expression merged into one token."""
    df = _per_review(spark, data_dir, tokens=cleaned_tokens())
    return df.select("_id", K.merge_phrases("tokens", REVIEW_PHRASES).alias("merged"))


def text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    forms = read_table(spark, data_dir, "word_forms")
    return FE.text_features(texts(spark, data_dir), forms, row_key="_id").drop("text")


def build_text_features(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Clean, tokenize and lemmatize every review into the features table, written to ``output`` (a fresh
    folder under the checkpoint root by default), and return the written table."""
    target = output or fresh_path(spark, "text_features")
    replace_table(text_features(spark, data_dir), target)
    return spark.read.parquet(target)


def build_length_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stripped length, its bucket, and the basic cleaned text with its length."""
    return FE.length_features(texts(spark, data_dir)).drop("text")


def filter_changed_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews whose length changed in the default cleaning."""
    return FE.changed_length(texts(spark, data_dir))


def filter_token_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews whose lemma tokens differ from their word tokens, with the number of differing positions."""
    feats = text_features(spark, data_dir).select("_id", "word_tokens", "lemma_tokens")
    return FE.token_mismatch(feats)


def token_count_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, minimum and maximum number of word and lemma tokens per review."""
    return A.token_count_stats(text_features(spark, data_dir))


def stopword_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token and vocabulary totals before and after stop-word removal."""
    return FE.stopword_impact(_per_review(spark, data_dir, tokens=cleaned_tokens()), "tokens")


def stem_vs_lemma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words whose stem differs from their lemma, with their frequencies."""
    forms = read_table(spark, data_dir, "word_forms")
    return FE.stem_vs_lemma(texts(spark, data_dir), forms)


def vocabulary_stats(spark: SparkSession, data_dir: str, min_count: int = 5, max_size: int = 1000) -> DataFrame:
    """The corpus vocabulary with term and document frequencies and the out-of-vocabulary share."""
    df = _per_review(spark, data_dir, tokens=cleaned_tokens())
    return FE.vocabulary(df, "tokens", min_count, max_size)


def approx_top_terms(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent cleaned tokens with their approximate counts."""
    return FE.frequent_tokens(_per_review(spark, data_dir, tokens=cleaned_tokens()), "tokens", k)
