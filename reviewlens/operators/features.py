"""Text features: cleaning, tokenizing and lemmatizing a corpus, and the comparisons built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reviewlens.functions import text as X
from reviewlens.functions import tokens as K
from reviewlens.functions.stemmer import stem_word
from reviewlens.operators.dictionary import MAX_INLINE, InlineDictionary, look_up_tokens
from reviewlens.runtime import fresh_path


def lemmatize(df: DataFrame, tokens_col: str, out_col: str, word_forms: DataFrame, row_key: str | None = None,
              max_inline: int = MAX_INLINE) -> DataFrame:
    """One lemma per token, in order: the dictionary form of a known word, else the token unchanged.

    ``word_forms`` has columns ``word`` and ``lemma``. A dictionary of up to ``max_inline`` words is embedded
    in the plan; a larger one goes to every executor, and only a very large one is joined, which needs ``row_key``.
    """
    inline = InlineDictionary.load(word_forms, "word", "lemma", "string", max_inline)
    if inline is not None:
        lemmas = F.transform(F.col(tokens_col), lambda t: F.coalesce(inline.get(t), t))
        return df.withColumn(out_col, lemmas)
    known = look_up_tokens(df, tokens_col, "_lemmas", word_forms, "word", "lemma", "string", row_key)
    return known.withColumn(out_col, F.zip_with("_lemmas", tokens_col, lambda lemma, t: F.coalesce(lemma, t))).drop("_lemmas")


def text_features(df: DataFrame, word_forms: DataFrame, text_col: str = "text", row_key: str | None = None) -> DataFrame:
    """The first notebook's features: stripped length, emoji count of the raw text, the default cleaning,
    its length, space tokens of the cleaned text and their lemmas. Null text gives nulls throughout."""
    t = F.col(text_col)
    out = (df.withColumn("text_length", X.text_length(t).cast("int"))
             .withColumn("emoji_count", X.emoji_count(t))
             .withColumn("cleaned_text", X.clean_default(t)))
    out = (out.withColumn("cleaned_text_length", F.length("cleaned_text").cast("int"))
              .withColumn("word_tokens", K.tokenize_space(F.col("cleaned_text"))))
    return lemmatize(out, "word_tokens", "lemma_tokens", word_forms, row_key=row_key)


def length_features(df: DataFrame, text_col: str = "text", compat: bool = False) -> DataFrame:
    """The second notebook's features: stripped length and its bucket, the basic cleaning and its length."""
    t = F.col(text_col)
    out = df.withColumn("comment_length", X.text_length(t).cast("int"))
    out = out.withColumn("comment_length_bucket", X.length_bucket(F.col("comment_length")))
    out = out.withColumn("cleaned_text", X.clean_basic(t, compat=compat))
    return out.withColumn("cleaned_text_length", F.length("cleaned_text").cast("int"))


def changed_length(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Rows whose code-point length changed in the default cleaning (a same-length edit does not count)."""
    t = F.col(text_col)
    out = df.filter(t.isNotNull()).select(
        *[c for c in df.columns if c != text_col],
        F.length(t).cast("int").alias("raw_length"),
        F.length(X.clean_default(t)).cast("int").alias("cleaned_length"),
    )
    return out.filter(F.col("raw_length") != F.col("cleaned_length"))


def token_mismatch(df: DataFrame, a: str = "word_tokens", b: str = "lemma_tokens") -> DataFrame:
    """Rows whose two token lists differ as ordered lists, with the number of differing positions (a position
    present in only one list counts as differing)."""
    differ = ~F.col(a).eqNullSafe(F.col(b))
    changed = F.aggregate(
        F.zip_with(F.coalesce(F.col(a), F.array()), F.coalesce(F.col(b), F.array()),
                   lambda x, y: F.when(x.eqNullSafe(y), 0).otherwise(1)),
        F.lit(0), lambda acc, v: acc + v)
    return df.filter(differ).withColumn("changed", changed.cast("int"))


def stopword_impact(df: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """Token and vocabulary totals before and after stop-word removal, with and without the keep-list.

    The three token variants are exploded once and counted per (variant, token) with partial aggregation, so
    the shuffle carries distinct tokens per task; a second aggregate folds them into the single result row.
    """
    t = F.col(tokens_col)
    variants = df.filter(t.isNotNull()).select(F.explode(F.array(
        F.struct(F.lit("before").alias("v"), t.alias("t")),
        F.struct(F.lit("filtered").alias("v"), K.remove_stopwords(t).alias("t")),
        F.struct(F.lit("kept").alias("v"), K.remove_stopwords(t, keep=K.KEEP_WORDS).alias("t")),
    )).alias("x")).select(F.col("x.v").alias("v"), F.explode("x.t").alias("token"))
    per_token = variants.groupBy("v", "token").agg(F.count(F.lit(1)).alias("n"))
    names = ("before", "filtered", "kept")
    return per_token.agg(
        *[F.coalesce(F.sum(F.when(F.col("v") == v, F.col("n"))), F.lit(0)).cast("bigint").alias(f"tokens_{v}") for v in names],
        *[F.count_if(F.col("v") == v).cast("bigint").alias(f"vocab_{v}") for v in names],
    )


def stem_vs_lemma(df: DataFrame, word_forms: DataFrame, text_col: str = "text") -> DataFrame:
    """Distinct words whose Porter stem differs from their lemma, with their frequencies.

    Words are counted first (partial aggregation keeps the shuffle to distinct words per task), so the stemmer
    and the dictionary run once per distinct word rather than once per occurrence.
    """
    words = df.select(F.explode(K.tokenize_words(X.lowercase(F.col(text_col)))).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("frequency"))
    inline = InlineDictionary.load(word_forms, "word", "lemma", "string")
    if inline is not None:
        with_lemma = counts.withColumn("lemma", F.coalesce(inline.get(F.col("word")), F.col("word")))
    else:
        forms = word_forms.groupBy("word").agg(F.min("lemma").alias("lemma"))
        with_lemma = counts.join(forms, "word", "left").withColumn("lemma", F.coalesce("lemma", "word"))
    stems = with_lemma.withColumn("stem", stem_word(F.col("word")))
    return stems.filter(F.col("stem") != F.col("lemma")).select("word", "stem", "lemma", F.col("frequency").cast("bigint"))


def vocabulary(df: DataFrame, tokens_col: str, min_count: int = 5, max_size: int = 1000) -> DataFrame:
    """Corpus vocabulary: tokens with at least ``min_count`` occurrences ranked by frequency, cut at
    ``max_size``, with term and document frequencies and the share of occurrences left out of it.

    Occurrences and documents are counted in one aggregation, which every task begins before the shuffle. The ranking
    runs on at most ``max_size`` rows after a top-k.
    """
    counted = F.concat(
        F.transform(tokens_col, lambda t: F.struct(t.alias("token"), F.lit(1).alias("tf"), F.lit(0).alias("df"))),
        F.transform(F.array_distinct(tokens_col), lambda t: F.struct(t.alias("token"), F.lit(0).alias("tf"), F.lit(1).alias("df"))))
    path = fresh_path(df.sparkSession, "vocabulary")
    df.select(F.inline(counted)).groupBy("token").agg(
        F.sum("tf").cast("bigint").alias("tf"), F.sum("df").cast("bigint").alias("df")).write.parquet(path)
    stats = df.sparkSession.read.parquet(path)
    total = stats.agg(F.sum("tf")).first()[0] or 0
    vocab = stats.filter(F.col("tf") >= min_count).orderBy(F.desc("tf"), F.asc("token")).limit(max_size)
    everything = Window.partitionBy()
    ranked = vocab.select(
        "token", "tf", "df",
        F.row_number().over(Window.orderBy(F.desc("tf"), F.asc("token"))).cast("int").alias("rank"),
        F.sum("tf").over(everything).alias("_covered"),
    )
    share = F.lit(1.0) - F.col("_covered") / F.lit(float(total)) if total else F.lit(None).cast("double")
    return ranked.select("token", "rank", "tf", "df", share.cast("double").alias("oov_share"))


def frequent_tokens(df: DataFrame, tokens_col: str, k: int = 100, tracked: int = 1_000_000) -> DataFrame:
    """The ``k`` most frequent tokens and their approximate counts, without counting the whole vocabulary.

    Every task keeps a sketch of at most ``tracked`` tokens and only sketches are shuffled. Counts are exact while there
    are no more different tokens than that; beyond it they are off by at most about 4 in ``tracked`` of all occurrences,
    far below 1% of the count of any frequent word.
    """
    sketch = F.expr(f"approx_top_k(token, {int(k)}, {int(tracked)})").alias("top")
    return (df.select(F.explode(tokens_col).alias("token")).filter("token is not null").agg(sketch)
            .select(F.inline("top").alias("token", "approx_count")))
