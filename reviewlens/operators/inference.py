"""User text functions, fill-mask from corpus statistics, and part-of-speech tags from a word dictionary."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from reviewlens.functions import patterns as P
from reviewlens.functions import tokens as K
from reviewlens.runtime import fresh_path


def apply_text_function(df: DataFrame, text_col: str, fn: Callable[[str], object], return_type: str | T.DataType = "string",
                        out_col: str = "result") -> DataFrame:
    """Apply a user's own Python function to a text column, null-safe, one Arrow batch at a time."""
    dtype = T._parse_datatype_string(return_type) if isinstance(return_type, str) else return_type

    @F.pandas_udf(dtype)
    def apply(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: None if t is None else fn(t))

    return df.withColumn(out_col, apply(F.col(text_col)))


# ---- fill-mask from corpus neighbour counts ----------------------------------------------------------------

MASK = "[mask]"


def probe_tokens(text: Column) -> Column:
    """Lower-cased punctuation-aware tokens of a probe, with every ``[MASK]`` kept as one token."""
    marked = F.regexp_replace(F.lower(text), r"\[mask\]", " \u0001 ")
    return F.transform(K.tokenize_punct(marked), lambda t: F.when(t == "\u0001", F.lit(MASK)).otherwise(t))


def mask_slots(probes: DataFrame, id_col: str = "probe_id", text_col: str = "text") -> DataFrame:
    """One row per ``[MASK]`` slot: probe id, slot number (0-based), and the nearest non-mask tokens left and
    right of it (null at the edges)."""
    toks = probes.select(id_col, probe_tokens(F.col(text_col)).alias("t"))
    pos = toks.select(id_col, "t", F.posexplode("t").alias("p", "tok")).filter(F.col("tok") == MASK)
    left = F.try_element_at(F.filter(F.slice("t", F.lit(1), F.col("p")), lambda x: x != MASK), F.lit(-1))
    right_part = F.slice("t", F.col("p") + 2, F.greatest(F.size("t") - F.col("p") - 1, F.lit(1)))
    right = F.try_element_at(F.filter(right_part, lambda x: x != MASK), F.lit(1))
    slot = F.row_number().over(Window.partitionBy(id_col).orderBy("p")) - 1
    return pos.select(id_col, slot.cast("int").alias("mask_index"),
                      F.when(F.col("p") > 0, left).alias("left"),
                      F.when(F.col("p") + 1 < F.size("t"), right).alias("right"))


def best_words(contexts: DataFrame, near: DataFrame, k: int, path: str) -> DataFrame:
    """The ``k`` best words of each context (left, right), with their count ``n`` and the ``total`` of all words.

    ``near`` has for each word and side the tokens beside it and how often (side, word, token, n). A context's score is
    the sum over its two words. Their lists are read from the most frequent token on, and only as far as a token further
    down could still get among the best: the sum of both lists' last counts bounds it. So a context beside a word with
    millions of neighbours meets few of them. An empty word has no list. Each step is written below ``path``.
    """
    spark = near.sparkSession
    down = Window.partitionBy("side", "word").orderBy(F.desc("n"), "token")
    near.withColumn("place", F.row_number().over(down)).write.parquet(f"{path}/lists")
    contexts.write.parquet(f"{path}/open=0")
    lists, step, depth = spark.read.parquet(f"{path}/lists"), 0, 4 * k
    sums = near.groupBy("side", "word").agg(F.sum("n").alias("sum"))
    both = (("left", "a"), ("right", "b"))

    def beside(side: str, *columns: Column | str) -> DataFrame:
        return lists.filter(F.col("side") == side).select(F.col("word").alias(side), *columns)

    while True:
        waiting = spark.read.parquet(f"{path}/open={step}")
        met = [waiting.join(beside(side, "token", "place").filter(F.col("place") <= depth), side).select("left", "right", "token")
               for side, _ in both]
        scored, bound = met[0].union(met[1]).distinct(), waiting
        for side, name in both:
            scored = scored.join(beside(side, "token", F.col("n").alias(name)), [side, "token"], "left")
            bound = bound.join(beside(side, F.col("n").alias(name), "place").filter(F.col("place") == depth).drop("place"), side, "left")
        both_counts = F.coalesce("a", F.lit(0)) + F.coalesce("b", F.lit(0))
        order = Window.partitionBy("left", "right").orderBy(F.desc("n"), "token")
        best = (scored.select("left", "right", "token", both_counts.alias("n"))
                .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).drop("rank"))
        least = best.groupBy("left", "right").agg(F.when(F.count("*") == k, F.min("n")).alias("least"))
        # No token further down can pass a least count above the bound; a bound of 0 means that both lists are over.
        done = (F.col("bound") == 0) | F.coalesce(F.col("least") > F.col("bound"), F.lit(False))
        (bound.select("left", "right", both_counts.alias("bound")).join(least, ["left", "right"], "left")
         .select("left", "right", done.alias("done")).write.parquet(f"{path}/seen={step}"))
        seen = spark.read.parquet(f"{path}/seen={step}")
        found = best.join(seen.filter("done"), ["left", "right"], "left_semi")
        for side, name in both:
            found = found.join(sums.filter(F.col("side") == side).select(F.col("word").alias(side), F.col("sum").alias(name)), side, "left")
        found.select("left", "right", "token", "n", both_counts.alias("total")).write.parquet(f"{path}/best/step={step}")
        rest = seen.filter("not done").drop("done")
        if rest.isEmpty():
            return spark.read.parquet(f"{path}/best").drop("step")
        step, depth = step + 1, 8 * depth
        rest.write.parquet(f"{path}/open={step}")


def fill_mask(probes: DataFrame, corpus_tokens: DataFrame, k: int = 5, id_col: str = "probe_id",
              text_col: str = "text", tokens_col: str = "tokens") -> DataFrame:
    """Rank candidate words for each ``[MASK]`` slot from corpus neighbour counts.

    A candidate scores the number of times it follows the slot's left neighbour plus the number of times it
    precedes its right neighbour in the corpus; a slot with no neighbours ranks words by frequency. Scores are
    normalized within the slot and the top ``k`` kept. Only word tokens are candidates.

    Slots are first reduced to their distinct contexts and word pairs to those beside a context's word. A context is
    ranked once, however many slots share it, by :func:`best_words`, and only its ``k`` best words are joined back.
    """
    path = fresh_path(probes.sparkSession, "fill_mask")
    mask_slots(probes, id_col, text_col).write.parquet(f"{path}/slots")
    slots = probes.sparkSession.read.parquet(f"{path}/slots")
    edge = lambda side: F.coalesce(side, F.lit(""))
    contexts = slots.select(edge("left").alias("left"), edge("right").alias("right")).distinct()
    words = corpus_tokens.select(F.filter(F.col(tokens_col), lambda t: t.rlike(r"^[\p{L}\p{N}_']+$")).alias("t"))
    # Each word with the one before and after it; an edge of the text is an empty neighbour.
    pairs = words.select(F.explode(F.arrays_zip(F.concat(F.array(F.lit("")), "t").alias("w1"),
                                                F.concat("t", F.array(F.lit(""))).alias("w2"))).alias("z")).select("z.*")
    beside = contexts.select(F.explode(F.array(
        F.struct(F.lit("left").alias("side"), F.col("left").alias("word")),
        F.struct(F.lit("right").alias("side"), F.col("right").alias("word")))).alias("c")).select("c.*").filter("word <> ''").distinct()
    sides = F.explode(F.array(
        F.struct(F.lit("left").alias("side"), F.col("w1").alias("word"), F.col("w2").alias("token")),
        F.struct(F.lit("right").alias("side"), F.col("w2").alias("word"), F.col("w1").alias("token"))))
    (pairs.groupBy("w1", "w2").agg(F.count("*").alias("n")).select(sides.alias("p"), "n").select("p.*", "n")
     .filter("token <> ''").join(beside, ["side", "word"]).write.parquet(f"{path}/pairs"))
    near = probes.sparkSession.read.parquet(f"{path}/pairs")
    best = best_words(contexts.filter("left <> '' or right <> ''"), near, k, path)
    frequent = (words.select(F.explode("t").alias("token")).groupBy("token").agg(F.count("*").alias("n"))
                .orderBy(F.desc("n"), "token").limit(k).withColumn("bare", F.lit(True)))
    bare = (contexts.filter("left = '' and right = ''").withColumn("bare", F.lit(True))
            .join(F.broadcast(frequent), "bare").drop("bare").withColumn("total", F.sum("n").over(Window.partitionBy())))  # k rows
    rank = F.row_number().over(Window.partitionBy("left", "right").orderBy(F.desc("n"), "token"))
    ranked = best.unionByName(bare).select(F.col("left").alias("_l"), F.col("right").alias("_r"), rank.alias("rank"), "token",
                                           (F.col("n") / F.col("total")).alias("score"))
    return slots.join(ranked, (edge("left") == F.col("_l")) & (edge("right") == F.col("_r"))).select(
        id_col, "mask_index", F.col("rank").cast("int"), "token", "score")


# ---- part-of-speech tags from the word-form dictionary -----------------------------------------------------

def tag_tokens(probes: DataFrame, word_forms: DataFrame, id_col: str = "probe_id", text_col: str = "text") -> DataFrame:
    """A universal part-of-speech tag for every token: the dictionary's tag for a known word, else a rule on
    its shape (punctuation, number, -ly adverb, -ing/-ed verb, capitalized proper noun, otherwise noun),
    with ``score`` 1.0 for dictionary tags and 0.5 for rules. ``[MASK]`` slots are tagged ``X``."""
    tags = word_forms.groupBy(F.col("word").alias("_word")).agg(F.min("tag").alias("_tag"))
    pattern = r"(?i)\[mask\]|" + P.TOKEN_CLITIC  # contractions are split, as the dictionary lists n't and 's
    tokens = F.transform(F.regexp_extract_all(F.col(text_col), F.lit(pattern), 0),
                         lambda t: F.when(F.lower(t) == MASK, F.lit("[MASK]")).otherwise(t))
    toks = probes.select(id_col, F.posexplode(tokens).alias("position", "token"))
    lower, known = F.lower("token"), F.col("_tag")
    toks = toks.join(tags, lower == F.col("_word"), "left")
    rule = (F.when(F.col("token").rlike(r"^[^\p{L}\p{N}]+$"), "PUNCT")
            .when(F.col("token").rlike(r"^\p{N}+$"), "NUM")
            .when(lower.endswith("ly"), "ADV")
            .when(lower.endswith("ing") | lower.endswith("ed"), "VERB")
            .when((F.col("position") > 0) & F.col("token").rlike(r"^\p{Lu}"), "PROPN")
            .otherwise("NOUN"))
    is_mask = F.col("token") == "[MASK]"
    return toks.select(id_col, F.col("position").cast("int"), "token",
                       F.when(is_mask, "X").otherwise(F.coalesce(known, rule)).alias("tag"),
                       F.when(is_mask, None).when(known.isNotNull(), 1.0).otherwise(0.5).alias("score"))
