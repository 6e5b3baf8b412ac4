"""Rule-based sentiment baseline scored from a lexicon, in the style of VADER (Hutto and Gilbert, 2014).

For each token of the cleaned text, a lexicon valence from -4 to 4 is added, with its sign flipped when one
of the three tokens before it is a negator (``not``, ``no``, ``never`` or a word ending in ``n't``). With
``s`` the integer sum, the score is ``s / sqrt(s*s + 15)``; the label is positive at 0.05 or above,
negative at -0.05 or below, else neutral. Null text or an empty cleaned text gives a null score and label.

The sum is one left fold over the token array that carries the last three negator flags, so each review is
scored in a single pass inside generated code, with the lexicon as a literal map.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.text import clean_default
from reviewlens.functions.tokens import tokenize_punct
from reviewlens.operators.dictionary import MAX_INLINE, MAX_SHIPPED_BYTES, InlineDictionary, look_up_tokens

NEGATORS = ("not", "no", "never")
NORMALIZER = 15
POSITIVE_AT = 0.05
NEGATIVE_AT = -0.05


def is_negator(token: Column) -> Column:
    return token.isin(*NEGATORS) | token.endswith("n't")


def valence_score(tokens: Column, lexicon: InlineDictionary) -> Column:
    """Score of a token array: the negation-aware sum of its lexicon valences, normalized where the fold ends.

    The normalization names the sum three times; outside the fold, each of them would repeat the fold.
    """
    start = F.struct(F.lit(0).cast("bigint").alias("s"), F.lit(False).alias("n1"),
                     F.lit(False).alias("n2"), F.lit(False).alias("n3"))

    def step(acc: Column, tok: Column) -> Column:
        v = F.coalesce(lexicon.get(tok), F.lit(0)).cast("bigint")
        flipped = F.when(acc["n1"] | acc["n2"] | acc["n3"], -v).otherwise(v)
        return F.struct((acc["s"] + flipped).alias("s"), is_negator(tok).alias("n1"),
                        acc["n1"].alias("n2"), acc["n2"].alias("n3"))

    return F.aggregate(tokens, start, step, lambda acc: score_from_sum(acc["s"]))


def score_from_sum(s: Column) -> Column:
    return (s / F.sqrt(s * s + F.lit(NORMALIZER))).cast("double")


def label_from_score(score: Column) -> Column:
    return (F.when(score >= POSITIVE_AT, "positive").when(score <= NEGATIVE_AT, "negative")
            .when(score.isNotNull(), "neutral"))


def _negation_signs(tokens: Column) -> Column:
    """+1/-1 per token: -1 when one of the three tokens before it is a negator."""
    flags = F.transform(tokens, is_negator)
    return F.transform(tokens, lambda _t, i: F.when(
        F.exists(F.slice(flags, F.greatest(i - 2, F.lit(1)), F.least(i, F.lit(3))), lambda f: f), -1).otherwise(1))


def lexicon_sentiment(
    df: DataFrame,
    text_col: str = "text",
    lexicon: DataFrame | None = None,
    score_col: str = "sentiment_score",
    label_col: str = "sentiment_label",
    row_key: str | None = None,
    max_inline: int = MAX_INLINE,
    max_bytes: int = MAX_SHIPPED_BYTES,
) -> DataFrame:
    """Add the lexicon score and label of ``text_col`` to every row, of a table or a stream.

    ``lexicon`` has columns ``term`` and ``valence``. Up to ``max_inline`` terms it is embedded in the plan; a larger
    one goes to every executor once. Only a lexicon of over ``max_bytes`` is joined, which needs a ``row_key``
    identifying rows. The results are the same.
    """
    if lexicon is None:
        raise ValueError("a lexicon DataFrame with term and valence is required")
    cleaned = "_lex_cleaned"
    tokens = "_lex_tokens"
    out = (df.withColumn(cleaned, clean_default(F.col(text_col)))
             .withColumn(tokens, F.when(F.col(cleaned) != "", tokenize_punct(F.col(cleaned)))))
    inline = InlineDictionary.load(lexicon, "term", "valence", "int", max_inline)
    if inline is not None:
        out = out.withColumn(score_col, valence_score(F.col(tokens), inline))
    else:
        vals = "_lex_vals"
        out = look_up_tokens(out, tokens, vals, lexicon, "term", "valence", "int", row_key, max_bytes)
        signed = F.zip_with(F.col(vals), _negation_signs(F.col(tokens)),
                            lambda v, s: F.coalesce(v, F.lit(0)).cast("bigint") * s)
        total = F.aggregate(signed, F.lit(0).cast("bigint"), lambda a, x: a + x)
        out = out.withColumn(score_col, F.when(F.col(tokens).isNotNull(), score_from_sum(total))).drop(vals)
    return out.withColumn(label_col, label_from_score(F.col(score_col))).drop(cleaned, tokens)
