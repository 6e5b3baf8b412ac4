"""Token (array) transforms. Each takes a text or token ``Column`` and returns ``array<string>``."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewlens.functions import patterns as P
from reviewlens.functions.text import _col, strip_text


def tokenize_space(c: Column | str) -> Column:
    """Strip, then split at every single space: two spaces give an empty token, tabs and line feeds inside
    do not split, and an empty text gives one empty token (the notebooks' word tokenizer)."""
    return F.split(strip_text(c), " ", -1)


def tokenize_punct(c: Column | str) -> Column:
    """Words keep their apostrophes; each run of punctuation is one token; white space is dropped."""
    return F.regexp_extract_all(_col(c), F.lit(P.TOKEN), 0)


def tokenize_single_punct(c: Column | str) -> Column:
    """Words keep their apostrophes; each punctuation character is its own token."""
    return F.regexp_extract_all(_col(c), F.lit(P.TOKEN_SINGLE), 0)


def tokenize_split_contractions(c: Column | str) -> Column:
    """Words split at apostrophes; runs of punctuation (apostrophes included) are one token."""
    return F.regexp_extract_all(_col(c), F.lit(P.TOKEN_SPLIT), 0)


def tokenize_words(c: Column | str) -> Column:
    """Runs of letters, numbers and '_' only."""
    return F.regexp_extract_all(_col(c), F.lit(P.WORD), 0)


def tokenize_chars(c: Column | str) -> Column:
    """One token per Unicode code point; a skin-toned emoji gives two."""
    return F.regexp_extract_all(_col(c), F.lit(P.CODE_POINT), 0)


def tokenize_treebank(c: Column | str) -> Column:
    """Penn Treebank tokens: contractions and punctuation split, decimals such as 3.88 kept whole, and double quotes
    written as opening (two backquotes) or closing (two apostrophes) ones.

    Only the last period of the input ends a sentence and is split off; run ``split_sentences`` first on long text.
    """
    quoted = F.regexp_replace(F.regexp_replace(_col(c), P.OPENING_QUOTE, "``"), '"', "''")
    return F.regexp_extract_all(quoted, F.lit(P.TREEBANK), 0)


def ngrams(tokens: Column | str, n: int) -> Column:
    """Runs of ``n`` adjacent tokens joined by one space; fewer than ``n`` tokens give ``[]``."""
    t = _col(tokens)
    size = F.size(t)
    grams = F.transform(F.sequence(F.lit(1), size - n + 1), lambda i: F.array_join(F.slice(t, i, n), " "))
    return F.when(t.isNull(), F.lit(None)).when(size < n, F.array().cast("array<string>")).otherwise(grams)


def merge_phrases(tokens: Column | str, phrases: Sequence[str], joiner: str = "_") -> Column:
    """Make one token of each listed multi-word expression, scanning left to right and taking the longest
    phrase that starts at each position. Tokens must not contain spaces (true of the tokenizers here)."""
    ordered = sorted({p.strip() for p in phrases if p.strip()}, key=lambda p: (-len(p.split()), p))
    alternatives = "|".join(re.escape(p).replace(r"\ ", " ") for p in ordered)
    pattern = rf"(?<=^| )(?:{alternatives}|[^ ]+)(?= |$)" if alternatives else r"[^ ]+"
    joined = F.array_join(_col(tokens), " ")
    items = F.regexp_extract_all(joined, F.lit(pattern), 0)
    return F.when(_col(tokens).isNull(), F.lit(None)).otherwise(F.transform(items, lambda x: F.replace(x, F.lit(" "), F.lit(joiner))))


# A compact English stop list for review text (articles, pronouns, auxiliaries, common prepositions).
STOP_WORDS = (
    "a an the and or but not no nor is are was were be been am i we you it they he she my our your their "
    "this that these those to of in on at for with as so too very here there do did does have had has"
).split()
# Negations and contrast kept by default, since they flip or qualify sentiment.
KEEP_WORDS = ("not", "no", "but")


def remove_stopwords(tokens: Column | str, words: Sequence[str] = STOP_WORDS, keep: Sequence[str] = ()) -> Column:
    """Drop tokens equal to a stop word, except those on the keep-list; order is kept."""
    drop = [w for w in words if w not in set(keep)]
    return F.filter(_col(tokens), lambda t: ~t.isin(drop))


def split_sentence_array(c: Column | str) -> Column:
    """Sentences of a text, in order: a sentence ends after a run of '.', '!', '?' or '。' followed by
    white space or the end, and at every line feed; pieces are stripped and empty ones dropped."""
    pieces = F.transform(F.split(_col(c), P.SENTENCE_BREAK, -1), lambda s: strip_text(s))
    return F.filter(pieces, lambda s: s != "")
