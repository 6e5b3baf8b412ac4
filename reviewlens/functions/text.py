"""Text column transforms. Each takes and returns a ``Column``; null in gives null out."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewlens.functions import patterns as P


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` only removes spaces)."""
    return F.regexp_replace(_col(c), P.EDGE_SPACE, "")


def text_length(c: Column | str, strip: bool = True) -> Column:
    """Length in code points, of the stripped text by default."""
    c = _col(c)
    return F.length(strip_text(c) if strip else c)


def length_bucket(n: Column | str, right_closed: bool = True) -> Column:
    """Bucket a length at 250, 500 and 1000, closed on the right as the second notebook does: 250 falls in
    ``0-249`` and 1000 in ``500-999``; 0 has no bucket. ``right_closed=False`` gives left-closed buckets."""
    n = _col(n)
    if right_closed:
        return (F.when(n.between(1, 250), "0-249").when(n.between(251, 500), "250-499")
                .when(n.between(501, 1000), "500-999").when(n > 1000, "1000+"))
    return (F.when(n.between(0, 249), "0-249").when(n.between(250, 499), "250-499")
            .when(n.between(500, 999), "500-999").when(n >= 1000, "1000+"))


def length_order(bucket: Column | str) -> Column:
    """Ordinal 1 to 4 of a length bucket label, null with the label."""
    b = _col(bucket)
    return (F.when(b == "0-249", 1).when(b == "250-499", 2).when(b == "500-999", 3)
            .when(b == "1000+", 4).cast("int"))


def lowercase(c: Column | str) -> Column:
    """Locale-independent full Unicode lower-casing ('İ' gives 'i' plus U+0307, final sigma kept)."""
    return F.lower(_col(c))


def drop_html_elements(c: Column | str) -> Column:
    """Delete paired elements on one line together with their content; unpaired tags stay."""
    return F.regexp_replace(_col(c), P.HTML_ELEMENT, "")


def flatten_newlines(c: Column | str) -> Column:
    """Each line feed becomes a space; carriage returns stay."""
    return F.translate(_col(c), "\n", " ")


def collapse_whitespace(c: Column | str, compat: bool = False) -> Column:
    """Runs of two or more white-space characters become one space.

    ``compat=True`` reproduces the first notebook's pattern, whose quantifier ``{2, }`` has a space in it and
    is therefore read as literal text, so only a white-space character followed by ``{2, }`` is replaced.
    """
    if compat:
        return F.regexp_replace(_col(c), rf"[{P.SPACE_CLASS}]\{{2, \}}", " ")
    return F.regexp_replace(_col(c), P.SPACE_RUN, " ")


def drop_emoji(c: Column | str) -> Column:
    """Delete whole emoji sequences: flags, keycaps, skin-toned and joined pictographs."""
    return F.regexp_replace(_col(c), P.EMOJI, "")


def emoji_count(c: Column | str) -> Column:
    """Number of emoji sequences in each text, counted per row."""
    return F.regexp_count(_col(c), F.lit(P.EMOJI)).cast("int")


def drop_symbol_ranges(c: Column | str) -> Column:
    """Delete the second notebook's fixed code-point ranges (which include CJK, kana and Hangul)."""
    return F.regexp_replace(_col(c), P.SYMBOL_RUN, "")


def drop_punctuation(c: Column | str) -> Column:
    """Keep only letters, numbers, '_', '+' and white space; no space is inserted."""
    return F.regexp_replace(_col(c), P.PUNCTUATION, "")


def drop_numbers(c: Column | str, whole_words: bool = False) -> Column:
    """Delete every run of decimal digits, or with ``whole_words`` only numbers standing alone."""
    return F.regexp_replace(_col(c), P.STANDALONE_NUMBER if whole_words else P.DIGIT_RUN, "")


def is_blank(c: Column | str) -> Column:
    """True for a non-empty text made only of white space."""
    return F.regexp_like(_col(c), F.lit(P.ONLY_SPACE))


def clean_basic(c: Column | str, compat: bool = False) -> Column:
    """Second notebook's cleaning: punctuation out, lower case, strip, then emoji out.

    ``compat=True`` uses the notebook's fixed code-point ranges in the last step, which also delete CJK.
    """
    base = strip_text(lowercase(drop_punctuation(c)))
    return drop_symbol_ranges(base) if compat else drop_emoji(base)


CLEANING_STEPS: dict[str, Callable[[Column], Column]] = {
    "strip": strip_text,
    "lowercase": lowercase,
    "drop_html": drop_html_elements,
    "flatten_newlines": flatten_newlines,
    "collapse_whitespace": collapse_whitespace,
    "drop_emoji": drop_emoji,
    "drop_symbols": drop_symbol_ranges,
    "drop_punctuation": drop_punctuation,
    "drop_numbers": drop_numbers,
}

DEFAULT_STEPS = ("strip", "lowercase", "drop_html", "flatten_newlines", "collapse_whitespace", "drop_emoji")


def clean_pipeline(c: Column | str, steps: Sequence[str] = DEFAULT_STEPS, compat: bool = False) -> Column:
    """Apply named cleaning steps in order, folded into one projection (Catalyst collapses the nesting).

    The default is the first notebook's order: strip, lower-case, paired HTML out, line feeds to spaces,
    white-space runs collapsed, emoji out. ``compat=True`` keeps that notebook's white-space pattern, which
    never collapses anything.
    """
    out = _col(c)
    for name in steps:
        if name == "collapse_whitespace":
            out = collapse_whitespace(out, compat=compat)
        else:
            out = CLEANING_STEPS[name](out)
    return out


def clean_default(c: Column | str) -> Column:
    return clean_pipeline(c)
