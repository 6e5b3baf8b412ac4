"""Corpus profiles: the tables behind the notebooks' shape reports, summaries and plots."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reviewlens.functions.text import emoji_count, is_blank, text_length


#: Values that one task puts in order for a quartile.
ORDERED_ROWS = 1_000_000
#: Inverse of the share of rows by which an approximate percentile may miss its place.
ACCURACY = 10_000


def table_shape(df: DataFrame) -> DataFrame:
    """Row count, column count and column names (in table order)."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        "rows",
        F.lit(len(df.columns)).cast("int").alias("columns"),
        F.array(*[F.lit(c) for c in df.columns]).alias("column_names"),
    )


class Place(NamedTuple):
    """A place in the order of a column's values, and what is known of the value there."""
    column: str
    place: int  # from 0
    low: float | None = None  # the value is above this one
    high: float | None = None  # and below this one
    before: int = 0  # values up to ``low``
    rows: int = 0  # values between the two

    def held(self) -> Column:
        """The column's value where it may be the one, else null."""
        x = F.col(self.column).cast("double")
        inside = x.isNotNull()
        inside = inside if self.low is None else inside & (x > self.low)
        return F.when(inside if self.high is None else inside & (x < self.high), x)


def _narrow(df: DataFrame, wanted: list[Place], known: dict[tuple[str, int], float]) -> list[Place]:
    """Find each value, or leave under a thousandth of the rows it may be in, with two aggregations over all of them.

    Approximate percentiles a little below and above the place become the new bounds, so their distance follows the
    number of values and not their size: an outlier changes nothing. A value that many rows share is found at once.
    """
    shares = [(w.place - w.before + 0.5) / w.rows for w in wanted]
    margin = 2 / ACCURACY
    bounds = df.agg(*[F.percentile_approx(w.held(), [max(0.0, at - margin), min(1.0, at + margin)], ACCURACY).alias(str(i))
                      for i, (w, at) in enumerate(zip(wanted, shares))]).first()
    x = [F.col(w.column).cast("double") for w in wanted]
    counts = df.agg(*[F.struct(*[F.count_if(test).alias(name) for name, test in (
        ("below_low", c < low), ("upto_low", c <= low), ("below_high", c < high), ("upto_high", c <= high))]).alias(str(i))
        for i, (c, (low, high)) in enumerate(zip(x, bounds))]).first()
    left = []
    for w, (low, high), n in zip(wanted, bounds, counts):
        if n.below_low <= w.place < n.upto_low:
            known[w.column, w.place] = low
        elif n.below_high <= w.place < n.upto_high:
            known[w.column, w.place] = high
        else:
            left.append(w._replace(low=low, high=high, before=n.upto_low, rows=n.below_high - n.upto_low))
    return left


def values_at(df: DataFrame, places: dict[str, set[int]], counts: dict[str, int], ordered_rows: int = ORDERED_ROWS) -> dict[tuple[str, int], float]:
    """The exact values at some places (from 0) in the order of each column, which has ``counts`` non-null values.

    No column is sorted: what may be the value is narrowed down until at most ``ordered_rows`` rows are left, and these
    are put in order.
    """
    known: dict[tuple[str, int], float] = {}
    wanted = [Place(c, place, rows=counts[c]) for c, some in places.items() for place in sorted(some)]
    while wide := [w for w in wanted if w.rows > ordered_rows]:
        wanted = [w for w in wanted if w.rows <= ordered_rows] + _narrow(df, wide, known)
    if wanted:
        held = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(w.place - w.before).alias("place"), w.held().alias("x")) for i, w in enumerate(wanted)])
        counted = df.select(F.inline(F.filter(held, lambda s: s["x"].isNotNull()))).groupBy("i", "place", "x").agg(F.count("*").alias("n"))
        upto = F.sum("n").over(Window.partitionBy("i").orderBy("x"))
        for r in counted.withColumn("upto", upto).filter("place < upto and place >= upto - n").select("i", "x").collect():
            known[wanted[r.i].column, wanted[r.i].place] = r.x
    return known


def describe_numeric(df: DataFrame, cols: Sequence[str], ordered_rows: int = ORDERED_ROWS) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per numeric column.

    Quartiles are exact; :func:`values_at` finds them without sorting a column, since a near-unique one has as many
    values as rows. Each step brings back one row, however long the table is.
    """
    stats = df.agg(*[F.struct(F.count(x).alias("count"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("stddev"),
                              F.min(x).alias("min"), F.max(x).alias("max")).alias(c)
                     for c in cols for x in [F.col(c).cast("double")]]).first().asDict()
    counts = {c: s["count"] for c, s in stats.items()}
    quartiles = {c: [q * (n - 1) for q in (0.25, 0.5, 0.75)] if n else [] for c, n in counts.items()}
    known = values_at(df, {c: {f(q) for q in some for f in (math.floor, math.ceil)} for c, some in quartiles.items()}, counts, ordered_rows)

    def between(c: str, place: float) -> float:
        low, high, part = known[c, math.floor(place)], known[c, math.ceil(place)], place % 1
        return low if low == high else low * (1 - part) + high * part

    rows = [(c, s["count"], s["mean"], s["stddev"], s["min"], *([between(c, q) for q in quartiles[c]] or [None] * 3), s["max"])
            for c, s in stats.items()]
    return df.sparkSession.createDataFrame(rows, "column_name string, count long, mean double, stddev double, min double, "
                                                 "p25 double, p50 double, p75 double, max double")


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Frequency of each non-null value, with its rank by count descending then value ascending."""
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("count"))
    # The ranking window sees one row per distinct value, which is small next to the table.
    rank = F.row_number().over(Window.orderBy(F.desc("count"), F.asc(col)))
    return counts.withColumn("rank", rank.cast("int"))


def length_histogram(df: DataFrame, length_col: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of a length column between its minimum and maximum, every bin reported, the
    maximum placed in the last bin; when all lengths are equal they all fall in bin 1.

    The two bounds are computed first (one small aggregate) and then used as constants in the binning pass.
    """
    lengths = df.select(F.col(length_col).cast("bigint").alias("n")).filter("n is not null")
    lo, hi = lengths.agg(F.min("n"), F.max("n")).first()
    spark = df.sparkSession
    if lo is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, reviews bigint")
    width = (hi - lo) / bins
    b = F.lit(1) if hi == lo else F.least(F.expr(f"(n - {lo}) * {bins} div {hi - lo}") + 1, F.lit(bins))
    counts = lengths.groupBy(b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("reviews"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (grid.join(F.broadcast(counts), "bin", "left")
            .select("bin",
                    (F.lit(float(lo)) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
                    (F.lit(float(lo)) + F.col("bin") * F.lit(width)).alias("upper"),
                    F.coalesce("reviews", F.lit(0)).cast("bigint").alias("reviews")))


def count_by(df: DataFrame, key: str | Sequence[str], name: str = "reviews") -> DataFrame:
    """Rows per distinct key, null keys as their own group."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def length_by_stars(df: DataFrame, text_col: str = "text", stars_col: str = "stars") -> DataFrame:
    """Per rating: rows, and over rows with text the min, median, mean and max stripped length."""
    n = text_length(F.col(text_col))
    return df.select(stars_col, n.alias("_n")).groupBy(stars_col).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.min("_n").cast("int").alias("min_length"),
        F.median("_n").cast("double").alias("median_length"),
        F.avg("_n").alias("avg_length"),
        F.max("_n").cast("int").alias("max_length"),
    )


def emoji_count_distribution(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Rows per emoji count, counted per row; null texts left out."""
    return (df.filter(F.col(text_col).isNotNull())
            .groupBy(emoji_count(F.col(text_col)).alias("emoji_count"))
            .agg(F.count(F.lit(1)).alias("reviews")))


def missing_text_audit(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Rows, and rows whose text is null, empty, or only white space."""
    t = F.col(text_col)
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(t.isNull()).alias("null_text"),
        F.count_if(t == "").alias("empty_text"),
        F.count_if((t != "") & is_blank(t)).alias("blank_text"),
    )


def token_count_stats(df: DataFrame, words: str = "word_tokens", lemmas: str = "lemma_tokens") -> DataFrame:
    """Mean, min and max number of word tokens and lemma tokens per row with tokens."""
    rows = df.filter(F.col(words).isNotNull()).select(F.size(words).alias("w"), F.size(lemmas).alias("l"))
    return rows.agg(
        F.avg("w").alias("avg_words"), F.min("w").cast("int").alias("min_words"), F.max("w").cast("int").alias("max_words"),
        F.avg("l").alias("avg_lemmas"), F.min("l").cast("int").alias("min_lemmas"), F.max("l").cast("int").alias("max_lemmas"),
    )


def approx_length_quantiles(df: DataFrame, length_col: str, qs: Sequence[float] = (0.1, 0.5, 0.9, 0.99),
                            accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of a length column from one pass of mergeable sketches (rank error 1/accuracy)."""
    pct = df.agg(F.percentile_approx(F.col(length_col), list(qs), accuracy).alias("p"))
    return pct.select(F.inline(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"),
                                            F.col("p").cast("array<int>").alias("approx_length"))))


def approx_distinct(df: DataFrame, cols: dict[str, str], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct non-null values, one output column per input column."""
    return df.agg(*[F.approx_count_distinct(src, rsd).alias(out) for out, src in cols.items()])
