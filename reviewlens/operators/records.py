"""Record-level operators: message encoding and decoding, time stamps, projections, labels, deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import json as J
from reviewlens.functions.text import strip_text

REVIEW_COLUMNS = tuple(name for name, _ in J.REVIEW_FIELDS)
ANALYSIS_COLUMNS = ("_id", "review_id", "business_id", "stars", "text", "date")
MESSAGE_META = ("partition", "offset", "timestamp")


def encode_messages(df: DataFrame, key_col: str = "review_id", keep: Sequence[str] = ()) -> DataFrame:
    """Rows to keyed messages: the UTF-8 review id as key and a JSON object of the nine review fields as
    value, every field present, nulls as JSON null and numbers as JSON numbers."""
    return df.select(
        *keep,
        F.col(key_col).cast("binary").alias("key"),
        J.encode_review_value().alias("value"),
    )


def decode_typed(df: DataFrame, keep: Sequence[str] = MESSAGE_META, value_col: str = "value") -> DataFrame:
    """Parse each message value with the fixed nine-field review schema and flatten it.

    A mistyped field is null on its own; a payload that is not exactly one JSON object in valid UTF-8 gives
    nine nulls. ``keep`` retains message columns such as partition, offset and message time.
    """
    objects = parse_objects(df, value_col, keep)
    fields = F.struct(*[J.typed_field(F.col("_obj"), n, t).alias(n) for n, t in J.REVIEW_FIELDS])
    # The decoded fields come out of a one-row generator: filters on them then run on the decoded values
    # instead of being pushed below the parse, which would parse every payload again inside the filter.
    return objects.select(*keep, F.inline(F.array(fields)))


def parse_objects(df: DataFrame, value_col: str = "value", keep: Sequence[str] = (), text_col: str | None = None) -> DataFrame:
    """Stage the payload parse: ``_text`` (valid UTF-8 text or null), ``_obj`` (the JSON object or null).

    Each step is its own projection so the payload is decoded and parsed once per row, however many fields
    are read from it afterwards.
    """
    text = F.col(text_col) if text_col else J.utf8_text(F.col(value_col))
    staged = df.select(*keep, text.alias("_text"))
    staged = staged.select(*keep, "_text", J.wrap_payload(F.col("_text")).alias("_wrapped"))
    return staged.select(*keep, "_text", J.object_of_wrapped(F.col("_wrapped"), F.col("_text")).alias("_obj"))


_TYPE_NAMES = (
    ("STRING", "string"), ("BIGINT", "number"), ("DECIMAL", "number"), ("DOUBLE", "number"),
    ("FLOAT", "number"), ("INT", "number"), ("BOOLEAN", "boolean"), ("VOID", "null"), ("OBJECT", "object"),
    ("ARRAY", "array"),
)


def json_type_name(variant: Column) -> Column:
    """JSON type of a variant value: string, number, boolean, null, object or array."""
    kind = F.schema_of_variant(variant)
    out = None
    for prefix, name in _TYPE_NAMES:
        cond = kind.startswith(prefix)
        out = F.when(cond, name) if out is None else out.when(cond, name)
    return out


def decode_schemaless(df: DataFrame, keep: Sequence[str] = ("partition", "offset"), value_col: str = "value") -> DataFrame:
    """One row per top-level field of each message that is one JSON object, whatever the field's name or
    type: ``field``, ``value_type`` and ``string_value`` (for strings). Other messages give no rows."""
    objects = parse_objects(df, value_col, keep)
    fields = F.try_variant_get("_obj", "$", "map<string,variant>")
    exploded = objects.select(*keep, F.explode(fields).alias("field", "_v"))
    return exploded.select(
        *keep,
        "field",
        json_type_name(F.col("_v")).alias("value_type"),
        F.when(F.schema_of_variant("_v") == "STRING", F.try_variant_get("_v", "$", "string")).alias("string_value"),
    )


def tag_bad_messages(df: DataFrame, value_col: str = "value", require_review_id: bool = True) -> DataFrame:
    """Add ``reason``: why a message payload cannot be used, or null for a good one. It is ``null_value``,
    ``bad_encoding``, ``not_object`` or (optionally) ``no_review_id``. Each payload is parsed once."""
    reason = (F.when(F.col(value_col).isNull(), "null_value").when(F.col("_text").isNull(), "bad_encoding")
              .when(F.col("_obj").isNull(), "not_object"))
    if require_review_id:
        reason = reason.when(F.coalesce(J.field_type(F.col("_obj"), "review_id"), F.lit("")) != "STRING", "no_review_id")
    staged = parse_objects(df, value_col, df.columns)
    # Out of a one-row generator, so that a filter on the reason does not parse payloads again.
    return staged.select(*df.columns, F.inline(F.array(F.struct(reason.alias("reason")))))


def split_bad_messages(df: DataFrame, value_col: str = "value", require_review_id: bool = True) -> tuple[DataFrame, DataFrame]:
    """Route unusable messages aside with a reason instead of stopping the stream: returns (good, bad)."""
    tagged = tag_bad_messages(df, value_col, require_review_id)
    return tagged.filter(F.col("reason").isNull()).drop("reason"), tagged.filter(F.col("reason").isNotNull())


def stamp_ingest_time(df: DataFrame, col: str = "timestamp", clock: Column | None = None) -> DataFrame:
    """Arrival time in epoch seconds (double), as the raw store keeps it."""
    now = clock if clock is not None else F.current_timestamp()
    return df.withColumn(col, F.unix_micros(now.cast("timestamp")) / F.lit(1_000_000.0))


def stamp_processing_time(df: DataFrame, col: str = "timestamp", clock: Column | None = None) -> DataFrame:
    """Enrichment time as a timestamp."""
    return df.withColumn(col, clock if clock is not None else F.current_timestamp())


def project_columns(df: DataFrame, cols: Sequence[str] = ANALYSIS_COLUMNS) -> DataFrame:
    """Keep the analysis columns the notebooks work on."""
    return df.select(*cols)


def star_label(stars: Column | str) -> Column:
    """Ground-truth class of a rating: 1-2 negative, 3 neutral, 4-5 positive, null otherwise."""
    s = F.col(stars) if isinstance(stars, str) else stars
    return (F.when(s.isin(1.0, 2.0), "negative").when(s == 3.0, "neutral")
            .when(s.isin(4.0, 5.0), "positive"))


def normalize_label(label: Column | str) -> Column:
    """Model label trimmed and lower-cased, so 'POSITIVE' and ' positive' compare equal."""
    return F.lower(strip_text(label))


SENTINELS = ("error", "empty or invalid")


def dedup_latest(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Keep the newest row per key: the row with the greatest ``order`` tuple.

    An aggregate with ``max_by``: each task reduces its own rows to one per key before the shuffle, so a key that
    holds a large share of the rows never gathers them in one place. All columns of ``df`` are carried through it;
    select those you need first. A filter on the keys of the result takes effect before the shuffle.
    """
    cols = df.columns
    order_struct = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), order_struct).alias("_row"))
    return latest.select(*[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in cols])


def dedup_latest_reviews(raw: DataFrame) -> DataFrame:
    """Newest stored version of each review: greatest insert time, ties to the greatest document id."""
    return dedup_latest(raw.filter(F.col("review_id").isNotNull()), ["review_id"], ["timestamp", "_id"])


def latest_model_scores(scores: DataFrame) -> DataFrame:
    """Current label per review and model: latest ``scored_at``, ties to the greatest label, then the
    greatest score with null lowest."""
    return dedup_latest(
        scores.select("review_id", "model", "label", "score", "scored_at"),
        ["review_id", "model"],
        ["scored_at", "label", "score"],
    )


def first_n(df: DataFrame, n: int, order: Sequence[str]) -> DataFrame:
    """The first ``n`` rows by an explicit order key (a top-k, not a full sort)."""
    return df.orderBy(*order).limit(n)
