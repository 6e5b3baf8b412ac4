"""JSON payload decoding with Spark's variant type.

A payload is usable when it is valid UTF-8 and is exactly one JSON object in strict JSON: no ``NaN``, no
trailing text, no second object. Spark's parser stops after the first complete value, so the text is parsed
inside a two-element array whose second element is the payload's own digest; trailing text then either breaks
the parse or displaces the digest, and either way the payload is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewlens.functions import patterns as P

# The nine review fields and their decoded Spark types.
REVIEW_FIELDS: tuple[tuple[str, str], ...] = (
    ("review_id", "string"),
    ("user_id", "string"),
    ("business_id", "string"),
    ("stars", "float"),
    ("useful", "int"),
    ("funny", "int"),
    ("cool", "int"),
    ("text", "string"),
    ("date", "string"),
)
REVIEW_DDL = ", ".join(f"{name} {dtype}" for name, dtype in REVIEW_FIELDS)


def utf8_text(value: Column) -> Column:
    """Binary payload as text, or null when it is not valid UTF-8."""
    s = value.cast("string")
    return F.when(F.is_valid_utf8(s), s)


def wrap_payload(text: Column) -> Column:
    """The text parsed inside ``[text, digest of the text]``; feed it to :func:`object_of_wrapped`."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(', "'), F.md5(text.cast("binary")), F.lit('"]')))


def object_of_wrapped(wrapped: Column, text: Column) -> Column:
    """The payload object of a wrapped parse of ``text``, or null unless the text was exactly one JSON object."""
    first = F.try_variant_get(wrapped, "$[0]", "variant")
    ok = (
        (F.try_variant_get(wrapped, "$[1]", "string") == F.md5(text.cast("binary")))
        & F.try_variant_get(wrapped, "$[2]", "variant").isNull()
        & F.schema_of_variant(first).startswith("OBJECT")
    )
    return F.when(ok, first)


def json_object(text: Column) -> Column:
    """The text parsed as a ``variant`` when it is exactly one JSON object, else null.

    As one nested expression; DataFrame operators stage :func:`wrap_payload` and
    :func:`object_of_wrapped` in separate projections so the text is parsed once per row.
    """
    return object_of_wrapped(wrap_payload(text), text)


def field_type(obj: Column, name: str) -> Column:
    """JSON type of a top-level field as Spark names it (STRING, BIGINT, DECIMAL(p,s), DOUBLE, ...)."""
    return F.schema_of_variant(F.try_variant_get(obj, f"$.{name}", "variant"))


def typed_field(obj: Column, name: str, dtype: str) -> Column:
    """A field of the declared type, or null when missing, JSON null or of another JSON type.

    Strings must be JSON strings; floats accept any JSON number; integers accept whole JSON numbers that fit.
    """
    kind = field_type(obj, name)
    if dtype == "string":
        return F.when(kind == "STRING", F.try_variant_get(obj, f"$.{name}", "string"))
    is_number = (kind == "BIGINT") | kind.startswith("DECIMAL") | (kind == "DOUBLE")
    if dtype == "float":
        return F.when(is_number, F.try_variant_get(obj, f"$.{name}", "float"))
    if dtype == "int":
        return F.when(kind == "BIGINT", F.try_variant_get(obj, f"$.{name}", "int"))
    raise ValueError(f"unsupported field type {dtype}")


def strip_line(line: Column) -> Column:
    """Drop one leading byte-order mark and surrounding white space from a JSON-lines line."""
    return F.regexp_replace(F.regexp_replace(line, r"\A\x{FEFF}", ""), P.EDGE_SPACE, "")


def encode_review_value(*, fields: tuple[tuple[str, str], ...] = REVIEW_FIELDS) -> Column:
    """UTF-8 JSON of the nine review fields, each present, nulls as JSON null, numbers as numbers."""
    return F.to_json(F.struct(*[F.col(n) for n, _ in fields]), {"ignoreNullFields": "false"}).cast("binary")
