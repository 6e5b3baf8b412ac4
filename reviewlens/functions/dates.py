"""Parsing of the free-text review date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shapes of the review date, checked exactly before parsing.
_SPACE_FORM = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
_T_FORM = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"
_OFFSET_FORM = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}$"
_DATE_FORM = r"^\d{4}-\d{2}-\d{2}$"


def parse_review_date(c: Column | str) -> Column:
    """UTC instant of a review date written ``yyyy-MM-dd HH:mm:ss``, ``yyyy-MM-ddTHH:mm:ss`` (UTC),
    ``yyyy-MM-ddTHH:mm:ss+hh:mm`` (offset applied) or ``yyyy-MM-dd`` (midnight UTC).

    Anything else, impossible dates and times included, gives null. Parsing uses explicit offsets, so the
    result does not depend on the session time zone.
    """
    d = F.col(c) if isinstance(c, str) else c
    return (
        F.when(d.rlike(_SPACE_FORM), F.try_to_timestamp(F.concat(d, F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ssXXX")))
        .when(d.rlike(_T_FORM), F.try_to_timestamp(F.concat(d, F.lit("+00:00")), F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")))
        .when(d.rlike(_OFFSET_FORM), F.try_to_timestamp(d, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")))
        .when(d.rlike(_DATE_FORM), F.try_to_timestamp(F.concat(d, F.lit(" 00:00:00+00:00")), F.lit("yyyy-MM-dd HH:mm:ssXXX")))
    )
