"""Day-first parsing of landed match-day text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SLASH4 = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
_SLASH2 = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})\z"
_ISO = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z"


def _iso(year: Column, month: Column, day: Column) -> Column:
    text = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.try_to_date(text, "yyyy-MM-dd")


def date_format_of(raw: Column) -> Column:
    """Which accepted layout the text has: ``d/m/yyyy``, ``d/m/yy``, ``yyyy-mm-dd`` or null."""
    return (
        F.when(raw.rlike(_SLASH4), F.lit("d/m/yyyy"))
        .when(raw.rlike(_SLASH2), F.lit("d/m/yy"))
        .when(raw.rlike(_ISO), F.lit("yyyy-mm-dd"))
    )


def parse_match_date(raw: Column) -> Column:
    """Text to date, day first; two-digit years 50-99 are 19xx, else 20xx.

    Impossible calendar days, other text, empty text and null give null.
    No white space is removed.
    """
    yy = F.regexp_extract(raw, _SLASH2, 3)
    century = F.when(yy.cast("int") >= 50, F.lit("19")).otherwise(F.lit("20"))
    return (
        F.when(
            raw.rlike(_SLASH4),
            _iso(F.regexp_extract(raw, _SLASH4, 3), F.regexp_extract(raw, _SLASH4, 2), F.regexp_extract(raw, _SLASH4, 1)),
        )
        .when(
            raw.rlike(_SLASH2),
            _iso(F.concat(century, yy), F.regexp_extract(raw, _SLASH2, 2), F.regexp_extract(raw, _SLASH2, 1)),
        )
        .when(
            raw.rlike(_ISO),
            _iso(F.regexp_extract(raw, _ISO, 1), F.regexp_extract(raw, _ISO, 2), F.regexp_extract(raw, _ISO, 3)),
        )
    )
