"""Season codes and labels from landed file paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_PATH = r"landing/([^/]*)/([^/]*)/"


def season_code_of(path: Column) -> Column:
    """The path segment between ``landing/`` and the next ``/`` (``2223``)."""
    return F.regexp_extract(path, r"landing/([^/]*)/", 1)


def league_of(path: Column) -> Column:
    """The folder after the season code (``landing/SSSS/LEAGUE/NAME.csv``)."""
    return F.regexp_extract(path, _PATH, 2)


def _year(two_digits: Column) -> Column:
    prefix = F.when(two_digits.cast("int") >= 50, F.lit("19")).otherwise(F.lit("20"))
    return F.concat(prefix, two_digits)


def season_label(code: Column) -> Column:
    """``2223`` -> ``2022-2023``; two-digit years 50-99 are 19xx.  Other codes pass through."""
    four_digits = code.rlike(r"^[0-9]{4}\z")
    label = F.concat(_year(F.substring(code, 1, 2)), F.lit("-"), _year(F.substring(code, 3, 2)))
    return F.when(four_digits, label).otherwise(code)


def season_code_back(label: Column) -> Column:
    """``2022-2023`` -> ``2223``: the last two characters of each half; no hyphen passes through."""
    first = F.substring_index(label, "-", 1)
    second = F.substring_index(label, "-", -1)
    short = F.concat(F.substring(first, -2, 2), F.substring(second, -2, 2))
    return F.when(F.instr(label, "-") > 0, short).otherwise(label)
