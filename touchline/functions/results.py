"""Typed goals and results from landed text, in either file layout."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def goals_of(text: Column) -> Column:
    """Integer goals when the text is only decimal digits, else null (``NA``, empty, null)."""
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("int"))


def result_of(text: Column) -> Column:
    """The result code only when exactly ``H``, ``D`` or ``A``."""
    return F.when(text.isin("H", "D", "A"), text)


def standard_goal_columns() -> dict[str, Column]:
    """Main layout (FTHG, FTAG, FTR) first, the other layout (HG, AG, Res) where it is null."""
    return {
        "home_goals": goals_of(F.coalesce(F.col("FTHG"), F.col("HG"))),
        "away_goals": goals_of(F.coalesce(F.col("FTAG"), F.col("AG"))),
        "result": result_of(F.coalesce(F.col("FTR"), F.col("Res"))),
    }


def layout_of() -> Column:
    """``main`` if any main-layout column is set, else ``other`` if any of HG, AG, Res is."""
    main = F.col("FTHG").isNotNull() | F.col("FTAG").isNotNull() | F.col("FTR").isNotNull()
    other = F.col("HG").isNotNull() | F.col("AG").isNotNull() | F.col("Res").isNotNull()
    return F.when(main, F.lit("main")).when(other, F.lit("other"))
