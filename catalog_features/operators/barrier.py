"""Keep Spark from computing an expensive column again for every use of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame) -> DataFrame:
    """The same rows, with every column computed before anything that follows.

    Spark moves filters below projections and copies the projected expressions
    into them, so a parser or a text split would run once per mention.  It never
    moves them below a generator, and this one makes exactly one row per row.
    """
    return df.select(F.inline(F.array(F.struct(*(df[name] for name in df.columns)))))
