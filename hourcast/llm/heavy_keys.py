"""Joins on keys of which a few may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is heavy if it holds more than one in so many rows, so there are never more heavy keys than this.
HEAVY_SHARE = 1000


def join_counted(rows: DataFrame, found: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """``rows.join(found, keys, how)`` for ``found`` with a row per key, whose column ``n`` is the
    number of rows that hold the key. ``how`` is ``inner`` or ``left_semi``.

    The rows of heavy keys stay where they are and get the few rows they need by broadcast. Only
    the others are dealt by key, at most a thousandth of them to one key. Both inputs are read
    twice, so they should be stored tables."""
    total = found.agg(F.sum("n")).first()[0] or 0  # one number
    heavy = F.broadcast(found.where(F.col("n") * HEAVY_SHARE > total))
    light = found.where(F.col("n") * HEAVY_SHARE <= total)
    return rows.join(heavy, keys, how).unionByName(rows.join(heavy.select(keys), keys, "left_anti").join(light, keys, how))
