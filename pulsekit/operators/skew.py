"""Joining rows to a per-key table when a few keys hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is heavy if it holds more than this share of all rows, so at most 500 keys can be heavy.
HEAVY_SHARE = 1 / 500


def join_unique(rows: DataFrame, per_key: DataFrame, keys: list[str], total: int, how: str = "inner") -> DataFrame:
    """Join ``rows`` to ``per_key``, which has one row per key and the key's number of rows in column ``rows``.

    ``total`` is the number of rows that all keys hold together.  Heavy keys
    are few by definition, so their part of ``per_key`` is broadcast and
    their rows stay where they are.  All other rows are shuffled by key.
    ``how`` is "inner" or "left"; null keys match nothing.  The column
    ``rows`` is dropped.
    """
    least = max(total * HEAVY_SHARE, 1000)
    heavy = per_key.where(F.col("rows") > least).drop("rows")
    light = per_key.where(F.col("rows") <= least).drop("rows")
    near = rows.join(F.broadcast(heavy), keys, "inner")
    far = rows.join(F.broadcast(heavy.select(*keys)), keys, "left_anti").join(light, keys, how)
    return near.unionByName(far)
