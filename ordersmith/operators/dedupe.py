"""Keeping one row per key.

``dedupe_first`` keeps the first row per key in a given order.  It is written
as ``row_number() == 1`` over a window partitioned by the key, which Spark
plans with a partial window group limit before the shuffle: every map task
forwards at most one row per key, so a key repeated in a large share of the
input never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def dedupe_first(df: DataFrame, keys: Sequence[str], order_by: Sequence, keep_if: Column | None = None) -> DataFrame:
    """One row per ``keys``: the first in ``order_by`` (ascending).

    Rows tied on ``order_by`` must be identical for the survivor to be
    defined; when they are, the result is deterministic.  ``keep_if`` drops
    a key whose first row fails it (tested after ranking).
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*_cols(order_by)))
    first = F.col("_first_rank") == 1
    if keep_if is not None:
        first = first & keep_if
    return df.withColumn("_first_rank", rank).filter(first).drop("_first_rank")


def dedupe_any(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One unspecified row per ``keys``, with map-side pre-aggregation."""
    return df.dropDuplicates(list(keys))
