"""Incremental load of the clean table, one landing day (UTC) at a time.

Two Parquet tables are kept, both partitioned by ``landing_day``, the landing day
whose run added the rows: the clean orders, and the revenue that the day's
orders add to each order date.  A run over landing day ``D``:

1. cleans the records that landed on ``D`` (first valid record per id in
   input order),
2. drops ids that any other landing day has already added, earlier or later -
   rows in the table are never overwritten,
3. replaces partition ``D`` of both tables with what is left (dynamic
   partition overwrite).

The daily summary is the sum of the second table per order date, so past dates are
restated without reading any order again.  Rerunning a loaded day computes exactly the same
partitions, so it changes nothing.  A run may cover several landing days; because
input order starts with the landing time, that equals running them one
at a time in day order.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.operators.audit import utc_date
from ordersmith.plans.clean import clean_orders
from ordersmith.rules import DEFAULT_RULES, ORDER_COLUMNS, OrderRules, clean_schema
from ordersmith.session import remove_staged, staged
from ordersmith.sources.tables import read_or_empty

DAY = "landing_day"


def with_landing_day(raw: DataFrame) -> DataFrame:
    """Add the UTC calendar day of ``received_at``."""
    return raw.withColumn(DAY, utc_date("received_at"))


def landing_window(days: Sequence[dt.date]):
    """A filter on ``received_at`` covering the UTC landing ``days``.

    Consecutive days are merged into one half-open range, so the filter stays
    small and reaches the Parquet scan, where row groups and files outside
    the ranges are skipped instead of being read and parsed.
    """
    spans, start, end = [], None, None
    for day in sorted(set(days)):
        if start is not None and day == end:
            end = day + dt.timedelta(days=1)
            continue
        if start is not None:
            spans.append((start, end))
        start, end = day, day + dt.timedelta(days=1)
    if start is not None:
        spans.append((start, end))

    def at(day):
        return F.lit(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc))

    ts = F.col("received_at")
    return reduce(lambda a, b: a | b, [(ts >= at(a)) & (ts < at(b)) for a, b in spans], F.lit(False))


def load_landing_days(raw: DataFrame, clean_path: str, revenue_path: str,
                      days: Sequence[dt.date] | None = None, rules: OrderRules = DEFAULT_RULES) -> int:
    """Merge the records of landing ``days`` (all days of ``raw`` when None)
    into the clean table and its revenue; returns the number of rows in the days' partitions.
    """
    spark = raw.sparkSession
    days = landing_days(raw) if days is None else list(days)
    batch = with_landing_day(raw).filter(landing_window(days) & F.col(DAY).isin(days))
    # Staged, so that a small run is known to be small: its ids are then broadcast
    # to the history, which is read without a shuffle.
    firsts, first_folder = staged(clean_orders(batch, rules, keep=(DAY,)), "landing_firsts")
    others = read_or_empty(spark, clean_path, firsts.schema).where(~F.col(DAY).isin(days))
    taken = others.join(firsts.select("order_id"), "order_id", "left_semi").select("order_id")
    # Staged before writing: the rows must not be computed from a table that this step rewrites.
    inserts, insert_folder = staged(firsts.join(taken, "order_id", "left_anti"), "landing_inserts")
    revenue = inserts.groupBy(DAY, "order_date").agg(F.sum("amount").cast(rules.total_type).alias("revenue"))
    # Ranges of (day, id) give each day few files while a large day still spreads over several tasks.
    for table, keys, path in ((inserts, (DAY, "order_id"), clean_path), (revenue, (DAY, "order_date"), revenue_path)):
        (table.repartitionByRange(*keys)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DAY).parquet(path))
    rows = inserts.count()
    for folder in (first_folder, insert_folder):
        remove_staged(spark, folder)
    return rows


def landing_days(raw: DataFrame) -> list:
    """The distinct landing days of ``raw`` in order (one value per day, so
    the list is bounded by the calendar span, not by the row count)."""
    return sorted(r[0] for r in with_landing_day(raw).select(DAY).distinct().collect())


def read_clean_table(spark: SparkSession, clean_path: str, rules: OrderRules = DEFAULT_RULES) -> DataFrame:
    """The clean orders of all loaded days."""
    return read_or_empty(spark, clean_path, clean_schema(rules)).select(*ORDER_COLUMNS)


def read_summary_table(spark: SparkSession, revenue_path: str, rules: OrderRules = DEFAULT_RULES) -> DataFrame:
    """Revenue per order date over all loaded days."""
    added = read_or_empty(spark, revenue_path, f"order_date date, revenue {rules.total_type}")
    return added.groupBy("order_date").agg(F.sum("revenue").cast(rules.total_type).alias("total_revenue"))
