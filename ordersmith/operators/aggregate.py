"""Revenue totals and counts over clean orders.

All totals are exact decimal sums with partial (map-side) aggregation, so a
day or country that holds a large share of orders is pre-summed in every map
task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersmith.rules import DEFAULT_RULES, OrderRules


def revenue_by(clean: DataFrame, keys: Sequence[str], rules: OrderRules = DEFAULT_RULES,
               with_count: bool = True) -> DataFrame:
    """Order count and exact revenue per group of ``keys``."""
    aggs = []
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("orders"))
    aggs.append(F.sum("amount").cast(rules.total_type).alias("total_revenue"))
    return clean.groupBy(*keys).agg(*aggs)


def daily_revenue(clean: DataFrame, rules: OrderRules = DEFAULT_RULES) -> DataFrame:
    """Total revenue per order day; days without a clean order are absent."""
    return revenue_by(clean, ["order_date"], rules, with_count=False)


def daily_revenue_rounded_once(survivors: DataFrame, rules: OrderRules = DEFAULT_RULES) -> DataFrame:
    """Per day, the exact sum of unrounded amounts, rounded half up to cents once."""
    return survivors.groupBy("order_date").agg(
        F.round(F.sum("amount"), rules.scale).cast(rules.total_type).alias("total_revenue")
    )


def run_counts(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """One row: raw rows read, clean orders kept and distinct clean order days."""
    read = raw.agg(F.count(F.lit(1)).alias("rows_in"))
    kept = clean.agg(
        F.count(F.lit(1)).alias("rows_clean"),
        F.count_distinct("order_date").alias("summary_days"),
    )
    return read.crossJoin(kept).select("rows_in", "rows_clean", "summary_days")


def value_counts(raw: DataFrame, column: str, name: str) -> DataFrame:
    """Rows per distinct value of ``column`` (null is one value), as ``name`` and ``rows``."""
    return raw.groupBy(F.col(column).alias(name)).agg(F.count(F.lit(1)).alias("rows"))
