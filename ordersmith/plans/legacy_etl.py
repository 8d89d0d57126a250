"""The original job's outputs, written the way it wrote them.

Clean rows are written in input order and the daily totals in date order.
Both use a global sort: Spark range-partitions the rows and numbers the part
files in partition order, so reading the files in name order gives the
rows in order without gathering them into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.operators.legacy import legacy_kept_rows, legacy_rounded_orders, legacy_totals
from ordersmith.rules import DEFAULT_RULES, ORDER_COLUMNS, OrderRules
from ordersmith.session import remove_staged, staged
from ordersmith.sources.sinks import read_csv_text, write_csv


def write_legacy_outputs(raw: DataFrame, clean_path: str, summary_path: str,
                         rules: OrderRules = DEFAULT_RULES) -> None:
    """Write the original job's clean rows (input order) and daily totals (date order)."""
    kept, folder = staged(legacy_kept_rows(raw, rules), "legacy_kept")
    write_csv(legacy_rounded_orders(kept.orderBy(*rules.input_order)), clean_path)
    write_csv(legacy_totals(kept).orderBy("order_date"), summary_path)
    remove_staged(raw.sparkSession, folder)


def read_legacy_clean(spark: SparkSession, clean_path: str) -> DataFrame:
    """The written clean rows with the amount typed again as a double."""
    return read_csv_text(spark, clean_path).select(
        *ORDER_COLUMNS[:4], F.col("amount").cast("double").alias("amount"), "status")


def read_legacy_summary(spark: SparkSession, summary_path: str) -> DataFrame:
    """The written daily totals, typed again."""
    return read_csv_text(spark, summary_path).select(
        "order_date", F.col("total_revenue").cast("double").alias("total_revenue"))
