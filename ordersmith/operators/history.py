"""What resent records say about orders that the clean table reduces to one row."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersmith.functions import has_text, is_allowed, normalize_code, strip_text
from ordersmith.operators.audit import utc_date
from ordersmith.operators.normalize import normalize_orders
from ordersmith.rules import DEFAULT_RULES, ORDER_COLUMNS, OrderRules


def order_versions(raw: DataFrame, rules: OrderRules = DEFAULT_RULES) -> DataFrame:
    """One row per version of an order: a run of records with the same normalised values.

    Takes all records with an order id, valid or not.  Records that repeat the one before are first
    dropped within each landing day and then over all days, so an id that is
    resent very often is thinned out before its records meet in one task.
    """
    order = list(rules.input_order)
    values = F.struct(*ORDER_COLUMNS[1:])
    rows = normalize_orders(raw, rules).where(has_text("order_id")).select(*order, *ORDER_COLUMNS)

    def changes(df: DataFrame, *keys) -> DataFrame:
        before = F.lag(F.struct(values.alias("v"))).over(Window.partitionBy(*keys).orderBy(*order))
        changed = F.col("_before").isNull() | ~F.col("_before.v").eqNullSafe(values)
        return df.withColumn("_before", before).where(changed).drop("_before")

    versions = changes(changes(rows, "order_id", utc_date("received_at")), "order_id")
    by_order = Window.partitionBy("order_id").orderBy(*order)
    return versions.select(
        "order_id", F.row_number().over(by_order).cast("bigint").alias("version"), *ORDER_COLUMNS[1:],
        F.col("received_at").alias("valid_from"), F.lead("received_at").over(by_order).alias("valid_to"),
    )


def no_longer_accepted(raw: DataFrame, clean: DataFrame, rules: OrderRules = DEFAULT_RULES) -> DataFrame:
    """Clean orders whose latest record with a status no longer has an accepted one."""
    seen = raw.select(
        *rules.input_order, strip_text("order_id", rules.whitespace).alias("order_id"),
        normalize_code("status", rules.whitespace).alias("status"),
    ).where(has_text("order_id", "status"))
    latest = seen.groupBy("order_id").agg(F.max(F.struct(*rules.input_order, "status")).alias("_latest"))
    lost = latest.where(~is_allowed("_latest.status", rules.statuses))
    return clean.join(lost, "order_id").select(
        "order_id", "customer_id", "order_date", "amount", "status",
        F.col("_latest.status").alias("latest_status"), F.col("_latest.received_at").alias("latest_received_at"),
    )


def revenue_restatements(clean_with_landing: DataFrame, rules: OrderRules = DEFAULT_RULES) -> DataFrame:
    """How each order day's total grew from one daily run to the next.

    A clean order keeps its place once it has landed, so the run at the end of its landing day (UTC)
    is the one that adds it.
    """
    added = clean_with_landing.groupBy("order_date", utc_date("received_at").alias("run_date")).agg(
        F.sum("amount").alias("_added"), F.count(F.lit(1)).alias("orders_added"))
    runs = Window.partitionBy("order_date").orderBy("run_date")
    total = F.sum("_added").over(runs).cast(rules.total_type)
    return added.withColumn("revenue_after", total).select(
        "order_date", "run_date", F.lag("revenue_after").over(runs).alias("revenue_before"), "revenue_after", "orders_added"
    )
