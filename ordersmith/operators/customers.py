"""What clean orders say about the customers behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersmith.rules import DEFAULT_RULES, OrderRules


def customer_id_variants(clean: DataFrame, rules: OrderRules = DEFAULT_RULES) -> DataFrame:
    """Customer ids that differ only in case or dashes, with the orders and revenue of each spelling.

    ``account`` is the id in upper case without dashes.  Orders are summed per spelling before
    the spellings of an account meet, so a large customer is no large group.
    """
    spellings = clean.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").cast(rules.total_type).alias("revenue")
    ).withColumn("account", F.upper(F.replace("customer_id", F.lit("-"), F.lit(""))))
    same = F.count(F.lit(1)).over(Window.partitionBy("account"))
    return spellings.withColumn("_spellings", same).where("_spellings > 1").select("account", "customer_id", "orders", "revenue")


def customer_cohorts(clean: DataFrame, rules: OrderRules = DEFAULT_RULES) -> DataFrame:
    """Customers by the month of their first order: who orders again how many months later, and the revenue.

    Orders are summed per customer and month first, so no step sees all orders of a customer.
    """
    monthly = clean.groupBy("customer_id", F.trunc("order_date", "month").alias("_month")).agg(
        F.count(F.lit(1)).alias("_orders"), F.sum("amount").alias("_revenue")
    )
    placed = monthly.withColumn("cohort_month", F.min("_month").over(Window.partitionBy("customer_id")))
    return placed.groupBy(
        "cohort_month", F.months_between("_month", "cohort_month").cast("int").alias("months_since")
    ).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("_orders").alias("orders"),
        F.sum("_revenue").cast(rules.total_type).alias("revenue"),
    )
