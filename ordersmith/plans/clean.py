"""Raw order records to clean orders: normalise, validate, keep the first valid
row per order id.

Validity is decided per row before deduplication: within an id, valid rows
rank ahead of invalid ones, so an invalid record never claims its id and a
later valid resend survives.  The whole chain is one narrow stage plus one
shuffle on ``order_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersmith.operators.aggregate import daily_revenue, daily_revenue_rounded_once
from ordersmith.operators.dedupe import dedupe_any, dedupe_first
from ordersmith.operators.normalize import normalize_orders
from ordersmith.operators.validate import is_valid, keep_valid_orders
from ordersmith.rules import DEFAULT_RULES, ORDER_COLUMNS, OrderRules


def valid_orders(raw: DataFrame, rules: OrderRules = DEFAULT_RULES, amount_type: str | None = None) -> DataFrame:
    """Normalised raw rows that pass every validity rule, repeats kept."""
    return keep_valid_orders(normalize_orders(raw, rules, amount_type), rules)


def clean_orders(raw: DataFrame, rules: OrderRules = DEFAULT_RULES,
                 order_by: Sequence[str] | None = None, keep: Sequence[str] = (),
                 amount_type: str | None = None) -> DataFrame:
    """One clean row per order id.

    With ``order_by`` (default: the rules' input order) the first valid row per
    id wins; with ``order_by=()`` any valid row may win.  ``keep`` lists extra
    columns of the surviving record to carry, such as ``received_at``.
    """
    order = rules.input_order if order_by is None else tuple(order_by)
    if not order:
        return dedupe_any(valid_orders(raw, rules, amount_type), ["order_id"]).select(*ORDER_COLUMNS, *keep)
    # Rank every row of an id with valid rows first, then keep rank 1 if it is
    # valid.  The validity test then sits above the window, where Catalyst
    # cannot copy it below the normalising projection, so each value is parsed
    # once per row; the partial window limit still runs before the shuffle.
    flagged = normalize_orders(raw, rules, amount_type).withColumn("_valid", is_valid(rules))
    ranked = dedupe_first(flagged, ["order_id"], [F.col("_valid").desc(), *order], keep_if=F.col("_valid"))
    return ranked.select(*ORDER_COLUMNS, *keep)


def clean_daily_revenue(raw: DataFrame, rules: OrderRules = DEFAULT_RULES) -> DataFrame:
    """Revenue per order day of the clean orders."""
    return daily_revenue(clean_orders(raw, rules), rules)


def daily_revenue_unrounded(raw: DataFrame, rules: OrderRules = DEFAULT_RULES) -> DataFrame:
    """Revenue per day over exact, unrounded amounts, rounded once per day.

    Amounts keep up to ten decimals, so a sub-cent order such as 0.004 is
    valid and counts; first-wins runs over these valid rows.
    """
    survivors = clean_orders(raw, rules, amount_type=rules.exact_type)
    return daily_revenue_rounded_once(survivors, rules)


def country_revenue_outside_aliases(clean: DataFrame, rules: OrderRules = DEFAULT_RULES) -> DataFrame:
    """Orders and revenue per canonical country that no alias rule produced."""
    produced = sorted(set(rules.aliases.values()) | {rules.blank_country})
    return (
        clean.filter(~F.col("country").isin(*produced))
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").cast(rules.total_type).alias("total_revenue"))
    )
