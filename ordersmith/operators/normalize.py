"""Normalisation of the six order columns, and column selection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersmith.functions import map_aliases, normalize_code, parse_amount, parse_first_date, strip_text
from ordersmith.rules import DEFAULT_RULES, ORDER_COLUMNS, OrderRules


def normalized_columns(rules: OrderRules = DEFAULT_RULES, amount_type: str | None = None) -> dict[str, Column]:
    """Expressions giving the normalised value of each order column from its raw text.

    ``amount_type`` overrides the money type, for example ``decimal(28,10)`` to
    keep the exact literal instead of rounding to cents; a value is still null
    when its rounded-to-cents magnitude does not fit the money type.
    """
    amount = parse_amount("amount", rules.money_type, rules.whitespace)
    if amount_type is not None:
        amount = F.when(amount.isNotNull(), parse_amount("amount", amount_type, rules.whitespace))
    return {
        "order_id": strip_text("order_id", rules.whitespace),
        "customer_id": strip_text("customer_id", rules.whitespace),
        "country": map_aliases("country", rules.aliases, rules.blank_country, rules.whitespace),
        "order_date": parse_first_date("order_date", chars=rules.whitespace),
        "amount": amount,
        "status": normalize_code("status", rules.whitespace),
    }


def normalize_orders(raw: DataFrame, rules: OrderRules = DEFAULT_RULES, amount_type: str | None = None) -> DataFrame:
    """Replace the six order columns by their normalised values; drops no row and
    keeps every other column (file, line, landing time, remarks)."""
    return raw.withColumns(normalized_columns(rules, amount_type))


def trim_identifiers(raw: DataFrame, rules: OrderRules = DEFAULT_RULES) -> DataFrame:
    """Trim edge white space from ``order_id`` and ``customer_id`` only."""
    return raw.withColumns({
        "order_id": strip_text("order_id", rules.whitespace),
        "customer_id": strip_text("customer_id", rules.whitespace),
    })


def select_order_columns(df: DataFrame) -> DataFrame:
    """Exactly the six order columns in their fixed order."""
    return df.select(*ORDER_COLUMNS)
