"""Validity rules for normalised order rows, and the reason a row fails them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersmith.functions import exceeds, has_text, has_value, is_allowed
from ordersmith.rules import DEFAULT_RULES, OrderRules

# Reasons a raw record is dropped, in the order they are checked, then the
# reason of a valid later copy of an id and of a kept record.
REJECT_REASONS = (
    "missing_order_id",
    "missing_customer_id",
    "bad_date",
    "bad_amount",
    "non_positive_amount",
    "status_not_allowed",
)
DUPLICATE = "duplicate_id"
KEPT = "kept"
ALL_REASONS = REJECT_REASONS + (DUPLICATE, KEPT)


def is_valid(rules: OrderRules = DEFAULT_RULES, prefix: str = "") -> Column:
    """True when a normalised row passes every rule; depends on the row alone.

    ``prefix`` names the normalised columns when they sit beside the raw ones.
    A null amount fails ``exceeds``, so it is not tested separately.
    """
    return (
        has_text(prefix + "order_id", prefix + "customer_id")
        & has_value(prefix + "order_date")
        & exceeds(prefix + "amount", rules.min_amount)
        & is_allowed(prefix + "status", rules.statuses)
    )


def keep_valid_orders(df: DataFrame, rules: OrderRules = DEFAULT_RULES) -> DataFrame:
    """Rows of a normalised frame that pass every validity rule, repeats kept."""
    return df.filter(is_valid(rules))


def reject_reason(rules: OrderRules = DEFAULT_RULES, prefix: str = "") -> Column:
    """The first rule a normalised row fails, or null when it is valid."""
    return (
        F.when(~has_text(prefix + "order_id"), F.lit(REJECT_REASONS[0]))
        .when(~has_text(prefix + "customer_id"), F.lit(REJECT_REASONS[1]))
        .when(F.col(prefix + "order_date").isNull(), F.lit(REJECT_REASONS[2]))
        .when(F.col(prefix + "amount").isNull(), F.lit(REJECT_REASONS[3]))
        .when(~exceeds(prefix + "amount", rules.min_amount), F.lit(REJECT_REASONS[4]))
        .when(~is_allowed(prefix + "status", rules.statuses), F.lit(REJECT_REASONS[5]))
    )
