"""The two earlier versions of the order job, kept runnable for migration checks.

*Legacy* is the original row-at-a-time script: Unicode trimming, lenient
dates, amounts read as binary doubles (``NaN`` and ``inf`` accepted), the
first valid row per id, and daily totals summed from unrounded doubles.

*Modern* is the first Spark rewrite exactly as it behaves: only U+0020 is
trimmed, the four date patterns are strict and untrimmed, amounts are
doubles rounded half up, and any row may survive per id.

Both are expressed with built-ins and run at the same scale as the current
rules; they exist to measure how far each disagrees with the current rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersmith.functions import has_text, is_allowed, iso_date, map_aliases, normalize_code, parse_first_date
from ordersmith.functions import parse_float, round_float, strip_text
from ordersmith.operators.dedupe import dedupe_first
from ordersmith.rules import DEFAULT_RULES, ORDER_COLUMNS, OrderRules

# Date patterns of the first Spark rewrite, tried in order.
STRICT_DATE_PATTERNS = ("yyyy-MM-dd", "MM/dd/yyyy", "yyyy/MM/dd", "dd-MM-yyyy")


def legacy_kept_rows(raw: DataFrame, rules: OrderRules = DEFAULT_RULES) -> DataFrame:
    """Rows the original script keeps, with the unrounded double ``raw_amount``."""
    ws = rules.whitespace
    norm = raw.select(
        *rules.input_order,
        strip_text("order_id", ws).alias("order_id"),
        strip_text("customer_id", ws).alias("customer_id"),
        map_aliases("country", rules.aliases, rules.blank_country, ws, blank_when_only_space=False).alias("country"),
        iso_date(parse_first_date("order_date", chars=ws)).alias("order_date"),
        parse_float("amount", ws).alias("raw_amount"),
        normalize_code("status", ws).alias("status"),
    )
    amount = F.col("raw_amount")
    # NaN is kept: it is not <= 0 (Spark orders NaN above every number).
    valid = (
        has_text("order_id", "customer_id")
        & F.col("order_date").isNotNull()
        & amount.isNotNull()
        & (F.isnan(amount) | (amount > 0))
        & is_allowed("status", rules.statuses)
    )
    flagged = norm.withColumn("_valid", valid)
    first = dedupe_first(flagged, ["order_id"], [F.col("_valid").desc(), *rules.input_order],
                         keep_if=F.col("_valid"))
    return first.drop("_valid")


def legacy_rounded_orders(kept: DataFrame) -> DataFrame:
    """Clean rows of the original script from its kept rows: amounts as doubles rounded to cents."""
    return kept.select(*ORDER_COLUMNS[:4], round_float("raw_amount").alias("amount"), "status")


def legacy_totals(kept: DataFrame) -> DataFrame:
    """Daily totals from the original script's kept rows: unrounded doubles summed per day, then rounded.

    A day with a NaN amount totals NaN; one with an infinite amount, infinity.
    """
    return kept.groupBy("order_date").agg(round_float(F.sum("raw_amount")).alias("total_revenue"))


def legacy_clean_orders(raw: DataFrame, rules: OrderRules = DEFAULT_RULES) -> DataFrame:
    """Clean rows of the original script."""
    return legacy_rounded_orders(legacy_kept_rows(raw, rules))


def legacy_daily_summary(raw: DataFrame, rules: OrderRules = DEFAULT_RULES) -> DataFrame:
    """The original daily totals."""
    return legacy_totals(legacy_kept_rows(raw, rules))


def legacy_parity(legacy: DataFrame, current: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Day-by-day comparison of legacy totals with current totals.

    ``differs`` is true when a day is missing on either side, the legacy total
    is not finite, or the totals differ by ``tolerance`` or more.
    """
    left = legacy.select(F.to_date("order_date", "yyyy-MM-dd").alias("order_date"),
                         F.col("total_revenue").alias("legacy_revenue"))
    joined = left.join(current, "order_date", "full_outer")
    lv, cv = F.col("legacy_revenue"), F.col("total_revenue")
    finite = ~(F.isnan(lv) | (F.abs(lv) == float("inf")))
    same = finite & (F.abs(lv - cv.cast("double")) < tolerance)
    return joined.select(
        "order_date", "legacy_revenue", "total_revenue",
        (lv.isNull() | cv.isNull() | ~F.coalesce(same, F.lit(False))).alias("differs"),
    )


def order_differences(legacy: DataFrame, current: DataFrame) -> DataFrame:
    """Orders that only one of two clean tables keeps, or that both keep with differing values.

    Amounts agree when the original's double is the one nearest to the exact amount.
    """
    old = legacy.select("order_id", F.struct(*ORDER_COLUMNS[1:]).alias("old"))
    new = current.select("order_id", F.struct(*ORDER_COLUMNS[1:]).alias("new"))
    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    same = {c: F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in ORDER_COLUMNS[1:]}
    same["order_date"] = F.col("old.order_date").eqNullSafe(iso_date("new.order_date"))
    same["amount"] = F.col("old.amount").eqNullSafe(F.col("new.amount").cast("double"))
    names = [F.when(both & ~same[c], F.lit(c)) for c in ("customer_id", "country", "order_date", "amount", "status")]
    return (
        old.join(new, "order_id", "full_outer")
        .select(
            "order_id",
            F.when(both, "both").when(F.col("old").isNotNull(), "legacy").otherwise("new").alias("kept_by"),
            F.array_compact(F.array(*names)).alias("differing"),
            F.col("old.amount").alias("legacy_amount"), F.col("new.amount").alias("new_amount"),
        )
        .where((F.col("kept_by") != "both") | (F.size("differing") > 0))
    )


def modern_clean_orders(raw: DataFrame, rules: OrderRules = DEFAULT_RULES) -> DataFrame:
    """The first Spark rewrite's clean rows: space-only trimming, strict dates,
    double amounts rounded half up, any row per duplicate id."""
    space = " "
    parsed = F.coalesce(*[F.try_to_date(F.col("order_date"), p) for p in STRICT_DATE_PATTERNS])
    amount = F.round(F.replace(F.col("amount"), F.lit(","), F.lit("")).try_cast("double"), rules.scale)
    norm = raw.select(
        strip_text("order_id", space).alias("order_id"),
        strip_text("customer_id", space).alias("customer_id"),
        map_aliases("country", rules.aliases, rules.blank_country, space).alias("country"),
        iso_date(parsed).alias("order_date"),
        amount.alias("amount"),
        normalize_code("status", space).alias("status"),
    )
    valid = (
        has_text("order_id", "customer_id")
        & F.col("order_date").isNotNull()
        & F.col("amount").isNotNull()
        & (F.col("amount") > 0)
        & is_allowed("status", rules.statuses)
    )
    return norm.filter(valid).dropDuplicates(["order_id"])


def modern_daily_summary(raw: DataFrame, rules: OrderRules = DEFAULT_RULES) -> DataFrame:
    """The first Spark rewrite's daily totals: its rounded double amounts summed
    per day and rounded half up again.  Which duplicate it keeps is arbitrary,
    so totals are defined only where duplicates agree."""
    clean = modern_clean_orders(raw, rules)
    return clean.groupBy("order_date").agg(F.round(F.sum("amount"), rules.scale).alias("total_revenue"))
