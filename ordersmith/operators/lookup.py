"""Country canonicalisation with a maintained alias table instead of fixed rules.

The raw spellings are first reduced to one row per distinct value (with
partial aggregation), and the alias table to one row per key, so the join
only sees two small frames.  Spark's adaptive execution broadcasts a side
when its measured size is under the broadcast threshold and falls back to a
shuffle join otherwise; nothing here assumes the alias table stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersmith.functions import alias_key, strip_text
from ordersmith.rules import DEFAULT_RULES, OrderRules


def alias_map(aliases: DataFrame, rules: OrderRules = DEFAULT_RULES) -> DataFrame:
    """One row per alias key with its canonical country.

    Repeated alias rows count once; a key mapped to several countries takes
    the smallest in code-point order.
    """
    return aliases.groupBy(alias_key("alias", rules.whitespace).alias("_key")).agg(
        F.min(strip_text("country", rules.whitespace)).alias("_canonical"))


def canonical_countries(raw: DataFrame, aliases: DataFrame, rules: OrderRules = DEFAULT_RULES) -> DataFrame:
    """One row per distinct raw country (null is one value) with its canonical
    country by the alias table and the number of raw rows holding it."""
    spellings = raw.groupBy(F.col("country").alias("raw_country")).agg(F.count(F.lit(1)).alias("rows"))
    keyed = spellings.withColumn("_key", alias_key("raw_country", rules.whitespace))
    trimmed = strip_text("raw_country", rules.whitespace)
    return keyed.join(alias_map(aliases, rules), "_key", "left").select(
        "raw_country",
        F.when(F.col("raw_country").isNull() | (trimmed == ""), F.lit(rules.blank_country))
        .otherwise(F.coalesce(F.col("_canonical"), F.upper(trimmed))).alias("country"),
        "rows",
    )
