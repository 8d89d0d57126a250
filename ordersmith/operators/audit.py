"""Audits of a cleaning run: why each record was dropped, where duplicates
disagree, which landing files were loaded twice, how late orders landed.

Counts (``reason_totals``, ``landing_file_totals``) come from two-level
aggregates: per valid id exactly one record is kept, so the kept count is
the number of distinct valid ids and the kept record's file is the file of
the id's earliest position.  Map-side pre-aggregation collapses a hot id or
a large group of copies before any shuffle, and no row is joined back.

``quarantine`` returns the dropped rows themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersmith.functions import date_shape
from ordersmith.operators.normalize import normalized_columns
from ordersmith.operators.validate import ALL_REASONS, DUPLICATE, KEPT, is_valid, reject_reason
from ordersmith.rules import DEFAULT_RULES, ORDER_COLUMNS, OrderRules
from ordersmith.session import staged

# Prefix of the normalised copies of the order columns kept beside the raw text.
NORMALISED = "n_"


def checked_records(raw: DataFrame, rules: OrderRules = DEFAULT_RULES) -> DataFrame:
    """Raw rows with normalised copies (``n_<column>``), the first rule each
    fails (``_base_reason``, null when valid) and ``_valid_id``: the trimmed
    order id of a valid row, null otherwise."""
    norm = normalized_columns(rules)
    checked = raw.select("*", *[norm[c].alias(NORMALISED + c) for c in ORDER_COLUMNS])
    checked = checked.withColumn("_base_reason", reject_reason(rules, prefix=NORMALISED))
    return checked.withColumn(
        "_valid_id", F.when(F.col("_base_reason").isNull(), F.col(NORMALISED + "order_id")))


def _with_all_reasons(counts: DataFrame) -> DataFrame:
    spark = counts.sparkSession
    reasons = spark.createDataFrame([(r,) for r in ALL_REASONS], "reason string")
    return reasons.join(counts, "reason", "left").select(
        "reason", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


def reason_totals(raw: DataFrame, rules: OrderRules = DEFAULT_RULES) -> DataFrame:
    """Rows per reason computed from counts alone, without labelling rows.

    Per valid id exactly one row is kept, so ``kept`` is the number of
    distinct valid ids and ``duplicate_id`` the valid rows beyond them.  Two
    aggregations with map-side pre-aggregation; no row is joined back.
    """
    checked = checked_records(raw, rules)
    per_id = checked.groupBy("_base_reason", "_valid_id").agg(F.count(F.lit(1)).alias("_n"))
    totals = per_id.groupBy("_base_reason").agg(
        F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_ids"))
    valid = F.col("_base_reason").isNull()
    rows = F.when(valid, F.array(
        F.struct(F.lit(KEPT).alias("reason"), F.col("_ids").alias("rows")),
        F.struct(F.lit(DUPLICATE).alias("reason"), (F.col("_rows") - F.col("_ids")).alias("rows")),
    )).otherwise(F.array(F.struct(F.col("_base_reason").alias("reason"), F.col("_rows").alias("rows"))))
    return _with_all_reasons(totals.select(F.inline(rows)))


def landing_file_totals(raw: DataFrame, rules: OrderRules = DEFAULT_RULES) -> DataFrame:
    """Per landing file: rows read, kept as clean orders, later duplicates and
    rejected, computed from aggregates.

    Rows are first counted per file and valid id, keeping the id's earliest
    position in that file.  The kept record of an id lies in the file holding
    its earliest position overall; counting winners per file gives ``kept``.
    """
    checked = checked_records(raw, rules)
    order = list(rules.input_order)
    # One row per file and valid id (copies and repeats collapsed), shared by
    # both branches below; staging it means the input is scanned and parsed once.
    per_file_id, _ = staged(checked.groupBy("source_file", "_valid_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("received_at").alias("_received_at"),
        F.min(F.struct(*order)).alias("_first"),
    ), "file_ids")
    winners = (
        per_file_id.filter(F.col("_valid_id").isNotNull())
        .groupBy("_valid_id").agg(F.min("_first").alias("_w"))
        .groupBy(F.col("_w.source_file").alias("source_file")).agg(F.count(F.lit(1)).alias("kept"))
    )
    valid = F.col("_valid_id").isNotNull()
    per_file = per_file_id.groupBy("source_file").agg(
        F.min("_received_at").alias("received_at"),
        F.sum("_n").cast("bigint").alias("rows"),
        F.sum(F.when(valid, F.col("_n")).otherwise(0)).cast("bigint").alias("_valid_rows"),
        F.sum(F.when(~valid, F.col("_n")).otherwise(0)).cast("bigint").alias("rejected"),
    )
    kept = F.coalesce(F.col("kept"), F.lit(0)).cast("bigint")
    return per_file.join(winners, "source_file", "left").select(
        "source_file", "received_at", "rows", kept.alias("kept"),
        (F.col("_valid_rows") - kept).alias("duplicates"), "rejected",
    )


def quarantine(raw: DataFrame, rules: OrderRules = DEFAULT_RULES) -> DataFrame:
    """Every raw row that cleaning drops, with its raw columns and ``reason``: the first rule
    it fails, or ``duplicate_id`` for a valid row that is not the kept one of its id.

    The kept record of an id is the valid one at the earliest input position.  Rows tied there are
    identical copies, of which all but one are duplicates.  The checked rows are staged, so each is parsed
    once.  Positions and numbers of copies come from aggregates over them, and rows are matched to these by id
    *and* position, which also spreads rows without a valid id, so no step gathers all rows of an id.
    """
    order = list(rules.input_order)
    place = ["_valid_id", *order]
    checked, _ = staged(checked_records(raw, rules).select(*raw.columns, "_base_reason", "_valid_id"), "checked_records")
    copies = checked.where("_valid_id is not null").groupBy(*place).agg(F.count(F.lit(1)).alias("_copies"))
    kept = copies.groupBy("_valid_id").agg(F.min(F.struct(*order, "_copies")).alias("_k")).select("_valid_id", "_k.*")
    dropped = checked.join(kept, place, "left").where("_copies is null").select(
        *raw.columns, F.coalesce("_base_reason", F.lit(DUPLICATE)).alias("reason"))
    repeated = raw.join(kept.where("_copies > 1").drop("_valid_id"), order).dropDuplicates(order)
    repeated = repeated.withColumn("_copy", F.explode(F.sequence(F.lit(2), F.col("_copies").cast("int"))))
    return dropped.unionByName(repeated.select(*raw.columns, F.lit(DUPLICATE).alias("reason")))


def duplicate_conflicts(normalized: DataFrame, rules: OrderRules = DEFAULT_RULES) -> DataFrame:
    """Order ids with two or more valid rows, how many distinct versions they
    carry, and whether the kept row depends on which duplicate wins.

    Takes normalised rows.  Validity depends only on the grouped columns, so
    rows are grouped first and only valid ones counted; the filter then acts
    on an aggregate Catalyst cannot push down, and every value is parsed
    once.  Both aggregations pre-aggregate map-side.
    """
    versions = normalized.groupBy("order_id", *ORDER_COLUMNS[1:]).agg(
        F.count(F.when(is_valid(rules), 1)).alias("_copies"))
    return (
        versions.filter(F.col("_copies") > 0)
        .groupBy("order_id")
        .agg(F.sum("_copies").cast("bigint").alias("valid_rows"), F.count(F.lit(1)).alias("versions"))
        .filter(F.col("valid_rows") >= 2)
        .withColumn("conflicting", F.col("versions") > 1)
    )


def redelivered_files(raw: DataFrame) -> DataFrame:
    """Landing files in which some line occurs more than once."""
    lines = raw.groupBy("source_file", "line_no").agg(
        F.count(F.lit(1)).alias("_copies"), F.min("received_at").alias("_received_at"))
    return (
        lines.groupBy("source_file")
        .agg(F.min("_received_at").alias("received_at"), F.count(F.lit(1)).alias("records"),
             F.max("_copies").alias("copies"))
        .filter(F.col("copies") > 1)
        .select("source_file", "received_at", "records", "copies")
    )


def utc_date(ts) -> F.Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int"))


def late_arrivals(clean_with_landing: DataFrame, min_days: int = 2) -> DataFrame:
    """Per order day: clean orders, those landing ``min_days`` or more days
    after the order day (UTC), and the latest landing time."""
    landed = utc_date("received_at")
    late = F.datediff(landed, F.col("order_date")) >= min_days
    return clean_with_landing.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(late, 1)).alias("late_orders"),
        F.max("received_at").alias("last_received_at"),
    )


def misdated_orders(clean: DataFrame, rules: OrderRules = DEFAULT_RULES) -> DataFrame:
    """Clean orders dated after the UTC day on which they landed.

    ``clean`` also has the surviving record's ``received_at`` and its date text ``raw_order_date``.  Where that
    text ends in the year, day and month may have been exchanged; ``likely_date`` is the date with both
    changed back, if there is such a day and it is no later than the landing day.
    """
    landed, day = utc_date("received_at"), F.col("order_date")
    other = F.date_format(day, "yyyy-dd-MM").try_cast("date")
    year_last = date_shape("raw_order_date", chars=rules.whitespace).endswith("Y")
    return clean.where(day > landed).select(
        "order_id", "raw_order_date", "order_date", "received_at",
        F.when(year_last & (other <= landed), other).alias("likely_date"), "amount",
    )


def reconcile(clean: DataFrame, summary: DataFrame, rules: OrderRules = DEFAULT_RULES) -> DataFrame:
    """One row comparing clean totals and days with the summary's."""
    left = clean.agg(
        F.sum("amount").cast(rules.total_type).alias("clean_total"),
        F.count_distinct("order_date").alias("clean_days"),
    )
    right = summary.agg(
        F.sum("total_revenue").cast(rules.total_type).alias("summary_total"),
        F.count(F.lit(1)).alias("summary_days"),
    )
    both = left.crossJoin(right)
    ties = (
        F.coalesce(F.col("clean_total"), F.lit(0)) == F.coalesce(F.col("summary_total"), F.lit(0))
    ) & (F.col("clean_days") == F.col("summary_days"))
    return both.select("clean_total", "summary_total", "clean_days", "summary_days", ties.alias("ties"))
