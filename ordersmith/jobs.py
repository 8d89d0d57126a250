"""Ready-to-run order jobs.

Each function takes a ``SparkSession`` and the folder holding the order
tables (``raw_orders.parquet``, ``order_files.parquet``,
``country_aliases.parquet``) and returns a DataFrame.  Jobs that write files
put them under a fresh folder below ``spark.checkpoint.dir`` and return what
they read back.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith import functions as fn
from ordersmith.functions import (
    exceeds,
    has_text,
    iso_date,
    is_allowed,
    map_aliases,
    normalize_code,
    parse_first_date,
    parsed_shape,
    strip_text,
)
from ordersmith.operators import audit, customers, history, legacy, repair
from ordersmith.operators.aggregate import daily_revenue as revenue_per_day
from ordersmith.operators.aggregate import revenue_by, run_counts as count_run, value_counts
from ordersmith.operators.dedupe import dedupe_any, dedupe_first
from ordersmith.operators.lookup import canonical_countries
from ordersmith.operators.normalize import normalize_orders as normalize
from ordersmith.operators.normalize import select_order_columns as select_six
from ordersmith.operators.normalize import trim_identifiers as trim_ids
from ordersmith.operators.ordering import with_position
from ordersmith.plans import clean as plans
from ordersmith.plans import etl, legacy_etl
from ordersmith.rules import DEFAULT_RULES, ORDER_COLUMNS
from ordersmith.session import scratch_path, staged
from ordersmith.sources import landed_csv, sinks
from ordersmith.sources.tables import read_country_aliases, read_order_files, read_raw_orders, read_shop_orders

R = DEFAULT_RULES
RAW_COLUMNS = ("source_file", "line_no", "received_at", *ORDER_COLUMNS, "remarks")


# --- normalisation -----------------------------------------------------------

def normalize_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw record with its six order columns normalised; no row dropped."""
    return normalize(read_raw_orders(spark, tables_dir), R).select("source_file", "line_no", *ORDER_COLUMNS)


def trim_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw record's order and customer ids with edge white space removed."""
    return trim_ids(read_raw_orders(spark, tables_dir), R).select("source_file", "line_no", "order_id", "customer_id")


def select_order_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six raw order columns in fixed order; file, line, time and remarks dropped."""
    return select_six(read_raw_orders(spark, tables_dir))


def normalize_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw status spelling, its code, whether it is accepted, and its row count."""
    spellings = value_counts(read_raw_orders(spark, tables_dir), "status", "raw_status")
    code = normalize_code("raw_status", R.whitespace)
    return spellings.select("raw_status", code.alias("status"), is_allowed(code, R.statuses).alias("accepted"), "rows")


def normalize_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw country spelling with its canonical country by the fixed rules."""
    spellings = value_counts(read_raw_orders(spark, tables_dir), "country", "raw_country")
    return spellings.select(
        "raw_country", map_aliases("raw_country", R.aliases, R.blank_country, R.whitespace).alias("country"), "rows")


def normalize_country_with_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw country spelling canonicalised by the maintained alias table."""
    return canonical_countries(read_raw_orders(spark, tables_dir), read_country_aliases(spark, tables_dir), R)


def parse_order_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw order-date text with its day and the shape it fitted."""
    texts = value_counts(read_raw_orders(spark, tables_dir), "order_date", "raw_order_date")
    return texts.select(
        "raw_order_date",
        parse_first_date("raw_order_date", chars=R.whitespace).alias("order_date"),
        parsed_shape("raw_order_date", chars=R.whitespace).alias("shape"),
        "rows",
    )


def format_iso_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each parsed order day rendered as ``yyyy-MM-dd``, with its raw row count."""
    days = read_raw_orders(spark, tables_dir).select(parse_first_date("order_date", chars=R.whitespace).alias("order_date"))
    return (
        days.filter(F.col("order_date").isNotNull())
        .groupBy("order_date").agg(F.count(F.lit(1)).alias("rows"))
        .select("order_date", iso_date("order_date").alias("iso_text"), "rows")
    )


def parse_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw amount text with its exact money value, or null."""
    texts = value_counts(read_raw_orders(spark, tables_dir), "amount", "raw_amount")
    return texts.select("raw_amount", fn.parse_amount("raw_amount", R.money_type, R.whitespace).alias("amount"), "rows")


def round_money(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct accepted raw amount: exact value, value in cents, and whether rounding changed it."""
    texts = read_raw_orders(spark, tables_dir).select(F.col("amount").alias("raw_amount")).distinct()
    cents = fn.parse_amount("raw_amount", R.money_type, R.whitespace)
    exact = fn.parse_amount("raw_amount", R.exact_type, R.whitespace)
    return (
        texts.select("raw_amount", exact.alias("amount_exact"), cents.alias("amount"))
        .filter(F.col("amount").isNotNull())
        .withColumn("amount", fn.round_money("amount", R.scale, R.money_type))
        .withColumn("changed", F.col("amount") != F.col("amount_exact"))
    )


# --- row checks --------------------------------------------------------------

def _raw_rows(df: DataFrame) -> DataFrame:
    return df.select(*RAW_COLUMNS)


def check_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records whose order id and customer id are both present once trimmed."""
    raw = read_raw_orders(spark, tables_dir)
    return _raw_rows(raw.filter(has_text(strip_text("order_id", R.whitespace), strip_text("customer_id", R.whitespace))))


def check_parsed_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records whose order date and amount both parse."""
    raw = read_raw_orders(spark, tables_dir)
    ok = (parse_first_date("order_date", chars=R.whitespace).isNotNull()
          & fn.parse_amount("amount", R.money_type, R.whitespace).isNotNull())
    return _raw_rows(raw.filter(ok))


def positive_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records whose amount, rounded to cents, is above zero."""
    raw = read_raw_orders(spark, tables_dir)
    return _raw_rows(raw.filter(exceeds(fn.parse_amount("amount", R.money_type, R.whitespace), R.min_amount)))


def allowed_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records whose trimmed, upper-cased status is accepted."""
    raw = read_raw_orders(spark, tables_dir)
    return _raw_rows(raw.filter(is_allowed(normalize_code("status", R.whitespace), R.statuses)))


# --- cleaning ----------------------------------------------------------------

def valid_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised raw records that pass every validity rule, before deduplication."""
    return plans.valid_orders(read_raw_orders(spark, tables_dir), R).select(
        "source_file", "line_no", "received_at", *ORDER_COLUMNS)


def clean_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean orders: the first valid record per order id in input order."""
    return plans.clean_orders(read_raw_orders(spark, tables_dir), R)


def dedupe_any_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ids that survive keeping any one valid row per order id."""
    return dedupe_any(plans.valid_orders(read_raw_orders(spark, tables_dir), R).select("order_id"), ["order_id"])


def dedupe_first_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trimmed order id, the position of its first raw record, with no validation."""
    raw = read_raw_orders(spark, tables_dir).withColumn("order_id", strip_text("order_id", R.whitespace))
    present = raw.filter(has_text("order_id")).select("order_id", *R.input_order)
    return dedupe_first(present, ["order_id"], R.input_order).select(
        "order_id", "source_file", "line_no", "received_at")


def clean_orders_in_input_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean orders numbered by the arrival of their surviving records."""
    survivors = plans.clean_orders(read_raw_orders(spark, tables_dir), R, keep=R.input_order)
    return with_position(survivors, list(R.input_order)).select(*ORDER_COLUMNS, "position")


def duplicate_order_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order ids with several valid records and whether those records disagree."""
    return audit.duplicate_conflicts(normalize(read_raw_orders(spark, tables_dir), R), R)


# --- revenue -----------------------------------------------------------------

def daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact clean revenue per order day."""
    return plans.clean_daily_revenue(read_raw_orders(spark, tables_dir), R)


def daily_revenue_unrounded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per day from unrounded amounts, rounded once per day."""
    return plans.daily_revenue_unrounded(read_raw_orders(spark, tables_dir), R)


def summary_in_date_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue in ascending date order with each day's position."""
    return with_position(plans.clean_daily_revenue(read_raw_orders(spark, tables_dir), R), ["order_date"]).select(
        "order_date", "total_revenue", "position")


def daily_revenue_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean orders and revenue per order day and canonical country."""
    return revenue_by(plans.clean_orders(read_raw_orders(spark, tables_dir), R), ["order_date", "country"], R)


def daily_revenue_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean orders and revenue per order day and status."""
    return revenue_by(plans.clean_orders(read_raw_orders(spark, tables_dir), R), ["order_date", "status"], R)


def unmapped_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries of clean orders that no alias rule produced, with orders and revenue."""
    return plans.country_revenue_outside_aliases(plans.clean_orders(read_raw_orders(spark, tables_dir), R), R)


def monthly_revenue_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean orders and exact revenue per calendar month of the order day and
    canonical country; ``order_month`` is the month's first day."""
    clean = plans.clean_orders(read_raw_orders(spark, tables_dir), R)
    return revenue_by(clean.withColumn("order_month", F.trunc("order_date", "month")),
                      ["order_month", "country"], R)


def customer_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer id of clean orders: orders, exact revenue, first and last order day.

    A two-phase aggregate, so an account that holds a large share of all
    orders is pre-summed in every map task before the shuffle.
    """
    clean = plans.clean_orders(read_raw_orders(spark, tables_dir), R)
    return clean.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("amount").cast(R.total_type).alias("total_revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def customer_id_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer ids of clean orders that differ only in case or dashes, with orders and revenue of each."""
    return customers.customer_id_variants(plans.clean_orders(read_raw_orders(spark, tables_dir), R), R)


def customer_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers by the month of their first clean order, followed through the months after it."""
    return customers.customer_cohorts(plans.clean_orders(read_raw_orders(spark, tables_dir), R), R)


def run_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows read, clean orders kept, and summary days."""
    raw = read_raw_orders(spark, tables_dir)
    return count_run(raw, plans.clean_orders(raw, R))


def revenue_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the daily summary ties out to the clean orders."""
    clean = plans.clean_orders(read_raw_orders(spark, tables_dir), R)
    return audit.reconcile(clean, revenue_per_day(clean, R), R)


# --- audits ------------------------------------------------------------------

def order_reject_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows per reason they were dropped or kept."""
    return audit.reason_totals(read_raw_orders(spark, tables_dir), R)


def landing_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file: rows read, kept, duplicates and rejected."""
    return audit.landing_file_totals(read_raw_orders(spark, tables_dir), R)


def late_arrival_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order day, clean orders that landed two or more days after it."""
    survivors = plans.clean_orders(read_raw_orders(spark, tables_dir), R, keep=("received_at",))
    return audit.late_arrivals(survivors)


def misdated_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean orders dated after they landed, with the date that was probably meant."""
    raw = read_raw_orders(spark, tables_dir).withColumn("raw_order_date", F.col("order_date"))
    return audit.misdated_orders(plans.clean_orders(raw, R, keep=("raw_order_date", "received_at")), R)


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing files whose records were loaded more than once."""
    return audit.redelivered_files(read_raw_orders(spark, tables_dir))


# --- landed CSV files ----------------------------------------------------------

def _parsed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of all landed CSV files, parsed once for everything that follows."""
    return staged(landed_csv.parse_files(read_order_files(spark, tables_dir)), "landed_records")[0]


def read_order_csv_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of landed CSV files bound by their own headers, every column as text.

    Files that lack a required column are reported in the log.
    """
    parsed = _parsed_files(spark, tables_dir)
    landed_csv.report_rejected(parsed)
    return landed_csv.landed_records(parsed).select("file_name", "record_no", *ORDER_COLUMNS)


def csv_file_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: data records, missing required columns, acceptance and BOM."""
    return landed_csv.file_report(landed_csv.parse_files(read_order_files(spark, tables_dir)))


def clean_orders_from_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean orders from landed CSV files, first valid record per id in landing order."""
    records = landed_csv.landed_records(landed_csv.parse_files(read_order_files(spark, tables_dir)))
    return plans.clean_orders(landed_csv.as_raw_orders(records), R)


# --- written outputs -------------------------------------------------------------

def write_clean_orders_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean orders written as CSV with a header, then read back as text."""
    path = scratch_path(spark, "clean_orders_csv")
    sinks.write_clean_orders(plans.clean_orders(read_raw_orders(spark, tables_dir), R), path)
    return sinks.read_csv_text(spark, path).select(*ORDER_COLUMNS)


def write_daily_summary_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily summary written as CSV in date order, read back with each row's
    position in file-name and line order."""
    path = scratch_path(spark, "daily_summary_csv")
    sinks.write_daily_summary(plans.clean_daily_revenue(read_raw_orders(spark, tables_dir), R), path)
    read = sinks.read_in_file_order(spark, path)
    return with_position(read, ["_file", "_row"]).select("order_date", "total_revenue", "position")


def orders_etl_full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily job: clean all raw orders, write clean orders and the summary, report counts."""
    out = scratch_path(spark, "orders_etl")
    return etl.run_orders_etl(read_raw_orders(spark, tables_dir), f"{out}/clean_orders", f"{out}/daily_summary", R)


def orders_etl_from_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily job fed from landed CSV files, with a report on the files beside its outputs."""
    out = scratch_path(spark, "orders_etl_csv")
    parsed = _parsed_files(spark, tables_dir)
    landed_csv.report_rejected(parsed).write.parquet(f"{out}/file_report")
    raw = landed_csv.as_raw_orders(landed_csv.landed_records(parsed))
    return etl.run_orders_etl(raw, f"{out}/clean_orders", f"{out}/daily_summary", R)


# --- earlier versions of the job -------------------------------------------------

def legacy_orders_etl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The original row-at-a-time job: clean rows (float amounts) written in
    input order and its daily totals in date order; returns the clean rows
    read back."""
    out = scratch_path(spark, "legacy_etl")
    legacy_etl.write_legacy_outputs(read_raw_orders(spark, tables_dir), f"{out}/clean_orders", f"{out}/daily_summary", R)
    return legacy_etl.read_legacy_clean(spark, f"{out}/clean_orders")


def legacy_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily totals under the original rules: unrounded floats summed, then rounded."""
    return legacy.legacy_daily_summary(read_raw_orders(spark, tables_dir), R)


def legacy_parity_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-by-day comparison of the original totals with the current totals."""
    raw = read_raw_orders(spark, tables_dir)
    return legacy.legacy_parity(legacy.legacy_daily_summary(raw, R), plans.clean_daily_revenue(raw, R))


def modern_orders_etl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows under the first Spark rewrite's rules, exactly as it behaves."""
    return legacy.modern_clean_orders(read_raw_orders(spark, tables_dir), R)


# --- records set aside ---------------------------------------------------------------

def rejected_orders_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dropped raw record with its reason, written to a quarantine table."""
    held = audit.quarantine(read_raw_orders(spark, tables_dir), R)
    return staged(held.select("source_file", "line_no", "received_at", "reason", *ORDER_COLUMNS), "quarantine")[0]


def quarantine_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders recovered from the quarantine by repairing their amounts.

    Writes the clean table with these orders added, its daily summary, and the quarantine without the
    records that were loaded.
    """
    out = scratch_path(spark, "quarantine_replay")
    raw = read_raw_orders(spark, tables_dir)
    clean, _ = staged(plans.clean_orders(raw, R), "replay_clean")
    held, _ = staged(audit.quarantine(raw, R), "replay_quarantine")
    recovered, _ = staged(repair.recovered_orders(held, clean, R), "replay_recovered")
    full = clean.unionByName(recovered.select(*ORDER_COLUMNS))
    sinks.write_clean_orders(full, f"{out}/clean_orders")
    sinks.write_daily_summary(revenue_per_day(full, R), f"{out}/daily_summary")
    repair.without_loaded(held, recovered, R).write.parquet(f"{out}/quarantine")
    return recovered.select(*ORDER_COLUMNS)


def amount_repairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw amounts of the order feed and the web shops that a named repair would read."""
    amounts = read_raw_orders(spark, tables_dir).select("amount")
    return repair.amount_repairs(amounts.unionByName(read_shop_orders(spark, tables_dir).select("amount")), R)


def orders_etl_with_amount_repairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily job with repaired amounts; returns the days whose published figures change."""
    out = scratch_path(spark, "repaired_etl")
    raw = read_raw_orders(spark, tables_dir)
    repaired, _ = staged(plans.clean_orders(repair.with_repaired_amounts(raw, R), R), "repaired_clean")
    etl.run_orders_etl(raw, f"{out}/clean_orders", f"{out}/daily_summary", R, clean=repaired)
    return repair.changed_days(plans.clean_orders(raw, R), repaired, R)


# --- all sources ---------------------------------------------------------------------

def _clean_shop_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    rules = replace(R, input_order=("exported_at", "record_id"))
    return plans.clean_orders(repair.with_repaired_amounts(read_shop_orders(spark, tables_dir), rules), rules, keep=("exported_at",))


def shop_orders_onboarding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean orders of the web shops' exports, with amounts such as ``1.234,50 €`` read as meant."""
    return _clean_shop_orders(spark, tables_dir).select(*ORDER_COLUMNS)


def orders_etl_all_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One clean table and one daily summary from the order feed, the partners' CSV files and the web shops.

    An order that several sources have is taken from the one where it landed first.
    """
    out = scratch_path(spark, "all_sources_etl")
    parsed = _parsed_files(spark, tables_dir)
    landed_csv.report_rejected(parsed).write.parquet(f"{out}/file_report")
    partners = landed_csv.as_raw_orders(landed_csv.landed_records(parsed))
    sources = {
        "raw_orders": plans.clean_orders(read_raw_orders(spark, tables_dir), R, keep=("received_at",)),
        "order_files": plans.clean_orders(partners, R, keep=("received_at",)),
        "shop_orders": _clean_shop_orders(spark, tables_dir).withColumnRenamed("exported_at", "received_at"),
    }
    every = reduce(DataFrame.unionByName, (
        clean.select("*", F.lit(name).alias("source"), F.lit(place).alias("_place"))
        for place, (name, clean) in enumerate(sources.items())
    ))
    first = dedupe_first(every, ["order_id"], ["received_at", "_place"]).select(*ORDER_COLUMNS, "source")
    combined, _ = staged(first, "all_sources_clean")
    summary = revenue_per_day(combined, R)
    etl.publish_summary_check(combined, summary, R)
    sinks.write_clean_orders(combined, f"{out}/clean_orders")
    sinks.write_daily_summary(summary, f"{out}/daily_summary")
    return combined


# --- history of orders and totals ------------------------------------------------------

def order_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every order, with the time from and to which it was the latest."""
    return history.order_versions(read_raw_orders(spark, tables_dir), R)


def no_longer_accepted_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean orders whose latest record has lost its accepted status, such as later cancellations."""
    raw = read_raw_orders(spark, tables_dir)
    return history.no_longer_accepted(raw, plans.clean_orders(raw, R), R)


def revenue_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each order day's published revenue grew from one daily run to the next."""
    clean = plans.clean_orders(read_raw_orders(spark, tables_dir), R, keep=("received_at",))
    return history.revenue_restatements(clean, R)


def migration_order_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders on which the original job and the current rules disagree."""
    raw = read_raw_orders(spark, tables_dir)
    return legacy.order_differences(legacy.legacy_clean_orders(raw, R), plans.clean_orders(raw, R))
