"""The full-refresh order job: read, clean, write clean orders and the daily
summary, report counts.

Run shape:

1. The clean orders are computed once and staged as Parquet below
   ``spark.checkpoint.dir``.  The staged copy is the single snapshot both
   outputs come from, so a retried task can never make the summary disagree
   with the clean table, and the cleaning shuffle runs once.
2. The summary is aggregated from the staged rows and reconciled against
   them; publication stops with an error if they do not tie out.
3. Both outputs are written with Spark's overwrite mode, which replaces
   whatever an earlier or stopped run left at the paths.  A rerun over the
   same input therefore leaves the same content.  The staged copy is then deleted.
"""

from __future__ import annotations

import logging
import posixpath
import time
from collections.abc import Callable, Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.operators.aggregate import daily_revenue
from ordersmith.operators.audit import reconcile
from ordersmith.plans.clean import clean_orders
from ordersmith.rules import DEFAULT_RULES, ORDER_COLUMNS, OrderRules
from ordersmith.session import remove_staged, staged
from ordersmith.sources.csv_files import read_raw_csv
from ordersmith.sources.sinks import read_csv_text, write_clean_orders, write_daily_summary
from ordersmith.sources.tables import require_columns

log = logging.getLogger(__name__)

COUNTS_SCHEMA = "rows_in bigint, rows_clean bigint, summary_days bigint"


class ReconciliationError(RuntimeError):
    """The daily summary does not tie out to the clean orders."""


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as its file system names it: with scheme and host, absolute, no ``..``."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    uri = folder.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(folder).toUri()
    return f"{uri.getScheme()}://{uri.getAuthority() or ''}{posixpath.normpath(uri.getPath())}"


def input_roots(df: DataFrame) -> list[str]:
    """The files and folders that ``df`` was told to read, not the files in them."""
    roots = []
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    for k in range(leaves.size()):
        if leaves.apply(k).getClass().getSimpleName() == "LogicalRelation":
            relation = leaves.apply(k).relation()
            if relation.getClass().getSimpleName() == "HadoopFsRelation":
                paths = relation.location().rootPaths()
                roots += [paths.apply(n).toString() for n in range(paths.size())]
    return roots


def refuse_overlaps(spark: SparkSession, outputs: Iterable[str], inputs: Iterable[str]) -> None:
    """Fail when an output path overlaps an input or another output, since an
    overwrite deletes the target first."""
    def overlap(a: str, b: str) -> bool:
        a, b = f"{qualified(spark, a).rstrip('/')}/", f"{qualified(spark, b).rstrip('/')}/"
        return a.startswith(b) or b.startswith(a)

    outputs, inputs = list(outputs), list(inputs)
    for i, out in enumerate(outputs):
        for other in outputs[i + 1:]:
            if overlap(out, other):
                raise ValueError(f"output paths overlap: {out} and {other}")
        for src in inputs:
            if overlap(out, src):
                raise ValueError(f"output path {out} overlaps input {src}")


def publish_summary_check(clean: DataFrame, summary: DataFrame, rules: OrderRules = DEFAULT_RULES) -> dict:
    """Reconcile the summary with the clean rows; raise when they do not tie."""
    row = reconcile(clean, summary, rules).first().asDict()
    if not row["ties"]:
        raise ReconciliationError(f"summary does not tie out to clean orders: {row}")
    return row


def run_orders_etl(raw: DataFrame, clean_path: str, summary_path: str,
                   rules: OrderRules = DEFAULT_RULES, steps: tuple = ("clean", "summary"),
                   clean: DataFrame | None = None) -> DataFrame:
    """Full refresh from raw records (any DataFrame with the six text columns).

    Returns one row: raw rows read, clean rows written, summary days written.
    ``steps`` selects which outputs to write; ``clean`` may pass already
    cleaned rows (for sources with their own input order).
    """
    require_columns(raw)
    spark = raw.sparkSession
    refuse_overlaps(spark, [clean_path, summary_path], input_roots(raw))
    rows_in = raw.count()
    snapshot, folder = staged(clean if clean is not None else clean_orders(raw, rules), "orders_etl_clean")
    summary = daily_revenue(snapshot, rules)
    checked = publish_summary_check(snapshot, summary, rules)
    if "clean" in steps:
        write_clean_orders(snapshot, clean_path)
    if "summary" in steps:
        write_daily_summary(summary, summary_path)
    # Both outputs are written from the staged snapshot, so its row count and
    # the reconciled day count are the written counts.
    rows_clean, days = snapshot.count(), checked["summary_days"]
    remove_staged(spark, folder)
    log.info("orders job: %d rows in, %d clean, %d days", rows_in, rows_clean, days)
    return spark.createDataFrame([(rows_in, rows_clean, days)], COUNTS_SCHEMA)


def run_csv_folder_etl(spark: SparkSession, folder: str, clean_path: str, summary_path: str,
                       rules: OrderRules = DEFAULT_RULES) -> DataFrame:
    """Full refresh from a folder of CSV files with headers.

    Input order is that of the files by path, then of the records in each.  Fields may hold
    line breaks, so each file is read by one task.
    """
    raw = read_raw_csv(spark, folder, multiline=True, order_column="seq")
    return run_orders_etl(raw, clean_path, summary_path, replace(rules, input_order=("seq",)))


def read_clean_output(spark, clean_path: str, rules: OrderRules = DEFAULT_RULES) -> DataFrame:
    """The written clean table, typed again (date and money)."""
    return read_csv_text(spark, clean_path).select(
        *[F.col(c) for c in ORDER_COLUMNS[:3]],
        F.col("order_date").cast("date").alias("order_date"),
        F.col("amount").cast(rules.money_type).alias("amount"),
        F.col("status"),
    )


def read_summary_output(spark, summary_path: str, rules: OrderRules = DEFAULT_RULES) -> DataFrame:
    """The written summary, typed again."""
    return read_csv_text(spark, summary_path).select(
        F.col("order_date").cast("date").alias("order_date"),
        F.col("total_revenue").cast(rules.total_type).alias("total_revenue"),
    )


def with_retries(attempt: Callable[[], DataFrame], retries: int = 2, delay_seconds: float = 300.0,
                 alert: Callable[[BaseException], None] | None = None,
                 sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Run ``attempt``; retry a failure up to ``retries`` times, ``delay_seconds``
    apart; after the last failed attempt call ``alert`` once and re-raise.

    Each attempt is a full refresh, so whatever a failed attempt left behind
    is replaced by the attempt that succeeds.
    """
    for n in range(retries + 1):
        try:
            return attempt()
        except Exception as exc:
            log.warning("attempt %d of %d failed: %s", n + 1, retries + 1, exc)
            if n == retries:
                if alert is not None:
                    alert(exc)
                raise
            sleep(delay_seconds)
    raise AssertionError("unreachable")
