"""The full-refresh job: outputs, reruns, refusals and retries."""

from __future__ import annotations

import os
import tempfile

import pytest

from order_support import rows_of, tables_dir
from ordersmith.operators.aggregate import daily_revenue, run_counts
from ordersmith.plans import etl
from ordersmith.plans.clean import clean_orders
from ordersmith.sources.tables import read_raw_orders


@pytest.fixture(scope="module")
def raw(spark):
    return read_raw_orders(spark, tables_dir("odd"))


def _out():
    return tempfile.mkdtemp(prefix="ordersmith-etl-")


def test_summary_files_read_in_name_order_give_ascending_dates(spark, raw):
    out = _out()
    etl.run_orders_etl(raw, os.path.join(out, "c"), os.path.join(out, "s"))
    parts = sorted(p for p in os.listdir(os.path.join(out, "s")) if p.startswith("part-"))
    dates = []
    for p in parts:
        with open(os.path.join(out, "s", p), encoding="utf-8") as fh:
            lines = fh.read().splitlines()
        assert lines[0] == "order_date,total_revenue"
        dates += [line.split(",")[0] for line in lines[1:]]
    assert dates == sorted(dates) and len(dates) == len(set(dates))


def test_header_only_input_gives_empty_outputs(spark):
    raw = spark.createDataFrame([], "source_file string, line_no int, received_at timestamp, order_id string, "
                                    "customer_id string, country string, order_date string, amount string, "
                                    "status string")
    out = _out()
    counts = etl.run_orders_etl(raw, os.path.join(out, "c"), os.path.join(out, "s")).first()
    assert tuple(counts) == (0, 0, 0)


def test_refuses_overlapping_paths(spark, raw):
    out = _out()
    with pytest.raises(ValueError, match="overlap"):
        etl.run_orders_etl(raw, os.path.join(out, "x"), os.path.join(out, "x", "summary"))
    with pytest.raises(ValueError, match="overlap"):
        etl.run_orders_etl(raw, os.path.join(tables_dir("odd"), "raw_orders.parquet"), os.path.join(out, "s"))


def test_refuses_other_spellings_of_an_input_path(spark, raw, monkeypatch):
    out = _out()
    folder = os.path.join(out, "raw orders")
    raw.limit(5).write.parquet(folder)
    again = spark.read.parquet(folder)
    for spelling in (folder, f"file://{folder}", os.path.relpath(folder), f"{folder}/../raw orders/", f"{folder}/x"):
        with pytest.raises(ValueError, match="overlap"):
            etl.run_orders_etl(again, spelling, os.path.join(out, "s"))
    assert again.count() == 5


def test_staged_copy_is_deleted(spark, raw):
    staging = os.path.join(spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir"), "ordersmith",
                           "orders_etl_clean").removeprefix("file:")
    out = _out()
    before = set(os.listdir(staging)) if os.path.isdir(staging) else set()
    etl.run_orders_etl(raw, os.path.join(out, "c"), os.path.join(out, "s"))
    assert set(os.listdir(staging)) == before


def test_folder_of_csv_files(spark):
    folder = tempfile.mkdtemp(prefix="ordersmith-csv-")
    header = "order_id,customer_id,country,order_date,amount,status,remarks\n"
    # Made-up records: a line break inside a field, an id sent twice, an invalid first copy.
    files = {"b.csv": 'A1,C9,us,2031-01-02,99,paid,later copy\nA2,C2,uk,2031-01-02,"1,000.50",shipped,\n',
             "a.csv": 'A1,C1,us,2031-01-01,5,paid,"two\nlines, ""quoted"""\nA2,C2,uk,2031-01-02,bad,paid,\n'}
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as file:
            file.write(header + text)
    out = _out()
    counts = etl.run_csv_folder_etl(spark, folder, f"{out}/c", f"{out}/s").first()
    assert tuple(counts) == (4, 2, 2)
    rows = [tuple(map(str, r)) for r in etl.read_clean_output(spark, f"{out}/c").collect()]
    assert sorted(rows) == [("A1", "C1", "USA", "2031-01-01", "5.00", "PAID"), ("A2", "C2", "UK", "2031-01-02", "1000.50", "SHIPPED")]


@pytest.mark.skipif("SAMPLE_ORDERS_DIR" not in os.environ, reason="no sample of the original job's files is given")
def test_sample_files_of_the_original_job(spark):
    """The folder holds raw_orders.csv, and clean_orders.csv and daily_summary.csv as the original job wrote them."""
    sample, out = os.environ["SAMPLE_ORDERS_DIR"], _out()
    etl.run_csv_folder_etl(spark, os.path.join(sample, "raw_orders.csv"), f"{out}/c", f"{out}/s")
    assert rows_of(etl.read_clean_output(spark, f"{out}/c")) == \
        rows_of(etl.read_clean_output(spark, os.path.join(sample, "clean_orders.csv")))
    assert rows_of(etl.read_summary_output(spark, f"{out}/s")) == \
        rows_of(etl.read_summary_output(spark, os.path.join(sample, "daily_summary.csv")))


def test_names_missing_required_columns(spark, raw):
    with pytest.raises(ValueError, match="amount, status"):
        etl.run_orders_etl(raw.drop("status", "amount"), os.path.join(_out(), "c"), os.path.join(_out(), "s"))


def test_publication_blocked_when_summary_does_not_tie(spark, raw):
    clean = clean_orders(raw)
    summary = daily_revenue(clean).limit(3)
    with pytest.raises(etl.ReconciliationError):
        etl.publish_summary_check(clean, summary)


def test_retries_then_succeeds():
    calls, sleeps, alerts = [], [], []

    def attempt():
        calls.append(1)
        if len(calls) < 3:
            raise RuntimeError("transient")
        return "done"

    assert etl.with_retries(attempt, retries=2, delay_seconds=300, alert=alerts.append, sleep=sleeps.append) == "done"
    assert len(calls) == 3 and sleeps == [300, 300] and alerts == []


def test_alerts_once_after_last_failure():
    sleeps, alerts = [], []

    def attempt():
        raise RuntimeError("down")

    with pytest.raises(RuntimeError):
        etl.with_retries(attempt, retries=2, delay_seconds=300, alert=alerts.append, sleep=sleeps.append)
    assert sleeps == [300, 300] and len(alerts) == 1
