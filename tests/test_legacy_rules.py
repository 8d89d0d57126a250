"""The two earlier versions of the job on made-up records with known results."""

from __future__ import annotations

import csv
import datetime as dt
import math
import os

import pytest

from order_support import tables_dir
from ordersmith.operators import legacy
from ordersmith.plans import legacy_etl
from ordersmith.plans.clean import clean_daily_revenue, clean_orders
from ordersmith.sources.tables import read_raw_orders

RAW_SCHEMA = ("source_file string, line_no int, received_at timestamp, order_id string, customer_id string, "
              "country string, order_date string, amount string, status string, remarks string")
T0 = dt.datetime(2031, 1, 1)


def records(spark, rows):
    """Records in input order from (order id, customer, country, date, amount, status)."""
    return spark.createDataFrame([("f", n, T0, *row, None) for n, row in enumerate(rows, 2)], RAW_SCHEMA)


ORIGINAL = [
    ("\t1 ", " C1", " us ", "2031-1-5", "1,234.5", " paid "),
    ("1", "C2", "uk", "2031-01-06", "7", "paid"),
    ("2", "C1", "", "01/05/2031", "2.675", "shipped"),
    ("3", "C1", "   ", "2031/01/05", "1_000", "PAID"),
    ("4", "C1", "u.s.", "05-01-2031", " NaN", "paid"),
    ("5", "C1", "Ghana", "2031-01-07", "Infinity", "paid"),
    ("6", "C1", "gh", "2031-01-07", "0.001", "paid"),
    ("7", "C1", "gh", "2031-01-07", "0x10", "paid"),
    ("8", "C1", "gh", "2031-01-07", "12d", "paid"),
    ("9", "C1", "gh", "2031-01-07", "-5", "paid"),
    ("10", "C1", "gh", "2031-02-30", "5", "paid"),
    ("11", "C1", "gh", "2031-01-08", "bad", "paid"),
    ("11", "C3", None, "2031-01-08", "0.125", "paid"),
    ("12", None, "gh", "2031-01-08", "5", "paid"),
    (None, "C1", "gh", "2031-01-08", "5", "paid"),
    ("13", "C1", "gh", "2031-01-08", "5", "pending"),
    ("14", "C1", "gh", "2031-01-08", "1.5e1", "Shipped"),
]
KEPT = {
    "1": ("C1", "USA", "2031-01-05", 1234.5, "PAID"),
    "2": ("C1", "UNKNOWN", "2031-01-05", 2.67, "SHIPPED"),
    "3": ("C1", "", "2031-01-05", 1000.0, "PAID"),
    "4": ("C1", "U.S.", "2031-01-05", "nan", "PAID"),
    "5": ("C1", "GHANA", "2031-01-07", math.inf, "PAID"),
    "6": ("C1", "GHANA", "2031-01-07", 0.0, "PAID"),
    "11": ("C3", "UNKNOWN", "2031-01-08", 0.12, "PAID"),
    "14": ("C1", "GHANA", "2031-01-08", 15.0, "SHIPPED"),
}


def test_original_rules(spark):
    raw = records(spark, ORIGINAL)
    got = {r.order_id: tuple("nan" if v != v else v for v in r[1:]) for r in legacy.legacy_clean_orders(raw).collect()}
    assert got == KEPT
    totals = {r.order_date: r.total_revenue for r in legacy.legacy_daily_summary(raw).collect()}
    assert math.isnan(totals.pop("2031-01-05"))
    assert totals == {"2031-01-07": math.inf, "2031-01-08": pytest.approx(15.12)}


def test_days_that_differ_are_flagged(spark):
    raw = records(spark, ORIGINAL)
    rows = legacy.legacy_parity(legacy.legacy_daily_summary(raw), clean_daily_revenue(raw)).collect()
    assert {str(r.order_date): r.differs for r in rows} == {"2031-01-05": True, "2031-01-07": True, "2031-01-08": True}
    same = records(spark, ORIGINAL[:1])
    rows = legacy.legacy_parity(legacy.legacy_daily_summary(same), clean_daily_revenue(same)).collect()
    assert [(r.legacy_revenue, str(r.total_revenue), r.differs) for r in rows] == [(1234.5, "1234.50", False)]


def test_orders_that_differ_are_explained(spark):
    raw = records(spark, [*ORIGINAL, ("15", "C5", "us", "2031-01-09", "1e-3", "paid"), ("15", "C6", "uk", "2031-01-10", "8", "paid")])
    rows = legacy.order_differences(legacy.legacy_clean_orders(raw), clean_orders(raw)).collect()
    got = {r.order_id: (r.kept_by, r.differing, str(r.legacy_amount), str(r.new_amount)) for r in rows}
    assert got == {
        "2": ("both", ["amount"], "2.67", "2.68"),
        "3": ("legacy", [], "1000.0", "None"),
        "4": ("legacy", [], "nan", "None"),
        "5": ("legacy", [], "inf", "None"),
        "6": ("legacy", [], "0.0", "None"),
        "11": ("both", ["amount"], "0.12", "0.13"),
        "15": ("both", ["customer_id", "country", "order_date", "amount"], "0.0", "8.00"),
    }


def test_outputs_are_written_in_input_and_date_order(spark, tmp_path):
    raw = read_raw_orders(spark, tables_dir("odd"))
    clean_path, summary_path = str(tmp_path / "clean"), str(tmp_path / "summary")
    legacy_etl.write_legacy_outputs(raw, clean_path, summary_path)
    kept = legacy.legacy_kept_rows(raw).orderBy("received_at", "source_file", "line_no")
    ids, dates = [], []
    for folder, found in ((clean_path, ids), (summary_path, dates)):
        for name in sorted(n for n in os.listdir(folder) if n.startswith("part-")):
            with open(os.path.join(folder, name), encoding="utf-8", newline="") as file:
                found += [row[0] for row in list(csv.reader(file))[1:]]
    assert ids == [r.order_id for r in kept.collect()]
    assert dates == sorted(dates) and dates
    back = {r.order_id: str(r.amount) for r in legacy_etl.read_legacy_clean(spark, clean_path).collect()}
    assert back == {r.order_id: str(r.amount) for r in legacy.legacy_clean_orders(raw).collect()}


def test_first_rewrite_behaves_as_written(spark):
    raw = records(spark, [
        ("1", "C1", " us ", "2031-01-05", "1,234.5", " paid "),
        ("2", "C1", "us", "2031-1-5", "5", "paid"),
        ("3", "C1", "us", "2031-01-05", "5", "\tpaid"),
        ("4", "C1", "\tgh", "01/05/2031", "2.675", "shipped"),
        ("5", "C1", "uk", " 2031-01-05", "5", "paid"),
        ("6", "C1", "  ", "05-01-2031", "12d", "paid"),
        ("7", "C1", "  ", "2031/01/05", "7", "PAID"),
    ])
    assert {r.order_id: tuple(r)[1:] for r in legacy.modern_clean_orders(raw).collect()} == {
        "1": ("C1", "USA", "2031-01-05", 1234.5, "PAID"),
        "4": ("C1", "\tGH", "2031-01-05", 2.68, "SHIPPED"),
        "6": ("C1", "UNKNOWN", "2031-01-05", 12.0, "PAID"),
        "7": ("C1", "UNKNOWN", "2031-01-05", 7.0, "PAID"),
    }
    totals = {r.order_date: r.total_revenue for r in legacy.modern_daily_summary(raw).collect()}
    assert totals == {"2031-01-05": pytest.approx(1234.5 + 2.68 + 12 + 7)}
