"""Inputs where one group holds a third of all rows: identical copies of one
record, one order id on many lines, and blank ids.  Made up for the test."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from ordersmith.operators.audit import landing_file_totals, quarantine, reason_totals
from ordersmith.plans.clean import clean_orders

RAW_SCHEMA = ("source_file string, line_no int, received_at timestamp, order_id string, customer_id string, "
              "country string, order_date string, amount string, status string, remarks string")
T0 = dt.datetime(2031, 6, 1)


@pytest.fixture(scope="module")
def hot(spark):
    rows = []
    copy = ("copies.csv", 2, T0, "HOT1", "C1", "us", "2031-05-31", "10.00", "paid", None)
    rows += [copy] * 900
    rows += [("lines.csv", 2 + i, T0 + dt.timedelta(hours=1), "HOT2", "C2", "uk", "2031-05-30",
              f"{1 + i % 7}.00", "paid" if i % 5 else "pending", None) for i in range(900)]
    rows += [("blank.csv", 2 + i, T0, "  " if i % 2 else None, "C3", "gh", "2031-05-29", "1.00", "paid", None)
             for i in range(900)]
    rows += [("other.csv", 2 + i, T0 + dt.timedelta(days=1), f"N{i % 250}", "C4", "us", "2031-05-28",
              "3.00" if i % 4 else "bad", "shipped", None) for i in range(300)]
    return spark.createDataFrame(rows, RAW_SCHEMA).repartition(7)


def test_clean_orders_under_hot_keys(hot):
    got = {r.order_id: (r.customer_id, str(r.amount)) for r in clean_orders(hot).collect()}
    assert got["HOT1"] == ("C1", "10.00")
    assert got["HOT2"] == ("C2", "2.00")
    assert len(got) == 2 + len({f"N{i % 250}" for i in range(300) if i % 4})


def test_quarantine_holds_every_row_that_is_not_kept(hot):
    by_totals = {r.reason: r.rows for r in reason_totals(hot).collect()}
    held = Counter(r.reason for r in quarantine(hot).collect())
    assert held == {reason: n for reason, n in by_totals.items() if n and reason != "kept"}
    assert sum(by_totals.values()) == 3000
    assert by_totals["missing_order_id"] == 900
    assert by_totals["kept"] == clean_orders(hot).count()
    assert by_totals["duplicate_id"] == 899 + (720 - 1) + (225 - len({i % 250 for i in range(300) if i % 4}))


def test_file_report_under_hot_keys(hot):
    got = {r.source_file: (r.rows, r.kept, r.duplicates, r.rejected) for r in landing_file_totals(hot).collect()}
    assert got["copies.csv"] == (900, 1, 899, 0)
    assert got["lines.csv"] == (900, 1, 719, 180)
    assert got["blank.csv"] == (900, 0, 0, 900)
    held = Counter((r.source_file, r.reason) for r in quarantine(hot).collect())
    assert all(held[f, "duplicate_id"] == duplicates for f, (_, _, duplicates, _) in got.items())
