"""CSV files on storage: header binding, quoting, and first-wins in file order."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from ordersmith.plans.clean import clean_orders
from ordersmith.rules import OrderRules
from ordersmith.sources.csv_files import read_raw_csv

HEADER = "order_id,customer_id,country,order_date,amount,status"


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    return path


def test_reordered_and_extra_columns_bind_by_name(spark):
    d = tempfile.mkdtemp()
    p = _write(d, "a.csv", "status,comment,amount,order_date,country,customer_id,order_id\npaid,x,5,2031-01-01,us,C1,1\n")
    row = read_raw_csv(spark, p, order_column=None).first()
    assert row.asDict() == {"order_id": "1", "customer_id": "C1", "country": "us", "order_date": "2031-01-01",
                            "amount": "5", "status": "paid"}


def test_missing_required_column_is_named(spark):
    d = tempfile.mkdtemp()
    p = _write(d, "a.csv", "order_id,customer_id,country,order_date,amount\n1,C1,us,2031-01-01,5\n")
    with pytest.raises(ValueError, match="status"):
        read_raw_csv(spark, p)


def test_byte_order_mark_and_quoting(spark):
    d = tempfile.mkdtemp()
    p = _write(d, "a.csv", "\ufeff" + HEADER + '\n"1","C1","a, ""b""",2031-01-01,"1,234.50",paid\n')
    row = read_raw_csv(spark, p, order_column=None).first()
    assert row.order_id == "1" and row.country == 'a, "b"' and row.amount == "1,234.50"


def test_quoted_newline_needs_multiline(spark):
    d = tempfile.mkdtemp()
    p = _write(d, "a.csv", HEADER + '\n1,C1,"line\nbreak",2031-01-01,5,paid\n')
    rows = read_raw_csv(spark, p, multiline=True, order_column=None).collect()
    assert len(rows) == 1 and rows[0].country == "line\nbreak"


def test_blank_short_and_long_records(spark):
    d = tempfile.mkdtemp()
    p = _write(d, "a.csv", HEADER + "\n\n1,C1\n2,C2,us,2031-01-01,5,paid,extra,more\n")
    rows = sorted(read_raw_csv(spark, p, order_column=None).collect(), key=lambda r: r.order_id)
    assert [tuple(r) for r in rows] == [("1", "C1", None, None, None, None),
                                        ("2", "C2", "us", "2031-01-01", "5", "paid")]


def test_header_only_file_gives_no_rows(spark):
    d = tempfile.mkdtemp()
    p = _write(d, "a.csv", HEADER + "\n")
    assert read_raw_csv(spark, p).count() == 0


def test_files_with_differently_ordered_headers_fail(spark):
    d = tempfile.mkdtemp()
    _write(d, "a.csv", HEADER + "\n1,C1,us,2031-01-01,5,paid\n")
    _write(d, "b.csv", "customer_id,order_id,country,order_date,amount,status\nC2,2,us,2031-01-01,5,paid\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_raw_csv(spark, d).collect()


def test_first_row_in_file_order_wins_across_files_and_splits(spark):
    d = tempfile.mkdtemp()
    _write(d, "a.csv", HEADER + "\nDUP,C-A,us,2031-01-01,1.00,paid\n")
    filler = "".join(f"F{i},C1,us,2031-01-01,2.00,paid\n" for i in range(40000))
    _write(d, "b.csv", HEADER + "\n" + filler + "DUP,C-B,us,2031-01-01,9.00,paid\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200000")
    try:
        raw = read_raw_csv(spark, d)
        assert raw.rdd.getNumPartitions() > 2
        clean = clean_orders(raw, OrderRules(), order_by=("seq",))
        assert clean.filter("order_id = 'DUP'").first().customer_id == "C-A"
        assert clean.count() == 40001
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
