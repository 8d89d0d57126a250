"""Cleaning rules on small hand-built rows, including odd ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordersmith import functions as fn
from ordersmith.operators.aggregate import daily_revenue, run_counts
from ordersmith.operators.audit import quarantine, reason_totals
from ordersmith.plans.clean import clean_orders, daily_revenue_unrounded
from ordersmith.rules import DEFAULT_RULES, OrderRules, UNICODE_WHITESPACE

RAW_SCHEMA = ("source_file string, line_no int, received_at timestamp, order_id string, customer_id string, "
              "country string, order_date string, amount string, status string, remarks string")
T0 = dt.datetime(2031, 3, 10, 8, 0, 0)

# (order_id, customer_id, country, order_date, amount, status, expected clean row or None)
EDGE_ROWS = [
    ("A1", " C1 ", " u.s.a ", "2031-03-04", "1,234.50", " paid ", ("USA", dt.date(2031, 3, 4), "1234.50", "PAID")),
    ("A1", "C2", "uk", "2031-03-05", "9.00", "PAID", None),
    ("A2", "C1", "gh", "2031-03-04", "5.00", "pending", None),
    ("A2", "C1", "gh", "03/04/2031", "6.00", "shipped", ("GHANA", dt.date(2031, 3, 4), "6.00", "SHIPPED")),
    (" A2 ", "C1", "gh", "2031-03-04", "7.00", "PAID", None),
    ("A3", "C1", "  ", "03-04-2031", "2.675", "PAID", ("UNKNOWN", dt.date(2031, 4, 3), "2.68", "PAID")),
    ("A4", "C1", "france", "2031/3/4", "1e3", "PAID", ("FRANCE", dt.date(2031, 3, 4), "1000.00", "PAID")),
    ("A5", "C1", "U.S.", " 3/4/2031 ", "0.005", "\tpaid", ("U.S.", dt.date(2031, 3, 4), "0.01", "PAID")),
    ("A6", "C1", "us", "2031-03-04", "0.004", "PAID", None),
    ("A7", "C1", "us", "2031-02-30", "1.00", "PAID", None),
    ("A8", "C1", "us", "13/04/2031", "1.00", "PAID", None),
    ("A9", "C1", "us", "04-03-31", "1.00", "PAID", None),
    ("B1", "C1", "us", "2031-03-04 10:00:00", "1.00", "PAID", None),
    ("B2", "C1", "us", "2031-03-04", "NaN", "PAID", None),
    ("B3", "C1", "us", "2031-03-04", "12d", "PAID", None),
    ("B4", "C1", "us", "2031-03-04", "-1", "PAID", None),
    ("  ", "C1", "us", "2031-03-04", "1.00", "PAID", None),
    ("B5", None, "us", "2031-03-04", "1.00", "PAID", None),
    ("B6", "C1", "us", "2031-03-04", "1.00", None, None),
    ("1", "C1", None, "2031-03-06", "1.004", "PAID", ("UNKNOWN", dt.date(2031, 3, 6), "1.00", "PAID")),
    ("01", "C1", "U.K", "2031-03-06", "1.004", "PAID", ("UK", dt.date(2031, 3, 6), "1.00", "PAID")),
    ("001", "C1", "Ghana", "2031-03-06", "1.004", "PAID", ("GHANA", dt.date(2031, 3, 6), "1.00", "PAID")),
]


@pytest.fixture(scope="module")
def edge_raw(spark):
    rows = [("f1.csv", i + 2, T0, *r[:6], None) for i, r in enumerate(EDGE_ROWS)]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_edge_rows_clean_to_expected(edge_raw):
    got = {r.order_id: (r.country, r.order_date, str(r.amount), r.status) for r in clean_orders(edge_raw).collect()}
    want = {}
    for r in EDGE_ROWS:
        if r[6] is not None:
            want[r[0].strip()] = r[6]
    assert got == want


def test_edge_counts_and_summaries(spark, edge_raw):
    counts = run_counts(edge_raw, clean_orders(edge_raw)).first()
    assert (counts.rows_in, counts.rows_clean, counts.summary_days) == (22, 8, 3)
    rounded = {r.order_date: r.total_revenue for r in daily_revenue(clean_orders(edge_raw)).collect()}
    assert rounded == {dt.date(2031, 3, 4): Decimal("2240.51"), dt.date(2031, 3, 6): Decimal("3.00"),
                       dt.date(2031, 4, 3): Decimal("2.68")}
    once = {r.order_date: r.total_revenue for r in daily_revenue_unrounded(edge_raw).collect()}
    assert once[dt.date(2031, 3, 6)] == Decimal("3.01")
    assert once[dt.date(2031, 4, 3)] == Decimal("2.68")


def test_reasons_account_for_every_row(edge_raw):
    counts = {r.reason: r.rows for r in reason_totals(edge_raw).collect()}
    assert sum(counts.values()) == 22
    assert counts["kept"] == 8
    assert counts["duplicate_id"] == 2
    assert counts["missing_order_id"] == 1 and counts["missing_customer_id"] == 1


def test_identical_copies_keep_exactly_one(spark):
    row = ("f.csv", 2, T0, "X1", "C1", "us", "2031-01-01", "5.00", "paid", None)
    raw = spark.createDataFrame([row, row, row], RAW_SCHEMA)
    counts = {r.reason: r.rows for r in reason_totals(raw).collect()}
    assert counts["kept"] == 1 and counts["duplicate_id"] == 2
    assert [tuple(r) for r in quarantine(raw).collect()] == [(*row, "duplicate_id")] * 2
    assert clean_orders(raw).count() == 1


def test_later_valid_resend_wins_over_invalid_original(spark):
    rows = [
        ("a.csv", 2, T0, "Z1", "C1", "us", "2031-01-01", "bad", "paid", None),
        ("b.csv", 2, T0 + dt.timedelta(days=3), "Z1", "C9", "uk", "2031-01-01", "7.70", "paid", None),
        ("c.csv", 2, T0 + dt.timedelta(days=4), "Z1", "C8", "gh", "2031-01-01", "9.90", "paid", None),
    ]
    got = clean_orders(spark.createDataFrame(rows, RAW_SCHEMA)).collect()
    assert [(r.customer_id, str(r.amount)) for r in got] == [("C9", "7.70")]


def test_first_wins_is_stable_under_repartitioning(spark, edge_raw):
    base = sorted(map(tuple, clean_orders(edge_raw).collect()))
    for n in (1, 3, 7):
        assert sorted(map(tuple, clean_orders(edge_raw.repartition(n)).collect())) == base


@pytest.mark.parametrize("padding", list(UNICODE_WHITESPACE))
def test_every_unicode_space_is_trimmed(spark, padding):
    df = spark.createDataFrame([(f"{padding}x{padding}",)], "v string")
    assert df.select(fn.strip_text("v").alias("t")).first().t == "x"


def test_space_only_trimming_keeps_tabs(spark):
    df = spark.createDataFrame([("\tpaid ",)], "v string")
    assert df.select(fn.normalize_code("v", " ").alias("t")).first().t == "\tPAID"


def test_country_rules(spark):
    values = [None, "", "   ", "\u3000", " US ", "united states", "united  states", "U.S.", "U.K.", "ＵＳＡ",
              "côte d'ivoire", "straße", "Ghana"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.c for r in df.select(fn.map_aliases("v").alias("c")).collect()]
    assert got == ["UNKNOWN", "UNKNOWN", "UNKNOWN", "UNKNOWN", "USA", "USA", "UNITED  STATES", "U.S.", "U.K.",
                   "ＵＳＡ", "CÔTE D'IVOIRE", "STRASSE", "GHANA"]


def test_country_rules_of_the_original_script(spark):
    df = spark.createDataFrame([(None,), ("",), ("  ",), ("us",)], "v string")
    got = [r.c for r in df.select(fn.map_aliases("v", blank_when_only_space=False).alias("c")).collect()]
    assert got == ["UNKNOWN", "UNKNOWN", "", "USA"]


DATES = [
    ("2031-03-04", dt.date(2031, 3, 4), "Y-M-D"),
    ("2031-3-4", dt.date(2031, 3, 4), "Y-M-D"),
    ("03/04/2031", dt.date(2031, 3, 4), "M/D/Y"),
    ("3/4/2031", dt.date(2031, 3, 4), "M/D/Y"),
    ("2031/03/04", dt.date(2031, 3, 4), "Y/M/D"),
    ("04-03-2031", dt.date(2031, 3, 4), "D-M-Y"),
    (" 2024-02-29\t", dt.date(2024, 2, 29), "Y-M-D"),
    ("2023-02-29", None, None),
    ("13/04/2031", None, None),
    ("2031-13-01", None, None),
    ("0000-01-01", None, None),
    ("0001-01-01", dt.date(1, 1, 1), "Y-M-D"),
    ("2031-003-04", None, None),
    ("04-03-31", None, None),
    ("2031-03-04T00:00:00Z", None, None),
    ("04.03.2031", None, None),
    ("see notes", None, None),
    ("", None, None),
    (None, None, None),
    ("２０３１-03-04", None, None),
]


def test_date_shapes(spark):
    df = spark.createDataFrame([(d[0],) for d in DATES], "v string")
    got = df.select(fn.parse_first_date("v").alias("d"), fn.parsed_shape("v").alias("s")).collect()
    assert [(r.d, r.s) for r in got] == [(d[1], d[2]) for d in DATES]


def test_strict_date_shapes(spark):
    texts = ["2031-03-04", "2031-3-4", " 2031-03-04", "03/04/2031", "3/4/2031", "04-03-2031", "2031-02-30"]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r.d for r in df.select(fn.parse_first_date("v", lenient=False).alias("d")).collect()]
    day = dt.date(2031, 3, 4)
    assert got == [day, None, None, day, None, day, None]


AMOUNTS = [
    ("1,234.50", "1234.50"), ("12,50", "1250.00"), ("1.234,50", "1.23"), ("1e3", "1000.00"),
    ("2.675", "2.68"), ("0.125", "0.13"), ("-0.125", "-0.13"), ("0.004", "0.00"), ("0.005", "0.01"),
    ("+5", "5.00"), (".5", "0.50"), ("5.", "5.00"), (" 7 ", "7.00"), ("2.5E2", "250.00"),
    ("NaN", None), ("inf", None), ("$5", None), ("12d", None), ("0x1p3", None), ("1_000", None),
    ("", None), ("free", None), (None, None), ("9999999999999999.994", "9999999999999999.99"),
    ("9999999999999999.995", None), ("1e16", None), ("- 5", None),
]


def test_amount_parsing(spark):
    df = spark.createDataFrame([(a[0],) for a in AMOUNTS], "v string")
    got = [r.a for r in df.select(fn.parse_amount("v").alias("a")).collect()]
    assert [None if g is None else str(g) for g in got] == [a[1] for a in AMOUNTS]


def test_exact_amounts_keep_ten_decimals(spark):
    df = spark.createDataFrame([("0.004",), ("1.00000000005",), ("1e16",)], "v string")
    got = [r.a for r in df.select(fn.parse_amount("v", "decimal(28,10)").alias("a")).collect()]
    assert got == [Decimal("0.0040000000"), Decimal("1.0000000001"), Decimal("10000000000000000.0000000000")]


def test_float_reading_like_python(spark):
    texts = ["1_000", " 5 ", "nan", "-NaN", "Infinity", "-inf", "1e3", "12d", "0x10", "1__0", "_1", "+.5", "5."]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r.x for r in df.select(fn.parse_float("v").alias("x")).collect()]

    def py(t):
        try:
            return float(t)
        except ValueError:
            return None
    for t, g in zip(texts, got):
        want = py(t)
        if want is None or g is None:
            assert g is want, t
        elif want != want:
            assert g != g, t
        else:
            assert g == want, t


def test_rules_are_parameters(spark, edge_raw):
    strict = OrderRules(statuses=("PAID",))
    assert all(r.status == "PAID" for r in clean_orders(edge_raw, strict).collect())
    more = OrderRules(aliases={**DEFAULT_RULES.aliases, "france": "FR"})
    assert "FR" in {r.country for r in clean_orders(edge_raw, more).collect()}


def test_no_expression_raises_under_ansi(spark):
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"
    junk = ["", " ", "9" * 60, "1e999999999999", "--1", "2031-99-99", "99/99/9999", "\u0000", "é", "1.2.3"]
    rows = [("f", i, T0, j, j, j, j, j, j, None) for i, j in enumerate(junk)]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    clean_orders(raw).collect()
    quarantine(raw).collect()
    raw.select(fn.parse_float("amount"), fn.round_float(fn.parse_float("amount"))).collect()
    assert raw.select(F.count("*")).first()[0] == len(junk)


@pytest.mark.parametrize(("text", "value"), [
    ("1e-100000000", "0.00"), ("-1e-700000000", "0.00"), ("1e-2147483649", "0.00"), ("0e99999999999", "0.00"),
    ("1" + "0" * 400 + "e-398", "100.00"), ("0." + "0" * 400 + "2675e401", "2.68"), ("1e700000000", None), ("1e16", None),
    ("1" * 5000, None),
])
def test_amounts_with_extreme_exponents(spark, text, value):
    found = spark.createDataFrame([(text,)], "a string").select(fn.parse_amount("a")).first()[0]
    assert found == (None if value is None else Decimal(value))
