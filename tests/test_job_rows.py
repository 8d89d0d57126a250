"""Jobs on a few made-up records, with the rows they must return written out."""

from __future__ import annotations

import datetime as dt

import pytest

from ordersmith import jobs

RAW_SCHEMA = ("source_file string, line_no int, received_at timestamp, order_id string, customer_id string, "
              "country string, order_date string, amount string, status string, remarks string")
DAY1, DAY2, DAY3 = (dt.datetime(2031, 3, d, 6) for d in (1, 2, 5))

RAW = [
    ("a.csv", 2, DAY1, "A", "C1", "us", "2031-03-01", "10.005", "paid", None),
    ("a.csv", 3, DAY1, "B", "C1", "France", "2031-02-20", "$20", "paid", "currency sign"),
    ("a.csv", 4, DAY1, "C", "C2", "uk", "2031-03-01", "5", "shipped", None),
    ("a.csv", 5, DAY1, " ", "C2", "uk", "2031-03-01", "5", "paid", "no id"),
    ("b.csv", 2, DAY2, "A", "C1", "us", "2031-03-01", "11", "paid", "sent again, other amount"),
    ("b.csv", 3, DAY2, "C", "C2", "UK", "03/01/2031", "5.00", "shipped", "sent again, same values"),
    ("b.csv", 4, DAY2, "D", "C3", "France", "2031-02-27", "7.5", "paid", None),
    ("b.csv", 4, DAY2, "D", "C3", "France", "2031-02-27", "7.5", "paid", None),
    ("b.csv", 5, DAY2, "E", "C3", "france", "2031-02-27", "0", "paid", "nothing paid"),
    ("c.csv", 2, DAY3, "A", "C1", "us", "2031-03-01", "11", "cancelled", None),
    ("c.csv", 3, DAY3, "B", "C1", "France", "2031-02-20", "1.020,50 €", "paid", None),
    ("c.csv", 4, DAY3, "D", "C3", "France", "2031-02-27", "7.5", " ", "no status"),
    ("c.csv", 5, DAY3, "F", "C1", "Deutschland", "2031-02-27", "12,50", "shipped", None),
]
SHOP = [(1, "s", DAY1, "S1", "C1", "us", "2031-03-01", "12,50", "paid"), (2, "s", DAY1, "S2", "C1", "us", "x", "-€ 3", "paid")]
ALIASES = [(" France ", "FR", dt.date(2030, 1, 1)), ("france", "FR", dt.date(2030, 1, 1)), ("us", "USA", dt.date(2030, 1, 1))]

EXPECTED = {
    "shop_orders_onboarding": (["order_id", "order_date", "amount"], [("S1", "2031-03-01", "12.50")]),
    "orders_etl_with_amount_repairs": (
        ["order_date", "orders_before", "orders_after", "revenue_before", "revenue_after"],
        [("2031-02-20", 0, 1, "0.00", "20.00"), ("2031-02-27", 2, 2, "1257.50", "20.00")],
    ),
    "customer_cohorts": (
        ["cohort_month", "months_since", "customers", "orders", "revenue"],
        [("2031-02-01", 0, 2, 2, "1257.50"), ("2031-02-01", 1, 1, 1, "10.01"), ("2031-03-01", 0, 1, 1, "5.00")],
    ),
    "customer_id_variants": (["account"], []),
    "check_identifiers": (["source_file", "line_no"], [(f, n) for f, n, *r in RAW if r[1] != " "]),
    "redelivered_files": (["source_file", "records", "copies"], [("b.csv", 4, 2)]),
    "duplicate_order_conflicts": (
        ["order_id", "valid_rows", "versions", "conflicting"],
        [("A", 2, 2, True), ("C", 2, 1, False), ("D", 2, 1, False)],
    ),
    "normalize_country_with_lookup": (
        ["raw_country", "country", "rows"],
        [("Deutschland", "DEUTSCHLAND", 1), ("France", "FR", 5), ("UK", "UK", 1), ("france", "FR", 1), ("uk", "UK", 2), ("us", "USA", 3)],
    ),
    "unmapped_countries": (
        ["country", "orders", "total_revenue"], [("DEUTSCHLAND", 1, "1250.00"), ("FRANCE", 1, "7.50")],
    ),
    "late_arrival_days": (
        ["order_date", "orders", "late_orders", "last_received_at"],
        [("2031-02-27", 2, 2, DAY3), ("2031-03-01", 2, 0, DAY1)],
    ),
    "customer_revenue": (
        ["customer_id", "orders", "total_revenue", "first_order_date", "last_order_date"],
        [("C1", 2, "1260.01", "2031-02-27", "2031-03-01"), ("C2", 1, "5.00", "2031-03-01", "2031-03-01"),
         ("C3", 1, "7.50", "2031-02-27", "2031-02-27")],
    ),
    "monthly_revenue_by_country": (
        ["order_month", "country", "orders", "total_revenue"],
        [("2031-02-01", "DEUTSCHLAND", 1, "1250.00"), ("2031-02-01", "FRANCE", 1, "7.50"), ("2031-03-01", "UK", 1, "5.00"),
         ("2031-03-01", "USA", 1, "10.01")],
    ),
    "daily_revenue_by_country": (
        ["order_date", "country", "orders", "total_revenue"],
        [("2031-02-27", "DEUTSCHLAND", 1, "1250.00"), ("2031-02-27", "FRANCE", 1, "7.50"),
         ("2031-03-01", "UK", 1, "5.00"), ("2031-03-01", "USA", 1, "10.01")],
    ),
    "daily_revenue_by_status": (
        ["order_date", "status", "orders", "total_revenue"],
        [("2031-02-27", "PAID", 1, "7.50"), ("2031-02-27", "SHIPPED", 1, "1250.00"),
         ("2031-03-01", "PAID", 1, "10.01"), ("2031-03-01", "SHIPPED", 1, "5.00")],
    ),
    "round_money": (
        ["raw_amount", "amount", "changed"],
        [("0", "0.00", False), ("10.005", "10.01", True), ("11", "11.00", False), ("12,50", "1250.00", False), ("5", "5.00", False),
         ("5.00", "5.00", False), ("7.5", "7.50", False)],
    ),
    "no_longer_accepted_orders": (
        ["order_id", "customer_id", "order_date", "amount", "status", "latest_status", "latest_received_at"],
        [("A", "C1", "2031-03-01", "10.01", "PAID", "CANCELLED", DAY3)],
    ),
    "revenue_restatements": (
        ["order_date", "run_date", "revenue_before", "revenue_after", "orders_added"],
        [("2031-02-27", "2031-03-02", None, "7.50", 1), ("2031-02-27", "2031-03-05", "7.50", "1257.50", 1),
         ("2031-03-01", "2031-03-01", None, "15.01", 2)],
    ),
    "quarantine_replay": (
        ["order_id", "customer_id", "country", "order_date", "amount", "status"],
        [("B", "C1", "FRANCE", "2031-02-20", "20.00", "PAID")],
    ),
    "amount_repairs": (
        ["raw_amount", "repair", "amount", "repaired_amount", "rows"],
        [("$20", "currency_sign", None, "20.00", 1), ("-€ 3", "currency_sign", None, "-3.00", 1),
         ("1.020,50 €", "both", None, "1020.50", 1), ("12,50", "decimal_comma", "1250.00", "12.50", 2)],
    ),
    "order_history": (
        ["order_id", "version", "amount", "status", "valid_from", "valid_to"],
        [("A", 1, "10.01", "PAID", DAY1, DAY2), ("A", 2, "11.00", "PAID", DAY2, DAY3), ("A", 3, "11.00", "CANCELLED", DAY3, None),
         ("B", 1, None, "PAID", DAY1, None), ("C", 1, "5.00", "SHIPPED", DAY1, None), ("D", 1, "7.50", "PAID", DAY2, DAY3),
         ("D", 2, "7.50", "", DAY3, None), ("E", 1, "0.00", "PAID", DAY2, None), ("F", 1, "1250.00", "SHIPPED", DAY3, None)],
    ),
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("orders")
    spark.createDataFrame(RAW, RAW_SCHEMA).write.parquet(str(folder / "raw_orders.parquet"))
    spark.createDataFrame(SHOP, "record_id long, shop string, exported_at timestamp, order_id string, customer_id string, "
                                "country string, order_date string, amount string, status string",
                          ).write.parquet(str(folder / "shop_orders.parquet"))
    spark.createDataFrame(ALIASES, "alias string, country string, added_on date").write.parquet(str(folder / "country_aliases.parquet"))
    return str(folder)


def plain(value):
    return value if value is None or isinstance(value, (bool, int, str, dt.datetime)) else str(value)


@pytest.mark.parametrize("name", EXPECTED)
def test_rows(spark, tables, name):
    columns, expected = EXPECTED[name]
    found = getattr(jobs, name)(spark, tables).select(*columns).collect()
    assert sorted((tuple(map(plain, r)) for r in found), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize(("name", "lines"), [
    ("check_parsed_values", {("a.csv", 2), ("a.csv", 4), ("a.csv", 5), *(("b.csv", n) for n in (2, 3, 4, 5)), *(("c.csv", n) for n in (2, 4, 5))}),
    ("positive_amounts", {("a.csv", 2), ("a.csv", 4), ("a.csv", 5), *(("b.csv", n) for n in (2, 3, 4)), *(("c.csv", n) for n in (2, 4, 5))}),
    ("allowed_statuses", {*((f, n) for f, n, *_ in RAW)} - {("c.csv", 2), ("c.csv", 4)}),
])
def test_row_checks(spark, tables, name, lines):
    found = getattr(jobs, name)(spark, tables)
    assert tuple(found.columns) == jobs.RAW_COLUMNS
    assert {(r.source_file, r.line_no) for r in found.collect()} == lines
