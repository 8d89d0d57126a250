"""Landed CSV files: record splitting, binding by header, file checks."""

from __future__ import annotations

import csv
import datetime as dt
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from order_support import tables_dir
from ordersmith import jobs
from ordersmith.rules import ORDER_COLUMNS
from ordersmith.sources.landed_csv import file_report, landed_records, parse_files, split_records
from ordersmith.sources.tables import read_order_files

FILES_SCHEMA = "file_name string, landed_at timestamp, content string"
T0 = dt.datetime(2031, 1, 2, 3, 4, 5)


def tokenize(text: str) -> list[list[str]]:
    """Independent reference tokenizer: a character state machine for
    comma-separated text with double-quoted fields and LF or CRLF record ends."""
    if text.startswith("\ufeff"):
        text = text[1:]
    records, record, field, i, quoted, was_quoted = [], [], [], 0, False, False
    while i < len(text):
        ch = text[i]
        if quoted:
            if ch == '"' and text[i + 1:i + 2] == '"':
                field.append('"')
                i += 2
                continue
            if ch == '"':
                quoted = False
            else:
                field.append(ch)
        elif ch == '"' and not field and not was_quoted:
            quoted = was_quoted = True
        elif ch == ",":
            record.append("".join(field))
            field, was_quoted = [], False
        elif ch == "\n" or (ch == "\r" and text[i + 1:i + 2] == "\n"):
            if ch == "\r":
                i += 1
            record.append("".join(field))
            if record != [""] or was_quoted:
                records.append(record)
            record, field, was_quoted = [], [], False
        else:
            field.append(ch)
        i += 1
    if field or record or was_quoted:
        record.append("".join(field))
        records.append(record)
    return records


CASES = [
    "a,b\n1,2\n",
    "a,b\r\n1,2\r\n3,4",
    '\ufeffa,b\n"x, y","say ""hi"""\n',
    'a,b\n"line one\nline two",2\n',
    'a,b\n"crlf\r\ninside",2\r\n',
    "a,b\n\n1,2\n\n\n3,4\n",
    "a,b,c\n1\n1,2,3,4,5\n",
    'a,b\n" padded ",  spaced  \n',
    "a,b\n,\n",
    "header,only",
    "",
    "a,b\n1,x\ry\n",
]


@pytest.mark.parametrize("text", CASES)
def test_split_records_matches_reference_tokenizer(text):
    assert list(split_records(text)) == tokenize(text)


def test_long_fields_and_lone_carriage_returns():
    long = "x" * 1_000_000
    assert list(split_records(f"a,b\n{long},1\n")) == [["a", "b"], [long, "1"]]
    unclosed = "a,b\n" + "1,2\n" * 10 + '3,"4\n' + "5,6\n" * 100_000
    assert list(split_records(unclosed))[-1] == ["3", "4\n" + "5,6\n" * 100_000]
    assert list(split_records("a,b\n\ue000x\ry,2\n3,4\n")) == [["a", "b"], ["\ue000x\ry", "2"], ["3", "4"]]


def test_large_files_are_handed_on_in_batches(spark, monkeypatch):
    monkeypatch.setattr("ordersmith.sources.landed_csv.BATCH_RECORDS", 7)
    text = ",".join(ORDER_COLUMNS) + "\n" + "".join(f"{i},C,us,2031-01-01,5,paid\n" for i in range(100))
    found = landed_records(parse_files(_files(spark, [text]))).collect()
    assert sorted((r.record_no, r.order_id) for r in found) == [(i + 1, str(i)) for i in range(100)]


field_text = st.text(alphabet=st.sampled_from(list('ab ,"\n\r\t1é')), max_size=6)


@settings(max_examples=150, deadline=None)
@given(rows=st.lists(st.lists(field_text, min_size=3, max_size=3), min_size=1, max_size=6),
       line_end=st.sampled_from(["\n", "\r\n"]), final=st.booleans())
def test_written_csv_reads_back(rows, line_end, final):
    buf = io.StringIO()
    csv.writer(buf, lineterminator=line_end, quoting=csv.QUOTE_ALL).writerows([["x", "y", "z"], *rows])
    text = buf.getvalue() if final else buf.getvalue()[: -len(line_end)]
    assert list(split_records(text)) == [["x", "y", "z"], *rows]


def _files(spark, texts):
    rows = [(f"in/f{i}.csv", T0 + dt.timedelta(hours=i), t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, FILES_SCHEMA)


def test_binding_by_each_files_header(spark):
    texts = [
        "order_id,customer_id,country,order_date,amount,status\n1,C1,us,2031-01-01,5,paid\n",
        "status,amount,order_date,country,customer_id,order_id,comment\r\nshipped,6,2031-01-02,uk,C2,2,hi\r\n",
        "order_id,customer_id,country,order_date,amount\n3,C3,gh,2031-01-03,7\n",
        "\ufeffamount,status,order_id,customer_id,country,order_date\n8\n9,paid,4,C4,us,2031-01-04,x,y\n",
    ]
    got = {(r.file_name, r.record_no): tuple(r[c] for c in ORDER_COLUMNS)
           for r in landed_records(parse_files(_files(spark, texts))).collect()}
    assert got == {
        ("in/f0.csv", 1): ("1", "C1", "us", "2031-01-01", "5", "paid"),
        ("in/f1.csv", 1): ("2", "C2", "uk", "2031-01-02", "6", "shipped"),
        ("in/f3.csv", 1): (None, None, None, None, "8", None),
        ("in/f3.csv", 2): ("4", "C4", "us", "2031-01-04", "9", "paid"),
    }


def test_file_report(spark):
    texts = [
        "order_id,customer_id,country,order_date,amount,status\n1,C1,us,2031-01-01,5,paid\n\n2,C1,us,x,5,paid",
        "order_id,country,order_date,amount\n1,us,2031-01-01,5\n",
        "\ufefforder_id,customer_id,country,order_date,amount,status\n",
        "",
    ]
    got = {r.file_name: (r.records, list(r.missing_columns), r.accepted, r.has_bom)
           for r in file_report(parse_files(_files(spark, texts))).collect()}
    assert got == {
        "in/f0.csv": (2, [], True, False),
        "in/f1.csv": (1, ["customer_id", "status"], False, False),
        "in/f2.csv": (0, [], True, True),
        "in/f3.csv": (0, list(ORDER_COLUMNS), False, False),
    }


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_landed_tables_match_reference_tokenizer(spark, scale):
    files = read_order_files(spark, tables_dir(scale))
    want = {}
    for f in files.select("file_name", "content").collect():
        recs = tokenize(f.content)
        if not recs or any(c not in recs[0] for c in ORDER_COLUMNS):
            continue
        header = recs[0]
        for n, rec in enumerate(recs[1:], start=1):
            want[(f.file_name, n)] = tuple(
                rec[header.index(c)] if header.index(c) < len(rec) else None for c in ORDER_COLUMNS)
    got = {(r.file_name, r.record_no): tuple(r[c] for c in ORDER_COLUMNS)
           for r in jobs.read_order_csv_files(spark, tables_dir(scale)).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_csv_cleaning_equals_table_cleaning_of_the_same_records(spark, scale):
    from ordersmith.plans.clean import clean_orders
    from ordersmith.sources.landed_csv import as_raw_orders

    records = landed_records(parse_files(read_order_files(spark, tables_dir(scale))))
    as_raw = as_raw_orders(records)
    assert sorted(map(tuple, jobs.clean_orders_from_csv(spark, tables_dir(scale)).collect())) == \
        sorted(map(tuple, clean_orders(as_raw).collect()))
    counts = jobs.orders_etl_from_csv(spark, tables_dir(scale)).first()
    assert counts.rows_in == records.count()
    assert counts.rows_clean == clean_orders(as_raw).count()
