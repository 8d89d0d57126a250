"""Landed CSV files held as text, one row per file.

A small Arrow helper around Python's ``csv`` reader splits each file's text into
records and hands them on in bounded batches.  Everything after that - binding
each record to its own file's header by name, checking headers, counting
records - is done with Spark built-ins.

``parse_files`` is the only step that reads the text.  Jobs that need both the
records and the report on the files stage its result and derive both from it.
"""

from __future__ import annotations

import csv
import io
import logging
import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersmith.rules import ORDER_COLUMNS

# Ship this module's helper to Python workers by value, so jobs work whether
# or not the package is installed on every executor.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

log = logging.getLogger(__name__)

BOM = "\ufeff"
LONE_CR = re.compile(r"\r(?!\n)")
#: Records and characters in a batch handed on, whichever is reached first.
BATCH_RECORDS, BATCH_CHARS = 5_000, 4_000_000


def split_records(text: str | None) -> Iterator[list[str]]:
    """Records of one CSV text, the header first.

    A leading byte-order mark is ignored and blank lines are skipped; fields keep all
    their white space and may have any length.  A carriage return that does not end
    a line stays part of its field.
    """
    text = (text or "").removeprefix(BOM)
    csv.field_size_limit(sys.maxsize)
    # The csv module would end a record at a lone carriage return, so a character that the text lacks stands in for it.
    stand_in = None
    if LONE_CR.search(text):
        stand_in = next(c for c in map(chr, range(0xE000, sys.maxunicode)) if c not in text)
        text = LONE_CR.sub(stand_in, text)
    for record in csv.reader(io.StringIO(text, newline="")):
        if record:
            yield [field.replace(stand_in, "\r") for field in record] if stand_in else record


def parse_files(files: DataFrame) -> DataFrame:
    """Every record of every file: (file_name, landed_at, has_bom, header, record_no, fields).

    ``record_no`` is 0 for the row that stands for the file itself, whose ``fields`` are null, and
    numbers the data records from 1.  A file without any record has an empty header.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                text = batch.column(2)[at].as_py()
                records = split_records(text)
                header = next(records, [])
                held, size, number = [None], 0, 0

                def flush() -> pa.RecordBatch:
                    same = pa.array([at] * len(held))
                    return pa.record_batch([
                        batch.column(0).take(same), batch.column(1).take(same),
                        pa.array([(text or "").startswith(BOM)] * len(held)),
                        pa.array([header] * len(held), pa.list_(pa.string())),
                        pa.array(range(number - len(held) + 1, number + 1), pa.int64()),
                        pa.array(held, pa.list_(pa.string())),
                    ], names=["file_name", "landed_at", "has_bom", "header", "record_no", "fields"])

                for record in records:
                    if len(held) >= BATCH_RECORDS or size >= BATCH_CHARS:
                        yield flush()
                        held, size = [], 0
                    held.append(record)
                    size += sum(map(len, record))
                    number += 1
                yield flush()

    return files.select("file_name", "landed_at", "content").mapInArrow(
        parse,
        "file_name string, landed_at timestamp, has_bom boolean, header array<string>, record_no long, "
        "fields array<string>",
    )


def missing_columns(header: Column, required=ORDER_COLUMNS) -> Column:
    """Required names absent from ``header``, in the required order."""
    return F.filter(F.array(*[F.lit(c) for c in required]), lambda c: ~F.array_contains(header, c))


def file_report(parsed: DataFrame, required=ORDER_COLUMNS) -> DataFrame:
    """One row per file: data records, required columns missing from its
    header, whether it is accepted, and whether it starts with a BOM."""
    files = parsed.groupBy("file_name").agg(
        F.max("record_no").alias("records"), F.max("has_bom").alias("has_bom"),
        F.max(F.when(F.col("record_no") == 0, missing_columns(F.col("header"), required))).alias("missing_columns"),
    )
    return files.select(
        "file_name", "records", "missing_columns", (F.size("missing_columns") == 0).alias("accepted"), "has_bom"
    )


def bind_field(header: Column, fields: Column, name: str) -> Column:
    """The field under column ``name`` of this file's header; null when the
    header lacks it or the record is too short."""
    idx = F.array_position(header, F.lit(name)).cast("int")
    return F.when(idx > 0, F.try_element_at(fields, idx))


def landed_records(parsed: DataFrame, required=ORDER_COLUMNS) -> DataFrame:
    """Data records of accepted files bound by name to their own header.

    One row per record: ``file_name``, ``record_no`` (1-based within the
    file), ``landed_at`` and the required columns as text.  Surplus fields are
    dropped; missing ones are null.
    """
    accepted = parsed.where((F.col("record_no") > 0) & (F.size(missing_columns(F.col("header"), required)) == 0))
    return accepted.select(
        "file_name", "record_no", "landed_at",
        *[bind_field(F.col("header"), F.col("fields"), c).alias(c) for c in required],
    )


def as_raw_orders(records: DataFrame) -> DataFrame:
    """Shape landed records like ``raw_orders`` so the cleaning rules apply:
    input order is landing time, then file name, then record number."""
    return records.select(
        F.col("file_name").alias("source_file"),
        F.col("record_no").alias("line_no"),
        F.col("landed_at").alias("received_at"),
        *ORDER_COLUMNS,
    )


def report_rejected(parsed: DataFrame, required=ORDER_COLUMNS) -> DataFrame:
    """The report on the files, after a warning if any of them lacks a required column."""
    report = file_report(parsed, required)
    rejected = report.where(~F.col("accepted")).agg(F.count(F.lit(1)), F.min("file_name")).first()
    if rejected[0]:
        log.warning("%d landed files lack a required column and are left out, such as %s", *rejected)
    return report
