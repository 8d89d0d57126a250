"""Exact deduplication against a plain grouping of the same rows."""

from __future__ import annotations

from collections import defaultdict

import pytest

from ordersmith.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates, frequent_digests

SCHEMA = "doc_id long, text string, digest string, keep_id int"
ROWS = (
    [(i, "copied everywhere", "x", 1) for i in range(100, 160)]
    + [(i, f"text {i % 7}", None, None) for i in range(20)]
    + [(200, None, "a", 2), (201, "", "b", 3), (202, " ", "c", 4), (203, "long " * 50_000, None, 5)]
    + [(204, "Case", None, 6), (205, "case", None, 7), (205, "case", None, 7)]
)


@pytest.mark.parametrize("counters", [1, 5, 1000])
def test_groups_equal_texts(spark, counters):
    found = find_exact_duplicates(spark.createDataFrame(ROWS, SCHEMA).repartition(5), counters=counters)
    groups = defaultdict(list)
    for doc_id, text, *_ in ROWS:
        groups[text or ""].append(doc_id)
    expected = sorted((i, max(groups[text or ""]), len(groups[text or ""])) for i, text, *_ in ROWS)
    assert sorted((r.id, r.keep_id, r.group_size) for r in found.collect()) == expected


@pytest.mark.parametrize("counters", [1, 1000])
def test_keeps_one_row_per_text_with_all_columns(spark, counters):
    df = spark.createDataFrame(ROWS, SCHEMA).repartition(5)
    kept = drop_exact_duplicates(df, counters=counters)
    assert kept.columns == df.columns
    best = {}
    for row in ROWS:
        best[row[1] or ""] = max(best.get(row[1] or "", row), row, key=lambda r: r[0])
    assert sorted(map(tuple, kept.collect()), key=lambda r: r[0]) == sorted(best.values(), key=lambda r: r[0])


def test_frequent_digests_are_found_and_bounded(spark):
    keys = [(b"hot",)] * 400 + [(str(i).encode(),) for i in range(600)]
    found = frequent_digests(spark.createDataFrame(keys, "d binary").repartition(7), "d", counters=9)
    values = [bytes(r.d) for r in found.collect()]
    assert b"hot" in values and len(values) <= 10


def test_null_ids_and_empty_table(spark):
    df = spark.createDataFrame([(None, "a"), (None, "a"), (3, "b"), (None, "b")], "doc_id long, text string")
    assert sorted(map(tuple, drop_exact_duplicates(df).collect()), key=str) == [(3, "b"), (None, "a")]
    assert drop_exact_duplicates(df.limit(0)).collect() == []
    assert find_exact_duplicates(df.limit(0)).collect() == []
