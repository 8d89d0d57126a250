"""Physical plans of the core jobs: built-ins only, one shuffle to clean,
partial aggregation, pruned scans; and global positions without one task."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from order_support import tables_dir
from ordersmith import jobs
from ordersmith.functions import iso_date, parse_first_date
from ordersmith.operators.audit import quarantine
from ordersmith.operators.ordering import with_position
from ordersmith.plans.clean import clean_orders
from ordersmith.sources.tables import read_raw_orders


def plan_text(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_cleaning_runs_without_python_and_shuffles_once(spark, capsys):
    plan = plan_text(clean_orders(read_raw_orders(spark, tables_dir("sf0.001"))), capsys)
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    tree = plan.split("\n\n")[0]
    assert tree.count("Exchange") == 1
    assert tree.count("WindowGroupLimit") == 2, "expected a partial limit before the shuffle"
    assert "hashpartitioning(order_id" in plan


def test_each_order_date_is_matched_once(spark, capsys):
    days = read_raw_orders(spark, tables_dir("sf0.001")).select(parse_first_date("order_date").alias("day"))
    plan = plan_text(days, capsys)
    assert plan.count("regexp_replace(") == 1 and "RLIKE" not in plan
    assert "date_format" not in plan_text(days.select(iso_date("day")), capsys)


def test_scan_reads_only_needed_columns(spark, capsys):
    plan = plan_text(jobs.daily_revenue(spark, tables_dir("sf0.001")), capsys)
    read_schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert read_schema and all("remarks" not in line and "country" not in line for line in read_schema)


def test_daily_totals_aggregate_in_two_phases(spark, capsys):
    plan = plan_text(jobs.daily_revenue_by_country(spark, tables_dir("sf0.001")), capsys)
    tree = plan.split("\n\n")[0]
    assert tree.count("HashAggregate") == 2
    assert "partial_sum" in plan


def test_reason_totals_join_no_rows_back(spark, capsys):
    plan = plan_text(jobs.order_reject_reasons(spark, tables_dir("sf0.001")), capsys)
    tree = plan.split("\n\n")[0]
    assert "SortMergeJoin" not in tree and "ShuffledHashJoin" not in tree


def test_quarantine_parses_each_record_once(spark, capsys):
    plan = plan_text(quarantine(read_raw_orders(spark, tables_dir("sf0.001"))), capsys)
    assert "regexp_replace" not in plan and "RLIKE" not in plan, "expected only staged results of the parsing"


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_positions_match_a_sorted_enumeration(spark, partitions):
    rng = random.Random(partitions)
    rows = [(rng.randint(0, 50), rng.choice("abc"), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "k int, s string, id int").repartition(5)
    got = with_position(df, ["k", "s", "id"], partitions=partitions).collect()
    want = {r[2]: n for n, r in enumerate(sorted(rows), start=1)}
    assert {r.id: r.position for r in got} == want


def test_positions_with_ties_are_distinct_and_gapless(spark):
    df = spark.createDataFrame([(i % 3,) for i in range(500)], "k int")
    got = with_position(df, ["k"]).select("k", "position").collect()
    positions = sorted(r.position for r in got)
    assert positions == list(range(1, 501))
    by_pos = sorted(got, key=lambda r: r.position)
    assert [r.k for r in by_pos] == sorted(r.k for r in got)


def test_positions_split_a_value_shared_by_most_rows(spark):
    df = spark.createDataFrame([(0 if i % 3 else 1, i) for i in range(3000)], "k int, id int")
    got = with_position(df, ["k"], partitions=6)
    sizes = got.groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert max(r["count"] for r in sizes) < 3000 * 2 // 3
    assert sorted(r.position for r in got.collect()) == list(range(1, 3001))


def test_positions_of_an_empty_frame(spark):
    df = spark.createDataFrame([], "k int")
    assert with_position(df, ["k"]).count() == 0
    assert "position" in with_position(df, ["k"]).columns
    assert with_position(df.withColumn("x", F.lit(1)), ["k"]).schema["position"].dataType.simpleString() == "bigint"
