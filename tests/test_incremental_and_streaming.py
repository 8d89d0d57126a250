"""Incremental merges by landing day and the streaming job agree with a
single batch cleaning of the same records."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from order_support import rows_of, tables_dir
from ordersmith.operators.aggregate import daily_revenue
from ordersmith.plans import incremental
from ordersmith.plans.clean import clean_orders
from ordersmith.sources.tables import read_raw_orders
from ordersmith.streaming import clean_stream

RAW_SCHEMA = ("source_file string, line_no int, received_at timestamp, order_id string, customer_id string, "
              "country string, order_date string, amount string, status string, remarks string")
D0 = dt.datetime(2031, 5, 1, 6, 0, 0)


def _made_rows(spark):
    day = dt.timedelta(days=1)
    rows = [
        ("a.csv", 2, D0, "X", "C1", "us", "2031-04-30", "10.00", "paid", None),
        ("b.csv", 2, D0 + day, "X", "C2", "uk", "2031-04-30", "99.00", "paid", None),
        ("a.csv", 3, D0, "Y", "C1", "us", "2031-04-30", "bad", "paid", None),
        ("c.csv", 2, D0 + 2 * day, "Y", "C3", "gh", "2031-04-29", "5.50", "shipped", None),
        ("c.csv", 3, D0 + 2 * day, "Z", "C3", "gh", "2031-04-28", "1.25", "paid", None),
        ("c.csv", 3, D0 + 2 * day, "Z", "C3", "gh", "2031-04-28", "1.25", "paid", None),
    ]
    return spark.createDataFrame(rows, RAW_SCHEMA)


@pytest.fixture(scope="module")
def sample(spark):
    """The odd table's records of its first eight landing days plus made-up rows
    with resends across days."""
    raw = read_raw_orders(spark, tables_dir("odd"))
    days = incremental.landing_days(raw)[:8]
    part = incremental.with_landing_day(raw).filter(F.col("landing_day").isin(days)).drop("landing_day")
    return part.unionByName(_made_rows(spark)).cache()


def test_day_by_day_equals_one_run_and_batch_cleaning(spark, sample):
    out = tempfile.mkdtemp(prefix="ordersmith-inc-")
    days = incremental.landing_days(sample)
    for day in days:
        incremental.load_landing_days(sample, f"{out}/a/clean", f"{out}/a/summary", [day])
    incremental.load_landing_days(sample, f"{out}/b/clean", f"{out}/b/summary")
    want = rows_of(clean_orders(sample))
    assert rows_of(incremental.read_clean_table(spark, f"{out}/a/clean")) == want
    assert rows_of(incremental.read_clean_table(spark, f"{out}/b/clean")) == want
    summary = rows_of(daily_revenue(clean_orders(sample)))
    assert rows_of(incremental.read_summary_table(spark, f"{out}/a/summary")) == summary

    incremental.load_landing_days(sample, f"{out}/a/clean", f"{out}/a/summary", [days[len(days) // 2]])
    assert rows_of(incremental.read_clean_table(spark, f"{out}/a/clean")) == want
    assert rows_of(incremental.read_summary_table(spark, f"{out}/a/summary")) == summary


def test_a_day_loaded_late_changes_no_order(spark):
    raw, out = _made_rows(spark), tempfile.mkdtemp(prefix="ordersmith-inc-")
    for day in (2, 1, 3, 1):
        incremental.load_landing_days(raw, f"{out}/clean", f"{out}/revenue", [dt.date(2031, 5, day)])
    kept = incremental.read_clean_table(spark, f"{out}/clean")
    assert sorted((r.order_id, r.customer_id) for r in kept.collect()) == [("X", "C2"), ("Y", "C3"), ("Z", "C3")]
    assert rows_of(incremental.read_summary_table(spark, f"{out}/revenue")) == rows_of(daily_revenue(kept))


def test_nothing_valid_gives_empty_tables(spark):
    raw, out = _made_rows(spark).withColumn("status", F.lit("pending")), tempfile.mkdtemp(prefix="ordersmith-inc-")
    for _ in range(2):
        assert incremental.load_landing_days(raw, f"{out}/clean", f"{out}/revenue") == 0
        clean_stream.merge_batch(raw, 0, f"{out}/stream", f"{out}/deltas")
    assert incremental.read_clean_table(spark, f"{out}/clean").collect() == []
    assert incremental.read_summary_table(spark, f"{out}/revenue").collect() == []
    assert clean_stream.current_clean_orders(spark, f"{out}/stream").collect() == []
    assert clean_stream.current_daily_revenue(spark, f"{out}/deltas").collect() == []


def test_snapshots_leave_the_result_as_it_is(spark):
    raw, out = _made_rows(spark), tempfile.mkdtemp(prefix="ordersmith-compact-")
    for number, name in enumerate(["c.csv", "b.csv", "a.csv", "a.csv", "b.csv"]):
        for _ in range(2):
            clean_stream.merge_batch(raw.filter(F.col("source_file") == name), number, f"{out}/clean", f"{out}/revenue",
                                     compact_every=2)
    assert sorted(os.listdir(f"{out}/clean/snapshots"))[-2:] == ["upto_batch=1", "upto_batch=3"]
    assert rows_of(clean_stream.current_clean_orders(spark, f"{out}/clean")) == rows_of(clean_orders(raw))
    assert rows_of(clean_stream.current_daily_revenue(spark, f"{out}/revenue")) == rows_of(daily_revenue(clean_orders(raw)))


def _write_batches(spark, raw, folder, groups, start=0):
    """Land one Parquet file per group in ``folder``, with increasing file
    times so that the stream picks them up in that order."""
    for i in range(start, len(groups)):
        tmp = tempfile.mkdtemp(prefix="ordersmith-arrival-")
        raw.filter(groups[i]).coalesce(1).write.mode("overwrite").parquet(tmp)
        part = next(n for n in os.listdir(tmp) if n.endswith(".parquet"))
        target = os.path.join(folder, f"{i:03d}.parquet")
        os.replace(os.path.join(tmp, part), target)
        mtime = 1_900_000_000 + i * 10
        os.utime(target, (mtime, mtime))


def _run(spark, folder, schema, out):
    stream = clean_stream.read_raw_stream(spark, folder, schema, file_glob="*.parquet", max_files_per_trigger=1)
    q = clean_stream.start_clean_stream(stream, f"{out}/clean", f"{out}/revenue", f"{out}/progress")
    q.awaitTermination()
    assert q.exception() is None
    return q


def test_stream_in_arrival_order_with_restart(spark, sample):
    work = tempfile.mkdtemp(prefix="ordersmith-stream-")
    folder, out = os.path.join(work, "landing"), os.path.join(work, "out")
    os.makedirs(folder)
    days = incremental.landing_days(sample)
    day_of = incremental.with_landing_day(sample)
    groups = [F.col("landing_day") == d for d in days]
    _write_batches(spark, day_of, folder, groups[:3])
    _run(spark, folder, day_of.schema, out)
    _write_batches(spark, day_of, folder, groups, start=3)
    q = _run(spark, folder, day_of.schema, out)
    assert q.lastProgress is not None
    want = rows_of(clean_orders(sample))
    assert rows_of(clean_stream.current_clean_orders(spark, f"{out}/clean")) == want
    assert rows_of(clean_stream.current_daily_revenue(spark, f"{out}/revenue")) == \
        rows_of(daily_revenue(clean_orders(sample)))


def test_stream_record_arriving_out_of_order_replaces_later_winner(spark):
    raw = _made_rows(spark)
    work = tempfile.mkdtemp(prefix="ordersmith-stream-")
    folder, out = os.path.join(work, "landing"), os.path.join(work, "out")
    os.makedirs(folder)
    # The later copy of X arrives first, the earlier one second.
    _write_batches(spark, raw, folder, [F.col("source_file") != "a.csv", F.col("source_file") == "a.csv"])
    _run(spark, folder, raw.schema, out)
    assert rows_of(clean_stream.current_clean_orders(spark, f"{out}/clean")) == rows_of(clean_orders(raw))
    assert rows_of(clean_stream.current_daily_revenue(spark, f"{out}/revenue")) == \
        rows_of(daily_revenue(clean_orders(raw)))


def test_landing_window_matches_utc_days(spark):
    times = [dt.datetime(2031, 1, 1, 23, 59, 59), dt.datetime(2031, 1, 2, 0, 0, 0), dt.datetime(2031, 1, 3, 12),
             dt.datetime(2031, 1, 4, 0, 0, 0), dt.datetime(2031, 1, 6, 5)]
    df = spark.createDataFrame([(t,) for t in times], "received_at timestamp")
    days = [dt.date(2031, 1, 2), dt.date(2031, 1, 3), dt.date(2031, 1, 6)]
    got = sorted(r.received_at for r in df.filter(incremental.landing_window(days)).collect())
    assert got == [dt.datetime(2031, 1, 2, 0, 0, 0), dt.datetime(2031, 1, 3, 12), dt.datetime(2031, 1, 6, 5)]
    assert df.filter(incremental.landing_window([])).count() == 0


def test_replayed_micro_batch_leaves_the_same_tables(spark):
    raw = _made_rows(spark)
    out = tempfile.mkdtemp(prefix="ordersmith-replay-")
    first, second = raw.filter(F.col("source_file") != "a.csv"), raw.filter(F.col("source_file") == "a.csv")

    def state():
        return (rows_of(clean_stream.current_clean_orders(spark, f"{out}/clean")),
                rows_of(clean_stream.current_daily_revenue(spark, f"{out}/revenue")))

    clean_stream.merge_batch(first, 0, f"{out}/clean", f"{out}/revenue")
    after_first = state()
    clean_stream.merge_batch(first, 0, f"{out}/clean", f"{out}/revenue")
    assert state() == after_first
    clean_stream.merge_batch(second, 1, f"{out}/clean", f"{out}/revenue")
    clean_stream.merge_batch(second, 1, f"{out}/clean", f"{out}/revenue")
    assert state() == (rows_of(clean_orders(raw)), rows_of(daily_revenue(clean_orders(raw))))


def test_day_boundaries_do_not_depend_on_the_session_time_zone(spark):
    from ordersmith import jobs

    def run():
        late = rows_of(jobs.late_arrival_days(spark, tables_dir("odd")))
        days = incremental.landing_days(read_raw_orders(spark, tables_dir("odd")))
        return late, days

    utc = run()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert run() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
