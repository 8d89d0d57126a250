"""Cleaning raw order records continuously with Structured Streaming.

Each micro-batch is merged into two Parquet tables through ``foreachBatch``:

* ``clean_path`` holds winner changes, partitioned by ``batch_id``.  A batch
  writes a row for every id whose first valid record (in input order) is new
  or earlier than the one already kept.  The current clean table is the
  latest change per id.
* ``revenue_path`` holds per-day revenue deltas, partitioned by ``batch_id``:
  the amount of each new winner is added to its day, and the amount of a
  winner it displaced is taken off that winner's day.  The current daily
  revenue is the sum of deltas per day.

Every ``COMPACT_EVERY`` batches the winners so far are written once more as a
snapshot, so a batch reads one snapshot and the few changes since, however long the
stream has run.

A batch only reads partitions of earlier batches and replaces its own
partition, so a batch replayed after a failure or restart (Spark replays the
last uncommitted batch with the same id and input) rewrites identical
content: no record is lost or counted twice.  Late records update past days;
nothing is dropped for lateness, so no watermark is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordersmith.plans.clean import clean_orders
from ordersmith.rules import DEFAULT_RULES, ORDER_COLUMNS, OrderRules, clean_schema
from ordersmith.session import remove_staged, staged
from ordersmith.sources.tables import read_or_empty

BATCH = "batch_id"
UPTO = "upto_batch"


#: Batches between two snapshots of the winners.
COMPACT_EVERY = 50


def _latest(changes: DataFrame) -> DataFrame:
    """The latest change per order id."""
    rank = F.row_number().over(Window.partitionBy("order_id").orderBy(F.col(BATCH).desc()))
    return changes.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")


def _history(spark: SparkSession, clean_path: str, before: int, rules: OrderRules) -> DataFrame:
    """Changes by batches earlier than ``before``, older ones as their latest snapshot has them."""
    schema = f"{clean_schema(rules)}, received_at timestamp, source_file string, line_no bigint, {BATCH} bigint"
    snapshots = read_or_empty(spark, f"{clean_path}/snapshots", f"{schema}, {UPTO} bigint").where(F.col(UPTO) < before)
    newest = snapshots.agg(F.max(UPTO)).first()[0]
    newest = -1 if newest is None else newest
    changes = read_or_empty(spark, f"{clean_path}/changes", schema).where((F.col(BATCH) < before) & (F.col(BATCH) > newest))
    return snapshots.where(F.col(UPTO) == newest).drop(UPTO).unionByName(changes)


def _replace_partition(df: DataFrame, column: str, path: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)


def merge_batch(batch: DataFrame, batch_id: int, clean_path: str, revenue_path: str,
                rules: OrderRules = DEFAULT_RULES, compact_every: int = COMPACT_EVERY) -> None:
    """Merge one micro-batch of raw records into the clean and revenue tables."""
    spark = batch.sparkSession
    order = ["received_at", "source_file", "line_no"]
    if batch_id and batch_id % compact_every == 0:
        winners = _latest(_history(spark, clean_path, batch_id, rules))
        _replace_partition(winners.withColumn(UPTO, F.lit(batch_id - 1)), UPTO, f"{clean_path}/snapshots")
    # Staged, so that a small batch is known to be small: its ids are then
    # broadcast to the history, which is read without a shuffle.
    firsts, first_folder = staged(clean_orders(batch, rules, keep=order), "stream_firsts")
    touched = _history(spark, clean_path, batch_id, rules).join(firsts.select("order_id"), "order_id", "left_semi")
    before = _latest(touched).select(
        "order_id", F.struct(*order).alias("_place"),
        F.col("order_date").alias("_date"), F.col("amount").alias("_amount"))
    new, new_folder = staged(
        firsts.withColumn("line_no", F.col("line_no").cast("bigint")).join(before, "order_id", "left")
        .filter(F.col("_place").isNull() | (F.struct(*order) < F.col("_place"))),
        "stream_changes",
    )
    changes = new.select(*ORDER_COLUMNS, *order, F.lit(batch_id).cast("bigint").alias(BATCH))
    _replace_partition(changes, BATCH, f"{clean_path}/changes")
    added = new.select("order_date", F.col("amount").cast(rules.total_type).alias("delta"))
    removed = new.filter(F.col("_date").isNotNull()).select(
        F.col("_date").alias("order_date"), (-F.col("_amount")).cast(rules.total_type).alias("delta"))
    deltas = added.unionByName(removed).groupBy("order_date").agg(F.sum("delta").cast(rules.total_type).alias("delta"))
    _replace_partition(deltas.withColumn(BATCH, F.lit(batch_id)), BATCH, revenue_path)
    for folder in (first_folder, new_folder):
        remove_staged(spark, folder)


def start_clean_stream(stream: DataFrame, clean_path: str, revenue_path: str, checkpoint_location: str,
                       rules: OrderRules = DEFAULT_RULES, available_now: bool = True,
                       processing_time: str | None = None) -> StreamingQuery:
    """Start the streaming cleaning job over a stream of raw order records.

    Progress is saved under ``checkpoint_location``; starting again with the
    same location resumes after the last committed batch.
    """
    writer = (
        stream.writeStream.foreachBatch(
            lambda df, bid: merge_batch(df, bid, clean_path, revenue_path, rules))
        .option("checkpointLocation", checkpoint_location)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def current_clean_orders(spark: SparkSession, clean_path: str, rules: OrderRules = DEFAULT_RULES) -> DataFrame:
    """The clean table as of the last committed batch."""
    return _latest(_history(spark, clean_path, 1 << 62, rules)).select(*ORDER_COLUMNS)


def current_daily_revenue(spark: SparkSession, revenue_path: str, rules: OrderRules = DEFAULT_RULES) -> DataFrame:
    """Revenue per order day as of the last committed batch."""
    deltas = read_or_empty(spark, revenue_path, f"order_date date, delta {rules.total_type}")
    return (
        deltas.groupBy("order_date").agg(F.sum("delta").cast(rules.total_type).alias("total_revenue"))
        .filter(F.col("total_revenue") != 0)
    )


def read_raw_stream(spark: SparkSession, folder: str, schema, file_glob: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw order records arriving as Parquet files in ``folder``.

    ``file_glob`` limits the stream to file names matching it; files are
    taken in arrival order, at most ``max_files_per_trigger`` per batch.
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
