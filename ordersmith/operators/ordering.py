"""Input order and global positions, computed without a single-task window.

A window with no partition (``row_number() over (order by ...)``) moves every
row into one task.  ``with_position`` instead range-partitions the rows on
the order key, numbers them within each sorted partition, and adds the sizes
of all earlier partitions, taken from a table with one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersmith.session import checkpointed


def with_input_order(df: DataFrame, name: str = "seq") -> DataFrame:
    """Tag rows of a file scan with their position in the files.

    Apply straight after ``spark.read``: the struct of file path, split start
    and the per-task row id sorts rows in the order they appear in the files.
    """
    return df.withColumn(
        name,
        F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("row"),
        ),
    )


def with_position(df: DataFrame, order_by: Sequence[str], name: str = "position",
                  partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based rank of each row in ascending ``order_by``.

    Ties get distinct, arbitrary positions.  The range-partitioned, sorted
    rows are checkpointed so that the partition sizes and the numbering come
    from the same partitioning even when tasks are retried.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # A per-row id as the last key lets the range partitioner split a value
    # shared by many rows over several partitions instead of one.
    keys = [*order_by, "_tie"]
    ranged = (
        df.withColumn("_tie", F.monotonically_increasing_id())
        .repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
    )
    ranged = checkpointed(ranged)
    # One row per partition: its size and first row id.  Bounded by the
    # partition count, so broadcasting it is safe at any data size.
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"), F.min("_row").alias("_start"))
    before = F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.withColumn("_offset", F.coalesce(before, F.lit(0)))
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_row") - F.col("_start") + 1).cast("bigint"))
        .drop("_tie", "_part", "_row", "_size", "_start", "_offset")
    )
