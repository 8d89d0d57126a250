"""Exact deduplication that splits frequent texts from ordinary ones.

Texts are compared by their SHA-256 digest.  A Misra-Gries summary of every
task finds the digests that could be frequent; one exact pass over just those
counts them and finds the row that stays.  These winners are few by
construction, so they are broadcast and copies of frequent texts are settled
where they are read.  All other digests go through an ordinary shuffle, in
which no group can be large.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersmith.llm.common import fresh_name, staged

COUNTERS = 1000


def text_digest(text: Column | str) -> Column:
    """SHA-256 of a text in UTF-8 as 32 bytes; null counts as empty text."""
    text = F.col(text) if isinstance(text, str) else text
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def _prune(counts: Counter, counters: int) -> Counter:
    """Keep at most ``counters`` entries, lowering all by the largest count left out."""
    if len(counts) <= counters:
        return counts
    ranked = counts.most_common(counters + 1)
    floor = ranked[-1][1]
    return Counter({key: n - floor for key, n in ranked[:-1] if n > floor})


def frequent_digests(keys: DataFrame, digest: str, counters: int = COUNTERS) -> DataFrame:
    """Every digest held by more than 2/(counters+1) of the rows, and few others.

    Each task keeps ``counters`` Misra-Gries counters, which undercount a
    digest by at most 1/(counters+1) of the task's rows.  Summed over tasks, a
    frequent digest still reaches 1/(counters+1) of all rows, and at most
    ``counters + 1`` digests can reach that, so the result is safe to broadcast.
    """

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            found = batch.column(0).value_counts()
            for key, n in zip(found.field(0).to_pylist(), found.field(1).to_pylist(), strict=True):
                counts[key] += n
            counts = _prune(counts, counters)
        yield pa.record_batch([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())],
                              names=["digest", "seen"])

    rows = keys.count()
    return (
        keys.select(digest)
        .mapInArrow(summarise, "digest binary, seen long")
        .groupBy("digest")
        .agg(F.sum("seen").alias("seen"))
        .where((F.col("seen") >= rows / (counters + 1)) & (F.col("seen") > 1))
        .select(F.col("digest").alias(digest))
    )


def _winners(keys: DataFrame, counters: int) -> DataFrame:
    """Exact size and staying id of each frequent digest; at most ``counters + 1`` rows."""
    found = frequent_digests(keys, "digest", counters)
    return staged(
        keys.join(F.broadcast(found), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")),
        "frequent-texts",
    )


def find_exact_duplicates(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", counters: int = COUNTERS
) -> DataFrame:
    """Group equal texts: one row (id, digest, keep_id, group_size) per row of ``df``.

    The row with the largest id of a group stays (``keep_id``).  Null text
    equals empty text.  Null ids are below all others; a group of only null ids has a null
    ``keep_id``.  Rows that repeat an id and text count towards the group's size and share its
    decision.  Other columns are ignored, and an empty table gives an empty result.
    """
    keys = staged(df.select(F.col(id_col).alias("id"), text_digest(df[text_col]).alias("digest")), "text-digests")
    marked = keys.join(F.broadcast(_winners(keys, counters)), "digest", "left")
    same = Window.partitionBy("digest")
    ordinary = marked.where("group_size is null").select(
        "id", "digest", F.max("id").over(same).alias("keep_id"), F.count(F.lit(1)).over(same).alias("group_size")
    )
    return marked.where("group_size is not null").select(ordinary.columns).unionByName(ordinary)


def drop_exact_duplicates(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", counters: int = COUNTERS
) -> DataFrame:
    """Keep one row of ``df`` per distinct text, with all its columns.

    The row with the largest id stays (null ids last); of rows that repeat id and text, one
    stays.  Copies of frequent texts are dropped as they are read, so the
    shuffle that settles the rest has no large group.
    """
    keys = staged(df.select(F.col(id_col).alias("id"), text_digest(df[text_col]).alias("digest")), "text-digests")
    digest, winner, order = (fresh_name(df, name) for name in ("digest", "winner", "order"))
    winners = _winners(keys, counters).select(F.col("digest").alias(digest), F.struct("keep_id").alias(winner))
    left = (
        df.withColumn(digest, text_digest(df[text_col]))
        .join(F.broadcast(winners), digest, "left")
        .where(F.col(winner).isNull() | F.col(winner)["keep_id"].eqNullSafe(F.col(id_col)))
    )
    first = Window.partitionBy(digest).orderBy(F.col(id_col).desc_nulls_last())
    return left.withColumn(order, F.row_number().over(first)).where(F.col(order) == 1).select(*df.columns)
