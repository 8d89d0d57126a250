"""Near-duplicate documents by SimHash fingerprints, found without misses.

Two fingerprints are linked when they differ in at most ``radius`` bits.
Candidates come from covering hash tables: each table looks at the bits of one
mask, and the masks are built so that any ``radius`` differing bits are all left out by at
least one of them.  Every linked pair therefore meets in some table.

Inside a bucket nobody is compared with everybody.  All members are held
against the bucket's smallest one; where that leaves members over, each of
them is entered under every value it can reach by changing half the radius,
and members that meet there are linked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersmith.llm.common import fresh_name, staged
from ordersmith.llm.components import connected_components

BITS = 64
SEED = 42
#: Shingles whose bits are counted at a time.
BLOCK = 1 << 15


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """SimHash of a text in UTF-8; 0 if it has no word.

    A-Z are lower-cased, words are separated by ASCII white space, and a text with fewer than
    ``shingle_words`` words is a single shingle.  A bit is set if it is set in
    the XXH64 values of more than half of the shingles, repeats included.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined, width = b" ".join(words), min(shingle_words, len(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(lengths)
    starts = (ends - lengths).tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(BITS, np.int64)
    spans = list(zip(starts, (ends[width - 1:] - 1).tolist()))
    for first in range(0, len(spans), BLOCK):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans[first:first + BLOCK]], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(spans), bitorder="little").view("<u8")[0])


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def covering_masks(radius: int) -> list[int]:
    """Bit masks of which at least one leaves out any given ``radius`` positions.

    Position i gets one of the nonzero codes of ``radius + 1`` bits, in turn.  The mask of a code v
    takes the positions whose code has an odd number of bits in common with
    v.  Any ``radius`` codes span too little to exclude every v, so some v has an even
    number in common with all of them, and its mask leaves their positions out.
    """
    codes = range(1, 1 << (radius + 1))
    return [
        sum(1 << i for i in range(BITS) if ((i % len(codes) + 1) & v).bit_count() % 2)
        for v in codes
    ]


def _changes(mask: int, weight: int) -> list[int]:
    """All values with at most ``weight`` bits set, none of them in ``mask``."""
    free = [1 << i for i in range(BITS) if not mask >> i & 1]
    return [_signed(sum(chosen)) for n in range(weight + 1) for chosen in combinations(free, n)]


def link_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all distinct values of ``fingerprint`` within ``radius`` bits.

    Not every close pair is listed, but every close pair is connected through listed ones, and
    every listed pair is close.
    """
    masks = covering_masks(radius)
    tables = F.array(*(F.struct(F.lit(k).alias("table"), F.lit(_signed(m)).alias("mask")) for k, m in enumerate(masks)))
    entries = (
        prints.select("fingerprint").distinct().select("fingerprint", F.explode(tables).alias("t"))
        .select("fingerprint", "t.table", F.col("fingerprint").bitwiseAND(F.col("t.mask")).alias("key"))
    )
    buckets = entries.groupBy("table", "key").agg(F.min("fingerprint").alias("head"), F.count(F.lit(1)).alias("members"))
    shared = entries.join(buckets.where("members > 1"), ["table", "key"])
    shared = staged(
        shared.withColumn("near", F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("head"))) <= radius), "buckets"
    )
    to_head = shared.where("near and fingerprint <> head").select(F.col("fingerprint").alias("a"), F.col("head").alias("b"))

    # Buckets with members that are not close to the head can hold more links.
    unsettled = shared.where("members > 2 and not near").select("table", "key").distinct()
    near, far = radius // 2, radius - radius // 2
    changes = F.array(*(F.array(*map(F.lit, _changes(mask, far))) for mask in masks))
    reached = (
        shared.join(unsettled, ["table", "key"], "left_semi")
        .select("fingerprint", F.explode(F.element_at(changes, F.col("table") + 1)).alias("change"))
        .select("fingerprint", (F.bit_count("change") <= near).alias("home"),
                F.col("fingerprint").bitwiseXOR(F.col("change")).alias("point"))
    )
    # Only values within half the radius of a point enter its set, so no set can grow large.
    meeting = reached.groupBy("point").agg(
        F.collect_set("fingerprint").alias("all"), F.min(F.when(F.col("home"), F.col("fingerprint"))).alias("hub")
    )
    through = (
        meeting.where("size(all) > 1 and hub is not null")
        .select(F.explode("all").alias("a"), F.col("hub").alias("b"))
        .where("a <> b")
    )
    return to_head.unionByName(through)


def simhash_documents(df: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, text_hash, fingerprint as signed long) per row; null text counts as empty."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(text.as_py() or b"", shingle_words) for text in batch.column(2)]
            prints = pa.array(np.array(values, np.uint64).view(np.int64))
            yield pa.record_batch([batch.column(0), batch.column(1), prints], names=["id", "text_hash", "fingerprint"])

    kind = df.schema[id_col].dataType.simpleString()
    return df.select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).cast("binary").alias("text")
    ).mapInArrow(hashed, f"id {kind}, text_hash long, fingerprint long")


def find_near_duplicates(
    df: DataFrame, shingle_words: int = 3, radius: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose fingerprints are connected by steps of at most ``radius`` bits.

    One row (id, text_hash, fingerprint, component, component_id) per row of ``df``.  ``component``
    is the smallest fingerprint of the group and ``component_id`` its smallest id; null ids are
    passed over, and a group of only null ids has a null one.
    Null and empty texts have fingerprint 0, which is linked like any other.  Repeated rows fall in
    one group, other columns are ignored, and an empty table gives an empty result.
    """
    prints = staged(simhash_documents(df, shingle_words, id_col, text_col), "fingerprints")
    values = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    found = connected_components(link_fingerprints(prints, radius)).withColumnRenamed("node", "fingerprint")
    grouped = staged(
        values.join(found, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint")),
        "fingerprint-groups",
    )
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(smallest, "component").select("fingerprint", "component", "component_id")
    return prints.join(named, "fingerprint").select("id", "text_hash", "fingerprint", "component", "component_id")


def drop_near_duplicates(
    df: DataFrame, shingle_words: int = 3, radius: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Keep one row of each group of near duplicates, with all its columns.

    The row with the smallest id stays (null ids last).  Of rows that repeat an id and a text, one stays.
    """
    found = find_near_duplicates(df, shingle_words, radius, id_col, text_col)
    best = F.min(F.struct(F.col("id").isNull(), "id", "text_hash")).alias("best")
    key, hashed, copy = (fresh_name(df, name) for name in ("key", "hash", "copy"))

    def place(id_: Column) -> Column:
        return F.coalesce(id_.cast("string"), F.lit(""))

    stay = found.groupBy("component").agg(best).select(
        place(F.col("best.id")).alias(key), F.col("best.text_hash").alias(hashed)
    )
    # The join and the window need the same partitioning, so whole texts are shuffled once.
    named = df.withColumns({key: place(df[id_col]), hashed: F.xxhash64(df[text_col])})
    kept = named.join(stay, [key, hashed], "left_semi")
    copies = Window.partitionBy(key, hashed).orderBy(F.lit(0))
    return kept.withColumn(copy, F.row_number().over(copies)).where(F.col(copy) == 1).select(*df.columns)
