"""Mixing sources to target weights by Pareto order sampling.

Every source gets a share of the mix by its weight, but never more than a
few times its own size.  A target of 2.3 times a source's size takes every
document of it twice; the rest is a sample.  For the sample each document gets
a chance of inclusion, and documents are ranked by the odds of a random number divided
by the odds of that chance.  The first ones in that order are taken until their words
reach the target, so the size of the sample is fixed and only its members are random.
Shorter documents get a somewhat higher chance, which spreads the extra copies over more texts.

Everything is built from Spark's own functions.  Ranks are compared with one limit
per source, which is found from word counts per slice of the ranking, so no
source is ever sorted as a whole.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersmith.llm.common import fresh_name, staged
from ordersmith.operators.ordering import with_position

WORD = r"[^\x20\x09-\x0D]+"
#: Slices of a source's ranking; a power of two, so that slice bounds are exact.
SLICES = 1 << 14
#: Sources that a task numbers when weights are given out in turn.
SOURCES_PER_TASK = 100_000


def count_words(text: Column | str) -> Column:
    """Number of words separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycling_weights(sources: DataFrame, weights: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """Add ``weight`` to a table of distinct ``source`` values: ``weights`` in turn, sources by code point, null last."""
    partitions = 1 + sources.count() // SOURCES_PER_TASK
    placed = with_position(sources, [F.col("source").asc_nulls_last()], "place", partitions)
    turn = (F.col("place") - 1) % len(weights) + 1
    return placed.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int"))).drop("place")


def common_level(sources: DataFrame, most_repeats: float = 3.0, share: float = 1.0) -> float:
    """Words per unit of weight that every source gets unless it reaches its limit first.

    Starting from nothing, each pass shares what the sources at their limit leave over among the others.  That
    only raises the level, so more sources may reach their limit, until a pass finds no new one.  A
    pass is one aggregate with a row per distinct weight, and few passes are needed.
    """
    limit, level = F.col("source_size") * most_repeats, 0.0
    while True:
        full = limit <= F.col("weight") * level
        groups = sources.groupBy("weight").agg(
            F.sum("source_size").alias("size"), F.sum(F.when(full, F.col("source_size"))).alias("full"),
            F.count_if(~full).alias("free"),
        ).collect()
        # Whole numbers until here and an exact sum, so that reruns agree to the last bit.
        waiting = math.fsum(g["weight"] * g["free"] for g in groups)
        left = share * sum(g["size"] for g in groups) - most_repeats * sum(g["full"] or 0 for g in groups)
        if not waiting or left / waiting <= level:
            return level
        level = left / waiting


def share_targets(sources: DataFrame, most_repeats: float = 3.0, share: float = 1.0) -> DataFrame:
    """Add ``target`` to (source, source_size, weight): words that the mix takes of each source.

    The targets sum to ``share`` times all sizes, in proportion to the weights.  None exceeds
    ``most_repeats`` times its source's size; what is cut off goes to the others by weight.
    """
    level = common_level(sources, most_repeats, share)
    return sources.withColumn("target", F.least(F.col("source_size") * most_repeats, F.col("weight") * level))


def _document_key(id_col: Column, text: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), id_col, text)


def _rank(key: Column, size: Column, plan: Column) -> Column:
    """Place of a document in its source's random order, between 0 and 1.

    ``plan.part`` is the share of the source to sample.  The chance lies around it, higher for
    documents shorter than the average.  Odds of the random number over odds of
    the chance are squeezed back into 0 to 1, which keeps their order.  A document longer than all
    that the sample leaves out is certain to be in it and comes first.
    """
    random = (F.shiftrightunsigned(key, 11) + F.lit(0.5)) / float(1 << 53)
    tilt = (plan["mean_size"] - size) / (plan["mean_size"] + size + 1)
    chance = plan["part"] + plan["part"] * (1 - plan["part"]) * tilt
    odds = random * (1 - chance)
    certain = size > plan["source_size"] * (1 - plan["part"])
    return F.when(certain, F.lit(0.0)).otherwise(odds / (odds + (1 - random) * chance))


def _drawn(rank: Column, key: Column, size: Column, limits: Column) -> Column:
    """Whether a document is in the sample: it fits the room of some round and ranks within its limit."""
    place = F.struct(rank.alias("rank"), key.alias("key"))
    return F.exists(limits, lambda each: (size <= each["room"]) & (place <= each["limit"]))


def _draw(ranked: DataFrame, state: DataFrame) -> DataFrame:
    """One round: take documents in order of rank until the next one would exceed the ``room`` left.

    ``state`` has (of, room, limits) per source.  The words per slice of the ranking show in which
    slice the room runs out, and only that slice is looked at document by document.
    """
    rank, key, size = F.col("rank"), F.col("key"), F.col("size")
    waiting = (
        ranked.join(state.withColumnRenamed("of", "source"), F.col("of").eqNullSafe(F.col("source")))
        .where((size <= F.col("room")) & ~_drawn(rank, key, size, F.col("limits")))
        .select("of", "room", "rank", "key", "size", F.floor(rank * SLICES).alias("slice"))
    )
    earlier = Window.partitionBy("of").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    last = (
        waiting.groupBy("of", "slice", "room").agg(F.sum("size").alias("held"))
        .withColumn("before", F.coalesce(F.sum("held").over(earlier), F.lit(0)))
        .where("before <= room").groupBy("of").agg(F.max(F.struct("slice", "before")).alias("last"))
        .select(F.col("of").alias("source"), F.col("last.slice").alias("last_slice"), F.col("last.before").alias("before"))
    )
    reached = F.col("before") + F.sum("size").over(Window.partitionBy("of").orderBy("rank", "key"))
    edge = (
        waiting.join(last, F.col("of").eqNullSafe(F.col("source")) & (F.col("slice") == F.col("last_slice")))
        .withColumn("reached", reached).where("reached <= room")
        .groupBy("of").agg(F.max(F.struct("reached", "rank", "key")).alias("edge"))
        .select(F.col("of").alias("edged"), "edge")
    )
    start = F.struct((F.col("last_slice") / SLICES).alias("rank"), F.lit(-(1 << 63)).alias("key"))
    limit = F.when(F.col("edge").isNotNull(), F.struct("edge.rank", "edge.key")).otherwise(start)
    added = F.array_append("limits", F.struct("room", limit.alias("limit")))
    return staged(
        state.join(last, F.col("of").eqNullSafe(F.col("source")), "left")
        .join(edge, F.col("source").eqNullSafe(F.col("edged")), "left")
        .select(
            "of",
            (F.col("room") - F.coalesce("edge.reached", "before", F.lit(0))).alias("room"),
            F.when(F.col("last_slice").isNull(), F.col("limits")).otherwise(added).alias("limits"),
        ),
        "mix-limits",
    )


def plan_mix(sized: DataFrame, sources: DataFrame, rounds: int = 4) -> DataFrame:
    """Per source (source, plan): how often to take each document, and which ones once more.

    ``sized`` has (source, size, key) of every document, ``sources`` has (source, source_size,
    documents, target).  A long document may not fit at the end of a sample; further rounds
    fill the room it leaves with shorter ones from the same ranking.
    """
    repeats = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plans = sources.select(
        F.col("source").alias("of"),
        F.struct(
            "source_size", "target", F.floor(repeats).alias("whole"), (repeats - F.floor(repeats)).alias("part"),
            (F.col("source_size") / F.col("documents")).alias("mean_size"),
        ).alias("plan"),
    )
    ranked = staged(
        sized.join(plans, F.col("source").eqNullSafe(F.col("of"))).where("plan.part > 0")
        .select("of", "size", "key", _rank(F.col("key"), F.col("size"), F.col("plan")).alias("rank")),
        "mix-ranks",
    )
    state = plans.select(
        "of",
        (F.col("plan.target") - F.col("plan.whole") * F.col("plan.source_size")).alias("room"),
        F.expr("cast(array() as array<struct<room: double, limit: struct<rank: double, key: bigint>>>)").alias("limits"),
    )
    for _ in range(rounds):
        state = _draw(ranked, state)
    # A document somewhat longer than the room that is left may still come closer to the target.
    state = state.withColumnRenamed("of", "source")
    distance = F.abs(F.col("size") - F.col("room"))
    closest = (
        ranked.join(state, F.col("of").eqNullSafe(F.col("source")))
        .where((distance < F.col("room")) & ~_drawn(F.col("rank"), F.col("key"), F.col("size"), F.col("limits")))
        .groupBy("of").agg(F.min(F.struct(distance, "key"))["key"].alias("extra")).withColumnRenamed("of", "added")
    )
    state = state.join(closest, F.col("source").eqNullSafe(F.col("added")), "left").select("source", "limits", "extra")
    return plans.join(state, F.col("of").eqNullSafe(F.col("source"))).select(
        "source", F.struct("plan.*", "limits", "extra").alias("plan")
    )


def _copies(key: Column, size: Column, plan: Column) -> Column:
    """How often the mix takes a document."""
    drawn = _drawn(_rank(key, size, plan), key, size, plan["limits"])
    once_more = (plan["part"] > 0) & (drawn | key.eqNullSafe(plan["extra"]))
    return (plan["whole"] + F.coalesce(once_more, F.lit(False)).cast("int")).cast("int")


def _sized(df: DataFrame, id_col: str, source_col: str, text_col: str, seed: int) -> DataFrame:
    return staged(
        df.select(
            F.col(id_col).alias("id"), F.col(source_col).alias("source"), count_words(df[text_col]).alias("size"),
            _document_key(df[id_col], df[text_col], seed).alias("key"),
        ),
        "document-sizes",
    )


def _plans(sized: DataFrame, weights: tuple[float, ...], most_repeats: float) -> DataFrame:
    sources = staged(
        sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents")), "source-sizes"
    )
    targets = staged(share_targets(cycling_weights(sources, weights), most_repeats), "source-targets")
    return staged(plan_mix(sized, targets), "mix-plans")


def mix_sources(
    df: DataFrame,
    weights: tuple[float, ...] = (1, 2, 3),
    most_repeats: float = 3.0,
    seed: int = 42,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Decide how often a mix takes each document.

    One row (id, source, size, source_size, target, copies) per row of ``df``; sizes and targets
    count words.  Sources in order of code point, null last as a source of its own, get the positive
    ``weights`` in turn, and the mix is as large as the input.  Null text has no words.  The same
    input gives the same mix.  Rows that repeat an id and text share their fate, other columns
    are ignored, and an empty table gives an empty result.
    """
    sized = _sized(df, id_col, source_col, text_col, seed)
    plans = _plans(sized, weights, most_repeats).withColumnRenamed("source", "of")
    return sized.join(plans, F.col("source").eqNullSafe(F.col("of"))).select(
        "id", "source", "size", "plan.source_size", "plan.target",
        _copies(F.col("key"), F.col("size"), F.col("plan")).alias("copies"),
    )


def take_mix(
    df: DataFrame,
    weights: tuple[float, ...] = (1, 2, 3),
    most_repeats: float = 3.0,
    seed: int = 42,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """The mix itself: rows of ``df`` with all columns, each as often as ``mix_sources`` decides."""
    plans = _plans(_sized(df, id_col, source_col, text_col, seed), weights, most_repeats)
    of, plan, key, size, copy = (fresh_name(df, name) for name in ("of", "plan", "key", "size", "copy"))
    plans = plans.select(F.col("source").alias(of), F.col("plan").alias(plan))
    # Columns of their own, so that the text is hashed and its words are counted once.
    measured = df.withColumns({key: _document_key(df[id_col], df[text_col], seed), size: count_words(df[text_col])})
    return (
        measured.join(plans, measured[source_col].eqNullSafe(F.col(of)))
        .withColumn(copy, F.explode(F.array_repeat(F.lit(0), _copies(F.col(key), F.col(size), F.col(plan)))))
        .select(*df.columns)
    )
