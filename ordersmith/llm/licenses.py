"""Finding license notices in documents.

Notices are given as templates.  Template and document are compared by their shingles of five words.
Documents are looked at in overlapping windows about as long as a template, and a window is a
candidate for a template when one of their MinHash values agrees.  The number of values is set so
that a window with enough of a template is missed less than once in a thousand times.
Candidates are then checked exactly: the share of the template's shingles in the window.

A MinHash value can only agree if the window has the very shingle that gave the template its value.
So the first look at a document just asks for any of these shingles, and only windows
around them get MinHash values.  Everything is built from Spark's own functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.llm.common import staged
from ordersmith.llm.license_notices import NOTICES

SHINGLE_WORDS = 5
WORD = r"[\p{L}\p{N}]+"


def notices(spark: SparkSession) -> DataFrame:
    """The common notices as a table of templates."""
    return spark.createDataFrame(NOTICES, "license string, text string")


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row, however often it is used."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """The lower-cased words of a text."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def _runs(words: Column, length: int) -> Column:
    """Hashes of all runs of ``length`` words, in order; null if there are fewer words."""
    return F.when(F.size(words) >= length, F.transform(
        F.sequence(F.lit(0), F.size(words) - length), lambda i: F.xxhash64(*(words[i + k] for k in range(length)))
    ))


def shingle_hashes(text: Column) -> Column:
    """Hashes of all runs of five lower-cased words, in order; null for shorter and null texts."""
    return _with(words_of(text), lambda words: _runs(words, SHINGLE_WORDS))


def find_identifiers(df: DataFrame, templates: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Occurrences of templates shorter than a shingle, word for word: (id, license, start, contained)."""
    words = words_of(F.col("text"))
    by_length = F.element_at(F.array(*(_runs(F.col("words"), n)[0] for n in range(1, SHINGLE_WORDS))), F.col("length"))
    # A short list by the caller's promise, like all templates.
    known = (
        templates.select("license", words.alias("words")).withColumn("length", F.size("words"))
        .where(F.col("license").isNotNull() & F.col("length").between(1, SHINGLE_WORDS - 1))
        .select("license", "length", by_length.alias("run")).distinct().collect()
    )
    named: dict[int, dict[int, list[str]]] = {}
    for row in known:
        named.setdefault(row.length, {}).setdefault(row.run, []).append(row.license)
    if not named:
        return df.select(
            F.col(id_col).alias("id"), F.lit("").alias("license"), F.lit(0).alias("start"), F.lit(1.0).alias("contained")
        ).limit(0)

    def places(words: Column, length: int) -> Column:
        runs = F.coalesce(_runs(words, length), F.expr("cast(array() as array<bigint>)"))
        numbered = F.transform(runs, lambda run, at: F.struct(F.lit(length).alias("length"), run.alias("run"), at.alias("start")))
        return F.filter(numbered, lambda place: place["run"].isin(list(named[length])))

    found = _with(words_of(F.col(text_col)), lambda words: F.concat(*(places(words, length) for length in named)))
    licenses = df.sparkSession.createDataFrame(
        [(length, run, name) for length, runs in named.items() for run, names in runs.items() for name in names],
        "length int, run long, license string",
    )
    return (
        df.select(F.col(id_col).alias("id"), F.explode(found).alias("place")).select("id", "place.*")
        .join(F.broadcast(licenses), ["length", "run"]).select("id", "license", "start", F.lit(1.0).alias("contained"))
    )


def minhash_count(containment: float, most_missed: float = 0.001) -> int:
    """MinHash values needed so that a window with enough of a template agrees in one of them.

    A window is at most four times as long as its template, so the two have at least
    ``containment / (5 - containment)`` of their shingles in common.
    """
    alike = containment / (5 - containment)
    return math.ceil(math.log(most_missed) / math.log(1 - alike))


def _minhash(shingles: Column, number: Column) -> Column:
    return F.array_min(F.transform(shingles, lambda x: F.xxhash64(x, number)))


def find_licenses(
    df: DataFrame, templates: DataFrame, containment: float = 0.8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """License notices in the whole texts of ``df``: (id, license, start_word, contained).

    ``templates`` has (license, text), a list of notices small enough for every task.  A document has a license when
    a window holds at least ``containment`` of the shingles of one of its notices.  There is one row per id
    and license, with the largest share found and the first word of the first window that has it.
    Case and punctuation do not matter.  Templates under five words, such as ``GPLv3``, count word for word.  Null
    texts and templates match nothing; rows that repeat an id are taken together, other columns are ignored, and
    an empty table gives an empty result.
    """
    values = minhash_count(containment)
    numbers = F.sequence(F.lit(1), F.lit(values))
    # Windows are twice ``span`` long and overlap by half, so some window holds any run of ``span`` shingles.
    bodies = staged(
        templates.select("license", F.array_distinct(shingle_hashes(F.col("text"))).alias("template"))
        .where("license is not null and template is not null").distinct()
        .withColumn("span", F.pow(F.lit(2.0), F.ceil(F.log2(F.size("template").cast("double")))).cast("int"))
        .withColumn("body", F.monotonically_increasing_id()),
        "license-templates",
    )
    # MinHash values lead to the number of a template; its shingles are fetched for candidates only.
    index = staged(
        bodies.select("body", "span", "template", F.explode(numbers).alias("number"))
        .withColumn("value", _minhash(F.col("template"), F.col("number")))
        .withColumn("sources", F.filter("template", lambda x: F.xxhash64(x, F.col("number")) == F.col("value")))
        .drop("template"),
        "license-index",
    )
    source = index.select("span", F.explode("sources").alias("shingle")).distinct()
    anchors: dict[int, list[int]] = {}
    for row in source.collect():
        anchors.setdefault(row.span, []).append(row.shingle)
    every = sorted({x for found in anchors.values() for x in found})

    def windows(shingles: Column, span: int) -> Column:
        """Windows of ``2 * span`` shingles that hold an anchor of templates of this span."""
        at = F.filter(F.sequence(F.lit(0), F.size(shingles) - 1), lambda i: shingles[i].isin(anchors[span]))
        near = F.flatten(F.transform(at, lambda i: F.array(F.floor(i / span), F.floor(i / span) - 1)))
        return F.transform(
            F.filter(F.array_distinct(near), lambda n: n >= 0),
            lambda n: F.struct(F.lit(span).alias("span"), (n * span).cast("int").alias("start"),
                               F.slice(shingles, (n * span + 1).cast("int"), 2 * span).alias("shingles")),
        )

    hashes = shingle_hashes(F.col("text"))
    marked = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    if anchors:
        marked = marked.where(F.exists(hashes, lambda x: x.isin(every)))
        found = _with(hashes, lambda s: F.flatten(F.array(*(windows(s, span) for span in anchors))))
    else:
        found = F.expr("cast(null as array<struct<span: int, start: int, shingles: array<bigint>>>)")
    looked_at = (
        marked.select("id", F.explode(found).alias("w")).select("id", "w.*", F.explode(numbers).alias("number"))
        .withColumn("value", _minhash(F.col("shingles"), F.col("number")))
    )
    # Both tables are files of known size, so Spark sends them to every task only while they are small.
    share = F.size(F.array_intersect("template", "shingles")) / F.size("template")
    return (
        looked_at.join(index.drop("sources"), ["span", "number", "value"])
        .join(bodies.drop("span"), "body")
        .select("id", "license", "start", share.alias("contained")).where(F.col("contained") >= containment)
        .unionByName(find_identifiers(df, templates, id_col, text_col))
        .groupBy("id", "license").agg(F.min(F.struct(-F.col("contained"), "start")).alias("best"))
        .select("id", "license", F.col("best.start").alias("start_word"), (-F.col("best.col1")).alias("contained"))
    )
