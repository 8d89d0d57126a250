"""Quality scores: terms against a plain count, and accuracy on documents held out from training."""

from __future__ import annotations

import os
import random

import numpy as np
from pyspark.sql import functions as F

from ordersmith.llm.jobs import document_quality
from ordersmith.llm.quality import PATTERNS, TERMS, count_terms, fit_quality_model, quality_score


def test_terms_depend_on_how_a_text_is_written():
    some, other = count_terms(b"Some words, 12 of them."), count_terms("Autre étés, 7 de bois.".encode())
    assert np.array_equal(some[:PATTERNS], other[:PATTERNS])
    assert not np.array_equal(some[PATTERNS:], other[PATTERNS:])
    assert np.array_equal(count_terms(b"Some, words")[PATTERNS:], count_terms(b"some (words)")[PATTERNS:])
    assert not np.array_equal(count_terms(b"some words"), count_terms(b"SOME WORDS!!"))
    assert count_terms(b"no no no yes yes")[PATTERNS] == 3
    assert count_terms(b"").shape == (TERMS,)


def test_small_and_odd_tables(spark):
    good = [(i, f"Plain words number {i} in a sentence, and some more of them.", "x") for i in range(40)]
    bad = [(100 + i, "$$$ %%% *** " * (i + 1), "y") for i in range(40)]
    odd = [(300, None, None), (301, "", None), (302, "word " * 50_000, None), (None, "Plain words.", None)]
    df = spark.createDataFrame(good + bad + odd, "doc_id long, text string, score string").repartition(3)
    labels = df.select("doc_id", (F.col("doc_id") < 100).cast("int").alias("quality")).where("doc_id % 2 = 0")
    model = fit_quality_model(df, labels, most_examples=30)
    assert len(model.labels) == 30
    found = df.select("doc_id", quality_score(df, model).alias("s")).collect()
    assert len(found) == len(good + bad + odd)
    assert all(0 <= r.s <= 1 for r in found)
    assert all((r.s >= 0.5) == (r.doc_id < 100) for r in found if r.doc_id is not None and r.doc_id < 300)
    untaught = fit_quality_model(df, labels.limit(0))
    assert {r.s for r in df.select(quality_score(df, untaught).alias("s")).collect()} == {0.5}
    assert df.limit(0).select(quality_score(df, model)).collect() == []


def test_wording_tells_texts_of_the_same_shape_apart(spark):
    # Made-up sentences: both kinds have the same punctuation and differ in their words only.
    kinds = ("offer cheap deal order bonus sale discount buy price free".split(),
             "river stone village teacher winter bridge garden letter evening music".split())
    draw = random.Random(5)
    rows = [(i, "The " + " ".join(draw.choices(kinds[i % 2], k=12)) + ".") for i in range(200)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    labels = df.where("doc_id < 100").select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    found = df.where("doc_id >= 100").select("doc_id", quality_score(df, fit_quality_model(df, labels)).alias("s")).collect()
    assert np.mean([(r.s >= 0.5) == (r.doc_id % 2 == 1) for r in found]) > 0.95


def test_held_out_documents(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(os.path.join(tables, "labels.parquet"))
    found = document_quality(spark, tables).where("held_out").join(labels, "doc_id").collect()
    low = [r.predicted == 0 for r in found if r.quality == 0]
    high = [r.predicted == 1 for r in found if r.quality == 1]
    assert min(len(low), len(high)) > 10
    assert np.mean(low) > 0.8 and np.mean(high) > 0.95
