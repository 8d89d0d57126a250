"""The whole pipeline on a small corpus with odd rows."""

from __future__ import annotations

import random

import corpus_pipeline
from corpus_pipeline import STAGES


def test_stages_one_by_one(spark):
    draw = random.Random(2)
    text = lambda n: " ".join("".join(draw.choices("etaoinshr", k=draw.randint(1, 7))) for _ in range(n))
    rows = [(i, text(300), "en" if i % 4 else None, draw.choice("abc")) for i in range(60)]
    near = rows[0][1]
    rows += [(100 + i, near, "en", "a") for i in range(5)] + [(200, near + " more", "en", "a"), (200, near + " more", "en", "a")]
    rows += [(300, None, "en", "b"), (301, "", None, None), (302, "12 + 3", "en", "c"), (303, "one", None, None)]
    rows += [(None, text(50), None, None)]
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    columns, kept = docs.columns, {}
    for name, stage in STAGES[:-1]:
        docs = stage(spark, docs, "").cache()
        assert docs.columns == columns
        kept[name] = [r.doc_id for r in docs.collect()]
    assert not {300, 301, 302} & set(kept["language ID"]) and len(kept["language ID"]) == len(rows) - 3
    assert sorted(i for i in kept["exact dedup"] if i is not None) == [*range(1, 60), 104, 200, 303]
    assert len(kept["near dedup"]) in (62, 63)
    assert set(kept["source mixing"]) <= set(kept["near dedup"])
    packed = STAGES[-1][1](spark, docs, "").collect()
    assert {r.doc_id for r in packed} == set(kept["source mixing"])


def test_languages_are_noted_where_missing(spark):
    english, german = "the weather is fine and the cat sat on the mat", "der Hund schläft auf dem Bett und ich möchte Kuchen"
    rows = [(k, text, lang) for k, (text, lang) in enumerate([(english, "en"), (german, "de")] * 5)]
    rows += [(20, "where the cat is", None), (21, "ich schlafe auf dem Bett", None), (22, "99 %", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
    assert found == {k: lang for k, _, lang in rows[:10]} | {20: "en", 21: "de"}


def test_without_known_languages(spark):
    docs = spark.createDataFrame([(1, "words", None), (2, "12", None), (3, None, None)], "doc_id long, text string, lang string")
    assert [r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()] == [1]


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
