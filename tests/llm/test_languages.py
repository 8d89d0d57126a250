"""Language identification on mixed texts, odd rows and documents held out from training."""

from __future__ import annotations

import os

import numpy as np
import pytest

from ordersmith.llm import languages
from ordersmith.llm.jobs import document_languages
from ordersmith.llm.languages import count_trigrams, detect_language, fit_language_model

ENGLISH = ["the cat sat on the mat with the hat", "this is what they thought of the weather", "where there is a will"]
GERMAN = ["der Hund schläft auf dem Bett und schnarcht", "ich möchte noch ein Stück Kuchen", "das ist nicht schlecht"]


def found_in(spark, model, texts):
    df = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, score string")
    rows = df.select("doc_id", detect_language(df, model).alias("f")).collect()
    return [r.f for r in sorted(rows, key=lambda r: r.doc_id)]


def test_mixed_and_odd_texts(spark):
    rows = [(t, "en", 1) for t in ENGLISH * 4] + [(t, "de", 2) for t in GERMAN * 4] + [("xyz", None, 3), (None, "fr", 4)]
    model = fit_language_model(spark.createDataFrame(rows, "text string, lang string, bucket int").repartition(3))
    assert model.languages == ["de", "en"]
    half = " ".join(ENGLISH * 3 + GERMAN * 3)
    english, german, both, long, *nothing = found_in(
        spark, model, ["the weather on the mat", "Ich schlafe nicht schlecht", half, "the hat " * 50_000, None, "", "12 !?"]
    )
    assert (english.language, german.language, long.language) == ("en", "de", "en")
    assert english.score == pytest.approx(1) and set(english.mixture) == {"en"}
    assert set(both.mixture) == {"en", "de"} and sum(both.mixture.values()) == pytest.approx(1)
    assert 0.4 < both.mixture["de"] < 0.65
    assert [(r.language, r.score) for r in nothing] == [("und", 0.0)] * 3


def plain_mixture(texts, text, penalty=2.0):
    """The same estimate with a full table of chances; ``texts`` by language."""
    chances = np.array([sum(map(count_trigrams, texts[lang])) + 0.5 for lang in sorted(texts)])
    chances /= chances.sum(axis=1, keepdims=True)
    counts = count_trigrams(text)

    def estimate(table, rounds):
        shares = np.full(len(table), 1 / len(table))
        for _ in range(rounds):
            shares = shares * (table @ (counts / (shares @ table))) / counts.sum()
        return shares, counts @ np.log(shares @ table)

    order = np.argsort(-estimate(chances, 8)[0], kind="stable")
    best, most = estimate(chances[order[:1]], 0)
    for size in range(2, len(order) + 1):
        shares, likelihood = estimate(chances[order[:size]], 12)
        if likelihood - most < 3 * penalty * np.log(counts.sum() + 1):
            break
        best, most = shares, likelihood
    return {sorted(texts)[k]: share for k, share in zip(order, best)}


@pytest.mark.parametrize("table", [0, 1 << 18])
def test_same_as_a_plain_estimate(spark, monkeypatch, table):
    monkeypatch.setattr(languages, "TABLE", table)
    texts = {"en": ENGLISH, "de": GERMAN, "fr": ["le chat est sur la table et il dort", "où est la bibliothèque"], "x": ["zzz"]}
    model = fit_language_model(spark.createDataFrame([(t, k) for k, ts in texts.items() for t in ts], "text string, lang string"))
    for text in ["the cat", "der Hund und the hat " * 9, "la table est ici", " ".join(ENGLISH + GERMAN + texts["fr"]) * 3, "qqq 日本"]:
        assert model.mixture(text) == pytest.approx(plain_mixture(texts, text), abs=1e-4)


def test_thousands_of_languages(spark):
    rows = [(f"{'abcdefghij'[k % 10]}{k:05d} {k * 7919:09d}", f"l{k}") for k in range(5000)] + [(t, "en") for t in ENGLISH]
    model = fit_language_model(spark.createDataFrame(rows, "text string, lang string").repartition(4))
    assert len(model.languages) == 5001
    assert next(iter(model.mixture("what they thought of the weather"))) == "en"
    assert sum(each.nbytes for each in model[1:5]) < 5e6


def test_without_known_languages(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    assert [r.language for r in found_in(spark, fit_language_model(empty), ["words"])] == ["und"]
    assert empty.select(detect_language(empty, fit_language_model(empty))).collect() == []


def test_held_out_documents(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = spark.read.parquet(os.path.join(tables, "documents.parquet")).select("doc_id", "lang")
    found = document_languages(spark, tables).where("held_out").join(truth, "doc_id").collect()
    assert len(found) > 100
    assert sum(r.lang_pred == r.lang for r in found) > 0.95 * len(found)
