"""Source mixing: targets against step-by-step resharing, words taken against targets."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from ordersmith.llm import mixing
from ordersmith.llm.mixing import cycling_weights, mix_sources, share_targets, take_mix


def reshared_targets(sizes: dict, weights=(1, 2, 3), most=3.0) -> dict:
    """Share out by weight; cap what is above its limit and share the excess again until none is."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    capped: dict = {}
    while True:
        free = [s for s in sizes if s not in capped]
        left = sum(sizes.values()) - sum(capped.values())
        target = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        above = {s: most * sizes[s] for s in free if target[s] > most * sizes[s]}
        if not above:
            return capped | target
        capped |= above


def corpus(seed: int, sources: int):
    draw = random.Random(seed)
    rows = []
    for i in range(1500):
        source = draw.choice(["hot", f"s{draw.randrange(sources)}", None, "Ähre", "z"])
        rows.append((i, " ".join(["w"] * min(400, int(draw.paretovariate(0.9)))), source, "extra"))
    rows += [(2000, None, "only empty", "x"), (2001, "", "only empty", None), (2002, "a b c\td", "tiny", None)]
    rows += [(2003, "long " * 40_000, "one long text", None)]
    return rows


@pytest.mark.parametrize(("seed", "sources"), [(1, 4), (2, 30)])
def test_mix_meets_its_targets(spark, seed, sources):
    rows = corpus(seed, sources)
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, size string").repartition(5)
    found = mix_sources(df).collect()
    assert len(found) == len(rows)
    sizes, smallest = Counter(), defaultdict(lambda: 10**9)
    for _, text, source, _ in rows:
        words = len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        sizes[source] += words
        smallest[source] = min(smallest[source], words or 10**9)
    expected, taken = reshared_targets(dict(sizes)), Counter()
    for r in found:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(expected[r.source])
        assert 0 <= r.copies <= 3
        taken[r.source] += r.size * r.copies
    for source, target in expected.items():
        if source != "one long text":
            assert abs(taken[source] - target) <= max(3, 0.01 * target), source
    assert sorted(map(tuple, mix_sources(df.repartition(3)).collect()), key=str) == sorted(map(tuple, found), key=str)

    copies = Counter({r.id: r.copies for r in found if r.copies})
    mixed = take_mix(df)
    assert mixed.columns == df.columns
    assert Counter(r.doc_id for r in mixed.collect()) == copies


def test_a_document_over_the_room_is_taken_if_that_is_closer(spark):
    rows = [(i, "w " * 100, "a") for i in range(10)] + [(20, "w " * 1580, "b")]
    found = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), weights=(1, 1)).collect()
    assert {round(r.target) for r in found} == {1290}
    assert sum(r.size * r.copies for r in found if r.source == "a") == 1300
    assert sum(r.size * r.copies for r in found if r.source == "b") == 1580


def test_longer_documents_are_repeated_less_often(spark):
    rows = [(i, "w " * (10 if i % 2 else 90), "a") for i in range(4000)] + [(9999, "w " * 200_000, "b")]
    found = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), weights=(1, 3)).collect()
    often = Counter((r.size, r.copies) for r in found if r.source == "a")
    extra = max(c for _, c in often)
    assert often[10, extra] > often[90, extra] > 0


def test_empty_table_and_repeated_rows(spark):
    df = spark.createDataFrame([(1, "a b", "x")] * 3 + [(None, "c", None)], "doc_id long, text string, source string")
    assert len(mix_sources(df).collect()) == 4
    assert mix_sources(df.limit(0)).collect() == [] == take_mix(df.limit(0)).collect()


@pytest.mark.parametrize("per_task", [300, 100_000])
def test_targets_of_many_sources_of_very_different_size(spark, monkeypatch, per_task):
    monkeypatch.setattr(mixing, "SOURCES_PER_TASK", per_task)
    draw = random.Random(9)
    sizes = {f"{draw.choice('aÄ😀')}{i}": int(draw.paretovariate(0.4)) for i in range(2000)} | {"empty": 0, None: 77}
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long").repartition(6)
    found = share_targets(cycling_weights(table)).collect()
    expected = reshared_targets(sizes)
    assert {r.source: r.target for r in found} == pytest.approx(expected)
    assert sum(r.target for r in found) == pytest.approx(sum(sizes.values()))
    # Nothing is left to share once all are at their limit.
    assert {r.target for r in share_targets(cycling_weights(table), 2.0, share=5.0).collect()} == {2.0 * n for n in sizes.values()}
