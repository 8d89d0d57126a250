"""SimHash groups against comparing all pairs."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from ordersmith.llm.components import connected_components
from ordersmith.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    find_near_duplicates,
    fingerprint,
    link_fingerprints,
)


def groups(nodes, linked) -> dict:
    """Smallest node reachable from each node, by repeated relabelling."""
    label = {n: n for n in nodes}
    links = [(a, b) for a, b in combinations(sorted(nodes), 2) if linked(a, b)]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= (label[a], label[b]) != (low, low)
            label[a] = label[b] = low
    return label


def plain_fingerprint(text: str, width: int = 3) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet=" \t\n\x0b\x0c\r\x1c\x85  aAbBÉéİ日", max_size=60))
def test_fingerprint_of_small_texts(text):
    assert fingerprint(text.encode()) == plain_fingerprint(text)


def test_fingerprint_of_a_long_text():
    text = " ".join(str(i * i % 9973) for i in range(70_000))
    assert fingerprint(text.encode()) == plain_fingerprint(text)


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_some_mask_leaves_out_any_positions(radius):
    masks = covering_masks(radius)
    for positions in combinations(range(64), radius):
        assert any(not any(m >> p & 1 for p in positions) for m in masks)


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_links_connect_what_all_pairs_connect(spark, radius):
    draw = random.Random(radius)
    values = {0, -1} | {draw.getrandbits(64) - (1 << 63) for _ in range(30)}
    for _ in range(6):
        centre = draw.getrandbits(63)
        for _ in range(40):
            value = centre
            for _ in range(draw.randint(0, radius + 2)):
                value ^= 1 << draw.randrange(62)
            values.add(value)
    close = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= radius
    prints = spark.createDataFrame([(v,) for v in values for _ in range(2)], "fingerprint long")
    links = link_fingerprints(prints, radius)
    assert all(close(r.a, r.b) for r in links.collect())
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert {v: found.get(v, v) for v in values} == groups(values, close)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(5, 5), (300, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, 300, *range(200, 260)]}


def test_documents(spark):
    draw = random.Random(1)
    base = [" ".join(str(draw.randrange(5000)) for _ in range(600)) for _ in range(5)]
    rows = [(i, base[i % 5] + (" end" if i % 3 else ""), None) for i in range(10, 40)]
    rows += [(1, None, "x"), (2, "", None), (3, " \n", None), (4, "One two", "y"), (5, "one  TWO", None)]
    rows += [(6, "again and again", None)] * 2 + [(None, "no number here", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string").repartition(4)
    found = find_near_duplicates(df).collect()
    assert len(found) == len(rows)
    prints = {i: plain_fingerprint(text or "") for i, text, _ in rows if i is not None}
    label = groups(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {r.id: r.component_id for r in found if r.id is not None} == label
    assert label[2] == label[3] == 1 and label[5] == 4
    kept = drop_near_duplicates(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(set(label.values()))
    assert sum(r.doc_id is None for r in kept.collect()) == 1
    assert find_near_duplicates(df.limit(0)).collect() == [] == drop_near_duplicates(df.limit(0)).collect()
