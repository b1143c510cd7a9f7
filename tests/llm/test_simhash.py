"""SimHash near-duplicates against a brute-force version."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from panelquant.llm.components import connected_components
from panelquant.llm.simhash import BKForest, fingerprint, near_duplicates


def plain_fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(rows):
    prints = [(i, plain_fingerprint(t or "")) for i, t in rows]
    label = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if (prints[a][1] ^ prints[b][1]).bit_count() <= 4 and label[a] != label[b]:
                old, new = label[a], label[b]
                label = [new if x == old else x for x in label]
    ids = {}
    for (i, _), x in zip(prints, label):
        if i is not None:
            ids[x] = min(ids.get(x, i), i)
    return sorted(((i, p if p < 1 << 63 else p - (1 << 64), ids.get(x)) for (i, p), x in zip(prints, label)), key=str)


def made_up_rows():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for i in range(60):
        base = [rng.choice(words) for _ in range(rng.choice([3, 40, 300, 900]))]
        for _ in range(rng.choice([1, 1, 4])):
            copy = list(base)
            copy[rng.randrange(len(copy))] = "changed"
            rows.append((len(rows) * 7, " ".join(copy)))
    return rows + [(5000, None), (5001, ""), (5002, " \n\t"), (5003, "one"), (5004, "ONE"), (5004, "ONE"), (None, "é ï"),
                   (5005, "long " * 30000)]


def test_fingerprint_matches_plain_version():
    for _, text in made_up_rows():
        assert fingerprint((text or "").encode()) == plain_fingerprint(text or "")


def test_components_match_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], "doc_id long, text string, fingerprint string, component string")
    got = sorted(map(tuple, near_duplicates(docs).collect()), key=str)
    assert got == plain_components(rows)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("radius", [0, 4, 9])
def test_tree_search_is_exact(radius):
    rng = np.random.default_rng(1)
    prints = (rng.integers(0, 1 << 14, 300) * 77).astype(np.uint64)
    shard = np.sort(rng.integers(0, 4, 300))
    found = {(int(a), int(b)) for x, y in BKForest(shard, prints).within(np.arange(300), radius) for a, b in zip(x, y)}
    near = (np.bitwise_count(prints[:, None] ^ prints[None]) <= radius) & (shard[:, None] == shard[None])
    assert found == set(zip(*(x.tolist() for x in np.nonzero(near))))


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(900, 901), (901, 900), (7, 7)], "a long, b long")
    got = dict(map(tuple, connected_components(links).collect()))
    assert got == {**{i: 0 for i in range(201)}, 900: 900, 901: 900}
