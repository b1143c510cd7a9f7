"""The manifest's trees and proofs against a plain recursive version on made-up documents."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from panelquant.llm import manifest
from panelquant.llm.manifest import build_log, build_manifest, height, position, verify_documents

COLUMNS = ["doc_id", "source", "n_chars", "text"]
SCHEMA = "doc_id long, source string, n_chars int, text string, tree int, root string"
H = lambda *parts: sha256("".join(parts).encode()).hexdigest()


def plain_levels(nodes):
    """All levels, leaves first."""
    levels = [nodes]
    while len(nodes) > 1:
        nodes = [H(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
        levels.append(nodes)
    return levels


def plain_siblings(levels, at):
    found = []
    for nodes in levels[:-1]:
        run = range(at - at % 3, min(at - at % 3 + 3, len(nodes)))
        found += [nodes[i] for i in run if i != at]
        at //= 3
    return found


def plain_leaf(row):
    return H(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:4]))


def plain_manifest(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, plain_leaf(r))):
        groups.setdefault(row[1], []).append(row)
    trees = [plain_levels([plain_leaf(r) for r in own]) for own in groups.values()]
    top = plain_levels([t[-1][0] for t in trees])
    return {(row[0], levels[0][at]): (levels[-1][0], top[-1][0], "".join(plain_siblings(levels, at) + plain_siblings(top, number)))
            for number, (own, levels) in enumerate(zip(groups.values(), trees)) for at, row in enumerate(own)}


def test_positions_follow_the_order_of_completion():
    for leaves in range(1, 130):
        log = build_log([f"{i:064x}" for i in range(leaves)], height(leaves))
        levels = plain_levels([f"{i:064x}" for i in range(leaves)])
        assert len(log) == sum(map(len, levels))
        for level, nodes in enumerate(levels):
            assert [log[position(level, i, leaves)] for i in range(len(nodes))] == nodes


@pytest.mark.parametrize("levels", [manifest.LEVELS, 2])
def test_proofs_match_plain_version(spark, levels):
    rng = random.Random(3)
    text = lambda: rng.choice([None, "", "a\nb", "é漢\n" * 5, "x" * rng.randrange(200)])
    rows = [(i, rng.choice(["big", "big", "big", None, "", "é", "z", f"s{i % 13}"]), rng.choice([None, 4]), text(), 1, "x")
            for i in rng.sample(range(-50, 900), 500)]
    rows += [(1000, "big", 1, "twice", 1, "x"), (1000, "big", 1, "twice", 1, "x"), (None, "z", None, None, 1, "x")]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(4)
    # Made-up tampering: every third id is received with another text, and one is missing.
    other = [(r[0], r[1], r[2], "changed" if (r[0] or 1) % 3 == 0 else r[3], 1, "x") for r in rows if r[0] != rows[0][0]]
    got = verify_documents(build_manifest(frame, COLUMNS, levels=levels), spark.createDataFrame(other, SCHEMA), COLUMNS).collect()
    want = plain_manifest(rows)
    assert len(got) == len(rows)
    for r in got:
        assert (r.subroot, r.root, r.siblings) == want[r.doc_id, r.leaf]
        assert r.verified == ((r.doc_id or 1) % 3 != 0 and r.doc_id != rows[0][0])
        assert (r.folded_root is None) == (r.doc_id == rows[0][0])


def test_one_and_no_document(spark):
    one = spark.createDataFrame([(7, "s", 1, "t", 1, "x")], SCHEMA)
    row = verify_documents(build_manifest(one, COLUMNS), one, COLUMNS).first()
    assert (row.leaf, row.subroot, row.root, row.siblings, row.verified) == (row.leaf, row.leaf, row.leaf, "", True)
    assert verify_documents(build_manifest(one.limit(0), COLUMNS), one, COLUMNS).count() == 0
