"""The manifest against trees built in plain Python.  All rows are made up for these tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from quarry.llm import manifest

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, tree STRING, at STRING, size STRING, digest STRING"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes):
    """The top of a tree and the proof of each leaf, level by level."""
    proofs, spots = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, at in zip(proofs, spots):
            proof.append(nodes[at ^ 1] if at ^ 1 < len(nodes) else "")
        nodes = [sha("".join(nodes[n:n + 2])) for n in range(0, len(nodes), 2)]
        spots = [at // 2 for at in spots]
    return nodes[0], proofs


def plain(rows, columns):
    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, sha("".join(value(row[c]) for c in columns))))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([leaf for *_, leaf in sorted(groups[g])]) for g in names}
    root, above = tree([trees[g][0] for g in names])
    return root, {(*place[:2], place[2]): (trees[g][0], below + over) for g, over in zip(names, above)
                  for place, below in zip(sorted(groups[g]), trees[g][1])}


@pytest.fixture(scope="module")
def rows():
    langs = ["en"] * 7 + ["é", None, "Z", ""]
    made = [(i * 3, None if i % 17 == 0 else f"text {i} é", langs[i % 11] if i != 50 else "alone") for i in range(300)]
    return [(*r, *"cccc") for r in [*made, (None, "x", "en"), (9, "y", "en"), (3, "text 1 é", "en"), (3, "text 1 é", "en"), (7, "long " * 300_000, "en")]]


@pytest.mark.parametrize("levels", [3, 12])
def test_manifest_is_that_of_plain_trees(spark, rows, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS_AT_ONCE", levels)
    df = spark.createDataFrame(rows, SCHEMA).repartition(4).withColumn("got", manifest.row_digest(["doc_id", F.when(F.col("doc_id") % 2 == 0, "?").otherwise(F.col("text"))]))
    root, expected = plain(rows, (0, 1))
    got = manifest.manifest(df, ["doc_id", "text"], received="got").collect()
    assert len(got) == len(rows) and {r.root for r in got} == {root}
    for r in got:
        subroot, proof = expected[r.doc_id is not None, r.doc_id or 0, r.leaf]
        if rows.count((r.doc_id, "text 1 é", "en", *"cccc")) < 2:  # copies stand side by side
            assert r.proof == proof
        assert r.subroot == subroot
        assert (r.folded_root == root) == (r.doc_id is None or r.doc_id % 2 == 1)


def test_proofs_for_some_leaves_only(spark, rows, monkeypatch):
    monkeypatch.setattr(manifest, "LEVELS_AT_ONCE", 3)
    leaves = manifest.in_order(spark.range(100).select(F.lit("t").alias("tree"), F.sha2(F.col("id").cast("string"), 256).alias("digest"), "id"), "tree", ["id"]).cache()
    top, proofs = tree([sha(str(i)) for i in range(100)])
    some = manifest.with_siblings(leaves.where("id % 9 in (0, 1) or id > 90"), manifest.tree_nodes(leaves)).withColumn("top", manifest.folded(F.col("digest"), F.col("at"), F.col("siblings")))
    for r in some.collect():
        assert r.siblings == proofs[r.id] and r.top == top


def test_empty_table_and_single_row(spark, rows):
    df = spark.createDataFrame(rows[:1], SCHEMA)
    assert manifest.manifest(df.limit(0), ["doc_id"]).count() == 0
    one = manifest.manifest(df, ["doc_id"]).first()
    assert one.leaf == one.subroot == one.root == one.folded_root == sha("1:0") and one.proof == []
