"""A Merkle manifest of a dataset: one digest that stands for all rows, and a proof for each of them.

The rows of a group are the leaves of a tree, in the order of their keys, and the groups' digests are the
leaves of one more tree.  Trees are built by blocks of leaves, then by blocks of the nodes above, so that no
task sees a whole tree.  Proofs are made for all rows of a block together: what the block can work out from its
own leaves is never fetched, every other node that any of its proofs needs is fetched once, and each row's
proof is then put together in the block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.columns import stored, written

LEVELS_AT_ONCE = 12  # a block has 2^12 nodes


def row_digest(columns: Sequence[Column | str]) -> Column:
    """SHA-256 (hex) of a row: for each column ``-`` if it is NULL, else the number of UTF-8 bytes of its
    value as text, a colon and the value."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]).cast("binary"), 256)


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _height(size: int) -> int:
    """Levels above ``size`` leaves."""
    return (size - 1).bit_length()


def in_order(df: DataFrame, tree: str, order: Sequence[str]) -> DataFrame:
    """``df`` (computed once) with ``at``, each row's place in its ``tree`` (from 0), and ``size``, the number
    of rows there.  Rows are sorted over the whole cluster, so a tree of any size is spread out."""
    placed = stored(df.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order).withColumn("_row", F.monotonically_increasing_id()))
    part = F.shiftright("_row", 33)
    pieces = placed.groupBy(F.col(tree).alias("_tree"), part.alias("_part")).agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy("_tree").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select("_tree", "_part", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
                           F.sum("_n").over(Window.partitionBy("_tree")).alias("size"))
    same = F.col(tree).eqNullSafe(F.col("_tree")) & (part == F.col("_part"))
    return placed.join(pieces, same).withColumn("at", F.col("_row") + F.col("_shift")).drop("_row", "_tree", "_part", "_shift")


NODES = "tree {kind}, size long, level int, at long, digest string"


def tree_nodes(leaves: DataFrame) -> DataFrame:
    """All nodes of trees, given their ``leaves`` (tree, size, at, digest): tree, size, level, at, digest.

    Every two neighbours become the digest of both, a node left over that of itself alone, until one is left.
    """
    schema = NODES.format(kind=leaves.schema["tree"].dataType.simpleString())

    def folded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                nodes, made = [n["digest"] for n in row.nodes], []
                for level in range(row.level + 1, min(row.level + LEVELS_AT_ONCE, _height(row.size)) + 1):
                    nodes = [_sha("".join(nodes[n:n + 2])) for n in range(0, len(nodes), 2)]
                    first = row.block << (row.level + LEVELS_AT_ONCE - level)
                    made += [(level, first + n, digest) for n, digest in enumerate(nodes)]
                if made:
                    yield pd.DataFrame([(row.tree, row.size, *node) for node in made], columns=["tree", "size", "level", "at", "digest"])

    found = leaves.select("tree", "size", F.lit(0).alias("level"), "at", "digest")
    top, level = found, 0
    highest = leaves.agg(F.max("size")).first()[0] or 1
    while level < _height(highest):
        blocks = top.groupBy("tree", "size", "level", F.shiftright("at", LEVELS_AT_ONCE).alias("block")).agg(F.array_sort(F.collect_list(F.struct("at", "digest"))).alias("nodes"))
        above = written(blocks.mapInPandas(folded, schema), "tree-nodes")
        level += LEVELS_AT_ONCE
        found, top = found.unionByName(above), above.where(F.col("level") == level)
    return found


def _missing(places: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Level and place of every node that proofs of these leaves need and that the leaves do not give."""
    found = []
    for level in range(_height(size)):
        beside = np.setdiff1d(places ^ 1, places)
        found += [(level, int(at)) for at in beside if at < size]
        places, size = np.unique(places >> 1), (size + 1) // 2
    return found


def _proofs(leaves: list[tuple[int, str]], size: int, fetched: dict[tuple[int, int], str]) -> list[list[str]]:
    """For each leaf (at, digest) the digest beside it and beside every node above it; empty text where a
    node stands alone."""
    nodes, beside = dict(leaves), []
    for level in range(_height(size)):
        nodes |= {at: digest for (l, at), digest in fetched.items() if l == level}
        beside.append(nodes)
        nodes = {at: _sha(nodes[2 * at] + nodes.get(2 * at + 1, "")) for at in {at >> 1 for at in nodes} if 2 * at in nodes}
    return [[known.get((at >> level) ^ 1, "") for level, known in enumerate(beside)] for at, _ in leaves]


def with_siblings(leaves: DataFrame, nodes: DataFrame) -> DataFrame:
    """``leaves`` (tree, size, at, digest; all of them or any part) with ``siblings``: the digests beside the
    leaf and beside each node above it, from ``nodes`` as :func:`tree_nodes` gives them."""
    kind = leaves.schema["tree"].dataType.simpleString()
    blocks = stored(leaves.groupBy("tree", "size", F.shiftright("at", LEVELS_AT_ONCE).alias("block")).agg(F.array_sort(F.collect_set(F.struct("at", "digest"))).alias("leaves")))

    def needed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                asked = _missing(np.array(row.places, dtype=np.int64), row.size)
                if asked:
                    yield pd.DataFrame([(row.tree, row.block, *node) for node in asked], columns=["tree", "block", "level", "at"])

    def expanded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                own = [(n["at"], n["digest"]) for n in row.leaves]
                fetched = {(n["level"], n["at"]): n["digest"] for n in row.fetched} if row.fetched is not None else {}
                yield pd.DataFrame({"_tree": [row.tree] * len(own), "_at": [at for at, _ in own], "siblings": _proofs(own, row.size, fetched)})

    wanted = blocks.select("tree", "size", "block", F.col("leaves.at").alias("places")).mapInPandas(needed, f"tree {kind}, block long, level int, at long")
    known = nodes.select(*[F.col(c).alias(f"_{c}") for c in ("tree", "level", "at")], "digest")
    same = F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("level") == F.col("_level")) & (F.col("at") == F.col("_at"))
    fetched = wanted.join(known, same).groupBy(F.col("tree").alias("_tree"), F.col("block").alias("_block")).agg(F.collect_list(F.struct("level", "at", "digest")).alias("fetched"))
    together = blocks.join(fetched, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("block") == F.col("_block")), "left")
    proofs = together.select("tree", "size", "leaves", "fetched").mapInPandas(expanded, f"_tree {kind}, _at long, siblings array<string>")
    return leaves.join(proofs, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("at") == F.col("_at"))).drop("_tree", "_at")


def folded(leaf: Column, at: Column, siblings: Column) -> Column:
    """The top of the tree that a proof leads to from ``leaf``."""
    start = F.struct(leaf.alias("node"), at.alias("at"))

    def up(below: Column, beside: Column) -> Column:
        pair = F.when(below["at"] % 2 == 1, F.concat(beside, below["node"])).otherwise(F.concat(below["node"], beside))
        return F.struct(F.sha2(pair.cast("binary"), 256).alias("node"), F.shiftright(below["at"], 1).alias("at"))

    return F.aggregate(siblings, start, up)["node"]


def manifest(df: DataFrame, columns: Sequence[str], key: str = "doc_id", group: str = "lang", received: str | None = None) -> DataFrame:
    """Per row of ``df``: ``key``, ``leaf`` (see :func:`row_digest`), ``subroot`` (of its ``group``), ``root``,
    ``proof`` (all digests beside its way to the root, from below, empty text where there is none) and
    ``folded_root``, where that way leads from the digest in column ``received``, as computed from another
    copy of the row (by default from the leaf itself).  A copy is sound if that is the root.

    Keys may be of any type; NULL comes first, and rows that share a key follow in the order of their digests.
    NULL is a group like any other, the first one.  An empty table has no rows and no root.
    """
    rows = df.select(df[key].alias("key"), df[group].alias("tree"), row_digest([df[c] for c in columns]).alias("digest"),
                     *([df[received].alias("received")] if received else []))
    leaves = stored(in_order(rows, "tree", ["key", "digest"]))
    nodes = tree_nodes(leaves)
    tops = nodes.where(F.pow(F.lit(2.0), F.col("level")) >= F.col("size")).groupBy("tree").agg(F.min_by("digest", "level").alias("digest"))
    groups = stored(in_order(tops.select(F.lit(0).alias("all"), F.col("tree").alias("group"), "digest"), "all", ["group"]).withColumnRenamed("all", "tree"))
    above = with_siblings(groups, tree_nodes(groups)).select(
        "group", F.col("digest").alias("subroot"), F.col("at").alias("group_at"), F.col("siblings").alias("above"),
        folded(F.col("digest"), F.col("at"), F.col("siblings")).alias("root"))
    proved = with_siblings(leaves, nodes).join(above, F.col("tree").eqNullSafe(F.col("group")))
    start = F.col("received") if received else F.col("digest")
    return proved.select(
        F.col("key").alias(key), F.col("digest").alias("leaf"), "subroot", "root", F.concat("siblings", "above").alias("proof"),
        folded(folded(start, F.col("at"), F.col("siblings")), F.col("group_at"), F.col("above")).alias("folded_root"))
