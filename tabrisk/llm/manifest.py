"""A manifest of a data set as trees of hashes, with a proof for every row.

The rows of each group form a tree: its leaves are digests of the rows in the order of their keys, and
every run of eight nodes is hashed to one node of the next level.  The groups' roots form one more
tree, whose root stands for the whole data set.

Only every third level is stored.  A stored node stands above up to 512 nodes of the stored level below
it.  To prove a row, a task takes such a subtree, works out its missing levels anew, hands each node the
siblings on its way up, and forgets the levels again.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabrisk.llm.components import written
from tabrisk.operators.ordering import MAX_BROADCAST_OFFSETS, with_position

#: Nodes that are hashed together.
RUN = 8
#: Levels from one stored level to the next.
STORED_EVERY = 3
SUBTREE = RUN**STORED_EVERY
PROOF = "array<struct<before: string, after: string>>"
_PROOF_TYPE = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
_NODE = "_tree string, _position long, _size long, _node string"


def row_digest(*values: str | Column) -> Column:
    """SHA-256 of a row's values in lowercase hex; each is written as its length in bytes, a colon and itself, or as ``-`` if null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _levels(nodes: list[str], size: int) -> list[list[str]]:
    """A subtree's nodes from a stored level up to the next one, or to the root; ``size`` counts the tree's nodes in the lowest."""
    levels = [nodes]
    while size > 1 and len(levels) <= STORED_EVERY:
        below = levels[-1]
        levels.append([sha256("".join(below[i : i + RUN]).encode()).hexdigest() for i in range(0, len(below), RUN)])
        size = -(-size // RUN)
    return levels


def _top(subtree: pa.Table) -> pa.Table:
    """The stored node above a subtree."""
    subtree = subtree.sort_by("_position")
    size = subtree["_size"][0].as_py()
    node = _levels(subtree["_node"].to_pylist(), size)[-1][0]
    return pa.Table.from_pylist([{"_tree": subtree["_tree"][0].as_py(), "_position": subtree["_position"][0].as_py() // SUBTREE, "_size": -(-size // SUBTREE), "_node": node}])


def _siblings(subtree: pa.Table, above: pa.Table) -> pa.Table:
    """The rows of a subtree, each with its siblings up to the stored node ``above``, that node's own proof and its other columns."""
    subtree = subtree.sort_by("_position")
    levels = _levels(subtree["_node"].to_pylist(), subtree["_size"][0].as_py())
    rest = above["proof"].combine_chunks().flatten()
    before, after = [], []
    for i in range(len(levels[0])):
        for level in levels[:-1]:
            start = i - i % RUN
            before.append("".join(level[start:i]))
            after.append("".join(level[i + 1 : start + RUN]))
            i //= RUN
        before += rest.field("before").to_pylist()
        after += rest.field("after").to_pylist()
    steps = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"])
    ends = np.arange(len(subtree) + 1, dtype=np.int32) * (len(levels) - 1 + len(rest))
    out = subtree.drop_columns("_subtree").append_column("proof", pa.ListArray.from_arrays(pa.array(ends), steps, type=_PROOF_TYPE))
    for name in above.column_names:
        if name not in ("_tree", "_subtree", "proof"):
            out = out.append_column(name, pa.array([above[name][0].as_py()] * len(out), above[name].type))
    return out


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add the place of each row in its ``_tree``, from 0, and the tree's number of rows."""
    placed = with_position(rows, ["_tree", *order], "_place")
    trees = written(placed.groupBy("_tree").agg(F.min("_place").alias("_first"), F.count("*").alias("_size")), "trees")
    # Groups are few as a rule; more of them than this are joined like any table.
    trees = F.broadcast(trees) if trees.count() <= MAX_BROADCAST_OFFSETS else trees
    return placed.join(trees, "_tree").withColumn("_position", F.col("_place") - F.col("_first")).drop("_place", "_first")


def _stored(leaves: DataFrame) -> list[DataFrame]:
    """The stored levels of all trees above their leaves, the last of which holds the roots."""
    levels, nodes = [leaves], leaves.select("_tree", "_position", "_size", "_node")
    largest = nodes.agg(F.max("_size")).first()[0] or 0
    while largest > 1:
        subtrees = nodes.groupBy("_tree", F.expr(f"_position div {SUBTREE}"))
        nodes = written(subtrees.applyInArrow(_top, _NODE), "hashes")
        levels.append(nodes)
        largest = -(-largest // SUBTREE)
    return levels


def _proofs(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with their proofs; ``above`` holds ``proof`` and further columns for each ``_tree``'s root."""
    # Columns of their own, as the leaves can be the roots.
    found = above.select(F.lit(0).cast("long").alias("_subtree"), *[F.col(c).alias(c) for c in above.columns])
    # The roots stand for themselves where no tree has more than one leaf.
    for level in reversed(levels[:-1] if len(levels) > 1 else levels):
        level = level.withColumn("_subtree", F.expr(f"_position div {SUBTREE}"))
        added = [f for f in found.schema if f.name not in ("_tree", "_subtree", "proof")]
        schema = level.drop("_subtree").withColumns({"proof": F.lit(None).cast(PROOF)} | {f.name: F.lit(None).cast(f.dataType) for f in added}).schema
        pairs = level.groupBy("_tree", "_subtree").cogroup(found.groupBy("_tree", "_subtree"))
        leaves = pairs.applyInArrow(_siblings, schema)
        found = leaves.select("_tree", F.col("_position").alias("_subtree"), "proof", *[f.name for f in added])
    return leaves


@dataclass
class Manifest:
    """The stored levels of the groups' trees and of the tree above them."""

    groups: list[DataFrame]
    top: list[DataFrame]

    def root(self) -> str | None:
        """The digest of the whole data set; None if it is empty."""
        row = self.top[-1].select("_node").first()
        return row and row[0]

    def proofs(self) -> DataFrame:
        """The rows with their ``proof``, ``subroot`` (their group's root) and ``root``.

        A proof lists, from the leaf up, the digests ``before`` and ``after`` the row's own node in each run.
        """
        top = _proofs(self.top, self.top[-1].select("_tree", F.array().cast(PROOF).alias("proof"), F.col("_node").alias("root")))
        rows = _proofs(self.groups, top.select(F.col("_group").alias("_tree"), "proof", F.col("_node").alias("subroot"), "root"))
        return rows.withColumnRenamed("_node", "leaf").drop("_tree", "_position", "_size")


def build_manifest(rows: DataFrame, group: str, key: str) -> Manifest:
    """The manifest of ``rows``, whose column ``leaf`` holds their digests.

    Each value of ``group`` has a tree of its own, with rows in ascending order of ``key``, nulls first and equal
    keys by digest; a null group is one too and comes first.  Repeated rows are leaves of their own.  Other columns
    are handed on to the proofs, but for those named like the ones that proofs add.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.drop("proof", "subroot", "root").withColumnRenamed("leaf", "_node").withColumn("_tree", tree)
    groups = _stored(_numbered(written(leaves, "leaves"), [key, "_node"]))
    roots = groups[-1].select(F.col("_tree").alias("_group"), "_node", F.lit("").alias("_tree"))
    return Manifest(groups, _stored(_numbered(roots, ["_group"])))


def proof_digest(proof: str | Column = "proof") -> Column:
    """SHA-256 of all siblings in a proof, from the leaf up and left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def folded_root(leaf: str | Column, proof: str | Column = "proof") -> Column:
    """The root that a leaf and its siblings lead to; it is the manifest's only if the row is unchanged."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))
