"""A hash tree over a dataset that proves any single record, and tells when one was changed.

Every record is a leaf.  The leaves of a part stand in order; each run of eight
nodes has one parent, up to the part's root, and the parts' roots form the last
tree.  A changed leaf makes a new version of the tree that shares all nodes except
the leaf's ancestors, so a version costs one hash a level.

The tree is cut into aligned blocks of 4096 neighbouring nodes, each a whole
subtree.  Going up, every block gives its top node, and those form the nodes of
the next round.  Going down, every block gets the siblings between its top node
and the root.  So a version is complete within the task of its block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanflow.llm.text import read_table
from urbanflow.operators.ids import sequence_id
from urbanflow.operators.materialise import materialise

BRANCHES = 8
BLOCK_LEVELS = 4
ROOT = "subroot string, root string"
PATH = "array<struct<left: string, right: string>>"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def leaf_hash(values: Sequence[Column]) -> Column:
    """The SHA-256 of a record's values, each with its length in bytes, so that none can pass for another."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def node_hash(children: str) -> str:
    return hashlib.sha256(children.encode()).hexdigest()


def subtree(nodes: list[str], size: int, height: int) -> list[list[str]]:
    """The levels of a block up to ``height`` above its nodes, fewer where its tree of ``size`` nodes ends before."""
    levels = [nodes]
    while size > 1 and len(levels) <= height:
        levels.append([node_hash("".join(run)) for run in batched(levels[-1], BRANCHES)])
        size = -(-size // BRANCHES)
    return levels


def siblings(levels: list[list[str]], place: int) -> Iterator[tuple[str, str]]:
    """What stands left and right of a node, and of each of its ancestors below the block's top."""
    for level in levels[:-1]:
        run = place - place % BRANCHES
        yield "".join(level[run:place]), "".join(level[place + 1:run + BRANCHES])
        place //= BRANCHES


def _sorted_nodes(block: pa.Table) -> tuple[pa.Table, list[list[str]]]:
    block = block.sort_by("position")
    return block, subtree(block["node"].to_pylist(), block["size"][0].as_py(), block["height"][0].as_py())


def _top(block: pa.Table) -> pa.Table:
    """The top node of a block, as a node of the next round."""
    block, levels = _sorted_nodes(block)
    size = -(-block["size"][0].as_py() // BRANCHES ** block["height"][0].as_py())
    return pa.table({"tree": block["tree"][:1], "position": block["block"][:1], "size": [size], "node": levels[-1]})


def _paths(block: pa.Table, above: pa.Table) -> pa.Table:
    """The siblings between every node of a block and the root."""
    block, levels = _sorted_nodes(block)
    rest = above["path"][0].as_py()
    steps = [[*({"left": a, "right": b} for a, b in siblings(levels, i)), *rest] for i in range(len(block))]
    roots = {name: pa.array(above[name].to_pylist() * len(block), pa.string()) for name in ("subroot", "root")}
    return pa.table({
        "tree": block["tree"], "position": block["position"],
        "path": pa.array(steps, pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))), **roots})


def _versions(block: pa.Table, above: pa.Table) -> pa.Table:
    """For every leaf of a block its proof, and the root after copying the path above its present state."""
    block, levels = _sorted_nodes(block)
    rest = [(step["left"], step["right"]) for step in above["path"][0].as_py()]
    proofs, folded = [], []
    for i, node in enumerate(block["present"].to_pylist()):
        path = [*siblings(levels, i), *rest]
        for left, right in path:
            node = node_hash(left + node + right)
        folded.append(node)
        proofs.append(node_hash("".join(left + right for left, right in path)))
    roots = {name: pa.array(above[name].to_pylist() * len(block), pa.string()) for name in ("subroot", "root")}
    return pa.table({
        "id": block["id"], "leaf": block["node"], **roots,
        "proof_sha256": pa.array(proofs, pa.string()), "folded_root": pa.array(folded, pa.string())})


def _blocks(nodes: DataFrame, height: int) -> DataFrame:
    return nodes.withColumns({"height": F.lit(height), "block": F.floor(F.col("position") / BRANCHES ** height)})


def climb(nodes: DataFrame, height: int) -> list[DataFrame]:
    """The nodes of each round up to one for each tree: ``tree, position, size, node``; ``size`` counts its tree's nodes."""
    largest = nodes.agg(F.max("size")).first()[0] or 0
    rounds = [nodes]
    while len(rounds) == 1 or largest > 1:
        blocks = _blocks(rounds[-1].select("tree", "position", "size", "node"), height)
        tops = blocks.groupBy("tree", "block").applyInArrow(_top, "tree bigint, position bigint, size bigint, node string")
        rounds.append(materialise(tops, "tree-nodes"))
        largest = -(-largest // BRANCHES ** height)
    return rounds


def paths_to_root(rounds: Sequence[DataFrame], above: DataFrame, height: int) -> DataFrame:
    """Lead the paths in ``above`` (those of the last round's nodes) down to the nodes of the first round."""
    for nodes in reversed(rounds[:-1]):
        above = _blocks(nodes, height).groupBy("tree", "block").cogroup(above.groupBy("tree", "position")).applyInArrow(
            _paths, f"tree bigint, position bigint, path {PATH}, {ROOT}")
    return above


def manifest(records: DataFrame, height: int = BLOCK_LEVELS) -> DataFrame:
    """Seal records in a hash tree and fold the present state of each into the root.

    ``records`` has ``id`` (any type), ``part``, ``leaf`` (the record's hash when sealed) and
    ``present`` (its hash now).  Leaves stand by id within their part, nulls
    first and equal ids by hash; parts stand by name, null first.  Returns a row
    for each record: ``id, leaf, subroot, root, proof_sha256`` (the hash of the
    siblings on its way to the root) and ``folded_root``, which equals ``root``
    only if the record is unchanged.  An empty table gives no rows.  A block is
    ``height`` levels high; that changes how the work is cut, not the tree.
    """
    # The rows are stored first, since sorting by range reads its input twice.
    stored = materialise(records.select("id", "part", "leaf", "present"), "leaves")
    numbered = sequence_id(stored, ["part", "id", F.xxhash64("leaf", "present")], name="number")
    parts = numbered.groupBy("part").agg(F.min("number").alias("tree"), F.count(F.lit(1)).alias("size"))
    parts = materialise(sequence_id(parts, ["tree"], name="place"), "tree-parts")
    leaves = numbered.join(parts.withColumnRenamed("part", "p"), F.col("part").eqNullSafe(F.col("p"))).select(
        "id", "tree", (F.col("number") - F.col("tree")).alias("position"), "size", F.col("leaf").alias("node"), "present")

    rounds = climb(leaves, height)
    subroots = rounds[-1].select("tree", F.col("node").alias("subroot"))
    tops = climb(subroots.join(parts, "tree").select(
        F.lit(0).cast("bigint").alias("tree"), F.col("place").alias("position"),
        F.lit(parts.count()).cast("bigint").alias("size"), F.col("subroot").alias("node")), height)
    root = tops[-1].select(
        "tree", "position", F.array().cast(PATH).alias("path"), F.lit(None).cast("string").alias("subroot"), F.col("node").alias("root"))
    above_parts = paths_to_root(tops, root, height).select(F.col("position").alias("place"), "path", "root")
    above = parts.select("tree", "place").join(above_parts, "place").join(subroots, "tree").select(
        "tree", F.lit(0).cast("bigint").alias("position"), "path", "subroot", "root")
    above = materialise(paths_to_root(rounds[1:], materialise(above, "tree-paths"), height), "tree-paths")
    return _blocks(leaves, height).groupBy("tree", "block").cogroup(above.groupBy("tree", "position")).applyInArrow(
        _versions,
        f"id {leaves.schema['id'].dataType.simpleString()}, leaf string, {ROOT}, proof_sha256 string, folded_root string")


def merkle_manifest_job(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of all documents by language, checked against a copy in which every third lost its capitals."""
    docs = read_table(spark, folder, "documents")
    fields = lambda text: [F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text]
    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    leaf = leaf_hash(fields(F.col("text")))
    sealed = docs.select(F.col("doc_id").alias("id"), F.col("lang").alias("part"), leaf.alias("leaf"), F.when(
        changed, leaf_hash(fields(F.translate("text", CAPITALS, SMALL)))).otherwise(leaf).alias("present"))
    return manifest(sealed).withColumn("verified", F.col("folded_root") == F.col("root")).withColumnRenamed("id", "doc_id")
