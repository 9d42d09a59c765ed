"""Merkle manifest of a table: one root digest, and for every row a proof that it belongs to it.

Each row becomes a leaf. Per group (such as a language) the leaves form a binary tree in key order, and the
groups' roots form another one, whose top is the root of the whole table. Trees are cut into superblocks of
``BLOCK`` neighbouring nodes. First every superblock is reduced to its own root; those few roots form the next,
far smaller tree, which is treated alike. Then the superblock's nodes and the outer nodes that its rows need
are cogrouped, and one task finishes the tree, joins the proofs and folds them. No task ever holds more than a
superblock, however large a group is.

A digest is the lower-case hex SHA-256 of texts put end to end. A proof lists, from the leaf up, the sibling
at each level: ``L`` or ``R`` for its side, then its digest; the empty text where a node has no sibling.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripmart.llm.storage import written
from tripmart.operators.joins import checked_broadcast

#: Levels of a tree that one task reduces, and the nodes of such a superblock.
BLOCK_LEVELS = 12
BLOCK = 1 << BLOCK_LEVELS

NODE = "_group string, _pos long, _size long, _node string, _name string"


def digest(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def row_digest(columns: list[Column]) -> Column:
    """Digest of a row's values: ``-`` for null, else the text's length in bytes, ``:`` and the text."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def placed(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``_pos``, a row's place from 0 in its group by ``order``, and ``_size``, the group's rows.

    Rows are dealt out by ranges and stored with the number of their range, so that a group of any size is
    counted by many tasks, and a task that runs again finds the same ranges. ``order`` has to tell rows apart.
    """
    ranged = written(rows.repartitionByRange(group, *order).withColumn("_part", F.spark_partition_id()), "ranged")
    counts = ranged.groupBy(group, "_part").agg(F.count("*").alias("_count"))
    all_parts = Window.partitionBy(group)
    before = all_parts.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = written(counts.select(group, "_part", F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_before"),
                                    F.sum("_count").over(all_parts).alias("_size")), "offsets")
    within = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order)) - 1
    return (ranged.withColumn("_within", within).join(checked_broadcast(offsets), [group, "_part"])
            .withColumn("_pos", F.col("_before") + F.col("_within")).drop("_part", "_before", "_within"))


def tree(nodes: list[str], size: int) -> list[list[str]]:
    """Levels of a superblock, its nodes first; ``size`` counts the nodes of the group's whole level."""
    levels = [nodes]
    for _ in range(min(BLOCK_LEVELS, (size - 1).bit_length())):
        last = levels[-1]
        levels.append([digest(*last[k : k + 2]) for k in range(0, len(last), 2)])
    return levels


def siblings(levels: list[list[str]], k: int) -> list[str]:
    """The proof of node ``k`` within its superblock."""
    out = []
    for level in levels[:-1]:
        other = k ^ 1
        out.append(("LR"[other > k] + level[other]) if other < len(level) else "")
        k >>= 1
    return out


def fold(node: str, proof: list[str]) -> str:
    """The top digest that ``node`` and its proof lead to."""
    for step in proof:
        node = digest(step[1:], node) if step[:1] == "L" else digest(node, step[1:])
    return node


def _block() -> Column:
    return F.floor(F.col("_pos") / BLOCK)


def superblock_roots(nodes: DataFrame) -> DataFrame:
    """The next smaller tree: one node for each superblock."""
    def root(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        size = int(rows["_size"].iloc[0])
        top = tree(rows.sort_values("_pos")["_node"].tolist(), size)[-1][0]
        return pd.DataFrame({"_group": [key[0]], "_pos": [key[1]], "_size": [-(-size // BLOCK)], "_node": [top], "_name": [None]})

    return nodes.select("_group", "_pos", "_size", "_node").groupBy("_group", _block().alias("_block")).applyInPandas(root, NODE)


def exchanged(nodes: DataFrame, outer: DataFrame, finish, schema: str) -> DataFrame:
    """Cogroup superblocks with their outer nodes; ``finish(nodes, proofs, outer)`` gives the rows to return."""
    def both(inner: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        inner, above = inner.sort_values("_pos").drop(columns="_block"), above.iloc[0]
        levels = tree(inner["_node"].tolist(), int(inner["_size"].iloc[0]))
        rest = list(above["_path"])
        return finish(inner, [siblings(levels, k) + rest for k in range(len(inner))], above)

    return (nodes.withColumn("_block", _block()).groupBy("_group", "_block")
            .cogroup(outer.groupBy("_group", "_pos")).applyInPandas(both, schema))


def with_paths(nodes: DataFrame, most: int) -> DataFrame:
    """``nodes`` with ``_path``, the proof up to the top of the node's group, and ``_top``.

    ``most`` is the largest group's number of nodes.
    """
    if most <= 1:
        return nodes.select("*", F.array().cast("array<string>").alias("_path"), F.col("_node").alias("_top"))
    above = with_paths(written(superblock_roots(nodes), "nodes"), -(-most // BLOCK))
    return exchanged(nodes, above, lambda inner, proofs, top: inner.assign(_path=proofs, _top=top["_top"]),
                     f"{NODE}, _path array<string>, _top string")


def _most(nodes: DataFrame) -> int:
    return nodes.agg(F.max("_size")).first()[0] or 0


def manifest(rows: DataFrame, columns: list[str], key: str, group: str, received: dict[str, str] | None = None) -> DataFrame:
    """Every row's leaf, proof and roots, and the root that the row as received leads to.

    ``columns`` are hashed in this order. Leaves of a ``group`` (null is one of its own) stand in the order of
    ``key``, null first; rows with equal keys in that of their digests, so repeated rows are leaves of their
    own. Groups are in byte order, null first. ``received`` names, for some of the columns, another column of
    ``rows`` that holds the value as it arrived: ``folded_root`` starts from those values and equals ``root``
    only if all are unchanged.

    Returns ``key`` under its own name, ``leaf``, ``subroot``, ``root``, ``proof``, ``folded_root`` and
    ``verified``; other columns of ``rows`` don't matter. An empty table gives no rows.
    """
    got = received or {}
    col = lambda name: F.col(f"`{name}`")
    leaves = written(rows.select(
        col(key).alias("_key"), F.coalesce(F.concat(F.lit("="), col(group).cast("string")), F.lit("")).alias("_group"),
        row_digest([col(c) for c in columns]).alias("_node"),
        row_digest([col(got.get(c, c)) for c in columns]).alias("_received"),
        F.monotonically_increasing_id().alias("_row")), "leaves")
    leaves = written(placed(leaves, "_group", ["_key", "_node", "_received", "_row"]).drop("_row"), "placed")

    blocks = written(superblock_roots(leaves), "nodes")
    blocks = written(with_paths(blocks, _most(blocks)), "paths")
    groups = blocks.where("_pos = 0").select(F.lit("").alias("_group"), F.col("_top").alias("_node"), F.col("_group").alias("_name"))
    groups = written(placed(groups, "_group", ["_name"]).select("_group", "_pos", "_size", "_node", "_name"), "groups")
    groups = with_paths(groups, _most(groups)).select(
        F.col("_name").alias("_group"), F.col("_path").alias("_last"), F.col("_top").alias("_root"))
    outer = blocks.join(groups, "_group").select("_group", "_pos", F.concat("_path", "_last").alias("_path"), "_top", "_root")

    def finish(inner: pd.DataFrame, proofs: list[list[str]], top: pd.Series) -> pd.DataFrame:
        folded = [fold(leaf, proof) for leaf, proof in zip(inner["_received"], proofs)]
        return pd.DataFrame({"_key": inner["_key"], "leaf": inner["_node"], "subroot": top["_top"], "root": top["_root"],
                             "proof": proofs, "folded_root": folded, "verified": [x == top["_root"] for x in folded]})

    kind = leaves.schema["_key"].dataType.simpleString()
    out = exchanged(leaves, outer, finish, f"_key {kind}, leaf string, subroot string, root string, proof array<string>, "
                                           "folded_root string, verified boolean")
    return out.withColumnRenamed("_key", key)


def proof_digest(proof: Column) -> Column:
    """Digest of a proof's sibling digests, from the leaf up."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.substring(step, 2, 64)), ""), 256)


def document_manifest(docs: DataFrame, received_n_chars: str) -> DataFrame:
    """Manifest of ``documents`` per language, checked against lengths as received in another column."""
    out = manifest(docs, ["doc_id", "source", "lang", "n_chars", "text"], "doc_id", "lang", {"n_chars": received_n_chars})
    return out.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"), "folded_root", "verified")
