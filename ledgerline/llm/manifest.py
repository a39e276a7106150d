"""A Merkle manifest of a dataset: one digest for all records, and a proof for each.

The records of a group are the leaves of a tree: every FANOUT consecutive nodes become the
digest of their joined digests, up to one node. The roots of all groups are the leaves of a last
tree. Each parent keeps a copy of the state of its hash before every child. To see what a changed
record does to the root, its parent's state is taken up where the record begins; only the new
digest and the siblings to its right are hashed, and so on upwards.

Blocks of FANOUT ** LEVELS nodes are built in one task each; their top nodes are the leaves
of the next blocks, so no task grows with the dataset.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import saved
from ledgerline.workers import ship_package

FANOUT, LEVELS = 8, 4
BLOCK = FANOUT**LEVELS
PATH = "array<struct<left: string, right: string>>"


def record_digest(columns: list[Column]) -> Column:
    """The SHA-256 of a record: for each value its length in bytes, a colon and the value as text, or ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


class Parent:
    """A node above ``children``, with the state of its hash before each of them."""

    def __init__(self, children: list[str]):
        self.children, self.before, state = children, [], hashlib.sha256()
        for child in children:
            self.before.append(state.copy())
            state.update(child.encode())
        self.digest = state.hexdigest()
        self.after = ["".join(children[slot + 1:]) for slot in range(len(children))]

    def folded(self, slot: int, child: str) -> str:
        """The node's digest with another child in ``slot``."""
        state = self.before[slot].copy()
        state.update((child + self.after[slot]).encode())
        return state.hexdigest()


def grown(digests: list[str], levels: int) -> list[list[Parent]]:
    """The levels of parents above ``digests``."""
    tree: list[list[Parent]] = []
    for _ in range(levels):
        tree.append([Parent(digests[i:i + FANOUT]) for i in range(0, len(digests), FANOUT)])
        digests = [parent.digest for parent in tree[-1]]
    return tree


def levels_above(nodes: int) -> int:
    """Levels that a block needs: up to the root in a tree of one block, else as many as a full block has."""
    levels = 0
    while levels < LEVELS and FANOUT**levels < nodes:
        levels += 1
    return levels


def siblings(tree: list[list[Parent]], place: int) -> list[dict[str, str]]:
    """At each level, the digests left and right of the node above leaf ``place``."""
    path = []
    for level in tree:
        parent, slot = level[place // FANOUT], place % FANOUT
        path.append({"left": "".join(parent.children[:slot]), "right": parent.after[slot]})
        place //= FANOUT
    return path


def placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Number the nodes of each ``tree`` from 0 as ``place``, in ``order``, and add the number of its ``nodes``.

    All partitions are sorted side by side; only their row counts meet.
    """
    ordered = (nodes.withColumn("row", F.monotonically_increasing_id()).repartitionByRange("tree", *order, "row")
               .sortWithinPartitions("tree", *order, "row").withColumn("at", F.monotonically_increasing_id()).drop("row"))
    rows = saved(ordered, "ordered-nodes").withColumn("part", F.shiftright("at", 33))
    parts = rows.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    starts = parts.select("tree", "part", (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"),
                          F.sum("n").over(tree).alias("nodes"))
    return rows.join(starts, ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def block_of() -> Column:
    return F.floor(F.col("place") / BLOCK).alias("block")


def block_digests(nodes: DataFrame) -> DataFrame:
    """The top node of each block of (tree, place, nodes, digest), as nodes of the same form."""
    def build(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        size = int(block["nodes"].iloc[0])
        tree = grown(block["digest"].tolist(), levels_above(size))
        digest = tree[-1][0].digest if tree else block["digest"].iloc[0]
        return pd.DataFrame({"tree": [block["tree"].iloc[0]], "place": [int(block["place"].iloc[0]) // BLOCK],
                             "nodes": [-(-size // BLOCK)], "digest": [digest]})

    ship_package()
    built = nodes.select("tree", "place", "nodes", "digest").groupBy("tree", block_of()).applyInPandas(build, "tree string, place long, nodes long, digest string")
    return saved(built, "block-digests")


def paths_to_root(nodes: DataFrame) -> DataFrame:
    """(tree, place, path, top): the siblings of each node at every level up to the root ``top`` of its tree."""
    if nodes.filter("nodes > 1").isEmpty():
        return nodes.select("tree", "place", F.array().cast(PATH).alias("path"), F.col("digest").alias("top"))

    def extend(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        tree, upper = grown(block["digest"].tolist(), levels_above(int(block["nodes"].iloc[0]))), list(above["path"].iloc[0])
        return pd.DataFrame({"tree": block["tree"], "place": block["place"], "path": [siblings(tree, i) + upper for i in range(len(block))],
                             "top": above["top"].iloc[0]})

    above = paths_to_root(block_digests(nodes))
    ship_package()
    return saved(nodes.select("tree", "place", "nodes", "digest").groupBy("tree", block_of())
                 .cogroup(above.groupBy("tree", F.col("place").alias("block")))
                 .applyInPandas(extend, f"tree string, place long, path {PATH}, top string"), "node-paths")


def build_manifest(records: DataFrame) -> DataFrame:
    """The manifest of ``records`` (key, group, digest, found), checked against what was found.

    ``digest`` is that of the record when the manifest was made, ``found`` that of the record as it is now. Returns key,
    leaf, subroot (of the group), root, proof_sha256 (of all siblings on the way up), folded_root
    (with ``found`` in the leaf's place) and verified. Groups are ordered by name, null first, records by key,
    null first, then digest. Repeated rows are leaves of their own.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("group").cast("string")), F.lit(""))
    leaves = (placed(records.select(tree.alias("tree"), "key", "digest", "found"), ["key", "digest"])
              .withColumn("key", F.col("key").cast("string")))  # pandas would round long keys beside a null
    leaves = saved(leaves, "leaves")
    blocks = paths_to_root(block_digests(leaves))
    groups = blocks.filter("place = 0").select(F.lit("").alias("tree"), F.col("tree").alias("group"), F.col("top").alias("digest"))
    ranked = saved(placed(groups, ["group"]), "group-roots")
    upper = ranked.join(paths_to_root(ranked), ["tree", "place"]).select(F.col("group").alias("tree"), F.col("path").alias("last_path"), F.col("top").alias("root"))
    above = blocks.join(upper, "tree").select("tree", F.col("place").alias("block"), F.concat("path", "last_path").alias("path"), F.col("top").alias("subroot"), "root")

    def fold(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        tree = grown(block["digest"].tolist(), levels_above(int(block["nodes"].iloc[0])))
        upper = [(hashlib.sha256(step["left"].encode()), step["right"]) for step in above["path"].iloc[0]]
        beyond = "".join(step["left"] + step["right"] for step in above["path"].iloc[0])
        proofs, folded = [], []
        for leaf, digest in enumerate(block["found"]):
            place = leaf
            for level in tree:
                digest = level[place // FANOUT].folded(place % FANOUT, digest)
                place //= FANOUT
            for before, after in upper:
                state = before.copy()
                state.update((digest + after).encode())
                digest = state.hexdigest()
            folded.append(digest)
            own = "".join(step["left"] + step["right"] for step in siblings(tree, leaf))
            proofs.append(hashlib.sha256((own + beyond).encode()).hexdigest())
        root = above["root"].iloc[0]
        return pd.DataFrame({"key": block["key"], "leaf": block["digest"], "subroot": above["subroot"].iloc[0], "root": root,
                             "proof_sha256": proofs, "folded_root": folded, "verified": [f == root for f in folded]})

    ship_package()
    key = records.schema["key"].dataType.simpleString()
    return (leaves.groupBy("tree", block_of()).cogroup(above.groupBy("tree", "block"))
            .applyInPandas(fold, "key string, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")
            .withColumn("key", F.col("key").cast(key)))
