"""Merkle manifest: one digest vouches for a whole dataset.

Every record is a leaf.  The leaves of a language stand in the order of their
ids, and every eight consecutive nodes are hashed into one until a single node,
the language's subroot, is left.  The subroots, in the order of the languages,
are joined in the same way into the root.  A record's proof is the siblings met
on its way to the root: whoever holds them can check the record without any
other one.

Leaves are cut into aligned blocks, each hashed in one task.  The blocks then
learn the upper part of their proofs by a butterfly exchange: in each round,
groups of eight blocks with the same offset in neighbouring subtrees swap the
roots of those subtrees, and each block hashes the common ancestor itself.
After the last round every block knows its way to the root, so nothing has to
be passed down again.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkdw.llm.tables import landed
from sparkdw.operators.scd import assign_surrogate_keys

#: Nodes hashed into one.
FANOUT = 8
#: Leaves hashed in one task, a power of the fanout.
BLOCK = FANOUT**4

#: Siblings of a node on each level, joined: those before and those after it.
PROOF = "array<struct<before:string,after:string>>"


def record_digest(*values: Column) -> Column:
    """Digest of a record: each value as its length in UTF-8 bytes, a colon and
    the value itself; a null is a dash, so it differs from an empty text."""

    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, values)), 256)


def _digest(joined: str) -> str:
    return sha256(joined.encode()).hexdigest()


def _levels(leaves: list[str], width: int) -> list[list[str]]:
    """The nodes over ``leaves``, level by level, up to the one that spans
    ``width`` places, all of which need not be taken."""
    levels, left = [leaves], width
    while left > 1:
        below = levels[-1]
        levels.append([_digest("".join(below[i : i + FANOUT])) for i in range(0, len(below), FANOUT)])
        left = -(-left // FANOUT)
    return levels


def _block_root(leaves: pa.Table) -> pa.Table:
    leaves = leaves.sort_by("place")
    first = leaves.slice(0, 1)
    root = _levels(leaves["leaf"].to_pylist(), first["width"][0].as_py())[-1][0]
    return first.select(["tree", "block", "blocks"]).append_column("node", pa.array([root]))


def _swapped(nodes: DataFrame, width: int) -> DataFrame:
    """One round: nodes whose subtrees span ``width`` places swap them with the
    subtrees next to them.

    The last subtree of a tree may have fewer members than the others have
    offsets; its members then also stand in for the missing ones.
    """
    offset, subtree = F.col("place") % width, F.floor(F.col("place") / width)
    members = F.least(F.lit(width), F.col("n") - subtree * width)
    alone = subtree % FANOUT == 0
    seats = F.when(
        (members < width) & ~alone, F.sequence(offset, F.lit(width - 1).cast("long"), members)
    ).otherwise(F.array(offset))
    seated = nodes.withColumn("digit", subtree % FANOUT).withColumn("seat", F.explode(seats))
    own = F.when(F.col("seat") == offset, F.struct("place", "n", "digit", "node", "proof"))
    groups = seated.groupBy("tree", F.floor(subtree / FANOUT).alias("parent"), "seat").agg(
        F.sort_array(F.collect_list(F.struct("digit", "node"))).alias("all"), F.collect_list(own).alias("own")
    )
    rows = groups.select("tree", "all", F.explode("own").alias("x")).select("tree", "all", "x.*")
    joined = lambda keep: F.array_join(F.filter("all", keep)["node"], "")
    step = F.struct(
        joined(lambda s: s["digit"] < F.col("digit")).alias("before"),
        joined(lambda s: s["digit"] > F.col("digit")).alias("after"),
    )
    grows = F.col("n") > width
    return rows.select(
        "tree", "place", "n",
        F.when(grows, F.sha2(F.array_join(F.col("all")["node"], ""), 256)).otherwise(F.col("node")).alias("node"),
        F.when(grows, F.concat("proof", F.array(step))).otherwise(F.col("proof")).alias("proof"),
    )


def butterfly(nodes: DataFrame) -> DataFrame:
    """``nodes`` (tree, place from 0, n places in the tree, node) with each
    tree's root as ``node`` and the way there as ``proof``."""
    most = nodes.agg(F.max("n")).first()[0] or 0
    out, width = nodes.withColumn("proof", F.array().cast(PROOF)), 1
    while width < most:
        out, width = _swapped(out, width), width * FANOUT
    return out


def _audit(leaves: pa.Table, upper: pa.Table) -> pa.Table:
    """Proofs of a block's leaves, and where the digests found lead to."""
    leaves = leaves.sort_by("place")
    tree = upper.to_pylist()[0]
    levels = _levels(leaves["leaf"].to_pylist(), leaves["width"][0].as_py())[:-1]
    above = [(s["before"], s["after"]) for s in tree["proof"]]
    above_joined = "".join(before + after for before, after in above)
    proofs, folded = [], []
    for i, node in enumerate(leaves["found"].to_pylist()):
        own = []
        for level in levels:
            start = i - i % FANOUT
            own.append(("".join(level[start:i]), "".join(level[i + 1 : start + FANOUT])))
            i //= FANOUT
        proofs.append(_digest("".join(before + after for before, after in own) + above_joined))
        for before, after in own + above:
            node = _digest(before + node + after)
        folded.append(node)
    n = len(folded)
    return leaves.select(["doc_id", "leaf"]).append_column("subroot", pa.array([tree["subroot"]] * n)).append_column(
        "root", pa.array([tree["root"]] * n)
    ).append_column("proof_sha256", pa.array(proofs)).append_column("folded_root", pa.array(folded)).append_column(
        "verified", pa.array([f == tree["root"] for f in folded])
    )


def audited(records: DataFrame, block: int = BLOCK) -> DataFrame:
    """Build the tree over ``records`` and check what was found of them later.

    ``records`` has doc_id, lang, leaf (the digest at the time of the manifest)
    and found (the digest now; the same where nothing is to be checked).  The
    result has doc_id, leaf, the subroot of its language, root, proof_sha256
    (the digest of all siblings, from the leaf up), folded_root (what the found
    digest and the siblings lead to) and verified (whether that is the root).

    A null language is one of its own and comes first, as does a null id;
    repeated ids follow their digests.  No records, no rows.
    """
    own = landed(records.select("lang", "doc_id", "leaf", "found"), "merkle-leaves")
    # Equal records are told apart, so that many of them can be spread out.
    own = own.withColumn("copy", F.monotonically_increasing_id())
    placed = assign_surrogate_keys(own, ["lang", "doc_id", "leaf", "copy"], "at")
    trees = placed.groupBy("lang").agg(F.min("at").alias("start"), F.count("*").alias("n"))
    trees = assign_surrogate_keys(trees, ["lang"], "tree").withColumnRenamed("lang", "tree_lang")
    place = F.col("at") - F.col("start")
    leaves = placed.join(trees, F.col("lang").eqNullSafe(F.col("tree_lang"))).select(
        "tree", F.floor(place / block).alias("block"), place.alias("place"), "doc_id", "leaf", "found",
        F.ceil(F.col("n") / block).alias("blocks"), F.least("n", F.lit(block)).alias("width"),
    )
    roots = leaves.drop("doc_id", "found").groupBy("tree", "block").applyInArrow(
        _block_root, "tree long, block long, blocks long, node string"
    )
    roots = landed(roots.toDF("tree", "place", "n", "node"), "merkle-blocks")
    blocks = landed(butterfly(roots), "merkle-paths")
    # The languages are the leaves of the upper tree.
    subroots = blocks.where("place = 0").select(
        F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(trees.count()).cast("long").alias("n"), "node"
    )
    top = butterfly(subroots).select(F.col("place").alias("tree"), F.col("node").alias("root"), F.col("proof").alias("top"))
    upper = blocks.select("tree", F.col("place").alias("block"), F.col("node").alias("subroot"), "proof").join(top, "tree")
    upper = upper.select("tree", "block", "subroot", "root", F.concat("proof", "top").alias("proof"))
    id_type = records.schema["doc_id"].dataType.simpleString()
    return leaves.groupBy("tree", "block").cogroup(upper.groupBy("tree", "block")).applyInArrow(
        _audit,
        f"doc_id {id_type}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean",
    )
