"""Merkle manifest of a dataset: one hash for everything, a short proof for each row.

The rows of each group, in order of their key, are the leaves of the group's
tree, and the groups' roots are the leaves of one tree above.  Every level is
a self-join: a node meets each of its siblings under the place that it
computes for it, and the first node of each run emits the parent.  All places
are unique, so a group that holds most rows spreads over all tasks.  Each
level is a written table, from which the proofs are put together top-down.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkledger.operators.sizing import broadcast_if_small
from sparkledger.session import materialize

WIDTH = 2            # nodes that share a parent
_DIGEST = 32         # bytes of a digest
_LEVELS_A_PLAN = 6   # joins of proofs before they are written


def row_hash(*columns: Column | str) -> Column:
    """Lowercase hex SHA-256 of values, each written as its UTF-8 length, a colon and its text; null is ``-``."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def _hex(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def _parent(digests: Column) -> Column:
    """Digest over the hex texts of some digests in a row."""
    return F.unhex(F.sha2(_hex(digests), 256))


def _in_place(digest: Column, others: Column, slot: Column) -> Column:
    """A node's digest between those of its siblings."""
    cut = (slot * _DIGEST).cast("int")
    return F.concat(F.substring(others, F.lit(1), cut), digest, F.substring(others, cut + 1, F.octet_length(others)))


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their place in their ``tree``, from 0, and the tree's size.

    Range partitions are sorted and numbered on their own; a small table with
    one row for each tree in each partition then shifts the numbers.
    """
    table = materialize(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                        .withColumn("at", F.monotonically_increasing_id()), "merkle-rows")
    part = F.shiftright("at", 33)
    runs = table.groupBy("tree", part.alias("part")).agg(F.min("at").alias("low"), F.count("*").alias("n"))
    runs = materialize(runs.selectExpr(
        "tree", "part", "sum(n) over (partition by tree order by part) - n - low as shift",
        "sum(n) over (partition by tree) as size"), "merkle-runs")
    return (table.withColumn("part", part).join(broadcast_if_small(runs), ["tree", "part"])
            .withColumn("place", F.col("at") + F.col("shift")).drop("part", "at", "shift"))


def _with_siblings(nodes: DataFrame, width: int) -> DataFrame:
    """``nodes`` with ``others``: the digests of the rest of each node's run, left to right."""
    slot, found = F.col("place") % width, nodes
    for j in range(width - 1):
        sibling = F.col("place").bitwiseXOR(F.lit(1)) if width == 2 else (
            F.col("place") - slot + j + (slot <= j).cast("int"))
        other = nodes.select("tree", F.col("place").alias("sibling"), F.col("digest").alias(f"other{j}"))
        found = found.withColumn("sibling", sibling).join(other, ["tree", "sibling"], "left")
    others = [F.coalesce(f"other{j}", F.lit(b"")) for j in range(width - 1)]
    return found.select("tree", "place", "size", "digest", F.concat(*others).alias("others"))


def _climb(nodes: DataFrame, width: int) -> tuple[list[DataFrame], DataFrame]:
    """All levels below the roots, each a written table, and the roots of all trees."""
    nodes = nodes.select("tree", "place", "size", "digest")
    left = nodes.agg(F.max("size")).first()[0] or 0
    levels, roots = [], nodes.where("size = 1")
    while left > 1:
        level = materialize(_with_siblings(nodes.where("size > 1"), width), f"merkle-level-{len(levels)}")
        levels.append(level)
        nodes = level.where(F.col("place") % width == 0).select(
            "tree", F.expr(f"place div {width}").alias("place"), F.expr(f"(size + {width - 1}) div {width}").alias("size"),
            _parent(F.concat("digest", "others")).alias("digest"))
        roots = roots.unionByName(nodes.where("size = 1"))
        left = -(-left // width)
    return levels, roots.select("tree", "digest")


def _proofs(nodes: DataFrame, levels: list[DataFrame], width: int) -> DataFrame:
    """``nodes`` with ``proof``: the siblings' digests of each level up to the root of the node's tree."""
    none = F.array().cast("array<binary>")
    above = None
    for k in reversed(range(len(levels))):
        steps = levels[k].select("tree", "place", F.array("others").alias("proof"))
        if above is not None:
            up = above.select("tree", F.col("place").alias("up"), F.col("proof").alias("rest"))
            steps = (steps.withColumn("up", F.expr(f"place div {width}")).join(up, ["tree", "up"], "left")
                     .select("tree", "place", F.concat("proof", F.coalesce("rest", none)).alias("proof")))
        above = materialize(steps, "merkle-proofs") if k and k % _LEVELS_A_PLAN == 0 else steps
    if above is None:
        return nodes.withColumn("proof", none)
    return nodes.join(above, ["tree", "place"], "left").withColumn("proof", F.coalesce("proof", none))


def folded_root(leaf: Column, width: int = WIDTH) -> Column:
    """The root that a leaf (hex) leads to by the ``places`` and ``proofs`` of its row in the manifest.

    It equals the manifest's ``root`` only if the leaf is the one that the manifest was made with.
    """
    digest = F.unhex(leaf)
    for k in range(2):   # the tree of the group, then the tree of groups
        start = F.struct(digest.alias("digest"), F.col("places")[k].alias("place"))
        digest = F.aggregate(F.col("proofs")[k], start, lambda at, others: F.struct(
            _parent(_in_place(at["digest"], others, at["place"] % width)).alias("digest"),
            F.floor(at["place"] / width).alias("place")))["digest"]
    return _hex(digest)


def proof_hash() -> Column:
    """One SHA-256 over all sibling digests of a row's proof, from the leaf up."""
    texts = [F.array_join(F.transform(F.col("proofs")[k], _hex), "") for k in range(2)]
    return F.sha2(F.concat(*texts), 256)


def merkle_manifest(leaves: DataFrame, key: str = "doc_id", group: str = "lang", width: int = WIDTH) -> DataFrame:
    """``leaves`` with ``subroot``, ``root``, ``places`` and ``proofs`` of each row.

    ``leaves`` has a hex digest ``leaf`` for each row (see ``row_hash``).  Rows
    of one group ascend by ``key``, null first; rows that share a key ascend by
    their leaf, so repeated rows don't change the root.  Null is a group of its
    own and comes first.  While a tree has several nodes, each ``width`` in a row
    get a parent, and so do the fewer ones at the end.  A group of one row has
    its leaf as subroot, and a single group's subroot is the root.  A table
    without rows gives none.  Other columns stay; those named like the new ones are replaced.
    """
    rows = leaves.select(F.struct(*(c for c in leaves.columns)).alias("row"), F.col(group).alias("group"),
                         F.col(key).alias("key"), F.unhex("leaf").alias("digest"))
    tree = F.coalesce(F.concat(F.lit("="), F.col("group").cast("string")), F.lit("-"))   # null sorts first
    rows = _numbered(rows.select("row", tree.alias("tree"), "key", "digest"), ["key", "digest"])
    levels, subroots = _climb(rows, width)
    groups = materialize(_numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest"), ["key"]),
                         "merkle-groups")
    upper, root = _climb(groups, width)
    groups = _proofs(groups, upper, width).join(
        F.broadcast(root.select("tree", F.col("digest").alias("root"))), "tree")   # one row
    groups = materialize(groups.select(
        F.col("key").alias("tree"), F.col("digest").alias("subroot"), "root", F.col("place").alias("upper_place"),
        F.col("proof").alias("upper_proof")), "merkle-groups")
    found = _proofs(rows, levels, width).join(broadcast_if_small(groups), "tree")
    new = {"subroot": _hex(F.col("subroot")), "root": _hex(F.col("root")), "places": F.array("place", "upper_place"),
           "proofs": F.array("proof", "upper_proof")}
    return found.select(*(F.col("row")[c].alias(c) for c in leaves.columns if c not in new),
                        *(value.alias(name) for name, value in new.items()))
