"""The manifest's digests and proofs against trees built with plain lists."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from sparkledger.llm import merkle

SCHEMA = "doc_id long, lang string, text string, tree string, place long, root string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def plain_tree(leaves, width):
    """The root, and for each leaf the siblings before and after its node at every level."""
    steps, owners = [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        starts = range(0, len(leaves), width)
        for low in starts:
            run = leaves[low:low + width]
            for k in range(len(run)):
                for i in owners[low + k]:
                    steps[i].append((run[:k], run[k + 1:]))
        owners = [sum(owners[low:low + width], []) for low in starts]
        leaves = [digest(*leaves[low:low + width]) for low in starts]
    return leaves[0], steps


def rows():
    dice = random.Random(4)
    langs = ["en"] * 70 + ["de"] * 5 + ["é"] + [None] * 4 + ["", "-", "="]
    found = [(i * 3, lang, dice.choice([None, "", "日本 text", f"text {i}"]), "x", i, "y") for i, lang in enumerate(langs)]
    dice.shuffle(found)
    return found + [found[0]] * 3 + [(None, "en", "no id", "x", 0, "y")]


@pytest.mark.parametrize("width", [2, 3])
def test_manifest_matches_plain_trees(spark, width):
    table = spark.createDataFrame(rows(), SCHEMA).repartition(7)
    leaves = table.withColumn("leaf", merkle.row_hash("doc_id", "lang", "text"))
    manifest = merkle.merkle_manifest(leaves, width=width)
    wrong = F.when(F.col("doc_id") % 2 == 0, F.col("leaf")).otherwise(F.sha2("leaf", 256))
    found = manifest.select("doc_id", "leaf", "subroot", "root", merkle.proof_hash(), merkle.folded_root(F.col("leaf"), width),
                            merkle.folded_root(wrong, width) == F.col("root")).collect()

    groups = {}
    for i, lang, text, *_ in rows():
        groups.setdefault(lang, []).append((i is not None, i or 0, digest(field(i), field(lang), field(text)), i))
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = [plain_tree([leaf for _, _, leaf, _ in sorted(groups[lang], key=lambda r: r[:3])], width) for lang in order]
    root, upper = plain_tree([subroot for subroot, _ in trees], width)
    want = []
    for lang, (subroot, steps), above in zip(order, trees, upper):
        for (_, _, leaf, i), own in zip(sorted(groups[lang], key=lambda r: r[:3]), steps):
            proof = digest(*(x for before, after in own + above for x in before + after))
            want.append((i, leaf, subroot, root, proof, root, i is not None and i % 2 == 0))
    key = lambda r: tuple(map(str, r))
    assert sorted(map(tuple, found), key=key) == sorted(want, key=key)
    assert {"text", "tree", "place"} <= set(manifest.columns)


def test_small_manifests(spark):
    one = spark.createDataFrame([(1, "en", "a")], "doc_id long, lang string, text string")
    leaves = one.withColumn("leaf", merkle.row_hash("text"))
    row = merkle.merkle_manifest(leaves).withColumn("folded", merkle.folded_root(F.col("leaf"))).first()
    assert row.leaf == row.subroot == row.root == row.folded == digest("1:a")
    assert merkle.merkle_manifest(leaves.limit(0)).count() == 0


def test_root_ignores_partitions(spark):
    table = spark.createDataFrame(rows(), SCHEMA).withColumn("leaf", merkle.row_hash("doc_id", "text"))
    roots = {merkle.merkle_manifest(table.repartition(n)).first().root for n in (1, 5)}
    assert len(roots) == 1
