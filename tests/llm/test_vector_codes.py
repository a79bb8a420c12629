"""Codes and codebooks against plain integer k-means, and the trees behind them."""

import numpy as np
import pytest

from sparkledger.llm import vector_codes as codes

SCHEMA = "vec_id long, embedding array<double>, label string, code string"


def plain_codes(vectors, parts, entries, rounds):
    """Codes, errors and codebooks of a matrix whose rows ascend by id."""
    whole = codes.whole_parts(vectors, parts)
    books = whole[:entries].transpose(1, 0, 2).copy()
    for last in range(rounds + 1):
        away = ((whole[:, :, None] - books[None]) ** 2).sum(axis=3)
        nearest = away.argmin(axis=2)
        for part, entry in np.ndindex(books.shape[:2]) if last < rounds else ():
            own = whole[nearest[:, part] == entry, part]
            if len(own):
                books[part, entry] = own.sum(axis=0) // len(own)
    return nearest, away.min(axis=2).sum(axis=1), books


@pytest.mark.parametrize("kind", ["spread", "clustered", "copies", "grid"])
def test_trees_find_the_nearest_entries(kind):
    dice = np.random.default_rng(len(kind))
    points = {"spread": dice.integers(-3000, 3000, (900, 4)),
              "clustered": dice.integers(-9, 9, (900, 4)) + dice.integers(-2, 2, (900, 1)) * 10_000_000,
              "copies": np.repeat(dice.integers(-5, 5, (9, 4)), 100, axis=0),
              "grid": dice.integers(0, 3, (900, 4))}[kind]   # many ties
    entries = np.vstack([points[:14], points[:2]])
    tree = codes.Tree.unpack(*codes.Tree.build(points).pack())
    away = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
    code, error = tree.codes(entries)
    assert np.array_equal(code, away.argmin(axis=1)) and np.array_equal(error, away.min(axis=1))
    sums = tree.sums(entries)
    for k in range(len(entries)):
        assert sums[k].tolist() == [(code == k).sum(), *points[code == k].sum(axis=0)]
    if kind == "clustered":   # whole balls are owned, not only points
        assert len(tree.owners(entries)[2]) < len(points)


def test_codes_match_plain_version(spark):
    dice = np.random.default_rng(5)
    vectors = np.vstack([dice.normal(0, 0.2, (200, 10)), dice.normal(1, 0.01, (100, 10)), np.full((20, 10), 0.25)])
    rows = [(i, v.tolist(), [None, "a", "b"][i % 3], "x") for i, v in enumerate(vectors)]
    odd = [(-3, None, "a", "x"), (-2, [], "a", "x"), (-1, [None] + [0.0] * 9, None, "x"), (900, [float("nan")] * 10, "a", "x"),
           (901, [float("-inf")] * 10, "a", "x"), (902, [1.0] * 9, "a", "x")]
    table = spark.createDataFrame(rows + odd, SCHEMA).repartition(6)
    found = codes.encode_vectors(table, parts=4, entries=8, rounds=3)
    nearest, error, books = plain_codes(vectors, 4, 8, 3)
    assert np.array_equal(found.codebooks, books)
    want = {i: ("".join(f"{c:02x}" for c in code), int(e)) for i, (code, e) in enumerate(zip(nearest, error))}
    got = codes.with_label_errors(found.codes).collect()
    assert {r.vec_id: (r.code, r.error) for r in got} == want
    for k, label in enumerate([None, "a", "b"]):
        assert {r.label_error for r in got if r.label == label} == {int(error[k::3].sum())}


def test_few_huge_and_no_vectors(spark):
    few = spark.createDataFrame([(7, [1e300, -1e300], "a", "x"), (7, [0.5, 0.5], "a", "x"), (None, [0.0, 0.0], "a", "x")], SCHEMA)
    found = codes.encode_vectors(few, parts=2)
    assert found.codebooks.shape == (2, 3, 1)
    assert sorted((r.code, r.error) for r in found.codes.collect()) == [("0000", 0), ("0101", 0), ("0202", 0)]
    for nothing in (few.limit(0), few.where("vec_id is null").selectExpr("vec_id", "cast(null as array<double>) embedding", "label")):
        found = codes.encode_vectors(nothing)
        assert found.codes.count() == 0 and found.codebooks.size == 0
