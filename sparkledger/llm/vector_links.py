"""Near-duplicate embeddings by quantised tile products.

Equal vectors are one node.  The nodes are dealt into blocks of bounded size,
and each pair of blocks is one group that any task can take.  There, vectors
are held as 8-bit integers with a scale and the exact length of the rounding
error.  By the triangle inequality these lengths bound how far the product of
two quantised vectors can be from their cosine.  Two extra columns add the
bounds inside the matrix product, so one comparison finds all pairs that may
reach the threshold, and only those are computed again in double precision.

A group returns one row per linked node, with the number of its links and a
root that its part of the graph shares.  Dense groups of near copies thus never
leave as pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkledger.operators.graph import connected_components
from sparkledger.session import materialize, ship_package

THRESHOLD = 0.9
BLOCK = 8192        # nodes in a block, about
_TILE = 512         # rows of a product
_ROUNDING = 1e-4    # more than single-precision sums of products can be off


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit integers, scale and length of the error of each unit vector."""
    scale = np.abs(unit).max(axis=1) / 127
    whole = np.rint(unit / scale[:, None]).astype(np.int8)
    return whole, scale, np.linalg.norm(unit - whole * scale[:, None], axis=1)


def _bounded(part: tuple[np.ndarray, ...], worst: float, left: bool) -> np.ndarray:
    """Rows whose products are upper bounds of the cosines."""
    whole, scale, error = part
    error = (error * (1 + worst))[:, None]
    one = np.ones_like(error)
    return np.hstack([whole * scale[:, None], *((error, one) if left else (one, error))]).astype(np.float32)


def near_pairs(unit: np.ndarray, first: int, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs with at least the threshold's cosine, tile by tile: between the first
    ``first`` vectors and the rest, or among all if ``first`` is 0."""
    parts = quantise(unit)
    worst = float(parts[2].max(initial=0))
    left, right = _bounded(parts, worst, True), _bounded(parts, worst, False)
    for low in range(0, first or len(unit), _TILE):
        high = min(low + _TILE, first or len(unit))
        start = first or low
        i, j = np.nonzero(left[low:high] @ right[start:].T >= threshold - _ROUNDING)
        i, j = i + low, j + start
        if not first:
            i, j = i[i < j], j[i < j]
        for at in range(0, len(i), 1 << 16):
            a, b = i[at:at + (1 << 16)], j[at:at + (1 << 16)]
            near = np.einsum("ij,ij->i", unit[a], unit[b]) >= threshold
            if near.any():
                yield a[near], b[near]


def _join(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Union the roots of linked nodes; every entry points at its root again."""
    while True:
        a, b = root[i], root[j]
        apart = a != b
        if not apart.any():
            return root
        np.minimum.at(root, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (root != root[root]).any():
            root = root[root]


def vector_links(vectors: DataFrame, threshold: float = THRESHOLD, block: int = BLOCK) -> DataFrame:
    """``vec_id, n_links, component_id`` for each row of ``vec_id, embedding``.

    ``n_links`` counts the other rows whose cosine with this one is at least the
    threshold, and ``component_id`` is the smallest id that links lead to.
    Vectors that are null, empty or zero, hold null or non-finite components,
    or have a null id link with nothing; neither do vectors of different
    lengths.  Extra columns are ignored.
    """
    ship_package(vectors.sparkSession)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [None if v is None or i is None else np.array(v, dtype=np.float64)   # null components become NaN
                    for i, v in zip(batch.column("vec_id").to_pylist(), batch.column("embedding").to_pylist())]
            good = [v is not None and v.size > 0 and bool(np.isfinite(v).all() and v.any()) for v in rows]
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id"), pa.array([v.tobytes() if ok else None for v, ok in zip(rows, good)], pa.binary())],
                names=["vec_id", "vector"])

    packed = materialize(vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                                        F.col("embedding").cast("array<double>").alias("embedding"))
                         .mapInArrow(pack, "vec_id long, vector binary"), "vectors")
    # Rows that share an id and differ in their vectors stay apart by the vector's hash.
    nodes = materialize(packed.where("vector is not null").groupBy("vector")
                        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
                        .withColumn("name", F.xxhash64("vector")), "vector-nodes")
    blocks = -(-nodes.count() // block) or 1
    own = F.pmod("name", F.lit(blocks)).cast("int")
    dealt = (nodes.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
             .select(F.length("vector").alias("size"), F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"),
                     "own", "node", "name", "copies", "vector"))

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by([("own", "ascending"), ("node", "ascending"), ("name", "ascending")])
        own, node = group.column("own").to_numpy(), group.column("node").to_numpy()
        copies = group.column("copies").to_numpy()
        raw = np.frombuffer(b"".join(group.column("vector").to_pylist())).reshape(len(own), -1)
        raw = raw / np.abs(raw).max(axis=1, keepdims=True)     # squares of huge or tiny components stay finite
        unit = raw / np.linalg.norm(raw, axis=1, keepdims=True)
        a, b = group.column("a")[0].as_py(), group.column("b")[0].as_py()
        first = 0 if a == b else int(np.searchsorted(own, b))
        links, root = np.zeros(len(own), dtype=np.int64), np.arange(len(own))
        if a == b or 0 < first < len(own):
            for i, j in near_pairs(unit, first, threshold):
                links += np.bincount(i, copies[j], len(own)).astype(np.int64) + np.bincount(j, copies[i], len(own)).astype(np.int64)
                root = _join(root, i, j)
        found = np.flatnonzero(links)
        return pa.table({"node": node[found], "name": group.column("name").to_numpy()[found],
                         "links": links[found], "root": node[root[found]]})

    tiles = materialize(dealt.groupBy("size", "a", "b").applyInArrow(
        compare, "node long, name long, links long, root long"), "tiles")
    components = connected_components(tiles.select(F.col("node").alias("src"), F.col("root").alias("dst")))
    degrees = tiles.groupBy("node", "name").agg(F.sum("links").alias("links"))
    found = materialize(nodes.join(degrees, ["node", "name"], "left").join(components, "node", "left").select(
        "name", F.col("vector").alias("_vector"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id")), "vector-classes")
    rows = packed.withColumn("name", F.xxhash64("vector"))
    return (rows.join(found, (rows["name"] == found["name"]) & (F.col("vector") == F.col("_vector")), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id")))
