"""Product codes of vectors, with codebooks fitted over anchors-hierarchy trees.

Vectors become whole numbers and are cut into equal parts; each part position
has a codebook, and a code names the nearest entry for each part.

A task turns every few thousand vectors into one metric tree for each part
position and writes it.  The trees are built from the middle out: anchors take
the points nearest to them, are merged pairwise into the balls above them, and
are split the same way below.  Each ball caches the sum and the count of its
points.  A round of fitting passes only the codebooks to the trees: a ball
inherits the entries that may be nearest to its points, drops those that can't,
and once a single entry is left its cached sum counts for that entry without a
look at its points.  All sums are exact whole numbers, so results depend
neither on the trees nor on the order of tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkledger.operators.sizing import broadcast_if_small
from sparkledger.session import materialize, ship_package

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096           # whole numbers in a unit
LARGEST = 1 << 27      # components are held to this size, so that squared distances fit 64 bits
_TREE_POINTS = 4096    # vectors in a tree, at most
_LEAF = 48             # points in a ball that isn't split
_BALL = 5              # start, end, left child, right child, radius; then the sum of the points


def _split(points: np.ndarray, ids: np.ndarray) -> list[np.ndarray]:
    """The points that each of about sqrt(n) anchors owns.

    Each new anchor is the point farthest from the anchor of the widest group,
    and takes every point that is nearer to it than to its old anchor.
    """
    here = points[ids]
    near = np.linalg.norm(here - here[0], axis=1)
    owner = np.zeros(len(ids), dtype=np.int64)
    anchors = [here[0]]
    for k in range(1, int(np.ceil(np.sqrt(len(ids))))):
        far = int(near.argmax())
        if near[far] == 0:
            break
        anchor = here[far]
        # Points nearer to their anchor than half the way to the new one can't move.
        half = np.linalg.norm(np.array(anchors) - anchor, axis=1) / 2
        open_ = np.flatnonzero(near > half[owner])
        away = np.linalg.norm(here[open_] - anchor, axis=1)
        won = away < near[open_]
        owner[open_[won]], near[open_[won]] = k, away[won]
        anchors.append(anchor)
    order = np.argsort(owner, kind="stable")
    return np.split(ids[order], np.flatnonzero(np.diff(owner[order])) + 1)


def _merge(points: np.ndarray, groups: list[np.ndarray], nodes: list) -> object:
    """One tree over the groups' trees; the two that fit the smallest ball are joined first."""
    centre = np.array([points[g].mean(axis=0) for g in groups])
    radius = np.array([np.linalg.norm(points[g] - c, axis=1).max() for g, c in zip(groups, centre)])
    count = np.array([len(g) for g in groups], dtype=np.float64)
    cost = np.linalg.norm(centre[:, None] - centre[None], axis=2) + radius[:, None] + radius[None]
    np.fill_diagonal(cost, np.inf)
    for _ in range(len(groups) - 1):
        i, j = divmod(int(cost.argmin()), len(groups))
        nodes[i] = (nodes[i], nodes[j])
        joined = (centre[i] * count[i] + centre[j] * count[j]) / (count[i] + count[j])
        radius[i] = max(radius[i] + np.linalg.norm(centre[i] - joined), radius[j] + np.linalg.norm(centre[j] - joined))
        centre[i], count[i] = joined, count[i] + count[j]
        cost[j] = cost[:, j] = np.inf
        open_ = np.isfinite(cost[i])
        cost[i, open_] = np.linalg.norm(centre[open_] - joined, axis=1) + radius[open_] + radius[i]
        cost[:, i] = cost[i]
        root = i
    return nodes[root]


def _grow(points: np.ndarray, ids: np.ndarray) -> object:
    """A nested pair of subtrees, or the ids of a leaf."""
    groups = _split(points, ids) if len(ids) > _LEAF else [ids]
    if len(groups) == 1:
        return ids
    return _merge(points, groups, [_grow(points, g) for g in groups])


@dataclass
class Tree:
    """Points in the order of the tree, and its balls; each ball holds a run of points."""

    order: np.ndarray    # of each point: its row in the vectors
    points: np.ndarray
    balls: np.ndarray    # see _BALL; the first ball holds all points, and a leaf has no children (0)

    @classmethod
    def build(cls, points: np.ndarray) -> Tree:
        order, balls, at = [], [], 0
        open_ = [(_grow(points.astype(np.float64), np.arange(len(points))), None)]
        while open_:
            node, parent = open_.pop()
            if isinstance(node, int):   # both children are done
                balls[node][1] = at
                continue
            me = len(balls)
            balls.append([at, 0, 0, 0])
            if parent is not None:
                balls[parent[0]][parent[1]] = me
            if isinstance(node, tuple):
                open_ += [(me, None), (node[1], (me, 3)), (node[0], (me, 2))]
            else:
                order.append(node)
                at += len(node)
                balls[me][1] = at
        order = np.concatenate(order)
        ranges = np.array(balls, dtype=np.int64)
        points = points[order]
        total = np.zeros((len(points) + 1, points.shape[1]), dtype=np.int64)
        np.cumsum(points, axis=0, out=total[1:])
        low, size = ranges[:, 0], ranges[:, 1] - ranges[:, 0]
        sums = total[ranges[:, 1]] - total[low]
        inside, first = _runs(low, size)
        away = np.linalg.norm(points[inside] - np.repeat(sums / size[:, None], size, axis=0), axis=1)
        radius = np.maximum.reduceat(away, first)
        return cls(order, points, np.hstack([ranges, radius[:, None], sums]))

    def owners(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Balls and the one entry nearest to all their points, then the other points and their nearest entries."""
        gaps = np.linalg.norm((entries[:, None] - entries[None]).astype(np.float64), axis=2)
        # An entry that repeats an earlier one is never chosen.
        some = np.array([not (gaps[k, :k] == 0).any() for k in range(len(entries))])
        ball, maybe = np.zeros(1, dtype=np.int64), some[None]
        owned, owner, loose, nearest = [], [], [], []
        while len(ball):
            start, end, left, right, radius = self.balls[ball, :_BALL].T
            centre = self.balls[ball, _BALL:] / (end - start)[:, None]
            away = ((centre[:, None] - entries[None]) ** 2).sum(axis=2)
            best = np.where(maybe, away, np.inf).argmin(axis=1)
            least = away[np.arange(len(ball)), best][:, None]
            # The last term is more than rounding can be off.
            maybe = maybe & ~(away - least > 2 * radius[:, None] * gaps[best] + 1e-6 * (away + least + 1))
            done = maybe.sum(axis=1) == 1
            owned.append(ball[done])
            owner.append(best[done])
            leaf = ~done & (left == 0)
            if leaf.any():
                size = (end - start)[leaf].astype(np.int64)
                inside, _ = _runs(start[leaf].astype(np.int64), size)
                exact = ((self.points[inside][:, None] - entries[None]) ** 2).sum(axis=2)
                exact[~np.repeat(maybe[leaf], size, axis=0)] = np.iinfo(np.int64).max
                loose.append(inside)
                nearest.append(exact.argmin(axis=1))
            inner = ~done & (left > 0)
            ball = np.concatenate([left[inner], right[inner]]).astype(np.int64)
            maybe = np.concatenate([maybe[inner], maybe[inner]])
        none = np.zeros(0, dtype=np.int64)
        return (np.concatenate(owned), np.concatenate(owner),
                np.concatenate([none, *loose]), np.concatenate([none, *nearest]))

    def sums(self, entries: np.ndarray) -> np.ndarray:
        """Count and sum of the points nearest to each entry."""
        ball, owner, loose, nearest = self.owners(entries)
        out = np.zeros((len(entries), 1 + self.points.shape[1]), dtype=np.int64)
        found = self.balls[ball].astype(np.int64)
        np.add.at(out, owner, np.hstack([found[:, 1:2] - found[:, :1], found[:, _BALL:]]))
        np.add.at(out, nearest, np.hstack([np.ones((len(loose), 1), dtype=np.int64), self.points[loose]]))
        return out

    def codes(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each vector's part, and its squared distance."""
        ball, owner, loose, nearest = self.owners(entries)
        start, end = self.balls[ball, :2].astype(np.int64).T
        code = np.zeros(len(self.points), dtype=np.int64)
        code[_runs(start, end - start)[0]] = np.repeat(owner, end - start)
        code[loose] = nearest
        error = ((self.points - entries[code]) ** 2).sum(axis=1)
        back = np.argsort(self.order)
        return code[back], error[back]

    def pack(self) -> list[bytes]:
        return [self.order.astype("<i4").tobytes(), self.points.astype("<i4").tobytes(), self.balls.astype("<f8").tobytes()]

    @classmethod
    def unpack(cls, order: bytes, points: bytes, balls: bytes) -> Tree:
        order = np.frombuffer(order, "<i4")
        points = np.frombuffer(points, "<i4").reshape(len(order), -1).astype(np.int64)
        return cls(order, points, np.frombuffer(balls, "<f8").reshape(-1, _BALL + points.shape[1]))


def _runs(start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of some runs, one run after the other, and where each run begins."""
    first = np.cumsum(size) - size
    return np.arange(size.sum()) + np.repeat(start - first, size), first


def whole_parts(vectors: np.ndarray, parts: int = PARTS) -> np.ndarray:
    """Whole numbers of a matrix, by vector, part and position; zeros fill up an uneven last part."""
    whole = np.clip(np.floor(vectors * SCALE), -LARGEST, LARGEST).astype(np.int64)
    whole = np.pad(whole, ((0, 0), (0, -whole.shape[1] % parts)))
    return whole.reshape(len(whole), parts, whole.shape[1] // parts)


@dataclass
class VectorCodes:
    """Codebooks by part, entry and position, and ``vec_id, label, code, error`` of each vector."""

    codebooks: np.ndarray
    codes: DataFrame

    def digest(self) -> str:
        """Hex SHA-256 of all components as comma-separated decimals."""
        return hashlib.sha256(",".join(map(str, self.codebooks.ravel().tolist())).encode()).hexdigest()


def encode_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> VectorCodes:
    """Fit codebooks to all rows of ``vec_id, embedding, label`` and encode them.

    Rows whose vector is null or empty or holds null or non-finite components
    are left out, and so are vectors of another length than the one with the
    least ``vec_id``.  Components beyond 32,768 in size count as that.  The
    codebooks start as the vectors with the least ids (rows that share an id
    by their vectors; a null id comes last), fewer if there are fewer rows; an
    entry that no part is nearest to stays as it is, and ties go to the lower
    index.  A table without usable rows gives none.  Extra columns are ignored.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    label = vectors.schema["label"].dataType.simpleString()
    good = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label",
                          F.col("embedding").cast("array<double>").alias("embedding")).where(
        (F.size("embedding") > 0) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    first = good.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(1).collect()
    width = len(first[0].embedding) if first else parts
    good = good.where(F.size("embedding") == width)
    start = good.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).collect()   # the first entries only
    books = whole_parts(np.array([r.embedding for r in start], dtype=np.float64).reshape(-1, width), parts).transpose(1, 0, 2)

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, _TREE_POINTS):
                some = batch.slice(low, _TREE_POINTS)
                raw = some.column("embedding").flatten().to_numpy().reshape(-1, width)
                whole = whole_parts(raw, parts)
                packed = [Tree.build(whole[:, k]).pack() for k in range(parts)]
                ends = pa.array([0, some.num_rows], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(ends, some.column(c)) for c in ("vec_id", "label")]
                    + [pa.array([list(x)], pa.list_(pa.binary())) for x in zip(*packed)],
                    names=["vec_id", "label", "points_order", "points", "balls"])

    trees = materialize(good.mapInArrow(grow, f"vec_id array<long>, label array<{label}>, points_order array<binary>, "
                                              "points array<binary>, balls array<binary>"), "vector-trees")

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[Tree]]]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1)
                yield row, [Tree.unpack(*x) for x in zip(*(row.column(c)[0].as_py() for c in ("points_order", "points", "balls")))]

    for _ in range(rounds if start else 0):
        def add(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            total = np.zeros((parts, books.shape[1], 1 + books.shape[2]), dtype=np.int64)
            for _, found in unpacked(batches):
                total += np.stack([tree.sums(book) for tree, book in zip(found, books)])
            yield pa.record_batch({"place": pa.array(np.arange(total.size)), "total": pa.array(total.ravel())})

        # One row for each component of the codebooks.
        sums = trees.mapInArrow(add, "place long, total long").groupBy("place").agg(F.sum("total")).collect()
        total = np.array([t for _, t in sorted(sums)]).reshape(parts, books.shape[1], -1)
        books = np.where(total[:, :, :1] > 0, total[:, :, 1:] // np.maximum(total[:, :, :1], 1), books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, found in unpacked(batches):
            code, error = zip(*(tree.codes(book) for tree, book in zip(found, books)))
            text = np.stack(code, axis=1).astype(np.uint8).tobytes().hex()
            yield pa.RecordBatch.from_arrays([
                row.column("vec_id").flatten(), row.column("label").flatten(),
                pa.array([text[k:k + 2 * parts] for k in range(0, len(text), 2 * parts)], pa.string()),
                pa.array(np.sum(error, axis=0))], names=["vec_id", "label", "code", "error"])

    codes = trees.mapInArrow(encode, f"vec_id long, label {label}, code string, error long")
    return VectorCodes(books, materialize(codes, "vector-codes"))


def with_label_errors(codes: DataFrame) -> DataFrame:
    """``codes`` with ``label_error``: the error summed over all rows with the same label; null labels are equal."""
    sums = codes.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return codes.join(broadcast_if_small(sums), F.col("label").eqNullSafe(F.col("same"))).drop("same")
