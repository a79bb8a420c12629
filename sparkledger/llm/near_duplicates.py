"""Near-duplicate documents by ProbMinHash signatures.

A document is a weighted set of shingles, runs of five words; a repeated
shingle weighs ``1 + ln(count)``.  In ProbMinHash every shingle is a Poisson
process whose rate is its weight: its arrivals fall on random registers, and a
register keeps the shingle that arrives first.  Two documents agree on a
register with the probability Jaccard similarity of their sets.  A shingle is
dropped once its next arrival comes after all registers are settled.

Documents whose registers agree in a whole band are candidates.  A text with
repeated shingles also gets the bands of its plain set, where all weigh 1, since
similar sets can differ much in their counts.  Candidates with an exact Jaccard
similarity of at least the threshold are linked.  Large groups of copies never
meet pairwise: documents with one shingle set are one node, each band first
compares its documents with one of them only, and then just those pairs that
this left in different classes and that have enough shingles which are not
theirs alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkledger.llm.words import Words, find_words, mix, shingle_hashes, slices
from sparkledger.operators.graph import connected_components
from sparkledger.operators.sizing import broadcast_if_small
from sparkledger.session import materialize, ship_package

SHINGLE = 5
THRESHOLD = 0.8
#: Two documents at the threshold share a band with probability 0.999.
BANDS, ROWS = 24, 6
#: Most document ids that are broadcast, 8 bytes each: 16 MB, or about 64 MB as a
#: hash table.  More are joined by a shuffle.
MAX_BROADCAST_IDS = 2_000_000


def text_shingles(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's different shingles: text index, hash and count, by text.

    A text of fewer than five words has one shingle, all its words."""
    hashes = words.hashes()
    n_words = np.diff(words.first)
    short = np.flatnonzero((n_words > 0) & (n_words < SHINGLE))
    full = shingle_hashes(hashes, SHINGLE)
    at = np.flatnonzero(words.row[:len(full)] == words.row[SHINGLE - 1:]) if len(full) else np.zeros(0, np.int64)
    few = np.zeros(len(short), dtype=np.uint64)
    for k in range(SHINGLE - 1):
        has = n_words[short] > k
        few[has] = mix(few[has] + mix(hashes[words.first[short[has]] + k] + np.uint64(k)))
    row = np.concatenate([words.row[at], short])
    shingle = np.concatenate([full[at], few])
    order = np.lexsort((shingle, row))
    row, shingle = row[order], shingle[order]
    new = np.flatnonzero(np.append(True, (np.diff(row) != 0) | (np.diff(shingle) != 0))) if len(row) else at[:0]
    return row[new], shingle[new], np.diff(np.append(new, len(row)))


def prob_min_hash(row: np.ndarray, item: np.ndarray, weight: np.ndarray, n_rows: int, registers: int) -> np.ndarray:
    """The item that each register of each row keeps (0 in a row without items)."""
    first = np.full(n_rows * registers, np.inf)
    kept = np.zeros(n_rows * registers, dtype=np.uint64)
    arrival = np.zeros(len(item))
    turn = 0
    while len(item):
        turn += 1
        dice = mix(item + np.uint64(turn * 0xD1342543DE82EF95 % 2 ** 64))
        arrival = arrival - np.log(((dice >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53) / weight
        at = row * registers + (mix(dice) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first, at, arrival)
        won = arrival == first[at]
        kept[at[won]] = item[won]
        live = arrival < first.reshape(n_rows, registers).max(axis=1)[row]
        row, item, weight, arrival = row[live], item[live], weight[live], arrival[live]
    return kept.reshape(n_rows, registers)


def _bands(row: np.ndarray, shingle: np.ndarray, weight: np.ndarray, n_rows: int) -> np.ndarray:
    """The hash of each band of registers of each row."""
    signature = prob_min_hash(row, shingle, weight, n_rows, BANDS * ROWS).reshape(n_rows, BANDS, ROWS)
    bands = np.arange(BANDS, dtype=np.uint64) + np.zeros((n_rows, 1), dtype=np.uint64)
    for k in range(ROWS):
        bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + signature[:, :, k])
    return bands


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            row, shingle, count = text_shingles(find_words(part.column("text")))
            n = part.num_rows
            bands = np.zeros((n, 2 * BANDS), dtype=np.uint64)
            bands[:, :BANDS] = _bands(row, shingle, 1 + np.log(count), n)
            # Without repeats the plain set has the same bands.
            repeats = np.bincount(row[count > 1], minlength=n) > 0
            inside = repeats[row]
            bands[repeats, BANDS:] = _bands((np.cumsum(repeats) - 1)[row[inside]], shingle[inside],
                                            np.ones(np.count_nonzero(inside)), np.count_nonzero(repeats))
            used = np.ones((n, 2 * BANDS), dtype=bool)
            used[:, BANDS:] = repeats[:, None]
            sizes = np.bincount(row, minlength=n)
            sums = []
            for seed in (1, 2):   # of a whole set, in any order
                total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingle + np.uint64(seed)), dtype=np.uint64)])
                edge = np.append(0, np.cumsum(sizes))
                sums.append((total[edge[1:]] - total[edge[:-1]]).view(np.int64))
            some = np.flatnonzero(sizes)
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id").take(pa.array(some)), pa.array(sums[0][some]), pa.array(sums[1][some]),
                pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(used[some].sum(axis=1))).astype(np.int32)),
                                         pa.array(bands[some][used[some]].view(np.int64)))], names=["doc_id", "set_a", "set_b", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            row, shingle, _ = text_shingles(find_words(part.column("text")))
            edge = np.append(0, np.cumsum(np.bincount(row, minlength=part.num_rows))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.ListArray.from_arrays(pa.array(edge), pa.array(shingle.view(np.int64)))],
                names=["doc_id", "shingles"])


def _sizes(sets: DataFrame) -> DataFrame:
    """``node, n, known``: the shingles of each document, and how many of them any other has."""
    holders = (sets.select("doc_id", F.explode("shingles").alias("shingle"))
               .groupBy("shingle").agg(F.min("doc_id").alias("node"), F.count("*").alias("n")))
    alone = holders.where("n = 1").groupBy("node").agg(F.count("*").alias("alone"))
    return (sets.select(F.col("doc_id").alias("node"), F.size("shingles").alias("n")).join(alone, "node", "left")
            .select("node", "n", (F.col("n") - F.coalesce("alone", F.lit(0))).alias("known")))


def _may_link(threshold: float) -> Column:
    """False if two documents can't be similar enough even if they share all shingles that they don't have alone."""
    most = F.least("src_known", "dst_known")
    return most >= threshold * (F.col("src_n") + F.col("dst_n") - most) - 1e-9


def _linked(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Those pairs ``src, dst`` whose sets have at least the threshold's Jaccard similarity."""
    both = (pairs.join(sets.toDF("src", "_a"), "src").join(sets.toDF("dst", "_b"), "dst")
            .withColumn("_common", F.size(F.array_intersect("_a", "_b"))))
    return (both.where(F.col("_common") >= threshold * (F.size("_a") + F.size("_b") - F.col("_common")) - 1e-9)
            .select("src", "dst"))


def _open_pairs(grouped: DataFrame, classes: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``src, dst`` with one head but different classes that may be similar enough.

    ``grouped``: ``node, head``.  Two documents share at most as many of their
    head's shingles as the one with fewer of them has.  If that isn't enough,
    they must also share shingles that the head lacks, so they are found by
    these; only the others are paired for having the same head.  Edited copies of
    one text have few such shingles in common, so a large group gives few pairs.
    """
    classed = materialize(grouped.where("node != head").join(classes, "node", "left")
                          .select("node", "head", F.coalesce("component", "node").alias("component")), "classed")
    # The largest class stays on one side, so it never meets itself.
    main = (classed.groupBy("head", "component").agg(F.count("*").alias("n"))
            .groupBy("head").agg(F.max(F.struct("n", "component")).alias("_main"), F.count("*").alias("_classes"))
            .where("_classes > 1").select("head", F.col("_main.component").alias("main")))
    own, of_head = sets.toDF("node", "_own"), sets.toDF("head", "_head")
    compared = materialize(
        classed.join(main, "head").join(own, "node").join(of_head, "head")
        .select("head", "main", "node", "component", F.size("_own").alias("n"),
                F.size(F.array_intersect("_own", "_head")).alias("inside"), F.array_except("_own", "_head").alias("outside")),
        "compared")
    least = compared.groupBy("head").agg(F.min("n").alias("least"))
    share = threshold / (1 + threshold)    # of both sizes, that two sets must have in common
    names = ["node", "component", "n", "inside"]
    src = compared.where("component != main").select("head", "outside", *(F.col(c).alias(f"src_{c}") for c in names))
    dst = compared.select("head", "main", "outside", *(F.col(c).alias(f"dst_{c}") for c in names))
    apart = (F.col("src_component") != F.col("dst_component")) & (
        (F.col("dst_component") == F.col("main")) | (F.col("src_node") < F.col("dst_node")))
    enough = share * (F.col("src_n") + F.col("dst_n")) - 1e-9
    inside = F.least("src_inside", "dst_inside")

    # Rarest first, two sets that share k of them share one of all but the last k - 1.
    loose = compared.select("head", "node", F.explode("outside").alias("shingle"))
    seen = loose.groupBy("head", "shingle").agg(F.count("*").alias("seen")).where("seen > 1")
    order = Window.partitionBy("head", "node").orderBy(F.desc("seen"), "shingle")
    needed = F.ceil(share * (F.col("n") + F.col("least")) - 1e-9) - F.col("inside")
    first = materialize(
        loose.join(seen, ["head", "shingle"]).withColumn("from_end", F.row_number().over(order))
        .join(compared.drop("outside", "main"), ["head", "node"]).join(least, "head")
        .where(F.col("from_end") >= needed).select("head", "node", "shingle", "from_end"), "rare-shingles")

    def exploded(side: DataFrame, name: str) -> DataFrame:
        rare = first.withColumnsRenamed({"node": f"{name}_node", "from_end": f"{name}_left"})
        return side.drop("outside").join(rare, ["head", f"{name}_node"])

    pair = ["src_node", "dst_node"]
    left = F.least("src_left", "dst_left")     # most that two sets share from their rarest common shingle on
    by_shingle = (exploded(src, "src").join(exploded(dst, "dst"), ["head", "shingle"]).where(apart & (inside + left >= enough))
                  .select("head", *pair).distinct())
    outside = [compared.select("head", F.col("node").alias(f"{x}_node"), F.col("outside").alias(f"{x}_outside"),
                               F.col("n").alias(f"{x}_n"), F.col("inside").alias(f"{x}_inside")) for x in ("src", "dst")]
    by_shingle = (by_shingle.join(outside[0], ["head", "src_node"]).join(outside[1], ["head", "dst_node"])
                  .where(inside + F.size(F.array_intersect("src_outside", "dst_outside")) >= enough).select(*pair))

    def may_suffice(side: DataFrame, name: str) -> DataFrame:
        return (side.drop("outside").join(least, "head")
                .where(F.col(f"{name}_inside") >= share * (F.col(f"{name}_n") + F.col("least")) - 1e-9).drop("least"))

    by_head = may_suffice(src, "src").join(may_suffice(dst, "dst"), "head").where(apart & (inside >= enough)).select(*pair)
    return by_shingle.unionByName(by_head).select(
        F.least(*pair).alias("src"), F.greatest(*pair).alias("dst")).distinct()


def near_duplicate_classes(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, class_id`` of every document; ``class_id`` is the smallest id
    that can be reached from it through linked documents.

    Rows that share an id count as one document.  Documents without words, and
    those with a null id, are classes of their own.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    named = texts.where("doc_id is not null")
    signed = materialize(named.mapInArrow(_sign, "doc_id long, set_a long, set_b long, bands array<long>"), "signatures")
    # All documents with one shingle set are represented by the first of them.
    same = signed.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("node"))
    nodes = materialize(signed.join(same, ["set_a", "set_b"]), "nodes")
    members = nodes.where("doc_id = node").select("node", F.explode(F.array_distinct("bands")).alias("band"))
    buckets = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    shared = materialize(members.join(buckets, "band"), "shared-bands")
    # Where few documents share a band, only their texts move on.
    wanted = broadcast_if_small(materialize(shared.select(F.col("node").alias("doc_id")).distinct(), "candidates"),
                                MAX_BROADCAST_IDS)
    sets = materialize(named.join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"])
                       .mapInArrow(_sets, "doc_id long, shingles array<long>"), "shingle-sets")

    sizes = materialize(_sizes(sets), "set-sizes")
    src, dst = sizes.toDF("src", "src_n", "src_known"), sizes.toDF("dst", "dst_n", "dst_known")
    # The head of a band is the document with the smallest share of shingles of its
    # own: in a group of edited copies the least edited one, which most others resemble.
    heads = materialize(shared.join(sizes, "node").groupBy("band")
                        .agg(F.min(F.struct(1 - F.col("known") / F.col("n"), "node")).alias("_head"))
                        .select("band", F.col("_head.node").alias("head")), "heads")
    stars = (shared.join(heads, "band").where("node != head")
             .select(F.col("node").alias("src"), F.col("head").alias("dst")).distinct()
             .join(src, "src").join(dst, "dst").where(_may_link(threshold)).select("src", "dst"))
    links = materialize(_linked(stars, sets, threshold), "links")
    first = connected_components(links)
    rest = _open_pairs(shared.join(heads, "band").select("node", "head").distinct(), first, sets, threshold)
    more = _linked(rest, sets, threshold)
    classes = (nodes.select("doc_id", "node").distinct().join(connected_components(links.unionByName(more)), "node", "left")
               .groupBy("doc_id").agg(F.min(F.coalesce("component", "node")).alias("class_id")))
    return (texts.select("doc_id").join(classes, "doc_id", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id")))


def drop_near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with one document, the one with the smallest id, of each class."""
    classes = near_duplicate_classes(docs, threshold)
    dropped = materialize(classes.where("doc_id != class_id").select("doc_id").distinct(), "dropped")
    return docs.join(dropped, docs["doc_id"] == dropped["doc_id"], "left_anti")
