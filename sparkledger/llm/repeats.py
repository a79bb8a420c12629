"""Removing passages that an earlier document already holds.

Every run of ``WINDOW`` words is a window.  A window is a repeat if a document
with a smaller id has the same words in a row, and all words of repeats go.

Comparing all windows would move each word ``WINDOW`` times.  Instead, windows
are grouped by their minimiser, the least hash among their three-word runs.
Neighbours mostly share it, so up to eleven of them travel as one packed
string of words, a super-k-mer, to the bucket of that minimiser.  Equal
windows have the same minimiser and meet there, where sorting their 128-bit
fingerprints finds the first document of each.

Copies of one passage make the same strings.  Tasks send each string once with
the least and greatest document id that has it, so a passage that a third of
all documents share reaches its bucket a few times only.  The outcome returns
by a join on the string's fingerprint, whose large side Spark can split.

A common three-word run in ever new surroundings can still fill a bucket with
more strings than a task can hold.  The windows of such a bucket are grouped by
their fingerprints instead, over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkledger.llm.words import SPACE, find_words, mix, shingle_hashes, slices
from sparkledger.session import materialize, ship_package

WINDOW = 13
GRAM = 3
_SPAN = WINDOW - GRAM + 1    # three-word runs in a window
_LAST = np.iinfo(np.int64).max
#: Bucket strings are compared in groups of at least this many; a bucket with more is split.
_BUCKET_ROWS = 20_000
#: The buckets are filled in turns, so that only a part of all strings lies on disk at a time.
_TURNS = 2


def _runs(words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and minimiser of each super-k-mer."""
    n = len(hashes) - WINDOW + 1
    if n <= 0:
        none = np.zeros(0, dtype=np.int64)
        return none, none, none.astype(np.uint64)
    low = shingle_hashes(hashes, GRAM)
    low = np.minimum(low[:-1], low[1:])
    low = np.minimum(low[:-2], low[2:])
    low = np.minimum(low[:-4], low[4:])
    low = np.minimum(low[:n], low[_SPAN - 8:_SPAN - 8 + n])
    inside = words.row[:n] == words.row[WINDOW - 1:]
    new = np.ones(n, dtype=bool)
    new[1:] = (low[1:] != low[:-1]) | (words.row[1:n] != words.row[:n - 1])
    at = np.flatnonzero(new)
    # Repetitive text keeps one minimiser for long; such runs are cut evenly.
    new |= (np.arange(n) - np.repeat(at, np.diff(np.append(at, n)))) % _SPAN == 0
    new &= inside
    starts = np.flatnonzero(new)
    stops = np.append(starts[1:], n)
    ends = np.concatenate([[0], np.cumsum(inside)])
    return starts, ends[stops] - ends[starts], low[starts]


def _fingerprints(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit hashes of the window at each word."""
    return shingle_hashes(hashes, WINDOW), shingle_hashes(mix(hashes + np.uint64(1)), WINDOW, seed=1)


def _names(prints, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """128 bits that stand for a super-k-mer: its first and last windows cover all its words."""
    a, b = prints
    last = starts + sizes - 1
    return (mix(a[starts] + mix(a[last] + sizes.astype(np.uint64))).view(np.int64),
            mix(b[starts] + mix(b[last] + sizes.astype(np.uint64))).view(np.int64))


def _packed(words, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """The words of each super-k-mer, joined by one space."""
    keep = ~SPACE[words.data]
    # One space after each word; a word that runs to its text's end has none to keep.
    offset = np.concatenate([[0], np.cumsum(words.ends - words.starts + 1)])
    flat = np.full(int(offset[-1]), 0x20, dtype=np.uint8)
    inner = np.ones(len(flat), dtype=bool)
    inner[offset[1:] - 1] = False
    flat[inner] = words.data[keep]
    data = flat.tobytes()
    low, high = offset[starts].tolist(), (offset[starts + sizes + WINDOW - 1] - 1).tolist()
    return pa.array([data[i:j] for i, j in zip(low, high)], pa.binary())


def _send(batches: Iterator[pa.RecordBatch], turn: int) -> Iterator[pa.RecordBatch]:
    """Each different super-k-mer of a slice whose bucket has this turn, with its least and greatest document."""
    for batch in batches:
        for part in slices(batch):
            words = find_words(part.column("text"))
            hashes = words.hashes()
            starts, sizes, keys = _runs(words, hashes)
            now = np.flatnonzero(keys % np.uint64(_TURNS) == turn)
            starts, sizes, keys = starts[now], sizes[now], keys[now]
            if not len(starts):
                continue
            name, _ = _names(_fingerprints(hashes), starts, sizes)
            doc = part.column("doc").to_numpy()[words.row[starts]]
            order = np.lexsort((doc, name))
            edge = np.flatnonzero(np.append(True, np.diff(name[order]) != 0))
            least, most = doc[order[edge]], doc[order[np.append(edge[1:], len(order)) - 1]]
            chosen = order[edge]
            yield pa.RecordBatch.from_arrays([
                pa.array(keys[chosen].view(np.int64)), _packed(words, starts[chosen], sizes[chosen]),
                pa.array(least), pa.array(most)], names=["bucket", "packed", "least", "most"])


def _bucket_groups(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[pa.Table, bool]]:
    """Batches sorted by bucket, regrouped into whole buckets, or into parts (True) of one with more than ``most`` rows."""
    whole: list[pa.RecordBatch] = []
    last: list[pa.RecordBatch] = []   # rows of the bucket that may go on in the next batch
    name, split = None, False
    for batch in batches:
        if not batch.num_rows:
            continue
        bucket = batch.column("bucket").to_numpy()
        head = 0 if name is None else int(np.searchsorted(bucket, name, side="right"))
        if head:
            last.append(batch.slice(0, head))
        if head < len(bucket):
            if split and last:
                yield pa.Table.from_batches(last), True
            elif not split:
                whole += last
            cut = int(np.searchsorted(bucket, bucket[-1]))
            if cut > head:
                whole.append(batch.slice(head, cut - head))
            if sum(b.num_rows for b in whole) >= _BUCKET_ROWS:
                yield pa.Table.from_batches(whole), False
                whole = []
            last, name, split = [batch.slice(cut)], bucket[-1], False
        if sum(b.num_rows for b in last) > most:
            yield pa.Table.from_batches(last), True
            last, split = [], True
    if split and last:
        yield pa.Table.from_batches(last), True
    elif not split:
        whole += last
    if whole:
        yield pa.Table.from_batches(whole), False


_COMPARED = pa.schema([("name_a", pa.int64()), ("name_b", pa.int64()), ("first", pa.list_(pa.int64())),
                       ("print_a", pa.list_(pa.int64())), ("print_b", pa.list_(pa.int64())),
                       ("least", pa.int64()), ("most", pa.int64())])


def _compare(batches: Iterator[pa.RecordBatch], bucket_rows: int = _BUCKET_ROWS) -> Iterator[pa.RecordBatch]:
    """For each super-k-mer with a repeat: its name and the first document of each of its windows.

    Those of a split bucket come with their windows' fingerprints instead, still to be compared."""
    for table, split in _bucket_groups(batches, bucket_rows):
        words = find_words(table.column("packed").combine_chunks().cast(pa.string()))
        prints = _fingerprints(words.hashes())
        sizes = np.diff(words.first) - WINDOW + 1
        starts = words.first[:-1]
        row = np.repeat(np.arange(len(sizes)), sizes)
        offset = np.cumsum(sizes) - sizes
        window = np.arange(len(row)) - offset[row] + starts[row]
        a, b = prints[0][window], prints[1][window]
        least, most = table.column("least").to_numpy(), table.column("most").to_numpy()
        names = _names(prints, starts, sizes)
        if split:
            edges = pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32))
            yield pa.RecordBatch.from_arrays([
                pa.array(names[0]), pa.array(names[1]), pa.nulls(len(sizes), pa.list_(pa.int64())),
                pa.ListArray.from_arrays(edges, pa.array(a.view(np.int64))),
                pa.ListArray.from_arrays(edges, pa.array(b.view(np.int64))), pa.array(least), pa.array(most)],
                schema=_COMPARED)
            continue
        order = np.lexsort((b, a))
        new = np.append(True, (np.diff(a[order]) != 0) | (np.diff(b[order]) != 0))
        first = np.empty(len(row), dtype=np.int64)
        first[order] = np.minimum.reduceat(least[row][order], np.flatnonzero(new))[np.cumsum(new) - 1]
        # A string is news to a document only if all its windows first occur there.
        repeated = np.maximum.reduceat(first < most[row], offset)
        found = np.flatnonzero(repeated)
        _, once = np.unique(np.stack([x[found] for x in names]), axis=1, return_index=True)
        found = found[np.sort(once)]
        at = np.repeat(offset[found] - (np.cumsum(sizes[found]) - sizes[found]), sizes[found])
        yield pa.RecordBatch.from_arrays([
            pa.array(names[0][found]), pa.array(names[1][found]),
            pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes[found])).astype(np.int32)),
                                     pa.array(first[at + np.arange(len(at))])),
            *(pa.nulls(len(found), kind) for kind in _COMPARED.types[3:])], schema=_COMPARED)


def _compare_windows(strings: DataFrame) -> DataFrame:
    """``name_a, name_b, first`` of the super-k-mers of split buckets; ``first`` is null for windows without a repeat."""
    windows = strings.select("name_a", "name_b", "least", "most",
                             F.posexplode(F.arrays_zip("print_a", "print_b")).alias("at", "print"))
    repeated = (windows.groupBy("print").agg(F.min("least").alias("first"), F.max("most").alias("last"))
                .where("first < last").select("print", "first"))
    found = (windows.join(repeated, "print").groupBy("name_a", "name_b")
             .agg(F.collect_set(F.struct("at", "first")).alias("found")))

    def first(at: int) -> Column:
        return F.array_min(F.filter("found", lambda f: f["at"] == at)["first"])

    return found.select("name_a", "name_b", F.array(*(first(k) for k in range(_SPAN))).alias("first"))


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The place of each super-k-mer in each document."""
    for batch in batches:
        for part in slices(batch):
            words = find_words(part.column("text"))
            hashes = words.hashes()
            starts, sizes, _ = _runs(words, hashes)
            if not len(starts):
                continue
            names = _names(_fingerprints(hashes), starts, sizes)
            row = words.row[starts]
            yield pa.RecordBatch.from_arrays([
                pa.array(names[0]), pa.array(names[1]), pa.array(part.column("doc").to_numpy()[row]),
                pa.array(part.column("text_hash").to_numpy()[row]),
                pa.array((starts - words.first[row]).astype(np.int32))],
                names=["name_a", "name_b", "doc", "text_hash", "start"])


def _with_keys(docs: DataFrame) -> DataFrame:
    """``doc``: the id for comparisons, where null comes last; ``text_hash`` tells rows with one id apart."""
    return docs.select("doc_id", F.col("text").cast("string").alias("text"),
                       F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("doc"),
                       F.hash("text").alias("text_hash"))


def find_repeats(docs: DataFrame, bucket_rows: int = _BUCKET_ROWS) -> DataFrame:
    """``doc, text_hash, starts``: the first words of all windows that an earlier document has.

    Buckets of more than ``bucket_rows`` strings are split."""
    ship_package(docs.sparkSession)
    keyed = _with_keys(docs)
    turns = []
    for turn in range(_TURNS):
        sent = keyed.select("doc", "text").mapInArrow(
            lambda batches, turn=turn: _send(batches, turn), "bucket long, packed binary, least long, most long")
        turns.append(materialize(sent.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
            lambda batches: _compare(batches, bucket_rows),
            "name_a long, name_b long, first array<long>, print_a array<long>, print_b array<long>, least long, most long"),
            "first-documents"))
    compared = reduce(DataFrame.unionByName, turns)
    firsts = compared.where("first is not null").select("name_a", "name_b", "first")
    split = compared.where("first is null")
    if not split.isEmpty():
        firsts = firsts.unionByName(materialize(_compare_windows(split), "first-documents-of-windows"))
    places = keyed.select("doc", "text_hash", "text").mapInArrow(
        _occurrences, "name_a long, name_b long, doc long, text_hash int, start int")
    late = F.transform("first", lambda first, k: F.when(first < F.col("doc"), F.col("start") + k))
    return materialize(places.join(firsts, ["name_a", "name_b"])
                       .select("doc", "text_hash", F.array_compact(late).alias("starts")).where(F.size("starts") > 0)
                       .groupBy("doc", "text_hash").agg(F.flatten(F.collect_list("starts")).alias("starts")), "repeats")


def remove_repeats(docs: DataFrame, bucket_rows: int = _BUCKET_ROWS) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` of each row: ``kept`` holds the words
    outside all repeats, joined by one space.

    Null and empty texts have no words.  Rows with one id are not repeats of
    each other; a row with a null id comes after all others.  Texts shorter
    than a window stay.
    """
    repeats = find_repeats(docs, bucket_rows)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = find_words(part.column("text"))
                n = len(words.starts)
                late = part.column("starts")
                count = late.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                at = late.flatten().to_numpy() + np.repeat(words.first[:-1], count)
                change = np.bincount(at, minlength=n + WINDOW + 1) - np.bincount(at + WINDOW, minlength=n + WINDOW + 1)
                gone = np.cumsum(change)[:n] > 0
                removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first])
                data = words.data.tobytes()
                spans = [data[i:j] for i, j in zip(words.starts.tolist(), words.ends.tolist())]
                kept = []
                for low, high, cut in zip(words.first[:-1].tolist(), words.first[1:].tolist(), removed.tolist()):
                    stay = spans[low:high] if not cut else [spans[low + k] for k in np.flatnonzero(~gone[low:high])]
                    kept.append(b" ".join(stay))
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array(np.diff(words.first)), pa.array(removed),
                    pa.array(kept, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "n_removed", "kept"])

    keyed = _with_keys(docs)
    rows = keyed.join(repeats, ["doc", "text_hash"], "left").select("doc_id", "text", "starts")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(keep, f"doc_id {kind}, n_words long, n_removed long, kept string")
