"""Quality scores from random-indexing word vectors and a small network.

Random indexing gives every word a fixed sparse random vector and describes a
word by the sum of its neighbours' vectors over the whole corpus.  Words and
their forms (case, length, signs) share a table of hashed rows, so its size
doesn't depend on the vocabulary.  A document is the mean vector of its words
and the mean vector of its forms; a network with one hidden layer turns them
into a probability, calibrated by a temperature on rows that it wasn't fitted
to.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkledger.llm.words import Words, find_tokens, mix, slices
from sparkledger.session import ship_package

TABLE_ROWS = 1 << 13
DIMENSIONS = 32
REACH = 2            # neighbours on each side
NON_ZERO = 4         # entries of a word's random vector
_BLOCKS = 32
#: Most labelled rows that the network is fitted to, chosen by a hash of their id.
MAX_LABELLED = 20_000


def _forms(words: Words) -> np.ndarray:
    """A hash of each token's form: case and length of letters, length of digits, other signs as they are."""
    first = words.data[words.starts]
    last = words.data[words.ends - 1]
    size = words.ends - words.starts
    second = words.data[np.minimum(words.starts + 1, words.ends - 1)]
    upper = lambda x: ((x >= 65) & (x <= 90)).astype(np.uint64)
    letter = ((first >= 128) | ((first | 32) >= 97) & ((first | 32) <= 122)).astype(np.uint64)
    case = upper(first) * np.uint64(4) + upper(second) * np.uint64(2) + upper(last)
    length = np.minimum(size, 16).astype(np.uint64) // np.uint64(4)
    sign = (letter == 0) & ~((first >= 48) & (first <= 57))
    form = letter * np.uint64(1000) + case * np.uint64(100) + length
    form[sign] = np.uint64(10_000) + first[sign] * np.uint64(32) + np.minimum(size[sign], 31).astype(np.uint64)
    return mix(form + np.uint64(77))


def _rows(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(TABLE_ROWS)).astype(np.int64)


def add_contexts(table: np.ndarray, words: Words) -> None:
    """Add each token's neighbours to the rows of the token and of its form."""
    hashes, forms = words.hashes(), _forms(words)
    n = len(hashes)
    for distance in range(1, REACH + 1):
        together = np.flatnonzero(words.row[:-distance] == words.row[distance:]) if n > distance else np.zeros(0, int)
        for here, there in ((together, together + distance), (together + distance, together)):
            for owner in (hashes, forms):
                for seen in (hashes, forms):
                    row = _rows(owner[here]) * DIMENSIONS
                    dice = seen[there]
                    for k in range(NON_ZERO // 2):
                        part = dice >> np.uint64(20 + 8 * k)
                        at = row + (part % np.uint64(DIMENSIONS)).astype(np.int64)
                        sign = np.where(part & np.uint64(DIMENSIONS), 1.0, -1.0)
                        table += np.bincount(at, weights=sign, minlength=table.size)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """The table of context vectors over all documents, each row of length 1."""
    ship_package(docs.sparkSession)
    size = TABLE_ROWS * DIMENSIONS // _BLOCKS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(TABLE_ROWS * DIMENSIONS)
        for batch in batches:
            for part in slices(batch):
                add_contexts(table, find_tokens(part.column("text")))
        yield pa.RecordBatch.from_arrays([
            pa.array(np.arange(_BLOCKS, dtype=np.int32)),
            pa.array([x.tobytes() for x in np.split(table, _BLOCKS)], pa.binary())], names=["block", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, sums in zip(batch.column("block").to_pylist(), batch.column("sums")):
                total[block] = total.get(block, 0) + np.frombuffer(sums.as_buffer())
        yield pa.RecordBatch.from_arrays([
            pa.array(list(total), pa.int32()), pa.array([x.tobytes() for x in total.values()], pa.binary())],
            names=["block", "sums"])

    kind = "block int, sums binary"
    sums = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, kind)
    table = np.zeros((_BLOCKS, size))
    for row in sums.repartition(_BLOCKS, "block").mapInArrow(add, kind).collect():   # one row per block
        table[row.block] = np.frombuffer(row.sums)
    table = table.reshape(TABLE_ROWS, DIMENSIONS)
    return (table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def document_vectors(texts: pa.Array, table: np.ndarray) -> np.ndarray:
    """Mean word vector and mean form vector of each text, and the log of its length."""
    words = find_tokens(texts)
    n = len(texts)
    count = np.diff(words.first)
    some = np.flatnonzero(count)
    out = np.zeros((n, 2 * DIMENSIONS + 1), dtype=np.float32)
    if len(some):
        for k, hashes in enumerate((words.hashes(), _forms(words))):
            sums = np.add.reduceat(table[_rows(hashes)], words.first[:-1][some], axis=0)
            out[some, k * DIMENSIONS:(k + 1) * DIMENSIONS] = sums / count[some, None]
    out[:, -1] = np.log1p(count) / 10
    return out


@dataclass
class Network:
    """One hidden layer of rectified units and a calibrated logistic output."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.maximum((x - self.mean) / self.scale @ w1 + b1, 0) @ w2 + b2

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def fit_network(x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 40, rate: float = 3e-3,
                seed: int = 0) -> Network:
    """Fit by Adam on four fifths of the rows; the rest set the temperature."""
    dice = np.random.default_rng(seed)
    order = dice.permutation(len(x))
    cut = max(1, len(x) * 4 // 5)
    fit, rest = order[:cut], order[cut:] if len(x) > cut else order
    width = x.shape[1]
    net = Network(x[fit].mean(axis=0), x[fit].std(axis=0) + 1e-3, [
        dice.normal(0, np.sqrt(2 / width), (width, hidden)), np.zeros(hidden),
        dice.normal(0, np.sqrt(1 / hidden), hidden), np.zeros(1)])
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in net.weights]
    scaled, step = (x - net.mean) / net.scale, 0
    for _ in range(epochs):
        for rows in np.array_split(dice.permutation(fit), max(1, len(fit) // 256)):
            w1, b1, w2, b2 = net.weights
            pre = scaled[rows] @ w1 + b1
            act = np.maximum(pre, 0)
            error = (1 / (1 + np.exp(-np.clip(act @ w2 + b2, -30, 30))) - y[rows]) / len(rows)
            back = np.outer(error, w2) * (pre > 0)
            slopes = [scaled[rows].T @ back + 1e-4 * w1, back.sum(axis=0), act.T @ error + 1e-4 * w2,
                      error.sum(keepdims=True)]
            step += 1
            for w, g, (m, v) in zip(net.weights, slopes, moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    logits = net.logits(x[rest])
    losses = {t: np.logaddexp(0, np.where(y[rest] > 0, -logits, logits) / t).mean() for t in np.geomspace(0.25, 8, 61)}
    net.temperature = float(min(losses, key=losses.get))
    return net


def quality_model(docs: DataFrame, labels: DataFrame, usable: Column | None = None,
                  max_labelled: int = MAX_LABELLED) -> Callable[[Column], Column]:
    """A function from a text column to the probability that a text is of good quality.

    ``labels`` has ``doc_id, quality`` (1 good, 0 bad); only labels for which
    ``usable`` holds are learned, at most ``max_labelled`` of them.  The word
    vectors come from all documents.  Null and empty texts get the score of a
    text without words; if no label can be learned, all scores are 0.5.
    """
    spark = docs.sparkSession
    table = spark.sparkContext.broadcast(word_vectors(docs))
    known = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
    known = known.where(usable) if usable is not None else known
    sample = (known.groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(sample), "doc_id")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                vectors = document_vectors(part.column("text"), table.value)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), part.column("quality"), pa.array([v.tobytes() for v in vectors], pa.binary())],
                    names=["doc_id", "quality", "vector"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    learned = sorted(rows.select("doc_id", "text", "quality")
                     .mapInArrow(describe, f"doc_id {kind}, quality int, vector binary").collect())
    if not learned:
        return lambda text: F.lit(0.5)
    x = np.stack([np.frombuffer(r.vector, dtype=np.float32) for r in learned]).astype(np.float64)
    network = spark.sparkContext.broadcast(fit_network(x, np.array([r.quality for r in learned], dtype=np.float64)))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batch = pa.record_batch({"text": texts})
        found = [network.value(document_vectors(part.column("text"), table.value)) for part in slices(batch)]
        return pa.array(np.concatenate(found) if found else [], pa.float64())

    return lambda text: score(text.cast("string"))


def quality_scores(docs: DataFrame, labels: DataFrame, usable: Column | None = None,
                   max_labelled: int = MAX_LABELLED) -> DataFrame:
    """``docs`` with the ``score`` of ``quality_model``, in place of any column of that name."""
    return docs.withColumn("score", quality_model(docs, labels, usable, max_labelled)(F.col("text")))
