"""Quality rules: fixed bars on counts of a text, and boosted trees over its statistics.

All counts come from the bytes of whole texts in numpy.  The trees are fitted
to labelled documents; more repetition or more signs can never raise a score,
whatever the labels say.  Fitted trees are flat arrays of nodes, so all texts of
a batch walk down all trees at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkledger.llm.words import SPACE, Words, find_runs, find_words, mix, slices
from sparkledger.session import materialize, ship_package

LEAST_WORDS = 50
REPEATED_PERCENT = 50    # most words, in percent, that may lie in repeated runs of three
GOOD = 0.5               # least score of a kept document
#: Most labelled rows that the trees are fitted to, chosen by a hash of their id.
MAX_LABELLED = 20_000
_RUN = 3

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words",
          "n_capitals", "n_digits", "n_signs", "n_wide", "n_long_words", "n_closed_lines")
#: Each statistic and whether a greater one may only lower the score (-1) or may do either (0).
STATISTICS = {"words": 0, "word length": 0, "symbols": -1, "repeated lines": -1, "repeated words": -1, "line length": 0,
              "distinct words": 0, "capitals": 0, "digits": -1, "signs": -1, "wide letters": 0, "long words": -1,
              "closed lines": 0}

_NOT_NEWLINE = (np.arange(256) != 0x0A).astype(np.uint8)


def _set(characters: str) -> np.ndarray:
    found = np.zeros(256, dtype=bool)
    found[list(characters.encode())] = True
    return found


_SYMBOLS = _set("#*$%&|<>")
_SIGNS = _set("!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")
_CLOSING = _set(".!?:;\"')")


def run_hashes(runs: Words) -> np.ndarray:
    """A 64-bit hash of each run's bytes and length; a long run costs no more steps than short ones."""
    size = runs.ends - runs.starts
    lanes = -(-size // 8)
    first = np.cumsum(lanes) - lanes
    step = np.arange(lanes.sum()) - np.repeat(first, lanes)
    left = np.minimum(np.repeat(size, lanes) - 8 * step, 8)
    padded = np.zeros(len(runs.data) + 8, dtype=np.uint8)
    padded[:-8] = runs.data
    eight = np.ndarray(len(runs.data) + 1, dtype="<u8", buffer=padded, strides=(1,))
    lane = eight[np.repeat(runs.starts, lanes) + 8 * step] << ((8 - left) * 8).astype(np.uint64)
    mixed = mix(lane ^ mix(step.astype(np.uint64) + np.uint64(1)))
    return mix(np.add.reduceat(mixed, first) ^ size.astype(np.uint64)) if len(size) else mixed


def _repeats(row: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entries that equal an earlier one of their row, and entries that a later one equals."""
    order = np.lexsort((hashes, row))
    same = (row[order[1:]] == row[order[:-1]]) & (hashes[order[1:]] == hashes[order[:-1]])
    return order[1:][same], order[:-1][same]


def count_texts(texts: pa.Array) -> np.ndarray:
    """The ``COUNTS`` of each text, one row each; null counts as empty."""
    words = find_words(texts)
    n, data = len(texts), words.data
    size = words.ends - words.starts
    # Runs never cross texts, so sums up to each byte give the counts of any range.
    lines = find_runs(texts, _NOT_NEWLINE)
    per_word = lambda values: np.bincount(words.row, weights=values, minlength=n).astype(np.int64)

    def up_to(flags: np.ndarray) -> np.ndarray:
        total = np.zeros(len(data) + 1, dtype=np.int64)
        np.cumsum(flags, out=total[1:])
        return total

    within = lambda total: per_word(total[words.ends] - total[words.starts])
    letters = up_to((data & 0xC0) != 0x80)
    chars = letters[words.ends] - letters[words.starts]
    filled = up_to(~SPACE[data])
    full = np.flatnonzero(filled[lines.ends] > filled[lines.starts])
    line_row = lines.row[full]
    again, _ = _repeats(line_row, run_hashes(lines)[full])

    hashes = words.hashes()
    known, _ = _repeats(words.row, hashes)
    repeated = np.zeros(len(hashes), dtype=bool)
    if len(hashes) >= _RUN:
        start = np.flatnonzero(words.row[:1 - _RUN] == words.row[_RUN - 1:])
        three = mix(mix(mix(hashes[start]) + hashes[start + 1]) + hashes[start + 2])
        for found in _repeats(words.row[start], three):
            for k in range(_RUN):
                repeated[start[found] + k] = True
    per_row = lambda rows: np.bincount(rows, minlength=n)
    n_words = np.diff(words.first)
    return np.stack([
        n_words, per_word(chars), within(up_to(_SYMBOLS[data])), per_row(line_row[again]), per_word(repeated),
        per_row(line_row), n_words - per_row(words.row[known]), within(up_to((data >= 65) & (data <= 90))),
        within(up_to((data >= 48) & (data <= 57))), within(up_to(_SIGNS[data])), within(up_to(data >= 0xC0)),
        per_word(chars > 20), per_row(line_row[_CLOSING[data[lines.ends[full] - 1]]])], axis=1)


def statistics(counts: np.ndarray) -> np.ndarray:
    """The ``STATISTICS`` of each row of counts: the log of the words, and shares and means of the rest."""
    (words, chars, symbols, dup_lines, repeated, lines, distinct, capitals, digits, signs, wide, long_words,
     closed) = counts.astype(np.float64).T
    of = lambda part, whole: part / np.maximum(whole, 1)
    return np.stack([
        np.log1p(words), of(chars, words), of(symbols, chars), of(dup_lines, lines), of(repeated, words), of(words, lines),
        of(distinct, words), of(capitals, chars), of(digits, chars), of(signs, chars), of(wide, chars),
        of(long_words, words), of(closed, lines)], axis=1)


@dataclass
class Trees:
    """All nodes of all trees in flat arrays; a leaf is its own child."""

    roots: np.ndarray
    feature: np.ndarray
    bar: np.ndarray       # values up to it go left
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    base: float
    depth: int

    def __call__(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        node = np.broadcast_to(self.roots, (len(x), len(self.roots)))
        row = np.arange(len(x))[:, None]
        for _ in range(self.depth):
            node = np.where(x[row, self.feature[node]] <= self.bar[node], self.left[node], self.right[node])
        return 1 / (1 + np.exp(-(self.base + self.value[node].sum(axis=1))))


def fit_trees(x: np.ndarray, y: np.ndarray, signs: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15,
              bins: int = 64, least: float = 2.0, ridge: float = 1.0) -> Trees:
    """Boost trees on the logistic loss over values cut into bins.

    Where a feature's sign is -1 (or 1), a split is only allowed if its right
    child's value isn't above (below) the left one's, and the middle between
    them bounds everything below either child.  ``least`` is the smallest sum
    of second derivatives in a child.
    """
    n, width = x.shape
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins)[1:-1])) for column in x.T]
    place = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T)], axis=1) + np.arange(width) * bins
    rate_of = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(rate_of / (1 - rate_of)))
    total, nodes, roots = np.full(n, base), [], []
    sign = signs[:, None]
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, bend = p - y, p * (1 - p)
        roots.append(len(nodes))
        open_ = [(len(nodes), np.arange(n), -np.inf, np.inf, 0)]
        nodes.append(None)
        while open_:
            me, rows, low, high, level = open_.pop()
            fit = lambda g, h: np.clip(-g / (h + ridge), low, high)
            gain_of = lambda g, h, w: -(g * w + (h + ridge) * w * w / 2)
            g, h = slope[rows].sum(), bend[rows].sum()
            best = None
            if level < depth and h >= 2 * least:
                at = place[rows].ravel()
                gs = np.bincount(at, np.repeat(slope[rows], width), width * bins).reshape(width, bins).cumsum(axis=1)
                hs = np.bincount(at, np.repeat(bend[rows], width), width * bins).reshape(width, bins).cumsum(axis=1)
                wl, wr = fit(gs, hs), fit(g - gs, h - hs)
                gain = gain_of(gs, hs, wl) + gain_of(g - gs, h - hs, wr) - gain_of(g, h, fit(g, h))
                gain[(hs < least) | (h - hs < least) | (sign * (wr - wl) < 0)] = 0
                k, cut = divmod(int(gain.argmax()), bins)
                if gain[k, cut] > 1e-6:
                    best = (k, cut, wl[k, cut], wr[k, cut])
            if best is None:
                value = float(fit(g, h)) * rate
                nodes[me] = (0, np.inf, me, me, value)
                total[rows] += value
                continue
            k, cut, wl, wr = best
            goes = place[rows, k] - k * bins <= cut
            nodes[me] = (k, cuts[k][cut], len(nodes), len(nodes) + 1, 0.0)
            middle = (wl + wr) / 2
            bounds = {0: ((low, high), (low, high)), -1: ((middle, high), (low, middle)), 1: ((low, middle), (middle, high))}
            for part, (lower, upper) in zip((rows[goes], rows[~goes]), bounds[int(signs[k])]):
                open_.append((len(nodes), part, lower, upper, level + 1))
                nodes.append(None)
    feature, bar, left, right, value = map(np.array, zip(*nodes))
    return Trees(np.array(roots), feature, bar, left, right, value, base, depth)


def document_counts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``COUNTS`` of each whole text, as a written table; other columns are ignored."""
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = count_texts(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, found.T)], names=["doc_id", *COUNTS])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return materialize(rows.mapInArrow(count, f"doc_id {kind}, " + ", ".join(f"{c} long" for c in COUNTS)), "text-counts")


def apply_quality_rules(docs: DataFrame, labels: DataFrame, usable: Column | None = None,
                        max_labelled: int = MAX_LABELLED) -> DataFrame:
    """``doc_id``, the ``COUNTS``, ``base_failed``, ``score`` and ``kept`` of each row of ``doc_id, text``.

    A document fails the fixed rules with fewer than ``LEAST_WORDS`` words or
    if more than ``REPEATED_PERCENT`` of them lie in runs of three that occur
    again; null and empty texts have no words and fail.  The rest is kept if the
    trees give it a score of at least ``GOOD``.  ``labels`` has ``doc_id,
    quality`` (1 good, 0 bad); only labels for which ``usable`` holds are
    learned, and without any all scores are 1.  Rows that share an id are scored each on its own.
    """
    spark = docs.sparkSession
    counts = document_counts(docs)
    known = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
    known = known.where(usable) if usable is not None else known
    sample = (known.groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    # Bounded by the sample; only counts travel.
    rows = counts.join(F.broadcast(sample), "doc_id").select("doc_id", "quality", *COUNTS).collect()
    learned = np.array(sorted(tuple(r)[1:] for r in rows), dtype=np.int64).reshape(-1, 1 + len(COUNTS))
    found = fit_trees(statistics(learned[:, 1:]), learned[:, 0], np.array(list(STATISTICS.values()))) if len(rows) else None
    trees = spark.sparkContext.broadcast(found)

    @F.arrow_udf("double")
    def score(*columns: pa.Array) -> pa.Array:
        x = np.stack([c.to_numpy(zero_copy_only=False) for c in columns], axis=1)
        return pa.array(trees.value(statistics(x)) if trees.value is not None else np.ones(len(x)))

    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words"))
    return (counts.withColumn("base_failed", failed).withColumn("score", score(*COUNTS))
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= GOOD)))
