"""Counts against plain Python, trees that stay monotonic, and verdicts learned from labels."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from sparkledger.llm import quality_rules as rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    words = WORD.findall(text or "")
    seen, again, lines = set(), 0, 0
    for line in (text or "").split("\n"):
        if WORD.search(line):
            again, lines = again + (line in seen), lines + 1
            seen.add(line)
    runs = list(zip(words, words[1:], words[2:]))
    often = Counter(runs)
    covered = {k + j for k, run in enumerate(runs) if often[run] > 1 for j in range(3)}
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), again, len(covered), lines, len(set(words))]


def texts():
    dice = random.Random(8)
    found = ["".join(dice.choices(["a", "b", "é", "日本", "😀", " ", " ", "\n", "\r", "\t", "#", "<|", " ", " "], k=n))
             for n in (3, 30, 300, 300, 3000)]
    line = "a line that is longer than eight bytes"
    return found + [None, "", " \n\n ", "one", "a a a", "a a a a", f"{line}\n{line} \n{line}\n {line}", "x" * 9 + "\n" + "x" * 8,
                    "long " * 50_000, "y" * 300_000]


def test_counts_match_plain_version():
    found = rules.count_texts(pa.array(texts()))
    assert found[:, :7].tolist() == [plain_counts(text) for text in texts()]
    assert rules.count_texts(pa.array([], pa.string())).shape == (0, len(rules.COUNTS))


def test_flat_trees_score_like_single_steps():
    dice = np.random.default_rng(2)
    x = dice.random((400, 2))
    trees = rules.fit_trees(x, (x[:, 0] > x[:, 1]).astype(float), np.zeros(2, dtype=int), trees=5, depth=3)
    for row, score in zip(x[:50], trees(x[:50])):
        total = trees.base
        for node in trees.roots:
            while trees.left[node] != node:
                node = trees.left[node] if row[trees.feature[node]] <= trees.bar[node] else trees.right[node]
            total += trees.value[node]
        assert abs(score - 1 / (1 + np.exp(-total))) < 1e-12


def test_verdicts_learned_from_labels(spark):
    dice = random.Random(6)
    words = ["".join(dice.choices("abcdefgh", k=dice.randint(2, 8))) for _ in range(400)]
    good = [" ".join(dice.choices(words, k=120)) + "." for _ in range(150)]
    bad = [" ".join(f"{w}#$" for w in dice.choices(words, k=120)) for _ in range(150)]   # made-up junk
    rows = [(i, t, "x", 0.0) for i, t in enumerate(good + bad + texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string, score double").repartition(4)
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, quality int")
    found = {r.doc_id: r for r in rules.apply_quality_rules(docs, labels, labels["doc_id"] % 3 > 0).collect()}
    held_out = [i for i in range(300) if i % 3 == 0]
    assert sum(found[i].kept == (i < 150) for i in held_out) >= 0.97 * len(held_out)
    for i, text, *_ in rows[300:]:
        n, repeated = found[i].n_words, found[i].n_repeat_words
        assert found[i].base_failed == (n < 50 or 100 * repeated > 50 * n)
        assert not (found[i].base_failed and found[i].kept)
    plain = rules.apply_quality_rules(docs, labels.limit(0))
    assert plain.where("kept != (not base_failed)").count() == 0
    assert rules.apply_quality_rules(docs.limit(0), labels).count() == 0
