"""Toxicity scores from a lexicon, its misspellings and their context.

The lexicon is learned from labels: whole words, and stems of word families,
that toxic documents have far more often than chance allows.  A trie of the
lexicon is intersected with Levenshtein automata, one state per trie node and
number of edits spent; the sets of states that texts lead to are made once and
kept, so a word costs one lookup per letter until it can't match any more.

A match counts as abuse or as quotation by its context window: quotation marks
around it or words of reporting make it a quotation, addressing the reader
makes it worse.  A small network turns the document's sums into a probability.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkledger.llm.quality import fit_network
from sparkledger.session import materialize, ship_package

MAX_LABELLED = 20_000     # labelled documents that are learned, by a hash of their id
LEAST_USES = 3            # different words that come before a term in toxic documents
STEMS = (4, 8)            # letters of a stem
CONTEXT = 60              # characters on each side of a match
_CACHED_WORDS = 300_000

WORD = re.compile(r"[\w@$*]+")
#: Words that report what someone else said.
REPORTING = frozenset("said says wrote called calls quote quoted quotes term word words slur insult "
                      "dit écrit appelé mot sagte schrieb nannte wort dijo escribió llamó palabra".split())
#: Words that address the reader.
ADDRESS = frozenset("you your you're yourself tu toi vous votre du dich dein euch sie tú ti usted ustedes".split())
_QUOTES = (("“", "”"), ("«", "»"), ("„", "“"), ("‘", "’"))


class Matcher:
    """Finds lexicon terms in words, up to one edit from 5 letters on, two from 9.

    Stems match words that begin with them exactly."""

    def __init__(self, words: list[str], stems: list[str], harmless: frozenset[str] = frozenset()):
        self.harmless = harmless
        self.children: list[dict[str, int]] = [{}]
        self.whole, self.stem, self.edits = [-1], [False], [0]   # edits: allowed by a word below the node
        for term, is_stem in [*((w, False) for w in words), *((s, True) for s in stems)]:
            allowed = 0 if is_stem else (len(term) >= 5) + (len(term) >= 9)
            node = 0
            for letter in [None, *term]:
                if letter is not None:
                    if letter not in self.children[node]:
                        self.children[node][letter] = len(self.children)
                        self.children.append({})
                        self.whole.append(-1)
                        self.stem.append(False)
                        self.edits.append(0)
                    node = self.children[node][letter]
                self.edits[node] = max(self.edits[node], allowed)
            if is_stem:
                self.stem[node] = True
            else:
                self.whole[node] = allowed
        self.sets: dict[frozenset, int] = {}
        self.members: list[frozenset] = []
        self.steps: list[dict[str, int]] = []
        self.cost: list[int] = []       # edits of the best whole word that may end here, or -1
        self.sure: list[bool] = []      # a stem has been read
        self.start = self._state({(0, 0)})
        self.known: dict[str, int] = {}

    def _state(self, pairs: set[tuple[int, int]]) -> int:
        best: dict[int, int] = {}
        todo = list(pairs)
        while todo:   # a letter of the term may be missing from the word
            node, spent = todo.pop()
            if spent > self.edits[node] and not (spent == 0) or best.get(node, 99) <= spent:
                continue
            best[node] = spent
            todo += [(child, spent + 1) for child in self.children[node].values()]
        key = frozenset(best.items())
        if key not in self.sets:
            self.sets[key] = len(self.members)
            self.members.append(key)
            self.steps.append({})
            self.cost.append(min((e for n, e in key if self.whole[n] >= e), default=-1))
            self.sure.append(any(self.stem[n] and e == 0 for n, e in key))
        return self.sets[key]

    def _step(self, state: int, letter: str) -> int:
        after = set()
        for node, spent in self.members[state]:
            after.add((node, spent + 1))
            for char, child in self.children[node].items():
                after.add((child, spent + (char != letter)))
        self.steps[state][letter] = new = self._state(after)
        return new

    def match(self, word: str) -> int:
        """Edits between the word and the nearest term, -1 if there is none."""
        found = self.known.get(word)
        if found is None:
            if len(self.known) > _CACHED_WORDS:
                self.known.clear()
            found = self.known[word] = self._match(word.strip("@$*_"))
        return found

    def _match(self, word: str) -> int:
        state = self.start
        for letter in word:
            after = self.steps[state].get(letter)
            state = self._step(state, letter) if after is None else after
            if self.sure[state]:
                return 0
            if not self.members[state]:
                return -1
        cost = self.cost[state]
        return -1 if cost > 0 and word in self.harmless else cost


def _is_quoted(left: str, right: str) -> bool:
    if left.count('"') % 2 and '"' in right:
        return True
    return any(left.rfind(a) > left.rfind(b) and b in right for a, b in _QUOTES)


def text_features(text: str | None, matcher: Matcher) -> list[float]:
    """Abuse, quotations, misspelled matches and abuse per word of one text."""
    lower = (text or "").lower()
    words = WORD.findall(lower)
    hits = {w for w in set(words) if matcher.match(w) >= 0}
    abuse = quoted = misspelled = 0.0
    if hits:
        for found in WORD.finditer(lower):
            if found[0] not in hits:
                continue
            left, right = lower[max(0, found.start() - CONTEXT):found.start()], lower[found.end():found.end() + CONTEXT]
            near = {*WORD.findall(left)[-6:], *WORD.findall(right)[:6]}
            misspelled += matcher.match(found[0]) > 0
            if _is_quoted(left, right) or near & REPORTING and not near & ADDRESS:
                quoted += 1
            else:
                abuse += 1.5 if near & ADDRESS else 1.0
    return [np.log1p(abuse), np.log1p(quoted), np.log1p(misspelled), np.log1p(100 * abuse / max(len(words), 1))]


def learn_lexicon(rows: DataFrame) -> tuple[list[str], list[str], frozenset[str]]:
    """Words, stems, and harmless words that look like misspellings of them.

    ``rows`` has ``doc_id, text, toxic``.  Evidence is the number of different
    words that come before a term, so copies of a text add none.  A term is kept
    if its surplus in toxic documents is beyond chance for the number of candidates.  Stems are for
    families whose single words are too rare; a stem that only repeats one
    word is left out.
    """
    words = F.split(F.concat(F.lit(" "), F.lower("text")), r"[^\p{L}\p{M}\p{N}_]+")
    uses = F.transform(F.sequence(F.lit(1), F.size("words") - 1), lambda k: F.struct(
        F.get("words", k).alias("word"), F.get("words", k - 1).alias("before")))
    seen = (rows.select("toxic", words.alias("words")).where(F.size("words") > 1)
            .select("toxic", F.explode(uses).alias("use")).select("toxic", "use.*").where("word != ''")
            .groupBy("word", "before").agg(F.min("toxic").alias("toxic")))
    counts = materialize(seen.groupBy("word").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n")), "word-counts")
    n, bad = counts.agg(F.sum("n"), F.sum("bad")).first()
    if not bad or bad == n:
        return [], [], frozenset()
    surplus = F.col("bad") * F.log(F.col("bad") / F.col("n") * (n / bad))

    def telling(candidates: DataFrame) -> DataFrame:
        candidates = candidates.where(F.col("n") >= LEAST_USES)
        beyond_chance = surplus > np.log(candidates.count() + 1) + 3
        return (candidates.where((F.col("bad") >= LEAST_USES) & (F.col("bad") >= 0.9 * F.col("n")) & beyond_chance)
                .orderBy(F.desc(surplus), "term"))

    whole = [r.term for r in telling(counts.withColumnRenamed("word", "term")).select("term").collect()]
    prefixes = F.transform(F.sequence(F.lit(STEMS[0]), F.lit(STEMS[1])), lambda k: F.substring("word", F.lit(1), k))
    families = (counts.select(F.explode(F.array_distinct(prefixes)).alias("term"), "word", "bad", "n")
                .where(F.length("term") >= STEMS[0]).groupBy("term")
                .agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"), F.count("*").alias("words"), F.max("bad").alias("top")))
    stems: list[str] = []
    found = telling(families.where((F.col("words") >= 4) & (F.col("top") < 0.5 * F.col("bad"))))
    for term in sorted((r.term for r in found.select("term").collect()), key=len):
        if not any(term.startswith(s) for s in stems):
            stems.append(term)
    whole = [w for w in whole if not any(w.startswith(s) for s in stems)]
    shared = rows.sparkSession.sparkContext.broadcast((whole, stems))

    def resemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(*shared.value)
        for batch in batches:
            kept = [w for w in batch.column("word").to_pylist() if matcher.match(w) > 0]
            yield pa.RecordBatch.from_arrays([pa.array(kept, pa.string())], names=["word"])

    clean = counts.where("bad < 0.5 * n").select("word").mapInArrow(resemble, "word string")
    return whole, stems, frozenset(r.word for r in clean.collect())


def toxicity_scores(docs: DataFrame, labels: DataFrame, usable: Column | None = None,
                    max_labelled: int = MAX_LABELLED) -> DataFrame:
    """``docs`` with ``score``, the probability that a text is toxic.

    ``labels`` has ``doc_id, toxic`` (1 or 0); only labels for which ``usable``
    holds are learned, at most ``max_labelled`` of them.  Null and empty texts
    have no matches and get the score of a harmless text.  If the labels show
    no toxic document, all scores are 0.
    """
    spark = docs.sparkSession
    ship_package(spark)
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
    known = known.where(usable) if usable is not None else known
    sample = (known.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    rows = materialize(docs.select("doc_id", F.col("text").cast("string").alias("text"))
                       .join(F.broadcast(sample), "doc_id"), "labelled-texts")
    terms = learn_lexicon(rows)
    lexicon = spark.sparkContext.broadcast((uuid.uuid4().hex, terms))
    if not any(terms[:2]):
        return docs.withColumn("score", F.lit(0.0))

    @F.arrow_udf("array<double>")
    def describe(texts: pa.Array) -> pa.Array:
        matcher = _matcher(lexicon)
        return pa.array([text_features(t.as_py(), matcher) for t in texts], pa.list_(pa.float64()))

    learned = rows.select("doc_id", "toxic", describe("text").alias("x")).orderBy("doc_id", "toxic").collect()
    network = spark.sparkContext.broadcast(
        fit_network(np.array([r.x for r in learned]), np.array([r.toxic for r in learned], dtype=np.float64), hidden=8))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        matcher = _matcher(lexicon)
        x = np.array([text_features(t.as_py(), matcher) for t in texts]).reshape(-1, 4)
        return pa.array(network.value(x), pa.float64())

    return docs.withColumn("score", score(F.col("text").cast("string")))


_matchers: dict[str, Matcher] = {}


def _matcher(lexicon) -> Matcher:
    """This worker's matcher for a broadcast lexicon; its states and words serve all batches."""
    name, terms = lexicon.value
    if name not in _matchers:
        _matchers.clear()
        _matchers[name] = Matcher(*terms)
    return _matchers[name]
