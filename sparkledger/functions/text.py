"""Description normalization for overlap matching.

A description becomes: lower-cased text -> runs of word characters ->
tokens that are not English stop words -> Porter stems -> one string joined
by single spaces.  Tokenizing and stop-word removal are JVM expressions; only
stemming runs in Python, as an Arrow-batched UDF with a per-worker cache, so
each distinct token is stemmed once per worker.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ._cols import as_col

# Word characters: letters and digits of any script, and the underscore.
TOKEN_PATTERN = r"[\p{L}\p{N}_]+"

# The English stop-word list shipped with the common Python text tools
# (179 words, in the order that list gives them).
STOP_WORDS = (
    "i me my myself we our ours ourselves you you're you've you'll you'd your yours "
    "yourself yourselves he him his himself she she's her hers herself it it's its "
    "itself they them their theirs themselves what which who whom this that that'll "
    "these those am is are was were be been being have has had having do does did "
    "doing a an the and but if or because as until while of at by for with about "
    "against between into through during before after above below to from up down in "
    "out on off over under again further then once here there when where why how all "
    "any both each few more most other some such no nor not only own same so than too "
    "very s t can will just don don't should should've now d ll m o re ve y ain aren "
    "aren't couldn couldn't didn didn't doesn doesn't hadn hadn't hasn hasn't haven "
    "haven't isn isn't ma mightn mightn't mustn mustn't needn needn't shan shan't "
    "shouldn shouldn't wasn wasn't weren weren't won won't wouldn wouldn't"
).split()

_CACHE_LIMIT = 500_000


def tokenize(c) -> Column:
    """Lower-case the text and extract its word-character runs, in order."""
    return F.regexp_extract_all(F.lower(as_col(c)), F.lit(TOKEN_PATTERN), 0)


def remove_stop_words(tokens, words=STOP_WORDS) -> Column:
    """Drop stop words; order and repeats of the other tokens are kept."""
    stop = F.array(*[F.lit(w) for w in words])
    return F.filter(as_col(tokens), lambda t: ~F.array_contains(stop, t))


def _stem_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    from sparkledger.functions.porter import stem

    cache: dict[str, str] = {}

    def stem_one(token: str) -> str:
        out = cache.get(token)
        if out is None:
            out = stem(token)
            if len(cache) < _CACHE_LIMIT:
                cache[token] = out
        return out

    for batch in batches:
        yield batch.map(lambda toks: None if toks is None else [stem_one(t) for t in toks])


stem_tokens = F.pandas_udf(_stem_batches, T.ArrayType(T.StringType()))
stem_tokens.__doc__ = "Porter-stem every token of an array column (Arrow-batched)."


def _stem_text_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    from sparkledger.functions.porter import stem

    words: dict[str, str] = {}
    texts: dict[str, str] = {}

    def stem_word(token: str) -> str:
        out = words.get(token)
        if out is None:
            out = stem(token)
            if len(words) < _CACHE_LIMIT:
                words[token] = out
        return out

    def stem_line(line):
        if line is None:
            return None
        out = texts.get(line)
        if out is None:
            out = " ".join(stem_word(t) for t in line.split(" ") if t)
            if len(texts) < _CACHE_LIMIT:
                texts[line] = out
        return out

    for batch in batches:
        yield batch.map(stem_line, na_action="ignore")


stem_text = F.pandas_udf(_stem_text_batches, T.StringType())
stem_text.__doc__ = ("Porter-stem every space-separated token of a string column "
                     "(Arrow-batched; strings travel faster than arrays).")


def _ship() -> None:
    """Executors import the stemmer from this package; make sure they have it."""
    from ..session import ship_package
    spark = SparkSession.getActiveSession()
    if spark is not None:
        ship_package(spark)


def normalize_description(c) -> Column:
    """Normalized description: stems of the kept tokens, joined by spaces.

    NULL stays NULL; a text without any kept token gives ``''``.  Tokens
    never contain spaces, so the kept tokens travel to Python as one string.
    """
    _ship()
    return stem_text(F.array_join(remove_stop_words(tokenize(c)), " "))


def normalization_steps(c) -> dict[str, Column]:
    """Every intermediate of the normalization, for inspection."""
    _ship()
    tokens = tokenize(c)
    kept = remove_stop_words(tokens)
    stems = stem_tokens(kept)
    return {"tokens": tokens, "kept": kept, "stems": stems,
            "normalized": F.array_join(stems, " ")}
