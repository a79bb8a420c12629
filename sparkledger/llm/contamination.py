"""Finding benchmark passages in documents, with DataFrame functions only.

An item's words are cut into windows: each run of ``window`` consecutive words,
or all its words if it has fewer.  A document contains a window if the same
words follow each other in it.

The search is a set join with prefix filtering.  Windows and documents are
seen as sets of shingles (runs of up to five words).  A window lies in a
document only if all its shingles do, so one of them suffices to find the
candidates, and the join uses the one that is rarest in the documents.  Each
match fixes where the window would begin.  Only then are the words there taken
from the document and compared with the windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkledger.operators.sizing import broadcast_if_small
from sparkledger.session import materialize

WINDOW = 10
SHINGLE = 5
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"        # after lower-casing
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"    # before it
#: Most benchmark shingles that are broadcast; at under 100 bytes each they
#: take at most 50 MB.  More are joined by a shuffle.
MAX_BROADCAST_SHINGLES = 500_000
#: Most row hashes that are broadcast: 16 MB, or about 64 MB as a hash table.
MAX_BROADCAST_ROWS = 2_000_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_words(text: Column) -> Column:
    """Words of ASCII letters, digits and all non-ASCII characters, A-Z in lower case."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), SEPARATORS), "")


def count_words(text: Column) -> Column:
    """The number of those words, without making them."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def benchmark_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``item_id, window``: the different windows of each item."""
    words = items.select("item_id", split_words(F.col("text")).alias("_words")).where(F.size("_words") > 0)
    starts = F.sequence(F.lit(0), F.greatest(F.size("_words") - window, F.lit(0)))
    return (words.select("item_id", "_words", F.explode(starts).alias("_start"))
            .select("item_id", F.slice("_words", F.col("_start") + 1, F.lit(window)).alias("window")).distinct())


def _shingle(words: Column, start: Column, size: int) -> Column:
    """A hash of the ``size`` words from position ``start`` (from 0) on."""
    return F.xxhash64(F.lit(size), *(F.get(words, start + k) for k in range(size)))


def _window_shingles(windows: DataFrame, sizes: list[int]) -> DataFrame:
    """``window, offset, shingle`` for each shingle of a window, of the largest size that fits it."""
    size, offset = F.least(F.size("window"), F.lit(SHINGLE)), F.col("offset")
    return (windows.select("window").distinct()
            .select("window", F.explode(F.sequence(F.lit(0), F.size("window") - size)).alias("offset"))
            .select("window", "offset", F.coalesce(
                *(F.when(size == n, _shingle(F.col("window"), offset, n)) for n in sizes)).alias("shingle")))


def _document_shingles(docs: DataFrame, sizes: list[int]) -> DataFrame:
    """``docs`` without ``text``, and a row for each position ``at`` and ``shingle`` there.

    The rows hold no words, so that a shuffle of them grows with the text only.
    """
    keys = [c for c in docs.columns if c != "text"]
    rows = docs.select(*keys, split_words(F.col("text")).alias("_words"))
    rows = rows.select(*keys, "_words", F.posexplode("_words").alias("at", "_word"))
    fitting = (F.when(F.col("at") + n <= F.size("_words"), _shingle(F.col("_words"), F.col("at"), n)) for n in sizes)
    return rows.select(*keys, "at", F.explode(F.array(*fitting)).alias("shingle")).where("shingle is not null")


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every occurrence of an item's window: the columns of ``docs`` except
    ``text``, and ``item_id, start, length`` in words.

    ``docs`` has ``text`` and columns that identify a row.  Null and empty
    texts, of documents and items, hold no windows.
    """
    windows = materialize(benchmark_windows(items, window), "windows")
    sizes = sorted(r[0] for r in windows.select(F.least(F.size("window"), F.lit(SHINGLE))).distinct().collect())
    if not sizes:
        sizes = [SHINGLE]
    shingles = materialize(_window_shingles(windows, sizes), "window-shingles")
    wanted = shingles.select("shingle").distinct()
    seen = _document_shingles(docs.select("text"), sizes)
    if wanted.count() <= MAX_BROADCAST_SHINGLES:
        seen = seen.join(F.broadcast(wanted), "shingle")
    counts = seen.groupBy("shingle").agg(F.count("*").alias("n"))
    # A window with a shingle that no document has occurs nowhere.
    rarest = (shingles.join(counts, "shingle", "left").groupBy("window")
              .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "shingle")).alias("_rarest"))
              .where("_rarest.n > 0")
              .select("_rarest.shingle", "_rarest.offset", F.size("window").alias("length")).distinct())
    prefixes = broadcast_if_small(materialize(rarest, "prefixes"), MAX_BROADCAST_SHINGLES)
    # Documents are named by a hash here; should two share it, the words still decide.
    keys = [c for c in docs.columns if c != "text"]
    named = docs.withColumn("_row", F.xxhash64(*keys))
    places = materialize(_document_shingles(named.select("_row", "text"), sizes).join(prefixes, "shingle")
                         .where("at >= offset").groupBy("_row")
                         .agg(F.collect_set(F.struct((F.col("at") - F.col("offset")).alias("start"), "length"))
                              .alias("_places")), "places")
    # Only documents with places move on; the ids that say so take 8 bytes each.
    held = named.join(broadcast_if_small(places.select("_row"), MAX_BROADCAST_ROWS), "_row", "left_semi")
    found = (held.join(places, "_row").select(*keys, split_words(F.col("text")).alias("_words"), "_places")
             .select(*keys, "_words", F.explode("_places").alias("_place"))
             .select(*keys, "_place.*", F.slice("_words", F.col("_place.start") + 1, F.col("_place.length")).alias("window")))
    return found.join(windows, "window").select(*keys, "item_id", "start", "length")


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, text_hash, n_words, n_hit, item_ids`` for each row of ``docs``.

    ``n_hit`` counts the words inside any occurrence of a window and
    ``item_ids`` lists the items found, sorted as strings.  Rows alike in id
    and text get the same result; extra columns are ignored.
    """
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    passages = find_passages(rows, items.select("item_id", "text"), window)
    hits = (passages.select("doc_id", "text_hash", F.col("item_id").cast("string").alias("_item"),
                            F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("_at"))
            .groupBy("doc_id", "text_hash")
            .agg(F.count_distinct("_at").alias("n_hit"), F.sort_array(F.collect_set("_item")).alias("item_ids"))
            .withColumnsRenamed({"doc_id": "_doc", "text_hash": "_hash"}))
    hits = materialize(hits, "hits")
    none = F.array().cast("array<string>")
    return (rows.select("doc_id", "text_hash", count_words(F.col("text")).alias("n_words"))
            .join(hits, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("text_hash") == F.col("_hash")), "left")
            .select("doc_id", "text_hash", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("item_ids", none).alias("item_ids")))


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without the documents that hold a window of an item."""
    found = find_passages(docs.select("doc_id", "text", F.xxhash64("text").alias("_hash")),
                          items.select("item_id", "text"), window)
    leaked = materialize(found.select(F.col("doc_id").alias("_doc"), "_hash").distinct(), "leaked")
    same_text = F.xxhash64(docs["text"]) == leaked["_hash"]
    return docs.join(leaked, docs["doc_id"].eqNullSafe(leaked["_doc"]) & same_text, "left_anti")
