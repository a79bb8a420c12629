"""Mixing sources to target weights.

Every document gets a random key, a hash of its id and text.  In each source
the documents are taken in the order of their keys until the source's budget
of words is used up; a budget above the source's size repeats whole epochs
first.  The running word count is a distributed prefix sum: a source of ``n``
documents is cut into about ``sqrt(n)`` ranges of keys, so neither the ranges
nor their number pile up in one task when one source holds most rows.

The outcome is a plan with one row per source, which holds the last key taken.
Applying it to documents is a join with that small table and moves no texts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkledger.session import materialize

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs without white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mixing_key(*columns: Column) -> Column:
    """The random, repeatable place of a document in its source's order."""
    return F.xxhash64(*columns)


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, most_epochs: float) -> DataFrame:
    """Add ``target`` to rows of ``source, source_size, source_rows``.

    Sources in code-point order, null last, get the weights in turn.  All
    targets together are ``share`` of all sizes.  They follow the weights,
    except that none exceeds ``most_epochs`` times its source's size; what it
    can't use goes to the others by weight.  In ascending order of size per
    weight the full sources come first, so each row shows what level of words
    per weight the rows from it on could share; the highest level among the
    sources that are not full is the one that uses the whole budget.
    """
    every = Window.partitionBy()   # one row per source
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    fill = Window.orderBy("_limit_per_weight", "source")
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    onward = fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    limit = F.col("source_size") * F.lit(float(most_epochs))
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    weighed = (sources
               .withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn))
               .withColumn("_limit_per_weight", limit / F.col("weight"))
               .withColumn("_budget", F.sum("source_size").over(every) * F.lit(float(share)))
               .withColumn("_level", (F.col("_budget") - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
                           / F.sum("weight").over(onward)))
    is_open = F.col("_limit_per_weight") > F.col("_level")
    level = F.max(F.when(is_open, F.col("_level"))).over(every)
    return (weighed.withColumn("target", F.least(limit, F.coalesce(level * F.col("weight"), limit)))
            .select("source", "source_size", "source_rows", "weight", "target"))


def mixing_plan(sized: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                most_epochs: float = 2.0) -> DataFrame:
    """One row per source: ``source, source_size, target, epochs, last_key, tied_key, tied_rows``.

    ``sized`` holds ``source, size, mixing_key`` of each document.  A document
    is taken ``epochs`` times, and once more if its key is at most
    ``last_key`` (null: none).  The document at the cut is taken if that comes
    nearer to the target than leaving it.  If the cut falls among rows with one
    key, ``tied_rows`` of those with ``tied_key`` are taken once more.
    """
    stats = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
    targets = materialize(source_targets(stats, weights, share, most_epochs)
                          .withColumn("epochs", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
                          .withColumn("_rest", F.col("target") - F.col("epochs") * F.col("source_size"))
                          .withColumn("_ranges", F.ceil(F.sqrt("source_rows"))), "mixing-targets")
    place = F.col("mixing_key") / F.lit(2.0 ** 64) + F.lit(0.5)   # 0 to 1
    keyed = (_with_source(sized.select("source", "size", "mixing_key"),
                          targets.select("source", "_rest", "_ranges"))
             .withColumn("_range", F.floor(place * F.col("_ranges"))))
    sums = keyed.groupBy("source", "_range").agg(F.sum("size").alias("_size"))
    starts = sums.select("source", "_range", (F.sum("_size").over(Window.partitionBy("source").orderBy("_range"))
                                              - F.col("_size")).alias("_start"))
    # Only the range that holds the cut needs the order of its documents.
    ends = Window.partitionBy("source", "_range").orderBy("mixing_key")
    smaller = ends.rangeBetween(Window.unboundedPreceding, -1)   # than the row's key
    placed = (keyed.withColumn("_within", F.sum("size").over(ends) - F.col("size") / 2)
              .withColumn("_before", F.coalesce(F.sum("size").over(smaller), F.lit(0)))
              .join(starts.withColumnsRenamed({"source": "_source", "_range": "_at"}),
                    F.col("source").eqNullSafe(F.col("_source")) & (F.col("_range") == F.col("_at"))))
    fits = F.col("_start") + F.col("_within") <= F.col("_rest")
    nearest = F.floor((F.col("_rest") - F.col("_start") - F.col("_before")) / F.col("size") + F.lit(0.5))
    cuts = placed.groupBy("source").agg(
        F.max(F.when(fits, F.col("mixing_key"))).alias("last_key"),
        F.min(F.when(~fits, F.struct("mixing_key", F.when(F.col("size") > 0, nearest).alias("rows")))).alias("_next"))
    plan = targets.join(cuts.withColumnRenamed("source", "_source"),
                        F.col("source").eqNullSafe(F.col("_source")), "left")
    return materialize(plan.select("source", "source_size", "target", "epochs", "last_key",
                                   F.col("_next.mixing_key").alias("tied_key"),
                                   F.greatest("_next.rows", F.lit(0)).alias("tied_rows")), "mixing-plan")


def _with_source(rows: DataFrame, per_source: DataFrame) -> DataFrame:
    """Join on the source, nulls alike.  Spark broadcasts the written table of
    sources if its files are small, else it splits the partitions of large sources."""
    other = per_source.withColumnRenamed("source", "_source")
    return rows.join(other, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def apply_plan(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``source_size, target, copies``; ``copies`` says how often the mix takes the row.

    Documents without words are never taken.  Of equal rows at a source's cut
    as many are taken once more as its target needs.
    """
    again = F.coalesce(F.col("mixing_key") <= F.col("last_key"), F.lit(False)).cast("int")
    planned = (_with_source(sized, plan)
               .withColumn("copies", F.when(F.col("size") > 0, F.col("epochs") + again).otherwise(F.lit(0)).cast("int")))
    columns = [*sized.columns, "source_size", "target", "copies"]
    if plan.where("tied_rows > 0").isEmpty():
        return planned.select(columns)
    is_tied = F.coalesce((F.col("tied_rows") > 0) & (F.col("mixing_key") == F.col("tied_key")), F.lit(False))
    # Equal rows travel as one with their number, so even a very common one is no large group.
    tied = planned.where(is_tied).groupBy(*columns, "tied_rows").agg(F.count("*").alias("_n"))
    order = Window.partitionBy("source").orderBy(F.xxhash64(F.struct(*sized.columns).cast("string")))
    before = F.coalesce(F.sum("_n").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    more = F.greatest(F.least("_n", F.col("tied_rows") - before), F.lit(0))
    parts = F.array(F.struct(F.col("_more").alias("n"), (F.col("copies") + 1).alias("copies")),
                    F.struct((F.col("_n") - F.col("_more")).alias("n"), F.col("copies")))
    split = (tied.withColumn("_more", more).withColumn("_part", F.explode(parts)).where("_part.n > 0")
             .withColumn("copies", F.col("_part.copies")).select(*columns, F.explode(F.sequence(F.lit(1).cast("long"), "_part.n"))))
    return planned.where(~is_tied).select(columns).unionByName(split.select(columns))


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as the plan takes it."""
    sized = docs.select("source", word_count(F.col("text")).alias("size"),
                        mixing_key(F.col("doc_id"), F.col("text")).alias("mixing_key"),
                        F.struct("*").alias("document"))
    plan = mixing_plan(materialize(sized.drop("document"), "sizes"), **options)
    return (apply_plan(sized, plan).where("copies > 0")
            .select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*"))
