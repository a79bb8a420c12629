"""Profiles: date range and column statistics, exact and approximate.

Exact quartiles use the nearest-rank position ``round((n-1)*q)`` (halves up)
of the ascending non-null values.  They are computed from a histogram of
``(group, value) -> count``, built with partial aggregation.  Its values are
first counted by range; only the ranges that hold a quartile are then ranked,
each on its own, so a group holding a third of all rows isn't ranked in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def _position(n: Column, q: float) -> Column:
    return F.floor((n - F.lit(1)) * F.lit(q) + F.lit(0.5)).cast("long")


def _value_range(value: Column) -> Column:
    """A range number that never falls as the value grows: steps of 3%, so at most a few thousand exist."""
    size = F.floor(F.log1p(F.abs(value.cast("double"))) * 32)
    return F.when(value < 0, -size - 1).otherwise(size)


def exact_quartiles(df: DataFrame, group: str, value: str) -> DataFrame:
    """``group, q25, q50, q75`` of the non-null values of each group."""
    hist = (df.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
            .withColumn("_range", _value_range(F.col(value))))
    whole = Window.partitionBy(group)
    ranges = (hist.groupBy(group, "_range").agg(F.sum("_c").alias("_in"))
              .withColumn("_n", F.sum("_in").over(whole))
              .withColumn("_before", F.sum("_in").over(whole.orderBy("_range")) - F.col("_in")))
    places = {name: _position(F.col("_n"), q) for name, q in QUARTILES.items()}
    holds = reduce(Column.__or__, [(F.col("_before") <= at) & (at < F.col("_before") + F.col("_in")) for at in places.values()])
    inside = Window.partitionBy(group, "_range").orderBy(value)
    ranked = (hist.join(ranges.where(holds).drop("_in"), [group, "_range"])
              .withColumn("_hi", F.col("_before") + F.sum("_c").over(inside)).withColumn("_lo", F.col("_hi") - F.col("_c")))
    return ranked.groupBy(group).agg(*(
        F.max(F.when((F.col("_lo") <= at) & (at < F.col("_hi")), F.col(value))).cast("double").alias(name)
        for name, at in places.items()))


def profile(df: DataFrame, group: str, amount: str = "amount", date: str = "date",
            description: str = "description", with_text_range: bool = False) -> DataFrame:
    """Per group: date range, amount statistics and description counts."""
    aggs = [
        F.date_format(F.min(date), "yyyy-MM-dd").alias("date_min"),
        F.date_format(F.max(date), "yyyy-MM-dd").alias("date_max"),
        F.count(amount).alias("n"),
        (F.count(F.lit(1)) - F.count(amount)).alias("n_null"),
        F.try_divide(F.sum(amount).cast("double"), F.count(amount)).alias("mean"),
        F.stddev_samp(F.col(amount).cast("double")).alias("sd"),
        F.min(amount).cast("double").alias("min"),
        F.max(amount).cast("double").alias("max"),
        F.count(description).alias("n_desc"),
        (F.count(F.lit(1)) - F.count(description)).alias("n_desc_null"),
    ]
    if with_text_range:
        aggs += [F.min(description).alias("desc_min"), F.max(description).alias("desc_max")]
    stats = df.groupBy(group).agg(*aggs)
    quarts = exact_quartiles(df, group, amount)
    out = stats.join(quarts, group, "left")
    cols = [group, "date_min", "date_max", "n", "n_null", "mean", "sd", "min", "q25", "q50",
            "q75", "max", "n_desc", "n_desc_null"]
    if with_text_range:
        cols += ["desc_min", "desc_max"]
    return out.select(*cols)


def approx_quartiles(df: DataFrame, group: str, value: str,
                     accuracy: int = 10_000) -> DataFrame:
    """``group, q25, q50, q75`` from a mergeable quantile sketch per group
    (rank error at most ``n / accuracy``)."""
    vals = df.where(F.col(value).isNotNull())
    qs = F.percentile_approx(F.col(value).cast("double"), list(QUARTILES.values()), accuracy)
    out = vals.groupBy(group).agg(qs.alias("_q"))
    return out.select(group, *[F.col("_q")[i].alias(name) for i, name in enumerate(QUARTILES)])


def approx_distinct(df: DataFrame, group: str, cols: list[str], rsd: float = 0.02) -> DataFrame:
    """``group, n_rows, n_distinct_est``: HyperLogLog++ estimate of distinct
    rows over ``cols`` (NULLs equal), never above the exact row count.

    The sketch has a fixed size per group (4096 registers at the default
    ``rsd``), so many small groups stay cheap; 95% of estimates fall within
    about 4% of the exact count."""
    est = F.approx_count_distinct(F.struct(*[F.col(c) for c in cols]), rsd)
    out = df.groupBy(group).agg(F.count(F.lit(1)).alias("n_rows"), est.alias("_est"))
    return out.select(group, "n_rows", F.least("_est", "n_rows").cast("long").alias("n_distinct_est"))
