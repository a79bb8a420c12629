"""What ledgers spent and received per merchant.

Banks write one merchant in many ways: in other cases, with store numbers and
towns behind the name.  A merchant is therefore the normalized description up
to its first word with a digit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import normalize_description

MONEY = "decimal(28,2)"


def merchant_name(normalized: Column) -> Column:
    """The words before the first one with a digit; all words if there are none before it."""
    name = F.regexp_replace(normalized, r"(^| )[^ ]*[0-9].*$", "")
    return F.when(name == "", normalized).otherwise(name)


def merchant_spending(entries: DataFrame) -> DataFrame:
    """``ledger_name, month, merchant, spent, received, n, example`` of ledger rows.

    Rows without a date, amount or description are left out.  Rows are summed
    per description first, so that each is normalized once a month and ledger.
    """
    amount = F.col("amount").cast(MONEY)
    known = entries.where("date is not null and amount is not null and description is not null")
    texts = known.groupBy("ledger_name", F.trunc("date", "month").alias("month"), "description").agg(
        F.sum(F.greatest(-amount, F.lit(0))).alias("spent"), F.sum(F.greatest(amount, F.lit(0))).alias("received"),
        F.count("*").alias("n"))
    merchants = texts.withColumn("merchant", merchant_name(normalize_description(F.col("description"))))
    return merchants.groupBy("ledger_name", "month", "merchant").agg(
        F.sum("spent").cast(MONEY).alias("spent"), F.sum("received").cast(MONEY).alias("received"),
        F.sum("n").alias("n"), F.min("description").alias("example"))
