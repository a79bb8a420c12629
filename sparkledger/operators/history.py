"""Balances over time: monthly subtotals, changed account types, reconciliation with ledgers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .accounts import manifest_paths

MONEY = "decimal(28,2)"


def monthly_subtotals(manifest: DataFrame, files: DataFrame, typed: DataFrame, categories: DataFrame) -> DataFrame:
    """``month_end, account_type, amount, n_rows``: the report's subtotals at the end of each month.

    A file's newest balance of a month holds until the file's next month with
    rows.  So it is added in the one and taken off in the other, and running
    sums per type give every month without a row per file and month.
    """
    listed = (manifest_paths(manifest).where("path is not null").select(F.col("path").alias("file_path"), "line_no")
              .join(files.select("file_path"), "file_path", "left_semi"))
    dated = (typed.where("date is not null").join(listed.select("file_path"), "file_path", "left_semi")
             .withColumn("month", F.trunc("date", "month")))
    newest = (dated.groupBy("file_path", "month").agg(F.max_by(F.struct("amount", "account_name"), F.struct("date", "line_no"))
                                                      .alias("_row"))
              .select("file_path", "month", "_row.*")
              .withColumn("until", F.lead("month").over(Window.partitionBy("file_path").orderBy("month"))))
    typed_rows = (newest.join(listed, "file_path")
                  .join(categories.select("account_name", "account_type"), "account_name", "left"))
    amount = F.coalesce(F.col("amount").cast(MONEY), F.lit(0).cast(MONEY))
    steps = F.array(F.struct("month", amount.alias("amount"), F.lit(1).alias("n")),
                    F.struct(F.col("until").alias("month"), (-amount).alias("amount"), F.lit(-1).alias("n")))
    changes = (typed_rows.select("account_type", F.explode(steps).alias("step")).select("account_type", "step.*")
               .where("month is not null").groupBy("account_type", "month")
               .agg(F.sum("amount").alias("amount"), F.sum("n").alias("n")))
    by_month = Window.partitionBy("account_type").orderBy("month")
    levels = changes.select("account_type", "month", F.lead("month").over(by_month).alias("until"),
                            F.sum("amount").over(by_month).cast(MONEY).alias("amount"), F.sum("n").over(by_month).alias("n_rows"))
    months = dated.select("month").distinct()
    last = months.agg(F.max("month")).first()[0]
    until = F.coalesce(F.add_months("until", -1), F.lit(last).cast("date"))
    held = levels.where("n_rows > 0").select(
        "account_type", "amount", "n_rows", F.explode(F.sequence("month", until, F.expr("interval 1 month"))).alias("month"))
    return (held.join(F.broadcast(months), "month", "left_semi")    # one row a calendar month
            .select(F.last_day("month").alias("month_end"), "account_type", "amount", "n_rows"))


def category_drift(report_lines: DataFrame, categories: DataFrame) -> DataFrame:
    """Types that an account has only in earlier reports or only in the categories.

    An account without categories has the null type there.  ``respelled``: the
    other side has the type in another case or with other spaces around it.
    """
    reported = (report_lines.where("account_name is not null").groupBy("account_name", "account_type")
                .agg(F.count_distinct("report_path").alias("n_reports"), F.max("written_at").alias("last_written")))
    names = reported.select("account_name").distinct()
    current = names.join(categories.select("account_name", "account_type").distinct(), "account_name", "left")
    both = (reported.withColumn("side", F.lit("report"))
            .unionByName(current.withColumn("side", F.lit("categories")), allowMissingColumns=True))
    sides = (both.groupBy("account_name", "account_type")
             .agg(F.collect_set("side").alias("sides"), F.max("n_reports").alias("n_reports"),
                  F.max("last_written").alias("last_written")))
    alike = Window.partitionBy("account_name", F.lower(F.trim("account_type")))
    around = sides.withColumn("n_sides", F.size(F.array_distinct(F.flatten(F.collect_set("sides").over(alike)))))
    return around.where(F.size("sides") == 1).select(
        "account_name", "account_type", F.element_at("sides", 1).alias("side"),
        (F.col("account_type").isNotNull() & (F.col("n_sides") == 2)).alias("respelled"),
        F.coalesce("n_reports", F.lit(0)).cast("long").alias("n_reports"), "last_written")


def _account_days(typed: DataFrame, ledgers: DataFrame) -> DataFrame:
    """``file_path, date, balance, moved, total`` of each day with a balance or ledger entries.

    A snapshot file belongs to the ledger of its name without ``.csv``; files
    without one are left out.  ``ledgers`` has ``ledger_name, date, amount``.
    Both sides are reduced to one row a day first.  ``moved`` is the sum of the
    day's entries and ``total`` that of all entries up to then.
    """
    held = (typed.where("date is not null and amount is not null").groupBy("file_path", "date")
                .agg(F.max_by("amount", "line_no").cast(MONEY).alias("balance"))
                .withColumn("ledger_name", F.regexp_replace("file_path", r"\.csv\z", "")))
    names = ledgers.select("ledger_name").distinct()
    held = held.join(names, "ledger_name", "left_semi")
    owners = held.select("ledger_name", "file_path").distinct()
    daily = (ledgers.where("date is not null").groupBy("ledger_name", "date").agg(F.sum("amount").cast(MONEY).alias("moved"))
             .join(owners, "ledger_name").select("file_path", "date", "moved"))
    days = held.select("file_path", "date", "balance").join(daily, ["file_path", "date"], "full")
    by_day = Window.partitionBy("file_path").orderBy("date")
    return days.withColumn("total", F.coalesce(F.sum("moved").over(by_day), F.lit(0)).cast(MONEY))


def reconcile(typed: DataFrame, ledgers: DataFrame) -> DataFrame:
    """Changes of each account's balance beside the sum of its ledger's entries in between."""
    by_day = Window.partitionBy("file_path").orderBy("date")
    summed = _account_days(typed, ledgers).where("balance is not null")
    periods = summed.select(
        "file_path", F.lag("date").over(by_day).alias("date_from"), F.col("date").alias("date_to"),
        (F.col("balance") - F.lag("balance").over(by_day)).cast(MONEY).alias("balance_change"),
        (F.col("total") - F.lag("total").over(by_day)).cast(MONEY).alias("ledger_sum"))
    return periods.where("date_from is not null").withColumn(
        "difference", (F.col("balance_change") - F.col("ledger_sum")).cast(MONEY))


def end_of_day(typed: DataFrame, ledgers: DataFrame) -> DataFrame:
    """``file_path, date, day_change, snapshot_date, balance`` of each day with ledger entries.

    The balance comes from the account's last snapshot up to that day, or its
    first one if all are later, and the entries in between.
    """
    by_day = Window.partitionBy("file_path").orderBy("date")
    known = F.when(F.col("balance").isNotNull(), F.struct("date", "balance", "total"))
    snapshot = F.coalesce(F.last(known, ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, 0)),
                          F.first(known, ignorenulls=True).over(by_day.rowsBetween(0, Window.unboundedFollowing)))
    days = _account_days(typed, ledgers).withColumn("at", snapshot).where("moved is not null")
    return days.select("file_path", "date", F.col("moved").alias("day_change"), F.col("at.date").alias("snapshot_date"),
                       (F.col("at.balance") + F.col("total") - F.col("at.total")).cast(MONEY).alias("balance"))
