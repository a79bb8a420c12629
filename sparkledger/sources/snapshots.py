"""Typed account snapshot rows from the raw rows of snapshot files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import (amount_is_valid, iso_date_is_valid, parse_amount,
                                 parse_iso_date)

LINE_KEY = ["file_path", "line_no"]


def checked_snapshot_rows(lines: DataFrame) -> DataFrame:
    """Every distinct snapshot line with its parsed values and validity flags.

    Rows delivered twice share ``(file_path, line_no)`` and are identical, so
    a ``distinct`` over the whole row keeps one copy; the shuffle hashes the
    full row, which spreads even the largest file over all tasks.
    """
    rows = lines.select("file_path", "line_no", "date", "amount", "account_name").distinct()
    return rows.select(
        "file_path", "line_no",
        F.col("date").alias("date_text"),
        F.col("amount").alias("amount_text"),
        "account_name",
        parse_iso_date("date").alias("date"),
        parse_amount("amount").alias("amount"),
        iso_date_is_valid("date").alias("date_ok"),
        amount_is_valid("amount").alias("amount_ok"),
    )


def typed_snapshot_rows(lines: DataFrame) -> DataFrame:
    """Rows whose date (``YYYY-MM-DD``) and amount are absent or readable.

    ``file_path, line_no, date, amount decimal(18,2), account_name``.
    """
    checked = checked_snapshot_rows(lines)
    return (checked.where(F.col("date_ok") & F.col("amount_ok"))
            .select("file_path", "line_no", "date", "amount", "account_name"))


def snapshot_rejects(lines: DataFrame) -> DataFrame:
    """Quarantine: rows whose date or amount text is present but unreadable.

    ``reason`` is ``date`` when the date fails, else ``amount``.
    """
    checked = checked_snapshot_rows(lines)
    return (checked.where(~(F.col("date_ok") & F.col("amount_ok")))
            .select("file_path", "line_no",
                    F.col("date_text").alias("date"),
                    F.col("amount_text").alias("amount"),
                    F.when(~F.col("date_ok"), F.lit("date")).otherwise(F.lit("amount"))
                    .alias("reason")))
