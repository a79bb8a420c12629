"""Writers for reports and canonical CSV exports.

They never replace what a path holds; a path that exists is an error.
Published ledgers are in ``ledger_store.py``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.formatting import format_plain_amount
from ..sources.files import MAPPING_SUFFIX

# Column headers of the written report and subtotals.
REPORT_HEADER = ("Account Name", "Amount", "Date", "Total", "account_type")
SUBTOTALS_HEADER = ("account_type", "Amount")

CSV_OPTIONS = {"header": "true", "escape": '"', "quoteAll": "false",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "emptyValue": "", "nullValue": ""}


def _csv(df: DataFrame, path: str, sep: str = ",") -> None:
    df.write.options(**CSV_OPTIONS).option("sep", sep).csv(path)


def write_report_csv(report: DataFrame, path: str, sep: str = ",") -> None:
    """The balance report in manifest order, money with two decimals."""
    out = report.orderBy("manifest_line").select(
        F.col("account_name").alias(REPORT_HEADER[0]),
        format_plain_amount("amount").alias(REPORT_HEADER[1]),
        F.date_format("date", "yyyy-MM-dd").alias(REPORT_HEADER[2]),
        format_plain_amount("total").alias(REPORT_HEADER[3]),
        F.col("account_type").alias(REPORT_HEADER[4]))
    _csv(out, path, sep)


def write_subtotals_csv(subtotals: DataFrame, path: str, sep: str = ",") -> None:
    """Subtotals ordered by the first manifest line of each type."""
    out = subtotals.orderBy("first_line").select(
        F.col("account_type").alias(SUBTOTALS_HEADER[0]),
        format_plain_amount("amount").alias(SUBTOTALS_HEADER[1]))
    _csv(out, path, sep)


def write_export_csv(rows: DataFrame, path: str) -> None:
    """One CSV folder per export file (``file_path=...``), header
    ``Date,Amount,Description``, rows in line order across its part files
    (read them in name order); fields holding commas, quotes or line breaks
    are quoted."""
    # Range partitioning on (file, line) keeps each file's rows in order
    # across part files while splitting the largest file over many tasks.
    out = (rows.repartitionByRange("file_path", "line_no")
           .sortWithinPartitions("file_path", "line_no")
           .select("file_path", F.col("date").alias("Date"), F.col("amount").alias("Amount"),
                   F.col("description").alias("Description")))
    out.write.partitionBy("file_path").options(**CSV_OPTIONS).csv(path)


def write_mappings(mappings: DataFrame, folder: str) -> None:
    """Write the mapping of each file (``file_path, columns``) beside it, where ``read_mappings`` finds it.

    Workers write the small files themselves, so they need access to ``folder``.
    """
    base = folder if "://" in folder else os.path.abspath(folder)

    def write(rows):
        from pyarrow import fs
        system, root = fs.FileSystem.from_uri(base)
        for row in rows:
            with system.open_output_stream(f"{root.rstrip('/')}/{row['file_path']}{MAPPING_SUFFIX}") as out:
                out.write(row["mapping"].encode())

    mappings.select("file_path", F.to_json(F.struct("columns")).alias("mapping")).foreachPartition(write)
