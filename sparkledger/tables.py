"""Access to the tables of a data folder.

A data folder holds one Parquet dataset per table (``<root>/<name>.parquet``,
a file or a folder of files).  Every job takes the folder as an argument.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

STATEMENT_LINES = "statement_lines"
STATEMENT_FILES = "statement_files"
BANK_FORMATS = "bank_formats"
LEDGER_ENTRIES = "ledger_entries"
SNAPSHOT_LINES = "snapshot_lines"
SNAPSHOT_FILES = "snapshot_files"
BALANCE_MANIFEST = "balance_manifest"
ACCOUNT_CATEGORIES = "account_categories"
LEDGER_VERSIONS = "ledger_versions"
LEDGER_VERSION_LINES = "ledger_version_lines"
REPORT_LINES = "report_lines"


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one table."""
    return spark.read.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one table.

    A file stream watches a folder.  When the table is a single Parquet file,
    the stream watches its folder and keeps only that file name; when it is a
    folder of part files, the stream watches the folder itself, so new part
    files arriving there are picked up.
    """
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if "://" in path or os.path.isdir(path):
        return reader.parquet(path)
    folder, file_name = os.path.split(path)
    return reader.option("pathGlobFilter", file_name).parquet(folder)
