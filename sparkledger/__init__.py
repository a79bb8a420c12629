"""Spark-native personal-finance ledger analytics.

The package reads bank statement exports, account balance snapshots and
ledgers as Spark DataFrames and answers every question as one distributed
plan: balance reports with running totals, ledger imports without
duplicates, profiles, and overlap searches between statement files.

Layout:

- ``functions``: column expressions (parsing, text normalization, formatting).
- ``sources``: table and file readers that turn raw rows into typed rows.
- ``operators``: ``DataFrame -> DataFrame`` building blocks.
- ``plans``: jobs of ``(spark, tables_root, ...)`` that read the tables and
  return (or write) a result.
- ``sinks``: writers for reports, ledgers and CSV exports.
- ``streaming``: Structured Streaming versions of the report and import jobs.
"""

__version__ = "0.1.0"
