"""Jobs over published ledger versions, earlier reports and account histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import tables as t
from ..operators import history
from ..operators import ledgers as led
from ..operators import versions as ver
from ..operators.sizing import lookup
from ..sources import statements as st
from ..sources.snapshots import typed_snapshot_rows


def published_ledger_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows of every readable ledger version, typed through its own sidecar."""
    layouts = ver.version_layouts(t.read_table(spark, root, t.LEDGER_VERSIONS))
    return ver.published_rows(t.read_table(spark, root, t.LEDGER_VERSION_LINES), layouts)


def ledger_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Rows added and removed between each ledger version and the one before it."""
    versions = t.read_table(spark, root, t.LEDGER_VERSIONS)
    ordered = ver.ordered_versions(versions, ver.version_layouts(versions))
    return ver.version_changes(published_ledger_rows(spark, root), ordered)


def incremental_ledger_import(spark: SparkSession, root: str) -> DataFrame:
    """Every ledger after importing the exports that arrived since it was last published."""
    versions = t.read_table(spark, root, t.LEDGER_VERSIONS)
    latest = ver.ordered_versions(versions, ver.version_layouts(versions)).where("next_path is null")
    entries = led.ledger_rows(t.read_table(spark, root, t.LEDGER_ENTRIES))
    in_force = ver.ledgers_in_force(published_ledger_rows(spark, root), latest, entries)
    files = t.read_table(spark, root, t.STATEMENT_FILES)
    newer = (files.join(latest.select("ledger_name", "written_at"), "ledger_name", "left")
             .where("written_at is null or received_at > written_at").select(*files.columns))
    layouts = st.file_layouts(newer, t.read_table(spark, root, t.BANK_FORMATS)).where(F.col("file_path").endswith(".csv"))
    incoming = st.mapped_statement_rows(t.read_table(spark, root, t.STATEMENT_LINES), layouts)
    return led.merge_ledgers(in_force, incoming.select(*led.KEY, "file_path", "line_no"), led.imported_files(layouts),
                             started=latest)


def withdraw_exports(spark: SparkSession, root: str, first_day: str = "2023-01-01",
                     last_day: str = "2024-12-31") -> DataFrame:
    """Every published ledger without what only exports received from ``first_day`` to ``last_day`` brought.

    Rows that another imported export also holds stay, as do rows that no
    export holds, such as corrections by hand.  ``jobs.withdraw_exports_job``
    publishes the result."""
    versions = t.read_table(spark, root, t.LEDGER_VERSIONS)
    latest = ver.ordered_versions(versions, ver.version_layouts(versions)).where("next_path is null")
    rows = lookup(latest.select("version_path"), "version_path", "left_semi")(published_ledger_rows(spark, root)).select(*led.KEY)
    files = t.read_table(spark, root, t.STATEMENT_FILES)
    held = files.join(latest.select("ledger_name", "written_at"), "ledger_name").where("received_at <= written_at")
    layouts = st.file_layouts(held.select(*files.columns), t.read_table(spark, root, t.BANK_FORMATS))
    imported = led.imported_files(layouts).join(files.select("file_path", "received_at"), "file_path")
    marked = ver.exports_to_withdraw(imported, first_day, last_day)
    incoming = st.mapped_statement_rows(t.read_table(spark, root, t.STATEMENT_LINES),
                                        layouts.where(F.col("file_path").endswith(".csv")))
    return ver.without_values(rows, ver.withdrawn_values(incoming, marked))


def ledger_import_log(spark: SparkSession, root: str) -> DataFrame:
    """What each export added to its ledger, imported one after another as they arrived."""
    files = t.read_table(spark, root, t.STATEMENT_FILES)
    layouts = st.file_layouts(files, t.read_table(spark, root, t.BANK_FORMATS)).where(F.col("file_path").endswith(".csv"))
    incoming = st.mapped_statement_rows(t.read_table(spark, root, t.STATEMENT_LINES), layouts)
    imported = led.imported_files(layouts).join(files.select("file_path", "received_at"), "file_path")
    return ver.import_log(led.ledger_rows(t.read_table(spark, root, t.LEDGER_ENTRIES)), incoming, imported)


def monthly_balance_history(spark: SparkSession, root: str) -> DataFrame:
    """The balance report's subtotals as they were at the end of every month."""
    return history.monthly_subtotals(
        t.read_table(spark, root, t.BALANCE_MANIFEST), t.read_table(spark, root, t.SNAPSHOT_FILES),
        typed_snapshot_rows(t.read_table(spark, root, t.SNAPSHOT_LINES)), t.read_table(spark, root, t.ACCOUNT_CATEGORIES))


def report_category_drift(spark: SparkSession, root: str) -> DataFrame:
    """Accounts whose type in earlier reports differs from the categories."""
    return history.category_drift(t.read_table(spark, root, t.REPORT_LINES), t.read_table(spark, root, t.ACCOUNT_CATEGORIES))


def balance_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Each account's balance changes beside the sum of its ledger's transactions."""
    return history.reconcile(typed_snapshot_rows(t.read_table(spark, root, t.SNAPSHOT_LINES)),
                             led.ledger_rows(t.read_table(spark, root, t.LEDGER_ENTRIES)))


def end_of_day_balance(spark: SparkSession, root: str) -> DataFrame:
    """Each account's balance at the end of every day with transactions, to see lows between snapshots."""
    return history.end_of_day(typed_snapshot_rows(t.read_table(spark, root, t.SNAPSHOT_LINES)),
                              led.ledger_rows(t.read_table(spark, root, t.LEDGER_ENTRIES)))
