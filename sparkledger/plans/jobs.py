"""End-to-end jobs that write their results: report, import, export, search.

Each job reads a data folder, checks its inputs, writes quarantine and
new result folders below ``out_dir`` and returns a small summary.  Inputs used
twice are checkpointed into the session's checkpoint folder, so a lost
executor never forces the whole job to rerun from the raw tables.
"""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass, field

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from .. import tables as t
from ..operators import accounts as bal
from ..operators import ledgers as led
from ..operators import versions as ver
from ..operators.inference import as_mappings, infer_mappings
from ..operators.sizing import broadcast_if_small
from ..session import checkpoint_root
from ..sinks import writers
from ..sinks.ledger_store import LedgersMovedError, LedgerStore
from ..sources import files as export_files
from ..sources import statements as st
from ..sources.snapshots import snapshot_rejects, typed_snapshot_rows
from . import overlap as overlap_plans

log = logging.getLogger(__name__)

# How many names a log line shows; full lists are written as datasets.
LOG_NAMES = 20


@dataclass
class JobSummary:
    outputs: dict[str, str] = field(default_factory=dict)
    notes: dict[str, list[str]] = field(default_factory=dict)


def _listed(df, col: str, path: str, what: str) -> list[str]:
    """Write the full list to ``path`` and return its first names for logs."""
    listing = df.select(col).orderBy(col)
    listing.write.parquet(path)
    head = [r[0] for r in spark_read(df, path).limit(LOG_NAMES).collect()]
    if head:
        log.warning("%s (full list in %s): %s", what, path, ", ".join(head))
    return head


def spark_read(df, path: str):
    return df.sparkSession.read.parquet(path)


def balance_report_job(spark: SparkSession, root: str, out_dir: str, sep: str = ",") -> JobSummary:
    """Write ``report`` and ``subtotals`` CSVs and the snapshot quarantine.

    Manifest lines naming files that do not exist are skipped with a warning
    that lists them.  The report is checkpointed once and feeds both CSVs.
    """
    checkpoint_root(spark)
    summary = JobSummary()
    manifest = t.read_table(spark, root, t.BALANCE_MANIFEST)
    files = t.read_table(spark, root, t.SNAPSHOT_FILES)
    lines = t.read_table(spark, root, t.SNAPSHOT_LINES)
    entries = bal.manifest_entries(manifest, files, typed_snapshot_rows(lines))
    summary.notes["missing_files"] = _listed(
        entries.where(F.col("status") == "missing"), "path", f"{out_dir}/missing_files",
        "manifest lines naming missing snapshot files, skipped")
    snapshot_rejects(lines).write.parquet(f"{out_dir}/quarantine")
    report = bal.balance_report(manifest, files, typed_snapshot_rows(lines),
                                t.read_table(spark, root, t.ACCOUNT_CATEGORIES)).checkpoint()
    writers.write_report_csv(report, f"{out_dir}/report", sep)
    writers.write_subtotals_csv(bal.balance_subtotals(report), f"{out_dir}/subtotals", sep)
    summary.outputs = {"report": f"{out_dir}/report", "subtotals": f"{out_dir}/subtotals",
                       "quarantine": f"{out_dir}/quarantine"}
    return summary


def ledger_import_job(spark: SparkSession, root: str, out_dir: str, from_versions: bool = False,
                      attempts: int = 3) -> JobSummary:
    """Import the CSV exports that arrived since the last run and publish the changed ledgers.

    Ledgers are read back from ``out_dir/ledgers`` (a ``LedgerStore``), where
    each changed one is published whole as its next version; a run without new
    files publishes nothing.  A ledger that isn't there yet starts from
    ``ledger_entries``, or with ``from_versions`` from its newest readable row of
    ``ledger_versions``, whose earlier exports are then taken as known.
    Rejected files (missing columns), skipped files (not ``.csv``), ledgers
    whose newest version can't be read, and rows that can't be read are written
    below a folder of their own for each run.  If another run publishes one
    of the same ledgers meanwhile, this one starts again on top of it.
    """
    for attempt in range(attempts):
        try:
            return _import_ledgers(spark, root, out_dir, from_versions)
        except LedgersMovedError:
            if attempt + 1 == attempts:
                raise
            log.warning("ledgers below %s were published by another run; importing again", out_dir)


def withdraw_exports_job(spark: SparkSession, root: str, out_dir: str, first_day: str, last_day: str,
                         from_versions: bool = False) -> JobSummary:
    """Take exports received from ``first_day`` to ``last_day`` (UTC, both included) out of the published ledgers.

    Ledgers are those that ``ledger_import_job`` published below ``out_dir``,
    with ``from_versions`` also those in ``ledger_versions`` that it hasn't
    published yet.  Only ledgers that lose rows are published again, at the time
    of the version they replace; exports that arrived since stay due for import and
    withdrawn ones don't return.  The withdrawn files are listed, and unreadable
    rows quarantined, in a folder of their own for each run.  If another run
    publishes one of the ledgers meanwhile, ``LedgersMovedError`` is raised and nothing changes.
    """
    checkpoint_root(spark)
    summary, run_dir = JobSummary(), f"{out_dir}/runs/{time.time_ns():020d}"
    store = LedgerStore(spark, f"{out_dir}/ledgers")
    seen = store.commits()
    current, latest, unreadable, held = _versions_in_force(spark, root, store, seen, from_versions)
    summary.notes["unreadable_versions"] = _listed(
        unreadable, "version_path", f"{run_dir}/unreadable_versions", "newest ledger versions without a usable mapping")
    files = t.read_table(spark, root, t.STATEMENT_FILES)
    layouts = st.file_layouts(files, t.read_table(spark, root, t.BANK_FORMATS))
    # The store lists the files it took in; versions from outside tell them by their time.
    outside = latest.join(current.select("ledger_name"), "ledger_name", "left_anti").select("ledger_name", "written_at")
    older = files.join(outside, "ledger_name").where("received_at <= written_at").select("file_path")
    listed = store.imported(seen)
    known = listed.where("not withdrawn").select("file_path").unionByName(older).distinct()
    imported = (led.imported_files(layouts).join(latest.select("ledger_name"), "ledger_name", "left_semi")
                .join(known, "file_path", "left_semi").join(files.select("file_path", "received_at"), "file_path"))
    marked = ver.exports_to_withdraw(imported, first_day, last_day).checkpoint()
    summary.notes["withdrawn_files"] = _listed(
        marked.where("withdrawn"), "file_path", f"{run_dir}/withdrawn_files", "exports withdrawn from their ledgers")
    readable = F.col("date_ok") & F.col("amount_ok")
    held.where(~readable).select("file_path", "line_no", "cells").write.parquet(f"{run_dir}/quarantine")
    incoming = st.mapped_statement_rows(t.read_table(spark, root, t.STATEMENT_LINES),
                                        layouts.join(marked.select("file_path"), "file_path", "left_semi"))
    rows = held.where(readable).select(*led.KEY)
    left = ver.without_values(rows, ver.withdrawn_values(incoming, marked)).checkpoint()
    size = lambda df, name: df.groupBy("ledger_name").agg(F.count("*").alias(name))
    shrunk = (size(rows, "before").join(size(left, "after"), "ledger_name", "left")
              .where("after is null or after < before").select("ledger_name").checkpoint())
    summary.outputs = {"ledgers": store.root, "run": run_dir, "quarantine": f"{run_dir}/quarantine"}
    if not marked.where("withdrawn").isEmpty():
        # The store has to know from now on what the versions from outside held.
        version = store.publish(left.join(broadcast_if_small(shrunk), "ledger_name", "left_semi"),
                                marked.join(shrunk, "ledger_name", "left_semi").unionByName(
                                    marked.where("withdrawn").join(shrunk, "ledger_name", "left_anti")),
                                seen, replaced=latest.join(shrunk, "ledger_name", "left_semi"))
        summary.notes["version"] = [] if shrunk.isEmpty() else [version]
    return summary


def ledger_rebuild_job(spark: SparkSession, root: str, out_dir: str) -> JobSummary:
    """Rebuild every ledger from all its sources (see ``consolidate``) and publish it.

    All ledgers are written whole to ``out_dir/ledgers`` (a ``LedgerStore``),
    each with its column mapping.  Rejected and skipped files and rows that
    can't be read are written below a folder of their own for each run.
    """
    checkpoint_root(spark)
    summary, run_dir = JobSummary(), f"{out_dir}/runs/{time.time_ns():020d}"
    store = LedgerStore(spark, f"{out_dir}/ledgers")
    seen = store.commits()
    files = t.read_table(spark, root, t.STATEMENT_FILES)
    layouts = st.file_layouts(files, t.read_table(spark, root, t.BANK_FORMATS))
    is_csv = F.col("file_path").endswith(".csv")
    summary.notes["rejected_files"] = _listed(
        layouts.where(~F.col("ok")), "file_path", f"{run_dir}/rejected_files",
        "exports rejected: Date, Amount or Description missing after mapping")
    summary.notes["skipped_not_csv"] = _listed(
        layouts.where(~is_csv), "file_path", f"{run_dir}/skipped_files", "exports skipped: not .csv")
    checked = st.checked_statement_rows(t.read_table(spark, root, t.STATEMENT_LINES), layouts.where(is_csv)).checkpoint()
    readable = F.col("date_ok") & F.col("amount_ok")
    checked.where(~readable).select("file_path", "line_no", "cells").write.parquet(f"{run_dir}/quarantine")
    rebuilt = led.consolidate(led.ledger_rows(t.read_table(spark, root, t.LEDGER_ENTRIES)), checked.where(readable), files)
    store.publish(rebuilt.select(*led.KEY), led.imported_files(layouts), seen)
    summary.outputs = {"ledgers": f"{out_dir}/ledgers", "quarantine": f"{run_dir}/quarantine"}
    return summary


def _versions_in_force(spark: SparkSession, root: str, store: LedgerStore, seen: dict[int, str], from_versions: bool):
    """The store's ledgers, the latest readable version of every ledger, the newest ones that
    can't be read, and the checked rows of the latest; with ``from_versions`` also of ledgers outside the store."""
    current = store.current(seen).checkpoint()
    versions, lines = current, store.lines(current)
    if from_versions:
        outside = t.read_table(spark, root, t.LEDGER_VERSIONS).join(current.select("ledger_name"), "ledger_name", "left_anti")
        versions = versions.unionByName(outside.select(*current.columns))
        lines = lines.unionByName(t.read_table(spark, root, t.LEDGER_VERSION_LINES).select(*lines.columns))
    layouts = ver.version_layouts(versions)
    latest = ver.ordered_versions(versions, layouts).where("next_path is null").checkpoint()
    ledger_lines = lines.join(broadcast_if_small(latest.select("version_path")), "version_path", "left_semi")
    return current, latest, ver.unreadable_latest(versions, layouts), ver.checked_version_rows(ledger_lines, layouts).checkpoint()


def _import_ledgers(spark: SparkSession, root: str, out_dir: str, from_versions: bool) -> JobSummary:
    checkpoint_root(spark)
    summary, run_dir = JobSummary(), f"{out_dir}/runs/{time.time_ns():020d}"
    store = LedgerStore(spark, f"{out_dir}/ledgers")
    seen = store.commits()
    current, latest, unreadable, held = _versions_in_force(spark, root, store, seen, from_versions)
    summary.notes["unreadable_versions"] = _listed(
        unreadable, "version_path", f"{run_dir}/unreadable_versions", "newest ledger versions without a usable mapping")

    files = t.read_table(spark, root, t.STATEMENT_FILES).join(
        store.imported(seen).select("file_path"), "file_path", "left_anti")
    layouts = st.file_layouts(files, t.read_table(spark, root, t.BANK_FORMATS))
    summary.notes["rejected_files"] = _listed(
        layouts.where(~F.col("ok")), "file_path", f"{run_dir}/rejected_files",
        "exports rejected: Date, Amount or Description missing after mapping")
    summary.notes["skipped_not_csv"] = _listed(
        layouts.where(~F.col("file_path").endswith(".csv")), "file_path",
        f"{run_dir}/skipped_files", "exports skipped: not .csv")
    taken = led.imported_files(layouts)
    # Only versions from outside tell by their time which exports they hold; the store lists them.
    since = latest.join(current.select("ledger_name"), "ledger_name", "left_anti").select("ledger_name", "written_at")
    newer = (files.join(since, "ledger_name", "left").where("written_at is null or received_at > written_at")
             .select("file_path").checkpoint())
    new_layouts = layouts.join(newer, "file_path", "left_semi").where(F.col("file_path").endswith(".csv"))
    checked = st.checked_statement_rows(t.read_table(spark, root, t.STATEMENT_LINES), new_layouts).checkpoint()
    readable = F.col("date_ok") & F.col("amount_ok")
    (checked.unionByName(held).where(~readable).select("file_path", "line_no", "cells")
     .write.parquet(f"{run_dir}/quarantine"))

    entries = led.ledger_rows(t.read_table(spark, root, t.LEDGER_ENTRIES))
    existing = ver.ledgers_in_force(
        held.where(readable).select(F.col("file_path").alias("version_path"), *led.KEY), latest, entries)
    imported = led.imported_files(new_layouts)
    merged = led.merge_ledgers(existing, checked.where(readable).select(*led.KEY, "file_path", "line_no"), imported,
                               started=latest)
    # What the store holds already and no file changes stays as it is.
    unchanged = current.select("ledger_name").join(imported, "ledger_name", "left_anti")
    summary.outputs = {"ledgers": store.root, "run": run_dir, "quarantine": f"{run_dir}/quarantine"}
    if not seen or not taken.isEmpty():
        changed = merged.join(broadcast_if_small(unchanged), "ledger_name", "left_anti")
        summary.notes["version"] = [store.publish(changed, taken, seen)]
    return summary


def infer_mappings_job(spark: SparkSession, folder: str, paths: list[str], out_dir: str) -> JobSummary:
    """Work out the column mapping of export files that have none beside them, and write it there.

    ``read_mapped_files`` then reads them without naming a mapping.  Mappings that exist
    stay as they are.  Files for which a column wasn't found are listed below ``out_dir``.
    """
    checkpoint_root(spark)
    summary = JobSummary()
    files, lines = export_files.read_export_files(spark, folder, paths)
    known = export_files.read_mappings(spark, folder).select("file_path")
    new = files.join(known, "file_path", "left_anti").checkpoint()
    inferred = infer_mappings(lines.join(broadcast_if_small(new.select("file_path")), "file_path", "left_semi"), new).checkpoint()
    mappings = as_mappings(inferred)
    writers.write_mappings(mappings, folder)
    summary.notes["without_mapping"] = _listed(
        inferred.join(mappings.select("file_path"), "file_path", "left_anti"), "file_path", f"{out_dir}/without_mapping",
        "exports without a recognizable date, amount or description")
    return summary


def statement_export_job(spark: SparkSession, root: str, out_dir: str) -> JobSummary:
    """Write one canonical CSV per readable export file."""
    layouts = st.file_layouts(t.read_table(spark, root, t.STATEMENT_FILES),
                              t.read_table(spark, root, t.BANK_FORMATS))
    rows = st.mapped_statement_rows(t.read_table(spark, root, t.STATEMENT_LINES), layouts)
    text = rows.select(
        "file_path", "line_no",
        F.coalesce(F.date_format("date", "yyyy-MM-dd"), F.lit("")).alias("date"),
        F.coalesce(F.col("amount").cast("string"), F.lit("")).alias("amount"),
        F.coalesce(F.col("description"), F.lit("")).alias("description"))
    writers.write_export_csv(text, f"{out_dir}/exports")
    return JobSummary(outputs={"exports": f"{out_dir}/exports"})


def find_overlap_job(spark: SparkSession, root: str, probe: str, pattern: str,
                     out_dir: str) -> JobSummary:
    """Score every candidate, write each score with two decimals, report the best."""
    from ..operators.overlap import best_of
    checkpoint_root(spark)
    scores = overlap_plans.overlap_scores(spark, root, probe, pattern).checkpoint()
    report = overlap_plans.score_report(scores).orderBy("file_path")
    report.write.option("header", "true").csv(f"{out_dir}/scores")
    for r in report.limit(LOG_NAMES).collect():
        log.info("match %s: %s", r["file_path"], r["match"])
    best = best_of(scores, probe).collect()
    note = [f"{b['best_path']} {b['match_pct']:.2f}%" for b in best] or ["no candidates"]
    log.info("best match: %s", note[0])
    return JobSummary(outputs={"scores": f"{out_dir}/scores"}, notes={"best": note})
