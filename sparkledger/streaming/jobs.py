"""Structured Streaming versions of the report, import and overlap jobs.

The large tables (``snapshot_lines``, ``statement_lines``) arrive as a file
stream; the small ones (manifest, file listings, mappings, categories,
existing ledgers) are read as static tables and joined to the stream.

Every job keeps its progress in a checkpoint folder (``run_dir/_checkpoints``)
and writes with exactly-once sinks: append-only Parquet file sinks, or
``foreachBatch`` writers that put each micro-batch under its own
``batch_id=N`` folder, so a batch replayed after a failure overwrites its own
output instead of adding to it.  Running a job again with the same
``run_dir`` resumes where it stopped.  ``max_files`` bounds the part files
each micro-batch takes, so a large backlog is worked off in steps.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from .. import tables as t
from ..functions.parsing import (amount_is_valid, iso_date_is_valid, parse_amount,
                                 parse_iso_date, truncate_amount_text)
from ..functions.text import normalize_description
from ..operators import accounts as bal
from ..operators import ledgers as led
from ..operators import overlap as ov
from ..session import read_if_exists, scratch_path
from ..sources import statements as st
from .seen_rows import SeenRows

log = logging.getLogger(__name__)

# How many left-out candidates a log shows; the full list is written.
LOG_NAMES = 20


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _versioned_writer(path: str):
    """``foreachBatch`` function writing each batch to ``path/batch_id=N``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def read_latest_batch(spark: SparkSession, path: str, schema_of: DataFrame) -> DataFrame:
    """The output of the newest micro-batch written by ``_versioned_writer``."""
    versions = read_if_exists(spark, path, StructType([*schema_of.schema.fields, StructField("batch_id", LongType())]))
    last = versions.agg(F.max("batch_id")).collect()[0][0]
    if last is None:
        return spark.createDataFrame([], schema_of.schema)
    return versions.where(F.col("batch_id") == F.lit(last)).drop("batch_id")


def _append(df: DataFrame, run_dir: str, name: str):
    return (df.writeStream.format("parquet").outputMode("append")
            .option("path", f"{run_dir}/{name}")
            .option("checkpointLocation", f"{run_dir}/_checkpoints/{name}")
            .trigger(availableNow=True).start())


# ---- snapshots ----------------------------------------------------------------

def _snapshot_stream(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    lines = t.stream_table(spark, root, t.SNAPSHOT_LINES, max_files)
    return lines.select(
        "file_path", "line_no", "account_name",
        F.col("date").alias("date_text"), F.col("amount").alias("amount_text"),
        parse_iso_date("date").alias("date"), parse_amount("amount").alias("amount"),
        (iso_date_is_valid("date") & amount_is_valid("amount")).alias("_ok"),
        F.when(~iso_date_is_valid("date"), F.lit("date")).otherwise(F.lit("amount")).alias("reason"))


def _newest_stream(spark: SparkSession, root: str, rows: DataFrame) -> DataFrame:
    files = t.read_table(spark, root, t.SNAPSHOT_FILES).select("file_path")
    typed = rows.where("_ok").join(files, "file_path")
    best = typed.groupBy("file_path").agg(
        F.max(F.struct("date", "line_no", "amount", "account_name")).alias("_b"))
    return best.select("file_path", "_b.line_no", "_b.date", "_b.amount", "_b.account_name")


def _snapshot_quarantine(rows: DataFrame, run_dir: str):
    rejects = (rows.where(~F.col("_ok"))
               .select("file_path", "line_no", F.col("date_text").alias("date"),
                       F.col("amount_text").alias("amount"), "reason")
               .dropDuplicates(["file_path", "line_no"]))
    return _append(rejects, run_dir, "rejects")


def run_latest_snapshots(spark: SparkSession, root: str, run_dir: str,
                         max_files: int | None = None) -> DataFrame:
    """Keep each snapshot file's newest row current from the stream of rows.

    The newest row per file is a streaming ``max`` over (date, line_no), so
    duplicates and arrival order cannot change it; each batch rewrites the
    whole (one row per file) result under a new batch folder.
    """
    rows = _snapshot_stream(spark, root, max_files)
    rejects = _snapshot_quarantine(rows, run_dir)
    newest = _newest_stream(spark, root, rows)
    out = f"{run_dir}/latest"
    q = (newest.writeStream.outputMode("complete").foreachBatch(_versioned_writer(out))
         .option("checkpointLocation", f"{run_dir}/_checkpoints/latest")
         .trigger(availableNow=True).start())
    _run(q)
    _run(rejects)
    schema_of = spark.createDataFrame([], "file_path string, line_no bigint, date date, "
                                          "amount decimal(18,2), account_name string")
    return read_latest_batch(spark, out, schema_of).select(*schema_of.columns)


def streaming_latest_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Newest row per snapshot file, maintained by a stream over the rows."""
    return run_latest_snapshots(spark, root, scratch_path(spark, "latest-snapshots"))


def run_balance_report(spark: SparkSession, root: str, run_dir: str,
                       max_files: int | None = None) -> DataFrame:
    """Keep the balance report current from the stream of snapshot rows.

    Each micro-batch sees every file's newest row (a streaming aggregate in
    complete mode) and rewrites the whole report: manifest order, running
    totals and categories, exactly as the batch report computes them.
    """
    rows = _snapshot_stream(spark, root, max_files)
    rejects = _snapshot_quarantine(rows, run_dir)
    newest = _newest_stream(spark, root, rows)
    manifest = t.read_table(spark, root, t.BALANCE_MANIFEST)
    files = t.read_table(spark, root, t.SNAPSHOT_FILES)
    categories = t.read_table(spark, root, t.ACCOUNT_CATEGORIES)
    out = f"{run_dir}/report"

    def write(batch: DataFrame, batch_id: int) -> None:
        # The batch (one row per file) is written first, so the stateful
        # aggregate is always consumed whole, even when the report's joins
        # would let the optimizer skip it; the report is built from that copy.
        newest_path = f"{run_dir}/newest/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(newest_path)
        saved = batch.sparkSession.read.parquet(newest_path)
        report = bal.report_from_newest(manifest, files, saved, categories)
        report.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    q = (newest.writeStream.outputMode("complete").foreachBatch(write)
         .option("checkpointLocation", f"{run_dir}/_checkpoints/report")
         .trigger(availableNow=True).start())
    _run(q)
    _run(rejects)
    schema_of = spark.createDataFrame([], "manifest_line bigint, account_name string, "
                                          "amount decimal(18,2), date date, "
                                          "total decimal(28,2), account_type string")
    return read_latest_batch(spark, out, schema_of).select(*schema_of.columns)


def streaming_balance_report(spark: SparkSession, root: str) -> DataFrame:
    """The balance report, maintained by a stream over the snapshot rows."""
    return run_balance_report(spark, root, scratch_path(spark, "balance-report"))


# ---- statements -----------------------------------------------------------------

def _statement_stream(spark: SparkSession, root: str, layouts: DataFrame,
                      max_files: int | None = None) -> DataFrame:
    lines = t.stream_table(spark, root, t.STATEMENT_LINES, max_files)
    rows = lines.join(st.usable_layouts(layouts), "file_path")
    return st.check_rows(rows)


def run_ledger_import(spark: SparkSession, root: str, run_dir: str,
                      max_files: int | None = None) -> DataFrame:
    """Keep every ledger current, without duplicates, from the stream of rows.

    The ledgers lie in a table of distinct rows (``SeenRows``), to which the
    existing ones are added at the start.  Each micro-batch looks up its rows
    there and adds the new ones, so memory doesn't grow with the ledgers.
    """
    layouts = st.file_layouts(t.read_table(spark, root, t.STATEMENT_FILES),
                              t.read_table(spark, root, t.BANK_FORMATS))
    imported = layouts.where(F.col("file_path").endswith(".csv"))
    checked = _statement_stream(spark, root, imported, max_files)
    rejects = (checked.where(~(F.col("date_ok") & F.col("amount_ok")))
               .select("file_path", "line_no",
                       F.when(~F.col("date_ok"), F.lit("date")).otherwise(F.lit("amount"))
                       .alias("reason"), "cells")
               .dropDuplicates(["file_path", "line_no"]))
    existing = led.ledger_rows(t.read_table(spark, root, t.LEDGER_ENTRIES)).select(*led.KEY)
    ledgers = SeenRows(spark, f"{run_dir}/ledgers", existing.schema)
    ledgers.add(existing)
    imported_rows = checked.where(F.col("date_ok") & F.col("amount_ok")).select(*led.KEY)
    q_rows = (imported_rows.writeStream.foreachBatch(lambda batch, _: ledgers.add(batch))
              .option("checkpointLocation", f"{run_dir}/_checkpoints/ledgers").trigger(availableNow=True).start())
    q_rej = _append(rejects, run_dir, "rejects")
    _run(q_rows)
    _run(q_rej)
    return ledgers.rows()


def streaming_ledger_import(spark: SparkSession, root: str) -> DataFrame:
    """Ledgers after a streamed import of every CSV export, without duplicates."""
    return run_ledger_import(spark, root, scratch_path(spark, "ledger-import"))


def run_overlap_scores(spark: SparkSession, root: str, run_dir: str, probe: str,
                       pattern: str, max_files: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Score candidates against the probe from the stream of statement rows.

    Two append-only streams collect, exactly once, the distinct keys of the
    probe and the candidates, and the files with an unreadable amount.  The
    scores are then one batch join over those sinks.  Returns the scores and
    the candidates left out with the reason.
    """
    files = t.read_table(spark, root, t.STATEMENT_FILES)
    layouts = st.file_layouts(files, t.read_table(spark, root, t.BANK_FORMATS))
    candidates = ov.select_candidates(files, pattern)
    involved = candidates.union(files.where(F.col("file_path") == probe).select("file_path")).distinct()
    wanted = layouts.join(involved, "file_path", "left_semi")
    checked = _statement_stream(spark, root, wanted, max_files)
    keys = (checked.select(
        "file_path", "date",
        truncate_amount_text(F.col("amount_text")).alias("amount_int"),
        normalize_description(F.col("description")).alias("description_norm"))
        .dropDuplicates(["file_path", *ov.KEY_COLUMNS]))
    bad = checked.where(~F.col("amount_finite")).select("file_path").dropDuplicates(["file_path"])
    q_keys = _append(keys, run_dir, "keys")
    q_bad = _append(bad, run_dir, "bad_amounts")
    _run(q_keys)
    _run(q_bad)
    key_schema = "file_path string, date date, amount_int bigint, description_norm string"
    all_keys = read_if_exists(spark, f"{run_dir}/keys", key_schema)
    bad_files = read_if_exists(spark, f"{run_dir}/bad_amounts", "file_path string").distinct()
    reason = (F.when(F.col("reader").isNull(), F.lit("unsupported extension"))
              .when(~F.col("ok"), F.lit("missing columns"))
              .when(F.col("_bad").isNotNull(), F.lit("amount not a number")))
    status = (layouts.join(involved, "file_path", "left_semi")
              .join(bad_files.withColumn("_bad", F.lit(1)), "file_path", "left")
              .select("file_path", reason.alias("reason")))
    left_out = status.where(F.col("reason").isNotNull())
    probe_ok = status.where((F.col("file_path") == probe) & F.col("reason").isNull()).limit(1).count()
    if not probe_ok:
        empty = spark.createDataFrame([], "file_path string, n_probe bigint, n_candidate bigint, "
                                          "n_common bigint, n_union bigint, match_pct double")
        return empty, left_out
    ok_cands = candidates.join(left_out.select("file_path"), "file_path", "left_anti")
    scores = ov.probe_scores(all_keys.join(left_out.select("file_path"), "file_path", "left_anti"),
                             probe, ok_cands)
    return scores, left_out.join(candidates, "file_path", "left_semi")


def streaming_overlap_scores(spark: SparkSession, root: str, probe: str | None = None,
                             pattern: str | None = None) -> DataFrame:
    """Candidate scores against a probe, from a stream of statement rows."""
    from ..plans.overlap import default_probe
    if probe is None or pattern is None:
        probe, pattern = default_probe(spark, root)
        if probe is None:
            return spark.createDataFrame([], "file_path string, n_probe bigint, n_candidate bigint, "
                                             "n_common bigint, n_union bigint, match_pct double")
    run_dir = scratch_path(spark, "overlap-scores")
    scores, left_out = run_overlap_scores(spark, root, run_dir, probe, pattern)
    left_out.write.mode("overwrite").parquet(f"{run_dir}/left_out")
    for row in spark.read.parquet(f"{run_dir}/left_out").limit(LOG_NAMES).collect():
        log.warning("candidate left out: %s (%s); full list in %s/left_out",
                    row["file_path"], row["reason"], run_dir)
    return scores
