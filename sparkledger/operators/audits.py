"""Audits of statement exports: headers, mappings, readers and file health."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.patterns import extension, reader_for
from ..sources.statements import CANONICAL


RENAME_SQL = """
aggregate(
  coalesce(columns, array()),
  header,
  (names, e) -> CASE
    WHEN array_contains(names, e.source) THEN
      CASE WHEN array_contains(array_remove(names, e.source), e.target)
           THEN array_remove(names, e.source)
           ELSE concat(array_remove(names, e.source), array(e.target)) END
    ELSE names END)
"""


def renamed_headers(files: DataFrame, formats: DataFrame) -> DataFrame:
    """Column names after applying the bank mapping as an ordered list of renames.

    For each entry in order: when its source is among the names it is removed,
    then its target keeps its place if already present or is appended.
    """
    joined = files.join(formats.select("bank", "columns"), "bank", "left")
    return joined.select("file_path", F.expr(RENAME_SQL).alias("columns"))


def source_reader_audit(files: DataFrame) -> DataFrame:
    """Extension, reader and support flag of every export file."""
    reader = reader_for("file_path")
    return files.select("file_path", extension("file_path").alias("extension"),
                        reader.alias("reader"), reader.isNotNull().alias("supported"))


def bank_format_audit(formats: DataFrame, files: DataFrame) -> DataFrame:
    """Every bank named by a mapping or an export: mapped, missing targets,
    date format and number of files."""
    banks = (formats.select("bank").union(files.select("bank"))
             .where(F.col("bank").isNotNull()).distinct())
    counts = files.where(F.col("bank").isNotNull()).groupBy("bank").agg(
        F.count(F.lit(1)).alias("n_files"))
    fmt = formats.select("bank", "columns", F.lit(True).alias("_mapped"))
    joined = banks.join(fmt, "bank", "left").join(counts, "bank", "left")
    targets = F.transform(F.coalesce(F.col("columns"), F.array()), lambda e: e["target"])
    missing = F.filter(F.array(*[F.lit(n) for n in CANONICAL]),
                       lambda n: ~F.array_contains(targets, n))
    date_entry = F.try_element_at(
        F.filter(F.col("columns"), lambda e: e["target"] == F.lit("Date")), F.lit(1))
    return joined.select(
        "bank",
        F.coalesce(F.col("_mapped"), F.lit(False)).alias("mapped"),
        missing.alias("missing"),
        date_entry["format"].alias("date_format"),
        F.coalesce(F.col("n_files"), F.lit(0)).cast("long").alias("n_files"),
    )


def statement_file_audit(files: DataFrame, layouts: DataFrame, lines: DataFrame,
                         rejects: DataFrame) -> DataFrame:
    """One health line per export file.

    Line counts come from one grouped pass over the raw rows (partial
    aggregation per file), reject counts from the quarantine.
    """
    per_line = lines.groupBy("file_path", "line_no").agg(
        F.count(F.lit(1)).alias("_copies"), F.min(F.size("cells")).alias("_cells"))
    # Headers meet one row per file and line width, not every line of a file.
    per_width = per_line.groupBy("file_path", "_cells").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("_copies").alias("_copies"))
    with_header = per_width.join(layouts.select("file_path", F.size("header").alias("_n_header")), "file_path")
    per_file = with_header.groupBy("file_path").agg(
        F.sum("_lines").alias("n_lines"),
        F.sum("_copies").alias("n_delivered"),
        F.sum(F.when(F.col("_cells") < F.col("_n_header"), F.col("_lines")).otherwise(0)).alias("n_short"))
    n_rej = rejects.groupBy("file_path").agg(F.count(F.lit(1)).alias("_n_rejected"))
    out = (layouts.select("file_path", "reader", "missing", "ok")
           .join(per_file, "file_path", "left").join(n_rej, "file_path", "left"))
    zero = F.lit(0).cast("long")
    return out.select(
        "file_path", "reader", "missing",
        F.coalesce("n_lines", zero).alias("n_lines"),
        F.coalesce("n_delivered", zero).cast("long").alias("n_delivered"),
        F.when(F.col("ok"), F.coalesce("_n_rejected", zero)).alias("n_rejected"),
        F.coalesce("n_short", zero).cast("long").alias("n_short"),
    )
