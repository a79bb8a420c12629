"""Published ledger versions: read them back, compare them, import on top of them.

A ledger version is one published file of a ledger with its own header and,
beside it, the column mapping that it was written with (its sidecar).  A
version whose sidecar is missing or doesn't fit its header is not readable,
and the version before it stays in force.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.statements import checked_statement_rows, resolve_layouts
from .ledgers import KEY, LEDGER_COLUMNS
from .sizing import lookup


def version_layouts(versions: DataFrame) -> DataFrame:
    """Where each version's columns are by its own sidecar; ``ok`` if it is readable.

    The columns are those of ``file_layouts``, with the version's path as ``file_path``."""
    has_sidecar = F.col("sidecar").isNotNull()
    layouts = resolve_layouts(versions.select(
        F.col("version_path").alias("file_path"), "ledger_name", F.lit(None).cast("string").alias("bank"), "header",
        F.col("sidecar").alias("columns"), has_sidecar.alias("_has_mapping")))
    return layouts.withColumn("ok", F.col("ok") & F.col("mapped"))


def checked_version_rows(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Rows of readable versions with parsed values and validity flags; descriptions as stored."""
    return checked_statement_rows(lines.withColumnRenamed("version_path", "file_path"), layouts, blank_text=True)


def published_rows(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """``version_path, line_no, ledger_name, date, amount, description`` of every readable version."""
    return (checked_version_rows(lines, layouts).where("date_ok and amount_ok")
            .select(F.col("file_path").alias("version_path"), "line_no", *KEY))


def ordered_versions(versions: DataFrame, layouts: DataFrame) -> DataFrame:
    """Readable versions with the one before and after each in its ledger (null at the ends)."""
    order = Window.partitionBy("ledger_name").orderBy("written_at", "version_path")
    readable = layouts.where("ok").select(F.col("file_path").alias("version_path"))
    return versions.join(readable, "version_path", "left_semi").select(
        "ledger_name", "version_path", "written_at",
        F.lag("version_path").over(order).alias("previous_path"),
        F.lead("version_path").over(order).alias("next_path"))


def unreadable_latest(versions: DataFrame, layouts: DataFrame) -> DataFrame:
    """``ledger_name, version_path`` of ledgers whose newest version isn't readable."""
    newest = versions.groupBy("ledger_name").agg(
        F.max_by("version_path", F.struct("written_at", "version_path")).alias("version_path"))
    readable = layouts.where("ok").select(F.col("file_path").alias("version_path"))
    return newest.join(readable, "version_path", "left_anti").select("ledger_name", "version_path")


def version_changes(rows: DataFrame, ordered: DataFrame) -> DataFrame:
    """Values that a version holds more or less often than the one before it.

    Each version's counts go to itself as ``n_after`` and to the next version
    as ``n_before``, so one grouping compares all neighbours, nulls included."""
    counts = rows.groupBy("version_path", *LEDGER_COLUMNS).agg(F.count("*").alias("n"))
    none = F.lit(0).cast("long")
    roles = F.array(
        F.struct("version_path", "previous_path", none.alias("n_before"), F.col("n").alias("n_after")),
        F.struct(F.col("next_path").alias("version_path"), F.col("version_path").alias("previous_path"),
                 F.col("n").alias("n_before"), none.alias("n_after")))
    spread = (lookup(ordered.drop("written_at"), "version_path")(counts)
              .select("ledger_name", *LEDGER_COLUMNS, F.explode(roles).alias("role"))
              .select("ledger_name", *LEDGER_COLUMNS, "role.*")
              .where("version_path is not null and previous_path is not null"))
    changed = (spread.groupBy("ledger_name", "version_path", "previous_path", *LEDGER_COLUMNS)
               .agg(F.sum("n_before").alias("n_before"), F.sum("n_after").alias("n_after"))
               .where("n_before != n_after"))
    change = F.when(F.col("n_after") > F.col("n_before"), "added").otherwise("removed")
    return changed.select("ledger_name", "version_path", "previous_path", *LEDGER_COLUMNS,
                          change.alias("change"), "n_before", "n_after")


def ledgers_in_force(rows: DataFrame, latest: DataFrame, entries: DataFrame) -> DataFrame:
    """Rows of each ledger's latest version, or its ``entries`` if no version is readable."""
    published = lookup(latest.select("version_path"), "version_path", "left_semi")(rows).select(*KEY)
    unpublished = lookup(latest.select("ledger_name"), "ledger_name", "left_anti")(entries).select(*KEY)
    return published.unionByName(unpublished)


def exports_to_withdraw(files: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """``file_path, ledger_name, withdrawn`` of imported files: those received in a range of days (UTC) are to go.

    ``files``: ``file_path, ledger_name, received_at``; both days (``YYYY-MM-DD``) belong to the range."""
    start, end = dt.date.fromisoformat(first_day), dt.date.fromisoformat(last_day) + dt.timedelta(days=1)
    midnight = lambda day: F.lit(f"{day.isoformat()} 00:00:00Z").cast("timestamp")
    inside = (F.col("received_at") >= midnight(start)) & (F.col("received_at") < midnight(end))
    return files.select("file_path", "ledger_name", inside.alias("withdrawn"))


def withdrawn_values(incoming: DataFrame, files: DataFrame) -> DataFrame:
    """Each ledger's distinct values that only its withdrawn files hold.

    ``incoming``: ``file_path`` and the ledger columns of the imported files' rows."""
    marked = lookup(files.select("file_path", "withdrawn"), "file_path")(incoming.select("file_path", *KEY))
    return marked.groupBy(*KEY).agg(F.every("withdrawn").alias("leaves")).where("leaves").select(*KEY)


def without_values(rows: DataFrame, leaving: DataFrame) -> DataFrame:
    """Ledger rows that equal none of ``leaving``, repeats kept; nulls equal nulls."""
    match = rows["ledger_name"] == leaving["ledger_name"]
    for name in LEDGER_COLUMNS:
        match &= rows[name].eqNullSafe(leaving[name])
    return rows.join(leaving, match, "left_anti")


def import_log(existing: DataFrame, incoming: DataFrame, files: DataFrame) -> DataFrame:
    """What each file adds when files are imported one after another.

    ``files``: ``file_path, ledger_name, received_at``.  A value counts as new
    in the first import that holds it, which is found for all imports by one
    grouping; the sizes of a ledger after each import are running sums over
    its files."""
    order = Window.partitionBy("ledger_name").orderBy("received_at", "file_path")
    numbered = files.select("file_path", "ledger_name", F.row_number().over(order).cast("long").alias("import_no"))
    placed = lookup(numbered.select("file_path", "import_no"), "file_path")(incoming.select("file_path", *KEY))
    values = placed.select("import_no", *KEY).unionByName(existing.select(F.lit(0).cast("long").alias("import_no"), *KEY))
    firsts = values.groupBy(*KEY).agg(F.min("import_no").alias("import_no"))
    new = firsts.groupBy("ledger_name", "import_no").agg(F.count("*").alias("n_new"))
    held = existing.groupBy("ledger_name").agg(F.count("*").alias("held"))
    known = new.where("import_no = 0").select("ledger_name", F.col("n_new").alias("known"))
    n_file = incoming.groupBy("file_path").agg(F.count("*").alias("n_file"))
    none = F.lit(0).cast("long")
    log = (numbered.join(n_file, "file_path", "left").join(new, ["ledger_name", "import_no"], "left")
           .join(held, "ledger_name", "left").join(known, "ledger_name", "left")
           .na.fill(0, ["n_file", "n_new", "held", "known"]))
    by_import = Window.partitionBy("ledger_name").orderBy("import_no")
    distinct_rows = F.col("known") + F.sum("n_new").over(by_import)
    as_it_is = (F.col("import_no") == 1) & (F.col("held") == none)
    log = log.withColumn("n_after", F.when(as_it_is, F.col("n_file")).otherwise(distinct_rows))
    return log.select("file_path", "ledger_name", "import_no",
                      F.coalesce(F.lag("n_after").over(by_import), "held").alias("n_before"),
                      "n_file", "n_new", "n_after")
