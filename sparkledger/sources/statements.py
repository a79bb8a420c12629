"""Statement export rows in canonical columns, through each bank's mapping.

Each export file has a header and a bank; the bank's mapping names, for each
canonical column (``Date``, ``Amount``, ``Description``), the header name it
comes from and, for dates, a strftime format.  The mapping is resolved once
per file (``file_layouts``), then the large table of rows is joined to that
small per-file table and every cell is read with column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import (DEFAULT_DATE_FORMAT, amount_is_finite, amount_is_valid, date_is_valid,
                                 parse_amount, parse_date, present_text, strftime_regex)
from ..functions.patterns import reader_for
from ..operators.sizing import MAX_BROADCAST_ROWS, tasks_for

CANONICAL = ("Date", "Amount", "Description")
LINE_KEY = ["file_path", "line_no"]
# Lines of one file that are joined to its layout in the same task.
BLOCK_LINES = 50_000


def _mapping_entry(target: str) -> Column:
    """First mapping entry for ``target`` whose source is a header name."""
    usable = F.filter(
        F.col("columns"),
        lambda e: (e["target"] == F.lit(target)) & F.array_contains(F.col("header"), e["source"]),
    )
    return F.try_element_at(usable, F.lit(1))


def file_layouts(files: DataFrame, formats: DataFrame) -> DataFrame:
    """Per export file: where its canonical columns are and whether it is usable.

    Columns: ``file_path, ledger_name, bank, header, mapped, date_pos,
    amount_pos, description_pos`` (1-based, 0 when absent), ``date_format``,
    ``missing`` (absent canonical names, in canonical order), ``ok`` and
    ``reader`` (by extension).

    With a mapping, a canonical name is present when some entry targets it and
    its source is a header name (exact match); the cell is taken at the first
    header position equal to that source.  Without a mapping (no bank, or a
    bank without a row in ``formats``) the header must hold the canonical
    names themselves.
    """
    fmt = formats.select("bank", "columns", F.lit(True).alias("_has_mapping"))
    return resolve_layouts(files.join(fmt, on="bank", how="left"))


def resolve_layouts(files: DataFrame) -> DataFrame:
    """``file_layouts`` of files that carry their own mapping.

    ``columns`` holds the mapping and ``_has_mapping`` says whether there is one.
    """
    mapped = F.coalesce(F.col("_has_mapping"), F.lit(False))
    cols = {}
    for name in CANONICAL:
        entry = _mapping_entry(name)
        pos_mapped = F.coalesce(F.array_position(F.col("header"), entry["source"]), F.lit(0))
        pos_plain = F.coalesce(F.array_position(F.col("header"), F.lit(name)), F.lit(0))
        cols[name] = F.when(mapped, pos_mapped).otherwise(pos_plain)
    date_format = F.when(
        mapped, F.coalesce(_mapping_entry("Date")["format"], F.lit(DEFAULT_DATE_FORMAT))
    ).otherwise(F.lit(DEFAULT_DATE_FORMAT))
    missing = F.filter(
        F.array(*[F.when(cols[n] == 0, F.lit(n)) for n in CANONICAL]),
        lambda x: x.isNotNull(),
    )
    return files.select(
        "file_path", "ledger_name", "bank", "header",
        mapped.alias("mapped"),
        cols["Date"].cast("int").alias("date_pos"),
        cols["Amount"].cast("int").alias("amount_pos"),
        cols["Description"].cast("int").alias("description_pos"),
        date_format.alias("date_format"),
        strftime_regex(date_format).alias("date_regex"),
        missing.alias("missing"),
        (F.size(missing) == 0).alias("ok"),
        reader_for("file_path").alias("reader"),
    )


def required_column_audit(files: DataFrame, formats: DataFrame) -> DataFrame:
    """``file_path, missing, ok`` for every export file."""
    return file_layouts(files, formats).select("file_path", "missing", "ok")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One copy of every ``(file_path, line_no)``.

    Repeated deliveries of a line are identical, so a plain ``distinct`` over
    the whole row removes them; unlike ``dropDuplicates`` on the key it stays
    a hash aggregation (no sort) even though ``cells`` is an array.  Rows are
    dealt first, to as many tasks as they need, so that a task's hash table
    does not grow with the input.
    """
    return lines.select("file_path", "line_no", "cells").repartition(tasks_for(lines), *LINE_KEY).distinct()


def lines_with_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """``distinct_lines`` joined to the columns of their file; lines of other files are left out.

    ``files`` has one row per ``file_path``.  It is broadcast while it is
    small.  Beyond that, lines meet their file in blocks of ``BLOCK_LINES``
    line numbers, so that a file with a large share of all lines is spread
    over tasks as well.
    """
    if files.limit(MAX_BROADCAST_ROWS + 1).count() <= MAX_BROADCAST_ROWS:
        # Lines of other files are dropped before the deduplication shuffle.
        wanted = lines.join(F.broadcast(files.select("file_path")), "file_path", "left_semi")
        return distinct_lines(wanted).join(F.broadcast(files), "file_path")
    block = F.coalesce(F.floor(F.col("line_no") / BLOCK_LINES), F.lit(0)).alias("_block")
    blocks = lines.select("file_path", block).distinct().join(files, "file_path")
    rows = lines.select("file_path", "line_no", "cells", block).repartition(tasks_for(lines), "file_path", "_block").distinct()
    return rows.join(blocks.hint("shuffle_hash"), ["file_path", "_block"]).drop("_block")


def _cell(pos_col: str) -> Column:
    """Cell at a 1-based position; NULL when the position is 0 or the row is short."""
    pos = F.col(pos_col)
    return F.when(pos > 0, F.get(F.col("cells"), pos - 1))


def checked_statement_rows(lines: DataFrame, layouts: DataFrame,
                           keep_cells: bool = True, blank_text: bool = False) -> DataFrame:
    """Rows of usable files with mapped texts, parsed values and validity flags.

    Blank descriptions are null, or stay as they are with ``blank_text``."""
    return check_rows(lines_with_files(lines, usable_layouts(layouts)), keep_cells, blank_text)


def usable_layouts(layouts: DataFrame) -> DataFrame:
    """Layouts of files whose header has every canonical column."""
    return layouts.where("ok").select(
        "file_path", "ledger_name", "date_pos", "amount_pos", "description_pos",
        "date_format", "date_regex", "reader")


def check_rows(rows: DataFrame, keep_cells: bool = True, blank_text: bool = False) -> DataFrame:
    """Read the canonical cells of rows already joined to their file layout.

    Works on batch and streaming DataFrames alike.
    """
    date_text = _cell("date_pos")
    amount_text = _cell("amount_pos")
    desc_text = _cell("description_pos")
    kept = ["cells"] if keep_cells else []
    return rows.select(
        "file_path", "line_no", "ledger_name", *kept, "reader",
        date_text.alias("date_text"),
        amount_text.alias("amount_text"),
        parse_date(date_text, regex=F.col("date_regex")).alias("date"),
        parse_amount(amount_text).alias("amount"),
        (desc_text if blank_text else F.when(present_text(desc_text).isNotNull(), desc_text)).alias("description"),
        date_is_valid(date_text, regex=F.col("date_regex")).alias("date_ok"),
        amount_is_valid(amount_text).alias("amount_ok"),
        amount_is_finite(amount_text).alias("amount_finite"),
    )


def mapped_statement_rows(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Statement rows in canonical columns.

    ``file_path, line_no, ledger_name, date, amount decimal(18,2),
    description``; rows with an unreadable date or amount are left out (see
    ``statement_rejects``).
    """
    checked = checked_statement_rows(lines, layouts, keep_cells=False)
    return (checked.where(F.col("date_ok") & F.col("amount_ok"))
            .select("file_path", "line_no", "ledger_name", "date", "amount", "description"))


def statement_rejects(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Quarantine: ``file_path, line_no, reason, cells`` of unreadable rows."""
    checked = checked_statement_rows(lines, layouts)
    return (checked.where(~(F.col("date_ok") & F.col("amount_ok")))
            .select("file_path", "line_no",
                    F.when(~F.col("date_ok"), F.lit("date")).otherwise(F.lit("amount"))
                    .alias("reason"),
                    "cells"))


def statement_dates(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Date cell of every row of files that have a Date column, parsed.

    ``ok`` is false only when the text is present and does not parse.
    """
    rows = lines_with_files(lines, layouts.where(F.col("date_pos") > 0).select("file_path", "date_pos", "date_regex"))
    text = _cell("date_pos")
    return rows.select(
        "file_path", "line_no",
        text.alias("date_text"),
        parse_date(text, regex=F.col("date_regex")).alias("date"),
        date_is_valid(text, regex=F.col("date_regex")).alias("ok"),
    )


RAW_VALUES_SQL = """
CASE WHEN size(header) > 0 THEN
  map_from_entries(transform(
    filter(
      transform(sequence(1, size(header)),
                i -> named_struct('k', header[i - 1],
                                  'v', coalesce(try_element_at(cells, i), ''),
                                  'i', i)),
      e -> e.k IS NOT NULL
           AND e.i = size(header) - array_position(reverse(header), e.k) + 1),
    e -> struct(e.k, e.v)))
ELSE CAST(map() AS map<string,string>) END
"""


def raw_statement_rows(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Every row as a map of header name to text, like a plain CSV reader.

    Null or missing cells map to ``''``; when a header repeats a name the
    later position wins; cells beyond the header are dropped.
    """
    rows = lines_with_files(lines, files.select("file_path", "header"))
    return rows.select("file_path", "line_no", F.expr(RAW_VALUES_SQL).alias("values"))
