"""Scans of real files: manifests, snapshot CSVs, categories and exports.

These readers turn a folder of files into the same tables the jobs read
(``balance_manifest``, ``snapshot_files``, ``snapshot_lines``,
``account_categories``, ``statement_files``, ``statement_lines``), so every
job runs unchanged on either.  One scan per format reads all files of that
format at once; ``_metadata.file_path`` keeps each row's file.  Row order
within a file comes from the scan: the file split's start offset, then a
monotonically increasing id, both taken at the scan.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.patterns import matches_glob, reader_for

CSV_READ = {"escape": '"', "mode": "PERMISSIVE"}

# A file's column mapping lies beside it, under the file's name with this added.
MAPPING_SUFFIX = ".mapping.json"

AVRO_FORMATS = ("avro", "org.apache.spark.sql.avro.AvroFileFormat")


def _relative(path_col, folder: str):
    prefix = folder.rstrip("/") + "/"
    return F.regexp_replace(F.col(path_col), "^" + _quote_re(_uri(prefix)), "")


def _uri(path: str) -> str:
    return "file:" + os.path.abspath(path) + ("/" if path.endswith("/") else "") \
        if "://" not in path and not path.startswith("file:") else path


def _quote_re(text: str) -> str:
    return "\\Q" + text + "\\E"


def _decoded(col):
    """``_metadata.file_path`` is percent-encoded, but for plus signs; decode it."""
    return F.url_decode(F.replace(col, F.lit("+"), F.lit("%2B")))


def list_files(spark: SparkSession, folder: str, pattern: str | None = None) -> DataFrame:
    """``file_path, size_bytes, modified_at`` of every file below ``folder``.

    Uses the binary-file source without reading contents (only the listing
    columns are selected).  ``file_path`` is relative to ``folder``;
    ``pattern``, when given, keeps only paths matching it.
    """
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
               .load(folder).select("path", "length", "modificationTime"))
    out = listing.select(_relative("path", folder).alias("file_path"),
                         F.col("length").alias("size_bytes"),
                         F.col("modificationTime").alias("modified_at"))
    out = out.select(_decoded(F.col("file_path")).alias("file_path"), "size_bytes", "modified_at")
    return out.where(matches_glob("file_path", pattern)) if pattern else out


def read_manifest(spark: SparkSession, manifest_path: str) -> DataFrame:
    """``line_no, entry``: the manifest's lines in order, numbered from 1.

    A manifest is a short list of paths, read whole as one text value.
    """
    text = spark.read.text(manifest_path, wholetext=True)
    body = F.regexp_replace(F.col("value"), r"\r?\n$", "")
    lines = text.select(F.posexplode(F.split(body, r"\r?\n")).alias("pos", "entry"))
    return lines.select((F.col("pos") + 1).cast("long").alias("line_no"), "entry")


def _scan_order(df: DataFrame) -> DataFrame:
    return df.withColumn("_block", F.col("_metadata.file_block_start")).withColumn(
        "_seq", F.monotonically_increasing_id())


def _csv_groups(spark: SparkSession, targets: list[str], **options: str) -> list[tuple[bool, list[str]]]:
    """Paths of the CSV files in ``targets``, as ``(multi_line, paths)``.

    Only a record with a line break inside quotes spans lines, and its first
    line then has an odd number of quotes.  Files without such a line can be
    split among tasks; the others are read by one task each.  Files without
    any line are left out.
    """
    odd = F.max(F.regexp_count("value", F.lit('"')) % 2)
    lines = spark.read.options(**options).text(targets)
    found = (lines.select(F.col("_metadata.file_path").alias("path"), "value").groupBy("path")
             .agg(odd.alias("odd")).select(_decoded(F.col("path")), "odd").collect())   # one row a file
    groups = [(bool(multi), sorted(path for path, odd in found if odd == multi)) for multi in (0, 1)]
    return [(multi, paths) for multi, paths in groups if paths]


def _read_csv(spark: SparkSession, groups: list[tuple[bool, list[str]]], schema: str, header: bool) -> DataFrame:
    """The records of all ``groups`` with ``_path``, ``_block`` and ``_seq`` in scan order."""
    reader = spark.read.options(**CSV_READ).option("header", header).schema(schema)
    scans = []
    for multi, paths in groups:
        rows = reader.option("multiLine", multi).csv(paths)
        # A bare line feed inside quotes hides from the reader that records end in CR LF.
        cells = [F.regexp_replace(c, r"\r\z", "").alias(c) if multi else F.col(c) for c in rows.columns]
        scans.append(_scan_order(rows).select(*cells, "_block", "_seq", F.col("_metadata.file_path").alias("_path")))
    return reduce(DataFrame.unionByName, scans) if scans else spark.createDataFrame(
        [], schema + ", _block long, _seq long, _path string")


def read_snapshot_lines(spark: SparkSession, folder: str, paths: list[str] | None = None) -> DataFrame:
    """``file_path, line_no, date, amount, account_name`` as text from
    snapshot CSVs (header ``Date,Amount,Account Name``, bound by position).

    ``line_no`` orders rows within a file (scan order) but is not dense.
    """
    schema = "date string, amount string, account_name string"
    if paths:
        groups = _csv_groups(spark, [os.path.join(folder, p) for p in paths])
    else:
        groups = _csv_groups(spark, [folder], recursiveFileLookup="true", pathGlobFilter="*.csv")
    return _read_csv(spark, groups, schema, header=True).select(
        _decoded(_relative("_path", folder)).alias("file_path"), F.col("_seq").alias("line_no"),
        "date", "amount", "account_name")


def read_categories(spark: SparkSession, path: str) -> DataFrame:
    """``account_name, account_type`` from the categories CSV (header row)."""
    return (spark.read.options(**CSV_READ).option("header", "true")
            .schema("account_name string, account_type string").csv(path))


def read_mappings(spark: SparkSession, folder: str) -> DataFrame:
    """``file_path, columns`` of every file below ``folder`` with a mapping beside it.

    The mapping of ``a.csv`` is ``a.csv.mapping.json``: ``{"columns": [{"source",
    "target", "format"}]}``.  One that can't be read has null ``columns``.
    """
    found = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*" + MAPPING_SUFFIX)
             .text(folder, wholetext=True))
    path = _decoded(_relative("_metadata.file_path", folder))
    columns = F.from_json("value", "columns array<struct<source:string,target:string,format:string>>")["columns"]
    return found.select(F.regexp_replace(path, _quote_re(MAPPING_SUFFIX) + "$", "").alias("file_path"),
                        columns.alias("columns"))


def read_mapped_files(spark: SparkSession, folder: str, paths: list[str],
                      mappings: DataFrame | None = None) -> DataFrame:
    """Export files as ``file_path, line_no, date, amount, description``.

    Each file is read through its row in ``mappings`` (``file_path, columns``),
    by default the mapping that lies beside it.  A file without one needs the
    columns ``Date``, ``Amount`` and ``Description``.  Files that lack a column
    give no rows.
    """
    from . import statements as st
    files, lines = read_export_files(spark, folder, paths)
    mappings = read_mappings(spark, folder) if mappings is None else mappings
    none = F.lit(None).cast("string")
    known = files.join(mappings.select("file_path", "columns", F.lit(True).alias("_has_mapping")), "file_path", "left")
    layouts = st.resolve_layouts(known.withColumns({"bank": none, "ledger_name": none}))
    return st.mapped_statement_rows(lines, layouts).drop("ledger_name")


def read_mapped_csv(spark: SparkSession, path: str, mapping: DataFrame | None = None) -> DataFrame:
    """One bank CSV in canonical columns through ``mapping`` (one row of
    ``columns array<struct<source,target,format>>``) or the one beside the file."""
    folder, name = os.path.dirname(path) or ".", os.path.basename(path)
    given = None if mapping is None else mapping.select(F.lit(name).alias("file_path"), "columns")
    return read_mapped_files(spark, folder, [name], given).drop("file_path")


def _header_width(spark: SparkSession, groups: list[tuple[bool, list[str]]]) -> int:
    """At least as many columns as the widest header has.

    Read with one column, a record of several is kept as text too, so its
    commas can be counted although it may span lines.
    """
    schema = "c0 string, _record string"
    reader = spark.read.options(**CSV_READ).option("columnNameOfCorruptRecord", "_record").schema(schema)
    widest = 1
    for multi, paths in groups:
        records = _scan_order(reader.option("multiLine", multi).csv(paths))
        first = records.groupBy(F.col("_metadata.file_path")).agg(
            F.min_by(F.struct("c0", F.regexp_count("_record", F.lit(",")).alias("commas")),
                     F.struct("_block", "_seq")).alias("first"))
        widest = max(widest, (first.agg(F.max("first.commas")).first()[0] or 0) + 1)
    return widest


def _csv_exports(spark: SparkSession, folder: str, paths: list[str]) -> tuple[DataFrame, DataFrame]:
    """Header and rows of CSV exports, every cell as text."""
    groups = _csv_groups(spark, [os.path.join(folder, p) for p in paths])
    widest = _header_width(spark, groups)
    raw = _read_csv(spark, groups, ", ".join(f"c{i} string" for i in range(widest)), header=False)
    cells = F.array(*[F.col(f"c{i}") for i in range(widest)])
    rows = raw.select(_decoded(_relative("_path", folder)).alias("file_path"), "_block", "_seq", cells.alias("_cells"))
    first = rows.groupBy("file_path").agg(F.min(F.struct("_block", "_seq")).alias("_first"))
    tagged = rows.join(first, "file_path").withColumn(
        "_is_header", F.struct("_block", "_seq") == F.col("_first"))
    named = F.transform(F.col("_cells"), lambda x, i: F.when(x.isNotNull(), i + 1))
    width = F.coalesce(F.array_max(named), F.lit(1))   # up to the last column with a name
    headers = tagged.where("_is_header").select(
        "file_path", F.slice("_cells", 1, F.greatest(width, F.lit(1))).alias("header"))
    body = (tagged.where(~F.col("_is_header")).join(headers, "file_path")
            .select("file_path", F.col("_seq").alias("line_no"),
                    F.slice("_cells", 1, F.size("header")).alias("cells")))
    return headers, body


def _columnar_exports(df: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Header and rows of Parquet or Avro exports sharing one layout."""
    data_cols = [c for c in df.columns if not c.startswith("_")]
    rows = _scan_order(df).select(
        _decoded(_relative("_metadata.file_path", folder)).alias("file_path"),
        F.col("_seq").alias("line_no"),
        F.array(*[F.col(c).cast("string") for c in data_cols]).alias("cells"))
    header = rows.select("file_path").distinct().withColumn(
        "header", F.array(*[F.lit(c) for c in data_cols]))
    return header, rows


def _feather_rows(spark: SparkSession, folder: str, paths: list[str]) -> tuple[DataFrame, DataFrame]:
    """Feather (Arrow IPC) files, decoded on the executors with ``mapInArrow``."""
    blobs = spark.read.format("binaryFile").load([os.path.join(folder, p) for p in paths])
    out_schema = "file_path string, line_no bigint, header array<string>, cells array<string>"

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow.feather as feather
        import pyarrow as pa_
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(),
                                     batch.column("content").to_pylist()):
                table = feather.read_table(pa_.BufferReader(content))
                names = table.column_names
                cols = [table.column(n).cast(pa_.string()).to_pylist() for n in names]
                n = table.num_rows
                yield pa_.RecordBatch.from_pydict({
                    "file_path": [path] * n,
                    "line_no": list(range(1, n + 1)),
                    "header": [names] * n,
                    "cells": [[c[i] for c in cols] for i in range(n)],
                })

    decoded = blobs.select("path", "content").mapInArrow(decode, out_schema)
    rel = decoded.withColumn("file_path", _decoded(_relative("file_path", folder)))
    header = rel.select("file_path", "header").distinct()
    return header, rel.select("file_path", "line_no", "cells")


def read_export_files(spark: SparkSession, folder: str, paths: list[str]) -> tuple[DataFrame, DataFrame]:
    """Read export files of any supported extension.

    Returns ``(files, lines)`` shaped like ``statement_files`` (``file_path,
    header``) and ``statement_lines`` (``file_path, line_no, cells``).  Each
    reader scans all files of its format at once; a path whose extension no
    reader accepts raises ``ValueError``.
    """
    by_reader: dict[str, list[str]] = {}
    for p in paths:
        ext = p.rsplit(".", 1)[-1] if "." in os.path.basename(p) else None
        if ext not in ("csv", "parquet", "feather", "avro"):
            raise ValueError(f"Unsupported file extension: {p}")
        by_reader.setdefault(ext, []).append(p)
    parts = []
    if "csv" in by_reader:
        parts.append(_csv_exports(spark, folder, by_reader["csv"]))
    for group in _same_layout(spark, folder, by_reader.get("parquet", []), "parquet"):
        parts.append(_columnar_exports(
            spark.read.parquet(*[os.path.join(folder, p) for p in group]), folder))
    for group in _same_layout(spark, folder, by_reader.get("avro", []), "avro"):
        parts.append(_columnar_exports(
            _read_avro(spark, [os.path.join(folder, p) for p in group]), folder))
    if "feather" in by_reader:
        parts.append(_feather_rows(spark, folder, by_reader["feather"]))
    files = parts[0][0]
    lines = parts[0][1]
    for h, r in parts[1:]:
        files = files.unionByName(h)
        lines = lines.unionByName(r)
    return files, lines


def _read_avro(spark: SparkSession, path) -> DataFrame:
    last = None
    for fmt in AVRO_FORMATS:
        try:
            return spark.read.format(fmt).load(path)
        except Exception as exc:
            last = exc
    raise last


def _same_layout(spark: SparkSession, folder: str, paths: list[str], fmt: str) -> list[list[str]]:
    """Group self-describing files by their column layout (names and order).

    Only file footers or headers are read, one per file; each group is then
    scanned with a single reader, so a thousand exports of one bank are one
    scan rather than a thousand.
    """
    groups: dict[tuple, list[str]] = {}
    for p in paths:
        full = os.path.join(folder, p)
        schema = (spark.read.parquet(full) if fmt == "parquet" else _read_avro(spark, full)).schema
        key = tuple((f.name, f.dataType.simpleString()) for f in schema.fields)
        groups.setdefault(key, []).append(p)
    return list(groups.values())


def glob_export_files(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Relative paths below ``folder`` matching ``pattern`` (no match: empty)."""
    listing = list_files(spark, folder, pattern)
    return [r[0] for r in listing.orderBy("file_path").collect()]


def reader_audit(listing: DataFrame) -> DataFrame:
    """Reader per listed file by extension; files no reader accepts have NULL."""
    return listing.select("file_path", reader_for("file_path").alias("reader"))
