"""Published ledgers in one folder, each read back through its own mapping.

``data/version=<v>/ledger_name=<name>/`` holds a ledger as one run wrote it,
``mapping/`` beside it its header and column mapping, and ``imported/`` the files
that the run took in or withdrew.  A run becomes visible by a numbered entry in
``commits/``, which is made by a rename that fails if another run has the
number.  The entries are the pointers to the ledgers: each ledger's current
version is the one of the last entry that holds it.  A run that stops halfway
leaves no entry and so changes nothing.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterable

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.formatting import format_plain_amount
from ..operators.sizing import broadcast_if_small
from ..operators.versions import published_rows, version_layouts
from .writers import CSV_OPTIONS

LEDGER_HEADER = ("Date", "Amount", "Description")
# Where a written ledger's columns come from; stored beside each ledger.
LEDGER_MAPPING = {"header": LEDGER_HEADER, "columns": [
    {"source": "Date", "target": "Date", "format": "%Y-%m-%d"},
    {"source": "Amount", "target": "Amount", "format": None},
    {"source": "Description", "target": "Description", "format": None}]}
_MAPPING = "header array<string>, columns array<struct<source:string,target:string,format:string>>, written_at timestamp"

# An empty text is written as "" and a null as nothing.  The reader takes what is missing
# for a character that no text holds, or it would take both for null.
_WRITE = {**CSV_OPTIONS, "emptyValue": '""'}
_READ = {**CSV_OPTIONS, "nullValue": "\u0000"}
_FILES = "file_path string, ledger_name string, withdrawn boolean"


class LedgersMovedError(RuntimeError):
    """Another run published some of the same ledgers since this one read them."""


class LedgerStore:
    """The ledgers below ``root``; ``fmt`` is ``csv`` or ``parquet``."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "csv"):
        if fmt not in ("csv", "parquet"):
            raise ValueError(f"unsupported ledger format: {fmt}")
        self.spark, self.root, self.fmt = spark, root.rstrip("/"), fmt

    def commits(self) -> dict[int, str]:
        """The version that each commit made visible; there is one commit a run."""
        try:
            found = self.spark.read.text(f"{self.root}/commits").select(F.col("_metadata.file_name"), "value").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        return {int(name): version for name, version in sorted(found)}

    def current(self, commits: dict[int, str] | None = None) -> DataFrame:
        """The current version of each ledger: ``version_path, ledger_name, written_at, header, sidecar``.

        ``commits`` fixes the state to look at; without it, it is the newest one.
        """
        commits = self.commits() if commits is None else commits
        numbered = self.spark.createDataFrame([(n, v) for n, v in commits.items()], "number long, version string")
        mapping = self._scan("mapping", "value string", "text", commits.values())
        newest = (mapping.join(F.broadcast(numbered), "version").groupBy("ledger_name")   # one row a run
                  .agg(F.max_by(F.struct("version", "value"), "number").alias("newest")))
        return newest.select("newest.version", "ledger_name", F.from_json("newest.value", _MAPPING).alias("m")).select(
            self._path().alias("version_path"), "ledger_name", "m.written_at", "m.header", F.col("m.columns").alias("sidecar"))

    def lines(self, current: DataFrame) -> DataFrame:
        """``version_path, line_no, cells`` of the ledgers in ``current``, cells as text."""
        versions = [r[0] for r in current.select(F.split("version_path", "/")[0]).distinct().collect()]   # one row a run
        if self.fmt == "csv":
            cells = F.array(*LEDGER_HEADER)
            rows = self._scan("data", ", ".join(f"{c} string" for c in LEDGER_HEADER), "csv", versions)
        else:
            cells = F.array(F.date_format("Date", "yyyy-MM-dd"), F.col("Amount").cast("string"), "Description")
            rows = self._scan("data", "Date date, Amount decimal(18,2), Description string", "parquet", versions)
        rows = rows.select(self._path().alias("version_path"), F.monotonically_increasing_id().alias("line_no"),
                           cells.alias("cells"))
        return rows.join(broadcast_if_small(current.select("version_path")), "version_path", "left_semi")

    def read(self) -> DataFrame:
        """``ledger_name, date, amount, description`` of all current ledgers."""
        current = self.current()
        return published_rows(self.lines(current), version_layouts(current)).drop("version_path", "line_no")

    def imported(self, commits: dict[int, str] | None = None) -> DataFrame:
        """``file_path, ledger_name, withdrawn`` of every file that published runs took in."""
        commits = self.commits() if commits is None else commits
        entries = self._scan("imported", _FILES, "parquet", commits.values())
        return entries.groupBy("file_path", "ledger_name").agg(
            F.coalesce(F.bool_or("withdrawn"), F.lit(False)).alias("withdrawn"))

    def publish(self, ledgers: DataFrame, imported: DataFrame | None = None, seen: dict[int, str] | None = None,
                replaced: DataFrame | None = None) -> str:
        """Write ledgers whole and make them current, all at once; returns their version.

        ``ledgers``: ``ledger_name, date, amount, description``.  Rows are written
        newest date first, null dates first; a large ledger has several part files
        that are in that order when read by name.  ``seen``: the commits that the
        ledgers were made from; if a later one holds one of them, nothing
        changes and ``LedgersMovedError`` is raised.  ``replaced``: ``ledger_name,
        written_at`` of ledgers that keep the time of the version they replace;
        they are published even if no row of them is left.
        """
        seen = self.commits() if seen is None else seen
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        order = ["ledger_name", F.desc_nulls_first("date"), "amount", "description"]
        ordered = ledgers.repartitionByRange(*order).sortWithinPartitions(*order)
        if self.fmt == "csv":
            values = (F.date_format("date", "yyyy-MM-dd"), format_plain_amount("amount"), F.col("description"))
        else:
            values = (F.col("date"), F.col("amount"), F.col("description"))
        data = ordered.select("ledger_name", *(v.alias(c) for v, c in zip(values, LEDGER_HEADER)))
        place = f"version={version}"
        data.write.partitionBy("ledger_name").options(**(_WRITE if self.fmt == "csv" else {})).format(self.fmt).save(
            f"{self.root}/data/{place}")
        now = time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime())
        written = self._scan("data", ", ".join(f"{c} string" for c in LEDGER_HEADER), self.fmt, [version])
        if replaced is None:
            replaced = self.spark.createDataFrame([], "ledger_name string, written_at timestamp")
        names = (written.select("ledger_name", F.lit(None).cast("timestamp").alias("written_at")).distinct()
                 .unionByName(replaced.select("ledger_name", "written_at"))
                 .groupBy("ledger_name").agg(F.max("written_at").alias("written_at")))
        mapping = F.from_json(F.lit(json.dumps(LEDGER_MAPPING)), _MAPPING)
        kept = F.coalesce("written_at", F.lit(now).cast("timestamp"))
        value = F.to_json(mapping.withField("written_at", kept), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
        names.select("ledger_name", value.alias("value")).write.partitionBy("ledger_name").text(f"{self.root}/mapping/{place}")
        taken = self._scan("imported", _FILES, "parquet", []) if imported is None else imported
        withdrawn = F.col("withdrawn") if "withdrawn" in taken.columns else F.lit(False)
        taken.select("file_path", "ledger_name", withdrawn.alias("withdrawn")).write.parquet(f"{self.root}/imported/{place}")
        number = max(seen, default=0) + 1
        while not self._commit(number, version):
            other = self._scan("mapping", "value string", "text", [self.commits()[number]])
            if not other.join(names, "ledger_name", "left_semi").isEmpty():
                raise LedgersMovedError(f"{self.root}: another run published some of these ledgers; start again from them")
            number += 1
        return version

    def _path(self):
        return F.concat("version", F.lit("/"), "ledger_name")

    def _scan(self, part: str, schema: str, fmt: str, versions: Iterable[str]) -> DataFrame:
        """One part of some versions, with ``version`` and ``ledger_name`` from its folders."""
        base = f"{self.root}/{part}"
        schema += ", version string" if part == "imported" else ", version string, ledger_name string"
        paths = [f"{base}/version={v}" for v in versions]
        if not paths:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.options(**(_READ if fmt == "csv" else {})).option("basePath", base)
        return reader.schema(schema).format(fmt).load(paths)

    def _commit(self, number: int, version: str) -> bool:
        """Take a number for a version; false if another run has it."""
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        path = lambda name: jvm.org.apache.hadoop.fs.Path(f"{self.root}/commits/{name}")
        staged, final = path(f"_{version}"), path(f"{number:020d}")
        out = staged.getFileSystem(conf).create(staged, True)
        out.write(bytearray(version.encode()))
        out.close()
        files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(staged.getFileSystem(conf).getUri(), conf)
        never_replace = self.spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
        try:
            files.rename(staged, final, never_replace)
        except Py4JJavaError as error:
            if "FileAlreadyExists" not in error.java_exception.getClass().getName():
                raise
            files.delete(staged, False)
            return False
        return True
