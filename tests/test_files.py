"""File scans and writers: round trips through real files in a scratch folder."""

import csv
import glob
import json
import os

import pyarrow as pa
import pyarrow.feather as feather
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from sparkledger.sources import files as fs


def _write_csv(path, header, rows):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="", encoding="utf-8") as fh:
        w = csv.writer(fh)
        w.writerow(header)
        w.writerows(rows)


def test_snapshot_folder_round_trip(spark, small, workdir):
    lines = pq.read_table(os.path.join(small, "snapshot_lines.parquet")).to_pylist()
    by_file = {}
    for r in sorted(lines, key=lambda r: (r["file_path"], r["line_no"])):
        by_file.setdefault(r["file_path"], {})[r["line_no"]] = r
    for path, rows in by_file.items():
        _write_csv(os.path.join(workdir, path), ["Date", "Amount", "Account Name"],
                   [[r["date"], r["amount"], r["account_name"]] for r in rows.values()])
    listing = fs.list_files(spark, workdir)
    assert sorted(r[0] for r in listing.select("file_path").collect()) == sorted(by_file)
    read = fs.read_snapshot_lines(spark, workdir).collect()
    got = {}
    for r in read:
        got.setdefault(r["file_path"], []).append((r["line_no"], r["date"], r["amount"], r["account_name"]))
    for path, rows in by_file.items():
        ordered = [tuple(x[1:]) for x in sorted(got[path])]
        want = [(r["date"] or None, r["amount"] or None, r["account_name"] or None) for r in rows.values()]
        assert [tuple(v or None for v in t) for t in ordered] == want, path


def test_manifest_file(spark, workdir):
    path = os.path.join(workdir, "accounts.txt")
    with open(path, "w") as fh:
        fh.write("a.csv\n\n  ./b.csv \n\tc.csv\n")
    rows = [(r["line_no"], r["entry"]) for r in fs.read_manifest(spark, path).orderBy("line_no").collect()]
    assert rows == [(1, "a.csv"), (2, ""), (3, "  ./b.csv "), (4, "\tc.csv")]


def test_export_readers_by_extension(spark, workdir):
    header = ["Posted", "Value", "Memo"]
    rows = [["01/05/2023", "-4.50", "Coffee"], ["1/6/2023", "-20.00", 'Books, "used"'],
            ["01/07/2023", "1,000.10", "Line\nbreak"]]
    _write_csv(os.path.join(workdir, "x", "a.csv"), header, rows)
    table = pa.table({h: [r[i] for r in rows] for i, h in enumerate(header)})
    pq.write_table(table, os.path.join(workdir, "x", "b.parquet"))
    pq.write_table(table.slice(0, 1), os.path.join(workdir, "x", "b2.parquet"))
    pq.write_table(pa.table({"Other": ["z"]}), os.path.join(workdir, "x", "b3.parquet"))
    feather.write_feather(table, os.path.join(workdir, "x", "c.feather"))
    spark.createDataFrame(rows, "Posted string, Value string, Memo string").coalesce(1) \
        .write.format("org.apache.spark.sql.avro.AvroFileFormat").save(os.path.join(workdir, "x", "d.avro"))
    avro_part = glob.glob(os.path.join(workdir, "x", "d.avro", "*.avro"))[0]
    names = ["x/a.csv", "x/b.parquet", "x/c.feather", os.path.relpath(avro_part, workdir)]
    files, lines = fs.read_export_files(spark, workdir, names + ["x/b2.parquet", "x/b3.parquet"])
    headers = {r["file_path"]: r["header"] for r in files.collect()}
    assert headers == {**{n: header for n in names}, "x/b2.parquet": header, "x/b3.parquet": ["Other"]}
    got = {}
    for r in lines.collect():
        got.setdefault(r["file_path"], []).append((r["line_no"], r["cells"]))
    for n in names:
        cells = [c for _, c in sorted(got[n])]
        assert sorted(cells) == sorted(rows), n
    assert [c for _, c in got["x/b2.parquet"]] == [rows[0]]
    assert [c for _, c in got["x/b3.parquet"]] == [["z"]]
    with pytest.raises(ValueError):
        fs.read_export_files(spark, workdir, ["x/e.xlsx"])
    assert fs.glob_export_files(spark, workdir, "x/*.csv") == ["x/a.csv"]
    assert fs.glob_export_files(spark, workdir, "y/*") == []
    mapping = spark.createDataFrame(
        [([("Posted", "Date", "%m/%d/%Y"), ("Value", "Amount", None), ("Memo", "Description", None)],)],
        "columns array<struct<source:string,target:string,format:string>>")
    mapped = fs.read_mapped_csv(spark, os.path.join(workdir, "x", "a.csv"), mapping).collect()
    assert sorted(str(r["amount"]) for r in mapped) == ["-20.00", "-4.50", "1000.10"]


def _write_text(path, text):
    with open(path, "w", newline="", encoding="utf-8") as fh:
        fh.write(text)


def test_only_files_with_broken_lines_are_read_whole(spark, workdir):
    """Made-up exports: one is plain and large, one has line breaks inside header and cells."""
    rows = [[f"{i % 28 + 1:02d}.01.2024", str(i), f"Shop {i}, north"] for i in range(20_000)]
    _write_csv(os.path.join(workdir, "plain+1 %.csv"), ["Day", "Sum", "Text"], rows)
    odd = [["1", "a\nb", "x,y"], ["2", 'say "so"\nnow', "z"]]
    _write_csv(os.path.join(workdir, "broken.csv"), ["No\n.", "Own\ntext", "Description"], odd)
    _write_text(os.path.join(workdir, "empty.csv"), "")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        files, lines = fs.read_export_files(spark, workdir, ["plain+1 %.csv", "broken.csv", "empty.csv"])
        assert {r["file_path"]: r["header"] for r in files.collect()} == {
            "plain+1 %.csv": ["Day", "Sum", "Text"], "broken.csv": ["No\n.", "Own\ntext", "Description"]}
        got = lines.withColumn("task", F.spark_partition_id()).orderBy("line_no").collect()
        assert [r["cells"] for r in got if r["file_path"] == "plain+1 %.csv"] == rows
        assert [r["cells"] for r in got if r["file_path"] == "broken.csv"] == odd
        assert len({r["task"] for r in got if r["file_path"] == "plain+1 %.csv"}) > 4
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_files_are_read_through_the_mapping_beside_them(spark, workdir):
    os.makedirs(os.path.join(workdir, "in"))
    _write_csv(os.path.join(workdir, "in", "a.csv"), ["Text", "Day", "Sum"], [["Tea", "03.02.2024", "-2.50"]])
    _write_text(os.path.join(workdir, "in", "a.csv.mapping.json"), json.dumps({"columns": [
        {"source": "Day", "target": "Date", "format": "%d.%m.%Y"}, {"source": "Sum", "target": "Amount"},
        {"source": "Text", "target": "Description"}]}))
    _write_csv(os.path.join(workdir, "in", "b.csv"), ["Date", "Amount", "Description"], [["2024-02-04", "1", "Pay"]])
    _write_csv(os.path.join(workdir, "in", "c.csv"), ["Date", "Amount", "Description"], [["2024-02-04", "1", "Pay"]])
    _write_text(os.path.join(workdir, "in", "c.csv.mapping.json"), "not a mapping")
    read = fs.read_mapped_files(spark, workdir, ["in/a.csv", "in/b.csv", "in/c.csv"])
    want = ["2024-02-03", "-2.50", "Tea"]
    assert sorted([r["file_path"], str(r["date"]), str(r["amount"]), r["description"]] for r in read.collect()) == [
        ["in/a.csv", *want], ["in/b.csv", "2024-02-04", "1.00", "Pay"]]
    one = fs.read_mapped_csv(spark, os.path.join(workdir, "in", "a.csv")).first()
    assert [str(one["date"]), str(one["amount"]), one["description"]] == want
