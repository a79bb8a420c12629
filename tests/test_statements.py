"""Statement mapping rules on small rows made up for the test."""

import datetime as dt
from decimal import Decimal

from sparkledger.operators import audits
from sparkledger.sources import statements as st

FILES = "file_path string, ledger_name string, bank string, header array<string>"
FORMATS = "bank string, columns array<struct<source:string,target:string,format:string>>"
LINES = "file_path string, line_no bigint, cells array<string>"


def _formats(spark):
    return spark.createDataFrame([
        ("keystone", [("Posted", "Date", "%m/%d/%Y"), ("Value", "Amount", None), ("Memo", "Description", None)]),
        ("selfish", [("B", "Date", None), ("C", "C", None)]),
    ], FORMATS)


def test_renamed_headers(spark):
    files = spark.createDataFrame([
        ("a.csv", "l", "selfish", ["A", "B", "C"]),
        ("b.csv", "l", "keystone", ["Posted", "Memo", "Extra"]),
        ("c.csv", "l", "harbor", ["Date", "Amount"]),
        ("d.csv", "l", None, ["X"]),
    ], FILES)
    got = {r[0]: r[1] for r in audits.renamed_headers(files, _formats(spark)).collect()}
    assert got == {"a.csv": ["A", "Date", "C"], "b.csv": ["Extra", "Date", "Description"],
                   "c.csv": ["Date", "Amount"], "d.csv": ["X"]}


def test_layouts_and_mapping(spark):
    files = spark.createDataFrame([
        ("k.csv", "led", "keystone", ["Posted", "Value", "Memo", "Balance"]),
        ("lower.csv", "led", "keystone", ["posted", "Value", "Memo"]),
        ("plain.parquet", "led", None, ["Description", "Date", "Amount"]),
        ("notes.csv", "led", "harbor", ["Date", "Amount", "Notes"]),
    ], FILES)
    lay = {r["file_path"]: r for r in st.file_layouts(files, _formats(spark)).collect()}
    assert lay["k.csv"]["missing"] == [] and lay["k.csv"]["ok"]
    assert lay["lower.csv"]["missing"] == ["Date"]
    assert lay["plain.parquet"]["ok"] and lay["plain.parquet"]["reader"] == "parquet"
    assert lay["notes.csv"]["missing"] == ["Description"]
    lines = spark.createDataFrame([
        ("k.csv", 1, ["1/6/2023", "1,234.56", "  Coffee  ", "9"]),
        ("k.csv", 1, ["1/6/2023", "1,234.56", "  Coffee  ", "9"]),
        ("k.csv", 2, ["02/30/2023", "1.00", "Bad date"]),
        ("k.csv", 3, ["", "abc", "Bad amount"]),
        ("k.csv", 4, ["01/07/2023", "1e2"]),
        ("k.csv", 5, [None, " ", "   "]),
        ("plain.parquet", 1, ["Rent", "2023-01-01", "-800"]),
    ], LINES)
    layouts = st.file_layouts(files, _formats(spark))
    mapped = {(r["file_path"], r["line_no"]): (r["date"], r["amount"], r["description"])
              for r in st.mapped_statement_rows(lines, layouts).collect()}
    assert mapped == {
        ("k.csv", 1): (dt.date(2023, 1, 6), Decimal("1234.56"), "  Coffee  "),
        ("k.csv", 4): (dt.date(2023, 1, 7), Decimal("100.00"), None),
        ("k.csv", 5): (None, None, None),
        ("plain.parquet", 1): (dt.date(2023, 1, 1), Decimal("-800.00"), "Rent"),
    }
    rejects = {(r["file_path"], r["line_no"]): r["reason"]
               for r in st.statement_rejects(lines, layouts).collect()}
    assert rejects == {("k.csv", 2): "date", ("k.csv", 3): "amount"}


def test_raw_rows(spark):
    files = spark.createDataFrame([("r.csv", "l", None, ["A", "B", "A"]), ("e.csv", "l", None, [])], FILES)
    lines = spark.createDataFrame([("r.csv", 1, ["1", None, "3", "4"]), ("r.csv", 2, ["x"]),
                                   ("e.csv", 1, ["z"])], LINES)
    got = {(r[0], r[1]): r[2] for r in st.raw_statement_rows(lines, files).collect()}
    assert got == {("r.csv", 1): {"A": "3", "B": ""}, ("r.csv", 2): {"A": "", "B": ""},
                   ("e.csv", 1): {}}
