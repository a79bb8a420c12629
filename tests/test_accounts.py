"""Balance report on small hand-made tables (made up for the test)."""

import datetime as dt
from decimal import Decimal
from sparkledger.sources.snapshots import snapshot_rejects


def _tables(spark):
    manifest = spark.createDataFrame(
        [(1, "checking.csv"), (2, "   "), (3, "  ./card.csv\t"), (4, "missing.csv"),
         (5, "empty.csv"), (6, "savings.csv"), (7, "mixed.csv"), (8, "card.csv")],
        "line_no bigint, entry string")
    files = spark.createDataFrame(
        [(p, 10, dt.datetime(2024, 1, 1)) for p in
         ["checking.csv", "card.csv", "empty.csv", "savings.csv", "mixed.csv", "unlisted.csv"]],
        "file_path string, size_bytes bigint, modified_at timestamp")
    lines = spark.createDataFrame([
        ("checking.csv", 1, "2023-12-19", "1,234.56", "Checking"),
        ("checking.csv", 2, "2023-11-01", "900.00", "Checking"),
        ("checking.csv", 2, "2023-11-01", "900.00", "Checking"),
        ("card.csv", 1, "2023-12-01", "-200.25", "Card"),
        ("card.csv", 2, "2023-12-01", " -250.75 ", "Card"),
        ("card.csv", 3, "yesterday", "1.00", "Card"),
        ("savings.csv", 1, "2023-10-31", "5000.00", "Savings"),
        ("savings.csv", 2, None, "1.00", "Savings"),
        ("savings.csv", 3, "2023-10-30", "n/a", "Savings"),
        ("mixed.csv", 1, "2023-09-01", "10.00", "Old Wallet"),
        ("mixed.csv", 2, "2023-09-02", "40.00", "Wallet"),
        ("unlisted.csv", 1, "2023-09-02", "40.00", "Other"),
    ], "file_path string, line_no bigint, date string, amount string, account_name string")
    cats = spark.createDataFrame([("Checking", "cash"), ("Savings", "cash"), ("Card", "credit")],
                                 "account_name string, account_type string")
    return manifest, files, lines, cats


def test_rejects(spark):
    _, _, lines, _ = _tables(spark)
    got = {(r["file_path"], r["line_no"]): r["reason"] for r in snapshot_rejects(lines).collect()}
    assert got == {("card.csv", 3): "date", ("savings.csv", 3): "amount"}
