"""Rebuilt ledgers and spending per merchant, against plain Python."""

import os
from decimal import Decimal

import pytest

from sparkledger import tables as t
from sparkledger.functions.text import normalize_description


@pytest.fixture(params=["sf0.001", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def _entries(spark, root):
    entries = t.read_table(spark, root, t.LEDGER_ENTRIES)
    return entries.withColumn("amount", entries["amount"].cast("decimal(18,2)"))


def _normalized(spark, texts):
    table = spark.createDataFrame([(x,) for x in texts], "text string")
    return dict(map(tuple, table.select("text", normalize_description("text")).collect())) | {None: None}


def test_one_merchant_in_many_spellings(spark):
    from sparkledger.operators.spending import merchant_spending
    # Made-up bank texts.
    rows = [("a", "2024-01-03", "-2", "Tallpine Books #7105 RIVERTON"), ("a", "2024-01-30", "5", "TALLPINE BOOKS #0012"),
            ("a", "2024-01-30", "-1", "24 7 shop"), ("a", "2024-01-30", "-1", " ** "), ("a", None, "-1", "x")]
    table = spark.createDataFrame(rows, "ledger_name string, date string, amount string, description string").selectExpr(
        "ledger_name", "date(date) date", "decimal(amount) amount", "description")
    got = {r["merchant"]: (int(r["spent"]), int(r["received"]), r["n"]) for r in merchant_spending(table).collect()}
    assert got == {"tallpin book": (2, 5, 2), "24 7 shop": (1, 0, 1), "": (1, 0, 1)}
