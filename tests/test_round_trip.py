"""Written ledgers read back as they were, and a damaged table is an error, not an empty one."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from sparkledger.session import read_if_exists
from sparkledger.sinks.ledger_store import LedgerStore


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_ledgers_read_back_as_written(spark, workdir, fmt):
    rows = [("007", dt.date(2024, 2, 3), Decimal("-1.50"), ""), ("007", None, Decimal("2.00"), None),
            ("a/b", dt.date(2024, 2, 4), None, ' "quoted", text ')]
    ledgers = spark.createDataFrame(rows, "ledger_name string, date date, amount decimal(18,2), description string")
    store = LedgerStore(spark, f"{workdir}/ledgers", fmt)
    assert store.read().count() == 0
    store.publish(ledgers)
    back = store.read().select(*ledgers.columns)
    assert {tuple(r) for r in back.collect()} == set(rows)


def test_only_a_missing_table_is_empty(spark, workdir):
    assert read_if_exists(spark, f"{workdir}/none", "a int").collect() == []
    os.makedirs(f"{workdir}/damaged")
    with open(f"{workdir}/damaged/part-0.parquet", "w") as file:
        file.write("not a table")
    with pytest.raises(Exception, match="(?i)parquet"):
        read_if_exists(spark, f"{workdir}/damaged", "a int").collect()
