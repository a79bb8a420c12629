"""Streaming jobs: same result as the batch jobs, across restarts and batches."""

import datetime
import os
import shutil
from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq

from oracle import normalized
from sparkledger.streaming import jobs
from sparkledger.streaming.seen_rows import SeenRows

TABLES = ("balance_manifest", "snapshot_files", "account_categories", "statement_files",
          "bank_formats", "ledger_entries")


def _split_copy(src_root, dst_root, streamed, parts):
    """Copy the small tables, and write the streamed table as ``parts``
    slices (in reverse order, each slice repeated at its end) so arrival
    order and repeated rows are exercised."""
    os.makedirs(dst_root, exist_ok=True)
    for name in TABLES:
        shutil.copy(os.path.join(src_root, f"{name}.parquet"), os.path.join(dst_root, f"{name}.parquet"))
    table = pq.read_table(os.path.join(src_root, f"{streamed}.parquet"))
    n = table.num_rows
    step = (n + parts - 1) // parts
    slices = [table.slice(i * step, step) for i in range(parts)][::-1]
    folder = os.path.join(dst_root, f"{streamed}.parquet")
    os.makedirs(folder, exist_ok=True)
    return folder, slices


def _rows(df):
    return normalized(df.collect(), df.columns)


def test_rows_are_added_once_however_often_a_batch_runs(spark, workdir):
    schema = "ledger_name string, date date, amount decimal(18,2), description string"
    day = datetime.date
    rows = [("a", day(2024, 1, 3), Decimal("1.00"), "x"), ("a", day(2024, 1, 3), None, "x"), ("a", None, None, None),
            ("b", day(2024, 2, 1), Decimal("2.00"), "")]
    table = spark.createDataFrame(rows, schema)
    seen = SeenRows(spark, os.path.join(workdir, "seen"), table.schema)
    assert seen.rows().collect() == []
    seen.add(table.limit(0))
    seen.add(spark.createDataFrame(rows[:2], schema))      # what a stopped attempt may have written
    for _ in range(2):
        seen.add(table.union(table))
    later = ("b", day(2024, 3, 1), None, None)
    seen.add(spark.createDataFrame([later, rows[2]], schema))
    assert Counter(map(tuple, seen.rows().collect())) == Counter([*rows, later])
