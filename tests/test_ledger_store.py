"""Imports published one on top of the other, runs that stop halfway, and runs that meet."""

import csv
import datetime as dt
import glob
import os
from collections import Counter
from decimal import Decimal

import pytest

from oracle import normalized
from sparkledger.plans import jobs, versions
from sparkledger.sinks.ledger_store import LedgersMovedError, LedgerStore

LEDGER = "ledger_name string, date date, amount decimal(18,2), description string"
MAPPING = [("Date", "Date", "%Y-%m-%d"), ("Amount", "Amount", None), ("Description", "Description", None)]
COLUMNS = "array<struct<source:string,target:string,format:string>>"


def ledger(spark, *rows):
    return spark.createDataFrame([(name, dt.date(2024, 1, day), Decimal(1), text) for name, day, text in rows], LEDGER)


def held(store):
    return Counter((r.ledger_name, r.date.day if r.date else None, r.description) for r in store.read().collect())


def write_tables(spark, root, files, lines, entries=(), published=(), published_lines=()):
    """A made-up data folder; ``files`` are (path, ledger, day of arrival)."""
    header = ["Date", "Amount", "Description"]
    day = lambda d: dt.datetime(2024, 2, d)
    tables = {
        "statement_files": ([(p, name, None, header if "bad" not in p else ["Date"], day(d)) for p, name, d in files],
                            "file_path string, ledger_name string, bank string, header array<string>, received_at timestamp"),
        "statement_lines": ([(p, n, ["2024-01-0%s" % d if d else "soon", "1", text]) for n, (p, d, text) in enumerate(lines)],
                            "file_path string, line_no long, cells array<string>"),
        "bank_formats": ([], f"bank string, columns {COLUMNS}"),
        "ledger_entries": ([(name, dt.date(2024, 1, d), 1.0, text) for name, d, text in entries],
                           "ledger_name string, date date, amount double, description string"),
        "ledger_versions": ([(p, name, day(d), header, MAPPING if ok else None) for p, name, d, ok in published],
                            f"version_path string, ledger_name string, written_at timestamp, header array<string>, sidecar {COLUMNS}"),
        "ledger_version_lines": ([(p, n, ["2024-01-0%s" % d if d else "?", "1", text]) for n, (p, d, text) in enumerate(published_lines)],
                                 "version_path string, line_no long, cells array<string>")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")


def test_import_from_published_versions(spark, small, workdir):
    summary = jobs.ledger_import_job(spark, small, workdir, from_versions=True)
    want = versions.incremental_ledger_import(spark, small)
    back = LedgerStore(spark, summary.outputs["ledgers"]).read()
    assert normalized(back.collect(), want.columns) == normalized(want.collect(), want.columns)


def test_two_imports_build_on_each_other(spark, workdir):
    lines = [("a1.csv", 1, "tea"), ("a1.csv", 1, "tea"), ("a2.csv", 2, "ink"), ("b1.csv", 3, "pen"), ("a2.csv", 0, "no date"),
             ("late.csv", 4, "late"), ("old.csv", 5, "struck out")]
    versions_ = [("v1", "c", 5, True), ("v2", "c", 6, False)]
    first = [("a1.csv", "a", 1), ("b1.csv", "b", 1), ("old.csv", "c", 2), ("bad.csv", "b", 2), ("x.pdf", "b", 2)]
    tables = dict(entries=[("d", 9, "kept"), ("d", 9, "kept")], published=versions_,
                  published_lines=[("v1", 7, "held"), ("v1", 0, "unreadable"), ("v2", 8, "ignored")])
    write_tables(spark, f"{workdir}/one", first, lines, **tables)
    summary = jobs.ledger_import_job(spark, f"{workdir}/one", f"{workdir}/out", from_versions=True)
    store = LedgerStore(spark, summary.outputs["ledgers"])
    before = Counter({("a", 1, "tea"): 2, ("b", 3, "pen"): 1, ("c", 7, "held"): 1, ("d", 9, "kept"): 2})
    assert held(store) == before
    assert summary.notes["rejected_files"] == ["bad.csv"] and summary.notes["skipped_not_csv"] == ["x.pdf"]
    assert summary.notes["unreadable_versions"] == ["v2"]
    names = lambda part: {r.file_path for r in spark.read.parquet(f"{summary.outputs['run']}/{part}").collect()}
    assert names("quarantine") == {"v1"}

    # A file that arrives late with an early date counts as new; what a ledger's first version left out stays out.
    write_tables(spark, f"{workdir}/two", [*first, ("a2.csv", "a", 3), ("late.csv", "c", 1)], lines, **tables)
    summary = jobs.ledger_import_job(spark, f"{workdir}/two", f"{workdir}/out", from_versions=True)
    assert held(store) == before - Counter([("a", 1, "tea")]) + Counter([("a", 2, "ink"), ("c", 4, "late")])
    assert names("quarantine") == {"a2.csv"}
    changed = glob.glob(f"{store.root}/data/version={summary.notes['version'][0]}/ledger_name=*")
    assert {os.path.basename(path) for path in changed} == {"ledger_name=a", "ledger_name=c"}


def test_a_stopped_run_changes_nothing(spark, workdir, monkeypatch):
    store = LedgerStore(spark, f"{workdir}/ledgers")
    store.publish(ledger(spark, ("a", 1, "tea")))
    before = held(store)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(LedgerStore, "_commit", stop)
        with pytest.raises(KeyboardInterrupt):
            store.publish(ledger(spark, ("a", 2, "ink")))
    assert held(store) == before and store.imported().count() == 0
    store.publish(ledger(spark, ("a", 3, "pen")))
    assert held(store) == {("a", 3, "pen"): 1}


def test_runs_that_meet(spark, workdir):
    store = LedgerStore(spark, f"{workdir}/ledgers")
    store.publish(ledger(spark, ("a", 1, "tea"), ("b", 1, "tea")))
    seen = store.commits()
    store.publish(ledger(spark, ("a", 2, "ink")), seen=seen)
    store.publish(ledger(spark, ("b", 3, "pen")), seen=seen)      # other ledgers: both stand
    assert held(store) == {("a", 2, "ink"): 1, ("b", 3, "pen"): 1}
    with pytest.raises(LedgersMovedError):
        store.publish(ledger(spark, ("c", 4, "cup"), ("b", 4, "cup")), seen=seen)
    assert held(store) == {("a", 2, "ink"): 1, ("b", 3, "pen"): 1}


def test_mapping_beside_a_ledger_decides(spark, workdir):
    store = LedgerStore(spark, f"{workdir}/ledgers")
    store.publish(ledger(spark, ("a", 3, "tea"), ("b", 1, "ink")))
    path, = glob.glob(f"{store.root}/mapping/version=*/ledger_name=a/*.txt")
    with open(path, encoding="utf-8") as file:
        text = file.read()
    with open(path, "w", encoding="utf-8") as file:
        file.write(text.replace("%Y-%m-%d", "%Y-%d-%m"))
    for crc in glob.glob(f"{store.root}/mapping/version=*/ledger_name=a/.*.crc"):
        os.remove(crc)
    store.publish(ledger(spark, ("b", 2, "ink")))
    assert {(r.ledger_name, r.date.month, r.date.day) for r in store.read().collect()} == {("a", 3, 1), ("b", 1, 2)}
