"""Exports taken back out of published ledgers, against plain Python and through the job."""

import datetime as dt
import os

import pytest

from sparkledger import tables as t
from sparkledger.plans import jobs
from sparkledger.sinks.ledger_store import LedgerStore
from test_ledger_store import held, write_tables


def test_withdrawn_exports_stay_away_and_later_ones_come(spark, workdir):
    # Made-up exports: "both" is in two of them, "mine" was added by hand.
    lines = [("a1.csv", 1, "one"), ("a1.csv", 2, "both"), ("a2.csv", 2, "both"), ("a2.csv", 3, "two"),
             ("b1.csv", 4, "only"), ("a3.csv", 5, "three")]
    first = [("a1.csv", "a", 1), ("a2.csv", "a", 2), ("b1.csv", "b", 1)]
    tables = dict(published=[("v1", "a", 3, True), ("v2", "b", 3, True)],
                  published_lines=[("v1", 1, "one"), ("v1", 1, "one"), ("v1", 2, "both"), ("v1", 3, "two"), ("v1", 9, "mine"),
                                   ("v2", 4, "only")])
    write_tables(spark, f"{workdir}/one", first, lines, **tables)
    withdraw = lambda day: jobs.withdraw_exports_job(
        spark, f"{workdir}/one", f"{workdir}/out", f"2024-02-0{day}", f"2024-02-0{day}", from_versions=True)
    summary = withdraw(1)
    store = LedgerStore(spark, summary.outputs["ledgers"])
    assert summary.notes["withdrawn_files"] == ["a1.csv", "b1.csv"]
    assert held(store) == {("a", 2, "both"): 1, ("a", 3, "two"): 1, ("a", 9, "mine"): 1}      # nothing is left of b
    assert {r.ledger_name: r.written_at for r in store.current().collect()} == dict.fromkeys("ab", dt.datetime(2024, 2, 3))
    again = withdraw(1)
    assert not again.notes.get("version") and len(store.commits()) == 1

    write_tables(spark, f"{workdir}/two", [*first, ("a3.csv", "a", 4)], lines, **tables)
    jobs.ledger_import_job(spark, f"{workdir}/two", f"{workdir}/out", from_versions=True)
    assert held(store) == {("a", 2, "both"): 1, ("a", 3, "two"): 1, ("a", 9, "mine"): 1, ("a", 5, "three"): 1}
    withdraw(2)         # the first export is gone already and can't hold its rows any more
    assert held(store) == {("a", 9, "mine"): 1, ("a", 5, "three"): 1}


def test_a_stopped_withdrawal_changes_nothing(spark, small, workdir, monkeypatch):
    summary = jobs.ledger_import_job(spark, small, workdir)
    store = LedgerStore(spark, summary.outputs["ledgers"])
    before = held(store)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(LedgerStore, "_commit", stop)
        with pytest.raises(KeyboardInterrupt):
            jobs.withdraw_exports_job(spark, small, workdir, "2000-01-01", "2100-01-01")
    assert held(store) == before
    jobs.withdraw_exports_job(spark, small, workdir, "2000-01-01", "2100-01-01")
    assert sum(held(store).values()) < sum(before.values())
    assert t.read_table(spark, small, t.STATEMENT_FILES).join(store.imported(), "file_path").where("withdrawn").count() > 0
