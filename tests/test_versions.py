"""Published ledger versions and imports on top of them, against plain Python."""

import os
from collections import Counter, defaultdict

import pytest

from sparkledger import tables as t
from sparkledger.operators import versions as ver
from sparkledger.plans import  versions


@pytest.fixture(params=["sf0.001", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def _value(row):
    return row["date"], row["amount"], row["description"]


def _readable(spark, root):
    """``ledger: [(written_at, path)]`` in order, found from header and sidecar."""
    out = defaultdict(list)
    for v in t.read_table(spark, root, t.LEDGER_VERSIONS).collect():
        sources = {e["target"] for e in v["sidecar"] or [] if e["source"] is not None and e["source"] in v["header"]}
        if {"Date", "Amount", "Description"} <= sources:
            out[v["ledger_name"]].append((v["written_at"], v["version_path"]))
    return {name: sorted(found) for name, found in out.items()}


def _published(spark, root):
    rows = defaultdict(Counter)
    for r in versions.published_ledger_rows(spark, root).collect():
        rows[r["version_path"]][_value(r)] += 1
    return rows


def test_only_readable_versions_are_read(spark, root):
    paths = {path for found in _readable(spark, root).values() for _, path in found}
    rows = versions.published_ledger_rows(spark, root).collect()
    assert rows and {r["version_path"] for r in rows} <= paths
    assert len({(r["version_path"], r["line_no"]) for r in rows}) == len(rows)


def test_history_is_the_difference_of_neighbours(spark, root):
    rows, want = _published(spark, root), set()
    for found in _readable(spark, root).values():
        for (_, before), (_, after) in zip(found, found[1:]):
            for value in rows[before].keys() | rows[after].keys():
                n, m = rows[before][value], rows[after][value]
                if n != m:
                    want.add((after, before, *value, "added" if m > n else "removed", n, m))
    got = [(r["version_path"], r["previous_path"], *_value(r), r["change"], r["n_before"], r["n_after"])
           for r in versions.ledger_version_history(spark, root).collect()]
    assert len(got) == len(want) and set(got) == want


def test_descriptions_read_back_as_stored(spark):
    mapping = [("Memo", "Description", None), ("Day", "Date", "%d.%m.%Y"), ("Sum", "Amount", None)]
    kind = ("version_path string, ledger_name string, header array<string>, "
            "sidecar array<struct<source:string,target:string,format:string>>")
    layouts = ver.version_layouts(spark.createDataFrame([
        ("v1", "a", ["Sum", "Day", "Memo"], mapping), ("v2", "a", ["Date", "Amount", "Description"], None),
        ("v3", "a", ["Sum", "Day", "memo"], mapping)], kind))
    lines = spark.createDataFrame([("v1", 1, ["1.50", "03.02.2024", ""]), ("v1", 2, ["", None, None]), ("v1", 3, ["x", "", "a"]),
                                   ("v1", 4, ["2"]), ("v2", 1, ["2024-01-01", "1", "a"]), ("v3", 1, ["1", "", "a"])],
                                  "version_path string, line_no long, cells array<string>")
    got = sorted((r["line_no"], str(r["date"]), str(r["amount"]), r["description"])
                 for r in ver.published_rows(lines, layouts).collect())
    assert got == [(1, "2024-02-03", "1.50", ""), (2, "None", "None", None), (4, "None", "2.00", None)]
