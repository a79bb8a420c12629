"""Comparison of Spark results with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("statement_lines", "statement_files", "bank_formats", "ledger_entries",
          "snapshot_lines", "snapshot_files", "balance_manifest", "account_categories",
          "ledger_versions", "ledger_version_lines", "report_lines")


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def normalized(rows, cols) -> list[tuple]:
    out = []
    for r in rows:
        if hasattr(r, "asDict"):
            d = r.asDict()
            out.append(tuple(_norm(d[c]) for c in cols))
        else:
            out.append(tuple(_norm(x) for x in r))
    return sorted(out, key=repr)


def compare(spark_df, root: str, sql: str) -> tuple[bool, str]:
    cols, ref = duckdb_rows(root, sql)
    got = normalized(spark_df.select(*cols).collect(), cols)
    want = normalized(ref, cols)
    if got == want:
        return True, f"{len(got)} rows equal"
    gs, ws = set(got), set(want)
    only_got = [r for r in got if r not in ws][:3]
    only_want = [r for r in want if r not in gs][:3]
    return False, (f"spark {len(got)} rows, sql {len(want)} rows; "
                   f"only spark: {only_got}; only sql: {only_want}")
