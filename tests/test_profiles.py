import math
import os
import random
from decimal import Decimal

from pyspark.sql import functions as F

from sparkledger.operators import profiles


def test_quartiles_nearest_rank(spark):
    df = spark.createDataFrame([("g", float(v)) for v in (1, 2, 3, 4)] + [("g", None)] +
                               [("h", 5.0)] + [("e", None)], "g string, v double")
    got = {r["g"]: (r["q25"], r["q50"], r["q75"]) for r in
           profiles.exact_quartiles(df, "g", "v").collect()}
    assert got == {"g": (2.0, 3.0, 3.0), "h": (5.0, 5.0, 5.0)}


def test_profile_statistics(spark):
    import datetime as dt
    rows = [("g", dt.date(2023, 1, d), float(v), "x") for d, v in zip((1, 2, 3, 4), (1, 2, 3, 4))]
    rows.append(("g", None, None, None))
    df = spark.createDataFrame(rows, "g string, date date, amount double, description string")
    r = profiles.profile(df, "g").collect()[0]
    assert (r["n"], r["n_null"], r["mean"], r["min"], r["max"]) == (4, 1, 2.5, 1.0, 4.0)
    assert math.isclose(r["sd"], 1.2909944487, rel_tol=1e-9)
    assert (r["date_min"], r["date_max"], r["n_desc"], r["n_desc_null"]) == \
        ("2023-01-01", "2023-01-04", 4, 1)


def test_approx_against_exact(spark, medium):
    entries = spark.read.parquet(os.path.join(medium, "ledger_entries.parquet"))
    approx = {r[0]: r for r in profiles.approx_quartiles(entries, "ledger_name", "amount").collect()}
    values = {}
    for r in entries.where("amount is not null").select("ledger_name", "amount").collect():
        values.setdefault(r[0], []).append(r[1])
    for name, vals in values.items():
        vals.sort()
        n = len(vals)
        for q, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            exact_pos = math.floor((n - 1) * q + 0.5)
            est = approx[name][col]
            positions = [i for i, v in enumerate(vals) if v == est]
            assert positions, (name, col)
            assert min(abs(p - exact_pos) for p in positions) <= math.ceil(0.01 * n)
    distinct = {r[0]: r for r in profiles.approx_distinct(
        entries, "ledger_name", ["date", "amount", "description"]).collect()}
    exact = {r[0]: r[1] for r in entries.groupBy("ledger_name").agg(
        F.count_distinct(F.struct("date", "amount", "description"))).collect()}
    good = sum(abs(distinct[k]["n_distinct_est"] - v) <= 0.05 * v for k, v in exact.items())
    assert good >= 0.95 * len(exact)
    assert all(r["n_distinct_est"] <= r["n_rows"] for r in distinct.values())


def test_quartiles_of_wide_and_narrow_groups(spark):
    """Values over many ranges, in one range, of both signs, and with repeats."""
    dice = random.Random(5)
    groups = {"wide": [dice.choice([-1, 1]) * 10 ** dice.uniform(-2, 9) for _ in range(501)],
              "narrow": [100 + dice.randint(0, 99) / 100 for _ in range(400)], "same": [-7.25] * 9, "one": [0.0], "two": [-0.01, 0.01]}
    rows = [(g, Decimal(str(round(v, 2)))) for g, vs in groups.items() for v in vs] + [("none", None)]
    table = spark.createDataFrame(rows, "g string, v decimal(18,2)")
    want = {}
    for g in groups:
        values = sorted(v for name, v in rows if name == g)
        want[g] = tuple(float(values[int((len(values) - 1) * q + 0.5)]) for q in (0.25, 0.5, 0.75))
    assert {r[0]: tuple(r)[1:] for r in profiles.exact_quartiles(table, "g", "v").collect()} == want
