"""Values that must survive exactly: amounts, means, wide headers, odd words."""

import os
from decimal import Decimal

from pyspark.sql import functions as F

from sparkledger.functions.parsing import amount_is_finite, truncate_amount, truncate_amount_text
from sparkledger.functions.porter import stem
from sparkledger.operators.profiles import profile
from sparkledger.sources.files import read_export_files


def test_amounts_are_truncated_from_their_exact_text(spark):
    want = {"12.9999999999999999999": 12, "-12.99": -12, "1e2": 100, "1.25e1": 12, "129e-1": 12, "5e-3": 0, ".5": 0,
            "-0.9": 0, "1e17": 10 ** 17, "1e40": None, "007": 7, "1,234.9": 1234, "abc": None, "": None}
    rows = spark.createDataFrame([(k,) for k in want], "t string").select("t", truncate_amount_text(F.col("t")).alias("n"))
    assert {r.t: r.n for r in rows.collect()} == want


def test_numbers_are_truncated_without_rounding(spark):
    rows = spark.createDataFrame([(12.999,), (-12.999,), (0.999,), (None,), (1e300,)], "a double")
    assert [r[0] for r in rows.select(truncate_amount(F.col("a"))).collect()] == [12, -12, 0, None, None]


def test_only_texts_without_a_finite_number_are_bad(spark):
    want = {"1e17": True, "1e300": True, "1e400": False, "NaN": False, "(42.10)": False, "": True, " 1,5 ": True}
    rows = spark.createDataFrame([(k,) for k in want], "t string").select("t", amount_is_finite(F.col("t")).alias("ok"))
    assert {r.t: r.ok for r in rows.collect()} == want


def test_mean_keeps_all_decimals(spark):
    rows = spark.createDataFrame([("a", Decimal("1.00")), ("a", Decimal("1.00")), ("a", Decimal("0.01")), ("b", None)],
                                 "g string, amount decimal(18,2)")
    rows = rows.withColumns({"date": F.lit("2024-01-01").cast("date"), "description": F.lit("x")})
    assert {r.g: r["mean"] for r in profile(rows, "g").collect()} == {"a": 2.01 / 3, "b": None}


def test_long_runs_of_y_are_stemmed():
    assert len(stem("y" * 3000)) >= 2999


def test_wide_and_unnamed_columns_are_kept(spark, workdir):
    wide = [f"c{i}" for i in range(67)] + ["Date", "Amount", "Description"]
    with open(os.path.join(workdir, "wide.csv"), "w") as file:
        file.write(",".join(wide) + "\n" + ",".join(str(i) for i in range(70)) + "\n")
    with open(os.path.join(workdir, "gap.csv"), "w") as file:
        file.write("Date,,Amount,Description\n2024-01-01,x,1.00,tea\n")
    headers, rows = read_export_files(spark, workdir, ["wide.csv", "gap.csv"])
    header = {r.file_path: r.header for r in headers.collect()}
    cells = {r.file_path: r.cells for r in rows.collect()}
    assert header == {"wide.csv": wide, "gap.csv": ["Date", None, "Amount", "Description"]}
    assert cells == {"wide.csv": [str(i) for i in range(70)], "gap.csv": ["2024-01-01", "x", "1.00", "tea"]}
