import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from sparkledger.functions import parsing, patterns, text
from sparkledger.functions.formatting import format_currency, format_fixed


def test_amount_parsing(spark):
    rows = [("1,234.56",), (" 12.50 ",), ("1e2",), ("-12.345",), ("abc",), ("NaN",), ("--",),
            ("(42.10)",), ("12.5.3",), ("",), (None,), ("   ",), ("-0.004",)]
    df = spark.createDataFrame(rows, "t string")
    got = df.select("t", parsing.parse_amount("t").alias("a"),
                    parsing.amount_is_valid("t").alias("ok"),
                    parsing.truncate_amount_text("t").alias("i")).collect()
    by = {r["t"]: (r["a"], r["ok"], r["i"]) for r in got}
    assert by["1,234.56"] == (Decimal("1234.56"), True, 1234)
    assert by[" 12.50 "] == (Decimal("12.50"), True, 12)
    assert by["1e2"] == (Decimal("100.00"), True, 100)
    assert by["-12.345"] == (Decimal("-12.35"), True, -12)
    assert by["-0.004"][2] == 0
    for bad in ("abc", "NaN", "--", "(42.10)", "12.5.3"):
        assert by[bad] == (None, False, None), bad
    for absent in ("", "   "):
        assert by[absent] == (None, True, None)


def test_truncation_is_exact(spark):
    df = spark.createDataFrame([("12.999",), ("-12.99",), ("0.9999999999",)], "t string")
    got = [r[0] for r in df.select(parsing.truncate_amount_text("t")).collect()]
    assert got == [12, -12, 0]


def test_date_formats(spark):
    rows = [("1/6/2023", "%m/%d/%Y", dt.date(2023, 1, 6)),
            ("01/06/2023", "%m/%d/%Y", dt.date(2023, 1, 6)),
            ("31/12/2023", "%d/%m/%Y", dt.date(2023, 12, 31)),
            ("31.12.2023", "%d.%m.%Y", dt.date(2023, 12, 31)),
            ("20230115", "%Y%m%d", dt.date(2023, 1, 15)),
            (" 2023-01-05 ", "%Y-%m-%d", dt.date(2023, 1, 5)),
            ("2023-02-30", "%Y-%m-%d", None), ("N/A", "%Y-%m-%d", None),
            ("pending", "%m/%d/%Y", None), ("13/01/2023", "%m/%d/%Y", None),
            ("2023-01-05", "%d.%m.%Y", None)]
    df = spark.createDataFrame(rows, "t string, f string, want date")
    got = df.select("t", "f", "want", parsing.parse_date("t", F.col("f")).alias("d"),
                    parsing.date_is_valid("t", F.col("f")).alias("ok")).collect()
    for r in got:
        assert r["d"] == r["want"], (r["t"], r["f"])
        assert r["ok"] == (r["want"] is not None)


def test_iso_dates_are_strict(spark):
    df = spark.createDataFrame([("2023-1-5",), ("12/19/2023",), ("2023-13-01",), ("2023-12-19",)],
                               "t string")
    got = [r[0] for r in df.select(parsing.parse_iso_date("t")).collect()]
    assert got == [None, None, None, dt.date(2023, 12, 19)]


def test_normalization(spark):
    df = spark.createDataFrame(
        [("Café #12_a O'Neil",), ("The and of",), (None,), ("The Coffee Shops",),
         ("COFFEE shop!",), ("Payments from ACME",), ("STRASSE",)], "d string")
    steps = text.normalization_steps(F.col("d"))
    got = {r["d"]: r for r in df.select("d", *[c.alias(n) for n, c in steps.items()]).collect()}
    assert got["Café #12_a O'Neil"]["tokens"] == ["café", "12_a", "o", "neil"]
    assert got["Café #12_a O'Neil"]["kept"] == ["café", "12_a", "neil"]
    assert got["The and of"]["normalized"] == ""
    assert got[None]["normalized"] is None
    assert got["The Coffee Shops"]["normalized"] == "coffe shop"
    assert got["COFFEE shop!"]["normalized"] == "coffe shop"
    assert got["Payments from ACME"]["normalized"] == "payment acm"
    assert got["STRASSE"]["tokens"] == ["strasse"]


def test_stop_word_list():
    assert len(text.STOP_WORDS) == 179 == len(set(text.STOP_WORDS))


def _glob_brute(pattern, path):
    """Reference matcher by recursion over the pattern."""
    if not pattern:
        return not path
    c = pattern[0]
    if c == "*":
        return any(_glob_brute(pattern[1:], path[i:]) for i in range(len(path) + 1)
                   if "/" not in path[:i])
    if c == "?":
        return bool(path) and path[0] != "/" and _glob_brute(pattern[1:], path[1:])
    if c == "[" and "]" in pattern[2:]:
        end = pattern.index("]", 2)
        body = pattern[1:end]
        neg = body.startswith("!")
        if neg:
            body = body[1:]
        members = set()
        i = 0
        while i < len(body):
            if i + 2 < len(body) and body[i + 1] == "-":
                members |= {chr(x) for x in range(ord(body[i]), ord(body[i + 2]) + 1)}
                i += 3
            else:
                members.add(body[i])
                i += 1
        if not path or path[0] == "/":
            return False
        return ((path[0] in members) != neg) and _glob_brute(pattern[end + 1:], path[1:])
    return bool(path) and path[0] == c and _glob_brute(pattern[1:], path[1:])


def test_glob_against_brute_force(spark):
    paths = ["exports/a/b.csv", "exports/a/b.CSV", "exports/a/c/b.csv", "exports/ab.csv",
             "exports/a.b/x.parquet", "x[1].csv", "exports/a/b1.csv", "exports/a/b2.feather",
             "e/a/.hidden.csv", "e/(a)+/b.csv"]
    pats = ["exports/*/*.csv", "exports/*", "exports/a/b?.csv", "exports/a/b[12].*",
            "exports/a/b[!1].*", "*[1].csv", "exports/*.csv", "e/*/*.csv", "e/(a)+/*",
            "exports/a/[a-c].csv", "nothing*"]
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    for pat in pats:
        got = sorted(r[0] for r in df.where(patterns.matches_glob("p", pat)).collect())
        want = sorted(p for p in paths if _glob_brute(pat, p))
        assert got == want, pat


def test_extensions(spark):
    df = spark.createDataFrame([("a/b.csv",), ("a/b.CSV",), ("a.b/c",), ("x.tar.avro",),
                                ("f.xlsx",)], "p string")
    got = {r[0]: (r[1], r[2]) for r in df.select(
        "p", patterns.extension("p"), patterns.reader_for("p")).collect()}
    assert got == {"a/b.csv": ("csv", "csv"), "a/b.CSV": ("CSV", None), "a.b/c": (None, None),
                   "x.tar.avro": ("avro", "avro"), "f.xlsx": ("xlsx", None)}


def test_formatting(spark):
    df = spark.createDataFrame([(Decimal("1234.50"),), (Decimal("-250.75"),), (Decimal("0"),),
                                (Decimal("-1234567.125"),)], "v decimal(18,3)")
    got = [r[0] for r in df.select(format_currency("v")).collect()]
    assert got == ["$1,234.50", "$-250.75", "$0.00", "$-1,234,567.13"]
    d = spark.createDataFrame([(0.125,), (-0.125,), (1.5,), (33.333333,)], "v double")
    assert [r[0] for r in d.select(format_fixed("v")).collect()] == ["0.12", "-0.12", "1.50", "33.33"]


def test_dates_match_python_strptime(spark):
    """Random day, month and year texts, padded or not, against strptime."""
    import random
    rng = random.Random(11)
    formats = ["%Y-%m-%d", "%m/%d/%Y", "%d/%m/%Y", "%d.%m.%Y", "%Y%m%d"]
    rows = []
    for _ in range(400):
        fmt = rng.choice(formats)
        y, m, d = rng.randint(1990, 2030), rng.randint(0, 13), rng.randint(0, 32)
        pad = rng.random() < 0.7 or fmt == "%Y%m%d"
        mm = f"{m:02d}" if pad else str(m)
        dd = f"{d:02d}" if pad else str(d)
        text = (fmt.replace("%Y", str(y)).replace("%m", mm).replace("%d", dd))
        try:
            want = dt.datetime.strptime(text, fmt).date()
        except ValueError:
            want = None
        rows.append((text, fmt, want))
    df = spark.createDataFrame(rows, "t string, f string, want date")
    got = df.select("t", "f", "want", parsing.parse_date("t", F.col("f")).alias("d")).collect()
    bad = [(r["t"], r["f"], r["want"], r["d"]) for r in got if r["d"] != r["want"]]
    assert not bad, bad[:5]
