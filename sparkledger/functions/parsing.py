"""Column expressions that read dates and amounts from raw text.

All of them stay inside the JVM (regular expressions and ``try_*`` casts), so
they run in whole-stage code generation and never fail a task on bad input:
a present text that cannot be read yields ``NULL`` from the parser and
``False`` from the matching validity test, which callers use to quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ._cols import as_col

# A finite decimal number: optional sign, digits with an optional fraction,
# optional exponent.  Thousands commas are removed before the test.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# ISO calendar date, as snapshot files write it.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# strftime directives accepted in bank date formats, as Java regex groups.
# Month and day take one or two digits, like Python's strptime.
YEAR_GROUP = r"(?<Y>[0-9]{4})"
MONTH_GROUP = r"(?<m>1[0-2]|0[1-9]|[1-9])"
DAY_GROUP = r"(?<d>3[01]|[12][0-9]|0[1-9]|[1-9])"

DEFAULT_DATE_FORMAT = "%Y-%m-%d"

MONEY = "decimal(18,2)"


# Characters that trimming removes from both ends of a cell.
WHITE_SPACE = " \t\n\r\f\u000b"


def trim_ws(c) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.trim(as_col(c), F.lit(WHITE_SPACE))


def present_text(c) -> Column:
    """Trimmed text, or NULL when the text is NULL or blank."""
    t = trim_ws(c)
    return F.when(t != "", t)


def amount_text(c) -> Column:
    """Trimmed amount text without thousands commas; NULL when blank."""
    return F.regexp_replace(present_text(c), ",", "")


def amount_is_valid(c) -> Column:
    """True when the amount text is absent or a finite decimal number."""
    t = amount_text(c)
    return t.isNull() | (t.rlike(NUMBER_PATTERN) & t.try_cast(MONEY).isNotNull())


def amount_is_finite(c) -> Column:
    """True when the amount text is absent or any finite number, however large."""
    t = amount_text(c)
    return t.isNull() | (t.rlike(NUMBER_PATTERN) & (F.abs(t.try_cast("double")) < float("inf")))


def parse_amount(c, dtype: str = MONEY) -> Column:
    """Amount as ``decimal(18,2)``, rounded half away from zero.

    NULL when the text is absent or cannot be read.
    """
    t = amount_text(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast(dtype))


def truncate_amount_text(c) -> Column:
    """Whole amount, truncated toward zero from the exact value of the text.

    ``-12.99`` gives -12, ``12.999`` gives 12, ``1e2`` gives 100.  The digits
    before the point, which an exponent moves, are cut from the text, so no
    rounding happens whatever the number of decimals.  NULL beyond a bigint.
    """
    t = amount_text(c)
    part = lambda k: F.regexp_extract(t, r"^([+-]?)([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?$", k)
    whole = F.regexp_replace(part(2), "^0+", "")
    digits = F.concat(part(2), part(3))
    shift = F.coalesce(part(4).try_cast("int"), F.lit(0))
    # 400 digits are more than any finite double has.
    length = F.least(F.length(part(2)) + F.greatest(shift, F.lit(-10_000)), F.lit(400))
    moved = F.rpad(F.substring(digits, F.lit(1), F.greatest(length, F.lit(0))), F.greatest(length, F.lit(0)), F.lit("0"))
    kept = F.when(part(4) == "", whole).otherwise(moved)
    return F.when(t.rlike(NUMBER_PATTERN), F.concat(part(1), F.lit("0"), kept).try_cast("bigint"))


def truncate_amount(c) -> Column:
    """Whole amount of a numeric column, truncated toward zero from its exact value; NULL beyond a bigint."""
    return as_col(c).try_cast("bigint")


def strftime_regex(fmt) -> Column:
    """Translate a strftime date pattern (a column) into an anchored regex.

    ``%Y``, ``%m`` and ``%d`` become named groups; every other character
    matches itself.  The translation is a column expression, so each row can
    carry its own format without any lookup on the driver.
    """
    escaped = F.regexp_replace(as_col(fmt), r"([.\\^$|?*+()\[\]{}])", r"\\$1")
    rx = F.replace(escaped, F.lit("%Y"), F.lit(YEAR_GROUP))
    rx = F.replace(rx, F.lit("%m"), F.lit(MONTH_GROUP))
    rx = F.replace(rx, F.lit("%d"), F.lit(DAY_GROUP))
    return F.concat(F.lit("^"), rx, F.lit("$"))


def _date_regex(fmt=None, regex=None) -> Column:
    if regex is not None:
        return as_col(regex)
    fmt_col = F.lit(DEFAULT_DATE_FORMAT) if fmt is None else \
        F.coalesce(as_col(fmt), F.lit(DEFAULT_DATE_FORMAT))
    return strftime_regex(fmt_col)


def parse_date(c, fmt=None, regex=None) -> Column:
    """Date parsed from trimmed text with a strftime format (default ISO).

    NULL when the text is absent, does not match the format, or names a day
    that does not exist (``2023-02-30``).  ``regex`` may carry the format
    already translated by ``strftime_regex`` (per file rather than per row).
    Only ``regexp_extract`` / ``regexp_replace`` see the row-dependent
    pattern: both keep the last compiled pattern, so rows sharing a format
    compile it once.
    """
    rx = _date_regex(fmt, regex)
    t = present_text(c)
    canonical = F.when(
        F.call_function("regexp_extract", t, rx, F.lit(0)) != "",
        F.regexp_replace(t, rx, F.lit("${Y}-${m}-${d}")),
    )
    return F.try_to_date(canonical, "yyyy-M-d")


def date_is_valid(c, fmt=None, regex=None) -> Column:
    """True when the date text is absent or parses under the format."""
    return present_text(c).isNull() | parse_date(c, fmt, regex).isNotNull()


def parse_iso_date(c) -> Column:
    """Date from trimmed text written exactly ``YYYY-MM-DD``; NULL otherwise."""
    t = present_text(c)
    return F.when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def iso_date_is_valid(c) -> Column:
    return present_text(c).isNull() | parse_iso_date(c).isNotNull()
