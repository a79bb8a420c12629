"""Path patterns and path parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ._cols import as_col

# Extensions that have a reader, and the reader each one selects.
READERS = ("csv", "parquet", "feather", "avro")


def _quote(text: str) -> str:
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E" if text else ""


def glob_to_regex(pattern: str) -> str:
    """Translate a path pattern into an anchored Java regular expression.

    ``*`` matches any run (possibly empty) of characters other than ``/``,
    ``?`` exactly one such character, ``[...]`` one character of the class
    (``[!...]`` negates it); everything else matches itself.  A ``[`` without
    a closing ``]`` is an ordinary character.
    """
    out = ["^"]
    literal: list[str] = []
    i, n = 0, len(pattern)

    def flush():
        if literal:
            out.append(_quote("".join(literal)))
            literal.clear()

    while i < n:
        ch = pattern[i]
        if ch == "*":
            flush()
            out.append("[^/]*")
            i += 1
        elif ch == "?":
            flush()
            out.append("[^/]")
            i += 1
        elif ch == "[":
            j = i + 1
            if j < n and pattern[j] == "!":
                j += 1
            if j < n and pattern[j] == "]":
                j += 1
            while j < n and pattern[j] != "]":
                j += 1
            if j >= n:
                literal.append(ch)
                i += 1
                continue
            body = pattern[i + 1:j]
            negate = body.startswith("!")
            if negate:
                body = body[1:]
            members = []
            k = 0
            while k < len(body):
                if k + 2 < len(body) and body[k + 1] == "-":
                    members.append(_class_char(body[k]) + "-" + _class_char(body[k + 2]))
                    k += 3
                else:
                    members.append(_class_char(body[k]))
                    k += 1
            flush()
            inner = "".join(members)
            if negate:
                out.append(f"[^/{inner}]")
            else:
                out.append(f"[{inner}&&[^/]]" if inner else "(?!)")
            i = j + 1
        else:
            literal.append(ch)
            i += 1
    flush()
    out.append("$")
    return "".join(out)


def _class_char(ch: str) -> str:
    return "\\" + ch if ch in "\\[]^-&" else ch


def matches_glob(path, pattern: str) -> Column:
    """True when the whole path matches the pattern (case-sensitive)."""
    return as_col(path).rlike(glob_to_regex(pattern))


def last_segment(path) -> Column:
    return F.element_at(F.split(as_col(path), "/"), -1)


def extension(path) -> Column:
    """Text after the last ``.`` of the last path segment; NULL without one."""
    seg = last_segment(path)
    return F.when(F.instr(seg, ".") > 0, F.substring_index(seg, ".", -1))


def reader_for(path) -> Column:
    """Reader name selected by the (case-sensitive) extension, or NULL."""
    ext = extension(path)
    return F.when(ext.isin(*READERS), ext)
