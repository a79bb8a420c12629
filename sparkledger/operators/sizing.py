"""Size checks before broadcasting a join side or dealing rows to tasks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most rows a per-file or per-ledger dimension may have to be broadcast; at a
# few hundred bytes per row this stays well inside executor memory.
MAX_BROADCAST_ROWS = 100_000
# Rows that a task gets on average when they are dealt by their number.
ROWS_PER_TASK = 200_000
# Parts that rows of one key are split into when they are joined to a table too large to broadcast.
KEY_PARTS = 32


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``.

    The count stops at ``max_rows + 1`` rows.  Beyond the bound the join
    stays a shuffle join, where adaptive execution may still broadcast or
    split skewed partitions.  The hint matters when the large side is small
    enough for adaptive execution to broadcast it instead: then the tiny side
    would drive the join in a single task.  Use it on tables that are cheap
    to compute, since the count runs their plan once more.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def tasks_for(df: DataFrame) -> int:
    """How many tasks the rows of ``df`` need, at least one for every core.

    Use it on tables that are cheap to count.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // ROWS_PER_TASK))


def lookup(table: DataFrame, key: str, how: str = "inner") -> Callable[[DataFrame], DataFrame]:
    """A function that joins rows to ``table``, which has one row per ``key``.

    A small table is broadcast.  A larger one is joined in ``KEY_PARTS``
    copies, each to a part of the rows, so that a key with a large share of
    all rows (or none: NULL) isn't joined in a single task.
    """
    if table.limit(MAX_BROADCAST_ROWS + 1).count() <= MAX_BROADCAST_ROWS:
        return lambda rows: rows.join(F.broadcast(table), key, how)
    copies = table.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(KEY_PARTS - 1))))
    return lambda rows: (rows.withColumn("_part", F.pmod(F.hash(*rows.columns), F.lit(KEY_PARTS)))
                         .join(copies, [key, "_part"], how).drop("_part"))
