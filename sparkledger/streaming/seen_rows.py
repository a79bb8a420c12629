"""Distinct rows kept in a table instead of in streaming state.

A stream that deduplicates in its state holds every row it ever saw.  Here the
rows lie in a Parquet table, partitioned by month, and each micro-batch reads
only the months that it holds itself.  Statements mostly bring recent months,
so the lookup stays small while the ledger grows.

A batch adds only rows that the table lacks.  One that runs again after a
failure therefore adds what is missing and repeats nothing, even if the first
attempt had written a part.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from ..operators.sizing import broadcast_if_small
from ..session import read_if_exists

MONTH = "_month"


class SeenRows:
    """The distinct rows below ``path``; ``schema`` is that of the rows, with a ``date``.

    One writer at a time may add rows.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark, self.path, self.schema = spark, path, schema

    def _table(self) -> DataFrame:
        return read_if_exists(self.spark, self.path, StructType([*self.schema.fields, StructField(MONTH, DateType())]))

    def rows(self) -> DataFrame:
        return self._table().drop(MONTH)

    def add(self, rows: DataFrame) -> None:
        """Write the distinct ``rows`` that the table doesn't hold yet."""
        names = self.schema.names
        batch = rows.select(names).dropDuplicates().withColumn(MONTH, F.trunc("date", "month")).persist()
        try:
            months = [r[0] for r in batch.select(MONTH).distinct().collect()]   # one row a month
            in_months = F.col(MONTH).isin([m for m in months if m is not None])
            held = self._table().where((in_months | F.col(MONTH).isNull()) if None in months else in_months)
            wanted = broadcast_if_small(batch.select([F.col(c).alias(f"_{c}") for c in names]))
            equal = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in names))
            known = held.join(wanted, equal, "left_semi").select([F.col(c).alias(f"_{c}") for c in names])
            new = batch.join(known, equal, "left_anti")
            # Few files a month; a month with very many rows gets several.
            new.hint("rebalance", MONTH).write.mode("append").partitionBy(MONTH).parquet(self.path)
        finally:
            batch.unpersist()
