"""A file (and its ledger) holding a third of all rows is spread over many
tasks, not parsed or deduplicated in one (rows made up for the test)."""

import pytest
from pyspark.sql import functions as F
from sparkledger.operators import versions
from sparkledger.sources import statements as st

FILES = "file_path string, ledger_name string, bank string, header array<string>"
LINES = "file_path string, line_no bigint, cells array<string>"


@pytest.fixture(autouse=True)
def no_coalescing(spark):
    """Small test data would otherwise be coalesced into one partition."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def _tables(spark):
    files = spark.createDataFrame(
        [("hot.csv", "big", None, ["Date", "Amount", "Description"])] +
        [(f"f{i}.csv", f"l{i}", None, ["Date", "Amount", "Description"]) for i in range(40)], FILES)
    hot = spark.range(0, 20000).select(
        F.lit("hot.csv").alias("file_path"), F.col("id").alias("line_no"),
        F.array(F.lit("2023-01-02"), (F.col("id") % 997).cast("string"),
                F.concat(F.lit("shop "), (F.col("id") % 31).cast("string"))).alias("cells"))
    rest = spark.range(0, 40000).select(
        F.concat(F.lit("f"), (F.col("id") % 40).cast("string"), F.lit(".csv")).alias("file_path"),
        F.col("id").alias("line_no"),
        F.array(F.lit("2023-01-03"), F.lit("1.00"), F.lit("x")).alias("cells"))
    return files, hot.unionByName(rest)


def test_hot_file_is_parsed_in_many_tasks(spark):
    files, lines = _tables(spark)
    layouts = st.file_layouts(files, spark.createDataFrame([], "bank string, columns array<struct<source:string,target:string,format:string>>"))
    mapped = st.mapped_statement_rows(lines.repartition(8), layouts)
    parts = (mapped.where(F.col("file_path") == "hot.csv")
             .select(F.spark_partition_id().alias("p")).distinct().count())
    total = mapped.select(F.spark_partition_id().alias("p")).distinct().count()
    assert parts >= max(2, total // 2)


def test_hot_file_is_spread_when_files_are_too_many_to_broadcast(spark, monkeypatch):
    files, lines = _tables(spark)
    layouts = st.file_layouts(files, spark.createDataFrame([], "bank string, columns array<struct<source:string,target:string,format:string>>"))
    lines = lines.unionByName(lines.where("line_no < 100")).repartition(8)   # some lines were delivered twice
    expected = st.mapped_statement_rows(lines, layouts)
    monkeypatch.setattr(st, "MAX_BROADCAST_ROWS", 10)
    monkeypatch.setattr(st, "BLOCK_LINES", 1000)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        mapped = st.mapped_statement_rows(lines, layouts)
        hot = mapped.where("file_path = 'hot.csv'").groupBy(F.spark_partition_id()).count().collect()
        assert len(hot) >= 4 and max(r["count"] for r in hot) <= 10000
        assert mapped.count() == 60000 and mapped.exceptAll(expected).count() == 0
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def no_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def _most_in_a_task(rows):
    return max(r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect())


def test_hot_ledger_is_spread_when_versions_are_too_many_to_broadcast(spark, no_broadcast):
    latest = spark.range(100_001).select(F.concat(F.lit("v"), "id").alias("version_path"), F.concat(F.lit("l"), "id").alias("ledger_name"))
    values = [F.lit(None).cast("date").alias("date"), F.col("id").cast("decimal(18,2)").alias("amount"), F.lit("x").alias("description")]
    rows = spark.range(20000).select(F.lit("v1").alias("version_path"), F.lit("l1").alias("ledger_name"), *values)
    entries = spark.range(20000).select(F.when(F.col("id") < 19000, "unpublished").otherwise("l2").alias("ledger_name"), *values)
    force = versions.ledgers_in_force(rows, latest, entries)
    assert {r["ledger_name"]: r["count"] for r in force.groupBy("ledger_name").count().collect()} == {"l1": 20000, "unpublished": 19000}
    assert _most_in_a_task(force) <= 10000
