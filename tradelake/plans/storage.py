"""Writing and reading back the stored tables: aggregate table, CSV
report, partitioned clean layer and layered raw/clean/mart tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.operators.aggregates import weekly_trades
from tradelake.operators.cleaning import clean_trades
from tradelake.sources.csv_files import read_report_csv, write_single_csv
from tradelake.sources.trades import TRADE_FIELDS, require_columns, unmark_fields

TOP_CLIENTS_SCHEMA = "user_id bigint, total_volume double, total_pnl double"


def store_table(df: DataFrame, path: str, name: str | None = None) -> DataFrame:
    """Replace the table at ``path`` (creating the location if absent) with
    ``df`` and return it as read back.

    With a ``name`` the table is one of the session's catalogue, so others can
    read it by that name. It then has two folders below ``path``: the new copy
    is written whole beside the current one before the name moves to it, so a
    failed write leaves the table as it was.
    """
    spark = df.sparkSession
    if not name:
        df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)
    current = None
    if spark.catalog.tableExists(name):
        current = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()["data_type"]
    copy = f"{path}/{'second' if (current or '').rstrip('/').endswith('/first') else 'first'}"
    df.write.mode("overwrite").parquet(copy)
    if current and spark.table(name).schema.simpleString() == df.schema.simpleString():
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{copy}'")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, copy, "parquet")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def write_report(df: DataFrame, path: str) -> str:
    """Write a bounded, ordered report as one CSV file with a header line,
    replacing the earlier file."""
    return write_single_csv(df, path)


def read_top_clients_csv(spark: SparkSession, path: str) -> DataFrame:
    """A stored top-clients CSV with its rank (line position) and types."""
    return read_report_csv(spark, path, TOP_CLIENTS_SCHEMA)


def with_period_columns(clean: DataFrame) -> DataFrame:
    """Year and month of each row's week start, so that a week never spans
    two partitions."""
    return clean.withColumns(
        {"year": F.year("week_start_date").cast("int"), "month": F.month("week_start_date").cast("int")}
    )


def cluster_by_week(df: DataFrame) -> DataFrame:
    """Bring the rows of a week together before a week-partitioned write.

    Adaptive execution splits weeks that are too large for one task and puts
    small ones together, so files stay near the advised size at any scale.
    """
    return df.hint("rebalance", "week_start_date")


def write_partitioned_clean(clean: DataFrame, path: str, only_given_weeks: bool = False) -> None:
    """Store clean rows partitioned by year, month and week start.

    Replaces the whole layer, or with ``only_given_weeks`` just the weeks
    that ``clean`` holds; those must then be complete, as their earlier rows
    go.
    """
    (
        cluster_by_week(with_period_columns(clean))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if only_given_weeks else "static")
        .partitionBy("year", "month", "week_start_date")
        .parquet(path)
    )


def read_partitioned_clean(spark: SparkSession, path: str) -> DataFrame:
    """The partitioned clean layer; filters on year, month or
    week_start_date prune partition folders before any file is opened."""
    df = spark.read.option("basePath", path).parquet(path)
    return df.withColumns({
        "year": F.col("year").cast("int"),
        "month": F.col("month").cast("int"),
        "week_start_date": F.col("week_start_date").cast("date"),
    })


def read_week(spark: SparkSession, path: str, week_start_date) -> DataFrame:
    """Clean rows of one week, reading only that week's partition."""
    return read_partitioned_clean(spark, path).where(F.col("week_start_date") == F.lit(week_start_date).cast("date"))


def partition_row_counts(spark: SparkSession, path: str) -> DataFrame:
    """Rows per stored partition of the partitioned clean layer."""
    return (
        read_partitioned_clean(spark, path)
        .groupBy("year", "month", "week_start_date")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def materialize_layers(df: DataFrame, folder: str) -> DataFrame:
    """Write raw, clean and mart layers under ``folder``, each derived from
    the stored layer before it, and return the row count of each layer.

    raw: every input row, trade fields as text with markers as NULL, other
    columns kept. clean: the typed clean layer with landing columns. mart:
    the weekly aggregate. Each write replaces the previous run's layer.
    """
    spark = df.sparkSession
    df = require_columns(df)
    raw = store_table(unmark_fields(df), f"{folder}/raw")
    keep = [c for c in raw.columns if c not in TRADE_FIELDS]
    clean = store_table(clean_trades(raw, keep=keep), f"{folder}/clean")
    mart = store_table(weekly_trades(clean), f"{folder}/mart")
    counts = [
        ("raw", spark.read.parquet(f"{folder}/raw").count()),
        ("clean", spark.read.parquet(f"{folder}/clean").count()),
        ("mart", mart.count()),
    ]
    return spark.createDataFrame(counts, "layer string, row_count bigint")
