"""Streaming sources for landed trade files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Declared schema of landed trade lines: every trade field is text as
# written; ids and landing metadata are typed.
LANDED_SCHEMA = (
    "row_id bigint, timestamp string, user_id string, client_type string, symbol string, side string, "
    "quantity string, price string, memo string, src_file string, ingested_at timestamp"
)


def read_landing_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str = LANDED_SCHEMA,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Files arriving under ``path`` (a folder or glob) as a stream, oldest
    first. ``max_files_per_trigger`` bounds each micro-batch. Large CSV files
    are split over tasks unless ``multi_line`` allows line breaks inside
    fields."""
    reader = spark.readStream.format(fmt).schema(schema).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if fmt == "csv":
        reader = reader.option("header", True).option("escape", '"').option("multiLine", multi_line)
    return reader.load(path)


def run_to_end(query) -> list[dict]:
    """Wait for an available-now query to finish; return its latest progress
    reports (Spark keeps the last 100 by default, so totals over a whole run
    must come from stored data). Raises the query's error, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return [p for p in query.recentProgress]
