"""Comma-separated trade files in and single-file CSV reports out."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradelake.functions.text import MISSING_MARKERS, unmark
from tradelake.sources.trades import normalize_headers


def read_trade_csv(
    spark: SparkSession,
    path: str,
    typed: dict[str, str] | None = None,
    markers=MISSING_MARKERS,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files with a header line, binding columns by header name.

    Every field is read as text so validation still sees what was written;
    a field equal to a missing marker (the empty field included) becomes
    NULL. ``typed`` casts named id or landing columns afterwards, e.g.
    ``{"row_id": "bigint"}``. Quoted fields may hold commas and quotes.
    Large files are split over tasks; ``multi_line=True`` also allows line
    breaks inside fields, but then one task reads each file whole.
    """
    df = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        # Empty fields read as NULL or '' - both are missing markers, mapped
        # below the same way for every source.
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    df = normalize_headers(df)
    typed = {k.lower(): v for k, v in (typed or {}).items()}
    cols = []
    for c in df.columns:
        if c in typed:
            cols.append(unmark(F.col(c), markers).cast(typed[c]).alias(c))
        else:
            cols.append(unmark(F.col(c), markers).alias(c))
    return df.select(*cols)


def write_trade_csv(df: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write rows as CSV files with a header, quoting where needed so commas,
    quotes, tabs, padding and line breaks survive a round trip.

    No file holds more than ``rows_per_file`` rows, as files with line breaks
    inside fields can only be read whole, each by one task.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("maxRecordsPerFile", rows_per_file)
        .option("escape", '"')
        .option("quoteAll", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .csv(path)
    )


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return jvm, fs, hpath


def write_single_csv(df: DataFrame, path: str) -> str:
    """Write a small, already ordered report as exactly one CSV file at
    ``path`` with a header line, replacing any earlier file.

    Intended for bounded outputs such as a top-k report: the rows are brought
    into one partition, written to a fresh folder next to the target and the
    single part file is moved into place.
    """
    spark = df.sparkSession
    staging = f"{path}.staging-{uuid.uuid4().hex}"
    (
        df.coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .csv(staging)
    )
    jvm, fs, target = _hadoop_fs(spark, path)
    staging_path = jvm.org.apache.hadoop.fs.Path(staging)
    parts = [
        s.getPath()
        for s in fs.listStatus(staging_path)
        if s.getPath().getName().startswith("part-")
    ]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {staging}, found {len(parts)}")
    parent = target.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    # An atomic rename that replaces the earlier report in one step.
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), conf)
    opts = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    opts[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    fc.rename(parts[0], target, opts)
    fs.delete(staging_path, True)
    return path


def read_report_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a single-file CSV report back with its types restored and a
    ``rank`` column giving each data line's position (1 first).

    A report file is small and read as one split, so the position is the
    order in which Spark returns the lines.
    """
    df = (
        spark.read.option("header", True)
        .option("escape", '"')
        .schema(schema)
        .csv(path)
    )
    df = df.withColumn("_line", F.monotonically_increasing_id())
    ranked = df.withColumn(
        "rank",
        F.row_number().over(Window.orderBy("_line")).cast("int"),
    )
    return ranked.select("rank", *[c for c in df.columns if c != "_line"]).orderBy("rank")
