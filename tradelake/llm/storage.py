"""Intermediate results that several later steps read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tradelake.session import job_folder


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """``df`` written once as Parquet below the cluster's shared checkpoint
    folder and read back.

    This cuts the lineage as a checkpoint does, but computes ``df`` only
    once, survives lost executors, and gives the planner real table sizes,
    so small tables are broadcast and large ones are not.
    """
    spark = df.sparkSession
    path = job_folder(spark, name)
    df.write.option("compression", compression).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores behind it until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
