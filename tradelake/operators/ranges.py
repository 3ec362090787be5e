"""Ordered work that no single task could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.session import checkpoint_root


def ranged(df: DataFrame, *keys: str, partitions: int | None = None) -> DataFrame:
    """``df`` dealt out in ranges of ``keys``, each range tagged ``_pid`` in
    ascending order.

    A key with many rows spans several ranges. The result is stored in the
    checkpoint folder, so every later step sees the same ranges.
    """
    checkpoint_root(df.sparkSession)
    dealt = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    return dealt.withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
