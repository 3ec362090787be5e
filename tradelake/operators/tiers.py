"""Which tier each account had from when to when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.operators.cleaning import TRADE_CTES_SQL
from tradelake.operators.ranges import ranged
from tradelake.operators.validation import as_of_literal


def client_tier_history(clean: DataFrame, as_of=None, partitions: int | None = None) -> DataFrame:
    """One row per account and unbroken period of one tier: user_id,
    client_type, valid_from (its first trade) and valid_to (the next period's
    first trade, NULL for the last).

    An account's tier at a time is that of its trade with the greatest row_id
    then. Trades after ``as_of`` and without an account are left out. An
    account may have any share of the trades: each range of its times keeps
    only the trades at which the tier changes, and those are merged.
    """
    known = clean.where((F.col("timestamp") <= as_of_literal(as_of)) & F.col("user_id").isNotNull())
    at = known.groupBy("user_id", "timestamp").agg(F.max_by("client_type", "row_id").alias("client_type"))
    changes = _changes(ranged(at, "user_id", "timestamp", partitions=partitions), "_pid", "user_id")
    periods = _changes(changes, "user_id")
    following = F.lead("timestamp").over(Window.partitionBy("user_id").orderBy("timestamp"))
    return periods.select("user_id", "client_type", F.col("timestamp").alias("valid_from"), following.alias("valid_to"))


def _changes(rows: DataFrame, *within: str) -> DataFrame:
    """The rows whose tier differs from the one before, and the first of each group."""
    before = F.lag("client_type").over(Window.partitionBy(*within).orderBy("timestamp"))
    return rows.withColumn("_before", before).where("_before is null or _before != client_type").drop("_before")


# DuckDB statement of the same result, for trades up to the middle of 2025.
CLIENT_TIER_HISTORY_SQL = f"""WITH {TRADE_CTES_SQL},
moments AS (
  SELECT user_id, timestamp, arg_max(client_type, row_id) AS client_type FROM clean
  WHERE user_id IS NOT NULL AND timestamp <= TIMESTAMP '2025-06-30 00:00:00' GROUP BY ALL
),
periods AS (
  SELECT * FROM moments
  QUALIFY lag(client_type) OVER (PARTITION BY user_id ORDER BY timestamp) IS DISTINCT FROM client_type
)
SELECT user_id, client_type, timestamp AS valid_from,
       lead(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp) AS valid_to
FROM periods"""
