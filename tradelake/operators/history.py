"""Every version of each weekly figure, as late trades change it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.functions.calendar import utc_date
from tradelake.operators.aggregates import WEEK_KEYS
from tradelake.operators.monitoring import LANDED_CTES_SQL

FIGURES = ("total_volume", "trade_count", "avg_price", "total_pnl")


def mart_history(clean: DataFrame) -> DataFrame:
    """One row per weekly group and landing day (UTC date of ingested_at) that
    brought it trades: the group's keys, known_from (that day), known_to (the
    day of its next version, NULL for the latest) and the weekly figures over
    all trades landed by then.

    Trades without a landing time count as known from the start, with a NULL
    known_from. Trades are summed per group and day before the running sums,
    so a group brings its window one row per day, however many trades it has.
    """
    days = clean.groupBy(*WEEK_KEYS, utc_date("ingested_at").alias("known_from")).agg(
        F.sum("quantity").alias("volume"), F.count(F.lit(1)).alias("trades"), F.sum("price").alias("prices"), F.sum("cashflow").alias("cash"),
    )
    by_day = Window.partitionBy(*WEEK_KEYS).orderBy(F.col("known_from").asc_nulls_first())
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = F.col("user_id").isNotNull() & F.col("symbol").isNotNull()
    return days.select(
        *WEEK_KEYS, "known_from", F.lead("known_from").over(by_day).alias("known_to"),
        F.sum("volume").over(so_far).alias("total_volume"), F.sum("trades").over(so_far).alias("trade_count"),
        (F.sum("prices").over(so_far) / F.sum("trades").over(so_far)).alias("avg_price"),
        F.when(known, F.sum("cash").over(so_far)).alias("total_pnl"),
    )


def as_known_on(history: DataFrame, day) -> DataFrame:
    """The weekly mart as it stood at the end of ``day``."""
    day = F.lit(day).cast("date")
    begun = F.col("known_from").isNull() | (F.col("known_from") <= day)
    return history.where(begun & (F.col("known_to").isNull() | (F.col("known_to") > day))).select(*WEEK_KEYS, *FIGURES)


# DuckDB statement of the same versions: each sums its group's trades anew.
MART_HISTORY_SQL = f"""WITH {LANDED_CTES_SQL},
landed AS (SELECT *, CAST(timezone('UTC', ingested_at) AS DATE) AS day FROM clean),
versions AS (
  SELECT DISTINCT week_start_date, client_type, user_id, symbol, day FROM landed
)
SELECT v.week_start_date, v.client_type, v.user_id, v.symbol, v.day AS known_from,
       lead(v.day) OVER (PARTITION BY v.week_start_date, v.client_type, v.user_id, v.symbol ORDER BY v.day NULLS FIRST) AS known_to,
       sum(t.quantity) AS total_volume, count(*) AS trade_count, avg(t.price) AS avg_price,
       CASE WHEN v.user_id IS NOT NULL AND v.symbol IS NOT NULL THEN sum(t.cashflow) END AS total_pnl
FROM versions v JOIN landed t
  ON t.week_start_date = v.week_start_date AND t.client_type = v.client_type
 AND t.user_id IS NOT DISTINCT FROM v.user_id AND t.symbol IS NOT DISTINCT FROM v.symbol
 AND (t.day IS NULL OR t.day <= v.day)
GROUP BY v.week_start_date, v.client_type, v.user_id, v.symbol, v.day"""
