"""Weekly aggregates over the clean layer.

The weekly aggregate groups clean rows by week, tier, user and symbol. Groups
whose user or symbol is NULL are kept (their volume counts) but get a NULL
PnL: cashflow is only attributed to a known user and symbol. Volume, count,
mean price and PnL come from one aggregation - one partial/final
HashAggregate pair around one exchange - rather than separate group-bys
joined afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.operators.cleaning import (
    CLEAN_CTE_SQL, PARSED_CTE_SQL, REASON_CTE_SQL, TRADE_CTES_SQL, sql_raw_cte, sql_trim, sql_unmark, sql_week,
)
from tradelake.sources.trades import TRADE_FIELDS

WEEK_KEYS = ("week_start_date", "client_type", "user_id", "symbol")


def weekly_trades(clean: DataFrame, include_pnl: bool = True) -> DataFrame:
    """Per (week_start_date, client_type, user_id, symbol): total_volume,
    trade_count, avg_price (unweighted mean) and, optionally, total_pnl.

    NULL user or symbol values form their own groups; their total_pnl is
    NULL. Partial aggregation happens before the shuffle, so a hot account
    sends one row per task and group, not its raw rows.
    """
    aggs = [
        F.sum("quantity").alias("total_volume"),
        F.count(F.lit(1)).alias("trade_count"),
        F.avg("price").alias("avg_price"),
    ]
    if include_pnl:
        aggs.append(F.sum("cashflow").alias("_pnl"))
    out = clean.groupBy(*WEEK_KEYS).agg(*aggs)
    if include_pnl:
        known = F.col("user_id").isNotNull() & F.col("symbol").isNotNull()
        out = out.withColumn("total_pnl", F.when(known, F.col("_pnl"))).drop("_pnl")
    return out


def weekly_pnl(clean: DataFrame) -> DataFrame:
    """Net cashflow per complete group (user and symbol both known)."""
    return (
        clean.where(F.col("user_id").isNotNull() & F.col("symbol").isNotNull())
        .groupBy(*WEEK_KEYS)
        .agg(F.sum("cashflow").alias("total_pnl"))
    )


def weekly_aggregate_strict(clean_complete: DataFrame) -> DataFrame:
    """The strict weekly aggregate over rows with every key known: volume,
    PnL and count per (week, tier, user, symbol), no mean price."""
    return (
        clean_complete.where(F.col("user_id").isNotNull())
        .groupBy(*WEEK_KEYS)
        .agg(
            F.sum("quantity").alias("total_volume"),
            F.sum("cashflow").alias("total_pnl"),
            F.count(F.lit(1)).alias("trade_count"),
        )
    )


def _complete_keys(clean: DataFrame) -> DataFrame:
    cond = F.lit(True)
    for k in WEEK_KEYS:
        cond = cond & F.col(k).isNotNull()
    return clean.where(cond)


def group_count(clean: DataFrame) -> DataFrame:
    """Number of distinct complete weekly groups (no key NULL)."""
    return (
        _complete_keys(clean).select(*WEEK_KEYS).distinct()
        .agg(F.count(F.lit(1)).alias("groups"))
    )


def group_count_approx(clean: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the complete weekly groups: constant memory
    per task, one tiny shuffle."""
    key = F.concat_ws("\u0001", *[F.col(k).cast("string") for k in WEEK_KEYS])
    return _complete_keys(clean).agg(
        F.approx_count_distinct(key, relative_error).cast("double").alias("groups_estimate")
    )


# ---------------------------------------------------------------------------
# DuckDB statements stating the same results.

_WEEKLY_BODY = """SELECT week_start_date, client_type, user_id, symbol,
       sum(quantity) AS total_volume, CAST(count(*) AS BIGINT) AS trade_count, avg(price) AS avg_price,
       CASE WHEN user_id IS NULL OR symbol IS NULL THEN NULL ELSE sum(cashflow) END AS total_pnl
FROM clean GROUP BY week_start_date, client_type, user_id, symbol"""

WEEKLY_AGG_CTE_SQL = f"agg AS (\n{_WEEKLY_BODY}\n)"

WEEKLY_TRADES_SQL = f"WITH {TRADE_CTES_SQL}\n{_WEEKLY_BODY}"

WEEKLY_AGGREGATE_SQL = (
    f"WITH {TRADE_CTES_SQL}\nSELECT week_start_date, client_type, user_id, symbol, sum(quantity) AS total_volume,"
    " CAST(count(*) AS BIGINT) AS trade_count, avg(price) AS avg_price FROM clean GROUP BY ALL"
)

WEEKLY_PNL_SQL = (
    f"WITH {TRADE_CTES_SQL}\nSELECT week_start_date, client_type, user_id, symbol, sum(cashflow) AS total_pnl"
    " FROM clean WHERE user_id IS NOT NULL AND symbol IS NOT NULL GROUP BY ALL"
)

WEEKLY_TRADES_MONDAY_SQL = (
    f"WITH {TRADE_CTES_SQL}\nSELECT {sql_week('timestamp', 0)} AS week_start_date, client_type, user_id, symbol,"
    " sum(quantity) AS total_volume, CAST(count(*) AS BIGINT) AS trade_count, avg(price) AS avg_price,"
    " CASE WHEN user_id IS NULL OR symbol IS NULL THEN NULL ELSE sum(cashflow) END AS total_pnl"
    " FROM clean GROUP BY 1, 2, 3, 4"
)

WEEKLY_TRADES_DEDUP_SQL = (
    f"WITH {TRADE_CTES_SQL},\nd AS (SELECT DISTINCT timestamp, user_id, client_type, symbol, side, quantity, price,"
    " week_start_date, cashflow FROM clean)\n"
    "SELECT week_start_date, client_type, user_id, symbol, sum(quantity) AS total_volume,"
    " CAST(count(*) AS BIGINT) AS trade_count, avg(price) AS avg_price,"
    " CASE WHEN user_id IS NULL OR symbol IS NULL THEN NULL ELSE sum(cashflow) END AS total_pnl"
    " FROM d GROUP BY 1, 2, 3, 4"
)

GROUP_COUNT_SQL = (
    f"WITH {TRADE_CTES_SQL}\nSELECT CAST(count(*) AS BIGINT) AS groups FROM (SELECT DISTINCT week_start_date,"
    " client_type, user_id, symbol FROM clean WHERE week_start_date IS NOT NULL AND client_type IS NOT NULL"
    " AND user_id IS NOT NULL AND symbol IS NOT NULL)"
)

WEEKLY_AGGREGATE_STRICT_SQL = (
    f"WITH {TRADE_CTES_SQL}\nSELECT {sql_week('ts')} AS week_start_date, tier AS client_type, uid AS user_id,"
    " sym AS symbol, sum(qty) AS total_volume,"
    " sum(px * qty * CASE WHEN side_norm = 'sell' THEN 1.0 ELSE -1.0 END) AS total_pnl,"
    " CAST(count(*) AS BIGINT) AS trade_count FROM parsed"
    " WHERE timestamp IS NOT NULL AND user_id IS NOT NULL AND client_type IS NOT NULL AND symbol IS NOT NULL"
    " AND side IS NOT NULL AND quantity IS NOT NULL AND price IS NOT NULL"
    " AND ts IS NOT NULL AND qty IS NOT NULL AND px IS NOT NULL AND uid IS NOT NULL GROUP BY ALL"
)

_FILLED_CTE_SQL = (
    "filled AS (SELECT row_id, CASE WHEN timestamp IS NULL OR " + sql_trim("timestamp") + " = ''"
    " THEN '2024-01-01 00:00:00' ELSE timestamp END AS timestamp, "
    + ", ".join(f for f in TRADE_FIELDS if f != "timestamp") + " FROM raw)"
)

WEEKLY_TRADES_FILL_SQL = (
    "WITH " + ",\n".join([
        sql_raw_cte(), _FILLED_CTE_SQL, PARSED_CTE_SQL.replace("FROM raw\n)", "FROM filled\n)"),
        REASON_CTE_SQL, CLEAN_CTE_SQL,
    ]) + "\n" + _WEEKLY_BODY
)

_BOTH_FEEDS_RAW_SQL = (
    "raw AS (\n  SELECT row_id, " + ", ".join(f"{sql_unmark(f)} AS {f}" for f in TRADE_FIELDS)
    + " FROM trade_rows\n  UNION ALL\n  SELECT CAST(NULL AS BIGINT) AS row_id, "
    + ", ".join(f"{sql_unmark(f)} AS {f}" for f in TRADE_FIELDS) + " FROM trade_rows_legacy\n)"
)

WEEKLY_TRADES_ALL_FEEDS_SQL = (
    "WITH " + ",\n".join([_BOTH_FEEDS_RAW_SQL, PARSED_CTE_SQL, REASON_CTE_SQL, CLEAN_CTE_SQL]) + "\n" + _WEEKLY_BODY
)
