"""Figures for dashboards: every combination of week, tier and symbol with
all subtotals."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.operators.cleaning import TRADE_CTES_SQL
from tradelake.session import checkpoint_root

#: Field -> its name within a level.
FIELDS = {"week_start_date": "week", "client_type": "tier", "symbol": "symbol"}


def dashboard_extract(clean: DataFrame) -> DataFrame:
    """One row per level (``total``, ``week``, ... ``week+tier+symbol``) and
    combination of the fields that it names: total_volume, trade_count,
    active_clients and total_pnl.

    Fields that a level doesn't name are NULL; a NULL symbol is a value of its
    own where symbol is named. Profit counts only for a known user and symbol.
    No trades give no rows.

    Trades are first summed per user and finest combination. These sums are
    stored, and each level adds them up apart from the others, so users are
    counted without a set of them in any task, and no task holds the users of
    more than one level.
    """
    known = F.col("user_id").isNotNull() & F.col("symbol").isNotNull()
    checkpoint_root(clean.sparkSession)
    finest = clean.groupBy(*FIELDS, "user_id").agg(
        F.sum("quantity").alias("volume"), F.count(F.lit(1)).alias("trades"), F.sum(F.when(known, F.col("cashflow"))).alias("pnl"),
    ).checkpoint(eager=True)
    levels = [_level(finest, some) for n in range(len(FIELDS), -1, -1) for some in combinations(FIELDS, n)]
    # The total of no trades is a row too.
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), levels).where("trade_count > 0")


def _level(finest: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """The figures of each combination of ``fields``."""
    per_user = finest if len(fields) == len(FIELDS) else finest.groupBy("user_id", *fields).agg(
        F.sum("volume").alias("volume"), F.sum("trades").alias("trades"), F.sum("pnl").alias("pnl"),
    )
    name = "+".join(FIELDS[field] for field in fields) or "total"
    return per_user.groupBy(*fields).agg(
        F.sum("volume").alias("total_volume"), F.sum("trades").alias("trade_count"),
        F.count("user_id").alias("active_clients"), F.sum("pnl").alias("total_pnl"),
    ).select(F.lit(name).alias("level"), *fields, "total_volume", "trade_count", "active_clients", "total_pnl")


# DuckDB statement of the same result.
DASHBOARD_EXTRACT_SQL = f"""WITH {TRADE_CTES_SQL}
SELECT coalesce(nullif(concat_ws('+', CASE WHEN grouping(week_start_date) = 0 THEN 'week' END,
         CASE WHEN grouping(client_type) = 0 THEN 'tier' END, CASE WHEN grouping(symbol) = 0 THEN 'symbol' END), ''), 'total') AS level,
       week_start_date, client_type, symbol, sum(quantity) AS total_volume, count(*) AS trade_count,
       count(DISTINCT user_id) AS active_clients,
       sum(cashflow) FILTER (WHERE user_id IS NOT NULL AND symbol IS NOT NULL) AS total_pnl
FROM clean GROUP BY CUBE (week_start_date, client_type, symbol) HAVING count(*) > 0"""
