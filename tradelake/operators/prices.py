"""Trades whose price is far from what their symbol traded at."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.operators.cleaning import TRADE_CTES_SQL
from tradelake.operators.ranges import ranged

_GROUP = ("symbol", "week_start_date")


def weekly_medians(trades: DataFrame, partitions: int | None = None) -> DataFrame:
    """The exact median price per symbol and week as typical_price; for an even
    number of trades, the mean of the two middle prices.

    Prices are counted first. The counts lie in ranges of (symbol, week,
    price), and the totals of the ranges tell which of them hold a group's
    middle, so a symbol may have any share of the trades.
    """
    counts = trades.groupBy(*_GROUP, "price").agg(F.count(F.lit(1)).alias("n"))
    counts = ranged(counts, *_GROUP, "price", partitions=partitions)
    sizes = counts.groupBy("_pid", *_GROUP).agg(F.sum("n").alias("_rows"))
    group = Window.partitionBy(*_GROUP)
    total, end = F.sum("_rows").over(group), F.sum("_rows").over(group.orderBy("_pid"))
    sizes = sizes.select("_pid", *_GROUP, (end - F.col("_rows")).alias("_before"), end.alias("_end"), total.alias("_total"))
    # Ranks of the middle prices, counted from 0; equal for an odd number.
    middle = sizes.withColumns({"_low": F.expr("(_total - 1) div 2"), "_high": F.expr("_total div 2")})
    middle = middle.where("(_before <= _low and _low < _end) or (_before <= _high and _high < _end)")
    upto = F.col("_before") + F.sum("n").over(Window.partitionBy("_pid", *_GROUP).orderBy("price"))
    placed = counts.join(middle, ["_pid", *_GROUP]).withColumn("_upto", upto)
    hits = F.expr("int(_upto - n <= _low and _low < _upto) + int(_upto - n <= _high and _high < _upto)")
    return placed.withColumn("_hits", hits).where("_hits > 0").groupBy(*_GROUP).agg((F.sum(F.col("price") * F.col("_hits")) / 2).alias("typical_price"))


def price_outliers(clean: DataFrame, tolerance: float = 0.1, partitions: int | None = None) -> DataFrame:
    """Trades whose price differs from their symbol's median of the week by
    more than ``tolerance`` of it: row_id, week_start_date, symbol, user_id,
    price and typical_price.

    Trades without a symbol or with a price of 0 or less are not judged.
    """
    trades = clean.where("price > 0 and symbol != ''").select("row_id", "week_start_date", "symbol", "user_id", "price")
    judged = trades.join(weekly_medians(trades, partitions), list(_GROUP))
    far = F.abs(F.col("price") - F.col("typical_price")) > tolerance * F.col("typical_price")
    return judged.where(far).select("row_id", "week_start_date", "symbol", "user_id", "price", "typical_price")


# DuckDB statement of the same result.
PRICE_OUTLIERS_SQL = f"""WITH {TRADE_CTES_SQL},
judged AS (
  SELECT *, median(price) OVER (PARTITION BY symbol, week_start_date) AS typical_price
  FROM clean WHERE price > 0 AND symbol <> ''
)
SELECT row_id, week_start_date, symbol, user_id, price, typical_price FROM judged
WHERE abs(price - typical_price) > CAST(0.1 AS DOUBLE) * typical_price"""
