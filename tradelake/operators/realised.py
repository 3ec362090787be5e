"""Profit that accounts realise by closing positions, oldest units first.

If the oldest open unit is always closed first, the n-th unit an account buys
of a symbol is closed by the n-th it sells, whichever came first. So no trade
has to be replayed after another: running totals of both sides tell how many
units are closed at the end of a week, and a lookup in the running totals of
the side that is ahead tells what those units were worth there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.operators.cleaning import TRADE_CTES_SQL
from tradelake.operators.ranges import ranged
from tradelake.operators.validation import as_of_literal

_POSITION = ("user_id", "symbol")
_SIDE = (*_POSITION, "_sells")


def _running_totals(trades: DataFrame, partitions: int | None) -> DataFrame:
    """Each trade with the units and their worth that its account has traded
    on that side of the symbol so far, itself included: _units and _worth.

    Totals are taken within ranges of trades, then the ranges before are added,
    so one account may have any share of the trades.
    """
    rows = ranged(trades, *_SIDE, "timestamp", "row_id", partitions=partitions)
    so_far = Window.partitionBy("_pid", *_SIDE).orderBy("timestamp", "row_id").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumns({"_units": F.sum("quantity").over(so_far), "_worth": F.sum(F.col("quantity") * F.col("price")).over(so_far)})
    sums = rows.groupBy("_pid", *_SIDE).agg(F.max("_units").alias("_units"), F.max("_worth").alias("_worth"))
    earlier = Window.partitionBy(*_SIDE).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    before = [F.coalesce(F.sum(c).over(earlier), F.lit(0.0)).alias(f"{c}_before") for c in ("_units", "_worth")]
    placed = rows.join(sums.select("_pid", *_SIDE, *before), ["_pid", *_SIDE])
    totals = [(F.col(f"{c}_before") + F.col(c)).alias(c) for c in ("_units", "_worth")]
    return placed.select("_pid", *_SIDE, "week_start_date", "price", *totals).checkpoint(eager=True)


def _first_reaching(totals: DataFrame, points: DataFrame, within: tuple[str, ...], *wanted: str) -> DataFrame:
    """``points`` (``within``, week_start_date, _closed) with the ``wanted``
    columns of the first row of ``totals`` whose _units reach _closed."""
    row = F.struct(*wanted).alias("_row")
    rows = totals.select(*within, F.col("_units").alias("_closed"), F.lit(None).cast("date").alias("week_start_date"), row)
    both = rows.unionByName(points.select(*within, "_closed", "week_start_date"), allowMissingColumns=True)
    down = Window.partitionBy(*within).orderBy(F.desc("_closed"), F.asc_nulls_first("week_start_date"))
    found = F.last("_row", ignorenulls=True).over(down.rowsBetween(Window.unboundedPreceding, 0))
    return both.withColumn("_row", found).where("week_start_date is not null").select(*within, "_closed", "week_start_date", "_row.*")


def realised_pnl(clean: DataFrame, as_of=None, partitions: int | None = None) -> DataFrame:
    """One row per account, symbol and week with a trade: user_id, symbol,
    week_start_date; realised_pnl, sale price minus purchase price of all units
    that the week's trades closed; open_quantity and open_cost, the units open
    at the week's end and what they were opened for, negative when short.

    A sell closes the oldest bought units or opens a short position, any other
    side does the opposite. Trades after ``as_of``, without an account or a
    symbol, or whose quantity or price is not above 0 are left out; exact
    copies count each. Figures are rounded to six decimals.
    """
    trades = clean.where((F.col("timestamp") <= as_of_literal(as_of)) & F.col("user_id").isNotNull())
    trades = trades.where("symbol != '' and quantity > 0 and price > 0")
    sells = F.coalesce(F.col("side") == "sell", F.lit(False)).alias("_sells")
    totals = _running_totals(trades.select(*_SIDE[:2], sells, "timestamp", "row_id", "week_start_date", "quantity", "price"), partitions)

    # Totals only grow, so a week without trades on a side keeps the largest before it.
    upto = Window.partitionBy(*_POSITION).orderBy("week_start_date")
    sides = {"_bought": "not _sells", "_sold": "_sells"}
    ends = [F.max(F.when(F.expr(side), F.struct("_units", "_worth"))).alias(name) for name, side in sides.items()]
    weeks = totals.groupBy(*_POSITION, "week_start_date").agg(*ends)
    last = {f"{side}{c}": F.coalesce(F.max(f"{side}.{c}").over(upto), F.lit(0.0)) for side in sides for c in ("_units", "_worth")}
    weeks = weeks.withColumns(last).withColumns({
        "_closed": F.least("_bought_units", "_sold_units"), "_sells": F.col("_sold_units") > F.col("_bought_units"),
    })
    ahead = F.when(F.col("_sells"), F.col("_sold_worth")).otherwise(F.col("_bought_worth"))
    behind = F.when(F.col("_sells"), F.col("_bought_worth")).otherwise(F.col("_sold_worth"))
    sign = F.when(F.col("_sells"), F.lit(-1)).otherwise(F.lit(1))

    # Which range of trades holds the last closed unit, then which trade.
    points = weeks.where("_closed > 0 and _bought_units != _sold_units")
    ranges = totals.groupBy("_pid", *_SIDE).agg(F.max("_units").alias("_units"))
    points = _first_reaching(ranges, points, _SIDE, "_pid")
    points = _first_reaching(totals, points, ("_pid", *_SIDE), "_units", "_worth", "price")
    worth = F.col("_worth") - (F.col("_units") - F.col("_closed")) * F.col("price")
    points = points.select(*_POSITION, "week_start_date", worth.alias("_closed_worth"))

    closed = F.coalesce("_closed_worth", F.when(F.col("_closed") > 0, ahead).otherwise(F.lit(0.0)))
    weeks = weeks.join(points, [*_POSITION, "week_start_date"], "left").withColumn("_closed_worth", closed)
    so_far = weeks.withColumn("_realised", sign * (behind - F.col("_closed_worth")))
    realised = F.col("_realised") - F.lag("_realised", 1, 0.0).over(upto)
    figures = {
        "realised_pnl": realised,
        "open_quantity": F.col("_bought_units") - F.col("_sold_units"),
        "open_cost": sign * (ahead - F.col("_closed_worth")),
    }
    # Adding 0 turns -0.0 into 0.0.
    return so_far.select(*_POSITION, "week_start_date", *[(F.round(x, 6) + F.lit(0.0)).alias(name) for name, x in figures.items()])


# DuckDB statement of the same result, for trades up to the middle of 2025:
# bought and sold units are matched by their numbers.
REALISED_PNL_SQL = f"""WITH {TRADE_CTES_SQL},
trades AS (
  SELECT *, coalesce(side = 'sell', false) AS sells FROM clean
  WHERE user_id IS NOT NULL AND symbol <> '' AND quantity > 0 AND price > 0 AND timestamp <= TIMESTAMP '2025-06-30 00:00:00'
),
numbered AS (
  SELECT *, sum(quantity) OVER (PARTITION BY user_id, symbol, sells ORDER BY timestamp, row_id ROWS UNBOUNDED PRECEDING) AS upto
  FROM trades
),
matched AS (
  SELECT b.user_id, b.symbol, greatest(b.week_start_date, s.week_start_date) AS week_start_date,
         (least(b.upto, s.upto) - greatest(b.upto - b.quantity, s.upto - s.quantity)) * (s.price - b.price) AS realised
  FROM numbered b JOIN numbered s ON b.user_id = s.user_id AND b.symbol = s.symbol AND NOT b.sells AND s.sells
    AND b.upto > s.upto - s.quantity AND s.upto > b.upto - b.quantity
),
weekly AS (
  SELECT user_id, symbol, week_start_date, sum(realised) AS realised, sum(held) AS held, sum(cash) AS cash
  FROM (
    SELECT user_id, symbol, week_start_date, realised, 0 AS held, 0 AS cash FROM matched
    UNION ALL
    SELECT user_id, symbol, week_start_date, 0, CASE WHEN sells THEN -quantity ELSE quantity END,
           CASE WHEN sells THEN quantity * price ELSE -quantity * price END FROM trades
  ) GROUP BY ALL
)
SELECT user_id, symbol, week_start_date, round(realised, 6) AS realised_pnl, round(sum(held) OVER upto, 6) AS open_quantity,
       round(sum(realised) OVER upto - sum(cash) OVER upto, 6) AS open_cost
FROM weekly WINDOW upto AS (PARTITION BY user_id, symbol ORDER BY week_start_date)"""
