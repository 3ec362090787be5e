"""Holdings of each account, carried forward over weeks without trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.operators.cleaning import TRADE_CTES_SQL
from tradelake.operators.validation import as_of_literal
from tradelake.session import checkpoint_root


#: Weekly prices that are sent to every task; 8 bytes each.
MAX_SENT_PRICES = 8_000_000


def lasting(rows: DataFrame, keys: list[str], last) -> DataFrame:
    """``rows`` (one per key and week) with ``_until``, the week before the
    key's next row or the week ``last``."""
    following = F.lead("week_start_date").over(Window.partitionBy(*keys).orderBy("week_start_date"))
    return rows.withColumn("_until", F.date_sub(F.coalesce(following, F.date_add(F.lit(last), 7)), 7))


def weeks_between(first, until):
    return F.explode(F.sequence(first, until, F.expr("INTERVAL 7 DAYS"))).alias("week_start_date")


def each_week(rows: DataFrame, keys: list[str], last) -> DataFrame:
    """``rows`` (one per key and week) repeated for the weeks that follow, up
    to the key's next row or the week ``last``."""
    rest = [c for c in rows.columns if c != "week_start_date"]
    return lasting(rows, keys, last).select(*rest, weeks_between("week_start_date", "_until"))


def _running(column: str, *keys: str):
    return F.sum(column).over(Window.partitionBy(*keys).orderBy("week_start_date")).alias(column)


def weekly_marked_pnl(clean: DataFrame, as_of=None) -> DataFrame:
    """Per account and week, from its first trade to the last week of the data:
    net_cashflow so far; open_value, its holdings at each symbol's last traded
    price; marked_pnl, their sum rounded to six decimals.

    A sell lowers a holding, any other side raises it. The last price is that
    of the latest trade in the symbol, by any account, with a price above 0
    (equal times: the greatest row_id); without one a holding is worth 0.
    Trades after ``as_of``, without an account or without a symbol are left out.

    Trades are summed per account, symbol and week first, so later steps see at
    most one row of each, however often an account trades. A holding is repeated
    for each week only where its account's weeks are added up: the prices, a list
    for each symbol, come to it, unless there are more than ``MAX_SENT_PRICES``.
    """
    trades = clean.where((F.col("timestamp") <= as_of_literal(as_of)) & F.col("user_id").isNotNull() & (F.col("symbol") != ""))
    signed = F.when(F.col("side") == "sell", -F.col("quantity")).otherwise(F.col("quantity"))
    priced = F.when(F.col("price") > 0, F.struct("timestamp", "row_id", "price"))
    checkpoint_root(clean.sparkSession)
    sums = trades.groupBy("user_id", "symbol", "week_start_date").agg(
        F.sum(signed).alias("held"), F.sum("cashflow").alias("net_cashflow"), F.max(priced).alias("latest")
    ).checkpoint(eager=True)
    first, last, symbols = sums.agg(F.min("week_start_date"), F.max("week_start_date"), F.countDistinct("symbol")).first()
    few = not symbols or symbols * ((last - first).days // 7 + 1) <= MAX_SENT_PRICES

    price = sums.groupBy("symbol", "week_start_date").agg(F.max("latest.timestamp").alias("t"), F.max("latest").alias("latest")).where("t is not null")
    price = each_week(price.select("symbol", "week_start_date", F.col("latest.price").alias("price")), ["symbol"], last)
    price = price.groupBy("symbol").agg(
        F.min("week_start_date").alias("_priced"), F.sort_array(F.collect_list(F.struct("week_start_date", "price")))["price"].alias("_prices")
    )
    by_user = sums.repartition("user_id")
    cash = by_user.groupBy("user_id", "week_start_date").agg(F.sum("net_cashflow").alias("net_cashflow"))
    cash = each_week(cash.select("user_id", "week_start_date", _running("net_cashflow", "user_id")), ["user_id"], last)
    held = by_user.select("user_id", "symbol", "week_start_date", _running("held", "user_id", "symbol"))
    held = lasting(held, ["user_id", "symbol"], last).where("held != 0")
    held = held.join(F.broadcast(price) if few else price, "symbol").where("_until >= _priced")
    held = held.select("user_id", "held", "_priced", "_prices", weeks_between(F.greatest("week_start_date", "_priced"), F.col("_until")))
    worth = F.col("held") * F.expr("_prices[datediff(week_start_date, _priced) div 7]")
    value = held.groupBy("user_id", "week_start_date").agg(F.sum(worth).alias("open_value"))
    joined = cash.join(value, ["user_id", "week_start_date"], "left").withColumn("open_value", F.coalesce("open_value", F.lit(0.0)))
    return joined.select(
        "user_id", "week_start_date", "net_cashflow", "open_value", F.round(F.col("net_cashflow") + F.col("open_value"), 6).alias("marked_pnl")
    )


# DuckDB statement of the same result, for trades up to the middle of 2025:
# every week looks at all trades before its end.
WEEKLY_MARKED_PNL_SQL = f"""WITH {TRADE_CTES_SQL},
trades AS (
  SELECT * FROM clean WHERE user_id IS NOT NULL AND symbol <> '' AND timestamp <= TIMESTAMP '2025-06-30 00:00:00'
),
weeks AS (
  SELECT CAST(unnest(generate_series(min(week_start_date), max(week_start_date), INTERVAL 7 DAY)) AS DATE) AS week FROM trades
),
prices AS (
  SELECT week, symbol, arg_max(price, (timestamp, row_id)) AS price
  FROM weeks JOIN trades ON week_start_date <= week WHERE price > 0 GROUP BY ALL
),
holdings AS (
  SELECT week, user_id, symbol, sum(cashflow) AS cashflow, sum(CASE WHEN side = 'sell' THEN -quantity ELSE quantity END) AS held
  FROM weeks JOIN trades ON week_start_date <= week GROUP BY ALL
)
SELECT user_id, week AS week_start_date, sum(cashflow) AS net_cashflow, sum(held * coalesce(price, 0)) AS open_value,
       round(sum(cashflow) + sum(held * coalesce(price, 0)), 6) AS marked_pnl
FROM holdings LEFT JOIN prices USING (week, symbol) GROUP BY ALL"""
