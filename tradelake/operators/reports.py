"""Reports derived from the weekly aggregate: client totals, top clients,
weekly volume per tier, symbol volume and presentation labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.functions.money import tier_label, whole_number_label
from tradelake.operators.aggregates import WEEKLY_AGG_CTE_SQL
from tradelake.operators.cleaning import KNOWN_TIERS, TRADE_CTES_SQL


def client_totals(agg: DataFrame) -> DataFrame:
    """Per known user over all tiers and weeks: total volume (NULL-symbol
    groups included) and net cashflow (NULL PnL skipped, 0 when all NULL)."""
    return (
        agg.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.sum("total_volume").alias("total_volume"),
            F.coalesce(F.sum("total_pnl"), F.lit(0.0)).alias("total_pnl"),
        )
    )


def tier_filter(agg: DataFrame, tier: str = "bronze") -> DataFrame:
    """Aggregate rows of one client tier."""
    return agg.where(F.col("client_type") == F.lit(tier))


def top_clients(agg: DataFrame, tier: str = "bronze", k: int = 3, include_pnl: bool = True) -> DataFrame:
    """The ``k`` users of ``tier`` with the largest traded volume, ties to the
    lower user id, in rank order.

    Plan: filter, partial aggregate per user, one shuffle by user, then a
    per-task top-k merged on the driver (TakeOrderedAndProject): only k rows
    per task travel, whatever the number of users.
    """
    totals = client_totals(tier_filter(agg, tier)) if include_pnl else (
        tier_filter(agg, tier).where(F.col("user_id").isNotNull())
        .groupBy("user_id").agg(F.sum("total_volume").alias("total_volume"))
    )
    return totals.orderBy(F.desc("total_volume"), F.asc("user_id")).limit(k)


def top_clients_per_tier(agg: DataFrame, tiers: Sequence[str] = KNOWN_TIERS, k: int = 3) -> DataFrame:
    """The top ``k`` users by volume within each tier, ranked 1..k.

    Totals are one row per (tier, user) after a shuffle on that pair; the
    ranking window then partitions by tier, and the window's rank limit lets
    each task keep only k rows per tier before the final ranking.
    """
    totals = (
        agg.where(F.col("user_id").isNotNull() & F.col("client_type").isin(*tiers))
        .groupBy("client_type", "user_id")
        .agg(
            F.sum("total_volume").alias("total_volume"),
            F.coalesce(F.sum("total_pnl"), F.lit(0.0)).alias("total_pnl"),
        )
    )
    w = Window.partitionBy("client_type").orderBy(F.desc("total_volume"), F.asc("user_id"))
    return (
        totals.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("client_type", "rank", "user_id", "total_volume", "total_pnl")
    )


def weekly_volume_by_tier(agg: DataFrame) -> DataFrame:
    """Volume per (client_type, week_start_date); weeks without data are
    absent, not zero."""
    return agg.groupBy("client_type", "week_start_date").agg(F.sum("total_volume").alias("total_volume"))


def symbol_volume(agg: DataFrame) -> DataFrame:
    """Volume per known symbol ('' included) over all tiers, users, weeks."""
    return (
        agg.where(F.col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(F.sum("total_volume").alias("total_volume"))
    )


def global_row_number(df: DataFrame, order, name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Number rows 1, 2, 3, ... in a total ``order`` without moving them into
    one task.

    The rows are range-partitioned by the order and sorted within each
    partition, stored once in the checkpoint folder (so every later step
    sees the same partitions), each partition's size is collected (one row
    per partition) and turned into a starting number, and a running
    row_number within each partition is shifted by it.
    """
    from tradelake.session import checkpoint_root

    spark = df.sparkSession
    checkpoint_root(spark)
    parts = partitions or max(1, spark.sparkContext.defaultParallelism)
    ranged = (
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    sizes = sorted((r["_pid"], r["_n"]) for r in ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n")).collect())
    starts, running = [], 0
    for pid, n in sizes:
        starts.append((pid, running))
        running += n
    if not starts:
        return ranged.drop("_pid").withColumn(name, F.lit(None).cast("int"))
    start_df = spark.createDataFrame(starts, "_pid int, _start long")
    w = Window.partitionBy("_pid").orderBy(*order)
    out = ranged.join(F.broadcast(start_df), "_pid").withColumn(
        name, (F.col("_start") + F.row_number().over(w)).cast("int")
    )
    return out.drop("_pid", "_start")


def symbols_by_volume(sym_volume: DataFrame) -> DataFrame:
    """Every symbol ranked by volume, largest first, ties to the lower symbol
    in code-point order; no limit. Ranked with :func:`global_row_number`,
    so the ranking never gathers all symbols in one task."""
    ranked = global_row_number(sym_volume, [F.desc("total_volume"), F.asc("symbol")])
    return ranked.select("rank", "symbol", "total_volume")


def report_labels(weekly_volume: DataFrame) -> DataFrame:
    """Weekly tier volume with a capitalised tier label and a whole-number
    volume label with thousands separators."""
    return weekly_volume.select(
        "client_type",
        "week_start_date",
        tier_label("client_type").alias("tier_label"),
        "total_volume",
        whole_number_label("total_volume").alias("volume_label"),
    )


# ---------------------------------------------------------------------------
# The same reports straight from clean rows. The weekly aggregate's shuffle
# carries about one row per trade; these roll up with map-side combine to
# one row per task and user, tier-week or symbol before the shuffle, so
# they are the cheaper plan whenever the aggregate is not already stored.
# PnL follows the aggregate's rule: only rows with a known user and symbol
# contribute.

def _known_pnl():
    return F.when(F.col("user_id").isNotNull() & F.col("symbol").isNotNull(), F.col("cashflow"))


def client_totals_from_clean(clean: DataFrame, by=("user_id",)) -> DataFrame:
    """Per known user (and any extra ``by`` keys): volume and net cashflow,
    0 when no row has a known symbol."""
    return (
        clean.where(F.col("user_id").isNotNull())
        .groupBy(*by)
        .agg(
            F.sum("quantity").alias("total_volume"),
            F.coalesce(F.sum(_known_pnl()), F.lit(0.0)).alias("total_pnl"),
        )
    )


def top_clients_from_clean(clean: DataFrame, tier: str = "bronze", k: int = 3) -> DataFrame:
    """:func:`top_clients` computed from clean rows in one small shuffle."""
    totals = client_totals_from_clean(clean.where(F.col("client_type") == F.lit(tier)))
    return totals.orderBy(F.desc("total_volume"), F.asc("user_id")).limit(k)


def top_clients_per_tier_from_clean(clean: DataFrame, tiers: Sequence[str] = KNOWN_TIERS, k: int = 3) -> DataFrame:
    """:func:`top_clients_per_tier` computed from clean rows."""
    totals = client_totals_from_clean(clean.where(F.col("client_type").isin(*tiers)), by=("client_type", "user_id"))
    w = Window.partitionBy("client_type").orderBy(F.desc("total_volume"), F.asc("user_id"))
    return (
        totals.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("client_type", "rank", "user_id", "total_volume", "total_pnl")
    )


def weekly_volume_by_tier_from_clean(clean: DataFrame) -> DataFrame:
    """:func:`weekly_volume_by_tier` computed from clean rows."""
    return clean.groupBy("client_type", "week_start_date").agg(F.sum("quantity").alias("total_volume"))


def symbol_volume_from_clean(clean: DataFrame) -> DataFrame:
    """:func:`symbol_volume` computed from clean rows."""
    return clean.where(F.col("symbol").isNotNull()).groupBy("symbol").agg(F.sum("quantity").alias("total_volume"))


def tier_week_metrics_from_clean(clean: DataFrame) -> DataFrame:
    """Volume, trade count and PnL per (client_type, week_start_date)."""
    return clean.groupBy("client_type", "week_start_date").agg(
        F.sum("quantity").alias("volume"),
        F.count(F.lit(1)).cast("double").alias("trade_count"),
        F.sum(_known_pnl()).alias("pnl"),
    )


# ---------------------------------------------------------------------------
# DuckDB statements stating the same results.

_AGG = f"WITH {TRADE_CTES_SQL},\n{WEEKLY_AGG_CTE_SQL}\n"

CLIENT_TOTALS_SQL = (
    _AGG + "SELECT user_id, sum(total_volume) AS total_volume, coalesce(sum(total_pnl), 0.0) AS total_pnl"
    " FROM agg WHERE user_id IS NOT NULL GROUP BY user_id"
)

TOP_CLIENTS_SQL = (
    _AGG + "SELECT user_id, sum(total_volume) AS total_volume, coalesce(sum(total_pnl), 0.0) AS total_pnl"
    " FROM agg WHERE client_type = 'bronze' AND user_id IS NOT NULL GROUP BY user_id"
    " ORDER BY total_volume DESC, user_id LIMIT 3"
)

TOP_CLIENTS_PER_TIER_SQL = (
    _AGG + "SELECT client_type, CAST(row_number() OVER (PARTITION BY client_type ORDER BY total_volume DESC, user_id)"
    " AS INTEGER) AS rank, user_id, total_volume, total_pnl FROM (SELECT client_type, user_id,"
    " sum(total_volume) AS total_volume, coalesce(sum(total_pnl), 0.0) AS total_pnl FROM agg"
    " WHERE user_id IS NOT NULL GROUP BY ALL) QUALIFY rank <= 3"
)

TIER_FILTER_SQL = _AGG + "SELECT * FROM agg WHERE client_type = 'bronze'"

WEEKLY_VOLUME_BY_TIER_SQL = (
    _AGG + "SELECT client_type, week_start_date, sum(total_volume) AS total_volume FROM agg GROUP BY ALL"
)

SYMBOL_VOLUME_SQL = (
    _AGG + "SELECT symbol, sum(total_volume) AS total_volume FROM agg WHERE symbol IS NOT NULL GROUP BY ALL"
)

SYMBOLS_BY_VOLUME_SQL = (
    _AGG + "SELECT CAST(row_number() OVER (ORDER BY total_volume DESC, symbol COLLATE \"binary\") AS INTEGER) AS rank,"
    " symbol, total_volume FROM (SELECT symbol, sum(total_volume) AS total_volume FROM agg"
    " WHERE symbol IS NOT NULL GROUP BY ALL)"
)

REPORT_LABELS_SQL = (
    _AGG + "SELECT client_type, week_start_date, upper(substr(client_type, 1, 1)) || lower(substr(client_type, 2))"
    " AS tier_label, total_volume, format('{:,.0f}', round_even(total_volume, 0)) AS volume_label FROM"
    " (SELECT client_type, week_start_date, sum(total_volume) AS total_volume FROM agg GROUP BY ALL)"
)
