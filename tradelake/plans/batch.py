"""Named jobs over a folder of trade tables.

Each function takes a session and the folder holding ``trade_rows.parquet``
(and, where needed, ``trade_rows_legacy``, ``watch_symbols`` and
``quality_rules``) and returns a DataFrame. Jobs that store data write under
the session's shared checkpoint folder.

Fixed report parameters: reference time ``AS_OF`` for future-dated checks,
high-water mark ``REFRESH_MARK`` for the incremental refresh and the fill
constant ``FILL_TIMESTAMP``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.functions.parsing import US_MINUTE_FORMAT
from tradelake.operators import (
    aggregates, cleaning, dashboard, history, monitoring, positions, prices, profiling, realised, reports, tiers, validation,
)
from tradelake.plans import storage
from tradelake.plans.etl_job import run_etl_from_path
from tradelake.plans.incremental import WeeklyMart, refresh_rounds
from tradelake.session import job_folder, output_folder
from tradelake.sources.trades import TRADE_FIELDS, normalize_headers, read_table, read_trade_rows

AS_OF = "2025-06-30 00:00:00"
REFRESH_MARK = dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc)
FIRST_MONTHLY_MARK = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
FILL_TIMESTAMP = "2024-01-01 00:00:00"


def trades(spark: SparkSession, folder: str) -> DataFrame:
    return read_trade_rows(spark, folder)


def clean(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return cleaning.clean_trades(trades(spark, folder), **kw)


def weekly(spark: SparkSession, folder: str, **kw) -> DataFrame:
    include_pnl = kw.pop("include_pnl", True)
    return aggregates.weekly_trades(clean(spark, folder, **kw), include_pnl)


# -- clean layer and its steps ---------------------------------------------

def clean_trades(spark, folder):
    """Typed, normalised clean rows with week start and signed cashflow."""
    return clean(spark, folder)


def null_timestamp_drop(spark, folder):
    return cleaning.null_timestamp_drop(trades(spark, folder))


def null_timestamp_error(spark, folder):
    """The rows an ``error``-mode run would cite (up to five, smallest row
    ids); the job itself raises when this is not empty."""
    cited = cleaning.cited_null_timestamps(trades(spark, folder))
    return spark.createDataFrame(cited, "row_id bigint, timestamp string")


def drop_incomplete(spark, folder):
    return cleaning.drop_incomplete(trades(spark, folder))


def drop_any_null(spark, folder):
    return cleaning.drop_any_null(trades(spark, folder))


def allowed_tiers(spark, folder):
    return cleaning.allowed_tiers(trades(spark, folder))


def normalize_strings(spark, folder):
    return cleaning.normalize_strings(trades(spark, folder))


def coerce_numeric(spark, folder):
    return cleaning.coerce_numeric(trades(spark, folder))


def coerce_timestamp(spark, folder):
    return cleaning.coerce_timestamp(trades(spark, folder), extra_formats=(US_MINUTE_FORMAT,))


def week_start(spark, folder):
    return cleaning.week_starts(clean(spark, folder))


def signed_cashflow(spark, folder):
    return cleaning.signed_cashflows(clean(spark, folder))


def rejected_rows(spark, folder):
    """Rows cleaning removes with their reason, stored as a quarantine table
    and returned as read back."""
    out = job_folder(spark, "rejected_rows")
    return storage.store_table(cleaning.rejected_rows(trades(spark, folder)), f"{out}/quarantine")


def deduplicate(spark, folder):
    return cleaning.deduplicate(clean(spark, folder))


# -- aggregates and reports ------------------------------------------------

def weekly_trades(spark, folder):
    """Store the validation report and, apart from it, the weekly aggregate,
    each replacing the last run's, and return the aggregate as stored."""
    out = output_folder(spark, "weekly_trades", folder)
    storage.store_table(validation_report(spark, folder), f"{out}/validation")
    return storage.store_table(weekly(spark, folder), f"{out}/weekly")


def weekly_aggregate(spark, folder):
    return weekly(spark, folder, include_pnl=False)


def weekly_pnl(spark, folder):
    return aggregates.weekly_pnl(clean(spark, folder))


def weekly_trades_monday(spark, folder):
    return weekly(spark, folder, week_anchor="MON")


def weekly_trades_fill(spark, folder):
    return weekly(spark, folder, null_timestamp_mode="fill", fill_value=FILL_TIMESTAMP)


def weekly_trades_dedup(spark, folder):
    distinct = clean(spark, folder).drop("row_id").dropDuplicates(list(TRADE_FIELDS))
    return aggregates.weekly_trades(distinct)


def weekly_trades_all_feeds(spark, folder):
    """Weekly aggregate over the landed feed and the legacy export together;
    each feed's headers are normalised before the seven fields are combined."""
    current = normalize_headers(read_table(spark, folder, "trade_rows")).select(*TRADE_FIELDS)
    legacy = normalize_headers(read_table(spark, folder, "trade_rows_legacy")).select(*TRADE_FIELDS)
    return aggregates.weekly_trades(cleaning.clean_trades(current.unionByName(legacy)))


def weekly_aggregate_strict(spark, folder):
    complete = cleaning.drop_any_null(trades(spark, folder))
    parsed = cleaning.with_parsed(complete)
    rows = parsed.where(
        F.col("ts").isNotNull() & F.col("qty").isNotNull() & F.col("px").isNotNull() & F.col("uid").isNotNull()
    ).select(
        F.col("ts").alias("timestamp"), F.col("uid").alias("user_id"), F.col("tier").alias("client_type"),
        F.col("sym").alias("symbol"), F.col("qty").alias("quantity"),
        cleaning.week_start("ts").alias("week_start_date"),
        cleaning.signed_cashflow("px", "qty", "side_norm").alias("cashflow"),
    )
    return aggregates.weekly_aggregate_strict(rows)


def group_count(spark, folder):
    return aggregates.group_count(clean(spark, folder))


def group_count_approx(spark, folder):
    return aggregates.group_count_approx(clean(spark, folder))


def client_totals(spark, folder):
    return reports.client_totals_from_clean(clean(spark, folder))


def top_clients(spark, folder):
    """The three bronze users with the largest traded volume and their net
    cashflow; also written as a CSV report that replaces the last run's."""
    top = reports.top_clients_from_clean(clean(spark, folder), tier="bronze", k=3)
    top = spark.createDataFrame(top.collect(), top.schema).coalesce(1)  # three rows, computed once
    storage.write_report(top, f"{output_folder(spark, 'top_clients', folder)}/top_clients.csv")
    return top


def top_clients_per_tier(spark, folder):
    return reports.top_clients_per_tier_from_clean(clean(spark, folder))


def tier_filter(spark, folder):
    return reports.tier_filter(weekly(spark, folder), "bronze")


def weekly_volume_by_tier(spark, folder):
    return reports.weekly_volume_by_tier_from_clean(clean(spark, folder))


def symbol_volume(spark, folder):
    return reports.symbol_volume_from_clean(clean(spark, folder))


def symbols_by_volume(spark, folder):
    return reports.symbols_by_volume(reports.symbol_volume_from_clean(clean(spark, folder)))


def report_labels(spark, folder):
    return reports.report_labels(reports.weekly_volume_by_tier_from_clean(clean(spark, folder)))


def dashboard_extract(spark, folder):
    """Store the figures behind the dashboards, with all subtotals, in place
    of the last extract and return them as stored."""
    out = output_folder(spark, "dashboard_extract", folder)
    return storage.store_table(dashboard.dashboard_extract(clean(spark, folder)), f"{out}/extract")


# -- validation ------------------------------------------------------------

def validation_report(spark, folder):
    """Every broken format rule; only the absent fields where any is absent."""
    return validation.validation_report(read_table(spark, folder, "trade_rows"), AS_OF)


def invalid_timestamp(spark, folder):
    return validation.rule_violations(trades(spark, folder), validation.RULE_INVALID_TIMESTAMP, AS_OF)


def future_timestamp(spark, folder):
    return validation.rule_violations(trades(spark, folder), validation.RULE_FUTURE_TIMESTAMP, AS_OF)


def invalid_quantity(spark, folder):
    return validation.rule_violations(trades(spark, folder), validation.RULE_INVALID_QUANTITY, AS_OF)


def invalid_price(spark, folder):
    return validation.rule_violations(trades(spark, folder), validation.RULE_INVALID_PRICE, AS_OF)


def invalid_side(spark, folder):
    return validation.rule_violations(trades(spark, folder), validation.RULE_INVALID_SIDE, AS_OF)


def invalid_client_type(spark, folder):
    return validation.rule_violations(trades(spark, folder), validation.RULE_INVALID_CLIENT_TYPE, AS_OF)


# -- profiling -------------------------------------------------------------

def table_shape(spark, folder):
    return profiling.table_shape(read_table(spark, folder, "trade_rows"))


def describe(spark, folder):
    return profiling.describe(trades(spark, folder))


def describe_approx(spark, folder):
    return profiling.describe(trades(spark, folder), approx=True)


def has_nulls(spark, folder):
    return profiling.has_nulls(trades(spark, folder))


def null_counts(spark, folder):
    return profiling.null_counts(trades(spark, folder))


def sentinel_count(spark, folder):
    return profiling.sentinel_count(trades(spark, folder), "not_a_date")


def null_report_by_user(spark, folder):
    return profiling.null_report_by_user(trades(spark, folder))


def null_share(spark, folder):
    return profiling.null_share(trades(spark, folder))


def duplicate_count(spark, folder):
    return profiling.duplicate_count(trades(spark, folder))


def value_counts(spark, folder):
    return profiling.value_counts(trades(spark, folder))


def rows_per_user(spark, folder):
    return profiling.rows_per_user(trades(spark, folder))


def preview(spark, folder):
    return profiling.preview(trades(spark, folder))


def rows_with_nulls(spark, folder):
    return profiling.rows_with_nulls(trades(spark, folder))


def profile_report(spark, folder):
    return profiling.profile_report(trades(spark, folder))


# -- monitoring ------------------------------------------------------------

def null_rates(spark, folder):
    return monitoring.null_rates(trades(spark, folder))


def parse_error_rates(spark, folder):
    return monitoring.parse_error_rates(trades(spark, folder))


def quality_gates(spark, folder):
    return monitoring.quality_gates(trades(spark, folder), read_table(spark, folder, "quality_rules"), AS_OF)


def quality_gates_by_file(spark, folder):
    """The quality gates evaluated per landing file."""
    return monitoring.quality_gates_by_file(
        read_table(spark, folder, "trade_rows"), read_table(spark, folder, "quality_rules"), AS_OF
    )


def lateness_freshness(spark, folder):
    rows = clean(spark, folder, keep=("row_id", "ingested_at"))
    return monitoring.lateness_freshness(rows, AS_OF, limit_hours=24)


def drop_funnel(spark, folder):
    return monitoring.drop_funnel(trades(spark, folder))


def metric_spikes(spark, folder):
    tier_weeks = reports.tier_week_metrics_from_clean(clean(spark, folder))
    return monitoring.metric_spikes(None, threshold=0.5, tier_weeks=tier_weeks)


def missing_coverage_tier_week(spark, folder):
    return monitoring.missing_coverage_tier_week(clean(spark, folder), AS_OF)


def missing_coverage_symbol_week(spark, folder):
    return monitoring.missing_coverage_symbol_week(
        clean(spark, folder), read_table(spark, folder, "watch_symbols"), AS_OF
    )


def file_quality_summary(spark, folder):
    return monitoring.file_quality_summary(trades(spark, folder), AS_OF)


def missing_coverage_client(spark, folder):
    """Ranges of weeks in which a known account has no clean trade."""
    return monitoring.client_gaps(clean(spark, folder), AS_OF)


def resent_trades(spark, folder):
    """Lines re-sent under a new row id, with how long after the first."""
    return monitoring.resent_trades(read_table(spark, folder, "trade_rows"))


def landing_day_quality(spark, folder):
    return monitoring.landing_day_quality(trades(spark, folder), AS_OF)


def price_outliers(spark, folder):
    """Trades priced more than a tenth away from their symbol's week."""
    return prices.price_outliers(clean(spark, folder))


# -- accounts over time ----------------------------------------------------

def client_tier_history(spark, folder):
    """The periods in which each account held one tier."""
    return tiers.client_tier_history(clean(spark, folder), AS_OF)


def weekly_marked_pnl(spark, folder):
    """Profit and loss of each account and week, open holdings included."""
    return positions.weekly_marked_pnl(clean(spark, folder), AS_OF)


def realised_pnl(spark, folder):
    """Profit that accounts realised by closing positions, per symbol and week."""
    return realised.realised_pnl(clean(spark, folder), AS_OF)


def mart_history(spark, folder):
    """Store every version of each weekly figure, to repeat a report as it
    stood on a past day (``history.as_known_on``), and return them as stored."""
    out = output_folder(spark, "mart_history", folder)
    return storage.store_table(history.mart_history(clean(spark, folder, keep=("row_id", "ingested_at"))), f"{out}/versions")


# -- storage jobs ----------------------------------------------------------

def table_overwrite(spark, folder):
    """Store the weekly aggregate as table ``weekly_trades`` (replacing any
    earlier content) and return it as read back."""
    out = output_folder(spark, "table_overwrite", folder)
    return storage.store_table(weekly(spark, folder), f"{out}/weekly_trades", name="weekly_trades")


def csv_report_sink(spark, folder):
    """Write the top-clients report as one CSV file and read it back."""
    out = output_folder(spark, "csv_report_sink", folder)
    path = storage.write_report(reports.top_clients_from_clean(clean(spark, folder), tier="bronze", k=3), f"{out}/top_clients.csv")
    return storage.read_top_clients_csv(spark, path)


def etl_run(spark, folder):
    """The batch job in drop mode with PnL on; returns its summary row."""
    out = output_folder(spark, "etl_run", folder)
    return run_etl_from_path(
        spark, f"{folder.rstrip('/')}/trade_rows.parquet", out, "parquet",
        null_timestamp_mode="drop", include_pnl=True, as_of=AS_OF,
    )


def layered_tables(spark, folder):
    out = output_folder(spark, "layered_tables", folder)
    return storage.materialize_layers(read_table(spark, folder, "trade_rows"), out)


def partitioned_parquet(spark, folder):
    out = output_folder(spark, "partitioned_parquet", folder)
    storage.write_partitioned_clean(clean(spark, folder), out)
    return storage.partition_row_counts(spark, out)


def incremental_refresh(spark, folder):
    """Build the mart from rows landed up to ``REFRESH_MARK``, refresh it
    with everything landed later, and return the refreshed mart."""
    raw = read_table(spark, folder, "trade_rows")
    mart = WeeklyMart(spark, job_folder(spark, "incremental_refresh"))
    mart.build(raw, REFRESH_MARK)
    mart.refresh(raw)
    return mart.read()


def replay_quarantine(spark, folder):
    """Build the mart with its quarantine, then recover the rejected rows
    whose date format or missing tier can be repaired."""
    mart = WeeklyMart(spark, job_folder(spark, "replay_quarantine"), quarantine=True)
    mart.build(read_table(spark, folder, "trade_rows"))
    return mart.replay(AS_OF)


def incremental_refresh_rounds(spark, folder):
    """One refresh per month of the landing history; a stopped run continues
    after its last finished month."""
    raw = read_table(spark, folder, "trade_rows")
    return refresh_rounds(raw, output_folder(spark, "incremental_refresh_rounds", folder), FIRST_MONTHLY_MARK)
