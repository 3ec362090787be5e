"""DuckDB statements that state what each job returns, for the test-suite.

Each statement runs over views named after the raw tables (trade_rows,
trade_rows_legacy, watch_symbols, quality_rules) and computes the same
result as the job of the same name, independently of Spark.
"""

from __future__ import annotations

from tradelake.operators import (
    aggregates, cleaning, dashboard, history, monitoring, positions, prices, profiling, realised, recovery, reports, tiers, validation,
)

STATEMENTS = {
    "clean_trades": cleaning.CLEAN_TRADES_SQL,
    "rejected_rows": cleaning.REJECTED_ROWS_SQL,
    "null_timestamp_drop": cleaning.NULL_TIMESTAMP_DROP_SQL,
    "null_timestamp_error": cleaning.NULL_TIMESTAMP_CITED_SQL,
    "drop_incomplete": cleaning.DROP_INCOMPLETE_SQL,
    "drop_any_null": cleaning.DROP_ANY_NULL_SQL,
    "allowed_tiers": cleaning.ALLOWED_TIERS_SQL,
    "normalize_strings": cleaning.NORMALIZE_STRINGS_SQL,
    "coerce_numeric": cleaning.COERCE_NUMERIC_SQL,
    "coerce_timestamp": cleaning.COERCE_TIMESTAMP_SQL,
    "week_start": cleaning.WEEK_START_SQL,
    "signed_cashflow": cleaning.SIGNED_CASHFLOW_SQL,
    "deduplicate": cleaning.DEDUPLICATE_SQL,
    "weekly_trades": aggregates.WEEKLY_TRADES_SQL,
    "weekly_aggregate": aggregates.WEEKLY_AGGREGATE_SQL,
    "weekly_pnl": aggregates.WEEKLY_PNL_SQL,
    "weekly_trades_monday": aggregates.WEEKLY_TRADES_MONDAY_SQL,
    "weekly_trades_dedup": aggregates.WEEKLY_TRADES_DEDUP_SQL,
    "weekly_trades_fill": aggregates.WEEKLY_TRADES_FILL_SQL,
    "weekly_trades_all_feeds": aggregates.WEEKLY_TRADES_ALL_FEEDS_SQL,
    "weekly_aggregate_strict": aggregates.WEEKLY_AGGREGATE_STRICT_SQL,
    "group_count": aggregates.GROUP_COUNT_SQL,
    "client_totals": reports.CLIENT_TOTALS_SQL,
    "top_clients": reports.TOP_CLIENTS_SQL,
    "top_clients_per_tier": reports.TOP_CLIENTS_PER_TIER_SQL,
    "tier_filter": reports.TIER_FILTER_SQL,
    "weekly_volume_by_tier": reports.WEEKLY_VOLUME_BY_TIER_SQL,
    "symbol_volume": reports.SYMBOL_VOLUME_SQL,
    "symbols_by_volume": reports.SYMBOLS_BY_VOLUME_SQL,
    "report_labels": reports.REPORT_LABELS_SQL,
    "validation_report": validation.VALIDATION_REPORT_SQL,
    "invalid_timestamp": validation.INVALID_TIMESTAMP_SQL,
    "future_timestamp": validation.FUTURE_TIMESTAMP_SQL,
    "invalid_quantity": validation.INVALID_QUANTITY_SQL,
    "invalid_price": validation.INVALID_PRICE_SQL,
    "invalid_side": validation.INVALID_SIDE_SQL,
    "invalid_client_type": validation.INVALID_CLIENT_TYPE_SQL,
    "null_counts": profiling.NULL_COUNTS_SQL,
    "sentinel_count": profiling.SENTINEL_COUNT_SQL,
    "has_nulls": profiling.HAS_NULLS_SQL,
    "null_share": profiling.NULL_SHARE_SQL,
    "null_report_by_user": profiling.NULL_REPORT_BY_USER_SQL,
    "rows_per_user": profiling.ROWS_PER_USER_SQL,
    "value_counts": profiling.VALUE_COUNTS_SQL,
    "duplicate_count": profiling.DUPLICATE_COUNT_SQL,
    "rows_with_nulls": profiling.ROWS_WITH_NULLS_SQL,
    "preview": profiling.PREVIEW_SQL,
    "table_shape": profiling.TABLE_SHAPE_SQL,
    "profile_report": profiling.PROFILE_REPORT_SQL,
    "describe": profiling.DESCRIBE_SQL,
    "null_rates": monitoring.NULL_RATES_SQL,
    "parse_error_rates": monitoring.PARSE_ERROR_RATES_SQL,
    "drop_funnel": monitoring.DROP_FUNNEL_SQL,
    "quality_gates": monitoring.QUALITY_GATES_SQL,
    "quality_gates_by_file": monitoring.QUALITY_GATES_BY_FILE_SQL,
    "lateness_freshness": monitoring.LATENESS_FRESHNESS_SQL,
    "file_quality_summary": monitoring.FILE_QUALITY_SUMMARY_SQL,
    "landing_day_quality": monitoring.LANDING_DAY_QUALITY_SQL,
    "resent_trades": monitoring.RESENT_TRADES_SQL,
    "metric_spikes": monitoring.METRIC_SPIKES_SQL,
    "missing_coverage_tier_week": monitoring.MISSING_COVERAGE_TIER_WEEK_SQL,
    "client_tier_history": tiers.CLIENT_TIER_HISTORY_SQL,
    "dashboard_extract": dashboard.DASHBOARD_EXTRACT_SQL,
    "mart_history": history.MART_HISTORY_SQL,
    "price_outliers": prices.PRICE_OUTLIERS_SQL,
    "weekly_marked_pnl": positions.WEEKLY_MARKED_PNL_SQL,
    "realised_pnl": realised.REALISED_PNL_SQL,
    "replay_quarantine": recovery.REPLAY_QUARANTINE_SQL,
    "missing_coverage_symbol_week": monitoring.MISSING_COVERAGE_SYMBOL_WEEK_SQL,
}
