"""The command-line job: raw trades to the stored weekly aggregate and its
three reports.

    python -m tradelake.plans.etl_job --input PATH --out DIR \
        [--format parquet|csv] [--null-timestamps drop|error|fill] \
        [--fill-value TS] [--no-pnl] [--tier bronze] [--top 3]
"""

from __future__ import annotations

import argparse
import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tradelake.operators.aggregates import weekly_trades
from tradelake.operators.cleaning import check_mode, clean_trades
from tradelake.operators.reports import symbol_volume, top_clients, weekly_volume_by_tier
from tradelake.operators.validation import validation_report
from tradelake.plans.storage import store_table, write_report
from tradelake.sources.csv_files import read_trade_csv
from tradelake.sources.trades import require_columns


@dataclass
class EtlOutputs:
    aggregate: str
    top_clients: str
    weekly_volume: str
    symbol_volume: str
    validation: str


def outputs_under(folder: str) -> EtlOutputs:
    folder = folder.rstrip("/")
    return EtlOutputs(
        aggregate=f"{folder}/weekly_trades",
        top_clients=f"{folder}/top_clients.csv",
        weekly_volume=f"{folder}/weekly_volume_by_tier",
        symbol_volume=f"{folder}/symbol_volume",
        validation=f"{folder}/validation_report",
    )


def read_input(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw trades from Parquet or header CSV; trade fields stay text."""
    if fmt == "csv":
        return read_trade_csv(spark, path, typed={"row_id": "bigint", "ingested_at": "timestamp"})
    if fmt == "parquet":
        return spark.read.parquet(path)
    raise ValueError(f"unknown input format {fmt!r}")


def run_etl(
    raw: DataFrame,
    out_folder: str,
    null_timestamp_mode: str = "error",
    fill_value: str | None = None,
    include_pnl: bool = True,
    tier: str = "bronze",
    k: int = 3,
    as_of=None,
) -> DataFrame:
    """Clean and aggregate ``raw``, store the aggregate (replacing it), then
    derive the top-clients CSV, weekly volume per tier and symbol volume
    from the stored table. Returns one summary row of output row counts.

    The format validation report is written next to them, kept apart: it
    removes no rows. Absent required columns and bad arguments fail before
    anything is written; in ``error`` mode a missing timestamp fails before any write
    too. Every output is replaced, so a rerun gives the same files.
    """
    check_mode(null_timestamp_mode, fill_value)
    raw = require_columns(raw)
    spark = raw.sparkSession
    out = outputs_under(out_folder)
    clean = clean_trades(raw, null_timestamp_mode, fill_value)
    agg = store_table(weekly_trades(clean, include_pnl), out.aggregate)
    store_table(validation_report(raw, as_of), out.validation)
    top = top_clients(agg, tier=tier, k=k, include_pnl=include_pnl)
    write_report(top, out.top_clients)
    weekly = store_table(weekly_volume_by_tier(agg), out.weekly_volume)
    symbols = store_table(symbol_volume(agg), out.symbol_volume)
    counts = (
        agg.count(),
        spark.read.option("header", True).csv(out.top_clients).count(),
        weekly.count(),
        symbols.count(),
    )
    return spark.createDataFrame(
        [counts],
        "aggregate_rows bigint, top_clients_rows bigint, weekly_volume_rows bigint, symbol_volume_rows bigint",
    )


def run_etl_from_path(
    spark: SparkSession,
    input_path: str,
    out_folder: str,
    fmt: str = "parquet",
    null_timestamp_mode: str = "error",
    fill_value: str | None = None,
    include_pnl: bool = True,
    **kw,
) -> DataFrame:
    """:func:`run_etl` over the raw trades stored at ``input_path``."""
    check_mode(null_timestamp_mode, fill_value)
    return run_etl(read_input(spark, input_path, fmt), out_folder, null_timestamp_mode, fill_value, include_pnl, **kw)


def main(argv=None) -> None:
    ap = argparse.ArgumentParser(description="Raw trades to the weekly aggregate and reports.")
    ap.add_argument("--input", required=True)
    ap.add_argument("--out", required=True)
    ap.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    ap.add_argument("--null-timestamps", default="error", choices=["error", "drop", "fill"])
    ap.add_argument("--fill-value", default=None)
    ap.add_argument("--no-pnl", action="store_true")
    ap.add_argument("--tier", default="bronze")
    ap.add_argument("--top", type=int, default=3)
    ap.add_argument("--as-of", default=None, help="reference time for future-dated rows (default: now, UTC)")
    args = ap.parse_args(argv)
    check_mode(args.null_timestamps, args.fill_value)
    from tradelake.session import build_session

    spark = build_session("tradelake-etl")
    summary = run_etl_from_path(
        spark, args.input, args.out, args.format, args.null_timestamps, args.fill_value, not args.no_pnl,
        tier=args.tier, k=args.top, as_of=args.as_of,
    ).first().asDict()
    print(json.dumps(summary))


if __name__ == "__main__":
    main()
