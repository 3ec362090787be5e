"""Stored tables: replace semantics, single-file CSV report, partition
pruning, layered tables and the incremental refresh."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tradelake.operators import aggregates, cleaning, reports
from tradelake.plans import batch, storage
from tradelake.plans.etl_job import outputs_under, run_etl
from tradelake.plans.incremental import WeeklyMart, refresh_rounds
from tradelake.sources.trades import read_table


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(got_df, exp_df):
    """Same rows; floating sums may differ in the last bits because they
    are added in another order."""
    def key(r):
        return tuple((x is None, round(x, 4) if isinstance(x, float) else str(x)) for x in r)

    got = sorted((tuple(r) for r in got_df.collect()), key=key)
    exp = sorted((tuple(r) for r in exp_df.collect()), key=key)
    assert len(got) == len(exp)
    for g, e in zip(got, exp):
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6), (g, e)
            else:
                assert a == b, (g, e)


def test_store_table_replaces(spark, tmp_path):
    agg = batch.weekly_trades(spark, data_dir("sf0.001"))
    path = str(tmp_path / "weekly")
    storage.store_table(agg, path, "weekly_trades")
    stored = storage.store_table(agg, path, "weekly_trades")
    assert stored.count() == agg.count()
    assert spark.table("weekly_trades").count() == agg.count()


def test_a_failed_write_leaves_the_named_table(spark, tmp_path):
    path, name = str(tmp_path / "numbers"), "stored_numbers"
    for n in (3, 5, 2):
        storage.store_table(spark.range(n), path, name)
        assert spark.newSession().table(name).count() == n
    with pytest.raises(Exception, match="broken"):
        storage.store_table(spark.range(9).select(F.raise_error(F.lit("broken")).cast("long").alias("id")), path, name)
    assert spark.newSession().table(name).count() == 2
    other = storage.store_table(spark.range(4).selectExpr("id", "'x' as label"), path, name)
    assert other.columns == ["id", "label"] and other.count() == 4
    assert sorted(os.listdir(path)) == ["first", "second"]


def test_csv_report_is_one_file_in_rank_order(spark, tmp_path):
    top = batch.top_clients(spark, data_dir("sf0.01"))
    path = str(tmp_path / "reports" / "top_clients.csv")
    storage.write_report(top, path)
    storage.write_report(top, path)
    assert os.path.isfile(path)
    lines = open(path).read().strip().split("\n")
    assert lines[0] == "user_id,total_volume,total_pnl"
    back = storage.read_top_clients_csv(spark, path).collect()
    assert [r["rank"] for r in back] == [1, 2, 3]
    expected = top.collect()
    assert [r.user_id for r in back] == [r.user_id for r in expected]
    assert [r.total_volume for r in back] == [r.total_volume for r in expected]
    assert not [p for p in os.listdir(tmp_path / "reports") if "staging" in p]


def test_partitioned_clean_layer_prunes(spark, tmp_path):
    clean = batch.clean(spark, data_dir("sf0.01"))
    path = str(tmp_path / "clean")
    storage.write_partitioned_clean(clean, path)
    storage.write_partitioned_clean(clean, path)
    counts = storage.partition_row_counts(spark, path)
    assert counts.agg(F.sum("row_count")).first()[0] == clean.count()
    week = dt.date(2024, 3, 5)
    one = storage.read_week(spark, path, week)
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "week_start_date" in plan
    assert one.count() == clean.where(F.col("week_start_date") == F.lit(week)).count()


def test_layered_tables_laws(spark, tmp_path):
    raw = read_table(spark, data_dir("sf0.01"), "trade_rows")
    first = dict(storage.materialize_layers(raw, str(tmp_path / "layers")).collect())
    again = dict(storage.materialize_layers(raw, str(tmp_path / "layers")).collect())
    assert first == again
    assert first["raw"] == raw.count()
    mart = spark.read.parquet(str(tmp_path / "layers" / "mart"))
    assert mart.agg(F.sum("trade_count")).first()[0] == first["clean"]


def test_etl_job_outputs_and_rerun(spark, tmp_path):
    raw = read_table(spark, data_dir("sf0.01"), "trade_rows")
    out = str(tmp_path / "etl")
    s1 = run_etl(raw, out, null_timestamp_mode="drop").first()
    s2 = run_etl(raw, out, null_timestamp_mode="drop").first()
    assert s1 == s2
    paths = outputs_under(out)
    agg = batch.weekly_trades(spark, data_dir("sf0.01"))
    assert s1.aggregate_rows == agg.count() and s1.top_clients_rows == 3
    assert_same_rows(spark.read.parquet(paths.symbol_volume), reports.symbol_volume(agg))


def test_etl_writes_nothing_without_required_columns(spark, tmp_path):
    raw = read_table(spark, data_dir("sf0.001"), "trade_rows").drop("price")
    out = tmp_path / "etl_missing"
    try:
        run_etl(raw, str(out), null_timestamp_mode="drop")
        raise AssertionError("expected a failure")
    except ValueError:
        pass
    assert not out.exists()


def test_etl_error_mode_fails_before_writing(spark, tmp_path):
    raw = read_table(spark, data_dir("sf0.001"), "trade_rows")
    out = tmp_path / "etl_error"
    try:
        run_etl(raw, str(out))
        raise AssertionError("expected a failure")
    except cleaning.NullTimestampError as e:
        assert 0 < len(e.cited) <= 5
    assert not out.exists()


def test_incremental_refresh_equals_rebuild_and_is_idempotent(spark, tmp_path):
    raw = read_table(spark, data_dir("sf0.01"), "trade_rows")
    mart = WeeklyMart(spark, str(tmp_path / "mart"))
    mart.build(raw, dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc))
    touched = mart.refresh(raw)
    assert touched > 0
    full = aggregates.weekly_trades(cleaning.clean_trades(raw))
    assert_same_rows(mart.read(), full)
    before = sorted_rows(mart.read())
    mark = mart.mark()
    assert mart.refresh(raw) == 0 and mart.mark() == mark
    assert sorted_rows(mart.read()) == before


def test_refresh_rounds_end_at_full_rebuild(spark, tmp_path):
    raw = read_table(spark, data_dir("sf0.001"), "trade_rows")
    path = str(tmp_path / "rounds")
    rounds = refresh_rounds(raw, path, dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)).collect()
    full = aggregates.weekly_trades(cleaning.clean_trades(raw))
    assert rounds[-1].mart_rows == full.count()
    assert_same_rows(WeeklyMart(spark, path).read(), full)
    assert all(a.mark < b.mark for a, b in zip(rounds, rounds[1:]))
