"""Physical plans: one shuffle for the weekly aggregate, no Python in any
plan, pruned scans, per-task top-k for the reports."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tradelake.operators import aggregates, cleaning, monitoring, profiling, reports, validation

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def final_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def raw(spark):
    return spark.read.parquet(f"{data_dir('sf0.01')}/trade_rows.parquet")


def test_clean_layer_is_one_narrow_stage(raw):
    plan = plan_of(cleaning.clean_trades(raw))
    assert "Exchange" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan
    assert not any(p in plan for p in PYTHON_NODES)


def test_weekly_aggregate_has_one_exchange_and_partial_aggregation(raw):
    df = aggregates.weekly_trades(cleaning.clean_trades(raw))
    plan = plan_of(df)
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_sum" in plan
    assert not any(p in plan for p in PYTHON_NODES)


def test_scan_reads_only_needed_columns(raw):
    df = aggregates.weekly_trades(cleaning.clean_trades(raw))
    plan = plan_of(df)
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "memo" not in read_schema and "src_file" not in read_schema and "ingested_at" not in read_schema


def test_top_clients_is_a_per_task_top_k(raw):
    agg = aggregates.weekly_trades(cleaning.clean_trades(raw))
    assert "TakeOrderedAndProject" in plan_of(reports.top_clients(agg))


def test_top_clients_per_tier_limits_before_the_tier_shuffle(raw):
    agg = aggregates.weekly_trades(cleaning.clean_trades(raw))
    plan = final_plan(reports.top_clients_per_tier(agg))
    assert "WindowGroupLimit" in plan


def test_validation_report_needs_no_shuffle(raw):
    plan = plan_of(validation.validation_report(raw, "2025-06-30 00:00:00"))
    assert "Exchange" not in plan and "Generate" in plan


def test_profiles_are_single_scans(raw):
    for df in (profiling.null_counts(raw), profiling.null_share(raw), monitoring.drop_funnel(raw)):
        plan = plan_of(df)
        assert plan.count("FileScan") == 1 or plan.count("Scan parquet") == 1


def test_reports_from_clean_rows_skip_the_weekly_shuffle(raw):
    clean = cleaning.clean_trades(raw)
    plan = plan_of(reports.top_clients_from_clean(clean))
    assert plan.count("Exchange") == 1 and "TakeOrderedAndProject" in plan
    assert plan_of(reports.symbol_volume_from_clean(clean)).count("Exchange hashpartitioning") == 1


def test_reports_from_clean_equal_reports_from_the_aggregate(raw):
    clean = cleaning.clean_trades(raw)
    agg = aggregates.weekly_trades(clean)

    def rows(df):
        return sorted((tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in df.collect()),
                      key=lambda r: tuple((x is None, str(x)) for x in r))

    assert rows(reports.client_totals_from_clean(clean)) == rows(reports.client_totals(agg))
    assert rows(reports.top_clients_per_tier_from_clean(clean)) == rows(reports.top_clients_per_tier(agg))
    assert rows(reports.weekly_volume_by_tier_from_clean(clean)) == rows(reports.weekly_volume_by_tier(agg))
    assert rows(reports.symbol_volume_from_clean(clean)) == rows(reports.symbol_volume(agg))
    assert rows(reports.tier_week_metrics_from_clean(clean)) == rows(monitoring.tier_week_metrics(agg))


def test_global_row_number_matches_a_sort(spark):
    import random

    rng = random.Random(3)
    rows = [(f"s{i:04d}", float(rng.randint(0, 40))) for i in range(700)]
    df = spark.createDataFrame(rows, "symbol string, total_volume double")
    got = reports.global_row_number(df, [F.desc("total_volume"), F.asc("symbol")], partitions=6).collect()
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    by_rank = sorted(got, key=lambda r: r["rank"])
    assert [r["rank"] for r in by_rank] == list(range(1, 701))
    assert [(r.symbol, r.total_volume) for r in by_rank] == expected
