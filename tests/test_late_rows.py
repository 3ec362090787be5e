"""Late trades against a row-by-row replay of the landing days."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.test_storage import assert_same_rows
from tradelake.operators import aggregates, cleaning
from tradelake.streaming.late import LateAwareMart, late_aware_weekly
from tradelake.streaming.sources import read_landing_stream

AS_OF = "2025-06-30 00:00:00"


@pytest.fixture(scope="module")
def raw(spark):
    return spark.read.parquet(f"{data_dir('sf0.001')}/trade_rows.parquet").cache()


def replayed(raw, delay=dt.timedelta(days=7)):
    """(on-time rows, late rows) by day, as plain tuples."""
    days = defaultdict(list)
    clean = cleaning.clean_trades(raw, keep=("row_id", "ingested_at")).where(F.col("timestamp") <= F.lit(AS_OF).cast("timestamp_ntz"))
    for r in clean.select("row_id", "timestamp", "week_start_date", F.col("ingested_at").cast("string").alias("landed")).collect():
        days[r["landed"][:10]].append(r)
    clock, late = None, []
    for day in sorted(days):
        end = lambda r: dt.datetime.combine(r["week_start_date"], dt.time()) + dt.timedelta(days=7)
        late += [(r["week_start_date"], r["row_id"]) for r in days[day] if clock and clock - delay >= end(r)]
        clock = max([clock or dt.datetime.min, *(r["timestamp"] for r in days[day])])
    return clean.count(), sorted(late)


def test_late_rows_across_stops_and_split_days(spark, raw, tmp_path, monkeypatch):
    landing, path, checkpoint = (str(tmp_path / name) for name in ("landing", "weekly", "checkpoint"))
    run = lambda: late_aware_weekly(read_landing_stream(spark, f"{landing}/*"), path, checkpoint, AS_OF)
    # Cuts in the middle of landing days.
    cuts = ["2000-01-01 00:00:00", "2024-03-05 11:00:00", "2024-03-05 13:00:00", "2024-07-01 09:30:00", "2030-01-01 00:00:00"]
    for i, (low, high) in enumerate(zip(cuts, cuts[1:])):
        part = raw.where((F.col("ingested_at") >= F.lit(low).cast("timestamp")) & (F.col("ingested_at") < F.lit(high).cast("timestamp")))
        part.repartition(3).write.parquet(f"{landing}/{i}")
        if i == 2:  # stops when everything but the state is written, then runs again
            with monkeypatch.context() as patched, pytest.raises(Exception):
                patched.setattr("tradelake.streaming.late.json.dumps", lambda *a: 1 / 0)
                run()
        mart = run()
    n, late = replayed(raw)
    assert late and sorted((r["week_start_date"], r["row_id"]) for r in mart.late_rows().collect()) == late
    closed, still_open = mart.mart(), mart.open_weeks()
    assert closed.count() == closed.dropDuplicates(list(aggregates.WEEK_KEYS)).count() > 0
    assert closed.join(still_open, "week_start_date", "left_semi").count() == 0
    assert closed.unionByName(still_open).agg(F.sum("trade_count")).first()[0] + len(late) == n
    assert mart.late_counts().agg(F.sum("late_trades")).first()[0] == len(late)
    lag = mart.late_rows().where(F.col("lag_seconds") <= 7 * 86400)
    assert lag.count() == 0


def test_a_week_without_late_trades_equals_the_batch_aggregate(spark, raw, tmp_path):
    raw.write.parquet(str(tmp_path / "landing" / "all"))
    mart = late_aware_weekly(read_landing_stream(spark, str(tmp_path / "landing" / "*")), str(tmp_path / "weekly"), str(tmp_path / "checkpoint"), AS_OF)
    clean = cleaning.clean_trades(raw).where(F.col("timestamp") <= F.lit(AS_OF).cast("timestamp_ntz"))
    punctual = aggregates.weekly_trades(clean).join(mart.late_counts(), "week_start_date", "left_anti")
    assert_same_rows(mart.mart().unionByName(mart.open_weeks()).join(mart.late_counts(), "week_start_date", "left_anti").select(punctual.columns), punctual)


def test_nothing_has_landed(spark, tmp_path):
    mart = LateAwareMart(spark, str(tmp_path / "none"), AS_OF)
    assert mart.late_rows().count() == mart.mart().count() == mart.open_weeks().count() == 0
