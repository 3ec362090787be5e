"""Past states of the weekly mart, and subtotals of the dashboard extract."""

import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.test_against_duckdb import assert_same_rows
from tests.test_accounts_and_prices import CLEAN, made_up_trades
from tradelake.operators.aggregates import weekly_trades
from tradelake.operators.dashboard import dashboard_extract
from tradelake.operators.history import as_known_on, mart_history
from tradelake.plans import batch


def test_the_mart_reads_back_as_it_stood(spark):
    folder = data_dir("sf0.001")
    versions = batch.mart_history(spark, folder)
    rows = batch.clean(spark, folder, keep=("ingested_at",)).cache()
    for day in (dt.date(2023, 1, 1), dt.date(2024, 5, 17), dt.date(2030, 1, 1)):
        landed = rows.where(F.col("ingested_at") < F.lit(dt.datetime.combine(day, dt.time(), dt.timezone.utc) + dt.timedelta(days=1)))
        assert_same_rows(as_known_on(versions, day).collect(), weekly_trades(landed).collect())


def test_every_level_of_the_extract_counts_every_trade(spark):
    rows = made_up_trades()
    extract = dashboard_extract(spark.createDataFrame(rows, CLEAN)).collect()
    levels = {"total", "week", "tier", "symbol", "week+tier", "week+symbol", "tier+symbol", "week+tier+symbol"}
    assert {level: sum(r["trade_count"] for r in extract if r["level"] == level) for level in levels} == dict.fromkeys(levels, len(rows))
    assert {r["level"] for r in extract} == levels
    clients = {r["symbol"]: r["active_clients"] for r in extract if r["level"] == "symbol"}
    assert clients == {s: len({r[2] for r in rows if r[4] == s and r[2] is not None}) for s in {r[4] for r in rows}}


def test_no_trades(spark):
    none = spark.createDataFrame([], CLEAN).withColumn("ingested_at", F.lit(None).cast("timestamp"))
    assert dashboard_extract(none).count() == 0 and mart_history(none).count() == 0


def test_no_task_holds_the_users_of_every_level(spark):
    extract = dashboard_extract(spark.createDataFrame(made_up_trades(), CLEAN))
    assert "Expand" not in extract._jdf.queryExecution().executedPlan().toString()
