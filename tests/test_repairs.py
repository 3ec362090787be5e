"""Reruns, other time zones and gaps per account."""

import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tradelake.functions.parsing import US_MINUTE_FORMAT, parse_timestamp
from tradelake.operators import cleaning, monitoring
from tradelake.plans import batch
from tradelake.session import output_folder
from tradelake.sources.csv_files import read_trade_csv


def test_written_times_survive_a_skipped_hour(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        rows = spark.createDataFrame([("03/10/2024 02:30",), ("13/40/2024 02:30",), ("1/1",)], "t string")
        got = [r[0] for r in rows.select(parse_timestamp("t", [US_MINUTE_FORMAT]).cast("string")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == ["2024-03-10 02:30:00", None, None]


def test_a_rerun_replaces_stored_output(spark):
    folder = data_dir("sf0.001")
    first = batch.partitioned_parquet(spark, folder).agg(F.sum("row_count")).first()[0]
    files = lambda: spark.read.parquet(output_folder(spark, "partitioned_parquet", folder)).inputFiles()
    before = len(files())
    assert batch.partitioned_parquet(spark, folder).agg(F.sum("row_count")).first()[0] == first
    assert len(files()) == before


def test_clean_rows_are_made_in_generated_code(spark):
    plan = cleaning.clean_trades(spark.read.parquet(f"{data_dir('sf0.001')}/trade_rows.parquet"))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert any("Generate inline" in line and "*(" in line for line in text.splitlines())


def test_a_large_csv_file_is_split(spark, tmp_path):
    path = tmp_path / "trades.csv"
    path.write_text("timestamp,user_id\n" + "2024-01-01,5\n" * 200_000)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "256k")
        df = read_trade_csv(spark, str(path))
        assert df.select(F.spark_partition_id().alias("p")).distinct().count() > 1 and df.count() == 200_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_gaps_lie_between_the_weeks_an_account_traded_in(spark):
    week = lambda n: dt.date(2024, 1, 2) + dt.timedelta(days=7 * n)
    seen = {1: [0, 1, 4], 2: [2, 5], 3: [5], None: [0, 7]}
    rows = [(u, dt.datetime.combine(week(n), dt.time()), week(n)) for u, ns in seen.items() for n in ns for _ in range(2)]
    clean = spark.createDataFrame(rows, "user_id long, timestamp timestamp_ntz, week_start_date date")
    got = {tuple(r) for r in monitoring.client_gaps(clean, "2025-06-30 00:00:00").collect()}
    assert got == {(1, week(2), week(3), 2), (1, week(5), week(7), 3), (2, week(3), week(4), 2)} | {(u, week(n), week(7), 8 - n) for u, n in ((2, 6), (3, 6))}
