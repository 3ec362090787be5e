"""Streaming jobs against their batch equivalents, including a stop and
restart from the checkpoint with more files landed in between."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tradelake.operators import aggregates, cleaning, monitoring, reports
from tradelake.sources.trades import read_table
from tradelake.streaming import jobs
from tradelake.streaming.sources import LANDED_SCHEMA, read_landing_stream

AS_OF = "2025-06-30 00:00:00"


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module")
def raw(spark):
    return read_table(spark, data_dir("sf0.001"), "trade_rows").cache()


def land(raw, folder, months):
    """Write the rows of the given landing months, one folder each, oldest first."""
    month = F.date_format("ingested_at", "yyyyMM")
    for m in months:
        raw.where(month == m).coalesce(1).write.mode("overwrite").parquet(f"{folder}/m{m}")


@pytest.fixture(scope="module")
def months(raw):
    return [r[0] for r in raw.select(F.date_format("ingested_at", "yyyyMM").alias("m")).distinct().orderBy("m").collect()]


def stream_of(spark, folder):
    return read_landing_stream(spark, f"{folder}/*", max_files_per_trigger=1)


def test_dedupe_landing_with_restart(spark, raw, months, tmp_path):
    landing = str(tmp_path / "landing")
    half = len(months) // 2
    land(raw, landing, months[:half])
    jobs.dedupe_landing(stream_of(spark, landing), str(tmp_path / "out"), str(tmp_path / "ckpt"))
    land(raw, landing, months[half:])
    jobs.dedupe_landing(stream_of(spark, landing), str(tmp_path / "out"), str(tmp_path / "ckpt"))
    out = spark.read.parquet(str(tmp_path / "out"))
    assert out.count() == out.select("row_id").distinct().count()
    assert sorted_rows(out) == sorted_rows(raw.distinct())


def lines(spark, *rows):
    """Landed lines of the given (row_id, day of January landed)."""
    at = F.make_timestamp(F.lit(2024), F.lit(1), F.col("day"), F.lit(9), F.lit(0), F.lit(0))
    given = spark.createDataFrame(rows, "row_id long, day int").withColumn("ingested_at", at)
    empty = spark.createDataFrame([], LANDED_SCHEMA)
    return empty.unionByName(given.drop("day"), allowMissingColumns=True).coalesce(1)


def stored_ids(spark, folder):
    return sorted(r[0] for r in spark.read.parquet(str(folder)).select("row_id").collect())


def test_dedupe_landing_leaves_lines_where_they_were_read(spark, tmp_path):
    lines(spark, *((n, 2) for n in range(500)), (7, 2)).write.parquet(f"{tmp_path}/landing/a")
    jobs.dedupe_landing(stream_of(spark, tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt"))
    assert stored_ids(spark, tmp_path / "out") == list(range(500))
    files = spark.read.parquet(str(tmp_path / "out")).groupBy(F.input_file_name()).count()
    assert files.agg(F.max("count")).first()[0] == 499  # all but the line that came twice


def test_dedupe_landing_across_files_and_after_a_stop(spark, tmp_path):
    run = lambda: jobs.dedupe_landing(stream_of(spark, tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt"))
    lines(spark, (1, 10), (2, 10), (2, 10)).write.parquet(f"{tmp_path}/landing/a")
    run()
    # A copy of a stored line, a new line, and a copy older than the delay.
    lines(spark, (2, 10), (3, 12), (3, 12)).write.parquet(f"{tmp_path}/landing/b")
    run()
    lines(spark, (4, 20), (1, 10)).write.parquet(f"{tmp_path}/landing/c")
    run()
    assert stored_ids(spark, tmp_path / "out") == [1, 2, 3, 4]
    # The last batch had stored its lines when the stream stopped.
    for name in ("2", ".2.crc"):
        (tmp_path / "ckpt" / "commits" / name).unlink(missing_ok=True)
    run()
    assert stored_ids(spark, tmp_path / "out") == [1, 2, 3, 4]


def test_quarantine_split_with_restart(spark, raw, months, tmp_path):
    landing = str(tmp_path / "landing")
    half = len(months) // 2
    land(raw, landing, months[:half])
    args = (str(tmp_path / "clean"), str(tmp_path / "quarantine"), str(tmp_path / "ckpt"), AS_OF)
    jobs.quarantine_split(stream_of(spark, landing), *args)
    land(raw, landing, months[half:])
    jobs.quarantine_split(stream_of(spark, landing), *args)
    clean = jobs.read_batches(spark, str(tmp_path / "clean"))
    quarantine = jobs.read_batches(spark, str(tmp_path / "quarantine"))
    assert clean.count() + quarantine.count() == raw.count()
    batch_clean = cleaning.clean_trades(raw)
    future = batch_clean.where(F.col("timestamp") > F.lit(AS_OF).cast("timestamp_ntz"))
    expected = sorted_rows(cleaning.rejected_rows(raw)) + sorted_rows(
        raw.join(future.select("row_id").distinct(), "row_id", "left_semi")
        .select(F.lit("future_timestamp").alias("reason"), "row_id", *cleaning.TRADE_FIELDS)
        .transform(lambda d: cleaning.unmark_fields(d))
    )
    assert sorted_rows(quarantine) == sorted(expected, key=lambda r: tuple((x is None, str(x)) for x in r))


def test_weekly_stream_equals_batch(spark, raw, months, tmp_path):
    landing = str(tmp_path / "landing")
    land(raw, landing, months)
    res = jobs.streaming_weekly(
        stream_of(spark, landing), str(tmp_path / "mart"), str(tmp_path / "future"), str(tmp_path / "ckpt"), AS_OF
    )
    closed = spark.read.parquet(str(tmp_path / "mart"))
    still_open = jobs.open_weeks(spark.read.parquet(f"{landing}/*"), res.watermark, AS_OF)
    got = closed.unionByName(still_open)
    clean = cleaning.clean_trades(raw).where(F.col("timestamp") <= F.lit(AS_OF).cast("timestamp_ntz"))
    late = jobs.late_trades(raw, closed, res.watermark, AS_OF)
    assert late.count() > 0 and late.where("late_trades != 0").count() == 0
    assert closed.count() > 0
    assert sorted_rows(got) == sorted_rows(aggregates.weekly_trades(clean))
    future = spark.read.parquet(str(tmp_path / "future"))
    assert future.count() == cleaning.clean_trades(raw).count() - clean.count()


def test_landing_day_quality_stream_equals_batch(spark, raw, months, tmp_path):
    landing = str(tmp_path / "landing")
    half = len(months) // 2
    land(raw, landing, months[:half])
    args = (str(tmp_path / "daily"), str(tmp_path / "ckpt"), AS_OF)
    jobs.landing_day_quality_stream(stream_of(spark, landing), *args)
    land(raw, landing, months[half:])
    res = jobs.landing_day_quality_stream(stream_of(spark, landing), *args)
    closed = jobs.read_landing_day_quality(spark, str(tmp_path / "daily"))
    # Each closed day was emitted exactly once, across the restart.
    assert closed.count() == closed.select("ingest_date").distinct().count() > 0
    got = closed.unionByName(jobs.open_days(spark.read.parquet(f"{landing}/*"), res.watermark, AS_OF))
    assert sorted_rows(got) == sorted_rows(monitoring.landing_day_quality(raw, AS_OF))


def test_top_clients_stream_equals_batch(spark, raw, months, tmp_path):
    landing = str(tmp_path / "landing")
    half = len(months) // 2
    land(raw, landing, months[:half])
    args = (str(tmp_path / "top.csv"), str(tmp_path / "top"), str(tmp_path / "ckpt"), AS_OF)
    jobs.streaming_top_clients(stream_of(spark, landing), *args)
    land(raw, landing, months[half:])
    jobs.streaming_top_clients(stream_of(spark, landing), *args)
    got = spark.read.parquet(str(tmp_path / "top")).orderBy(F.desc("total_volume"), "user_id").collect()
    clean = cleaning.clean_trades(raw).where(F.col("timestamp") <= F.lit(AS_OF).cast("timestamp_ntz"))
    exp = reports.top_clients(aggregates.weekly_trades(clean)).collect()
    assert [r.user_id for r in got] == [r.user_id for r in exp]
    for g, e in zip(got, exp):
        assert g.total_volume == pytest.approx(e.total_volume) and g.total_pnl == pytest.approx(e.total_pnl)
    assert open(str(tmp_path / "top.csv")).readline().strip() == "user_id,total_volume,total_pnl"


def test_weekly_stream_restart_neither_loses_nor_repeats(spark, raw, months, tmp_path):
    landing = str(tmp_path / "landing")
    half = len(months) // 2
    args = (str(tmp_path / "mart"), str(tmp_path / "future"), str(tmp_path / "ckpt"), AS_OF)
    land(raw, landing, months[:half])
    jobs.streaming_weekly(stream_of(spark, landing), *args)
    land(raw, landing, months[half:])
    res = jobs.streaming_weekly(stream_of(spark, landing), *args)
    closed = spark.read.parquet(str(tmp_path / "mart"))
    keys = ["week_start_date", "client_type", "user_id", "symbol"]
    assert closed.count() == closed.dropDuplicates(keys).count()
    got = closed.unionByName(jobs.open_weeks(spark.read.parquet(f"{landing}/*"), res.watermark, AS_OF))
    clean = cleaning.clean_trades(raw).where(F.col("timestamp") <= F.lit(AS_OF).cast("timestamp_ntz"))
    assert sorted_rows(got) == sorted_rows(aggregates.weekly_trades(clean))


def test_no_field_is_parsed_twice_or_in_vain(spark, raw):
    def parsed(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("RLIKE")

    ok, _ = jobs.clean_event_stream(raw, AS_OF)
    assert parsed(ok) == 4  # timestamp, user, quantity and price
    mart = spark.createDataFrame([], "week_start_date date, trade_count long")
    assert parsed(jobs.late_trades(raw, mart, "2024-06-01T00:00:00+00:00", AS_OF)) == 3  # all but the user


def trades(spark, folder, days):
    """One file with a valid made-up trade on each of the given days."""
    rows = [
        (i, f"{day} 10:00:00", "7", "gold", "AAPL", "buy", "2", "10.5", None, folder, dt.datetime(2024, 12, 1))
        for i, day in enumerate(days)
    ]
    spark.createDataFrame(rows, LANDED_SCHEMA).coalesce(1).write.parquet(folder)


def test_late_trades_are_counted_one_by_one(spark, tmp_path):
    landing = str(tmp_path / "landing")
    args = (str(tmp_path / "mart"), str(tmp_path / "future"), str(tmp_path / "ckpt"), AS_OF)
    trades(spark, f"{landing}/a", ["2024-01-03", "2024-01-04", "2024-06-05"])
    jobs.streaming_weekly(stream_of(spark, landing), *args)
    # Five trades of one group for a week that has closed, one for a closed week nobody traded in.
    trades(spark, f"{landing}/b", ["2024-01-05"] * 5 + ["2024-02-07", "2024-06-06"])
    res = jobs.streaming_weekly(stream_of(spark, landing), *args)
    mart, landed = spark.read.parquet(args[0]), spark.read.parquet(f"{landing}/*")
    late = jobs.late_trades(landed, mart, res.watermark, AS_OF).orderBy("week_start_date")
    assert [tuple(r)[1:] for r in late.collect()] == [(7, 2, 5), (1, 0, 1)]
    assert jobs.late_trades(landed, mart, None, AS_OF).count() == 0


def test_restart_without_new_files_repeats_no_week_or_day(spark, raw, months, tmp_path):
    landing = str(tmp_path / "landing")
    land(raw, landing, months[:4])
    weekly = (str(tmp_path / "mart"), str(tmp_path / "future"), str(tmp_path / "weekly"), AS_OF)
    daily = (str(tmp_path / "days"), str(tmp_path / "daily"), AS_OF)
    for job, args in ((jobs.streaming_weekly, weekly), (jobs.landing_day_quality_stream, daily)):
        first = job(stream_of(spark, landing), *args)
        again = job(stream_of(spark, landing), *args)
        assert again.watermark == first.watermark is not None
    closed = spark.read.parquet(weekly[0])
    still_open = jobs.open_weeks(raw, jobs.stored_watermark(spark, f"{weekly[2]}/weekly"), AS_OF)
    assert closed.join(still_open, "week_start_date", "left_semi").count() == 0
