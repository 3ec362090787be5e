"""Streaming jobs: landing de-duplication, clean/quarantine split, weekly
aggregate with watermark, landing-day quality counts and a live top-clients
report.

All jobs use the available-now trigger by default: they process whatever has
landed, in bounded micro-batches, and stop; run them on a schedule, or pass
``trigger={"processingTime": "1 minute"}`` to keep them running.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.functions.calendar import ntz_as_utc, utc_date, week_start
from tradelake.functions.parsing import parse_timestamp
from tradelake.functions.text import unmark
from tradelake.operators.aggregates import weekly_trades
from tradelake.operators.cleaning import TRADE_FIELDS, clean_trades, parsed_trades
from tradelake.operators.validation import any_rule_broken, as_of_literal
from tradelake.sources.csv_files import write_single_csv
from tradelake.sources.trades import require_columns
from tradelake.streaming.sources import run_to_end

RAW_COLUMNS = ("row_id", *TRADE_FIELDS)


def _trigger(writer, trigger):
    return writer.trigger(**(trigger or {"availableNow": True}))


def stored_watermark(spark: SparkSession, checkpoint: str) -> str | None:
    """The watermark up to which a finished stream has closed its windows.

    Read from the stream's checkpoint, so it is known after a restart too,
    even one that found no new files. A batch that was planned but never
    finished has closed nothing. None before any window could close.
    """
    reached = F.get_json_object("value", "$.batchWatermarkMs").cast("long")
    name = F.element_at(F.split(F.input_file_name(), "/"), -1)
    planned = spark.read.text(f"{checkpoint}/offsets").select(name.alias("batch"), reached.alias("ms"))
    finished = spark.read.text(f"{checkpoint}/commits").select(name.alias("batch")).distinct()
    ms = planned.join(finished, "batch", "left_semi").agg(F.max("ms")).first()[0]
    return dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc).isoformat() if ms else None


def batch_watermark(spark: SparkSession, checkpoint: str, batch_id: int) -> int | None:
    """The watermark in milliseconds that a planned batch runs with; None before
    there is any."""
    reached = F.get_json_object("value", "$.batchWatermarkMs").cast("long")
    return spark.read.text(f"{checkpoint}/offsets/{batch_id}").agg(F.max(reached)).first()[0] or None


# -- landing de-duplication -------------------------------------------------

# So many repeated ids go to every task at once; more are shuffled.
_SENT_IDS = 2_000_000


def dedupe_landing(
    stream: DataFrame, out_path: str, checkpoint: str, delay: str = "2 days", trigger=None
) -> list[dict]:
    """Append each landed line the first time its row_id is seen.

    Exact landing copies share row_id and every column, ingested_at
    included, so lines are compared by (row_id, ingested_at), with those that
    arrive together and with those stored before. A watermark on ingested_at
    bounds how far back that reaches: a copy older than ``delay`` is dropped
    as late, which is what a copy should be. Re-sent trades carry a new row_id
    and are kept.

    Only hashed ids are shuffled to find the few that repeat; all other lines
    are stored where they were read. A batch that runs again after a stop
    finds its own lines stored and adds those still missing.
    """
    ids = ["row_id", "ingested_at"]
    # The folder must be there to be read, also before the first line is stored.
    stream.sparkSession.createDataFrame([], stream.schema).write.mode("ignore").parquet(out_path)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        reached = batch_watermark(spark, checkpoint, batch_id)
        at = F.col("ingested_at")
        recent = F.lit(True) if reached is None else at.isNull() | (at > F.timestamp_millis(F.lit(reached)))
        lines = batch.where(recent).withColumn("_id", F.xxhash64(*ids))
        before = spark.read.schema(batch.schema).parquet(out_path).where(recent).select(*ids)
        met = lines.select("_id").union(before.select(F.xxhash64(*ids)))
        repeated = met.groupBy("_id").count().where("count > 1").select("_id").persist()
        try:
            found = F.broadcast(repeated) if repeated.count() <= _SENT_IDS else repeated
            same = [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in ids]
            again = lines.join(found, "_id", "left_semi").dropDuplicates(ids)
            again = again.alias("new").join(before.alias("old"), same, "left_anti")
            once = lines.join(found, "_id", "left_anti")
            once.unionByName(again).select(*batch.columns).write.mode("append").parquet(out_path)
        finally:
            repeated.unpersist()

    marked = stream.withWatermark("ingested_at", delay)
    q = _trigger(marked.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint), trigger).start()
    return run_to_end(q)


# -- clean / quarantine split ----------------------------------------------

def _parsed_stream(stream: DataFrame) -> DataFrame:
    keep = ("row_id", "ingested_at", "src_file")
    return parsed_trades(stream, keep=keep)


def quarantine_split(
    stream: DataFrame, clean_path: str, quarantine_path: str, checkpoint: str, as_of=None, trigger=None
) -> list[dict]:
    """Route every arriving row to exactly one table: clean (kept by the
    clean layer, not after ``as_of``) or quarantine (with the first cleaning
    step it fails, or 'future_timestamp').

    ``foreachBatch`` writes each micro-batch into a folder named after its
    batch id, replacing it on replay, so restarts never duplicate rows.
    """
    p = _parsed_stream(stream)
    future = F.col("ts") > as_of_literal(as_of)
    routed = p.withColumn(
        "reason", F.when(F.col("reason").isNull() & future, F.lit("future_timestamp")).otherwise(F.col("reason"))
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            (
                batch.where(F.col("reason").isNull())
                .select(
                    "row_id", F.col("ts").alias("timestamp"), F.col("uid").alias("user_id"),
                    F.col("tier").alias("client_type"), F.col("sym").alias("symbol"),
                    F.col("side_norm").alias("side"), F.col("qty").alias("quantity"), F.col("px").alias("price"),
                    "ingested_at",
                )
                .write.mode("overwrite").parquet(f"{clean_path}/batch_id={batch_id}")
            )
            (
                batch.where(F.col("reason").isNotNull())
                .select("reason", *RAW_COLUMNS)
                .write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")
            )
        finally:
            batch.unpersist()

    q = _trigger(routed.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint), trigger).start()
    return run_to_end(q)


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """A table written one folder per micro-batch, without the batch column."""
    return spark.read.parquet(path).drop("batch_id")


# -- weekly aggregate with watermark ----------------------------------------

WEEK_WINDOW_OFFSET = "5 days"  # epoch day 0 is a Thursday; +5 days aligns windows to Tuesdays


@dataclass
class StreamingWeeklyResult:
    progress: list = field(default_factory=list)
    watermark: str | None = None


EVENT_COLUMNS = ("row_id", *TRADE_FIELDS, "cashflow", "ingested_at")


def _time() -> Column:
    """The time of a raw row."""
    return parse_timestamp(unmark("timestamp"))


def clean_event_stream(stream: DataFrame, as_of=None) -> tuple[DataFrame, DataFrame]:
    """(clean rows not after ``as_of`` with an event-time instant ``event_ts``,
    clean rows after ``as_of``). Future-dated rows are split off before any
    watermark sees them, so one row from a far year cannot close every
    week."""
    stream = require_columns(stream)

    def clean(rows: DataFrame) -> DataFrame:
        return clean_trades(rows, keep=("row_id", "ingested_at"), columns=EVENT_COLUMNS).withColumn("event_ts", ntz_as_utc("timestamp"))

    # Few rows lie ahead, so their time is read first and the rest only of those.
    return clean(stream).where(F.col("timestamp") <= as_of_literal(as_of)), clean(stream.where(_time() > as_of_literal(as_of)))


def _weekly_from_window(grouped: DataFrame) -> DataFrame:
    known = F.col("user_id").isNotNull() & F.col("symbol").isNotNull()
    return grouped.select(
        utc_date(F.col("window.start")).alias("week_start_date"),
        "client_type", "user_id", "symbol", "total_volume", "trade_count", "avg_price",
        F.when(known, F.col("_pnl")).alias("total_pnl"),
    )


def streaming_weekly(
    stream: DataFrame,
    mart_path: str,
    quarantine_path: str,
    checkpoint: str,
    as_of=None,
    delay: str = "45 days",
    trigger=None,
) -> StreamingWeeklyResult:
    """Weekly aggregate (Tuesday weeks) over arriving trades.

    Future-dated clean rows go to ``quarantine_path``. The rest are grouped
    in tumbling seven-day event-time windows with a watermark of ``delay``;
    each week is appended to ``mart_path`` once the watermark passes its
    end, and rows for a week already closed are dropped; ``late_trades``
    counts them.
    """
    ok, future = clean_event_stream(stream, as_of)
    q_future = _trigger(
        future.drop("event_ts").writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", f"{checkpoint}/future"),
        trigger,
    ).start(quarantine_path)
    grouped = (
        ok.withWatermark("event_ts", delay)
        .groupBy(F.window("event_ts", "7 days", "7 days", WEEK_WINDOW_OFFSET), "client_type", "user_id", "symbol")
        .agg(
            F.sum("quantity").alias("total_volume"),
            F.count(F.lit(1)).alias("trade_count"),
            F.avg("price").alias("avg_price"),
            F.sum("cashflow").alias("_pnl"),
        )
    )
    q = _trigger(
        _weekly_from_window(grouped).writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", f"{checkpoint}/weekly"),
        trigger,
    ).start(mart_path)
    progress = run_to_end(q)
    run_to_end(q_future)
    return StreamingWeeklyResult(progress, stored_watermark(stream.sparkSession, f"{checkpoint}/weekly"))


def _week_end(start: Column | str = "week_start_date") -> Column:
    return F.timestamp_micros((F.unix_date(start).cast("long") + 7) * F.lit(86_400_000_000))


def open_weeks(landed: DataFrame, watermark: str | None, as_of=None) -> DataFrame:
    """The weeks a weekly stream still holds open: aggregates of windows
    ending after ``watermark``, computed in batch from the landed files.
    Used to close the books when no later data will arrive."""
    landed = require_columns(landed)
    if watermark is not None:
        # Most weeks have closed: their rows go before any other field is parsed.
        landed = landed.where(_week_end(week_start(_time())) > F.to_timestamp(F.lit(watermark)))
    return weekly_trades(clean_trades(landed).where(F.col("timestamp") <= as_of_literal(as_of)))


def late_trades(landed: DataFrame, mart: DataFrame, watermark: str | None, as_of=None) -> DataFrame:
    """Trades that arrived after their week had closed, per closed week:
    week_start_date, landed_trades, stored_trades and late_trades.

    ``landed`` holds the files the stream has read, ``mart`` the weeks it has
    stored. What landed for a closed week and is not in the mart came late.
    """
    clean = clean_trades(landed, columns=("timestamp", "week_start_date")).where(F.col("timestamp") <= as_of_literal(as_of))
    arrived = clean.groupBy("week_start_date").agg(F.count(F.lit(1)).alias("landed_trades"))
    arrived = arrived.where(_week_end() <= F.to_timestamp(F.lit(watermark).cast("string")))
    kept = mart.groupBy("week_start_date").agg(F.sum("trade_count").alias("stored_trades"))
    stored = F.coalesce("stored_trades", F.lit(0))
    return arrived.join(kept, "week_start_date", "left").select(
        "week_start_date", "landed_trades", stored.alias("stored_trades"),
        (F.col("landed_trades") - stored).alias("late_trades"),
    )


# -- landing-day quality counts ---------------------------------------------

@dataclass
class StreamingDaysResult:
    progress: list = field(default_factory=list)
    watermark: str | None = None


def landing_day_quality_stream(
    stream: DataFrame, out_path: str, checkpoint: str, as_of=None, delay: str = "1 hour", trigger=None
) -> StreamingDaysResult:
    """Per UTC landing day: rows, rows cleaning removes, rows breaking a
    validation rule.

    One-day windows on ingested_at with a watermark of ``delay``; each day
    is appended to ``out_path`` once, when the watermark passes its end.
    Lines arrive in landing order, so a short delay suffices.
    """
    p = _parsed_stream(stream)
    counts = (
        p.withColumn("_flag", any_rule_broken(as_of))
        .withWatermark("ingested_at", delay)
        .groupBy(F.window("ingested_at", "1 day"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("reason").isNotNull()).alias("rejected_rows"),
            F.count_if("_flag").alias("flagged_rows"),
        )
        .select(utc_date(F.col("window.start")).alias("ingest_date"), "rows", "rejected_rows", "flagged_rows")
    )
    q = _trigger(
        counts.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint),
        trigger,
    ).start(out_path)
    progress = run_to_end(q)
    return StreamingDaysResult(progress, stored_watermark(stream.sparkSession, checkpoint))


def read_landing_day_quality(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select(F.col("ingest_date").cast("date").alias("ingest_date"), "rows", "rejected_rows", "flagged_rows")


def open_days(landed: DataFrame, watermark: str | None, as_of=None) -> DataFrame:
    """The landing days a day-quality stream still holds open (ending after
    ``watermark``), counted in batch from the landed files; used to close
    the books when no later data will arrive."""
    from tradelake.operators.monitoring import landing_day_quality

    days = landing_day_quality(landed, as_of)
    if watermark is None:
        return days
    day_end = F.timestamp_micros((F.unix_date("ingest_date").cast("long") + 1) * F.lit(86_400_000_000))
    return days.where(day_end > F.to_timestamp(F.lit(watermark)))


# -- live top clients ---------------------------------------------------------

def streaming_top_clients(
    stream: DataFrame, report_csv: str, table_path: str, checkpoint: str, as_of=None, tier: str = "bronze",
    k: int = 3, trigger=None,
) -> list[dict]:
    """Keep the top-``k`` report of ``tier`` current while trades arrive.

    Running totals per (tier, user) live in streaming state; every
    micro-batch emits the complete totals table (one row per user), from
    which the top ``k`` are taken in a distributed top-k and the report CSV
    and table are rewritten. Volume counts every clean row; PnL skips rows
    without a symbol, as the weekly aggregate leaves their PnL NULL.
    """
    ok, _future = clean_event_stream(stream, as_of)
    totals = (
        ok.where((F.col("client_type") == F.lit(tier)) & F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.sum("quantity").alias("total_volume"),
            F.sum(F.when(F.col("symbol").isNotNull(), F.col("cashflow"))).alias("_pnl"),
        )
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        top = (
            batch.select("user_id", "total_volume", F.coalesce(F.col("_pnl"), F.lit(0.0)).alias("total_pnl"))
            .orderBy(F.desc("total_volume"), F.asc("user_id"))
            .limit(k)
        )
        top.write.mode("overwrite").parquet(table_path)
        stored = batch.sparkSession.read.parquet(table_path).orderBy(F.desc("total_volume"), F.asc("user_id"))
        write_single_csv(stored, report_csv)

    q = _trigger(
        totals.writeStream.outputMode("complete").foreachBatch(write_batch).option("checkpointLocation", checkpoint),
        trigger,
    ).start()
    return run_to_end(q)
