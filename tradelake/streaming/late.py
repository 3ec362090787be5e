"""Weekly mart over arriving trades that keeps what came too late.

Spark's own watermark drops late rows without a trace and moves on within a
landing day. Here the clock is the largest trade time that landed on earlier
days, so whether a row is late depends on the data alone, not on how it is cut
into micro-batches.

The output folder has one sub-folder per micro-batch in each table, which a
replay replaces, and a small state file per batch, written last:

* ``trades``: clean rows as they arrived; those after ``as_of`` with
  ``future=true``, before they can move the clock;
* ``open``: sums of on-time trades by week;
* ``mart``: each week once, when it has closed;
* ``late``: trades of weeks that had closed before their landing day;
* ``late_counts``: how many of them each week has.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.functions.calendar import ntz_as_utc, utc_date
from tradelake.operators.aggregates import WEEK_KEYS
from tradelake.operators.cleaning import clean_trades
from tradelake.operators.validation import as_of_literal
from tradelake.streaming.sources import run_to_end

_FIRST = {"day": None, "before": None, "upto": None, "closed": None}


def _week_end() -> Column:
    return F.date_add("week_start_date", 7).cast("timestamp_ntz")


def _time(text: str | None) -> Column:
    return F.lit(text).cast("timestamp_ntz")


class LateAwareMart:
    """The tables below ``path``; see the module notes."""

    def __init__(self, spark: SparkSession, path: str, as_of=None, delay_days: int = 7):
        self.spark, self.path, self.as_of, self.delay = spark, path.rstrip("/"), as_of, dt.timedelta(days=delay_days)

    # -- state ---------------------------------------------------------------
    def _last(self) -> int | None:
        """The last batch that was finished."""
        sc = self.spark.sparkContext
        folder = sc._jvm.org.apache.hadoop.fs.Path(f"{self.path}/state")
        fs = folder.getFileSystem(sc._jsc.hadoopConfiguration())
        found = [f.getPath() for f in fs.listStatus(folder)] if fs.exists(folder) else []
        done = [p.getName() for p in found if fs.exists(sc._jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))]
        return max((int(name.partition("=")[2]) for name in done), default=None)

    def _state(self, batch_id: int | None) -> dict:
        if batch_id is None or batch_id < 0:
            return _FIRST
        return json.loads(self.spark.read.text(f"{self.path}/state/batch_id={batch_id}").first()["value"])

    def _write(self, df: DataFrame, table: str, batch_id: int, by: str | None = None) -> str:
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        folder = f"{self.path}/{table}/batch_id={batch_id}"
        (writer.partitionBy(by) if by else writer).parquet(folder)
        return folder

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Take in one micro-batch; the same one again leaves the same tables."""
        state = self._state(batch_id - 1)
        clean = clean_trades(batch, keep=("row_id", "ingested_at"))
        future = F.col("timestamp") > as_of_literal(self.as_of)
        folder = self._write(clean.withColumns({"future": future, "landed_on": utc_date("ingested_at")}), "trades", batch_id, by="future")
        rows = self.spark.read.schema(f"{_ddl(clean)}, landed_on date, future boolean").parquet(folder).where("not future").drop("future")

        # One row for each landing day of this batch. What lands for an earlier
        # day than the last is held against the last day's clock.
        days = rows.groupBy("landed_on").agg(F.max("timestamp").cast("string").alias("latest")).orderBy("landed_on").collect()
        clocks = []
        for day, latest in days:
            if state["day"] is None or str(day) > state["day"]:
                state = state | {"day": str(day), "before": state["upto"]}
            clocks.append((day, state["before"]))
            state = state | {"upto": max(filter(None, (state["upto"], latest)))}
        clock = F.broadcast(self.spark.createDataFrame(clocks, "landed_on date, clock string"))
        delay = F.expr(f"INTERVAL '{self.delay.days}' DAY")
        late = F.coalesce(F.col("clock").cast("timestamp_ntz") - delay >= _week_end(), F.lit(False))
        timed = rows.join(clock, "landed_on").withColumn("late", late)
        lag = F.floor((F.unix_micros("ingested_at") - F.unix_micros(ntz_as_utc("timestamp"))) / 1_000_000).cast("long")
        found = self._write(timed.where("late").select("week_start_date", "row_id", "timestamp", "ingested_at", lag.alias("lag_seconds")), "late", batch_id)
        self._write(self.spark.read.schema(LATE_SCHEMA).parquet(found).groupBy("week_start_date").agg(F.count(F.lit(1)).alias("late_trades")), "late_counts", batch_id)
        sums = timed.where("not late").groupBy(*WEEK_KEYS).agg(
            F.sum("quantity").alias("total_volume"), F.count(F.lit(1)).alias("trade_count"), F.sum("price").alias("prices"), F.sum("cashflow").alias("pnl")
        )
        self._write(sums, "open", batch_id, by="week_start_date")

        # The last day may go on in the next batch, so weeks close by the clock before it.
        if state["before"]:
            boundary = str(dt.datetime.fromisoformat(state["before"]) - self.delay)
            closing = (_week_end() <= _time(boundary)) & F.coalesce(_week_end() > _time(state["closed"]), F.lit(True))
            self._write(self._weeks(batch_id).where(closing), "mart", batch_id)
            state = state | {"closed": boundary}
        text = self.spark.createDataFrame([(json.dumps(state),)], "value string").coalesce(1)
        text.write.mode("overwrite").text(f"{self.path}/state/batch_id={batch_id}")

    # -- reads ---------------------------------------------------------------
    def _table(self, table: str, schema: str, upto: int | None = None) -> DataFrame:
        """The rows of all finished batches (or those up to one)."""
        last = self._last() if upto is None else upto
        if last is None:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(f"{schema}, batch_id int").option("basePath", f"{self.path}/{table}").parquet(f"{self.path}/{table}")
        return rows.where(F.col("batch_id") <= last).drop("batch_id")

    def _weeks(self, upto: int | None = None) -> DataFrame:
        """All weeks from the sums of their on-time trades; filters on the week
        reach its folders."""
        sums = self._table("open", _OPEN_SCHEMA, upto).groupBy(*WEEK_KEYS).agg(*[F.sum(c).alias(c) for c in ("total_volume", "trade_count", "prices", "pnl")])
        known = F.col("user_id").isNotNull() & F.col("symbol").isNotNull()
        return sums.select(*WEEK_KEYS, "total_volume", "trade_count", (F.col("prices") / F.col("trade_count")).alias("avg_price"), F.when(known, F.col("pnl")).alias("total_pnl"))

    def mart(self) -> DataFrame:
        """The weeks that have closed, each as it was then."""
        closed = self._state(self._last())["closed"]
        return self._table("mart", _MART_SCHEMA) if closed else self.spark.createDataFrame([], _MART_SCHEMA)

    def open_weeks(self) -> DataFrame:
        """The weeks that are still open, as far as their trades have landed."""
        closed = self._state(self._last())["closed"]
        return self._weeks().where(F.coalesce(_week_end() > _time(closed), F.lit(True)))

    def late_rows(self) -> DataFrame:
        """week_start_date, row_id, timestamp, ingested_at and lag_seconds of
        every late trade, repeated lines included."""
        return self._table("late", LATE_SCHEMA)

    def late_counts(self) -> DataFrame:
        """Late trades per closed week."""
        counts = self._table("late_counts", "week_start_date date, late_trades bigint")
        return counts.groupBy("week_start_date").agg(F.sum("late_trades").alias("late_trades"))


LATE_SCHEMA = "week_start_date date, row_id bigint, timestamp timestamp_ntz, ingested_at timestamp, lag_seconds bigint"
_OPEN_SCHEMA = (
    "client_type string, user_id bigint, symbol string, total_volume double, trade_count bigint, prices double, pnl double, week_start_date date"
)
_MART_SCHEMA = (
    "week_start_date date, client_type string, user_id bigint, symbol string, total_volume double, trade_count bigint, avg_price double, total_pnl double"
)


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in df.dtypes)


def late_aware_weekly(stream: DataFrame, path: str, checkpoint: str, as_of=None, delay_days: int = 7, trigger=None) -> LateAwareMart:
    """Keep the weekly mart below ``path`` while trades land, day after day.

    A week closes once a trade ``delay_days`` after its end has landed on an
    earlier day. After a stop, the same call goes on from ``checkpoint``.
    """
    mart = LateAwareMart(stream.sparkSession, path, as_of, delay_days)
    writer = stream.writeStream.foreachBatch(mart.add).option("checkpointLocation", checkpoint)
    run_to_end(writer.trigger(**(trigger or {"availableNow": True})).start())
    return mart
