"""Incremental refresh of the stored weekly mart.

A mart folder holds:

* ``clean/<batch>``: clean rows by week, with the landing file of each;
* ``data/<batch>``: weekly aggregates by week;
* ``_versions``: one small file for each finished change, which names the
  high-water mark on ``ingested_at`` and, for every week, the batches that hold
  its clean rows and its aggregate;
* ``quarantine/<batch>``, if asked for: the rows that cleaning rejected, as
  text. ``replay`` moves those that can be repaired into the clean layer.

A change writes new batches only and takes effect when its version file
appears under its final name. A change that stops half way therefore leaves the
mart as it was, whatever is run next; the next change writes its batches in
their place. Earlier versions stay readable.

A refresh reads only raw rows landed after the mark, cleans them and recomputes
exactly the weeks they touch from those weeks' clean rows. Means cannot be
merged, so a touched week is recomputed whole.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.operators.aggregates import WEEK_KEYS, weekly_trades
from tradelake.operators.cleaning import CLEAN_COLUMNS, clean_trades, parsed_trades, rejected_rows
from tradelake.operators.recovery import repaired_rows
from tradelake.operators.tiers import client_tier_history
from tradelake.plans.storage import cluster_by_week

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
MART_COLUMNS = (*WEEK_KEYS, "total_volume", "trade_count", "avg_price", "total_pnl")
_MART_SCHEMA = (
    "week_start_date date, client_type string, user_id bigint, symbol string, total_volume double, "
    "trade_count bigint, avg_price double, total_pnl double"
)


def _instant(mark) -> "F.Column":
    """A UTC instant literal (``timestamp``) from a datetime (naive = UTC)."""
    mark = _as_utc(mark)
    micros = int(mark.replace(microsecond=0).timestamp()) * 1_000_000 + mark.microsecond
    return F.timestamp_micros(F.lit(micros))


def landed_between(raw: DataFrame, after=None, upto=None, column: str = "ingested_at") -> DataFrame:
    """Rows with ``after`` < landing time <= ``upto`` (instants compared as
    instants, so the session zone does not matter). The bounds are plain
    comparisons on the column, so Parquet min/max statistics can skip
    files and row groups landed outside the range."""
    cond = F.lit(True)
    if after is not None:
        cond = cond & (F.col(column) > _instant(after))
    if upto is not None:
        cond = cond & (F.col(column) <= _instant(upto))
    return raw.where(cond)


class WeeklyMart:
    """A weekly mart at ``path`` (see the module notes for its layout).

    ``raw`` is the landed table (it needs ``ingested_at``, and ``src_file``
    where files are to be reloaded); cleaning uses the clean layer's defaults
    (drop mode, Tuesday weeks). With ``quarantine``, every change also stores
    the rows it rejects. One change may run at a time.
    """

    def __init__(self, spark: SparkSession, path: str, quarantine: bool = False):
        self.spark = spark
        self.quarantine = quarantine
        self.path = path.rstrip("/")

    # -- versions ----------------------------------------------------------
    def _fs(self, path: str):
        sc = self.spark.sparkContext
        path = sc._jvm.org.apache.hadoop.fs.Path(path)
        return sc._jvm, path, path.getFileSystem(sc._jsc.hadoopConfiguration())

    def _names(self, folder: str) -> list[str]:
        _, path, fs = self._fs(f"{self.path}/{folder}")
        return [f.getPath().getName() for f in fs.listStatus(path)] if fs.exists(path) else []

    def versions(self) -> list[int]:
        """Numbers of the finished changes, oldest first."""
        return sorted(int(n.removesuffix(".json")) for n in self._names("_versions") if n[0] not in "._")

    def version(self, number: int | None = None) -> dict | None:
        """What a finished change left (the last one by default): mark, upto,
        touched (how many weeks it wrote) and weeks; None before the first."""
        known = self.versions()
        if not known:
            return None
        jvm, path, fs = self._fs(f"{self.path}/_versions/{number or known[-1]:06d}.json")
        stream = fs.open(path)
        try:
            return json.loads(jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine())
        finally:
            stream.close()

    def _commit(self, number: int, version: dict) -> None:
        """Write the version file next to its final name, then rename it."""
        jvm, path, fs = self._fs(f"{self.path}/_versions/{number:06d}.json")
        staging = jvm.org.apache.hadoop.fs.Path(f"{self.path}/_versions/.{uuid.uuid4().hex}")
        out = fs.create(staging, True)
        try:
            out.write(bytearray(json.dumps(version).encode("utf-8")))
        finally:
            out.close()
        if not fs.rename(staging, path):
            raise RuntimeError(f"version {number} of {self.path} exists already; another change is running")

    def mark(self) -> dt.datetime | None:
        """The stored high-water mark, or None before the first build."""
        version = self.version()
        return version and dt.datetime.fromisoformat(version["mark"])

    # -- reads -------------------------------------------------------------
    def _read(self, layer: str, parts: list[tuple[str, str]]) -> DataFrame:
        """The given (batch, week) parts of a layer, and no other file."""
        paths = [f"{self.path}/{layer}/{batch}/week_start_date={week}" for batch, week in sorted(parts)]
        frames = [
            self.spark.read.option("basePath", f"{self.path}/{layer}/{batch}").parquet(*[p for p in paths if f"/{layer}/{batch}/" in p])
            for batch in sorted({batch for batch, _ in parts})
        ]
        df = frames[0]
        for more in frames[1:]:
            df = df.unionByName(more, allowMissingColumns=True)
        return df.withColumn("week_start_date", F.col("week_start_date").cast("date"))

    def read(self, number: int | None = None) -> DataFrame:
        """The mart as the last change left it, or an earlier one."""
        version = self.version(number)
        parts = [(w["data"], week) for week, w in version["weeks"].items()] if version else []
        return self._read("data", parts).select(*MART_COLUMNS) if parts else self.spark.createDataFrame([], _MART_SCHEMA)

    def _clean_rows(self, weeks: dict, only: list[str] | None = None) -> DataFrame | None:
        parts = [(batch, week) for week, w in weeks.items() if only is None or week in only for batch in w["clean"]]
        return self._read("clean", parts) if parts else None

    def clean_layer(self) -> DataFrame | None:
        """All clean rows that the mart was computed from; None if there are none."""
        return self._clean_rows((self.version() or {"weeks": {}})["weeks"])

    def quarantined(self) -> DataFrame | None:
        """The rejected rows that are still in quarantine; None if none are kept."""
        batches = (self.version() or {}).get("quarantine")
        return self.spark.read.parquet(*[f"{self.path}/quarantine/{batch}" for batch in batches]) if batches else None

    # -- writes ------------------------------------------------------------
    def _write(self, df: DataFrame, layer: str, batch: str) -> list[str]:
        """Store a batch, in place of what a stopped change left under its
        name, and return its weeks."""
        writer = cluster_by_week(df).write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy("week_start_date").parquet(f"{self.path}/{layer}/{batch}")
        return [n.partition("=")[2] for n in self._names(f"{layer}/{batch}") if n.startswith("week_start_date=")]

    def _set_aside(self, rejected: DataFrame, batch: str) -> list[str]:
        """Store a batch of the quarantine."""
        rejected.write.mode("overwrite").parquet(f"{self.path}/quarantine/{batch}")
        return [batch]

    @staticmethod
    def _added(weeks: dict, touched: list[str], batch: str) -> dict:
        """``weeks`` with a further batch of clean rows in the ``touched`` ones."""
        return weeks | {week: {"clean": [*weeks.get(week, {"clean": []})["clean"], batch]} for week in touched}

    def _finish(self, number: int, weeks: dict, touched: set[str], mark: dt.datetime, upto=None, quarantine: list[str] | None = None) -> int:
        """Recompute the ``touched`` weeks from the clean rows that ``weeks``
        names, then make the new version the current one."""
        batch = f"{number:06d}"
        rows = self._clean_rows(weeks, sorted(touched))
        if rows is not None:
            self._write(weekly_trades(rows), "data", batch)
        weeks = {week: w | {"data": batch} if week in touched else w for week, w in weeks.items() if w["clean"]}
        self._commit(number, {
            "mark": _as_utc(mark).isoformat(), "upto": upto and _as_utc(upto).isoformat(), "touched": len(touched), "weeks": weeks,
            "quarantine": quarantine or [],
        })
        return len(touched)

    def _next(self) -> int:
        return (self.versions() or [0])[-1] + 1

    @staticmethod
    def _cleaned(raw: DataFrame) -> DataFrame:
        return clean_trades(raw, keep=("row_id", "src_file"))

    @staticmethod
    def _rejected(raw: DataFrame) -> DataFrame:
        return rejected_rows(raw, keep=("row_id", "src_file"))

    @staticmethod
    def _max_landed(raw: DataFrame) -> dt.datetime | None:
        v = raw.agg(F.max(F.unix_micros("ingested_at")).alias("m")).first()["m"]
        if v is None:
            return None
        return _EPOCH + dt.timedelta(microseconds=v)

    def build(self, raw: DataFrame, upto=None) -> int:
        """Build the mart from rows landed up to ``upto`` (by default, all), in
        place of any earlier content; ``upto`` becomes the mark. Returns how
        many weeks it has."""
        upto = upto or self._max_landed(raw) or _EPOCH
        number = self._next()
        batch = f"{number:06d}"
        landed = landed_between(raw, None, upto)
        weeks = self._added({}, self._write(self._cleaned(landed), "clean", batch), batch)
        aside = self._set_aside(self._rejected(landed), batch) if self.quarantine else []
        return self._finish(number, weeks, set(weeks), upto, upto, aside)

    def refresh(self, raw: DataFrame, upto=None) -> int:
        """Apply rows landed after the stored mark (and up to ``upto`` when
        given). Returns the number of weeks recomputed; 0 when nothing new
        landed, in which case nothing is written."""
        mark = self.mark()
        if mark is None:
            raise RuntimeError("the mart has no mark yet; build it first")
        new_rows = landed_between(raw, mark, upto)
        new_mark = self._max_landed(new_rows)
        if new_mark is None:
            return 0
        number, version = self._next(), self.version()
        batch = f"{number:06d}"
        touched = self._write(self._cleaned(new_rows), "clean", batch)
        aside = version.get("quarantine", []) + (self._set_aside(self._rejected(new_rows), batch) if self.quarantine else [])
        return self._finish(number, self._added(version["weeks"], touched, batch), set(touched), new_mark, upto, aside)

    def keep(self, upto) -> None:
        """A version equal to the last, for a round in which nothing landed."""
        version = self.version()
        self._commit(self._next(), version | {"upto": _as_utc(upto).isoformat(), "touched": 0})

    def reload_files(self, delivery: DataFrame) -> DataFrame:
        """Put landing files that were delivered again in place of their
        earlier rows, and return every mart group whose number of trades
        changed: its keys, old_trade_count, new_trade_count, old_volume and
        new_volume (0 where the group is absent).

        ``delivery`` holds the files whole. Weeks that lose or gain a row are
        recomputed; those left without rows go. The mark stays, as other files
        may have landed meanwhile. The same delivery again changes nothing.
        """
        version = self.version()
        if version is None:
            raise RuntimeError("the mart has no rows yet; build it first")
        number, before, weeks = self._next(), self.versions()[-1], version["weeks"]
        batch, files = f"{number:06d}", delivery.select("src_file").distinct()
        new = self._write(self._cleaned(delivery), "clean", batch)
        stored = self._clean_rows(weeks)
        held = stored.join(files, "src_file", "left_semi").select("week_start_date").distinct() if stored is not None else None
        old = [str(r[0]) for r in held.collect()] if held is not None else []  # one row for each calendar week
        left = self._write(self._clean_rows(weeks, old).join(files, "src_file", "left_anti"), "clean", f"{batch}-left") if old else []
        for week in {*old, *new}:
            clean = [f"{batch}-left"] * (week in left) if week in old else weeks.get(week, {"clean": []})["clean"]
            weeks[week] = {"clean": clean + [batch] * (week in new)}
        aside, kept = [], self.quarantined()
        if self.quarantine or kept is not None:
            rejected = self._rejected(delivery)
            if kept is not None:
                rejected = rejected.unionByName(kept.join(files, "src_file", "left_anti"))
            aside = self._set_aside(rejected, batch)
        self._finish(number, weeks, {*old, *new}, dt.datetime.fromisoformat(version["mark"]), quarantine=aside)
        return self.changed_groups(before, number)

    def replay(self, as_of=None) -> DataFrame:
        """Repair what can be repaired in the quarantine (``repaired_rows``),
        move it to the clean layer and bring its weeks up to date. Returns the
        rows moved: reason, repaired_fields and the columns of clean rows.

        Missing tiers come from trades up to ``as_of`` that were clean as they
        landed, so a repaired row never decides on another, and a second replay
        finds nothing to do.
        """
        version, kept = self.version(), self.quarantined()
        if kept is None:
            raise RuntimeError("the mart keeps no quarantine")
        number = self._next()
        batch = f"{number:06d}"
        clean = self.clean_layer()
        if clean is None:
            clean = self._cleaned(kept)  # has the columns, but no rows
        if "repaired_fields" in clean.columns:
            clean = clean.where("repaired_fields is null")
        mended = repaired_rows(kept, client_tier_history(clean, as_of)).checkpoint(eager=True)
        moved = clean_trades(mended, keep=("row_id", "src_file", "reason", "repaired_fields"))
        touched = self._write(moved, "clean", batch)
        if touched:
            aside = self._set_aside(parsed_trades(mended, keep=("landed",)).where("reason is not null").select("landed.*"), batch)
            weeks = self._added(version["weeks"], touched, batch)
            self._finish(number, weeks, set(touched), dt.datetime.fromisoformat(version["mark"]), quarantine=aside)
            moved = self._read("clean", [(batch, week) for week in touched])
        return moved.select("reason", "repaired_fields", *CLEAN_COLUMNS)

    def changed_groups(self, before: int, after: int) -> DataFrame:
        """Mart groups whose number of trades differs between two versions.
        Only weeks written in between are read."""
        old, new = self.version(before)["weeks"], self.version(after)["weeks"]
        sides = []
        for weeks, other, mine, theirs in ((old, new, "old", "new"), (new, old, "new", "old")):
            parts = [(w["data"], week) for week, w in weeks.items() if other.get(week, {}).get("data") != w["data"]]
            side = self._read("data", parts) if parts else self.spark.createDataFrame([], _MART_SCHEMA)
            sides.append(side.select(
                *WEEK_KEYS, F.col("trade_count").alias(f"{mine}_trade_count"), F.lit(0).cast("long").alias(f"{theirs}_trade_count"),
                F.col("total_volume").alias(f"{mine}_volume"), F.lit(0.0).alias(f"{theirs}_volume"),
            ))
        figures = ("old_trade_count", "new_trade_count", "old_volume", "new_volume")
        both = sides[0].unionByName(sides[1]).groupBy(*WEEK_KEYS).agg(*[F.sum(c).alias(c) for c in figures])
        return both.where("old_trade_count != new_trade_count")


def _as_utc(mark) -> dt.datetime:
    if isinstance(mark, str):
        mark = dt.datetime.fromisoformat(mark)
    if mark.tzinfo is None:
        mark = mark.replace(tzinfo=dt.timezone.utc)
    return mark.astimezone(dt.timezone.utc)


def monthly_marks(raw: DataFrame, first: dt.datetime) -> list[dt.datetime]:
    """Midnight UTC on the first of each month from ``first`` while before
    the largest landing time, then the largest landing time itself."""
    last = WeeklyMart._max_landed(raw)
    if last is None:
        return []
    marks = []
    m = _as_utc(first)
    while m < last:
        marks.append(m)
        m = (m.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
    marks.append(last)
    return marks


def refresh_rounds(raw: DataFrame, path: str, first_mark: dt.datetime) -> DataFrame:
    """Build the mart at the first monthly mark, then refresh it once per
    later mark. Returns per mark: weeks touched in that round and the mart's
    row count after it.

    A run that stopped is continued after its last finished round; a run that
    was finished starts again.
    """
    spark = raw.sparkSession
    mart = WeeklyMart(spark, path)
    marks = monthly_marks(raw, first_mark)
    rounds = {}
    for number in mart.versions() if marks else []:
        upto = mart.version(number)["upto"]
        rounds = ({} if upto == marks[0].isoformat() else rounds) | {upto: number}
    if not marks or marks[-1].isoformat() in rounds or marks[0].isoformat() not in rounds:
        rounds = {}
    for i, mark in enumerate(marks):
        if mark.isoformat() in rounds:
            continue
        if i == 0:
            mart.build(raw, mark)
        elif not mart.refresh(raw, upto=mark):
            mart.keep(mark)
        rounds[mark.isoformat()] = mart.versions()[-1]
    results = [(mark, mart.version(n)["touched"], mart.read(n).count()) for mark in marks for n in [rounds[mark.isoformat()]]]
    return spark.createDataFrame(results, "mark timestamp, touched_weeks bigint, mart_rows bigint")
