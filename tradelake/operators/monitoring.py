"""Data-quality monitoring: missing and parse-error rates, quality gates,
lateness and freshness, the cleaning funnel, metric spikes, coverage gaps
and per-file summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.functions.calendar import ntz_epoch_micros, utc_date, week_start
from tradelake.functions.money import percent
from tradelake.functions.text import is_blank
from tradelake.operators.aggregates import WEEKLY_AGG_CTE_SQL
from tradelake.operators.cleaning import (
    CLEANING_STEPS, KNOWN_TIERS, TRADE_CTES_SQL, parsed_trades, sql_raw_cte,
)
from tradelake.operators.validation import (
    RULE_OF_FIELD, RULE_PREDICATES_SQL, any_rule_broken, as_of_literal, rule_predicates,
)
from tradelake.sources.trades import TRADE_FIELDS

PARSED_OF_FIELD = {"timestamp": "ts", "user_id": "uid", "quantity": "qty", "price": "px"}

KIND_NULL_RATE = "null_rate"
KIND_PARSE_ERROR_RATE = "parse_error_rate"
KIND_INVALID_RATE = "invalid_rate"


def _unpivot(wide: DataFrame, structs) -> DataFrame:
    return wide.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


def _blank_count(f: str):
    return F.count_if(is_blank(F.col(f)))


def _parse_error_count(f: str):
    return F.count_if(~is_blank(F.col(f)) & F.col(PARSED_OF_FIELD[f]).isNull())


def null_rates(df: DataFrame, fields: Sequence[str] = ("timestamp", "user_id", "symbol", "price", "quantity")) -> DataFrame:
    """Per field: rows where it is missing or blank, and their share of all
    rows in percent (unrounded)."""
    raw = parsed_trades(df)
    wide = raw.agg(F.count(F.lit(1)).alias("_rows"), *[_blank_count(f).alias(f) for f in fields])
    structs = [
        F.struct(F.lit(f).alias("column_name"), F.col(f).alias("missing_rows"),
                 percent(F.col(f), F.col("_rows")).alias("missing_percent"))
        for f in fields
    ]
    return _unpivot(wide, structs)


def parse_error_rates(df: DataFrame, fields: Sequence[str] = ("timestamp", "user_id", "quantity", "price")) -> DataFrame:
    """Per typed field: rows whose value is present and not blank but does
    not parse, and their share of all rows in percent (unrounded)."""
    p = parsed_trades(df)
    wide = p.agg(F.count(F.lit(1)).alias("_rows"), *[_parse_error_count(f).alias(f) for f in fields])
    structs = [
        F.struct(F.lit(f).alias("column_name"), F.col(f).alias("bad_rows"),
                 percent(F.col(f), F.col("_rows")).alias("bad_percent"))
        for f in fields
    ]
    return _unpivot(wide, structs)


def observed_rates(df: DataFrame, as_of=None, by: Sequence[str] = ()) -> DataFrame:
    """Every measurable (column_name, kind, observed_percent) in one scan:
    null rate of each trade field, parse-error rate of each typed field and
    the rate of the validation rule attached to each checkable field;
    per group of ``by`` columns when given (e.g. per landing file)."""
    p = parsed_trades(df, keep=("row_id", *by))
    preds = rule_predicates(as_of)
    measures = []
    for f in TRADE_FIELDS:
        measures.append((f, KIND_NULL_RATE, _blank_count(f)))
    for f in PARSED_OF_FIELD:
        measures.append((f, KIND_PARSE_ERROR_RATE, _parse_error_count(f)))
    for f, rule in RULE_OF_FIELD.items():
        measures.append((f, KIND_INVALID_RATE, F.count_if(preds[rule])))
    aggs = [F.count(F.lit(1)).alias("_rows"), *[m.alias(f"m{i}") for i, (_, _, m) in enumerate(measures)]]
    wide = p.groupBy(*by).agg(*aggs) if by else p.agg(*aggs)
    structs = [
        F.struct(F.lit(f).alias("column_name"), F.lit(k).alias("kind"),
                 percent(F.col(f"m{i}"), F.col("_rows")).alias("observed_percent"))
        for i, (f, k, _) in enumerate(measures)
    ]
    return wide.select(*by, F.explode(F.array(*structs)).alias("_r")).select(*by, "_r.*")


def quality_gates(df: DataFrame, rules: DataFrame, as_of=None) -> DataFrame:
    """Per configured rule: the observed share of offending rows, its
    threshold and whether it passed. Rules naming an unknown column or kind
    get NULL observed_percent and fail.

    The observed side is a handful of rows from one aggregate; it is
    broadcast to the rules table, whose size is the configuration's.
    """
    observed = observed_rates(df, as_of)
    r = rules.select("rule", "column_name", "kind", "max_percent")
    joined = r.join(F.broadcast(observed), ["column_name", "kind"], "left")
    return joined.select(
        "rule", "column_name", "kind", "max_percent", "observed_percent",
        F.coalesce(F.col("observed_percent") <= F.col("max_percent"), F.lit(False)).alias("passed"),
    )


def quality_gates_by_file(df: DataFrame, rules: DataFrame, as_of=None) -> DataFrame:
    """The quality gates per landing file: for each (src_file, rule) the
    share of the file's rows that offend, the threshold and pass or fail,
    to find which upstream file broke a threshold.

    Measures are one aggregate grouped by file (map-side combined). The
    rules are joined to the per-file measures, and the few rules naming an unknown column or kind (NULL
    observed share, failed) are collected and attached to every file as
    literals.
    """
    observed = observed_rates(df, as_of, by=("src_file",))
    r = rules.select("rule", "column_name", "kind", "max_percent")
    known = observed.join(r, ["column_name", "kind"], "inner").select(
        "src_file", "rule", "column_name", "kind", "max_percent", "observed_percent",
        F.coalesce(F.col("observed_percent") <= F.col("max_percent"), F.lit(False)).alias("passed"),
    )
    measurable = {(f, k) for f in TRADE_FIELDS for k in (KIND_NULL_RATE,)}
    measurable |= {(f, KIND_PARSE_ERROR_RATE) for f in PARSED_OF_FIELD}
    measurable |= {(f, KIND_INVALID_RATE) for f in RULE_OF_FIELD}
    unknown = [row for row in r.collect() if (row["column_name"], row["kind"]) not in measurable]
    if not unknown:
        return known
    literals = F.array(*[
        F.struct(
            F.lit(u["rule"]).alias("rule"), F.lit(u["column_name"]).alias("column_name"),
            F.lit(u["kind"]).alias("kind"), F.lit(u["max_percent"]).cast("double").alias("max_percent"),
        )
        for u in unknown
    ])
    per_file = observed.select("src_file").distinct().select("src_file", F.explode(literals).alias("_u")).select(
        "src_file", "_u.*",
        F.lit(None).cast("double").alias("observed_percent"), F.lit(False).alias("passed"),
    )
    return known.unionByName(per_file)


def lateness_freshness(clean: DataFrame, as_of=None, limit_hours: float = 24.0) -> DataFrame:
    """Over clean rows not after ``as_of`` (which need ``ingested_at``):
    rows, rows landed more than ``limit_hours`` after their event time, their
    share, the largest lag and how old the newest event is, in whole seconds.
    Event times are read as UTC."""
    as_of_col = as_of_literal(as_of)
    ev = clean.where(F.col("timestamp") <= as_of_col).select(
        ntz_epoch_micros("timestamp").alias("ev_us"),
        F.unix_micros("ingested_at").alias("in_us"),
    )
    lag = F.col("in_us") - F.col("ev_us")
    limit_us = int(limit_hours * 3600 * 1_000_000)
    out = ev.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lag > F.lit(limit_us)).alias("late_rows"),
        F.max(lag).alias("_max_lag"),
        F.max("ev_us").alias("_max_ev"),
    )
    return out.select(
        "rows", "late_rows",
        percent("late_rows", "rows").alias("late_percent"),
        F.floor(F.col("_max_lag") / F.lit(1_000_000.0)).cast("long").alias("max_lag_seconds"),
        F.floor((ntz_epoch_micros(as_of_col) - F.col("_max_ev")) / F.lit(1_000_000.0)).cast("long").alias(
            "freshness_seconds"
        ),
    )


def drop_funnel(df: DataFrame) -> DataFrame:
    """Rows removed at each cleaning step (first failed step wins) and the
    rows kept, each with its share of the input in percent."""
    p = parsed_trades(df)
    steps = list(CLEANING_STEPS) + ["kept"]
    counts = [F.count_if(F.col("reason") == F.lit(s)).alias(s) for s in CLEANING_STEPS]
    counts.append(F.count_if(F.col("reason").isNull()).alias("kept"))
    wide = p.agg(F.count(F.lit(1)).alias("_rows"), *counts)
    structs = [
        F.struct(F.lit(s).alias("step"), F.col(s).alias("rows"), percent(F.col(s), F.col("_rows")).alias("percent"))
        for s in steps
    ]
    return _unpivot(wide, structs)


def tier_week_metrics(agg: DataFrame) -> DataFrame:
    """Volume, trade count and PnL per (client_type, week_start_date)."""
    return agg.groupBy("client_type", "week_start_date").agg(
        F.sum("total_volume").alias("volume"),
        F.sum("trade_count").cast("double").alias("trade_count"),
        F.sum("total_pnl").alias("pnl"),
    )


def metric_spikes(agg: DataFrame, threshold: float = 0.5, metrics=("volume", "trade_count", "pnl"),
                  tier_weeks: DataFrame | None = None) -> DataFrame:
    """Tier-weeks whose metric moved by more than ``threshold`` (relative to
    the absolute previous value) against the same tier exactly seven days
    earlier. Weeks whose previous week has no data are not compared.

    ``tier_weeks`` may hold the per tier-week metrics already (for example
    from clean rows); otherwise they are rolled up from ``agg``. The
    tier-week table has one row per tier and calendar week, so the lag
    window over each tier is small whatever the trade volume.
    """
    tw = tier_weeks if tier_weeks is not None else tier_week_metrics(agg)
    w = Window.partitionBy("client_type").orderBy("week_start_date")
    prev_week = F.lag("week_start_date").over(w)
    with_prev = tw.select(
        "client_type", "week_start_date",
        *[F.col(m) for m in metrics],
        (F.date_diff(F.col("week_start_date"), prev_week) == 7).alias("_adjacent"),
        *[F.lag(m).over(w).alias(f"_prev_{m}") for m in metrics],
    )
    structs = []
    for m in metrics:
        prev = F.when(F.col("_adjacent"), F.col(f"_prev_{m}"))
        change = F.try_divide(F.col(m) - prev, F.abs(prev))
        structs.append(
            F.struct(F.lit(m).alias("metric"), prev.alias("previous"), F.col(m).alias("current"),
                     F.when(prev.isNotNull() & (prev != 0), change).alias("change"))
        )
    rows = with_prev.select("client_type", "week_start_date", F.explode(F.array(*structs)).alias("_r"))
    return rows.select("client_type", "week_start_date", "_r.*").where(F.abs(F.col("change")) > F.lit(threshold))


def _seen_and_span(clean_until: DataFrame, keys: Sequence[str]):
    """Distinct (keys, week) pairs present in the clean rows, materialised
    once in the session's checkpoint folder, and the earliest and latest
    week among them.

    The pairs are a calendar-by-dimension sized table; storing them lets
    the week span (two values) and the anti join below share one pass over
    the trades instead of two.
    """
    from tradelake.session import checkpoint_root

    checkpoint_root(clean_until.sparkSession)
    seen = clean_until.select(*keys, "week_start_date").distinct().checkpoint(eager=True)
    row = seen.agg(F.min("week_start_date").alias("lo"), F.max("week_start_date").alias("hi")).first()
    return seen, row["lo"], row["hi"]


def missing_coverage_tier_week(clean: DataFrame, as_of=None, tiers: Sequence[str] = KNOWN_TIERS) -> DataFrame:
    """(client_type, week) pairs, for every week in the data span, that no
    clean trade (not after ``as_of``) covers."""
    until = clean.where(F.col("timestamp") <= as_of_literal(as_of))
    seen, lo, hi = _seen_and_span(until, ["client_type"])
    spark = clean.sparkSession
    if lo is None:
        return spark.createDataFrame([], "client_type string, week_start_date date")
    expected = spark.range(1).select(
        F.explode(F.array(*[F.lit(t) for t in tiers])).alias("client_type"),
    ).select(
        "client_type",
        F.explode(F.sequence(F.lit(lo), F.lit(hi), F.expr("INTERVAL 7 DAYS"))).alias("week_start_date"),
    )
    return expected.join(seen, ["client_type", "week_start_date"], "left_anti")


def client_gaps(clean: DataFrame, as_of=None) -> DataFrame:
    """Ranges of weeks without a clean trade of an account that has traded
    before: user_id, first_missing_week, last_missing_week, missing_weeks.

    An account is expected from its first week to the last week of the data,
    whoever traded then.
    Each account keeps one row per week it traded in, however many trades
    it has; a range is the space between two of them, or up to the end.
    """
    seen, _, last = _seen_and_span(clean.where(F.col("timestamp") <= as_of_literal(as_of)), ["user_id"])
    seen = seen.where("user_id is not null")
    following = F.lead("week_start_date").over(Window.partitionBy("user_id").orderBy("week_start_date"))
    gaps = seen.select(
        "user_id",
        F.date_add("week_start_date", 7).alias("first_missing_week"),
        F.date_sub(F.coalesce(following, F.date_add(F.lit(last).cast("date"), 7)), 7).alias("last_missing_week"),
    )
    weeks = (F.datediff("last_missing_week", "first_missing_week") / 7 + 1).cast("long")
    return gaps.where("first_missing_week <= last_missing_week").withColumn("missing_weeks", weeks)


def missing_coverage_symbol_week(clean: DataFrame, symbols: DataFrame, as_of=None) -> DataFrame:
    """(symbol, week) pairs where a listed symbol was expected (listed on or
    before the week's last day, not delisted before its first) in the data
    span but no clean trade (not after ``as_of``) carries that symbol.

    Each listing expands only to the weeks of its own listing period, so the
    expected set is symbols x listed weeks, never symbols x all weeks.
    """
    until = clean.where(F.col("timestamp") <= as_of_literal(as_of))
    seen, lo, hi = _seen_and_span(until, ["symbol"])
    spark = clean.sparkSession
    if lo is None:
        return spark.createDataFrame([], "symbol string, week_start_date date")
    first = F.greatest(F.lit(lo), week_start("listed_on", "TUE"))
    last = F.when(F.col("delisted_on").isNull(), F.lit(hi)).otherwise(
        F.least(F.lit(hi), week_start("delisted_on", "TUE"))
    )
    expected = symbols.select("symbol", first.alias("_lo"), last.alias("_hi")).where(F.col("_lo") <= F.col("_hi"))
    expected = expected.select(
        "symbol", F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 7 DAYS"))).alias("week_start_date")
    )
    return expected.join(seen.where(F.col("symbol").isNotNull()), ["symbol", "week_start_date"], "left_anti")


def file_quality_summary(df: DataFrame, as_of=None) -> DataFrame:
    """Per landing file: rows, rows kept and removed by cleaning, rows
    breaking at least one validation rule and the landing time range."""
    p = parsed_trades(df, keep=("row_id", "src_file", "ingested_at"))
    flagged = any_rule_broken(as_of)
    return p.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("reason").isNull()).alias("clean_rows"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected_rows"),
        F.count_if(flagged).alias("flagged_rows"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


def landing_day_quality(df: DataFrame, as_of=None) -> DataFrame:
    """Per UTC landing day: rows, rows cleaning removes and rows breaking a
    validation rule."""
    p = parsed_trades(df, keep=("row_id", "ingested_at"))
    return p.groupBy(utc_date("ingested_at").alias("ingest_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected_rows"),
        F.count_if(any_rule_broken(as_of)).alias("flagged_rows"),
    )


def resent_trades(df: DataFrame, fields: Sequence[str] = (*TRADE_FIELDS, "memo")) -> DataFrame:
    """Trades landed more than once under different row ids (re-sent in a
    later file): one row per signature - the trade fields and memo as
    written, NULL equal to NULL - seen with at least two distinct row ids.

    Columns: the signature, first_row_id, row_ids (distinct ids), lines
    (landed lines, exact copies included), first_ingested_at,
    last_ingested_at and resend_delay_seconds between them. One grouping
    with map-side combine; no pairs of lines are formed.
    """
    grouped = df.groupBy(*fields).agg(
        F.min("row_id").alias("first_row_id"),
        F.count_distinct("row_id").alias("row_ids"),
        F.count(F.lit(1)).alias("lines"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    delay = F.floor(
        (F.unix_micros("last_ingested_at") - F.unix_micros("first_ingested_at")) / F.lit(1_000_000.0)
    ).cast("long")
    return grouped.where(F.col("row_ids") > 1).withColumn("resend_delay_seconds", delay)


# ---------------------------------------------------------------------------
# DuckDB statements stating the same results (as_of 2025-06-30 00:00:00).

_W = f"WITH {TRADE_CTES_SQL}\n"
_BLANK = "({f} IS NULL OR " + "regexp_replace({f}, '^[\\s\\p{{Z}}\\x{{85}}\\x{{0B}}]+|[\\s\\p{{Z}}\\x{{85}}\\x{{0B}}]+$', '', 'g') = '')"


def _blank_sql(f: str) -> str:
    return _BLANK.format(f=f)


NULL_RATES_SQL = _W + "\nUNION ALL\n".join(
    f"SELECT '{f}' AS column_name, CAST(count(*) FILTER (WHERE {_blank_sql(f)}) AS BIGINT) AS missing_rows,"
    f" 100.0 * count(*) FILTER (WHERE {_blank_sql(f)}) / count(*) AS missing_percent FROM parsed"
    for f in ("timestamp", "user_id", "symbol", "price", "quantity")
)

PARSE_ERROR_RATES_SQL = _W + "\nUNION ALL\n".join(
    f"SELECT '{f}' AS column_name, CAST(count(*) FILTER (WHERE NOT {_blank_sql(f)} AND {p} IS NULL) AS BIGINT)"
    f" AS bad_rows, 100.0 * count(*) FILTER (WHERE NOT {_blank_sql(f)} AND {p} IS NULL) / count(*) AS bad_percent"
    " FROM parsed"
    for f, p in PARSED_OF_FIELD.items()
)

DROP_FUNNEL_SQL = _W + "\nUNION ALL\n".join(
    f"SELECT '{s}' AS step, CAST(count(*) FILTER (WHERE {cond}) AS BIGINT) AS rows,"
    f" 100.0 * count(*) FILTER (WHERE {cond}) / count(*) AS percent FROM reasoned"
    for s, cond in [(s, f"reason = '{s}'") for s in CLEANING_STEPS] + [("kept", "reason IS NULL")]
)

_OBSERVED_ROWS = (
    [(f, KIND_NULL_RATE, _blank_sql(f)) for f in TRADE_FIELDS]
    + [(f, KIND_PARSE_ERROR_RATE, f"NOT {_blank_sql(f)} AND {p} IS NULL") for f, p in PARSED_OF_FIELD.items()]
    + [(f, KIND_INVALID_RATE, RULE_PREDICATES_SQL[r]) for f, r in RULE_OF_FIELD.items()]
)

QUALITY_GATES_SQL = (
    _W + ", observed AS (\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{f}' AS column_name, '{k}' AS kind, 100.0 * count(*) FILTER (WHERE {c}) / count(*)"
        " AS observed_percent FROM parsed"
        for f, k, c in _OBSERVED_ROWS
    )
    + "\n)\nSELECT r.rule, r.column_name, r.kind, r.max_percent, o.observed_percent,"
    " coalesce(o.observed_percent <= r.max_percent, false) AS passed FROM quality_rules r"
    " LEFT JOIN observed o ON r.column_name = o.column_name AND r.kind = o.kind"
)

LANDED_CTES_SQL = TRADE_CTES_SQL.replace(
    sql_raw_cte(), sql_raw_cte(ids="row_id, src_file, ingested_at")
).replace(
    "SELECT row_id, ts AS timestamp,", "SELECT row_id, src_file, ingested_at, ts AS timestamp,"
)

LATENESS_FRESHNESS_SQL = (
    f"WITH {LANDED_CTES_SQL},\nev AS (SELECT epoch_us(timestamp) AS ev_us, epoch_us(ingested_at) AS in_us FROM clean"
    " WHERE timestamp <= TIMESTAMP '2025-06-30 00:00:00')\n"
    "SELECT CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE in_us - ev_us > 86400000000) AS BIGINT)"
    " AS late_rows, 100.0 * count(*) FILTER (WHERE in_us - ev_us > 86400000000) / count(*) AS late_percent,"
    " CAST(floor(max(in_us - ev_us) / 1000000.0) AS BIGINT) AS max_lag_seconds,"
    " CAST(floor((epoch_us(TIMESTAMP '2025-06-30 00:00:00') - max(ev_us)) / 1000000.0) AS BIGINT)"
    " AS freshness_seconds FROM ev"
)

FILE_QUALITY_SUMMARY_SQL = (
    f"WITH {LANDED_CTES_SQL}\nSELECT src_file, CAST(count(*) AS BIGINT) AS rows,"
    " CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS clean_rows,"
    " CAST(count(*) FILTER (WHERE reason IS NOT NULL) AS BIGINT) AS rejected_rows,"
    " CAST(count(*) FILTER (WHERE " + " OR ".join(f"({p})" for p in RULE_PREDICATES_SQL.values())
    + ") AS BIGINT) AS flagged_rows, min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at"
    " FROM reasoned GROUP BY src_file"
)

METRIC_SPIKES_SQL = (
    f"WITH {TRADE_CTES_SQL},\n{WEEKLY_AGG_CTE_SQL},\n"
    "tw AS (SELECT client_type, week_start_date, sum(total_volume) AS volume,"
    " CAST(sum(trade_count) AS DOUBLE) AS trade_count, sum(total_pnl) AS pnl FROM agg GROUP BY ALL),\n"
    "pairs AS (SELECT c.client_type, c.week_start_date, m.metric, m.cur, m.prev FROM tw c JOIN tw p"
    " ON c.client_type = p.client_type AND p.week_start_date = c.week_start_date - 7,"
    " LATERAL (VALUES ('volume', c.volume, p.volume), ('trade_count', c.trade_count, p.trade_count),"
    " ('pnl', c.pnl, p.pnl)) m(metric, cur, prev))\n"
    "SELECT client_type, week_start_date, metric, prev AS previous, cur AS current,"
    " (cur - prev) / abs(prev) AS change FROM pairs WHERE prev IS NOT NULL AND prev <> 0"
    " AND abs((cur - prev) / abs(prev)) > 0.5"
)

_SPAN = (
    "span AS (SELECT min(week_start_date) AS lo, max(week_start_date) AS hi FROM clean"
    " WHERE timestamp <= TIMESTAMP '2025-06-30 00:00:00'),\n"
    "weeks AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS week_start_date FROM span),\n"
    "seen AS (SELECT DISTINCT client_type, symbol, week_start_date FROM clean"
    " WHERE timestamp <= TIMESTAMP '2025-06-30 00:00:00')\n"
)

MISSING_COVERAGE_TIER_WEEK_SQL = (
    f"WITH {TRADE_CTES_SQL},\n{_SPAN}"
    "SELECT t.client_type, w.week_start_date FROM (VALUES ('gold'), ('silver'), ('bronze')) t(client_type), weeks w"
    " WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.client_type = t.client_type"
    " AND s.week_start_date = w.week_start_date)"
)

MISSING_COVERAGE_SYMBOL_WEEK_SQL = (
    f"WITH {TRADE_CTES_SQL},\n{_SPAN}"
    "SELECT l.symbol, w.week_start_date FROM watch_symbols l, weeks w"
    " WHERE l.listed_on <= w.week_start_date + 6 AND (l.delisted_on IS NULL OR l.delisted_on >= w.week_start_date)"
    " AND NOT EXISTS (SELECT 1 FROM seen s WHERE s.symbol = l.symbol AND s.week_start_date = w.week_start_date)"
)

LANDING_DAY_QUALITY_SQL = (
    f"WITH {LANDED_CTES_SQL}\nSELECT CAST(timezone('UTC', ingested_at) AS DATE) AS ingest_date,"
    " CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE reason IS NOT NULL) AS BIGINT) AS rejected_rows,"
    " CAST(count(*) FILTER (WHERE " + " OR ".join(f"({p})" for p in RULE_PREDICATES_SQL.values())
    + ") AS BIGINT) AS flagged_rows FROM reasoned GROUP BY 1"
)

RESENT_TRADES_SQL = (
    "SELECT " + ", ".join(TRADE_FIELDS) + ", memo, min(row_id) AS first_row_id,"
    " CAST(count(DISTINCT row_id) AS BIGINT) AS row_ids, CAST(count(*) AS BIGINT) AS lines,"
    " min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,"
    " CAST(floor((epoch_us(max(ingested_at)) - epoch_us(min(ingested_at))) / 1000000.0) AS BIGINT)"
    " AS resend_delay_seconds FROM trade_rows GROUP BY ALL HAVING count(DISTINCT row_id) > 1"
)

QUALITY_GATES_BY_FILE_SQL = (
    f"WITH {LANDED_CTES_SQL}, observed AS (\n"
    + "\nUNION ALL\n".join(
        f"SELECT src_file, '{f}' AS column_name, '{k}' AS kind, 100.0 * count(*) FILTER (WHERE {c}) / count(*)"
        " AS observed_percent FROM parsed GROUP BY src_file"
        for f, k, c in _OBSERVED_ROWS
    )
    + "\n), files AS (SELECT DISTINCT src_file FROM parsed)\n"
    "SELECT f.src_file, r.rule, r.column_name, r.kind, r.max_percent, o.observed_percent,"
    " coalesce(o.observed_percent <= r.max_percent, false) AS passed FROM files f CROSS JOIN quality_rules r"
    " LEFT JOIN observed o ON o.src_file = f.src_file AND r.column_name = o.column_name AND r.kind = o.kind"
)
