"""The clean layer: typed, normalised trades every other job builds on.

Cleaning removes a row only when its timestamp is missing or blank, when its
timestamp, quantity or price cannot be read, or when its client tier is not
one of the three known tiers. Everything else - copies, zero, negative or
fractional numbers, future times, unknown sides - stays, because validation
reports such rows separately instead of dropping them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.functions.calendar import DEFAULT_WEEK_START, week_start
from tradelake.functions.money import signed_cashflow
from tradelake.functions.parsing import parse_integer, parse_number, parse_timestamp
from tradelake.functions.text import is_blank, lower_trim, upper_trim
from tradelake.sources.trades import TRADE_FIELDS, raw_trades, require_columns, unmark_fields

# Client tiers a clean trade may carry.
KNOWN_TIERS = ("gold", "silver", "bronze")
# Sides that validation accepts.
KNOWN_SIDES = ("buy", "sell")

NULL_TIMESTAMP_MODES = ("error", "drop", "fill")

# Names of the cleaning steps, in the order they are applied.
STEP_NULL_TIMESTAMP = "null_timestamp"
STEP_INCOMPLETE = "incomplete"
STEP_UNKNOWN_TIER = "unknown_tier"
CLEANING_STEPS = (STEP_NULL_TIMESTAMP, STEP_INCOMPLETE, STEP_UNKNOWN_TIER)

CLEAN_COLUMNS = (
    "row_id", "timestamp", "user_id", "client_type", "symbol", "side",
    "quantity", "price", "week_start_date", "cashflow",
)


class NullTimestampError(ValueError):
    """Raised in ``error`` mode when timestamps are missing or blank."""

    def __init__(self, cited: list):
        self.cited = list(cited)
        super().__init__(
            "found missing or blank timestamps; first rows: "
            + ", ".join(str(r) for r in self.cited)
        )


def check_mode(mode: str, fill_value: str | None = None) -> None:
    """Reject unknown null-timestamp modes, and fill mode without a constant,
    before any work is done."""
    if mode not in NULL_TIMESTAMP_MODES:
        raise ValueError(f"unknown null-timestamp mode {mode!r}; use one of {NULL_TIMESTAMP_MODES}")
    if mode == "fill" and (fill_value is None or str(fill_value).strip() == ""):
        raise ValueError("null-timestamp mode 'fill' needs a constant timestamp to fill in")


def in_set(c: Column, values: Sequence[str]) -> Column:
    """Membership that is false, not NULL, for a NULL value."""
    return F.coalesce(c.isin(*values), F.lit(False))


def with_parsed(df: DataFrame, extra_formats: Sequence[str] = ()) -> DataFrame:
    """Add parsed and normalised columns next to the raw text fields.

    Expects the raw fields with missing markers already NULL. Adds ``ts``,
    ``uid``, ``qty``, ``px``, ``tier``, ``side_norm`` and ``sym``.
    """
    return df.withColumns(
        {
            "ts": parse_timestamp("timestamp", extra_formats),
            "uid": parse_integer("user_id"),
            "qty": parse_number("quantity"),
            "px": parse_number("price"),
            "tier": lower_trim("client_type"),
            "side_norm": lower_trim("side"),
            "sym": upper_trim("symbol"),
        }
    )


def rejection_reason(timestamp_raw: Column | None = None) -> Column:
    """The first cleaning step a parsed row fails, or NULL for a clean row."""
    raw = F.col("timestamp") if timestamp_raw is None else timestamp_raw
    return (
        F.when(is_blank(raw), F.lit(STEP_NULL_TIMESTAMP))
        .when(F.col("ts").isNull() | F.col("qty").isNull() | F.col("px").isNull(), F.lit(STEP_INCOMPLETE))
        .when(~in_set(F.col("tier"), KNOWN_TIERS), F.lit(STEP_UNKNOWN_TIER))
    )


def parsed_trades(
    df: DataFrame,
    extra_formats: Sequence[str] = (),
    keep: Sequence[str] = ("row_id",),
) -> DataFrame:
    """Every input row with raw text (markers as NULL), parsed values and the
    ``reason`` it would be rejected for (NULL when clean). Nothing removed."""
    df = require_columns(df)
    ids = [c for c in keep if c in df.columns and c not in TRADE_FIELDS]
    base = unmark_fields(df.select(*ids, *TRADE_FIELDS))
    return with_parsed(base, extra_formats).withColumn("reason", rejection_reason())


def null_timestamp_rows(df: DataFrame) -> DataFrame:
    """Raw rows whose timestamp is missing (NULL or marker) or trims to empty."""
    if "timestamp" not in [c.strip().lower() for c in df.columns]:
        raise ValueError("column 'timestamp' not found")
    raw = raw_trades(df)
    return raw.where(is_blank(F.col("timestamp")))


def cited_null_timestamps(df: DataFrame, limit: int = 5) -> list:
    """The rows an error about missing timestamps cites: the ``limit``
    smallest distinct row ids with their raw timestamp.
    """
    offenders = null_timestamp_rows(df)
    if "row_id" not in offenders.columns:
        return [tuple(r) for r in offenders.select("timestamp").limit(limit).collect()]
    cited = offenders.groupBy("row_id").agg(F.min("timestamp").alias("timestamp")).orderBy("row_id").limit(limit)
    return [tuple(r) for r in cited.collect()]


def handle_null_timestamps(df: DataFrame, mode: str = "error", fill_value: str | None = None) -> DataFrame:
    """Apply the null-timestamp policy to a raw frame (markers already NULL).

    * ``error`` (default): fail, citing up to five offending rows, when any
      timestamp is missing or blank. This runs one job at once, so nothing is
      written afterwards.
    * ``drop``: remove such rows; unreadable text passes to later steps.
    * ``fill``: replace such timestamps by ``fill_value`` before parsing.
    """
    check_mode(mode, fill_value)
    blank = is_blank(F.col("timestamp"))
    if mode == "drop":
        return df.where(~blank)
    if mode == "fill":
        return df.withColumn("timestamp", F.when(blank, F.lit(str(fill_value))).otherwise(F.col("timestamp")))
    cited = cited_null_timestamps(df)
    if cited:
        raise NullTimestampError(cited)
    return df


def clean_trades(
    df: DataFrame,
    null_timestamp_mode: str = "drop",
    fill_value: str | None = None,
    week_anchor: str = DEFAULT_WEEK_START,
    extra_formats: Sequence[str] = (),
    keep: Sequence[str] = ("row_id",),
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Raw landed lines to typed clean rows with week and signed cashflow.

    Columns: row_id (when present), timestamp (timestamp_ntz), user_id
    (bigint), client_type, symbol, side, quantity, price (double),
    week_start_date (date), cashflow (double), then any other ``keep``
    columns present (e.g. landing metadata). A narrow, single-stage plan:
    filters and projections only, no shuffle. With ``columns``, only these are
    returned, in this order, and fields that none of them needs are not parsed.
    """
    check_mode(null_timestamp_mode, fill_value)
    df = require_columns(df)
    ids = [c for c in df.columns if c == "row_id" and c in keep]
    extra = [c for c in keep if c in df.columns and c != "row_id" and c not in TRADE_FIELDS]
    raw = unmark_fields(df.select(*ids, *TRADE_FIELDS, *extra))
    raw = handle_null_timestamps(raw, null_timestamp_mode, fill_value)
    parsed = with_parsed(raw, extra_formats)
    keep_row = (
        F.col("ts").isNotNull() & F.col("qty").isNotNull() & F.col("px").isNotNull()
        & in_set(F.col("tier"), KNOWN_TIERS)
    )
    fields = {
        **{c: F.col(c) for c in ids},
        "timestamp": F.col("ts"),
        "user_id": F.col("uid"),
        "client_type": F.col("tier"),
        "symbol": F.col("sym"),
        "side": F.col("side_norm"),
        "quantity": F.col("qty"),
        "price": F.col("px"),
        "week_start_date": week_start("ts", week_anchor),
        "cashflow": signed_cashflow("px", "qty", "side_norm"),
        **{c: F.col(c) for c in extra},
    }
    record = F.struct(*[fields[c].alias(c) for c in columns or fields])
    # Emit each kept row through a generator of one record or none instead of a
    # Filter: Catalyst pushes a filter below the projection by inlining it,
    # which would parse every timestamp, quantity and price twice. Here each
    # field is parsed once per row, inside one generated code stage.
    return parsed.select(F.inline(F.when(keep_row, F.array(record))))


def rejected_rows(df: DataFrame, extra_formats: Sequence[str] = (), keep: Sequence[str] = ("row_id",)) -> DataFrame:
    """Quarantine: every row cleaning removes, with the first step it fails,
    the ``keep`` columns it has and its seven fields as raw text (markers as
    NULL)."""
    p = parsed_trades(df, extra_formats, keep)
    ids = [c for c in keep if c in p.columns and c not in TRADE_FIELDS]
    return p.where(F.col("reason").isNotNull()).select("reason", *ids, *TRADE_FIELDS)


def null_timestamp_drop(df: DataFrame) -> DataFrame:
    """Raw rows without a missing or blank timestamp; junk text passes."""
    raw = raw_trades(df)
    return raw.where(~is_blank(F.col("timestamp")))


def drop_incomplete(df: DataFrame, extra_formats: Sequence[str] = ()) -> DataFrame:
    """Rows whose timestamp, quantity and price all parse."""
    p = with_parsed(raw_trades(df), extra_formats)
    ids = [c for c in p.columns if c == "row_id"]
    return p.where(
        F.col("ts").isNotNull() & F.col("qty").isNotNull() & F.col("px").isNotNull()
    ).select(*ids, F.col("ts").alias("timestamp"), F.col("qty").alias("quantity"), F.col("px").alias("price"))


def drop_any_null(df: DataFrame, fields: Sequence[str] = TRADE_FIELDS) -> DataFrame:
    """Raw rows where none of ``fields`` is missing, judged on the raw text
    before any parsing; blank and unparseable text pass."""
    raw = raw_trades(df)
    cond = F.lit(True)
    for f in fields:
        cond = cond & F.col(f).isNotNull()
    return raw.where(cond)


def allowed_tiers(df: DataFrame, tiers: Sequence[str] = KNOWN_TIERS) -> DataFrame:
    """Rows whose client tier, trimmed and lower-cased, is a known tier:
    row id and the normalised tier."""
    raw = raw_trades(df)
    tier = lower_trim("client_type")
    ids = [c for c in raw.columns if c == "row_id"]
    return raw.select(*ids, tier.alias("client_type")).where(in_set(F.col("client_type"), tiers))


def normalize_strings(df: DataFrame) -> DataFrame:
    """Trimmed tier and side lower-cased, symbol upper-cased; missing stays
    NULL and blank becomes ''. Idempotent."""
    raw = raw_trades(df)
    ids = [c for c in raw.columns if c == "row_id"]
    return raw.select(
        *ids,
        lower_trim("client_type").alias("client_type"),
        lower_trim("side").alias("side"),
        upper_trim("symbol").alias("symbol"),
    )


def coerce_numeric(df: DataFrame) -> DataFrame:
    """Raw quantity and price text next to their strict numeric reading."""
    raw = raw_trades(df)
    ids = [c for c in raw.columns if c == "row_id"]
    return raw.select(
        *ids,
        F.col("quantity").alias("quantity_raw"),
        parse_number("quantity").alias("quantity"),
        F.col("price").alias("price_raw"),
        parse_number("price").alias("price"),
    )


def coerce_timestamp(df: DataFrame, extra_formats: Sequence[str] = ()) -> DataFrame:
    """Raw timestamp text next to its zone-less reading."""
    raw = raw_trades(df)
    ids = [c for c in raw.columns if c == "row_id"]
    return raw.select(
        *ids,
        F.col("timestamp").alias("raw"),
        parse_timestamp("timestamp", extra_formats).alias("ts"),
    )


def week_starts(clean: DataFrame) -> DataFrame:
    """Each clean row's week start under the Tuesday and Monday anchors."""
    return clean.select(
        "row_id", "timestamp",
        week_start("timestamp", "TUE").alias("week_tue"),
        week_start("timestamp", "MON").alias("week_mon"),
    )


def signed_cashflows(clean: DataFrame) -> DataFrame:
    """Each clean row's normalised side and signed cashflow."""
    return clean.select("row_id", "side", "cashflow")


def deduplicate(clean: DataFrame) -> DataFrame:
    """One row per distinct cleaned trade (the seven typed fields, NULL equal
    to NULL) with ``copies``, the clean rows it stands for.

    Ids and landing columns are ignored, so exact copies and re-sent lines
    collapse. One aggregation with map-side combine; a hot account spreads
    over many distinct trades, so no single group is large.
    """
    keys = list(TRADE_FIELDS)
    return clean.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))


# ---------------------------------------------------------------------------
# DuckDB statements stating the same results, used by the test-suite. The
# views trade_rows and trade_rows_legacy hold the raw tables.

_WS = r"[\s\p{Z}\x{85}\x{0B}]"


def sql_trim(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def sql_unmark(col: str) -> str:
    markers = ", ".join("'" + m.replace("'", "''") + "'" for m in
                        ("", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null",
                         "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"))
    return f"CASE WHEN {col} IN ({markers}) THEN NULL ELSE {col} END"


def sql_week(ts: str, anchor_offset_days: int = 1) -> str:
    """Week start in DuckDB: Tuesday weeks for offset 1, Monday for 0."""
    return (
        f"(CAST(date_trunc('week', CAST({ts} AS DATE) - INTERVAL {anchor_offset_days} DAY) AS DATE)"
        f" + {anchor_offset_days})"
    )


def sql_raw_cte(table: str = "trade_rows", ids: str = "row_id") -> str:
    fields = ",\n    ".join(f"{sql_unmark(f)} AS {f}" for f in TRADE_FIELDS)
    id_part = f"{ids},\n    " if ids else ""
    return f"raw AS (\n  SELECT {id_part}{fields}\n  FROM {table}\n)"


PARSED_CTE_SQL = f"""parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match({sql_trim('timestamp')}, '\\d{{4}}-\\d{{2}}-\\d{{2}}([ T]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?)?')
         THEN TRY_CAST({sql_trim('timestamp')} AS TIMESTAMP) END AS ts,
    CASE WHEN regexp_full_match({sql_trim('user_id')}, '[+-]?\\d+')
         THEN TRY_CAST({sql_trim('user_id')} AS BIGINT) END AS uid,
    CASE WHEN regexp_full_match({sql_trim('quantity')}, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?')
         THEN TRY_CAST({sql_trim('quantity')} AS DOUBLE) END AS qty,
    CASE WHEN regexp_full_match({sql_trim('price')}, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?')
         THEN TRY_CAST({sql_trim('price')} AS DOUBLE) END AS px,
    lower({sql_trim('client_type')}) AS tier,
    lower({sql_trim('side')}) AS side_norm,
    upper({sql_trim('symbol')}) AS sym,
    (timestamp IS NULL OR {sql_trim('timestamp')} = '') AS ts_blank
  FROM raw
)"""

REASON_CTE_SQL = """reasoned AS (
  SELECT *,
    CASE WHEN ts_blank THEN 'null_timestamp'
         WHEN ts IS NULL OR qty IS NULL OR px IS NULL THEN 'incomplete'
         WHEN tier IS NULL OR tier NOT IN ('gold', 'silver', 'bronze') THEN 'unknown_tier'
    END AS reason
  FROM parsed
)"""

CLEAN_CTE_SQL = f"""clean AS (
  SELECT row_id, ts AS timestamp, uid AS user_id, tier AS client_type, sym AS symbol,
         side_norm AS side, qty AS quantity, px AS price,
         {sql_week('ts')} AS week_start_date,
         px * qty * CASE WHEN side_norm = 'sell' THEN 1.0 ELSE -1.0 END AS cashflow
  FROM reasoned WHERE reason IS NULL
)"""

TRADE_CTES_SQL = ",\n".join([sql_raw_cte(), PARSED_CTE_SQL, REASON_CTE_SQL, CLEAN_CTE_SQL])

CLEAN_TRADES_SQL = f"WITH {TRADE_CTES_SQL}\nSELECT * FROM clean"

REJECTED_ROWS_SQL = (
    f"WITH {TRADE_CTES_SQL}\nSELECT reason, row_id, {', '.join(TRADE_FIELDS)}"
    " FROM reasoned WHERE reason IS NOT NULL"
)

NULL_TIMESTAMP_DROP_SQL = (
    f"WITH {TRADE_CTES_SQL}\nSELECT row_id, {', '.join(TRADE_FIELDS)} FROM parsed WHERE NOT ts_blank"
)

NULL_TIMESTAMP_CITED_SQL = (
    f"WITH {TRADE_CTES_SQL}\nSELECT row_id, min(timestamp) AS timestamp FROM parsed WHERE ts_blank"
    " GROUP BY row_id ORDER BY row_id LIMIT 5"
)

DROP_INCOMPLETE_SQL = (
    f"WITH {TRADE_CTES_SQL}\nSELECT row_id, ts AS timestamp, qty AS quantity, px AS price FROM parsed"
    " WHERE ts IS NOT NULL AND qty IS NOT NULL AND px IS NOT NULL"
)

DROP_ANY_NULL_SQL = (
    f"WITH {TRADE_CTES_SQL}\nSELECT row_id, {', '.join(TRADE_FIELDS)} FROM raw WHERE "
    + " AND ".join(f"{f} IS NOT NULL" for f in TRADE_FIELDS)
)

ALLOWED_TIERS_SQL = (
    f"WITH {TRADE_CTES_SQL}\nSELECT row_id, tier AS client_type FROM parsed"
    " WHERE tier IN ('gold', 'silver', 'bronze')"
)

NORMALIZE_STRINGS_SQL = (
    f"WITH {TRADE_CTES_SQL}\nSELECT row_id, tier AS client_type, side_norm AS side, sym AS symbol FROM parsed"
)

COERCE_NUMERIC_SQL = (
    f"WITH {TRADE_CTES_SQL}\nSELECT row_id, quantity AS quantity_raw, qty AS quantity,"
    " price AS price_raw, px AS price FROM parsed"
)

COERCE_TIMESTAMP_SQL = (
    f"WITH {TRADE_CTES_SQL}\nSELECT row_id, timestamp AS raw,"
    " coalesce(ts, CASE WHEN regexp_full_match(" + sql_trim("timestamp") + ", '\\d{2}/\\d{2}/\\d{4} \\d{2}:\\d{2}')"
    " THEN TRY_STRPTIME(" + sql_trim("timestamp") + ", '%m/%d/%Y %H:%M') END) AS ts FROM parsed"
)

WEEK_START_SQL = (
    f"WITH {TRADE_CTES_SQL}\nSELECT row_id, timestamp, {sql_week('timestamp', 1)} AS week_tue,"
    f" {sql_week('timestamp', 0)} AS week_mon FROM clean"
)

SIGNED_CASHFLOW_SQL = f"WITH {TRADE_CTES_SQL}\nSELECT row_id, side, cashflow FROM clean"

DEDUPLICATE_SQL = (
    f"WITH {TRADE_CTES_SQL}\nSELECT {', '.join(TRADE_FIELDS)}, count(*) AS copies FROM clean"
    f" GROUP BY {', '.join(TRADE_FIELDS)}"
)
