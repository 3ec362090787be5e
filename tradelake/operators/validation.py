"""Format validation: report rows that break a rule, never remove them.

Every rule is a predicate over the parsed columns of
:func:`tradelake.operators.cleaning.parsed_trades`; the report is one scan
that emits one row per (rule, offending row) by exploding the list of rules
a row breaks - no join, no shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.operators.cleaning import (
    KNOWN_SIDES, KNOWN_TIERS, TRADE_CTES_SQL, in_set, parsed_trades,
)
from tradelake.sources.trades import TRADE_FIELDS, missing_columns

RULE_INVALID_TIMESTAMP = "invalid_timestamp_format"
RULE_FUTURE_TIMESTAMP = "timestamp_in_future"
RULE_INVALID_QUANTITY = "invalid_quantity"
RULE_INVALID_PRICE = "invalid_price"
RULE_INVALID_SIDE = "invalid_side"
RULE_INVALID_CLIENT_TYPE = "invalid_client_type"
RULES = (
    RULE_INVALID_TIMESTAMP, RULE_FUTURE_TIMESTAMP, RULE_INVALID_QUANTITY,
    RULE_INVALID_PRICE, RULE_INVALID_SIDE, RULE_INVALID_CLIENT_TYPE,
)

# Which rule a data-quality gate of kind invalid_rate uses for each field.
RULE_OF_FIELD = {
    "timestamp": RULE_FUTURE_TIMESTAMP,
    "quantity": RULE_INVALID_QUANTITY,
    "price": RULE_INVALID_PRICE,
    "side": RULE_INVALID_SIDE,
    "client_type": RULE_INVALID_CLIENT_TYPE,
}


def as_of_literal(as_of: dt.datetime | str | None) -> Column:
    """The reference time as a ``timestamp_ntz`` literal; default: now (UTC)."""
    if as_of is None:
        as_of = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(as_of, dt.datetime):
        as_of = as_of.isoformat(sep=" ")
    return F.lit(str(as_of)).cast("timestamp_ntz")


def rule_predicates(as_of: dt.datetime | str | None = None) -> dict[str, Column]:
    """Rule name -> predicate over parsed columns (true = row breaks it)."""
    ts, qty, px = F.col("ts"), F.col("qty"), F.col("px")
    return {
        RULE_INVALID_TIMESTAMP: ts.isNull(),
        RULE_FUTURE_TIMESTAMP: F.coalesce(ts > as_of_literal(as_of), F.lit(False)),
        RULE_INVALID_QUANTITY: qty.isNull() | (qty <= 0) | ((qty % 1) != 0),
        RULE_INVALID_PRICE: px.isNull() | (px <= 0),
        RULE_INVALID_SIDE: ~in_set(F.col("side_norm"), KNOWN_SIDES),
        RULE_INVALID_CLIENT_TYPE: ~in_set(F.col("tier"), KNOWN_TIERS),
    }


def broken_rules(as_of=None, rules: Sequence[str] = RULES) -> Column:
    """Array of the names of the rules a parsed row breaks."""
    preds = rule_predicates(as_of)
    return F.array_compact(F.array(*[F.when(preds[r], F.lit(r)) for r in rules]))


def any_rule_broken(as_of=None) -> Column:
    preds = rule_predicates(as_of)
    out = F.lit(False)
    for p in preds.values():
        out = out | p
    return out


def missing_columns_frame(spark: SparkSession, sources: dict[str, Sequence[str]]) -> DataFrame:
    """One row (source, missing) per required field absent from each named
    schema. Works on column names only: no rows are read."""
    rows = [(name, m) for name, cols in sources.items() for m in missing_columns(cols)]
    return spark.createDataFrame(rows, "source string, missing string")


def validation_report(df: DataFrame, as_of=None) -> DataFrame:
    """One row per (rule, input row) broken, with the row's raw text.

    When required columns are absent only they are reported, as rows
    ``(rule='missing_columns', missing)``, and no other rule runs.
    """
    absent = missing_columns(df.columns)
    if absent:
        return missing_columns_frame(df.sparkSession, {"input": df.columns}).select(
            F.lit("missing_columns").alias("rule"), "missing"
        )
    p = parsed_trades(df)
    ids = [c for c in p.columns if c == "row_id"]
    return p.select(F.explode(broken_rules(as_of)).alias("rule"), *ids, *TRADE_FIELDS)


def rule_violations(df: DataFrame, rule: str, as_of=None) -> DataFrame:
    """Raw rows (id and seven fields as text) breaking one rule."""
    p = parsed_trades(df)
    ids = [c for c in p.columns if c == "row_id"]
    return p.where(rule_predicates(as_of)[rule]).select(*ids, *TRADE_FIELDS)


# ---------------------------------------------------------------------------
# DuckDB statements stating the same results (as_of 2025-06-30 00:00:00).

_FIELDS = ", ".join(TRADE_FIELDS)

RULE_PREDICATES_SQL = {
    RULE_INVALID_TIMESTAMP: "ts IS NULL",
    RULE_FUTURE_TIMESTAMP: "coalesce(ts > TIMESTAMP '2025-06-30 00:00:00', false)",
    RULE_INVALID_QUANTITY: "qty IS NULL OR qty <= 0 OR qty % 1 <> 0",
    RULE_INVALID_PRICE: "px IS NULL OR px <= 0",
    RULE_INVALID_SIDE: "coalesce(side_norm NOT IN ('buy', 'sell'), true)",
    RULE_INVALID_CLIENT_TYPE: "coalesce(tier NOT IN ('gold', 'silver', 'bronze'), true)",
}

VALIDATION_REPORT_SQL = f"WITH {TRADE_CTES_SQL}\n" + "\nUNION ALL\n".join(
    f"SELECT '{r}' AS rule, row_id, {_FIELDS} FROM parsed WHERE {p}" for r, p in RULE_PREDICATES_SQL.items()
)

INVALID_TIMESTAMP_SQL = (
    f"WITH {TRADE_CTES_SQL}\nSELECT row_id, {_FIELDS} FROM parsed WHERE {RULE_PREDICATES_SQL[RULE_INVALID_TIMESTAMP]}"
)
FUTURE_TIMESTAMP_SQL = (
    f"WITH {TRADE_CTES_SQL}\nSELECT row_id, {_FIELDS} FROM parsed WHERE {RULE_PREDICATES_SQL[RULE_FUTURE_TIMESTAMP]}"
)
INVALID_QUANTITY_SQL = (
    f"WITH {TRADE_CTES_SQL}\nSELECT row_id, {_FIELDS} FROM parsed WHERE {RULE_PREDICATES_SQL[RULE_INVALID_QUANTITY]}"
)
INVALID_PRICE_SQL = (
    f"WITH {TRADE_CTES_SQL}\nSELECT row_id, {_FIELDS} FROM parsed WHERE {RULE_PREDICATES_SQL[RULE_INVALID_PRICE]}"
)
INVALID_SIDE_SQL = (
    f"WITH {TRADE_CTES_SQL}\nSELECT row_id, {_FIELDS} FROM parsed WHERE {RULE_PREDICATES_SQL[RULE_INVALID_SIDE]}"
)
INVALID_CLIENT_TYPE_SQL = (
    f"WITH {TRADE_CTES_SQL}\nSELECT row_id, {_FIELDS} FROM parsed"
    f" WHERE {RULE_PREDICATES_SQL[RULE_INVALID_CLIENT_TYPE]}"
)
