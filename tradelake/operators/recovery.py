"""Repairs that let rejected rows pass cleaning after all."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.functions.parsing import US_MINUTE_FORMAT, parse_integer, parse_timestamp
from tradelake.functions.text import is_blank, strip
from tradelake.operators.cleaning import TRADE_CTES_SQL, sql_trim, sql_week
from tradelake.operators.tiers import CLIENT_TIER_HISTORY_SQL

_US_MINUTE_PATTERN = r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}$"


def repaired_rows(rejected: DataFrame, history: DataFrame) -> DataFrame:
    """``rejected`` with mended text, repaired_fields (which fields were
    mended) and landed (the row as it was).

    A timestamp of the form ``MM/DD/YYYY HH:MM`` is written as ISO text. A
    missing or blank tier becomes the one that the account had at the time by
    ``history`` (periods as ``client_tier_history`` returns them). Anything else
    stays, so whether a row is clean now is for cleaning to say.
    """
    us_time = F.when(strip("timestamp").rlike(_US_MINUTE_PATTERN), parse_timestamp("timestamp", [US_MINUTE_FORMAT]))
    rows = rejected.select("*", F.struct("*").alias("landed"), us_time.alias("_us"), parse_integer("user_id").alias("_account"))
    rows = rows.withColumn("_time", F.coalesce("_us", parse_timestamp("timestamp")))
    periods = history.select(F.col("user_id").alias("_user"), F.col("client_type").alias("_tier"), "valid_from", "valid_to")
    then = (F.col("valid_from") <= F.col("_time")) & (F.col("valid_to").isNull() | (F.col("_time") < F.col("valid_to")))
    rows = rows.join(periods, (F.col("_account") == F.col("_user")) & is_blank("client_type") & then, "left")
    mended = F.array(F.when(F.col("_us").isNotNull(), F.lit("timestamp")), F.when(F.col("_tier").isNotNull(), F.lit("client_type")))
    return rows.withColumns({
        "timestamp": F.coalesce(F.col("_us").cast("string"), "timestamp"),
        "client_type": F.coalesce("_tier", "client_type"),
        "repaired_fields": F.array_compact(mended),
    }).select(*rejected.columns, "repaired_fields", "landed")


# DuckDB statement of the rows that pass cleaning once they are mended.
REPLAY_QUARANTINE_SQL = f"""WITH {TRADE_CTES_SQL},
history AS ({CLIENT_TIER_HISTORY_SQL}),
dated AS (
  SELECT *, CASE WHEN regexp_full_match({sql_trim('timestamp')}, '\\d{{2}}/\\d{{2}}/\\d{{4}} \\d{{2}}:\\d{{2}}')
                 THEN try_strptime({sql_trim('timestamp')}, '%m/%d/%Y %H:%M') END AS us_time
  FROM reasoned WHERE reason IS NOT NULL
),
mended AS (
  SELECT d.*, coalesce(ts, us_time) AS new_time, h.client_type AS known_tier, coalesce(h.client_type, tier) AS new_tier
  FROM dated d LEFT JOIN history h ON coalesce(d.tier, '') = '' AND h.user_id = d.uid
    AND h.valid_from <= coalesce(ts, us_time) AND (h.valid_to IS NULL OR coalesce(ts, us_time) < h.valid_to)
)
SELECT reason,
       CASE WHEN us_time IS NULL THEN [] ELSE ['timestamp'] END || CASE WHEN known_tier IS NULL THEN [] ELSE ['client_type'] END AS repaired_fields,
       row_id, new_time AS timestamp, uid AS user_id, new_tier AS client_type, sym AS symbol, side_norm AS side, qty AS quantity, px AS price,
       {sql_week('new_time')} AS week_start_date, px * qty * CASE WHEN side_norm = 'sell' THEN 1.0 ELSE -1.0 END AS cashflow
FROM mended WHERE new_time IS NOT NULL AND qty IS NOT NULL AND px IS NOT NULL AND new_tier IN ('gold', 'silver', 'bronze')"""
