"""Profiles of the raw trade table: shape, statistics, missing cells,
markers, duplicates, frequencies and previews.

Each profile is one scan. Per-field figures are computed as one wide
aggregate and then turned into rows by exploding an array of structs, so
adding a field never adds a pass over the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.functions.money import rounded_percent
from tradelake.functions.parsing import parse_integer, parse_number
from tradelake.functions.text import is_missing, lower_trim
from tradelake.operators.cleaning import TRADE_CTES_SQL, drop_any_null
from tradelake.sources.trades import TRADE_FIELDS, raw_trades, require_columns


def _rows_from_struct_array(agg: DataFrame, structs: list[Column], extra: Sequence[str] = ()) -> DataFrame:
    return agg.select(F.explode(F.array(*structs)).alias("_r"), *extra).select("_r.*", *extra)


def table_shape(df: DataFrame) -> DataFrame:
    """One row per column, in table order: position, name, type, and the
    table's row and column counts."""
    fields = df.schema.fields
    counted = df.agg(F.count(F.lit(1)).alias("row_count"))
    structs = [
        F.struct(
            F.lit(i + 1).cast("int").alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
        )
        for i, f in enumerate(fields)
    ]
    return _rows_from_struct_array(counted, structs, ["row_count"]).withColumn(
        "column_count", F.lit(len(fields)).cast("int")
    )


def numeric_fields(df: DataFrame) -> DataFrame:
    """user_id, quantity and price parsed as the clean layer parses them,
    for every row (nothing removed)."""
    raw = raw_trades(df)
    return raw.select(
        parse_integer("user_id").cast("double").alias("user_id"),
        parse_number("quantity").alias("quantity"),
        parse_number("price").alias("price"),
    )


def ranged_value_counts(long: DataFrame, key: str, value: str, partitions: int | None = None) -> DataFrame:
    """Rows per distinct (key, value), range-partitioned by (key, value),
    sorted within each partition, tagged with the partition id ``_pid`` and
    stored once in the checkpoint folder, so every later step sees the same
    partitions. One pass over the input with map-side combine."""
    from tradelake.session import checkpoint_root

    spark = long.sparkSession
    checkpoint_root(spark)
    parts = partitions or max(1, spark.sparkContext.defaultParallelism)
    counts = long.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    return (
        counts.repartitionByRange(parts, key, value)
        .sortWithinPartitions(key, value)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )


def select_quantiles(ranged: DataFrame, key: str, value: str, qs: Sequence[float]) -> dict:
    """Exact, linearly interpolated quantiles from :func:`ranged_value_counts`.

    The row total of each (partition, key) - one row per partition - gives
    each partition's starting rank; within the few partitions holding a
    wanted rank a running sum gives each value's rank interval, and only the
    values at the wanted ranks are collected (two per quantile). No task
    ever holds every distinct value. Returns {key: [quantile per q]}.
    """
    spark = ranged.sparkSession
    stats = sorted(
        (r["_pid"], r[key], r["_rows"])
        for r in ranged.groupBy("_pid", key).agg(F.sum("_n").alias("_rows")).collect()
    )
    offsets, totals = [], {}
    for pid, k, rows in stats:
        offsets.append((pid, k, totals.get(k, 0)))
        totals[k] = totals.get(k, 0) + rows
    wanted: dict = {}
    for k, n in totals.items():
        for q in qs:
            lo = int((q * (n - 1)) // 1)
            wanted.setdefault(k, set()).update({lo, min(lo + 1, n - 1)})
    result = {k: [None] * len(qs) for k in totals}
    if not wanted:
        return result
    # Only partitions that hold a wanted rank are numbered.
    rows = {(pid, k): n for pid, k, n in stats}
    held = [(pid, k, start) for pid, k, start in offsets if any(start <= r < start + rows[pid, k] for r in wanted[k])]
    offset_df = spark.createDataFrame(held, f"_pid int, {key} string, _offset long")
    w = Window.partitionBy("_pid", key).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (
        ranged.join(F.broadcast(offset_df), ["_pid", key])
        .withColumn("_end", F.col("_offset") + F.sum("_n").over(w))
        .withColumn("_start", F.col("_end") - F.col("_n"))
    )
    cond = F.lit(False)
    for k, ranks in wanted.items():
        for r in ranks:
            cond = cond | ((F.col(key) == F.lit(k)) & (F.col("_start") <= F.lit(r)) & (F.lit(r) < F.col("_end")))
    at = {}
    for row in ranked.where(cond).select(key, value, "_start", "_end").collect():
        for r in wanted[row[key]]:
            if row["_start"] <= r < row["_end"]:
                at[(row[key], r)] = row[value]
    for k, n in totals.items():
        out = []
        for q in qs:
            pos = q * (n - 1)
            lo = int(pos // 1)
            hi = min(lo + 1, n - 1)
            frac = pos - lo
            a, b = at[(k, lo)], at[(k, hi)]
            out.append(a + (b - a) * frac if frac else a)
        result[k] = out
    return result


def exact_quantiles(
    long: DataFrame, key: str, value: str, qs: Sequence[float], partitions: int | None = None
) -> dict:
    """Exact, linearly interpolated quantiles of ``value`` per ``key``: the
    value at 0-based position q * (n - 1) in ascending order, interpolated
    between neighbours, by distributed selection (see
    :func:`ranged_value_counts` and :func:`select_quantiles`).
    Returns {key: [quantile per q]} (None for a key without values)."""
    return select_quantiles(ranged_value_counts(long, key, value, partitions), key, value, qs)


DESCRIBE_SCHEMA = (
    "column_name string, count bigint, mean double, stddev double, min double, p25 double, p50 double, "
    "p75 double, max double"
)


def describe(df: DataFrame, columns: Sequence[str] = ("user_id", "quantity", "price"), approx: bool = False,
             accuracy: int = 10000) -> DataFrame:
    """count, mean, sample stddev, min, quartiles and max per numeric field.

    Exact (default): one pass over the rows builds the table of counts per
    distinct value (:func:`ranged_value_counts`); count, mean, min and max,
    then the sample deviation (a second pass around the mean), and the
    quartiles (:func:`select_quantiles`, interpolated at q * (count - 1))
    all come from that much smaller table, so no task holds an unbounded
    value map. ``approx=True`` uses one pass with a mergeable quantile sketch
    (rank error 1 / ``accuracy``) and exact moments.
    """
    nums = numeric_fields(df)
    qs = [0.25, 0.5, 0.75]
    spark = df.sparkSession
    if approx:
        aggs = []
        for c in columns:
            v = F.col(c)
            aggs += [
                F.count(v).alias(f"{c}__count"), F.avg(v).alias(f"{c}__mean"),
                F.stddev_samp(v).alias(f"{c}__stddev"), F.min(v).alias(f"{c}__min"),
                F.max(v).alias(f"{c}__max"), F.percentile_approx(v, qs, accuracy).alias(f"{c}__q"),
            ]
        st = nums.agg(*aggs).first()
        rows = [
            (c, st[f"{c}__count"], st[f"{c}__mean"], st[f"{c}__stddev"], st[f"{c}__min"],
             *[None if x is None else float(x) for x in (st[f"{c}__q"] or [None] * 3)], st[f"{c}__max"])
            for c in columns
        ]
        return spark.createDataFrame(rows, DESCRIBE_SCHEMA)
    long = nums.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns
    ])).alias("_v")).select("_v.*")
    ranged = ranged_value_counts(long, "column_name", "value")
    moments = {
        r["column_name"]: r
        for r in ranged.groupBy("column_name").agg(
            F.sum("_n").alias("n"),
            (F.sum(F.col("value") * F.col("_n")) / F.sum("_n")).alias("mean"),
            F.min("value").alias("min"),
            F.max("value").alias("max"),
        ).collect()
    }
    spread = {}
    if moments:
        means = spark.createDataFrame([(k, r["mean"]) for k, r in moments.items()], "column_name string, _mean double")
        spread = {
            r["column_name"]: r["ss"]
            for r in ranged.join(F.broadcast(means), "column_name").groupBy("column_name").agg(
                F.sum(F.col("_n") * (F.col("value") - F.col("_mean")) * (F.col("value") - F.col("_mean"))).alias("ss")
            ).collect()
        }
    quart = select_quantiles(ranged, "column_name", "value", qs)
    rows = []
    for c in columns:
        m = moments.get(c)
        if m is None:
            rows.append((c, 0, None, None, None, None, None, None, None))
            continue
        n = m["n"]
        stddev = (spread[c] / (n - 1)) ** 0.5 if n > 1 else None
        rows.append((c, n, m["mean"], stddev, m["min"], *[float(x) for x in quart[c]], m["max"]))
    return spark.createDataFrame(rows, DESCRIBE_SCHEMA)


def has_nulls(df: DataFrame, fields: Sequence[str] = TRADE_FIELDS) -> DataFrame:
    """Whether any field of any row is missing (NULL or marker); false for
    an empty table."""
    raw = require_columns(df)
    anym = F.lit(False)
    for f in fields:
        anym = anym | is_missing(F.col(f))
    return raw.agg(F.coalesce(F.bool_or(anym), F.lit(False)).alias("has_nulls"))


def null_counts(df: DataFrame, fields: Sequence[str] = TRADE_FIELDS) -> DataFrame:
    """Missing cells (NULL or marker) per field; blank text is not missing."""
    raw = require_columns(df)
    wide = raw.agg(*[F.count_if(is_missing(F.col(f))).alias(f) for f in fields])
    structs = [F.struct(F.lit(f).alias("column_name"), F.col(f).alias("missing_cells")) for f in fields]
    return _rows_from_struct_array(wide, structs)


def sentinel_count(df: DataFrame, marker: str = "not_a_date", fields: Sequence[str] = TRADE_FIELDS) -> DataFrame:
    """Cells exactly equal to ``marker`` (case-sensitive, untrimmed) per field."""
    raw = require_columns(df)
    wide = raw.agg(*[F.count_if(F.col(f) == F.lit(marker)).alias(f) for f in fields])
    structs = [F.struct(F.lit(f).alias("column_name"), F.col(f).alias("sentinel_cells")) for f in fields]
    return _rows_from_struct_array(wide, structs)


def null_report_by_user(df: DataFrame, fields: Sequence[str] = ("timestamp", "symbol", "quantity", "price")) -> DataFrame:
    """Per known user: rows, rows with a missing field among ``fields``, and
    their share in percent (2 places, halves to even)."""
    raw = raw_trades(df)
    anym = F.lit(False)
    for f in fields:
        anym = anym | F.col(f).isNull()
    per_user = (
        raw.select(parse_integer("user_id").alias("user_id"), anym.alias("_null"))
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("total_rows"), F.count_if("_null").alias("null_rows"))
    )
    return per_user.withColumn("null_percent", rounded_percent("null_rows", "total_rows"))


def null_share(df: DataFrame, fields: Sequence[str] = TRADE_FIELDS) -> DataFrame:
    """Total cells, missing cells and their share in percent (2 places)."""
    raw = require_columns(df)
    n_missing = sum((is_missing(F.col(f)).cast("long") for f in fields), F.lit(0).cast("long"))
    out = raw.agg(
        (F.count(F.lit(1)) * F.lit(len(fields))).cast("long").alias("total_cells"),
        F.coalesce(F.sum(n_missing), F.lit(0)).cast("long").alias("missing_cells"),
    )
    return out.withColumn("missing_percent", rounded_percent("missing_cells", "total_cells"))


def duplicate_count(df: DataFrame, fields: Sequence[str] = TRADE_FIELDS, row_key: str = "row_id") -> DataFrame:
    """Rows repeating an earlier row: over the trade fields as written
    (duplicate_rows) and as landed copies (exact_copies). Nothing removed.

    Rows with one ``row_key`` are copies of one line, so long free text never
    enters the shuffle; without that column, copies are equal in every column.
    Rows are grouped once with map-side combine; the trade-field count then
    groups the already distinct rows again.
    """
    df = require_columns(df)
    keys = [row_key, *fields] if row_key in df.columns else df.columns
    per_row = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    per_fields = per_row.groupBy(*fields).agg(F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_distinct_rows"))
    return per_fields.agg(
        (F.coalesce(F.sum("_n"), F.lit(0)) - F.count(F.lit(1))).cast("long").alias("duplicate_rows"),
        (F.coalesce(F.sum("_n"), F.lit(0)) - F.coalesce(F.sum("_distinct_rows"), F.lit(0))).cast("long").alias(
            "exact_copies"
        ),
    )


def value_counts(df: DataFrame, field: str = "client_type") -> DataFrame:
    """Frequency of each normalised value of ``field`` among complete rows
    (no trade field missing), most frequent first."""
    complete = drop_any_null(df)
    return (
        complete.select(lower_trim(field).alias(field))
        .groupBy(field)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .orderBy(F.desc("row_count"), F.asc(field))
    )


def rows_per_user(df: DataFrame) -> DataFrame:
    """Raw rows per known user id (text read as an integer)."""
    raw = raw_trades(df)
    return (
        raw.select(parse_integer("user_id").alias("user_id"))
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def preview(df: DataFrame, n: int = 5, order_by: str = "row_id") -> DataFrame:
    """The first and last ``n`` rows in ``order_by`` order, labelled with
    position ('first'/'last') and n (1 = first, or last counted from the
    end). Each side is a per-task top-n merge: no full sort."""
    raw = raw_trades(df)
    first = raw.orderBy(F.asc(order_by)).limit(n)
    last = raw.orderBy(F.desc(order_by)).limit(n)
    w_first = Window.orderBy(F.asc(order_by))
    w_last = Window.orderBy(F.desc(order_by))
    cols = [c for c in raw.columns]
    return (
        first.select(F.lit("first").alias("position"), F.row_number().over(w_first).cast("int").alias("n"), *cols)
        .unionByName(
            last.select(F.lit("last").alias("position"), F.row_number().over(w_last).cast("int").alias("n"), *cols)
        )
    )


def rows_with_nulls(df: DataFrame, fields: Sequence[str] = TRADE_FIELDS) -> DataFrame:
    """Rows missing at least one field, with the names of the missing fields
    in field order."""
    raw = raw_trades(df)
    names = F.array_compact(F.array(*[F.when(F.col(f).isNull(), F.lit(f)) for f in fields]))
    ids = [c for c in raw.columns if c == "row_id"]
    return raw.select(*ids, names.alias("missing_fields")).where(F.size("missing_fields") > 0)


def profile_report(df: DataFrame, marker: str = "not_a_date", fields: Sequence[str] = TRADE_FIELDS) -> DataFrame:
    """The raw-table profile in one scan: shape, whether and how many cells
    are missing, and - over rows with no missing field - marker cells and
    repeated rows.

    Rows are grouped once by their raw field values; every figure is a
    function of those values, so a second, tiny global aggregate over the
    groups yields all of them.
    """
    raw = require_columns(df).select(*fields)
    groups = raw.groupBy(*fields).agg(F.count(F.lit(1)).alias("_n"))
    n_missing = sum((is_missing(F.col(f)).cast("long") for f in fields), F.lit(0).cast("long"))
    n_marker = sum(((F.col(f) == F.lit(marker)).cast("long") for f in fields), F.lit(0).cast("long"))
    complete = n_missing == 0
    out = groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("row_count"),
        F.lit(len(fields)).cast("int").alias("column_count"),
        F.coalesce(F.bool_or(n_missing > 0), F.lit(False)).alias("has_nulls"),
        F.coalesce(F.sum(F.col("_n") * n_missing), F.lit(0)).cast("long").alias("missing_cells"),
        F.coalesce(F.sum(F.when(complete, F.col("_n") * n_marker)), F.lit(0)).cast("long").alias("not_a_date_cells"),
        F.coalesce(F.sum(F.when(complete, F.col("_n") - 1)), F.lit(0)).cast("long").alias("duplicate_rows"),
    )
    return out.select(
        "row_count", "column_count", "has_nulls", "missing_cells",
        rounded_percent("missing_cells", F.col("row_count") * F.lit(len(fields))).alias("missing_percent"),
        "not_a_date_cells", "duplicate_rows",
    )


# ---------------------------------------------------------------------------
# DuckDB statements stating the same results.

_W = f"WITH {TRADE_CTES_SQL}\n"
_MISSING_ROW = " + ".join(f"CAST({f} IS NULL AS BIGINT)" for f in TRADE_FIELDS)

NULL_COUNTS_SQL = _W + "\nUNION ALL\n".join(
    f"SELECT '{f}' AS column_name, CAST(count(*) FILTER (WHERE {f} IS NULL) AS BIGINT) AS missing_cells FROM raw"
    for f in TRADE_FIELDS
)

SENTINEL_COUNT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f}' AS column_name, CAST(count(*) FILTER (WHERE {f} = 'not_a_date') AS BIGINT) AS sentinel_cells"
    " FROM trade_rows"
    for f in TRADE_FIELDS
)

HAS_NULLS_SQL = _W + f"SELECT coalesce(bool_or(({_MISSING_ROW}) > 0), false) AS has_nulls FROM raw"

NULL_SHARE_SQL = (
    _W + f"SELECT CAST(count(*) * 7 AS BIGINT) AS total_cells, CAST(coalesce(sum({_MISSING_ROW}), 0) AS BIGINT)"
    f" AS missing_cells, round_even(100.0 * coalesce(sum({_MISSING_ROW}), 0) / (count(*) * 7), 2) AS missing_percent"
    " FROM raw"
)

NULL_REPORT_BY_USER_SQL = (
    _W + "SELECT uid AS user_id, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE timestamp IS NULL"
    " OR symbol IS NULL OR quantity IS NULL OR price IS NULL) AS BIGINT) AS null_rows,"
    " round_even(100.0 * count(*) FILTER (WHERE timestamp IS NULL OR symbol IS NULL OR quantity IS NULL"
    " OR price IS NULL) / count(*), 2) AS null_percent FROM parsed WHERE uid IS NOT NULL GROUP BY uid"
)

ROWS_PER_USER_SQL = (
    _W + "SELECT uid AS user_id, CAST(count(*) AS BIGINT) AS row_count FROM parsed WHERE uid IS NOT NULL GROUP BY uid"
)

VALUE_COUNTS_SQL = (
    _W + "SELECT tier AS client_type, CAST(count(*) AS BIGINT) AS row_count FROM parsed WHERE "
    + " AND ".join(f"{f} IS NOT NULL" for f in TRADE_FIELDS)
    + " GROUP BY tier"
)

DUPLICATE_COUNT_SQL = (
    "SELECT CAST((SELECT count(*) FROM trade_rows) - (SELECT count(*) FROM (SELECT DISTINCT "
    + ", ".join(TRADE_FIELDS)
    + " FROM trade_rows)) AS BIGINT) AS duplicate_rows, CAST((SELECT count(*) FROM trade_rows) -"
    " (SELECT count(*) FROM (SELECT DISTINCT * FROM trade_rows)) AS BIGINT) AS exact_copies"
)

ROWS_WITH_NULLS_SQL = (
    _W + "SELECT row_id, list_filter(["
    + ", ".join(f"CASE WHEN {f} IS NULL THEN '{f}' END" for f in TRADE_FIELDS)
    + "], lambda x: x IS NOT NULL) AS missing_fields FROM raw WHERE "
    + " OR ".join(f"{f} IS NULL" for f in TRADE_FIELDS)
)

PREVIEW_SQL = (
    _W + "SELECT * FROM (SELECT 'first' AS position, CAST(row_number() OVER (ORDER BY row_id) AS INTEGER) AS n, * FROM"
    " (SELECT * FROM raw ORDER BY row_id LIMIT 5)) UNION ALL SELECT * FROM (SELECT 'last' AS position,"
    " CAST(row_number() OVER (ORDER BY row_id DESC) AS INTEGER) AS n, * FROM (SELECT * FROM raw ORDER BY row_id DESC"
    " LIMIT 5))"
)

TABLE_SHAPE_SQL = (
    "SELECT CAST(column_index AS INTEGER) AS position, column_name, data_type, row_count, CAST(11 AS INTEGER)"
    " AS column_count FROM (SELECT row_number() OVER () AS column_index, column_name, CASE"
    " WHEN column_type = 'BIGINT' THEN 'bigint' WHEN column_type = 'VARCHAR' THEN 'string' ELSE 'timestamp' END"
    " AS data_type FROM (DESCRIBE trade_rows)), (SELECT CAST(count(*) AS BIGINT) AS row_count FROM trade_rows)"
)

PROFILE_REPORT_SQL = (
    _W + "SELECT CAST(count(*) AS BIGINT) AS row_count, CAST(7 AS INTEGER) AS column_count,"
    f" coalesce(bool_or(({_MISSING_ROW}) > 0), false) AS has_nulls,"
    f" CAST(coalesce(sum({_MISSING_ROW}), 0) AS BIGINT) AS missing_cells,"
    f" round_even(100.0 * coalesce(sum({_MISSING_ROW}), 0) / (count(*) * 7), 2) AS missing_percent,"
    " (SELECT CAST(coalesce(sum(" + " + ".join(f"CAST({f} = 'not_a_date' AS BIGINT)" for f in TRADE_FIELDS)
    + "), 0) AS BIGINT) FROM raw WHERE " + " AND ".join(f"{f} IS NOT NULL" for f in TRADE_FIELDS)
    + ") AS not_a_date_cells,"
    " (SELECT CAST(count(*) - count(DISTINCT (" + ", ".join(TRADE_FIELDS) + ")) AS BIGINT) FROM raw WHERE "
    + " AND ".join(f"{f} IS NOT NULL" for f in TRADE_FIELDS)
    + ") AS duplicate_rows FROM raw"
)

DESCRIBE_SQL = _W + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS column_name, CAST(count(v) AS BIGINT) AS count, avg(v) AS mean, stddev_samp(v) AS stddev,"
    " min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,"
    f" max(v) AS max FROM (SELECT CAST({expr} AS DOUBLE) AS v FROM parsed)"
    for name, expr in (("user_id", "uid"), ("quantity", "qty"), ("price", "px"))
)
