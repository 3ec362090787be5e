"""A small hand-checked trade file covering the cleaning and aggregation
rules (week edges, duplicates, NULL keys, unknown sides and tiers)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tradelake.operators import aggregates, cleaning, monitoring, profiling, reports, validation
from tradelake.sources.csv_files import read_trade_csv
from tradelake.sources.trades import MissingColumnsError

# Invented trades; the padding in line 2 and the junk values are deliberate.
HAND_CSV = """row_id,timestamp,user_id,client_type,symbol,side,quantity,price
1,2024-01-01 09:00:00,3001,bronze,AAPL,buy,10,100
2,2024-01-02 00:00:00,3001, Bronze ,aapl , SELL,4,110
3,2024-01-08 23:59:59,3001,bronze,AAPL,buy,2.5,120
4,2024-01-03 10:00:00,3002,bronze,TSLA,sell,20,50
5,2024-01-03 10:00:00,3002,bronze,TSLA,sell,20,50
6,2024-01-03 11:00:00,3003,bronze,TSLA,hold,5,40
7,2024-01-04 12:00:00,3004,bronze,,sell,6,30
8,not_a_date,2001,silver,MSFT,buy,1,10
9,,2002,silver,MSFT,buy,1,10
10,2024-01-05 08:00:00,2003,silver,MSFT,buy,,10
11,2024-01-05 09:00:00,2004,silver,MSFT,buy,3,abc
12,2024-01-05 10:00:00,2005,silver,MSFT,sell,-2,10
13,2024-01-05 11:00:00,1001,gold,MSFT,sell,7,0
14,2024-01-05 12:00:00,1002,platinum,MSFT,buy,1,10
15,2099-01-01 00:00:00,1003,gold,AAPL,buy,1,200
"""

AS_OF = "2030-01-01 00:00:00"


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("hand") / "trades.csv"
    path.write_text(HAND_CSV)
    return read_trade_csv(spark, str(path), typed={"row_id": "bigint"}).cache()


def d(s):
    return dt.date.fromisoformat(s)


def test_weekly_trades_drop_mode(raw):
    clean = cleaning.clean_trades(raw, "drop")
    got = {tuple(r) for r in aggregates.weekly_trades(clean).collect()}
    assert got == {
        (d("2023-12-26"), "bronze", 3001, "AAPL", 10.0, 1, 100.0, -1000.0),
        (d("2024-01-02"), "bronze", 3001, "AAPL", 6.5, 2, 115.0, 140.0),
        (d("2024-01-02"), "bronze", 3002, "TSLA", 40.0, 2, 50.0, 2000.0),
        (d("2024-01-02"), "bronze", 3003, "TSLA", 5.0, 1, 40.0, -200.0),
        (d("2024-01-02"), "bronze", 3004, None, 6.0, 1, 30.0, None),
        (d("2024-01-02"), "gold", 1001, "MSFT", 7.0, 1, 0.0, 0.0),
        (d("2024-01-02"), "silver", 2005, "MSFT", -2.0, 1, 10.0, -20.0),
        (d("2098-12-30"), "gold", 1003, "AAPL", 1.0, 1, 200.0, -200.0),
    }


def test_trade_count_sums_to_clean_rows(raw):
    clean = cleaning.clean_trades(raw, "drop")
    agg = aggregates.weekly_trades(clean)
    assert agg.agg(F.sum("trade_count")).first()[0] == clean.count() == 10


def test_monday_weeks(raw):
    clean = cleaning.clean_trades(raw, "drop", week_anchor="MON")
    weeks = {r.row_id: r.week_start_date for r in clean.collect()}
    assert weeks[1] == weeks[2] == d("2024-01-01")
    assert weeks[3] == d("2024-01-08")


def test_top_clients_and_symbol_volume(raw):
    agg = aggregates.weekly_trades(cleaning.clean_trades(raw, "drop"))
    assert [tuple(r) for r in reports.top_clients(agg).collect()] == [
        (3002, 40.0, 2000.0), (3001, 16.5, -860.0), (3004, 6.0, 0.0)
    ]
    sym = {r.symbol: r.total_volume for r in reports.symbol_volume(agg).collect()}
    assert sym == {"TSLA": 45.0, "AAPL": 17.5, "MSFT": 5.0}
    ranked = [tuple(r) for r in reports.symbols_by_volume(reports.symbol_volume(agg)).collect()]
    assert ranked == [(1, "TSLA", 45.0), (2, "AAPL", 17.5), (3, "MSFT", 5.0)]


def test_top_clients_tie_goes_to_lower_user(spark):
    agg = spark.createDataFrame(
        [(d("2024-01-02"), "bronze", u, "X", v, 1, 1.0, 0.0) for u, v in [(9, 5.0), (7, 3.0), (8, 3.0), (6, 3.0)]],
        "week_start_date date, client_type string, user_id bigint, symbol string, total_volume double, "
        "trade_count bigint, avg_price double, total_pnl double",
    )
    assert [r.user_id for r in reports.top_clients(agg).collect()] == [9, 6, 7]


def test_validation_rules(raw):
    rep = validation.validation_report(raw, AS_OF)
    by_rule = {}
    for r in rep.collect():
        by_rule.setdefault(r.rule, set()).add(r.row_id)
    assert by_rule == {
        "invalid_timestamp_format": {8, 9},
        "timestamp_in_future": {15},
        "invalid_quantity": {3, 10, 12},
        "invalid_price": {11, 13},
        "invalid_side": {6},
        "invalid_client_type": {14},
    }
    # Reported rows keep their text as written.
    row2 = raw.where("row_id = 2").first()
    assert row2.client_type == " Bronze " and row2.side == " SELL"


def test_null_timestamp_modes(raw):
    with pytest.raises(cleaning.NullTimestampError) as err:
        cleaning.clean_trades(raw, "error")
    assert err.value.cited == [(9, None)]
    with pytest.raises(ValueError):
        cleaning.clean_trades(raw, "fill")
    with pytest.raises(ValueError):
        cleaning.clean_trades(raw, "ignore")
    filled = cleaning.clean_trades(raw, "fill", fill_value="2024-01-01 00:00:00")
    assert 9 in {r.row_id for r in filled.collect()}


def test_funnel_and_rejections(raw):
    funnel = {r.step: r.rows for r in monitoring.drop_funnel(raw).collect()}
    assert funnel == {"null_timestamp": 1, "incomplete": 3, "unknown_tier": 1, "kept": 10}
    reasons = {r.row_id: r.reason for r in cleaning.rejected_rows(raw).collect()}
    assert reasons == {9: "null_timestamp", 8: "incomplete", 10: "incomplete", 11: "incomplete",
                       14: "unknown_tier"}


def test_profile(raw):
    prof = profiling.profile_report(raw).first()
    assert (prof.row_count, prof.missing_cells, prof.missing_percent, prof.not_a_date_cells, prof.duplicate_rows) == (
        15, 3, 2.86, 1, 1
    )
    assert profiling.has_nulls(raw).first().has_nulls is True
    dup = profiling.duplicate_count(raw).first()
    assert dup.duplicate_rows == 1 and dup.exact_copies == 0


def test_describe_interpolates_quartiles(spark):
    df = spark.createDataFrame(
        [(str(i), "1", f"{v}") for i, v in enumerate([1, 2, 3, 10])], "row_id string, user_id string, price string"
    ).select(
        F.col("row_id").cast("bigint").alias("row_id"), F.lit("2024-01-01").alias("timestamp"), "user_id",
        F.lit("gold").alias("client_type"), F.lit("X").alias("symbol"), F.lit("buy").alias("side"),
        F.col("price").alias("quantity"), "price",
    )
    row = profiling.describe(df).where("column_name = 'price'").first()
    assert (row["count"], row.p25, row.p50, row.p75, row["min"], row["max"]) == (4, 1.75, 2.5, 4.75, 1.0, 10.0)
    one = profiling.describe(df.limit(1)).where("column_name = 'price'").first()
    assert one.stddev is None


def test_headers_are_normalised_and_checked(spark, tmp_path):
    path = tmp_path / "reordered.csv"
    lines = HAND_CSV.strip().split("\n")
    header = " Price ,QUANTITY,side,Symbol,client_type,USER_ID, Timestamp ,row_id,extra"
    body = []
    for line in lines[1:]:
        f = line.split(",")
        body.append(",".join([f[7], f[6], f[5], f[4], f[3], f[2], f[1], f[0], "x"]))
    path.write_text(header + "\n" + "\n".join(body) + "\n")
    df = read_trade_csv(spark, str(path), typed={"row_id": "bigint"})
    got = {tuple(r) for r in aggregates.weekly_trades(cleaning.clean_trades(df, "drop")).collect()}
    assert len(got) == 8
    no_price = df.drop("price")
    with pytest.raises(MissingColumnsError) as err:
        cleaning.clean_trades(no_price, "drop")
    assert err.value.missing == ["price"]
    rep = validation.validation_report(no_price, AS_OF).collect()
    assert [(r.rule, r.missing) for r in rep] == [("missing_columns", "price")]


def test_header_collision_fails(spark):
    from tradelake.sources.trades import normalize_headers

    df = spark.createDataFrame([(1, 2)], "a int, b int").toDF("Price", " price")
    with pytest.raises(ValueError):
        normalize_headers(df)


def test_empty_input_keeps_schema(raw):
    empty = raw.limit(0)
    agg = aggregates.weekly_trades(cleaning.clean_trades(empty, "drop"))
    assert agg.count() == 0 and agg.columns[-1] == "total_pnl"
    assert reports.top_clients(agg).count() == 0
    assert profiling.has_nulls(empty).first().has_nulls is False


def test_null_user_kept_with_null_pnl(spark):
    df = spark.createDataFrame(
        [(1, "2024-01-03 10:00:00", None, "bronze", "AAPL", "buy", "1", "10"),
         (2, "2024-01-03 10:00:00", "5", "bronze", "AAPL", None, "1", "10")],
        "row_id bigint, timestamp string, user_id string, client_type string, symbol string, side string, "
        "quantity string, price string",
    )
    agg = aggregates.weekly_trades(cleaning.clean_trades(df, "drop"))
    rows = {r.user_id: r.total_pnl for r in agg.collect()}
    assert rows == {None: None, 5: -10.0}
    assert [r.user_id for r in reports.top_clients(agg).collect()] == [5]
    assert {r.rule for r in validation.validation_report(df, AS_OF).collect()} == {"invalid_side"}


def test_quality_gates_with_unknown_rules(spark, raw):
    rules = spark.createDataFrame(
        [("null_ts", "timestamp", "null_rate", 10.0), ("side_ok", "side", "invalid_rate", 1.0),
         ("odd_col", "memo", "null_rate", 1.0), ("odd_kind", "price", "spread_rate", 1.0)],
        "rule string, column_name string, kind string, max_percent double",
    )
    gates = {r.rule: r for r in monitoring.quality_gates(raw, rules, AS_OF).collect()}
    assert gates["null_ts"].observed_percent == pytest.approx(100 / 15) and gates["null_ts"].passed
    assert gates["side_ok"].observed_percent == pytest.approx(100 / 15) and not gates["side_ok"].passed
    assert gates["odd_col"].observed_percent is None and gates["odd_col"].passed is False
    assert gates["odd_kind"].observed_percent is None and gates["odd_kind"].passed is False
    with_file = raw.withColumn("src_file", F.when(F.col("row_id") <= 7, "a.csv").otherwise("b.csv"))
    by_file = {(r.src_file, r.rule): r for r in monitoring.quality_gates_by_file(with_file, rules, AS_OF).collect()}
    assert len(by_file) == 8
    assert by_file[("a.csv", "null_ts")].observed_percent == 0.0
    assert by_file[("b.csv", "null_ts")].observed_percent == pytest.approx(100 / 8)
    assert by_file[("b.csv", "odd_kind")].observed_percent is None and by_file[("b.csv", "odd_kind")].passed is False
