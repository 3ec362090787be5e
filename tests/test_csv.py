"""CSV files in and out: binding by header, markers, quoting."""

import datetime as dt

from pyspark.sql import functions as F

from tradelake.sources.csv_files import read_trade_csv, write_trade_csv
from tradelake.sources.trades import TRADE_FIELDS

SCHEMA = ("row_id bigint, timestamp string, user_id string, client_type string, symbol string, side string, "
          "quantity string, price string, memo string, ingested_at timestamp")


def test_round_trip_keeps_text_and_maps_markers(spark, tmp_path):
    when = dt.datetime(2024, 3, 1, 12, 30, 15, 123456, tzinfo=dt.timezone.utc)
    # Invented lines with awkward text: commas, quotes, tabs, padding,
    # line breaks, markers and blanks.
    data = [
        (1, "2024-03-01 10:00:00", " 3001", "\tBronze ", "AAPL", "buy", "1,200", "$12.50", 'said "hi", left\nnext', when),
        (2, "NA", "", "gold", "  ", "sell", "3.", "N/A", None, when),
        (3, "not_a_date", "n/a", "silver", "ÖRNA", " SELL", "+7", "#N/A N/A", "", when),
    ]
    df = spark.createDataFrame(data, SCHEMA)
    path = str(tmp_path / "landing")
    write_trade_csv(df.select(*reversed(df.columns)), path)
    back = read_trade_csv(spark, path, typed={"row_id": "bigint", "ingested_at": "timestamp"}, multi_line=True)
    got = {r.row_id: r for r in back.collect()}
    assert got[1].memo == 'said "hi", left\nnext'
    assert got[1].client_type == "\tBronze " and got[1].user_id == " 3001" and got[1].quantity == "1,200"
    assert got[2].timestamp is None and got[2].user_id is None and got[2].symbol == "  " and got[2].price is None
    assert got[3].user_id is None and got[3].price is None and got[3].memo is None
    assert got[3].timestamp == "not_a_date" and got[3].symbol == "ÖRNA"
    assert got[1].ingested_at.replace(tzinfo=None) == dt.datetime(2024, 3, 1, 12, 30, 15, 123456)
    assert set(TRADE_FIELDS) <= set(back.columns)


def test_files_that_are_read_whole_stay_small(spark, tmp_path):
    path = str(tmp_path / "landing")
    write_trade_csv(spark.range(10).coalesce(1), path, rows_per_file=4)
    back = read_trade_csv(spark, path, typed={"id": "bigint"}, multi_line=True)
    per_file = back.groupBy(F.input_file_name()).count().collect()
    assert sorted(r["count"] for r in per_file) == [2, 4, 4]
    assert sorted(r.id for r in back.collect()) == list(range(10))
