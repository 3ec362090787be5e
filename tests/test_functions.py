import datetime as dt

import pytest
from pyspark.sql import functions as F

from tradelake.functions.calendar import week_start
from tradelake.functions.money import signed_cashflow, tier_label, whole_number_label
from tradelake.functions.parsing import US_MINUTE_FORMAT, parse_integer, parse_number, parse_timestamp
from tradelake.functions.text import is_missing, lower_trim, strip, unmark, upper_trim


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v")).alias("o")).collect()]


def test_strip_removes_unicode_padding(spark):
    values = ["\tbronze", " CXX.J　", "  ", "x y", None, " sell\t\n"]
    assert one_col(spark, values, strip) == ["bronze", "CXX.J", "", "x y", None, "sell"]


def test_missing_markers_are_exact(spark):
    values = ["NA", "na", " NA", "", "  ", "#N/A N/A", "NaN", "not_a_date", None]
    assert one_col(spark, values, unmark) == [None, "na", " NA", None, "  ", None, None, "not_a_date", None]
    assert one_col(spark, values, is_missing) == [True, False, False, True, False, True, True, False, True]


def test_case_normalisation_is_full_unicode(spark):
    assert one_col(spark, [" örna ", "straße", "\tAapl", None, " "], upper_trim) == ["ÖRNA", "STRASSE", "AAPL", None, ""]
    assert one_col(spark, [" Bronze ", "SILVER\t", " gold"], lower_trim) == ["bronze", "silver", "gold"]


def test_parse_number_accepts_only_plain_numbers(spark):
    good = {"+7": 7.0, "3.": 3.0, ".5": 0.5, "1e3": 1000.0, "12.0": 12.0, "0": 0.0, "-2": -2.0, " 4 ": 4.0}
    bad = ["1,200", "$12.50", "12,50", "1d", "NaN", "inf", "inf?", "abc", "—", "", ".", "1e", None]
    got = one_col(spark, list(good) + bad, parse_number)
    assert got[: len(good)] == list(good.values())
    assert got[len(good):] == [None] * len(bad)


def test_parse_integer(spark):
    assert one_col(spark, ["3001", " +5 ", "-7", "1.0", "1e3", "99999999999999999999", "x"], parse_integer) == [
        3001, 5, -7, None, None, None, None
    ]


def test_parse_timestamp_forms(spark):
    values = [
        "2024-01-05 08:00:00", "2024-01-05T08:00:00", "2024-01-05 08:00:00.123456", "2024-01-05",
        "2024-02-30", "2024-13-01 00:00:00", "01/02/2024 10:30", "not_a_date", "NaT", "2024-01-05 8:00:00",
        " 2024-01-05 08:00:00\t", "2024-01-05 08:00:00.1234567",
    ]
    got = one_col(spark, values, lambda c: parse_timestamp(c))
    assert got == [
        dt.datetime(2024, 1, 5, 8), dt.datetime(2024, 1, 5, 8), dt.datetime(2024, 1, 5, 8, 0, 0, 123456),
        dt.datetime(2024, 1, 5), None, None, None, None, None, None, dt.datetime(2024, 1, 5, 8), None,
    ]
    extra = one_col(spark, ["01/02/2024 10:30", "13/02/2024 10:30", "02/30/2024 10:30"],
                    lambda c: parse_timestamp(c, (US_MINUTE_FORMAT,)))
    assert extra == [dt.datetime(2024, 1, 2, 10, 30), None, None]


def test_week_start_anchors(spark):
    ts = [dt.datetime(2024, 1, 1, 9), dt.datetime(2024, 1, 2, 0), dt.datetime(2024, 1, 8, 23, 59, 59),
          dt.datetime(2024, 1, 7, 12)]
    df = spark.createDataFrame([(t,) for t in ts], "t timestamp_ntz")
    rows = df.select(week_start("t", "TUE").alias("tue"), week_start("t", "MON").alias("mon")).collect()
    assert [r.tue for r in rows] == [dt.date(2023, 12, 26), dt.date(2024, 1, 2), dt.date(2024, 1, 2), dt.date(2024, 1, 2)]
    assert [r.mon for r in rows] == [dt.date(2024, 1, 1), dt.date(2024, 1, 1), dt.date(2024, 1, 8), dt.date(2024, 1, 1)]
    with pytest.raises(ValueError):
        week_start("t", "XYZ")


def test_signed_cashflow_and_labels(spark):
    df = spark.createDataFrame(
        [(10.0, 2.0, "sell"), (10.0, 2.0, "buy"), (10.0, 2.0, None), (10.0, 2.0, "hold"), (0.0, 5.0, "sell")],
        "p double, q double, s string",
    )
    assert [r[0] for r in df.select(signed_cashflow("p", "q", "s")).collect()] == [20.0, -20.0, -20.0, -20.0, 0.0]
    vols = spark.createDataFrame([(1234567.5,), (-1234.4,), (2.5,), (0.0,)], "v double")
    assert [r[0] for r in vols.select(whole_number_label("v")).collect()] == ["1,234,568", "-1,234", "2", "0"]
    tiers = spark.createDataFrame([("gold",), ("silver",), ("bronze",)], "t string")
    assert [r[0] for r in tiers.select(tier_label("t")).collect()] == ["Gold", "Silver", "Bronze"]
