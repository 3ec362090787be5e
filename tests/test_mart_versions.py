"""The weekly mart after stopped changes, reloaded files and repeated rounds."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.test_storage import assert_same_rows
from tradelake.operators import aggregates, cleaning
from tradelake.plans import incremental
from tradelake.plans.incremental import WeeklyMart, landed_between

MARK = dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc)
COLUMNS = "row_id long, timestamp string, user_id string, client_type string, symbol string, side string, quantity string, price string, src_file string, ingested_at timestamp"


@pytest.fixture(scope="module")
def raw(spark):
    return spark.read.parquet(f"{data_dir('sf0.001')}/trade_rows.parquet").drop("memo").cache()


def rebuilt(raw):
    return aggregates.weekly_trades(cleaning.clean_trades(raw))


class Stopped(Exception):
    pass


def stop_after(monkeypatch, mart, writes):
    """Let ``mart`` store that many batches, then fail in place of the next step."""
    write, commit, done = mart._write, mart._commit, []

    def counted(*args):
        if len(done) == writes:
            raise Stopped
        done.append(args)
        return write(*args)

    def committed(*args):
        if len(done) == writes:
            raise Stopped
        commit(*args)

    monkeypatch.setattr(mart, "_write", counted)
    monkeypatch.setattr(mart, "_commit", committed)


@pytest.mark.parametrize("writes", [0, 1, 2])
def test_a_stopped_change_leaves_no_trace(spark, raw, tmp_path, monkeypatch, writes):
    mart = WeeklyMart(spark, str(tmp_path / "mart"))
    mart.build(raw, MARK)
    before = mart.read().collect()
    for change in (lambda: mart.refresh(raw), lambda: mart.build(raw, MARK + dt.timedelta(days=60))):
        with monkeypatch.context() as patched, pytest.raises(Stopped):
            stop_after(patched, mart, writes)
            change()
        assert mart.mark() == MARK and sorted(map(str, mart.read().collect())) == sorted(map(str, before))
    # A refresh to an earlier date than the stopped one, then the rest.
    early = MARK + dt.timedelta(days=20)
    mart.refresh(raw, upto=early)
    assert_same_rows(mart.read(), rebuilt(landed_between(raw, None, early)))
    mart.refresh(raw)
    assert_same_rows(mart.read(), rebuilt(raw))
    assert mart.clean_layer().count() == cleaning.clean_trades(raw).count()


def trade(row_id, day, src_file, tier="gold", quantity="2"):
    """A made-up trade at noon of a day."""
    return (row_id, f"{day} 12:00:00", "7", tier, "AAPL", "buy", quantity, "10", src_file, dt.datetime(2024, 2, 1))


def test_reloaded_files_replace_their_rows(spark, tmp_path):
    first = [trade(1, "2024-01-03", "a"), trade(2, "2024-01-03", "b"), trade(3, "2024-01-10", "a"), trade(4, "2024-01-17", "b"), trade(5, "2024-01-24", "c")]
    # File a again: one row in another tier, the week of January 9 gone, a new week.
    again = [trade(1, "2024-01-03", "a", tier="silver"), trade(6, "2024-01-31", "a", quantity="5")]
    mart = WeeklyMart(spark, str(tmp_path / "mart"))
    mart.build(spark.createDataFrame(first, COLUMNS), dt.datetime(2024, 3, 1))
    delivery = spark.createDataFrame(again, COLUMNS)
    changed = {(str(r[0]), r[1], *tuple(r)[4:]) for r in mart.reload_files(delivery).collect()}
    assert changed == {
        ("2024-01-02", "gold", 2, 1, 4.0, 2.0), ("2024-01-02", "silver", 0, 1, 0.0, 2.0),
        ("2024-01-09", "gold", 1, 0, 2.0, 0.0), ("2024-01-30", "gold", 0, 1, 0.0, 5.0),
    }
    whole = spark.createDataFrame([r for r in first if r[8] != "a"] + again, COLUMNS)
    assert_same_rows(mart.read(), rebuilt(whole))
    assert "2024-01-09" not in mart.version()["weeks"]
    assert mart.reload_files(delivery).count() == 0
    assert_same_rows(mart.read(), rebuilt(whole))
    empty = spark.createDataFrame([(9, "not_a_date", "7", "gold", "AAPL", "buy", "1", "1", f, dt.datetime(2024, 2, 1)) for f in "abc"], COLUMNS)
    assert mart.reload_files(empty).agg(F.sum("old_trade_count")).first()[0] == 5
    assert mart.read().count() == 0 and mart.clean_layer() is None


def test_a_stopped_run_of_rounds_continues(spark, raw, tmp_path, monkeypatch):
    path, first = str(tmp_path / "rounds"), dt.datetime(2024, 9, 1)
    whole = incremental.refresh_rounds(raw, str(tmp_path / "other"), first).collect()
    refresh, done = WeeklyMart.refresh, []

    def counted(self, *args, **kw):
        if len(done) == 2:
            raise Stopped
        done.append(1)
        return refresh(self, *args, **kw)

    with monkeypatch.context() as patched, pytest.raises(Stopped):
        patched.setattr(WeeklyMart, "refresh", counted)
        incremental.refresh_rounds(raw, path, first)
    assert WeeklyMart(spark, path).versions() == [1, 2, 3]
    assert incremental.refresh_rounds(raw, path, first).collect() == whole
    assert len(WeeklyMart(spark, path).versions()) == len(whole)
    assert incremental.refresh_rounds(raw, path, first).collect() == whole
    assert_same_rows(WeeklyMart(spark, path).read(), rebuilt(raw))
