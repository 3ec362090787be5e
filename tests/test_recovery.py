"""The mart's quarantine: what a replay recovers, and what later changes keep."""

import datetime as dt

from tradelake.plans.incremental import WeeklyMart

SCHEMA = (
    "row_id long, timestamp string, user_id string, client_type string, symbol string, side string, quantity string, price string, "
    "src_file string, ingested_at timestamp"
)
LANDED = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)


def made_up(spark, rows, file="a", landed=LANDED):
    """Trades invented for these tests: row_id, timestamp, user_id, client_type, quantity."""
    return spark.createDataFrame([(i, t, user, tier, "X", "buy", n, "2", file, landed) for i, t, user, tier, n in rows], SCHEMA)


def recovered(df):
    return sorted((r["row_id"], str(r["timestamp"]), r["client_type"], *r["repaired_fields"]) for r in df.collect())


def test_replay_moves_what_it_can_repair(spark, tmp_path):
    rows = [
        (1, "2024-05-01 10:00:00", "7", "gold", "1"),
        (2, "2024-05-10 10:00:00", "7", "silver", "1"),
        (3, " 05/10/2024 09:59 ", "7", None, "1"),  # both repairs, still gold then
        (3, " 05/10/2024 09:59 ", "7", None, "1"),
        (4, "2024-05-10 10:00:00", "7", " ", "1"),  # silver from this moment on
        (5, "04/30/2024 10:00", "7", "NA", "1"),  # before the account's first trade
        (6, "02/30/2024 10:00", "7", "gold", "1"),  # no such day
        (7, "5/1/2024 10:00", "7", "gold", "1"),
        (8, "2024-05-11 10:00:00", "7", "vip", "1"),
        (9, "05/11/2024 10:00", "8", "bronze", "many"),
        (10, "05/11/2024 10:00", "8", "Bronze", "1"),
        (11, "2024-05-12 10:00:00", "8", None, "1"),  # only a repaired row tells its tier
        (12, None, "7", "gold", "1"),
    ]
    mart = WeeklyMart(spark, str(tmp_path / "mart"), quarantine=True)
    mart.build(made_up(spark, rows))
    assert recovered(mart.replay()) == [
        (3, "2024-05-10 09:59:00", "gold", "timestamp", "client_type"),
        (3, "2024-05-10 09:59:00", "gold", "timestamp", "client_type"),
        (4, "2024-05-10 10:00:00", "silver", "client_type"),
        (10, "2024-05-11 10:00:00", "bronze", "timestamp"),
    ]
    left = mart.quarantined().collect()
    assert sorted(r["row_id"] for r in left) == [5, 6, 7, 8, 9, 11, 12]
    assert {r["row_id"]: r["timestamp"] for r in left}[9] == "05/11/2024 10:00"
    assert sum(r["trade_count"] for r in mart.read().collect()) == 6

    versions = mart.versions()
    assert mart.replay().count() == 0 and mart.versions() == versions

    # Later rows join the quarantine; a file delivered again replaces its own.
    later = made_up(spark, [(20, "05/20/2024 10:00", "7", "gold", "1"), (21, "never", "7", "gold", "1")], "b", LANDED + dt.timedelta(days=1))
    mart.refresh(later)
    assert recovered(mart.replay()) == [(20, "2024-05-20 10:00:00", "gold", "timestamp")]
    mart.reload_files(made_up(spark, [(1, "2024-05-01 10:00:00", "7", "gold", "1"), (30, "never", "7", "gold", "1")]))
    assert sorted(r["row_id"] for r in mart.quarantined().collect()) == [21, 30]
    assert sorted(r["row_id"] for r in mart.clean_layer().collect()) == [1, 20]


def test_replay_without_clean_rows(spark, tmp_path):
    mart = WeeklyMart(spark, str(tmp_path / "mart"), quarantine=True)
    mart.build(made_up(spark, [(1, "05/10/2024 09:59", "7", "gold", "1"), (2, "05/10/2024 09:59", "7", None, "1")]))
    assert recovered(mart.replay()) == [(1, "2024-05-10 09:59:00", "gold", "timestamp")]
    assert mart.quarantined().count() == 1
