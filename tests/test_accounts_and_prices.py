"""Tier periods, medians and holdings with one key spread over many ranges,
against plain replays of made-up trades."""

import datetime as dt
import re
import random
from collections import defaultdict, deque
from statistics import median

from tradelake.operators import positions, prices, realised, tiers

AS_OF = "2025-06-30 00:00:00"
CLEAN = (
    "row_id long, timestamp timestamp_ntz, user_id long, client_type string, symbol string, side string, "
    "quantity double, price double, week_start_date date, cashflow double"
)


def made_up_trades(n=900, seed=1):
    r, rows = random.Random(seed), []
    for i in range(n):
        time = dt.datetime(2024, 1, 2) + dt.timedelta(hours=r.randint(0, 24 * 70))
        week = time.date() - dt.timedelta(days=(time.weekday() - 1) % 7)
        side, quantity, price = r.choice(["buy", "sell", "hold", None]), float(r.randint(0, 9)), r.choice([0.0, -1.0, 10.0, 10.5, 11.0, 12.0, 9.0])
        user = r.choice([1, 1, 1, 1, 2, 3, None])
        rows.append((i, time, user, r.choice(["gold", "gold", "gold", "silver"]), r.choice(["A", "A", "A", "B", "", None]), side,
                     quantity, price, week, price * quantity * (1 if side == "sell" else -1)))
    return rows + rows[:40]


def test_tier_periods_of_an_account_over_many_ranges(spark):
    rows = made_up_trades()
    at = defaultdict(dict)
    for row in sorted(rows):
        if row[2] is not None:
            at[row[2]][row[1]] = row[3]
    expected = []
    for user, times in at.items():
        periods = []
        for time in sorted(times):
            if not periods or periods[-1][0] != times[time]:
                periods.append((times[time], time))
        ends = [p[1] for p in periods[1:]] + [None]
        expected += [(user, tier, start, end) for (tier, start), end in zip(periods, ends)]
    for partitions in (1, 13):
        got = tiers.client_tier_history(spark.createDataFrame(rows, CLEAN), AS_OF, partitions).collect()
        assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def test_medians_of_a_symbol_over_many_ranges(spark):
    rows = [row[:7] + (row[7] + row[0] % 50 / 7 if row[7] > 0 else row[7],) + row[8:] for row in made_up_trades()]
    groups = defaultdict(list)
    for row in rows:
        if row[7] > 0 and row[4]:
            groups[row[4], row[8]].append(row[7])
    clean = spark.createDataFrame(rows, CLEAN)
    for partitions in (1, 17):
        judged = prices.weekly_medians(clean.where("price > 0 and symbol != ''"), partitions).collect()
        assert {(r["symbol"], r["week_start_date"]): r["typical_price"] for r in judged} == {k: median(v) for k, v in groups.items()}
    far = sorted(row[0] for row in rows if row[7] > 0 and row[4] and abs(row[7] - median(groups[row[4], row[8]])) > 0.1 * median(groups[row[4], row[8]]))
    assert sorted(r["row_id"] for r in prices.price_outliers(clean).collect()) == far


def test_marked_profit_equals_a_replay(spark):
    rows = sorted((row for row in made_up_trades(120) if row[2] is not None and row[4]), key=lambda row: (row[1], row[0]))
    last, expected = max(row[8] for row in rows), {}
    week = min(row[8] for row in rows)
    while week <= last:
        cash, held, price = defaultdict(float), defaultdict(float), {}
        for row in rows:
            if row[8] <= week:
                cash[row[2]] += row[9]
                held[row[2], row[4]] += -row[6] if row[5] == "sell" else row[6]
                price[row[4]] = row[7] if row[7] > 0 else price.get(row[4], 0.0)
        for user in cash:
            value = sum(n * price[symbol] for (owner, symbol), n in held.items() if owner == user)
            expected[user, week] = (cash[user], value, round(cash[user] + value, 6))
        week += dt.timedelta(days=7)
    got = positions.weekly_marked_pnl(spark.createDataFrame(rows, CLEAN), AS_OF).collect()
    assert {(r[0], r[1]): tuple(r)[2:] for r in got} == expected and len(got) == len(expected)


def test_realised_profit_equals_a_replay(spark):
    made_up = [row[:6] + (row[6] / 4, row[7]) + row[8:] for row in made_up_trades(1200, seed=3)]
    rows = sorted((row for row in made_up if row[2] is not None and row[4] and row[6] > 0 and row[7] > 0), key=lambda row: (row[1], row[0]))
    opened, expected = defaultdict(deque), {}
    for _, _, user, _, symbol, side, quantity, price, week, _ in rows:
        units, profit, sign = opened[user, symbol], 0.0, -1 if side == "sell" else 1
        while quantity and units and units[0][0] * sign < 0:
            closed = min(quantity, abs(units[0][0]))
            profit += closed * sign * (units[0][1] - price)
            quantity -= closed
            units[0][0] += sign * closed
            if not units[0][0]:
                units.popleft()
        if quantity:
            units.append([sign * quantity, price])
        before = expected.get((user, symbol, week), (0.0,))[0]
        expected[user, symbol, week] = (before + profit, sum(n for n, _ in units), sum(n * p for n, p in units))
    assert any(row[1] < 0 for row in expected.values()) and any(row[1] > 0 for row in expected.values())
    for partitions in (1, 13):
        got = realised.realised_pnl(spark.createDataFrame(made_up, CLEAN), AS_OF, partitions).collect()
        assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == expected and len(got) == len(expected)


def test_no_trades(spark):
    assert realised.realised_pnl(spark.createDataFrame([], CLEAN), AS_OF).count() == 0
    none = spark.createDataFrame([], CLEAN)
    assert tiers.client_tier_history(none, AS_OF).count() == 0
    assert prices.price_outliers(none).count() == 0
    assert positions.weekly_marked_pnl(none, AS_OF).count() == 0


def test_holdings_are_not_shuffled_week_by_week(spark, monkeypatch):
    clean = spark.createDataFrame(made_up_trades(120), CLEAN)
    sent = positions.weekly_marked_pnl(clean, AS_OF)
    plan = sent._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin [symbol#" in plan and not re.search(r"Join \[symbol#\w+, week_start_date#", plan)
    monkeypatch.setattr(positions, "MAX_SENT_PRICES", 0)
    shuffled = positions.weekly_marked_pnl(clean, AS_OF)
    assert sorted(map(tuple, shuffled.collect())) == sorted(map(tuple, sent.collect()))
