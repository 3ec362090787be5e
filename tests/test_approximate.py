"""Approximate profiles against their exact versions."""

from tests.conftest import data_dir
from tradelake.operators import aggregates, cleaning, profiling
from tradelake.sources.trades import read_table


def test_group_count_estimate_within_five_percent(spark):
    clean = cleaning.clean_trades(read_table(spark, data_dir("sf0.01"), "trade_rows"))
    exact = aggregates.group_count(clean).first().groups
    estimate = aggregates.group_count_approx(clean).first().groups_estimate
    assert abs(estimate - exact) <= 0.05 * exact


def test_approximate_quartiles_are_close_in_rank(spark):
    raw = read_table(spark, data_dir("sf0.01"), "trade_rows")
    approx = {r.column_name: r for r in profiling.describe(raw, approx=True).collect()}
    exact = {r.column_name: r for r in profiling.describe(raw).collect()}
    nums = profiling.numeric_fields(raw)
    for c in ("user_id", "quantity", "price"):
        a, e = approx[c], exact[c]
        assert (a["count"], a["min"], a["max"]) == (e["count"], e["min"], e["max"])
        values = sorted(r[0] for r in nums.select(c).where(f"{c} IS NOT NULL").collect())
        n = len(values)
        for q, got in ((0.25, a.p25), (0.5, a.p50), (0.75, a.p75)):
            assert got in set(values)
            target = q * (n - 1)
            # Some position holding the returned value lies within 1% of n.
            first = values.index(got)
            last = n - 1 - values[::-1].index(got)
            distance = 0 if first <= target <= last else min(abs(first - target), abs(last - target))
            assert distance <= 0.01 * n


def test_exact_quantiles_match_a_sorted_list(spark):
    import random

    rng = random.Random(7)
    rows = []
    for key, n in (("a", 1), ("b", 2), ("c", 57), ("d", 1000)):
        for _ in range(n):
            rows.append((key, float(rng.choice([rng.randint(-50, 50), rng.random() * 1e6, 0.0]))))
    rows += [("c", None), ("e", None)]
    df = spark.createDataFrame(rows, "k string, v double")
    qs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = profiling.exact_quantiles(df, "k", "v", qs, partitions=5)
    for key in ("a", "b", "c", "d"):
        values = sorted(v for k, v in rows if k == key and v is not None)
        n = len(values)
        for q, g in zip(qs, got[key]):
            pos = q * (n - 1)
            lo = int(pos)
            hi = min(lo + 1, n - 1)
            expected = values[lo] + (values[hi] - values[lo]) * (pos - lo)
            assert abs(g - expected) <= 1e-9 * max(1.0, abs(expected)), (key, q, g, expected)
    assert got.get("e", [None])[0] is None


def test_describe_matches_spark_aggregates(spark):
    from pyspark.sql import functions as F

    raw = read_table(spark, data_dir("sf0.01"), "trade_rows")
    got = {r.column_name: r for r in profiling.describe(raw).collect()}
    nums = profiling.numeric_fields(raw)
    for c in ("user_id", "quantity", "price"):
        e = nums.agg(
            F.count(c).alias("count"), F.avg(c).alias("mean"), F.stddev_samp(c).alias("stddev"),
            F.min(c).alias("min"), F.max(c).alias("max"), F.percentile(F.col(c), [0.25, 0.5, 0.75]).alias("q"),
        ).first()
        g = got[c]
        assert g["count"] == e["count"] and g["min"] == e["min"] and g["max"] == e["max"]
        for a, b in ((g.mean, e.mean), (g.stddev, e.stddev), (g.p25, e.q[0]), (g.p50, e.q[1]), (g.p75, e.q[2])):
            assert abs(a - b) <= 1e-9 * max(1.0, abs(b)), (c, a, b)
