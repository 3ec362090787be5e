"""Laws the jobs must keep whatever the data: padding and case of text
fields do not change results, row order does not matter, counts add up."""

import math

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tradelake.functions.text import is_missing
from tradelake.operators import aggregates, cleaning, monitoring, profiling
from tradelake.sources.trades import read_table


def rows(df):
    def key(r):
        return tuple((x is None, round(x, 4) if isinstance(x, float) else str(x)) for x in r)

    return sorted((tuple(r) for r in df.collect()), key=key)


def assert_same(a, b):
    ra, rb = rows(a), rows(b)
    assert len(ra) == len(rb)
    for x, y in zip(ra, rb):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-6), (x, y)
            else:
                assert u == v, (x, y)


@pytest.fixture(scope="module")
def raw(spark):
    return read_table(spark, data_dir("odd"), "trade_rows")


def perturbed(raw):
    """Pad and re-case tier, side and symbol; missing markers stay as they
    are, since padding a marker would make it ordinary text."""
    def pad(c, case):
        text = F.concat(F.lit(" \t"), case(F.col(c)), F.lit("　 "))
        return F.when(is_missing(F.col(c)), F.col(c)).otherwise(text)

    return raw.withColumns({
        "client_type": pad("client_type", F.upper),
        "side": pad("side", F.upper),
        "symbol": pad("symbol", lambda c: c),
    })


def test_padding_and_case_do_not_change_weekly_trades(raw):
    base = aggregates.weekly_trades(cleaning.clean_trades(raw))
    assert_same(aggregates.weekly_trades(cleaning.clean_trades(perturbed(raw))), base)


def test_padding_and_case_do_not_change_dedup_or_tier_filter(raw):
    assert_same(cleaning.deduplicate(cleaning.clean_trades(perturbed(raw))),
                cleaning.deduplicate(cleaning.clean_trades(raw)))
    assert cleaning.allowed_tiers(perturbed(raw)).count() == cleaning.allowed_tiers(raw).count()
    assert_same(profiling.value_counts(perturbed(raw)), profiling.value_counts(raw))


def test_normalising_twice_changes_nothing(raw):
    from tradelake.functions.text import lower_trim, upper_trim

    once = raw.select(lower_trim("client_type").alias("t"), lower_trim("side").alias("s"), upper_trim("symbol").alias("y"))
    twice = once.select(lower_trim("t").alias("t"), lower_trim("s").alias("s"), upper_trim("y").alias("y"))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_row_order_does_not_matter(raw):
    shuffled = raw.repartition(5, F.xxhash64("row_id", "memo")).sortWithinPartitions(F.desc("row_id"))
    assert_same(aggregates.weekly_trades(cleaning.clean_trades(shuffled)),
                aggregates.weekly_trades(cleaning.clean_trades(raw)))


def test_counts_add_up(raw):
    clean = cleaning.clean_trades(raw)
    n_clean = clean.count()
    assert aggregates.weekly_trades(clean).agg(F.sum("trade_count")).first()[0] == n_clean
    assert cleaning.deduplicate(clean).agg(F.sum("copies")).first()[0] == n_clean
    assert cleaning.rejected_rows(raw).count() + n_clean == raw.count()
    funnel = {r.step: r for r in monitoring.drop_funnel(raw).collect()}
    assert sum(r.rows for r in funnel.values()) == raw.count()
    assert math.isclose(sum(r.percent for r in funnel.values()), 100.0)
    monday = aggregates.weekly_trades(cleaning.clean_trades(raw, week_anchor="MON"))
    assert monday.agg(F.sum("trade_count")).first()[0] == n_clean
    summary = monitoring.file_quality_summary(raw, "2025-06-30 00:00:00").collect()
    assert all(r.clean_rows + r.rejected_rows == r.rows for r in summary)
