"""Quality rules with verdicts per host.

Each document is measured and held against base rules. Failures are then
summed per host, and a host's failure rate is shrunk towards the rate of all
hosts with a beta prior whose strength comes from how much the hosts differ:
a host with three documents is judged mostly by the prior, one with thousands
by its own record. Documents of hosts that fail too often go with their host.

Everything is built-in column functions: arrays per text, one aggregate per
host, one join back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.llm.storage import stored

_SPACE = " \t\n\x0b\f\r"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _windows_of_five(hashes: Column) -> Column:
    """One hash for each five consecutive elements of a bound array."""
    each = F.transform(hashes, lambda x, i: F.xxhash64(x, *(F.get(hashes, i + k) for k in range(1, 5))))
    return F.slice(each, F.lit(1), F.greatest(F.size(hashes) - 4, F.lit(0)))


def _covered(windows: Column) -> Column:
    """How many words the windows cover that occur twice or more."""

    def positions(ordered: Column) -> Column:
        # Equal windows are neighbours once sorted; keep those with an equal one on either side.
        near = F.zip_with(ordered, F.slice(ordered, F.lit(2), F.size(ordered)), lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False)))
        return bind(near, lambda same: F.filter(
            F.transform(ordered, lambda x, i: F.when(F.get(same, i) | F.coalesce(F.get(same, i - 1), F.lit(False)), x["i"])),
            lambda i: i.isNotNull(),
        ))

    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    found = F.sort_array(bind(ordered, positions))
    gaps = bind(found, lambda p: F.zip_with(p, F.slice(p, F.lit(2), F.size(p)), lambda a, b: F.least(F.coalesce(b - a, F.lit(5)), F.lit(5))))
    return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)


def text_measures(text: Column) -> Column:
    """A struct of measures of a whole text, all 0 for null: n_words,
    word_chars (characters in words), n_symbols, n_dup_lines (lines with a
    word that repeat an earlier one) and n_repeat_words (words in five-word
    windows found twice or more)."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(_SPACE))
    words = F.when(trimmed != "", F.split(trimmed, f"[{_SPACE}]+")).otherwise(F.array().cast("array<string>"))
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: F.btrim(x, F.lit(_SPACE)) != "")
    repeated = lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), _covered(w)).otherwise(F.lit(0))
    return bind(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.coalesce(F.regexp_count(text, F.lit("[#*$%&|<>]")), F.lit(0)).cast("long").alias("n_symbols"),
        bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        bind(bind(F.transform(w, lambda x: F.xxhash64(x)), _windows_of_five), repeated).cast("long").alias("n_repeat_words"),
    ))


def prior(counts: DataFrame, hits: str) -> tuple[float, float]:
    """Mean and strength of the beta prior that fits the groups' rates.

    counts: one row per group with its size n and the column ``hits``. Mean
    and spread are matched by moments. Where all groups are alike the prior
    outweighs any record; one group alone keeps its own rate.
    """
    n, hit = F.col("n").cast("double"), F.col(hits).cast("double")
    groups, total, hit_total, squares, spread = counts.agg(
        F.count("n"), F.sum(n), F.sum(hit), F.sum(n * n), F.sum(hit * hit / n)
    ).first()
    if not total:
        return 0.5, 1.0
    mean = hit_total / total
    if groups < 2 or not 0 < mean < 1:
        return mean, 0.0
    excess = (spread - total * mean * mean) / (mean * (1 - mean)) - (groups - 1)
    share = excess / max(total - squares / total - (groups - 1), 1.0)
    return mean, 1 / min(max(share, 1e-6), 1 - 1e-6) - 1


def judge_documents(
    docs: DataFrame, host: str = "source", min_words: int = 10, max_repeat_percent: int = 20, max_host_rate: float = 0.5,
) -> DataFrame:
    """Per document: doc_id, host, the measures, base_failed, host_rate and kept.

    A document fails the base rules with fewer than ``min_words`` words or
    more than ``max_repeat_percent`` of them in repeated windows. It is kept
    if it passes and its host's shrunk failure rate is at most
    ``max_host_rate``. Documents without a host are judged alone; null and
    empty texts fail; repeated rows count and are judged each.
    """
    measured = docs.select("doc_id", F.col(host).alias("host"), text_measures(F.col("text")).alias("m")).select("doc_id", "host", "m.*")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    measured = stored(measured.withColumn("base_failed", failed), "document-measures")
    hosts = measured.where(F.col("host").isNotNull()).groupBy("host").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("base_failed").cast("long")).alias("failed")
    )
    hosts = stored(hosts, "host-failures")
    mean, strength = prior(hosts, "failed")
    rates = hosts.select("host", ((F.col("failed") + strength * mean) / (F.col("n") + strength)).alias("host_rate"))
    sound = F.coalesce(F.col("host_rate") <= max_host_rate, F.lit(True))
    return measured.join(rates, "host", "left").select(
        "doc_id", *measured.columns[1:], "host_rate", (~F.col("base_failed") & sound).alias("kept")
    )
