"""Quality classifier with hierarchical empirical Bayes.

What a document's own form says is combined with what is known about its
site and the section of the site it stands in. Labelled documents are counted
per site and section; a section's share of good documents is shrunk towards
its site's, and a site's towards the share overall, each by a prior fitted to
how much the groups differ. Sparse sites thus follow the rest, large ones
their own record.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.llm.host_quality import prior
from tradelake.llm.storage import stored
from tradelake.llm.words import Words, by_blocks

TRAITS = ("length", "symbols", "capitals", "repeats", "word_length")
_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>!{}[]=~^_", np.uint8))
_CAPITALS = (np.arange(256) >= 65) & (np.arange(256) <= 90)


def _form(texts: pa.Array) -> pa.Array:
    """Five traits of each text as steps from 0 to 9: the size on a log
    scale and shares of symbols, capitals and repeated words, word length."""
    words = Words(texts)
    n, size = np.maximum(words.counts(), 1), np.maximum(np.diff(words.at) - 1, 1)

    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[words.at])

    order = np.lexsort((words.hashes(), words.text_of()))
    hashes, text = words.hashes()[order], words.text_of()[order]
    again = np.flatnonzero((hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1]))
    repeats = np.bincount(text[again], minlength=len(texts)) / n
    letters = np.add.reduceat(np.append(words.ends - words.starts, 0), np.minimum(words.firsts[:-1], len(words))) * (words.counts() > 0)
    steps = [
        np.log2(n), np.sqrt(per_text(_SYMBOLS[words.data]) / size) * 20, np.sqrt(per_text(_CAPITALS[words.data]) / size) * 12,
        repeats * 10, letters / n,
    ]
    columns = np.stack([np.clip(s, 0, 9).astype(np.int32) for s in steps], 1)
    return pa.FixedSizeListArray.from_arrays(pa.array(columns.ravel()), len(TRAITS)).cast(pa.list_(pa.int32()))


def form_evidence(labelled: DataFrame) -> list[list[float]]:
    """Log-odds that each step of each trait adds for a good document.

    labelled: form, good. Counts cover all labelled rows; what comes back is
    one number per trait and step.
    """
    steps = labelled.select("good", F.posexplode("form").alias("trait", "step")).groupBy("trait", "step").agg(
        F.sum("good").alias("good"), F.count("good").alias("n")
    ).collect()
    out = [[0.0] * 10 for _ in TRAITS]
    for trait in range(len(TRAITS)):
        own = [r for r in steps if r["trait"] == trait]
        good, bad = sum(r["good"] for r in own) + 10, sum(r["n"] - r["good"] for r in own) + 10
        for r in own:
            out[trait][r["step"]] = math.log((r["good"] + 1) / good) - math.log((r["n"] - r["good"] + 1) / bad)
    return out


def group_rates(labelled: DataFrame) -> tuple[DataFrame, DataFrame, float]:
    """Shrunk shares of good documents: per site (site, site_rate), per
    section (site, section, section_rate), and overall."""
    counted = (F.count(F.lit(1)).alias("n"), F.sum("good").alias("hits"))
    sections = stored(labelled.where("site is not null").groupBy("site", "section").agg(*counted), "section-labels")
    sites = stored(sections.groupBy("site").agg(F.sum("n").alias("n"), F.sum("hits").alias("hits")), "site-labels")
    mean, strength = prior(sites, "hits")
    rate = (F.col("hits") + strength * mean) / (F.col("n") + strength)
    site_rates = sites.select("site", rate.alias("site_rate"))
    _, strength = prior(sections, "hits")
    rate = (F.col("hits") + strength * F.col("site_rate")) / (F.col("n") + strength)
    return site_rates, sections.join(site_rates, "site").select("site", "section", rate.alias("section_rate")), mean


def _log_odds(rate: Column) -> Column:
    safe = F.least(F.greatest(rate, F.lit(1e-4)), F.lit(1 - 1e-4))
    return F.log(safe / (1 - safe))


def score_quality(docs: DataFrame, labels: DataFrame, usable: Column, site: str = "source", section: str = "lang", least: float = 0.5) -> DataFrame:
    """Per document: doc_id, site, section, evidence (log-odds from its own
    form), prior_rate (its section's, else its site's, else the overall share
    of good documents), score (0 to 1) and kept (score at least ``least``).

    labels: doc_id, quality (1 good, 0 bad; others are ignored); usable:
    condition on ``doc_id`` that a label must meet. Sites without labels and
    documents without a site take the overall share. Null and empty texts are
    scored by their form like any other; repeated rows alike.
    """
    form = F.arrow_udf(by_blocks(_form), "array<int>")(F.col("text"))
    rows = stored(docs.select("doc_id", F.col(site).alias("site"), F.col(section).alias("section"), form.alias("form")), "document-forms")
    known = labels.where(usable & F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("long").alias("good"))
    labelled = stored(rows.join(known, "doc_id"), "labelled-forms")
    table = F.array(*(F.array(*map(F.lit, steps)) for steps in form_evidence(labelled)))
    evidence = F.aggregate(
        F.transform("form", lambda step, trait: F.get(F.get(table, trait), step)), F.lit(0.0), lambda total, x: total + x
    )
    site_rates, section_rates, mean = group_rates(labelled)
    section_rates = section_rates.withColumnsRenamed({"site": "_site", "section": "_section"})
    own = (F.col("site") == F.col("_site")) & F.col("section").eqNullSafe(F.col("_section"))
    placed = rows.join(site_rates, "site", "left").join(section_rates, own, "left").select(
        "doc_id", "site", "section", evidence.alias("evidence"), F.coalesce("section_rate", "site_rate", F.lit(mean)).alias("prior_rate")
    )
    score = 1 / (1 + F.exp(-(F.col("evidence") + _log_odds(F.col("prior_rate")))))
    return placed.withColumn("score", score).withColumn("kept", F.col("score") >= least)
