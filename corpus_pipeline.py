"""Turns raw documents into a training corpus.

Each stage takes the session, the documents its predecessor left and the
folder of the other tables, and returns documents again. Results are written
between stages, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm import benchmark_overlap, secret_scan, shingle_join, source_mix, toxicity
from tradelake.llm.jobs import held_out
from tradelake.llm.storage import stored, unused


_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"


def _in_small_batches(stage):
    """``stage`` with at most 1,000 texts handed to Python at a time.

    An executor holds a batch several times over, in the JVM and in each Python
    worker, and keeps buffers of the largest one. Spark reads the setting when
    the result runs, so the session keeps it; a smaller one stays as it is.
    """

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, sf_dir: str, *args, **options) -> DataFrame:
        if not 0 < int(spark.conf.get(_BATCH)) <= 1000:
            spark.conf.set(_BATCH, 1000)
        return stage(spark, docs, sf_dir, *args, **options)

    return run


def _measured(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """``changed`` with n_chars, where there is one, set to the new text's length."""
    if "n_chars" not in docs.columns:
        return changed
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


@_in_small_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str, reject: float = 0.7) -> DataFrame:
    """Documents whose toxicity is below ``reject``."""
    model = toxicity.train_on(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), usable=~held_out())
    score = unused(docs, "_toxicity")
    return toxicity.with_toxicity(docs, model, score=score).where(F.col(score) < reject).drop(score)


@_in_small_batches
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate component, the one with the
    smallest doc_id."""
    return shingle_join.one_of_each(docs)


@_in_small_batches
def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that stand in the benchmark."""
    phrases = benchmark_overlap.read_phrases(spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _measured(docs, benchmark_overlap.without_overlap(docs, phrases))


@_in_small_batches
def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials and keys masked."""
    return _measured(docs, secret_scan.redact_secrets(docs))


@_in_small_batches
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The final mix: documents repeated or left out so that each source
    comes near its target share."""
    return source_mix.mix_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", cut_benchmark_passages),
    ("secrets", redact_secrets),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training corpus from the documents table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
