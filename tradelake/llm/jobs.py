"""The operators applied to a folder of tables, one function per job.

Each takes a session and a folder with documents, labels, benchmark and pages
as Parquet, runs over the whole table and returns one row per row of it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm import (
    benchmark_overlap,
    collocations,
    host_quality,
    link_trust,
    packing,
    personal_data,
    repeated_passages,
    secret_scan,
    shingle_join,
    site_quality,
    source_mix,
    toxicity,
)
from tradelake.llm.matches import joined

#: Which parts of which domains to take or leave before any host is judged.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def held_out() -> Column:
    """A third of all documents, by their id, whose labels no model sees."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents held against base rules and their source's failure rate."""
    judged = host_quality.judge_documents(_table(spark, sf_dir, "documents"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, F.col("host").alias("source"), F.col("host_rate").alias("source_rate"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate components over four-word shingles at 85 percent."""
    return shingle_join.near_duplicates(_table(spark, sf_dir, "documents"), shingle_words=4, percent=85)


def source_mixing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    plan = source_mix.mix_plan(_table(spark, sf_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def repeated_passage_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents without passages of 13 words that an earlier one holds."""
    kept = repeated_passages.without_repeats(_table(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def site_aware_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of each document from its form, source and language."""
    docs, labels = _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels")
    scored = site_quality.score_quality(docs, labels, usable=~held_out())
    return scored.select("doc_id", held_out().alias("held_out"), "score", "kept", "evidence", "prior_rate")


def _span_columns(found: str, order: Column) -> list[Column]:
    spans = F.concat(F.col(f"{found}.plain"), F.col(f"{found}.added"))
    by = F.array_sort(F.transform(spans, lambda s: F.struct(*order(s), s.alias("span"))))
    return [F.sha2(joined(F.col(f"{found}.plain")), 256).alias("base_sha256"), joined(F.transform(by, lambda x: x["span"])).alias("spans")]


def _counts(found: str, kinds: tuple[str, ...]) -> list[Column]:
    of = lambda kind: F.size(F.filter(F.col(f"{found}.plain"), lambda s: s["kind"] == kind)).cast("long")
    return [of(kind).alias(f"n_{kind}") for kind in kinds]


def personal_data_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plain and disguised personal data in each document."""
    found = personal_data.scan_personal_data(_table(spark, sf_dir, "documents").select("doc_id", "text"), name="found")
    place = lambda s: (F.array_position(F.lit(list(personal_data.KINDS)), s["kind"]), s["start"])
    return found.select("doc_id", *_counts("found", personal_data.KINDS), *_span_columns("found", place))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict on each page's URL by rules and by trust between hosts."""
    return link_trust.judge_urls(_table(spark, sf_dir, "pages"), URL_RULES)


def secret_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials and keys in each document."""
    found = secret_scan.scan_secrets(_table(spark, sf_dir, "documents").select("doc_id", "text"), name="found")
    place = lambda s: (s["start"], F.array_position(F.lit(list(secret_scan.KINDS)), s["kind"]))
    return found.select("doc_id", *_counts("found", secret_scan.KINDS[:3]), *_span_columns("found", place))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of each document that stand in a benchmark item's phrase."""
    phrases = benchmark_overlap.read_phrases(_table(spark, sf_dir, "benchmark"))
    found = benchmark_overlap.overlap(_table(spark, sf_dir, "documents").select("doc_id", "text"), phrases, name="found")
    return found.select(
        "doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"), (F.col("found.n_hit") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of each document by a model trained on the labels that are
    not held out."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    model = toxicity.train_on(docs, _table(spark, sf_dir, "labels"), usable=~held_out())
    scored = toxicity.with_toxicity(docs, model, score="score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def phrase_mining(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each language's 2000 phrases that hold together best."""
    return collocations.collocations(_table(spark, sf_dir, "documents"))


def sequence_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 4096, with a
    checksum of each piece's ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack(_table(spark, sf_dir, "documents"), tokenizer, length=4096, end_id=2)
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
