"""Operators and pipeline stages on empty tables, nulls, repeated rows and
column names that they might use themselves."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_dir
from tradelake.llm import jobs, shingle_join, toxicity

CLASHING = ("_size", "_copy", "_source", "_rate", "_toxicity", "_spans", "_items", "_key", "score", "part", "n_words", "whole", "component_id")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in CLASHING)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Tables for the stages: the given labels and benchmark, and documents with odd rows."""
    path, given = str(tmp_path_factory.mktemp("odd")), data_dir("sf0.001")
    docs = spark.read.parquet(f"{given}/documents.parquet").limit(60)
    odd = [(None, "text without an id"), (9001, None), (9002, ""), (9003, "same " * 30), (9003, "same " * 30), (9004, "same " * 30), (None, None)]
    extra = spark.createDataFrame(odd, "doc_id long, text string").selectExpr("doc_id", "text", "null lang", "null source", "cast(length(text) as bigint) n_chars")
    rows = docs.select("doc_id", "text", "lang", "source", F.col("n_chars").cast("long")).union(extra)
    rows.withColumns({c: F.lit(c) for c in CLASHING}).write.parquet(f"{path}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{given}/{name}.parquet").write.parquet(f"{path}/{name}.parquet")
    return path


def test_stages_keep_columns_and_their_values(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        after = spark.createDataFrame(stage(spark, docs, folder).toArrow())
        assert after.columns == docs.columns, name
        assert after.where(" or ".join(f"{c} is null or {c} != '{c}'" for c in CLASHING)).count() == 0, name
        assert after.count() > 30, name
        if name == "near_duplicates":
            assert after.where("doc_id in (9003, 9004)").count() == 1 and after.where("doc_id is null").count() == 2
        docs = after
    assert corpus_pipeline.run(spark, folder).columns == docs.columns


def test_stages_and_queries_on_empty_tables(spark, folder, tmp_path):
    empty = str(tmp_path)
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{empty}/{name}.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0
    for job in (jobs.quality_rules, jobs.near_duplicates, jobs.source_mixing, jobs.repeated_passage_removal, jobs.site_aware_quality, jobs.personal_data_scan,
                jobs.secret_search, jobs.benchmark_contamination, jobs.toxicity_scores, jobs.phrase_mining, jobs.sequence_packing):
        assert job(spark, empty).count() == 0, job.__name__


def test_a_few_long_texts_do_not_fill_the_sample(spark):
    docs = spark.createDataFrame([(i, "bad " * 2000 if i == 3 else ("bad slur" if i % 2 else "good word")) for i in range(40)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, toxic int")
    model = toxicity.train_on(docs, labels, F.lit(True), max_bytes=2000)
    scores = {r["text"]: r["s"] for r in toxicity.with_toxicity(docs, model, score="s").collect()}
    assert scores["bad slur"] > 0.5 > scores["good word"]


def test_shared_boilerplate_is_not_compared_pair_by_pair(spark, monkeypatch):
    r, compared = random.Random(2), []
    notice = [f"notice{i}" for i in range(60)]
    texts = [" ".join([*notice, *(f"w{r.randint(0, 10**9)}" for _ in range(20))]) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts + texts[:5])), "doc_id long, text string").repartition(40)
    verified = shingle_join.verified

    def counted(pairs, *args):
        compared.append(pairs.count())
        return verified(pairs, *args)

    monkeypatch.setattr(shingle_join, "verified", counted)
    found = {r["doc_id"]: r["component_id"] for r in shingle_join.near_duplicates(docs).collect()}
    assert found == {i: i % 400 for i in range(405)}
    assert sum(compared) < 400  # of 80,000 pairs
