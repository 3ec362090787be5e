"""The corpus pipeline end to end on the smallest tables."""

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_dir


def test_stages_keep_the_columns_of_documents(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:4]:
        after = stage(spark, docs, folder)
        assert after.dtypes == docs.dtypes, name
        docs = spark.createDataFrame(after.toArrow())
        assert 0.6 * before < docs.count() <= before
    assert docs.where(F.col("n_chars") != F.length("text")).count() == 0


def test_stages_hand_few_texts_to_python_at_a_time(spark):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    docs = spark.range(0, 2500, 1, 1).select(F.col("id").alias("doc_id"), F.lit("a few words").alias("text"))
    rows_at_once = F.arrow_udf(lambda ids: pa.array([len(ids)] * len(ids), pa.int64()), "long")
    try:
        for given, most in ((10000, 1000), (300, 300)):
            spark.conf.set(setting, given)
            kept = corpus_pipeline.redact_secrets(spark, docs, "")
            assert kept.select(rows_at_once("doc_id").alias("n")).agg(F.max("n"), F.count("n")).first()[:] == (most, 2500)
    finally:
        spark.conf.unset(setting)
