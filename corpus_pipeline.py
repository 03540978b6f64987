"""Turns raw documents into token ids for training.

Each stage takes the documents that the one before it kept, which are written
to the shared checkpoint folder in between. All but the last return the columns
of the documents table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficpulse.llm import bpe, decontaminate, line_dedup, quality_crf, simhash
from trafficpulse.llm.common import stored


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the line-wise quality model takes for good ones."""
    field = quality_crf.learn_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = quality_crf.score_quality(docs.select(F.struct(*docs.columns).alias("row"), "text"), field, keep=("row",))
    return scored.where(F.col("score") >= quality_crf.GOOD).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that stand earlier in the corpus; those of which nothing is left go."""
    cleaned = line_dedup.drop_repeated_lines(docs)
    left = (F.col("lines_dropped") == 0) | (F.trim("text") != "")
    return cleaned.where(left).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no copy of a test item."""
    return decontaminate.drop_leaked(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    source = bpe.tokenizer_json()
    return bpe.decode_ids(bpe.encode_texts(docs, source), source)


STAGES = [
    ("quality_classifier", drop_poor_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, applied to the documents table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
