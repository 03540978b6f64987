"""The text-corpus operators applied to a folder of tables.

Each function takes (spark, tables_dir) and covers every row of its table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficpulse.llm import (
    bpe,
    decontaminate,
    language_model,
    line_dedup,
    periodic_runs,
    quality_crf,
    quality_rules,
    secret_scan,
    sharding,
    simhash,
    token_store,
    warc,
)
from trafficpulse.llm.common import stored
from trafficpulse.session import scratch_folder

#: Closes each document in the token store.
END_ID = 2


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen shards whose row counts differ by one at most, for even training input."""
    placed = sharding.assign_shards(_table(spark, tables_dir, "documents"), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents fall outside what is usual for their language and source."""
    return quality_rules.judge_documents(_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document: counts, a digest of the rules' spans, and all spans."""
    docs = _table(spark, tables_dir, "documents")
    found = secret_scan.find_secrets(docs, secret_scan.learn_from(docs))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(number, secret_scan.RULES),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "model")), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def document_token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens in each document, and digests of the ids and of the text they decode to."""
    source = bpe.tokenizer_json()
    return _digests(bpe.decode_ids(bpe.encode_texts(_table(spark, tables_dir, "documents"), source), source))


def _digests(decoded: DataFrame) -> DataFrame:
    return decoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def document_token_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's ids stand in the stored corpus, with their checksum as read back."""
    folder = scratch_folder(spark, "token-shards")
    token_store.write_token_shards(_table(spark, tables_dir, "documents"), bpe.tokenizer_json(), END_ID, folder)
    read = token_store.read_documents(token_store.read_token_shards(spark, folder))
    return read.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is a good one, by a model that never saw the held-out fifth."""
    docs = _table(spark, tables_dir, "documents")
    field = quality_crf.learn_quality(docs, _table(spark, tables_dir, "labels"))
    return quality_crf.score_quality(docs, field).select(
        "doc_id", quality_crf.held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= quality_crf.GOOD).cast("int").alias("predicted")
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies of test items in the documents, edited ones included."""
    return decontaminate.find_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that an earlier one already holds."""
    return line_dedup.drop_repeated_lines(_table(spark, tables_dir, "documents"))


def page_archive_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the archives hold for each page, as read back from the packages."""
    folder = scratch_folder(spark, "web-archives")
    packages = stored(warc.write_packages(_table(spark, tables_dir, "pages"), folder), "web-packages")
    return warc.read_packages(spark, packages).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"))


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """Number of periodic runs in each text, the one with most periods, and
    digests of all runs and of the text without their repetitions."""

    def more_periods(a, b):
        left, right = a["length"] * b["period"], b["length"] * a["period"]
        return F.when(left != right, F.when(left > right, -1).otherwise(1)).when(a["start"] != b["start"], F.when(a["start"] < b["start"], -1).otherwise(1)).otherwise(
            F.when(a["period"] < b["period"], -1).when(a["period"] > b["period"], 1).otherwise(0)
        )

    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    found = periodic_runs.find_runs(docs).withColumn("top", F.get(F.array_sort("runs", more_periods), F.lit(0)))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is, by a model that never saw the held-out seventh."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = language_model.score_texts(_table(spark, tables_dir, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
