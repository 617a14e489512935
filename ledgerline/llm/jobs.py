"""Jobs over a folder of input tables: each takes a session and the folder, and returns its whole result.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id,
quality), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html),
``embeddings`` (vec_id, embedding) and ``conversations`` (conv_id, turn, role, text).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (compression, decontamination, filter_audit, licenses, near_duplicates, packing, pii, quality,
                            sharding, vector_search, warc)
from ledgerline.llm.storage import kept
from ledgerline.sources.tables import read_table


def read_tokenizer(path: str | None = None) -> str:
    """A tokenizer file's JSON; by default the word tokenizer in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """How likely is each document of good quality, as judged from labelled ones?

    A third of the documents, chosen by a checksum of the id, is held out: their
    labels are not learned from.
    """
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 1
    measured = kept(docs.select("doc_id", held_out.alias("held_out"), quality.statistics("text").alias("statistics")),
                    "text-statistics")
    model = quality.learn_quality(measured.where("not held_out"), read_table(spark, root, "labels"))
    return (measured.select("doc_id", "held_out", model.score("statistics").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all web pages to archives, repeated payloads once, and list what reading them back finds."""
    return warc.archive_round_trip(read_table(spark, root, "pages"))


def scan_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Which documents name or contain a license, and where?"""
    return licenses.scan(read_table(spark, root, "documents"))


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Count the personal data in every document and list its spans."""
    return pii.report(read_table(spark, root, "documents"))


def search_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest inner products for every hundredth vector among all others."""
    vectors = read_table(spark, root, "embeddings", ["vec_id", "embedding"])
    return vector_search.top_scores(vectors, F.col("vec_id") % 100 == 0)


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Cut all documents into training sequences and list the pieces with a checksum of their token ids."""
    packed = packing.pack(read_table(spark, root, "documents"), read_tokenizer())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "place")


def find_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Which documents contain a test item of the benchmark?"""
    return decontamination.find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Deal all documents into eight shards of equally many rows that all match the mixture of sources."""
    assigned = sharding.assign_shards(read_table(spark, root, "documents"), shards=8)
    return assigned.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                           F.lit(None).cast("int").alias("grown_shard"))


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are near copies of each other (85 % of their three-word shingles), and which one stays?"""
    return near_duplicates.find_components(read_table(spark, root, "documents"), shingle_words=3, percent=85)


def judge_compression(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are neither too short, nor repetitive, nor incompressible?"""
    return compression.judge(read_table(spark, root, "documents"))


def audit_filters(spark: SparkSession, root: str) -> DataFrame:
    """What does each of five filters remove, waste and lose per source, in every order of application?"""
    return filter_audit.audit(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
