"""Sharding by proportional stratified interleaving.

The rows of each source are shuffled by a seeded hash and ranked; a row's rank
divided by its source's size says how far through the source it stands.
Sorted by that fraction, every stretch of rows holds the sources in their
overall proportions, so cutting the order into equal stretches gives shards
that all match the mixture.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.storage import free_name, kept
from ledgerline.operators.ranking import rank_rows


def text_size(text: str | Column) -> Column:
    """UTF-8 bytes of a text and one for its end; a null text has only the end."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + 1


def text_checksum(text: str | Column) -> Column:
    """Unsigned CRC-32 of the UTF-8 text; null counts as empty."""
    return F.crc32(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).cast("binary"))


def assign_shards(docs: DataFrame, shards: int = 8, seed: int = 0) -> DataFrame:
    """Give every document a shard and its place there.

    Returns ``doc_id``, ``source``, ``size``, ``text_crc32``, ``shard`` (from 0)
    and ``slot`` (from 0 without gaps).  Shards differ by one row at most.
    Texts are only measured, never shuffled.  A null source is a source of its
    own; repeated rows and null ids each get a place; further columns are
    left out.
    """
    rows = kept(docs.select(
        "doc_id", "source", text_size("text").alias("size"), text_checksum("text").alias("text_crc32"),
        F.xxhash64("doc_id", F.lit(seed)).alias("_draw")), "shard-rows")
    shuffled = rank_rows(rows, [F.col("source"), F.col("_draw"), F.col("doc_id"), F.col("text_crc32")], "_rank")
    sources = shuffled.groupBy(F.col("source").alias("_source")).agg(
        F.min("_rank").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    fraction = (F.col("_rank") - F.col("_first") + 0.5) / F.col("_rows")
    spread = (shuffled.join(sources, F.col("source").eqNullSafe(F.col("_source")))
              .select("doc_id", "source", "size", "text_crc32", "_draw", "_rank", fraction.alias("_fraction")))
    placed = rank_rows(spread, [F.col("_fraction"), F.col("_draw"), F.col("_rank")], "_place")
    total = max(1, rows.count())
    place = F.col("_place") - 1
    # A shard's first place is the smallest p with p * shards >= shard * total.
    return (placed.withColumn("shard", F.expr(f"(_place - 1) * {shards}L div {total}L").cast("int"))
            .withColumn("slot", place - F.expr(f"(shard * {total}L + {shards - 1}) div {shards}"))
            .select("doc_id", "source", "size", "text_crc32", "shard", "slot"))


def write_shards(docs: DataFrame, assigned: DataFrame, folder: str) -> None:
    """Write the documents with their slots as Parquet, a folder per shard.

    Rows are matched by id, size and checksum; repeated ones are numbered, so
    each copy takes one of its places.
    """
    size, checksum, copy = (free_name(docs, name) for name in ("_size", "_checksum", "_copy"))
    left = docs.withColumns({size: text_size("text"), checksum: text_checksum("text")}).withColumn(
        copy, F.row_number().over(Window.partitionBy("doc_id", size, checksum).orderBy("source")))
    same = ["doc_id", "size", "text_crc32"]
    right = assigned.select(F.row_number().over(Window.partitionBy(*same).orderBy("source")).alias("number"),
                            *[F.col(c).alias(f"own_{c}") for c in same], "shard", "slot").alias("places")
    match = [left[a].eqNullSafe(F.col(f"places.{b}")) for a, b in (
        ("doc_id", "own_doc_id"), (size, "own_size"), (checksum, "own_text_crc32"), (copy, "number"))]
    (left.join(right, match).select(*[left[c] for c in docs.columns], "places.shard", "places.slot")
     .write.partitionBy("shard").parquet(folder))
