"""Benchmark decontamination by size-partitioned MinHash containment search.

A short test item inside a long document barely changes their Jaccard
similarity, so documents are not sketched at all.  Items are: those with equally
many shingles form a partition, whose size says how many of an item's smallest
hashes to keep so that every document holding the wanted share of its shingles
holds one of them.  All shingles of every document are looked up among these
hashes; each hit is verified by the exact containment of the item's shingles.
An item with fewer words than a shingle is one shingle of its own length, which
is looked up among the document's runs of that length.

Both the items and what is found stay in tables.  A bitmap of fixed size tells the
tasks that read the documents which shingles may be wanted, so that of all
shingles only these few are shuffled; joins then decide.  Documents are read once
for the hits and once for verifying them, whatever the number of items.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import words
from ledgerline.llm.storage import kept
from ledgerline.operators.skew import join_per_key

#: Bits of a filter of hashes (8 MB), a power of two.
_FILTER_BITS = 1 << 26


class HashFilter:
    """A bitmap of fixed size that lets all hashes of a table's column pass, and few others."""

    def __init__(self, table: DataFrame, column: str):
        slot = F.pmod(column, F.lit(_FILTER_BITS))
        maps = table.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect()
        # Bucket 0 holds slot 0 alone; the others hold 32,768 slots each.
        self.bits = np.zeros((_FILTER_BITS // 32768 + 2, 4096), dtype=np.uint8)
        for row in maps:
            self.bits[row["bucket"]] = np.frombuffer(row["bits"], dtype=np.uint8)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """The distinct hashes that may be in the table."""
        slot = (hashes & np.uint64(_FILTER_BITS - 1)).astype(np.int64)
        bucket, bit = (slot + 32767) >> 15, (slot - 1) & 32767
        bit[slot == 0] = 0
        return np.unique(hashes[(self.bits[bucket, bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)])


def runs_of_words(texts: pa.Array, lengths: list[int]) -> Iterator[np.ndarray]:
    """For each text the hashes of all its runs of so many words."""
    data, at = words.text_bytes(texts)
    starts, ends, first = words.find_words(data, at, words.ALPHANUMERIC)
    hashes = words.hash_words(data, starts, ends)
    runs = [(n, words.shingles(hashes, n)) for n in lengths if n <= len(hashes)]
    for a, b in zip(first.tolist(), first[1:].tolist()):
        yield np.concatenate([np.zeros(0, dtype=np.uint64), *(run[a: b - n + 1] for n, run in runs if n <= b - a)])


def prepare_items(benchmark: DataFrame, size: int, threshold: float) -> DataFrame:
    """The items that have words: a number for each row, ``item_id``, ``words`` of a shingle, ``shingles``,
    how many of them a document must ``need``, and the smallest hashes that are ``wanted``."""
    kind = benchmark.schema["item_id"].dataType.simpleString()

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.blocks(batch, "text"):
                sets = list(words.shingle_sets(part.column("text"), size, words.ALPHANUMERIC))
                _, _, first = words.find_words(*words.text_bytes(part.column("text")), words.ALPHANUMERIC)
                need = [int(np.ceil(threshold * len(s) - 1e-9)) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [part.column("item_id"), pa.array(np.minimum(np.diff(first), size)),
                     pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())), pa.array(need, pa.int64()),
                     pa.array([s[: len(s) - n + 1].view(np.int64) for s, n in zip(sets, need)], pa.list_(pa.int64()))],
                    ["item_id", "words", "shingles", "need", "wanted"])

    items = benchmark.select("item_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        prepare, f"item_id {kind}, words bigint, shingles array<bigint>, need bigint, wanted array<bigint>")
    return kept(items.where("words > 0").select(F.monotonically_increasing_id().alias("item"), "*"), "benchmark-items")


def text_key(text: str | Column) -> Column:
    """A digest that stands for a whole text, so that copies are searched once."""
    return F.unhex(F.md5(F.col(text).cast("binary") if isinstance(text, str) else text.cast("binary")))


def _likely_shingles(docs: DataFrame, lengths: list[int], likely: HashFilter) -> DataFrame:
    """``doc_id``, ``key`` and the ``hashes`` that pass the filter, for every document with any."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.blocks(batch, "text"):
                found = [likely.passing(hashes).view(np.int64) for hashes in runs_of_words(part.column("text"), lengths)]
                rows = pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("key"), pa.array(found, pa.list_(pa.int64()))],
                                                  ["doc_id", "key", "hashes"])
                yield rows.filter(pa.array([len(hashes) > 0 for hashes in found], pa.bool_()))

    return docs.select("doc_id", text_key("text").alias("key"), F.col("text").cast("binary").alias("text")).mapInArrow(
        read, f"doc_id {kind}, key binary, hashes array<bigint>")


def _found_items(docs: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents with hits (``doc_id``, ``key``), and the items (``item``, ``shared``) that texts (``key``) hold."""
    lengths = [row[0] for row in items.select("words").distinct().collect()]
    wanted = items.select("item", F.explode("wanted").alias("hash"))
    hits = kept(_likely_shingles(docs, lengths, HashFilter(wanted, "hash")), "benchmark-hits")

    # A passage that very many documents share is one hash with very many hits.
    hashes = hits.select("key", F.explode("hashes").alias("hash")).distinct()
    counts = hashes.groupBy("hash").agg(F.count(F.lit(1)).alias("n"))
    holders = wanted.groupBy("hash").agg(F.collect_list("item").alias("items")).join(counts, "hash")
    total = counts.agg(F.sum("n")).first()[0] or 0
    candidates = kept(join_per_key(hashes, holders, ["hash"], "n", total).select(
        "key", F.explode("items").alias("item")).distinct(), "benchmark-candidates")

    asked = candidates.join(items.select("item", "need", "shingles"), "item").select(
        "key", "item", "need", F.explode("shingles").alias("hash"))
    texts = docs.join(candidates.select(F.col("key").alias("_candidate")).distinct(),
                      text_key(docs["text"]) == F.col("_candidate"), "left_semi")
    held = _likely_shingles(texts, lengths, HashFilter(asked, "hash")).select("key", F.explode("hashes").alias("hash")).distinct()
    shared = asked.join(held, ["key", "hash"]).groupBy("key", "item").agg(
        F.count(F.lit(1)).alias("shared"), F.any_value("need").alias("need")).where("shared >= need")
    return hits.select("doc_id", "key"), kept(shared.select("key", "item", "shared"), "benchmark-leaks")


def find_leaks(docs: DataFrame, benchmark: DataFrame, size: int = 5, threshold: float = 0.8) -> DataFrame:
    """Pairs of a document and a test item of which it holds ``threshold`` or more of the shingles.

    Returns ``doc_id``, ``item_id``, ``shared`` (the item's shingles in the
    document), ``n_shingles`` (all of the item) and ``containment``.  A shingle is
    ``size`` consecutive words, case and punctuation ignored; a shorter item is
    one shingle of all its words, found wherever these stand in a document.
    Empty and null texts and items match nothing.  Repeated rows give repeated
    pairs; further columns are left out.
    """
    items = prepare_items(benchmark, size, threshold)
    rows, found = _found_items(docs, items)
    copies = rows.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    per_text = found.join(items.select("item", "item_id", F.size("shingles").cast("bigint").alias("n_shingles")), "item").groupBy(
        "key").agg(F.collect_list(F.struct("item_id", "shared", "n_shingles")).alias("leaks")).join(copies, "key")
    return join_per_key(rows, per_text, ["key"], "n", rows.count()).select("doc_id", F.inline("leaks")).withColumn(
        "containment", F.col("shared") / F.col("n_shingles"))


def remove_leaks(docs: DataFrame, benchmark: DataFrame, size: int = 5, threshold: float = 0.8) -> DataFrame:
    """The documents that hold no test item, with their columns as they were; parameters as in :func:`find_leaks`."""
    _, found = _found_items(docs, prepare_items(benchmark, size, threshold))
    return docs.join(found.select(F.col("key").alias("_leaked")).distinct(), text_key(docs["text"]) == F.col("_leaked"), "left_anti")
