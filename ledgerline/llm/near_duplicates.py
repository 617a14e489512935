"""Near-duplicate documents by bottom-k sketches from one hash function.

A document is the set of its word shingles, each hashed once; its sketch is the
k smallest hashes.  Documents with equal sets are one from the start.  Inverted
lists, from a retained hash to the documents whose sketches hold it, show which
documents overlap; the union of two sketches estimates their similarity, and
pairs that may reach the threshold are verified on their full sets.

Lists never grow into rows for all pairs.  A document is entered only under the
rarest hashes of its sketch, as many as it takes for similar documents to meet
several times: shared passages are not rare, and chance meetings are few.
Documents that meet, directly or through others, form a region, and some visit
several; regions are cut into blocks of bounded size, each pair of which one task compares.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import words
from ledgerline.llm.components import connected
from ledgerline.llm.storage import free_name, kept

#: Hashes a sketch retains.
SKETCH = 64
#: Common hashes that are told apart from rare ones, at most.
_MOST_COMMON = 1 << 20
#: Lists with fewer documents count as rare in any case.
_RARE = 50
#: Lists that two similar documents share at least, if their sketches are that long.
_MEETINGS = 16
#: Of these lists, one in so many must have the same first document to count as more than chance.
_LEADERS = 6
#: Shingles of all documents in a block.
_BLOCK_SHINGLES = 1 << 20
#: Bits of the fixed-size table that says which documents have a partner.
_PARTNER_BITS = 1 << 24


def least_overlap(threshold: float, size: int = SKETCH) -> int:
    """Hashes that the sketches of two similar documents share: the mean less five standard deviations."""
    return math.floor(size * threshold - 5 * math.sqrt(size * threshold * (1 - threshold)))


def _entries(size: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Under how many of its rarest hashes a document is entered, and how many lists it then shares with a similar one.

    ``size`` is the length of its sketch.  Similar sets share ``common`` hashes at
    least, so of the rarest ``size - common + n`` they share n.  Sets so small that
    a similar one fits into a sketch too are compared whole.
    """
    whole = np.ceil(threshold * size - 1e-9).astype(np.int64)
    common = np.where(size <= math.floor(SKETCH * threshold), whole, np.minimum(whole, least_overlap(threshold)))
    meetings = np.minimum(common, _MEETINGS)
    return size - common + meetings, meetings


def sketch_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``digest`` of the shingle set and ``sketch`` of every document."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.blocks(batch, "text"):
                sets = list(words.shingle_sets(part.column("text"), shingle_words, words.SPACED))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                     pa.array([s[:SKETCH].view(np.int64) for s in sets], pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "digest", "sketch"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        sketch, "doc_id bigint, n_shingles bigint, digest binary, sketch array<bigint>")


def _common_hashes(sets: DataFrame, n_sets: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes in many sketches and their counts.

    A hash is common from a count on that at most ``_MOST_COMMON`` can reach, as
    each document retains ``SKETCH`` hashes, so the table's size is bounded.
    """
    least = max(_RARE, -(-SKETCH * n_sets // _MOST_COMMON))
    rows = (sets.select(F.explode("sketch").alias("hash")).groupBy("hash").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= least).toArrow().sort_by("hash"))
    return rows["hash"].to_numpy(), rows["n"].to_numpy()


def _inverted_lists(sets: DataFrame, common: tuple[np.ndarray, np.ndarray], threshold: float) -> DataFrame:
    """A row (``hash``, ``id``, ``meetings``) for each list that a document enters."""
    hashes, counts = common

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("sketch")
            values, sizes = lists.flatten().to_numpy(), lists.value_lengths().to_numpy().astype(np.int64)
            often = np.zeros(len(values), dtype=np.int64)
            if len(hashes):
                where = np.minimum(np.searchsorted(hashes, values), len(hashes) - 1)
                often = np.where(hashes[where] == values, counts[where], 0)
            row = np.repeat(np.arange(len(sizes)), sizes)
            order = np.lexsort((values, often, row))  # within each document: rarest first
            place = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            entries, meetings = _entries(sizes, threshold)
            chosen = order[place < np.repeat(entries, sizes)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(values[chosen]), batch.column("id").take(pa.array(row[chosen])),
                 pa.array(meetings[row[chosen]].astype(np.int32))], ["hash", "id", "meetings"])

    return sets.select("id", "sketch").mapInArrow(enter, "hash bigint, id bigint, meetings int")


def _regions(lists: DataFrame) -> DataFrame:
    """Regions (rows ``id``, ``component``) such that similar documents have one in common.

    Only documents count that share as many lists as a similar one would bring.
    A document is tied to the first one of its lists if that leads a good part of
    them, while single lists are shared by chance; tied documents form a region.
    If half of the lists that count are led by documents that it is not tied to, as
    in a text pieced together from many others, it visits the region of each.

    So no similar pair is missed: of the lists that both share, one may have a first
    document to which both are tied.  Otherwise one of the two is not tied in half
    of them, so it visits all those regions; there it meets the other, which is
    either tied to one of them or not tied in the same half, and visits them, too.
    """
    shared = lists.groupBy("hash").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first != last")
    led = kept(lists.join(shared, "hash").groupBy("id", "first").agg(
        F.count(F.lit(1)).alias("n"), F.any_value("meetings").alias("meetings")).withColumn(
        "tied", (F.col("id") == F.col("first")) | (F.col("n") * _LEADERS >= F.col("meetings"))), "led-lists")
    often = kept(led.groupBy("id").agg(
        F.sum("n").alias("all"), F.any_value("meetings").alias("least"),
        F.coalesce(F.sum(F.when(~F.col("tied"), F.col("n"))), F.lit(0)).alias("loose")).where(
        F.col("all") >= F.col("least")).select("id", (F.col("loose") * 2 >= F.col("least")).alias("visits")), "often-met")
    tied = connected(led.where("tied and id != first").join(often, "id", "left_semi").select(
        F.col("id").alias("a"), F.col("first").alias("b")))
    loose = led.where("not tied").join(often.where("visits"), "id", "left_semi").select("id", "first")
    hosts = loose.select("first").distinct().join(often.select(F.col("id").alias("first")), "first", "left_semi")
    visits = loose.unionByName(hosts.select(F.col("first").alias("id"), "first")).join(
        tied.select(F.col("id").alias("first"), "component"), "first", "left").select(
        "id", F.coalesce("component", "first").alias("component"))
    return kept(tied.unionByName(visits).distinct(), "regions")


def _full_sets(docs: DataFrame, wanted: DataFrame, shingle_words: int) -> DataFrame:
    """``id`` and all ``shingles`` of the documents listed in ``wanted``.

    The texts are read again instead of storing every document's set.  A bitmap
    of fixed size, by hashed id, tells the tasks which ones are worth it; the
    few others it lets pass match nothing later on.  Only rows whose id is
    repeated are compared to find one of each, on the texts, before sets are built.
    """
    slot = F.pmod(F.xxhash64("id"), F.lit(_PARTNER_BITS))
    maps = (wanted.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect())
    # Bucket 0 holds slot 0 alone; the others hold 32,768 slots each.
    bits = np.zeros((_PARTNER_BITS // 32768 + 2, 4096), dtype=np.uint8)
    for row in maps:
        bits[row["bucket"]] = np.frombuffer(row["bits"], dtype=np.uint8)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bucket, bit = batch.column("bucket").to_numpy(), batch.column("bit").to_numpy()
            likely = (bits[bucket, bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)
            for part in words.blocks(batch.filter(pa.array(likely)), "text"):
                sets = [s.view(np.int64) for s in
                        words.shingle_sets(part.column("text"), shingle_words, words.SPACED)]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(sets, pa.list_(pa.int64()))],
                                                 ["id", "shingles"])

    texts = docs.where("doc_id is not null").select(F.col("doc_id").alias("id"), "text")
    repeated = kept(texts.groupBy("id").count().where("count > 1").select("id"), "repeated-ids")
    if not repeated.isEmpty():
        texts = texts.join(repeated, "id", "left_anti").unionByName(
            texts.join(repeated, "id", "left_semi").dropDuplicates(["id"]))
    return texts.select(
        "id", F.col("text").cast("binary").alias("text"), F.bitmap_bucket_number(slot).alias("bucket"),
        F.bitmap_bit_position(slot).alias("bit")).mapInArrow(read, "id bigint, shingles array<bigint>")


class _Block:
    """Shingle sets of many documents, looked up by their rarest shingles.

    Two sets that are ``percent`` % similar share a shingle among the rarest of both,
    if each leaves out no more than a similar set must share.  In a block of copies the
    shingles that a document has for itself come first, so it meets only those
    that changed alike, not every copy of the same original.
    """

    def __init__(self, shingles: pa.ListArray, percent: int):
        self.percent = percent
        self.sizes = shingles.value_lengths().to_numpy().astype(np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        _, numbers, counts = np.unique(shingles.flatten().to_numpy(), return_inverse=True, return_counts=True)
        by_count = np.argsort(counts, kind="stable")
        rank = np.empty_like(by_count)
        rank[by_count] = np.arange(len(counts))
        rows = np.arange(len(self.sizes))
        # Shingles are numbered from the rarest on, and so each document lists its own.
        self.numbers = np.sort(np.repeat(rows << 32, self.sizes) | rank[numbers]) & 0xFFFFFFFF
        self.center = int(np.argmax(np.add.reduceat(counts[by_count][self.numbers], self.starts) / self.sizes))
        self.marks = np.zeros(len(counts), dtype=bool)
        self.rare = self.sizes - -(-self.sizes * percent // 100) + 1
        entries = self.numbers[self._stretches(self.starts, self.rare)]
        by_number = np.argsort(entries, kind="stable")
        self.holders = np.repeat(rows, self.rare)[by_number]
        self.left = -self._stretches(-self.sizes, self.rare)[by_number]  # shingles of the holder from this one on
        self.held = np.bincount(entries, minlength=len(counts))
        self.held_starts = np.cumsum(self.held) - self.held

    @staticmethod
    def _stretches(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The positions of all given stretches, one after the other."""
        return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())

    def _similar(self, row: int, others: np.ndarray) -> np.ndarray:
        """Those of the rows ``others`` whose Jaccard index with ``row`` is ``percent`` % or more."""
        own, sizes = self.numbers[self.starts[row]: self.starts[row] + self.sizes[row]], self.sizes[others]
        fits = (sizes * 100 >= len(own) * self.percent) & (len(own) * 100 >= sizes * self.percent)
        others, sizes = others[fits], sizes[fits]
        if not len(others):
            return others
        self.marks[own] = True
        shared = np.add.reduceat(self.marks[self.numbers[self._stretches(self.starts[others], sizes)]],
                                 np.cumsum(sizes) - sizes, dtype=np.int64)
        self.marks[own] = False
        return others[shared * 100 >= (len(own) + sizes - shared) * self.percent]

    def _partners(self, row: int) -> np.ndarray:
        """Rows that may be similar to ``row``, the likeliest first.

        Two sets share nothing before the first of their common shingles, which limits their overlap.
        """
        size, rare = self.sizes[row], self.rare[row]
        rarest = self.numbers[self.starts[row]: self.starts[row] + rare]
        at = self._stretches(self.held_starts[rarest], self.held[rarest])
        met, first, times = np.unique(self.holders[at], return_index=True, return_counts=True)
        most = np.minimum(np.repeat(size - np.arange(rare), self.held[rarest])[first], self.left[at[first]])
        likely = most * 100 >= (size + self.sizes[met] - most) * self.percent
        return met[likely][np.argsort(-times[likely], kind="stable")]

    def groups(self) -> np.ndarray:
        """For each row one row of its component.

        The most typical document is compared with all.  Those like it are connected
        by that, so only the others look for further partners, outside their component.
        """
        group = np.arange(len(self.sizes))
        group[self._similar(self.center, group)] = self.center
        for row in np.flatnonzero(group != self.center).tolist():
            met, some = self._partners(row), 8
            while len(met := met[group[met] != group[row]]):  # one link to a component is enough
                similar, met, some = self._similar(row, met[:some]), met[some:], some * 2
                if len(similar):
                    group[np.isin(group, group[similar])] = group[row]
        return group


def _compare(block: pa.Table, percent: int) -> pa.Table:
    """Links between the documents of one block or two, as few as connect them alike."""
    ids = block["id"].to_numpy()
    group = _Block(block["shingles"].combine_chunks(), percent).groups()
    linked = group != np.arange(len(ids))
    return pa.table({"a": ids[linked], "b": ids[group[linked]]})


def _links(sets: DataFrame, regions: DataFrame, percent: int) -> DataFrame:
    """Links that connect similar documents (``id``, ``shingles``) within regions (``id``, ``component``).

    Small regions share a block.  Larger ones are dealt over several, and each pair
    of their blocks is compared together, so no task holds more than two blocks.
    """
    sized = kept(sets.join(regions, "id").withColumn("n", F.size("shingles")), "region-sets")
    weights = sized.groupBy("component").agg(F.sum("n").alias("weight"))
    bundles = max(1, -(-(weights.where(F.col("weight") <= _BLOCK_SHINGLES).agg(F.sum("weight")).first()[0] or 0)
                       // _BLOCK_SHINGLES))
    dealt = sized.join(weights, "component").withColumn("blocks", F.ceil(F.col("weight") / _BLOCK_SHINGLES)).select(
        "id", "shingles", "blocks",
        F.when(F.col("blocks") > 1, F.col("component")).otherwise(
            -1 - F.pmod(F.xxhash64("component"), F.lit(bundles))).alias("region"),
        F.pmod(F.xxhash64("id"), F.col("blocks")).alias("own"))
    paired = dealt.select(
        "id", "shingles", "region", "blocks", "own",
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("other")).where("blocks = 1 OR own != other")
    return paired.select(
        "id", "shingles", "region", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")
    ).groupBy("region", "low", "high").applyInArrow(lambda block: _compare(block, percent), "a bigint, b bigint")


def find_components(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group near-duplicate documents: those linked by chains of pairs at least ``percent`` % similar.

    Similarity is the Jaccard index of the sets of ``shingle_words``-word shingles;
    words are divided by ASCII white space and A-Z count as a-z.  A shorter text is
    one shingle of all its words; texts without words are linked with nothing.

    Returns for every row ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    of its group) and ``kept`` (whether that is its own id).  Documents without an id
    are kept and belong to no group; rows that repeat an id must repeat its text,
    too; further columns are left out.
    """
    sketches = kept(sketch_documents(docs, shingle_words), "sketches")
    equal = kept(sketches.where("n_shingles > 0 and doc_id is not null").groupBy("digest").agg(
        F.min("doc_id").alias("id"), F.any_value("sketch").alias("sketch")), "distinct-sets")
    lists = kept(_inverted_lists(equal, _common_hashes(equal, equal.count()), percent / 100), "inverted-lists")
    regions = _regions(lists)
    components = connected(_links(_full_sets(docs, regions, shingle_words), regions, percent))

    grouped = equal.select("digest", "id").join(components, "id", "left").select(
        "digest", F.coalesce("component", "id").alias("component"))
    return (sketches.select("doc_id", "n_shingles", "digest").join(grouped, "digest", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0), F.col("component"))
                    .otherwise(F.col("doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def keep_first(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group of near-duplicates, that with the smallest id, with all columns as they were.

    Of rows that repeat an id and its text one stays.  Rows without an id are
    grouped like all others and give way to those with one; for this a 62-bit hash
    of their text serves as their id.  Rows without an id or words all stay.
    """
    key = free_name(docs, "_key")
    by_text = F.lit(1 << 62).bitwiseOR(F.shiftrightunsigned(F.xxhash64("text"), 2))
    has_words = F.col("text").rlike(r"[^ \t\n\x0B\f\r]")
    keyed = docs.withColumn(key, F.coalesce("doc_id", F.when(has_words, by_text)))
    groups = find_components(keyed.select(F.col(key).alias("doc_id"), "text"), shingle_words, percent)
    gone = kept(groups.where("not kept").select(F.col("doc_id").alias(key)), "near-copies")
    repeated = kept(keyed.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(key),
                    "repeated-ids")
    left = keyed.join(gone, key, "left_anti")
    return (left.join(repeated, key, "left_anti").select(*docs.columns)
            .unionAll(left.join(repeated, key, "left_semi").dropDuplicates([key, "text"]).select(*docs.columns)))
