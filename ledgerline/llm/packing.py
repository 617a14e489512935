"""Packing token sequences by power-of-two decomposition.

A document's tokens are cut into pieces whose lengths are the powers of two
that add up to its token count: as many of the longest as fit, then one for
each binary digit of the rest.  Each piece is a training sequence of its own,
so no sequence crosses documents and none needs padding.  Sequences of equal
length form a bucket and are numbered within it without gaps, so ``place`` divided
by a batch size gives the batch.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm import words
from ledgerline.llm.storage import kept

#: Encoded words a task keeps before it starts anew, to bound its memory.
_KNOWN_WORDS = 600_000

#: Words that the tokenizer encodes in one call; it takes far more memory than the text itself.
_WORDS_A_CALL = 2_000

#: A character that is one token of its own between spaces.
_MARK = "\x01"


def split_lengths(n: int, longest: int) -> Iterator[int]:
    """Powers of two, ``longest`` at most and never growing, that add up to ``n``."""
    for _ in range(n // longest):
        yield longest
    rest = n % longest
    while rest:
        piece = 1 << (rest.bit_length() - 1)
        yield piece
        rest -= piece


class WordEncoder:
    """Token ids of texts, encoding each distinct word between white space once.

    The tokenizer must drop white space and cut at it, so that a text's ids are
    those of its words in order.  Known words are kept as hashes with their place
    in one array of ids, which takes a few dozen bytes each.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._mark = self._ids(_MARK)
        if len(self._mark) != 1:
            raise ValueError("the tokenizer gives the separating character more than one token")
        letters = "abcdefghijklmnopqrstuvwxyz"
        self._ignores_case = np.array_equal(self._ids(letters), self._ids(letters.upper()))
        self._forget()

    def _forget(self) -> None:
        self._known = np.zeros(0, dtype=np.uint64)  # ascending
        self._begins, self._sizes = np.zeros(0, dtype=np.uint32), np.zeros(0, dtype=np.uint32)
        self._pool = np.zeros(0, dtype="<u4")

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")

    def _encode_words(self, new: list[str]) -> list[np.ndarray]:
        """Ids of many words."""
        return [ids for i in range(0, len(new), _WORDS_A_CALL) for ids in self._encode_together(new[i: i + _WORDS_A_CALL])]

    def _encode_together(self, new: list[str]) -> list[np.ndarray]:
        """Ids of some words in one call, told apart by a mark between them."""
        ids = self._ids(f" {_MARK} ".join("" if _MARK in w else w for w in new))
        parts = np.split(ids, np.flatnonzero(ids == self._mark))
        return [self._ids(w) if _MARK in w else part[i > 0:] for i, (w, part) in enumerate(zip(new, parts))]

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each hash stands or would stand among the known ones, and whether it is there."""
        at = np.searchsorted(self._known, hashes)
        there = np.zeros(len(hashes), dtype=bool)
        inner = at < len(self._known)
        there[inner] = self._known[at[inner]] == hashes[inner]
        return at, there

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids start and the last ones end."""
        data, at = words.text_bytes(texts)
        starts, ends, first = words.find_words(data, at, words.SPACED)
        distinct, pick, which = np.unique(
            words.hash_words(data, starts, ends, self._ignores_case), return_index=True, return_inverse=True)
        place, there = self._places(distinct)
        if not there.all():
            if len(self._known) > _KNOWN_WORDS:
                self._forget()
                there[:] = False
            new, raw = pick[~there], data.tobytes()
            ids = self._encode_words([raw[a:b].decode() for a, b in zip(starts[new].tolist(), ends[new].tolist())])
            sizes = np.array([len(x) for x in ids])
            known = np.concatenate([self._known, distinct[~there]])
            order = np.argsort(known, kind="stable")
            self._known = known[order]
            begins = len(self._pool) + np.cumsum(sizes) - sizes
            self._begins = np.concatenate([self._begins, begins.astype(np.uint32)])[order]
            self._sizes = np.concatenate([self._sizes, sizes.astype(np.uint32)])[order]
            self._pool = np.concatenate([self._pool, *ids])
            place, _ = self._places(distinct)
        counts = self._sizes[place].astype(np.int64)[which]
        stops = np.concatenate([[0], np.cumsum(counts)])
        index = np.repeat(self._begins[place][which] - stops[:-1], counts) + np.arange(stops[-1])
        return self._pool[index], stops[first]


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder for all tasks that a Python worker runs."""
    return WordEncoder(tokenizer_json)


def pack(docs: DataFrame, tokenizer_json: str, longest: int = 2048, end_id: int = 1) -> DataFrame:
    """Cut every document into sequences of ``longest`` tokens at most, a power of two.

    Returns a row per sequence: ``doc_id``, ``start`` (the document's tokens
    before it), ``length``, ``ids`` (little-endian 32-bit token ids),
    ``doc_tokens``, ``sequence_id``, ``offset`` (0: a sequence starts with its
    piece) and ``place`` (number among the sequences of this length, from 0).
    The sequences are written once, so that their places hold.  ``end_id`` ends each document, so one with a null or empty
    text is a single token.  Repeated rows and null ids are packed like any
    other row; further columns are left out.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, places = _encoder(tokenizer_json), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            for part in words.blocks(batch, "text"):
                ids, at = encoder.encode(part.column("text"))
                rows = []
                for doc, a, b in zip(part.column("doc_id").to_pylist(), at.tolist(), at[1:].tolist()):
                    tokens = ids[a:b].tobytes() + end_id.to_bytes(4, "little")
                    start, n = 0, b - a + 1
                    for length in split_lengths(n, longest):
                        rows.append((doc, start, length, tokens[4 * start: 4 * (start + length)], n, task, places[length]))
                        start += length
                        places[length] += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in
                     zip(zip(*rows), [batch.column("doc_id").type, pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 3])],
                    ["doc_id", "start", "length", "ids", "doc_tokens", "task", "place"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    pieces = kept(docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        cut, f"doc_id {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, task bigint, place bigint"),
        "sequences")
    # At most one row per task and length: how many sequences of this length earlier tasks cut.
    earlier = pieces.groupBy("length", "task").agg(F.count("*").alias("n")).select(
        "length", "task", (F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")).alias("earlier"))
    return pieces.join(F.broadcast(earlier), ["length", "task"]).select(
        "doc_id", "start", "length", "ids", "doc_tokens", F.monotonically_increasing_id().alias("sequence_id"),
        F.lit(0).cast("bigint").alias("offset"), (F.col("earlier") + F.col("place")).alias("place"))
