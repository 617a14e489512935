"""Quality rules by compression bands.

How well a text compresses tells how much it says: prose shrinks by a factor that
grows slowly with its length, repetitive text shrinks far more, and keys, hashes or
encoded data hardly at all.  Whole documents and fixed chunks of them are compressed
with zstandard, and each ratio must lie in the band for that length.  Chunks catch
long documents of which only a part is repetitive or incompressible.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import words

#: From this many bytes on: the least and the greatest accepted ratio of raw to compressed size.
BANDS = [
    (0, 0.0, 4.0),
    (256, 1.1, 4.0),
    (1024, 1.3, 4.0),
    (4096, 1.5, 4.5),
    (65536, 1.6, 5.5),
]
#: Bytes of a chunk, and the share of a document's bytes that chunks outside their band may hold.
CHUNK_BYTES = 4096
MOST_OUTSIDE = 0.25
#: Shortest accepted text in words, and the share of its words in repeated windows that is too much.
LEAST_WORDS = 50
MOST_REPEATED = 0.5
#: Words of a window.
WINDOW = 3

_LEVEL = 3
_SYMBOLS = np.array([chr(b) in "#*$%&|<>" for b in range(256)])
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeats(keys: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once in their text, and which of these are not the first."""
    _, first, which, n = np.unique(keys ^ words.mix(text.astype(np.uint64)), return_index=True, return_inverse=True,
                                   return_counts=True)
    later = np.ones(len(keys), dtype=bool)
    later[first] = False
    return n[which] > 1, later


def count_words_and_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    """Per text: words, characters in words, symbols, repeated lines, and words in repeated windows."""
    data, at = words.text_bytes(texts)
    starts, ends, first = words.find_words(data, at, words.SPACED)
    inside = (words.SPACED[data]) & ((data & 0xC0) != 0x80)  # one byte of every character that belongs to a word

    breaks = np.flatnonzero(data == ord("\n"))
    begins, stops = np.sort(np.concatenate([at[:-1], breaks + 1])), np.sort(np.concatenate([breaks, at[1:]]))
    filled = np.searchsorted(starts, stops) > np.searchsorted(starts, begins)
    begins, stops = begins[filled], stops[filled]
    text = np.searchsorted(at, begins, side="right") - 1
    _, later = _repeats(words.hash_words(data, begins, stops, fold_case=False), text)

    covered = np.zeros(len(starts), dtype=bool)
    if len(starts) >= WINDOW:
        owner = np.repeat(np.arange(len(texts)), np.diff(first))
        whole = np.flatnonzero(owner[WINDOW - 1:] == owner[: 1 - WINDOW])
        windows = words.shingles(words.hash_words(data, starts, ends, fold_case=False), WINDOW)[whole]
        again, _ = _repeats(windows, owner[whole])
        for k in range(WINDOW):
            covered[whole[again] + k] = True
    return {"n_words": np.diff(first), "word_chars": words.per_text(inside, at),
            "n_symbols": words.per_text(_SYMBOLS[data], at), "n_dup_lines": np.bincount(text[later], minlength=len(texts)),
            "n_repeat_words": words.per_text(covered, first)}


def _in_band(size: int, ratio: float) -> bool:
    least, most = next((low, high) for start, low, high in reversed(BANDS) if size >= start)
    return least <= ratio <= most


def compression(text: bytes | np.ndarray, compressor: zstandard.ZstdCompressor) -> tuple[float, float]:
    """Ratio of a whole text, and the share of its bytes in chunks outside their band; 1 and 0 if it is empty."""
    if not len(text):
        return 1.0, 0.0
    outside = 0
    for i in range(0, len(text), CHUNK_BYTES):
        chunk = text[i: i + CHUNK_BYTES]
        outside += 0 if _in_band(len(chunk), len(chunk) / len(compressor.compress(chunk))) else len(chunk)
    return len(text) / len(compressor.compress(text)), outside / len(text)


def judge(docs: DataFrame) -> DataFrame:
    """Count and compress every whole text, and say which documents to keep.

    Returns a row per row of ``docs``: ``doc_id``, ``n_words`` (divided by ASCII white
    space), ``word_chars``, ``n_symbols`` (of ``#*$%&|<>``), ``n_dup_lines`` (lines with a
    word that equal an earlier one), ``n_repeat_words`` (words in windows of three that
    occur twice or more), ``ratio`` and ``outside`` (see :func:`compression`),
    ``base_failed`` (under ``LEAST_WORDS``, or more than ``MOST_REPEATED`` of the words
    repeated) and ``kept``.  A null text counts as empty and fails.  Null or repeated
    ids are judged like any other; further columns are left out.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=_LEVEL, write_checksum=False, write_content_size=False)
        for batch in batches:
            for part in words.blocks(batch, "text"):
                data, at = words.text_bytes(part.column("text"))
                counts = count_words_and_lines(part.column("text"))
                ratios = [compression(data[a:b], compressor) for a, b in zip(at.tolist(), at[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *[pa.array(counts[c].astype(np.int64)) for c in _COUNTS],
                     *[pa.array([r[i] for r in ratios], pa.float64()) for i in (0, 1)],
                     pa.array([_in_band(n, r[0]) for n, r in zip(np.diff(at).tolist(), ratios)], pa.bool_())],
                    ["doc_id", *_COUNTS, "ratio", "outside", "in_band"])

    measured = docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        measure, f"doc_id {kind}, {', '.join(f'{c} bigint' for c in _COUNTS)}, ratio double, outside double, in_band boolean")
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > F.col("n_words") * MOST_REPEATED)
    return measured.select("doc_id", *_COUNTS, "ratio", "outside", failed.alias("base_failed"),
                           (~failed & F.col("in_band") & (F.col("outside") <= MOST_OUTSIDE)).alias("kept"))
