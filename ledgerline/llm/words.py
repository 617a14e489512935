"""Words and word shingles of whole texts as 64-bit hashes, computed on Arrow buffers.

Inside a task the UTF-8 bytes of many texts are handled together with numpy:
a byte table says which bytes belong to words, and each word's hash is a
difference of running polynomial sums, so no Python object is made per word.
Non-ASCII characters consist of bytes from 0x80 up, so byte tables describe
character classes over ASCII exactly.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SPACES = b" \t\n\x0b\x0c\r"


def _table(is_word) -> np.ndarray:
    return np.array([is_word(b) for b in range(256)], dtype=bool)


#: Words are runs of anything but ASCII white space.
SPACED = _table(lambda b: b not in _SPACES)
#: Words are runs of ASCII letters and digits and of all non-ASCII characters.
ALPHANUMERIC = _table(lambda b: b >= 0x80 or chr(b).isalnum())

#: Lower-cases A-Z and leaves every other byte.
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint64)
_AS_IT_IS = np.arange(256, dtype=np.uint64)

# Polynomial base (odd, so it has an inverse modulo 2**64) and mixing constants.
_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_ORDER = np.uint64(0xD6E8FEB86659FD93)

#: Bytes whose running sums are held at once (a longer single word extends this).
_SPAN = 1 << 18


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, _SPAN + 1), _powers(_INVERSE, _SPAN + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (one-to-one)."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of an Arrow string or binary array, and where each text starts and the last ends; null is empty."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]
    if data is None or not len(at) or at[0] == at[-1]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0]: at[-1]], at - at[0]


def find_words(data: np.ndarray, at: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word in the texts ``data[at[i]:at[i+1]]``, and the first word index of each text."""
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = word_bytes[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = at[1:-1][(at[1:-1] > 0) & (at[1:-1] < len(data))]  # a word never runs on into the next text
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, at)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """A 64-bit hash of each word, or other stretch of bytes, with A-Z lower-cased unless ``fold_case`` is off."""
    letters = _LOWER if fold_case else _AS_IT_IS
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        first = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, first + _SPAN, side="right")))
        n = int(ends[j - 1] - first)
        up, down = (_UP, _DOWN) if n <= _SPAN else (_powers(_BASE, n + 1), _powers(_INVERSE, n + 1))
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum((letters[data[first: first + n]] + np.uint64(1)) * up[:n], out=sums[1:])
        a, b = starts[i:j] - first, ends[i:j] - first
        out[i:j] = (sums[b] - sums[a]) * down[a]
        i = j
    return mix(out)


def hash_word(word: str) -> int:
    """The hash that ``hash_words`` gives to this single word."""
    data = np.frombuffer(word.encode(), dtype=np.uint8)
    return int(hash_words(data, np.array([0]), np.array([len(data)]))[0])


def per_text(marked: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many entries are true in each stretch ``marked[at[i]:at[i+1]]``."""
    return np.diff(np.searchsorted(np.flatnonzero(marked), at))


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` words; of the whole sequence if it is shorter; none without words."""
    n = min(size, len(words))
    if n == 0:
        return np.zeros(0, dtype=np.uint64)
    out = np.full(len(words) - n + 1, n, dtype=np.uint64)
    for k in range(n):
        out = mix(out * _ORDER + words[k: len(words) - n + 1 + k])
    return out


def shingle_sequences(texts: pa.Array, size: int, word_bytes: np.ndarray) -> Iterator[np.ndarray]:
    """For each text the hashes of its shingles in order."""
    data, at = text_bytes(texts)
    starts, ends, first = find_words(data, at, word_bytes)
    hashes = hash_words(data, starts, ends)
    runs = shingles(hashes, size) if len(hashes) >= size else hashes[:0]
    for a, b in zip(first.tolist(), first[1:].tolist()):
        yield runs[a: b - size + 1] if b - a >= size else shingles(hashes[a:b], size)


def shingle_sets(texts: pa.Array, size: int, word_bytes: np.ndarray) -> Iterator[np.ndarray]:
    """For each text its distinct shingle hashes in ascending order."""
    return map(np.unique, shingle_sequences(texts, size, word_bytes))


def _return_memory() -> None:
    """Give freed memory back to the system: Python workers serve many tasks and would keep each one's peak."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def blocks(batch: pa.RecordBatch, column: str, most_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``most_bytes`` of text in ``column`` (or one longer text)."""
    _, at = text_bytes(batch.column(column))
    i = 0
    while i < batch.num_rows:
        j = max(i + 1, int(np.searchsorted(at, at[i] + most_bytes, side="right")) - 1)
        yield batch.slice(i, j - i)
        i = j
    _return_memory()
