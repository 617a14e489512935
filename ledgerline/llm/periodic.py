"""Periodic runs: stretches of a text in which the same words come round again and again.

A run repeats its period at least four times (a single word six times), so every word of
it occurs that often within it.  Words that occur fewer times in a segment therefore
belong to no run and split it; in the shorter segments further words become too rare,
and so on until nothing changes.  What survives is scanned lag by lag.  A run is so much
longer than its period that words a lag apart agree at several multiples of the lag in
a row: these few places are compared first, and only where they agree is the stretch measured.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import words

#: Least length of a run, in periods and in words.
PERIODS = 4
LEAST_WORDS = 6


def _boundaries(at: np.ndarray, segment: np.ndarray) -> np.ndarray:
    """Where a new segment begins among the surviving word positions ``at``."""
    new = np.ones(len(at), dtype=bool)
    new[1:] = (np.diff(at) != 1) | (np.diff(segment) != 0)
    return new


def split_by_frequency(word: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last-but-one position of the segments that may hold runs.

    ``word`` numbers the words of several texts from 0 on, ``text`` tells which text
    each belongs to.  Segments that lost no word are final and not looked at again.
    """
    begins, ends = [], []
    at, segment, n_words = np.arange(len(word)), text, int(word.max(initial=0)) + 1
    while len(at):
        new = _boundaries(at, segment)
        segment = np.cumsum(new) - 1
        _, which, n = np.unique(segment * n_words + word[at], return_inverse=True, return_counts=True)
        often = n[which] >= PERIODS
        size = np.bincount(segment)
        final = (np.bincount(segment, weights=often) == size) & (size >= LEAST_WORDS)
        first = at[new][final]
        begins.append(first)
        ends.append(first + size[final])
        go_on = often & ~final[segment] & (size >= LEAST_WORDS)[segment]
        at, segment = at[go_on], segment[go_on]
    return np.concatenate([*begins, np.zeros(0, int)]), np.concatenate([*ends, np.zeros(0, int)])


def _agreement(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common beginning of two equally long arrays."""
    done, step = 0, 64
    while done < len(a):
        differ = a[done: done + step] != b[done: done + step]
        if differ.any():
            return done + int(differ.argmax())
        done, step = done + step, step * 2
    return len(a)


def _has_shorter_period(block: np.ndarray, period: int) -> bool:
    """Whether a run, of which ``block`` holds two periods, has a period that divides ``period``."""
    rest, factor = period, 2
    while rest > 1:
        if factor * factor > rest:
            factor = rest
        if rest % factor == 0:
            shorter = period // factor
            if np.array_equal(block[:period], block[shorter: shorter + period]):
                return True
            while rest % factor == 0:
                rest //= factor
        factor += 1
    return False


def scan_lags(word: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of ``word`` within the given segments."""
    order = np.argsort(begins - ends, kind="stable")  # longest first, so each lag needs only the first ones
    begins, sizes = begins[order], (ends - begins)[order]
    edges = np.concatenate([[0], np.cumsum(sizes)])
    flat = word[np.repeat(begins - edges[:-1], sizes) + np.arange(edges[-1])]
    runs, periods, owner = [], [1], np.zeros(len(flat), dtype=np.int64)  # owner: number of a known run at each place, or 0
    for lag in range(1, int(sizes.max(initial=0)) // PERIODS + 1):
        least = max(LEAST_WORDS, PERIODS * lag)
        long_enough = edges[np.searchsorted(-sizes, -least, side="right")]
        same = np.diff(flat[:long_enough:lag]) == 0
        hits = np.flatnonzero(same[:-2] & same[1:-1] & same[2:]) * lag
        if not len(hits):
            continue
        run = owner[hits]  # within a run whose period divides the lag there is nothing new
        if run.any():
            hits = hits[(run == 0) | (run != owner[hits + 3 * lag]) | (lag % np.array(periods)[run] != 0)]
        for i in range(1, 9 if len(hits) else 0):  # words between the hits must agree, too
            between = hits + 2 * lag * i // 9
            hits = hits[flat[between] == flat[between + lag]]
        done = 0
        for hit in hits.tolist():
            if hit < done:
                continue
            number = int(np.searchsorted(edges, hit, side="right")) - 1
            low, high = int(edges[number]), int(edges[number + 1])
            if hit + lag >= high:
                continue
            done = hit + _agreement(flat[hit: high - lag], flat[hit + lag: high])
            start = hit - _agreement(flat[low: hit][::-1], flat[low + lag: hit + lag][::-1])
            length = done - start + lag
            if length >= least and not _has_shorter_period(flat[start: start + 2 * lag], lag):
                periods.append(lag)
                owner[start: start + length] = len(periods) - 1
                runs.append((int(begins[number]) + start - low, length, lag))
    return runs


def find_runs(word: np.ndarray, first: np.ndarray) -> list[list[tuple[int, int, int]]]:
    """Runs (start, length, period) of each text ``word[first[i]:first[i+1]]``, by start and then period."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    _, numbers = np.unique(word, return_inverse=True)
    found: list[list[tuple[int, int, int]]] = [[] for _ in first[1:]]
    for start, length, period in sorted(scan_lags(numbers, *split_by_frequency(numbers, text))):
        found[text[start]].append((start - int(first[text[start]]), length, period))
    return [sorted(runs, key=lambda run: (run[0], run[2])) for runs in found]


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, text: np.ndarray, n_texts: int) -> pa.Array:
    """The given words of each text, joined by single spaces; between words of a text there is white space."""
    data, inside = data.copy(), np.zeros(len(data) + 1, dtype=np.int64)
    inside[starts] += 1
    inside[ends] -= 1
    taken = np.cumsum(inside)[:-1] > 0
    spaces = ends[:-1][text[:-1] == text[1:]]
    data[spaces] = ord(" ")
    taken[spaces] = True
    size = np.bincount(text, weights=ends - starts + 1, minlength=n_texts).astype(np.int64)
    stops = np.concatenate([[0], np.cumsum(np.maximum(size - 1, 0))])
    return pa.LargeStringArray.from_buffers(n_texts, pa.py_buffer(stops), pa.py_buffer(data[taken])).cast(pa.string())


def collapse(docs: DataFrame) -> DataFrame:
    """Find the periodic runs of every whole text, and cut each down to its first period.

    A run is a stretch of consecutive words in which words ``period`` apart are equal, the
    period being the smallest such number; it is at least ``PERIODS`` periods and
    ``LEAST_WORDS`` words long and cannot be extended.  Words are divided by ASCII white
    space; case counts.  Runs may overlap.

    Returns a row per row of ``docs``: ``doc_id``, ``n_words``, ``runs`` (array of
    ``start``, ``length`` and ``period`` in words from 0, by start, then period) and
    ``collapsed`` (the text without the words that any run repeats, joined by single
    spaces).  Null and empty texts have no runs and collapse to empty text.  Null or
    repeated ids are treated like any other; further columns are left out.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.blocks(batch, "text"):
                data, at = words.text_bytes(part.column("text"))
                starts, ends, first = words.find_words(data, at, words.SPACED)
                found = find_runs(words.hash_words(data, starts, ends, fold_case=False), first)
                repeated = np.zeros(len(starts) + 1, dtype=np.int64)
                for begin, runs in zip(first.tolist(), found):
                    for start, length, period in runs:
                        repeated[begin + start + period] += 1
                        repeated[begin + start + length] -= 1
                left = np.cumsum(repeated)[:-1] == 0
                text = np.repeat(np.arange(part.num_rows), np.diff(first))[left]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(first)),
                     pa.array([[dict(zip(("start", "length", "period"), r)) for r in runs] for runs in found], pa.list_(run)),
                     _joined(data, starts[left], ends[left], text, part.num_rows)],
                    ["doc_id", "n_words", "runs", "collapsed"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        search, f"doc_id {kind}, n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")


def report(docs: DataFrame) -> DataFrame:
    """Per document the number of its runs, the longest one, and digests of all runs and of the collapsed text.

    ``start``, ``length``, ``period`` and ``exponent_milli`` (thousandths of a period)
    describe the longest run, of equally long ones the first, then that with the shorter
    period; they are null without runs.  ``runs_sha256`` is taken over a line
    ``start,length,period`` for every run.
    """
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    listed = F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise("")
    return collapse(docs).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), best.alias("best"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", (-F.col("best.before")).alias("start"), "best.length", (-F.col("best.shorter")).alias("period"),
        F.floor(1000 * F.col("best.length") / -F.col("best.shorter")).alias("exponent_milli"),
        "runs_sha256", "collapsed_sha256")
