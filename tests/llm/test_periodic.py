"""Periodic runs against a search that tries every lag at every place."""

import hashlib

import numpy as np

from ledgerline.llm import periodic
from tests.llm.samples import DOCS, ODD, docs_of, prose


def brute_runs(text):
    n, runs = len(text), []
    for period in range(1, n // 4 + 1):
        i = 0
        while i < n - period:
            j = i
            while j < n - period and text[j] == text[j + period]:
                j += 1
            run = text[i: j + period]
            smallest = not any(run[shorter:] == run[:-shorter] for shorter in range(1, period))
            if len(run) >= max(6, 4 * period) and smallest:
                runs.append((i, len(run), period))
            i = max(j, i + 1)
    return sorted(runs, key=lambda run: (run[0], run[2]))


def invented(rng):
    """A text of a few different words, in which stretches come round again."""
    text = []
    for _ in range(rng.integers(0, 6)):
        block = rng.integers(0, rng.integers(1, 6), rng.integers(1, 9))
        text += np.tile(block, rng.integers(1, 8))[: rng.integers(1, 60)].tolist()
    return [f"w{x}" for x in text]


def test_runs_and_collapsed_texts_equal_brute_force(spark):
    rng = np.random.default_rng(0)
    texts = [invented(rng) for _ in range(400)]
    rows = {r.doc_id: r for r in periodic.collapse(docs_of(spark, [" \t".join(t) for t in texts])).collect()}
    n_runs = 0
    for i, text in enumerate(texts):
        runs = brute_runs(text)
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert [tuple(r) for r in rows[i].runs] == runs
        assert rows[i].collapsed == " ".join(w for k, w in enumerate(text) if k not in dropped)
        n_runs += len(runs)
    assert n_runs > 400


def test_long_periods_and_runs_at_the_ends_of_a_text(spark):
    block = prose(5, 700)
    text = ["x"] * 6 + block * 4 + block[:3]
    found = {r.doc_id: r for r in periodic.report(docs_of(spark, [" ".join(text), " ".join(block * 4)[:-1]])).collect()}
    assert (found[0].n_runs, found[0].start, found[0].length, found[0].period, found[0].exponent_milli) == (2, 6, 2803, 700, 4004)
    assert found[0].runs_sha256 == hashlib.sha256(b"0,6,1\n6,2803,700\n").hexdigest()
    assert found[0].collapsed_sha256 == hashlib.sha256(" ".join(["x", *block]).encode()).hexdigest()
    assert found[1].n_runs == 0  # its last word lacks a letter


def test_odd_texts(spark):
    rows = {r.doc_id: r for r in periodic.collapse(docs_of(spark, ODD)).collect()}
    for i, text in enumerate(ODD[:-1]):
        assert rows[i].runs == [] and rows[i].collapsed.split(" ") == [w for w in (text or "").split(" ") if w] or [""]
    assert [tuple(r) for r in rows[len(ODD) - 1].runs] == [(0, 40_000, 1)]
    assert rows[len(ODD) - 1].collapsed == "the"
    assert periodic.report(spark.createDataFrame([], DOCS)).count() == 0
    empty = hashlib.sha256(b"").hexdigest()
    none = periodic.report(docs_of(spark, [None])).first()
    assert (none.n_runs, none.start, none.runs_sha256, none.collapsed_sha256) == (0, None, empty, empty)
