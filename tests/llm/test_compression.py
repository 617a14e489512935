"""Text counts against plain Python, and verdicts on invented prose, repetition and random characters."""

import re
from collections import Counter

import numpy as np

from ledgerline.llm import compression
from tests.llm.samples import DOCS, ODD, docs_of, prose

WORD = r"[^\x20\x09-\x0D]+"


def counts(text):
    text = text or ""
    found, seen, repeated_lines = re.findall(WORD, text), set(), 0
    for line in text.split("\n"):
        if re.search(WORD, line):
            repeated_lines += line in seen
            seen.add(line)
    windows = Counter(zip(found, found[1:], found[2:]))
    covered = {i + k for i, window in enumerate(zip(found, found[1:], found[2:])) if windows[window] > 1 for k in range(3)}
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), repeated_lines, len(covered))


def test_counts_equal_plain_python(spark):
    lines = ["a b c", "a b c", "A b c", "", " ", "a b c ", "é|é", "é|é", "x\ty\x0bz a b c d"]
    texts = [*ODD, "\n".join(lines), "\n\na\n", "\n", "a b c a b", "a a a a", "\n".join(lines), "a b", "a", "b"]
    rows = compression.judge(docs_of(spark, texts)).orderBy("doc_id").collect()
    assert [tuple(r[1:6]) for r in rows] == [counts(t) for t in texts]


def test_prose_stays_while_repetitive_and_incompressible_texts_go(spark):
    rng = np.random.default_rng(1)
    common = prose(2, 400)
    written = [" ".join(rng.choice(common, n)) for n in (60, 300, 3000, 40_000)]
    keys = ["".join(map(chr, rng.integers(33, 127, 12))) for _ in range(3000)]
    table = [f"row {i % 7} of the same old table" for i in range(1500)]
    poor = [" ".join(keys), "\n".join(table), written[2] + " " + " ".join(keys), "too short", "", None]
    rows = {r.doc_id: r for r in compression.judge(docs_of(spark, written + poor)).collect()}
    assert [rows[i].kept for i in range(len(rows))] == [True] * len(written) + [False] * len(poor)
    assert [rows[i].base_failed for i in range(len(written))] == [False] * len(written)
    assert not rows[len(written)].base_failed  # only its compression tells
    assert 0.25 < rows[len(written) + 2].outside < 1


def test_no_documents_and_rows_without_ids(spark):
    assert compression.judge(spark.createDataFrame([], DOCS)).count() == 0
    twice = spark.createDataFrame([(None, "a b", "en", "s", 1, "x")] * 2, DOCS)
    assert [r.n_words for r in compression.judge(twice).collect()] == [2, 2]
