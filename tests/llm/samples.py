"""Invented documents for the tests."""

import numpy as np

DOCS = "doc_id bigint, text string, lang string, source string, n int, digest string"


def docs_of(spark, texts, source="a"):
    """Documents with columns whose names the operators use inside, too."""
    return spark.createDataFrame([(i, t, "en", source, 1, "x") for i, t in enumerate(texts)], DOCS)


def prose(seed, n):
    """Invented words in a fixed order."""
    rng = np.random.default_rng(seed)
    return ["".join(rng.choice(list("abcdefghiklmnoprstuvw"), rng.integers(2, 9))) for _ in range(n)]


# Odd texts: nothing, white space of several kinds, one very long word, many repeats.
ODD = [None, "", "   ", "one", "one two", "One TWO", "\u00a0 a\u2003b \x1c c", "x" * 300_000, "the the " * 20_000]
