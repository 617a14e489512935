"""Interaction of filters: what each one removes, loses and repeats in every order of application.

Each document passes or fails every filter, whatever the order.  So counts per
combination of outcomes, a tensor with one axis of length 2 per filter, hold all that
any order can tell: a step's figures are sums of cells that pass, fail or take all along
each axis.  The documents are read once; orders are contractions of these small tensors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import words
from ledgerline.llm.storage import kept

#: The filters, an axis each, by what makes a document fail: A under 50 words; B distinct words under 65 %
#: of all; C capitals A-Z over 5 % of the characters; D any of the symbols #$%&*|; E the text of an earlier document.
FILTERS = "ABCDE"
_LEAST_WORDS, _LEAST_DISTINCT, _MOST_CAPITALS = 50, 65, 5
_CAPITALS = np.array([65 <= b <= 90 for b in range(256)])
_SYMBOLS = np.array([chr(b) in "#$%&*|" for b in range(256)])

#: What is counted in every cell.
_MEASURES = ["documents", "good", "toxic"]
_PASS, _FAIL, _ALL = (1, 0), (0, 1), (1, 1)
_RESULTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def failed_filters(texts: pa.Array) -> np.ndarray:
    """A row per text: whether it fails each of the filters A to D."""
    data, at = words.text_bytes(texts)
    starts, ends, first = words.find_words(data, at, words.SPACED)
    hashes = words.hash_words(data, starts, ends, fold_case=False)
    n_words, characters = np.diff(first), words.per_text((data & 0xC0) != 0x80, at)
    distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(first, first[1:])], dtype=np.int64)
    return np.column_stack([
        n_words < _LEAST_WORDS, 100 * distinct < _LEAST_DISTINCT * n_words,
        100 * words.per_text(_CAPITALS[data], at) > _MOST_CAPITALS * characters, words.per_text(_SYMBOLS[data], at) > 0])


def _outcomes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part``, ``cell`` (a bit per failed filter, A the highest, E open) and ``digest`` of every text."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.blocks(batch, "text"):
                cells = failed_filters(part.column("text")) @ np.array([16, 8, 4, 2])
                digests = [hashlib.blake2b(t.as_buffer() or b"", digest_size=16).digest() for t in part.column("text")]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("part"), pa.array(cells.astype(np.int32)),
                     pa.array(digests, pa.binary())], ["doc_id", "part", "cell", "digest"])

    return docs.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).cast("binary").alias("text")
    ).mapInArrow(judge, f"doc_id {kind}, part string, cell int, digest binary")


def count_outcomes(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents, good ones and toxic ones per ``part`` and ``cell`` (see ``_outcomes``; E is the lowest bit).

    Only the first document of each distinct text passes E, and the other filters
    depend on the text alone.  So all rows count as failing E, and then one row per
    text moves to the cell beside it; large groups of copies never meet in one task.
    """
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    judged = kept(_outcomes(docs).join(marks, "doc_id", "left").fillna(0, ["good", "toxic"]), "filter-outcomes")
    sums = [F.count(F.lit(1)).alias("documents"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic")]
    every = judged.groupBy("part", "cell").agg(*sums)
    first = judged.groupBy("digest").agg(F.min(F.struct(
        F.col("doc_id").isNull(), "doc_id", "part", "cell", "good", "toxic")).alias("first")).groupBy(
        "first.part", "first.cell").agg(F.count(F.lit(1)).alias("documents"), F.sum("first.good").alias("good"),
                                        F.sum("first.toxic").alias("toxic"))
    moved = every.select("part", (F.col("cell") + 1).alias("cell"), *_MEASURES).unionByName(
        first.select("part", (F.col("cell") + 1).alias("cell"), *[(-F.col(m)).alias(m) for m in _MEASURES])).unionByName(first)
    return moved.groupBy("part", "cell").agg(*[F.sum(m).alias(m) for m in _MEASURES])


def _contract(tensors: np.ndarray, choices: list[list[tuple[int, int]]]) -> np.ndarray:
    """Sums of ``tensors`` (measure x filters) over the cells that each row of choices, one per axis, selects."""
    selected = np.array(choices, dtype=np.int64)
    return np.einsum("mabcde,sa,sb,sc,sd,se->ms", tensors, *selected.transpose(1, 0, 2), optimize=True)


def audit_orders(tensors: np.ndarray) -> dict[str, list]:
    """The report of one part for all orders and steps, from its ``tensors`` (``_MEASURES`` x 2 x 2 x 2 x 2 x 2)."""
    steps = [(order, i) for order in permutations(range(len(FILTERS))) for i in range(len(FILTERS))]

    def choose(own, before, after) -> np.ndarray:
        return _contract(tensors, [[own if f == order[i] else before if f in order[:i] else after
                                    for f in range(len(FILTERS))] for order, i in steps])

    removed, failing = choose(_FAIL, _PASS, _ALL), choose(_FAIL, _ALL, _ALL)
    own = np.array([order[i] for order, i in steps])
    over_orders = np.zeros(len(FILTERS), dtype=np.int64)
    np.add.at(over_orders, own, removed[0])
    results = [choose(_PASS, _PASS, _ALL)[0], removed[0], failing[0] - removed[0], choose(_FAIL, _PASS, _PASS)[0],
               removed[1], removed[2], over_orders[own]]
    return {"filter_order": ["".join(FILTERS[f] for f in order) for order, _ in steps],
            "step": [i + 1 for _, i in steps], **{name: values.tolist() for name, values in zip(_RESULTS, results)}}


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """For every ``source``, order of the five filters and step: what the step's filter does there.

    Returns ``part`` (the source; null counts as empty text), ``filter_order``,
    ``step`` (from 1) and counts of documents: ``kept`` after the step, ``removed`` in
    it, ``redundant`` (fail this filter, but are gone already), ``unique_fails`` (fail
    no other filter), ``good_lost`` and ``toxic_lost`` (removed and labelled so) and
    ``shapley`` (removed by this filter, summed over all orders).

    Null texts count as empty.  Of rows with the same text the smallest id is the
    original, rows without an id coming last; of rows that repeat this id, too, one
    is.  An empty table gives no rows; further columns are left out.
    """
    def report(cells: pa.Table) -> pa.Table:
        tensors = np.zeros((len(_MEASURES), 1 << len(FILTERS)), dtype=np.int64)
        for i, name in enumerate(_MEASURES):
            tensors[i, cells["cell"].to_numpy()] = cells[name].to_numpy()
        rows = audit_orders(tensors.reshape(len(_MEASURES), *[2] * len(FILTERS)))
        return pa.table({"part": pa.array([cells["part"][0].as_py()] * len(rows["step"]), pa.string()),
                         "filter_order": rows["filter_order"], "step": pa.array(rows["step"], pa.int32()),
                         **{name: pa.array(rows[name], pa.int64()) for name in _RESULTS}})

    return count_outcomes(docs, labels).groupBy("part").applyInArrow(
        report, f"part string, filter_order string, step int, {', '.join(f'{r} bigint' for r in _RESULTS)}")
