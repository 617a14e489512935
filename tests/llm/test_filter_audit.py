"""Filter figures against filters really applied one after another, in every order."""

import re
from collections import Counter
from itertools import permutations

from ledgerline.llm import filter_audit
from tests.llm.samples import DOCS, ODD, prose


def failures(rows):
    """The filters that each row (id, text) fails."""
    out = []
    for doc, text in rows:
        text = text or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(found) < 50, "B": 100 * len(set(found)) < 65 * len(found),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": any(other < doc and (t or "") == text for other, t in rows)}
        out.append({f for f, failed in fails.items() if failed})
    return out


def test_every_order_equals_applying_the_filters_in_turn(spark):
    long, loud = " ".join(prose(1, 80)), " ".join(prose(2, 70)).upper()
    texts = [*ODD, "", long, long, long + " #1", loud, loud, "a b " * 40, long, "A" * 3, "é" * 60, " ".join(prose(3, 49))]
    rows = [(i, t, "en", "pq"[i % 2] if i % 5 else (None, "")[i % 2], 1, "x") for i, t in enumerate(texts)]
    marks = [(i, i % 3 % 2, int(i % 4 == 0)) for i in range(0, len(texts), 2)] + [(99, 1, 1), (3, None, None)]
    result = filter_audit.audit(spark.createDataFrame(rows, DOCS), spark.createDataFrame(
        marks, "doc_id bigint, quality int, toxic int")).collect()
    failed, good, toxic = failures([r[:2] for r in rows]), {m[0] for m in marks if m[1] == 1}, {m[0] for m in marks if m[2] == 1}

    expected, over_orders = {}, Counter()
    for part in {r[3] or "" for r in rows}:
        members = [r[0] for r in rows if (r[3] or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = members
            for step, name in enumerate(order, 1):
                gone = [i for i in left if name in failed[i]]
                failing = [i for i in members if name in failed[i]]
                left = [i for i in left if i not in gone]
                over_orders[part, name] += len(gone)
                expected[part, order, step] = (len(left), len(gone), len(failing) - len(gone),
                                               sum(failed[i] == {name} for i in members), len(good & set(gone)), len(toxic & set(gone)))
    assert len(result) == len(expected) == 3 * 600
    for r in result:
        assert tuple(r[3:9]) == expected[r.part, r.filter_order, r.step]
        assert r.shapley == over_orders[r.part, r.filter_order[r.step - 1]]


def test_no_documents_no_labels_and_repeated_or_missing_ids(spark):
    none = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert filter_audit.audit(spark.createDataFrame([], DOCS), none).count() == 0
    rows = [(1, "a", "en", "s", 1, "x")] * 2 + [(None, "a", "en", "s", 1, "x")]
    cells = filter_audit.count_outcomes(spark.createDataFrame(rows, DOCS), none)
    assert {r.cell & 1: r.documents for r in cells.collect()} == {0: 1, 1: 2}  # one original, two copies
