"""Comparing two versions of a table against plain Python sets."""

import random

from ledgerline.operators.compare import compare_versions

COLUMNS = "id string, text string, amount decimal(18,4), n bigint"
NAMES = ["id", "text", "amount", "n"]


def brute(old, new):
    result = set()
    for key in {r[0] for r in old + new}:
        a, b = {r for r in old if r[0] == key}, {r for r in new if r[0] == key}
        if a and b and a != b:
            names = [name for i, name in enumerate(NAMES) if {r[i] for r in a} != {r[i] for r in b}]
            result.add((key, "changed", ",".join(names)))
        elif a != b:
            result.add((key, "removed" if a else "added", None))
    return result


def test_changes_equal_set_differences_and_follow_the_order_of_the_loads(spark):
    rng = random.Random(5)

    def version():
        return [(rng.choice([None, *map(str, range(40))]), rng.choice([None, "a", "A", "a ", "null"]), None, rng.randrange(2))
                for _ in range(90)]

    old, new = version(), version()
    new += old[:30] * 2
    old += [("x", "p", None, 1), ("x", "q", None, 2)]
    new += [("x", "p", None, 2), ("x", "q", None, 1)]  # only the combinations differ
    a, b = spark.createDataFrame(old, COLUMNS), spark.createDataFrame(new, COLUMNS)
    found = {tuple(r) for r in compare_versions(a, b, "id").collect()}
    assert found == brute(old, new) and ("x", "changed", "") in found
    assert len({change for _, change, _ in found}) == 3
    swapped = {"added": "removed", "removed": "added", "changed": "changed"}
    assert {tuple(r) for r in compare_versions(b, a, "id").collect()} == {(k, swapped[c], names) for k, c, names in found}
    assert compare_versions(a, a.union(a), "id").count() == 0
