"""Merging supplier ids and names: long chains, null and blank names, repeats, and expected-result SQL."""

import random
from decimal import Decimal

import pytest

from ledgerline.operators import components, suppliers
from ledgerline.plans import loading
from tests.fixtures import LOOKUP_COLUMNS
from tests.oracle import assert_matches

TOTALS = "sku string, total_revenue decimal(28,4)"


def test_a_chain_of_shared_ids_and_names_is_one_supplier(spark):
    chain = [row for i in range(40) for row in ((f"K{i}", f"S{i:02}", f" Name {i}"), (f"K{i}", f"S{i:02}", f"NAME {i + 1} "))]
    alone = [("K0", "X1", None), ("K1", "X2", " "), ("K1", "X3", ""), (None, "X4", "Other"), ("K1", None, "name 3")]
    rows = (chain + alone) * 2
    random.Random(0).shuffle(rows)
    lookup = spark.createDataFrame(rows, LOOKUP_COLUMNS)
    groups = suppliers.supplier_groups(lookup)
    assert {r.supplier_id: r.supplier_group for r in groups.collect()} == {
        **{f"S{i:02}": "S00" for i in range(40)}, **{f"X{i}": f"X{i}" for i in range(1, 5)}}
    totals = spark.createDataFrame([("K0", Decimal(5)), ("K0", Decimal(2)), ("K1", None), ("K2", Decimal(1)), (None, Decimal(9))], TOTALS)
    result = {r[0]: tuple(r[1:]) for r in suppliers.resolve_suppliers(totals, lookup, groups).collect()}
    assert result == {"S00": (40, 80, Decimal(8)), "X1": (1, 0, Decimal(7)), "X2": (1, 1, None), "X3": (1, 1, None), "X4": (1, 1, None)}


@pytest.mark.parametrize("seed", range(3))
def test_components_equal_a_search_of_random_links(spark, seed):
    rng = random.Random(seed)
    links = [(rng.randrange(150), rng.randrange(150)) for _ in range(90)] + [(3, i) for i in range(200, 260)] + [(7, 7), (None, 1)]
    neighbours = {}
    for a, b in links[:-1]:
        if a != b:
            neighbours.setdefault(a, set()).add(b)
            neighbours.setdefault(b, set()).add(a)

    def smallest(node):
        seen, todo = {node}, [node]
        while todo:
            new = neighbours[todo.pop()] - seen
            seen |= new
            todo += new
        return min(seen)

    found = components.connected(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {r.id: r.component for r in found} == {node: smallest(node) for node in neighbours}
    assert len(found) == len(neighbours)


def test_no_links(spark):
    assert components.connected(spark.createDataFrame([], "a string, b string")).count() == 0


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_suppliers_match_expected_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_matches(loading.resolve_suppliers(spark, root), suppliers.RESOLVE_SUPPLIERS_SQL, root)
