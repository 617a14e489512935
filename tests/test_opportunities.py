"""Pricing and cross-selling opportunities against plain Python, on invented sales with nulls, repeats and ties."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from ledgerline.operators import opportunities
from tests.fixtures import ITEM_COLUMNS, PRODUCT_COLUMNS

ACCOUNTS = [(i, f"Account {i}", [None, "SMB", "Enterprise"][i % 3], "DE", None) for i in range(1, 60)]
ACCOUNT_COLUMNS = "account_id bigint, account_name string, segment string, country_code string, created_at timestamp_ntz"


def sales(seed):
    """Half of the lines name product P0; prices repeat often."""
    rng, day = random.Random(seed), dt.datetime(2024, 5, 1)
    rows = []
    for i in range(3000):
        units = rng.choice([None, -1, 0, 1, 2, 3, 6])
        total = None if rng.random() < 0.02 else Decimal(rng.choice([1, 2, 3])) * (units or 1)
        product = rng.choice(["P0", f"P{rng.randrange(12)}", f"P{rng.randrange(12)}" if i % 50 else None])
        rows.append((f"T{i}", f"I{i // 3}", rng.choice([None, 99, *range(1, 59)]), product, units, Decimal(1), total, day, day, "f"))
    return rows + rows[:40]


def test_shortfall_equals_sorting_every_group_of_peers(spark):
    rows = sales(1)
    segments = {a[0]: a[2] for a in ACCOUNTS}
    accounts = ACCOUNTS + [ACCOUNTS[0]] * 3  # one account repeated
    units, revenue, peers = defaultdict(int), defaultdict(Decimal), defaultdict(list)
    for _, _, account, product, n, _, total, *_ in rows:
        if account in segments and product and n and n > 0 and total is not None:
            units[account, product] += n
            revenue[account, product] += total
    for account, product in units:
        peers[segments[account], product].append(float(revenue[account, product] / units[account, product]))
    expected = defaultdict(lambda: [Decimal(0), 0.0])
    for (account, product), n in units.items():
        group = sorted(peers[segments[account], product])
        gap = group[(len(group) + 1) // 2 - 1] - float(revenue[account, product] / n)
        expected[account][0] += revenue[account, product]
        expected[account][1] += max(gap, 0) * n
    result = opportunities.pricing_opportunities(
        spark.createDataFrame(rows, ITEM_COLUMNS), spark.createDataFrame(accounts, ACCOUNT_COLUMNS)).collect()
    assert {r.account_id: r.revenue for r in result} == {a: v[0] for a, v in expected.items()}
    assert {r.account_id: r.shortfall for r in result} == pytest.approx({a: v[1] for a, v in expected.items()})
    assert sum(r.shortfall for r in result) > 0


def test_missing_categories_equal_set_differences_and_repeats_change_nothing(spark):
    rows = [r for r in sales(2) if (r[2] or 0) % 7 or r[3] == "P0"]
    names = ["Retail", "Office", "Garden", "Tools"]
    products = [(f"P{i}", "x", [" retail", "OFFICE ", "Garden", "Tools", None, "Toys"][i % 6], None, None, None, None) for i in range(12)]
    categories = [(n, "d", None) for n in names]
    of_product = {p[0]: next((n for n in names if n.lower() == (p[2] or "").strip().lower()), None) for p in products}
    segments = {a[0]: a[2] for a in ACCOUNTS}
    bought = defaultdict(set)
    for row in rows:
        if row[2] in segments and of_product.get(row[3]):
            bought[row[2]].add(of_product[row[3]])
    expected = set()
    for account, own in bought.items():
        group = [b for a, b in bought.items() if segments[a] == segments[account]]
        for name in set(names) - own:
            buyers = sum(name in b for b in group)
            if 2 * buyers >= len(group):
                expected.add((account, name, buyers, len(group)))
    assert expected
    for times in (1, 2):
        result = opportunities.cross_sell_opportunities(
            spark.createDataFrame(rows * times, ITEM_COLUMNS), spark.createDataFrame(products * times, PRODUCT_COLUMNS),
            spark.createDataFrame(ACCOUNTS * times, ACCOUNT_COLUMNS),
            spark.createDataFrame(categories, "category_name string, department string, description string"))
        assert {tuple(r) for r in result.collect()} == expected
