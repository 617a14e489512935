"""Forecasts, revenue changes and shared invoices against plain Python, on invented sales with nulls, returns and repeats."""

import datetime as dt
import os
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import baskets, forecast, revenue_change
from ledgerline.plans import reports
from tests.conftest import data_root
from tests.fixtures import ITEM_COLUMNS

DECEMBER = dt.date(2024, 12, 1)
ACCOUNT_COLUMNS = "account_id bigint, account_name string, segment string, country_code string, created_at timestamp_ntz"


def sales(seed, n=2500):
    """Invented lines of 2023 and 2024; half name one product, one is sold from October 2024 on only."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        product = rng.choice(["P0", f"P{rng.randrange(9)}", None if i % 40 == 0 else f"P{rng.randrange(9)}"])
        start = dt.datetime(2024, 10, 1) if product == "P8" else dt.datetime(2023, 6, 1)
        day = start + (dt.datetime(2025, 1, 1) - start) * rng.random()
        units = rng.choice([None, -2, 1, 1, 2, 3, 5])
        total = None if i % 90 == 0 else Decimal(rng.randrange(1, 9)) * (units or 1)
        rows.append((f"T{i}", f"I{i // 4}", rng.choice([None, 99, 1, 2, 3, 4]), product, units, Decimal(1), total, day, day, "f"))
    return rows + rows[:30]


def test_forecast_equals_the_best_mean_of_past_months(spark):
    rows = sales(3)
    units = defaultdict(lambda: defaultdict(int))
    for row in rows:
        if row[3]:
            units[row[3]][(2024 - row[7].year) * 12 + 12 - row[7].month] += row[4] or 0

    def mean(months, skipped, window):
        window = min(window, max(months) - skipped)
        return max(sum(months.get(skipped + i, 0) for i in range(1, window + 1)) / window, 0)

    known = {p: dict(m) for p, m in units.items() if max(m) > 0}
    errors = {w: sum(abs(mean(m, t, w) - m.get(t, 0)) for m in known.values() for t in (1, 2, 3) if max(m) > t)
              for w in forecast.WINDOWS}
    best = min(errors, key=errors.get)
    result = forecast.forecast_units(spark.createDataFrame(rows, ITEM_COLUMNS), DECEMBER).collect()
    assert {r.customer_product_id: r.predicted_units for r in result} == pytest.approx(
        {p: mean(m, 0, best) for p, m in known.items()})
    assert {r.customer_product_id: (r.last_month_units, r.actual_units) for r in result} == {
        p: (m.get(1, 0), m.get(0, 0)) for p, m in known.items()}


def test_later_sales_leave_the_forecast_as_it_is(spark):
    items = spark.createDataFrame(sales(4), ITEM_COLUMNS)
    past = items.where(F.col("transaction_ts") < F.lit(DECEMBER))
    columns = ["customer_product_id", "predicted_units", "last_month_units"]
    whole = {tuple(r) for r in forecast.forecast_units(items, DECEMBER).select(columns).collect()}
    assert whole == {tuple(r) for r in forecast.forecast_units(past, DECEMBER).select(columns).collect()}


def test_forecast_beats_repeating_the_last_month(spark):
    rows = reports.forecast_demand(spark, os.path.join(data_root(), "sf0.01")).collect()
    tested = [r for r in rows if r.forecast_month == DECEMBER]
    error = sum(abs(r.predicted_units - r.actual_units) for r in tested)
    assert tested and error <= 0.9 * sum(abs(r.last_month_units - r.actual_units) for r in tested)
    assert all(r.actual_units is None and r.predicted_units >= 0 for r in rows if r.forecast_month != DECEMBER)


def test_effects_add_up_to_the_change_of_revenue(spark):
    accounts = [(1, "a", "SMB", "DE", None), (2, "b", None, "DE", None), (3, "c", "Enterprise", "FR", None)] * 2
    result = revenue_change.price_volume_mix(spark.createDataFrame(sales(5), ITEM_COLUMNS), spark.createDataFrame(
        accounts, ACCOUNT_COLUMNS), "2024-07-01 00:00:00").collect()
    assert {r.segment for r in result} == {None, "SMB", "Enterprise"}
    for r in result:
        assert r.price_effect + r.volume_effect + r.assortment_effect == pytest.approx(float(r.revenue_2 - r.revenue_1))
    assert any(r.assortment_effect for r in result)


def test_companions_equal_sets_of_invoices_and_repeats_change_nothing(spark):
    rows = sales(6, 400)
    invoices = defaultdict(set)
    for row in rows:
        if row[3]:
            invoices[row[3]].add(row[1])
    expected = set()
    for product, own in invoices.items():
        found = [(-len(own & other) / len(own | other), -len(own & other), name)
                 for name, other in invoices.items() if name != product and own & other]
        expected |= {(product, i, name, -n, -share) for i, (share, n, name) in enumerate(sorted(found)[:5], 1)}
    for times in (1, 2):
        assert {tuple(r) for r in baskets.bought_together(spark.createDataFrame(rows * times, ITEM_COLUMNS)).collect()} == expected


def test_no_sales_give_no_rows(spark):
    items, accounts = spark.createDataFrame([], ITEM_COLUMNS), spark.createDataFrame([], ACCOUNT_COLUMNS)
    assert baskets.bought_together(items).count() == 0
    assert forecast.forecast_demand(items, DECEMBER, dt.date(2025, 1, 1)).count() == 0
    assert revenue_change.price_volume_mix(items, accounts, "2024-07-01 00:00:00").count() == 0
