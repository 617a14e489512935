"""Marts on made-up tables with repeats, nulls, refunds, orphans and ties."""

from decimal import Decimal

from ledgerline.operators import marts
from tests.fixtures import frames


def test_product_totals_multiply_repeats_and_drop_unmatched(spark):
    items, products, _ = frames(spark)
    got = {r["customer_product_id"]: (r["total_units_sold"], r["total_revenue"])
           for r in marts.top_selling_products(items, products).collect()}
    assert got == {"P2": (2, Decimal("200")), "P1": (3, Decimal("30")), "P3": (None, Decimal("5")),
                   "P4": (3, Decimal("-6"))}


def test_product_totals_are_sorted_by_revenue(spark):
    items, products, _ = frames(spark)
    ids = [r["customer_product_id"] for r in marts.top_selling_products(items, products).collect()]
    assert ids == ["P2", "P1", "P3", "P4"]


def test_supplier_totals_credit_every_lookup_row(spark):
    items, products, lookup = frames(spark)
    totals = marts.top_selling_products(items, products, ordered=False)
    got = [tuple(r) for r in marts.top_selling_suppliers(totals, lookup).collect()]
    assert got == [("Acme", Decimal("230")), ("Bolt", Decimal("30")), (None, Decimal("5"))]
    counts = {r["supplier_name"]: r["product_count"] for r in marts.sum_by_supplier(totals, lookup).collect()}
    assert counts == {"Acme": 2, "Bolt": 1, None: 1}


def test_filter_is_exact(spark):
    _, products, _ = frames(spark)
    got = sorted(r["customer_product_id"] for r in marts.filter_equals(products, "category_name", "Retail").collect())
    assert got == ["P1", "P4"]


def test_ties_keep_the_smallest_names(spark):
    rows = [(f"Supplier {i:02d}", Decimal("10")) for i in range(12, 0, -1)]
    totals = spark.createDataFrame([(f"P{i}", f"K{i}", v) for i, (_, v) in enumerate(rows)],
                                   "customer_product_id string, sku string, total_revenue decimal(28,4)")
    lookup = spark.createDataFrame([(f"K{i}", "x", n) for i, (n, _) in enumerate(rows)],
                                   "sku string, supplier_id string, supplier_name string")
    got = [r["supplier_name"] for r in marts.top_selling_suppliers(totals, lookup).collect()]
    assert got == [f"Supplier {i:02d}" for i in range(1, 11)]


def test_ranks_are_distinct_and_ordered(spark):
    items, products, _ = frames(spark)
    totals = marts.top_selling_products(items, products, ordered=False).repartition(3)
    ranked = marts.sort_by_revenue(totals).collect()
    assert [r["revenue_rank"] for r in ranked] == [1, 2, 3, 4]
    assert [r["customer_product_id"] for r in ranked] == ["P2", "P1", "P3", "P4"]


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    from ledgerline.sources.tables import read_table
    items = read_table(spark, sf0001, "transaction_line_item")
    products = read_table(spark, sf0001, "product_data")
    one = sorted(tuple(r) for r in marts.top_selling_products(items, products, ordered=False).collect())
    many = sorted(tuple(r) for r in marts.top_selling_products(items.repartition(7), products.repartition(5),
                                                               ordered=False).collect())
    assert one == many
