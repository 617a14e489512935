"""Read-only report jobs over a folder of input tables.

Each job takes a session and the folder holding the input tables
(``<folder>/<table>.parquet``) and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import (analytics, approx, audit, baskets, classify, forecast, marts, opportunities, quality,
                                  revenue_change)
from ledgerline.sources.tables import INPUT_COLUMNS, INPUT_TABLES, read_table, read_tables


def _items(spark, root, columns=None):
    return read_table(spark, root, "transaction_line_item", columns)


def _products(spark, root, columns=None):
    return read_table(spark, root, "product_data", columns)


def product_totals(spark: SparkSession, root: str, ordered: bool = False) -> DataFrame:
    """Units and revenue per product group (unordered unless ``ordered``)."""
    return marts.top_selling_products(_items(spark, root), _products(spark, root), ordered=ordered)


# Marts and their parts.

def join_sales_products(spark: SparkSession, root: str) -> DataFrame:
    """Every (line item, catalog row) pair with equal product id."""
    return marts.join_sales_products(_items(spark, root), _products(spark, root))


def sum_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Rows, units and revenue per product id of the line items, before any join."""
    return marts.sum_by_product(_items(spark, root))


def top_selling_products(spark: SparkSession, root: str) -> DataFrame:
    """Units and revenue of every product group with sales, highest revenue first."""
    return product_totals(spark, root, ordered=True)


def join_sku_suppliers(spark: SparkSession, root: str) -> DataFrame:
    """Every (product total, supplier lookup row) pair with equal SKU."""
    return marts.join_sku_suppliers(product_totals(spark, root), read_table(spark, root, "supplier_sku_lookup"))


def sum_by_supplier(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and pairs per supplier name over all product totals."""
    return marts.sum_by_supplier(product_totals(spark, root), read_table(spark, root, "supplier_sku_lookup"))


def top_selling_suppliers(spark: SparkSession, root: str) -> DataFrame:
    """The ten supplier names with the most revenue."""
    return marts.top_selling_suppliers(product_totals(spark, root), read_table(spark, root, "supplier_sku_lookup"))


def supplier_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    """Supplier revenue with its share of credited and of product revenue."""
    return marts.supplier_revenue_share(product_totals(spark, root), read_table(spark, root, "supplier_sku_lookup"))


def sort_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Product totals with a distinct revenue rank, in rank order."""
    return marts.sort_by_revenue(product_totals(spark, root))


def top_k(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest-revenue product totals with their rank."""
    return marts.top_k(product_totals(spark, root), 10)


def filter_equals(spark: SparkSession, root: str, category: str = "Retail") -> DataFrame:
    """Catalog rows of one category, compared exactly."""
    return marts.filter_equals(_products(spark, root), "category_name", category)


def scan_table(spark: SparkSession, root: str) -> DataFrame:
    """The catalog's id, SKU and description columns exactly as stored."""
    return read_table(spark, root, "product_data", ["customer_product_id", "sku", "description"])


# Revenue reports.

def revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Pairs, units and revenue per catalog category."""
    return analytics.revenue_by_category(_items(spark, root), _products(spark, root))


def revenue_by_department(spark: SparkSession, root: str) -> DataFrame:
    """Pairs, units and revenue per department of the category table."""
    return analytics.revenue_by_department(_items(spark, root), _products(spark, root),
                                           read_table(spark, root, "product_category"))


def top_products_per_category(spark: SparkSession, root: str) -> DataFrame:
    """The three highest-revenue product totals in each category."""
    return analytics.top_products_per_category(product_totals(spark, root), 3)


def daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Rows, units and revenue per sales day."""
    return analytics.daily_revenue(_items(spark, root))


def monthly_category_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per month and category with month subtotals and a grand total."""
    return analytics.monthly_category_revenue(_items(spark, root), _products(spark, root))


def returns_by_product_month(spark: SparkSession, root: str) -> DataFrame:
    """Returned units and refunded amounts per product and month."""
    return analytics.returns_by_product_month(_items(spark, root))


def account_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Rows, invoices, revenue and first/last sale per buying account."""
    return analytics.account_revenue(_items(spark, root), read_table(spark, root, "account"))


def account_first_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Each buying account's first sale, invoice, product and month."""
    return analytics.account_first_purchase(_items(spark, root))


def new_accounts_by_month(spark: SparkSession, root: str) -> DataFrame:
    """New buying accounts per month with their first-month lines and revenue."""
    return analytics.new_accounts_by_month(_items(spark, root))


def account_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per monthly cohort of new accounts, how many bought again in a later month."""
    return analytics.account_retention(_items(spark, root))


def revenue_by_country_segment(spark: SparkSession, root: str) -> DataFrame:
    """Accounts, lines and revenue per account country and segment."""
    return analytics.revenue_by_country_segment(_items(spark, root), read_table(spark, root, "account"))


def arrival_vs_sale_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per day by sale date and by arrival date, side by side."""
    return analytics.arrival_vs_sale_revenue(_items(spark, root))


def product_margins(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, cost and margin per catalog product, with its sales below cost."""
    return analytics.product_margins(_items(spark, root), _products(spark, root))


def pricing_opportunities(spark: SparkSession, root: str) -> DataFrame:
    """Which accounts pay less than their peers for the same products, and how much does it cost?"""
    return opportunities.pricing_opportunities(_items(spark, root), read_table(spark, root, "account"))


def cross_sell_opportunities(spark: SparkSession, root: str) -> DataFrame:
    """Categories that an account never bought although half of its segment's buyers did."""
    return opportunities.cross_sell_opportunities(
        _items(spark, root), _products(spark, root), read_table(spark, root, "account"),
        read_table(spark, root, "product_category"))


def invoice_totals(spark: SparkSession, root: str) -> DataFrame:
    """Lines, products, units, revenue and time span per invoice."""
    return analytics.invoice_totals(_items(spark, root))


# Audits and profiles.

def audit_nulls(spark: SparkSession, root: str) -> DataFrame:
    """Whether line_total holds a null (true fails the audit)."""
    return audit.audit_nulls(_items(spark, root), "line_total")


def audit_unique(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct ids and whether the line ids are unique."""
    return audit.audit_unique(_items(spark, root), "transaction_line_item_id")


def audit_gate(spark: SparkSession, root: str) -> DataFrame:
    """The load gate's two checks on the line items, with the overall verdict."""
    return audit.audit_gate(_items(spark, root), "transaction_line_item")


def count_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows of every input table."""
    return audit.count_rows(read_tables(spark, root, INPUT_TABLES))


def count_distinct_values(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct values of every line-item column."""
    return audit.count_distinct_values(_items(spark, root))


def count_nulls(spark: SparkSession, root: str) -> DataFrame:
    """Nulls in every column of every input table."""
    return audit.count_nulls(read_tables(spark, root, INPUT_TABLES))


def profile_columns(spark: SparkSession, root: str) -> DataFrame:
    """Rows, nulls, exact distinct values and null fraction of every column."""
    return audit.profile_columns(read_tables(spark, root, INPUT_TABLES))


def approx_profile_columns(spark: SparkSession, root: str) -> DataFrame:
    """Rows and nulls with sketched distinct counts for every column."""
    return audit.approx_profile_columns(read_tables(spark, root, INPUT_TABLES))


# Row-level quality reports.

def find_duplicate_ids(spark: SparkSession, root: str) -> DataFrame:
    """Line ids on several rows, with their number of distinct versions."""
    return quality.find_duplicate_ids(_items(spark, root))


def repeated_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeated rows of every input table."""
    return quality.repeated_rows_report(read_tables(spark, root, INPUT_TABLES))


def dedupe_line_items(spark: SparkSession, root: str) -> DataFrame:
    """One row per line id: the version received last."""
    return quality.dedupe_line_items(_items(spark, root))


def orphan_line_items(spark: SparkSession, root: str) -> DataFrame:
    """Lines and revenue per product id missing from the catalog."""
    return quality.orphan_line_items(_items(spark, root), _products(spark, root))


def unsold_products(spark: SparkSession, root: str) -> DataFrame:
    """Catalog product ids no line item names."""
    return quality.unsold_products(_items(spark, root), _products(spark, root))


def unknown_categories(spark: SparkSession, root: str) -> DataFrame:
    """Catalog category values the category table does not list exactly."""
    return quality.unknown_categories(_products(spark, root), read_table(spark, root, "product_category"))


def sku_supplier_fanout(spark: SparkSession, root: str) -> DataFrame:
    """SKUs whose lookup rows name several suppliers."""
    return quality.sku_supplier_fanout(read_table(spark, root, "supplier_sku_lookup"))


def product_catalog_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Product ids on several catalog rows, with their versions."""
    return quality.product_catalog_conflicts(_products(spark, root))


def late_rows_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Per landing file: lines, lines over a day late, largest delay."""
    return quality.late_rows_by_file(_items(spark, root))


# Expected-result SQL (DuckDB) for the multi-table reports, generated from the
# stored column lists.

def _q(name: str) -> str:
    return '"' + name + '"'


COUNT_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*)::BIGINT AS row_count FROM {t}" for t in INPUT_TABLES)

COUNT_NULLS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {_q(c)} IS NULL)::BIGINT AS null_count "
    f"FROM {t}" for t in INPUT_TABLES for c in INPUT_COLUMNS[t])

COUNT_DISTINCT_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {_q(c)})::BIGINT AS distinct_count FROM transaction_line_item"
    for c in INPUT_COLUMNS["transaction_line_item"])

PROFILE_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*)::BIGINT AS row_count, "
    f"count(*) FILTER (WHERE {_q(c)} IS NULL)::BIGINT AS null_count, "
    f"count(DISTINCT {_q(c)})::BIGINT AS distinct_count, "
    f"CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) FILTER (WHERE {_q(c)} IS NULL))::DOUBLE / count(*) END "
    f"AS null_fraction FROM {t}" for t in INPUT_TABLES for c in INPUT_COLUMNS[t])

REPEATED_ROWS_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t})::BIGINT AS row_count, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t}))::BIGINT AS distinct_rows, "
    f"((SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})))::BIGINT AS repeated"
    for t in INPUT_TABLES)

SCAN_TABLE_SQL = "SELECT customer_product_id, sku, description FROM product_data"


# Estimates and predictions.

def approx_revenue_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile line amount per category."""
    return approx.approx_revenue_quantiles(_items(spark, root), _products(spark, root))


def approx_distinct_buyers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct buying accounts per product id."""
    return approx.approx_distinct_buyers(_items(spark, root))


def classify_missing_categories(spark: SparkSession, root: str) -> DataFrame:
    """Predicted categories for held-out and uncategorized catalog rows."""
    return classify.classify_missing_categories(_products(spark, root), read_table(spark, root, "product_category"))


def forecast_demand(spark: SparkSession, root: str) -> DataFrame:
    """Units per product forecast for December 2024, beside what was sold, and for January 2025."""
    return forecast.forecast_demand(_items(spark, root), dt.date(2024, 12, 1), dt.date(2025, 1, 1))


# Revenue changes and products bought together.

SECOND_HALF = "2024-07-01 00:00:00"

PRICE_VOLUME_MIX_SQL = revenue_change.price_volume_mix_sql(SECOND_HALF)


def price_volume_mix(spark: SparkSession, root: str) -> DataFrame:
    """What changed each segment's revenue from the first half of 2024 to the second."""
    return revenue_change.price_volume_mix(_items(spark, root), read_table(spark, root, "account"), SECOND_HALF)


def bought_together(spark: SparkSession, root: str) -> DataFrame:
    """The five products that most typically share a product's invoices."""
    return baskets.bought_together(_items(spark, root))
