"""Revenue reports over line items, the catalog and accounts.

As in the marts, line items are aggregated per join key before any join, so
the join input is one row per product (or account) and skewed keys are
absorbed by map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import GRAND_TOTAL, TOTAL, scaled_sum
from ledgerline.functions.ordering import revenue_first
from ledgerline.operators.marts import catalog_versions
from ledgerline.operators.skew import join_per_key


def _product_sales(items: DataFrame, extra_keys: list = ()) -> DataFrame:
    return (items.where(F.col("customer_product_id").isNotNull())
            .groupBy("customer_product_id", *extra_keys)
            .agg(F.count(F.lit(1)).alias("_lines"),
                 F.sum("order_quantity").alias("_units"),
                 F.sum("line_total").alias("_revenue")))


def revenue_by_category(items: DataFrame, products: DataFrame) -> DataFrame:
    """Pairs, units and revenue per category over matched (line, product row) pairs."""
    paired = _product_sales(items).join(catalog_versions(products, ["customer_product_id", "category_name"]),
                                        "customer_product_id")
    return paired.groupBy("category_name").agg(
        F.sum(F.col("_lines") * F.col("_copies")).alias("line_count"),
        F.sum(F.col("_units") * F.col("_copies")).alias("total_units_sold"),
        scaled_sum("_revenue", "_copies", TOTAL).alias("total_revenue"),
    )


def revenue_by_department(items: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Pairs, units and revenue per department of the category table.

    Categories are matched by exact name; catalog categories the table does
    not list (other case, padding, null) form the null department.
    ``category_count`` counts the distinct catalog category values behind each
    department's revenue.
    """
    per_category = revenue_by_category(items, products)
    departments = categories.groupBy("category_name").agg(F.min("department").alias("department"))
    return per_category.join(departments, "category_name", "left").groupBy("department").agg(
        F.sum("line_count").alias("line_count"),
        F.sum("total_units_sold").alias("total_units_sold"),
        F.sum("total_revenue").cast(TOTAL).alias("total_revenue"),
        F.count(F.lit(1)).alias("category_count"),
    )


def top_products_per_category(totals: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` highest-revenue product totals in each category.

    ``row_number() <= k`` is planned with a partial group limit before the
    shuffle, so each map task forwards at most ``k`` rows per category.
    """
    order = revenue_first("total_revenue", ["customer_product_id", "product_name", "sku"])
    w = Window.partitionBy("category_name").orderBy(*order)
    return (totals.withColumn("rank_in_category", F.row_number().over(w))
            .where(F.col("rank_in_category") <= k)
            .select("category_name", F.col("rank_in_category").cast("bigint").alias("rank_in_category"),
                    "customer_product_id", "product_name", "sku", "total_revenue"))


def daily_revenue(items: DataFrame) -> DataFrame:
    """Rows, units and revenue per sales day (UTC date of the sale, not of arrival)."""
    return items.groupBy(F.to_date("transaction_ts").alias("sales_date")).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("order_quantity").alias("total_units_sold"),
        F.sum("line_total").cast(TOTAL).alias("total_revenue"),
    )


def monthly_category_revenue(items: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per (month, category), with month subtotals and a grand total.

    ``level`` tells the rows apart: 'category' for detail rows (whose category
    may itself be null), 'month' for subtotals, 'all' for the grand total.
    """
    month = F.trunc(F.to_date("transaction_ts"), "MM").alias("month")
    paired = _product_sales(items, [month]).join(
        catalog_versions(products, ["customer_product_id", "category_name"]), "customer_product_id")
    rolled = paired.rollup("month", "category_name").agg(
        F.sum(F.col("_lines") * F.col("_copies")).alias("line_count"),
        scaled_sum("_revenue", "_copies", TOTAL).alias("total_revenue"),
        F.grouping_id().alias("_gid"),
    )
    level = (F.when(F.col("_gid") == 0, "category").when(F.col("_gid") == 1, "month").otherwise("all"))
    return rolled.select(level.alias("level"), "month", "category_name", "line_count", "total_revenue")


def returns_by_product_month(items: DataFrame) -> DataFrame:
    """Returned units and refunded amounts per product id and sales month.

    A return is a line with negative ``order_quantity``; a refund is a line
    with negative ``line_total``.  Both are summed as positive numbers; rows
    of each month and product with neither are left out.
    """
    month = F.trunc(F.to_date("transaction_ts"), "MM").alias("month")
    returned = F.col("order_quantity") < 0
    refunded = F.col("line_total") < 0
    rows = items.where(returned | refunded)
    return rows.groupBy("customer_product_id", month).agg(
        F.count_if(returned).alias("return_lines"),
        F.coalesce(F.sum(F.when(returned, -F.col("order_quantity"))), F.lit(0)).cast("bigint").alias("returned_units"),
        F.count_if(refunded).alias("refund_lines"),
        F.coalesce(F.sum(F.when(refunded, -F.col("line_total"))), F.lit(0)).cast(TOTAL).alias("refunded_amount"),
    )


def unique_accounts(accounts: DataFrame, columns: list[str]) -> DataFrame:
    """One row per account id; repeated account rows are identical copies."""
    return accounts.groupBy("account_id").agg(*[F.min(c).alias(c) for c in columns])


def account_revenue(items: DataFrame, accounts: DataFrame) -> DataFrame:
    """Rows, invoices, revenue and first/last sale per buying account, with its name."""
    per_account = items.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("transaction_id").alias("invoice_count"),
        F.sum("line_total").cast(TOTAL).alias("total_revenue"),
        F.min("transaction_ts").alias("first_sale"),
        F.max("transaction_ts").alias("last_sale"),
    )
    names = unique_accounts(accounts.where(F.col("account_id").isNotNull()), ["account_name"])
    return per_account.join(names, "account_id", "left").select(
        "account_id", "account_name", "line_count", "invoice_count", "total_revenue", "first_sale", "last_sale")


def account_first_purchase(items: DataFrame) -> DataFrame:
    """Each buying account's first sale: when, which invoice and product, and its month.

    The first line is the earliest ``transaction_ts``; ties go to the smallest
    line id, then the smallest product id (nulls last).  One aggregation with
    ``min_by`` over that order, so a large account is combined map-side.
    """
    order = F.struct(F.col("transaction_ts"),
                     F.col("transaction_line_item_id").isNull(), F.col("transaction_line_item_id"),
                     F.col("customer_product_id").isNull(), F.col("customer_product_id"))
    first = items.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.min("transaction_ts").alias("first_sale"),
        F.min_by("transaction_id", order).alias("first_invoice"),
        F.min_by("customer_product_id", order).alias("first_product_id"),
        F.count(F.lit(1)).alias("line_count"))
    return first.select("account_id", "first_sale", F.trunc(F.to_date("first_sale"), "MM").alias("first_month"),
                        "first_invoice", "first_product_id", "line_count")


def new_accounts_by_month(items: DataFrame) -> DataFrame:
    """Accounts whose first purchase falls in each month, with their lines and revenue in that month.

    Line items are summed per (account, month) before meeting the one row per
    account of first months, so the join is account-sized.
    """
    month = F.trunc(F.to_date("transaction_ts"), "MM")
    per_month = items.where(F.col("account_id").isNotNull()).groupBy("account_id", month.alias("month")).agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("line_total").alias("_revenue"))
    first = per_month.groupBy("account_id").agg(F.min("month").alias("month"))
    return per_month.join(first, ["account_id", "month"]).groupBy("month").agg(
        F.count(F.lit(1)).alias("new_accounts"),
        F.sum("_lines").alias("first_month_lines"),
        F.sum("_revenue").cast(TOTAL).alias("first_month_revenue"))


def account_retention(items: DataFrame) -> DataFrame:
    """Per monthly cohort of new accounts: how many bought again in a later month.

    Three aggregations, each combined map-side: distinct (account, month)
    pairs, then per account its first month and number of months, then per
    first month.
    """
    month = F.trunc(F.to_date("transaction_ts"), "MM")
    months = items.where(F.col("account_id").isNotNull()).select("account_id", month.alias("month")).distinct()
    per_account = months.groupBy("account_id").agg(F.min("month").alias("cohort_month"),
                                                   F.count(F.lit(1)).alias("_months"))
    cohorts = per_account.groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("new_accounts"),
        F.count_if(F.col("_months") > 1).alias("repeat_accounts"))
    return cohorts.withColumn("repeat_share", (F.col("repeat_accounts") / F.col("new_accounts")).cast("double"))


def revenue_by_country_segment(items: DataFrame, accounts: DataFrame) -> DataFrame:
    """Accounts with sales, lines and revenue per (country, segment) of known accounts."""
    per_account = items.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("line_total").alias("_revenue"))
    known = unique_accounts(accounts, ["country_code", "segment"])
    return per_account.join(known, "account_id").groupBy("country_code", "segment").agg(
        F.count(F.lit(1)).alias("account_count"),
        F.sum("_lines").alias("line_count"),
        F.sum("_revenue").cast(TOTAL).alias("total_revenue"),
    )


def invoice_totals(items: DataFrame) -> DataFrame:
    """Lines, distinct products, units, revenue and time span per invoice."""
    return items.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("customer_product_id").alias("distinct_products"),
        F.sum("order_quantity").alias("total_units_sold"),
        F.sum("line_total").cast(TOTAL).alias("total_revenue"),
        F.min("transaction_ts").alias("first_ts"),
        F.max("transaction_ts").alias("last_ts"),
    )


def arrival_vs_sale_revenue(items: DataFrame) -> DataFrame:
    """Lines and revenue per UTC day by sale date and by arrival date, and how much late rows shift.

    Every line item counts once on its sale day and once on its arrival day; a day
    without lines of one kind has 0 of them and no revenue.
    """
    days = items.select("line_total", F.inline(F.array(
        F.struct(F.to_date("transaction_ts").alias("calendar_date"), F.lit(True).alias("sold")),
        F.struct(F.to_date("received_at").alias("calendar_date"), F.lit(False).alias("sold")))))
    sold, arrived = F.when(F.col("sold"), F.col("line_total")), F.when(~F.col("sold"), F.col("line_total"))
    return days.where("calendar_date is not null").groupBy("calendar_date").agg(
        F.count_if("sold").alias("sale_lines"), F.sum(sold).cast(TOTAL).alias("sale_revenue"),
        F.count_if(~F.col("sold")).alias("arrival_lines"), F.sum(arrived).cast(TOTAL).alias("arrival_revenue")
    ).withColumn("revenue_shift", (F.coalesce("arrival_revenue", F.lit(0)) - F.coalesce("sale_revenue", F.lit(0))).cast(TOTAL))


def product_margins(items: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue less cost of the units sold per catalog product, and its sales below cost.

    A product's cost is its one distinct non-null ``unit_cost``; without one, or with
    several, its margin and sales below cost are unknown.  Lines lacking a quantity or
    an amount are left out; returns lower the sums.
    """
    costs = products.where("customer_product_id is not null").groupBy("customer_product_id").agg(
        F.when(F.min("unit_cost") == F.max("unit_cost"), F.min("unit_cost")).alias("unit_cost"))
    lines = items.where("customer_product_id is not null and order_quantity is not null and line_total is not null").select(
        "customer_product_id", "order_quantity", "line_total")
    sold = lines.groupBy("customer_product_id").agg(F.count(F.lit(1)).alias("_lines"))
    priced = join_per_key(lines, costs.join(sold, "customer_product_id"), ["customer_product_id"], "_lines", lines.count())
    below = (F.col("order_quantity") > 0) & (F.col("line_total") < F.col("order_quantity") * F.col("unit_cost"))
    totals = priced.groupBy("customer_product_id", "unit_cost").agg(
        F.sum("order_quantity").alias("units_sold"), F.sum("line_total").cast(TOTAL).alias("revenue"),
        F.count_if(below).alias("_below"))
    return totals.select(
        "customer_product_id", "unit_cost", "units_sold", "revenue",
        (F.col("revenue") - F.col("units_sold") * F.col("unit_cost")).cast(GRAND_TOTAL).alias("margin"),
        F.when(F.col("unit_cost").isNotNull(), F.col("_below")).alias("below_cost_lines"))


# Expected-result SQL (DuckDB).

_PAIRS = ("FROM transaction_line_item t JOIN product_data p "
          "ON t.customer_product_id = p.customer_product_id")

REVENUE_BY_CATEGORY_SQL = f"""
SELECT p.category_name, count(*)::BIGINT AS line_count, sum(t.order_quantity)::BIGINT AS total_units_sold,
       sum(t.line_total)::DECIMAL(28,4) AS total_revenue
{_PAIRS} GROUP BY p.category_name
"""

REVENUE_BY_DEPARTMENT_SQL = f"""
WITH d AS (SELECT category_name, min(department) AS department FROM product_category GROUP BY 1)
SELECT d.department, count(*)::BIGINT AS line_count, sum(t.order_quantity)::BIGINT AS total_units_sold,
       sum(t.line_total)::DECIMAL(28,4) AS total_revenue, count(DISTINCT p.category_name)::BIGINT
         + max(CASE WHEN p.category_name IS NULL THEN 1 ELSE 0 END)::BIGINT AS category_count
{_PAIRS} LEFT JOIN d ON p.category_name = d.category_name
GROUP BY d.department
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = """
WITH ps AS (
  SELECT t.customer_product_id, p.product_name, p.sku, p.category_name,
         sum(t.line_total)::DECIMAL(28,4) AS total_revenue
  FROM transaction_line_item t JOIN product_data p ON t.customer_product_id = p.customer_product_id
  GROUP BY 1, 2, 3, 4),
r AS (
  SELECT *, row_number() OVER (PARTITION BY category_name ORDER BY total_revenue DESC NULLS LAST,
         customer_product_id NULLS LAST, product_name NULLS LAST, sku NULLS LAST) AS rk FROM ps)
SELECT category_name, rk::BIGINT AS rank_in_category, customer_product_id, product_name, sku, total_revenue
FROM r WHERE rk <= 3
"""

DAILY_REVENUE_SQL = """
SELECT CAST(transaction_ts AS DATE) AS sales_date, count(*)::BIGINT AS line_count,
       sum(order_quantity)::BIGINT AS total_units_sold, sum(line_total)::DECIMAL(28,4) AS total_revenue
FROM transaction_line_item GROUP BY 1
"""

MONTHLY_CATEGORY_REVENUE_SQL = f"""
SELECT CASE grouping(date_trunc('month', t.transaction_ts)::DATE, p.category_name)
         WHEN 0 THEN 'category' WHEN 1 THEN 'month' ELSE 'all' END AS level,
       date_trunc('month', t.transaction_ts)::DATE AS month, p.category_name,
       count(*)::BIGINT AS line_count, sum(t.line_total)::DECIMAL(28,4) AS total_revenue
{_PAIRS}
GROUP BY ROLLUP (date_trunc('month', t.transaction_ts)::DATE, p.category_name)
"""

RETURNS_BY_PRODUCT_MONTH_SQL = """
SELECT customer_product_id, date_trunc('month', transaction_ts)::DATE AS month,
       count(*) FILTER (WHERE order_quantity < 0)::BIGINT AS return_lines,
       coalesce(sum(-order_quantity) FILTER (WHERE order_quantity < 0), 0)::BIGINT AS returned_units,
       count(*) FILTER (WHERE line_total < 0)::BIGINT AS refund_lines,
       coalesce(sum(-line_total) FILTER (WHERE line_total < 0), 0)::DECIMAL(28,4) AS refunded_amount
FROM transaction_line_item WHERE order_quantity < 0 OR line_total < 0
GROUP BY 1, 2
"""

ACCOUNT_REVENUE_SQL = """
WITH a AS (SELECT account_id, min(account_name) AS account_name FROM account GROUP BY account_id)
SELECT t.account_id, a.account_name, count(*)::BIGINT AS line_count,
       count(DISTINCT t.transaction_id)::BIGINT AS invoice_count,
       sum(t.line_total)::DECIMAL(28,4) AS total_revenue,
       min(t.transaction_ts) AS first_sale, max(t.transaction_ts) AS last_sale
FROM transaction_line_item t LEFT JOIN a ON t.account_id = a.account_id
GROUP BY t.account_id, a.account_name
"""

ACCOUNT_FIRST_PURCHASE_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY transaction_ts,
           transaction_line_item_id NULLS LAST, customer_product_id NULLS LAST) AS rk,
         count(*) OVER (PARTITION BY account_id) AS n
  FROM transaction_line_item WHERE account_id IS NOT NULL)
SELECT account_id, transaction_ts AS first_sale, date_trunc('month', transaction_ts)::DATE AS first_month,
       transaction_id AS first_invoice, customer_product_id AS first_product_id, n::BIGINT AS line_count
FROM ranked WHERE rk = 1
"""

NEW_ACCOUNTS_BY_MONTH_SQL = """
WITH m AS (SELECT account_id, date_trunc('month', transaction_ts)::DATE AS month, line_total
           FROM transaction_line_item WHERE account_id IS NOT NULL),
f AS (SELECT account_id, min(month) AS month FROM m GROUP BY account_id)
SELECT f.month, count(DISTINCT f.account_id)::BIGINT AS new_accounts, count(*)::BIGINT AS first_month_lines,
       sum(m.line_total)::DECIMAL(28,4) AS first_month_revenue
FROM m JOIN f ON m.account_id = f.account_id AND m.month = f.month
GROUP BY f.month
"""

ACCOUNT_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT account_id, date_trunc('month', transaction_ts)::DATE AS month
           FROM transaction_line_item WHERE account_id IS NOT NULL),
a AS (SELECT account_id, min(month) AS cohort_month, count(*) AS months FROM m GROUP BY account_id)
SELECT cohort_month, count(*)::BIGINT AS new_accounts,
       count(*) FILTER (WHERE months > 1)::BIGINT AS repeat_accounts,
       (count(*) FILTER (WHERE months > 1))::DOUBLE / count(*) AS repeat_share
FROM a GROUP BY cohort_month
"""

REVENUE_BY_COUNTRY_SEGMENT_SQL = """
WITH a AS (SELECT account_id, min(country_code) AS country_code, min(segment) AS segment
           FROM account GROUP BY account_id)
SELECT a.country_code, a.segment, count(DISTINCT t.account_id)::BIGINT AS account_count,
       count(*)::BIGINT AS line_count, sum(t.line_total)::DECIMAL(28,4) AS total_revenue
FROM transaction_line_item t JOIN a ON t.account_id = a.account_id
GROUP BY a.country_code, a.segment
"""

INVOICE_TOTALS_SQL = """
SELECT transaction_id, count(*)::BIGINT AS line_count,
       count(DISTINCT customer_product_id)::BIGINT AS distinct_products,
       sum(order_quantity)::BIGINT AS total_units_sold, sum(line_total)::DECIMAL(28,4) AS total_revenue,
       min(transaction_ts) AS first_ts, max(transaction_ts) AS last_ts
FROM transaction_line_item GROUP BY transaction_id
"""

ARRIVAL_VS_SALE_REVENUE_SQL = """
WITH d AS (SELECT transaction_ts::DATE AS calendar_date, line_total AS sold, NULL AS arrived, 1 AS s, 0 AS a
           FROM transaction_line_item
           UNION ALL SELECT received_at::DATE, NULL, line_total, 0, 1 FROM transaction_line_item)
SELECT calendar_date, sum(s)::BIGINT AS sale_lines, sum(sold)::DECIMAL(28,4) AS sale_revenue,
       sum(a)::BIGINT AS arrival_lines, sum(arrived)::DECIMAL(28,4) AS arrival_revenue,
       (coalesce(sum(arrived), 0) - coalesce(sum(sold), 0))::DECIMAL(28,4) AS revenue_shift
FROM d GROUP BY calendar_date
"""

PRODUCT_MARGINS_SQL = """
WITH c AS (SELECT customer_product_id, CASE WHEN count(DISTINCT unit_cost) = 1 THEN min(unit_cost) END AS unit_cost
           FROM product_data GROUP BY customer_product_id)
SELECT t.customer_product_id, c.unit_cost, sum(order_quantity)::BIGINT AS units_sold, sum(line_total)::DECIMAL(28,4) AS revenue,
       (sum(line_total) - sum(order_quantity)::BIGINT * c.unit_cost)::DECIMAL(38,4) AS margin,
       CASE WHEN c.unit_cost IS NOT NULL
            THEN count(*) FILTER (WHERE order_quantity > 0 AND line_total < order_quantity * c.unit_cost) END AS below_cost_lines
FROM transaction_line_item t JOIN c ON t.customer_product_id = c.customer_product_id
WHERE order_quantity IS NOT NULL AND line_total IS NOT NULL GROUP BY t.customer_product_id, c.unit_cost
"""
