"""Sales marts: revenue per product and per supplier.

Line items are the big table and one product can hold a tenth of them, so the
jobs aggregate line items per product id *before* joining the catalog
(partial aggregation on the map side, then one row per product).  A catalog
row repeated ``k`` times multiplies its product's sales by ``k``, exactly as
the row-level inner join would; the join therefore only ever sees one row per
(product id, catalog version), and a hot product cannot overload one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import GRAND_TOTAL, TOTAL, scaled_sum
from ledgerline.functions.ordering import revenue_first
from ledgerline.operators import enrich
from ledgerline.operators.ranking import rank_rows

PRODUCT_KEYS = ["customer_product_id", "product_name", "sku", "category_name"]
PRODUCT_TOTAL_COLUMNS = PRODUCT_KEYS + ["total_units_sold", "total_revenue"]


def join_sales_products(items: DataFrame, products: DataFrame) -> DataFrame:
    """Every (line item, product row) pair with equal non-null product id.

    Repeated rows on either side multiply; lines without a product drop out.
    """
    left = items.select("transaction_line_item_id", "customer_product_id", "order_quantity", "line_total")
    right = products.select("customer_product_id", "product_name", "sku", "category_name")
    return left.join(right, "customer_product_id", "inner").select(
        "transaction_line_item_id", "customer_product_id", "order_quantity", "line_total",
        "product_name", "sku", "category_name")


def sum_by_product(items: DataFrame) -> DataFrame:
    """Rows, units and revenue per product id of the line items (null id is a group)."""
    return items.groupBy("customer_product_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("order_quantity").alias("total_units_sold"),
        F.sum("line_total").cast(TOTAL).alias("total_revenue"),
    )


def catalog_versions(products: DataFrame, keys: list[str]) -> DataFrame:
    """Catalog rows counted per ``keys`` (which start with the product id).

    Partitioned by product id, so the join with per-product sales needs no
    second shuffle of this side.
    """
    return (products.where(F.col("customer_product_id").isNotNull())
            .select(*keys)
            .repartition("customer_product_id")
            .groupBy(*keys).agg(F.count(F.lit(1)).alias("_copies")))


def top_selling_products(items: DataFrame, products: DataFrame, ordered: bool = True) -> DataFrame:
    """Units and revenue for every product group with sales, highest revenue first.

    Groups are (customer_product_id, product_name, sku, category_name) as
    stored, nulls forming groups.  No limit, despite the name.
    """
    sales = sum_by_product(items.where(F.col("customer_product_id").isNotNull()))
    versions = catalog_versions(products, PRODUCT_KEYS)
    totals = sales.join(versions, "customer_product_id", "inner").select(
        *PRODUCT_KEYS,
        (F.col("total_units_sold") * F.col("_copies")).alias("total_units_sold"),
        (F.col("total_revenue") * F.col("_copies")).cast(TOTAL).alias("total_revenue"),
    )
    return totals.orderBy(*revenue_first("total_revenue", PRODUCT_KEYS)) if ordered else totals


def join_sku_suppliers(totals: DataFrame, lookup: DataFrame) -> DataFrame:
    """Every (product total, lookup row) pair with equal non-null SKU."""
    left = totals.select("customer_product_id", "sku", "total_revenue")
    right = lookup.select("sku", "supplier_id", "supplier_name")
    return left.join(right, "sku", "inner").select(
        "customer_product_id", "sku", "total_revenue", "supplier_id", "supplier_name")


def sum_by_supplier(totals: DataFrame, lookup: DataFrame) -> DataFrame:
    """Revenue per supplier name over all (product total, lookup row) pairs.

    Product totals are first summed per SKU and lookup rows counted per
    (SKU, supplier name); the pair-level sums follow by multiplication, so the
    join is one row per SKU on the left.
    """
    per_sku = totals.where(F.col("sku").isNotNull()).groupBy("sku").agg(
        F.sum("total_revenue").alias("_sku_revenue"),
        F.count(F.lit(1)).alias("_sku_totals"),
    )
    names = lookup.where(F.col("sku").isNotNull()).groupBy("sku", "supplier_name").agg(
        F.count(F.lit(1)).alias("_rows"))
    return per_sku.join(names, "sku", "inner").groupBy("supplier_name").agg(
        scaled_sum("_sku_revenue", "_rows", GRAND_TOTAL).alias("total_supplier_revenue"),
        F.sum(F.col("_sku_totals") * F.col("_rows")).alias("product_count"),
    )


def supplier_revenue_share(totals: DataFrame, lookup: DataFrame) -> DataFrame:
    """Each supplier name's credited revenue and its share of all credited and of all product revenue.

    Because a SKU with several lookup rows credits its full revenue to each,
    credited revenue can exceed product revenue; ``share_of_product_revenue``
    shows by how much.  The two grand totals are single numbers, computed
    first in one job.
    """
    per_supplier = sum_by_supplier(totals, lookup)
    grand = (per_supplier.agg(F.sum("total_supplier_revenue").cast(GRAND_TOTAL).alias("total"))
             .select(F.lit("credited").alias("kind"), "total")
             .unionByName(totals.agg(F.sum("total_revenue").cast(GRAND_TOTAL).alias("total"))
                          .select(F.lit("product").alias("kind"), "total")))
    sums = {r["kind"]: r["total"] for r in grand.collect()}
    credited, product = sums.get("credited"), sums.get("product")

    def share(total):
        if total is None or total == 0:
            return F.lit(None).cast("double")
        return (F.col("total_supplier_revenue").cast("double") / F.lit(float(total)))

    return per_supplier.select("supplier_name", "total_supplier_revenue",
                               share(credited).alias("share_of_credited_revenue"),
                               share(product).alias("share_of_product_revenue"))


def top_selling_suppliers(totals: DataFrame, lookup: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` supplier names with the most revenue (ties by name, nulls last)."""
    return (sum_by_supplier(totals, lookup)
            .orderBy(*revenue_first("total_supplier_revenue", ["supplier_name"]))
            .limit(k)
            .select("supplier_name", "total_supplier_revenue"))


def sort_by_revenue(totals: DataFrame) -> DataFrame:
    """Product totals with a distinct 1-based ``revenue_rank``, in rank order.

    The ranked rows already come out in rank order (partitions in order, rows
    in order within each), so no second sort is needed.
    """
    ranked = rank_rows(totals.select(*PRODUCT_TOTAL_COLUMNS),
                       revenue_first("total_revenue", PRODUCT_KEYS), "revenue_rank")
    return ranked.select(*PRODUCT_TOTAL_COLUMNS, "revenue_rank")


def top_k(totals: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-revenue product totals with their rank.

    Planned as a per-partition top-k followed by a merge of ``k`` rows per
    partition, never a full sort.
    """
    order = revenue_first("total_revenue", PRODUCT_KEYS)
    best = totals.select(*PRODUCT_TOTAL_COLUMNS).orderBy(*order).limit(k)
    return best.withColumn("revenue_rank", F.row_number().over(Window.orderBy(*order)).cast("bigint")) \
        .orderBy("revenue_rank")


def revenue_by_tag(items: DataFrame, enriched: DataFrame) -> DataFrame:
    """Products, lines and revenue behind every single tag of the enriched products.

    Each pair of a line item and a product row counts in full for every distinct tag of
    the row.  Sales are summed per product before they meet the tags.
    """
    tagged = enriched.select("customer_product_id", F.explode(enrich.single_tags("llm_tags")).alias("tag")).groupBy(
        "customer_product_id", "tag").agg(F.count(F.lit(1)).alias("_copies"))
    return sum_by_product(items).join(tagged, "customer_product_id").groupBy("tag").agg(
        F.count(F.lit(1)).alias("product_count"), F.sum(F.col("line_count") * F.col("_copies")).alias("line_count"),
        scaled_sum("total_revenue", "_copies", TOTAL).alias("total_revenue"))


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly (case and spaces count)."""
    return df.where(F.col(column) == F.lit(value))


# Expected-result SQL (DuckDB) stating what each mart returns, over tables named as
# the inputs.

JOIN_SALES_PRODUCTS_SQL = """
SELECT t.transaction_line_item_id, t.customer_product_id, t.order_quantity, t.line_total,
       p.product_name, p.sku, p.category_name
FROM transaction_line_item t JOIN product_data p ON t.customer_product_id = p.customer_product_id
"""

SUM_BY_PRODUCT_SQL = """
SELECT customer_product_id, count(*)::BIGINT AS line_count,
       sum(order_quantity)::BIGINT AS total_units_sold,
       sum(line_total)::DECIMAL(28,4) AS total_revenue
FROM transaction_line_item GROUP BY customer_product_id
"""

TOP_SELLING_PRODUCTS_SQL = """
SELECT t.customer_product_id, p.product_name, p.sku, p.category_name,
       sum(t.order_quantity)::BIGINT AS total_units_sold,
       sum(t.line_total)::DECIMAL(28,4) AS total_revenue
FROM transaction_line_item t JOIN product_data p ON t.customer_product_id = p.customer_product_id
GROUP BY t.customer_product_id, p.product_name, p.sku, p.category_name
ORDER BY total_revenue DESC NULLS LAST, 1 NULLS LAST, 2 NULLS LAST, 3 NULLS LAST, 4 NULLS LAST
"""

_PRODUCT_TOTALS_CTE = "WITH ps AS (" + TOP_SELLING_PRODUCTS_SQL + ")"

JOIN_SKU_SUPPLIERS_SQL = _PRODUCT_TOTALS_CTE + """
SELECT ps.customer_product_id, ps.sku, ps.total_revenue, s.supplier_id, s.supplier_name
FROM ps JOIN supplier_sku_lookup s ON ps.sku = s.sku
"""

SUM_BY_SUPPLIER_SQL = _PRODUCT_TOTALS_CTE + """
SELECT s.supplier_name, sum(ps.total_revenue)::DECIMAL(38,4) AS total_supplier_revenue,
       count(*)::BIGINT AS product_count
FROM ps JOIN supplier_sku_lookup s ON ps.sku = s.sku
GROUP BY s.supplier_name
"""

TOP_SELLING_SUPPLIERS_SQL = _PRODUCT_TOTALS_CTE + """
SELECT s.supplier_name, sum(ps.total_revenue)::DECIMAL(38,4) AS total_supplier_revenue
FROM ps JOIN supplier_sku_lookup s ON ps.sku = s.sku
GROUP BY s.supplier_name
ORDER BY total_supplier_revenue DESC NULLS LAST, supplier_name NULLS LAST
LIMIT 10
"""

SUPPLIER_REVENUE_SHARE_SQL = _PRODUCT_TOTALS_CTE + """,
s AS (SELECT s.supplier_name, sum(ps.total_revenue)::DECIMAL(38,4) AS total_supplier_revenue
      FROM ps JOIN supplier_sku_lookup s ON ps.sku = s.sku GROUP BY s.supplier_name)
SELECT supplier_name, total_supplier_revenue,
       total_supplier_revenue::DOUBLE / (SELECT sum(total_supplier_revenue) FROM s)::DOUBLE
         AS share_of_credited_revenue,
       total_supplier_revenue::DOUBLE / (SELECT sum(total_revenue) FROM ps)::DOUBLE AS share_of_product_revenue
FROM s
"""

SORT_BY_REVENUE_SQL = _PRODUCT_TOTALS_CTE + """
SELECT *, row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, customer_product_id NULLS LAST,
       product_name NULLS LAST, sku NULLS LAST, category_name NULLS LAST)::BIGINT AS revenue_rank
FROM ps ORDER BY revenue_rank
"""

TOP_K_SQL = "SELECT * FROM (" + SORT_BY_REVENUE_SQL + ") WHERE revenue_rank <= 10 ORDER BY revenue_rank"

FILTER_EQUALS_SQL = "SELECT * FROM product_data WHERE category_name = 'Retail'"

#: The tags are the long words of the descriptions, as a simple stand-in for a model finds them.
REVENUE_BY_TAG_SQL = """
WITH p AS (SELECT row_number() OVER () AS i, customer_product_id,
                  unnest(list_distinct(list_transform(list_filter(
                      regexp_extract_all(description, '[A-Za-z]+'), lambda w: length(w) >= 4), lambda w: lower(w)))) AS tag
           FROM product_data)
SELECT p.tag, count(DISTINCT t.customer_product_id) AS product_count, count(*) AS line_count,
       sum(t.line_total)::DECIMAL(28,4) AS total_revenue
FROM transaction_line_item t JOIN p ON t.customer_product_id = p.customer_product_id GROUP BY p.tag
"""
