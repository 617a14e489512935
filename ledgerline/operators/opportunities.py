"""Sales opportunities: accounts that pay less than their peers, and categories they do not buy yet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.money import TOTAL
from ledgerline.operators.ranking import rank_rows
from ledgerline.operators.skew import join_per_key

PRODUCT = "customer_product_id"


def _segments(accounts: DataFrame) -> DataFrame:
    """Each account once, with its segment."""
    return accounts.where("account_id is not null").groupBy("account_id").agg(F.any_value("segment").alias("segment"))


def pricing_opportunities(items: DataFrame, accounts: DataFrame) -> DataFrame:
    """Revenue of every account, and what it would have paid more at the middle price of its peers.

    An account's price for a product is its revenue per unit there, returns left out.
    Its peers are the accounts of its segment (null is one) that bought the product; of n
    prices in ascending order the one at position ceil(n / 2) is the peer price.

    The middle price comes from one distributed sort of all prices: a group of peers lies
    there in a row, so the position of its middle follows from its start and size, and
    no group is gathered, however many accounts buy a product.
    """
    sales = items.where(f"order_quantity > 0 and line_total is not null and {PRODUCT} is not null").groupBy(
        "account_id", PRODUCT).agg(F.sum("order_quantity").alias("units"), F.sum("line_total").alias("revenue"))
    # Whole ten-thousandths divided once, so that equal prices are equal numbers.
    price = (F.col("revenue") * 10_000).cast("double") / F.col("units")
    priced = rank_rows(sales.join(_segments(accounts), "account_id").withColumn("price", price), [
        F.asc(PRODUCT), F.asc_nulls_first("segment"), F.asc("price"), F.asc("account_id")], "place")
    groups = priced.groupBy(PRODUCT, "segment").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    middles = groups.select(PRODUCT, "segment", "n", F.expr("first + (n + 1) div 2 - 1").alias("place")).join(
        priced.select("place", F.col("price").alias("peer_price")), "place").drop("place")
    gap = F.greatest(F.col("peer_price") - F.col("price"), F.lit(0.0)) / 10_000
    return join_per_key(priced, middles, [PRODUCT, "segment"], "n", priced.count()).groupBy("account_id").agg(
        F.sum("revenue").cast(TOTAL).alias("revenue"), F.sum(gap * F.col("units")).alias("shortfall"))


def cross_sell_opportunities(items: DataFrame, products: DataFrame, accounts: DataFrame,
                             categories: DataFrame) -> DataFrame:
    """Categories that an account never bought, though half of the buying accounts in its segment did.

    Products belong to the categories whose name equals theirs, outer spaces and case
    aside.  Any line item counts as bought.  Each segment's popular categories form one
    list, from which every account's own are taken away; both are no longer than the table of categories.
    """
    def folded(name: str):
        return F.lower(F.trim(name))

    names = categories.select("category_name", folded("category_name").alias("_folded")).distinct()
    catalog = products.select(PRODUCT, folded("category_name").alias("_folded")).distinct().join(names, "_folded").select(
        PRODUCT, "category_name").distinct()
    bought = items.select("account_id", PRODUCT).distinct().join(catalog, PRODUCT).groupBy("account_id").agg(
        F.collect_set("category_name").alias("bought"))
    buyers = bought.join(_segments(accounts), "account_id")
    sizes = buyers.groupBy("segment").agg(F.count(F.lit(1)).alias("segment_accounts"))
    shares = buyers.select("segment", F.explode("bought").alias("category_name")).groupBy("segment", "category_name").agg(
        F.count(F.lit(1)).alias("segment_buyers"))
    popular = shares.join(sizes.withColumnRenamed("segment", "_segment"), F.col("segment").eqNullSafe(F.col("_segment"))).where(
        "segment_buyers * 2 >= segment_accounts").groupBy("segment").agg(
        F.any_value("segment_accounts").alias("segment_accounts"),
        F.collect_list(F.struct("category_name", "segment_buyers")).alias("popular"))
    both = join_per_key(buyers, popular, ["segment"], "segment_accounts", buyers.count())
    missing = F.filter("popular", lambda c: ~F.array_contains("bought", c["category_name"]))
    return both.select("account_id", "segment_accounts", F.inline(missing)).select(
        "account_id", "category_name", "segment_buyers", "segment_accounts")


PRICING_OPPORTUNITIES_SQL = """
WITH a AS (SELECT DISTINCT account_id, segment FROM account),
p AS (SELECT t.account_id, a.segment, t.customer_product_id, sum(order_quantity) AS units, sum(line_total) AS revenue,
             sum(line_total)::DOUBLE / sum(order_quantity) AS price
      FROM transaction_line_item t JOIN a ON t.account_id = a.account_id
      WHERE order_quantity > 0 AND line_total IS NOT NULL AND customer_product_id IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_product_id, segment ORDER BY price) AS i,
             count(*) OVER (PARTITION BY customer_product_id, segment) AS n FROM p),
m AS (SELECT *, max(CASE WHEN i = (n + 1) // 2 THEN price END) OVER (PARTITION BY customer_product_id, segment) AS peer FROM r)
SELECT account_id, sum(revenue)::DECIMAL(28,4) AS revenue, sum(greatest(peer - price, 0) * units) AS shortfall
FROM m GROUP BY account_id
"""

CROSS_SELL_OPPORTUNITIES_SQL = """
WITH b AS (SELECT DISTINCT a.account_id, a.segment, c.category_name
           FROM transaction_line_item t JOIN product_data p ON t.customer_product_id = p.customer_product_id
           JOIN product_category c ON lower(trim(p.category_name, ' ')) = lower(trim(c.category_name, ' '))
           JOIN account a ON t.account_id = a.account_id),
n AS (SELECT segment, count(DISTINCT account_id) AS segment_accounts FROM b GROUP BY segment),
s AS (SELECT b.segment, category_name, count(*) AS segment_buyers, any_value(segment_accounts) AS segment_accounts
      FROM b JOIN n ON b.segment IS NOT DISTINCT FROM n.segment GROUP BY b.segment, category_name)
SELECT x.account_id, s.category_name, s.segment_buyers, s.segment_accounts
FROM (SELECT DISTINCT account_id, segment FROM b) x JOIN s ON x.segment IS NOT DISTINCT FROM s.segment
WHERE 2 * segment_buyers >= segment_accounts
  AND NOT EXISTS (SELECT 1 FROM b WHERE b.account_id = x.account_id AND b.category_name = s.category_name)
"""
