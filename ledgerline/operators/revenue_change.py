"""Why revenue changed between two periods: prices, volumes, or the assortment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.money import GRAND_TOTAL

PRODUCT = "customer_product_id"


def price_volume_mix(items: DataFrame, accounts: DataFrame, second_period: str) -> DataFrame:
    """Revenue per account segment before and from ``second_period`` (a UTC time), and what explains the difference.

    A product with positive units in both periods changed its revenue by its price (at the
    new volume) and by its volume (at the old price).  What any other product gained or lost is
    the effect of the assortment.  The three add up to the whole change.

    Line items without a product, quantity or amount are left out.  Unknown accounts belong to the
    segment null; repeated rows of ``accounts`` change nothing.  Sales are summed per account
    and product before they meet the accounts.
    """
    late = F.col("transaction_ts") >= F.lit(second_period).cast("timestamp_ntz")

    def sums(source: str, name: str, to_type: str) -> list[Column]:
        return [F.coalesce(F.sum(F.when(when, F.col(source))), F.lit(0)).cast(to_type).alias(f"{name}_{i}")
                for i, when in ((1, ~late), (2, late))]

    segments = accounts.where("account_id is not null").groupBy("account_id").agg(F.any_value("segment").alias("segment"))
    sales = items.where(f"{PRODUCT} is not null and order_quantity is not null and line_total is not null").groupBy(
        "account_id", PRODUCT).agg(*sums("order_quantity", "units", "bigint"), *sums("line_total", "revenue", GRAND_TOTAL))
    totals = [F.sum(c).cast(t).alias(c) for c, t in (
        ("units_1", "bigint"), ("units_2", "bigint"), ("revenue_1", GRAND_TOTAL), ("revenue_2", GRAND_TOTAL))]
    products = sales.join(segments, "account_id", "left").groupBy("segment", PRODUCT).agg(*totals)

    lasting = (F.col("units_1") > 0) & (F.col("units_2") > 0)
    old, new = F.col("revenue_1").cast("double"), F.col("revenue_2").cast("double")
    at_old_price = old * F.col("units_2") / F.when(lasting, F.col("units_1"))

    def effect(of: Column, where: Column, name: str) -> Column:
        return F.coalesce(F.sum(F.when(where, of)), F.lit(0.0)).cast("double").alias(name)

    return products.groupBy("segment").agg(
        F.sum("revenue_1").cast(GRAND_TOTAL).alias("revenue_1"), F.sum("revenue_2").cast(GRAND_TOTAL).alias("revenue_2"),
        effect(new - at_old_price, lasting, "price_effect"), effect(at_old_price - old, lasting, "volume_effect"),
        effect(F.col("revenue_2") - F.col("revenue_1"), ~lasting, "assortment_effect"))


def price_volume_mix_sql(second_period: str) -> str:
    """The same for DuckDB, from prices per unit."""
    return f"""
WITH a AS (SELECT DISTINCT account_id, segment FROM account),
s AS (SELECT a.segment, t.customer_product_id, transaction_ts >= TIMESTAMP '{second_period}' AS late, order_quantity AS q, line_total AS r
      FROM transaction_line_item t LEFT JOIN a ON t.account_id = a.account_id
      WHERE t.customer_product_id IS NOT NULL AND order_quantity IS NOT NULL AND line_total IS NOT NULL),
p AS (SELECT segment, coalesce(sum(q) FILTER (NOT late), 0) AS u1, coalesce(sum(q) FILTER (late), 0) AS u2,
             coalesce(sum(r) FILTER (NOT late), 0) AS r1, coalesce(sum(r) FILTER (late), 0) AS r2
      FROM s GROUP BY segment, customer_product_id)
SELECT segment, sum(r1)::DECIMAL(38,4) AS revenue_1, sum(r2)::DECIMAL(38,4) AS revenue_2,
       coalesce(sum((r2::DOUBLE / u2 - r1::DOUBLE / u1) * u2) FILTER (u1 > 0 AND u2 > 0), 0) AS price_effect,
       coalesce(sum((u2 - u1) * (r1::DOUBLE / u1)) FILTER (u1 > 0 AND u2 > 0), 0) AS volume_effect,
       coalesce(sum(r2 - r1) FILTER (NOT (u1 > 0 AND u2 > 0)), 0)::DOUBLE AS assortment_effect
FROM p GROUP BY segment
"""
