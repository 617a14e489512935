"""Sketch-based estimates: quantiles and distinct counts per group.

Both sketches are mergeable, so each task builds a partial sketch per group
and only sketches cross the shuffle: a group holding a third of the rows costs
no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Quantile sketch accuracy: rank error at most n / ACCURACY (0.01 % of n).
QUANTILE_ACCURACY = 10_000
#: HyperLogLog sketch size for distinct buyers: 2^12 buckets, about 1.6 %
#: relative error; small groups stay in the sketch's exact list mode.
BUYERS_LG_K = 12


def approx_revenue_quantiles(items: DataFrame, products: DataFrame,
                             quantiles: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Median, 90th and 99th percentile line amount per category over (line, product row) pairs.

    Each returned value is an amount of the group whose rank is within
    ``n / QUANTILE_ACCURACY`` of the exact rank.
    """
    pairs = items.where(F.col("line_total").isNotNull() & F.col("customer_product_id").isNotNull()) \
        .select("customer_product_id", "line_total") \
        .join(products.select("customer_product_id", "category_name"), "customer_product_id")
    sketch = F.percentile_approx("line_total", list(quantiles), QUANTILE_ACCURACY)
    per_category = pairs.groupBy("category_name").agg(F.count(F.lit(1)).alias("n"), sketch.alias("_q"))
    names = ["p50", "p90", "p99"]
    return per_category.select("category_name", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def approx_distinct_buyers(items: DataFrame) -> DataFrame:
    """Exact lines and an estimated number of distinct buying accounts per product id."""
    return items.groupBy("customer_product_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.hll_sketch_estimate(F.hll_sketch_agg("account_id", BUYERS_LG_K)).cast("double").alias("buyers_estimate"))
