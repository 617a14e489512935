"""Products that share invoices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PRODUCT = "customer_product_id"


def bought_together(items: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` companions of each product that most typically share its invoices.

    ``share`` is the number of joint invoices over that of invoices with at least one of the two
    products, so a product that is on every invoice isn't everybody's companion.  Ties go to more
    joint invoices, then to the smaller id.  Returns count like sales; repeated rows change nothing.

    Pairs are formed within invoices and counted before they are shuffled, each pair once
    and not in both orders.  The work grows with the squared number of different products on an invoice.
    """
    baskets = items.where(F.col(PRODUCT).isNotNull() & F.col("transaction_id").isNotNull()).select(
        "transaction_id", PRODUCT).distinct()
    invoices = baskets.groupBy(PRODUCT).agg(F.count(F.lit(1)).alias("n"))
    first = baskets.withColumnRenamed(PRODUCT, "first")
    second = baskets.withColumnRenamed(PRODUCT, "second")
    pairs = first.join(second, "transaction_id").where("first < second").groupBy("first", "second").agg(
        F.count(F.lit(1)).alias("joint_invoices"))
    shares = pairs.join(invoices.select(F.col(PRODUCT).alias("first"), F.col("n").alias("n_first")), "first").join(
        invoices.select(F.col(PRODUCT).alias("second"), F.col("n").alias("n_second")), "second").withColumn(
        "share", F.col("joint_invoices") / (F.col("n_first") + F.col("n_second") - F.col("joint_invoices")))
    sides = F.array(F.struct(F.col("first").alias(PRODUCT), F.col("second").alias("companion_id")),
                    F.struct(F.col("second").alias(PRODUCT), F.col("first").alias("companion_id")))
    best = Window.partitionBy(PRODUCT).orderBy(F.desc("share"), F.desc("joint_invoices"), F.asc("companion_id"))
    return shares.select("joint_invoices", "share", F.inline(sides)).withColumn(
        "companion_rank", F.row_number().over(best)).where(F.col("companion_rank") <= k).select(
        PRODUCT, F.col("companion_rank").cast("bigint").alias("companion_rank"), "companion_id", "joint_invoices", "share")


BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT transaction_id, customer_product_id AS p FROM transaction_line_item
           WHERE customer_product_id IS NOT NULL AND transaction_id IS NOT NULL),
n AS (SELECT p, count(*) AS n FROM b GROUP BY p),
j AS (SELECT x.p, y.p AS q, count(*) AS joint FROM b x JOIN b y ON x.transaction_id = y.transaction_id AND x.p <> y.p
      GROUP BY ALL),
s AS (SELECT j.p, q, joint, joint / (n.n + m.n - joint) AS share FROM j JOIN n ON n.p = j.p JOIN n m ON m.p = q),
r AS (SELECT *, row_number() OVER (PARTITION BY p ORDER BY share DESC, joint DESC, q) AS i FROM s)
SELECT p AS customer_product_id, i AS companion_rank, q AS companion_id, joint AS joint_invoices, share FROM r WHERE i <= 5
"""
