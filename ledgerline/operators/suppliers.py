"""Finding the real suppliers behind supplier ids and name spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.money import GRAND_TOTAL
from ledgerline.operators.components import connected


def supplier_groups(lookup: DataFrame) -> DataFrame:
    """The ``supplier_group`` of every ``supplier_id``: the smallest id that it is linked to.

    Ids are linked by a common name, outer spaces and case aside, also through others;
    null and blank names link nothing, and rows without an id are left out.  Ids and
    names are both nodes of one graph, an id before every name, so rows that share a
    name are never paired with each other.
    """
    ids = lookup.where("supplier_id is not null")
    name = F.lower(F.trim("supplier_name"))
    links = ids.where(name != "").select(F.concat(F.lit("0"), "supplier_id").alias("a"), F.concat(F.lit("1"), name).alias("b"))
    linked = connected(links.distinct()).where(F.col("id").startswith("0")).select(
        F.substr("id", F.lit(2)).alias("supplier_id"), F.substr("component", F.lit(2)).alias("supplier_group"))
    return ids.select("supplier_id").distinct().join(linked, "supplier_id", "left").select(
        "supplier_id", F.coalesce("supplier_group", "supplier_id").alias("supplier_group"))


def resolve_suppliers(totals: DataFrame, lookup: DataFrame, groups: DataFrame) -> DataFrame:
    """Ids, name spellings and revenue of each real supplier, given :func:`supplier_groups`.

    A product total counts once for each supplier of its SKU, however many lookup rows
    or ids link them; the revenue is null without any amount.
    """
    members = lookup.select("sku", "supplier_id", "supplier_name").distinct().join(groups, "supplier_id")
    names = members.groupBy("supplier_group").agg(
        F.count_distinct("supplier_id").alias("supplier_ids"), F.count_distinct("supplier_name").alias("spellings"))
    per_sku = totals.where("sku is not null").groupBy("sku").agg(F.sum("total_revenue").alias("revenue"))
    revenue = members.select("sku", "supplier_group").distinct().join(per_sku, "sku").groupBy("supplier_group").agg(
        F.sum("revenue").cast(GRAND_TOTAL).alias("total_revenue"))
    return names.join(revenue, "supplier_group", "left").select(
        "supplier_group", "supplier_ids", "spellings", "total_revenue")


RESOLVE_SUPPLIERS_SQL = """
WITH RECURSIVE named AS (SELECT DISTINCT supplier_id, lower(trim(supplier_name, ' ')) AS name FROM supplier_sku_lookup),
pairs AS (SELECT DISTINCT a.supplier_id AS a, b.supplier_id AS b FROM named a JOIN named b ON a.name = b.name AND a.name <> ''),
reached AS (SELECT DISTINCT supplier_id AS a, supplier_id AS b FROM supplier_sku_lookup
            UNION SELECT r.a, p.b FROM reached r JOIN pairs p ON r.b = p.a),
groups AS (SELECT a AS supplier_id, min(b) AS supplier_group FROM reached GROUP BY a),
lookup AS (SELECT s.*, g.supplier_group FROM supplier_sku_lookup s JOIN groups g USING (supplier_id)),
ps AS (SELECT p.sku, sum(t.line_total) AS total_revenue
       FROM transaction_line_item t JOIN product_data p ON t.customer_product_id = p.customer_product_id GROUP BY p.sku),
revenue AS (SELECT l.supplier_group, sum(ps.total_revenue) AS total_revenue
            FROM (SELECT DISTINCT supplier_group, sku FROM lookup) l JOIN ps ON l.sku = ps.sku GROUP BY l.supplier_group)
SELECT l.supplier_group, count(DISTINCT l.supplier_id) AS supplier_ids, count(DISTINCT l.supplier_name) AS spellings,
       any_value(r.total_revenue)::DECIMAL(38,4) AS total_revenue
FROM lookup l LEFT JOIN revenue r ON l.supplier_group = r.supplier_group GROUP BY l.supplier_group
"""
