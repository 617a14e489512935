"""Row-level data-quality reports: duplicates, orphans, fan-outs, late rows.

Counting *versions* (distinct rows) per key is done in two aggregations:
first by the whole row, which spreads even a key that holds a third of the
table over every task, then by the key over partial counts.  No group is ever
collected into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import TOTAL
from ledgerline.session import reliable_checkpoint

LINE_ID = "transaction_line_item_id"


def versions_per_key(df: DataFrame, key: str) -> DataFrame:
    """Rows and distinct rows (nulls equal to nulls) per value of ``key``."""
    distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return distinct_rows.groupBy(key).agg(F.sum("_n").alias("occurrences"),
                                          F.count(F.lit(1)).alias("versions"))


def rows_of_repeated(df: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` (null included) is on two or more rows.

    Counting needs the key column alone, so only these few rows are ever grouped whole.
    """
    repeated = df.groupBy(F.col(key).alias("_repeated")).agg(F.count(F.lit(1)).alias("_n")).where("_n >= 2")
    return df.join(repeated, F.col(key).eqNullSafe(F.col("_repeated")), "left_semi")


def find_duplicate_ids(items: DataFrame, key: str = LINE_ID) -> DataFrame:
    """Non-null ids on two or more rows, with their number of distinct versions."""
    return versions_per_key(rows_of_repeated(items.where(F.col(key).isNotNull()), key), key)


def product_catalog_conflicts(products: DataFrame) -> DataFrame:
    """Product ids carried by several catalog rows, with their distinct versions."""
    return versions_per_key(rows_of_repeated(products, "customer_product_id"), "customer_product_id").select(
        "customer_product_id", F.col("occurrences").alias("product_rows"), "versions")


def repeated_rows(name: str, df: DataFrame) -> DataFrame:
    """Rows, distinct rows and exact repeats of one table."""
    counts = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return counts.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
                      F.count(F.lit(1)).alias("distinct_rows")).select(
        F.lit(name).alias("table_name"), "row_count", "distinct_rows",
        (F.col("row_count") - F.col("distinct_rows")).alias("repeated"))


def repeated_rows_report(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [repeated_rows(n, df) for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


QUARANTINE_COLUMNS = [LINE_ID, "line_total", "received_at", "source_file", "reason"]


def quarantine_line_items(items: DataFrame, share_repeated: bool = False) -> tuple[DataFrame, DataFrame]:
    """Split line items into (clean, quarantine).

    Reasons, in order: 'null_line_total', then 'null_id', then
    'conflicting_id' for every row of an id carried by two or more distinct
    rows.  Exact repeats of a clean row collapse into one clean row; the
    quarantine keeps every quarantined input row.  The clean table passes the
    load gate by construction.

    Only rows of repeated ids are compared whole; rows whose id occurs once are
    clean as they are.  With ``share_repeated`` the rows of repeated ids are written
    once to the reliable checkpoint folder, so writing both outputs finds them once.
    """
    null_total = items.where(F.col("line_total").isNull()).withColumn("reason", F.lit("null_line_total"))
    null_id = items.where(F.col("line_total").isNotNull() & F.col(LINE_ID).isNull()) \
        .withColumn("reason", F.lit("null_id"))
    rest = items.where(F.col("line_total").isNotNull() & F.col(LINE_ID).isNotNull())
    repeated = rows_of_repeated(rest, LINE_ID)
    if share_repeated:
        repeated = reliable_checkpoint(repeated)
    versions = repeated.groupBy(*items.columns).agg(F.count(F.lit(1)).alias("_n")).select(*items.columns)
    conflicted = versions.groupBy(LINE_ID).agg(F.count(F.lit(1)).alias("_versions")).where(
        F.col("_versions") >= 2).select(LINE_ID)
    conflicting = repeated.join(conflicted, LINE_ID, "left_semi").withColumn("reason", F.lit("conflicting_id"))
    once = rest.join(repeated.select(LINE_ID).distinct(), LINE_ID, "left_anti").select(*items.columns)
    clean = once.unionByName(versions.join(conflicted, LINE_ID, "left_anti").select(*items.columns))
    quarantine = (null_total.select(*QUARANTINE_COLUMNS)
                  .unionByName(null_id.select(*QUARANTINE_COLUMNS))
                  .unionByName(conflicting.select(*QUARANTINE_COLUMNS)))
    return clean, quarantine


def pick_one_per_id(items: DataFrame, received_first: str) -> DataFrame:
    """One row per non-null line id, chosen by a total order.

    ``received_first`` is 'latest' or 'earliest' on ``received_at``; ties go
    to the greatest ``line_total`` (null last), then the smallest
    ``source_file`` and ``transaction_id``, then the remaining columns, so the
    choice never depends on row order.  ``row_number() = 1`` is planned with a
    partial group limit before the shuffle, so a repeated id sends at most one
    row per task.
    """
    first = F.desc("received_at") if received_first == "latest" else F.asc("received_at")
    order = [first, F.desc_nulls_last("line_total"), F.asc_nulls_last("source_file"),
             F.asc_nulls_last("transaction_id")]
    order += [F.asc_nulls_last(c) for c in items.columns
              if c not in (LINE_ID, "received_at", "line_total", "source_file", "transaction_id")]
    w = Window.partitionBy(LINE_ID).orderBy(*order)
    return (items.where(F.col(LINE_ID).isNotNull())
            .withColumn("_pick", F.row_number().over(w))
            .where(F.col("_pick") == 1).drop("_pick"))


def dedupe_line_items(items: DataFrame) -> DataFrame:
    """Keep the version of each line id received last."""
    return pick_one_per_id(items, "latest")


def orphan_line_items(items: DataFrame, products: DataFrame) -> DataFrame:
    """Lines and revenue per non-null product id that the catalog lacks."""
    sales = items.where(F.col("customer_product_id").isNotNull()).groupBy("customer_product_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("line_total").cast(TOTAL).alias("total_revenue"))
    return sales.join(products.select("customer_product_id"), "customer_product_id", "left_anti")


def unsold_products(items: DataFrame, products: DataFrame) -> DataFrame:
    """Catalog product ids that no line item names, with their catalog rows."""
    sold = items.where(F.col("customer_product_id").isNotNull()).select("customer_product_id").distinct()
    catalog = products.groupBy("customer_product_id").agg(F.count(F.lit(1)).alias("product_rows"))
    return catalog.join(sold, "customer_product_id", "left_anti")


def unknown_categories(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Catalog category values not listed exactly in the category table."""
    used = products.where(F.col("category_name").isNotNull()).groupBy("category_name").agg(
        F.count(F.lit(1)).alias("product_rows"))
    unknown = used.join(categories.select("category_name"), "category_name", "left_anti")
    folded = categories.select(F.lower(F.trim("category_name")).alias("_folded")).distinct()
    return unknown.join(folded, F.lower(F.trim(unknown["category_name"])) == folded["_folded"], "left").select(
        "category_name", "product_rows", F.col("_folded").isNotNull().alias("matches_ignoring_case_and_spaces"))


def sku_supplier_fanout(lookup: DataFrame) -> DataFrame:
    """SKUs with two or more lookup rows or supplier names."""
    per_sku = lookup.where(F.col("sku").isNotNull()).groupBy("sku").agg(
        F.count(F.lit(1)).alias("lookup_rows"), F.count_distinct("supplier_name").alias("distinct_names"))
    return per_sku.where((F.col("lookup_rows") >= 2) | (F.col("distinct_names") >= 2))


_MICROS_PER_SECOND = 1_000_000
_DAY_MICROS = 86_400 * _MICROS_PER_SECOND


def late_rows_by_file(items: DataFrame) -> DataFrame:
    """Per landing file: lines, lines received over 24 h after the sale, largest delay."""
    delay = F.expr("timestampdiff(MICROSECOND, transaction_ts, received_at)")
    per_file = items.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(delay > F.lit(_DAY_MICROS)).alias("late_count"),
        F.max(delay).alias("_max_delay"))
    floor_seconds = (F.col("_max_delay") - F.pmod("_max_delay", F.lit(_MICROS_PER_SECOND))) / F.lit(_MICROS_PER_SECOND)
    return per_file.select("source_file", "line_count", "late_count",
                           floor_seconds.cast("bigint").alias("max_delay_seconds"))


# Expected-result SQL (DuckDB).

_LINE_COLUMNS = ("transaction_line_item_id, transaction_id, account_id, customer_product_id, order_quantity, "
                 "unit_price, line_total, transaction_ts, received_at, source_file")

FIND_DUPLICATE_IDS_SQL = f"""
WITH v AS (SELECT {_LINE_COLUMNS}, count(*) AS n FROM transaction_line_item
           WHERE transaction_line_item_id IS NOT NULL GROUP BY ALL)
SELECT transaction_line_item_id, sum(n)::BIGINT AS occurrences, count(*)::BIGINT AS versions
FROM v GROUP BY 1 HAVING sum(n) >= 2
"""

PRODUCT_CATALOG_CONFLICTS_SQL = """
WITH v AS (SELECT customer_product_id, product_name, category_name, sku, description, supplier_id, unit_cost,
                  count(*) AS n FROM product_data GROUP BY ALL)
SELECT customer_product_id, sum(n)::BIGINT AS product_rows, count(*)::BIGINT AS versions
FROM v GROUP BY 1 HAVING sum(n) >= 2
"""

QUARANTINE_LINE_ITEMS_SQL = f"""
WITH rest AS (SELECT * FROM transaction_line_item
              WHERE line_total IS NOT NULL AND transaction_line_item_id IS NOT NULL),
conflicted AS (SELECT transaction_line_item_id FROM (SELECT DISTINCT {_LINE_COLUMNS} FROM rest)
               GROUP BY 1 HAVING count(*) >= 2)
SELECT transaction_line_item_id, line_total, received_at, source_file, 'null_line_total' AS reason
FROM transaction_line_item WHERE line_total IS NULL
UNION ALL
SELECT transaction_line_item_id, line_total, received_at, source_file, 'null_id'
FROM transaction_line_item WHERE line_total IS NOT NULL AND transaction_line_item_id IS NULL
UNION ALL
SELECT transaction_line_item_id, line_total, received_at, source_file, 'conflicting_id'
FROM rest WHERE transaction_line_item_id IN (SELECT transaction_line_item_id FROM conflicted)
"""

DEDUPE_LINE_ITEMS_SQL = """
SELECT transaction_line_item_id, transaction_id, account_id, customer_product_id, order_quantity, unit_price,
       line_total, transaction_ts, received_at, source_file
FROM (SELECT *, row_number() OVER (PARTITION BY transaction_line_item_id ORDER BY received_at DESC,
        line_total DESC NULLS LAST, source_file NULLS LAST, transaction_id NULLS LAST, account_id NULLS LAST,
        customer_product_id NULLS LAST, order_quantity NULLS LAST, unit_price NULLS LAST,
        transaction_ts NULLS LAST) AS rk
      FROM transaction_line_item WHERE transaction_line_item_id IS NOT NULL)
WHERE rk = 1
"""

ORPHAN_LINE_ITEMS_SQL = """
SELECT customer_product_id, count(*)::BIGINT AS line_count, sum(line_total)::DECIMAL(28,4) AS total_revenue
FROM transaction_line_item t
WHERE customer_product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM product_data p WHERE p.customer_product_id = t.customer_product_id)
GROUP BY 1
"""

UNSOLD_PRODUCTS_SQL = """
SELECT customer_product_id, count(*)::BIGINT AS product_rows FROM product_data p
WHERE NOT EXISTS (SELECT 1 FROM transaction_line_item t WHERE t.customer_product_id = p.customer_product_id)
GROUP BY 1
"""

UNKNOWN_CATEGORIES_SQL = """
SELECT category_name, count(*)::BIGINT AS product_rows,
       lower(trim(category_name)) IN (SELECT lower(trim(category_name)) FROM product_category)
         AS matches_ignoring_case_and_spaces
FROM product_data
WHERE category_name IS NOT NULL AND category_name NOT IN (SELECT category_name FROM product_category)
GROUP BY 1
"""

SKU_SUPPLIER_FANOUT_SQL = """
SELECT sku, count(*)::BIGINT AS lookup_rows, count(DISTINCT supplier_name)::BIGINT AS distinct_names
FROM supplier_sku_lookup WHERE sku IS NOT NULL GROUP BY 1
HAVING count(*) >= 2 OR count(DISTINCT supplier_name) >= 2
"""

LATE_ROWS_BY_FILE_SQL = """
SELECT source_file, count(*)::BIGINT AS line_count,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(transaction_ts) > 86400000000)::BIGINT AS late_count,
       floor(max(epoch_us(received_at) - epoch_us(transaction_ts)) / 1000000.0)::BIGINT AS max_delay_seconds
FROM transaction_line_item GROUP BY 1
"""
