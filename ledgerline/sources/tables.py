"""Reading the input tables of a sales load.

Every reader returns a lazy DataFrame over Parquet, so Catalyst prunes the
columns a job never touches and pushes its filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: The five tables a sales load delivers.
SALES_TABLES = ["transaction_line_item", "product_data", "supplier_sku_lookup", "account", "product_category"]

#: Every input table of the landing area: the sales tables plus the landing
#: folder's file list and raw records.
INPUT_TABLES = SALES_TABLES + ["landing_files", "landing_records"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one table whole, or only ``columns``, exactly as stored."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def read_tables(spark: SparkSession, root: str, names: list[str]) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in names}


#: Stored column order of every input table.
INPUT_COLUMNS: dict[str, list[str]] = {
    "transaction_line_item": ["transaction_line_item_id", "transaction_id", "account_id", "customer_product_id",
                              "order_quantity", "unit_price", "line_total", "transaction_ts", "received_at",
                              "source_file"],
    "product_data": ["customer_product_id", "product_name", "category_name", "sku", "description", "supplier_id",
                     "unit_cost"],
    "supplier_sku_lookup": ["sku", "supplier_id", "supplier_name"],
    "account": ["account_id", "account_name", "segment", "country_code", "created_at"],
    "product_category": ["category_name", "department", "description"],
    "landing_files": ["path", "file_name", "size_bytes", "arrived_at", "list_position"],
    "landing_records": ["path", "record_no", "record"],
}
