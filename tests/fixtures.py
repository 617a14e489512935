"""Small made-up sales tables with the edge cases the marts must get right."""

from decimal import Decimal

PRODUCT_COLUMNS = ("customer_product_id string, product_name string, category_name string, sku string, "
                   "description string, supplier_id string, unit_cost decimal(18,4)")
ITEM_COLUMNS = ("transaction_line_item_id string, transaction_id string, account_id bigint, "
                "customer_product_id string, order_quantity bigint, unit_price decimal(18,4), "
                "line_total decimal(18,4), transaction_ts timestamp_ntz, received_at timestamp_ntz, source_file string")
LOOKUP_COLUMNS = "sku string, supplier_id string, supplier_name string"

PRODUCTS = [
    ("P1", "Mouse", "Retail", "K1", "wireless mouse", "S1", Decimal("1")),     # plain
    ("P2", "Desk", "Office", "K2", "oak desk", "S2", Decimal("2")),            # repeated row
    ("P2", "Desk", "Office", "K2", "oak desk", "S2", Decimal("2")),
    ("P3", "Lamp", None, "K3", None, "S3", Decimal("3")),                     # null group key, null text
    ("P4", "Cable", "Retail", None, "usb cable", "S4", Decimal("4")),         # null SKU
    ("P5", "Stand", "retail", "K5", "wireless mouse", "S5", Decimal("5")),    # unsold, lower case, shared text
]


def _item(i, product, qty, total):
    import datetime as dt
    ts = dt.datetime(2024, 3, 1, 10, 0, 0)
    return (f"T{i}", "INV1", 1, product, qty, Decimal("1"), None if total is None else Decimal(total), ts,
            ts + dt.timedelta(minutes=5), "demo-feed-2024-03-01-transaction_line_item.csv")


ITEMS = [
    _item(1, "P1", 2, "20"), _item(2, "P1", 1, "10"),   # plain
    _item(3, "P2", 1, "100"),                           # counted twice (two catalog rows)
    _item(4, "P3", None, "5"),                          # all-null unit sum
    _item(5, "P4", 3, "-6"),                            # refund
    _item(6, "P9", 1, "50"),                            # unknown product, dropped
    _item(7, None, 1, "7"),                             # null product, dropped
]

LOOKUP = [("K1", "A1", "Acme"), ("K1", "B1", "Bolt"), ("K2", "A2", "Acme"), ("K3", "N1", None), ("K9", "Z1", "Zeta")]


def frames(spark):
    return (spark.createDataFrame(ITEMS, ITEM_COLUMNS), spark.createDataFrame(PRODUCTS, PRODUCT_COLUMNS),
            spark.createDataFrame(LOOKUP, LOOKUP_COLUMNS))
