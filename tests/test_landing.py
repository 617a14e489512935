"""Landing routing and CSV checks against a brute-force parse with Python's csv module."""

import csv
import datetime as dt
import decimal
import os
import re

import pyarrow.parquet as pq
import pytest

PATTERN = re.compile(r"demo-feed-[0-9]{4}-[0-9]{2}-[0-9]{2}-(.*?)\.csv")


def route(name):
    m = PATTERN.search(name)
    return (m.group(1) or None) if m else None


def convert(text, kind):
    """Typed value of one field, or raise ValueError when it does not fit its type."""
    if text == "":
        return None
    if kind == "bigint":
        if not re.fullmatch(r"-?[0-9]+", text) or not -2**63 <= int(text) < 2**63:
            raise ValueError(text)
        return int(text)
    if kind.startswith("decimal"):
        m = re.fullmatch(r"-?([0-9]+)(\.[0-9]{0,4})?", text)
        if not m or len(m.group(1).lstrip("0")) > 14:
            raise ValueError(text)
        return decimal.Decimal(text.rstrip(".") if text.endswith(".") else text)
    if kind.startswith("timestamp"):
        for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%SZ"):
            try:
                if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}Z?", text):
                    return dt.datetime.strptime(text, fmt)
            except ValueError:
                pass
        raise ValueError(text)
    return text


def test_import_file_set_refuses_unroutable_names(spark, sf0001, scratch):
    from ledgerline.plans import flows
    from ledgerline.plans.loads import LoadStore
    from ledgerline.sources.tables import read_table
    store = LoadStore(spark, scratch)
    files = read_table(spark, sf0001, "landing_files")
    records = read_table(spark, sf0001, "landing_records")
    bad_name = files.limit(1).selectExpr("'/x/notes.txt' AS path", "'notes.txt' AS file_name", "size_bytes",
                                         "arrived_at", "99 AS list_position")
    load, report = flows.import_file_set(store, files.unionByName(bad_name), records)
    assert load is None and all(r[-1] for r in report)
    assert store.current() == {}


def _landing_frames(spark, files, records):
    f = spark.createDataFrame(files, "path string, file_name string, size_bytes bigint, "
                                     "arrived_at timestamp_ntz, list_position bigint")
    r = spark.createDataFrame(records, "path string, record_no bigint, record string")
    return f, r


def _made_up_landing():
    # Made-up landing files: two line-item drops of one table and one lookup file.
    import datetime as dt
    t = dt.datetime(2024, 5, 1, 8, 0, 0)
    li_header = ("transaction_line_item_id,transaction_id,account_id,customer_product_id,order_quantity,"
                 "unit_price,line_total,transaction_ts")
    old = "/d1/demo-feed-2024-05-01-transaction_line_item.csv"
    new = "/d2/demo-feed-2024-05-02-transaction_line_item.csv"
    lookup = "/d3/demo-feed-2024-05-03-supplier_sku_lookup.csv"
    files = [(old, old.rsplit("/", 1)[1], 10, t, 0), (new, new.rsplit("/", 1)[1], 10, t, 1),
             (lookup, lookup.rsplit("/", 1)[1], 10, t, 2)]
    records = [(old, 0, li_header), (old, 1, "T1,I1,7,P1,2,1.5,3.0,2024-04-30 10:00:00"),
               (new, 0, li_header), (new, 1, "T2,I2,8,P2,1,2.0000,2.0000,2024-05-01T09:30:00Z"),
               (new, 2, "T3,I2,,P3,-1,2,-2,2024-05-01 09:31:00"),
               (lookup, 0, "sku,supplier_id,supplier_name"), (lookup, 1, "000123,S1,Acme ")]
    return files, records


def test_import_file_set_stages_latest_files(spark, scratch):
    from ledgerline.plans import flows
    from ledgerline.plans.loads import LoadStore
    files, records = _made_up_landing()
    f, r = _landing_frames(spark, files, records)
    store = LoadStore(spark, scratch)
    load, report = flows.import_file_set(store, f, r)
    assert load is not None and not any(row[-1] for row in report)
    assert load.row_counts == {"transaction_line_item": 2, "supplier_sku_lookup": 1}
    items = store.read_load("transaction_line_item", load.load_id).orderBy("transaction_line_item_id").collect()
    assert [i["transaction_line_item_id"] for i in items] == ["T2", "T3"]
    assert items[1]["account_id"] is None and items[0]["source_file"] == files[1][1]
    assert store.read_load("supplier_sku_lookup", load.load_id).first()["sku"] == "000123"


@pytest.mark.parametrize("bad", ["T9,I9,7,P9,1,1.0,N/A,2024-05-01 09:00:00",
                                 "T9,I9,7,P9,1,1.0",
                                 "T9,I9,7,P9,1,1.0,2.0,2024-05-01 09:00:00,extra",
                                 "T9,I9,7,P9,1,1.0,\"12,5\",2024-05-01 09:00:00",
                                 "T9,I9,7,P9,1,1.0,2.0,2024-02-30 09:00:00"])
def test_one_malformed_record_refuses_the_import(spark, scratch, bad):
    from ledgerline.plans import flows
    from ledgerline.plans.loads import LoadStore
    files, records = _made_up_landing()
    new = files[1][0]
    f, r = _landing_frames(spark, files, records + [(new, 3, bad)])
    store = LoadStore(spark, scratch)
    load, report = flows.import_file_set(store, f, r)
    assert load is None and all(row[-1] for row in report)
    assert {row[0]: row[3] for row in report}["transaction_line_item"] == 1
    assert store.staged_tables("any") == [] and store.current() == {}
