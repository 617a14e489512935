"""Importing, auditing and publishing a folder of CSV files (all contents are made up for the tests)."""

import os
from decimal import Decimal

import pytest

from ledgerline.plans import flows
from ledgerline.plans.loads import LoadStore

ITEMS = ("transaction_line_item_id,transaction_id,account_id,customer_product_id,order_quantity,line_total,"
         "unit_price,transaction_ts\n"
         "T1,I1,1,P1,2,20.5,10.25,2024-03-01 10:00:00\nT2,I1,1,P1,1,7,8,2024-03-01T10:00:00Z\n")
FILES = {
    "transaction_line_item": ITEMS,
    "product_data": "\ufeffcustomer_product_id,product_name,category_name,sku,description,supplier_id,unit_cost\n"
                    'P1,Lamp,Office,007,"two\nlines, ""quoted""",S1,3\n',
    "supplier_sku_lookup": "sku,supplier_id,supplier_name\n007,S1,Acme\n",
    "account": "account_id,account_name,segment,country_code,created_at\n1,Bolt,,DE,2023-01-01 00:00:00\n",
    "product_category": "category_name,department,description\nOffice,Supplies,\n",
}


def write(folder, files, day="2024-03-02"):
    for table, text in files.items():
        with open(os.path.join(folder, f"demo-feed-{day}-{table}.csv"), "w", encoding="utf-8", newline="") as out:
            out.write(text)


def publish(spark, scratch):
    store = LoadStore(spark, os.path.join(scratch, "loads"), namespace="csv_folder")
    return store, lambda: flows.publish_csv_folder(store, os.path.join(scratch, "in"))


def test_five_files_become_five_published_tables(spark, scratch):
    os.mkdir(os.path.join(scratch, "in"))
    write(os.path.join(scratch, "in"), FILES)
    write(os.path.join(scratch, "in"), {"account": "older file, not read"}, day="2024-03-01")
    store, run = publish(spark, scratch)
    _, report = run()
    assert all(row[-1] == "published" for row in report)
    assert {t: store.read(t).count() for t in FILES} == {t: 2 if t == "transaction_line_item" else 1 for t in FILES}
    item = store.read("transaction_line_item").where("transaction_line_item_id = 'T1'").first()
    assert (item.unit_price, item.line_total) == (Decimal("10.25"), Decimal("20.5"))  # by name, not by position
    assert item.source_file == "demo-feed-2024-03-02-transaction_line_item.csv"
    product = store.read("product_data").first()
    assert (product.sku, product.description) == ("007", 'two\nlines, "quoted"')


def test_whole_tables_load_in_any_column_order_and_text_stays_intact(spark, scratch):
    os.mkdir(os.path.join(scratch, "in"))
    item = ('source_file,received_at,transaction_line_item_id,transaction_id,account_id,customer_product_id,order_quantity,'
            'line_total,unit_price,transaction_ts\n"a ""b"", c",2024-03-05 01:02:03,T1,"",,P1,2,20.5,10.25,2024-03-01 10:00:00\n\n')
    write(os.path.join(scratch, "in"), FILES | {"transaction_line_item": item})
    store, run = publish(spark, scratch)
    run()
    row = store.read("transaction_line_item").first()
    assert (row.source_file, str(row.received_at), row.transaction_id, row.account_id) == ('a "b", c', "2024-03-05 01:02:03", None, None)
    assert store.read("transaction_line_item").count() == 1


@pytest.mark.parametrize("change", [
    {"account": FILES["account"] + "x,Bolt,,DE,\n"}, {"account": FILES["account"] + "2,Bolt\n"},
    {"account": FILES["account"].replace("segment", "sector")}, {"undeclared": "a\n1\n"}])
def test_a_bad_file_publishes_nothing(spark, scratch, change):
    os.mkdir(os.path.join(scratch, "in"))
    write(os.path.join(scratch, "in"), FILES | change)
    store, run = publish(spark, scratch)
    with pytest.raises(ValueError, match="|".join(change)):
        run()
    assert not os.path.exists(os.path.join(scratch, "loads", "csv_folder", "account"))
