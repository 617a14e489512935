"""Trial marts, erased accounts and daily files added one after the other, on invented sales."""

import datetime as dt
import os
import random
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from ledgerline.plans import backlog, erasure, flows
from ledgerline.plans.loads import LoadError, LoadStore
from ledgerline.session import ensure_checkpoint_dir
from tests.fixtures import ITEM_COLUMNS, frames

ACCOUNT_COLUMNS = "account_id bigint, account_name string, segment string, country_code string, created_at timestamp_ntz"


def test_trial_marts_are_readable_by_id_only(spark, scratch):
    store = LoadStore(spark, scratch)
    store.ensure_namespace()
    inputs = store.stage(dict(zip(flows.MART_INPUTS, frames(spark))))
    store.publish(inputs)
    flows.staging_to_marts(store)
    before = store.current()
    trial = flows.try_marts(store, flows.rows_once("product_data", "supplier_sku_lookup"))
    assert store.current() == before
    # P2 has two equal catalog rows, which double its 100 in the published marts.
    rows = {r.supplier_name: tuple(r)[1:] for r in flows.compare_top_suppliers(store, trial).collect()}
    assert rows == {"Acme": (1, Decimal(230), 1, Decimal(130)), "Bolt": (2, Decimal(30), 2, Decimal(30)),
                    None: (3, Decimal(5), 3, Decimal(5))}
    assert set(store.tables(trial.load_id)) == set(flows.MARTS)
    with pytest.raises(LoadError):
        store.publish(trial)


def stored_text(folder):
    """Everything in the files of a folder that holds uncompressed Parquet."""
    return b"".join(open(os.path.join(at, f), "rb").read() for at, _, files in os.walk(folder) for f in files)


def test_erased_accounts_leave_every_load_but_no_revenue_changes(spark, scratch):
    store = LoadStore(spark, scratch)
    day = dt.datetime(2024, 5, 1)
    # Invented accounts.
    accounts = spark.createDataFrame([(1, "Erased Ltd", "SMB", "DE", None), (1, "Erased Ltd", "SMB", "DE", None),
                                      (2, "Kept Inc", None, "FR", None)], ACCOUNT_COLUMNS)
    items = spark.createDataFrame([(f"T{i}", "I", a, "P", 1, Decimal(1), Decimal(i), day, day, "f")
                                   for i, a in enumerate([1, 1, 2, None, 7])], ITEM_COLUMNS)
    spark.conf.set("spark.sql.parquet.compression.codec", "none")
    try:
        loads = [store.stage({"account": accounts, "transaction_line_item": items.where(F.col("line_total") < n)}) for n in (2, 4, 9)]
        other = store.stage({"product_data": frames(spark)[1]})
        for load in (loads[0], other, loads[1]):
            store.publish(load)
        store.reject(loads[2])
        assert b"Erased Ltd" in stored_text(store.base)

        def stop(step):
            raise KeyboardInterrupt(step)

        before = store.current()
        with pytest.raises(KeyboardInterrupt):
            erasure.erase_accounts(store, accounts.where("account_id = 1"), on_step=stop)
        assert store.current() == before

        report = erasure.erase_accounts(store, accounts.where("account_id = 1"))
        now = {e.was: e for e in report.loads}
        assert not report.leftovers and b"Erased Ltd" not in stored_text(store.base)
    finally:
        spark.conf.unset("spark.sql.parquet.compression.codec")
    assert [now[x.load_id].erased for x in loads] == [{"account": 2, "transaction_line_item": 2}] * 3
    superseded, current, rejected = (now[x.load_id].load_id for x in loads)
    assert {t: i for t, (i, _) in store.current().items()} == {
        "account": current, "transaction_line_item": current, "product_data": other.load_id}
    assert sorted(tuple(r) for r in store.read_load("transaction_line_item", rejected).select(
        "line_total", F.coalesce("account_id", F.lit(0))).collect()) == [(0, 0), (1, 0), (2, 2), (3, 0), (4, 7)]
    assert store.load_tables(rejected, "rejected")
    store.restore(superseded)
    assert store.read("transaction_line_item").count() == 2 and store.read("account").count() == 1
    with pytest.raises(LoadError):
        store.restore(loads[0].load_id)
    again = erasure.erase_accounts(store, accounts.where("account_id = 1"))
    assert not any(n for e in again.loads for n in e.erased.values())


def test_folders_of_other_runs_are_reported_and_not_deleted(spark, scratch):
    accounts = spark.createDataFrame([(1, "A", None, None, None), (2, "B", None, None, None)], ACCOUNT_COLUMNS)
    load = LoadStore(spark, scratch).stage({"account": accounts})
    store = LoadStore(spark, scratch)
    for _ in range(2):
        report = erasure.erase_accounts(store, accounts.where("account_id = 1"))
        assert report.leftovers == [store.table_dir("account", load.load_id)]
        assert store.read_load("account", load.load_id).count() == 2


def daily_lines(seed):
    """Invented lines of six files with few ids, so that most repeat or contradict each other."""
    rng, day = random.Random(seed), dt.datetime(2024, 5, 1)
    rows = []
    for i in range(260):
        total = rng.choice([None, *[Decimal(1)] * 8, Decimal(2)])
        rows.append((rng.choice([None, *[f"T{n}" for n in range(60)]]), "I", None, "P", 1, Decimal(1), total, day,
                     day + dt.timedelta(seconds=rng.randrange(5)), f"file-{rng.randrange(6)}"))
    return rows


def one_by_one(rows):
    """Published contents by id, and the report, from adding the files in turn."""
    table, report = {}, {}
    for name in sorted({r[9] for r in rows}):
        own = [r for r in rows if r[9] == name]
        valid = [r for r in own if r[0] is not None and r[6] is not None]
        published = repeated = 0
        for key in {r[0] for r in valid}:
            contents = [r[1:8] for r in valid if r[0] == key]
            if key not in table and len(set(contents)) == 1:
                table[key] = contents[0]
                published, repeated = published + 1, repeated + len(contents) - 1
            elif key in table:
                repeated += contents.count(table[key])
        report[name] = (len(own), published, repeated, len(own) - published - repeated, len(table), sum(c[5] for c in table.values()))
    return table, report


def test_lines_whose_id_occurs_once_are_published_without_storing_them_in_between(spark, scratch):
    # Invented accounts: long random digits, so that stored rows would be seen in the checkpoint's size.
    items = spark.range(4000).select(
        F.concat(F.lit("L"), F.col("id")).alias("transaction_line_item_id"),
        F.concat(*[F.sha2(F.concat(F.col("id").cast("string"), F.lit(f"-{i}")), 512) for i in range(8)]).alias("account"),
        F.lit(1).cast("decimal(18,4)").alias("line_total"), F.lit("a.csv").alias("source_file"),
        F.lit("2024-01-01").cast("timestamp_ntz").alias("received_at"))
    items.write.parquet(f"{scratch}/items")
    items = spark.read.parquet(f"{scratch}/items")

    def stored():
        folder = Path(ensure_checkpoint_dir(spark).removeprefix("file:"))
        return sum(p.stat().st_size for p in folder.rglob("part-*"))

    before = stored()
    clean, quarantine = backlog.sort_out(items.unionByName(items.limit(1)), items.limit(0))
    assert stored() - before < 400_000  # all rows take 4 MB
    assert clean.count() == 4000 and quarantine.isEmpty()
