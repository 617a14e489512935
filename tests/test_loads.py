"""Publishing rules: clean loads publish, failing loads are kept aside, restores rewrite nothing."""

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import enrich
from ledgerline.plans import flows
from ledgerline.plans.loads import LoadError, LoadStore
from ledgerline.plans.models import Model, apply_model, run_models
from ledgerline.sources.tables import SALES_TABLES, read_tables


@pytest.fixture()
def clean_tables(spark, sf0001):
    tables = read_tables(spark, sf0001, SALES_TABLES)
    items = tables["transaction_line_item"]
    clean = items.where(F.col("line_total").isNotNull() & F.col("transaction_line_item_id").isNotNull()) \
        .dropDuplicates(["transaction_line_item_id"])
    return {**tables, "transaction_line_item": clean}


def counts(store):
    return {t: n for t, (_, n) in store.current().items()}


def test_publish_reject_restore_sequence(spark, scratch, clean_tables):
    store = LoadStore(spark, scratch)
    load_a, report = flows.raw_to_staging(store, clean_tables)
    assert all(r[-1] == "published" for r in report)
    a_counts = counts(store)
    assert a_counts["transaction_line_item"] == clean_tables["transaction_line_item"].count()

    items = clean_tables["transaction_line_item"]
    with_null = items.withColumn("line_total", F.when(F.col("order_quantity") > 5, None).otherwise(F.col("line_total")))
    with pytest.raises(flows.LoadRejected) as rejected:
        flows.raw_to_staging(store, {**clean_tables, "transaction_line_item": with_null})
    assert any("no_nulls" in f for f in rejected.value.failed)
    assert store.current()["transaction_line_item"][0] == load_a.load_id
    offending = flows.inspect_rejected_load(store, rejected.value.load_id)
    assert offending.count() == with_null.where(F.col("line_total").isNull()).count()

    repeated = items.unionByName(items.limit(3))
    with pytest.raises(flows.LoadRejected):
        flows.raw_to_staging(store, {**clean_tables, "transaction_line_item": repeated})
    assert counts(store) == a_counts

    fewer = items.where(F.col("order_quantity") > 1)
    load_d, _ = flows.raw_to_staging(store, {**clean_tables, "transaction_line_item": fewer})
    assert counts(store)["transaction_line_item"] == fewer.count()

    store.restore(load_a.load_id)
    assert counts(store) == a_counts
    with pytest.raises(LoadError):
        store.restore(rejected.value.load_id)
    assert counts(store) == a_counts


def test_publishing_twice_changes_nothing(spark, scratch, clean_tables):
    store = LoadStore(spark, scratch)
    load = store.stage(clean_tables)
    assert store.current() == {}
    assert store.publish(load) is True
    entries = store.log().count()
    assert store.publish(load) is False
    assert store.log().count() == entries


def test_stopped_run_leaves_nothing_visible(spark, scratch, clean_tables):
    store = LoadStore(spark, scratch)

    def stop(step):
        if step == "staged:product_data":
            raise KeyboardInterrupt(step)

    with pytest.raises(KeyboardInterrupt):
        flows.raw_to_staging(store, clean_tables, on_step=stop)
    assert store.current() == {} and store.log().count() == 0
    load, _ = flows.raw_to_staging(store, clean_tables)
    assert {lid for lid, _ in store.current().values()} == {load.load_id}


def test_failing_mart_leaves_published_marts_unchanged(spark, scratch, clean_tables):
    store = LoadStore(spark, scratch)
    flows.raw_to_staging(store, clean_tables)
    first = sorted(tuple(r) for r in flows.staging_to_marts(store, enrich.keyword_tags).collect())
    marts_before = {t: v for t, v in store.current().items() if t in flows.MARTS}

    def explode(step):
        if step == "top_selling_products":
            raise RuntimeError("mart failed")

    with pytest.raises(RuntimeError):
        flows.staging_to_marts(store, enrich.keyword_tags, after_step=explode)
    assert {t: v for t, v in store.current().items() if t in flows.MARTS} == marts_before
    assert sorted(tuple(r) for r in store.read("top_selling_suppliers").collect()) == first


def test_query_runs_against_one_load(spark, scratch, clean_tables):
    store = LoadStore(spark, scratch)
    load = store.stage(clean_tables)
    n = store.query("SELECT count(*) AS n FROM {product_data}", load.load_id).first()["n"]
    assert n == clean_tables["product_data"].count()


def test_end_to_end_on_clean_tables_builds_the_marts(spark, scratch, clean_tables):
    from ledgerline.operators import marts
    store = LoadStore(spark, scratch)
    got = [tuple(r) for r in flows.end_to_end(store, clean_tables, complete=enrich.keyword_tags).collect()]
    totals = marts.top_selling_products(clean_tables["transaction_line_item"], clean_tables["product_data"],
                                        ordered=False)
    want = [tuple(r) for r in marts.top_selling_suppliers(totals, clean_tables["supplier_sku_lookup"]).collect()]
    assert got == want
    assert set(store.current()) == set(SALES_TABLES) | set(flows.MARTS)
    enriched = store.read("product_data_enriched")
    assert enriched.count() == clean_tables["product_data"].count()
    assert enriched.where(F.col("description").isNull() & F.col("llm_tags").isNotNull()).count() == 0


def test_end_to_end_stops_before_marts_when_rejected(spark, scratch, sf0001):
    store = LoadStore(spark, scratch)
    with pytest.raises(flows.LoadRejected) as rejected:
        flows.end_to_end(store, read_tables(spark, sf0001, SALES_TABLES), complete=enrich.keyword_tags)
    assert rejected.value.failed
    assert store.current() == {}


def test_rejected_loads_are_not_published_and_readers_see_later_publishes(spark, scratch):
    from ledgerline.plans.loads import LoadError, LoadStore
    writer, reader = LoadStore(spark, scratch, "shared"), LoadStore(spark, scratch, "shared")
    writer.ensure_namespace()
    assert reader.current() == {}
    bad, good = writer.begin(), None
    writer.write(bad, "t", spark.range(3))
    writer.reject(bad)
    with pytest.raises(LoadError, match="rejected"):
        writer.publish(bad)
    good = writer.begin()
    writer.write(good, "t", spark.range(5))
    writer.publish(good)
    assert reader.current() == {"t": (good.load_id, 5)}


def test_failed_loads_are_not_published(spark, scratch):
    store = LoadStore(spark, scratch, "failed_loads")
    load = store.stage({"t": spark.range(3)})
    store.reject(load, "failed")
    with pytest.raises(LoadError, match="failed"):
        store.publish(load)
    assert store.current() == {}


def test_a_repaired_load_holds_the_clean_rest_and_the_rejected_one_stays(spark, scratch, clean_tables):
    """Made-up faults: a lost amount, a lost id, an id on two different rows; one row is repeated exactly."""
    store, items = LoadStore(spark, scratch, "repaired"), clean_tables["transaction_line_item"]
    ids = [r[0] for r in items.select("transaction_line_item_id").orderBy("transaction_line_item_id").limit(4).collect()]
    line_id = F.col("transaction_line_item_id")
    faulty = (items.withColumn("line_total", F.when(line_id != ids[0], F.col("line_total")))
              .withColumn("transaction_line_item_id", F.when(line_id != ids[1], line_id)))
    faulty = faulty.unionByName(items.where(line_id == ids[2]).withColumn("order_quantity", F.lit(99).cast("bigint")))
    faulty = faulty.unionByName(items.where(line_id == ids[3]))
    with pytest.raises(flows.LoadRejected) as rejected:
        flows.raw_to_staging(store, {**clean_tables, "transaction_line_item": faulty})
    load = flows.repair_rejected_load(store, rejected.value.load_id)
    assert {store.current()[t][0] for t in SALES_TABLES} == {load.load_id}
    published = store.read("transaction_line_item")
    assert published.exceptAll(items.where(~line_id.isin(ids[:3]))).count() == 0
    assert published.count() == items.count() - 3
    reasons = [r.reason for r in store.read(flows.QUARANTINE_TABLE).collect()]
    assert sorted(reasons) == ["conflicting_id", "conflicting_id", "null_id", "null_line_total"]
    assert store.read_load("transaction_line_item", rejected.value.load_id).count() == items.count() + 2
    with pytest.raises(LoadError):
        store.publish(store.begin(rejected.value.load_id))
    with pytest.raises(LookupError):
        flows.repair_rejected_load(store, load.load_id)


def test_models_run_in_order_and_a_failing_one_publishes_nothing(spark, scratch):
    store = LoadStore(spark, scratch, "models")
    store.publish(store.stage({"numbers": spark.range(10)}))
    steps = [Model("even", lambda rows, step: rows.where(F.col("id") % step == 0), {"rows": "numbers"}, {"step": 2}),
             Model("large", "SELECT * FROM {t} WHERE id > :least", {"t": "even"}, {"args": {"least": 4}})]
    assert [r.id for r in apply_model(spark, steps[0], store.tables()).orderBy("id").collect()] == [0, 2, 4, 6, 8]
    assert set(store.current()) == {"numbers"}
    results = run_models(store, steps)
    assert sorted(r.id for r in results["large"].collect()) == [6, 8]
    before = store.current()
    with pytest.raises(ZeroDivisionError):
        run_models(store, [steps[0], Model("broken", lambda t: 1 / 0, {"t": "even"})])
    assert store.current() == before
