"""End-to-end flows: stage and audit the delivered tables, then build the marts.

* :func:`raw_to_staging` stages the five sales tables as one load, audits the
  staged line items and publishes the load only if every check passes.
* :func:`staging_to_marts` builds enriched products, revenue per product and
  the top suppliers from the published tables, and publishes the three marts
  together.
* :func:`end_to_end` runs both; a rejected load stops it before any mart.

The two publishes are separate: a failure while building marts leaves the new
inputs published beside the old marts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.ordering import revenue_first
from ledgerline.operators import audit, enrich, marts, quality
from ledgerline.plans import tagging
from ledgerline.plans.loads import Load, LoadError, LoadStore
from ledgerline.plans.models import materialize_replace
from ledgerline.sources import csv_folder, landing
from ledgerline.sources.schemas import FILE_COLUMNS, TABLE_COLUMNS

REPORT_SCHEMA = ("table_name string, check_name string, column_name string, violations bigint, passed boolean, "
                 "load_status string")
SUPPLIERS_SCHEMA = "supplier_name string, total_supplier_revenue decimal(38,4)"
MART_INPUTS = ["transaction_line_item", "product_data", "supplier_sku_lookup"]
MARTS = ["product_data_enriched", "top_selling_products", "top_selling_suppliers"]


class LoadRejected(Exception):
    """The staged load failed its audits; ``report`` holds every check's outcome."""

    def __init__(self, load_id: str, failed: list[str], report: list[tuple]):
        self.load_id, self.failed, self.report = load_id, failed, report
        super().__init__(f"load {load_id} rejected: " + ", ".join(failed))


def raw_to_staging(store: LoadStore, tables: dict[str, DataFrame], load_id: str | None = None,
                   checks: list[audit.Check] = audit.LINE_ITEM_GATE, on_step: Callable[[str], None] | None = None
                   ) -> tuple[Load, list[tuple]]:
    """Stage ``tables`` under a new load, audit the staged line items, publish or reject.

    Returns the load and its audit report (one tuple per check, ending with
    the load status).  Raises :class:`LoadRejected` after recording a
    rejection.  A run that stops before its outcome is logged leaves only
    unpublished files behind: they are never read, and a rerun stages a fresh
    load.
    """
    store.ensure_namespace()
    load = store.stage(tables, load_id, on_step=on_step)
    staged_items = store.read_load("transaction_line_item", load.load_id)
    rows = audit.gate_report(staged_items, "transaction_line_item", checks).collect()
    if on_step:
        on_step("audited")
    failed = audit.failed_checks(rows)
    status = "rejected" if failed else "published"
    report = [tuple(r) + (status,) for r in rows]
    if failed:
        store.reject(load)
        raise LoadRejected(load.load_id, failed, report)
    store.publish(load)
    return load, report


def staging_to_marts(store: LoadStore, complete: enrich.Completion = enrich.keyword_tags,
                     tag_partitions: int = 1, tag_threads: int = 4, sleep=None, load_id: str | None = None,
                     after_step: Callable[[str], None] | None = None) -> DataFrame:
    """Build and publish the three marts from the current published inputs.

    Inputs are resolved once, at the start.  Each mart is written, then read
    back by the next step.  The model's answers are stored batch by batch and kept
    for later runs, so it is called once per distinct description.  On any failure the marts load is recorded as failed and the
    published marts stay as they were.  Returns the published top suppliers.
    """
    inputs = {t: store.read(t) for t in MART_INPUTS}
    load = store.begin(load_id)
    kwargs = {"sleep": sleep} if sleep else {}
    _write_marts(store, load, inputs, after_step, complete=complete, partitions=tag_partitions, threads=tag_threads, **kwargs)
    store.publish(load)
    return store.read("top_selling_suppliers")


def _write_marts(store: LoadStore, load: Load, inputs: dict[str, DataFrame], after_step=None, **tag_options) -> None:
    """Write the three marts of ``inputs`` under ``load``, which is recorded as failed on any error."""
    products = inputs["product_data"]
    try:
        tags = tagging.answer_descriptions(store, products, run=load.load_id, **tag_options)
        store.write(load, "product_data_enriched", enrich.attach_tags(products, tags))
        _after(after_step, "product_data_enriched")
        enriched = store.read_load("product_data_enriched", load.load_id)
        totals = marts.top_selling_products(inputs["transaction_line_item"], enriched, ordered=True)
        store.write(load, "top_selling_products", totals)
        _after(after_step, "top_selling_products")
        totals = store.read_load("top_selling_products", load.load_id)
        store.write(load, "top_selling_suppliers", marts.top_selling_suppliers(totals, inputs["supplier_sku_lookup"], 10))
        _after(after_step, "top_selling_suppliers")
    except Exception:
        store.reject(load, "failed")
        raise


def try_marts(store: LoadStore, change: Callable[[dict[str, DataFrame]], dict[str, DataFrame]],
              complete: enrich.Completion = enrich.keyword_tags, **tag_options) -> Load:
    """Build the marts from the published inputs as ``change`` alters them, without publishing anything.

    The trial is recorded under a load id of its own, by which its tables can be read and
    queried; readers of published tables don't see it.  Descriptions that have
    a stored answer are not sent to the model again.
    """
    load = store.begin()
    _write_marts(store, load, change({t: store.read(t) for t in MART_INPUTS}), complete=complete, **tag_options)
    store.reject(load, "trial")
    return load


def rows_once(*tables: str) -> Callable[[dict[str, DataFrame]], dict[str, DataFrame]]:
    """A change for :func:`try_marts`: repeated rows of ``tables`` count once."""
    return lambda inputs: {name: df.distinct() if name in tables else df for name, df in inputs.items()}


def compare_top_suppliers(store: LoadStore, trial: Load) -> DataFrame:
    """Suppliers among the top of the published or the trial marts, with rank and revenue in both."""
    def places(suppliers: DataFrame, side: str) -> DataFrame:
        # The mart holds few rows, so numbering them in one task is safe.
        best = Window.orderBy(*revenue_first("total_supplier_revenue", ["supplier_name"]))
        return suppliers.select(F.col("supplier_name").alias(f"_{side}"), F.row_number().over(best).cast("bigint").alias(
            f"{side}_rank"), F.col("total_supplier_revenue").alias(f"{side}_revenue"))

    published = places(store.read("top_selling_suppliers"), "published")
    tried = places(store.read_load("top_selling_suppliers", trial.load_id), "trial")
    # A null name is a supplier too, so coalesce() finds the name on whichever side has one.
    return published.join(tried, F.col("_published").eqNullSafe(F.col("_trial")), "full").select(
        F.coalesce("_published", "_trial").alias("supplier_name"), "published_rank", "published_revenue", "trial_rank",
        "trial_revenue")


def _after(hook, step):
    if hook:
        hook(step)


def end_to_end(store: LoadStore, tables: dict[str, DataFrame], **mart_options) -> DataFrame:
    """Stage, audit and publish the inputs, then build the marts from them.

    A rejected load raises :class:`LoadRejected` naming the failed checks;
    no mart is built and published tables stay as they were.
    """
    raw_to_staging(store, tables)
    return staging_to_marts(store, **mart_options)


def offending_line_items(staged_items: DataFrame) -> DataFrame:
    """Staged line items that fail the gate: null amount, null id, or an id on several rows."""
    no_total, no_id = F.col("line_total").isNull(), F.col(quality.LINE_ID).isNull()
    repeated = quality.rows_of_repeated(staged_items.where(~no_id), quality.LINE_ID).where(~no_total)
    return staged_items.where(no_total | no_id).unionByName(repeated).select(
        "transaction_line_item_id", "customer_product_id", "line_total", "received_at", "source_file",
        F.when(no_total, "no_nulls").otherwise("unique").alias("failed_check"))


def inspect_rejected_load(store: LoadStore, load_id: str) -> DataFrame:
    """The offending line items of a rejected load, read from that load."""
    if not store.load_tables(load_id, "rejected"):
        raise LookupError(f"load {load_id!r} is not a rejected load")
    return offending_line_items(store.read_load("transaction_line_item", load_id))


QUARANTINE_TABLE = "quarantined_line_items"


def repair_rejected_load(store: LoadStore, load_id: str) -> Load:
    """Publish a new load that holds all of a rejected one but its bad line items.

    The rejected load is read by its id and stays as it is.  Its bad line items, with
    the reason for each, replace the table ``QUARANTINE_TABLE``; the others, exact
    repeats once, and the load's other tables are staged anew, audited and published
    together.  Raises :class:`LoadRejected` if they fail all the same.
    """
    if not store.load_tables(load_id, "rejected"):
        raise LookupError(f"load {load_id!r} is not a rejected load")
    tables = store.tables(load_id)
    clean, quarantine = quality.quarantine_line_items(tables["transaction_line_item"], share_repeated=True)
    materialize_replace(store, QUARANTINE_TABLE, quarantine)
    return raw_to_staging(store, {**tables, "transaction_line_item": clean})[0]


IMPORT_REPORT_SCHEMA = ("table_name string, path string, data_records bigint, malformed bigint, "
                        "imported_rows bigint, refused boolean")


def import_file_set(store: LoadStore, files: DataFrame, records: DataFrame, prefix: str = landing.FEED_PREFIX
                    ) -> tuple[Load | None, list[tuple]]:
    """Import the landing folder as one staged load.

    Routes every file name, keeps the latest file per table, and parses it
    with its declared schema.  The load is refused, with nothing written,
    when any name does not route or any chosen file holds a malformed record;
    a file for a table without a declared schema is an error.
    Each chosen file fully replaces its table in the new load.  Returns the
    load (None if refused) and the per-table report.
    """
    store.ensure_namespace()
    unroutable = landing.unroutable_files(files, prefix).limit(1).count() > 0
    counts = landing.import_counts(files, records, prefix).collect()
    if unknown := sorted({r["table_name"] for r in counts} - set(FILE_COLUMNS)):
        raise ValueError(f"no declared schema for the landing tables {', '.join(unknown)}")
    refused = unroutable or any(r["malformed"] > 0 for r in counts)
    report = [(r["table_name"], r["path"], r["data_records"], r["malformed"], r["imported_rows"], refused)
              for r in counts]
    if refused:
        return None, report
    chosen = {r["table_name"]: r["path"] for r in counts}
    routed = landing.route_files(files, prefix).join(
        store.spark.createDataFrame(list(chosen.items()), "table_name string, path string").select("path"),
        "path", "left_semi")
    checked = landing.with_validity(landing.data_records(records, landing.file_headers(records, routed)))
    load = store.begin()
    arrivals = files.select("path", "file_name", "arrived_at")
    for table in chosen:
        parsed = landing.parse_table(checked, table)
        if table == "transaction_line_item":
            parsed = parsed.join(arrivals, "path").withColumn("received_at", F.col("arrived_at")) \
                .withColumn("source_file", F.col("file_name"))
        store.write(load, table, parsed.select(*[n for n, _ in TABLE_COLUMNS[table]]))
    return load, report


def publish_csv_folder(store: LoadStore, folder: str, prefix: str = landing.FEED_PREFIX,
                       multi_line: bool | None = None, **load_options) -> tuple[Load, list[tuple]]:
    """Import a folder of CSV files as one load, audit it, and publish it if every check passes.

    The latest file per table, by its dated name, replaces the table.  A name that does
    not route, a table without a declared schema, a wrong header or a malformed record
    raises ValueError before anything is written; failed audits raise :class:`LoadRejected`.
    ``multi_line`` is needed where quoted fields hold line breaks, which is found out by default.
    """
    paths = csv_folder.latest_files(csv_folder.list_files(store.spark, folder), prefix)
    if unknown := [path for table, path in paths.items() if table not in FILE_COLUMNS]:
        raise ValueError(f"no table for the files {', '.join(sorted(unknown))}")
    read = {table: csv_folder.read_csv(store.spark, path, table, multi_line) for table, path in paths.items()}
    if malformed := [paths[t] for t, rows in read.items() if csv_folder.malformed_records(rows)]:
        raise ValueError(f"malformed records in {', '.join(sorted(malformed))}")
    return raw_to_staging(store, {t: rows.drop(csv_folder.MALFORMED) for t, rows in read.items()}, **load_options)


def retry_rate_limited_tags(store: LoadStore, complete: enrich.Completion, max_rounds: int = 3,
                            table: str = "product_data_enriched", tag_partitions: int = 1, tag_threads: int = 4,
                            sleep=None) -> list[tuple[int, int]]:
    """Re-tag, in rounds, the descriptions whose stored tags are rate-limit errors.

    Each round tags the pending distinct descriptions once, writes the
    updated table as a new version and publishes it; it stops when none
    remain or after ``max_rounds``.  Returns (round, pending descriptions)
    for every round run.
    """
    rounds = []
    for number in range(1, max_rounds + 1):
        current = store.read(table)
        pending = current.where(F.col("llm_tags") == F.lit(enrich.RATE_LIMIT_ANSWER)).select("description") \
            .distinct()
        waiting = pending.count()
        if waiting == 0:
            break
        rounds.append((number, waiting))
        kwargs = {"sleep": sleep} if sleep else {}
        load = store.begin()
        store.write(load, "_retry_tags", enrich.tag_descriptions(pending, complete, tag_partitions, tag_threads,
                                                                 **kwargs))
        fresh = store.read_load("_retry_tags", load.load_id).withColumnRenamed("llm_tags", "_fresh")
        updated = current.join(fresh, "description", "left").select(
            *[c for c in current.columns if c != "llm_tags"],
            F.coalesce("_fresh", "llm_tags").alias("llm_tags")).select(*current.columns)
        store.write(load, table, updated)
        load.row_counts.pop("_retry_tags")
        store.publish(load)
    return rounds


DEFINITIONS_TABLE = "table_definitions"


def store_definitions(store: LoadStore, definitions: DataFrame) -> DataFrame:
    """Store inferred table definitions; each table's new definition replaces its earlier one whole.

    Definitions of tables not in ``definitions`` are kept.  Returns the stored
    definitions, read back.
    """
    try:
        current = store.read(DEFINITIONS_TABLE)
    except LoadError:
        current = None
    if current is not None:
        replaced = definitions.select("table_name").distinct()
        definitions = current.join(replaced, "table_name", "left_anti").unionByName(definitions)
    return materialize_replace(store, DEFINITIONS_TABLE, definitions)
