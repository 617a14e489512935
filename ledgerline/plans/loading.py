"""Load and landing jobs over a folder of input tables.

Each job takes a session and the folder holding the input tables and writes
its loads into a fresh folder (see :func:`ledgerline.session.work_dir`), so
runs never share state.  Results are read back from what was written.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.money import TOTAL
from ledgerline.functions.prompt import PROMPT_HEAD, PROMPT_TAIL
from ledgerline.operators import compare, enrich, marts, quality, suppliers
from ledgerline.plans import backlog, erasure, flows, models, tagging
from ledgerline.plans.loads import LoadError, LoadStore
from ledgerline.session import work_dir
from ledgerline.sources import landing
from ledgerline.sources.tables import INPUT_COLUMNS, SALES_TABLES, read_table, read_tables

LINE_ITEMS = "transaction_line_item"

#: Model calls in flight: partitions x threads per task.
TAG_PARTITIONS = 8
TAG_THREADS = 4


def _store(spark: SparkSession, label: str) -> LoadStore:
    return LoadStore(spark, work_dir(spark, label))


def _inputs(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return read_tables(spark, root, SALES_TABLES)


def _publish_inputs(store: LoadStore, tables: dict[str, DataFrame]):
    """Stage and publish tables without audits (for jobs that start from published inputs)."""
    store.ensure_namespace()
    load = store.stage(tables)
    store.publish(load)
    return load


def _report_frame(spark: SparkSession, report: list[tuple]) -> DataFrame:
    return spark.createDataFrame(report, flows.REPORT_SCHEMA)


def _current_counts(spark: SparkSession, store: LoadStore) -> DataFrame:
    rows = [(t, int(n)) for t, (_, n) in sorted(store.current().items())]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


# Staging, auditing and publishing.

def raw_to_staging(spark: SparkSession, root: str) -> DataFrame:
    """Stage the five sales tables, audit the line items, publish or reject; return the audit report."""
    store = _store(spark, "raw_to_staging")
    try:
        _, report = flows.raw_to_staging(store, _inputs(spark, root))
    except flows.LoadRejected as rejected:
        report = rejected.report
    return _report_frame(spark, report)


def resume_after_stop(spark: SparkSession, root: str) -> DataFrame:
    """Stop a load after two staged tables, rerun it, and return the rerun's audit report."""
    store = _store(spark, "resume_after_stop")

    def stop_midway(step: str) -> None:
        if step == "staged:product_data":
            raise KeyboardInterrupt("stopped while staging")

    tables = _inputs(spark, root)
    try:
        flows.raw_to_staging(store, tables, on_step=stop_midway)
    except KeyboardInterrupt:
        pass
    try:
        _, report = flows.raw_to_staging(store, tables)
    except flows.LoadRejected as rejected:
        report = rejected.report
    return _report_frame(spark, report)


def stage_load(spark: SparkSession, root: str) -> DataFrame:
    """Stage the five tables under a fresh load id; report each table's id and row count."""
    store = _store(spark, "stage_load")
    store.ensure_namespace()
    load = store.stage(_inputs(spark, root))
    rows = [(t, load.load_id, int(n)) for t, n in load.row_counts.items()]
    return spark.createDataFrame(rows, "table_name string, load_id string, row_count bigint")


def publish_load(spark: SparkSession, root: str) -> DataFrame:
    """Stage and publish the five tables (twice, which changes nothing); report what readers see."""
    store = _store(spark, "publish_load")
    store.ensure_namespace()
    load = store.stage(_inputs(spark, root))
    store.publish(load)
    store.publish(load)
    return _current_counts(spark, store)


def restore_load(spark: SparkSession, root: str) -> DataFrame:
    """Publish load A (as given) and B (sales before July 2024), restore A, report current row counts."""
    store = _store(spark, "restore_load")
    tables = _inputs(spark, root)
    load_a = _publish_inputs(store, tables)
    first_half = F.col("transaction_ts") < F.lit("2024-07-01 00:00:00").cast("timestamp_ntz")
    _publish_inputs(store, {**tables, "transaction_line_item": tables["transaction_line_item"].where(first_half)})
    try:
        store.restore("never-published")
    except LoadError:
        pass
    store.restore(load_a.load_id)
    return _current_counts(spark, store)


def inspect_rejected_load(spark: SparkSession, root: str) -> DataFrame:
    """Run the audited load; if rejected, list the staged line items that failed it."""
    store = _store(spark, "inspect_rejected_load")
    try:
        load, _ = flows.raw_to_staging(store, _inputs(spark, root))
        return flows.offending_line_items(store.read_load("transaction_line_item", load.load_id))
    except flows.LoadRejected as rejected:
        return flows.inspect_rejected_load(store, rejected.load_id)


def repair_rejected_load(spark: SparkSession, root: str) -> DataFrame:
    """Run the audited load; if rejected, publish it without its bad line items.  Build the marts from it."""
    store = _store(spark, "repair_rejected_load")
    try:
        flows.raw_to_staging(store, _inputs(spark, root))
    except flows.LoadRejected as rejected:
        flows.repair_rejected_load(store, rejected.load_id)
    return flows.staging_to_marts(store, **_mart_options())


#: Arrival times between which the two loads compared by compare_loads overlap.
OLD_LOAD_ENDS, NEW_LOAD_BEGINS = "2024-10-01 00:00:00", "2024-04-01 00:00:00"


def compare_loads(spark: SparkSession, root: str) -> DataFrame:
    """Stage line items received before October and those received from April on as two loads, and compare them."""
    store = _store(spark, "compare_loads")
    items, received = read_table(spark, root, LINE_ITEMS), F.col("received_at")
    old = store.stage({LINE_ITEMS: items.where(received < F.lit(OLD_LOAD_ENDS).cast("timestamp_ntz"))})
    new = store.stage({LINE_ITEMS: items.where(received >= F.lit(NEW_LOAD_BEGINS).cast("timestamp_ntz"))})
    return compare.compare_versions(
        store.read_load(LINE_ITEMS, old.load_id), store.read_load(LINE_ITEMS, new.load_id), quality.LINE_ID)


def catch_up_daily_files(spark: SparkSession, root: str) -> DataFrame:
    """Add every daily file of line items to a published table that starts empty; report what became of each file."""
    store = _store(spark, "catch_up_daily_files")
    backlog.add_daily_files(store, read_table(spark, root, LINE_ITEMS))
    return store.increments(backlog.FILES, backlog.FILES_SCHEMA)


#: Loads from which accounts are erased, with the time before which their line items arrived.
KEPT_LOADS = {"superseded": "2024-04-01 00:00:00", "current": "2024-10-01 00:00:00", "rejected": None}
ERASED_COUNTRY = "DE"


def erase_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Keep a superseded, a current and a rejected load; erase one country's accounts from all; report each load."""
    store = _store(spark, "erase_accounts")
    store.ensure_namespace()
    tables, names = _inputs(spark, root), {}
    for name, end in KEPT_LOADS.items():
        items = tables[LINE_ITEMS]
        load = store.stage({**tables, LINE_ITEMS: items.where(
            F.col("received_at") < F.lit(end).cast("timestamp_ntz")) if end else items})
        names[load.load_id] = name
        if name == "rejected":
            store.reject(load)
        else:
            store.publish(load)
    report = erasure.erase_accounts(store, tables["account"].where(F.col("country_code") == ERASED_COUNTRY))
    rows = []
    for load in report.loads:
        items = store.read_load(LINE_ITEMS, load.load_id).agg(F.count(F.lit(1)), F.sum("line_total").cast(TOTAL)).first()
        rows.append((names[load.was], store.read_load("account", load.load_id).count(), load.erased["account"],
                     load.erased[LINE_ITEMS], *items))
    return spark.createDataFrame(rows, "load_name string, account_rows bigint, erased_account_rows bigint, "
                                       f"cleared_lines bigint, line_rows bigint, revenue {TOTAL}")


def top_selling_products(spark: SparkSession, root: str) -> DataFrame:
    """Write units and revenue of every product group with sales as a table and return what was stored."""
    store = _store(spark, "top_selling_products")
    store.ensure_namespace()
    return models.materialize_replace(store, "top_selling_products", marts.top_selling_products(
        read_table(spark, root, "transaction_line_item"), read_table(spark, root, "product_data")))


def top_selling_suppliers(spark: SparkSession, root: str) -> DataFrame:
    """Write the ten supplier names with the most revenue as a table and return what was stored."""
    store = _store(spark, "top_selling_suppliers")
    store.ensure_namespace()
    totals = marts.top_selling_products(
        read_table(spark, root, "transaction_line_item"), read_table(spark, root, "product_data"), ordered=False)
    return models.materialize_replace(store, "top_selling_suppliers", marts.top_selling_suppliers(
        totals, read_table(spark, root, "supplier_sku_lookup")))


def resolve_suppliers(spark: SparkSession, root: str) -> DataFrame:
    """Write which ids belong to one supplier as a table; report each real supplier's revenue once."""
    store = _store(spark, "resolve_suppliers")
    store.ensure_namespace()
    lookup = read_table(spark, root, "supplier_sku_lookup")
    groups = models.materialize_replace(store, "supplier_groups", suppliers.supplier_groups(lookup))
    totals = marts.top_selling_products(
        read_table(spark, root, "transaction_line_item"), read_table(spark, root, "product_data"), ordered=False)
    return suppliers.resolve_suppliers(totals, lookup, groups)


def materialize_replace(spark: SparkSession, root: str) -> DataFrame:
    """Store top_selling_products twice, each replacing the last, and read it back."""
    store = _store(spark, "materialize_replace")
    store.ensure_namespace()
    totals = marts.top_selling_products(read_table(spark, root, "transaction_line_item"),
                                        read_table(spark, root, "product_data"))
    models.materialize_replace(store, "top_selling_products", totals)
    return models.materialize_replace(store, "top_selling_products", totals)


#: SQL run by the query_load job against a published load: revenue per segment.
SEGMENT_REVENUE_SQL = """
SELECT a.segment, count(*) AS line_count, sum(t.line_total) AS total_revenue
FROM {transaction_line_item} t
JOIN (SELECT DISTINCT account_id, segment FROM {account}) a ON t.account_id = a.account_id
GROUP BY a.segment
"""


def query_load(spark: SparkSession, root: str) -> DataFrame:
    """Publish the inputs, then run caller SQL against that load's tables."""
    store = _store(spark, "query_load")
    load = _publish_inputs(store, _inputs(spark, root))
    return store.query(SEGMENT_REVENUE_SQL, load.load_id)


#: A SQL model with a parameter: product totals of one category.
CATEGORY_TOTALS_SQL = """
SELECT * FROM {top_selling_products} WHERE category_name = :category
"""


def apply_model(spark: SparkSession, root: str) -> DataFrame:
    """Run two chained models on published inputs: product totals, then one category's rows."""
    store = _store(spark, "apply_model")
    _publish_inputs(store, _inputs(spark, root))
    steps = [
        models.Model("top_selling_products", lambda items, products: marts.top_selling_products(items, products),
                     {"items": "transaction_line_item", "products": "product_data"}),
        models.Model("retail_product_totals", CATEGORY_TOTALS_SQL, {"top_selling_products": "top_selling_products"},
                     {"args": {"category": "Retail"}}),
    ]
    return models.run_models(store, steps)["retail_product_totals"]


# Marts.

def _mart_options() -> dict:
    return {"complete": enrich.keyword_tags, "tag_partitions": TAG_PARTITIONS, "tag_threads": TAG_THREADS}


def staging_to_marts(spark: SparkSession, root: str) -> DataFrame:
    """Publish the inputs (audits skipped), build and publish the three marts; return top suppliers."""
    store = _store(spark, "staging_to_marts")
    _publish_inputs(store, _inputs(spark, root))
    return flows.staging_to_marts(store, **_mart_options())


def try_changed_marts(spark: SparkSession, root: str) -> DataFrame:
    """Publish the marts, try them with repeated catalog and lookup rows counted once, and compare the top suppliers."""
    store = _store(spark, "try_changed_marts")
    _publish_inputs(store, _inputs(spark, root))
    flows.staging_to_marts(store, **_mart_options())
    options = {"complete": enrich.keyword_tags, "partitions": TAG_PARTITIONS, "threads": TAG_THREADS}
    trial = flows.try_marts(store, flows.rows_once("product_data", "supplier_sku_lookup"), **options)
    return flows.compare_top_suppliers(store, trial)


def end_to_end(spark: SparkSession, root: str) -> DataFrame:
    """Audited load then marts; a rejected load builds nothing, logs the failed checks and returns no rows."""
    store = _store(spark, "end_to_end")
    try:
        return flows.end_to_end(store, _inputs(spark, root), **_mart_options())
    except flows.LoadRejected as rejection:
        logging.getLogger(__name__).warning("no marts built: %s", rejection)
        return spark.createDataFrame([], flows.SUPPLIERS_SCHEMA)


def product_data_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Tag every product row, one model call per distinct description, written once and read back."""
    store = _store(spark, "product_data_enriched")
    store.ensure_namespace()
    return tagging.tag_products(store, read_table(spark, root, "product_data"), enrich.keyword_tags,
                                partitions=TAG_PARTITIONS, threads=TAG_THREADS)


def revenue_by_tag(spark: SparkSession, root: str) -> DataFrame:
    """Tag the products, write them once, and report the revenue behind every single tag."""
    store = _store(spark, "revenue_by_tag")
    store.ensure_namespace()
    tagged = tagging.tag_products(store, read_table(spark, root, "product_data"), enrich.long_word_tags,
                                  partitions=TAG_PARTITIONS, threads=TAG_THREADS)
    return marts.revenue_by_tag(read_table(spark, root, LINE_ITEMS), tagged)


def render_prompt(spark: SparkSession, root: str) -> DataFrame:
    """The tagging request text for each distinct description."""
    return enrich.render_prompts(read_table(spark, root, "product_data"))


def distinct_descriptions(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-null descriptions with the catalog rows sharing each."""
    return enrich.distinct_descriptions(read_table(spark, root, "product_data"))


# Landing files.

def _landing(spark, root):
    return read_table(spark, root, "landing_files"), read_table(spark, root, "landing_records")


def route_files(spark: SparkSession, root: str) -> DataFrame:
    """Every landing file with its target table, or null when the name does not route."""
    return landing.route_files(read_table(spark, root, "landing_files"))


def latest_file_per_table(spark: SparkSession, root: str) -> DataFrame:
    """Per target table, the landing file a full import loads."""
    return landing.latest_file_per_table(read_table(spark, root, "landing_files"))


def check_import(spark: SparkSession, root: str) -> DataFrame:
    """Every malformed data record of the routable landing files."""
    return landing.check_import(*_landing(spark, root))


def import_csv(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of every well-formed record of the line-item landing files."""
    return landing.import_csv(*_landing(spark, root))


def import_file_set(spark: SparkSession, root: str) -> DataFrame:
    """Import the landing folder as one load (or refuse it); return the per-table report."""
    store = _store(spark, "import_file_set")
    _, report = flows.import_file_set(store, *_landing(spark, root))
    return spark.createDataFrame(report, flows.IMPORT_REPORT_SCHEMA)


def infer_csv_schema(spark: SparkSession, root: str) -> DataFrame:
    """Infer a definition for the latest file of each table and store it, replacing earlier ones."""
    store = _store(spark, "infer_csv_schema")
    store.ensure_namespace()
    return flows.store_definitions(store, landing.infer_schema(*_landing(spark, root)))


# Expected-result SQL (DuckDB) for the load jobs, over the input tables.

_GATE_COUNTS = """(SELECT count(*) FILTER (WHERE line_total IS NULL) AS v0,
        count(*) - count(DISTINCT transaction_line_item_id) AS v1 FROM transaction_line_item)"""

RAW_TO_STAGING_SQL = f"""
WITH c AS {_GATE_COUNTS}
SELECT 'transaction_line_item' AS table_name, check_name, column_name, violations::BIGINT AS violations,
       violations = 0 AS passed,
       CASE WHEN (SELECT v0 = 0 AND v1 = 0 FROM c) THEN 'published' ELSE 'rejected' END AS load_status
FROM (SELECT 'no_nulls' AS check_name, 'line_total' AS column_name, v0 AS violations FROM c
      UNION ALL SELECT 'unique', 'transaction_line_item_id', v1 FROM c)
"""

SALES_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*)::BIGINT AS row_count FROM {t}" for t in SALES_TABLES)

END_TO_END_SQL = f"WITH c AS {_GATE_COUNTS} SELECT * FROM ({marts.TOP_SELLING_SUPPLIERS_SQL}) " \
                 "WHERE (SELECT v0 = 0 AND v1 = 0 FROM c)"

REPAIR_REJECTED_LOAD_SQL = f"""
WITH whole AS (SELECT DISTINCT * FROM main.transaction_line_item WHERE line_total IS NOT NULL AND transaction_line_item_id IS NOT NULL),
transaction_line_item AS (SELECT * FROM whole WHERE transaction_line_item_id IN (
    SELECT transaction_line_item_id FROM whole GROUP BY 1 HAVING count(*) = 1))
SELECT * FROM ({marts.TOP_SELLING_SUPPLIERS_SQL})
"""

TRY_CHANGED_MARTS_SQL = f"""
WITH published AS (SELECT *, row_number() OVER (ORDER BY total_supplier_revenue DESC NULLS LAST, supplier_name NULLS LAST) AS place
                   FROM ({marts.TOP_SELLING_SUPPLIERS_SQL})),
trial AS (WITH product_data AS (SELECT DISTINCT * FROM main.product_data),
               supplier_sku_lookup AS (SELECT DISTINCT * FROM main.supplier_sku_lookup)
          SELECT *, row_number() OVER (ORDER BY total_supplier_revenue DESC NULLS LAST, supplier_name NULLS LAST) AS place
          FROM ({marts.TOP_SELLING_SUPPLIERS_SQL}))
SELECT coalesce(p.supplier_name, t.supplier_name) AS supplier_name, p.place AS published_rank,
       p.total_supplier_revenue AS published_revenue, t.place AS trial_rank, t.total_supplier_revenue AS trial_revenue
FROM published p FULL JOIN trial t ON p.supplier_name IS NOT DISTINCT FROM t.supplier_name
"""

ERASE_ACCOUNTS_SQL = " UNION ALL ".join(f"""
SELECT '{name}' AS load_name, (SELECT count(*) FROM account WHERE account_id IS NULL OR account_id NOT IN (SELECT * FROM e)) AS account_rows,
       (SELECT count(*) FROM account WHERE account_id IN (SELECT * FROM e)) AS erased_account_rows,
       count(*) FILTER (account_id IN (SELECT * FROM e)) AS cleared_lines, count(*) AS line_rows,
       sum(line_total)::DECIMAL(28,4) AS revenue
FROM {LINE_ITEMS} WHERE {f"received_at < TIMESTAMP '{end}'" if end else "true"}
""" for name, end in KEPT_LOADS.items())
ERASE_ACCOUNTS_SQL = (f"WITH e AS (SELECT account_id FROM account WHERE country_code = '{ERASED_COUNTRY}' AND account_id IS NOT NULL) "
                      + ERASE_ACCOUNTS_SQL)

CATCH_UP_DAILY_FILES_SQL = f"""
WITH v AS (SELECT source_file, {quality.LINE_ID} AS id, line_total, row(
               {", ".join(c for c in INPUT_COLUMNS[LINE_ITEMS] if c not in (quality.LINE_ID, *backlog.DELIVERY))}) AS content
           FROM {LINE_ITEMS} WHERE line_total IS NOT NULL AND {quality.LINE_ID} IS NOT NULL),
f AS (SELECT id, min(source_file) AS source_file FROM (
          SELECT id, source_file FROM v GROUP BY ALL HAVING count(DISTINCT content) = 1) GROUP BY id),
p AS (SELECT DISTINCT v.* FROM v JOIN f ON v.id = f.id AND v.source_file = f.source_file),
q AS (SELECT v.source_file FROM v LEFT JOIN p ON v.id = p.id
      WHERE p.id IS NULL OR v.source_file < p.source_file OR v.content IS DISTINCT FROM p.content
      UNION ALL SELECT source_file FROM {LINE_ITEMS} WHERE line_total IS NULL OR {quality.LINE_ID} IS NULL),
n AS (SELECT source_file, count(*) AS n, coalesce(any_value(published), 0) AS published, coalesce(any_value(amount), 0) AS amount,
             coalesce(any_value(quarantined), 0) AS quarantined
      FROM {LINE_ITEMS} LEFT JOIN (SELECT source_file, count(*) AS published, sum(line_total) AS amount FROM p GROUP BY 1) USING (source_file)
      LEFT JOIN (SELECT source_file, count(*) AS quarantined FROM q GROUP BY 1) USING (source_file) GROUP BY 1)
SELECT source_file, n AS file_rows, published AS published_rows, n - published - quarantined AS repeated_rows,
       quarantined AS quarantined_rows, (sum(published) OVER (ORDER BY source_file))::BIGINT AS table_rows,
       (sum(amount) OVER (ORDER BY source_file))::DECIMAL(38,4) AS table_revenue
FROM n
"""

COMPARE_LOADS_SQL = compare.compare_versions_sql(
    f"SELECT * FROM {LINE_ITEMS} WHERE received_at < TIMESTAMP '{OLD_LOAD_ENDS}'",
    f"SELECT * FROM {LINE_ITEMS} WHERE received_at >= TIMESTAMP '{NEW_LOAD_BEGINS}'",
    quality.LINE_ID, INPUT_COLUMNS[LINE_ITEMS])

INSPECT_REJECTED_LOAD_SQL = f"""
WITH c AS {_GATE_COUNTS},
ids AS (SELECT transaction_line_item_id, count(*) AS n FROM transaction_line_item
        WHERE transaction_line_item_id IS NOT NULL GROUP BY 1)
SELECT t.transaction_line_item_id, t.customer_product_id, t.line_total, t.received_at, t.source_file,
       CASE WHEN t.line_total IS NULL THEN 'no_nulls' ELSE 'unique' END AS failed_check
FROM transaction_line_item t LEFT JOIN ids USING (transaction_line_item_id)
WHERE (t.line_total IS NULL OR t.transaction_line_item_id IS NULL OR ids.n > 1)
  AND NOT (SELECT v0 = 0 AND v1 = 0 FROM c)
"""

QUERY_LOAD_SQL = """
SELECT a.segment, count(*)::BIGINT AS line_count, sum(t.line_total)::DECIMAL(28,4) AS total_revenue
FROM transaction_line_item t JOIN (SELECT DISTINCT account_id, segment FROM account) a
  ON t.account_id = a.account_id
GROUP BY a.segment
"""

APPLY_MODEL_SQL = f"SELECT * FROM ({marts.TOP_SELLING_PRODUCTS_SQL}) WHERE category_name = 'Retail'"

_PATTERN = "demo-feed-[0-9]{4}-[0-9]{2}-[0-9]{2}-(.*?)[.]csv"

ROUTE_FILES_SQL = f"""
SELECT path, file_name, nullif(regexp_extract(file_name, '{_PATTERN}', 1), '') AS table_name,
       nullif(regexp_extract(file_name, '{_PATTERN}', 1), '') IS NOT NULL AS routable
FROM landing_files
"""

LATEST_FILE_PER_TABLE_SQL = f"""
WITH r AS (SELECT path, list_position, nullif(regexp_extract(file_name, '{_PATTERN}', 1), '') AS table_name
           FROM landing_files)
SELECT table_name, arg_max(path, list_position) AS path, max(list_position)::BIGINT AS list_position,
       count(*)::BIGINT AS files_seen
FROM r WHERE table_name IS NOT NULL GROUP BY table_name
"""

DISTINCT_DESCRIPTIONS_SQL = """
SELECT description, count(*)::BIGINT AS product_rows FROM product_data
WHERE description IS NOT NULL GROUP BY description
"""


def _sql_text(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


RENDER_PROMPT_SQL = (
    f"SELECT DISTINCT description, {_sql_text(PROMPT_HEAD)} || description || {_sql_text(PROMPT_TAIL)} AS prompt "
    "FROM product_data WHERE description IS NOT NULL")


def quarantine_line_items(spark: SparkSession, root: str) -> DataFrame:
    """Write the clean line items and the quarantined rows as two tables; return the quarantine."""
    store = _store(spark, "quarantine_line_items")
    store.ensure_namespace()
    clean, quarantine = quality.quarantine_line_items(read_table(spark, root, "transaction_line_item"),
                                                      share_repeated=True)
    load = store.begin()
    store.write(load, "transaction_line_item_clean", clean)
    store.write(load, "transaction_line_item_quarantine", quarantine)
    store.publish(load)
    return store.read("transaction_line_item_quarantine")
