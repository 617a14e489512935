"""Adding daily line-item files to a published table that grows, instead of replacing it whole."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import GRAND_TOTAL
from ledgerline.operators.quality import LINE_ID
from ledgerline.plans.loads import Load, LoadStore
from ledgerline.session import reliable_checkpoint

ITEMS, QUARANTINE, FILES = "daily_line_items", "daily_line_items_quarantine", "daily_files"
FILES_SCHEMA = ("source_file string, file_rows bigint, published_rows bigint, repeated_rows bigint, "
                f"quarantined_rows bigint, table_rows bigint, table_revenue {GRAND_TOTAL}")
#: Columns in which copies of a line item may differ.
DELIVERY = ("received_at", "source_file")


def sort_out(items: DataFrame, published: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split new files into (rows to publish, rows to quarantine), as if they were added one after the other by name.

    A file publishes an id that is new to the table if all its rows of that id are copies of each
    other.  Rows that contradict the published one, or each other, are quarantined, as are
    those without an id or amount.  What is in neither result repeats a published row.

    All files are taken at once.  A row whose id occurs nowhere else is published as it is.  Every other id is
    reduced to its smallest and largest content per file, which are equal if all its rows are copies; so no
    group of rows is gathered, however often an id occurs, and most rows are never compared.
    """
    content = F.struct(*[c for c in items.columns if c not in (LINE_ID, *DELIVERY)])
    no_total, no_id = F.col("line_total").isNull(), F.col(LINE_ID).isNull()

    def rows(df: DataFrame, new: int) -> DataFrame:
        return df.withColumns({"_file": F.struct(F.lit(new).alias("new"), F.col("source_file").alias("name")), "_content": content})

    complete = items.where(~no_total & ~no_id)
    several = reliable_checkpoint(complete.select(LINE_ID).unionByName(published.select(LINE_ID)).groupBy(LINE_ID).count().where(
        "count > 1").select(LINE_ID))
    single = complete.join(several, LINE_ID, "left_anti").select(*items.columns)
    valid = rows(reliable_checkpoint(complete.join(several, LINE_ID, "left_semi").select(*items.columns)), 1)
    earlier = rows(published.join(several, LINE_ID, "left_semi").select(*items.columns), 0)
    per_file = valid.unionByName(earlier).groupBy(LINE_ID, "_file").agg(
        F.min("_content").alias("low"), F.max("_content").alias("high"), F.min("received_at").alias("received_at"))
    first = F.min(F.when(F.col("low").eqNullSafe(F.col("high")), F.struct("_file", "received_at", F.col("low").alias("content"))))
    ids = reliable_checkpoint(per_file.groupBy(LINE_ID).agg(
        first.alias("first"), F.min("low").alias("low"), F.max("high").alias("high")).select(
        LINE_ID, "first", (~F.col("low").eqNullSafe(F.col("high"))).alias("contested")))

    clean = ids.where("first._file.new = 1").select(
        LINE_ID, "first.received_at", F.col("first._file.name").alias("source_file"), "first.content.*").select(*items.columns)
    fits = (F.col("_file") >= F.col("first._file")) & F.col("_content").eqNullSafe(F.col("first.content"))
    conflicting = valid.join(ids.where("contested"), LINE_ID).where(F.col("first").isNull() | ~fits).select(
        *items.columns, F.lit("conflicting_id").alias("reason"))
    incomplete = items.where(no_total | no_id).withColumn(
        "reason", F.when(no_total, F.lit("null_line_total")).otherwise(F.lit("null_id")))
    return single.unionByName(clean), incomplete.unionByName(conflicting)


def _file_report(items: DataFrame, clean: DataFrame, quarantine: DataFrame, before: tuple) -> DataFrame:
    """One row per file of ``items``; the table's running totals start from ``before``."""
    def counts(df: DataFrame, name: str, *more) -> DataFrame:
        return df.groupBy("source_file").agg(F.count(F.lit(1)).alias(name), *more)

    files = counts(items, "file_rows").join(counts(clean, "published_rows", F.sum("line_total").alias("amount")), "source_file", "left").join(
        counts(quarantine, "quarantined_rows"), "source_file", "left").fillna(0)
    # One row per file, so a single task can add them up in order.
    so_far = Window.orderBy("source_file").rowsBetween(Window.unboundedPreceding, 0)
    return files.select(
        "source_file", "file_rows", "published_rows",
        (F.col("file_rows") - F.col("published_rows") - F.col("quarantined_rows")).alias("repeated_rows"), "quarantined_rows",
        (F.sum("published_rows").over(so_far) + F.lit(before[0])).alias("table_rows"),
        (F.sum("amount").over(so_far) + F.lit(before[1])).cast(GRAND_TOTAL).alias("table_revenue"))


def add_daily_files(store: LoadStore, items: DataFrame, on_step: Callable[[str], None] | None = None) -> Load | None:
    """Add the files (``source_file``) of ``items`` that were not loaded before to the published line items.

    New line items, quarantined rows and the list of files become visible in one step.  A run that stops before
    it leaves nothing behind that counts, and the next one takes the same files again.  Returns None if no file is new.
    The tables are read with ``store.increments``.
    """
    store.ensure_namespace()
    loaded = store.increments(FILES, FILES_SCHEMA)
    fresh = items.join(loaded.select("source_file"), "source_file", "left_anti").select(*items.columns)
    if fresh.isEmpty():
        return None
    # Equal row counts mean an unchanged table, so the largest pair is the latest.
    last = loaded.agg(F.max(F.struct("table_rows", "table_revenue")).alias("last")).first()["last"] or (0, 0)
    clean, quarantine = sort_out(fresh, store.increments(ITEMS, items.schema))
    load = store.stage({ITEMS: clean, QUARANTINE: quarantine}, on_step=on_step)
    written = [store.read_load(t, load.load_id) for t in (ITEMS, QUARANTINE)]
    store.write(load, FILES, _file_report(fresh, *written, last))
    if on_step:
        on_step(f"staged:{FILES}")
    store.publish(load)
    return load
