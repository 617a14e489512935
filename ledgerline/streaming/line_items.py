"""Streaming jobs over the line-item feed.

The feed is a folder of Parquet files with the ``transaction_line_item``
schema, read in arrival order.  All state is kept by Spark's streaming
operators (aggregation and deduplication state in the state store), so it
scales with the cluster and survives restarts through the checkpoint folder.
Each job's ``run_*`` function processes what is available and can be called
again after a stop; each ``read_*`` function returns the job's current result
from its sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.money import TOTAL
from ledgerline.sources.schemas import table_schema
from ledgerline.streaming.sinks import compact_changelog, file_stream, latest_changelog, read_batches, run_available, write_batch

LINE_ID = "transaction_line_item_id"


def line_item_stream(spark: SparkSession, folder: str, files_per_batch: int | None = 1) -> DataFrame:
    """The line-item feed folder as a stream, oldest files first; None takes all new files at once."""
    return file_stream(spark, table_schema("transaction_line_item"), folder, files_per_batch)


# Running totals per product.

TOTALS_SCHEMA = ("customer_product_id string, line_count bigint, total_units_sold bigint, "
                 "total_revenue decimal(28,4)")


def run_revenue_by_product(stream: DataFrame, sink: str, checkpoint: str):
    """Keep units and revenue per product id; each batch appends the totals it changed."""
    totals = stream.groupBy("customer_product_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("order_quantity").alias("total_units_sold"),
        F.sum("line_total").cast(TOTAL).alias("total_revenue"))
    return run_available(totals.writeStream.outputMode("update")
                         .foreachBatch(lambda df, batch_id: write_batch(df, sink, batch_id)), checkpoint)


def read_revenue_by_product(spark: SparkSession, sink: str) -> DataFrame:
    """Current totals: the latest update per product id (newest snapshot plus later batches)."""
    return latest_changelog(spark, sink, TOTALS_SCHEMA, ["customer_product_id"])


def compact_revenue_by_product(spark: SparkSession, sink: str) -> int | None:
    """Snapshot the current totals so later reads skip the batches before it."""
    return compact_changelog(spark, sink, TOTALS_SCHEMA, ["customer_product_id"])


# First version of each line id.

def _first_version_order(columns: list[str]):
    """A struct whose minimum is the preferred first version.

    Earliest ``received_at``; then greatest ``line_total`` with nulls last;
    then smallest ``source_file`` and ``transaction_id``; remaining columns
    break any tie (nulls last), so the choice never depends on arrival order
    within a batch.
    """
    rest = [c for c in columns if c not in (LINE_ID, "received_at", "line_total", "source_file", "transaction_id")]
    fields = [F.col("received_at").alias("k0"),
              F.col("line_total").isNull().alias("k1"), (-F.col("line_total")).alias("k2"),
              F.col("source_file").alias("k3"), F.col("transaction_id").alias("k4")]
    for i, c in enumerate(rest):
        fields += [F.col(c).isNull().alias(f"r{i}n"), F.col(c).alias(f"r{i}")]
    fields.append(F.struct(*columns).alias("row"))
    return F.struct(*fields)


def run_first_versions(stream: DataFrame, sink: str, checkpoint: str):
    """Append each line id's first version once, however late later versions come.

    A streaming aggregation keeps, per id, the preferred row among those seen
    and the first and latest micro-batch times (``current_timestamp()`` is
    fixed per batch and replayed identically after a failure).  An id is
    emitted only by the batch in which it first appeared.
    """
    columns = stream.columns
    stamped = stream.where(F.col(LINE_ID).isNotNull()).withColumn("_batch_time", F.current_timestamp())
    per_id = stamped.groupBy(LINE_ID).agg(
        F.min(_first_version_order(columns)).alias("_best"),
        F.min("_batch_time").alias("_first_seen"),
        F.max("_batch_time").alias("_last_seen"))

    def emit(df: DataFrame, batch_id: int) -> None:
        new = df.where(F.col("_first_seen") == F.col("_last_seen")).select("_best.row.*")
        write_batch(new, sink, batch_id)

    return run_available(per_id.writeStream.outputMode("update").foreachBatch(emit), checkpoint)


def read_first_versions(spark: SparkSession, sink: str) -> DataFrame:
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in table_schema("transaction_line_item"))
    return read_batches(spark, sink, schema).drop("batch_id")


# Load-gate counts.

COUNTS_SCHEMA = "transaction_line_item_id string, rows bigint, null_totals bigint"


def run_gate_counts(stream: DataFrame, sink: str, checkpoint: str):
    """Keep rows and null amounts per line id; each batch appends the ids it changed.

    One query feeds both checks, so they always speak of the same batches.
    """
    counts = stream.groupBy(LINE_ID).agg(F.count(F.lit(1)).alias("rows"),
                                         F.count_if(F.col("line_total").isNull()).alias("null_totals"))
    return run_available(counts.writeStream.outputMode("update")
                         .foreachBatch(lambda df, batch_id: write_batch(df, sink, batch_id)), checkpoint)


def read_gate_counts(spark: SparkSession, sink: str) -> DataFrame:
    """The two gate checks over everything seen: check_name, violations, passed."""
    totals = latest_changelog(spark, sink, COUNTS_SCHEMA, [LINE_ID]).agg(
        F.coalesce(F.sum("null_totals"), F.lit(0)).alias("no_nulls"),
        (F.coalesce(F.sum("rows"), F.lit(0)) - F.count(LINE_ID)).alias("unique"))
    checks = F.array(*[F.struct(F.lit(c).alias("check_name"), F.col(c).alias("violations")) for c in totals.columns])
    return totals.select(F.inline(checks)).withColumn("passed", F.col("violations") == 0)


# Hourly revenue with a lateness allowance.

HOURLY_SCHEMA = "window_start timestamp, window_end timestamp, line_count bigint, total_revenue decimal(28,4)"


def run_hourly_revenue(stream: DataFrame, sink: str, checkpoint: str, lateness: str = "1 day") -> int:
    """Hourly windows of sale time, each closed once the watermark passes it.  Returns how many rows came too late.

    The watermark trails the latest sale time seen by ``lateness``; rows for
    a window that has already closed are dropped.  Closed windows are
    appended to a Parquet sink, exactly once.
    """
    timed = stream.withColumn("_sale_time", F.col("transaction_ts").cast("timestamp"))
    hourly = (timed.withWatermark("_sale_time", lateness)
              .groupBy(F.window("_sale_time", "1 hour"))
              .agg(F.count(F.lit(1)).alias("line_count"), F.sum("line_total").cast(TOTAL).alias("total_revenue"))
              .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                      "line_count", "total_revenue"))
    dropped = []
    run_available(hourly.writeStream.outputMode("append").format("parquet").option("path", sink), checkpoint,
                  lambda progress: dropped.extend(op["numRowsDroppedByWatermark"] for op in progress["stateOperators"]))
    return sum(dropped)


def read_hourly_revenue(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.schema(HOURLY_SCHEMA).parquet(sink)


# Expected-result SQL (DuckDB): what each stream holds once every row has arrived.

FIRST_VERSIONS_SQL = """
SELECT transaction_line_item_id, transaction_id, account_id, customer_product_id, order_quantity, unit_price,
       line_total, transaction_ts, received_at, source_file
FROM (SELECT *, row_number() OVER (PARTITION BY transaction_line_item_id ORDER BY received_at,
        line_total DESC NULLS LAST, source_file NULLS LAST, transaction_id NULLS LAST, account_id NULLS LAST,
        customer_product_id NULLS LAST, order_quantity NULLS LAST, unit_price NULLS LAST,
        transaction_ts NULLS LAST) AS rk
      FROM transaction_line_item WHERE transaction_line_item_id IS NOT NULL)
WHERE rk = 1
"""

GATE_COUNTS_SQL = """
WITH c AS (SELECT count(*) FILTER (WHERE line_total IS NULL) AS v0,
                  count(*) - count(DISTINCT transaction_line_item_id) AS v1 FROM transaction_line_item)
SELECT 'no_nulls' AS check_name, v0::BIGINT AS violations, v0 = 0 AS passed FROM c
UNION ALL SELECT 'unique', v1::BIGINT, v1 = 0 FROM c
"""
