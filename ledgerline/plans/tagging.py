"""Tagging products in batches, with a written record of every answer of the model.

Calls are slow and paid for, so none is made twice without need.  The descriptions
that still lack an answer are dealt into batches, and each batch appends its answers to
a table before the next one starts.  A run that stops, or loses an executor, repeats
the calls of the unfinished tasks of one batch at most, and later runs call the model only for new descriptions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators import enrich
from ledgerline.plans.loads import LoadStore, new_load_id
from ledgerline.plans.models import materialize_replace

ANSWERS = "model_answers"
ANSWER_SCHEMA = "description string, llm_tags string, run string, seq bigint"
ENRICHED = "product_data_enriched"


def latest_answers(answers: DataFrame) -> DataFrame:
    """``llm_tags`` and ``run`` of the last answer for each description, and how many ``calls`` it took."""
    last = F.max_by(F.struct("llm_tags", "run"), "seq")
    return answers.groupBy("description").agg(last.alias("last"), F.count(F.lit(1)).alias("calls")).select(
        "description", "last.llm_tags", "last.run", "calls")


def answer_descriptions(store: LoadStore, descriptions: DataFrame, complete: enrich.Completion, run: str | None = None,
                        batch_rows: int = 10_000, answers: str = ANSWERS, after_batch: Callable[[int], None] | None = None,
                        **options) -> DataFrame:
    """Ask the model for every distinct non-null description without a stored answer.

    Returns ``description`` and ``llm_tags`` of all stored answers.  Error texts are asked
    again by later runs; a stopped run goes on where it was if started with the same
    ``run``.  Use another ``answers`` table when the model or the request changes.
    ``options`` go to :func:`ledgerline.operators.enrich.tag_descriptions`.
    """
    run = run or new_load_id()
    stored = store.appended(answers, ANSWER_SCHEMA)
    done = latest_answers(stored).where((F.col("run") == run) | ~F.col("llm_tags").startswith("Error: "))
    pending = descriptions.where("description is not null").select("description").distinct().join(
        done, "description", "left_anti")
    if waiting := pending.count():
        batches = -(-waiting // batch_rows)
        path = f"{store.base}/_pending/{new_load_id()}"
        pending.withColumn("batch", F.pmod(F.xxhash64("description"), F.lit(batches))).write.partitionBy("batch").parquet(path)
        dealt = store.spark.read.schema("description string, batch bigint").parquet(path)
        seq = (stored.agg(F.max("seq")).first()[0] or 0) + 1
        for batch in range(batches):
            enrich.tag_descriptions(dealt.where(F.col("batch") == batch), complete, **options).select(
                "description", "llm_tags", F.lit(run).alias("run"), F.lit(seq).cast("bigint").alias("seq")
            ).write.mode("append").parquet(f"{store.base}/{answers}")
            if after_batch:
                after_batch(batch)
    return latest_answers(store.appended(answers, ANSWER_SCHEMA)).select("description", "llm_tags")


def tag_products(store: LoadStore, products: DataFrame, complete: enrich.Completion, **options) -> DataFrame:
    """Every product row with the tags of its description, stored as a table once all have an answer.

    Until then readers keep the earlier table.  ``options`` are those of :func:`answer_descriptions`.
    """
    tags = answer_descriptions(store, products, complete, **options)
    return materialize_replace(store, ENRICHED, enrich.attach_tags(products, tags))
