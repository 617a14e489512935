"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerline.session import work_dir


def kept(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and return the written table.

    Later steps then read files instead of repeating the plan, and a lost
    executor costs no more than the tasks it was running.
    """
    path = work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or this with underscores before it, so that it is no column of ``df`` yet."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
