"""Connected components of a graph given as a table of links, without collecting it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.skew import join_per_key
from ledgerline.session import work_dir


def _written(df: DataFrame, label: str) -> DataFrame:
    """``df`` as a table in the shared work folder, so rounds build on files and not on one another's plans."""
    path = work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _with_smallest(links: DataFrame, total: int) -> DataFrame:
    """Links (``a``, ``b``) with ``low``, the smallest node among ``a`` and all that it is linked to."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low"), F.count(F.lit(1)).alias("n")).select(
        "a", F.least("a", "low").alias("low"), "n")
    return join_per_key(links, lowest, ["a"], "n", total)


def connected(links: DataFrame) -> DataFrame:
    """The component of every linked node: ``id`` and ``component``, its smallest node.

    ``links`` has the columns ``a`` and ``b`` of any type that can be ordered; links
    with a null are left out.  Rounds alternate two steps until nothing changes: each
    node hangs its larger neighbours, then itself and its smaller ones, on the smallest
    node it knows.  Every component thus becomes a star around its smallest node, in a
    number of rounds that grows with the logarithm of its size, while there are never
    more links than at the start.  A node with very many links is joined without moving them.
    """
    def state_of(stars: DataFrame) -> tuple:
        return stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()

    stars = _written(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                     "links")
    before, state = None, state_of(stars)
    while state != before and state[0]:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _written(_with_smallest(both, 2 * state[0]).where("b > a and b != low").select(
            F.col("b").alias("a"), F.col("low").alias("b")).distinct(), "larger-neighbours")
        hung = _with_smallest(larger, state[0])
        stars = _written(hung.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b")).where(
            "a != b").distinct(), "stars")
        before, state = state, state_of(stars)
    return stars.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        stars.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
