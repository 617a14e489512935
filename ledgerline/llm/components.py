"""Connected components of a graph given as a table of links, without collecting it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import kept


def _with_smallest(links: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) with ``low``, the smallest node among ``a`` and all that it is linked to."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return links.join(lowest, "a")


def connected(links: DataFrame) -> DataFrame:
    """The component of every linked node: ``id`` and ``component``, its smallest id.

    ``links`` has the columns ``a`` and ``b``.  Rounds alternate two steps until nothing
    changes: each node hangs its larger neighbours, then itself and its smaller
    ones, on the smallest node it knows.  Every component thus becomes a star
    around its smallest node, in a number of rounds that grows with the logarithm
    of its size, while there are never more links than at the start.
    """
    stars = kept(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "links")
    state = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _with_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        hung = _with_smallest(larger.where("a != b").distinct())
        smaller = hung.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        stars = kept(smaller.where("a != b").distinct(), "stars")
        before, state = state, stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or state[0] == 0:
            break
    return stars.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        stars.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
