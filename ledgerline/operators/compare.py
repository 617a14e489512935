"""Comparing two versions of a table: which keys were added, removed or changed, and in which columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_OLD, _NEW = 1, 2
_BOTH = _OLD | _NEW


def compare_versions(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Keys whose sets of distinct rows differ between two tables with the same columns.

    Returns ``key`` (null is one key), ``change`` ('added', 'removed' or 'changed') and, for
    changed ones, ``changed_columns``: the columns whose sets of distinct values differ, in
    table order and joined by commas; empty text if only their combinations differ.
    Repeated rows and row order do not matter.

    Rows are first grouped whole, which spreads even a key with very many rows over all
    tasks.  Single columns are compared only for changed keys, and only value by value.
    """
    columns = old.columns

    def sides(rows: DataFrame, keys: list[str]) -> DataFrame:
        return rows.groupBy(*keys).agg(F.bit_or("_side").alias("_side"))

    rows = sides(old.withColumn("_side", F.lit(_OLD)).unionByName(new.withColumn("_side", F.lit(_NEW))), columns)
    differing = rows.groupBy(key).agg(
        F.bit_or("_side").alias("_side"), F.bool_or(F.col("_side") != _BOTH).alias("_differs")).where("_differs")
    changed = differing.where(F.col("_side") == _BOTH).select(F.col(key).alias("_changed"))

    # As text, equal values of one column stay equal and others differ; a null stays null.
    others = [F.struct(F.lit(i).alias("_position"), F.col(c).cast("string").alias("_value"))
              for i, c in enumerate(columns) if c != key]
    values = rows.join(changed, F.col(key).eqNullSafe(F.col("_changed")), "left_semi").select(
        key, "_side", F.inline(F.array(*others)))
    found = sides(values, [key, "_position", "_value"]).where(F.col("_side") != _BOTH).groupBy(key).agg(
        F.array_sort(F.collect_set("_position")).alias("_positions")).withColumnRenamed(key, "_found")
    names = F.array(*[F.lit(c) for c in columns])
    listed = F.array_join(F.transform("_positions", lambda i: F.get(names, i)), ",")
    return differing.join(found, F.col(key).eqNullSafe(F.col("_found")), "left").select(
        key, F.when(F.col("_side") == _OLD, "removed").when(F.col("_side") == _NEW, "added").otherwise("changed").alias("change"),
        F.when(F.col("_side") == _BOTH, F.coalesce(listed, F.lit(""))).alias("changed_columns"))


def compare_versions_sql(old: str, new: str, key: str, columns: list[str]) -> str:
    """SQL for the same comparison of two queries."""
    def same(a: str, b: str) -> str:
        return f"{a}.{key} IS NOT DISTINCT FROM {b}.{key}"

    differences = " UNION ALL ".join(
        f"SELECT DISTINCT {key}, {i} AS i, '{c}' AS name FROM ((SELECT {key}, {c} FROM a EXCEPT SELECT {key}, {c} FROM b) "
        f"UNION ALL (SELECT {key}, {c} FROM b EXCEPT SELECT {key}, {c} FROM a))" for i, c in enumerate(columns) if c != key)
    return f"""
WITH a AS ({old}), b AS ({new}),
d AS (SELECT DISTINCT {key} FROM ((SELECT * FROM a EXCEPT SELECT * FROM b) UNION ALL (SELECT * FROM b EXCEPT SELECT * FROM a))),
s AS (SELECT {key}, EXISTS (SELECT 1 FROM a WHERE {same("a", "d")}) AS in_a, EXISTS (SELECT 1 FROM b WHERE {same("b", "d")}) AS in_b
      FROM d),
c AS ({differences}),
n AS (SELECT {key}, string_agg(name, ',' ORDER BY i) AS names FROM c GROUP BY {key})
SELECT s.{key}, CASE WHEN NOT in_b THEN 'removed' WHEN NOT in_a THEN 'added' ELSE 'changed' END AS change,
       CASE WHEN in_a AND in_b THEN coalesce(n.names, '') END AS changed_columns
FROM s LEFT JOIN n ON {same("s", "n")}
"""
