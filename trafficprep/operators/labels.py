"""Class labels from capture paths.

A path's label is the ``label_id`` of a class name that occurs in the whole path as a
case-sensitive substring.  By default the largest matching ``label_id`` wins (the last
name in vocabulary order), so a name that is a substring of a later name is hidden by
it.  ``longest`` picks the longest matching name instead, ties going to the larger id.

The vocabulary is a small dimension table.  Its names are read once and inlined as one
expression beside the scan, so labelling never moves a row to another partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _vocabulary(classes: DataFrame) -> list[tuple[int, str]]:
    rows = classes.select("label_id", "name").where(F.col("name").isNotNull()).collect()
    return [(int(r["label_id"]), r["name"]) for r in rows]


def _literal_label(path: Column, vocab: list[tuple[int, str]], longest: bool) -> Column:
    if not vocab:
        return F.lit(None).cast("int")
    if longest:
        hits = [
            F.when(path.contains(F.lit(name)), F.struct(F.lit(len(name)).alias("n"), F.lit(i).alias("id")))
            for i, name in vocab
        ]
        best = hits[0] if len(hits) == 1 else F.greatest(*hits)
        return best["id"].cast("int")
    hits = [F.when(path.contains(F.lit(name)), F.lit(i)) for i, name in vocab]
    return (hits[0] if len(hits) == 1 else F.greatest(*hits)).cast("int")


def with_label(df: DataFrame, classes: DataFrame, longest: bool = False) -> DataFrame:
    """Add ``label`` (NULL when no class name occurs in ``path``)."""
    return df.withColumn("label", _literal_label(F.col("path"), _vocabulary(classes), longest))


def require_label(df: DataFrame, guard: Column | None = None) -> DataFrame:
    """Fail the job on a row whose ``label`` is NULL, naming its path.

    ``guard`` restates the condition that selected the row (for example a minimum
    packet count computed by an aggregate).  It ties the check to columns that exist
    only after that selection, so the optimizer cannot move the check below it.
    """
    missing = F.col("label").isNull()
    if guard is not None:
        missing = missing & guard
    message = F.concat(F.lit("Unknown label: no class name in capture path "), F.col("path"))
    return df.withColumn("label", F.when(missing, F.raise_error(message).cast("int")).otherwise(F.col("label")))


def label_from_path(packets: DataFrame, classes: DataFrame, longest: bool = False) -> DataFrame:
    """One row per distinct path of ``packets`` with its label."""
    return with_label(packets.select("path").distinct(), classes, longest)


# Last-match labels of distinct packet paths, stated in DuckDB SQL.
LABEL_FROM_PATH_SQL = """
WITH paths AS (SELECT DISTINCT path FROM packets)
SELECT p.path, CAST(max(c.label_id) AS INTEGER) AS label
FROM paths p LEFT JOIN traffic_classes c ON strpos(p.path, c.name) > 0
GROUP BY p.path
"""

# Longest-match labels (ties to the larger id), stated in DuckDB SQL.
LABEL_LONGEST_MATCH_SQL = """
WITH paths AS (SELECT DISTINCT path FROM packets)
SELECT p.path,
       CAST(arg_max(c.label_id, length(c.name) * 1000000 + c.label_id) AS INTEGER) AS label
FROM paths p LEFT JOIN traffic_classes c ON strpos(p.path, c.name) > 0
GROUP BY p.path
"""
