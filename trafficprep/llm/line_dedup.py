"""Drop lines that many documents repeat, keeping them in one document."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficprep.session import stage

BLANKS = " \t\n\x0b\f\r"


def line_key(line: Column) -> Column:
    """A line without blanks at its ends and with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), string.ascii_uppercase, string.ascii_lowercase)


def _hashes(key: Column) -> tuple[Column, Column]:
    """Two 64-bit hashes of the same key from different seeds."""
    return F.xxhash64(key), F.xxhash64(F.lit(7), key)


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove lines whose key is found in at least ``min_docs`` documents.

    Lines are compared by ``line_key``; keys under ``min_chars`` code points always stay.
    The document with the largest id keeps its repeated lines, all others lose them, and
    the rest is joined by newlines in its order.

    Returns every row and column of ``docs`` with the new text, and ``n_lines`` (before)
    and ``n_dropped``, which replace columns of those names. A null or empty text is one
    empty line and comes back empty. Rows that share an id count as one document; null
    ids are never counted, so a line is not dropped for their sake, but do lose lines.

    Only hashes and positions of lines are written and shuffled to count them. A line that
    a large share of documents holds is counted by partial sums, and joins can split it.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("body"), text.alias("text"))
    lines = rows.select("id", "body", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    keys = lines.select("id", "body", "pos", line_key(F.col("line")).alias("key")).where(F.char_length("key") >= min_chars)
    h1, h2 = _hashes(F.col("key"))
    keys = stage(keys.select("id", "body", "pos", h1.alias("h1"), h2.alias("h2")), "line-keys")
    repeated = stage(
        keys.groupBy("h1", "h2")
        .agg(F.count_distinct("id").alias("n_docs"), F.max("id").alias("keeper"))
        .where(F.col("n_docs") >= min_docs)
        .select("h1", "h2", "keeper"),
        "repeated-lines",
    )
    dropped = (
        keys.join(repeated, ["h1", "h2"])
        .where(~F.col("id").eqNullSafe(F.col("keeper")))
        .groupBy("id", "body")
        .agg(F.collect_set("pos").alias("gone"))
        .select(F.col("id").alias("gone_id"), F.col("body").alias("gone_body"), "gone")
    )
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.xxhash64(text).alias("body"))
    joined = packed.join(
        dropped, F.col(f"doc.`{id_col}`").eqNullSafe(F.col("gone_id")) & (F.col("body") == F.col("gone_body")), "left"
    ).select("doc", "gone", F.split(F.coalesce(F.col(f"doc.`{text_col}`"), F.lit("")), "\n").alias("lines"))
    kept = F.transform(
        F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("gone")), lambda p: F.get(F.col("lines"), p)
    )
    new = {
        text_col: F.when(F.col("gone").isNull(), F.coalesce(F.col(f"doc.`{text_col}`"), F.lit(""))).otherwise(F.array_join(kept, "\n")),
        "n_lines": F.size("lines").cast("long"),
        "n_dropped": F.coalesce(F.size("gone"), F.lit(0)).cast("long"),
    }
    names = docs.columns + [c for c in ("n_lines", "n_dropped") if c not in docs.columns]
    return joined.select(*[new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in names])
