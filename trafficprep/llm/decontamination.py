"""Find benchmark passages in documents by winnowed word fingerprints."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficprep.llm.bytetext import FOLDED_CODES, gram_hash, mix, prefix_hash, span_hash, text_blocks, word_spans
from trafficprep.session import stage

#: Word bytes once A-Z is folded: digits, letters and everything beyond ASCII.
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[48:58] = WORD_BYTES[65:91] = WORD_BYTES[97:123] = WORD_BYTES[128:] = True

_FINGERPRINTS = "id {id}, n int, mark long, first int, windows array<long>"


def winnow(words: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The windows of n consecutive words, and the fingerprint that stands for each.

    The fingerprint is the least hash of the k-word grams inside the window, k being half
    of n. Equal windows have equal fingerprints, and neighbouring windows mostly share one.
    """
    k = (n + 1) // 2
    grams = gram_hash(words, k)
    windows = gram_hash(words, n)
    least = grams[: len(windows)].copy()
    for j in range(1, n - k + 1):
        np.minimum(least, grams[j : j + len(windows)], out=least)
    return windows, mix(least + np.uint64(n))


def _fingerprints(lengths: list[int], whole: bool, most: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A row per run of windows that share a fingerprint, and one per text with its word count.

    With ``whole``, a text of fewer words than ``most`` is one window of its own length.
    The word-count rows have no windows; their mark spreads them over the partitions.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for row, stop, data, offsets in text_blocks(batch.column(1)):
                start, end, bounds = word_spans(data, offsets, WORD_BYTES)
                words = span_hash(prefix_hash(data, FOLDED_CODES), start, end)
                counts = np.diff(bounds)
                texts = np.arange(row, stop)
                spread = mix(texts.astype(np.uint64) + np.uint64(len(data)))
                yield _rows(ids, texts, 0, spread, counts, np.zeros(len(texts) + 1, np.int32), np.zeros(0, np.uint64), True)
                owner = np.repeat(np.arange(len(counts)), counts)
                for n in lengths:
                    windows, marks = winnow(words, n)
                    if not len(windows):
                        continue
                    text = owner[: len(windows)]
                    inside = text == owner[n - 1 :]
                    if whole and n < most:
                        inside &= counts[text] == n
                    at = np.flatnonzero(inside)
                    if not len(at):
                        continue
                    text, marks = text[at], marks[at]
                    fresh = np.ones(len(at), bool)
                    fresh[1:] = (marks[1:] != marks[:-1]) | (text[1:] != text[:-1])
                    runs = np.flatnonzero(fresh)
                    cuts = np.append(runs, len(at)).astype(np.int32)
                    yield _rows(ids, text[runs] + row, n, marks[runs], (at - bounds[text])[runs], cuts, windows[at])

    return run


def _rows(ids, rows, n, marks, first, cuts, windows, empty=False) -> pa.RecordBatch:
    lists = pa.ListArray.from_arrays(pa.array(cuts), pa.array(windows.view(np.int64)))
    if empty:
        lists = pa.nulls(len(rows), lists.type)
    return pa.RecordBatch.from_arrays(
        [
            ids.take(pa.array(rows)),
            pa.array(np.full(len(rows), n, np.int32)),
            pa.array(marks.view(np.int64)),
            pa.array(first.astype(np.int32)),
            lists,
        ],
        ["id", "n", "mark", "first", "windows"],
    )


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    short_items: bool = True,
) -> DataFrame:
    """Which words of each document lie in a passage that a benchmark item also holds.

    Words are runs of digits, letters and non-ASCII characters, A-Z in lower case. A passage
    is ``window`` consecutive words of an item; an item of fewer words is one passage, or none
    without ``short_items``. Both tables are reduced to winnowed fingerprints, which find every shared passage. Documents
    and items meet on those, and each hit is extended to the passages around it.

    Returns a row per row of ``docs``: ``id``, ``n_words``, ``n_hit`` (words inside any
    occurrence of a passage) and ``items`` (ids of the items found, sorted as strings; empty
    if none). Null and empty texts have no words. Rows that share an id are read as one
    document for ``n_hit`` and ``items``; null ids count as one id. Null item ids take part
    but aren't listed.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("id"), F.col(item_text_col).alias("text"))
    lengths = list(range(1, window + 1)) if short_items else [window]
    passages = stage(
        items.mapInArrow(_fingerprints(lengths, True, window), _FINGERPRINTS.format(id="string"))
        .where("windows is not null")
        .select(F.col("id").alias("item"), "n", "mark", F.explode("windows").alias("passage"))
        .distinct(),
        "benchmark-passages",
    )
    present = sorted(r.n for r in passages.select("n").distinct().collect())
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    marks = passages.select("mark", F.lit(True).alias("known")).distinct()
    found = stage(
        texts.mapInArrow(_fingerprints(present, False, window), _FINGERPRINTS.format(id=id_type))
        .join(marks, "mark", "left")
        .where("known or windows is null")
        .drop("known"),
        "benchmark-hits",
    )
    hits = (
        found.where("windows is not null")
        .select("id", "mark", "first", F.posexplode("windows").alias("step", "passage"))
        .select("id", "mark", "passage", (F.col("first") + F.col("step")).alias("start"))
        .join(passages.select("mark", "passage", "n").distinct(), ["mark", "passage"])
    )
    earlier = Window.partitionBy("id").orderBy("start", "n").rowsBetween(Window.unboundedPreceding, -1)
    covered = (
        hits.select("id", "start", "n", (F.col("start") + F.col("n")).alias("end"))
        .withColumn("reached", F.coalesce(F.max("end").over(earlier), F.lit(0)))
        .groupBy("id")
        .agg(F.sum(F.greatest(F.lit(0), F.col("end") - F.greatest("start", "reached"))).alias("n_hit"))
    )
    named = (
        hits.select("id", "mark", "passage")
        .distinct()
        .join(passages.select("mark", "passage", "item"), ["mark", "passage"])
        .groupBy("id")
        .agg(F.sort_array(F.collect_set("item")).alias("items"))
    )
    per_doc = covered.join(named, covered.id.eqNullSafe(named.id)).select(covered.id.alias("hit_id"), "n_hit", "items")
    return (
        found.where("windows is null")
        .select("id", F.col("first").cast("long").alias("n_words"))
        .join(per_doc, F.col("id").eqNullSafe(F.col("hit_id")), "left")
        .select(
            "id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        )
    )
