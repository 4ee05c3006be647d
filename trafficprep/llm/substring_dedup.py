"""Remove long byte strings that occur more than once in a corpus, by suffix order.

A string's start is the unit of work. Content picks an anchor inside every string of the
given length, the same one wherever the string occurs, and the starts that share an anchor
form blocks. Hashes settle most blocks: those whose surroundings repeat as a whole, and those
whose core is unique. What is left are the blocks at the ends of repeated passages; their
bytes are compared through suffix arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficprep.llm.bytetext import BYTE_CODES, mix, prefix_hash, ranges, span_hash, text_blocks
from trafficprep.llm.tiles import join_counted, tile_bounds, whole_tiles
from trafficprep.session import stage

#: Bytes of an anchor.
ANCHOR = 32
#: Blocks of one core that one suffix array takes; more are cut into finer blocks.
MOST_BLOCKS = 256
#: Starts of a fine block.
FINE = 14
#: Bytes that one suffix array covers, but for a core that needs more.
SUFFIX_BYTES = 1 << 18


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    least, span = values, 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    return least if span == width else np.minimum(least[: span - width], least[width - span :])


def _blocks(length: int):
    """Per run of starts with one anchor and nearly one distance to it: its core and whole."""
    step = (length - ANCHOR + 2) // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _stop, data, offsets in text_blocks(batch.column(1)):
                sizes = np.maximum(np.diff(offsets) - length + 1, 0)
                starts = ranges(offsets[:-1], sizes)
                if not len(starts):
                    continue
                prefix = prefix_hash(data, BYTE_CODES)
                at = np.arange(len(data) - ANCHOR + 1)
                grams = span_hash(prefix, at, at + ANCHOR)
                grams = (grams & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
                least = _window_minimum(grams, length - ANCHOR + 1)[starts]
                anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
                zone = (anchor - starts) // step
                text = np.repeat(np.arange(len(sizes)), sizes)
                fresh = np.ones(len(starts), bool)
                fresh[1:] = (anchor[1:] != anchor[:-1]) | (zone[1:] != zone[:-1]) | (text[1:] != text[:-1])
                first = np.flatnonzero(fresh)
                count = np.diff(np.append(first, len(starts)))
                begin, near = starts[first], anchor[first] - zone[first] * step
                core = span_hash(prefix, near, near - step + 1 + length)
                whole = span_hash(prefix, begin, begin + count - 1 + length)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(text[first] + row)),
                        pa.array(begin - offsets[text[first]]),
                        pa.array(count),
                        pa.array(near - begin),
                        pa.array(core.view(np.int64)),
                        pa.array(whole.view(np.int64)),
                    ],
                    ["id", "start", "n", "lead", "core", "whole"],
                )

    return run


def earlier_matches(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which starts have a match of ``length`` bytes at an earlier start, and where.

    The starts are put in suffix order. The longest previous factor at a start is shared with
    one of its two neighbours there that lie earlier in the text: the nearest smaller
    position before it or the one after it.
    """
    padded = np.concatenate((data, np.zeros(length + 8, np.uint8)))
    ranks = np.zeros(len(data) + length, np.uint64)
    for j in range(8):
        ranks = (ranks << np.uint64(8)) | padded[j : j + len(ranks)]
    ranks, depth = np.unique(ranks, return_inverse=True)[1].astype(np.uint64), 8
    while depth < length:
        ahead = min(depth, length - depth)  # windows may overlap to end at the length
        joined = (ranks << np.uint64(32)) | np.concatenate((ranks[ahead:], np.zeros(ahead, np.uint64)))
        ranks, depth = np.unique(joined, return_inverse=True)[1].astype(np.uint64), depth + ahead
    rank = ranks[starts]
    order = np.argsort(rank, kind="stable")
    places, rank = starts[order], rank[order]
    found = np.full(len(starts), -1)
    for before in (True, False):
        at = places if before else places[::-1]
        level = rank if before else rank[::-1]
        smaller = np.arange(-1, len(at) - 1)
        open_ = np.flatnonzero((smaller >= 0) & (at[smaller] > at))
        while len(open_):
            smaller[open_] = smaller[smaller[open_]]
            open_ = open_[(smaller[open_] >= 0) & (at[smaller[open_]] > at[open_])]
        hit = np.flatnonzero((smaller >= 0) & (level[smaller] == level))
        mine, other = (hit, smaller[hit]) if before else (len(at) - 1 - hit, len(at) - 1 - smaller[hit])
        found[order[mine]] = order[other]
    later = np.flatnonzero(found >= 0)
    return later, found[later]


def _segments(length: int):
    """The bytes of each listed block of a text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, stop, data, offsets in text_blocks(batch.column(1)):
                lists = batch.column(2).slice(row, stop - row)
                owner = np.repeat(np.arange(stop - row), np.diff(lists.offsets.to_numpy()))
                blocks = lists.flatten()
                begin, count = blocks.field("start").to_numpy(), blocks.field("n").to_numpy()
                sizes = count - 1 + length
                body = data[ranges(offsets[owner] + begin, sizes)]
                cuts = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(owner + row)),
                        *[blocks.field(c) for c in ("start", "n", "lead", "core", "crowded")],
                        pa.Array.from_buffers(pa.binary(), len(owner), [None, pa.py_buffer(cuts), pa.py_buffer(body)]),
                    ],
                    ["id", "start", "n", "lead", "tile", "crowded", "bytes"],
                )

    return run


def _suffix_matches(length: int, keep_first: bool):
    """The starts, as runs, that suffix arrays over whole cores find again."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_tiles(batches):
            ids, begin, count = (table.column(c).combine_chunks() for c in ("id", "start", "n"))
            begin, count = begin.to_numpy(), count.to_numpy()
            bounds = tile_bounds(table.column("tile").to_numpy())
            size = np.concatenate(([0], np.cumsum(count - 1 + length)))
            row = 0
            while row < len(bounds) - 1:
                first = bounds[row]
                row = max(row + 1, int(np.searchsorted(size[bounds], size[first] + SUFFIX_BYTES, "right")) - 1)
                last = bounds[row]
                data = np.frombuffer(b"".join(table.column("bytes").slice(first, last - first).to_pylist()), np.uint8)
                own = count[first:last]
                starts = ranges(size[first:last] - size[first], own)
                later, source = earlier_matches(data, starts, length)
                again = np.zeros(len(starts), bool)
                again[later] = True
                if not keep_first:
                    again[source] = True
                block = np.repeat(np.arange(len(own)), own)
                edge = np.flatnonzero(np.diff(np.concatenate(([False], again, [False])).astype(np.int8)))
                cut = np.flatnonzero(again[1:] & again[:-1] & (block[1:] != block[:-1])) + 1
                edge = np.sort(np.concatenate((edge, cut, cut)))
                a, b = edge[::2], edge[1::2]
                place = a - (np.cumsum(own) - own)[block[a]] + begin[first:last][block[a]]
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(block[a] + first)), pa.array(place), pa.array(b - a)], ["id", "start", "n"]
                )

    return run


def _fine_blocks(length: int):
    """Cut blocks of a crowded core into fine ones, with a hash of the string at each start."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _stop, data, offsets in text_blocks(batch.column("bytes")):
                count = np.diff(offsets) - length + 1
                starts = ranges(offsets[:-1], count)
                text = np.repeat(np.arange(len(count)), count)
                prefix = prefix_hash(data, BYTE_CODES)
                near = (offsets[:-1] + batch.column("lead").to_numpy()[row : row + len(count)])[text]
                zone = (near - starts) // FINE
                fresh = np.ones(len(starts), bool)
                fresh[1:] = (zone[1:] != zone[:-1]) | (text[1:] != text[:-1])
                first = np.flatnonzero(fresh)
                cuts = np.append(first, len(starts))
                begin, size, near = starts[first], np.diff(cuts), near[first] - zone[first] * FINE
                core = span_hash(prefix, near, near - FINE + 1 + length)
                whole = span_hash(prefix, begin, begin + size - 1 + length)
                strings = span_hash(prefix, starts, starts + length)
                place = begin - offsets[text[first]] + batch.column("start").to_numpy()[row + text[first]]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").take(pa.array(text[first] + row)),
                        *[pa.array(x) for x in (place, size, core.view(np.int64), whole.view(np.int64))],
                        pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(strings.view(np.int64))),
                    ],
                    ["id", "start", "n", "core", "whole", "strings"],
                )

    return run


def _cut(length: int):
    """Remove the bytes that the listed starts cover."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, stop, data, offsets in text_blocks(batch.column(1)):
                lists = batch.column(2).slice(row, stop - row)
                owner = np.repeat(np.arange(stop - row), np.diff(lists.offsets.to_numpy()))
                runs = lists.flatten()
                begin = offsets[owner] + runs.field("start").to_numpy()
                depth = np.zeros(len(data) + 1, np.int64)
                np.add.at(depth, begin, 1)
                np.add.at(depth, begin + runs.field("n").to_numpy() - 1 + length, -1)
                gone = np.cumsum(depth[:-1]) > 0
                opens = gone.copy()
                opens[1:] &= ~gone[:-1]
                heads = offsets[:-1][np.diff(offsets) > 0]
                opens[heads] = gone[heads]
                removed, spans = (np.concatenate(([0], np.cumsum(x)))[offsets] for x in (gone, opens))
                cuts = (offsets - removed).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, stop - row),
                        *[pa.array(np.diff(x)) for x in (offsets, removed, spans)],
                        pa.Array.from_buffers(pa.binary(), stop - row, [None, pa.py_buffer(cuts), pa.py_buffer(data[~gone])]),
                    ],
                    ["id", "n_bytes", "n_removed", "n_spans", "kept"],
                )

    return run


def _runs_by_text(texts: DataFrame, runs: DataFrame) -> DataFrame:
    """Each text with the list of its runs, empty where it has none."""
    fields = [c for c in runs.columns if c != "id"]
    lists = runs.groupBy("id").agg(F.collect_list(F.struct(*fields)).alias("runs")).withColumnRenamed("id", "run_id")
    empty = F.array().cast(lists.schema["runs"].dataType)
    return texts.join(lists, F.col("id").eqNullSafe(F.col("run_id")), "left").select(
        "id", "text", F.coalesce("runs", empty).alias("runs")
    )


def _settle(blocks: DataFrame, keep_first: bool) -> tuple[DataFrame, DataFrame]:
    """Settle blocks by hashes: return runs that repeat as a whole, and blocks left to compare.

    A block whose core is unique is dropped. Of blocks with equal bytes, one stands for all; it
    is left to compare if others have its core but not its bytes (``kinds`` of them in all).
    """
    shared = stage(blocks.groupBy("core").agg(F.count("*").alias("rows")).where("rows > 1"), "shared-cores")
    blocks = stage(join_counted(blocks, shared, ["core"]), "shared-blocks")
    payload = [c for c in blocks.columns if c not in ("id", "start", "core", "whole")]
    kinds = stage(
        blocks.groupBy("core", "whole").agg(F.count("*").alias("rows"), F.min(F.struct("id", "start", *payload)).alias("first")),
        "block-kinds",
    )
    again = kinds.where("rows > 1").select("core", "whole", "rows", F.col("first.id").alias("id1"), F.col("first.start").alias("start1"))
    copies = join_counted(blocks, stage(again, "copied-blocks"), ["core", "whole"])
    if keep_first:
        copies = copies.where((F.col("id") != F.col("id1")) | (F.col("start") != F.col("start1")))
    several = stage(kinds.groupBy("core").agg(F.count("*").alias("kinds")).where("kinds > 1"), "mixed-cores")
    return copies.select("id", "start", "n"), kinds.join(several, "core").select("first.*", "core", "kinds")


def remove_repeated_strings(
    docs: DataFrame, length: int = 400, keep_first: bool = True, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts elsewhere.

    Texts are taken as UTF-8 bytes, and strings are judged on the input. They may overlap and
    may repeat inside one text, but don't run across texts. With ``keep_first``, the first
    copy of a string (by id, then row, then position) stays.

    Returns a row per row of ``docs``: ``id, n_bytes, n_removed, n_spans`` (maximal removed
    runs) and ``kept``, the remaining bytes, which may part a character. A null text is empty.
    Ids may be null or repeat: every row is a text of its own. ``length`` must be at least 64.
    """
    # Rows are numbered once and written, as a second reading may number them differently.
    key = F.struct(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"))
    texts = stage(docs.select(key.alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")), "numbered-texts")
    id_field = f"id {texts.schema['id'].dataType.simpleString()}"
    blocks = stage(
        texts.mapInArrow(_blocks(length), f"{id_field}, start long, n long, lead long, core long, whole long"), "string-blocks"
    )
    copies, ends = _settle(blocks, keep_first)
    ends = ends.withColumn("crowded", F.col("kinds") > MOST_BLOCKS).drop("kinds")
    segments = stage(
        _runs_by_text(texts, ends)
        .where(F.size("runs") > 0)
        .mapInArrow(_segments(length), f"{id_field}, start long, n long, lead long, tile long, crowded boolean, bytes binary"),
        "block-bytes",
    )
    run_type = f"{id_field}, start long, n long"
    matched = (
        segments.where("not crowded")
        .repartition("tile")
        .sortWithinPartitions("tile", "id", "start")
        .mapInArrow(_suffix_matches(length, keep_first), run_type)
    )
    fine = stage(
        segments.where("crowded").mapInArrow(
            _fine_blocks(length), f"{run_type}, core long, whole long, strings array<long>"
        ),
        "fine-blocks",
    )
    fine_copies, fine_ends = _settle(fine, keep_first)
    strings = fine_ends.select("id", "start", "core", F.posexplode("strings").alias("step", "string")).select(
        "id", (F.col("start") + F.col("step")).alias("start"), "core", "string"
    )
    counted = strings.groupBy("core", "string").agg(F.count("*").alias("rows"), F.min(F.struct("id", "start")).alias("first"))
    singles = strings.join(stage(counted.where("rows > 1"), "repeated-strings"), ["core", "string"])
    if keep_first:
        singles = singles.where(F.struct("id", "start") != F.col("first"))
    runs = (
        copies.unionByName(matched)
        .unionByName(fine_copies)
        .unionByName(singles.select("id", "start", F.lit(1).cast("long").alias("n")))
    )
    cut = _runs_by_text(texts, runs).mapInArrow(
        _cut(length), f"{id_field}, n_bytes long, n_removed long, n_spans long, kept binary"
    )
    return cut.select(F.col("id.id").alias("id"), "n_bytes", "n_removed", "n_spans", "kept")
