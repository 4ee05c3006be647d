"""Compare all rows of a group with each other in tiles that fit one task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficprep.session import stage


def grouped(rows: DataFrame, key: list[str]) -> DataFrame:
    """Add ``group_rows``, the rows of each row's group, and leave out groups of one row.

    The sizes are written first, so that the join can split a very large group.
    """
    sizes = rows.groupBy(*key).agg(F.count("*").alias("group_rows")).where("group_rows > 1")
    return rows.join(stage(sizes, "group-sizes"), key)


#: A key with more than one in so many rows is a common one, so there are fewer than that.
MOST_COMMON_KEYS = 5_000


def join_counted(rows: DataFrame, keys: DataFrame, key: list[str]) -> DataFrame:
    """Join ``rows`` with a written table of keys that counts the rows of each in ``rows``.

    The few common keys are sent to the rows, which stay where they are; only the others are
    shuffled.  So no task gets more than its share, even if one key holds most rows.  The
    result has the columns of both tables but the count.
    """
    total = keys.agg(F.sum("rows")).first()[0] or 0
    common = F.col("rows") > total / MOST_COMMON_KEYS
    sent = F.broadcast(keys.where(common).drop("rows"))
    others = rows.join(sent.select(*key), key, "left_anti").join(keys.where(~common).drop("rows"), key)
    return rows.join(sent, key).unionByName(others)


#: Bits of a bitmap for each listed key, and the power of two that no bitmap exceeds (8 MB).
BITS_PER_KEY = 16
MOST_BITS_LOG = 26


def split_by_list(rows: DataFrame, key: Column, listed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Part ``rows`` into those whose key may be in a written table of one column, and the rest.

    A bitmap of the listed keys' hashes, in words of 64 bits, is sent to the rows, which stay
    where they are. The first part holds every listed row and few others (one in 16 of them at
    most, up to four million keys), so only that part has to be shuffled to look it up.
    """
    bits = 1 << min(MOST_BITS_LOG, max(6, (BITS_PER_KEY * listed.count()).bit_length()))

    def place(of: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit(5), of), F.lit(bits))

    words = (
        listed.select(place(F.col(listed.columns[0])).alias("place"))
        .groupBy(F.shiftright("place", 6).alias("number"))
        .agg(F.expr("bit_or(shiftleft(1L, cast(place % 64 as int)))").alias("word"))
    )
    marked = rows.join(F.broadcast(words), F.shiftright(place(key), 6) == words["number"], "left")
    found = F.coalesce(F.getbit(words["word"], (place(key) % 64).cast("int")) == 1, F.lit(False))
    own = [rows[f"`{c}`"] for c in rows.columns]
    return marked.where(found).select(*own), marked.where(~found).select(*own)


def deal_tiles(rows: DataFrame, key: list[str], id_col: str, tile_rows: int) -> DataFrame:
    """Bring every two rows of a group together in some task, whatever the group's size.

    A group of up to ``tile_rows`` rows is one tile. A larger one is cut into parts by a hash
    of the id, and each pair of parts is a tile of its own, so no task holds more than about
    twice ``tile_rows`` of a group. ``rows`` are those of ``grouped``.

    Adds ``tile`` (a hash that names the group and the pair), ``part`` (the row's part) and
    ``halves`` (true if the tile joins two parts, whose own rows are compared elsewhere).
    Rows come sorted by tile, whole tiles in one partition.
    """
    parts = F.ceil(F.col("group_rows") / tile_rows).cast("int")
    mine = F.pmod(F.xxhash64(F.lit(3), id_col), F.col("parts")).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda other: F.struct(F.least("part", other).alias("i"), F.greatest("part", other).alias("j")),
    )
    return (
        rows.withColumn("parts", parts)
        .withColumn("part", mine)
        .withColumn("pair", F.explode(pairs))
        .withColumn("tile", F.xxhash64(*key, "pair.i", "pair.j"))
        .withColumn("halves", F.col("pair.i") != F.col("pair.j"))
        .drop("group_rows", "parts", "pair")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )


def whole_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted record batches so that no tile is cut between two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        tiles = batch.column("tile").to_numpy()
        if held and held[-1].column("tile")[-1].as_py() != tiles[0]:
            yield pa.Table.from_batches(held).combine_chunks()
            held = []
        cut = int(np.searchsorted(tiles, tiles[-1]))
        if cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)]).combine_chunks()
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def tile_bounds(tiles: np.ndarray) -> np.ndarray:
    """Where each tile of a sorted column starts, and the number of rows at the end."""
    return np.concatenate(([0], np.flatnonzero(tiles[1:] != tiles[:-1]) + 1, [len(tiles)]))


def spanning_links(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Few pairs that connect what a symmetric boolean matrix connects.

    Each row reached is linked with the row that it was reached from: fewer pairs than rows.
    """
    unseen = np.ones(len(linked), bool)
    a, b = [], []
    for root in range(len(linked)):
        if not unseen[root]:
            continue
        unseen[root] = False
        queue = [root]
        while queue:
            node = queue.pop()
            new = np.flatnonzero(linked[node] & unseen)
            if len(new):
                unseen[new] = False
                a.append(np.full(len(new), node))
                b.append(new)
                queue.extend(new.tolist())
    if not a:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(a), np.concatenate(b)
