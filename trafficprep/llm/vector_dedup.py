"""Link vectors of one label by cosine, comparing leading principal components first."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficprep.llm.components import connected_components
from trafficprep.llm.tiles import deal_tiles, spanning_links, tile_bounds, whole_tiles
from trafficprep.session import stage

#: Components that each comparison step adds, as shares of all.
STEPS = (0.125, 0.25, 0.5, 1.0)
#: Rows compared with a whole tile at once.
BAND = 512
#: Rounding that a sum in another order may bring; closer calls are made on the vectors as given.
SLACK = 1e-9


def similar_vectors(vectors: np.ndarray, threshold: float) -> np.ndarray:
    """Which rows have a cosine of at least ``threshold`` with which others, as a boolean matrix.

    The rows are turned so that their principal components come first. After each step the
    product of what is left is at most the product of the remaining norms (Cauchy-Schwarz);
    rows and columns that can reach the threshold with nothing are left out of later steps.
    """
    norms = np.sqrt((vectors * vectors).sum(1))
    unit = vectors / norms[:, None]
    turned = unit @ np.linalg.eigh(unit.T @ unit)[1][:, ::-1]
    width = turned.shape[1]
    cuts = sorted({max(1, round(step * width)) for step in STEPS})
    linked = np.zeros((len(unit), len(unit)), bool)
    for start in range(0, len(unit), BAND):
        rows, columns = np.arange(start, min(start + BAND, len(unit))), np.arange(len(unit))
        product, done = np.zeros((len(rows), len(columns))), 0
        product[np.arange(len(rows)), rows] = -np.inf
        for cut in cuts:
            product += turned[rows, done:cut] @ turned[columns, done:cut].T
            rest = [np.sqrt((turned[side, cut:] ** 2).sum(1)) for side in (rows, columns)]
            possible = product + np.outer(*rest) >= threshold - SLACK
            some = possible.any(1), possible.any(0)
            rows, columns, done = rows[some[0]], columns[some[1]], cut
            product = product[np.ix_(*some)]
        near = product >= threshold + SLACK
        close = np.nonzero((product >= threshold - SLACK) & ~near)
        a, b = rows[close[0]], columns[close[1]]
        near[close] = (vectors[a] * vectors[b]).sum(1) / (norms[a] * norms[b]) >= threshold
        linked[np.ix_(rows, columns)] = near
    return linked


def _links(threshold: float):
    """Per tile: how many vectors each one is linked with, and few links that connect them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_tiles(batches):
            keys, copies = table.column("key").combine_chunks(), table.column("copies").to_numpy()
            part, halves = table.column("part").to_numpy(), table.column("halves").to_numpy()
            bounds = tile_bounds(table.column("tile").to_numpy())
            for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                lists = table.column("vector").slice(start, stop - start).combine_chunks()
                vectors = lists.flatten().to_numpy().astype(np.float64).reshape(stop - start, -1)
                linked = similar_vectors(vectors, threshold)
                if halves[start]:
                    linked &= part[start:stop, None] != part[start:stop]
                count = np.zeros(len(linked), np.int64)
                for row in np.flatnonzero(linked.any(1)):
                    count[row] = copies[start:stop][linked[row]].sum()
                a, b = spanning_links(linked)
                own = np.flatnonzero(count)
                yield pa.RecordBatch.from_arrays(
                    [
                        keys.take(pa.array(np.concatenate((own, a)) + start)),
                        keys.take(pa.array(np.concatenate((own, b)) + start)),
                        pa.array(np.concatenate((count[own], np.zeros(len(a), np.int64)))),
                    ],
                    ["a", "b", "n"],
                )

    return run


def _usable(vector: Column) -> Column:
    """Not null, not zero, and every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def link_similar_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    tile_rows: int = 4096,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Link all vectors of equal label whose cosine is at least ``threshold``.

    Returns a row per row of ``vectors``: ``id``, ``n_links`` (other rows linked directly)
    and ``component_id``, the least id that links lead to. Vectors that are null, zero, or hold
    a null or non-finite component link with nothing, nor do rows without a label. Vectors of
    different lengths aren't compared. Rows that share an id are vectors of their own.

    Equal vectors are counted and compared once. The others of a label meet in tiles of about
    ``tile_rows`` rows, whose number grows with the square of a label's distinct vectors; a
    tile returns counts and fewer links than it has rows, never all its pairs.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label"))
    usable = _usable(F.col("vector")) & F.col("label").isNotNull()
    keys = [F.when(usable, F.xxhash64(F.lit(seed), "label", "vector")) for seed in (1, 2)]
    keyed = stage(rows.withColumn("key", F.when(usable, F.struct(keys[0].alias("h1"), keys[1].alias("h2")))), "keyed-vectors")
    distinct = stage(
        keyed.where("key is not null")
        .groupBy("key")
        .agg(
            F.min("id").alias("first"),
            F.count("*").alias("copies"),
            F.any_value("label").alias("label"),
            F.any_value("vector").alias("vector"),
        )
        .withColumn("width", F.size("vector")),
        "distinct-vectors",
    )
    group = ["label", "width"]
    sizes = stage(distinct.groupBy(*group).agg(F.count("*").alias("group_rows")), "label-sizes")
    tiles = deal_tiles(distinct.drop("first").join(sizes, group), group, "key", tile_rows)
    key_type = distinct.schema["key"].dataType.simpleString()
    links = stage(
        tiles.select("key", "copies", "vector", "tile", "part", "halves").mapInArrow(
            _links(threshold), f"a {key_type}, b {key_type}, n long"
        ),
        "vector-links",
    )
    counts = links.groupBy(F.col("a").alias("key")).agg(F.sum("n").alias("n"))
    groups = connected_components(links.where("n = 0").select("a", "b"))
    least = (
        distinct.join(groups.withColumnRenamed("node", "key"), "key", "left")
        .select("key", "first", "copies", F.coalesce("component", "key").alias("component"))
    )
    ids = least.groupBy("component").agg(F.min("first").alias("component_id"))
    known = stage(
        least.join(stage(ids, "component-ids"), "component")
        .join(counts, "key", "left")
        .select("key", "component_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links")),
        "linked-vectors",
    )
    return keyed.select("id", "key").join(known, "key", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )
