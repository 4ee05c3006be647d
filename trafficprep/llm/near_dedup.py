"""Group documents that share most of their word shingles, by MinHash signatures."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficprep.llm.bytetext import FOLDED_CODES, mix, prefix_hash, shingle_sets, span_hash, text_blocks, word_spans
from trafficprep.llm.components import connected_components
from trafficprep.llm.tiles import deal_tiles, grouped, spanning_links, split_by_list, tile_bounds, whole_tiles
from trafficprep.session import stage

#: Everything but ASCII blanks belongs to a word.
WORD_BYTES = np.ones(256, bool)
WORD_BYTES[[9, 10, 11, 12, 13, 32]] = False

#: Minima in a band, and the chance to miss a pair at the threshold that sets their number.
BAND_ROWS = 5
MISS = 1e-5


def _sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    start, end, bounds = word_spans(data, offsets, WORD_BYTES)
    return shingle_sets(span_hash(prefix_hash(data, FOLDED_CODES), start, end), bounds, words)


def _signatures(words: int, bands: int):
    """Per text: the size of its shingle set, two hashes of the set, its band keys and signature.

    The i-th minimum is taken under the universal hash (a_i * x + b_i) mod 2**64, of which
    the upper half counts. The signature keeps one byte of each.
    """
    seeds = mix(np.arange(1, 2 * bands * BAND_ROWS + 1, dtype=np.uint64))
    factors, shifts = seeds[::2] | np.uint64(1), seeds[1::2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, stop, data, offsets in text_blocks(batch.column(1)):
                shingles, cuts = _sets(data, offsets, words)
                sizes = np.diff(cuts)
                full = np.flatnonzero(sizes)
                minima = np.zeros((len(sizes), len(factors)), np.uint64)
                keys = np.zeros((2, len(sizes)), np.uint64)
                if len(full):
                    at = cuts[:-1][full]
                    for i, (factor, shift) in enumerate(zip(factors, shifts)):
                        minima[full, i] = np.minimum.reduceat(shingles * factor + shift, at) >> np.uint64(32)
                    for i in range(2):
                        keys[i, full] = np.add.reduceat(mix(shingles + seeds[i]), at)
                band = np.zeros((len(sizes), bands), np.uint64)
                for j in range(BAND_ROWS):
                    band = mix(band * np.uint64(31) + minima[:, j::BAND_ROWS] + np.uint64(j + 1))
                band += np.arange(bands, dtype=np.uint64)
                signature = mix(minima).astype(np.uint8)
                wide = np.arange(len(sizes) + 1, dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, stop - row),
                        pa.array(sizes),
                        *[pa.array(k.view(np.int64)) for k in keys],
                        pa.ListArray.from_arrays(pa.array(wide * bands), pa.array(band.ravel().view(np.int64))),
                        pa.Array.from_buffers(
                            pa.binary(), len(sizes), [None, pa.py_buffer(wide * len(factors)), pa.py_buffer(signature.tobytes())]
                        ),
                    ],
                    ["id", "n_shingles", "set1", "set2", "bands", "signature"],
                )

    return run


def _alike_signatures(least: float):
    """Link signatures of one tile that agree in at least the given share of their bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_tiles(batches):
            ids = table.column("id").combine_chunks()
            signs = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8).reshape(table.num_rows, -1)
            part, halves = table.column("part").to_numpy(), table.column("halves").to_numpy()
            enough = math.ceil(least * signs.shape[1])
            bounds = tile_bounds(table.column("tile").to_numpy())
            sizes = np.diff(bounds)
            pairs = bounds[:-1][sizes == 2]
            pairs = pairs[~halves[pairs] | (part[pairs] != part[pairs + 1])]
            pairs = pairs[(signs[pairs] == signs[pairs + 1]).sum(1) >= enough]
            a, b = [pairs], [pairs + 1]
            for start, size in zip(bounds[:-1][sizes > 2].tolist(), sizes[sizes > 2].tolist()):
                own = signs[start : start + size]
                same = np.zeros((size, size), np.uint16)
                for column in np.ascontiguousarray(own.T):
                    same += column[:, None] == column
                x, y = spanning_links(_across(same >= enough, part[start : start + size], halves[start]))
                a.append(x + start)
                b.append(y + start)
            yield _pairs(ids, np.concatenate(a), np.concatenate(b))

    return run


def _across(linked: np.ndarray, part: np.ndarray, halves: bool) -> np.ndarray:
    """In a tile of two parts, keep only the links from one part to the other."""
    return linked & (part[:, None] != part) if halves else linked


def _pairs(ids: pa.Array, a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([ids.take(pa.array(a)), ids.take(pa.array(b))], ["a", "b"])


def shared_counts(shingles: np.ndarray, cuts: np.ndarray, width: int = 4096) -> np.ndarray:
    """How many shingles each two sets share, from products of their incidence matrix.

    Shingles of one set only are left out, the others taken ``width`` at a time.
    """
    n = len(cuts) - 1
    owner = np.repeat(np.arange(n), np.diff(cuts))
    order = np.argsort(shingles, kind="stable")
    fresh = np.ones(len(order), bool)
    fresh[1:] = shingles[order[1:]] != shingles[order[:-1]]
    number = np.cumsum(fresh) - 1
    common = np.bincount(number) > 1
    keep = common[number]
    column, owner = (np.cumsum(common) - 1)[number[keep]], owner[order][keep]
    shared = np.zeros((n, n), np.float32)
    edges = np.searchsorted(column, np.arange(0, int(common.sum()) + width, width))
    for k, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
        if a < b:
            block = np.zeros((n, min(width, int(column[b - 1]) - k * width + 1)), np.float32)
            block[owner[a:b], column[a:b] - k * width] = 1
            shared += block @ block.T
    return shared.astype(np.int64)


def _similar_sets(words: int, percent: int):
    """Link texts of one tile whose full shingle sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_tiles(batches):
            ids = table.column("id").combine_chunks()
            part, halves = table.column("part").to_numpy(), table.column("halves").to_numpy()
            sets, sizes = [], []
            for _row, _stop, data, offsets in text_blocks(table.column("text")):
                found, cuts = _sets(data, offsets, words)
                sets.append(found)
                sizes.append(np.diff(cuts))
            shingles, size = np.concatenate(sets), np.concatenate(sizes)
            cuts = np.concatenate(([0], np.cumsum(size)))
            bounds = tile_bounds(table.column("tile").to_numpy())
            a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                own = cuts[start : stop + 1]
                shared = shared_counts(shingles[own[0] : own[-1]], own - own[0])
                union = size[start:stop, None] + size[start:stop] - shared
                x, y = spanning_links(_across(100 * shared >= percent * union, part[start:stop], halves[start]))
                a.append(x + start)
                b.append(y + start)
            yield _pairs(ids, np.concatenate(a), np.concatenate(b))

    return run


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    tile_rows: int = 512,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent`` hundredths.

    A document's set holds its distinct runs of ``shingle_words`` words, A-Z in lower case and
    blanks as separators; a shorter text is one shingle. Texts without words link with
    nothing. Returns ``id, n_shingles, component_id``, the least id that links lead to.

    1. Documents with equal sets are linked with the first of them; only that one goes on.
    2. Bands of MinHash minima bring candidates together. Bands are as many as find a pair at
       the threshold with a chance of 0.99999. Candidates whose signatures agree too little
       (five standard deviations below the threshold) are dropped. The rest form clusters.
    3. Within a cluster, links are confirmed on the full sets.

    Buckets and clusters of any size are compared in tiles of about ``tile_rows`` rows, and a
    tile returns fewer links than it has rows, with the same connected components. Rows that
    share an id count as one document that has all their links; rows with a null id are
    returned as components of their own.
    """
    share = percent / 100
    bands = math.ceil(math.log(MISS) / math.log(1 - share**BAND_ROWS))
    least = share - 5 * math.sqrt(share * (1 - share) / (bands * BAND_ROWS))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    pair_type = f"a {id_type}, b {id_type}"
    signed = stage(
        texts.mapInArrow(
            _signatures(shingle_words, bands),
            f"id {id_type}, n_shingles long, set1 long, set2 long, bands array<long>, signature binary",
        ),
        "signatures",
    )
    sets = ["n_shingles", "set1", "set2"]
    filled = signed.where("id is not null and n_shingles > 0")
    first = stage(filled.groupBy(*sets).agg(F.min("id").alias("first")), "distinct-sets")
    equal = filled.select("id", *sets).join(first, sets).where("id <> first").select("id", "first")

    reps = filled.join(first.select(F.col("first").alias("id"), *sets), ["id", *sets], "left_semi")
    buckets = grouped(reps.select("id", F.explode("bands").alias("band")), ["band"])
    rows = buckets.join(reps.select("id", "signature"), "id")
    alike = deal_tiles(rows, ["band"], "id", 2 * tile_rows).select("id", "signature", "tile", "part", "halves")
    clusters = stage(connected_components(alike.mapInArrow(_alike_signatures(least), pair_type)), "clusters")

    clustered, _ = split_by_list(texts, F.col("id"), clusters.select("node"))
    rows = clustered.join(clusters, F.col("id") == F.col("node")).select("id", "text", F.col("component").alias("cluster"))
    tiles = deal_tiles(grouped(rows, ["cluster"]), ["cluster"], "id", tile_rows).select("id", "text", "tile", "part", "halves")
    links = tiles.mapInArrow(_similar_sets(shingle_words, percent), pair_type)
    groups = connected_components(links.unionByName(equal.toDF("a", "b")))
    return signed.join(groups, F.col("id") == F.col("node"), "left").select(
        "id", "n_shingles", F.coalesce("component", "id").alias("component_id")
    )
