"""Score documents for quality by kernel ridge regression on statistics of their text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficprep.llm.bytetext import FOLDED_CODES, prefix_hash, shingle_sets, span_hash, text_blocks, word_spans
from trafficprep.llm.near_dedup import WORD_BYTES
from trafficprep.session import stage

#: Kinds of bytes whose shares are statistics of a text.
BYTE_KINDS = [
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b"!?",
    b"|",
    b"#$%&*+=<>@^_~\\/{}[]",
    b".,;:'\"()-",
    b"\n",
    bytes(range(128, 256)),
]
N_STATISTICS = len(BYTE_KINDS) + 6
#: Random features, and how fast the kernel falls with the distance of two texts.
FEATURES = 160
WIDTH = 3.0
RIDGE = 1e-3


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Size, byte shares and word habits of each text, all of them finite."""
    size = np.diff(offsets)
    kinds = np.zeros(256, np.uint8)
    for i, members in enumerate(BYTE_KINDS):
        kinds[list(members)] = i + 1
    kind = kinds[data]
    columns = [np.log1p(size)]
    for i in range(len(BYTE_KINDS)):
        columns.append(np.sqrt(_share(np.diff(np.searchsorted(np.flatnonzero(kind == i + 1), offsets)), size)))
    start, end, bounds = word_spans(data, offsets, WORD_BYTES)
    words = span_hash(prefix_hash(data, FOLDED_CODES), start, end)
    count = np.diff(bounds)
    again = np.zeros(len(words), bool)
    again[1:] = words[1:] == words[:-1]
    again[bounds[:-1][count > 0]] = False
    distinct = np.diff(shingle_sets(words, bounds, 1)[1])
    pairs = np.diff(shingle_sets(words, bounds, 2)[1])
    long = end - start > 12
    for flags in (again, long):
        columns.append(_share(np.diff(np.concatenate(([0], np.cumsum(flags)))[bounds]), count))
    columns += [_share(distinct, count), _share(pairs, count), _share(size, count) ** 0.5]
    return np.stack(columns, 1)


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, stop, data, offsets in text_blocks(batch.column(1)):
            found = text_statistics(data, offsets)
            cuts = pa.array(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, stop - row), pa.ListArray.from_arrays(cuts, pa.array(found.ravel()))],
                ["id", "statistics"],
            )


@dataclass
class QualityModel:
    """Standardised statistics, random Fourier features, ridge weights and a calibration."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Features whose inner products approximate a Gaussian kernel, and a constant."""
        random = np.random.default_rng(20)
        directions = random.normal(size=(statistics.shape[1], FEATURES)) / WIDTH
        phases = random.uniform(0, 2 * np.pi, FEATURES)
        scaled = np.clip((statistics - self.mean) / self.scale, -5, 5)
        waves = np.cos(scaled @ directions + phases) * np.sqrt(2 / FEATURES)
        return np.hstack((waves, np.ones((len(waves), 1))))

    def ridge_score(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip(self.features(statistics) @ self.weights, -0.5, 1.5)

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """The probability of label 1."""
        return np.interp(self.ridge_score(statistics), self.raw, self.calibrated)


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def isotonic(x: np.ndarray, total: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best non-decreasing means over ascending x, pooling neighbours that violate it.

    Returns the pools' mean x and mean value, for interpolation between them.
    """
    pools: list[list[float]] = []
    for place, value, n in zip(x, total, count):
        pools.append([place * n, value, n])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    found = np.array(pools)
    return found[:, 0] / found[:, 2], found[:, 1] / found[:, 2]


def fit_quality(labelled: DataFrame) -> QualityModel:
    """Fit on a table of ``statistics`` and ``label`` (0 or 1), of any size.

    Every partition adds up its share of the normal equations, and Spark adds up the shares:
    the driver gets one number per entry of the equations. Calibration gets a histogram of
    the ridge scores. Without any row, every score is 0.5.
    """
    moments = labelled.select(F.posexplode("statistics").alias("i", "x")).groupBy("i").agg(F.avg("x"), F.stddev_pop("x"))
    rows = sorted(tuple(r) for r in moments.collect())
    if not rows:
        zero = np.zeros(N_STATISTICS)
        return QualityModel(zero, zero + 1, np.zeros(FEATURES + 1), np.zeros(1), np.full(1, 0.5))
    _, mean, scale = (np.array(c, float) for c in zip(*rows))
    model = QualityModel(mean, np.maximum(scale, 1e-9), np.zeros(FEATURES + 1), np.zeros(1), np.zeros(1))

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            if batch.num_rows:
                features = model.features(_matrix(batch.column(0)))
                total += features.T @ np.column_stack((features, batch.column(1).to_numpy()))
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], ["sums"])

    sums = (
        labelled.select("statistics", F.col("label").cast("double"))
        .mapInArrow(equations, "sums array<double>")
        .select(F.posexplode("sums").alias("i", "x"))
        .groupBy("i")
        .agg(F.sum("x").alias("x"))
        .toPandas()
        .sort_values("i")["x"]
        .to_numpy()
        .reshape(FEATURES + 1, FEATURES + 2)
    )
    count = sums[-1, -2]
    model.weights = np.linalg.solve(sums[:, :-1] + RIDGE * count / FEATURES * np.eye(FEATURES + 1), sums[:, -1])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                raw = model.ridge_score(_matrix(batch.column(0)))
                yield pa.RecordBatch.from_arrays([pa.array(raw), batch.column(1)], ["raw", "label"])

    histogram = (
        labelled.select("statistics", F.col("label").cast("double"))
        .mapInArrow(scored, "raw double, label double")
        .groupBy(F.round("raw", 3).alias("raw"))
        .agg(F.sum("label").alias("ones"), F.count("*").alias("n"))
        .toPandas()
        .sort_values("raw")
    )
    model.raw, model.calibrated = isotonic(*(histogram[c].to_numpy(float) for c in ("raw", "ones", "n")))
    return model


def score_quality(
    docs: DataFrame, labels: DataFrame, label: str | Column = "quality", id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Score every whole text with a model fitted on the labelled ones.

    ``labels`` has ``id_col`` and a 0/1 label; null labels are ignored. Only statistics of the
    text enter a score. Returns a row per row of ``docs``: ``id`` and ``score``, the
    probability of label 1. Null and empty texts are scored as texts of no words.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_field = f"id {texts.schema['id'].dataType.simpleString()}"
    statistics = stage(texts.mapInArrow(_statistics, f"{id_field}, statistics array<double>"), "text-statistics")
    known = labels.select(F.col(id_col).alias("id"), (F.col(label) if isinstance(label, str) else label).alias("label"))
    model = fit_quality(statistics.join(known.where("label is not null"), "id").select("statistics", "label"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                scores = model.score(_matrix(batch.column(1)))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["id", "score"])

    return statistics.mapInArrow(run, f"{id_field}, score double")
