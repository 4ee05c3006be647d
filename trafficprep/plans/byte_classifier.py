"""Multinomial logistic regression on byte vectors of any number.

The table keeps bytes. A task turns a few thousand rows at a time into numbers, adds up their
share of the loss and its slope, and forgets them, so nothing has to fit in memory and a step
of the training costs one reading of the bytes.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows that a task turns into numbers at a time.
BLOCK_ROWS = 2048
#: Tasks that add up the sums of all partitions before the driver gets them.
ADDING_TASKS = 8


def byte_matrix(vectors: pa.Array, length: int) -> np.ndarray:
    """The bytes of binary values of one length, a row per value."""
    if not len(vectors):
        return np.zeros((0, length), np.uint8)
    offsets = np.frombuffer(vectors.buffers()[1], np.int32)[vectors.offset : vectors.offset + len(vectors) + 1]
    return np.frombuffer(vectors.buffers()[2], np.uint8)[offsets[0] : offsets[-1]].reshape(-1, length)


def _sum(rows: DataFrame, share: Callable[[np.ndarray, np.ndarray], np.ndarray], length: int) -> np.ndarray:
    """Add up ``share(vectors, labels)`` over blocks of all ``rows`` (``vector``, ``label``)."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            matrix, labels = byte_matrix(batch.column(0), length), batch.column(1).to_numpy()
            for i in range(0, len(matrix), BLOCK_ROWS):
                part = share(matrix[i : i + BLOCK_ROWS].astype(np.float32), labels[i : i + BLOCK_ROWS])
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for sums in batch.column(0):
                part = np.frombuffer(sums.as_buffer(), np.float64)
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    sums = rows.select("vector", "label").mapInArrow(blocks, "sums binary").repartition(ADDING_TASKS).mapInArrow(add, "sums binary")
    return np.sum([np.frombuffer(r.sums, np.float64) for r in sums.collect()], axis=0)


def minimise(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray, max_iter: int, memory: int = 10, tolerance: float = 1e-6
) -> np.ndarray:
    """Minimise a smooth convex function, given with its slope, by L-BFGS."""
    value, slope = loss(x)
    past: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=memory)
    for _ in range(max_iter):
        way, shares = -slope, []
        for moved, bent in reversed(past):
            shares.append(moved @ way / (moved @ bent))
            way = way - shares[-1] * bent
        if past:
            moved, bent = past[-1]
            way = way * (moved @ bent / (bent @ bent))
        for (moved, bent), share in zip(past, reversed(shares)):
            way = way + (share - bent @ way / (moved @ bent)) * moved
        size = 1.0 if past else 1 / max(np.linalg.norm(slope), 1.0)
        fall = slope @ way
        new_value, new_slope = loss(x + size * way)
        while new_value > value + 1e-4 * size * fall and size > 1e-6:
            size /= 4
            new_value, new_slope = loss(x + size * way)
        if new_value >= value:
            break
        if (new_slope - slope) @ way > 0:
            past.append((size * way, new_slope - slope))
        gained = value - new_value
        x, value, slope = x + size * way, new_value, new_slope
        if gained <= tolerance * abs(value):
            break
    return x


@dataclass
class ByteClassifier:
    """A weight per class and byte, and the classes' labels."""

    labels: np.ndarray
    weights: np.ndarray
    intercepts: np.ndarray

    def predict(self, vectors: np.ndarray) -> np.ndarray:
        """The likeliest label of each row of bytes."""
        return self.labels[np.argmax(vectors.astype(np.float32) @ self.weights.T + self.intercepts, axis=1)]


def fit_byte_classifier(rows: DataFrame, length: int, max_iter: int = 30, ridge: float = 1e-3) -> ByteClassifier:
    """Fit on all ``rows`` of ``vector`` (``length`` bytes) and ``label``.

    Bytes are standardised, and ``ridge`` weighs the squares of their coefficients; intercepts
    are free. ``rows`` are read once per step, so they should be a written table.
    """
    counts = sorted((r["label"], r["count"]) for r in rows.groupBy("label").count().collect())
    if not counts:
        raise ValueError("There are no labelled vectors to learn from")
    labels, count = (np.array(c) for c in zip(*counts))
    n, classes = count.sum(), len(labels)
    moments = _sum(rows, lambda x, _: np.concatenate((x.sum(0, dtype=np.float64), (x * x).sum(0, dtype=np.float64))), length)
    mean = moments[:length] / n
    spread = np.sqrt(np.maximum(moments[length:] / n - mean**2, 0))
    scale = np.where(spread > 1e-6, 1 / np.maximum(spread, 1e-6), 0)  # bytes that never change tell nothing

    def model(x: np.ndarray) -> ByteClassifier:
        x = x.reshape(classes, length + 1)
        weights = x[:, :-1] * scale
        return ByteClassifier(labels, weights.astype(np.float32), (x[:, -1] - weights @ mean).astype(np.float32))

    def loss(x: np.ndarray) -> tuple[float, np.ndarray]:
        now = model(x)

        def share(vectors: np.ndarray, label: np.ndarray) -> np.ndarray:
            own = np.arange(len(label)), np.searchsorted(now.labels, label)
            margins = vectors @ now.weights.T + now.intercepts
            margins -= margins.max(1, keepdims=True)
            odds = np.exp(margins)
            total = odds.sum(1, keepdims=True)
            lost = np.log(total[:, 0]) - margins[own]
            odds /= total
            odds[own] -= 1
            return np.concatenate(((odds.T @ vectors).ravel(), odds.sum(0), [lost.sum(dtype=np.float64)])).astype(np.float64)

        sums = _sum(rows, share, length) / n
        free = sums[-1 - classes : -1, None]
        slope = (sums[: classes * length].reshape(classes, length) - free * mean) * scale
        fixed = x.reshape(classes, length + 1)[:, :-1]
        return sums[-1] + ridge / 2 * (fixed**2).sum(), np.hstack((slope + ridge * fixed, free)).ravel()

    start = np.zeros((classes, length + 1))
    start[:, -1] = np.log(count) - np.log(count).mean()
    return model(minimise(loss, start.ravel(), max_iter))


def predict_labels(rows: DataFrame, model: ByteClassifier, length: int) -> DataFrame:
    """Every row of ``rows``, with ``prediction`` in place of ``vector``."""
    others = [c for c in rows.columns if c != "vector"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.predict(byte_matrix(batch.column(0), length)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(found)], [*others, "prediction"])

    schema = rows.select(*others, F.lit(None).cast("int").alias("prediction")).schema
    return rows.select("vector", *others).mapInArrow(run, schema)
