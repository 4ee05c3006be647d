"""SHA-256 digests of the joined values of a group, whatever its size."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def joined_digests(rows: DataFrame, key: str, order: Sequence[str], value: str, separator: str) -> DataFrame:
    """``key, sha256``: the lowercase hex digest of each group's values, joined in ``order``.

    ``value`` is a string column without nulls.  A digest is made from the first value to the last,
    so one task streams all of a group, holding one batch of it at a time.
    """
    between = separator.encode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, digest, kind = None, None, pa.null()
        done: list[tuple] = []

        def take() -> pa.RecordBatch:
            names, digests = [n for n, _ in done], [d for _, d in done]
            done.clear()
            return pa.RecordBatch.from_arrays([pa.array(names, kind), pa.array(digests, pa.string())], [key, "sha256"])

        for batch in batches:
            kind = batch.schema.field(0).type
            for row, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if digest is not None and row == name:
                    digest.update(between + text.encode())
                    continue
                if digest is not None:
                    done.append((name, digest.hexdigest()))
                name, digest = row, hashlib.sha256(text.encode())
            yield take()
        if digest is not None:
            done.append((name, digest.hexdigest()))
            yield take()

    placed = rows.repartition(key).sortWithinPartitions(key, *order).select(key, F.col(value).alias("value"))
    return placed.mapInArrow(run, f"{key} {rows.schema[key].dataType.simpleString()}, sha256 string")
