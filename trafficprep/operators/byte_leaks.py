"""Which cells of the packet vectors give the class away by themselves.

A header field that was left unmasked (an identifier, a time to live, a checksum) can name the
capture that a packet came from.  A model then learns the capture instead of the traffic.  For
every cell this counts how many packets would get their own label from that one byte alone;
cells far above the share of the largest class deserve a look before training.

Tasks count bytes per label with NumPy and send only their counts, whose number is bounded by
labels x cells x 256, so no packet is shuffled for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficprep.operators.vectors import VECTOR_LEN

_ROWS_AT_ONCE = 2048


def _byte_counts(length: int):
    def count(batches):
        import numpy as np
        import pyarrow as pa

        first_of_cell = np.arange(length) * 256
        counts = {}
        for whole in batches:
            for start in range(0, whole.num_rows, _ROWS_AT_ONCE):
                batch = whole.slice(start, _ROWS_AT_ONCE)
                labels = batch.column("label").to_numpy(zero_copy_only=False)
                cells = np.frombuffer(b"".join(batch.column("vector").to_pylist()), dtype=np.uint8).reshape(-1, length)
                for label in np.unique(labels):
                    places = (cells[labels == label] + first_of_cell).ravel()
                    found = np.bincount(places, minlength=256 * length)
                    counts[label] = counts[label] + found if label in counts else found
        for label, found in counts.items():
            places = np.flatnonzero(found)
            columns = {
                "cell": (places // 256).astype(np.int32),
                "value": (places % 256).astype(np.int32),
                "label": np.full(len(places), label, dtype=np.int32),
                "packets": found[places].astype(np.int64),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return count


def packet_byte_leaks(vectors: DataFrame, length: int = VECTOR_LEN) -> DataFrame:
    """(cell, num_values, hits) for every cell of labelled packet vectors of ``length`` bytes.

    ``hits`` is the number of packets that get their own label if each value of the cell stands
    for the label that most packets with that value have.
    """
    counted = vectors.select("label", "vector").mapInArrow(
        _byte_counts(length), "cell int, value int, label int, packets bigint"
    )
    by_label = counted.groupBy("cell", "value", "label").agg(F.sum("packets").alias("packets"))
    best = by_label.groupBy("cell", "value").agg(F.max("packets").alias("packets"))
    return best.groupBy("cell").agg(F.count("*").cast("int").alias("num_values"), F.sum("packets").alias("hits"))
