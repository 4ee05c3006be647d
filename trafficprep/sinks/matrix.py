"""Sharded unsigned-byte training matrices in the MAT-file Level 5 format.

Each non-empty shard becomes ``part_NNNNN.mat`` holding one variable ``packets``: a
``uint8`` matrix with one row per packet, its vector bytes and then its label.  MAT
files store matrices column-major, so a task holds the rows of one shard and writes them
a few columns at a time.  The format stops at 4 GiB per variable: the rows of every shard
are counted before anything is written, and a shard that cannot fit is an error that names
a sufficient number of shards.

Rows are hash-partitioned by shard and sorted by (shard, path, pkt_idx), so every shard
is written by exactly one task, its rows come in a fixed order, and a retried task
rewrites the identical file.  Each file is written under a temporary name and renamed
into place, so readers never see a partial file.
"""

from __future__ import annotations

import struct

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficprep.files import NewFile, drop_unfinished, filesystem, new_folder, resolved

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("shard", T.IntegerType()),
        T.StructField("file", T.StringType()),
        T.StructField("num_rows", T.LongType()),
    ]
)

# Largest matrix of one variable, leaving room for the elements that describe it.
MAX_MATRIX_BYTES = (1 << 32) - 1024
_COLUMNS_AT_ONCE = 64

# MAT-file Level 5 data type and array class codes used here.
MI_INT8, MI_UINT8, MI_INT32, MI_UINT32, MI_MATRIX = 1, 2, 5, 6, 14
MX_UINT8_CLASS = 9


def shard_file_name(shard: int) -> str:
    return f"part_{shard:05d}.mat"


def _pad8(n: int) -> int:
    return (8 - n % 8) % 8


def mat_file_bytes_header(name: str, rows: int, cols: int) -> bytes:
    """Everything of a one-variable uint8 MAT file that precedes the matrix bytes."""
    text = "MATLAB 5.0 MAT-file, packet vectors"
    header = text.encode("ascii").ljust(116, b" ") + bytes(8) + struct.pack("<H", 0x0100) + b"IM"
    name_b = name.encode("ascii")
    data_len = rows * cols
    flags = struct.pack("<II", MI_UINT32, 8) + struct.pack("<II", MX_UINT8_CLASS, 0)
    dims = struct.pack("<II", MI_INT32, 8) + struct.pack("<ii", rows, cols)
    name_el = struct.pack("<II", MI_INT8, len(name_b)) + name_b + bytes(_pad8(len(name_b)))
    real_tag = struct.pack("<II", MI_UINT8, data_len)
    body_len = len(flags) + len(dims) + len(name_el) + len(real_tag) + data_len + _pad8(data_len)
    if body_len >= 1 << 32:
        raise ValueError("matrix too large for one MAT-file Level 5 variable")
    return header + struct.pack("<II", MI_MATRIX, body_len) + flags + dims + name_el + real_tag


def _writer(directory: str, width: int):
    def write(batches):
        import numpy as np
        import pyarrow as pa

        fs, base = filesystem(directory)
        written = {"shard": [], "file": [], "num_rows": []}
        current, blocks = None, []

        def finish():
            nonlocal blocks
            if current is None or not blocks:
                return
            rows = sum(len(b) for b in blocks)
            out = NewFile(fs, base, shard_file_name(current))
            out.write(mat_file_bytes_header("packets", rows, width + 1))
            for left in range(0, width + 1, _COLUMNS_AT_ONCE):
                columns = [b[:, left : left + _COLUMNS_AT_ONCE].T for b in blocks]
                out.write(np.concatenate(columns, axis=1).tobytes())
            out.write(bytes(_pad8(rows * (width + 1))))
            out.finish()
            written["shard"].append(int(current))
            written["file"].append(shard_file_name(current))
            written["num_rows"].append(rows)
            blocks = []

        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            shards = batch.column("shard").to_numpy(zero_copy_only=False)
            if batch.column("label").null_count:
                raise ValueError("a row without a label cannot be stored in a uint8 matrix")
            labels = batch.column("label").to_numpy(zero_copy_only=False)
            if np.any((labels < 0) | (labels > 255)):
                raise ValueError("label outside 0..255 cannot be stored in a uint8 matrix")
            vec = batch.column("vector")
            offsets = np.frombuffer(vec.buffers()[1], dtype=np.int32)[vec.offset : vec.offset + n + 1]
            if np.any(np.diff(offsets) != width):
                raise ValueError(f"every vector must hold {width} bytes")
            data = np.frombuffer(vec.buffers()[2], dtype=np.uint8)
            rows = np.empty((n, width + 1), dtype=np.uint8)
            rows[:, :width] = data[offsets[0] : offsets[0] + n * width].reshape(n, width)
            rows[:, width] = labels.astype(np.uint8)
            cuts = np.flatnonzero(np.diff(shards)) + 1
            for seg in np.split(np.arange(n), cuts):
                shard = int(shards[seg[0]])
                if shard != current:
                    finish()
                    current = shard
                blocks.append(rows[seg[0] : seg[-1] + 1])
        finish()
        yield pa.RecordBatch.from_pydict(
            written, schema=pa.schema([("shard", pa.int32()), ("file", pa.string()), ("num_rows", pa.int64())])
        )

    return write


def _check_shard_sizes(sharded: DataFrame, width: int, max_matrix_bytes: int) -> None:
    counts = sharded.groupBy("shard").count()
    largest, total = counts.agg(F.max("count"), F.sum("count")).first()
    fitting = max_matrix_bytes // (width + 1)
    if (largest or 0) > fitting:
        enough = -(-total * 5 // (4 * max(fitting, 1))) + 1
        raise ValueError(
            f"a shard of {largest} rows exceeds the {fitting} rows a matrix file can hold; "
            f"use at least {enough} evenly filled shards"
        )


def write_matrix_shards(
    sharded: DataFrame,
    directory: str,
    width: int = 1500,
    max_matrix_bytes: int = MAX_MATRIX_BYTES,
) -> DataFrame:
    """Write one MAT file per non-empty shard of (shard, path, pkt_idx, label, vector) rows.

    An existing target, a row without a label and a shard that would exceed
    ``max_matrix_bytes`` are errors.  Runs the write immediately and reads ``sharded``
    twice (first the shard numbers only), so pass a written table.  The manifest
    (shard, file, num_rows) is saved as Parquet in ``<directory>/_manifest`` and returned
    from there.
    """
    spark = sharded.sparkSession
    _check_shard_sizes(sharded, width, max_matrix_bytes)
    target = resolved(spark, directory)
    new_folder(target)
    ordered = sharded.repartition("shard").sortWithinPartitions("shard", "path", "pkt_idx")
    manifest = ordered.select("shard", "label", "vector").mapInArrow(
        _writer(target, width), MANIFEST_SCHEMA
    )
    manifest_path = f"{directory.rstrip('/')}/_manifest"
    manifest.write.parquet(manifest_path)
    drop_unfinished(target)
    return spark.read.parquet(manifest_path)


def read_mat_uint8(data: bytes) -> tuple[str, "object"]:
    """(name, matrix) of the first uint8 variable of a MAT-file Level 5 file (uncompressed)."""
    import numpy as np

    off = 128
    dtype, size = struct.unpack_from("<II", data, off)
    if dtype != MI_MATRIX:
        raise ValueError("first element is not a matrix")
    off += 8
    off += 16
    rows, cols = struct.unpack_from("<ii", data, off + 8)
    off += 16
    ntype, nlen = struct.unpack_from("<II", data, off)
    name = data[off + 8 : off + 8 + nlen].decode("ascii")
    off += 8 + nlen + _pad8(nlen)
    rtype, rlen = struct.unpack_from("<II", data, off)
    values = np.frombuffer(data, dtype=np.uint8, count=rlen, offset=off + 8)
    return name, values.reshape((rows, cols), order="F")
