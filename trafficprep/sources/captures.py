"""Capture files to packet rows.

A capture directory arrives as a listing table (path, modified, length, content), the
shape ``spark.read.format("binaryFile")`` produces.  :func:`capture_listing` keeps the
files taken as captures; :func:`scan_with_status` splits each classic pcap file (and, on
request, each pcapng file) into its records in one pass and also reports files that cannot
be read.

Records in a pcap file carry no sync marker, so one file is read by one task; Spark
spreads the files over tasks.  The splitter is a ``mapInArrow`` function that walks the
record headers with ``struct`` and emits bounded Arrow batches, so a large capture never
becomes one huge output batch.  Its input batches hold whole files, so their size
follows the scan's partitions (``spark.sql.files.maxPartitionBytes`` for a
``binaryFile`` listing, row groups for a table); for captures too large to hold as one
value, read the directory with the ``pcap`` data source (:mod:`pcap_source`) instead.
"""

from __future__ import annotations

import gzip
import struct
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficprep.sources import pcapng

# File extensions of metadata files kept beside captures; matched exactly.
EXCLUDED_EXTENSIONS = ("json", "csv", "txt", "data")

# Magic numbers of classic pcap files as read big-endian: microsecond and nanosecond stamps.
_MAGIC_US = 0xA1B2C3D4
_MAGIC_NS = 0xA1B23C4D

_BATCH_ROWS = 4096
_BATCH_BYTES = 8 << 20

PACKET_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("pkt_idx", T.LongType()),
        T.StructField("ts_us", T.LongType()),
        T.StructField("link_type", T.IntegerType()),
        T.StructField("wire_len", T.IntegerType()),
        T.StructField("frame", T.BinaryType()),
    ]
)

# Scan output: packet rows, plus one status row per file (pkt_idx NULL) giving the
# reason it cannot be read (NULL when readable) and its number of records.
SCAN_SCHEMA = T.StructType(
    PACKET_SCHEMA.fields
    + [T.StructField("reason", T.StringType()), T.StructField("records", T.LongType())]
)


def extension(path):
    name = F.regexp_extract(path, r"[^/]*$", 0)
    return F.when(name.contains("."), F.regexp_extract(name, r"\.([^.]*)$", 1))


def capture_listing(files: DataFrame, exclude=EXCLUDED_EXTENSIONS) -> DataFrame:
    """Files taken as captures: every extension except the excluded ones (case-sensitive)."""
    ext = extension(F.col("path"))
    return files.where(ext.isNull() | ~ext.isin(*exclude))


def list_capture_dir(spark: SparkSession, directory: str) -> DataFrame:
    """A recursive listing of ``directory`` with file contents, as (path, modified, length, content).

    Spark's file listing leaves out empty files and names that start with ``_`` or ``.``; the
    ``pcap`` data source (:mod:`pcap_source`) lists those too.
    """
    df = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(directory)
    return df.select("path", F.col("modificationTime").alias("modified"), "length", "content")


def int32(value: int) -> int:
    """The 32 bits of an unsigned number as Spark's signed int."""
    return value - (1 << 32) if value >= 1 << 31 else value


def _classic_header(data: bytes) -> tuple[str, bool, int] | None:
    """(byte order, nanoseconds, link type) of a classic capture, or None."""
    if len(data) >= 24:
        for order in (">", "<"):
            magic = struct.unpack_from(order + "I", data, 0)[0]
            if magic in (_MAGIC_US, _MAGIC_NS):
                return order, magic == _MAGIC_NS, struct.unpack_from(order + "I", data, 20)[0]
    return None


def open_capture(content, next_generation: bool = False):
    """(reason, packets) of a file; ``reason`` is None if it can be read.

    ``packets`` then yields (ts_us, link_type, wire_len, frame) in file order.  Classic
    captures are read, and pcapng captures too with ``next_generation``.
    """
    if content is None:
        return "unreadable", None
    data = bytes(content)
    if not data:
        return "empty", None
    if data[:2] == b"\x1f\x8b":
        try:
            data = gzip.decompress(data)
        except (OSError, EOFError, zlib.error):
            return "not_capture", None
    if header := _classic_header(data):
        return None, _records(data, *header)
    if next_generation and pcapng.is_pcapng(data):
        return None, pcapng.packets(data)
    return "not_capture", None


def _records(data: bytes, order: str, nanoseconds: bool, link_type: int):
    """The complete records of a classic capture; a record cut short ends the file."""
    header = struct.Struct(order + "IIII")
    off, end = 24, len(data)
    view = memoryview(data)
    while off + 16 <= end:
        sec, frac, incl, orig = header.unpack_from(data, off)
        start = off + 16
        if start + incl > end:
            return
        ts = sec * 1_000_000 + (frac // 1000 if nanoseconds else frac)
        yield ts, link_type, orig, view[start : start + incl]
        off = start + incl


class _Rows:
    """Rows gathered into Arrow batches of bounded size."""

    def __init__(self, schema):
        self.schema = schema
        self._clear()

    def _clear(self):
        self.columns, self.size = [[] for _ in self.schema], 0

    def add(self, *values, size: int = 0) -> bool:
        """Add a row with ``size`` bytes of content; True when the batch is full."""
        for column, value in zip(self.columns, values):
            column.append(value)
        self.size += size
        return len(self.columns[0]) >= _BATCH_ROWS or self.size >= _BATCH_BYTES

    def take(self):
        import pyarrow as pa

        arrays = [pa.array(c, f.type) for c, f in zip(self.columns, self.schema)]
        self._clear()
        return pa.RecordBatch.from_arrays(arrays, schema=self.schema)


def _contents(batches):
    for batch in batches:
        contents = batch.column("content")
        for i, path in enumerate(batch.column("path").to_pylist()):
            yield path, contents[i].as_py()


def _split_files(next_generation: bool):
    """Splitter of files into packet rows and one status row each (see SCAN_SCHEMA)."""

    def split(batches):
        import pyarrow as pa

        fields = [
            ("path", pa.string()), ("pkt_idx", pa.int64()), ("ts_us", pa.int64()), ("link_type", pa.int32()),
            ("wire_len", pa.int32()), ("frame", pa.binary()), ("reason", pa.string()), ("records", pa.int64()),
        ]
        rows = _Rows(pa.schema(fields))
        for path, content in _contents(batches):
            reason, found = open_capture(content, next_generation)
            count = 0
            for ts, link, wire, frame in found or ():
                if rows.add(path, count, ts, int32(link), int32(wire), frame.tobytes(), None, None, size=len(frame)):
                    yield rows.take()
                count += 1
            rows.add(path, None, None, None, None, None, reason, count)
        yield rows.take()

    return split


def _frame_lengths(batches):
    import pyarrow as pa

    rows = _Rows(pa.schema([("path", pa.string()), ("pkt_idx", pa.int64()), ("frame_len", pa.int32())]))
    for path, content in _contents(batches):
        for idx, (_, _, _, frame) in enumerate(open_capture(content)[1] or ()):
            if rows.add(path, idx, len(frame)):
                yield rows.take()
    yield rows.take()


def _reasons(batches):
    import pyarrow as pa

    for batch in batches:
        reasons = [open_capture(value.as_py())[0] for value in batch.column("content")]
        yield pa.RecordBatch.from_arrays([batch.column("path"), pa.array(reasons, pa.string())], ["path", "reason"])


def scan_with_status(listed: DataFrame, next_generation: bool = False) -> DataFrame:
    """One pass over listed files: packet rows and one status row per file (see SCAN_SCHEMA).

    With ``next_generation``, pcapng captures are read beside classic ones.
    """
    return listed.select("path", "content").mapInArrow(_split_files(next_generation), SCAN_SCHEMA)


def packet_rows(scanned: DataFrame) -> DataFrame:
    return scanned.where(F.col("pkt_idx").isNotNull()).select(*PACKET_SCHEMA.names)


def quarantine_rows(scanned: DataFrame) -> DataFrame:
    return scanned.where(F.col("pkt_idx").isNull() & F.col("reason").isNotNull()).select("path", "reason")


def capture_scan(listed: DataFrame, next_generation: bool = False) -> DataFrame:
    """(path, pkt_idx, ts_us, link_type, wire_len, frame) for every complete record.

    Link types and lengths are unsigned in the files; from 2^31 up they show as the
    negative number of the same 32 bits.  ``next_generation`` also reads pcapng captures.
    """
    return packet_rows(scan_with_status(listed, next_generation))


def capture_quarantine(listed: DataFrame) -> DataFrame:
    """(path, reason) of listed files that cannot be read: unreadable, empty or not_capture.

    Looks at each file's header only; compressed files are unpacked to see whether they can be.
    """
    status = listed.select("path", "content").mapInArrow(_reasons, "path string, reason string")
    return status.where(F.col("reason").isNotNull())


def capture_inventory(files: DataFrame) -> DataFrame:
    """Per listed capture: readable or not (with the reason), records and captured bytes.

    One pass over the contents; each task sums up its files before anything is shuffled.
    """
    listed = capture_listing(files)
    status = scan_with_status(listed).groupBy("path").agg(
        F.max("reason").alias("reason"),
        F.max("records").alias("records"),
        F.coalesce(F.sum(F.length("frame")), F.lit(0)).cast("bigint").alias("captured_bytes"),
    )
    return listed.select("path", "length").join(status, "path").select(
        "path", "length", F.col("reason").isNull().alias("readable"), "reason", "records", "captured_bytes"
    )


def packet_explode(listed: DataFrame) -> DataFrame:
    """(path, pkt_idx, frame_len): one row per record, numbered in file order from 0."""
    return listed.select("path", "content").mapInArrow(_frame_lengths, "path string, pkt_idx bigint, frame_len int")


# Files taken as captures, stated in DuckDB SQL over the listing table.
CAPTURE_LISTING_SQL = r"""
SELECT path, length
FROM capture_files
WHERE NOT (
    strpos(regexp_extract(path, '[^/]*$'), '.') > 0
    AND regexp_extract(regexp_extract(path, '[^/]*$'), '\.([^.]*)$', 1)
        IN ('json', 'csv', 'txt', 'data')
)
"""
