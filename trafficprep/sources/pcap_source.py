"""``spark.read.format("pcap")``: read a capture directory straight into packet rows.

A Python data source for captures of any size: the driver lists file names only,
packs them into partitions of about ``partitionBytes`` (one large file per partition,
small files grouped), and each task streams its files record by record, gunzipping
``.gz``-style content on the fly.  Memory per task stays at one record, however
large a capture is.

Options:
  ``path``            directory (local path or a URI pyarrow understands)
  ``output``          ``packets`` (default): path, pkt_idx, ts_us, link_type, wire_len, frame
                      ``files``: path, reason, records - one status row per listed file
                      ``all``: both, in the packet columns plus reason and records (a
                      status row has a NULL pkt_idx), so one pass yields both
  ``partitionBytes``  target bytes per partition (default 128 MiB)

Files are listed recursively and taken as captures by the same extension rule as
:func:`trafficprep.sources.captures.capture_listing`.
"""

from __future__ import annotations

import gzip
import struct
import zlib

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from trafficprep.files import filesystem
from trafficprep.sources.captures import EXCLUDED_EXTENSIONS, int32

PACKETS_DDL = "path string, pkt_idx bigint, ts_us bigint, link_type int, wire_len int, frame binary"
FILES_DDL = "path string, reason string, records bigint"
ALL_DDL = PACKETS_DDL + ", reason string, records bigint"

_MAGIC = {0xA1B2C3D4: False, 0xA1B23C4D: True}
_DEFAULT_PARTITION_BYTES = 128 << 20
# What reading damaged gzip content raises. Any other error while reading fails the task, so
# that Spark tries it again instead of taking a storage fault for the end of a file.
BROKEN_GZIP = (gzip.BadGzipFile, EOFError, zlib.error)


def _taken(name: str) -> bool:
    base = name.rsplit("/", 1)[-1]
    if "." not in base:
        return True
    return base.rsplit(".", 1)[1] not in EXCLUDED_EXTENSIONS


class FilesPartition(InputPartition):
    def __init__(self, files):
        super().__init__(files)
        self.files = files


class _Stream:
    """Exact reads from a possibly gzip-compressed file stream."""

    def __init__(self, raw):
        self.raw = raw

    def read(self, n: int) -> bytes:
        chunks, need = [], n
        while need > 0:
            chunk = self.raw.read(need)
            if not chunk:
                break
            chunks.append(chunk)
            need -= len(chunk)
        return b"".join(chunks)


def _open(fs, path):
    """(reason, opened): reason is None and ``opened`` the stream when the file holds a capture."""
    try:
        handle = fs.open_input_stream(path, compression=None)
        head = handle.read(2)
        handle.close()
        if not head:
            return "empty", None
        handle = fs.open_input_stream(path, compression=None)
    except (PermissionError, FileNotFoundError):
        return "unreadable", None
    stream = _Stream(gzip.GzipFile(fileobj=handle) if head == b"\x1f\x8b" else handle)
    try:
        header = stream.read(24)
    except BROKEN_GZIP:
        header = b""
    if len(header) == 24:
        for order in (">", "<"):
            magic = struct.unpack_from(order + "I", header, 0)[0]
            if magic in _MAGIC:
                link = int32(struct.unpack_from(order + "I", header, 20)[0])
                return None, (stream, handle, order, _MAGIC[magic], link)
    handle.close()
    return "not_capture", None


def _records(stream, order, nanoseconds):
    """(ts_us, wire_len, frame) per complete record; stops at a cut record or bad gzip."""
    head = struct.Struct(order + "IIII")
    while True:
        try:
            raw = stream.read(16)
            if len(raw) < 16:
                return
            sec, frac, incl, orig = head.unpack(raw)
            frame = stream.read(incl)
        except BROKEN_GZIP:
            return
        if len(frame) < incl:
            return
        yield sec * 1_000_000 + (frac // 1000 if nanoseconds else frac), int32(orig), frame


class PcapReader(DataSourceReader):
    def __init__(self, options):
        self.path = options["path"]
        self.output = options.get("output", "packets")
        self.target = int(options.get("partitionBytes", _DEFAULT_PARTITION_BYTES))

    def partitions(self):
        import pyarrow.fs as pafs

        fs, base = filesystem(self.path)
        infos = fs.get_file_info(pafs.FileSelector(base, recursive=True))
        files = [(i.path, i.size or 0) for i in infos if i.type == pafs.FileType.File and _taken(i.path)]
        files.sort(key=lambda f: -f[1])
        groups, current, size = [], [], 0
        for path, length in files:
            if current and size + length > self.target:
                groups.append(current)
                current, size = [], 0
            current.append(path)
            size += length
        if current:
            groups.append(current)
        return [FilesPartition(g) for g in groups] or [FilesPartition([])]

    def read(self, partition):
        fs, _base = filesystem(self.path)
        for path in partition.files:
            reason, opened = _open(fs, path)
            if reason is not None:
                if self.output == "files":
                    yield (path, reason, 0)
                elif self.output == "all":
                    yield (path, None, None, None, None, None, reason, 0)
                continue
            stream, handle, order, nano, link = opened
            count = 0
            try:
                for idx, (ts, wire, frame) in enumerate(_records(stream, order, nano)):
                    count += 1
                    if self.output == "packets":
                        yield (path, idx, ts, link, wire, frame)
                    elif self.output == "all":
                        yield (path, idx, ts, link, wire, frame, None, None)
            finally:
                handle.close()
            if self.output == "files":
                yield (path, None, count)
            elif self.output == "all":
                yield (path, None, None, None, None, None, None, count)


class PcapDataSource(DataSource):
    @classmethod
    def name(cls):
        return "pcap"

    def schema(self):
        return {"files": FILES_DDL, "all": ALL_DDL}.get(self.options.get("output", "packets"), PACKETS_DDL)

    def reader(self, schema):
        return PcapReader(self.options)


def register(spark) -> None:
    """Make ``spark.read.format("pcap")`` available in this session."""
    spark.dataSource.register(PcapDataSource)
