"""Write packets as capture files, one per connection.

Jobs that take a capture file for one flow can then read captures of shared links too.  The
packets of a connection come to one task in file order and go straight to its file, so a task
holds one batch of them, whatever the connection's size; a capture file can't be written from
several tasks.  A connection seen on several link types gets a file for each, as a classic capture has
one link type.
"""

from __future__ import annotations

import hashlib
import re
import struct

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficprep.operators.connections import with_connection
from trafficprep.operators.decode import decode, fence
from trafficprep.session import stage
from trafficprep.files import NewFile, drop_unfinished, filesystem, new_folder, resolved

#: Longest frame that the file header promises.
SNAP_LENGTH = 262_144

MANIFEST = (
    "path string, ip_src string, src_port int, ip_dst string, dst_port int, l4_proto int, "
    "link_type int, num_packets bigint, length bigint, md5 string, file string"
)


class _Capture:
    """A classic capture file that is being written."""

    def __init__(self, directory: str, flow: tuple, link_type: int):
        path, *ends = flow
        # Colons of IPv6 addresses have a meaning in some file systems' paths.
        name = "-".join("none" if end is None else str(end).replace(":", "_") for end in ends)
        place = f"{capture_folder(path)}/{name}-link{link_type}.pcap"
        self._file, self._place = NewFile(*filesystem(directory), place), f"{directory}/{place}"
        self._flow, self._link, self._digest, self._length, self._packets = flow, link_type, hashlib.md5(), 0, 0
        self._write(struct.pack("<IHHIIII", 0xA1B2C3D4, 2, 4, 0, 0, SNAP_LENGTH, link_type & 0xFFFFFFFF))

    def _write(self, data: bytes) -> None:
        self._file.write(data)
        self._digest.update(data)
        self._length += len(data)

    def add(self, ts_us: int | None, wire_len: int | None, frame: bytes) -> None:
        try:
            seconds, micros = divmod(ts_us, 1_000_000)
            head = struct.pack("<IIII", seconds, micros, len(frame), len(frame) if wire_len is None else wire_len)
        except (TypeError, struct.error) as error:
            raise ValueError(f"a capture file can't hold time {ts_us} or length {wire_len} of a packet of {self._flow}") from error
        self._write(head + frame)
        self._packets += 1

    def finish(self) -> tuple:
        self._file.finish()
        return (*self._flow, self._link, self._packets, self._length, self._digest.hexdigest(), self._place)


def capture_folder(path: str) -> str:
    """The folder for a source path's files, below the target: the path itself, without its scheme.

    Steps to a parent folder are written out, so that no path leads out of the target.
    """
    inside = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*://", "", path)
    return "/".join("%2E" * len(part) if part in (".", "..") else part for part in inside.split("/")).removeprefix("/")


def _writer(directory: str):
    def write(batches):
        import pyarrow as pa

        flow, last, files, done = None, None, {}, []
        for batch in batches:
            for path, idx, proto, src, dst, ts_us, link, wire_len, frame in zip(*(c.to_pylist() for c in batch.columns)):
                ends = (src["ip"], src["port"]), (dst["ip"], dst["port"])
                key = path, proto, frozenset(ends)
                if key != flow:
                    done += [file.finish() for file in files.values()]
                    flow, last, files, name = key, None, {}, (path, *ends[0], *ends[1], proto)
                if idx == last:  # The same packet again
                    continue
                last = idx
                if link not in files:
                    files[link] = _Capture(directory, name, link)
                files[link].add(ts_us, wire_len, frame)
        done += [file.finish() for file in files.values()]
        types = [pa.string(), pa.string(), pa.int32(), pa.string(), *[pa.int32()] * 3, pa.int64(), pa.int64(), pa.string(), pa.string()]
        names = [column.split()[0] for column in MANIFEST.split(", ")]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*done)) or [()] * len(types), types)], names)

    return write


def write_connection_captures(packets: DataFrame, directory: str) -> DataFrame:
    """Write one capture file per connection and link type into a new folder; return their list.

    Repeated packets are written once, those outside any connection not at all.  Each file lies in a
    folder named like the capture that its packets are from, so labels taken from paths still
    hold.  A time or length beyond the format's 32 bits fails the job.  The result names each
    connection as its first packet does, with its file's packets, size, digest and place.
    """
    target = resolved(packets.sparkSession, directory)
    new_folder(target)
    view = with_connection(decode(packets)).select(
        "path", "connection", "pkt_idx", "l4_proto", "src", "dst", "ts_us", "link_type", "wire_len", "frame"
    )
    flows = fence(view).where(F.col("connection").isNotNull()).repartition("path", "connection")
    ordered = flows.sortWithinPartitions("path", "connection", "pkt_idx").drop("connection")
    written = stage(ordered.mapInArrow(_writer(target), MANIFEST), "capture-files")
    drop_unfinished(target)
    return written
