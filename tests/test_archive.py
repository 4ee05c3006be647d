"""Captures of several formats, and labels from metadata files.

The capture and metadata files built here are made up for the tests; some are damaged on purpose.
"""

import csv
import gzip
import io
import json
import os
import struct

import pyarrow.parquet as pq
import pytest

from trafficprep import jobs
from trafficprep.operators.metadata import label_captures
from trafficprep.sources import captures as cap

LISTING = "path string, modified timestamp, length bigint, content binary"


def block(order, kind, body):
    body += bytes(-len(body) % 4)
    length = struct.pack(order + "I", len(body) + 12)
    return struct.pack(order + "I", kind) + length + body + length


def section(order):
    return block(order, 0x0A0D0D0A, struct.pack(order + "IHHq", 0x1A2B3C4D, 1, 0, -1))


def option(order, code, value):
    return struct.pack(order + "HH", code, len(value)) + value + bytes(-len(value) % 4)


def interface(order, link, *options, snap_len=0):
    return block(order, 1, struct.pack(order + "HHI", link, 0, snap_len) + b"".join(options))


def enhanced(order, number, units, frame, options=b""):
    head = struct.pack(order + "IIIII", number, units >> 32, units & 0xFFFFFFFF, len(frame), len(frame) + 7)
    return block(order, 6, head + frame + bytes(-len(frame) % 4) + options)


def old(order, number, units, frame):
    return block(order, 2, struct.pack(order + "HHIIII", number, 3, units >> 32, units & 0xFFFFFFFF, len(frame), 50) + frame)


def simple(order, wire, frame):
    return block(order, 3, struct.pack(order + "I", wire) + frame)


def two_sections():
    """A little-endian section with three clocks, then a big-endian one with its own interface."""
    le, be = "<", ">"
    nano, binary = option(le, 9, b"\x09"), option(le, 9, b"\x94") + option(le, 14, struct.pack("<q", -5))
    name = option(le, 2, b"eth0") + option(le, 0, b"")
    return (
        section(le) + interface(le, 1, name, snap_len=6) + interface(le, 101, nano) + interface(le, 113, binary)
        + enhanced(le, 0, 1_700_000_000_123_456, b"abcde", option(le, 1, b"note"))
        + block(le, 4, b"names") + enhanced(le, 1, 1_700_000_000_123_456_789, b"") + enhanced(le, 2, 7 << 20 | 1, b"xyz")
        + simple(le, 9, b"123456") + section(be) + interface(be, 105, option(be, 9, b"\x03")) + old(be, 0, 1234, b"q")
    )


EXPECTED = [
    (1_700_000_000_123_456, 1, 12, b"abcde"),
    (1_700_000_000_123_456, 101, 7, b""),
    (2_000_000, 113, 10, b"xyz"),
    (None, 1, 9, b"123456"),
    (1_234_000, 105, 50, b"q"),
]


def classic(link, wire):
    return struct.pack("<IHHiIII", 0xA1B2C3D4, 2, 4, 0, 0, 65535, link) + struct.pack("<IIII", 1, 2, 3, wire) + b"abc"


def test_scan_reads_both_formats(spark):
    files = {
        "/a/one.pcapng": two_sections(),
        "/a/two.pcapng.gz": gzip.compress(two_sections()),
        "/a/three.pcap": classic(0x80000001, 0xFFFFFFFF),
        "/a/cut.gz": gzip.compress(two_sections())[:-20],
        "/a/empty.pcapng": b"",
        "/a/junk.pcapng": b"\x0a\x0d\x0d\x0a" + bytes(40),
        "/a/notes.json": two_sections(),
        "/a/none.pcapng": None,
    }
    listing = spark.createDataFrame([(p, None, len(c or b""), c) for p, c in files.items()], LISTING)
    listed = cap.capture_listing(listing)
    got = {}
    for r in cap.capture_scan(listed, next_generation=True).collect():
        got.setdefault(r["path"], {})[r["pkt_idx"]] = (r["ts_us"], r["link_type"], r["wire_len"], bytes(r["frame"]))
    whole = dict(enumerate(EXPECTED))
    # Unsigned numbers from 2^31 up keep their bits in signed columns.
    assert got == {"/a/one.pcapng": whole, "/a/two.pcapng.gz": whole, "/a/three.pcap": {0: (1_000_002, -(2**31) + 1, -1, b"abc")}}
    assert {r["path"] for r in cap.capture_scan(listed).collect()} == {"/a/three.pcap"}


def expected_labels(files, classes):
    told = {}
    for path, content in files.items():
        folder, name = path.rsplit("/", 1)
        text = (content or b"").decode("utf-8", "replace")
        found = []
        if name.endswith(".json"):
            try:
                entry = json.loads(text)
                found = [(entry["file"], entry["class"])]
            except (ValueError, KeyError, TypeError):
                pass
        elif name.endswith(".csv"):
            found = [(r.get("file"), r.get("class")) for r in csv.DictReader(io.StringIO(text, newline=""))]
        for file, name in found:
            ids = [i for i, known in classes if known == name]
            if ids:
                told[folder, file] = max(ids + [told.get((folder, file), -1)])
    out = {}
    for path in files:
        folder, name = path.rsplit("/", 1)
        if "." in name and name.rsplit(".", 1)[1] in ("json", "csv", "txt", "data"):
            continue
        hits = [i for i, known in classes if known in path]
        label = max(hits) if hits else told.get((folder, name))
        out[path] = (label, "path" if hits else "metadata" if label is not None else None)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_labels_of_the_archive_table(spark, scale):
    d = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    files = {r["path"]: r["content"] for r in pq.read_table(os.path.join(d, "archive_files.parquet")).to_pylist()}
    classes = [(r["label_id"], r["name"]) for r in pq.read_table(os.path.join(d, "traffic_classes.parquet")).to_pylist()]
    got = {r["path"]: (r["label"], r["source"]) for r in jobs.label_from_metadata(spark, d).collect()}
    assert got == expected_labels(files, classes)
    assert {source for _, source in got.values()} >= {"path", "metadata"}


def test_broken_metadata_fails_nothing(spark):
    classes = spark.createDataFrame([(0, "chat"), (1, "mail"), (2, "web")], "label_id int, name string")
    files = {
        "/r/a.pcap": b"", "/r/b, c.pcap": b"", "/r/d.pcap": b"", "/r/e.pcap": b"", "/r/chat.pcap": b"", "/r/sub/a.pcap": b"",
        "top.pcap": b"", "top.json": b'{"file": "top.pcap", "class": "mail"}',
        "/r/1.csv": b'\xef\xbb\xbfoperator,class,file\r\nx,mail,a.pcap\r\ny,web,"b, c.pcap"\r\nz,Mail,d.pcap\r\nshort\r\n\r\nw,web,"a.pcap"\r\n',
        "/r/2.csv": b"name,class\na.pcap,web\n", "/r/3.csv": b"", "/r/4.csv": b'file,class\n"e.pcap,web\n', "/r/5.csv": None,
        "/r/1.json": b'{"file": "d.pcap"', "/r/2.json": b'["d.pcap"]', "/r/3.json": b'{"file": 4, "class": ["web"]}',
        "/r/4.json": b"\xff\xfe\x00", "/r/5.json": b"[" * 100_000, "/r/6.json": b'{"file": "chat.pcap", "class": "web"}',
        "/r/7.json": b'{"file": "\\ud800", "class": "web"}', "/r/8.json": b'{"file": " d.pcap", "class": "web"}',
    }
    listing = spark.createDataFrame([(p, None, len(c or b""), c) for p, c in files.items()], LISTING)
    got = {r["path"]: (r["label"], r["source"]) for r in label_captures(listing, classes).collect()}
    nothing = (None, None)
    assert got == {
        "/r/a.pcap": (2, "metadata"), "/r/b, c.pcap": (2, "metadata"), "/r/d.pcap": nothing, "/r/e.pcap": nothing,
        "/r/chat.pcap": (0, "path"), "/r/sub/a.pcap": nothing, "top.pcap": (1, "metadata"),
    }
