"""Capture listing, scanning, quarantine and ingest, on built files and the test tables.

The capture files built here are made up for the tests.
"""

import gzip
import os
import struct
import uuid

import pyarrow.parquet as pq
import pytest

from trafficprep import jobs
from trafficprep.sources import captures as cap

LISTING = "path string, modified timestamp, length bigint, content binary"


def pcap(frames, order="<", nano=False, link=1, cut_last=False):
    magic = 0xA1B23C4D if nano else 0xA1B2C3D4
    out = struct.pack(order + "IHHiIII", magic, 2, 4, 0, 0, 65535, link)
    for i, (ts_us, frame) in enumerate(frames):
        sec, frac = divmod(ts_us, 1_000_000)
        if nano:
            frac = frac * 1000 + 7
        out += struct.pack(order + "IIII", sec, frac, len(frame), len(frame) + 3) + frame
    if cut_last:
        out = out[:-5]
    return out


FRAMES = [(1_791_158_400_000_000 + 1000 * i, bytes([i]) * (20 + i)) for i in range(5)]


@pytest.fixture(scope="module")
def built(spark):
    files = {
        "/c/a/chat_lite_le.pcap": pcap(FRAMES, "<"),
        "/c/a/chat_lite_be.pcap": pcap(FRAMES, ">"),
        "/c/b/ns dir/ftpx_ns.pcap": pcap(FRAMES, "<", nano=True),
        "/c/b/ftpx.pcap.gz": gzip.compress(pcap(FRAMES, ">", link=101)),
        "/c/b/cut.pcap": pcap(FRAMES, "<", cut_last=True),
        "/c/b/header_only.pcap": pcap([], "<"),
        "/c/x/empty.pcap": b"",
        "/c/x/unreadable.pcap": None,
        "/c/x/next.pcapng": b"\x0a\x0d\x0d\x0a" + bytes(40),
        "/c/x/broken.pcap.gz": b"\x1f\x8b" + bytes(30),
        "/c/x/short.pcap": b"\xd4\xc3\xb2",
        "/c/x/README": b"notes",
        "/c/x/_hidden.pcap": pcap(FRAMES[:1]),
        "/c/meta.v1/run.json": b"{}",
        "/c/meta/run.csv": b"a,b",
        "/c/meta/run.txt": b"t",
        "/c/meta/run.data": b"d",
        "/c/meta/run.JSON": b"{}",
    }
    rows = [(p, None, len(c) if c is not None else 99, c) for p, c in files.items()]
    return spark.createDataFrame(rows, LISTING), files


def test_listing_by_exact_extension(built):
    df, files = built
    listed = {r["path"] for r in cap.capture_listing(df).collect()}
    excluded = {"/c/meta.v1/run.json", "/c/meta/run.csv", "/c/meta/run.txt", "/c/meta/run.data"}
    assert listed == set(files) - excluded


def test_scan_all_formats(built):
    df, _ = built
    rows = cap.capture_scan(cap.capture_listing(df)).collect()
    by = {}
    for r in rows:
        by.setdefault(r["path"], []).append(r)
    for path in ("/c/a/chat_lite_le.pcap", "/c/a/chat_lite_be.pcap", "/c/b/ns dir/ftpx_ns.pcap", "/c/b/ftpx.pcap.gz"):
        got = sorted(by[path], key=lambda r: r["pkt_idx"])
        assert [r["pkt_idx"] for r in got] == list(range(5))
        assert [(r["ts_us"], bytes(r["frame"])) for r in got] == FRAMES
        assert all(r["wire_len"] == len(r["frame"]) + 3 for r in got)
    assert {r["link_type"] for r in by["/c/b/ftpx.pcap.gz"]} == {101}
    assert len(by["/c/b/cut.pcap"]) == 4
    assert "/c/b/header_only.pcap" not in by
    assert len(by["/c/x/_hidden.pcap"]) == 1


def test_quarantine_reasons(built):
    df, _ = built
    got = {r["path"]: r["reason"] for r in cap.capture_quarantine(cap.capture_listing(df)).collect()}
    assert got == {
        "/c/x/empty.pcap": "empty",
        "/c/x/unreadable.pcap": "unreadable",
        "/c/x/next.pcapng": "not_capture",
        "/c/x/broken.pcap.gz": "not_capture",
        "/c/x/short.pcap": "not_capture",
        "/c/x/README": "not_capture",
        "/c/meta/run.JSON": "not_capture",
    }


def test_explode_numbers_records_from_zero(spark, sf001):
    rows = jobs.packet_explode(spark, sf001).collect()
    scan = jobs.capture_scan(spark, sf001).collect()
    assert len(rows) == len(scan)
    by = {}
    for r in rows:
        by.setdefault(r["path"], []).append(r["pkt_idx"])
    assert all(sorted(v) == list(range(len(v))) for v in by.values())
    files = pq.read_table(os.path.join(sf001, "capture_files.parquet")).to_pylist()
    quarantined = {r["path"] for r in jobs.capture_quarantine(spark, sf001).collect()}
    for f in files:
        if f["content"] is None:
            assert f["path"] in quarantined or f["path"].rsplit(".", 1)[-1] in cap.EXCLUDED_EXTENSIONS


def test_round_trip_of_packets_through_capture_files(spark, sf001):
    """Packets of the table, written as capture files and scanned back, come back unchanged."""
    raw = pq.read_table(os.path.join(sf001, "packets.parquet")).to_pylist()
    by = {}
    for r in raw:
        by.setdefault(r["path"], {})[r["pkt_idx"]] = r
    rows = []
    for path, pk in by.items():
        ordered = [pk[k] for k in sorted(pk)]
        links = {r["link_type"] for r in ordered}
        assert len(links) == 1
        content = pcap([(r["ts_us"], r["frame"]) for r in ordered], "<", link=links.pop())
        rows.append((path, None, len(content), content))
    listing = spark.createDataFrame(rows, LISTING)
    back = cap.capture_scan(listing).collect()
    assert len(back) == sum(len(v) for v in by.values())
    for r in back:
        original = [by[r["path"]][k] for k in sorted(by[r["path"]])][r["pkt_idx"]]
        assert (r["ts_us"], bytes(r["frame"]), r["link_type"]) == (original["ts_us"], original["frame"], original["link_type"])
    # The same files on disk, read by the pcap data source, give the same rows.
    import tempfile

    from trafficprep.sources.pcap_source import register

    root = tempfile.mkdtemp(prefix="round-trip-")
    for path, _m, _n, content in rows:
        target = os.path.join(root, path.lstrip("/"))
        os.makedirs(os.path.dirname(target), exist_ok=True)
        open(target, "wb").write(content)
    register(spark)
    from_dir = spark.read.format("pcap").load(root).collect()
    cut = len(root)
    assert sorted((r["path"][cut:], r["pkt_idx"], bytes(r["frame"])) for r in from_dir) == sorted(
        (r["path"], r["pkt_idx"], bytes(r["frame"])) for r in back
    )


def test_inventory_matches_scan(spark, built):
    df, files = built
    inv = {r["path"]: r for r in cap.capture_inventory(df).collect()}
    scan = cap.capture_scan(cap.capture_listing(df)).collect()
    counts = {}
    for r in scan:
        counts[r["path"]] = counts.get(r["path"], 0) + 1
    assert set(inv) == {r["path"] for r in cap.capture_listing(df).collect()}
    for path, r in inv.items():
        assert r["records"] == counts.get(path, 0)
        assert r["readable"] == (r["reason"] is None)
    assert inv["/c/b/header_only.pcap"]["readable"] and inv["/c/b/header_only.pcap"]["records"] == 0
    assert inv["/c/x/empty.pcap"]["reason"] == "empty"


def test_pcap_data_source_reads_a_directory(spark, built):
    import tempfile

    from trafficprep.sources.pcap_source import register

    df, files = built
    root = tempfile.mkdtemp(prefix="captures-")
    for path, content in files.items():
        if content is None:
            continue
        target = os.path.join(root, path.lstrip("/"))
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as fh:
            fh.write(content)
    register(spark)
    got = spark.read.format("pcap").option("partitionBytes", "200").load(root).collect()
    want = cap.capture_scan(cap.capture_listing(df)).collect()
    strip = len(root)
    norm = lambda rows, cut: sorted((r["path"][cut:], r["pkt_idx"], r["ts_us"], r["link_type"], r["wire_len"], bytes(r["frame"])) for r in rows)
    assert norm(got, strip) == norm(want, 0)
    status = {r["path"][strip:]: (r["reason"], r["records"]) for r in spark.read.format("pcap").option("output", "files").load(root).collect()}
    quarantine = {r["path"]: r["reason"] for r in cap.capture_quarantine(cap.capture_listing(df)).collect()}
    assert {p: v[0] for p, v in status.items() if v[0]} == {p: q for p, q in quarantine.items() if q != "unreadable"}
    assert status["/c/b/cut.pcap"] == (None, 4)


def test_binary_file_listing_matches_the_data_source(spark, built):
    """A directory listed with ``binaryFile`` scans to the same packets as the data source.

    ``binaryFile`` leaves out empty files and names starting with '_' or '.', so those
    are compared without them.
    """
    import tempfile

    from trafficprep.sources.pcap_source import register

    _df, files = built
    root = tempfile.mkdtemp(prefix="listing-")
    for path, content in files.items():
        if content is not None:
            target = os.path.join(root, path.lstrip("/"))
            os.makedirs(os.path.dirname(target), exist_ok=True)
            open(target, "wb").write(content)
    listing = cap.list_capture_dir(spark, root)
    from_listing = cap.capture_scan(cap.capture_listing(listing)).collect()
    register(spark)
    from_source = spark.read.format("pcap").load(root).collect()

    def norm(rows):
        out = set()
        for r in rows:
            path = r["path"].split(root, 1)[1]
            if not os.path.basename(path).startswith(("_", ".")):
                out.add((path, r["pkt_idx"], bytes(r["frame"])))
        return out

    assert norm(from_listing) == norm(from_source)
    assert norm(from_listing)
