"""First payload bytes of connections, against plain Python, and their matrix files."""

import collections
import os

import pytest

import pyref
from test_connections import split_by_connection
from trafficprep import jobs
from trafficprep.operators.connection_bytes import connection_bytes
from trafficprep.plans.datasets import connection_bytes_dataset
from trafficprep.session import fresh_path
from trafficprep.sinks.matrix import read_mat_uint8
from trafficprep.sources.tables import archive_files, traffic_classes

KEY = ["path", "ip_src", "src_port", "ip_dst", "dst_port", "l4_proto"]


def first_bytes(flow, size):
    """The first new payload bytes of (packet, source, destination) rows in file order."""
    out, seen = [], set()
    for p, src, _ in flow:
        f, d = p["frame"], pyref.decode(p["frame"], p["link_type"])
        if d["payload_off"] is None:
            continue
        for i, byte in enumerate(f[d["payload_off"] : len(f) - d["padding"]]):
            if d["l4_proto"] == 6:
                seq = int.from_bytes(f[d["l4"] + 4 : d["l4"] + 8]) + (f[d["l4"] + 13] >> 1 & 1)
                if (src, (seq + i) % 2**32) in seen:
                    continue
                seen.add((src, (seq + i) % 2**32))
            out.append(byte)
    return bytes(out[:size])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_images_of_archived_connections(spark, scale):
    d = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    by_path = collections.defaultdict(list)
    for r in jobs.pcapng_scan(spark, d).collect():
        by_path[r["path"]].append({"pkt_idx": r["pkt_idx"], "link_type": r["link_type"], "frame": bytes(r["frame"])})
    labels = {r["path"]: r["label"] for r in jobs.label_from_metadata(spark, d).collect()}
    want = {}
    for path, packets in by_path.items():
        packets.sort(key=lambda p: p["pkt_idx"])
        for (_, proto, _), flow in split_by_connection(path, packets).items():
            if len(flow) >= 10 and proto in (6, 17) and (data := first_bytes(flow, 784)):
                want[(path, *flow[0][1], *flow[0][2], proto)] = (labels[path], data.ljust(784, b"\x00"))
    target = fresh_path(spark, "image-shards-test")
    result = connection_bytes_dataset(archive_files(spark, d), traffic_classes(spark, d), target, num_shards=5)
    rows = result.rows.collect()
    assert want and {tuple(r[k] for k in KEY): (r["label"], bytes(r["bytes"])) for r in rows} == want
    assert len(rows) == len(want)
    stored = []
    for name in os.listdir(target):
        if name.endswith(".mat"):
            with open(os.path.join(target, name), "rb") as file:
                stored += [(int(row[-1]), bytes(row[:-1])) for row in read_mat_uint8(file.read())[1]]
    assert sorted(stored) == sorted(want.values())


def test_connections_that_begin_with_repeats(spark):
    """Made-up segments: many are sent again before new ones come, and some packets are listed twice."""

    def segment(seq, data, proto=6):
        tcp = bytes([0, 80, 0, 81]) + (seq % 2**32).to_bytes(4) + bytes(4) + bytes([0x50, 16]) + bytes(6)
        body = (tcp if proto == 6 else bytes([0, 80, 0, 81]) + (8 + len(data)).to_bytes(2) + bytes(2)) + data
        return bytes([0x45, 0]) + (20 + len(body)).to_bytes(2) + bytes(5) + bytes([proto, 0, 0, 192, 0, 2, 1, 192, 0, 2, 2]) + body

    top = 2**32 - 3
    frames = [segment(top, b"abcdef")] * 9 + [segment(top + 4, b"XYgh")] * 9 + [segment(top + 8, bytes([i])) for i in range(9)]
    frames += [segment(0, b"uv", 17)] * 3 + [segment(top + 9, b"ijk")]
    rows = [("c", i, 0, 101, None, bytearray(f)) for i, f in enumerate(frames)] * 2
    packets = spark.createDataFrame(rows, "path string, pkt_idx bigint, ts_us bigint, link_type int, wire_len int, frame binary")
    want = {6: b"abcdefgh\x00ijk", 17: b"uvuvuv"}
    for size in (100, 11, 3):
        for first in (1, 16):
            got = {r["connection"]["l4_proto"]: bytes(r["bytes"]) for r in connection_bytes(packets, size, first).collect()}
            assert got == {proto: data[:size] for proto, data in want.items()}
