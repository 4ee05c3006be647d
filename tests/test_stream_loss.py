"""Lost and repeated bytes of TCP streams, against a count of single sequence numbers."""

import collections
import os

import pytest

import pyref
from test_connections import distinct_packets
from trafficprep import jobs
from trafficprep.operators.stream_loss import tcp_stream_loss

KEY = ["path", "ip_src", "src_port", "ip_dst", "dst_port", "stream"]


def signed(distance):
    distance %= 1 << 32
    return distance - (1 << 32) if distance >= 1 << 31 else distance


def expected(by_path):
    directions = collections.defaultdict(list)
    for path, packets in by_path.items():
        for p in packets:
            f, d = p["frame"], pyref.decode(p["frame"], p["link_type"])
            if d["l4_proto"] != 6 or d["l4"] is None or len(f) < d["l4"] + 20 or f[d["l4"] + 13] & 4:
                continue
            l3, l4 = d["l3"], d["l4"]
            v4 = d["ip_version"] == 4
            end = l3 + int.from_bytes(f[l3 + 2 : l3 + 4]) if v4 else l3 + 40 + int.from_bytes(f[l3 + 4 : l3 + 6])
            size = max(0, end - l4 - (f[l4 + 12] >> 4) * 4)
            key = (path, d["ip_src"], d["src_port"], d["ip_dst"], d["dst_port"])
            directions[key].append((int.from_bytes(f[l4 + 4 : l4 + 8]), f[l4 + 13] >> 1 & 1, f[l4 + 13] & 1, size))
    streams = collections.defaultdict(list)
    for key, packets in directions.items():
        stream, last_syn, before, at = 0, None, None, 0
        for seq, syn, fin, size in packets:
            if syn and seq != last_syn:
                stream, last_syn = stream + 1, seq
            at += signed(seq - before) if before is not None else 0
            before = seq
            streams[(*key, stream)].append((at, syn, fin, size))
    out = {}
    for key, packets in streams.items():
        payload, filled = set(), set()
        for at, syn, fin, size in packets:
            payload.update(range(at + syn, at + syn + size))
            filled.update(range(at, at + syn + size + fin))
        sent = sum(size for *_, size in packets)
        span = max(at + syn + size + fin for at, syn, fin, size in packets) - min(at for at, *_ in packets)
        out[key] = (sent, sent - len(payload), span - len(filled))
    return out


def by_key(rows):
    found = {tuple(r[k] for k in KEY): (r["sent"], r["repeated"], r["missing"]) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_loss_on_shared_links(spark, scale):
    d = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    want = expected(distinct_packets(d, "trunk_packets"))
    assert any(repeated for _, repeated, _ in want.values())
    assert by_key(jobs.tcp_stream_loss(spark, d).collect()) == want


def test_wraps_reused_ports_and_small_chunks(spark):
    """Made-up segments: the result doesn't depend on where chunks and blocks are cut."""

    def segment(seq, flags, size, captured=0):
        tcp = bytes([0, 80, 0, 81]) + (seq % (1 << 32)).to_bytes(4) + bytes(4) + bytes([0x50, flags]) + bytes(6)
        ip = bytes([0x45, 0]) + (40 + size).to_bytes(2) + bytes(5) + b"\x06" + bytes(2) + bytes([192, 0, 2, 1, 192, 0, 2, 2])
        return ip + tcp + bytes(captured)

    top = (1 << 32) - 50
    frames = [
        segment(top - 500, 16, 10),  # before any SYN
        segment(top, 2, 0), segment(top, 2, 0), segment(top + 1, 16, 100), segment(top + 51, 24, 80, captured=9),
        segment(top + 300, 16, 40), segment(top + 1, 16, 100), segment(top + 340, 17, 0), segment(top + 341, 4, 0),
        segment(7, 2, 5), segment(7, 2, 5), segment(13, 16, 0), segment(3000, 16, 0),
        segment(9, 2, 0), segment(10, 1, 3), segment(5, 16, 2),
    ]
    rows = [("c", 3 * i, 0, 101, None, bytearray(f)) for i, f in enumerate(frames)] * 2
    packets = spark.createDataFrame(rows, "path string, pkt_idx bigint, ts_us bigint, link_type int, wire_len int, frame binary")
    by_path = {"c": [dict(frame=f, link_type=101) for f in frames]}
    want = expected(by_path)
    assert {k[-1]: v for k, v in want.items()} == {0: (10, 0, 0), 1: (320, 150, 169), 2: (10, 5, 2987), 3: (5, 0, 2)}
    for chunk, block in [(1 << 16, 1 << 22), (6, 16), (1, 7)]:
        assert by_key(tcp_stream_loss(packets, chunk, block).collect()) == want
    assert tcp_stream_loss(packets.limit(0)).collect() == []
