"""Flow records per connection and per time window, against brute-force Python."""

import collections
import os

import pyarrow.parquet as pq
import pytest

import pyref
from trafficprep import jobs
from trafficprep.operators.connections import connection_features

SCALES = ["sf0.01", "odd"]


def distinct_packets(tables_dir, table="packets"):
    """The table's packets by path, each in file order, repeated rows once."""
    by = collections.defaultdict(dict)
    for r in pq.read_table(os.path.join(tables_dir, f"{table}.parquet")).to_pylist():
        by[r["path"]][r["pkt_idx"]] = r
    return {p: [pk[k] for k in sorted(pk)] for p, pk in by.items()}


def split_by_connection(path, packets):
    """The packets of each connection of a path, keyed by an unordered pair of endpoints."""
    flows = collections.defaultdict(list)
    for p in packets:
        d = pyref.decode(p["frame"], p["link_type"])
        if d["ip_src"] is None or d["ip_dst"] is None:
            continue
        ends = (d["ip_src"], d["src_port"]), (d["ip_dst"], d["dst_port"])
        flows[path, d["l4_proto"], frozenset(ends)].append((p, *ends))
    return flows


def record(packets, sources):
    """The flow record of packets whose direction follows the source endpoints given."""
    n = min(30, len(packets))
    gaps = [(packets[i + 1]["ts_us"] - packets[i]["ts_us"]) / 1e6 for i in range(min(30, len(packets) - 1))]
    flags = [pyref.tls_flags(p["frame"], p["link_type"]) for p in packets]
    return (
        [pyref.size(p["frame"], p["link_type"]) for p in packets[:30]] + [0] * (30 - n),
        [1 if s == sources[0] else -1 for s in sources[:30]] + [0] * (30 - n),
        gaps + [0.0] * (30 - len(gaps)),
        *(int(any(f[i] for f in flags)) for i in range(3)),
        len(packets),
        sum(len(p["frame"]) for p in packets),
    )


FIELDS = ["sizes", "directions", "gaps", "tls", "https", "http2", "num_packets", "num_bytes"]


def expected_connections(by_path):
    out = {}
    for path, packets in by_path.items():
        for (_, proto, _), flow in split_by_connection(path, packets).items():
            _, src, dst = flow[0]
            out[(path, *src, *dst, proto)] = record([p for p, _, _ in flow], [s for _, s, _ in flow])
    return out


def by_key(rows, key):
    found = {tuple(r[k] for k in key): tuple(r[f] for f in FIELDS) for r in rows}
    assert len(found) == len(rows)
    return found


KEY = ["path", "ip_src", "src_port", "ip_dst", "dst_port", "l4_proto"]


@pytest.mark.parametrize("scale", SCALES)
def test_connections_of_packets(spark, scale):
    d = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    want = expected_connections(distinct_packets(d))
    assert by_key(jobs.flow_split_by_five_tuple(spark, d).collect(), KEY) == want


def test_connections_of_shared_links(spark, odd):
    want = expected_connections(distinct_packets(odd, "trunk_packets"))
    frames = spark.read.parquet(os.path.join(odd, "trunk_packets.parquet"))
    assert by_key(connection_features(frames).collect(), KEY) == want
    large = {k: v for k, v in want.items() if v[6] >= 10}
    assert by_key(connection_features(frames, min_packets=10).collect(), KEY) == large


@pytest.mark.parametrize("scale", SCALES)
def test_windows_of_ten_minutes(spark, scale):
    d = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    want = {}
    for path, packets in distinct_packets(d).items():
        windows = collections.defaultdict(list)
        for p in packets:
            windows[p["ts_us"] // 600_000_000 * 600_000_000].append(p)
        for start, inside in windows.items():
            if len(inside) >= 10:
                ends = [pyref.endpoints(p["frame"], p["link_type"]) for p in inside]
                want[path, start] = record(inside, ends)
    assert by_key(jobs.flow_features_by_window(spark, d).collect(), ["path", "window_start_us"]) == want


def test_a_lone_fragment_and_its_reply_share_a_flow(spark):
    """Packets without ports or protocol are grouped by address; one without addresses is dropped."""

    def ipv4(src, dst, fragment=0, proto=17):
        head = bytes([0x45, 0, 0, 28]) + bytes(2) + fragment.to_bytes(2, "big") + bytes([64, proto, 0, 0])
        return head + bytes(src) + bytes(dst) + bytes(8)

    a, b = (192, 0, 2, 1), (192, 0, 2, 2)
    frames = [ipv4(b, a, fragment=5), ipv4(a, b, fragment=9), ipv4(a, b, proto=1), ipv4(a, b)[:17], b"\x00"]
    rows = [("c", i, i * 10, 101, None, bytearray(f)) for i, f in enumerate(frames)]
    schema = "path string, pkt_idx bigint, ts_us bigint, link_type int, wire_len int, frame binary"
    got = connection_features(spark.createDataFrame(rows, schema)).collect()
    named = {(r["ip_src"], r["src_port"], r["ip_dst"], r["l4_proto"]): (r["num_packets"], r["directions"][:2]) for r in got}
    assert named == {("192.0.2.2", None, "192.0.2.1", None): (2, [1, -1]), ("192.0.2.1", None, "192.0.2.2", 1): (1, [1, 0])}
