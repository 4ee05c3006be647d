"""Packet-level operators against the plain-Python rules, over whole test tables."""

import collections
import os

import pyarrow.parquet as pq
import pytest

import pyref
from trafficprep.operators import decode as dec
from trafficprep.operators import filters as flt
from trafficprep.operators import reports as rep
from trafficprep.operators import tls
from trafficprep.operators import vectors as vec

SCALES = ["sf0.01", "odd"]


def _raw(tables_dir):
    rows = pq.read_table(os.path.join(tables_dir, "packets.parquet")).to_pylist()
    distinct = {}
    for r in rows:
        distinct[(r["path"], r["pkt_idx"])] = r
    return distinct


@pytest.fixture(scope="module", params=SCALES)
def table(request):
    d = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return d, _raw(d)


def _packets(spark, d):
    return spark.read.parquet(os.path.join(d, "packets.parquet"))


def test_decode_matches_python_rules(spark, table):
    d, raw = table
    got = {(r["path"], r["pkt_idx"]): r for r in dec.packet_decode(_packets(spark, d)).collect()}
    assert set(got) == set(raw)
    for key, r in raw.items():
        exp = pyref.decode(r["frame"], r["link_type"])
        g = got[key]
        for field in ("frame_len", "ip_version", "l4_proto", "src_port", "dst_port", "payload_len", "ip_src", "ip_dst"):
            assert g[field] == exp[field], (key, field)


def test_relevant_packets_and_histogram(spark, table):
    d, raw = table
    packets = _packets(spark, d)
    expected = {
        k: pyref.size(r["frame"], r["link_type"]) for k, r in raw.items() if pyref.relevant(r["frame"], r["link_type"])
    }
    got = {(r["path"], r["pkt_idx"]): r["size"] for r in flt.relevant_packets(packets).collect()}
    assert got == expected
    hist = {r["size"]: r["cnt"] for r in rep.packet_size_histogram(packets).collect()}
    assert hist == dict(collections.Counter(expected.values()))
    assert sum(hist.values()) == len(expected)


def test_filters_are_each_exact(spark, table):
    d, raw = table
    packets = _packets(spark, d)
    dns = {k for k, r in raw.items() if (lambda x: x["l4_proto"] == 17 and 53 in (x["src_port"], x["dst_port"]))(pyref.decode(r["frame"], r["link_type"]))}
    assert {(r[0], r[1]) for r in flt.drop_dns(packets).collect()} == set(raw) - dns
    ip = {k for k, r in raw.items() if pyref.decode(r["frame"], r["link_type"])["ip_version"]}
    assert {(r[0], r[1]) for r in flt.keep_ip(packets).collect()} == ip

    def empty_tcp(r):
        x = pyref.decode(r["frame"], r["link_type"])
        return x["l4_proto"] == 6 and not (x["payload_len"] or 0) > 0

    kept = {k for k, r in raw.items() if not empty_tcp(r)}
    assert {(r[0], r[1]) for r in flt.drop_empty_tcp(packets).collect()} == kept


def test_endpoints_and_tls_flags(spark, table):
    d, raw = table
    packets = _packets(spark, d)
    from trafficprep import jobs

    eps = {(r["path"], r["pkt_idx"]): (r["src"], r["dst"]) for r in jobs.packet_endpoints(spark, d).collect()}
    flags = {(r["path"], r["pkt_idx"]): (r["has_tls"], r["has_h1"], r["has_h2"]) for r in tls.packet_tls_flags(packets).collect()}
    for key, r in raw.items():
        assert eps[key] == pyref.endpoints(r["frame"], r["link_type"]), key
        assert flags[key] == pyref.tls_flags(r["frame"], r["link_type"]), key


def test_alpn_protocols(spark, table):
    d, raw = table
    got = {(r["path"], r["pkt_idx"]): (r["hello"], list(r["names"])) for r in tls.alpn_protocols(_packets(spark, d)).collect()}
    expected = {}
    for key, r in raw.items():
        h = pyref.hello(r["frame"], r["link_type"])
        if h is not None:
            expected[key] = h
    assert got == expected
    assert any(v[0] == "server" and v[1] for v in got.values())


def test_byte_vectors(spark, table):
    d, raw = table
    got = {(r["path"], r["pkt_idx"]): bytes(r["vector"]) for r in vec.packet_byte_vector(_packets(spark, d)).collect()}
    expected = {
        k: pyref.byte_vector(r["frame"], r["link_type"]) for k, r in raw.items() if pyref.relevant(r["frame"], r["link_type"])
    }
    assert got.keys() == expected.keys()
    for k in expected:
        assert len(got[k]) == 1500
        assert got[k] == expected[k], k


def test_byte_vectors_with_masks_off(spark, sf001):
    raw = _raw(sf001)
    packets = _packets(spark, sf001)
    for mask_ip, mask_port in ((False, True), (True, False), (False, False)):
        got = {(r[0], r[1]): bytes(r[2]) for r in vec.packet_byte_vector(packets, mask_ip, mask_port).collect()}
        for k, v in got.items():
            r = raw[k]
            assert v == pyref.byte_vector(r["frame"], r["link_type"], mask_ip, mask_port), (k, mask_ip, mask_port)


def test_decode_coverage_counts_every_distinct_packet(spark, odd):
    raw = _raw(odd)
    rows = rep.decode_coverage(_packets(spark, odd)).collect()
    assert sum(r["packets"] for r in rows) == len(raw)
    assert sum(r["bytes"] for r in rows) == sum(len(r["frame"]) for r in raw.values())
    assert sum(r["wire_unknown"] for r in rows) == sum(1 for r in raw.values() if r["wire_len"] is None)
    truncated = sum(1 for r in raw.values() if r["wire_len"] is not None and r["wire_len"] > len(r["frame"]))
    assert sum(r["truncated"] for r in rows) == truncated
