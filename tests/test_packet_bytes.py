"""The steps from a frame to its byte vector, against plain Python over whole tables."""

import os

import pytest

import pyref
from test_connections import distinct_packets
from trafficprep import jobs
from trafficprep.operators import vectors
from trafficprep.operators.vectors import byte_column_names

IPV6_UDP_CUT = b"\x60" + bytes(5) + b"\x00\x40" + bytes(range(32)) + b"\x11"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def table(request):
    d = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return d, [p for packets in distinct_packets(d).values() for p in packets]


def ip_packets(packets):
    for p in packets:
        frame, link = p["frame"], p["link_type"]
        if pyref.decode(frame, link)["ip_version"] is not None:
            yield (p["path"], p["pkt_idx"]), frame, link


def found(df, *columns):
    rows = df.collect()
    out = {(r["path"], r["pkt_idx"]): tuple(bytes(r[c]) for c in columns) for r in rows}
    assert len(out) == len(rows)
    return out


def test_header_and_body(spark, table):
    d, packets = table
    want = {key: pyref.header_and_body(*frame) for key, *frame in ip_packets(packets)}
    assert found(jobs.strip_link_layer(spark, d), "header", "body") == want


def test_masked_addresses(spark, table):
    d, packets = table
    want = {key: (pyref.masked_header(*frame),) for key, *frame in ip_packets(packets)}
    assert found(jobs.mask_ip(spark, d), "header") == want


def test_masked_ports(spark, table):
    d, packets = table
    want = {key: (pyref.masked_body(*frame),) for key, *frame in ip_packets(packets) if pyref.decode(*frame)["l4_proto"] in (6, 17)}
    assert found(jobs.mask_ports(spark, d), "body") == want


def test_aligned_udp(spark, table):
    d, packets = table
    want = {key: (pyref.udp_aligned(*frame, pyref.header_and_body(*frame)[1]),) for key, *frame in ip_packets(packets)}
    assert found(jobs.pad_udp_header(spark, d), "body") == want


def test_wide_rows_and_their_check(spark, odd):
    relevant = [p for packets in distinct_packets(odd).values() for p in packets if pyref.relevant(p["frame"], p["link_type"])]
    want = sorted(pyref.byte_vector(p["frame"], p["link_type"]) for p in relevant)
    rows = jobs.packet_wide_row(spark, odd).select(byte_column_names()).collect()
    assert sorted(bytes(r) for r in rows) == want
    assert tuple(jobs.validate_vectors(spark, odd).first()) == (len(want), 0)


def test_frame_that_ends_in_the_hop_by_hop_header(spark):
    """The transport protocol is known, but not where its header would begin."""
    rows = [("p", 0, 0, 101, None, bytearray(IPV6_UDP_CUT))]
    packets = spark.createDataFrame(rows, "path string, pkt_idx long, ts_us long, link_type int, wire_len int, frame binary")
    assert found(vectors.mask_ports(packets), "body") == {("p", 0): (b"\x11",)}
    assert found(vectors.pad_udp_header(packets), "body") == {("p", 0): (b"",)}
