"""Anonymised copies of packets, and bytes that give the class away."""

import collections
import os

import pyarrow.parquet as pq
import pytest

import pyref
from test_connections import distinct_packets
from trafficprep import jobs
from trafficprep.operators.anonymise import anonymised_packets, pseudonym_maker
from trafficprep.operators.connections import connection_features

SECRET = b"made up for this test"


def shared_bits(a: bytes, b: bytes) -> int:
    return 8 * len(a) - (int.from_bytes(a) ^ int.from_bytes(b)).bit_length()


def test_pseudonyms_keep_common_beginnings():
    of = pseudonym_maker(SECRET)
    addresses = [bytes(a) for a in [(10, 0, 0, 1), (10, 0, 0, 2), (10, 0, 1, 1), (10, 128, 0, 1), (192, 0, 2, 1), (0, 0, 0, 0), (255,) * 4]]
    new = [of(4, a) for a in addresses]
    for a, x in zip(addresses, new):
        for b, y in zip(addresses, new):
            assert shared_bits(a, b) == shared_bits(x, y)
    assert of(4, addresses[0][:2]) == new[0][:2] and new != addresses
    assert new == [pseudonym_maker(SECRET)(4, a) for a in addresses] != [pseudonym_maker(b"other")(4, a) for a in addresses]
    assert len({of(4, bytes([1, x])) for x in range(256)}) == 256


def checksum(header: bytes) -> int:
    total = sum(int.from_bytes(header[i : i + 2]) for i in range(0, len(header), 2))
    while total > 0xFFFF:
        total = (total & 0xFFFF) + (total >> 16)
    return ~total & 0xFFFF


def expected_frame(frame: bytes, link_type: int, of) -> bytes:
    """The shared copy of a frame, written byte by byte."""
    d, new = pyref.decode(frame, link_type), bytearray(len(frame))

    def keep(start, end):
        new[start:end] = frame[start:end]

    def rename(kind, start, end):
        part = of(kind, frame[start:end])
        new[start : start + len(part)] = part

    if link_type == 1:
        tags = 12
        while frame[tags : tags + 2] == b"\x81\x00" and len(frame) >= tags + 4:
            tags += 4
        keep(12, tags + 2)
        rename(0, 0, 6), rename(0, 6, 12)
    elif link_type == 113:
        keep(0, 16)
        rename(0, 6, 6 + min(8, int.from_bytes(frame[4:6])))
    if d["ip_version"] is None:
        return bytes(new)
    l3, l4 = d["l3"], d["l4"]
    if d["ip_version"] == 4:
        keep(l3, l3 + 10)
        rename(4, l3 + 12, l3 + 16), rename(4, l3 + 16, l3 + 20)
        if d["ihl"] and len(frame) >= l3 + d["ihl"]:
            new[l3 + 10 : l3 + 12] = checksum(new[l3 : l3 + d["ihl"]]).to_bytes(2)
    else:
        keep(l3, l3 + 8)
        rename(6, l3 + 8, l3 + 24), rename(6, l3 + 24, l3 + 40)
        keep(l3 + 40, len(frame) if l4 is None else l4)
    if d["l4_proto"] == 6 and l4 is not None:
        header = (frame[l4 + 12] >> 4) * 4 if len(frame) > l4 + 12 else 20
        keep(l4, l4 + 16), keep(l4 + 18, l4 + header)
    elif d["l4_proto"] == 17 and l4 is not None:
        keep(l4, l4 + 6)
    return bytes(new[: len(frame)])


@pytest.mark.parametrize("scale, table", [("sf0.01", "trunk_packets"), ("odd", "trunk_packets"), ("odd", "packets")])
def test_anonymised_packets(spark, scale, table):
    d = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    of = pseudonym_maker(SECRET)
    want = {}
    for path, packets in distinct_packets(d, table).items():
        for p in packets:
            want[path, p["pkt_idx"]] = (p["ts_us"], p["link_type"], p["wire_len"], expected_frame(p["frame"], p["link_type"], of))
    rows = anonymised_packets(spark.read.parquet(os.path.join(d, f"{table}.parquet")), SECRET).collect()
    got = {(r["path"], r["pkt_idx"]): (r["ts_us"], r["link_type"], r["wire_len"], bytes(r["frame"])) for r in rows}
    assert len(got) == len(rows) and got == want


def test_connections_of_the_copy_look_the_same(spark, odd):
    def records(packets):
        fields = ["path", "sizes", "directions", "gaps", "tls", "num_packets", "num_bytes"]
        return collections.Counter(str([r[f] for f in fields]) for r in connection_features(packets).collect())

    assert records(jobs.anonymised_packets(spark, odd)) == records(spark.read.parquet(os.path.join(odd, "trunk_packets.parquet")))


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_byte_leaks(spark, scale):
    d = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    names = pq.read_table(os.path.join(d, "traffic_classes.parquet")).to_pylist()
    counts = [collections.defaultdict(collections.Counter) for _ in range(1500)]
    for path, packets in distinct_packets(d).items():
        label = max((c["label_id"] for c in names if c["name"] in path), default=None)
        for p in packets:
            if pyref.relevant(p["frame"], p["link_type"]):
                for cell, value in zip(counts, pyref.byte_vector(p["frame"], p["link_type"])):
                    cell[value][label] += 1
    want = {i: (len(c), sum(max(n.values()) for n in c.values())) for i, c in enumerate(counts)}
    assert {r["cell"]: (r["num_values"], r["hits"]) for r in jobs.packet_byte_leaks(spark, d).collect()} == want
