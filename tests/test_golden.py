"""Hand-built frames with known vectors, sizes and TLS flags, and label edge cases.

All frames and paths here are made up for the tests.
"""

import pytest

from trafficprep.operators import decode as dec
from trafficprep.operators import filters as flt
from trafficprep.operators import labels as lab
from trafficprep.operators import tls
from trafficprep.operators import vectors as vec
from trafficprep.operators.flows import flow_features

SCHEMA = "path string, pkt_idx bigint, ts_us bigint, link_type int, wire_len int, frame binary"


def h(s: str) -> bytes:
    return bytes.fromhex(s.replace(" ", ""))


GOLDEN = {
    "tcp4": (
        "0200000000020200000000010800 4500002b000140004006abcdc0000201c6336402 9c40001600000001000000015010ffffbeef0000 c0ffee",
        "4500002b000140004006abcd0000000000000000 0000000000000001000000015010ffffbeef0000 c0ffee",
        43,
    ),
    "udp4": (
        "0200000000020200000000010800 4500001f000140004011abcdc0000201c6336402 9c400d96000bbeef c0ffee",
        "4500001f000140004011abcd0000000000000000 00000000000bbeef 000000000000000000000000 c0ffee",
        31,
    ),
    "udp6": (
        "02000000000202000000000186dd 60000000000b1140 20010db800000000000000000000000a 20010db800000000000000000000000b 9c400d96000bbeef c0ffee",
        "60000000000b1140 00000000000000000000000000000001 00000000000000000000000000000001 00000000000bbeef 000000000000000000000000 c0ffee",
        51,
    ),
    "padded_ack": (
        "0200000000010200000000020800 45000028000140004006abcdc6336402c0000201 00169c4000000001000000015010ffffbeef0000 000000000000",
        "45000028000140004006abcd0000000000000000 0000000000000001000000015010ffffbeef0000",
        46,
    ),
}
BARE_ACK = "0200000000020200000000010800 45000028000140004006abcdc0000201c6336402 9c40001600000001000000015010ffffbeef0000"

SERVER_HELLO = (
    "160303003a 02000036 0303 " + "00" * 32 + " 00 c02f 00 000e ff01000100 001000050003026832"
)
CLIENT_HELLO = (
    "1603030046 01000042 0303 " + "00" * 32 + " 00 0002c02f 0100 0017 ff01000100 0010000e000c02683208687474702f312e31"
)


def tcp443_frame(payload: bytes, server_side: bool) -> bytes:
    """Ethernet + IPv4 + 20-byte TCP header on port 443 around ``payload``."""
    ip_len = 20 + 20 + len(payload)
    ip = h("4500") + ip_len.to_bytes(2, "big") + h("000140004006abcd c0000201 c6336402")
    ports = h("01bb9c40") if server_side else h("9c4001bb")
    tcp = ports + h("00000001000000015018ffffbeef0000")
    return h("020000000002 020000000001 0800") + ip + tcp + payload


@pytest.fixture(scope="module")
def golden(spark):
    rows = [(f"/g/{name}.pcap", 0, 0, 1, None, h(frame)) for name, (frame, _v, _s) in GOLDEN.items()]
    rows.append(("/g/bare_ack.pcap", 0, 0, 1, None, h(BARE_ACK)))
    rows.append(("/g/hello.pcap", 0, 0, 1, None, tcp443_frame(h(SERVER_HELLO), True)))
    rows.append(("/g/hello.pcap", 1, 5, 1, None, tcp443_frame(h(CLIENT_HELLO), False)))
    return spark.createDataFrame(rows, SCHEMA)


def test_golden_vectors_and_sizes(golden):
    vectors = {r["path"]: bytes(r["vector"]) for r in vec.packet_byte_vector(golden).collect()}
    sizes = {r["path"]: r["size"] for r in flt.relevant_packets(golden).collect()}
    for name, (_frame, vector, size) in GOLDEN.items():
        want = h(vector)
        assert vectors[f"/g/{name}.pcap"] == want + bytes(1500 - len(want)), name
        assert sizes[f"/g/{name}.pcap"] == size, name
    assert "/g/bare_ack.pcap" not in vectors


def test_golden_hellos(golden):
    hellos = {r["pkt_idx"]: (r["hello"], list(r["names"])) for r in tls.alpn_protocols(golden).collect()}
    assert hellos == {0: ("server", ["h2"]), 1: ("client", ["h2", "http/1.1"])}
    flags = {r["pkt_idx"]: (r["has_tls"], r["has_h1"], r["has_h2"]) for r in tls.packet_tls_flags(golden).where("path = '/g/hello.pcap'").collect()}
    assert flags == {0: (True, False, True), 1: (True, False, False)}


def test_hello_cut_short_keeps_whole_names(spark):
    full = tcp443_frame(h(CLIENT_HELLO), False)
    cut = full[:-3]
    df = spark.createDataFrame([("/g/cut.pcap", 0, 0, 1, None, cut)], SCHEMA)
    (row,) = tls.alpn_protocols(df).collect()
    assert list(row["names"]) == ["h2"]


def _classes(spark):
    names = ["ChatLite", "chat_lite", "ftpx", "ftpxDown", "vpn_tubecast", "tubecast", "tubecastHD"]
    return spark.createDataFrame(list(enumerate(names)), "label_id int, name string")


def test_labels_last_and_longest(spark):
    classes = _classes(spark)
    cases = {
        "/d/ChatLite_1.pcap": (0, 0),
        "/d/chat_lite1.pcap": (1, 1),
        "/d/ftpxDown3.pcap": (3, 3),
        "/d/vpn_tubecast_9.pcap": (5, 4),
        "/d/tubecastHD_2.pcap": (6, 6),
        "/d/tubecast/ftpx_7.pcap": (5, 5),
        "/d/Chatlite.pcap": (None, None),
        "/d/x, y z/none.pcap": (None, None),
    }
    paths = spark.createDataFrame([(p,) for p in cases], "path string")
    last = {r["path"]: r["label"] for r in lab.with_label(paths, classes).collect()}
    longest = {r["path"]: r["label"] for r in lab.with_label(paths, classes, longest=True).collect()}
    assert last == {p: v[0] for p, v in cases.items()}
    assert longest == {p: v[1] for p, v in cases.items()}


def test_every_stacked_vlan_tag_is_skipped(spark):
    plain = h(GOLDEN["tcp4"][0])
    frames = [plain[:12] + bytes.fromhex("81000001") * n + plain[12:] for n in (0, 1, 15, 16, 300, 5000)]
    rows = [("/d/tagged.pcap", i, i, 1, None, f) for i, f in enumerate(frames)]
    packets = spark.createDataFrame(rows, SCHEMA)
    ports = {(r["ip_version"], r["src_port"], r["dst_port"]) for r in dec.packet_decode(packets).collect()}
    assert len(ports) == 1 and None not in next(iter(ports))


def test_unknown_label_fails_only_for_kept_flows(spark):
    classes = _classes(spark)
    frame = h(GOLDEN["tcp4"][0])
    rows = [("/d/ftpx_a.pcap", i, i, 1, None, frame) for i in range(10)]
    rows += [("/d/unknown.pcap", i, i, 1, None, frame) for i in range(9)]
    df = spark.createDataFrame(rows, SCHEMA)
    out = flow_features(df, classes).collect()
    assert [r["path"] for r in out] == ["/d/ftpx_a.pcap"]
    bad = spark.createDataFrame(rows + [("/d/unknown.pcap", 9, 9, 1, None, frame)], SCHEMA)
    with pytest.raises(Exception, match="Unknown label"):
        flow_features(bad, classes).collect()


def test_vector_job_fails_on_unlabelled_relevant_packet(spark):
    classes = _classes(spark)
    df = spark.createDataFrame([("/d/nothing.pcap", 0, 0, 1, None, h(GOLDEN["udp4"][0]))], SCHEMA)
    with pytest.raises(Exception, match="Unknown label"):
        vec.packet_vectors(df, classes).collect()


def test_flow_sequences_at_boundaries(spark):
    """Flows of 9, 10, 30 and 31 packets, with repeats, decreasing and equal times."""
    classes = _classes(spark)
    out_frame = h(GOLDEN["tcp4"][0])
    in_frame = h(GOLDEN["padded_ack"][0])
    rows = []
    for n in (9, 10, 30, 31, 45):
        path = f"/d/ftpx_{n}.pcap"
        for i in range(n):
            ts = 1_000_000 * i - (500 if i % 7 == 3 else 0)
            rows.append((path, 100 + 2 * i, ts, 1, None, out_frame if i % 3 else in_frame))
        rows.append((path, 100, 0, 1, None, in_frame))
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["path"]: r for r in flow_features(df, classes).collect()}
    assert set(got) == {f"/d/ftpx_{n}.pcap" for n in (10, 30, 31, 45)}
    for n in (10, 30, 31, 45):
        r = got[f"/d/ftpx_{n}.pcap"]
        k = min(n, 30)
        assert r["num_packets"] == n
        assert list(r["sizes"]) == [46 if i % 3 == 0 else 43 for i in range(k)] + [0] * (30 - k)
        assert list(r["directions"]) == [1 if i % 3 == 0 else -1 for i in range(k)] + [0] * (30 - k)
        ts = [1_000_000 * i - (500 if i % 7 == 3 else 0) for i in range(n)]
        gaps = [(ts[i + 1] - ts[i]) / 1e6 for i in range(min(n - 1, 30))]
        assert list(r["gaps"]) == gaps + [0.0] * (30 - len(gaps))


def test_options_for_unknown_labels_addresses_and_padding(spark):
    classes = _classes(spark)
    frame = h(GOLDEN["tcp4"][0])
    rows = [("/d/unknown.pcap", i, i, 1, None, frame) for i in range(10)]
    df = spark.createDataFrame(rows, SCHEMA)
    (row,) = flow_features(df, classes, on_unknown="null").collect()
    assert row["label"] is None and row["num_packets"] == 10
    padded = spark.createDataFrame([("/d/ftpx.pcap", 0, 0, 1, None, h(GOLDEN["padded_ack"][0]))], SCHEMA)
    assert flt.drop_empty_tcp(padded).count() == 1
    assert flt.drop_empty_tcp(padded, count_padding=False).count() == 0
    from trafficprep.operators.decode import decode, with_endpoints

    (ep,) = with_endpoints(decode(padded), address="ip").select("src", "dst").collect()
    assert (ep["src"], ep["dst"]) == ("198.51.100.2:22", "192.0.2.1:40000")


def test_frames_cut_inside_the_ip_header_still_give_vectors(spark):
    frame = h(GOLDEN["tcp4"][0])
    rows = [("/d/ftpx.pcap", n, 0, 1, None, frame[:n]) for n in (14, 15, 20, 33)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["pkt_idx"]: bytes(r["vector"]) for r in vec.packet_byte_vector(df).collect()}
    assert set(got) == {14, 15, 20}  # at 33 bytes it is TCP with a cut header, so dropped
    assert got[14] == bytes(1500)
    assert got[15] == frame[14:15] + bytes(1499)
    assert all(len(v) == 1500 for v in got.values())
