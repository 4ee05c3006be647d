"""Property tests: arbitrary and cut frames, and independence from partitioning.

Frames here are random or cut copies of hand-built frames, made up for the tests.
"""

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import pyref
from test_golden import BARE_ACK, CLIENT_HELLO, GOLDEN, SCHEMA, SERVER_HELLO, h, tcp443_frame
from trafficprep import jobs
from trafficprep.operators import decode as dec
from trafficprep.operators import tls
from trafficprep.operators import vectors as vec

SEEDS = [h(f) for f, _v, _s in GOLDEN.values()] + [
    h(BARE_ACK),
    tcp443_frame(h(SERVER_HELLO), True),
    tcp443_frame(h(CLIENT_HELLO), False),
]

frames = st.one_of(
    st.binary(min_size=0, max_size=120),
    st.tuples(st.sampled_from(SEEDS), st.integers(0, 200)).map(lambda t: t[0][: t[1]]),
    st.tuples(st.sampled_from(SEEDS), st.binary(min_size=1, max_size=8), st.integers(0, 120)).map(
        lambda t: t[0][: t[2]] + t[1] + t[0][t[2] + len(t[1]) :]
    ),
)
links = st.sampled_from([1, 101, 113, 105])


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(frames, links), min_size=1, max_size=40))
def test_arbitrary_frames_decode_like_the_rules(spark, batch):
    rows = [(f"/p/ftpx_{i}.pcap", i, i, link, None, frame) for i, (frame, link) in enumerate(batch)]
    df = spark.createDataFrame(rows, SCHEMA)
    decoded = {r["pkt_idx"]: r for r in dec.packet_decode(df).collect()}
    vectors = {r["pkt_idx"]: bytes(r["vector"]) for r in vec.packet_byte_vector(df).collect()}
    hellos = {r["pkt_idx"]: (r["hello"], list(r["names"])) for r in tls.alpn_protocols(df).collect()}
    for i, (frame, link) in enumerate(batch):
        exp = pyref.decode(frame, link)
        for field in ("ip_version", "l4_proto", "src_port", "dst_port", "payload_len", "ip_src", "ip_dst"):
            assert decoded[i][field] == exp[field], (field, frame.hex(), link)
        if pyref.relevant(frame, link):
            assert len(vectors[i]) == 1500
            assert vectors[i] == pyref.byte_vector(frame, link)
        else:
            assert i not in vectors
        assert hellos.get(i) == pyref.hello(frame, link)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    base = sorted(map(tuple, jobs.flow_features(spark, sf001).select("path", "num_packets", "num_bytes", "sizes", "gaps").collect()))
    packets_path = os.path.join(sf001, "packets.parquet")
    reshuffled = spark.read.parquet(packets_path).repartition(7, "pkt_idx").sortWithinPartitions("ts_us")
    classes = spark.read.parquet(os.path.join(sf001, "traffic_classes.parquet"))
    from trafficprep.operators.flows import flow_features

    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        other = sorted(map(tuple, flow_features(reshuffled, classes).select("path", "num_packets", "num_bytes", "sizes", "gaps").collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert other == base


field_texts = st.one_of(
    st.sampled_from(["", "0", "-0.0", "+5", "-7", "1.5", ".5", "5.", "1e3", "1E-2", "NaN", "nan", "-inf",
                     "Infinity", "+INF", " 3", "3 ", "0x1F", "1,0", "--1", "99999999999", "abc"]),
    st.integers(-10**6, 10**6).map(str),
    st.floats(allow_nan=False, allow_infinity=False, width=32).map(repr),
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.lists(field_texts, min_size=90, max_size=96), st.booleans()), min_size=1, max_size=12))
def test_flow_csv_lines_parse_like_the_rules(spark, lines):
    """Generated flow CSV lines (made up for the test) against the plain-Python rules."""
    from test_csv_and_sinks import DEC, SPECIAL, to_double, to_int
    from trafficprep.sources.flowcsv import FLOW_CSV_COLUMNS, invalid_flow_lines, parse_flow_lines

    header = ",".join(FLOW_CSV_COLUMNS)
    rows = [("/f/part-0.csv", 1, header + "\r")]
    for i, (fields, cr) in enumerate(lines):
        text = ",".join(f.replace(",", "") for f in fields)
        rows.append(("/f/part-0.csv", i + 2, text + ("\r" if cr else "")))
    df = spark.createDataFrame(rows, "file string, line_no bigint, line string")
    parsed = {r["line_no"]: r for r in parse_flow_lines(df).collect()}
    invalid = {r["line_no"]: (r["column"], r["reason"]) for r in invalid_flow_lines(df).collect()}
    for no, (_file, _n, line) in enumerate(rows[1:], start=2):
        text = line[:-1] if line.endswith("\r") else line
        if not text.strip():
            assert no not in parsed
            continue
        values = dict(zip(FLOW_CSV_COLUMNS, text.split(",")))
        g = parsed[no]
        assert list(g["sizes"]) == [to_int(values.get(f"p_{i:05d}")) for i in range(1, 31)]
        for a, b in zip(g["gaps"], [to_double(values.get(f"t_{i:05d}")) for i in range(1, 31)]):
            assert (a is None and b is None) or (a != a and b != b) or a == b
        assert g["num_bytes"] == (int(values["num_bytes"]) if values.get("num_bytes") and __import__("re").match(r"^[+-]?[0-9]+$", values["num_bytes"]) and abs(int(values["num_bytes"])) < 2**63 else None)
        want = None
        for c in FLOW_CSV_COLUMNS:
            v = values.get(c)
            why = "null" if not v else "not_finite" if SPECIAL.match(v) else None if DEC.match(v) else "not_numeric"
            if why:
                want = (c, why)
                break
        assert invalid.get(no) == want
