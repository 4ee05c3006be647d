"""Saved flow CSV parsing and the CSV and matrix writers, with round trips."""

import collections
import math
import os
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from trafficprep import jobs
from trafficprep.operators import sharding
from trafficprep.operators.vectors import packet_vectors
from trafficprep.session import fresh_path
from trafficprep.sinks import csv as csvsink
from trafficprep.sinks.matrix import read_mat_uint8, write_matrix_shards
from trafficprep.sources import flowcsv, tables
from trafficprep.sources.flowcsv import FLOW_CSV_COLUMNS

INT = re.compile(r"^[+-]?[0-9]+$")
DEC = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
SPECIAL = re.compile(r"^[+-]?(nan|inf|infinity)$", re.I)


def parsed_lines(tables_dir):
    rows = pq.read_table(os.path.join(tables_dir, "flow_csv_lines.parquet")).to_pylist()
    headers = {r["file"]: r["line"].rstrip("\r").split(",") for r in rows if r["line_no"] == 1}
    out = []
    for r in rows:
        text = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
        if r["line_no"] == 1 or not text.strip():
            continue
        fields = text.split(",")
        header = headers.get(r["file"], [])
        values = {name: (fields[i] if i < len(fields) else None) for i, name in enumerate(header)}
        out.append((r["file"], r["line_no"], values))
    return out


def to_int(v):
    if v is None or not INT.match(v):
        return None
    x = int(v)
    return x if -(2**31) <= x < 2**31 else None


def to_double(v):
    if v is None:
        return None
    if DEC.match(v):
        return float(v)
    if SPECIAL.match(v):
        low = v.lower().lstrip("+")
        return float("nan") if "nan" in low else (-math.inf if low.startswith("-") else math.inf)
    return None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_csv_scan_tls_stats_and_validation(spark, scale):
    d = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    lines = parsed_lines(d)
    got = {(r["file"], r["line_no"]): r for r in jobs.csv_scan(spark, d).collect()}
    assert len(got) == len(lines)
    for file, no, v in lines:
        g = got[(file, no)]
        assert list(g["sizes"]) == [to_int(v.get(f"p_{i:05d}")) for i in range(1, 31)]
        assert list(g["directions"]) == [to_int(v.get(f"d_{i:05d}")) for i in range(1, 31)]
        for a, b in zip(g["gaps"], [to_double(v.get(f"t_{i:05d}")) for i in range(1, 31)]):
            assert (a is None and b is None) or (math.isnan(a) and math.isnan(b)) or a == b
        for c in ("tls", "https", "http2", "label", "num_packets", "num_bytes"):
            assert g[c] == to_int(v.get(c)) or (c.startswith("num") and g[c] == (int(v[c]) if v.get(c) and INT.match(v[c]) else None))
    flags = collections.Counter((to_int(v.get("tls")), to_int(v.get("https")), to_int(v.get("http2"))) for _f, _n, v in lines)
    stats = {(r["tls"], r["https"], r["http2"]): r["num_flows"] for r in jobs.tls_stats_report(spark, d).collect()}
    assert stats == dict(flags)

    def reason(v):
        if v is None or v == "":
            return "null"
        if SPECIAL.match(v):
            return "not_finite"
        if not DEC.match(v):
            return "not_numeric"
        return None

    expected = {}
    for file, no, v in lines:
        for c in FLOW_CSV_COLUMNS:
            why = reason(v.get(c))
            if why:
                expected[(file, no)] = (c, why)
                break
    bad = {(r["file"], r["line_no"]): (r["column"], r["reason"]) for r in jobs.validate_flows(spark, d).collect()}
    assert bad == expected


def test_flow_csv_round_trip_and_existing_target(spark, sf001):
    flows = jobs.flow_features(spark, sf001)
    odd_path = flows.orderBy("path").limit(1).selectExpr("' /odd, path\\n \"q\"\\r\\n.pcap ' as path", "sizes", "directions", "gaps", "tls", "https", "http2", "label", "num_packets", "num_bytes")
    data = flows.unionByName(odd_path)
    target = fresh_path(spark, "flows-csv-test")
    csvsink.write_flow_csv(data, target)
    back = csvsink.read_flow_csv(spark, target, with_path=True)

    def key(r):
        return (r["path"], tuple(r["sizes"]), tuple(r["directions"]), tuple(r["gaps"]), r["tls"], r["https"], r["http2"], r["label"], r["num_packets"], r["num_bytes"])

    assert sorted(map(key, back.collect())) == sorted(map(key, data.collect()))
    with pytest.raises(Exception):
        csvsink.write_flow_csv(data, target)
    header = next(open(os.path.join(target, f)).readline() for f in os.listdir(target) if f.endswith(".csv"))
    assert header.strip().split(",") == ["path"] + FLOW_CSV_COLUMNS


def test_single_csv_file_keeps_order(spark, sf001):
    rows = jobs.csv_single_file(spark, sf001).collect()
    sizes = [r["size"] for r in rows]
    assert [r["line_no"] for r in rows] == list(range(1, len(rows) + 1))
    assert sizes == sorted(sizes)
    hist = {r["size"]: r["cnt"] for r in jobs.packet_size_histogram(spark, sf001).collect()}
    assert {r["size"]: r["cnt"] for r in rows} == hist


def test_matrix_shards_round_trip(spark, sf001):
    vectors = jobs.packet_vectors(spark, sf001).withColumn("shard", sharding.shard_of(64, seed=5))
    target = fresh_path(spark, "shards-test")
    manifest = {r["shard"]: r for r in write_matrix_shards(vectors, target).collect()}
    expected = collections.defaultdict(list)
    for r in vectors.collect():
        expected[r["shard"]].append((r["path"], r["pkt_idx"], bytes(r["vector"]), r["label"]))
    assert set(manifest) == set(expected)
    assert sum(m["num_rows"] for m in manifest.values()) == sum(len(v) for v in expected.values())
    for shard, rows in expected.items():
        name, matrix = read_mat_uint8(open(os.path.join(target, manifest[shard]["file"]), "rb").read())
        assert name == "packets" and matrix.dtype == np.uint8 and matrix.shape == (len(rows), 1501)
        want = sorted(rows)
        assert [bytes(m[:1500]) for m in matrix] == [w[2] for w in want]
        assert [int(m[1500]) for m in matrix] == [w[3] for w in want]
    assert {f for f in os.listdir(target) if not f.endswith(".mat")} == {"_manifest"}


def test_shards_hold_every_packet_whatever_the_number_of_classes(spark, sf001):
    classes = tables.traffic_classes(spark, sf001)
    unused = spark.range(1000, 1300).selectExpr("int(id) as label_id", "concat('no such class ', id) as name")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        vectors = packet_vectors(tables.packets(spark, sf001), classes.unionByName(unused))
        target = fresh_path(spark, "shards-many-classes")
        write_matrix_shards(vectors.withColumn("shard", sharding.shard_of(8)), target)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    files = [f for f in os.listdir(target) if f.endswith(".mat")]
    held = [bytes(row) for f in files for row in read_mat_uint8(open(os.path.join(target, f), "rb").read())[1]]
    expected = [bytes(r["vector"]) + bytes([r["label"]]) for r in jobs.packet_vectors(spark, sf001).collect()]
    assert sorted(held) == sorted(expected)


def test_matrix_writer_checks_sizes_and_labels_first(spark):
    rows = spark.range(10).selectExpr("'p' as path", "id as pkt_idx", "1 as label", "cast('abcd' as binary) as vector", "0 as shard")
    target = fresh_path(spark, "shards-too-large")
    with pytest.raises(ValueError, match="at least 6 evenly"):
        write_matrix_shards(rows, target, width=4, max_matrix_bytes=19)
    assert not os.path.exists(target)
    with pytest.raises(Exception, match="without a label"):
        write_matrix_shards(rows.selectExpr("path", "pkt_idx", "int(null) as label", "vector", "shard"), target, width=4)


def test_sharding_is_repeatable_and_in_range(spark, sf001):
    a = {(r[0], r[1]): r[2] for r in jobs.random_sharding(spark, sf001).collect()}
    b = {(r[0], r[1]): r[2] for r in jobs.random_sharding(spark, sf001).collect()}
    assert a == b
    assert all(0 <= s < sharding.NUM_SHARDS for s in a.values())
    assert len(a) == jobs.relevant_packets(spark, sf001).count()


def test_matrix_writer_rejects_large_labels(spark, sf001):
    vectors = jobs.packet_vectors(spark, sf001).limit(5).selectExpr("path", "pkt_idx", "300 as label", "vector", "0 as shard")
    with pytest.raises(Exception, match="0..255"):
        write_matrix_shards(vectors, fresh_path(spark, "shards-bad"))


def test_matrix_writer_refuses_an_existing_target(spark, sf001):
    target = fresh_path(spark, "shards-existing")
    os.makedirs(target)
    vectors = jobs.packet_vectors(spark, sf001).limit(3).withColumn("shard", sharding.shard_of(4))
    with pytest.raises(FileExistsError):
        write_matrix_shards(vectors, target)


def test_fields_and_headers_taken_exactly(spark):
    """A header in another order, line breaks inside fields, and a column that the header lacks."""
    names = FLOW_CSV_COLUMNS[::-1]
    good = {c: "1" for c in names}

    def line(**changed):
        return ",".join({**good, **changed}[c] for c in names)

    rows = [
        ("a", 1, ",".join(names) + "\r"),
        ("a", 2, line(tls="x", d_00001="")),
        ("a", 3, line(label="5\r") + "\r"),
        ("a", 4, line(d_00001="2\n") + "\r"),
        ("b", 1, ",".join(names[1:])),
        ("b", 2, line()[2:]),
    ]
    lines = spark.createDataFrame(rows, "file string, line_no long, line string")
    bad = {(r["file"], r["line_no"]): (r["column"], r["reason"]) for r in flowcsv.invalid_flow_lines(lines).collect()}
    assert bad == {("a", 2): ("tls", "not_numeric"), ("a", 3): ("label", "not_numeric"), ("a", 4): ("d_00001", "not_numeric"), ("b", 2): ("tls", "null")}
    typed = {(r["file"], r["line_no"]): r for r in flowcsv.parse_flow_lines(lines).collect()}
    assert typed["a", 3]["label"] is None and typed["a", 4]["directions"][0] is None and typed["b", 2]["label"] == 1
