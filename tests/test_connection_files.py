"""Capture files and datasets per connection, against plain Python over whole tables."""

import collections
import hashlib
import os

import pyarrow.parquet as pq
import pytest

from test_archive import expected_labels
from test_connections import FIELDS, distinct_packets, record, split_by_connection
from trafficprep import jobs
from trafficprep.plans import datasets
from trafficprep.session import fresh_path
from trafficprep.sinks.captures import capture_folder, write_connection_captures
from trafficprep.sources.captures import capture_scan, open_capture
from trafficprep.sources.pcap_source import register

PACKETS = "path string, pkt_idx long, ts_us long, link_type int, wire_len int, frame binary"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_split_captures_hold_every_packet_once(spark, scale):
    d = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    want = {}
    for path, packets in distinct_packets(d, "trunk_packets").items():
        for (_, proto, _), flow in split_by_connection(path, packets).items():
            _, src, dst = flow[0]
            for p, _, _ in flow:
                wire = len(p["frame"]) if p["wire_len"] is None else p["wire_len"]
                want.setdefault((path, *src, *dst, proto, p["link_type"]), []).append((p["ts_us"], p["link_type"], wire, p["frame"]))
    rows = jobs.split_captures(spark, d).collect()
    got = {}
    for r in rows:
        content = open(r["file"], "rb").read()
        assert (r["length"], r["md5"]) == (len(content), hashlib.md5(content).hexdigest())
        assert r["path"] in r["file"] and content[:4] == b"\xd4\xc3\xb2\xa1"
        reason, packets = open_capture(content)
        got[tuple(r)[:7]] = [(t, link, wire, bytes(frame)) for t, link, wire, frame in packets]
        assert reason is None and r["num_packets"] == len(got[tuple(r)[:7]])
    assert len(got) == len(rows) and got == want


def test_written_captures_are_read_by_the_data_source(spark, odd):
    target = fresh_path(spark, "split")
    frames = spark.read.parquet(os.path.join(odd, "trunk_packets.parquet"))
    written = write_connection_captures(frames, target)
    register(spark)
    assert spark.read.format("pcap").load(target).count() == written.agg({"num_packets": "sum"}).first()[0]
    with pytest.raises(FileExistsError):
        write_connection_captures(frames, target)


def test_odd_paths_and_values(spark):
    frame = bytearray(b"\x45" + bytes(8) + b"\x01\0\0" + bytes([192, 0, 2, 1, 192, 0, 2, 2]))
    good = [("hdfs://host/a b/../x.pcap", 3, 5, 101, None, frame), ("hdfs://host/a b/../x.pcap", 3, 5, 101, None, frame)]
    written = write_connection_captures(spark.createDataFrame(good, PACKETS), fresh_path(spark, "split")).collect()
    assert [r["num_packets"] for r in written] == [1] and "/host/a b/%2E%2E/x.pcap/192.0.2.1-" in written[0]["file"]
    assert capture_folder("/a/./b.pcap") == "a/%2E/b.pcap"
    for ts_us, wire in ((None, 1), (-1, 1), (2**32 * 1_000_000, 1), (0, -5)):
        with pytest.raises(Exception, match="can't hold time"):
            write_connection_captures(spark.createDataFrame([("p", 0, ts_us, 101, wire, frame)], PACKETS), fresh_path(spark, "split"))


def archive(tables_dir):
    return {r["path"]: r["content"] for r in pq.read_table(os.path.join(tables_dir, "archive_files.parquet")).to_pylist()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_connection_dataset(spark, scale):
    d = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    classes = [(r["label_id"], r["name"]) for r in pq.read_table(os.path.join(d, "traffic_classes.parquet")).to_pylist()]
    files = archive(d)
    labels = expected_labels(files, classes)
    want, unread = collections.Counter(), set()
    for path in labels:
        reason, found = open_capture(files[path], next_generation=True)
        if reason:
            unread.add((path, reason))
            continue
        packets = [dict(ts_us=t, link_type=link, frame=bytes(f)) for t, link, _, f in found]
        for flow in split_by_connection(path, packets).values():
            if len(flow) >= 10:
                values = record([p for p, _, _ in flow], [s for _, s, _ in flow])
                want[repr((values, labels[path][0]))] += 1
    listing = jobs._archive(spark, d)
    target = fresh_path(spark, "connections.csv")
    result = datasets.connection_dataset(listing, jobs._classes(spark, d), target)
    got = collections.Counter(repr((tuple(r[f] for f in FIELDS), r["label"])) for r in result.rows.collect())
    assert want and got == want
    assert {tuple(r) for r in result.quarantine.collect()} == unread
    assert len([f for f in os.listdir(target) if f.endswith(".csv")]) == 1
    with pytest.raises(Exception, match="(?i)exists"):
        datasets.connection_dataset(listing, jobs._classes(spark, d), target)


def test_connections_without_label_or_time_fail(spark, odd):
    frames = spark.read.parquet(os.path.join(odd, "trunk_packets.parquet"))
    classes = jobs._classes(spark, odd)
    written = write_connection_captures(frames, fresh_path(spark, "unlabelled"))
    large = [r["file"] for r in written.where("num_packets >= 10").limit(1).collect()]
    listing = spark.createDataFrame([("/x/a.pcap", None, 0, open(f, "rb").read()) for f in large], "path string, modified timestamp, length long, content binary")
    assert capture_scan(listing).count() >= 10
    with pytest.raises(Exception, match="Unknown label"):
        datasets.connection_dataset(listing, classes, fresh_path(spark, "connections.csv"))
