"""Flow records, sequences and reports against brute-force Python over whole tables."""

import collections
import os

import pyarrow.parquet as pq
import pytest

import pyref
from trafficprep import jobs
from trafficprep.operators import flows as fl
from trafficprep.operators import reports as rep

SCALES = ["sf0.01", "odd"]


def _flows_by_path(tables_dir):
    rows = pq.read_table(os.path.join(tables_dir, "packets.parquet")).to_pylist()
    by = collections.defaultdict(dict)
    for r in rows:
        by[r["path"]][r["pkt_idx"]] = r
    return {p: [pk[k] for k in sorted(pk)] for p, pk in by.items()}


def _classes(tables_dir):
    return sorted((r["label_id"], r["name"]) for r in pq.read_table(os.path.join(tables_dir, "traffic_classes.parquet")).to_pylist())


def expected_record(path, pk, classes):
    eps = [pyref.endpoints(p["frame"], p["link_type"]) for p in pk]
    sizes = [pyref.size(p["frame"], p["link_type"]) for p in pk[:30]]
    dirs = [1 if e == eps[0] else -1 for e in eps[:30]]
    gaps = [(pk[i + 1]["ts_us"] - pk[i]["ts_us"]) / 1e6 for i in range(min(30, len(pk) - 1))]
    flags = [pyref.tls_flags(p["frame"], p["link_type"]) for p in pk]
    label = None
    for i, n in classes:
        if n in path:
            label = i
    return dict(
        sizes=sizes + [0] * (30 - len(sizes)),
        directions=dirs + [0] * (30 - len(dirs)),
        gaps=gaps + [0.0] * (30 - len(gaps)),
        tls=int(any(f[0] for f in flags)),
        https=int(any(f[1] for f in flags)),
        http2=int(any(f[2] for f in flags)),
        label=label,
        num_packets=len(pk),
        num_bytes=sum(len(p["frame"]) for p in pk),
    )


@pytest.fixture(scope="module", params=SCALES)
def table(request):
    d = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    flows = _flows_by_path(d)
    classes = _classes(d)
    return d, {p: expected_record(p, pk, classes) for p, pk in flows.items()}


def _as_lists(row, keys):
    return {k: list(row[k]) if isinstance(row[k], list) else row[k] for k in keys}


def test_flow_features(spark, table):
    d, expected = table
    got = {r["path"]: r for r in jobs.flow_features(spark, d).collect()}
    kept = {p: e for p, e in expected.items() if e["num_packets"] >= 10}
    assert set(got) == set(kept)
    for p, e in kept.items():
        assert _as_lists(got[p], e.keys()) == e, p


def test_sequences_totals_for_every_path(spark, table):
    d, expected = table
    sizes = {r["path"]: list(r["sizes"]) for r in jobs.size_sequence(spark, d).collect()}
    dirs = {r["path"]: list(r["directions"]) for r in jobs.direction_sequence(spark, d).collect()}
    gaps = {r["path"]: list(r["gaps"]) for r in jobs.inter_arrival_sequence(spark, d).collect()}
    totals = {r["path"]: (r["num_packets"], r["num_bytes"]) for r in jobs.flow_totals(spark, d).collect()}
    flags = {r["path"]: (r["tls"], r["https"], r["http2"]) for r in jobs.flow_tls_flags(spark, d).collect()}
    tiny = {r["path"]: r["num_packets"] for r in jobs.drop_tiny_flows(spark, d).collect()}
    for p, e in expected.items():
        assert sizes[p] == e["sizes"]
        assert dirs[p] == e["directions"]
        assert gaps[p] == e["gaps"]
        assert totals[p] == (e["num_packets"], e["num_bytes"])
        assert flags[p] == (e["tls"], e["https"], e["http2"])
    assert tiny == {p: e["num_packets"] for p, e in expected.items() if e["num_packets"] >= 10}


def test_payload_lengths_first_packets_and_first_n(spark, sf001):
    flows = _flows_by_path(sf001)
    lengths = {r["path"]: list(r["lengths"]) for r in jobs.payload_length_sequence(spark, sf001).collect()}
    fixed = {r["path"]: list(r["arr"]) for r in jobs.fixed_length_array_of_payloads(spark, sf001).collect()}
    first = {r["path"]: (r["pkt_idx"], r["src"], r["dst"]) for r in jobs.flow_first_packet(spark, sf001).collect()}
    ranks = {(r["path"], r["pkt_idx"]): r["rank"] for r in jobs.first_n_packets(spark, sf001).collect()}
    expected_ranks = {}
    for p, pk in flows.items():
        pl = [pyref.decode(x["frame"], x["link_type"])["payload_len"] or 0 for x in pk]
        assert lengths[p] == pl[:784]
        assert fixed[p] == (pl + [0] * 30)[:30]
        assert first[p] == (pk[0]["pkt_idx"], *pyref.endpoints(pk[0]["frame"], pk[0]["link_type"]))
        rel = [x["pkt_idx"] for x in pk if pyref.relevant(x["frame"], x["link_type"])]
        for i, idx in enumerate(rel[:30]):
            expected_ranks[(p, idx)] = i + 1
    assert ranks == expected_ranks


def test_payload_lengths_with_no_packets_asked(spark, sf001):
    packets = spark.read.parquet(os.path.join(sf001, "packets.parquet"))
    rows = fl.payload_lengths(packets, 0).collect()
    assert rows and all(list(r["lengths"]) == [] for r in rows)


def test_reports_from_flow_records(spark, sf001):
    flows = jobs.flow_features(spark, sf001)
    rows = flows.collect()
    totals = {r["class_id"]: r for r in rep.class_totals(flows).collect()}
    by_label = collections.defaultdict(list)
    for r in rows:
        by_label[r["label"]].append(r)
    assert set(totals) == set(by_label)
    for label, rs in by_label.items():
        t = totals[label]
        assert (t["num_flows"], t["total_bytes"], t["total_packets"]) == (
            len(rs), sum(r["num_bytes"] for r in rs), sum(r["num_packets"] for r in rs)
        )
    volume = rep.tls_volume(flows).collect()
    counts = {(r["tls"], r["https"], r["http2"]): r["num_flows"] for r in rep.tls_flow_counts(flows).collect()}
    assert sum(r["num_flows"] for r in volume) == len(rows)
    assert {(r["tls"], r["https"], r["http2"]): r["num_flows"] for r in volume} == counts
    report = jobs.sorted_reports(spark, sf001).collect()
    assert [r["pos"] for r in report] == list(range(1, len(report) + 1))
    assert [r["class_id"] for r in report] == sorted(r["class_id"] for r in report)
    assert all(r["class_id"] == r["label_id"] for r in report)


def _rank_ok(values, v, q, tol):
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    target = q * len(values)
    return v in values and below - tol <= target <= at_or_below + tol


def test_quantiles_within_rank_error(spark, sf001):
    sizes = [r["size"] for r in jobs.relevant_packets(spark, sf001).collect()]
    for r in jobs.packet_size_quantiles(spark, sf001).collect():
        assert _rank_ok(sizes, r["size"], r["q"], 0.01 * len(sizes))
    flows = jobs.flow_features(spark, sf001).collect()
    by_label = collections.defaultdict(list)
    for f in flows:
        by_label[f["label"]].append(f["num_bytes"])
    for r in jobs.class_flow_bytes_quantiles(spark, sf001).collect():
        values = by_label[r["label"]]
        assert r["num_flows"] == len(values)
        tol = max(1.0, 0.01 * len(values))
        assert _rank_ok(values, r["p50_bytes"], 0.5, tol)
        assert _rank_ok(values, r["p90_bytes"], 0.9, tol)


def test_packet_class_counts_and_unknown_paths(spark, sf001):
    flows = _flows_by_path(sf001)
    classes = _classes(sf001)
    counts = collections.defaultdict(lambda: [0, set()])
    unknown = {}
    for p, pk in flows.items():
        label = None
        for i, n in classes:
            if n in p:
                label = i
        rel = [x for x in pk if pyref.relevant(x["frame"], x["link_type"])]
        if rel:
            counts[label][0] += len(rel)
            counts[label][1].add(p)
        if label is None:
            unknown[p] = (len(pk), len(rel))
    got = {r["label"]: (r["num_packets"], r["num_flows"]) for r in jobs.packet_class_counts(spark, sf001).collect()}
    assert got == {k: (v[0], len(v[1])) for k, v in counts.items()}
    got_unknown = {r["path"]: (r["num_packets"], r["num_relevant"]) for r in jobs.unknown_label_paths(spark, sf001).collect()}
    assert got_unknown == unknown


def test_alpn_usage(spark, sf001):
    raw = pq.read_table(os.path.join(sf001, "packets.parquet")).to_pylist()
    seen = {}
    for r in raw:
        h = pyref.hello(r["frame"], r["link_type"])
        if h and h[0] == "server":
            seen[(r["path"], r["pkt_idx"])] = set(h[1])
    expected = collections.defaultdict(lambda: [set(), 0])
    for (path, _idx), names in seen.items():
        for n in names:
            expected[n][0].add(path)
            expected[n][1] += 1
    got = {r["name"]: (r["num_flows"], r["num_hellos"]) for r in jobs.alpn_usage(spark, sf001).collect()}
    assert got == {n: (len(v[0]), v[1]) for n, v in expected.items()}


def test_enrich_packets_merges_returned_fields(spark, sf001):
    raw = {(r["path"], r["pkt_idx"]): r for r in pq.read_table(os.path.join(sf001, "packets.parquet")).to_pylist()}
    rows = jobs.enrich_packets(spark, sf001).collect()
    assert len(rows) == len(raw)
    for r in rows:
        p = raw[(r["path"], r["pkt_idx"])]
        src, _dst = pyref.endpoints(p["frame"], p["link_type"])
        assert r["src"] == src
        assert r["dst"] == pyref.decode(p["frame"], p["link_type"])["ip_dst"]
        assert r["has_tls"] == pyref.tls_flags(p["frame"], p["link_type"])[0]
