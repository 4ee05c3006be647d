"""Connections on shared links get the class whose captures look like them."""

from trafficprep.plans import models


def test_connections_are_named_after_similar_captures(spark):
    """Made-up traffic: one class sends small packets back and forth, the other large ones one way."""

    def frame(src, dst, size):
        ports = bytes([0, 80, 4, 0]) if src < dst else bytes([4, 0, 0, 80])
        udp = ports + (8 + size).to_bytes(2) + bytes(2 + size)
        return bytes([0x45, 0]) + (20 + len(udp)).to_bytes(2) + bytes(5) + bytes([17, 0, 0]) + bytes(src) + bytes(dst) + udp

    def flow(path, host, first, talk):
        a, b = (192, 0, 2, host), (198, 51, 100, 1)
        sizes = [30 + host % 7 if talk else 900 + host % 90 for _ in range(12)]
        turned = [talk and i % 2 == 1 for i in range(12)]
        return [
            (path, first + i, 1000 * i, 101, None, bytearray(frame(b, a, n) if back else frame(a, b, n)))
            for i, (n, back) in enumerate(zip(sizes, turned))
        ]

    schema = "path string, pkt_idx bigint, ts_us bigint, link_type int, wire_len int, frame binary"
    labelled = [r for h in range(1, 41) for r in flow(f"/c/{'chat' if h % 2 else 'tube'}-{h}.pcap", h, 0, h % 2 == 1)]
    labelled += flow("/c/unnamed.pcap", 77, 0, True)
    shared = [r for h in range(50, 70) for r in flow("/link.pcap", h, 100 * h, h % 3 == 0)]
    classes = spark.createDataFrame([(0, "chat"), (4, "tube")], "label_id int, name string")
    rows = models.classify_connections(
        spark.createDataFrame(labelled, schema), spark.createDataFrame(shared, schema), classes
    ).collect()
    named = {int(r["ip_src"].rsplit(".", 1)[1]): (r["label"], r["name"]) for r in rows}
    assert named == {h: (0, "chat") if h % 3 == 0 else (4, "tube") for h in range(50, 70)}
    assert len(rows) == 20 and all(0.5 < r["confidence"] <= 1 for r in rows)
