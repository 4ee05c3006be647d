"""TLS hellos across segments and records, against plain Python over whole tables.

The packets and hellos built here are made up for the tests.
"""

import os
import random
import struct

import pytest

import pyref
from test_connections import distinct_packets
from trafficprep import jobs
from trafficprep.operators import handshakes

CLIENT, SERVER = ("192.0.2.7", 50_000), ("198.51.100.1", 443)


def vector(width, data):
    return len(data).to_bytes(width) + data


def hello(kind, name=None, protocols=None, filler=0):
    extensions = struct.pack(">H", 51) + vector(2, bytes(filler))
    if name is not None:
        extensions += struct.pack(">H", 0) + vector(2, vector(2, b"\0" + vector(2, name.encode())))
    if protocols is not None:
        extensions += struct.pack(">H", 16) + vector(2, vector(2, b"".join(vector(1, p.encode()) for p in protocols)))
    suites = vector(2, b"\x13\x01\x13\x02") + vector(1, b"\0") if kind == 1 else b"\x13\x01\0"
    return bytes([kind]) + vector(3, b"\3\3" + bytes(32) + vector(1, bytes(8)) + suites + vector(2, extensions))


def records(message, size=1 << 14):
    parts = [message[i : i + size] for i in range(0, len(message), size)]
    return b"".join(b"\x16\3\1" + vector(2, part) for part in parts)


def packet(source, target, seq, payload=b"", syn=False, padding=0):
    """A raw IPv4 frame with a TCP segment."""
    ends = [bytes(map(int, ip.split("."))) for ip, _ in (source, target)]
    tcp = struct.pack(">HHIIBBHHH", source[1], target[1], seq % 2**32, 0, 0x50, 2 if syn else 16, 0, 0, 0) + payload
    return struct.pack(">BBHIBBH", 0x45, 0, 20 + len(tcp), 0, 64, 6, 0) + b"".join(ends) + tcp + bytes(padding)


def table(spark, captures):
    rows = [(path, i, i, 101, None, bytearray(f)) for path, frames in captures.items() for i, f in enumerate(frames)]
    random.Random(3).shuffle(rows)
    return spark.createDataFrame(rows, "path string, pkt_idx long, ts_us long, link_type int, wire_len int, frame binary")


def cut(source, target, start, data, size=100):
    """The segments of a stream whose SYN had the number ``start``."""
    return [packet(source, target, start + 1 + i, data[i : i + size]) for i in range(0, len(data), size)]


def found(spark, captures):
    rows = handshakes.tls_handshakes(table(spark, captures)).collect()
    assert len({r["path"] for r in rows}) == len(rows)
    assert all((r["client_ip"], r["client_port"], r["server_ip"], r["server_port"]) == (*CLIENT, *SERVER) for r in rows)
    return {r["path"]: (r["server_name"], r["offered"], r["chosen"]) for r in rows}


@pytest.mark.parametrize("first", [1 << 16, 256])
def test_split_and_shuffled_hellos(spark, monkeypatch, first):
    """Each case gives the same hello whether its stream is read at once or in growing parts."""
    monkeypatch.setattr(handshakes, "FIRST_BYTES", first)
    asked = records(hello(1, "Example.org", ["h2", "http/1.1"], 700), size=90)
    answered = records(hello(2, protocols=["h2"]) + b"\x0b" + vector(3, bytes(50)))
    start, other = 2**32 - 200, 77
    opening = [packet(CLIENT, SERVER, start, syn=True), packet(SERVER, CLIENT, other, syn=True)]
    asks, answers = cut(CLIENT, SERVER, start, asked), cut(SERVER, CLIENT, other, answered)
    mixed = asks + answers
    random.Random(5).shuffle(mixed)
    wrong = packet(CLIENT, SERVER, start + 51, b"\xff" * 300)
    whole = ("Example.org", ["h2", "http/1.1"], ["h2"])
    captures = {
        "in order": opening + asks + answers,
        "wrapping, late and twice": opening + mixed + [wrong] + mixed,
        "answer before question": answers + opening[::-1] + asks,
        "first byte missing": opening + asks[1:] + answers,
        "gap in the question": opening + asks[:3] + asks[4:],
        "no SYN of the client": opening[1:] + mixed,
        "earlier bytes stand": opening + [wrong] + asks + answers,
        "later SYN": opening + [packet(CLIENT, SERVER, 5, syn=True)] + mixed,
        "cut answer": opening + asks + [packet(SERVER, CLIENT, other + 1, answered[:-30])],
        "data with the SYN": [packet(CLIENT, SERVER, start, asked[:60], syn=True), packet(CLIENT, SERVER, start + 61, asked[60:])],
        "keep-alive": opening + [packet(CLIENT, SERVER, start, b"\0" + asked)] + answers,
        "padding": opening[:1] + [packet(CLIENT, SERVER, start + 1, b"\x16\3\1", padding=9)],
    }
    answer_only = (None, None, ["h2"])
    assert found(spark, captures) == {
        "in order": whole,
        "wrapping, late and twice": whole,
        "answer before question": whole,
        "first byte missing": answer_only,
        "no SYN of the client": answer_only,
        "earlier bytes stand": answer_only,
        "later SYN": whole,
        "cut answer": whole,
        "data with the SYN": ("Example.org", ["h2", "http/1.1"], None),
        "keep-alive": whole,
    }


def test_hellos_without_extensions_and_other_messages(spark):
    opening = packet(CLIENT, SERVER, 9, syn=True)

    def sent(data):
        return [opening, packet(CLIENT, SERVER, 10, data)]

    bare = b"\1" + vector(3, b"\3\3" + bytes(32) + b"\0" + vector(2, b"\0\1") + vector(1, b"\0"))
    captures = {
        "plain": sent(records(hello(1))),
        "no extension block": sent(records(bare)),
        "empty names": sent(records(hello(1, "", []))),
        "finished": sent(records(b"\x14" + vector(3, bytes(12)))),
        "web page": sent(b"GET / HTTP/1.1\r\n\r\n"),
        "alert inside": sent(records(hello(1)[:50]) + b"\x15\3\1\0\2\1\0" + records(hello(1)[50:])),
        "cut extensions": sent(records(b"\1" + vector(3, bare[4:] + b"\0\x09\0\x10\0\x99"))),
    }
    none = (None, [], None)
    assert found(spark, captures) == {"plain": none, "no extension block": none, "empty names": ("", [], None), "cut extensions": none}


def by_hand(packets):
    """Every hello connection of one path: (client, server) -> (server name, offered, chosen)."""
    streams = {}
    for p in packets:
        d = pyref.decode(p["frame"], p["link_type"])
        if d["l4_proto"] != 6 or 443 not in (d["src_port"], d["dst_port"]) or None in (d["ip_src"], d["ip_dst"]):
            continue
        frame, l4 = p["frame"], d["l4"]
        if len(frame) < l4 + 14:
            continue
        seq, syn = int.from_bytes(frame[l4 + 4 : l4 + 8]), frame[l4 + 13] >> 1 & 1
        data = b"" if d["payload_off"] is None else frame[d["payload_off"] : len(frame) - d["padding"]]
        ends = (d["ip_src"], d["src_port"]), (d["ip_dst"], d["dst_port"])
        streams.setdefault(ends, []).append((seq, syn, data))
    out = {}
    for (src, dst), segments in streams.items():
        start = next((seq + 1 for seq, syn, _ in segments if syn), None)
        if start is None:
            continue
        bytes_at = {}
        for seq, syn, data in segments:
            for i, b in enumerate(data):
                bytes_at.setdefault((seq + syn + i - start) % 2**32, b)
        stream = bytearray()
        while len(stream) in bytes_at:
            stream.append(bytes_at[len(stream)])
        message = handshakes.first_message(bytes(stream))
        if message:
            kind, name, protocols = handshakes.read_hello(message)
            row = out.setdefault((src, dst) if kind == 1 else (dst, src), [None, None, None])
            if kind == 1:
                row[:2] = name, protocols
            else:
                row[2] = protocols
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_hellos_of_shared_links(spark, scale):
    d = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    want = {
        (path, *client, *server): tuple(row)
        for path, packets in distinct_packets(d, "trunk_packets").items()
        for (client, server), row in by_hand(packets).items()
    }
    rows = jobs.tls_handshakes(spark, d).collect()
    got = {tuple(r)[:5]: tuple(r)[5:] for r in rows}
    assert len(got) == len(rows) and got == want
    assert any(name and offered for name, offered, _ in got.values())
