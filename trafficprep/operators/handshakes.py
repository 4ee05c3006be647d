"""TLS hellos put together from the TCP segments and TLS records that carry them.

A hello with many extensions spans several packets, which may come late, twice or not at all.
Here each direction of a connection is a byte stream that starts after its first SYN; a hello
opens the stream.  So only the first bytes of a stream are gathered (``FIRST_BYTES``, then more
for the few hellos that turn out to be longer), however long the connection is, and sent-again
segments are reduced to one before they are.

:mod:`~trafficprep.operators.tls` reads hellos packet by packet instead: cheaper, but blind to
those that are split.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficprep.functions.binary import bytes_at, u8, uint
from trafficprep.operators.connections import with_connection
from trafficprep.operators.decode import TCP, decode, fence
from trafficprep.operators.tls import TLS_PORTS
from trafficprep.session import stage

#: Bytes of each stream that are looked at first, and by how much that grows for longer hellos.
FIRST_BYTES, GROWTH = 1 << 16, 16
#: TLS record type and message types.
HANDSHAKE, CLIENT_HELLO, SERVER_HELLO = 22, 1, 2
#: Hello extensions with the server's name and the application protocols.
SERVER_NAME, PROTOCOLS = 0, 16

STREAM = ["path", "connection", "src"]
_FOUND = "path string, connection {connection}, src {end}, hello int, server_name string, protocols array<string>, longer boolean"


def tcp_segments(packets: DataFrame, ports: Iterable[int] = TLS_PORTS) -> DataFrame:
    """TCP packets with one of ``ports`` on a side: stream, sequence number, SYN flag and payload.

    Ethernet padding is no payload.  Repeated packets stay; they repeat the same bytes.
    """
    frame, l4 = F.col("frame"), F.col("l4_offset")
    ports = list(ports)
    view = with_connection(decode(packets)).select(
        *STREAM,
        "pkt_idx",
        "l4_proto",
        (F.col("src_port").isin(ports) | F.col("dst_port").isin(ports)).alias("on_port"),
        uint(frame, l4 + 4, 4).alias("seq"),
        (u8(frame, l4 + 13).bitwiseAND(2) > 0).alias("syn"),
        bytes_at(frame, F.col("payload_offset"), F.col("payload_len") - F.col("padding_len")).alias("payload"),
    )
    return fence(view).where((F.col("l4_proto") == TCP) & F.col("on_port") & F.col("connection").isNotNull() & F.col("seq").isNotNull())


def stream_starts(segments: DataFrame) -> DataFrame:
    """(path, connection, src, start, opened): the first byte's number, from the first SYN in file order."""
    first = F.min_by("seq", "pkt_idx")
    return segments.where("syn").groupBy(*STREAM).agg(((first + 1) % (1 << 32)).alias("start"), F.min("pkt_idx").alias("opened"))


def _place() -> Column:
    """Where in its stream a segment's payload begins; numbers wrap at 2^32."""
    ahead = F.pmod(F.col("seq") + F.col("syn").cast("long") - F.col("start"), F.lit(1 << 32))
    return F.when(ahead >= 1 << 31, ahead - (1 << 32)).otherwise(ahead)


def first_bytes(segments: list[tuple[int, int, bytes]], limit: int) -> bytes:
    """A stream's bytes up to the first missing one, from (place, pkt_idx, payload) segments.

    Where segments overlap, the byte of the earlier packet stands.
    """
    size = min(limit, max(place + len(payload) for place, _, payload in segments))
    data, there = bytearray(size), bytearray(size)
    for place, _, payload in sorted(segments, key=lambda s: -s[1]):
        part = payload[max(0, -place) : size - place]
        place = max(0, place)
        data[place : place + len(part)] = part
        there[place : place + len(part)] = b"\x01" * len(part)
    end = there.find(0)
    return bytes(data if end < 0 else data[:end])


def first_message(stream: bytes) -> bytes | None:
    """The hello that opens a stream, joined across records; None if it is another message or incomplete."""
    message, at = b"", 0
    while at + 5 <= len(stream) and stream[at] == HANDSHAKE:
        length = int.from_bytes(stream[at + 3 : at + 5])
        message += stream[at + 5 : at + 5 + length]
        at += 5 + length
        if message and message[0] not in (CLIENT_HELLO, SERVER_HELLO):
            return None
        if len(message) >= 4 and len(message) >= (end := 4 + int.from_bytes(message[1:4])):
            return message[:end]
    return None


def _vectors(data: bytes, width: int) -> Iterator[bytes]:
    """The values of a list in which each comes after its length; one that is cut short ends it."""
    at = 0
    while at + width <= len(data):
        end = at + width + int.from_bytes(data[at : at + width])
        if end > len(data):
            return
        yield data[at + width : end]
        at = end


def _extensions(message: bytes) -> dict[int, bytes]:
    """The extensions of a hello by type; the first of each type counts."""
    at = 4 + 2 + 32
    at += 1 + int.from_bytes(message[at : at + 1])
    if message[0] == CLIENT_HELLO:
        at += 2 + int.from_bytes(message[at : at + 2])
        at += 1 + int.from_bytes(message[at : at + 1])
    else:
        at += 3
    block, found, at = next(_vectors(message[at:], 2), b""), {}, 0
    while at + 4 <= len(block):
        kind, length = int.from_bytes(block[at : at + 2]), int.from_bytes(block[at + 2 : at + 4])
        if at + 4 + length > len(block):
            break
        found.setdefault(kind, block[at + 4 : at + 4 + length])
        at += 4 + length
    return found


def read_hello(message: bytes) -> tuple[int, str | None, list[str]]:
    """(message type, server name, protocol names) of a complete hello."""
    found = _extensions(message)
    name = None
    if message[0] == CLIENT_HELLO:
        names = next(_vectors(found.get(SERVER_NAME, b""), 2), b"")
        if names[:1] == b"\x00":
            name = next((n.decode("latin-1") for n in _vectors(names[1:], 2)), None)
    protocols = next(_vectors(found.get(PROTOCOLS, b""), 2), b"")
    return message[0], name, [p.decode("latin-1") for p in _vectors(protocols, 1)]


def _hellos(limit: int):
    def run(batches):
        import pyarrow as pa

        for batch in batches:
            rows = []
            for segments in batch.column("segments").to_pylist():
                stream = first_bytes([(s["place"], s["pkt_idx"], s["payload"]) for s in segments], limit)
                message = first_message(stream)
                longer = message is None and len(stream) == limit and stream[0] == HANDSHAKE
                rows.append((*(read_hello(message) if message else (None, None, None)), longer))
            columns = list(zip(*rows)) or [()] * 4
            types = [pa.int32(), pa.string(), pa.list_(pa.string()), pa.bool_()]
            arrays = [pa.array(c, t) for c, t in zip(columns, types)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in STREAM), *arrays], [*STREAM, "hello", "server_name", "protocols", "longer"]
            )

    return run


def stream_hellos(segments: DataFrame, starts: DataFrame) -> DataFrame:
    """(path, connection, src, hello, server_name, protocols) of each stream that a hello opens."""
    schema = segments.schema
    found_as = _FOUND.format(connection=schema["connection"].dataType.simpleString(), end=schema["src"].dataType.simpleString())
    found, limit = None, FIRST_BYTES
    while True:
        placed = segments.where(F.length("payload") > 0).join(starts, STREAM).withColumn("place", _place())
        near = placed.where((F.col("place") < limit) & (F.col("place") + F.length("payload") > 0))
        # Of segments that were sent again, the first in the file stands.
        once = near.groupBy(*STREAM, "place", F.length("payload").alias("size")).agg(
            F.min_by("payload", "pkt_idx").alias("payload"), F.min("pkt_idx").alias("pkt_idx")
        )
        streams = once.groupBy(*STREAM).agg(F.collect_list(F.struct("place", "pkt_idx", "payload")).alias("segments"))
        read = stage(streams.mapInArrow(_hellos(limit), found_as), "stream-hellos")
        hellos = read.where("hello is not null").drop("longer")
        found = hellos if found is None else found.unionByName(hellos)
        longer = read.where("longer").select(*STREAM)
        if limit >= 1 << 31 or longer.isEmpty():
            return found
        starts, limit = starts.join(longer, STREAM, "left_semi"), limit * GROWTH


def tls_handshakes(packets: DataFrame) -> DataFrame:
    """One row per TLS connection with a hello: its ends, the server name asked for, and protocols.

    The client is the end that sends the ClientHello or gets the ServerHello; if both ends say
    so, the one that opened its stream first.  ``offered`` and ``chosen`` are the protocol names of the
    ClientHello and the ServerHello: empty without such an extension, null without that hello.
    """
    segments = tcp_segments(packets)
    starts = stage(stream_starts(segments), "stream-starts")
    hellos = stream_hellos(segments, starts.drop("opened")).join(starts.drop("start"), STREAM)
    low, high = F.col("connection.low"), F.col("connection.high")
    other = F.when(F.col("src") == low, high).otherwise(low)
    from_client = F.col("hello") == CLIENT_HELLO
    named = hellos.withColumns({"client": F.when(from_client, F.col("src")).otherwise(other), "by_server": ~from_client})
    ends = named.groupBy("path", "connection").agg(
        F.min_by("client", F.struct("by_server", "opened")).alias("client"),
        F.collect_list(F.struct("client", "by_server", "server_name", "protocols")).alias("hellos"),
    )

    def said(by_server: bool) -> Column:
        return F.get(F.filter("hellos", lambda h: (h["client"] == F.col("client")) & (h["by_server"] == F.lit(by_server))), 0)

    server = F.when(F.col("client") == low, high).otherwise(low)
    return ends.select(
        "path",
        F.col("client.ip").alias("client_ip"),
        F.col("client.port").alias("client_port"),
        server["ip"].alias("server_ip"),
        server["port"].alias("server_port"),
        said(False)["server_name"].alias("server_name"),
        said(False)["protocols"].alias("offered"),
        said(True)["protocols"].alias("chosen"),
    )
