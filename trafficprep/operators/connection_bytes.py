"""The first payload bytes of each connection, as classifiers of traffic images take them.

Both directions count together in file order.  TCP bytes that were sent again are left out, so a
lossy link doesn't look different from a good one.

Few packets hold the first bytes of most connections.  So only the first ``FIRST_PACKETS`` with
payload are gathered, and more only for connections that need them: those whose early packets are
small or sent again.  From the second pass on, packets that repeat an earlier one as a whole are
dropped before they are gathered, so that what a task holds depends on the bytes asked for, not on
the length of a connection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficprep.functions.binary import bytes_at, u8, uint
from trafficprep.operators.connections import CONNECTION_KEY, with_connection
from trafficprep.operators.decode import TCP, UDP, decode, fence
from trafficprep.session import stage

#: Bytes of a connection, packets that are looked at first, and by how much that grows.
IMAGE_BYTES, FIRST_PACKETS, GROWTH = 784, 16, 16


def payload_packets(packets: DataFrame) -> DataFrame:
    """(path, connection, pkt_idx, src, number, payload) of TCP and UDP packets with payload.

    ``number`` is the sequence number of a TCP payload's first byte.  Ethernet padding is no
    payload.  Repeated packets stay.
    """
    frame, l4 = F.col("frame"), F.col("l4_offset")
    syn = F.coalesce(u8(frame, l4 + 13).bitwiseAND(2) / 2, F.lit(0)).cast("bigint")
    view = with_connection(decode(packets)).select(
        *CONNECTION_KEY,
        "pkt_idx",
        "src",
        F.when(F.col("l4_proto") == TCP, uint(frame, l4 + 4, 4) + syn).alias("number"),
        F.when(
            F.col("l4_proto").isin(TCP, UDP),
            bytes_at(frame, F.col("payload_offset"), F.col("payload_len") - F.col("padding_len")),
        ).alias("payload"),
    )
    return fence(view).where(F.col("connection").isNotNull() & (F.length("payload") > 0))


def first_new_bytes(packets: list[tuple[int, object, int | None, bytes]], size: int) -> bytes:
    """Up to ``size`` bytes of (pkt_idx, sender, number, payload) packets, in file order.

    A TCP byte counts when its sender first used its number; a packet counts once.
    """
    out, seen = bytearray(), set()
    for _, sender, number, payload in sorted({p[0]: p for p in packets}.values(), key=lambda p: p[0]):
        if len(out) >= size:
            break
        if number is None:
            out += payload
            continue
        for i, byte in enumerate(payload):
            place = sender, (number + i) % (1 << 32)
            if place not in seen:
                seen.add(place)
                out.append(byte)
                if len(out) == size:
                    break
    return bytes(out[:size])


def _gather(size: int):
    def run(batches):
        import pyarrow as pa

        for batch in batches:
            found = [
                first_new_bytes([(p["pkt_idx"], (p["ip"], p["port"]), p["number"], p["payload"]) for p in packets], size)
                for packets in batch.column("packets").to_pylist()
            ]
            names = [*CONNECTION_KEY, "all_there", "bytes"]
            columns = [*(batch.column(name) for name in names[:-1]), pa.array(found, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names)

    return run


def connection_bytes(packets: DataFrame, size: int = IMAGE_BYTES, first: int = FIRST_PACKETS) -> DataFrame:
    """(path, connection, bytes): the first ``size`` payload bytes of each connection, without padding.

    Connections without payload are left out.
    """
    wanted = payload_packets(packets)
    schema = f"path string, connection {wanted.schema['connection'].dataType.simpleString()}, all_there boolean, bytes binary"
    by, found, limit = list(CONNECTION_KEY), None, first
    while True:
        # Copies of a packet share a rank.
        order = Window.partitionBy(*by).orderBy("pkt_idx")
        near = wanted.withColumn("rank", F.dense_rank().over(order)).where(F.col("rank") <= limit + 1)
        packet = F.struct("pkt_idx", "src.ip", "src.port", "number", "payload")
        heads = near.groupBy(*by).agg(
            (F.max("rank") <= limit).alias("all_there"),
            F.collect_list(F.when(F.col("rank") <= limit, packet)).alias("packets"),
        )
        read = stage(heads.mapInArrow(_gather(size), schema), "connection-bytes")
        done = F.col("all_there") | (F.length("bytes") >= size)
        ready = read.where(done).drop("all_there")
        found = ready if found is None else found.unionByName(ready)
        longer = read.where(~done).select(*by)
        if longer.isEmpty():
            return found
        # A payload that was sent again as a whole adds nothing.
        same = [*by, "src", F.coalesce("number", "pkt_idx").alias("number_or_idx"), F.length("payload").alias("length")]
        once = wanted.join(longer, by, "left_semi").groupBy(*same).agg(
            F.min("pkt_idx").alias("pkt_idx"), F.min_by(F.struct("number", "payload"), "pkt_idx").alias("kept")
        )
        wanted = once.select(*by, "pkt_idx", "src", "kept.number", "kept.payload")
        limit *= GROWTH
