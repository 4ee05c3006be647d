"""Flows by connection: captures that hold several connections, split by endpoints.

A connection is all packets of one path with the same transport protocol and the same two
endpoints (IP address and port), in either direction.  Missing ports or protocols equal each
other, so ICMP and later fragments form flows by address; packets that lack an address
belong to no connection.

The key is one struct whose endpoints are put in order, so both directions share it, and
whose fields compare null-safely as a whole in groupings, windows and joins.  The plan is that
of the flow records per path (:mod:`~trafficprep.operators.flows`): a busy link is spread over
its connections, and a busy connection costs each map task one row of totals and its first
packets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficprep.operators.decode import decode, dedup, fence
from trafficprep.operators.flows import SEQ_LEN, flow_sequences, flow_totals
from trafficprep.operators.tls import with_tls_flags

CONNECTION_KEY = ("path", "connection")
CONNECTION_COLUMNS = ["path", "ip_src", "src_port", "ip_dst", "dst_port", "l4_proto"]
CONNECTION_RECORD = ["sizes", "directions", "gaps", "tls", "https", "http2", "num_packets", "num_bytes"]


def with_connection(decoded: DataFrame) -> DataFrame:
    """Add ``src`` and ``dst`` (address and port) and ``connection`` to decoded packets.

    Rows without both addresses are left out.
    """
    ends = {
        "src": F.struct(F.col("ip_src").alias("ip"), F.col("src_port").alias("port")),
        "dst": F.struct(F.col("ip_dst").alias("ip"), F.col("dst_port").alias("port")),
    }
    both = F.struct(
        "l4_proto", F.least("src", "dst").alias("low"), F.greatest("src", "dst").alias("high")
    )
    return decoded.withColumns(ends).withColumn("connection", F.when(_has_addresses(), both))


def _has_addresses():
    return F.col("ip_src").isNotNull() & F.col("ip_dst").isNotNull()


def in_connections(packets: DataFrame, *columns: str) -> DataFrame:
    """One row per packet that belongs to a connection: its key, then ``columns``.

    ``columns`` may name decoded fields, TLS flags, ``src`` and ``dst``.
    """
    view = with_connection(with_tls_flags(decode(packets))).select("path", "pkt_idx", "connection", *columns)
    return fence(dedup(view)).where(F.col("connection").isNotNull())


def named_by_first_packet(flows: DataFrame) -> list:
    """The columns that name a connection: the endpoints as its ``first`` packet has them."""
    return [
        F.col("path"),
        F.col("first.src.ip").alias("ip_src"),
        F.col("first.src.port").alias("src_port"),
        F.col("first.dst.ip").alias("ip_dst"),
        F.col("first.dst.port").alias("dst_port"),
        F.col("connection.l4_proto").alias("l4_proto"),
    ]


def connection_features(packets: DataFrame, seq_len: int = SEQ_LEN, min_packets: int = 1) -> DataFrame:
    """One flow record per connection with at least ``min_packets`` packets, without a label.

    The endpoints are those of the connection's first packet in file order, whose sender
    defines the forward direction.
    """
    distinct = in_connections(
        packets, "ts_us", "frame_len", "size", "src", "dst", "has_tls", "has_h1", "has_h2"
    )
    totals = flow_totals(distinct, CONNECTION_KEY).where(F.col("num_packets") >= min_packets)
    sequences = flow_sequences(distinct, seq_len, CONNECTION_KEY, keep_first=True)
    flows = totals.join(sequences, list(CONNECTION_KEY))
    return flows.select(*named_by_first_packet(flows), *CONNECTION_RECORD)
