"""Packet filters used by the packet dataset and the size histogram.

Each filter is a Column predicate over decoded packets, so several of them fuse into
one ``Filter`` in the physical plan.  NULL-safe forms keep packets whose fields are
unknown (no IP, cut headers, later fragments) exactly as the rules say.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficprep.operators.decode import FILTER_FIELDS, TCP, UDP, dedup, decoded
from trafficprep.operators.decode import duckdb_decoded_packets as decoded_sql

DNS_PORTS = (53,)


def is_dns() -> Column:
    """UDP with a DNS port on either side; NULL ports count as not DNS."""
    ports = F.col("src_port").isin(*DNS_PORTS) | F.col("dst_port").isin(*DNS_PORTS)
    return F.coalesce((F.col("l4_proto") == UDP) & ports, F.lit(False))


def not_dns() -> Column:
    return ~is_dns()


def not_empty_tcp(count_padding: bool = True) -> Column:
    """Non-TCP, or TCP with bytes after its header.

    By default Ethernet padding counts as payload, so a bare ACK padded to 60 bytes is
    kept; ``count_padding=False`` drops it too (needs ``padding_len``).
    """
    is_tcp = F.col("l4_proto").eqNullSafe(TCP)
    payload = F.col("payload_len") if count_padding else F.col("payload_len") - F.col("padding_len")
    return ~is_tcp | F.coalesce(payload > 0, F.lit(False))


def is_ip() -> Column:
    return F.col("ip_version").isin(4, 6)


def relevant(count_padding: bool = True) -> Column:
    """Packets the packet dataset and the histogram use."""
    return is_ip() & not_dns() & not_empty_tcp(count_padding)


def _filter_view(packets: DataFrame, *extra: str) -> DataFrame:
    return decoded(packets, "path", "pkt_idx", *FILTER_FIELDS, *extra)


def drop_dns(packets: DataFrame) -> DataFrame:
    return dedup(_filter_view(packets).where(not_dns()).select("path", "pkt_idx"))


def drop_empty_tcp(packets: DataFrame, count_padding: bool = True) -> DataFrame:
    view = _filter_view(packets, "padding_len")
    return dedup(view.where(not_empty_tcp(count_padding)).select("path", "pkt_idx"))


def keep_ip(packets: DataFrame) -> DataFrame:
    return dedup(_filter_view(packets).where(is_ip()).select("path", "pkt_idx", "ip_version"))


def relevant_packets(packets: DataFrame) -> DataFrame:
    """(path, pkt_idx, size) of every distinct relevant packet, whatever its flow's size."""
    return dedup(_filter_view(packets, "size").where(relevant()).select("path", "pkt_idx", "size"))


# The filters stated in DuckDB SQL over the packets table, with the shared decoding CTE.
DROP_DNS_SQL = decoded_sql() + "SELECT path, pkt_idx FROM d WHERE NOT is_dns"
DROP_EMPTY_TCP_SQL = decoded_sql() + "SELECT path, pkt_idx FROM d WHERE NOT empty_tcp"
KEEP_IP_SQL = decoded_sql() + "SELECT path, pkt_idx, ip_version FROM d WHERE ip_version IN (4, 6)"
RELEVANT_PACKETS_SQL = decoded_sql() + (
    "SELECT path, pkt_idx, size FROM d WHERE ip_version IN (4, 6) AND NOT is_dns AND NOT empty_tcp"
)
