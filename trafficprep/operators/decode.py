"""Decode link, IP and transport headers of captured frames into flat columns.

Everything here is a native Spark expression over the ``frame`` binary column, so a
decode runs inside whole-stage code generation next to the scan, and only the small
derived columns travel through later shuffles.

Link types: 1 Ethernet (14 bytes plus 4 per 802.1Q tag), 113 Linux cooked (16 bytes,
protocol in bytes 14-15), 101 raw IP (version from the first nibble).  Other link types
carry no IP.  Only the outermost IP header is decoded; for IPv6 a hop-by-hop header is
skipped to find the transport protocol.  A field whose bytes lie past the captured end
is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficprep.functions.cache import per_session
from trafficprep.functions.binary import (
    bytes_from,
    ipv4_text,
    ipv6_compress,
    ipv6_groups,
    ipv6_zero_run,
    mac_text,
    u8,
    u16,
)

ETHERNET, RAW_IP, OTHER_LINK, LINUX_COOKED = 1, 101, 105, 113
TCP, UDP = 6, 17

KEY = ["path", "pkt_idx"]


def vlan_tags(frame: Column) -> Column:
    """Number of stacked 802.1Q tags; the pattern is only matched on tagged frames."""
    run = F.regexp_extract(F.hex(bytes_from(frame, F.lit(12))), r"^((?:8100[0-9A-F]{4})*+)", 1)
    tagged = u16(frame, 12) == 0x8100
    return F.when(tagged, (F.length(run) / 8).cast("int")).otherwise(F.lit(0))


@per_session
def _link_columns():
    frame, link = F.col("frame"), F.col("link_type")
    tags = F.col("_tags")
    eth_type = u16(frame, 12 + 4 * tags)
    sll_type = u16(frame, 14)
    first_nibble = F.shiftright(u8(frame, 0), 4)

    def by_ethertype(t: Column) -> Column:
        return F.when(t == 0x0800, 4).when(t == 0x86DD, 6)

    ip_version = (
        F.when(link == ETHERNET, by_ethertype(eth_type))
        .when(link == LINUX_COOKED, by_ethertype(sll_type))
        .when(link == RAW_IP, F.when(first_nibble.isin(4, 6), first_nibble))
    )
    l3_offset = (
        F.when(link == ETHERNET, 14 + 4 * tags)
        .when(link == LINUX_COOKED, F.lit(16))
        .when(link == RAW_IP, F.lit(0))
    )
    return (
        {"_tags": F.when(link == ETHERNET, vlan_tags(frame))},
        {"frame_len": F.length(frame).cast("int"), "ip_version": ip_version.cast("int")},
        {"l3_offset": F.when(F.col("ip_version").isNotNull(), l3_offset).cast("int")},
    )


def with_link_fields(df: DataFrame) -> DataFrame:
    """Add ``frame_len``, ``l3_offset`` and ``ip_version``."""
    for step in _link_columns():
        df = df.withColumns(step)
    return df.drop("_tags")


@per_session
def _ip_columns():
    frame, l3, ver = F.col("frame"), F.col("l3_offset"), F.col("ip_version")
    ihl = (u8(frame, l3) % 16) * 4
    v4_frag_offset = u16(frame, l3 + 6) % 0x2000
    v4_proto = F.when(v4_frag_offset == 0, u8(frame, l3 + 9))
    v6_next = u8(frame, l3 + 6)
    hbh_len = (u8(frame, l3 + 41) + 1) * 8
    v6_proto = F.when(v6_next == 0, u8(frame, l3 + 40)).otherwise(v6_next)
    v6_l4 = F.when(v6_next == 0, l3 + 40 + hbh_len).otherwise(l3 + 40)
    v4_end = l3 + u16(frame, l3 + 2)
    v6_end = l3 + 40 + u16(frame, l3 + 4)
    datagram_end = F.when(ver == 4, v4_end).when(ver == 6, v6_end)
    first = {
        "ip_header_len": F.when(ver == 4, ihl).when(ver == 6, F.lit(40)).cast("int"),
        "l4_proto": F.when(ver == 4, v4_proto).when(ver == 6, v6_proto).cast("int"),
        "l4_offset": F.when(ver == 4, l3 + ihl).when(ver == 6, v6_l4).cast("int"),
        "padding_len": F.greatest(
            F.coalesce(F.length(frame) - datagram_end, F.lit(0)), F.lit(0)
        ).cast("int"),
        "_src6": F.when(ver == 6, ipv6_groups(frame, l3 + 8)),
        "_dst6": F.when(ver == 6, ipv6_groups(frame, l3 + 24)),
    }
    runs = {"_src6_run": ipv6_zero_run(F.col("_src6")), "_dst6_run": ipv6_zero_run(F.col("_dst6"))}
    text = {
        "ip_src": F.when(ver == 4, ipv4_text(frame, l3 + 12)).when(
            ver == 6, ipv6_compress(F.col("_src6"), F.col("_src6_run"))
        ),
        "ip_dst": F.when(ver == 4, ipv4_text(frame, l3 + 16)).when(
            ver == 6, ipv6_compress(F.col("_dst6"), F.col("_dst6_run"))
        ),
    }
    return first, runs, text


def with_ip_fields(df: DataFrame) -> DataFrame:
    """Add IP header length, transport protocol and offset, addresses and padding."""
    for step in _ip_columns():
        df = df.withColumns(step)
    return df.drop("_src6", "_dst6", "_src6_run", "_dst6_run")


@per_session
def _transport_columns():
    frame, l4, proto = F.col("frame"), F.col("l4_offset"), F.col("l4_proto")
    is_tcp_udp = proto.isin(TCP, UDP)
    tcp_header = F.shiftright(u8(frame, l4 + 12), 4) * 4
    header_len = F.when(proto == TCP, tcp_header).when(proto == UDP, F.lit(8))
    payload_offset = l4 + header_len
    header_complete = F.length(frame) >= payload_offset
    return {
        "src_port": F.when(is_tcp_udp, u16(frame, l4)),
        "dst_port": F.when(is_tcp_udp, u16(frame, l4 + 2)),
        "payload_offset": F.when(header_complete, payload_offset).cast("int"),
        "payload_len": F.when(header_complete, F.length(frame) - payload_offset).cast("int"),
    }


def with_transport_fields(df: DataFrame) -> DataFrame:
    """Add ports, transport header length, payload offset and payload length."""
    return df.withColumns(_transport_columns())


def outer_header_len(link: Column, ip_version: Column, ip_header_len: Column) -> Column:
    """Length of the outermost header: the link header, or the IP header on raw IP."""
    return (
        F.when(link == ETHERNET, F.lit(14))
        .when(link == LINUX_COOKED, F.lit(16))
        .when((link == RAW_IP) & ip_version.isNotNull(), ip_header_len)
        .otherwise(F.lit(0))
    )


def with_size(df: DataFrame) -> DataFrame:
    """``size``: captured length minus the outermost header (never below 0)."""
    hdr = outer_header_len(F.col("link_type"), F.col("ip_version"), F.col("ip_header_len"))
    return df.withColumn(
        "size", F.greatest(F.col("frame_len") - F.coalesce(hdr, F.lit(0)), F.lit(0)).cast("int")
    )


@per_session
def _endpoint_columns(address: str):
    frame, link = F.col("frame"), F.col("link_type")
    has_ports = F.col("src_port").isNotNull() & F.col("dst_port").isNotNull()
    if address == "ip":
        src_addr, dst_addr = F.col("ip_src"), F.col("ip_dst")
    else:
        src_addr = F.when(link == ETHERNET, mac_text(frame, 6)).otherwise(F.col("ip_src"))
        dst_addr = F.when(link == ETHERNET, mac_text(frame, 0)).otherwise(F.col("ip_dst"))

    def with_port(addr: Column, port: Column) -> Column:
        return F.when(has_ports, F.concat(addr, F.lit(":"), port.cast("string"))).otherwise(addr)

    return {"src": with_port(src_addr, F.col("src_port")), "dst": with_port(dst_addr, F.col("dst_port"))}


def with_endpoints(df: DataFrame, address: str = "link") -> DataFrame:
    """``src``, ``dst``: endpoint strings, ``:port`` appended for TCP and UDP.

    ``address="link"`` (the default) takes the outermost addresses: MAC addresses on
    Ethernet, IP addresses on other links.  ``address="ip"`` always takes the IP
    addresses, so two hosts behind one router are told apart.
    """
    if address not in ("link", "ip"):
        raise ValueError("address must be 'link' or 'ip'")
    return df.withColumns(_endpoint_columns(address))


def decode(packets: DataFrame) -> DataFrame:
    """All header columns for every row of a packets table (rows are not deduplicated)."""
    out = with_link_fields(packets)
    out = with_ip_fields(out)
    out = with_transport_fields(out)
    return with_size(out)


def fence(df: DataFrame) -> DataFrame:
    """Evaluate the columns of ``df`` once per row, as they are.

    Decoded fields are chains of expressions over the frame.  A later filter on them
    would be pushed below their projection with every field expression inlined into
    the condition, many times over; emitting the row through a one-element generator
    keeps each field computed once and the generated code small.  Project the columns
    a job needs before fencing, so unused fields are never computed.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


FILTER_FIELDS = ["ip_version", "l4_proto", "src_port", "dst_port", "payload_len"]


def decoded(packets: DataFrame, *columns: str) -> DataFrame:
    """Fenced decode of ``packets`` keeping ``columns`` (duplicates removed, order kept)."""
    keep = list(dict.fromkeys(columns))
    return fence(decode(packets).select(*keep))


DECODED_COLUMNS = [
    "path",
    "pkt_idx",
    "frame_len",
    "ip_version",
    "l4_proto",
    "src_port",
    "dst_port",
    "payload_len",
    "ip_src",
    "ip_dst",
]


def packet_decode(packets: DataFrame) -> DataFrame:
    """One row per distinct (path, pkt_idx) with its decoded header fields."""
    return dedup(decode(packets).select(*DECODED_COLUMNS))


def dedup(df: DataFrame) -> DataFrame:
    """Keep one row per (path, pkt_idx).

    Rows sharing the key are exact copies of one captured frame, so any of them may
    stay.  Call this after projecting to the small columns a job needs, so the
    shuffle on (path, pkt_idx) never carries frame bytes it does not use.

    The explicit hash partitioning on the key is the one shuffle the deduplication
    needs (the aggregate reuses it).  It spreads a hot path over all partitions by
    ``pkt_idx``, and it keeps the decode projection in its own compiled stage instead
    of being folded into the aggregate's generated code.
    """
    return df.repartition(*KEY).dropDuplicates(KEY)


# One row per (path, pkt_idx): repeated rows are exact copies, stated in DuckDB SQL.
PACKET_DEDUP_SQL = """
SELECT DISTINCT path, pkt_idx, ts_us, link_type, wire_len, frame
FROM packets
"""


def _duck_byte(o: str) -> str:
    return f"(CASE WHEN ({o}) >= 0 AND n >= ({o}) + 1 THEN CAST('0x' || substr(x, 2 * ({o}) + 1, 2) AS INTEGER) END)"


def _duck_u16(o: str) -> str:
    return f"(CASE WHEN ({o}) >= 0 AND n >= ({o}) + 2 THEN CAST('0x' || substr(x, 2 * ({o}) + 1, 4) AS INTEGER) END)"


def duckdb_decoded_packets() -> str:
    """DuckDB SQL (a WITH clause) ending in view ``d``: distinct packets with their decoded
    link, IP and transport fields and ``size``, following the same header rules."""
    b, u = _duck_byte, _duck_u16
    return f"""
WITH p AS (SELECT DISTINCT path, pkt_idx, ts_us, link_type, wire_len, frame FROM packets),
h AS (SELECT path, pkt_idx, ts_us, link_type, wire_len, hex(frame) AS x, octet_length(frame) AS n FROM p),
l AS (
    SELECT *, CASE WHEN link_type = 1
        THEN length(regexp_extract(substr(x, 25), '^((8100[0-9A-F]{{4}})*)', 1)) // 8 END AS tags
    FROM h
),
v AS (
    SELECT *,
        CASE WHEN link_type = 1 THEN (CASE {u('12 + 4 * tags')} WHEN 2048 THEN 4 WHEN 34525 THEN 6 END)
             WHEN link_type = 113 THEN (CASE {u('14')} WHEN 2048 THEN 4 WHEN 34525 THEN 6 END)
             WHEN link_type = 101 THEN (CASE {b('0')} // 16 WHEN 4 THEN 4 WHEN 6 THEN 6 END) END AS ip_version,
        CASE WHEN link_type = 1 THEN 14 + 4 * tags WHEN link_type = 113 THEN 16
             WHEN link_type = 101 THEN 0 END AS l3
    FROM l
),
ip AS (
    SELECT *,
        CASE WHEN ip_version = 4 THEN ({b('l3')} % 16) * 4 WHEN ip_version = 6 THEN 40 END AS ihl,
        CASE WHEN ip_version = 4 THEN (CASE WHEN {u('l3 + 6')} % 8192 = 0 THEN {b('l3 + 9')} END)
             WHEN ip_version = 6 THEN (CASE WHEN {b('l3 + 6')} = 0 THEN {b('l3 + 40')} ELSE {b('l3 + 6')} END)
        END AS l4_proto,
        CASE WHEN ip_version = 4 THEN l3 + ({b('l3')} % 16) * 4
             WHEN ip_version = 6 THEN (CASE WHEN {b('l3 + 6')} = 0 THEN l3 + 40 + ({b('l3 + 41')} + 1) * 8 ELSE l3 + 40 END)
        END AS l4
    FROM v
),
tr AS (
    SELECT *,
        CASE WHEN l4_proto IN (6, 17) THEN {u('l4')} END AS src_port,
        CASE WHEN l4_proto IN (6, 17) THEN {u('l4 + 2')} END AS dst_port,
        CASE WHEN l4_proto = 6 THEN ({b('l4 + 12')} // 16) * 4 WHEN l4_proto = 17 THEN 8 END AS thl
    FROM ip
),
d AS (
    SELECT *,
        CASE WHEN n >= l4 + thl THEN n - (l4 + thl) END AS payload_len,
        greatest(n - CASE WHEN link_type = 1 THEN 14 WHEN link_type = 113 THEN 16
                          WHEN link_type = 101 AND ip_version IS NOT NULL THEN coalesce(ihl, 0)
                          ELSE 0 END, 0) AS size,
        coalesce(l4_proto = 17 AND (src_port = 53 OR dst_port = 53), false) AS is_dns,
        l4_proto IS NOT DISTINCT FROM 6 AND NOT coalesce(n >= l4 + thl AND n - (l4 + thl) > 0, false) AS empty_tcp
    FROM tr
)
"""
