"""Copies of captured packets that can be shared.

Addresses become pseudonyms, payload and IPv4 options become zero, and checksums no longer tell
what was there; lengths, ports and the other header fields stay, so flow records of the copy
equal those of the original.

A pseudonym keeps subnets together: two addresses share as many leading bits as before.  Each bit
is flipped or kept by a keyed hash of the bits before it.  Without the secret the mapping can't
be computed; with the same secret, other captures get the same pseudonyms.

Frames are put together by Spark expressions; only addresses reach Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficprep.functions.binary import bytes_at, u8, u16
from trafficprep.operators.decode import ETHERNET, LINUX_COOKED, TCP, UDP, decode, dedup, fence, vlan_tags

#: Kinds of addresses, each with a mapping of its own.
MAC, IPV4, IPV6 = 0, 4, 6
_REMEMBERED = 1 << 16


def pseudonym_maker(secret: bytes):
    """A function of (kind, address) that gives the address its pseudonym of equal length.

    The first bytes of a pseudonym depend on the first bytes of the address only, so an address
    that is cut short gets the beginning of its pseudonym.
    """
    from functools import lru_cache
    from hashlib import blake2b

    key = blake2b(secret).digest()

    @lru_cache(_REMEMBERED)
    def coins(kind: int, before: bytes) -> int:
        """A coin for each beginning of the next byte: 1, 1x, 1xy, ... name them."""
        return int.from_bytes(blake2b(bytes([kind]) + before, key=key, digest_size=32).digest())

    @lru_cache(_REMEMBERED)
    def pseudonym(kind: int, address: bytes) -> bytes:
        out = bytearray()
        for i, byte in enumerate(address):
            thrown, new = coins(kind, address[:i]), 0
            for left in range(8, 0, -1):
                beginning = (256 | byte) >> left
                new = new << 1 | (byte >> (left - 1) & 1) ^ (thrown >> beginning & 1)
            out.append(new)
        return bytes(out)

    return pseudonym


def _pseudonyms(secret: bytes):
    makers = []  # filled by each worker for itself

    @F.pandas_udf("binary")
    def of(kind, address):
        import pandas as pd

        if not makers:
            makers.append(pseudonym_maker(secret))
        return pd.Series([None if a is None else makers[0](int(k), bytes(a)) for k, a in zip(kind, address)], dtype=object)

    return of


def _two_bytes(number: Column) -> Column:
    return F.unhex(F.lpad(F.hex(number), 4, F.lit("0")))


def _ipv4_checksum(header: Column) -> Column:
    """The checksum of a 20-byte header whose own checksum field is left out; options are zero."""
    total = sum((u16(header, at) for at in (0, 2, 4, 6, 8, 12, 14, 16, 18)), F.lit(0))
    for _ in range(2):
        total = total % 0x10000 + F.shiftright(total, 16)
    return _two_bytes(F.lit(0xFFFF) - total)


def _part(column: Column) -> Column:
    return F.coalesce(column, F.lit(b""))


def anonymised_packets(packets: DataFrame, secret: bytes) -> DataFrame:
    """Each packet once, with all its columns; ``frame`` keeps its length but tells no address or payload.

    MAC and IP addresses get pseudonyms by ``secret``.  Headers up to TCP or UDP stay otherwise;
    what follows the last known header is zero.  An IPv4 checksum fits its new header (0 where that is
    cut short), TCP and UDP checksums are 0.  Frames of unknown link types are all zero.
    """
    if not secret:
        raise ValueError("a secret is needed")
    columns = packets.columns
    frame, link, l3, l4 = (F.col(c) for c in ("frame", "link_type", "l3_offset", "l4_offset"))
    version, proto = F.col("ip_version"), F.col("l4_proto")
    v4, v6 = version == 4, version == 6
    known = fence(
        dedup(
            decode(packets)
            .withColumn("link_len", F.when(link == ETHERNET, 14 + 4 * vlan_tags(frame)).when(link == LINUX_COOKED, 16).otherwise(0))
            .select(*columns, "link_len", "l3_offset", "ip_version", "ip_header_len", "l4_proto", "l4_offset")
        )
    )
    # The cooked header states how long its one address is.
    cooked = F.least(F.coalesce(u16(frame, 4), F.lit(0)), F.lit(8))
    pseudonym = _pseudonyms(bytes(secret))
    kind, width = F.when(v4, IPV4).otherwise(IPV6), F.when(v4, 4).otherwise(16)
    ip_at = l3 + F.when(v4, 12).otherwise(8)
    first_mac = F.when(link == ETHERNET, bytes_at(frame, 0, 6)).when(link == LINUX_COOKED, bytes_at(frame, 6, cooked))
    named = known.withColumns(
        {
            "_mac1": pseudonym(F.lit(MAC), first_mac),
            "_mac2": pseudonym(F.lit(MAC), F.when(link == ETHERNET, bytes_at(frame, 6, 6))),
            "_src": pseudonym(kind, F.when(version.isNotNull(), bytes_at(frame, ip_at, width))),
            "_dst": pseudonym(kind, F.when(version.isNotNull(), bytes_at(frame, ip_at + width, width))),
        }
    )
    mac1, mac2, src, dst = (F.col(c) for c in ("_mac1", "_mac2", "_src", "_dst"))
    link_header = F.when(
        link == ETHERNET, F.concat(mac1, mac2, bytes_at(frame, 12, F.col("link_len") - 12))
    ).when(link == LINUX_COOKED, F.concat(bytes_at(frame, 0, 6), mac1, bytes_at(frame, 6 + cooked, 10 - cooked)))
    plain = F.concat(bytes_at(frame, l3, 10), F.lit(bytes(2)), src, dst)
    whole = (F.col("ip_header_len") >= 20) & (F.length(frame) >= l3 + F.col("ip_header_len"))
    between = F.coalesce(l4 - l3 - 40, F.length(frame))
    named = named.withColumns({"_link": _part(link_header), "_plain": F.when(v4, plain)})
    summed = F.when(whole, _ipv4_checksum(F.col("_plain"))).otherwise(F.lit(bytes(2)))
    v4_header = F.concat(bytes_at(F.col("_plain"), 0, 10), summed, bytes_at(F.col("_plain"), 12, 8))
    v4_header = F.rpad(v4_header, F.greatest(F.coalesce("ip_header_len", F.lit(20)), F.lit(20)), F.lit(b"\x00"))
    v6_header = F.concat(bytes_at(frame, l3, 8), src, dst, bytes_at(frame, l3 + 40, between))
    tcp_len = F.greatest(F.coalesce(F.shiftright(u8(frame, l4 + 12), 4) * 4, F.lit(20)), F.lit(20))
    transport = F.when(
        proto == TCP, F.concat(bytes_at(frame, l4, 16), F.lit(bytes(2)), bytes_at(frame, l4 + 18, tcp_len - 18))
    ).when(proto == UDP, F.concat(bytes_at(frame, l4, 6), F.lit(bytes(2))))
    transport = F.when(F.col("ip_header_len") >= 20, transport)
    headers = F.concat("_link", _part(F.when(v4, v4_header).when(v6, v6_header)), _part(transport))
    shared = F.rpad(headers, F.length(frame), F.lit(b"\x00"))
    return named.select(*[shared.alias("frame") if c == "frame" else F.col(c) for c in columns])
