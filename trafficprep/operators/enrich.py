"""Merge per-packet attributes returned by a function into existing attributes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficprep.operators.decode import dedup, decode, with_endpoints
from trafficprep.operators.tls import with_tls_flags

PacketFunction = Callable[[DataFrame], dict[str, Column]]


def enrich(df: DataFrame, fields: dict[str, Column], keep: list[str]) -> DataFrame:
    """Keep ``keep`` columns and merge ``fields``: a returned field replaces one of the same name."""
    kept = [F.col(c) for c in keep if c not in fields]
    added = [col.alias(name) for name, col in fields.items()]
    return df.select(*kept, *added)


def destination_and_tls(decoded: DataFrame) -> dict[str, Column]:
    """Example packet function: the IP destination and the TLS flag of each packet."""
    return {"dst": F.col("ip_dst"), "has_tls": F.col("has_tls")}


def enrich_packets(packets: DataFrame, function: PacketFunction = destination_and_tls) -> DataFrame:
    """Endpoint attributes (path, pkt_idx, src, dst) merged with what ``function`` returns.

    ``function`` receives the decoded packets and returns named Columns, so the merge is
    one projection evaluated in the JVM.
    """
    decoded = with_tls_flags(with_endpoints(decode(packets)))
    fields = function(decoded)
    out = enrich(decoded, fields, ["path", "pkt_idx", "src", "dst"])
    return dedup(out)
