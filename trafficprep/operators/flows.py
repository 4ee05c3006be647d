"""Per-flow features: one capture path is one flow, its packets ordered by ``pkt_idx``.

Plan shape (and why it holds when one path holds a large share of all packets):

1. Frames are decoded map-side into a few small columns per packet.
2. Repeated rows are removed by an aggregate on (path, pkt_idx).  That key spreads a
   hot path over all reducers, and frames never enter the shuffle.
3. Totals and TLS flags are partial aggregates on ``path``: each map task sends one
   row per path, however many packets the path has.
4. The first packets of each flow come from ``row_number() <= k`` over ``path``
   ordered by ``pkt_idx``, which Spark plans as a ``WindowGroupLimit``: every map task
   keeps at most k rows per path before the shuffle, so a hot path costs k rows per
   map task, never its full length.
5. The bounded heads (at most ``k`` rows each) are collected per path and turned into
   fixed-length arrays, then joined to the totals on the shared ``path`` partitioning.

The functions take the columns that make a flow as ``by``, so that captures can also be cut
into time windows here, or into connections (:mod:`~trafficprep.operators.connections`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficprep.functions.arrays import fixed_length_array
from trafficprep.functions.cache import per_session
from trafficprep.operators.decode import decode, dedup, fence, with_endpoints
from trafficprep.operators.labels import require_label, with_label
from trafficprep.operators.tls import with_tls_flags

SEQ_LEN = 30
MIN_PACKETS = 10
PAYLOAD_SEQ_LEN = 784
FLOW_KEY = ("path",)


def packet_features(packets: DataFrame, address: str = "link") -> DataFrame:
    """Small per-packet columns every flow feature is built from (rows not deduplicated)."""
    d = with_endpoints(with_tls_flags(decode(packets)), address)
    return d.select(
        "path",
        "pkt_idx",
        "ts_us",
        "frame_len",
        "size",
        "src",
        "dst",
        "payload_len",
        "has_tls",
        "has_h1",
        "has_h2",
    )


def distinct_features(packets: DataFrame, address: str = "link") -> DataFrame:
    """Per-packet features, one row per (path, pkt_idx), for jobs with several branches.

    The fence after the deduplication keeps every branch of a job (totals, first
    packets) on the same columns below it, so they share one scan, one decode and
    one deduplicating shuffle instead of each pruning its own copy.  A job with one
    branch uses :func:`pruned_features`, which computes only what that branch reads.
    """
    return fence(pruned_features(packets, address))


def pruned_features(packets: DataFrame, address: str = "link") -> DataFrame:
    """Per-packet features, one row per (path, pkt_idx); unused columns are never computed."""
    return dedup(packet_features(packets, address))


def flow_totals(distinct: DataFrame, by: Sequence[str] = FLOW_KEY) -> DataFrame:
    """(*by, num_packets, num_bytes, tls, https, http2) over all distinct packets."""
    return distinct.groupBy(*by).agg(
        F.count("*").alias("num_packets"),
        F.sum("frame_len").cast("bigint").alias("num_bytes"),
        F.max(F.col("has_tls").cast("int")).alias("tls"),
        F.max(F.col("has_h1").cast("int")).alias("https"),
        F.max(F.col("has_h2").cast("int")).alias("http2"),
    )


def first_packets(distinct: DataFrame, n: int, fields: Sequence[str], by: Sequence[str] = FLOW_KEY) -> DataFrame:
    """(*by, head): the first ``n`` distinct packets of each flow as a pkt_idx-sorted array."""
    w = Window.partitionBy(*by).orderBy("pkt_idx")
    ranked = distinct.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n)
    head = F.array_sort(F.collect_list(F.struct("pkt_idx", *fields)))
    return ranked.groupBy(*by).agg(head.alias("head"))


def _sizes(head: Column, n: int) -> Column:
    return fixed_length_array(F.transform(F.slice(head, 1, n), lambda x: x["size"]), n, 0)


def _directions(head: Column, n: int) -> Column:
    first = F.get(head, 0)

    def direction(x: Column) -> Column:
        same = x["src"].eqNullSafe(first["src"]) & x["dst"].eqNullSafe(first["dst"])
        return F.when(same, 1).otherwise(-1)

    return fixed_length_array(F.transform(F.slice(head, 1, n), direction), n, 0)


def _gaps(head: Column, n: int) -> Column:
    later = F.slice(head, 2, n)
    gaps = F.transform(later, lambda x, i: (x["ts_us"] - F.get(head, i)["ts_us"]) / F.lit(1e6))
    return fixed_length_array(gaps, n, 0.0)


# Each sequence of a flow record: how it is built, and the packet fields it reads.
_SEQUENCES = {
    "sizes": (_sizes, ["size"]),
    "directions": (_directions, ["src", "dst"]),
    "gaps": (_gaps, ["ts_us"]),
}


@per_session
def _sequence_columns(n: int, names: tuple[str, ...]) -> list[Column]:
    return [_SEQUENCES[name][0](F.col("head"), n).alias(name) for name in names]


def flow_sequences(
    distinct: DataFrame,
    n: int = SEQ_LEN,
    by: Sequence[str] = FLOW_KEY,
    names: Sequence[str] = tuple(_SEQUENCES),
    keep_first: bool = False,
) -> DataFrame:
    """(*by, *names): arrays of exactly ``n`` from the first n+1 packets of each flow.

    ``keep_first`` adds ``first``, the flow's first packet, with the fields that the
    sequences read.
    """
    fields = [field for name in names for field in _SEQUENCES[name][1]]
    heads = first_packets(distinct, n + 1, fields, by)
    first = [F.get("head", 0).alias("first")] if keep_first else []
    return heads.select(*by, *_sequence_columns(n, tuple(names)), *first)


def labelled(flows: DataFrame, classes: DataFrame, min_packets: int, longest_label: bool = False, on_unknown: str = "fail") -> DataFrame:
    """Flows of at least ``min_packets`` packets with the label that their path names.

    A kept path that names no class fails the job; with ``on_unknown="null"`` it is
    kept with a NULL label instead.
    """
    if on_unknown not in ("fail", "null"):
        raise ValueError("on_unknown must be 'fail' or 'null'")
    kept = with_label(flows.where(F.col("num_packets") >= min_packets), classes, longest=longest_label)
    return require_label(kept, F.col("num_packets") >= min_packets) if on_unknown == "fail" else kept


def labelled_totals(packets: DataFrame, classes: DataFrame, min_packets: int = MIN_PACKETS) -> DataFrame:
    """Totals, TLS flags and label of every flow that :func:`flow_features` returns.

    Reports need no sequences, so this ranks no packets and joins nothing; the fields a
    report doesn't read are never decoded.
    """
    return labelled(flow_totals(pruned_features(packets)), classes, min_packets)


FLOW_RECORD = ["sizes", "directions", "gaps", "tls", "https", "http2", "label", "num_packets", "num_bytes"]


def flow_features(
    packets: DataFrame,
    classes: DataFrame,
    seq_len: int = SEQ_LEN,
    min_packets: int = MIN_PACKETS,
    longest_label: bool = False,
    on_unknown: str = "fail",
    address: str = "link",
) -> DataFrame:
    """One labelled record per path with at least ``min_packets`` distinct packets.

    ``on_unknown`` is that of :func:`labelled`; ``address`` is passed to the direction rule
    (see :func:`~trafficprep.operators.decode.with_endpoints`).
    """
    distinct = distinct_features(packets, address)
    totals = flow_totals(distinct).where(F.col("num_packets") >= min_packets)
    flows = totals.join(flow_sequences(distinct, seq_len), "path")
    return labelled(flows, classes, min_packets, longest_label, on_unknown).select("path", *FLOW_RECORD)


def flow_features_by_window(
    packets: DataFrame,
    classes: DataFrame,
    seconds: int = 600,
    seq_len: int = SEQ_LEN,
    min_packets: int = MIN_PACKETS,
    on_unknown: str = "fail",
) -> DataFrame:
    """Flow records of each path cut into time windows, so a capture of many hours gives many.

    Windows of ``seconds`` are aligned to the epoch and hold the packets whose own time
    falls into them; ``window_start_us`` names them.  Within a window the record is that
    of :func:`flow_features`: packets stay in file order, and the window's first packet
    defines the forward direction.  A busy path is spread over its windows, and each
    window is aggregated like a path there.
    """
    width = F.lit(seconds * 1_000_000)
    windowed = packet_features(packets).withColumn("window_start_us", F.col("ts_us") - F.pmod("ts_us", width))
    distinct = fence(dedup(windowed))
    by = ["path", "window_start_us"]
    totals = flow_totals(distinct, by).where(F.col("num_packets") >= min_packets)
    flows = totals.join(flow_sequences(distinct, seq_len, by), by)
    return labelled(flows, classes, min_packets, on_unknown=on_unknown).select(*by, *FLOW_RECORD)


def first_packet(packets: DataFrame) -> DataFrame:
    """(path, pkt_idx, src, dst) of each path's first packet in file order."""
    d = dedup(with_endpoints(decode(packets)).select("path", "pkt_idx", "src", "dst"))
    first = d.groupBy("path").agg(F.min_by(F.struct("pkt_idx", "src", "dst"), "pkt_idx").alias("f"))
    return first.select("path", "f.pkt_idx", "f.src", "f.dst")


def payload_lengths(packets: DataFrame, n: int = PAYLOAD_SEQ_LEN) -> DataFrame:
    """(path, lengths): payload_len (NULL as 0) of the first ``n`` packets, unpadded.

    The per-map-task limit that keeps hot flows cheap applies while ``n`` is within
    ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default).
    """
    d = dedup(decode(packets).select("path", "pkt_idx", "payload_len"))
    if n <= 0:
        return d.select("path").distinct().withColumn("lengths", F.array().cast("array<int>"))
    heads = first_packets(d, n, ["payload_len"])
    lengths = F.transform("head", lambda x: F.coalesce(x["payload_len"], F.lit(0)))
    return heads.select("path", lengths.alias("lengths"))


def first_n_relevant(relevant: DataFrame, n: int = SEQ_LEN) -> DataFrame:
    """(path, pkt_idx, rank) for the first ``n`` relevant packets of each path."""
    w = Window.partitionBy("path").orderBy("pkt_idx")
    ranked = relevant.select("path", "pkt_idx").withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= n).select("path", "pkt_idx", F.col("rank").cast("int"))


# Packet counts and captured bytes per path over distinct packets, stated in DuckDB SQL.
FLOW_TOTALS_SQL = """
SELECT path, CAST(count(*) AS BIGINT) AS num_packets,
       CAST(sum(octet_length(frame)) AS BIGINT) AS num_bytes
FROM (SELECT DISTINCT path, pkt_idx, frame FROM packets)
GROUP BY path
"""

# Paths with at least 10 distinct packets, stated in DuckDB SQL.
DROP_TINY_FLOWS_SQL = """
SELECT path, CAST(count(*) AS BIGINT) AS num_packets
FROM (SELECT DISTINCT path, pkt_idx FROM packets)
GROUP BY path
HAVING count(*) >= 10
"""


def _duck_decoded() -> str:
    from trafficprep.operators.decode import duckdb_decoded_packets

    return duckdb_decoded_packets() + """,
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY pkt_idx) AS rn,
           lead(ts_us) OVER (PARTITION BY path ORDER BY pkt_idx) AS next_ts
    FROM d
)
"""


# First 30 sizes per path, zero-padded, stated in DuckDB SQL.
SIZE_SEQUENCE_SQL = _duck_decoded() + """
SELECT path, list_resize(list(size ORDER BY pkt_idx) FILTER (WHERE rn <= 30), 30, 0) AS sizes
FROM ranked GROUP BY path
"""

# Gaps in seconds between the first 31 packets per path, zero-padded, in DuckDB SQL.
INTER_ARRIVAL_SEQUENCE_SQL = _duck_decoded() + """
SELECT path,
    list_resize(
        coalesce(list((next_ts - ts_us) / 1e6 ORDER BY pkt_idx) FILTER (WHERE rn <= 30 AND next_ts IS NOT NULL), []),
        30, 0.0) AS gaps
FROM ranked GROUP BY path
"""

# Payload lengths (NULL as 0) of the first 784 packets per path, in DuckDB SQL.
PAYLOAD_LENGTH_SEQUENCE_SQL = _duck_decoded() + """
SELECT path, list(coalesce(payload_len, 0) ORDER BY pkt_idx) FILTER (WHERE rn <= 784) AS lengths
FROM ranked GROUP BY path
"""

# First 30 payload lengths per path, cut or zero-padded to exactly 30, in DuckDB SQL.
FIXED_LENGTH_ARRAY_SQL = _duck_decoded() + """
SELECT path, list_resize(list(coalesce(payload_len, 0) ORDER BY pkt_idx) FILTER (WHERE rn <= 30), 30, 0) AS arr
FROM ranked GROUP BY path
"""

# Rank of each of the first 30 relevant packets per path, in DuckDB SQL.
FIRST_N_PACKETS_SQL = _duck_decoded() + """
, rel AS (
    SELECT path, pkt_idx, row_number() OVER (PARTITION BY path ORDER BY pkt_idx) AS rank
    FROM d WHERE ip_version IN (4, 6) AND NOT is_dns AND NOT empty_tcp
)
SELECT path, pkt_idx, CAST(rank AS INTEGER) AS rank FROM rel WHERE rank <= 30
"""
