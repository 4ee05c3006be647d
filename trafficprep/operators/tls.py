"""TLS flags and ALPN names read from handshake packets, without reassembly.

A packet is TLS when it is TCP on a TLS port with payload beyond any Ethernet padding.
A hello is a TLS packet whose payload starts with a handshake record (type 22) whose
first message is a ClientHello (1) or ServerHello (2).  ALPN names come from extension
16 of that first message.  The parse is a chain of native expressions; the two loops
(over extensions, then over names) are ``aggregate`` calls that only run on hello rows,
and each is bounded by the byte length it walks, so no hello is cut off early.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficprep.functions.binary import u8, u16, u24
from trafficprep.functions.cache import per_session
from trafficprep.operators.decode import TCP, decode, dedup, fence

TLS_PORTS = (443,)
_STOP = 1 << 30


def has_tls() -> Column:
    ports = F.col("src_port").isin(*TLS_PORTS) | F.col("dst_port").isin(*TLS_PORTS)
    payload_beyond_padding = F.coalesce(F.col("payload_len"), F.lit(0)) > F.col("padding_len")
    return F.coalesce((F.col("l4_proto") == TCP) & ports & payload_beyond_padding, F.lit(False))


def _seq(n: Column) -> Column:
    """1..n, or an empty array when n < 1 (``sequence(1, 0)`` would count down)."""
    return F.when(n >= 1, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))


@per_session
def _hello_steps():
    """The column steps of :func:`with_hello`, in order."""
    steps = []
    frame, p = F.col("frame"), F.col("payload_offset")
    steps.append({"has_tls": has_tls()})
    hs_type = u8(frame, p + 5)
    is_hello = F.col("has_tls") & (u8(frame, p) == 22) & hs_type.isin(1, 2)
    steps.append({"hello": F.when(is_hello, F.when(hs_type == 2, "server").otherwise("client"))})

    hello = F.col("hello")
    body = p + 9
    steps.append(
        {
            "_msg_end": F.when(hello.isNotNull(), body + u24(frame, p + 6)),
            "_after_sid": F.when(hello.isNotNull(), body + 35 + u8(frame, body + 34)),
        }
    )
    c = F.col("_after_sid")
    after_suites = c + 2 + u16(frame, c)
    steps.append(
        {
            "_ext_at": F.when(hello == "server", c + 3).when(
                hello == "client", after_suites + 1 + u8(frame, after_suites)
            )
        }
    )
    ext_at, msg_end = F.col("_ext_at"), F.col("_msg_end")
    has_ext_block = (ext_at + 2 <= msg_end) & u16(frame, ext_at).isNotNull()
    steps.append(
        {
            "_ext_start": F.when(has_ext_block, ext_at + 2),
            "_ext_end": F.when(has_ext_block, F.least(ext_at + 2 + u16(frame, ext_at), msg_end)),
        }
    )
    ext_start, ext_end = F.col("_ext_start"), F.col("_ext_end")

    def find_alpn(acc: Column, _i: Column) -> Column:
        pos = acc["pos"]
        etype, elen = u16(frame, pos), u16(frame, pos + 2)
        readable = (acc["alpn"] < 0) & (pos + 4 <= ext_end) & elen.isNotNull()
        found = F.struct(pos.alias("pos"), (pos + 4).alias("alpn"), (pos + 4 + elen).alias("alpn_end"))
        skip = F.struct((pos + 4 + elen).alias("pos"), acc["alpn"].alias("alpn"), acc["alpn_end"].alias("alpn_end"))
        return F.when(readable & (etype == 16), found).when(readable, skip).otherwise(acc)

    start = F.struct(ext_start.alias("pos"), F.lit(-1).alias("alpn"), F.lit(-1).alias("alpn_end"))
    ext = F.aggregate(_seq(F.floor((ext_end - ext_start) / 4).cast("int")), start, find_alpn)
    steps.append({"_alpn_ext": F.when(ext_start.isNotNull(), ext)})
    alpn, alpn_end = F.col("_alpn_ext")["alpn"], F.col("_alpn_ext")["alpn_end"]
    steps.append(
        {
            "_names_start": F.when(alpn >= 0, alpn + 2),
            "_names_end": F.when(
                alpn >= 0, F.least(alpn + 2 + u16(frame, alpn), alpn_end, F.length(frame))
            ),
        }
    )
    q0, lend = F.col("_names_start"), F.col("_names_end")

    def take_name(acc: Column, _i: Column) -> Column:
        q = acc["q"]
        n = u8(frame, q)
        fits = (q < lend) & (q + 1 + n <= lend)
        name = F.decode(F.substring(frame, q + 2, n), "ISO-8859-1")
        return F.when(
            fits,
            F.struct((q + 1 + n).alias("q"), F.array_append(acc["names"], name).alias("names")),
        ).otherwise(F.struct(F.lit(_STOP).alias("q"), acc["names"].alias("names")))

    empty = F.array().cast("array<string>")
    names = F.aggregate(
        _seq(lend - q0), F.struct(q0.alias("q"), empty.alias("names")), take_name
    )["names"]
    steps.append(
        {
            "alpn": F.when(hello.isNull(), F.lit(None).cast("array<string>"))
            .when(q0.isNull(), empty)
            .otherwise(names)
        }
    )
    return steps


_HELLO_TEMPORARIES = (
    "_msg_end", "_after_sid", "_ext_at", "_ext_start", "_ext_end", "_alpn_ext",
    "_names_start", "_names_end",
)


def with_hello(df: DataFrame) -> DataFrame:
    """Add ``has_tls``, ``hello`` ('server', 'client' or NULL) and ``alpn`` (names or NULL)."""
    for step in _hello_steps():
        df = df.withColumns(step)
    return df.drop(*_HELLO_TEMPORARIES)


def with_tls_flags(df: DataFrame) -> DataFrame:
    """Add ``has_tls``, ``has_h1``, ``has_h2`` (never NULL) plus ``hello`` and ``alpn``.

    ``has_h1``: a ServerHello chose a name starting with ``http/1``.  ``has_h2``: a
    ServerHello chose a name containing ``h2`` (so ``h2c`` counts).  Client offers set
    neither flag.
    """
    return with_hello(df).withColumns(_flag_columns())


@per_session
def _flag_columns():
    server = F.col("hello") == "server"
    h1 = server & F.exists("alpn", lambda x: x.startswith("http/1"))
    h2 = server & F.exists("alpn", lambda x: x.contains("h2"))
    return {"has_h1": F.coalesce(h1, F.lit(False)), "has_h2": F.coalesce(h2, F.lit(False))}


def packet_tls_flags(packets: DataFrame) -> DataFrame:
    flags = with_tls_flags(decode(packets))
    return dedup(flags.select("path", "pkt_idx", "has_tls", "has_h1", "has_h2"))


def alpn_protocols(packets: DataFrame) -> DataFrame:
    """One row per hello packet: (path, pkt_idx, hello, names)."""
    hellos = fence(with_hello(decode(packets)).select("path", "pkt_idx", "hello", "alpn"))
    hellos = hellos.where(F.col("hello").isNotNull())
    return dedup(hellos.select("path", "pkt_idx", "hello", F.col("alpn").alias("names")))


def alpn_usage(packets: DataFrame) -> DataFrame:
    """Per name chosen in server hellos: distinct flows and hello packets naming it."""
    chosen = alpn_protocols(packets).where(F.col("hello") == "server")
    per_hello = chosen.select(
        "path", "pkt_idx", F.explode(F.array_distinct("names")).alias("name")
    )
    return per_hello.groupBy("name").agg(
        F.count_distinct("path").alias("num_flows"), F.count("*").alias("num_hellos")
    )
