"""What captures miss: bytes of TCP streams that were sent, sent again or never captured.

A direction is all packets of a path from one address and port to another, in file order.  Its
SYNs cut it into streams.  Sequence numbers wrap, so each packet is placed relative to the one
before it; the sum of those steps is its position.

Both the steps and the SYN count run along a whole direction, which may hold a large share of
all packets.  So they are summed in two levels: within chunks of consecutive packet indexes,
then over one row per chunk.  Bytes that several packets cover are counted block by block of the
position axis.  No task handles a whole direction or stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficprep.functions.binary import u8, u16, uint
from trafficprep.operators.connections import with_connection
from trafficprep.operators.decode import TCP, decode, dedup, fence

DIRECTION = ["path", "src", "dst"]
#: Packet indexes of a chunk, and positions of a block.
CHUNK, BLOCK = 1 << 16, 1 << 22
FIN, SYN, RST = 1, 2, 4
_HEADER = 20


def _step(number: Column, before: Column) -> Column:
    """Signed distance between two sequence numbers less than 2^31 apart; 0 without a number before."""
    ahead = F.pmod(number - before, F.lit(1 << 32))
    return F.coalesce(F.when(ahead >= 1 << 31, ahead - (1 << 32)).otherwise(ahead), F.lit(0))


def tcp_headers(packets: DataFrame) -> DataFrame:
    """(path, src, dst, pkt_idx, seq, syn, fin, data): TCP packets with a whole basic header, without RST.

    ``data`` is the payload length by the length that the IP header states, captured or not.
    """
    frame, l3, l4 = F.col("frame"), F.col("l3_offset"), F.col("l4_offset")
    end = F.when(F.col("ip_version") == 4, l3 + u16(frame, l3 + 2)).otherwise(l3 + 40 + u16(frame, l3 + 4))
    header = F.shiftright(u8(frame, l4 + 12), 4) * 4
    flags = u8(frame, l4 + 13)
    view = with_connection(decode(packets)).select(
        *DIRECTION,
        "pkt_idx",
        uint(frame, l4 + 4, 4).alias("seq"),
        (flags.bitwiseAND(SYN) > 0).alias("syn"),
        (flags.bitwiseAND(FIN) > 0).alias("fin"),
        F.greatest(end - l4 - header, F.lit(0)).alias("data"),
        (
            (F.col("l4_proto") == TCP)
            & (F.least(header, F.length(frame) - l4) >= _HEADER)
            & (flags.bitwiseAND(RST) == 0)
            & F.col("connection").isNotNull()
        ).alias("counts"),
    )
    return fence(dedup(view)).where("counts").drop("counts")


def in_streams(headers: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """Add ``stream`` (SYNs that opened one so far) and ``at``, the packet's position in its direction."""
    headers = headers.withColumn("chunk", F.col("pkt_idx") - F.pmod("pkt_idx", F.lit(chunk).cast("bigint")))
    inside = Window.partitionBy(*DIRECTION, "chunk").orderBy("pkt_idx")
    so_far = inside.rowsBetween(Window.unboundedPreceding, 0)
    before = inside.rowsBetween(Window.unboundedPreceding, -1)
    syn_seq = F.when(F.col("syn"), F.col("seq"))
    stepped = headers.withColumns(
        {
            "step": _step(F.col("seq"), F.lag("seq").over(inside)),
            "opens": F.coalesce((syn_seq != F.last(syn_seq, ignorenulls=True).over(before)).cast("int"), F.lit(0)),
        }
    )
    local = stepped.withColumns(
        {
            "moved": F.sum("step").over(so_far),
            "opened": F.sum("opens").over(so_far),
            "after_syn": F.max("syn").over(so_far),
        }
    )
    # One row per chunk: what it adds for the chunks after it.
    syn_idx = F.when(F.col("syn"), F.col("pkt_idx"))
    chunks = stepped.groupBy(*DIRECTION, "chunk").agg(
        F.min_by("seq", "pkt_idx").alias("first"),
        F.max_by("seq", "pkt_idx").alias("last"),
        F.min_by("seq", syn_idx).alias("first_syn"),
        F.max_by("seq", syn_idx).alias("last_syn"),
        F.sum("step").alias("all_moved"),
        F.sum("opens").alias("all_opened"),
    )
    along = Window.partitionBy(*DIRECTION).orderBy("chunk")
    earlier = along.rowsBetween(Window.unboundedPreceding, -1)
    syn_before = F.last("last_syn", ignorenulls=True).over(earlier)
    chunks = chunks.withColumns(
        {
            "into": _step(F.col("first"), F.lag("last").over(along)),
            "first_opens": (F.col("first_syn").isNotNull() & ~F.col("first_syn").eqNullSafe(syn_before)).cast("int"),
        }
    )
    base = chunks.select(
        *DIRECTION,
        "chunk",
        "first_opens",
        (F.col("into") + F.coalesce(F.sum(F.col("into") + F.col("all_moved")).over(earlier), F.lit(0))).alias("base_at"),
        F.coalesce(F.sum(F.col("first_opens") + F.col("all_opened")).over(earlier), F.lit(0)).alias("base_stream"),
    )
    opened = F.col("opened") + F.when(F.col("after_syn"), F.col("first_opens")).otherwise(0)
    return local.join(base, [*DIRECTION, "chunk"]).select(
        *DIRECTION,
        (F.col("base_stream") + opened).cast("bigint").alias("stream"),
        (F.col("base_at") + F.col("moved")).alias("at"),
        *[F.col(c) for c in ("syn", "fin", "data")],
    )


def _covered(spans: DataFrame, by: list[str], block: int) -> DataFrame:
    """(*by, covered): how many positions the spans [start, end) of each group cover together."""
    width = F.lit(block).cast("bigint")
    first, last = (x - F.pmod(x, width) for x in (F.col("start"), F.col("end") - 1))
    cut = spans.where("end > start").withColumn("block", F.explode(F.sequence(first, last, width)))
    cut = cut.withColumns(
        {"start": F.greatest("start", "block"), "end": F.least(F.col("end"), F.col("block") + width)}
    )
    # Spans that begin alike become one before they are moved.
    longest = cut.groupBy(*by, "block", "start").agg(F.max("end").alias("end"))
    earlier = Window.partitionBy(*by, "block").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.greatest("start", F.max("end").over(earlier))
    new = longest.withColumn("new", F.greatest(F.col("end") - reached, F.lit(0)))
    return new.groupBy(*by).agg(F.sum("new").alias("covered"))


def tcp_stream_loss(packets: DataFrame, chunk: int = CHUNK, block: int = BLOCK) -> DataFrame:
    """Per direction and stream, payload bytes ``sent``, ``repeated`` and ``missing`` from the capture.

    ``missing`` counts the numbers between the stream's lowest and highest that no packet fills;
    a SYN and a FIN fill one each.
    """
    placed = in_streams(tcp_headers(packets), chunk)
    data_at = F.col("at") + F.col("syn").cast("int")
    data_end = data_at + F.col("data")
    spans = placed.select(
        *DIRECTION, "stream", "data", "at", data_at.alias("data_at"), data_end.alias("data_end"),
        (data_end + F.col("fin").cast("int")).alias("end"),
    )
    stream = [*DIRECTION, "stream"]
    totals = spans.groupBy(*stream).agg(F.sum("data").alias("sent"), (F.max("end") - F.min("at")).alias("length"))
    kinds = F.array(
        F.struct(F.lit(True).alias("payload"), F.col("data_at").alias("start"), F.col("data_end").alias("end")),
        F.struct(F.lit(False).alias("payload"), F.col("at").alias("start"), F.col("end").alias("end")),
    )
    covered = _covered(spans.select(*stream, F.inline(kinds)), [*stream, "payload"], block)
    filled = covered.groupBy(*stream).agg(
        F.max(F.when(F.col("payload"), F.col("covered"))).alias("payload"),
        F.max(F.when(~F.col("payload"), F.col("covered"))).alias("all"),
    )
    return totals.join(filled, stream, "left").select(
        "path",
        F.col("src.ip").alias("ip_src"),
        F.col("src.port").alias("src_port"),
        F.col("dst.ip").alias("ip_dst"),
        F.col("dst.port").alias("dst_port"),
        "stream",
        F.col("sent").cast("bigint").alias("sent"),
        (F.col("sent") - F.coalesce("payload", F.lit(0))).cast("bigint").alias("repeated"),
        (F.col("length") - F.coalesce("all", F.lit(0))).cast("bigint").alias("missing"),
    )
