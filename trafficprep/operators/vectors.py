"""Fixed-length byte vectors of IP packets, for the packet training datasets.

A vector is the outermost IP header, then the IP payload, cut or zero-padded to 1,500
bytes.  With ``mask_ip`` both addresses are replaced (zeros for IPv4, ``::1`` for IPv6;
checksums keep their original values, so masking is not anonymisation).  With
``mask_port`` TCP and UDP ports become zero.  UDP gets 12 zero bytes after its 8-byte
header so its payload lines up with a minimal TCP header; anything between the IP and
UDP headers (an IPv6 hop-by-hop header) is dropped for UDP and kept for TCP.

All steps are binary expressions (``substring``, ``concat``, ``rpad``) evaluated in the
JVM; vectors stay one ``binary`` column until a sink needs them spread out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficprep.functions.binary import bytes_at, bytes_from, overwrite
from trafficprep.operators.decode import FILTER_FIELDS, TCP, UDP, dedup, decoded
from trafficprep.operators.filters import is_ip, relevant
from trafficprep.operators.labels import require_label, with_label

VECTOR_LEN = 1500
IPV4_ZERO = bytes(8)
IPV6_LOOPBACK_PAIR = (bytes(15) + b"\x01") * 2


def with_ip_parts(df: DataFrame) -> DataFrame:
    """Add ``header`` (outermost IP header) and ``body`` (every later byte of the frame).

    A frame cut before the header length can be read has neither: both are empty.
    """
    frame, l3 = F.col("frame"), F.col("l3_offset")
    hl = F.coalesce(F.col("ip_header_len"), F.lit(0))
    return df.withColumns(
        {"header": bytes_at(frame, l3, hl), "body": bytes_from(frame, l3 + hl)}
    )


def masked_header(header: Column, ip_version: Column) -> Column:
    return (
        F.when(ip_version == 4, overwrite(header, 12, IPV4_ZERO))
        .when(ip_version == 6, overwrite(header, 8, IPV6_LOOPBACK_PAIR))
        .otherwise(header)
    )


def _transport_in_body() -> Column:
    """Offset of the transport header inside ``body`` (after any IPv6 hop-by-hop header)."""
    return F.col("l4_offset") - F.col("l3_offset") - F.col("ip_header_len")


def _is_tcp_udp() -> Column:
    return F.col("l4_proto").isin(TCP, UDP)


def masked_body(body: Column) -> Column:
    """``body`` with both ports zero; a frame that ends before the ports stays as it is."""
    has_ports = _is_tcp_udp() & F.col("l4_offset").isNotNull()
    return F.when(has_ports, overwrite(body, _transport_in_body(), bytes(4))).otherwise(body)


def udp_aligned(body: Column) -> Column:
    """UDP: its 8-byte header, 12 zero bytes, its payload; others: ``body`` unchanged.

    A UDP header cut short by the capture is copied as it is, without the zeros; if the frame
    ends before it, nothing is left.
    """
    udp = F.coalesce(bytes_from(body, _transport_in_body()), F.lit(b""))
    padded = F.concat(F.substring(udp, 1, 8), F.lit(bytes(12)), bytes_from(udp, F.lit(8)))
    return F.when(F.col("l4_proto") == UDP, F.when(F.length(udp) >= 8, padded).otherwise(udp)).otherwise(body)


def with_vector(df: DataFrame, mask_ip: bool = True, mask_port: bool = True, length: int = VECTOR_LEN) -> DataFrame:
    """Add ``vector``: masked header and (UDP-aligned, port-masked) payload, cut or padded."""
    df = with_ip_parts(df)
    header = masked_header(F.col("header"), F.col("ip_version")) if mask_ip else F.col("header")
    body = masked_body(F.col("body")) if mask_port else F.col("body")
    df = df.withColumns({"_h": header, "_b": body}).withColumn("_b", udp_aligned(F.col("_b")))
    vector = F.rpad(F.concat(F.col("_h"), F.col("_b")), length, F.lit(b"\x00"))
    return df.withColumn("vector", vector).drop("_h", "_b", "header", "body")


_SLIM = ["path", "pkt_idx", "link_type", "frame", "ip_version", "l3_offset", "ip_header_len", "l4_proto", "l4_offset"]


def _passing(packets: DataFrame, keep: Column) -> DataFrame:
    """Packets passing ``keep``, repeated ones included, with the columns vectors are built from."""
    return decoded(packets, *_SLIM, *FILTER_FIELDS).where(keep).select(*_SLIM)


def _slim(packets: DataFrame, keep: Column) -> DataFrame:
    """The same, each packet once; whole frames are shuffled for it."""
    return dedup(_passing(packets, keep))


def strip_link_layer(packets: DataFrame) -> DataFrame:
    ip = _slim(packets, is_ip())
    return with_ip_parts(ip).select("path", "pkt_idx", "header", "body")


def mask_ip(packets: DataFrame) -> DataFrame:
    parts = with_ip_parts(_passing(packets, is_ip()))
    header = masked_header(F.col("header"), F.col("ip_version"))
    return dedup(parts.select("path", "pkt_idx", header.alias("header")))


def mask_ports(packets: DataFrame) -> DataFrame:
    ip = _slim(packets, is_ip() & _is_tcp_udp())
    return with_ip_parts(ip).select("path", "pkt_idx", masked_body(F.col("body")).alias("body"))


def pad_udp_header(packets: DataFrame) -> DataFrame:
    parts = with_ip_parts(_slim(packets, is_ip()))
    return parts.select("path", "pkt_idx", udp_aligned(F.col("body")).alias("body"))


def relevant_slim(packets: DataFrame) -> DataFrame:
    """Distinct relevant packets with the columns vectors are built from."""
    return _slim(packets, relevant())


def packet_byte_vector(packets: DataFrame, mask_ip: bool = True, mask_port: bool = True) -> DataFrame:
    return with_vector(relevant_slim(packets), mask_ip, mask_port).select("path", "pkt_idx", "vector")


def check_vector(df: DataFrame, length: int = VECTOR_LEN) -> DataFrame:
    """Fail the job on a vector of the wrong length or not built from an IP packet."""
    bad = (F.length("vector") != length) | ~F.coalesce(is_ip(), F.lit(False))
    message = F.concat(F.lit("Bad packet vector for "), F.col("path"), F.lit(" #"), F.col("pkt_idx").cast("string"))
    return df.withColumn("vector", F.when(bad, F.raise_error(message).cast("binary")).otherwise(F.col("vector")))


def packet_vectors(
    packets: DataFrame,
    classes: DataFrame,
    mask_ip: bool = True,
    mask_port: bool = True,
    on_unknown: str = "fail",
) -> DataFrame:
    """(path, pkt_idx, label, vector) for every distinct relevant packet.

    A relevant packet whose path names no class fails the job, or keeps a NULL label
    with ``on_unknown="null"``.
    """
    v = check_vector(with_vector(relevant_slim(packets), mask_ip, mask_port))
    v = with_label(v, classes)
    if on_unknown == "fail":
        v = require_label(v)
    elif on_unknown != "null":
        raise ValueError("on_unknown must be 'fail' or 'null'")
    return v.select("path", "pkt_idx", "label", "vector")


def validate_vectors(packets: DataFrame, classes: DataFrame | None = None) -> DataFrame:
    """One row: how many vectors were checked and how many break a rule.

    Every relevant packet is checked, labelled or not, so ``checked`` always equals the
    number of relevant packets; ``classes`` is accepted for symmetry with the dataset
    jobs and not needed.
    """
    bad = (F.length("vector") != VECTOR_LEN) | ~F.coalesce(is_ip(), F.lit(False))
    checked = dedup(with_vector(_passing(packets, relevant())).select("path", "pkt_idx", bad.alias("bad")))
    return checked.agg(F.count("*").alias("checked"), F.count(F.when(F.col("bad"), 1)).alias("failed"))


def byte_column_names(length: int = VECTOR_LEN) -> list[str]:
    """``b000 .. b999, b1000 ..``: at least three digits, in byte order."""
    return [f"b{i:03d}" for i in range(length)]


def wide_schema(length: int = VECTOR_LEN) -> T.StructType:
    fields = [T.StructField(n, T.ShortType()) for n in byte_column_names(length)]
    return T.StructType(fields + [T.StructField("label", T.IntegerType())])


def spread_vectors(vectors: DataFrame, length: int = VECTOR_LEN) -> DataFrame:
    """(vector, label) rows to one smallint column per byte plus ``label``.

    Runs as one vectorised Arrow step per batch: the fixed-width binary values are
    viewed as a NumPy byte matrix and each column is sliced from it.
    """
    schema = wide_schema(length)
    names = byte_column_names(length)

    def spread(batches):
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            vec = batch.column("vector")
            n = len(vec)
            if n:
                offsets = np.frombuffer(vec.buffers()[1], dtype=np.int32)[vec.offset : vec.offset + n + 1]
                data = np.frombuffer(vec.buffers()[2], dtype=np.uint8)
                matrix = data[offsets[0] : offsets[0] + n * length].reshape(n, length).astype(np.int16)
            else:
                matrix = np.zeros((0, length), dtype=np.int16)
            cols = [pa.array(matrix[:, j]) for j in range(length)]
            cols.append(batch.column("label").cast(pa.int32()))
            yield pa.RecordBatch.from_arrays(cols, names=names + ["label"])

    return vectors.select("vector", "label").mapInArrow(spread, schema)


def csv_lines(vectors: DataFrame, length: int = VECTOR_LEN) -> DataFrame:
    """(vector, label) rows as packet CSV text lines, header first, in one column ``value``.

    Meant for the single task that writes a one-file packet CSV: the header line comes
    first, then one line per row ``b000,...,b1499,label``.  Byte cells are formatted
    with table lookups over the whole batch in NumPy; only the label is formatted per
    row.
    """
    header = ",".join(byte_column_names(length) + ["label"])

    def format_lines(batches):
        import numpy as np
        import pyarrow as pa

        digits = np.zeros((256, 4), dtype=np.uint8)
        widths = np.zeros(256, dtype=np.int64)
        for v in range(256):
            text = f"{v},".encode()
            digits[v, : len(text)] = np.frombuffer(text, dtype=np.uint8)
            widths[v] = len(text)
        yield pa.RecordBatch.from_pydict({"value": [header]})
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            vec = batch.column("vector")
            offsets = np.frombuffer(vec.buffers()[1], dtype=np.int32)[vec.offset : vec.offset + n + 1]
            cells = np.frombuffer(vec.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[0] + n * length]
            cells = cells.reshape(n, length)
            keep = np.arange(4) < widths[cells][..., None]
            body = digits[cells][keep]
            row_len = widths[cells].sum(axis=1)
            labels = [b"" if x is None else str(x).encode() for x in batch.column("label").to_pylist()]
            label_len = np.fromiter((len(x) for x in labels), dtype=np.int64, count=n)
            line_len = row_len + label_len
            ends = np.cumsum(line_len)
            starts = ends - line_len
            out = np.empty(int(ends[-1]), dtype=np.uint8)
            shift = np.repeat(starts - (np.cumsum(row_len) - row_len), row_len)
            out[np.arange(len(body)) + shift] = body
            label_bytes = np.frombuffer(b"".join(labels), dtype=np.uint8)
            label_pos = np.repeat(starts + row_len, label_len) + (
                np.arange(len(label_bytes)) - np.repeat(np.cumsum(label_len) - label_len, label_len)
            )
            out[label_pos] = label_bytes
            line_offsets = np.concatenate([[0], ends]).astype(np.int32)
            array = pa.StringArray.from_buffers(n, pa.py_buffer(line_offsets), pa.py_buffer(out))
            yield pa.RecordBatch.from_arrays([array], names=["value"])

    return vectors.select("vector", "label").mapInArrow(format_lines, "value string")


def _duck_mask(text: str, start: str, replacement: str) -> str:
    """``text`` (hex) with ``replacement`` (hex) written from hex position ``start`` where
    ``text`` has characters; a shorter ``text`` keeps its length."""
    m = len(replacement)
    avail = f"greatest(0, least({m}, length({text}) - ({start})))"
    return (
        f"(CASE WHEN length({text}) > ({start}) THEN left({text}, {start}) || "
        f"left('{replacement}', {avail}) || substr({text}, ({start}) + {m + 1}) ELSE {text} END)"
    )


def _duck_vector_sql() -> str:
    from trafficprep.operators.decode import duckdb_decoded_packets

    v6 = ("00" * 15 + "01") * 2
    header = "substr(x, 2 * l3 + 1, 2 * coalesce(ihl, 0))"
    body = "substr(x, 2 * (l3 + coalesce(ihl, 0)) + 1)"
    t = "(2 * (l4 - l3 - ihl))"
    return duckdb_decoded_packets() + f""",
parts AS (
    SELECT path, pkt_idx, ip_version, l4_proto, l4, l3, ihl,
        CASE WHEN ip_version = 4 THEN {_duck_mask(header, '24', '0' * 16)}
             ELSE {_duck_mask(header, '16', v6)} END AS mh,
        CASE WHEN l4_proto IN (6, 17) AND l4 IS NOT NULL THEN {_duck_mask(body, t, '0' * 8)} ELSE {body} END AS mb
    FROM d WHERE ip_version IN (4, 6) AND NOT is_dns AND NOT empty_tcp
),
aligned AS (
    SELECT path, pkt_idx, mh,
        CASE WHEN l4_proto = 17 THEN
            (CASE WHEN l4 IS NULL THEN ''
                  WHEN length(substr(mb, {t} + 1)) >= 16
                  THEN left(substr(mb, {t} + 1), 16) || repeat('0', 24) || substr(mb, {t} + 17)
                  ELSE substr(mb, {t} + 1) END)
        ELSE mb END AS ab
    FROM parts
)
"""


# Masked, UDP-aligned 1,500-byte vectors of relevant packets, stated in DuckDB SQL
# (built on hex text, so it shares no byte handling with the Spark expressions).
PACKET_BYTE_VECTOR_SQL = _duck_vector_sql() + """
SELECT path, pkt_idx, from_hex(left(rpad(mh || ab, 3000, '0'), 3000)) AS vector FROM aligned
"""
