"""Aggregate reports over packets and flow records.

Every report is a ``groupBy`` whose partial aggregate runs map-side, so a hot flow or
class adds one row per map task to the shuffle.  Quantiles use Spark's mergeable
``percentile_approx`` sketch with a relative error of 1/accuracy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficprep.operators.decode import decode, dedup
from trafficprep.operators.decode import duckdb_decoded_packets as decoded_sql
from trafficprep.operators.filters import relevant, relevant_packets
from trafficprep.operators.labels import with_label

QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.9, 0.99)
ACCURACY = 10_000


def packet_size_histogram(packets: DataFrame) -> DataFrame:
    """(size, cnt) over all distinct relevant packets."""
    return relevant_packets(packets).groupBy("size").agg(F.count("*").alias("cnt"))


def class_totals(flows: DataFrame) -> DataFrame:
    return flows.groupBy(F.col("label").alias("class_id")).agg(
        F.count("*").alias("num_flows"),
        F.sum("num_bytes").cast("bigint").alias("total_bytes"),
        F.sum("num_packets").cast("bigint").alias("total_packets"),
    )


def class_name_join(totals: DataFrame, classes: DataFrame) -> DataFrame:
    """Inner equi-join of class totals to the vocabulary on class_id = label_id."""
    names = classes.select(F.col("label_id").cast("int"), "name")
    joined = totals.join(names, totals["class_id"] == names["label_id"], "inner")
    return joined.select("class_id", "num_flows", "total_bytes", "total_packets", "label_id", "name")


def sorted_class_report(report: DataFrame) -> DataFrame:
    """Adds ``pos``, the 1-based rank by class_id.

    The report has one row per class of the vocabulary, a bounded dimension, so the
    single ordered window this needs stays small.
    """
    w = Window.orderBy("class_id")
    cols = ["class_id", "num_flows", "total_bytes", "total_packets", "label_id", "name"]
    return report.select(F.row_number().over(w).cast("int").alias("pos"), *cols)


def tls_volume(flows: DataFrame) -> DataFrame:
    return flows.groupBy("http2", "https", "tls").agg(
        F.count("*").alias("num_flows"),
        F.sum("num_packets").cast("bigint").alias("num_packets"),
        F.sum("num_bytes").cast("bigint").alias("total_bytes"),
    )


def tls_flow_counts(flows: DataFrame) -> DataFrame:
    return flows.groupBy("tls", "https", "http2").agg(F.count("*").alias("num_flows"))


def packet_size_quantiles(packets: DataFrame, quantiles=QUANTILES, accuracy: int = ACCURACY) -> DataFrame:
    """(q, size): approximate quantiles of relevant packet sizes, rank error 1/accuracy."""
    sizes = relevant_packets(packets)
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    approx = sizes.agg(F.percentile_approx("size", qs, accuracy).alias("v"))
    pairs = F.arrays_zip(qs.alias("q"), F.col("v").alias("size"))
    return approx.select(F.inline(pairs)).select(F.col("q").cast("double"), F.col("size").cast("int"))


def class_flow_bytes_quantiles(flows: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """Per label: exact flow count, approximate median and 90th percentile of flow bytes."""
    q = F.percentile_approx("num_bytes", F.array(F.lit(0.5), F.lit(0.9)), accuracy)
    agg = flows.groupBy("label").agg(F.count("*").alias("num_flows"), q.alias("q"))
    return agg.select(
        "label",
        "num_flows",
        F.get("q", 0).cast("bigint").alias("p50_bytes"),
        F.get("q", 1).cast("bigint").alias("p90_bytes"),
    )


def packet_class_counts(packets: DataFrame, classes: DataFrame) -> DataFrame:
    """Per label (NULL for unlabelled paths): relevant packets and distinct flows."""
    rel = with_label(relevant_packets(packets), classes)
    return rel.groupBy("label").agg(
        F.count("*").alias("num_packets"), F.count_distinct("path").alias("num_flows")
    )


def unknown_label_paths(packets: DataFrame, classes: DataFrame) -> DataFrame:
    """Paths naming no class, with their distinct and relevant packet counts."""
    d = dedup(decode(packets).select("path", "pkt_idx", relevant().alias("_rel")))
    per_path = d.groupBy("path").agg(
        F.count("*").alias("num_packets"),
        F.count(F.when(F.col("_rel"), 1)).cast("bigint").alias("num_relevant"),
    )
    return with_label(per_path, classes).where(F.col("label").isNull()).drop("label")


def decode_coverage(packets: DataFrame) -> DataFrame:
    """Per (link_type, ip_version, l4_proto): packets, bytes, truncated and unknown-length."""
    d = dedup(
        decode(packets).select("path", "pkt_idx", "link_type", "ip_version", "l4_proto", "frame_len", "wire_len")
    )
    return d.groupBy("link_type", "ip_version", "l4_proto").agg(
        F.count("*").alias("packets"),
        F.sum("frame_len").cast("bigint").alias("bytes"),
        F.count(F.when(F.col("wire_len") > F.col("frame_len"), 1)).cast("bigint").alias("truncated"),
        F.count(F.when(F.col("wire_len").isNull(), 1)).cast("bigint").alias("wire_unknown"),
    )


_RELEVANT = "ip_version IN (4, 6) AND NOT is_dns AND NOT empty_tcp"

# Relevant packets per exact size, stated in DuckDB SQL.
PACKET_SIZE_HISTOGRAM_SQL = decoded_sql() + f"""
SELECT size, CAST(count(*) AS BIGINT) AS cnt FROM d WHERE {_RELEVANT} GROUP BY size
"""

# Packets, bytes, truncated and unknown-length packets per decode outcome, in DuckDB SQL.
DECODE_COVERAGE_SQL = decoded_sql() + """
SELECT link_type, ip_version, l4_proto,
    CAST(count(*) AS BIGINT) AS packets,
    CAST(sum(n) AS BIGINT) AS bytes,
    CAST(count(*) FILTER (WHERE wire_len > n) AS BIGINT) AS truncated,
    CAST(count(*) FILTER (WHERE wire_len IS NULL) AS BIGINT) AS wire_unknown
FROM d GROUP BY link_type, ip_version, l4_proto
"""

# Paths naming no class, with distinct and relevant packet counts, in DuckDB SQL.
UNKNOWN_LABEL_PATHS_SQL = decoded_sql() + f""",
per_path AS (
    SELECT path, CAST(count(*) AS BIGINT) AS num_packets,
           CAST(count(*) FILTER (WHERE {_RELEVANT}) AS BIGINT) AS num_relevant
    FROM d GROUP BY path
)
SELECT path, num_packets, num_relevant FROM per_path
WHERE NOT EXISTS (SELECT 1 FROM traffic_classes c WHERE strpos(per_path.path, c.name) > 0)
"""

# Relevant packets and flows per last-match label (NULL for unlabelled), in DuckDB SQL.
PACKET_CLASS_COUNTS_SQL = decoded_sql() + f""",
labels AS (
    SELECT p.path, max(c.label_id) AS label
    FROM (SELECT DISTINCT path FROM d) p LEFT JOIN traffic_classes c ON strpos(p.path, c.name) > 0
    GROUP BY p.path
)
SELECT l.label, CAST(count(*) AS BIGINT) AS num_packets, CAST(count(DISTINCT d.path) AS BIGINT) AS num_flows
FROM d JOIN labels l USING (path) WHERE {_RELEVANT} GROUP BY l.label
"""
