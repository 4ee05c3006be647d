"""End-to-end jobs from a capture directory listing to training datasets and reports.

Every job takes a capture listing (or an already staged scan, for example from
:func:`~trafficprep.plans.staging.stage_capture_dir`), scans the files once into
scratch storage (:mod:`staging`), keeps
unreadable files aside as quarantine rows instead of failing, and builds its output
from the staged packets with the operators of this package.  Outputs refuse an
existing target.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficprep.operators import reports
from trafficprep.operators.connection_bytes import IMAGE_BYTES, connection_bytes
from trafficprep.operators.connections import CONNECTION_KEY, connection_features, in_connections, named_by_first_packet
from trafficprep.operators.flows import FLOW_RECORD, MIN_PACKETS, flow_features, labelled_totals
from trafficprep.operators.labels import require_label
from trafficprep.operators.metadata import label_captures
from trafficprep.operators.sharding import NUM_SHARDS, shard_of
from trafficprep.operators.vectors import csv_lines, packet_vectors
from trafficprep.plans.staging import StagedCaptures, stage_captures
from trafficprep.session import stage
from trafficprep.sinks.csv import (
    read_flow_csv,
    read_single_csv,
    write_csv_lines,
    write_flow_csv,
    write_single_csv,
)
from trafficprep.sinks.matrix import write_matrix_shards


@dataclass
class JobResult:
    rows: DataFrame
    quarantine: DataFrame
    output: str


def validated_flows(flows: DataFrame) -> DataFrame:
    """Fail the job on a flow record with a NULL or non-finite field."""
    bad: Column = F.lit(False)
    for name in ("sizes", "directions", "gaps"):
        bad = bad | F.col(name).isNull() | F.exists(name, lambda x: x.isNull())
    bad = bad | F.exists("gaps", lambda x: F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    for name in ("tls", "https", "http2", "label", "num_packets", "num_bytes"):
        bad = bad | F.col(name).isNull()
    message = F.concat(F.lit("Invalid flow record for "), F.col("path"))
    return flows.withColumn(
        "label", F.when(bad, F.raise_error(message).cast("int")).otherwise(F.col("label"))
    )


def flow_dataset(files: DataFrame, classes: DataFrame, target: str, staged: StagedCaptures | None = None) -> JobResult:
    """Capture directory to the labelled 96-column flow table, written as one CSV file."""
    staged = staged or stage_captures(files)
    flows = validated_flows(flow_features(staged.packets, classes))
    write_flow_csv(flows.select(*FLOW_RECORD), target, single_file=True)
    rows = read_flow_csv(staged.packets.sparkSession, target, with_path=False)
    return JobResult(rows, staged.quarantine, target)


def connection_dataset(
    files: DataFrame, classes: DataFrame, target: str, min_packets: int = MIN_PACKETS, staged: StagedCaptures | None = None
) -> JobResult:
    """Archive of captures to the 96-column flow table with one row per connection, as one CSV file.

    Reads classic and pcapng captures.  Labels come from paths or from metadata files beside the
    captures; a kept connection without a label fails the job, as does a field without a value.
    """
    staged = staged or stage_captures(files, next_generation=True)
    labels = stage(label_captures(files, classes).select("path", "label"), "capture-labels")
    flows = connection_features(staged.packets, min_packets=min_packets).join(labels, "path", "left")
    flows = validated_flows(require_label(flows, F.col("num_packets") >= min_packets))
    write_flow_csv(flows.select(*FLOW_RECORD), target, single_file=True)
    rows = read_flow_csv(staged.packets.sparkSession, target, with_path=False)
    return JobResult(rows, staged.quarantine, target)


def connection_bytes_dataset(
    files: DataFrame,
    classes: DataFrame,
    target: str,
    size: int = IMAGE_BYTES,
    min_packets: int = MIN_PACKETS,
    num_shards: int = NUM_SHARDS,
    seed: int = 0,
    staged: StagedCaptures | None = None,
) -> JobResult:
    """Archive of captures to the first ``size`` payload bytes of each connection, as MAT files.

    Captures, connections and labels are those of :func:`connection_dataset`; of its connections, those
    over TCP or UDP with payload give a row, zero-padded to ``size`` bytes.
    """
    staged = staged or stage_captures(files, next_generation=True)
    labels = stage(label_captures(files, classes).select("path", "label"), "capture-labels")
    flows = in_connections(staged.packets, "src", "dst").groupBy(*CONNECTION_KEY).agg(
        F.count("*").alias("num_packets"), F.min_by(F.struct("pkt_idx", "src", "dst"), "pkt_idx").alias("first")
    )
    large = F.col("num_packets") >= min_packets
    # Written first, so that a kept connection without a label fails the job, with or without payload.
    kept = stage(require_label(flows.where(large).join(labels, "path", "left"), large), "kept-connections")
    rows = kept.join(connection_bytes(staged.packets, size), list(CONNECTION_KEY))
    image = F.rpad("bytes", size, F.lit(b"\x00")).alias("bytes")
    rows = stage(
        rows.select(*named_by_first_packet(rows), "label", image, F.col("first.pkt_idx").alias("pkt_idx")), "connection-images"
    )
    sharded = rows.select(shard_of(num_shards, seed).alias("shard"), "path", "pkt_idx", "label", F.col("bytes").alias("vector"))
    write_matrix_shards(sharded, target, width=size)
    return JobResult(rows.drop("pkt_idx"), staged.quarantine, target)


def packet_dataset_csv(files: DataFrame, classes: DataFrame, target: str, staged: StagedCaptures | None = None) -> JobResult:
    """Capture directory to masked 1,500-byte vectors and labels, written as one 1,501-column CSV."""
    staged = staged or stage_captures(files)
    vectors = stage(packet_vectors(staged.packets, classes), "packet-vectors")
    # The compact binary vectors cross the shuffle into the single writing task, which
    # formats the header and the lines in order and writes them as one text file.
    write_csv_lines(csv_lines(vectors.select("vector", "label").repartition(1)), target)
    return JobResult(vectors.select("vector", "label"), staged.quarantine, target)


def packet_dataset_shards(
    files: DataFrame,
    classes: DataFrame,
    target: str,
    num_shards: int = NUM_SHARDS,
    seed: int = 0,
    staged: StagedCaptures | None = None,
) -> JobResult:
    """Capture directory to masked, labelled vectors in seeded shards of uint8 MAT files."""
    staged = staged or stage_captures(files)
    vectors = packet_vectors(staged.packets, classes).withColumn("shard", shard_of(num_shards, seed))
    vectors = stage(vectors, "shard-vectors")
    write_matrix_shards(vectors, target)
    return JobResult(vectors.select("shard", "label", "vector"), staged.quarantine, target)


HISTOGRAM_SCHEMA = T.StructType([T.StructField("size", T.IntegerType()), T.StructField("cnt", T.LongType())])
CLASS_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("class_id", T.IntegerType()),
        T.StructField("num_flows", T.LongType()),
        T.StructField("total_bytes", T.LongType()),
        T.StructField("total_packets", T.LongType()),
        T.StructField("label_id", T.IntegerType()),
        T.StructField("name", T.StringType()),
    ]
)
TLS_VOLUME_SCHEMA = T.StructType(
    [
        T.StructField("http2", T.IntegerType()),
        T.StructField("https", T.IntegerType()),
        T.StructField("tls", T.IntegerType()),
        T.StructField("num_flows", T.LongType()),
        T.StructField("num_packets", T.LongType()),
        T.StructField("total_bytes", T.LongType()),
    ]
)


def packet_size_report(files: DataFrame, out_dir: str, staged: StagedCaptures | None = None) -> JobResult:
    """Histogram of relevant packet sizes, ascending, as ``<out_dir>/hist-1.csv``."""
    staged = staged or stage_captures(files)
    target = f"{out_dir.rstrip('/')}/hist-1.csv"
    write_single_csv(reports.packet_size_histogram(staged.packets), target, ["size"])
    rows = read_single_csv(staged.packets.sparkSession, target, HISTOGRAM_SCHEMA).drop("line_no")
    return JobResult(rows, staged.quarantine, target)


def flow_class_report(files: DataFrame, classes: DataFrame, out: str, staged: StagedCaptures | None = None) -> JobResult:
    """Per-class flow totals joined to class names, ascending by class id, as ``<out>-1.csv``."""
    staged = staged or stage_captures(files)
    flows = labelled_totals(staged.packets, classes)
    report = reports.class_name_join(reports.class_totals(flows), classes)
    target = f"{out}-1.csv"
    write_single_csv(report, target, ["class_id"])
    rows = read_single_csv(staged.packets.sparkSession, target, CLASS_REPORT_SCHEMA).drop("line_no")
    return JobResult(rows, staged.quarantine, target)


def tls_volume_report(files: DataFrame, classes: DataFrame, out: str, staged: StagedCaptures | None = None) -> JobResult:
    """Flows, packets and bytes per (http2, https, tls), as ``<out>-2.csv``."""
    staged = staged or stage_captures(files)
    flows = labelled_totals(staged.packets, classes)
    target = f"{out}-2.csv"
    write_single_csv(reports.tls_volume(flows), target)
    rows = read_single_csv(staged.packets.sparkSession, target, TLS_VOLUME_SCHEMA).drop("line_no")
    return JobResult(rows, staged.quarantine, target)
