"""Ready-to-run jobs over a folder of Parquet tables.

Each function takes a session and the folder holding the tables that
:mod:`~trafficprep.sources.tables` declares, and returns a DataFrame.  Jobs that write files put them below the session's
``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficprep.operators import connections as conn
from trafficprep.operators import decode as dec
from trafficprep.operators import enrich as enr
from trafficprep.operators import filters as flt
from trafficprep.operators import flows as fl
from trafficprep.operators import handshakes
from trafficprep.operators import labels as lab
from trafficprep.operators import reports as rep
from trafficprep.operators import sharding as shd
from trafficprep.operators import tls
from trafficprep.operators import vectors as vec
from trafficprep.operators import byte_leaks, stream_loss
from trafficprep.operators.anonymise import anonymised_packets as anonymise
from trafficprep.operators.metadata import label_captures
from trafficprep.plans import datasets
from trafficprep.plans.exports import merge_flow_exports
from trafficprep.plans.ingest import ingest_captures
from trafficprep.session import fresh_path, stage
from trafficprep.sinks import csv as csvsink
from trafficprep.sinks.captures import write_connection_captures
from trafficprep.sinks.matrix import write_matrix_shards
from trafficprep.sources import captures as cap
from trafficprep.sources import flowcsv
from trafficprep.sources import tables as tb
from trafficprep.functions.arrays import fixed_length_array


def _packets(spark: SparkSession, d: str) -> DataFrame:
    return tb.packets(spark, d)


def _classes(spark: SparkSession, d: str) -> DataFrame:
    return tb.traffic_classes(spark, d)


def _files(spark: SparkSession, d: str) -> DataFrame:
    return tb.capture_files(spark, d)


def _archive(spark: SparkSession, d: str) -> DataFrame:
    return tb.archive_files(spark, d)


def _trunk(spark: SparkSession, d: str) -> DataFrame:
    return tb.trunk_packets(spark, d)


def _lines(spark: SparkSession, d: str) -> DataFrame:
    return tb.flow_csv_lines(spark, d)


# --- packets: decode and filters -------------------------------------------------


def packet_decode(spark, d):
    return dec.packet_decode(_packets(spark, d))


def drop_dns(spark, d):
    return flt.drop_dns(_packets(spark, d))


def drop_empty_tcp(spark, d):
    return flt.drop_empty_tcp(_packets(spark, d))


def keep_ip(spark, d):
    return flt.keep_ip(_packets(spark, d))


def relevant_packets(spark, d):
    return flt.relevant_packets(_packets(spark, d))


def packet_dedup(spark, d):
    return dec.dedup(_packets(spark, d))


def decode_coverage(spark, d):
    return rep.decode_coverage(_packets(spark, d))


def packet_endpoints(spark, d):
    e = dec.with_endpoints(dec.decode(_packets(spark, d)))
    return dec.dedup(e.select("path", "pkt_idx", "src", "dst"))


def enrich_packets(spark, d):
    return enr.enrich_packets(_packets(spark, d))


def anonymised_packets(spark, d, secret: bytes | None = None):
    """Without a ``secret``, the pseudonyms follow one that is made up for this call and then lost."""
    return anonymise(_trunk(spark, d), secret or secrets.token_bytes(32))


# --- labels ---------------------------------------------------------------------


def label_from_path(spark, d):
    return lab.label_from_path(_packets(spark, d), _classes(spark, d))


def label_longest_match(spark, d):
    return lab.label_from_path(_packets(spark, d), _classes(spark, d), longest=True)


def unknown_label_paths(spark, d):
    return rep.unknown_label_paths(_packets(spark, d), _classes(spark, d))


# --- TLS --------------------------------------------------------------------------


def alpn_protocols(spark, d):
    return tls.alpn_protocols(_packets(spark, d))


def packet_tls_flags(spark, d):
    return tls.packet_tls_flags(_packets(spark, d))


def tls_handshakes(spark, d):
    return handshakes.tls_handshakes(_trunk(spark, d))


def alpn_usage(spark, d):
    return tls.alpn_usage(_packets(spark, d))


# --- flows ----------------------------------------------------------------------


def _features(spark, d):
    return fl.pruned_features(_packets(spark, d))


def _labelled_totals(spark, d):
    return fl.labelled_totals(_packets(spark, d), _classes(spark, d))


def flow_first_packet(spark, d):
    return fl.first_packet(_packets(spark, d))


def size_sequence(spark, d):
    return fl.flow_sequences(_features(spark, d), names=["sizes"])


def direction_sequence(spark, d):
    return fl.flow_sequences(_features(spark, d), names=["directions"])


def inter_arrival_sequence(spark, d):
    return fl.flow_sequences(_features(spark, d), names=["gaps"])


def payload_length_sequence(spark, d):
    return fl.payload_lengths(_packets(spark, d), fl.PAYLOAD_SEQ_LEN)


def fixed_length_array_of_payloads(spark, d):
    lengths = fl.payload_lengths(_packets(spark, d), fl.SEQ_LEN)
    return lengths.select("path", fixed_length_array(F.col("lengths"), fl.SEQ_LEN, 0).alias("arr"))


def first_n_packets(spark, d):
    return fl.first_n_relevant(flt.relevant_packets(_packets(spark, d)), fl.SEQ_LEN)


def flow_totals(spark, d):
    return fl.flow_totals(_features(spark, d)).select("path", "num_packets", "num_bytes")


def flow_tls_flags(spark, d):
    return fl.flow_totals(_features(spark, d)).select("path", "tls", "https", "http2")


def drop_tiny_flows(spark, d):
    totals = fl.flow_totals(_features(spark, d))
    return totals.where(F.col("num_packets") >= fl.MIN_PACKETS).select("path", "num_packets")


def flow_features(spark, d):
    return fl.flow_features(_packets(spark, d), _classes(spark, d))


def flow_features_by_window(spark, d):
    return fl.flow_features_by_window(_packets(spark, d), _classes(spark, d))


def flow_split_by_five_tuple(spark, d):
    return conn.connection_features(_packets(spark, d))


def tcp_stream_loss(spark, d):
    return stream_loss.tcp_stream_loss(_trunk(spark, d))


def flow_wide_row(spark, d):
    return csvsink.flow_wide_row(flow_features(spark, d), keep=("path",))


# --- reports ----------------------------------------------------------------------


def packet_size_histogram(spark, d):
    return rep.packet_size_histogram(_packets(spark, d))


def class_totals(spark, d):
    return rep.class_totals(_labelled_totals(spark, d))


def class_name_join(spark, d):
    return rep.class_name_join(class_totals(spark, d), _classes(spark, d))


def sorted_reports(spark, d):
    return rep.sorted_class_report(class_name_join(spark, d))


def tls_volume(spark, d):
    return rep.tls_volume(_labelled_totals(spark, d))


def tls_flow_counts(spark, d):
    return rep.tls_flow_counts(_labelled_totals(spark, d))


def packet_size_quantiles(spark, d):
    return rep.packet_size_quantiles(_packets(spark, d))


def class_flow_bytes_quantiles(spark, d):
    return rep.class_flow_bytes_quantiles(_labelled_totals(spark, d))


def packet_class_counts(spark, d):
    return rep.packet_class_counts(_packets(spark, d), _classes(spark, d))


# --- vectors ----------------------------------------------------------------------


def strip_link_layer(spark, d):
    return vec.strip_link_layer(_packets(spark, d))


def mask_ip(spark, d):
    return vec.mask_ip(_packets(spark, d))


def mask_ports(spark, d):
    return vec.mask_ports(_packets(spark, d))


def pad_udp_header(spark, d):
    return vec.pad_udp_header(_packets(spark, d))


def packet_byte_vector(spark, d):
    return vec.packet_byte_vector(_packets(spark, d))


def packet_vectors(spark, d):
    return vec.packet_vectors(_packets(spark, d), _classes(spark, d))


def validate_vectors(spark, d):
    return vec.validate_vectors(_packets(spark, d), _classes(spark, d))


def packet_byte_leaks(spark, d):
    return byte_leaks.packet_byte_leaks(packet_vectors(spark, d))


def packet_wide_row(spark, d):
    return vec.spread_vectors(packet_vectors(spark, d))


def random_sharding(spark, d):
    return shd.random_sharding(flt.relevant_packets(_packets(spark, d)))


def matrix_shard_sink(spark, d):
    vectors = packet_vectors(spark, d).withColumn("shard", shd.shard_of())
    return write_matrix_shards(stage(vectors, "shard-vectors"), fresh_path(spark, "shards"))


# --- saved flow CSV ---------------------------------------------------------------


def csv_scan(spark, d):
    return flowcsv.parse_flow_lines(_lines(spark, d))


def validate_flows(spark, d):
    return flowcsv.invalid_flow_lines(_lines(spark, d))


def tls_stats_report(spark, d):
    return flowcsv.flag_counts(_lines(spark, d))


def flow_exports_merge(spark, d):
    return merge_flow_exports(_lines(spark, d), _classes(spark, d), fresh_path(spark, "merged-flows")).rows


def csv_sink(spark, d):
    target = fresh_path(spark, "flows-csv")
    csvsink.write_flow_csv(flow_features(spark, d), target)
    return csvsink.read_flow_csv(spark, target, with_path=True)


def csv_single_file(spark, d):
    target = fresh_path(spark, "histogram-csv")
    csvsink.write_single_csv(packet_size_histogram(spark, d), target, ["size"])
    return csvsink.read_single_csv(spark, target, datasets.HISTOGRAM_SCHEMA)


# --- capture files ----------------------------------------------------------------


def capture_listing(spark, d):
    return cap.capture_listing(_files(spark, d)).select("path", "length")


def capture_scan(spark, d):
    return cap.capture_scan(cap.capture_listing(_files(spark, d)))


def packet_explode(spark, d):
    return cap.packet_explode(cap.capture_listing(_files(spark, d)))


def capture_quarantine(spark, d):
    return cap.capture_quarantine(cap.capture_listing(_files(spark, d)))


def capture_inventory(spark, d):
    return cap.capture_inventory(_files(spark, d))


def pcapng_scan(spark, d):
    return cap.capture_scan(cap.capture_listing(_archive(spark, d)), next_generation=True)


def label_from_metadata(spark, d):
    return label_captures(_archive(spark, d), _classes(spark, d))


def capture_ingest(spark, d):
    return ingest_captures(_files(spark, d), fresh_path(spark, "packets-table"))


def flow_dataset(spark, d):
    return datasets.flow_dataset(_files(spark, d), _classes(spark, d), fresh_path(spark, "flows.csv")).rows


def connection_dataset(spark, d):
    return datasets.connection_dataset(_archive(spark, d), _classes(spark, d), fresh_path(spark, "connections.csv")).rows


def connection_bytes_dataset(spark, d):
    target = fresh_path(spark, "connection-shards")
    return datasets.connection_bytes_dataset(_archive(spark, d), _classes(spark, d), target).rows


def split_captures(spark, d):
    return write_connection_captures(_trunk(spark, d), fresh_path(spark, "split-captures"))


def packet_dataset_csv(spark, d):
    return datasets.packet_dataset_csv(_files(spark, d), _classes(spark, d), fresh_path(spark, "packets.csv")).rows


def packet_dataset_shards(spark, d):
    return datasets.packet_dataset_shards(_files(spark, d), _classes(spark, d), fresh_path(spark, "packet-shards")).rows


def packet_size_report(spark, d):
    return datasets.packet_size_report(_files(spark, d), fresh_path(spark, "size-report")).rows


def flow_class_report(spark, d):
    return datasets.flow_class_report(_files(spark, d), _classes(spark, d), fresh_path(spark, "class-report")).rows


def tls_volume_report(spark, d):
    return datasets.tls_volume_report(_files(spark, d), _classes(spark, d), fresh_path(spark, "tls-report")).rows
