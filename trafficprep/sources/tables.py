"""Readers for the Parquet tables the jobs start from."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Declared schemas of the input tables, so reads need no schema inference pass.
SCHEMAS = {
    "traffic_classes": "label_id int, name string",
    "packets": "path string, pkt_idx bigint, ts_us bigint, link_type int, wire_len int, frame binary",
    "capture_files": "path string, modified timestamp, length bigint, content binary",
    "archive_files": "path string, modified timestamp, length bigint, content binary",
    "trunk_packets": "path string, pkt_idx bigint, ts_us bigint, link_type int, wire_len int, frame binary",
    "flow_csv_lines": "file string, line_no bigint, line string",
}

TABLES = tuple(SCHEMAS)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``<tables_dir>/<name>.parquet`` as a DataFrame (scan is lazy and column-pruned)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def packets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "packets")


def traffic_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "traffic_classes")


def capture_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "capture_files")


def flow_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "flow_csv_lines")


def archive_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "archive_files")


def trunk_packets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trunk_packets")
