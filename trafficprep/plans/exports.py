"""Merge saved flow exports into one clean dataset.

Exports of several runs overlap, and some lines are damaged.  The merged dataset holds each valid
flow once, however its numbers were written; damaged lines are set aside with a reason.

A merge adds only flows that the dataset lacks.  So one that was stopped, even while its files
were being moved into place, is mended by running it again.  Merges into one dataset must not run
at the same time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficprep.operators.flows import FLOW_RECORD
from trafficprep.plans.datasets import JobResult
from trafficprep.session import stage
from trafficprep.sources.flowcsv import first_failure, split_lines, typed_fields

FLOWS_SCHEMA = T.StructType(
    [
        T.StructField("sizes", T.ArrayType(T.IntegerType())),
        T.StructField("directions", T.ArrayType(T.IntegerType())),
        T.StructField("gaps", T.ArrayType(T.DoubleType())),
        *[T.StructField(name, T.IntegerType()) for name in ("tls", "https", "http2", "label")],
        *[T.StructField(name, T.LongType()) for name in ("num_packets", "num_bytes")],
    ]
)


def _untyped() -> Column:
    """Whether a field that passes the field check still has no value of its column's type."""
    lists = [F.exists(name, lambda x: x.isNull()) for name in ("sizes", "directions", "gaps")]
    missing = F.lit(False)
    for test in [*lists, *[F.col(name).isNull() for name in FLOW_RECORD[3:]]]:
        missing = missing | test
    return missing


def checked_flow_lines(lines: DataFrame, classes: DataFrame) -> DataFrame:
    """Typed flows of all data lines with file, line_no and ``reason``, which is NULL for a valid line.

    Reasons: those of the field check, ``type`` (a fraction in an integer column, or a number too
    large for it), ``label`` (no class has that number).
    """
    labels = [r["label_id"] for r in classes.select("label_id").distinct().collect()]
    typed = split_lines(lines).select(
        "file", "line_no", first_failure()["reason"].alias("failure"), *typed_fields()
    )
    reason = (
        F.when(F.col("failure").isNotNull(), F.col("failure"))
        .when(_untyped(), F.lit("type"))
        .when(~F.col("label").isin(labels), F.lit("label"))
    )
    # Negative zero is zero.
    gaps = F.transform("gaps", lambda x: F.when(x == 0, F.lit(0.0)).otherwise(x))
    return typed.withColumns({"reason": reason, "gaps": gaps}).drop("failure")


def merge_flow_exports(lines: DataFrame, classes: DataFrame, target: str) -> JobResult:
    """Add the valid flows of saved CSV ``lines`` to the Parquet dataset at ``target``, each once.

    Returns the whole dataset and, as quarantine, (file, line_no, reason) of lines set aside.
    """
    spark = lines.sparkSession
    checked = stage(checked_flow_lines(lines, classes), "checked-flows")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)
    exists = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)
    flows = checked.where("reason is null").select(*FLOW_RECORD).dropDuplicates()
    if exists:
        flows = flows.join(spark.read.schema(FLOWS_SCHEMA).parquet(target), FLOW_RECORD, "left_anti")
    flows.write.mode("append").parquet(target)
    aside = checked.where("reason is not null").select("file", "line_no", "reason").dropDuplicates(["file", "line_no"])
    return JobResult(spark.read.schema(FLOWS_SCHEMA).parquet(target), aside, target)
