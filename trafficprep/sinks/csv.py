"""CSV outputs: flow tables as CSV folders, and reports as exactly one CSV file.

Writes use Spark's default save mode, so an existing target is an error and is left
untouched.  Leading and trailing spaces of values are kept, so paths round-trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficprep.sources.flowcsv import FLOW_CSV_COLUMNS, SEQ_LEN, flow_csv_columns

_WRITE_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def flow_wide_row(flows: DataFrame, n: int = SEQ_LEN, keep: tuple[str, ...] = ()) -> DataFrame:
    """Spread sizes, directions and gaps into ``p_``, ``d_``, ``t_`` columns numbered from 1.

    Columns follow the flow CSV layout (alphabetical), after any ``keep`` columns.
    """
    cols = {}
    for prefix, array in (("p", "sizes"), ("d", "directions"), ("t", "gaps")):
        for i in range(n):
            cols[f"{prefix}_{i + 1:05d}"] = F.get(F.col(array), i).alias(f"{prefix}_{i + 1:05d}")
    for name in ("http2", "https", "label", "num_bytes", "num_packets", "tls"):
        cols[name] = F.col(name)
    ordered = [cols[name] for name in flow_csv_columns(n)]
    return flows.select(*[F.col(k) for k in keep], *ordered)


def flow_csv_schema(with_path: bool) -> T.StructType:
    fields = [T.StructField("path", T.StringType())] if with_path else []
    for name in FLOW_CSV_COLUMNS:
        if name.startswith("t_"):
            kind = T.DoubleType()
        elif name in ("num_bytes", "num_packets"):
            kind = T.LongType()
        else:
            kind = T.IntegerType()
        fields.append(T.StructField(name, kind))
    return T.StructType(fields)


def write_flow_csv(flows: DataFrame, target: str, single_file: bool = False) -> None:
    """Write flow records as CSV with a header: ``path`` (when present) then the 96 flow columns."""
    keep = ("path",) if "path" in flows.columns else ()
    wide = flow_wide_row(flows, keep=keep)
    if single_file:
        wide = wide.repartition(1)
    wide.write.options(**_WRITE_OPTIONS).csv(target)


def read_flow_csv(spark: SparkSession, source: str, with_path: bool = True, n: int = SEQ_LEN) -> DataFrame:
    """Flow records read back from a CSV folder with declared types, arrays rebuilt.

    Paths may hold line breaks, so files with paths are read whole, one task each.
    """
    df = spark.read.options(header="true", multiLine=with_path).schema(flow_csv_schema(with_path)).csv(source)

    def arr(prefix: str):
        return F.array(*[F.col(f"{prefix}_{i:05d}") for i in range(1, n + 1)])

    lead = [F.col("path")] if with_path else []
    return df.select(
        *lead,
        arr("p").alias("sizes"),
        arr("d").alias("directions"),
        arr("t").alias("gaps"),
        "tls",
        "https",
        "http2",
        "label",
        "num_packets",
        "num_bytes",
    )


def write_single_csv(df: DataFrame, target: str, order_by: list[str] | None = None) -> None:
    """Write ``df`` as one CSV part file with one header line, rows in ``order_by`` order.

    Only the final write runs in one task; everything before it stays distributed.
    """
    one = df.repartition(1)
    if order_by:
        one = one.sortWithinPartitions(*order_by)
    one.write.options(**_WRITE_OPTIONS).csv(target)


def read_single_csv(spark: SparkSession, source: str, schema: T.StructType) -> DataFrame:
    """Rows of a one-file CSV folder with ``line_no`` counting data lines from 1, in file order.

    The file is a bounded report written by :func:`write_single_csv`; the numbering
    window follows the scan order of that one file.
    """
    df = spark.read.options(header="true").schema(schema).csv(source)
    df = df.withColumn("_order", F.monotonically_increasing_id())
    w = Window.orderBy("_order")
    return df.select(F.row_number().over(w).cast("bigint").alias("line_no"), *schema.names)


def write_csv_lines(lines: DataFrame, target: str) -> None:
    """Write pre-formatted CSV lines (column ``value``, header first) as one ``.csv`` file.

    ``lines`` must come from a single partition.  The text writer names its part file
    ``.txt``; the file is renamed inside the new target folder this call created.
    """
    spark = lines.sparkSession
    lines.coalesce(1).write.option("compression", "none").text(target)
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(target)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for status in fs.listStatus(folder):
        path = status.getPath()
        name = path.getName()
        if name.startswith("part-") and name.endswith(".txt"):
            fs.rename(path, jvm.org.apache.hadoop.fs.Path(folder, name[: -len(".txt")] + ".csv"))
