"""Traffic classifiers trained on the flow and packet datasets.

Both models train on a deterministic split of the whole dataset (by a hash of the
capture's path, so reruns use the same split and no flow is in both parts) and predict a
class for every row.  The
result carries ``split`` ('train' or 'test') so held-out accuracy can be measured.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficprep.operators.connections import CONNECTION_COLUMNS, connection_features
from trafficprep.operators.flows import flow_features
from trafficprep.operators.labels import with_label
from trafficprep.operators.vectors import VECTOR_LEN, packet_vectors
from trafficprep.plans.byte_classifier import fit_byte_classifier, predict_labels
from trafficprep.session import stage
from trafficprep.sources import tables

TEST_FRACTION_PERCENT = 20


def _split(*keys: str) -> F.Column:
    bucket = F.pmod(F.xxhash64(F.lit(7), *[F.col(k) for k in keys]), F.lit(100))
    return F.when(bucket < TEST_FRACTION_PERCENT, F.lit("test")).otherwise(F.lit("train"))


def flow_feature_vector(flows: DataFrame) -> DataFrame:
    """Adds ``features``: 30 sizes, directions and gaps, the TLS flags and the totals."""
    numbers = F.concat(
        F.transform("sizes", lambda x: x.cast("double")),
        F.transform("directions", lambda x: x.cast("double")),
        F.col("gaps"),
        F.array(
            *[F.col(c).cast("double") for c in ("tls", "https", "http2")],
            F.log1p(F.col("num_packets").cast("double")),
            F.log1p(F.col("num_bytes").cast("double")),
        ),
    )
    return flows.withColumn("features", array_to_vector(numbers))


def train_flow_classifier(flows: DataFrame, seed: int = 13, num_trees: int = 40):
    data = flow_feature_vector(flows).withColumn("split", _split("path"))
    forest = RandomForestClassifier(
        labelCol="label", featuresCol="features", numTrees=num_trees, maxDepth=10, seed=seed
    )
    model = forest.fit(data.where(F.col("split") == "train"))
    return model, data


def predict_flows(flows: DataFrame) -> DataFrame:
    """(path, label, prediction, split) for every flow record."""
    model, data = train_flow_classifier(flows)
    scored = model.transform(data)
    return scored.select("path", "label", F.col("prediction").cast("int").alias("prediction"), "split")


def classify_connections(labelled: DataFrame, packets: DataFrame, classes: DataFrame) -> DataFrame:
    """The likely class of every connection of ``packets``, learnt from captures whose paths name theirs.

    Returns the connection's columns, ``label`` and ``name`` of the class, and ``confidence``, the
    share of the forest's votes for it.  Captures that name no class teach nothing.
    """
    known = with_label(connection_features(labelled), classes).where(F.col("label").isNotNull())
    model, _ = train_flow_classifier(stage(known, "labelled-connections"))
    votes = vector_to_array("probability")
    scored = model.transform(flow_feature_vector(connection_features(packets))).select(
        *CONNECTION_COLUMNS, F.col("prediction").cast("int").alias("label"), F.array_max(votes).alias("confidence")
    )
    names = classes.select(F.col("label_id").alias("label"), "name")
    return scored.join(names, "label", "left").select(*CONNECTION_COLUMNS, "label", "name", "confidence")


def predict_packets(vectors: DataFrame, max_iter: int = 30) -> DataFrame:
    """(path, pkt_idx, label, prediction, split) for every packet vector.

    The vectors are written once, as bytes, and a multinomial logistic regression learns from
    them.
    """
    data = stage(vectors.withColumn("split", _split("path")), "packet-vectors")
    model = fit_byte_classifier(data.where(F.col("split") == "train"), VECTOR_LEN, max_iter)
    return predict_labels(data, model, VECTOR_LEN).select("path", "pkt_idx", "label", "prediction", "split")


def flow_class_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    flows = flow_features(tables.packets(spark, tables_dir), tables.traffic_classes(spark, tables_dir))
    return predict_flows(flows)


def packet_class_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    vectors = packet_vectors(tables.packets(spark, tables_dir), tables.traffic_classes(spark, tables_dir))
    return predict_packets(vectors)


def classify_shared_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    packets, shared = tables.packets(spark, tables_dir), tables.trunk_packets(spark, tables_dir)
    return classify_connections(packets, shared, tables.traffic_classes(spark, tables_dir))
