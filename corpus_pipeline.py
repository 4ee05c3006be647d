"""Turn a folder of raw documents into packed training sequences, stage by stage.

Every stage takes (spark, docs, sf_dir) and returns a table that is written before the next
stage reads it, so that a failure costs one stage at most. All stages but the last return
documents with the columns they came with. Each text is judged by itself, also if its id is null
or belongs to other texts too. Rows with the same id and text are copies of one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficprep.llm.decontamination import find_benchmark_passages
from trafficprep.llm.line_dedup import drop_repeated_lines
from trafficprep.llm.near_dedup import near_duplicates
from trafficprep.llm.packing import pack_documents
from trafficprep.llm.quality import score_quality
from trafficprep.llm.queries import quality_labels, word_tokenizer
from trafficprep.llm.tiles import split_by_list
from trafficprep.session import stage

LEAST_QUALITY = 0.3


def _document() -> Column:
    """What tells documents apart: id and text. Rows equal in both are copies of one document."""
    return F.struct("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("body"))


def _texts(docs: DataFrame) -> DataFrame:
    """The texts under ids that are never null and never shared by different texts."""
    return docs.select(_document().alias("doc_id"), "text")


def _without(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The documents that aren't listed. Only texts that may be listed are shuffled to tell."""
    found = stage(found.select("id"), "left-out-documents")
    perhaps, others = split_by_list(docs, _document(), found)
    return others.union(perhaps.join(found, _document() == found["id"], "left_anti"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects."""
    names = docs.select("doc_id", _document().alias("document"))
    known = names.join(quality_labels(spark, sf_dir), "doc_id").select(F.col("document").alias("doc_id"), "quality")
    return _without(docs, score_quality(_texts(docs), known).where(F.col("score") < LEAST_QUALITY))


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop long lines that five or more documents hold, except in the last one that has them."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    packed = docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in others]).alias("others"))
    kept = drop_repeated_lines(packed, min_chars=40, min_docs=5)
    new = {"doc_id": F.col("doc_id"), "text": F.col("text")}
    if "n_chars" in others:
        new["n_chars"] = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return kept.select(*[new.get(c, F.col(f"others.`{c}`")).alias(c) for c in docs.columns])


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    groups = stage(near_duplicates(_texts(docs), shingle_words=5, percent=80), "near-copies")
    repeated = stage(groups.groupBy("id").count().where("count > 1").select("id"), "repeated-documents")
    single = _without(docs, groups.where("id <> component_id").select("id").unionByName(repeated))
    kept = stage(repeated.join(groups.where("id = component_id"), "id", "left_semi"), "kept-documents")
    perhaps, _ = split_by_list(docs, _document(), kept)
    again = perhaps.join(kept, _document() == kept["id"], "left_semi").dropDuplicates(["doc_id", "text"])
    return single.unionByName(again)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold ten consecutive words of a benchmark item."""
    found = find_benchmark_passages(_texts(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"), window=10, short_items=False)
    return _without(docs, found.where("n_hit > 0"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into sequences of 2,048 tokens."""
    return pack_documents(docs, word_tokenizer(), capacity=2048).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality", keep_good_documents),
    ("lines", drop_boilerplate_lines),
    ("near_copies", keep_one_of_near_copies),
    ("benchmark", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder; return the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), f"corpus-{name}")
    return docs
