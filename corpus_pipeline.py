"""Prepare a document corpus for training: screen, clean, de-duplicate, decontaminate and pack it.

``run`` applies the stages in order to the table ``documents``. Every stage is written to the shared
folder and read again, so a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm import jaccard_join, line_templates, packing, phrase_index, toxicity
from martforge.llm.queries import is_held_out
from martforge.operators.joins import lookup_join, materialize
from martforge.session import fresh_folder


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` less those whose id is in ``rejected``; documents without an id stay."""
    return lookup_join(docs, materialize(rejected.select("doc_id").distinct()), "doc_id", "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the toxicity model, learnt from the labelled ones, doesn't reject."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").where(~is_held_out(F.col("doc_id")))
    model = toxicity.train(toxicity.labelled_texts(docs, labels))
    return _without(docs, toxicity.score(docs, model).where("score >= 0.5"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, without lines that recur across them; ``n_chars`` follows the text."""
    cleaned = line_templates.drop_recurring_lines(docs).withColumn(
        "n_chars", F.when(F.col("dropped_lines") > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars")))
    return cleaned.select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The document with the smallest id of each group of similar documents."""
    return _without(docs, jaccard_join.similar_documents(docs).where("component_id < doc_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that don't repeat a benchmark."""
    benchmark = spark.read.parquet(f"{source_dir}/benchmark.parquet")
    return _without(docs, phrase_index.contamination(docs, benchmark).where("contaminated"))


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Places of all documents in training sequences."""
    return packing.pack_sequences(packing.cut_documents(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed sequences."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for _, stage in STAGES:
        path = fresh_folder(spark, "corpus")
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
