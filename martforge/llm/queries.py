"""The corpus operators applied to whole tables: each query takes (spark, source_dir)."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm import (
    filter_audit, jaccard_join, line_templates, packing, phrase_index, pseudonyms, secret_scan, source_divergence, source_mix,
    token_counts, token_files, toxicity,
)
from martforge.session import fresh_folder


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, the words and items of the benchmark that it contains, and the items whose words stand close to their places."""
    found = phrase_index.contamination(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"), slack=2)
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated", "near_item_ids")


def similar_document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents joined by shared five-word runs."""
    return jaccard_join.similar_documents(_table(spark, source_dir, "documents"))


def token_file_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token ids of every document, written as Huffman-coded files and read back."""
    path = fresh_folder(spark, "token-files")
    token_files.write_token_files(_table(spark, source_dir, "documents"), path)
    return token_files.token_digests(token_files.read_token_files(spark, path))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2,048 tokens."""
    return packing.pack_sequences(packing.cut_documents(_table(spark, source_dir, "documents")))


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size and number of tokens of every document."""
    return token_counts.count_tokens(_table(spark, source_dir, "documents"))


def is_held_out(doc_id: Column) -> Column:
    """Documents that no classifier learns from: a fifth, chosen by a checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability that each document is toxic, learnt from the labels that aren't held out."""
    docs = _table(spark, source_dir, "documents")
    labels = _table(spark, source_dir, "labels").where(~is_held_out(F.col("doc_id")))
    model = toxicity.train(toxicity.labelled_texts(docs, labels))
    return toxicity.score(docs, model).select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                                              (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of every document: how many of each kind, and all their places."""
    found = secret_scan.scan_secrets(_table(spark, source_dir, "documents"))

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return found.select("doc_id", *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
                        F.sha2(places(of("assign", "access", "hex")), 256).alias("base_sha256"), places(F.col("spans")).alias("spans"),
                        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"))


def documents_without_recurring_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document, without the lines that recur across documents."""
    return line_templates.drop_recurring_lines(_table(spark, source_dir, "documents"))


def pseudonymous_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its personal values replaced by pseudonyms of the same format.

    The key is the setting ``martforge.pseudonym.key``; without it, a random one is used once and forgotten.
    """
    key = spark.conf.get("martforge.pseudonym.key", None) or secrets.token_hex(32)
    return pseudonyms.pseudonymize(_table(spark, source_dir, "documents"), key)


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    mixed = source_mix.mix_sources(_table(spark, source_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def source_divergences(spark: SparkSession, source_dir: str) -> DataFrame:
    """How every source's words differ from other sources' and from its language's."""
    return source_divergence.divergence_report(_table(spark, source_dir, "documents"))


def filter_interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """What five quality filters remove from every source, in every order."""
    counts = filter_audit.failure_counts(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))
    return filter_audit.audit_orders(counts)
