"""Secrets in texts, told apart by who owns them.

A real credential stays with its owner; a sample key from a manual is copied everywhere. So every
candidate value is hashed, the distinct repositories and owners that hold it are counted over the whole
corpus, and a value with few of both is taken as live. Strings that merely look random are reported only
if they are that rare. SQL functions do all the work, and counts are pre-aggregated, so that a value
copied into a third of the corpus is no burden.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.llm.text_matches import matches
from martforge.operators.joins import lookup_join, materialize

ASSIGNMENT = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_KEY = r"[0-9a-f]{24,}"
#: Long strings of mixed letters and digits, such as keys that no keyword announces.
RANDOM_STRING = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{20,}+={0,2}"
#: Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "rare")
#: A value with more owners, or in more repositories, is an example that people copy.
MOST_OWNERS, MOST_REPOSITORIES = 2, 5


def scan_secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source") -> DataFrame:
    """One row per document: ``doc_id`` and ``spans``, sorted by place and kind.

    A span has ``start``, ``end`` (characters, end exclusive), ``kind``, the ``value_hash``, the numbers
    of ``repositories`` and ``owners`` that hold the value, and ``live``. The kinds assign, access and hex
    are always listed; ``rare`` only for live values that lie in no other span. Live means at most
    ``MOST_OWNERS`` owners and ``MOST_REPOSITORIES`` repositories. Null and empty texts have no spans, a null owner is one owner of its own, and rows without
    ``doc_id`` are left out. Rows that repeat a ``doc_id`` are reported together.
    """
    text = F.col("text")
    long_enough = F.filter(matches(text, ASSIGNMENT, 2), lambda m: F.char_length(m["found"]) >= 6)
    found = {"assign": long_enough, "access": matches(text, ACCESS_KEY), "hex": matches(text, HEX_KEY),
             "rare": matches(text, RANDOM_STRING)}

    def ranked(rank: int, kind: str) -> Column:
        return F.transform(found[kind], lambda m: F.struct(
            m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), F.sha2(m["found"], 256).alias("value_hash")))

    listed = F.concat(*(ranked(rank, kind) for rank, kind in enumerate(KINDS)))
    scanned = materialize(docs.where("doc_id is not null").select(
        "doc_id", F.col(repository).cast("string").alias("repository"),
        F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"), F.array_sort(listed).alias("spans")))
    spans = scanned.select("doc_id", "repository", "owner", F.explode("spans").alias("span"))
    # One row per value and repository first, so that copies inside one of them meet before the shuffle.
    holders = spans.select(F.col("span.value_hash").alias("value_hash"), "repository", "owner").distinct()
    repositories = holders.groupBy("value_hash", "repository").agg(F.max("owner").alias("owner")).groupBy("value_hash").agg(F.count("*").alias("repositories"))
    owners = holders.select("value_hash", "owner").distinct().groupBy("value_hash").agg(F.count("*").alias("owners"))
    known = materialize(repositories.join(owners, "value_hash"))
    judged = lookup_join(spans.select("doc_id", "span.*"), known, "value_hash")
    per_doc = judged.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct(
        "start", "rank", "end", "value_hash", "repositories", "owners"))).alias("all"))

    def live(s: Column) -> Column:
        return (s["owners"] <= MOST_OWNERS) & (s["repositories"] <= MOST_REPOSITORIES)

    base = F.filter("all", lambda s: s["rank"] < len(KINDS) - 1)
    kept = F.filter("all", lambda s: (s["rank"] < len(KINDS) - 1) | (
        live(s) & ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))))
    named = F.transform(kept, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), F.element_at(F.array(*map(F.lit, KINDS)), s["rank"] + 1).alias("kind"),
        s["value_hash"].alias("value_hash"), s["repositories"].alias("repositories"), s["owners"].alias("owners"),
        live(s).alias("live")))
    per_doc = per_doc.withColumn("base", base).select("doc_id", named.alias("spans"))
    empty = F.array().cast(per_doc.schema["spans"].dataType)
    return (scanned.select("doc_id").distinct().join(per_doc, "doc_id", "left")
            .select("doc_id", F.coalesce("spans", empty).alias("spans")))
