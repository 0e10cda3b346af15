"""Corpus jobs: each reads whole tables from a folder and returns one row for each document, page or piece."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwatch.llm import (
    html_text, language_id, lz_fingerprint, ngram_join, packing, passage_attention, quality_rules, source_mix, suffix_index,
    tables, tokens,
)
from syncwatch.llm.token_rollup import TokenRollup
from syncwatch.session import fresh_dir


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens by source and language of all documents, after those labelled toxic were taken out again."""
    rollup = TokenRollup(spark, fresh_dir(spark, "token-rollup"), "byte_bpe_50k", tokens.default_vocabulary())
    docs = tables.documents(spark, folder)
    rollup.commit(docs.withColumn("deleted", F.lit(False)), "arrived")
    toxic = tables.labels(spark, folder).where("toxic = 1").select("doc_id").distinct()
    nothing = F.lit(None).cast("string")
    removals = toxic.select("doc_id", *[nothing.alias(c) for c in ("text", "source", "lang")], F.lit(True).alias("deleted"))
    rollup.commit(removals, "toxic-removed")
    return rollup.totals()


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return html_text.extract(tables.pages(spark, folder))


def fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Phrase fingerprint of every document, tested against an edited copy and the next document."""
    return lz_fingerprint.fingerprint_with_edits(tables.documents(spark, folder))


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdict of every document, by a classifier learned from the labels."""
    docs = tables.documents(spark, folder)
    return quality_rules.judge(docs, quality_rules.train(docs, tables.labels(spark, folder)))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four fifths of them."""
    return language_id.identify(tables.documents(spark, folder))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the weighted mix of sources takes."""
    plan = source_mix.plan_mix(tables.documents(spark, folder))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses as text that an earlier document holds."""
    found = suffix_index.find_repeats(tables.documents(spark, folder))
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of every document in sequences of 1024 tokens."""
    pieces = packing.pack(tables.documents(spark, folder), tokens.default_vocabulary())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with like sets of five-word shingles."""
    return ngram_join.link_documents(tables.documents(spark, folder))


def passage_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labels of two thirds of them."""
    docs, labels = tables.documents(spark, folder), tables.labels(spark, folder)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(True))
    scored = passage_attention.score(docs, passage_attention.train(docs, labels.where(~held_out)))
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"), "n_passages")
