"""Readers of the corpus tables; only the columns that the operators use are read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from syncwatch.session import table_path


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, text, lang, source, n_chars``: one row per document."""
    return spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text", "lang", "source", "n_chars")


def labels(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, quality, toxic``: hand labels of some documents."""
    return spark.read.parquet(table_path(folder, "labels")).select("doc_id", "quality", "toxic")


def pages(spark: SparkSession, folder: str) -> DataFrame:
    """``page_id, url, html``: raw web pages."""
    return spark.read.parquet(table_path(folder, "pages")).select("page_id", "url", "html")


def conversations(spark: SparkSession, folder: str) -> DataFrame:
    """``conv_id, turn, role, text``: one row per turn."""
    return spark.read.parquet(table_path(folder, "conversations")).select("conv_id", "turn", "role", "text")
