"""Readers of the monitor's Parquet tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from syncwatch import schemas
from syncwatch.session import table_path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root``. Column order follows the declared schema."""
    schema = schemas.TABLES[name]
    df = spark.read.schema(schema).parquet(table_path(root, name))
    return df.select(*schema.fieldNames())


def snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "snapshots")


def all_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Both landing periods, before and after the pause, as one history."""
    return snapshots(spark, root).unionByName(read_table(spark, root, "snapshots_later"))


def alert_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "alert_log")


def ml_predictions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ml_predictions")


def connector_metadata(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "connector_metadata")


def connector_groups(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "connector_groups")


def connector_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "connector_pages")


def history_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "history_responses")
