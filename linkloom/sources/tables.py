"""Catalog tables, each stored as a Parquet file or directory named ``<name>.parquet``.

Tables that a job fully overwrites are published under ``<name>.versions`` instead, and reads use the latest version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom import schemas
from linkloom.storage.versioned import VersionedTable


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name`` in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def published_table(spark: SparkSession, data_dir: str, name: str) -> VersionedTable:
    """Return the versioned table in ``data_dir`` where jobs publish full snapshots of the table ``name``."""
    return VersionedTable(spark, f"{data_dir}/{name}.versions")


def read_table(
    spark: SparkSession, data_dir: str, name: str, *fields: str
) -> DataFrame:
    """Read a table with its declared schema, pruned to the dotted ``fields`` if any are given."""
    schema = (
        schemas.prune_schema(schemas.TABLES[name], *fields)
        if fields
        else schemas.TABLES[name]
    )
    versions = published_table(spark, data_dir, name).versions()
    return spark.read.schema(schema).parquet(
        versions[max(versions)] if versions else table_path(data_dir, name)
    )


def read_default_forms(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Read the entities that are the default form of their species."""
    return (
        read_table(spark, data_dir, "entities", *fields, "is_default")
        .filter("is_default")
        .drop("is_default")
    )
