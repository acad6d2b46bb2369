"""Parse entity documents with an inferred, explicit or partial schema."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom import schemas
from linkloom.functions.binding import with_column_once
from linkloom.functions.json_keys import extract_json_fields
from linkloom.functions.json_text import restore_number_literal
from linkloom.plans import terms
from linkloom.sources import inference
from linkloom.sources.documents import is_ok, is_readable, readable_documents
from linkloom.sources.json_files import read_json_lines, write_json_lines
from linkloom.sources.tables import read_table
from linkloom.storage.versioned import VersionedTable
from linkloom.storage.workspace import materialize, output_folder


def records_inferred(
    spark: SparkSession,
    data_dir: str,
    view: str = "inferred_entities",
    as_map: bool = False,
) -> DataFrame:
    """Return the top-level fields of the entity documents and their inferred types.

    Also registers the documents as the temporary view ``view`` with the full inferred schema, however wide it is. For
    documents with dynamic keys, set ``as_map`` to expose a single map of strings instead.
    """
    responses = read_table(spark, data_dir, "entity_docs")
    fields = materialize(inference.infer_fields(responses.filter(is_ok()), "body"))
    valid_responses = responses.filter(is_readable())
    table = (
        inference.as_map(valid_responses, "body")
        if as_map
        else inference.as_table(valid_responses, "body", fields)
    )
    table.createOrReplaceTempView(view)
    return fields.select("field", "inferred_type", "n_values")


def records_typed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the raw entity response bodies to JSON files and load them with an explicit schema.

    Each run writes to a new directory under ``landing`` in ``output_dir``. Records that are not JSON objects are
    published to ``bad_records``.
    """
    output_dir = output_folder(spark, output_dir, "landed-records")
    landing_dir = f"{output_dir}/landing/{uuid.uuid4().hex}"
    write_json_lines(
        read_table(spark, data_dir, "entity_docs").filter(is_ok()), "body", landing_dir
    )

    fields = ("id", "name", "is_default", "height")
    loaded = materialize(
        read_json_lines(
            spark,
            landing_dir,
            schemas.prune_schema(schemas.ENTITY, *fields, terms.CATEGORY_NAMES),
        )
    )
    VersionedTable(spark, f"{output_dir}/bad_records").publish(
        loaded.select("bad_record").dropna()
    )
    return (
        loaded.filter(F.col("record").isNotNull())
        .select("record.*")
        .select(*fields, *terms.slot_names())
    )


def json_partial_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse three entity fields into typed columns, keep three as strings and drop the rest."""
    schema = schemas.prune_schema(
        schemas.ENTITY, "name", "is_default", "base_experience"
    ).add("height", schemas.STRING)
    documents = readable_documents(read_table(spark, data_dir, "entity_docs"), schema)
    return with_column_once(
        documents, "opaque", extract_json_fields("body", ["abilities", "sprites"])
    ).select(
        "url",
        "name",
        "is_default",
        "base_experience",
        restore_number_literal("body", "height", F.col("height")).alias("height_text"),
        F.col("opaque.abilities").alias("abilities_json"),
        F.col("opaque.sprites").alias("sprites_json"),
    )
