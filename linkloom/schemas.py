"""Schemas for the catalog's JSON documents and stored tables.

An *entity* is one form of a species, a *chain* is an evolution tree of species and a *category* is an elemental
class. Documents reference each other through *links*, which contain a name and a URL.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()


def record(**fields: DataType) -> StructType:
    """Build a struct type with nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def prune_schema(schema: StructType, *paths: str) -> StructType:
    """Keep only the fields at the dotted ``paths``, which pass through lists, as in ``"moves.move.name"``.

    Spark prunes neither JSON that is parsed with options nor fields that are read inside a lambda, so jobs say up
    front what they need.
    """
    subpaths_by_field: dict[str, list[str]] = {}
    for path in paths:
        field, _, subpath = path.partition(".")
        subpaths_by_field.setdefault(field, []).append(subpath)
    return record(
        **{
            name: _prune_type(schema[name].dataType, subpaths)
            for name, subpaths in subpaths_by_field.items()
        }
    )


def _prune_type(data_type: DataType, paths: list[str]) -> DataType:
    if "" in paths:
        return data_type
    if isinstance(data_type, ArrayType):
        return ArrayType(_prune_type(data_type.elementType, paths))
    return prune_schema(data_type, *paths)


def tree_node(levels: int, **fields: DataType) -> StructType:
    """Build a chain node schema with ``fields``, unrolled ``levels`` deep because Spark has no recursive types."""
    if levels < 1:
        raise ValueError(f"a tree has at least one level, not {levels}")
    if levels == 1:
        return record(**fields)
    return record(**fields, evolves_to=ArrayType(tree_node(levels - 1, **fields)))


def chain_document(levels: int = 3) -> StructType:
    """Build the schema of a chain document whose tree has ``levels`` node levels."""
    return record(
        id=BIGINT,
        baby_trigger_item=LINK,
        chain=tree_node(levels, species=LINK, is_baby=BOOLEAN),
    )


LINK = record(name=STRING, url=STRING)
MEMBER = record(entity=LINK, slot=INT)

_STATS = ArrayType(record(base_stat=INT, effort=INT, stat=LINK))
_TYPES = ArrayType(record(slot=INT, type=LINK))
_DETAILS = ArrayType(
    record(level_learned_at=INT, move_learn_method=LINK, version_group=LINK)
)
_MOVES = ArrayType(record(move=LINK, version_group_details=_DETAILS))

ENTITY = record(
    id=BIGINT,
    name=STRING,
    is_default=BOOLEAN,
    height=INT,
    weight=INT,
    order=INT,
    base_experience=INT,
    species=LINK,
    stats=_STATS,
    types=_TYPES,
    moves=_MOVES,
)

CATEGORY = record(
    id=BIGINT,
    name=STRING,
    damage_relations=record(
        double_damage_to=ArrayType(LINK),
        half_damage_to=ArrayType(LINK),
        no_damage_to=ArrayType(LINK),
        double_damage_from=ArrayType(LINK),
        half_damage_from=ArrayType(LINK),
        no_damage_from=ArrayType(LINK),
    ),
)

DOCUMENTS = {"entity": ENTITY, "chain": chain_document(), "category": CATEGORY}

RESPONSE = record(url=STRING, status=INT, body=STRING, error=STRING)
COUNTED_RESPONSE = StructType([*RESPONSE, *record(attempts=INT)])

TABLES = {
    "index_pages": record(
        page_url=STRING, kind=STRING, first_ordinal=BIGINT, body=STRING
    ),
    "member_pages": record(page_url=STRING, category_url=STRING, body=STRING),
    "entity_docs": RESPONSE,
    "chain_docs": RESPONSE,
    "category_docs": RESPONSE,
    "fetch_log": record(
        fetch_id=BIGINT,
        request_id=BIGINT,
        attempt=INT,
        url=STRING,
        kind=STRING,
        worker=STRING,
        fetched_at=TIMESTAMP,
        logged_at=TIMESTAMP,
        status=INT,
        elapsed_ms=INT,
        body=STRING,
        error=STRING,
    ),
    "entities": record(
        id=BIGINT,
        url=STRING,
        ordinal=BIGINT,
        name=STRING,
        is_default=BOOLEAN,
        height=INT,
        weight=INT,
        sort_order=INT,
        base_experience=INT,
        species=LINK,
        stats=_STATS,
        types=_TYPES,
        moves=_MOVES,
    ),
    "chains": record(
        url=STRING,
        ordinal=BIGINT,
        id=STRING,
        chain=tree_node(3, species=LINK, is_baby=STRING),
    ),
}
