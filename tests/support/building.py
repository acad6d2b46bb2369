"""Builders for synthetic test catalogs."""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from linkloom import schemas
from linkloom.plans.terms import STAT_NAMES
from linkloom.sources.tables import table_path

BASE_URL = "https://catalog.example/v2"
START_TIME = datetime(2026, 3, 2, tzinfo=timezone.utc)


def url(kind: str, key: object) -> str:
    return f"{BASE_URL}/{kind}/{key}/"


def link(kind: str, name: str | None) -> dict:
    return {"name": name, "url": url(kind, name)}


def move(name: str | None, *methods: str) -> dict:
    details = [
        {
            "level_learned_at": i,
            "move_learn_method": link("method", method),
            "version_group": link("version", f"v{i}"),
        }
        for i, method in enumerate(methods)
    ]
    return {"move": link("move", name), "version_group_details": details}


def entity(
    entity_id: int,
    name: str | None = None,
    types: Sequence[str] = (),
    stats: Sequence = (),
    **fields,
) -> dict:
    """Build an entity that can be used as both a document and a row of the stored snapshot."""
    return {
        "id": entity_id,
        "url": url("entity", entity_id),
        "ordinal": entity_id,
        "name": name,
        "is_default": True,
        "species": link("species", name),
        "types": [
            {"slot": slot, "type": link("category", category)}
            for slot, category in enumerate(types, start=1)
        ],
        "stats": [
            {"base_stat": value, "stat": link("stat", stat_name)}
            for stat_name, value in zip(STAT_NAMES, stats)
        ],
        "moves": [],
        **fields,
    }


def node(name: str | None, *children: dict | None) -> dict:
    return {"species": link("species", name), "evolves_to": list(children)}


def response(request_url: str, document: object, status: int | None = 200) -> dict:
    return {"url": request_url, "status": status, "body": json.dumps(document)}


def index_page(kind: str, records: Sequence, first_ordinal: int = 0) -> dict:
    page_url = f"{BASE_URL}/{kind}/?offset={first_ordinal}"
    return {
        "page_url": page_url,
        "kind": kind,
        "first_ordinal": first_ordinal,
        "body": json.dumps({"results": records}),
    }


def member_page(category_url: str, members: Sequence, offset: int = 0) -> dict:
    page_url = f"{category_url}members?offset={offset}"
    return {
        "page_url": page_url,
        "category_url": category_url,
        "body": json.dumps({"members": members}),
    }


def fetch(
    fetch_id: int,
    request_url: str,
    offset_seconds: float,
    document: object = None,
    status: int | None = 200,
    **fields,
) -> dict:
    """Build a fetch log row timestamped ``offset_seconds`` after ``START_TIME``."""
    timestamp = START_TIME + timedelta(seconds=offset_seconds)
    return {
        "fetch_id": fetch_id,
        "request_id": fetch_id,
        "attempt": 1,
        "url": request_url,
        "kind": "entity",
        "worker": "worker-a",
        "fetched_at": timestamp,
        "logged_at": timestamp,
        "status": status,
        "body": None if document is None else json.dumps(document),
        **fields,
    }


def write_table(path: str | Path, name: str, rows: Sequence[dict]) -> None:
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schemas.TABLES[name])), path
    )


def write_catalog(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write every catalog table to ``data_dir``. Omitted tables are written with no rows."""
    data_dir.mkdir(exist_ok=True)
    for name in schemas.TABLES:
        write_table(table_path(str(data_dir), name), name, tables.get(name, ()))
    return str(data_dir)
