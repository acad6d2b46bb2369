"""Tests for versioned and upsert tables and the jobs that persist their output."""

from __future__ import annotations

import json
import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from linkloom import schemas, tuning
from linkloom.plans import decoding, exporting, listings, merging, moves, snapshots
from linkloom.sources.documents import LoadResult
from linkloom.storage.upserts import UpsertTable
from linkloom.storage.versioned import VersionedTable
from linkloom.storage.workspace import output_folder, shared_folder
from tests.support.building import (
    entity,
    fetch,
    index_page,
    move,
    response,
    url,
    write_catalog,
)
from tests.support.compare import tuples
from tests.support.plans import inspecting_intermediates, physical_plan

# Synthetic responses with malformed JSON bodies.
TRUNCATED_RESPONSE = {"url": "cut", "status": 200, "body": '{"id": 2, "name": "cu'}
UNESCAPED_NEWLINE_RESPONSE = {
    "url": "broken",
    "status": 200,
    "body": '{"id": 3, "name": "two\nlines"}',
}


def test_output_folder_defaults_to_session_checkpoint_dir(spark):
    assert output_folder(spark, None, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)


def test_failed_publish_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.publish(spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        table.publish(
            spark.range(100).select(
                F.when(F.col("id") < 99, F.col("id")).otherwise(
                    F.raise_error("stopped")
                )
            )
        )
    assert table.read().count() == 3
    table.publish(spark.range(5))
    assert (table.read().count(), table.read_all().count()) == (5, 8)


def test_upsert_keeps_latest_row_across_replays_and_compaction(any_spark, tmp_path):
    table = UpsertTable(
        any_spark, str(tmp_path), ["key"], ["at"], n_buckets=2, max_layers=1
    )
    batches = [
        [("a", 5), ("b", 1), ("b", 2), ("d", 1)],
        [("a", 4), ("b", 3)],
        [("a", 5), ("b", 4), ("c", 1)],
    ]
    for batch_id in (0, 1, 1, 2):
        table.upsert(
            any_spark.createDataFrame(batches[batch_id], "key string, at int"), batch_id
        )
    assert tuples(table.read()) == [("a", 5), ("b", 4), ("c", 1), ("d", 1)]
    assert tuples(table.read(1)) == [("a", 5), ("b", 3), ("d", 1)]
    assert tuples(table.changes(2).select("key", "before.at", "after.at")) == [
        ("b", 3, 4),
        ("c", None, 1),
    ]


def test_small_upserts_touch_one_bucket_without_rewriting_base_layer(spark, tmp_path):
    def open_table(n_buckets: int) -> UpsertTable:
        return UpsertTable(
            spark, str(tmp_path), ["id"], ["at"], n_buckets, max_layers=2
        )

    def make_batch(n_keys: int, version: int):
        return spark.range(n_keys).selectExpr(
            "id", f"{version} AS at", "sha2(string(id), 256) AS body"
        )

    open_table(n_buckets=4).upsert(make_batch(4000, 0), 0)
    table = open_table(n_buckets=9)
    for batch_id in range(1, 5):
        table.upsert(make_batch(1, batch_id), batch_id)
    layers = [
        folder.name.split("-since-")
        for folder in tmp_path.glob("*/v0000000[1-9]-*/layer=*")
    ]
    (bucket,), start_batch_ids = map(set, zip(*layers))
    assert bucket.endswith("-of-4") and "0" not in start_batch_ids
    assert all(bucket in path for path in table.changes(4).inputFiles())
    assert tuples(table.read().groupBy("at").count()) == [(0, 3999), (4, 1)]

    expired = table.expired_folders()
    active_files = [
        path for batch_id in (3, 4) for path in table.read(batch_id).inputFiles()
    ]
    assert len(expired) == 3 and not [
        path for path in active_files for folder in expired if folder in path
    ]


def test_rerun_replaces_table_and_quarantine_but_failed_strict_run_preserves_both(
    spark, tmp_path
):
    valid_response = response("good", entity(1, "one", moves=[move("zap", "scroll")]))
    data_dir = write_catalog(
        tmp_path / "crawl",
        entity_docs=[
            valid_response,
            TRUNCATED_RESPONSE,
            response("busy", {}, status=503),
        ],
    )
    output_dir = f"{tmp_path}/out"
    for _ in range(2):
        snapshots.entity_snapshot_load(spark, data_dir, output_dir)
    with pytest.raises(Exception, match="unreadable response for cut: malformed"):
        snapshots.entity_snapshot_load(spark, data_dir, output_dir, strict=True)

    load_result = LoadResult.of(VersionedTable(spark, output_dir).read())
    assert load_result.documents.drop("url").schema == schemas.ENTITY
    assert [
        row.moves[0].version_group_details[0].move_learn_method.name
        for row in load_result.documents.collect()
    ] == ["scroll"]
    assert tuples(load_result.quarantine) == [
        ("busy", "failed", 503, "{}", None),
        ("cut", "malformed", 200, TRUNCATED_RESPONSE["body"], None),
    ]


def test_strict_load_accepts_valid_responses(spark, handmade_dir):
    assert (
        snapshots.entity_snapshot_load(spark, handmade_dir, strict=True).count() == 15
    )


@pytest.mark.parametrize(
    ("levels", "n_nodes", "truncated"), [(1, 1, True), (3, 3, True), (4, 5, False)]
)
def test_chain_snapshot_truncates_at_configured_depth(
    spark, handmade_dir, tmp_path, levels, n_nodes, truncated
):
    loaded_df = snapshots.chain_snapshot_load(
        spark, handmade_dir, str(tmp_path), levels
    )
    assert tuples(loaded_df.filter("root = 'lin0'").select("n_nodes", "truncated")) == [
        (n_nodes, truncated)
    ]
    stored_df = LoadResult.of(VersionedTable(spark, str(tmp_path)).read()).documents
    assert stored_df.drop("url", "truncated").schema == schemas.chain_document(levels)


def test_merge_is_idempotent(spark, tmp_path):
    log = [
        fetch(1, url("entity", 1), 10, entity(1, "new", moves=[move("zap", "scroll")])),
        fetch(2, url("entity", 1), 20, body=TRUNCATED_RESPONSE["body"]),
        fetch(3, url("entity", 2), 10, status=410),
        fetch(4, url("entity", 4), 10, entity(4, "added", order=9)),
    ]
    data_dir = write_catalog(
        tmp_path / "in",
        entities=[entity(n, "old") for n in (1, 2, 3)],
        fetch_log=log * 2,
    )
    for _ in range(2):
        merging.snapshot_upsert(spark, data_dir, f"{tmp_path}/out")
        merged_df = merging.read_merged_entities(spark, f"{tmp_path}/out")
        assert tuples(
            merged_df.select(
                "id",
                "ordinal",
                "name",
                "sort_order",
                F.col("moves.move.name").alias("moves"),
            )
        ) == [
            (1, 1, "new", None, ["zap"]),
            (3, 3, "old", None, []),
            (4, None, "added", 9, []),
        ]
        assert tuples(
            VersionedTable(spark, f"{tmp_path}/out/quarantine")
            .read()
            .select("fetch_id")
        ) == [(2,)]


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_merge_is_order_independent_and_late_rows_do_not_undo_deletes(
    spark, tmp_path, order
):
    logs = [
        [
            fetch(1, url("entity", 1), 5, entity(1, "stale")),
            fetch(2, url("entity", 2), 5, status=404),
        ],
        [
            fetch(3, url("entity", 1), 20, status=404),
            fetch(4, url("entity", 2), 20, entity(2, "back")),
        ],
    ]
    for log_index in order:
        data_dir = write_catalog(
            tmp_path / str(log_index),
            entities=[entity(1), entity(2)],
            fetch_log=logs[log_index],
        )
        merging.snapshot_upsert(spark, data_dir, f"{tmp_path}/out")
    merged_df = merging.read_merged_entities(spark, f"{tmp_path}/out")
    assert tuples(merged_df.select("name", "ordinal", "action", "fetch_id")) == [
        ("back", 2, "updated", 4)
    ]


def test_merge_shuffles_documents_once_per_write_and_not_for_report(spark, tmp_path):
    session, shuffle_counts = spark.newSession(), []
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism + 1
    )

    def record_shuffle_count(df):
        if "layer" in df.columns:
            shuffle_counts.append(physical_plan(df).count("Exchange hashpartitioning"))

    log = [
        fetch(1, url("entity", 1), 10, entity(1, "new", moves=[move("zap", "scroll")]))
    ]
    data_dir = write_catalog(
        tmp_path / "in", entities=[entity(1), entity(2)], fetch_log=log
    )
    with inspecting_intermediates(record_shuffle_count):
        report_df = merging.snapshot_upsert(session, data_dir, f"{tmp_path}/out")
    # The first write shuffles the snapshot; the second shuffles the changes and their positions once each.
    assert shuffle_counts == [1, 2]
    assert not re.search(
        r"\b(species|stats|types|version_group_details)\b", physical_plan(report_df)
    )


def test_merged_table_keeps_initial_bucket_count(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(tuning.UPSERT_BUCKETS, "3")
    data_dir = write_catalog(
        tmp_path / "in",
        entities=[entity(1)],
        fetch_log=[fetch(1, url("entity", 1), 10, {})],
    )
    for merge_session in (session, spark):
        report_df = merging.snapshot_upsert(merge_session, data_dir, f"{tmp_path}/out")
        assert tuples(report_df.select("action", "fetch_id")) == [("updated", 1)]
    assert {
        folder.name.split("-")[2]
        for folder in tmp_path.glob("out/entities/batches/*/layer=*")
    } == {"3"}


def test_merge_report_handles_duplicate_urls_and_null_moves(any_spark, tmp_path):
    moves_with_nulls = [None, {}, move(None), move("zap", "scroll")]
    existing_entities = [
        entity(1, "first", url="twice", moves=moves_with_nulls),
        entity(2, "second", url="twice"),
        entity(3, "bare", url="bare", moves=None),
        entity(4, "old", url="replaced", moves=moves_with_nulls),
        entity(5, "nowhere", url=None),
    ]
    log = [
        fetch(1, "replaced", 10, {}),
        fetch(2, "added", 10, {"moves": moves_with_nulls}),
        fetch(3, "gone", 10, status=404),
    ]
    data_dir = write_catalog(
        tmp_path, entities=existing_entities * 2, fetch_log=log * 2
    )
    report_df = merging.snapshot_upsert(any_spark, data_dir).select(
        "url", "action", "fetch_id", "name", "n_moves"
    )
    assert len(tuples(report_df)) == 5 and set(tuples(report_df)) == {
        ("twice", "kept", None, "first", 4),
        ("bare", "kept", None, "bare", 0),
        ("replaced", "updated", 1, None, 0),
        ("added", "inserted", 2, None, 4),
        (None, "kept", None, "nowhere", 0),
    }


def test_entities_as_of_applies_fetches_up_to_cutoff(spark, tmp_path):
    log = [
        fetch(
            1,
            url("entity", 1),
            60,
            entity(1, "then", moves=[move("zap", "scroll", "mentor")]),
        ),
        fetch(2, url("entity", 1), 61, entity(1, "later")),
        fetch(3, url("entity", 2), 10, status=404),
    ]
    existing_entities = [
        *(entity(n, "old") for n in (1, 2, 3)),
        entity(9, "twin", url=url("entity", 3)),
    ]
    data_dir = write_catalog(tmp_path / "in", entities=existing_entities, fetch_log=log)
    summary_df = merging.entities_as_of(
        spark, data_dir, "2026-03-02T01:01+01:00", f"{tmp_path}/out"
    )
    assert tuples(summary_df.select("id", "name", "fetch_id", "n_details")) == [
        (1, "then", 1, 2),
        (3, "old", None, 0),
    ]
    assert tuples(
        VersionedTable(spark, f"{tmp_path}/out").read().select("moves.move.name")
    ) == [([],), (["zap"],)]


def test_export_keeps_links_without_url_and_reports_name_conflicts(spark, tmp_path):
    def make_move_entry(name: str | None, move_url: str | None = "zap-url") -> dict:
        return {"move": {"name": name, "url": move_url}}

    moves_by_url = {
        "a": [
            make_move_entry("zap"),
            make_move_entry(None),
            make_move_entry(None),
            None,
        ],
        "b": [make_move_entry("Zap"), make_move_entry("loose", None)],
    }
    responses = [
        TRUNCATED_RESPONSE,
        *(
            response(entity_url, {"moves": entries})
            for entity_url, entries in moves_by_url.items()
        ),
    ]
    data_dir = write_catalog(tmp_path / "in", entity_docs=responses)
    output_dir = f"{tmp_path}/out"
    for _ in range(2):
        assert tuples(
            exporting.catalog_relational_export(spark, data_dir, output_dir)
        ) == [("move", "zap-url", "Zap", 2, 4, 2)]
    assert (
        VersionedTable(spark, f"{output_dir}/tables/move_entries").read().count() == 6
    )
    assert tuples(
        VersionedTable(spark, f"{output_dir}/skipped/entity_docs").read()
    ) == [("cut", "malformed", 1)]


def test_read_learnset_filters_by_version_group(spark, tmp_path):
    version_groups = ["rel-01", "REL-01", "01", "", "a/b", "é" * 300, None]
    details = [
        {"level_learned_at": index, "version_group": {"name": name}}
        for index, name in enumerate(version_groups)
    ]
    data_dir = write_catalog(
        tmp_path / "in",
        entities=[entity(1, moves=[{"version_group_details": details}])],
    )
    learnset_df = moves.learnset_flatten(spark, data_dir, f"{tmp_path}/out")
    assert tuples(learnset_df.select("level", "version_group")) == list(
        enumerate(version_groups)
    )
    for level, name in enumerate(version_groups):
        assert tuples(
            moves.read_learnset(spark, f"{tmp_path}/out", name).select("level")
        ) == [(level,)]


def test_bad_records_are_quarantined_without_affecting_valid_records(spark, tmp_path):
    multiline_response = {"url": "good", "status": 200, "body": '{\r\n  "id": 1\n}'}
    responses = [
        TRUNCATED_RESPONSE,
        multiline_response,
        UNESCAPED_NEWLINE_RESPONSE,
        response("list", [{"id": 4}]),
        {**TRUNCATED_RESPONSE, "url": "", "body": ""},
    ]
    loaded_df = decoding.records_typed(
        spark, write_catalog(tmp_path / "in", entity_docs=responses), f"{tmp_path}/out"
    )
    assert tuples(loaded_df.select("id")) == [(1,)]
    assert VersionedTable(spark, f"{tmp_path}/out/bad_records").read().count() == 3


def test_records_inferred_registers_view_with_inferred_schema(spark, tmp_path):
    documents = [
        {
            "size": 1,
            "Size": "big",
            "parts": [{"VOID": 1, "odd `OBJECT` key": None}],
            "none": None,
        },
        {"size": 2.5, "Size": 3, "parts": [{"VOID": 1.5, "more": {"deep": [True]}}]},
    ]
    data_dir = write_catalog(
        tmp_path,
        entity_docs=[
            response(str(index), document) for index, document in enumerate(documents)
        ],
    )
    decoding.records_inferred(spark, data_dir, view="inferred_in_test")
    inferred_df = spark.table("inferred_in_test")
    assert dict(inferred_df.dtypes) == {
        "Size": "string",
        "none": "string",
        "parts": "array<struct<VOID:double,more:struct<deep:array<boolean>>,odd `OBJECT` key:string>>",
        "size_": "double",
    }
    assert tuples(inferred_df.select("Size", "size_", "parts.VOID")) == [
        ("3", 2.5, [1.5]),
        ("big", 1.0, [1.0]),
    ]


def test_wide_documents_keep_typed_columns_unless_as_map_is_set(spark, tmp_path):
    data_dir = write_catalog(
        tmp_path, entity_docs=[response("wide", {f"key{n}": n for n in range(10_001)})]
    )
    decoding.records_inferred(spark, data_dir, view="wide_in_test")
    assert [dtype for _, dtype in spark.table("wide_in_test").dtypes] == [
        "bigint"
    ] * 10_001
    decoding.records_inferred(spark, data_dir, view="wide_in_test", as_map=True)
    assert spark.table("wide_in_test").dtypes == [("fields", "map<string,string>")]


def test_deeply_nested_document_stays_typed_without_data_loss(spark, tmp_path):
    nested_array = json.loads("[" * 150 + "7" + "]" * 150)
    data_dir = write_catalog(
        tmp_path, entity_docs=[response("deep", {"deep": nested_array, "arr": [1]})]
    )
    decoding.records_inferred(spark, data_dir, view="deep_in_test")
    inferred_df = spark.table("deep_in_test")
    assert dict(inferred_df.dtypes)["arr"] == "array<bigint>"
    assert tuples(inferred_df.selectExpr("arr", "deep" + "[0]" * 99 + " AS rest")) == [
        ([1], "[" * 51 + "7" + "]" * 51)
    ]


def test_index_scan_reads_listing_from_nested_path(spark, tmp_path):
    page = {
        **index_page("entity", [], 40),
        "body": '{"data": {"rows": [{"rank": 7}, {"rank": "x"}]}}',
    }
    data_dir = write_catalog(tmp_path, index_pages=[page])
    listing_df = listings.rest_index_scan(
        spark, data_dir, "data.rows", schemas.record(rank=schemas.INT)
    )
    assert tuples(listing_df.select("ordinal", "rank")) == [(40, 7), (41, None)]
