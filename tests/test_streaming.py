"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

from __future__ import annotations

import os
import re
import time

import pytest
from pyspark.errors import StreamingQueryException

from linkloom import plain_sql
from linkloom.sources.tables import read_table
from linkloom.streaming.documents import DocumentIngest, LatestDocuments
from linkloom.streaming.monitoring import FailureBursts, FetchHealth
from linkloom.streaming.standings import AdvantageScores, MoveFrequency, TallestEntities
from tests.support import awkward
from tests.support.building import entity, fetch, move, write_catalog, write_table
from tests.support.compare import assert_same_rows, run_sql, tuples
from tests.support.plans import physical_plan

JOBS = {
    "stream_document_ingest": DocumentIngest,
    "stream_latest_documents": LatestDocuments,
    "stream_tallest_entities": TallestEntities,
    "stream_move_frequency": MoveFrequency,
    "stream_advantage_scores": AdvantageScores,
    "stream_fetch_health": FetchHealth,
    "stream_failure_bursts": FailureBursts,
}


@pytest.mark.parametrize("name", JOBS)
def test_failure_between_write_and_commit_does_not_double_count(spark, tmp_path, name):
    tables = awkward.tables(seed=2)
    data_dir = write_catalog(tmp_path / "catalog", **tables)
    log_dir = tmp_path / "log"
    log_dir.mkdir()
    for part in range(3):
        write_table(
            log_dir / f"{part}.parquet", "fetch_log", tables["fetch_log"][part::3]
        )
    job_args = (
        [data_dir, f"{tmp_path}/out"]
        if JOBS[name] is AdvantageScores
        else [f"{tmp_path}/out"]
    )

    class FailingJob(JOBS[name]):
        def store(self, batch_df, batch_id):
            super().store(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("stopped")

    with pytest.raises(StreamingQueryException, match="stopped"):
        FailingJob(spark, *job_args).start(
            str(log_dir), files_per_batch=1, partitions=3
        ).awaitTermination()
    resumed_job = JOBS[name](spark, *job_args)
    query = resumed_job.start(str(log_dir), files_per_batch=1, partitions=3)
    query.awaitTermination()

    assert [progress.batchId for progress in query.recentProgress] == [1, 2]
    assert_same_rows(
        resumed_job.result(), run_sql(plain_sql.load_statements()[name], data_dir)
    )


def run_batches_with_restarts(job, base_dir, *batches):
    """Yield the job's result after each batch of log rows, restarting the query between batches."""
    log_dir = base_dir / "log"
    log_dir.mkdir()
    for batch_index, rows in enumerate(batches):
        write_table(log_dir / f"{batch_index}.parquet", "fetch_log", rows)
        job.start(str(log_dir), partitions=3).awaitTermination()
        yield job.result()


def test_tallest_entities_reranks_on_changes_and_ignores_stale_rows(spark, tmp_path):
    def make_entity_fetch(fetch_id, entity_url, seconds, height, category="leaf"):
        return fetch(
            fetch_id, entity_url, seconds, entity(0, types=[category], height=height)
        )

    results = run_batches_with_restarts(
        TallestEntities(spark, f"{tmp_path}/out"),
        tmp_path,
        [
            make_entity_fetch(1, "a", 10, 9),
            make_entity_fetch(2, "b", 10, 7),
            make_entity_fetch(3, "c", 10, 5),
        ],
        [make_entity_fetch(4, "a", 20, 7)],
        [fetch(5, "a", 30, status=404), make_entity_fetch(6, "b", 30, 7, "stone")],
        [make_entity_fetch(7, "a", 25, 99)],
    )
    assert [tuples(result.select("category", "url")) for result in results] == [
        [("leaf", "a")],
        [("leaf", "a"), ("leaf", "b")],
        [("leaf", "c"), ("stone", "b")],
        [("leaf", "c"), ("stone", "b")],
    ]


def test_move_frequency_retracts_counts_from_replaced_document(spark, tmp_path):
    def make_entity_fetch(fetch_id, entity_url, *move_names):
        return fetch(
            fetch_id,
            entity_url,
            fetch_id,
            entity(0, moves=[move(name, "level-up") for name in move_names]),
        )

    results = run_batches_with_restarts(
        MoveFrequency(spark, f"{tmp_path}/out"),
        tmp_path,
        [
            make_entity_fetch(1, "a", "zap", "zap", "cut"),
            make_entity_fetch(2, "b", "zap"),
        ],
        [
            make_entity_fetch(3, "a", "zap"),
            make_entity_fetch(1, "a", "zap", "zap", "cut"),
        ],
    )
    assert list(map(tuples, results)) == [
        [("cut", 1, 1), ("zap", 3, 2)],
        [("zap", 2, 2)],
    ]


def test_reads_new_file_with_old_modification_time(spark, tmp_path):
    job = LatestDocuments(spark, f"{tmp_path}/out")
    log_dir = tmp_path / "log"
    log_dir.mkdir()
    for index, days_old in enumerate([0, 400]):
        write_table(
            log_dir / f"{index}.parquet", "fetch_log", [fetch(index, str(index), 0, {})]
        )
        os.utime(log_dir / f"{index}.parquet", (time.time() - days_old * 86_400,) * 2)
        job.start(str(log_dir), partitions=3).awaitTermination()
    assert tuples(job.result().select("url")) == [("0",), ("1",)]


def test_ingest_sends_only_fetch_ids_to_python_workers(spark, handmade_dir):
    plan = physical_plan(
        DocumentIngest(spark).transform(read_table(spark, handmade_dir, "fetch_log"))
    )
    assert re.findall(r"(?:Python|Arrow|Pandas) \[?\w+\((\w+)#\d+L?\)", plan) == [
        "fetch_id"
    ]
    assert "MapIn" not in plan


def test_late_failure_merges_adjacent_bursts(spark, tmp_path):
    def make_failed_fetch(fetch_id, url, seconds):
        return fetch(fetch_id, url, seconds, status=503)

    results = run_batches_with_restarts(
        FailureBursts(spark, f"{tmp_path}/out"),
        tmp_path,
        [
            make_failed_fetch(1, "a", 0),
            make_failed_fetch(2, "a", 600),
            make_failed_fetch(3, "c", 900.000001),
        ],
        [make_failed_fetch(4, "b", 300), make_failed_fetch(1, "a", 0)],
    )
    assert [tuples(result.select("failures", "n_urls")) for result in results] == [
        [(1, 1)] * 3,
        [(1, 1), (3, 2)],
    ]


def test_replaying_processed_log_is_idempotent(spark, awkward_dir, tmp_path):
    job = MoveFrequency(spark, str(tmp_path))
    first_result = tuples(job.replay(awkward_dir))
    published_versions = job.answer.versions()
    assert len(published_versions) == 3
    assert tuples(job.replay(awkward_dir)) == first_result
    assert job.answer.versions() == published_versions
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
