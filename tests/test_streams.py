"""Tests that streams interrupted mid-batch recover to the same output as an uninterrupted run."""

import shutil
from dataclasses import replace
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from reachcast.plans.experiments import AB_TEST_STREAM_SQL
from reachcast.plans.transactions import USER_PROFILE_STREAM_SQL, VELOCITY_SQL
from reachcast.settings import FeatureConfig
from reachcast.sources import keyed_table
from reachcast.sources.tables import table_path
from reachcast.streaming import customers, experiments, velocity
from reachcast.streaming.feeds import FileSource
from tests import brute_force
from tests.helpers import assert_same_rows, read_rows, stopped_before_publishing


@pytest.fixture(autouse=True)
def several_partitions(monkeypatch):
    monkeypatch.setattr(keyed_table, "ROWS_PER_PARTITION", 60)


def deliver_batches(data_dir, table_name, input_dir):
    """Write a table to the input directory as three files, yielding a source after each."""
    table = pq.read_table(table_path(data_dir, table_name))
    input_dir.mkdir()
    for batch_id in range(3):
        pq.write_table(
            table.take(list(range(batch_id, len(table), 3))), input_dir / "_arriving"
        )
        (input_dir / "_arriving").rename(input_dir / f"{batch_id}.parquet")
        yield FileSource(str(input_dir), files_per_batch=1)


def query_duckdb(data_dir, table_name, sql):
    with duckdb.connect() as conn:
        conn.read_parquet(table_path(data_dir, table_name)).create_view(table_name)
        return conn.sql(sql).fetchall()


def delete_checkpoint_commit(output_dir, batch_id):
    """Delete a batch's checkpoint commit to simulate a crash right after its output is written."""
    for file in Path(output_dir, "checkpoint", "commits").glob(f"*{batch_id}*"):
        file.unlink()


def run_with_restarts(spark, stream, data_dir, table_name, work_dir):
    """Run a stream with simulated crashes and return its output rows.

    Crashes occur after a batch's last write, before its first, and between writes if it has two.
    """
    output_dir = f"{work_dir}/output"
    batches = deliver_batches(data_dir, table_name, work_dir / "inbox")
    stream.start(spark, next(batches), output_dir).awaitTermination()
    delete_checkpoint_commit(output_dir, 0)
    source = next(batches)
    with stopped_before_publishing():
        stream.start(spark, source, output_dir).awaitTermination()
    if Path(output_dir, "seen").exists():
        with stopped_before_publishing("seen/_published"):
            stream.start(spark, source, output_dir).awaitTermination()
    stream.start(spark, next(batches), output_dir).awaitTermination()
    return stream.read(spark, output_dir).collect()


def get_latest_records(data_dir):
    uploads = read_rows(data_dir, "customer_uploads")
    latest = {}
    for upload in sorted(uploads, key=lambda u: (u["uploaded_at"], u["upload_id"])):
        for line in brute_force.get_scorable_lines(upload["csv_text"]) or []:
            lineage = upload["upload_id"], line["row_no"], upload["uploaded_at"]
            latest[line["customer_id"]] = (
                *(line[name] for name in FeatureConfig().names),
                *lineage,
            )
    return [(customer_id, *values) for customer_id, values in latest.items()]


def test_running_stream_processes_files_as_they_arrive(spark, small_dir, tmp_path):
    output_dir = f"{tmp_path}/output"
    batches = deliver_batches(small_dir, "ab_outcomes", tmp_path / "inbox")
    query = experiments.start(
        spark, replace(next(batches), interval="200 milliseconds"), output_dir
    )
    try:
        for _ in batches:
            query.processAllAvailable()
    finally:
        query.stop()
    expected = query_duckdb(small_dir, "ab_outcomes", AB_TEST_STREAM_SQL)
    assert_same_rows(experiments.read(spark, output_dir).collect(), expected)


def test_stream_is_exactly_once_after_checkpoint_loss(spark, small_dir, tmp_path):
    output_dir = f"{tmp_path}/output"
    for source in deliver_batches(small_dir, "ab_outcomes", tmp_path / "inbox"):
        experiments.start(
            spark, replace(source, files_per_batch=3), output_dir
        ).awaitTermination()
        shutil.rmtree(f"{output_dir}/checkpoint")
    expected = query_duckdb(small_dir, "ab_outcomes", AB_TEST_STREAM_SQL)
    assert_same_rows(experiments.read(spark, output_dir).collect(), expected)
