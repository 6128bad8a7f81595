"""Streaming results match batch results for any micro-batch split, even after a failed batch."""

from __future__ import annotations

import random
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows, run_sql
from tests.faults import stopped_before_moving_to
from tests.rows import RECEIVED_AT, raw, make_sale, collect_sorted_rows
from tillhouse.datasets import SALES
from tillhouse.definitions import get_sql_definition
from tillhouse.functions.money import cast_decimals_to_double
from tillhouse.operators.changes import signed_amount
from tillhouse.sources.raw import CSV_FILES_SCHEMA, DataFolder
from tillhouse.sources.tables import BatchLog, Table
from tillhouse.streaming import layers, monitors, revenue
from tillhouse.streaming.feeds import run_available_now, read_feed
from tillhouse.streaming.ledger import SalesLedger


class StreamFeeder:
    """Feeds the rows of one table to a stream in micro-batches."""

    def __init__(
        self, spark, work_dir, data_dir, table_name="raw_sales", schema=SALES.raw_schema
    ):
        self.data_dir = data_dir
        self.rows = pq.read_table(f"{data_dir}/{table_name}.parquet")
        self.inbox = work_dir / "inbox"
        self.checkpoint = str(work_dir / "checkpoint")
        self.inbox.mkdir()
        self.stream = read_feed(spark, str(self.inbox), schema)

    def shuffled(self) -> list:
        """Return the rows in random order, split into three batches."""
        indices = random.Random(2).sample(range(len(self.rows)), len(self.rows))
        return [self.rows.take(indices[start::3]) for start in range(3)]

    def deliver(self, job, batches, fail_at: str | None = None) -> None:
        """Run the job on each batch, failing the second batch once at ``fail_at`` if given."""
        for batch_index, batch in enumerate(batches):
            pq.write_table(batch, self.inbox / f"{batch_index}.parquet")
            if batch_index == 1 and fail_at:
                with stopped_before_moving_to(fail_at):
                    run_available_now(job, self.checkpoint)
            run_available_now(job, self.checkpoint)

    def assert_gives(self, query_name: str, actual_df) -> None:
        assert_same_rows(
            cast_decimals_to_double(actual_df),
            run_sql(self.data_dir, get_sql_definition(query_name)),
        )


@pytest.fixture
def feed(spark, tmp_path, awkward_dir):
    return StreamFeeder(spark, tmp_path, awkward_dir)


@pytest.fixture
def data(spark, awkward_dir):
    return DataFolder(spark, awkward_dir)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "out" / "result"))


def test_bronze_ingests_each_file_exactly_once(spark, tmp_path, awkward_dir):
    feed = StreamFeeder(spark, tmp_path, awkward_dir, "csv_files", CSV_FILES_SCHEMA)
    bronze_dir = str(tmp_path / "bronze")
    batches_with_duplicates = [*feed.shuffled(), feed.rows]
    feed.deliver(
        layers.ingest_files(feed.stream, bronze_dir),
        batches_with_duplicates,
        "sales/batch_id=1",
    )
    feed.assert_gives(
        "stream_ingest_bronze", layers.count_daily_arrivals(spark, bronze_dir)
    )


def test_silver_matches_batch_result(feed, lake):
    job = layers.maintain_silver(feed.stream, lake.silver(SALES))
    feed.deliver(job, feed.shuffled(), "opened/year=2024/month=1")
    feed.assert_gives(
        "stream_clean_sales", lake.silver(SALES).read().drop("ingested_at")
    )


@pytest.mark.parametrize("step", ["result/ready-table", "out/result"])
def test_store_revenue_matches_batch_result(feed, data, table, step):
    job = revenue.maintain_store_revenue(feed.stream, data.stores(), table)
    feed.deliver(job, feed.shuffled(), step)
    feed.assert_gives("stream_store_revenue", table.read())


@pytest.mark.parametrize("step", ["totals/ready-partitions", "result/ready-table"])
def test_top_products_match_batch_result(feed, data, table, step):
    job = revenue.maintain_top_products(feed.stream, data.products(), table)
    feed.deliver(job, [*feed.shuffled(), feed.rows.slice(0, 50)], step)
    feed.assert_gives("stream_top_products", table.read())


def test_ledger_changes_are_consistent_across_snapshots_and_replays(spark, tmp_path):
    ledger = SalesLedger(spark, str(tmp_path / "ledger"), batches=2)
    sale_versions = [(1, 5), (2, 5), (1, 7), (1, 6), (2, 9)]
    expected = [[5], [5], [-5, 7], [], [-5, 9]]
    for batch_id, (sale_number, hours) in enumerate(sale_versions):
        row = make_sale(
            sale_number,
            revenue_eur=hours,
            received_at=RECEIVED_AT + timedelta(hours=hours),
        )
        for _ in range(2):
            changes = ledger.post(raw(spark, SALES, [row]), batch_id)
            amounts = collect_sorted_rows(changes, signed_amount(changes.revenue_eur))
            assert [amount for (amount,) in amounts] == expected[batch_id]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/ledger_snapshot"), "revenue_eur"
    ) == [(5,), (7,)]
    assert BatchLog(spark, str(tmp_path / "ledger")).batch_ids() == [4]


def test_backlog_is_processed_in_bounded_batches(spark, feed):
    for batch_index, batch in enumerate(feed.shuffled()):
        pq.write_table(batch, feed.inbox / f"{batch_index}.parquet")
    batch_sizes = []
    stream = read_feed(spark, str(feed.inbox), SALES.raw_schema, batch_bytes=1)
    job = stream.writeStream.foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    run_available_now(job, feed.checkpoint)
    assert (len(batch_sizes), sum(batch_sizes)) == (3, len(feed.rows))


def test_quality_monitor_matches_batch_result(feed, table):
    feed.deliver(
        monitors.monitor_quality(feed.stream, table), feed.shuffled(), "out/result"
    )
    feed.assert_gives("stream_quality_monitor", table.read())


def test_feed_sessions_count_delivery_once_when_split_across_batches(feed, table):
    rows = feed.rows.sort_by("received_at")
    arrival_times = rows["received_at"].to_pylist()
    peak_time = max(set(arrival_times), key=arrival_times.count)
    split_index = arrival_times.index(peak_time) + arrival_times.count(peak_time) // 2
    batches = [
        rows.slice(0, split_index - 20),
        rows.slice(split_index - 20, 20),
        rows.slice(split_index),
    ]
    feed.deliver(
        monitors.track_feed_sessions(feed.stream, table), batches, "out/result"
    )
    feed.assert_gives("stream_feed_sessions", table.read())


def test_feed_sessions_reject_out_of_order_rows(feed, table):
    with pytest.raises(Exception, match="out of order"):
        feed.deliver(monitors.track_feed_sessions(feed.stream, table), feed.shuffled())


def test_reversals_match_batch_result(spark, feed, tmp_path):
    pairs_log = BatchLog(spark, str(tmp_path / "pairs"))
    job = monitors.match_reversals(feed.stream, pairs_log)
    feed.deliver(job, [*feed.shuffled(), feed.rows], "pairs/batch_id=1")
    feed.assert_gives("stream_reversal_matching", pairs_log.read().drop("batch_id"))
