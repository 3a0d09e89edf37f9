"""Streaming history: late files, repeated rows across batches, and restarts give the batch result."""

import os
import tempfile

import pyarrow.parquet as pq

from cargostat.plans.sql import reference_sql
from cargostat.streaming import history_stream as HS
from tests.compare import duck, mismatches, rows_of_duck, rows_of_spark


def _split_source(folder: str) -> tuple[str, str, str]:
    """The history table as two files: most rows first, the latest-loaded rows (plus repeats) later."""
    table = pq.read_table(os.path.join(folder, "order_history.parquet")).sort_by("loaded_ts")
    cut = int(table.num_rows * 0.7)
    src = tempfile.mkdtemp(prefix="history-feed-")
    first, second = table.slice(0, cut), table.slice(cut - 50)
    return src, first, second


def _run(spark, updates_of, result_of, folder, sql_name):
    src, first, second = _split_source(folder)
    out = tempfile.mkdtemp(prefix="history-stream-")
    pq.write_table(first, os.path.join(src, "part-1.parquet"))
    updates = updates_of(HS.history_stream(spark, src + "/*.parquet"))
    HS.run_until_caught_up(updates, f"{out}/rows", f"{out}/_checkpoint")
    pq.write_table(second, os.path.join(src, "part-2.parquet"))
    # Restart from the same checkpoint: only the new file is read.
    HS.run_until_caught_up(updates_of(HS.history_stream(spark, src + "/*.parquet")), f"{out}/rows",
                           f"{out}/_checkpoint")
    HS.run_until_caught_up(updates_of(HS.history_stream(spark, src + "/*.parquet")), f"{out}/rows",
                           f"{out}/_checkpoint")
    got = result_of(spark, f"{out}/rows")
    cols, expected = rows_of_duck(duck(folder), reference_sql()[sql_name])
    assert cols == got.columns
    problem = mismatches(rows_of_spark(got), expected)
    assert not problem, problem


def test_line_latest_state_stream(spark, sf0001):
    _run(spark, HS.line_state_updates, HS.line_state_result, sf0001, "stream_line_latest_state")


def test_hourly_change_counts_stream(spark, sf0001):
    _run(spark, HS.hourly_change_updates, HS.hourly_change_result, sf0001, "stream_hourly_change_counts")
