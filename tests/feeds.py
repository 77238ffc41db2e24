"""Helpers for driving streaming jobs one delivery at a time."""

from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ebbline.sources.saved import SavedTable
from tests.builders import write_table


def split_into_deliveries(data_dir, table_name, order_by=None, parts=3):
    """Split a table's rows into `parts` deliveries, shuffled or sorted by `order_by`. Ties may span deliveries."""
    rows = pq.read_table(data_dir / f"{table_name}.parquet").to_pylist()
    Random(4).shuffle(rows)
    if order_by:
        rows.sort(key=lambda row: row[order_by])
    return [
        rows[len(rows) * part // parts : len(rows) * (part + 1) // parts]
        for part in range(parts)
    ]


def deliver(job, rows, is_complete=False):
    """Write rows to a new file in the job's feed and process it, flushing the job if `is_complete` is set."""
    feed = job.out / "feed"
    write_table(Path(str(feed)), job.feed_table, rows, f"part{len(feed.names())}")
    (job.flush if is_complete else job.catch_up)(feed)


def run_with_injected_failure(job_factory, deliveries, monkeypatch, skipped_table=None):
    """Restart the job for each delivery. The second batch fails once, after writing all tables but `skipped_table`."""
    first, second, *rest = deliveries
    deliver(job_factory(), first)
    job = job_factory()
    original_apply = job.apply
    original_save = SavedTable._save

    def save_unless_skipped(table, *args):
        if Path(str(table.folder)).name != skipped_table:
            original_save(table, *args)

    def apply_and_fail(batch, version):
        original_apply(batch, version)
        raise OSError("made-up failure")

    with monkeypatch.context() as patcher, pytest.raises(
        StreamingQueryException, match="made-up failure"
    ):
        patcher.setattr(job, "apply", apply_and_fail)
        patcher.setattr(SavedTable, "_save", save_unless_skipped)
        deliver(job, second)
    for rows in rest:
        deliver(job_factory(), rows)
    return job_factory()
