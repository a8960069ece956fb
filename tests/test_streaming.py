"""Tests for streaming jobs across micro-batches, interruptions, and restarts."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from nextpick import filesystem
from nextpick.plans.updates_sql import MERGE_FEED_INTO_LOG
from nextpick.settings import AlsSettings, StreamSettings
from nextpick.sources import store
from nextpick.sources.store import Store
from nextpick.sources.tables import Locations
from nextpick.streaming.plays import stream_ingest_play_log, stream_liked_games
from tests.support import collect_sorted_rows, write_tables

ONE_FILE_PER_BATCH = StreamSettings(files_per_batch=1)
FAST_ALS_SETTINGS = AlsSettings(rank=4, iterations=2)


class IncrementalFileSource:
    """Simulate a streaming file source by writing a third of a table's rows at a time."""

    def __init__(self, tables, table_name, base_dir):
        self.rows = pq.read_table(tables / f"{table_name}.parquet")
        self.folder = base_dir / "arrivals"
        self.folder.mkdir(parents=True)
        self.source = Locations(tables, {table_name: str(self.folder)})

    def deliver(self, batch_index):
        write_tables(self.folder, **{f"part{batch_index}": self.rows[batch_index::3]})


@pytest.fixture
def stops(monkeypatch):
    """Map each output folder to an injected failure point: "before" or "after" publishing."""
    failure_points = {}
    original_create_text = filesystem.create_text

    def create_text_with_failure(spark, marker_path, text):
        failure_point = failure_points.pop(Path(marker_path).parent.parent, None)
        if failure_point != "before":
            original_create_text(spark, marker_path, text)
        if failure_point:
            raise InterruptedError

    monkeypatch.setattr(filesystem, "create_text", create_text_with_failure)
    return failure_points


def test_later_batch_retracts_like(spark, tmp_path):
    log_dir = tmp_path / "play_log.parquet"
    log_dir.mkdir()

    def process_batch(batch_name, hours_by_game):
        rows = [
            {"user_id": 1, "game": g, "behavior": "play", "hours": h}
            for g, h in hours_by_game.items()
        ]
        write_tables(log_dir, **{batch_name: pa.Table.from_pylist(rows)})
        return collect_sorted_rows(
            stream_liked_games(spark, tmp_path, tmp_path / "output")
        )

    assert stream_liked_games(spark, tmp_path, tmp_path / "output").isEmpty()
    assert process_batch("first", {"A": "9", "B": "3"}) == [(1, "A", 4.5)]
    assert process_batch("second", {"C": "60"}) == [(1, "C", 5.0)]


def test_malformed_lines_are_quarantined_with_file_and_line_number(spark, tmp_path):
    # Synthetic lines; all but the first are intentionally malformed.
    lines = [
        '1,"A, B",play, 2.5 ,0',
        '1,"open,play,1,0',
        '1,"A"B,play,1,0',
        "x,A,play,1,0",
    ]
    inbox = {"file_name": ["f"] * 4, "kind": ["log"] * 4, "line_no": [1, 2, 3, 4]}
    write_tables(tmp_path, inbox_lines=inbox | {"line_text": lines})
    assert collect_sorted_rows(
        stream_ingest_play_log(spark, tmp_path, tmp_path / "output")
    ) == [("f", 1, 3)]
    store = Store(spark, tmp_path / "output")
    assert collect_sorted_rows(store.read("play_log")) == [
        (1, "A, B", "play", 2.5, "f", 1)
    ]
    assert collect_sorted_rows(store.read("quarantine")) == [
        ("f", n, lines[n - 1]) for n in (2, 3, 4)
    ]
