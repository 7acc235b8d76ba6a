"""Tests for streaming queries with late data, duplicate deliveries and crashes."""

from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cotejo import Layout
from cotejo.sinks.tables import CommitLog
from cotejo.sources.documents import stream_document_folder
from cotejo.streaming.documents import ArrivalMonitor, DocumentValidator
from cotejo.streaming.loads import (
    CurrentGoldRows,
    HourlyLoadAggregator,
    FlattenedRowStore,
)
from cotejo.streaming.runner import run_available_now, read_landing_stream
from tests.builders import (
    make_timestamp,
    make_json_file_row,
    period,
    get_spark_schema,
    make_arrow_table,
    write_small_lakehouse,
)
from tests.support import collect_sorted_tuples


@pytest.fixture
def landing(spark, tmp_path):
    """Provide a factory that returns a table's stream and a function that writes rows to its landing folder."""
    file_counter = count()

    def open_stream(table_name: str):
        (tmp_path / table_name).mkdir()

        def write_rows(*rows: dict) -> None:
            pq.write_table(
                make_arrow_table(table_name, list(rows)),
                tmp_path / table_name / f"{next(file_counter)}.parquet",
            )

        stream_df = read_landing_stream(
            spark, str(tmp_path / table_name), get_spark_schema(table_name)
        )
        return stream_df.withColumnRenamed("file_name", "archivo_json"), write_rows

    return open_stream


@pytest.fixture(params=["before the commit", "after the commit"])
def crash(request, monkeypatch):
    """Provide a function that runs writers and fails them after a batch is written but before it is checkpointed."""
    original_publish = CommitLog.publish

    def failing_publish(*args):
        if request.param == "after the commit":
            original_publish(*args)
        raise RuntimeError("a crash made up for the test")

    def run_until_crash(writers) -> None:
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made up"
        ):
            patch.setattr(CommitLog, "publish", failing_publish)
            run_available_now(writers)

    return run_until_crash


def test_current_gold_rows_survive_crash_and_are_not_overwritten_by_late_data(
    spark, tmp_path, landing, crash
):
    loads_df, write_rows = landing("gold_returns")
    current_gold = CurrentGoldRows(spark, str(tmp_path / "out"))
    latest_row = {"fecha_carga": make_timestamp(50), "sat_65001": "newest"}
    write_rows(latest_row, {"rfc": None})
    crash(current_gold.writers(loads_df))
    write_rows(latest_row, {"fecha_carga": make_timestamp(1), "sat_65001": "late"})
    run_available_now(current_gold.writers(loads_df))
    assert collect_sorted_tuples(
        current_gold.read().select("rfc", "sat_65001", "n_loads")
    ) == [("AAA", "newest", 2)]
    assert current_gold.quarantine().count() == 1


def test_validates_files_exactly_once_after_crash_and_handles_new_arrays(
    spark, tmp_path, landing, crash
):
    files_df, write_rows = landing("json_files")
    validator = DocumentValidator(
        spark, Layout(write_small_lakehouse(tmp_path / "tables")), str(tmp_path / "out")
    )
    write_rows(
        make_json_file_row(period({"62004": 7, "64001": 1}), file_name="a"),
        {"file_name": "empty", "content": ""},
    )
    crash(validator.writers(files_df))
    write_rows(
        make_json_file_row(
            period({"1": 1}, Unheard=[{"Clave": "64001", "Valor": 2}]), file_name="b"
        )
    )
    run_available_now(validator.writers(files_df))
    assert collect_sorted_tuples(
        validator.counts().select(
            "archivo_json", "n_igual", "n_diferente", "n_unmapped"
        )
    ) == [
        ("a", 1, 1, 0),
        ("b", 0, 1, 1),
        ("empty", 0, 0, 0),
    ]
    assert collect_sorted_tuples(
        validator.findings().select("archivo_json", "valor_json_precarga")
    ) == [("a", "1"), ("b", "2")]


def test_batch_replay_does_not_duplicate_flattened_rows(spark, tmp_path, landing):
    downloads_df, write_rows = landing("silver_losses")
    store = FlattenedRowStore(
        spark, str(tmp_path / "out"), Layout().silver_table("silver_losses")
    )
    first_row = {
        "perdidas": '{"fila1": {"factor": 1}, "FILA1": {"factor": 1}, "fila01": {"remanente": 1}}'
    }
    write_rows(first_row)
    run_available_now(store.writers(downloads_df))
    # Simulate a crash after the batch is written but before its checkpoint is committed.
    for commit_file in (tmp_path / "out/progress/commits").iterdir():
        commit_file.unlink()
    write_rows(first_row, {"perdidas": '{"fila2": {"factor": "null"}, "Fila2": {}}'})
    run_available_now(store.writers(downloads_df))
    assert collect_sorted_tuples(
        store.read().select("fila", "remanente", "factor")
    ) == [(1, None, "1"), (1, "1", None), (2, None, None), (2, None, "null")]


def test_validates_watched_folder_incrementally(spark, tmp_path):
    validator = DocumentValidator(
        spark, Layout(write_small_lakehouse(tmp_path / "tables")), str(tmp_path / "out")
    )
    documents_folder = tmp_path / "published"
    documents_folder.mkdir()
    for value in (7, 8):
        (documents_folder / f"{value}.json").write_text(
            make_json_file_row(period({"62004": value}))["content"]
        )
        run_available_now(
            validator.writers(stream_document_folder(spark, str(documents_folder)))
        )
    assert collect_sorted_tuples(
        validator.counts().select("archivo_json", "n_diferente")
    ) == [("7.json", 0), ("8.json", 1)]


def test_arrival_status_updates_on_manifest_and_file_events(spark, tmp_path, landing):
    (manifest_df, write_manifest_rows), (files_df, write_file_rows) = landing(
        "run_manifest"
    ), landing("json_files")
    monitor = ArrivalMonitor(spark, str(tmp_path / "out"))
    steps = [
        (write_manifest_rows, {"fecha_carga": make_timestamp(0)}, "MISSING"),
        (write_file_rows, {"modified_at": make_timestamp(1)}, "ON_TIME"),
        (write_manifest_rows, {"fecha_carga": make_timestamp(2)}, "STALE"),
    ]
    for write_rows, row, expected_status in steps:
        write_rows(row)
        run_available_now(monitor.writers(manifest_df, files_df))
        assert collect_sorted_tuples(
            monitor.read().select("archivo_json", "status")
        ) == [("AAA-2024.json", expected_status)]


def test_late_duplicates_are_counted_by_event_hour_regardless_of_time_zone(
    spark, settings, tmp_path, landing
):
    settings({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    downloads_df, write_rows = landing("silver_returns")
    aggregator = HourlyLoadAggregator(
        spark, str(tmp_path / "out"), Layout().silver_table("silver_returns")
    )
    for rows in (
        [{"fecha_carga": make_timestamp(0.04)}, {"fecha_carga": make_timestamp(99)}],
        [{"id_ejecucion": " RUN1", "ingresos": "[]"}],
    ):
        write_rows(*rows)
        run_available_now(aggregator.writers(downloads_df))
    assert collect_sorted_tuples(aggregator.read()) == [
        (make_timestamp(0), "run1", 2, 1, 0, 1),
        (make_timestamp(99), "run1", 1, 1, 0, 0),
    ]
