"""Tests for tables persisted across runs: commits, upserts, the backlog, incremental updates and scratch space."""

from itertools import permutations
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.types import DataType

from cotejo import Lakehouse
from cotejo.errors import InputError
from cotejo.jobs.backlog import Backlog, DeclarationResults
from cotejo.jobs.incremental import (
    FileFindings,
    LatestRows,
    revalidate_changed_documents,
)
from cotejo.operators.relational import create_small_table
from cotejo.scaling import run_concurrently
from cotejo.sinks.tables import CommitLog, KeyedTable
from cotejo.storage import materialize, scratch_folder, scratch_scope
from tests.builders import (
    make_timestamp,
    make_json_file_row,
    period,
    make_arrow_table,
    write_lakehouse,
    write_small_lakehouse,
)
from tests.support import collect_sorted_tuples


def snapshot(folder: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


def test_commit_log_hides_unpublished_rows_and_rejects_version_conflicts(
    spark, tmp_path
):
    log = CommitLog(spark, str(tmp_path))
    conflicting_write, committed_write = (
        log.write({"rows": spark.range(size)}) for size in (5, 2)
    )
    assert log.read("rows") is None
    log.publish(committed_write, 0)
    with pytest.raises(OSError, match="cannot rename"):
        log.publish(conflicting_write, 0)
    assert CommitLog(spark, str(tmp_path)).read("rows").count() == 2


def test_upsert_replaces_all_rows_for_key_across_snapshots(spark, tmp_path):
    table, expected = KeyedTable(spark, str(tmp_path), ["key"], snapshot_every=2), {}
    for updates in (
        {"a": [1, 2], None: [3], "c": [0]},
        {"a": [4]},
        {"b": [5, 5]},
        {None: [6]},
        {"b": [7]},
    ):
        table.upsert(
            create_small_table(
                spark,
                [(key, n) for key, values in updates.items() for n in values],
                "key string, n int",
            )
        )
        expected |= updates
        assert sorted(table.read().collect(), key=lambda row: row.n) == sorted(
            ((key, n) for key, values in expected.items() for n in values),
            key=lambda row: row[1],
        )
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 1


def test_backlog_restart_skips_completed_work_and_ignores_uncommitted_rows(
    spark, tmp_path
):
    lake = Lakehouse(spark, write_small_lakehouse(tmp_path))
    folder = tmp_path / "results"
    Backlog(lake, str(folder)).validate(["run1"])
    Backlog(lake, str(folder)).work_off(group_size=1, max_groups=1)
    first_group_snapshot = snapshot(folder)

    restarted_backlog = Backlog(lake, str(folder))
    assert restarted_backlog.pending(10) == ["run2", "run3"]
    restarted_backlog.work_off()
    final_snapshot = snapshot(folder)
    assert first_group_snapshot.items() <= final_snapshot.items()
    assert collect_sorted_tuples(restarted_backlog.summary()) == [
        ("run1", "DONE", 2, 0, 1, 1),
        ("run2", "FAILED", 0, 0, 0, 0),
        ("run3", "DONE", 1, 0, 0, 0),
    ]
    restarted_backlog.work_off()
    assert snapshot(folder) == final_snapshot
    assert spark.read.parquet(str(folder / "rows")).count() == 2


def test_each_backlog_group_reads_only_its_own_files(spark, tmp_path):
    files_by_group = {}

    class SpyBacklog(Backlog):
        def validate(self, executions, lake=None):
            assert not any("json_files" in path for path in lake.files.inputFiles())
            files_by_group[tuple(executions)] = [
                name
                for (name,) in collect_sorted_tuples(lake.files.select("archivo_json"))
            ]
            return super().validate(executions, lake)

    backlog = SpyBacklog(
        Lakehouse(spark, write_small_lakehouse(tmp_path)), str(tmp_path / "results")
    )
    backlog.work_off(group_size=1, max_groups=2)
    assert files_by_group == {
        ("run1",): ["AAA-2024.json", "BBB-2024.json"],
        ("run2",): [],
    }
    assert collect_sorted_tuples(backlog.summary()) == [
        ("run1", "DONE", 2, 0, 1, 1),
        ("run2", "FAILED", 0, 0, 0, 0),
    ]


def test_backlog_restart_finishes_moving_committed_rows(spark, tmp_path):
    lake = Lakehouse(spark, write_small_lakehouse(tmp_path))
    folder = str(tmp_path / "results")
    CommitLog(spark, folder).publish(
        Backlog(lake, folder).validate(["run1", "run2", "run3"]), 0
    )
    restarted_backlog = Backlog(lake, folder)
    restarted_backlog.work_off()
    assert restarted_backlog.rows().count() == 2


@pytest.mark.parametrize("batches", [["c", "ab", "bc"], ["abc", "a"], ["b", "c", "a"]])
def test_declaration_results_merge_is_idempotent_and_order_independent(
    spark, tmp_path, batches
):
    findings = {
        "a": (make_timestamp(2), 10, 1),
        "b": (make_timestamp(2), 20, 2),
        "c": (make_timestamp(1), 30, 3),
    }
    base_schema = "archivo_json string, iddeclaracion string, id_ejecucion string, started_at timestamp_ntz"
    results = DeclarationResults(spark, str(tmp_path))
    for batch in batches:
        rows = [("f.json", "", execution, *findings[execution]) for execution in batch]
        results.merge(
            spark.createDataFrame(
                rows, f"{base_schema}, n_fields long, n_diferente long"
            )
        )
    assert collect_sorted_tuples(results.read()) == [("f.json", "", "c", "b", 3, 20, 2)]


def test_newer_empty_download_deletes_rows_regardless_of_merge_order(spark, tmp_path):
    older_batch = [
        {"perdidas": '{"fila1": {"v": 1}}', "numerooperacion": operation}
        for operation in ("emptied", "kept")
    ]
    # The truncated JSON is synthetic.
    newer_batch = [
        {
            "perdidas": text,
            "numerooperacion": operation,
            "fecha_carga": make_timestamp(1),
        }
        for operation, text in (("emptied", "{}"), ("kept", '{"fila1": '))
    ]
    for index, batches in enumerate(permutations([older_batch, newer_batch])):
        latest_rows = LatestRows(
            spark,
            str(tmp_path / str(index)),
            "perdidas",
            DataType.fromDDL("fila1 struct<v: string>"),
        )
        for batch in batches:
            latest_rows.merge(
                spark.createDataFrame(make_arrow_table("silver_losses", batch))
            )
        assert collect_sorted_tuples(
            latest_rows.read().select("numerooperacion", "fila", "v")
        ) == [("kept", 1, "1")]


def test_update_validates_only_new_files_and_files_with_reloaded_gold(spark, tmp_path):
    modified_offsets = {"same": 0, "reloaded": 0, "new": 5}
    folder = write_lakehouse(
        tmp_path,
        json_files=[
            make_json_file_row(
                period({"62004": 1}, name),
                rfc=name,
                modified_at=make_timestamp(time_offset),
            )
            for name, time_offset in modified_offsets.items()
        ],
        gold_returns=[
            {
                "rfc": "reloaded",
                "identificadordeclaracion": "reloaded",
                "sat_62004": 2,
                "fecha_carga": make_timestamp(5),
            }
        ],
        field_dictionary=[{"nombre_campo": "SAT_62004"}],
    )
    for cutoff in (make_timestamp(1), make_timestamp(9), make_timestamp(3)):
        findings = FileFindings(Lakehouse(spark, folder), str(tmp_path / "findings"))
        findings.update(cutoff)
    assert findings.cutoff == make_timestamp(9)
    assert collect_sorted_tuples(
        findings.read().select("archivo_json", "validated_until", *FileFindings.COUNTS)
    ) == [
        ("new-2024.json", make_timestamp(9), 0, 1),
        ("reloaded-2024.json", make_timestamp(9), 1, 0),
        ("same-2024.json", make_timestamp(1), 0, 1),
    ]


def test_validates_late_arriving_files_and_gold_rows(spark, tmp_path):
    def make_file_row(name: str, time_offset: int) -> dict:
        return make_json_file_row(
            period({"62004": 1}, name),
            rfc=name,
            modified_at=make_timestamp(time_offset),
        )

    tables = {
        "json_files": [make_file_row("same", 200), make_file_row("waiting", 9)],
        "field_dictionary": [{"nombre_campo": "SAT_62004"}],
    }
    revalidate_changed_documents(
        spark,
        write_lakehouse(tmp_path / "before", **tables),
        str(tmp_path / "findings"),
    )
    tables["json_files"].append(make_file_row("late", 5))
    tables["gold_returns"] = [
        {"rfc": "waiting", "identificadordeclaracion": "waiting", "sat_62004": 2}
    ]
    findings_df = revalidate_changed_documents(
        spark, write_lakehouse(tmp_path / "after", **tables), str(tmp_path / "findings")
    )
    assert collect_sorted_tuples(findings_df) == [
        ("late-2024.json", True, None, None, 0, 1),
        ("same-2024.json", False, 0, 1, 0, 1),
        ("waiting-2024.json", True, 0, 1, 1, 0),
    ]


def test_dictionary_change_revalidates_unchanged_files(spark, tmp_path):
    tables = {
        "json_files": [make_json_file_row(period({"62004": 1, "64001": 1}))],
        "gold_returns": [{"sat_62004": 1}],
    }
    for keys, n_different in ((["62004"], 0), (["62004", "64001"], 1)):
        dictionary = [{"nombre_campo": f"SAT_{key}"} for key in keys]
        folder = write_lakehouse(
            tmp_path / str(len(keys)), field_dictionary=dictionary, **tables
        )
        findings = FileFindings(Lakehouse(spark, folder), str(tmp_path / "findings"))
        findings.update(make_timestamp(1))
        assert collect_sorted_tuples(findings.read().select(*FileFindings.COUNTS)) == [
            (n_different, 0)
        ]


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = materialize(spark.range(3), "outer")
    initial_paths = set(checkpoint_dir.iterdir())
    with scratch_scope():
        run_concurrently(
            spark, lambda size: materialize(spark.range(size), "inner"), [1, 2]
        )
        assert len(set(checkpoint_dir.iterdir()) - initial_paths) == 2
    assert set(checkpoint_dir.iterdir()) == initial_paths
    assert outer_df.count() == 3


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        scratch_folder(cluster_session, "any")
