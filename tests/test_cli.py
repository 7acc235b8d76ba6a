"""Tests for the command-line interface."""

from pathlib import Path

from cotejo import Layout
from cotejo.cli import EXIT_BAD_INPUT, EXIT_FAILED_RUNS, available_queries, main
from tests.builders import write_small_lakehouse


def test_lists_all_queries_with_descriptions(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.partition("(")[0] for line in lines[::2]] == sorted(
        available_queries()
    )
    assert all(line.endswith(".") for line in lines[1::2])


def test_exit_codes_distinguish_success_failed_runs_and_bad_input(spark, tmp_path):
    path_args = [
        "--tables",
        write_small_lakehouse(tmp_path),
        "--output",
        str(tmp_path / "out"),
    ]
    assert main(["gold", *path_args, "--execution", "run1"]) == 0
    assert len(list((tmp_path / "out" / "reports").glob("run1_*.csv"))) == 1
    assert main(["silver", *path_args, "--execution", " "]) == EXIT_BAD_INPUT
    assert (
        main(["gold", *path_args, "--tables", str(tmp_path / "nowhere")])
        == EXIT_BAD_INPUT
    )
    assert main(["backlog", *path_args]) == EXIT_FAILED_RUNS


def test_query_loads_layout_from_file(spark, tmp_path):
    layout_path = tmp_path / "layout.toml"
    layout_path.write_text(
        f'folder = "{write_small_lakehouse(tmp_path)}"\n[[gold]]\nname = "gold_taxpayers"\n'
    )
    assert (
        main(
            [
                "query",
                "gold_column_profile",
                "--layout",
                str(layout_path),
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    profiled_tables = {
        row.tabla for row in spark.read.parquet(str(tmp_path / "out")).collect()
    }
    dictionary_tables = {"gold_returns", "gold_losses"}
    assert profiled_tables == {"gold_taxpayers", *dictionary_tables}


def test_job_that_stores_results_requires_persistent_folder(spark, tmp_path, caplog):
    assert (
        main(
            ["query", "stream_gold_upsert", "--tables", write_small_lakehouse(tmp_path)]
        )
        == EXIT_BAD_INPUT
    )
    assert "--set folder=" in caplog.text


def test_example_layout_loads():
    layout = Layout.from_toml(Path(__file__).parents[1] / "examples" / "layout.toml")
    assert layout.silver_table("SILVER_LOSSES").json_text_columns == ["perdidas"]
