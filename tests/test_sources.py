"""Tests for reading from folders, CSV files and the catalog."""

import logging

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cotejo import GoldTable, Layout, SilverTable
from cotejo.jobs.validation import json_vs_gold_validation
from cotejo.plans.silver import three_way_values
from cotejo.sinks import tasks
from cotejo.sources.documents import read_document_folder
from cotejo.sources.lakehouse import Lakehouse
from tests.builders import (
    DEFAULTS,
    make_json_file_row,
    period,
    make_arrow_table,
    write_lakehouse,
)
from tests.support import collect_sorted_tuples

DICTIONARY_CSV = (
    "atributo,id,nombre_tabla,nombre_campo,Nombre base de datos,tabla_origen,campo_origen,estado,campo_anidado\r\n"
    '"a, ""b""\r\nc\\",0101,Ledger,SAT_1,books,Intake,RFC,ORIGINAL,\r\n'
    ",101,Ledger,SAT_2,other,,,ORIGINAL,\r\n"
)


def test_preserves_file_names_in_externally_written_folder(spark, tmp_path):
    names = [".C.json", "A%41-2024.json", "_B-2024.json", "a b+ñ.json"]
    for name in names:
        (tmp_path / name).write_text("{}")
    assert [
        row[0]
        for row in collect_sorted_tuples(read_document_folder(spark, str(tmp_path)))
    ] == names


@pytest.mark.parametrize("is_escaped", [False, True])
def test_reads_files_by_name_without_listing_folder(
    spark, tmp_path, monkeypatch, is_escaped
):
    folder = tmp_path / "documents"
    (folder / "inner.json").mkdir(parents=True)
    for name in (
        "a b.json",
        "other.json",
        "notes.txt",
        "../up.json",
        "%C3%B1.json" if is_escaped else "ñ.json",
    ):
        (folder / name).write_text("{}")
    if is_escaped:
        (folder / tasks.ESCAPED_NAMES_MARKER).mkdir()
    for function_name in ("list_files", "list_names"):
        monkeypatch.delattr(tasks, function_name, raising=False)
    requested_names = [
        "a b.json",
        "a b.json",
        "ñ.json",
        "gone.json",
        "notes.txt",
        "../up.json",
        "inner.json",
        "",
        None,
    ]
    names_df = spark.createDataFrame(
        zip([*requested_names, "x" * 300 + ".json", "\0.json"]), "archivo_json string"
    )
    files_df = Lakehouse(spark, Layout(documents_folder=str(folder))).files_named(
        names_df
    )
    assert collect_sorted_tuples(
        files_df.select("archivo_json", "size_bytes", "content")
    ) == [("a b.json", 2, "{}"), ("ñ.json", 2, "{}")]


def test_new_tables_and_json_columns_require_only_dictionary_entries(spark, tmp_path):
    def make_dictionary_entry(key: str, source_table: str, json_column: str) -> dict:
        target = {"nombre_campo": f"SAT_{key}", "nombre_tabla": "Gold_Extra"}
        return target | {
            "tabla_origen": source_table,
            "campo_anidado": json_column,
            "campo_origen": "fee",
        }

    folder = write_lakehouse(
        tmp_path,
        json_files=[make_json_file_row(period({"24006": "op1", "1": 5, "2": 6}))],
        field_dictionary=[
            make_dictionary_entry("1", "silver_extra", "Body"),
            make_dictionary_entry("2", "silver_returns", "observaciones"),
        ],
        silver_returns=[{"observaciones": '{"fee": 8}'}],
    )
    new_tables = {
        "gold_extra": {"sat_1": 5, "sat_2": 7},
        "silver_extra": {"body": '{"deep": [{"fee": 5.0}]}'},
    }
    for table_name, row in new_tables.items():
        pq.write_table(
            pa.Table.from_pylist([DEFAULTS | row]), tmp_path / f"{table_name}.parquet"
        )
    values_df = three_way_values(spark, folder).select(
        "valor_json_precarga", "valor_oro_precarga", "valor_silver_descarga"
    )
    assert collect_sorted_tuples(values_df) == [("5", "5", "5.0"), ("6", "7", "8")]


def test_reads_custom_catalog_tables_with_document_folder_and_csv_dictionary(
    spark, tmp_path
):
    (tmp_path / "dictionary.csv").write_bytes(DICTIONARY_CSV.encode("utf-8-sig"))
    (tmp_path / "AAA-2024.json").write_text(
        make_json_file_row(period({"24006": "17", "1": "5"}))["content"]
    )
    for database in ("books", "raw"):
        spark.sql(f"CREATE DATABASE {database}")
    spark.createDataFrame(make_arrow_table("pivot_keys", [])).write.saveAsTable(
        "books.pivot_keys"
    )
    spark.sql(
        """SELECT 'AAA' AS RFC, '2024' AS Ejercicio, 'd1' AS IdentificadorDeclaracion,
                  'run1' AS idEjecucionPrecarga, ' DL1' AS idEjecucionNPSI, 6 AS SAT_1, 0 AS IdDeclaracion"""
    ).write.saveAsTable("books.ledger")
    spark.sql(
        """SELECT 'AAA' AS rfcDeclarante, 17 AS numeroOperacion, 'dl1' AS id_ejecucion,
                  '{"in": {"rfc": 7.10}}' AS Payload"""
    ).write.saveAsTable("raw.intake")
    layout = Layout(
        database="books",
        silver_database="raw",
        documents_folder=str(tmp_path),
        dictionary_csv=str(tmp_path / "dictionary.csv"),
        gold=[GoldTable("Ledger"), GoldTable("absent")],
        silver=[SilverTable("Intake", json_columns={"Payload": ""})],
    )
    values_df = three_way_values(spark, layout).select(
        "ruta_oro_precarga",
        "valor_silver_descarga",
        "valor_oro_precarga",
        "valor_json_precarga",
    )
    assert collect_sorted_tuples(values_df) == [
        ("books.Ledger.SAT_1", "7.10", "6", "5")
    ]
