"""Builders for small test lakehouses. All taxpayers, IDs and values in the tests are synthetic."""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from cotejo.sources.dictionary import USED_COLUMNS

TEXT = pa.string()
INT = pa.int32()
LONG = pa.int64()
TIME = pa.timestamp("us")


def _make_typed_columns(data_type: pa.DataType, names: str) -> dict[str, pa.DataType]:
    return dict.fromkeys(names.split(), data_type)


_GOLD_KEY_COLUMNS = {"rfc": TEXT, "ejercicio": INT, "identificadordeclaracion": TEXT}
_GOLD_BASE_COLUMNS = {
    **_GOLD_KEY_COLUMNS,
    **_make_typed_columns(TEXT, "idejecucionprecarga idejecucionnpsi"),
    "fecha_carga": TIME,
}
_SILVER_KEY_COLUMNS = _make_typed_columns(
    TEXT, "rfcdeclarante numerooperacion id_ejecucion"
)
_SILVER_BASE_COLUMNS = {
    **_SILVER_KEY_COLUMNS,
    "tipoformulario": TEXT,
    "fecha_carga": TIME,
}

SCHEMAS = {
    "json_files": {"file_name": TEXT, "modified_at": TIME, "content": TEXT},
    "run_manifest": {
        "id_ejecucion": TEXT,
        **_GOLD_KEY_COLUMNS,
        "concepto": TEXT,
        "fecha_carga": TIME,
    },
    "field_dictionary": dict.fromkeys([*USED_COLUMNS, "atributo"], TEXT),
    "pivot_keys": _make_typed_columns(TEXT, "id_concepto nombre_array clave_pivote"),
    "gold_returns": {
        **_GOLD_BASE_COLUMNS,
        "idestatuspago": INT,
        **_make_typed_columns(TEXT, "sat_moneda sat_24006 sat_61001"),
        "sat_61002": pa.date32(),
        **_make_typed_columns(LONG, "sat_62004 sat_64001"),
        "sat_64002": pa.decimal128(18, 4),
        "sat_64006": LONG,
        "sat_65001": TEXT,
        "capital_aportado": LONG,
    },
    "gold_losses": {
        **_GOLD_BASE_COLUMNS,
        **_make_typed_columns(TEXT, "sat_0412001 sat_253016 sat_amc11c"),
        "sat_71001": LONG,
    },
    "gold_incentives": {
        **_GOLD_BASE_COLUMNS,
        **_make_typed_columns(TEXT, "sat_0417001 sat_0424001 sat_901734"),
        "sat_72001": LONG,
    },
    "gold_taxpayers": {
        **_GOLD_KEY_COLUMNS,
        "fecha_carga": TIME,
        "razonsocial": TEXT,
        "codigopostal": INT,
    },
    "silver_returns": {
        **_SILVER_BASE_COLUMNS,
        "ejercicio": INT,
        **_make_typed_columns(
            TEXT,
            "tipodeclaracion fechapresentacion numerooperacionanterior observaciones determinacion ingresos",
        ),
    },
    "silver_losses": {**_SILVER_BASE_COLUMNS, "perdidas": TEXT},
    "silver_incentives": {**_SILVER_BASE_COLUMNS, "anexo": TEXT},
    "silver_taxpayers": {
        **_SILVER_KEY_COLUMNS,
        "fecha_carga": TIME,
        "razonsocial": TEXT,
        "domicilio": pa.struct(
            {
                "calle": TEXT,
                "codigopostal": TEXT,
                "localidad": pa.struct({"municipio": TEXT, "entidad": INT}),
            }
        ),
        "regimenes": pa.list_(
            pa.struct(
                {"regimen": TEXT, "desde": pa.date32(), "obligaciones": pa.list_(TEXT)}
            )
        ),
        "estructura": TEXT,
    },
}


def make_timestamp(day_offset: float) -> datetime:
    return datetime(2026, 1, 1) + timedelta(days=day_offset)


# Defaults for unspecified columns. They describe one declaration that is consistent across all layers.
DEFAULTS = {
    "file_name": "AAA-2024.json",
    "modified_at": make_timestamp(0),
    "fecha_carga": make_timestamp(0),
    "rfc": "AAA",
    "rfcdeclarante": "AAA",
    "ejercicio": 2024,
    "identificadordeclaracion": "d1",
    "idejecucionprecarga": "run1",
    "idejecucionnpsi": "run1",
    "id_ejecucion": "run1",
    "numerooperacion": "op1",
    "sat_24006": "op1",
    "tipoformulario": "0101",
    "id": "101",
    "id_concepto": "101",
    "nombre_base_de_datos": "fiscal_anual",
    "nombre_tabla": "gold_returns",
    "estado": "ORIGINAL",
}


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        [DEFAULTS | row for row in rows], pa.schema(SCHEMAS[table_name])
    )


def get_spark_schema(table_name: str) -> StructType:
    return from_arrow_schema(pa.schema(SCHEMAS[table_name]), prefer_timestamp_ntz=True)


def write_lakehouse(folder: Path, **tables: list[dict]) -> str:
    """Write each table in the default layout to Parquet (empty unless rows are given) and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.pop(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    assert not tables, f"unknown tables: {list(tables)}"
    return str(folder)


def entries(fields: dict) -> list[dict]:
    return [{"Clave": key, "Valor": value} for key, value in fields.items()]


def period(fields: dict, declaration: str | None = "d1", **attributes) -> dict:
    return {"IdDeclaracion": declaration, "Campos": entries(fields), **attributes}


def document(*periods: dict, rfc: str | None = "AAA", concept: str = "0101") -> dict:
    return {
        "RFC": rfc,
        "Ejercicio": "2024",
        "Conceptos": [{"Id": concept, "Periodos": list(periods)}],
    }


def make_json_file_row(*periods: dict, rfc: str = "AAA", **overrides) -> dict:
    return {
        "file_name": f"{rfc}-2024.json",
        "content": json.dumps(document(*periods, rfc=rfc)),
        **overrides,
    }


def write_small_lakehouse(folder: Path) -> str:
    """Write a lakehouse with one field per outcome in ``run1``, only a missing file in ``run2``, and no fields in ``run3``."""

    def make_mapping(
        key: str, target_table: str, source_table: str, source_column: str
    ) -> dict:
        return {
            "nombre_campo": f"SAT_{key}",
            "nombre_tabla": target_table,
            "tabla_origen": source_table,
            "campo_origen": source_column,
        }

    taxpayers_by_run = {"run1": ["AAA", "BBB", "CCC"], "run2": ["CCC"], "run3": ["BBB"]}
    return write_lakehouse(
        folder,
        json_files=[
            make_json_file_row(
                period(
                    {"24006": "op1", "62004": "7.0", "64001": 8, "67001": 1, "71001": 1}
                )
            ),
            make_json_file_row(rfc="BBB"),
        ],
        run_manifest=[
            {"id_ejecucion": run_id, "rfc": rfc}
            for run_id, taxpayers in taxpayers_by_run.items()
            for rfc in taxpayers
        ],
        field_dictionary=[
            make_mapping("62004", "gold_returns", "silver_returns", "total_2_1"),
            make_mapping("64001", "gold_returns", "silver_returns", "utilidadFiscal"),
            make_mapping("67001", "gold_absent", "silver_absent", "x"),
            make_mapping("71001", "gold_losses", "silver_losses", "factor"),
        ],
        gold_returns=[{"sat_62004": 7, "sat_64001": 9}],
        silver_returns=[
            {"determinacion": '{"utilidadFiscal": 9}', "ingresos": '{"total": 7}'},
            {"id_ejecucion": "older"},
        ],
    )
