"""Configuration of table locations and each layer's tables. Names are normalized to lowercase."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path

GOLD_KEY = ("rfc", "ejercicio", "identificadordeclaracion")
GOLD_EXECUTION_IDS = ("idejecucionprecarga", "idejecucionnpsi")
SILVER_KEY = ("rfcdeclarante", "numerooperacion", "id_ejecucion")
LOAD_TIME = "fecha_carga"


@dataclass
class GoldTable:
    """A curated table. ``pivot_keys`` lists the keys that identify rows within a declaration."""

    name: str
    pivot_keys: Sequence[str] = ()

    def __post_init__(self) -> None:
        self.name = self.name.lower()


@dataclass
class SilverTable:
    """An upstream table and its flattening configuration.

    Struct and array columns are always flattened. ``json_columns`` maps each JSON string column
    to its schema as a Spark type string; an empty schema is inferred from the data. ``opaque_columns``
    contain JSON that is profiled and checked, but excluded from the flattened table. Lookups match on
    form type only when ``by_form_type`` is set.
    """

    name: str
    json_columns: Mapping[str, str] = field(default_factory=dict)
    opaque_columns: Sequence[str] = ()
    by_form_type: bool = True

    def __post_init__(self) -> None:
        self.name = self.name.lower()
        self.json_columns = {
            name.lower(): schema for name, schema in self.json_columns.items()
        }
        self.opaque_columns = [name.lower() for name in self.opaque_columns]

    @property
    def undeclared_columns(self) -> list[str]:
        return [name for name, schema in self.json_columns.items() if not schema]

    @property
    def json_text_columns(self) -> list[str]:
        return [*self.json_columns, *self.opaque_columns]


ANNUAL_GOLD = (
    GoldTable("gold_returns"),
    GoldTable("gold_losses", pivot_keys=("0412001", "253016", "AMC11C")),
    GoldTable("gold_incentives", pivot_keys=("0417001", "0424001", "901734")),
    GoldTable("gold_taxpayers"),
)

ANNUAL_SILVER = (
    SilverTable(
        "silver_returns",
        json_columns={
            "determinacion": """struct<
                Ejercicio: string, dictamen: string, utilidadFiscal: string, coeficiente: string,
                total: string, ajusteInflacion: string,
                isr: struct<causado: string, retenido: string, total: string>>""",
            "ingresos": """struct<
                intereses: string, total: string,
                ventas: struct<nacionales: string, extranjeras: string>,
                deducciones: struct<sueldos: string, compras: string, activos: struct<inversiones: string>>>""",
        },
    ),
    SilverTable(
        "silver_losses",
        json_columns={
            "perdidas": """struct<fila1: struct<
                anioPerdida: string, montoOriginal: string, montoAplicado: string,
                remanente: string, factor: string>>""",
        },
    ),
    SilverTable(
        "silver_incentives",
        json_columns={
            "anexo": """struct<
                estimulos: array<struct<
                    claveEstimulo: string, autorizado: string, acreditado: string,
                    aplicaciones: array<struct<mes: string, importe: string>>>>,
                pagosExtranjero: array<struct<pais: string, ingresoExterior: string, impuestoExterior: string>>>""",
        },
    ),
    SilverTable("silver_taxpayers", opaque_columns=("estructura",), by_form_type=False),
)


@dataclass(frozen=True)
class Layout:
    """The input configuration for a reconciliation. The defaults describe the annual tax returns.

    If ``folder`` is set, table ``t`` is read from ``<folder>/t.parquet``. Otherwise, tables are
    read from the catalog: silver from ``silver_database`` and all others from ``database``.
    ``documents_folder`` (``.json`` files) and ``dictionary_csv`` override the tables ``files_table``
    and ``dictionary_table``. ``table_paths`` gives the paths of Parquet tables stored elsewhere.

    ``gold`` and ``silver`` only need to list tables that require explicit configuration. Any other table referenced
    by the dictionary is also used if it has its layer's key columns, and any JSON string column referenced by the
    dictionary is flattened using the fields inferred from its data.

    ``dictionary_headers`` maps standard column names to the dictionary's headers where they differ, and
    ``silver_key_names`` maps each key column to its alias in silver tables that lack the standard name.
    """

    folder: str | None = None
    database: str = "fiscal_anual"
    silver_database: str | None = None
    documents_folder: str | None = None
    dictionary_csv: str | None = None
    files_table: str = "json_files"
    manifest_table: str = "run_manifest"
    dictionary_table: str = "field_dictionary"
    pivot_table: str = "pivot_keys"
    table_paths: Mapping[str, str] = field(default_factory=dict)
    dictionary_headers: Mapping[str, str] = field(default_factory=dict)
    silver_key_names: Mapping[str, str] = field(default_factory=dict)
    gold: Sequence[GoldTable] = ANNUAL_GOLD
    silver: Sequence[SilverTable] = ANNUAL_SILVER

    @classmethod
    def from_toml(cls, path: str | Path) -> Layout:
        """Load a layout from TOML whose keys match this class's fields, with ``[[gold]]`` and ``[[silver]]`` tables."""
        settings = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        for layer, table_type in (("gold", GoldTable), ("silver", SilverTable)):
            if layer in settings:
                settings[layer] = tuple(
                    table_type(**table) for table in settings[layer]
                )
        return cls(**settings)

    def silver_table(self, name: str) -> SilverTable | None:
        return next(
            (table for table in self.silver if table.name == name.lower()), None
        )
