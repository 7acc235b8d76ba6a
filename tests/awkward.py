"""A small synthetic lakehouse in which nearly every row is an edge case, including malformed JSON.

Keys have low cardinality, so collisions, duplicates and orphaned references are far more common than in real data.
"""

from __future__ import annotations

import json
from datetime import date
from decimal import Decimal
from functools import partial
from pathlib import Path
from random import Random

from tests.builders import make_timestamp, write_lakehouse

TAXPAYERS = ["AAA", "Ñ&B", "_c d+%41"]
RUNS = ["run1", "RUN1", "run 2/é", "run3", "run4", "run5"]
DOWNLOADS = ["dl1", "dl1", "dl1", " DL1 ", "dl2", "dl3"]
PIVOTS = ["2020", "2020", "2021", "2021", " 2020", "", "  ", "null"]
VALUES = [
    *[
        "7",
        "7",
        "7",
        "7.00",
        "007",
        "7E+0",
        "-7",
        "700",
        "8",
        "7.5",
        "0",
        "-0.0",
        "1e-11",
        "7.00000000001",
    ],
    *[
        "7,000",
        "",
        " ",
        "\t7\N{NO-BREAK SPACE}",
        "null",
        "NaN",
        "None",
        "true",
        "TRUE",
        "1d",
        "1e999",
    ],
    *[
        "2025-01-31",
        "2025-01-31T00:00:00",
        "Peña",
        "PEÑA",
        "Pen\N{COMBINING TILDE}a",
        "\N{GRINNING FACE}",
        "￮",
    ],
    *['a,"b"\\\r\nc\r', "\n", '"', "#x", "a|b"],
]
NON_OBJECT_JSON_TEXTS = [
    "",
    " \t",
    "[]",
    "[{}]",
    "7",
    '"x"',
    "null",
    "{}",
    "words",
    '{"total": 1',
    '{"total": 1} x',
    '{"a":1},{"a":2}',
]

# Field key, gold target, entry type, silver table, silver column, nested column.
DICTIONARY_ENTRIES = [
    ("IdEstatusPago", "gold_returns", "ORIGINAL", "NULL", "NULL", None),
    (
        "SAT_24006",
        "gold_returns",
        "ORIGINAL",
        "silver_returns",
        "numeroOperacion",
        None,
    ),
    ("SAT_Moneda", "gold_returns", "ORIGINAL", "silver_returns", None, None),
    ("SAT_61002", "gold_returns", None, "silver_returns", "fechaPresentacion", ""),
    (
        "SAT_62004",
        "GOLD_RETURNS",
        "ORIGINAL",
        "Silver_Returns",
        "total_2_1",
        "Ingresos",
    ),
    (
        "SAT_64001",
        "gold_returns",
        "ORIGINAL",
        "silver_returns",
        "absent",
        "determinacion",
    ),
    (
        "SAT_64002",
        "gold_returns",
        "ORIGINAL",
        "silver_returns",
        "coeficiente",
        "determinacion",
    ),
    (
        "SAT_64006",
        "gold_returns",
        "ORIGINAL",
        "silver_returns",
        "total",
        "determinacion",
    ),
    (
        "SAT_64006",
        "gold_returns.SAT_64001.x",
        "ADICIONAL",
        "silver_returns",
        "total_2",
        "determinacion",
    ),
    ("SAT_65001", "gold_returns", "ORIGINAL", "silver_returns", "observaciones", None),
    ("SAT_66001", None, "ORIGINAL", "silver_returns", "total", "determinacion"),
    (
        "SAT_67001",
        "gold_dividends",
        "ORIGINAL",
        "silver_dividends",
        "dividendo",
        "reparto",
    ),
    (
        "SAT_67002",
        "gold_taxpayers",
        "ORIGINAL",
        "gold_taxpayers",
        "razonsocial",
        "detalle",
    ),
    (
        "SAT_68001",
        "gold_taxpayers.razonSocial",
        "ADICIONAL",
        "silver_taxpayers",
        "regimen",
        "regimenes",
    ),
    (
        "SAT_68002",
        "gold_taxpayers",
        "ADICIONAL",
        "silver_taxpayers",
        "absent",
        "domicilio",
    ),
    (
        "SAT_0412001",
        "gold_losses",
        "ORIGINAL",
        "silver_losses",
        "anioPerdida",
        "perdidas",
    ),
    (
        "SAT_0412001",
        "gold_losses",
        "ORIGINAL",
        "silver_taxpayers",
        "municipio",
        "domicilio",
    ),
    (
        "SAT_71001",
        "gold_losses",
        "ORIGINAL",
        "silver_losses",
        "montoOriginal",
        "perdidas",
    ),
    (
        "SAT_0417001",
        "gold_incentives",
        "ORIGINAL",
        "silver_incentives",
        "claveAnterior",
        "anexo",
    ),
    (
        "SAT_72001",
        "gold_incentives",
        "ORIGINAL",
        "silver_incentives",
        "autorizado",
        "anexo",
    ),
]
FIELD_KEYS = [
    *sorted({key.removeprefix("SAT_") for key, *_ in DICTIONARY_ENTRIES} - {"24006"}),
    "99999",
    " 0412001",
    "412001",
]


class RandomDataGenerator(Random):
    def pick(self, values, null: float = 0.06):
        return None if self.random() < null else self.choice(values)

    def some(self, factory, max_size: int) -> list:
        return [factory() for _ in range(self.randint(0, max_size))]

    def array(self, factory, max_size: int):
        """Generate a nullable list that occasionally ends with a null or wrongly typed element."""
        invalid_elements = [self.choice([None, 5, "x"])] if self.random() < 0.15 else []
        return self.pick([self.some(factory, max_size) + invalid_elements])

    def sparse(self, **fields) -> dict:
        return {name: value for name, value in fields.items() if self.random() < 0.95}

    def time(self):
        return make_timestamp(self.randrange(0, 240, 30) + self.choice([0, 0, 0.25, 1]))

    def scalar(self):
        return self.pick([*VALUES, 7, 7, 0, -7, 10**18, True])

    def amount(self):
        return self.pick([7, 7, 7, 0, 8, -7, 700])

    def declaration(self) -> tuple[str, int, str, str]:
        """Return a consistent (taxpayer, year, declaration ID, operation number) tuple."""
        index = self.randrange(12)
        return TAXPAYERS[index % 3], 2020 + index % 4, f"d{index}", f"op{index % 9}"

    def json_text(self, value) -> str | None:
        text = json.dumps(
            value, indent=self.choice([None, 1]), ensure_ascii=self.random() < 0.5
        )
        return (
            text if self.random() < 0.8 else self.pick(NON_OBJECT_JSON_TEXTS, null=0.2)
        )


def _entry(dice: RandomDataGenerator) -> dict:
    return dice.sparse(Clave=dice.pick(FIELD_KEYS), Valor=dice.scalar())


def _generate_item(dice: RandomDataGenerator, depth: int = 0) -> dict:
    if dice.random() < 0.15:
        return _entry(dice) | dice.choice([{}, {"Campos": None}])
    pivots = [
        {"Clave": key, "Valor": dice.pick(PIVOTS)}
        for key in dice.sample(["0412001", "0417001", "0412001\t"], 2)
    ]
    nested = (
        {"Dentro": {"Detalle": [dice.some(lambda: _generate_item(dice, depth + 1), 2)]}}
        if depth < 2
        else {}
    )
    return {"Campos": pivots + dice.some(lambda: _entry(dice), 4), **nested}


def _generate_document(
    dice: RandomDataGenerator, rfc: str, year: int, declaration: str, operation: str
) -> dict:
    def generate_period() -> dict:
        operation_entry = {
            "Clave": "24006",
            "Valor": dice.pick([operation] * 6 + ["op0", " op1"]),
        }
        entries = [operation_entry] * dice.choice([0, 1, 1, 1, 2]) + (
            dice.array(lambda: _entry(dice), 14) or []
        )
        return dice.sparse(
            IdDeclaracion=dice.pick([declaration] * 8 + ["d0", "D1", ""]),
            IdEstatusPago=dice.pick(["7", 7, "8"]),
            Campos=dice.pick([[*entries, {"Clave": "99998", "Valor": " 5"}]]),
            Moneda=dice.scalar(),
            Notas=dice.pick(["[1]", '{"a": 1}', {"Campos": []}, False]),
            FechaDePAGO="2025-01-31",
            Perdidas=dice.array(lambda: _generate_item(dice), 3),
            PagosEstimulo=dice.array(lambda: _generate_item(dice), 2),
        )

    def generate_concept() -> dict:
        concept_id = dice.pick(
            ["0101"] * 8 + ["101", " 0101 ", "0140", "x1", "99999999999"]
        )
        return dice.sparse(
            Id=concept_id, Descripcion="Año", Periodos=dice.array(generate_period, 3)
        )

    return dice.sparse(
        RFC=dice.pick([rfc] * 9 + ["aaa"]),
        Ejercicio=dice.pick([str(year)] * 6 + [year, f"0{year}", "x"]),
        Conceptos=dice.array(generate_concept, 4),
    )


def _generate_json_files(dice: RandomDataGenerator) -> list[dict]:
    contents = {}
    for file_index in range(60):
        rfc, year, *_ = declaration_key = dice.declaration()
        name, make_document = f"{rfc}-{year}.json", partial(
            _generate_document, dice, *declaration_key
        )
        if name in contents:
            contents[f"{rfc}-{year}_{file_index}.json"] = (
                dice.json_text(
                    dice.choice([make_document(), dice.array(make_document, 2)])
                )
                or ""
            )
        else:
            contents[name] = json.dumps(
                [make_document(), make_document(), make_document()]
            )
    contents |= {"AAA-1999.json": "", "AAA-2020.json.bak": "{}"}
    return [
        {"file_name": name, "modified_at": dice.time(), "content": text}
        for name, text in contents.items()
    ]


def _generate_gold_row(dice: RandomDataGenerator) -> dict:
    rfc, year, declaration, operation = dice.declaration()
    return {
        "rfc": dice.pick([rfc] * 9 + ["aaa"]),
        "ejercicio": dice.pick([year] * 9 + [1999]),
        "identificadordeclaracion": dice.pick([declaration]),
        "id_ejecucion": dice.pick([*RUNS, "", "\t"]),
        "idejecucionprecarga": dice.pick(RUNS),
        "idejecucionnpsi": dice.pick(DOWNLOADS),
        "fecha_carga": (
            min(dice.time(), make_timestamp(60)) if year % 2 else dice.time()
        ),
        "sat_24006": dice.pick([operation]),
        "sat_61002": dice.pick([date(2025, 1, 31)]),
        "sat_64002": dice.pick([Decimal(7), Decimal("7.5"), Decimal(0)]),
        "capital_aportado": 5,
        **{
            name: dice.amount()
            for name in (
                "idestatuspago",
                "sat_62004",
                "sat_64001",
                "sat_64006",
                "sat_71001",
                "sat_72001",
            )
        },
        **{
            name: dice.pick(VALUES)
            for name in ("sat_moneda", "sat_65001", "razonsocial")
        },
        **{
            name: dice.pick(PIVOTS, null=0.3)
            for name in ("sat_0412001", "sat_253016", "sat_0417001")
        },
    }


def _generate_silver_row(dice: RandomDataGenerator) -> dict:
    rfc, year, _, operation = dice.declaration()

    def generate_scalars(names: str) -> dict:
        return dice.sparse(**{name: dice.scalar() for name in names.split()})

    def generate_loss():
        return dice.pick(
            [
                generate_scalars("montoOriginal factor")
                | {"anioPerdida": dice.pick(PIVOTS)}
            ]
            * 6
            + [{}, 3, []]
        )

    def generate_incentive() -> dict:
        return generate_scalars("claveEstimulo autorizado") | {
            "aplicaciones": dice.array(lambda: generate_scalars("mes importe"), 2)
        }

    def generate_owners(depth: int) -> dict:
        return generate_scalars("nombre") | {
            "socios": (
                [generate_owners(depth - 1), generate_scalars("Nombre")]
                if depth
                else []
            ),
            "cuota": dice.choice([1, 2.5]),
        }

    def generate_regime() -> dict | None:
        return dice.pick(
            [
                {
                    "regimen": dice.pick(VALUES),
                    "obligaciones": dice.pick([[], ["a", None, "a"]]),
                }
            ]
        )

    loss_keys = dice.sample(
        ["fila1", "Fila1", "FILA02", "fila13", "filas", "fila", "fila1x"], 3
    )
    return {
        "rfcdeclarante": dice.pick([rfc]),
        "numerooperacion": dice.pick([operation]),
        "id_ejecucion": dice.pick(DOWNLOADS),
        "tipoformulario": dice.pick(["0101"] * 4 + ["101", "0140"]),
        "fecha_carga": dice.time(),
        "ejercicio": year,
        "fechapresentacion": dice.pick(VALUES),
        "observaciones": dice.pick(VALUES),
        "numerooperacionanterior": dice.pick([f"op{i}" for i in range(9)], null=0.2),
        "determinacion": dice.json_text(
            generate_scalars("Ejercicio coeficiente total nuevo")
            | {"isr": dice.pick([generate_scalars("causado total")])}
        ),
        "ingresos": dice.json_text(
            generate_scalars("total")
            | {
                "deducciones": {"activos": generate_scalars("inversiones")},
                "otros": [1, 2],
            }
        ),
        "perdidas": dice.json_text({key: generate_loss() for key in loss_keys}),
        "anexo": dice.json_text(
            {
                "estimulos": dice.array(generate_incentive, 2),
                "pagosExtranjero": dice.array(lambda: generate_scalars("pais"), 2),
            }
        ),
        "estructura": dice.json_text(generate_owners(dice.choice([0, 0, 1, 2, 27]))),
        "domicilio": dice.pick(
            [{"localidad": dice.pick([{"municipio": dice.pick(PIVOTS)}])}], null=0.3
        ),
        "regimenes": dice.pick([dice.some(generate_regime, 2)], null=0.3),
    }


def _generate_field_dictionary(dice: RandomDataGenerator) -> list[dict]:
    columns = (
        "nombre_campo",
        "nombre_tabla",
        "estado",
        "tabla_origen",
        "campo_origen",
        "campo_anidado",
    )
    rows = [
        dict(zip(columns, entry), atributo=dice.pick(VALUES))
        for entry in DICTIONARY_ENTRIES
    ]
    id_variants = [
        dice.choice(rows) | {"id": dice.pick([" 0101", "140", "140", "x1", "-101"])}
        for _ in range(20)
    ]
    name_variants = [{"id": "7", "nombre_campo": value} for value in VALUES]
    return [
        *rows,
        *id_variants,
        *name_variants,
        rows[0] | {"nombre_base_de_datos": "FISCAL_ANUAL"},
    ]


def write_edge_case_lakehouse(folder: Path, seed: int = 3) -> str:
    dice = RandomDataGenerator(seed)

    def generate_rows(row_factory, n_rows: int) -> list[dict]:
        rows = [row_factory(dice) for _ in range(n_rows)]
        return rows + dice.sample(rows, n_rows // 10)

    pivots = [
        ("101", "Perdidas", "0412001"),
        ("0101", "Perdidas", "253016"),
        ("101", "PagosEstimulo", "0417001"),
        ("140", "Perdidas", "x"),
    ]
    return write_lakehouse(
        folder,
        json_files=_generate_json_files(dice),
        run_manifest=[
            *generate_rows(_generate_gold_row, 50),
            {"id_ejecucion": "without files", "ejercicio": 1999},
        ],
        field_dictionary=_generate_field_dictionary(dice),
        pivot_keys=[
            dict(zip(("id_concepto", "nombre_array", "clave_pivote"), row))
            for row in pivots
        ],
        **{
            name: generate_rows(_generate_gold_row, 30)
            for name in (
                "gold_returns",
                "gold_losses",
                "gold_incentives",
                "gold_taxpayers",
            )
        },
        **{
            name: generate_rows(_generate_silver_row, 50)
            for name in (
                "silver_returns",
                "silver_losses",
                "silver_incentives",
                "silver_taxpayers",
            )
        },
    )
