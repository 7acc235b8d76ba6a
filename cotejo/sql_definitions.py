"""Reference implementations of the queries in plain SQL for DuckDB.

Each ``sql`` folder holds one ``SELECT`` per file, named for what it computes. A statement may select from
the input tables and from other statements by name. The tests compare every query with its reference SQL; no
job runs these statements.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

# SQL macros for the string parsing and comparison rules, called as ``@name(a)`` or ``@name(a, b)``.
_MACROS = {
    "trimmed": r"regexp_replace(<a>, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')",
    "missing": "(coalesce(lower(@trimmed(<a>)), '') IN ('', 'none', 'nan', 'null'))",
    "cleaned": "CASE WHEN @missing(<a>) THEN 'NULL' ELSE @trimmed(<a>) END",
    "download": "lower(trim(<a>, ' '))",
    "integer": "TRY_CAST(regexp_extract(<a>, '^ *([0-9]+) *$', 1) AS INTEGER)",
    "numeral": r"TRY_CAST(regexp_extract(@trimmed(<a>), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE)",
    "amount": r"TRY_CAST(regexp_extract(@trimmed(<a>), '^-?\d{1,20}(\.\d{1,6})?$') AS DECIMAL(38, 6))",
    "verdict": """CASE WHEN coalesce(@trimmed(<a>), '') = coalesce(@trimmed(<b>), '') THEN 'IGUAL'
        WHEN abs(@numeral(<a>) - @numeral(<b>)) < 1e-10 THEN 'DIFERENTE_FORMATO' ELSE 'DIFERENTE' END""",
    "object": "CASE WHEN json_type(TRY_CAST(<a> AS JSON)) = 'OBJECT' THEN TRY_CAST(<a> AS JSON) END",
    "elements": "CASE WHEN json_array_length(<a>) > 0 THEN json_extract(<a>, '$[*]') ELSE [NULL::JSON] END",
}


def _expand_macros(sql: str) -> str:
    def expand(match: re.Match) -> str:
        first_arg, _, second_arg = match[2].partition(", ")
        return _expand_macros(
            _MACROS[match[1]].replace("<a>", first_arg).replace("<b>", second_arg)
        )

    return re.sub(r"@(\w+)\(([^()]*)\)", expand, sql)


@cache
def definitions() -> dict[str, str]:
    """Return all SQL statements by name, with macros expanded."""
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {
        file.stem: _expand_macros(file.read_text(encoding="utf-8")) for file in files
    }


def dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of statement ``name`` in topological order."""
    sources = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", definitions()[name])
    direct_deps = [source for source in sources if source in definitions()]
    return list(
        dict.fromkeys(
            dep for source in direct_deps for dep in (*dependencies(source), source)
        )
    )


def standalone_sql(name: str) -> str | None:
    """Build a query over the input tables with dependencies as CTEs, or return None if ``name`` isn't defined."""
    if name not in definitions():
        return None
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{definitions()[cte]})"
        for cte in (*dependencies(name), name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
