"""Look up field values in the gold tables."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_intersect,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    expr,
    format_string,
    isnotnull,
    isnull,
    lit,
    lower,
    size,
    struct,
    trim,
    when,
)

from cotejo import vocabulary as words
from cotejo.errors import require_columns
from cotejo.functions.literals import typed_literal
from cotejo.functions.text import or_empty
from cotejo.layout import GOLD_EXECUTION_IDS, GOLD_KEY, LOAD_TIME
from cotejo.operators import mapping, melt
from cotejo.operators.cells import CellIndex, ReferencedColumns
from cotejo.operators.relational import (
    Tables,
    union_all,
    unpivot_text,
    with_sequential_columns,
)
from cotejo.scaling import flag_matching, keep_matching

# Maps each declaration key column in the records to its SQL expression over a gold table.
_GOLD_KEY_EXPRESSIONS = {
    "iddeclaracion": "identificadordeclaracion",
    "rfc": "rfc",
    "fiscal_year": "try_cast(ejercicio AS INT)",
}
DECLARATION_KEY = tuple(_GOLD_KEY_EXPRESSIONS)


def key_column(key: str) -> str:
    """Return the name of the gold column that holds a key's values."""
    return f"{words.KEY_PREFIX}{key}".lower()


def value_columns(table: DataFrame) -> list[str]:
    """Return a declaration's value columns. They follow the load time, the last of the key and metadata columns."""
    return table.columns[table.columns.index(LOAD_TIME) + 1 :]


def declaration_key() -> list[Column]:
    """Return a gold row's key expressions, aliased to the ``DECLARATION_KEY`` names."""
    return [
        expr(f"{expression} AS {name}")
        for name, expression in _GOLD_KEY_EXPRESSIONS.items()
    ]


def unpivot_by_key(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot the columns for ``keys`` into rows of ``DECLARATION_KEY``, ``clave`` (the key) and a string ``value``."""
    renamed_df = table.withColumnsRenamed({key_column(key): key for key in keys})
    return unpivot_text(renamed_df, declaration_key(), keys, "clave")


def filter_by_declarations(
    tables: Tables, declarations_df: DataFrame
) -> dict[str, DataFrame]:
    """Filter each table to the given ``iddeclaracion`` values, keeping the index small for small runs."""
    declaration_ids_df = declarations_df.selectExpr(
        "iddeclaracion AS identificadordeclaracion"
    )
    return {
        name: keep_matching(table, declaration_ids_df) for name, table in tables.items()
    }


def is_pivoted() -> Column:
    """Return whether a field's lookup is restricted to one item by a pivot key and value. Never null."""
    return (trim(or_empty("clave_pivote")) != "") & (
        trim(or_empty("valor_pivote")) != ""
    )


def _resolve_targets(
    targets_df: DataFrame,
    tables: Tables,
    index: CellIndex,
    pivot_columns: Collection[str],
) -> DataFrame:
    """Add each dictionary entry's index slot, its table's pivot columns, and any missing table or column error."""
    columns = mapping.lookup_table_columns("tabla_real", tables)
    is_missing_ids = (
        size(array_except(typed_literal(GOLD_EXECUTION_IDS, "array<string>"), columns))
        > 0
    )
    return targets_df.withColumns(
        {
            "_slot": index.slot("tabla_real", "campo_real"),
            "_table_pivots": array_intersect(
                columns, typed_literal(sorted(pivot_columns), "array<string>")
            ),
            "_error": coalesce(
                mapping.target_error("tabla_real", "campo_real", tables),
                when(is_missing_ids & ~mapping.is_additional(), words.COLUMN_NOT_FOUND),
            ),
        }
    )


class GoldLookup:
    """Fetches each field's value from the gold column specified by its dictionary entry.

    ``with_ids`` also fetches the execution IDs from the matched row.
    """

    def __init__(
        self,
        targets_df: DataFrame,
        pivot_keys: DataFrame,
        tables: Tables,
        with_ids: bool,
    ):
        for name, table in tables.items():
            require_columns(table, GOLD_KEY, name)
        self._pivot_column = lower(concat(lit(words.KEY_PREFIX), "clave_pivote"))
        referenced = ReferencedColumns.find(
            tables,
            targets_df.select("campo_real"),
            pivot_keys.select(self._pivot_column),
        )
        self._id_columns = GOLD_EXECUTION_IDS if with_ids else ()
        self.index = CellIndex(
            "_gold_cells", tables, _GOLD_KEY_EXPRESSIONS, referenced, self._id_columns
        )
        self._targets = _resolve_targets(
            targets_df, tables, self.index, referenced.pivots
        )

    def answer(self, records_df: DataFrame, may_be_hot: bool = True) -> DataFrame:
        """Return one row per field and dictionary entry, with the entry's columns, ``status`` and ``valor_oro``.

        Fields without a gold target are kept with status ``SIN_MAPEO``. Documents are shuffled once, as records, for
        the join with the index. See :meth:`CellIndex.attach` for ``may_be_hot``.
        """
        index = self.index
        records_df = melt.pack_records(records_df)
        requests_df = records_df.withColumn(
            "_pivot", when(is_pivoted(), self._pivot_column)
        )
        joined_df = index.attach(requests_df, col("_pivot"), may_be_hot)
        status = (
            when(isnull("tabla_real"), words.UNMAPPED)
            .when(isnotnull("_error"), col("_error"))
            .when(
                ~array_contains("_table_pivots", col("_pivot")), words.COLUMN_NOT_FOUND
            )
            .when(isnull("_cell"), words.NOT_FOUND)
            .otherwise(words.FOUND)
        )
        is_found = col("status") == words.FOUND
        ids = {
            name: when(is_found & ~mapping.is_additional(), index.read("_cell", name))
            for name in self._id_columns
        }
        value = when(is_found, index.read("_cell"))
        result_columns = {
            "_cell": index.cell("_slot"),
            "status": status,
            "valor_oro": value,
            **ids,
        }
        fields_df = with_sequential_columns(
            mapping.with_targets(melt.to_fields(joined_df), self._targets),
            result_columns,
        )
        return fields_df.drop(
            index.name, "_slot", "_table_pivots", "_error", "_pivot", "_cell"
        )


def with_miss_cause(unmatched_df: DataFrame, tables: Tables) -> DataFrame:
    """Add ``cause`` to unmatched lookups, identifying which part of the join key failed to match."""
    gold_keys_df = union_all(
        table.select(lit(name).alias("tabla"), *declaration_key())
        for name, table in tables.items()
    )
    flagged_df = unmatched_df.withColumn("tabla", lower("tabla_real"))
    flagged_df = flag_matching(flagged_df, gold_keys_df, "_has_key")
    flagged_df = flag_matching(
        flagged_df, gold_keys_df.select("tabla", "iddeclaracion"), "_has_id"
    )
    cause = (
        when(col("_has_key"), "PIVOT")
        .when(col("_has_id"), "KEY")
        .otherwise("DECLARATION")
    )
    return flagged_df.select(*unmatched_df.columns, cause.alias("cause"))


def audit_statement() -> Column:
    """Build a SELECT statement for reproducing a field's lookup manually. For display only; never executed."""
    ids = when(~mapping.is_additional(), ", idEjecucionPrecarga, idEjecucionNPSI")
    pivot_filter = when(
        is_pivoted(),
        format_string(
            f" AND {words.KEY_PREFIX}%s = '%s'", "clave_pivote", "valor_pivote"
        ),
    )
    return format_string(
        "SELECT %s%s FROM %s WHERE RFC = '%s' AND Ejercicio = %s AND IdentificadorDeclaracion = '%s'%s",
        *map(
            or_empty,
            (
                "campo_real",
                ids,
                "tabla_completa",
                "rfc",
                "ejercicio",
                "iddeclaracion",
                pivot_filter,
            ),
        ),
    )


def resolve_execution_ids(
    mapped_fields_df: DataFrame, tables: Tables, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the source execution and download IDs recorded in gold, per ``scope`` and declaration.

    Candidates are the declaration's rows in the tables referenced by its original fields. The pair with the
    lowest download ID is selected, nulls last; ``n_pairs`` counts the distinct ID pairs found.
    """
    execution_id, download_id = id_columns = GOLD_EXECUTION_IDS
    referenced_tables_df = (
        mapped_fields_df.filter(
            (col("tipo_registro") == words.ORIGINAL) & isnotnull("iddeclaracion")
        )
        .groupBy(*scope, "iddeclaracion")
        .agg(collect_set(lower("tabla_real")).alias("named_tables"))
    )
    sortable_pair = struct(
        isnull(download_id), download_id, isnull(execution_id), execution_id
    )
    id_dfs = [
        table.select(
            col("identificadordeclaracion").alias("iddeclaracion"),
            lit(name).alias("tabla"),
            *id_columns,
        )
        for name, table in tables.items()
        if set(id_columns) <= set(table.columns)
    ]
    empty_df = referenced_tables_df.limit(0).withColumns(
        dict.fromkeys(("tabla", *id_columns), lit(None).cast("string"))
    )
    candidates_df = (
        union_all(id_dfs or [empty_df])
        .groupBy("iddeclaracion", *id_columns)
        .agg(collect_set("tabla").alias("offering_tables"))
    )
    matched_pair = when(
        arrays_overlap("named_tables", "offering_tables"), sortable_pair
    )
    return (
        referenced_tables_df.join(candidates_df, "iddeclaracion", "left")
        .groupBy(*scope, "iddeclaracion")
        .agg(F.min(matched_pair).alias("least"), count(matched_pair).alias("n_pairs"))
        .select(
            *scope,
            "iddeclaracion",
            f"least.{execution_id}",
            f"least.{download_id}",
            "n_pairs",
        )
    )
