"""Look up values by table, column and key across many tables with a single join.

All tables of a layer are aggregated into an index with one row per key. Each row holds one *cell* per referenced
table column, and a lookup reads the cell at that column's position, or *slot*. Row width is bounded by the dictionary
size regardless of how many rows share a key, and the tables are never unpivoted into one row per value.

A row's cells are packed into a single delimited string. They usually share the same companion column values, which
are stored once as the last item.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import count, groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_prepend,
    arrays_zip,
    col,
    collect_list,
    concat,
    expr,
    inline,
    lit,
    lower,
    map_from_entries,
    nullif,
    struct,
    when,
)

from cotejo.functions.literals import typed_literal
from cotejo.functions.packing import (
    ITEM_SEPARATOR,
    PART_SEPARATOR,
    decode_part,
    encode_part,
    item,
)
from cotejo.functions.text import or_empty, quoted, text_array
from cotejo.operators.relational import Tables, union_all
from cotejo.scaling import join_summary
from cotejo.storage import materialize

# Slots are aggregated in pages of this size, so per-row cost depends on the source table, not the dictionary size.
PAGE_SLOTS = 64
# Both columns are empty strings for lookups without a pivot.
_PIVOT = ("_pivot_column", "_pivot_value")


@dataclass(frozen=True)
class ReferencedColumns:
    """Names of the value columns that lookups read and the pivot columns they use to select an item's row."""

    values: frozenset[str]
    pivots: frozenset[str]

    @classmethod
    def find(
        cls, tables: Tables, values: DataFrame, pivots: DataFrame
    ) -> ReferencedColumns:
        """Collect names from two single-column DataFrames, keeping only those in the table schemas."""
        existing = typed_literal(
            sorted({name for table in tables.values() for name in table.columns}),
            "array<string>",
        )
        names_df = union_all(
            df.toDF("name").selectExpr("lower(name) AS name", f"{is_pivot} AS is_pivot")
            for df, is_pivot in ((values, False), (pivots, True))
        )
        matched_rows = (
            names_df.filter(array_contains(existing, col("name"))).distinct().collect()
        )
        return cls(
            values=frozenset(row.name for row in matched_rows if not row.is_pivot),
            pivots=frozenset(row.name for row in matched_rows if row.is_pivot),
        )


class CellIndex:
    """Index of the cells in ``tables``, by key and optional pivot, joined to requests as column ``name``.

    ``keys`` maps each join key column in the requests to its SQL expression over the tables. A cell holds a string
    ``value`` and the ``companion_columns`` of its source row. Duplicate keys resolve to the minimum cell, so
    results don't depend on row order.
    """

    def __init__(
        self,
        name: str,
        tables: Tables,
        keys: Mapping[str, str],
        referenced: ReferencedColumns,
        companion_columns: Sequence[str] = (),
    ):
        self.name = name
        self._tables = tables
        self._keys = keys
        self._pivots = referenced.pivots
        self._companions = companion_columns
        self._slots: dict[str, dict[str, int]] = {}
        slot_counter = count()
        for table_name, table in tables.items():
            if columns := [
                column for column in table.columns if column in referenced.values
            ]:
                self._slots[table_name] = {
                    column: next(slot_counter) for column in columns
                }
        self._n_slots = next(slot_counter)
        self._rows = self._index() if self._slots else None

    def store(self) -> None:
        """Materialize the index for reuse across multiple batches of requests."""
        if self._slots:
            self._rows = materialize(self._rows, "index")

    def slot(self, table: Column | str, column: Column | str) -> Column:
        """Return the slot for a table and column (case-insensitive). Evaluate per dictionary entry, not per field."""
        return typed_literal(self._slots, "map<string, map<string, int>>")[
            lower(table)
        ][lower(column)]

    def attach(
        self, requests: DataFrame, pivot_column: Column, may_be_hot: bool = True
    ) -> DataFrame:
        """Left join the cells to ``requests`` on the key and, when ``pivot_column`` is not null, ``valor_pivote``.

        The join reuses the index's partitioning unless ``may_be_hot`` enables skew handling. Splitting a hot key
        requires a second shuffle of the index.
        """
        if not self._slots:
            return requests.withColumn(self.name, lit(None).cast("string"))
        pivot_value = when(pivot_column.isNull(), "").otherwise(col("valor_pivote"))
        keyed_df = requests.withColumns(
            dict(zip(_PIVOT, (or_empty(pivot_column), pivot_value)))
        )
        join_keys = [*self._keys, *_PIVOT]
        if may_be_hot:
            return join_summary(keyed_df, self._rows, join_keys).drop(*_PIVOT)
        return keyed_df.join(self._rows.hint("merge"), join_keys, "left").drop(*_PIVOT)

    def cell(self, slot_column: str) -> Column:
        """Return the joined cell at the slot given by ``slot_column``, or null if no row matched."""
        page = (
            self.name
            if self._n_slots <= PAGE_SLOTS
            else f"{self.name}[int({slot_column} DIV {PAGE_SLOTS})]"
        )
        cell = nullif(expr(item(page, f"{slot_column} % {PAGE_SLOTS}")), lit(""))
        # A cell's own companion values come first, so they take precedence over the appended defaults.
        return (
            concat(cell, expr(f"substring_index({page}, {ITEM_SEPARATOR}, -1)"))
            if self._companions
            else cell
        )

    def read(self, cell: str, name: str = "value") -> Column:
        """Decode the value or a companion value from the :meth:`cell` stored in column ``cell``."""
        return expr(decode_part(cell, ("value", *self._companions).index(name)))

    def _index(self) -> DataFrame:
        group_keys = [*self._keys, *_PIVOT]
        min_cells = ", ".join(
            f"coalesce(min(concat(get(_values, {offset} - _first), _companions)), '')"
            for offset in range(min(self._n_slots, PAGE_SLOTS))
        )
        cells = f"concat_ws({ITEM_SEPARATOR}, {min_cells}, '')"
        defaults = "max(_companions)"
        if self._companions:
            cells = f"concat(replace({cells}, concat({defaults}, {ITEM_SEPARATOR}), {ITEM_SEPARATOR}), {defaults})"
        keys_not_null = " AND ".join(f"{name} IS NOT NULL" for name in group_keys)
        candidates_df = union_all(map(self._candidates, self._slots)).filter(
            keys_not_null
        )
        page = expr(cells).alias(self.name)
        if self._n_slots <= PAGE_SLOTS:
            return candidates_df.groupBy(*group_keys).agg(page)
        pages_df = candidates_df.groupBy(*group_keys, "_page").agg(page)
        cells_by_page = map_from_entries(collect_list(struct("_page", self.name)))
        return pages_df.groupBy(*group_keys).agg(cells_by_page.alias(self.name))

    def _candidates(self, table_name: str) -> DataFrame:
        """Emit each row once without a pivot and once per pivot column, for every page the table's slots span."""
        table = self._tables[table_name]
        slots = self._slots[table_name]
        pivots = [column for column in table.columns if column in self._pivots]
        pivot_pairs = arrays_zip(
            typed_literal(["", *pivots], "array<string>"),
            array_prepend(text_array(pivots), ""),
        )

        def build_page(page: int, columns: list[str]) -> Column:
            values = ", ".join(
                encode_part(f"string({quoted(column)})") for column in columns
            )
            return struct(
                lit(page), lit(slots[columns[0]] % PAGE_SLOTS), expr(f"array({values})")
            )

        columns_by_page = groupby(slots, key=lambda column: slots[column] // PAGE_SLOTS)
        pages = array(
            *(build_page(page, list(columns)) for page, columns in columns_by_page)
        )
        companions = (
            encode_part(f"string({name if name in table.columns else 'NULL'})")
            for name in self._companions
        )
        return table.select(
            *(expr(f"{expression} AS {key}") for key, expression in self._keys.items()),
            concat(
                lit(""), *(expr(f"{PART_SEPARATOR} || {part}") for part in companions)
            ).alias("_companions"),
            inline(pages).alias("_page", "_first", "_values"),
            inline(pivot_pairs).alias(*_PIVOT),
        )
