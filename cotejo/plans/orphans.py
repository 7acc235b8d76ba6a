"""Similarity matching of declarations found in only one layer, to distinguish corrupted keys from missing rows."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    exists,
    expr,
    inline,
    lit,
    lower,
    struct,
    to_json,
)

from cotejo import vocabulary as words
from cotejo.functions.text import trimmed
from cotejo.operators import gold, melt
from cotejo.operators.relational import unpivot_text
from cotejo.operators.similarity import find_best_matches
from cotejo.plans import stages
from cotejo.scaling import join_summary
from cotejo.sources.lakehouse import Lakehouse, Source
from cotejo.storage import materialize


def _to_set_elements(
    df: DataFrame, column_name: Column, value_column: str
) -> DataFrame:
    """Return ``key`` and each column-value pair encoded as ``element``, excluding nulls, blanks and zeros."""
    value = trimmed(value_column)
    return df.filter(~value.isin("", "0")).select(
        "key", to_json(array(column_name, value)).alias("element")
    )


def match_orphan_declarations(
    spark: SparkSession,
    source: Source,
    gold_table: str = "gold_returns",
    threshold: float = 0.5,
) -> DataFrame:
    """Match each published declaration missing from gold to the most similar unmatched gold row.

    ``similarity`` is the Jaccard similarity of the two declarations' populated values. A match suggests that a key was
    corrupted in the pipeline; no match at the given ``threshold`` suggests that the row was lost.
    """
    lake = Lakehouse(spark, source)
    gold_df = lake.table(gold_table)
    join_keys = list(gold.DECLARATION_KEY)
    columns = [
        name for name in gold_df.columns if name.startswith(words.KEY_PREFIX.lower())
    ]
    records_df = melt.extract_period_records(stages.published(lake)).filter(
        exists("entries", melt.is_field)
    )
    published_key = struct("rfc", "ejercicio", "iddeclaracion").alias("key")
    published_df = materialize(
        records_df.select(published_key, *join_keys, "entries"), "declarations"
    )
    gold_key = expr(
        "struct(identificadordeclaracion AS gold_declaracion, rfc AS gold_rfc, ejercicio AS gold_ejercicio)"
    )
    keyed_gold_df = gold_df.select(
        gold_key.alias("key"), *gold.declaration_key(), *columns
    )

    def anti_join(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        right_keys_df = right_df.select(*join_keys).distinct()
        return materialize(
            join_summary(left_df, right_keys_df, join_keys, "left_anti"), "orphans"
        )

    orphans_df = anti_join(published_df, keyed_gold_df)
    unmatched_gold_df = anti_join(keyed_gold_df, published_df)
    column_name = lower(concat(lit(words.KEY_PREFIX), "clave"))
    fields_df = orphans_df.select(
        "key", inline("entries").alias("clave", "value")
    ).filter(column_name.isin(columns))
    matches_df = find_best_matches(
        _to_set_elements(fields_df, column_name, "value"),
        _to_set_elements(
            unpivot_text(unmatched_gold_df, ["key"], columns),
            col("column_name"),
            "value",
        ),
        Fraction(str(threshold)),
    )
    return (
        orphans_df.select("key")
        .distinct()
        .join(matches_df, "key", "left")
        .select("key.*", "match.*", "similarity")
    )
