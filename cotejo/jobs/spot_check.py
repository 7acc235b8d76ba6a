"""Estimate each execution's data quality from a sample before running an expensive full validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, xxhash64

from cotejo import vocabulary as words
from cotejo.operators import manifest
from cotejo.plans import stages
from cotejo.sources.lakehouse import Lakehouse, Source
from cotejo.storage import materialize, scratch_folder, write_table


def sampled_mismatch_rate(
    spark: SparkSession,
    source: Source,
    sample_size: int = 200,
    seed: int = 0,
    verdicts_path: str | None = None,
) -> DataFrame:
    """Return the fraction of files that differ from gold in a random sample of each execution's files.

    Files are sampled by a hash of their name, so the sample is uniform and reproducible for a given ``seed``. Spark
    applies the limit in every task before the shuffle. Only the sampled files are parsed; their results are
    written to ``verdicts_path`` with a ``faulty`` flag.
    """
    lake = Lakehouse(spark, source)
    available = materialize(
        manifest.fetchable_files(lake.manifest, lake.listing), "available"
    )
    name_hash = xxhash64(lit(seed), "archivo_json")
    row_number = F.row_number().over(
        Window.partitionBy("id_ejecucion").orderBy(name_hash, "archivo_json")
    )
    sample = available.withColumn("position", row_number).filter(
        col("position") <= sample_size
    )
    sample = materialize(sample.select("id_ejecucion", "archivo_json"), "drawn")
    files = materialize(
        lake.files_named(sample).select("archivo_json", "content"), "documents"
    )
    mismatched_files = (
        stages.validate_fields(lake, files, selective=True)
        .filter(col("estado") == words.DIFFERENT)
        .select("archivo_json", lit(True).alias("faulty"))
        .distinct()
    )
    results = (
        sample.join(mismatched_files, "archivo_json", "left")
        .select(*sample.columns, "faulty")
        .fillna(False)
    )
    return (
        write_table(results, verdicts_path or scratch_folder(spark, "verdicts"))
        .groupBy("id_ejecucion")
        .agg(
            count("*").alias("n_sampled"),
            avg(col("faulty").cast("int")).alias("faulty_share"),
        )
        .join(
            available.groupBy("id_ejecucion").agg(count("*").alias("n_files")),
            "id_ejecucion",
        )
        .select("id_ejecucion", "n_files", "n_sampled", "faulty_share")
    )
