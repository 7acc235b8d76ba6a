"""Utilities for running streaming queries and backfilling them from stored tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from cotejo.scaling import run_concurrently, repartition_if_small, task_count
from cotejo.sinks.tables import KeyedTable
from cotejo.storage import Folder, scratch_folder

# Maximum micro-batch size per core. This also bounds the number of rows per key in a batch.
BATCH_BYTES_PER_CORE = 128 << 20
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def read_landing_stream(
    spark: SparkSession, landing_path: str, schema: StructType | str
) -> DataFrame:
    """Recursively read Parquet files from a landing directory as a stream with the given ``schema``."""
    max_batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxBytesPerTrigger=max_batch_bytes
    )
    return reader.schema(schema).parquet(landing_path)


def build_upsert_writer(
    changes_df: DataFrame, table: KeyedTable, checkpoint_path: str
) -> DataStreamWriter:
    """Build a writer that idempotently upserts each micro-batch and checkpoints to ``checkpoint_path``."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.log.has(batch_id):
            # The batch was committed before a crash, but must still be evaluated to update the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_df, version=batch_id)

    return (
        changes_df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(upsert_batch)
    )


def build_append_writer(
    stream_df: DataFrame, path: str, checkpoint_path: str
) -> DataStreamWriter:
    """Build a writer that appends each row exactly once to the Parquet table at ``path``."""
    return stream_df.writeStream.format("parquet").options(
        path=path, checkpointLocation=checkpoint_path
    )


def run_available_now(writers: Sequence[DataStreamWriter]) -> None:
    """Resume each writer from its checkpoint, process all available data, and stop."""
    queries = []
    try:
        for writer in writers:
            queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


class _LandingBatchFeeder:
    """Stage a table's rows in batches and move them into a landing directory one batch at a time."""

    def __init__(
        self, table: DataFrame, num_batches: int, streaming_session: SparkSession
    ):
        spark = table.sparkSession
        self._area = Folder(spark, scratch_folder(spark, "landing"))
        batch_index = pmod(monotonically_increasing_id(), lit(num_batches))
        repartition_if_small(table).withColumn("portion", batch_index).write.parquet(
            self._area / "held", partitionBy="portion"
        )
        self._area.make("landed")
        self._held = Folder(spark, self._area / "held").names()
        if not self._held:
            # An empty file still triggers a micro-batch, which lets the job create its tables.
            table.write.parquet(self._area / "landed/empty")
        self.stream = read_landing_stream(
            streaming_session, self._area / "landed", table.schema
        )

    def deliver_next(self) -> None:
        if self._held:
            self._area.rename(f"held/{self._held.pop()}", f"landed/{len(self._held)}")


def _create_streaming_session(spark: SparkSession, max_partitions: int) -> SparkSession:
    """Create a session with the same config but capped state partitions, since each writes files every batch."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    if (configured_partitions := spark.conf.get(_SHUFFLE_PARTITIONS_KEY)).isdigit():
        session.conf.set(
            _SHUFFLE_PARTITIONS_KEY, min(int(configured_partitions), max_partitions)
        )
    return session


def backfill(
    tables: Sequence[DataFrame],
    build_writers: Callable[..., Sequence[DataStreamWriter]],
    num_batches: int = 3,
) -> None:
    """Replay all rows of ``tables`` through a streaming job, with one input stream per table.

    Rows arrive in ``num_batches`` batches, in no particular order. After each batch, the job processes all available
    data and stops. The next run resumes from the checkpoint alone, as a scheduled job would.
    """
    spark = tables[0].sparkSession
    streaming_session = _create_streaming_session(spark, max(map(task_count, tables)))
    feeders = run_concurrently(
        spark,
        lambda table: _LandingBatchFeeder(table, num_batches, streaming_session),
        tables,
    )
    writers = build_writers(*(feeder.stream for feeder in feeders))
    for _ in range(num_batches):
        for feeder in feeders:
            feeder.deliver_next()
        run_available_now(writers)
