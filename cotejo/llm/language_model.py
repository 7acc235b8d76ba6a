"""Score texts in bits per byte using logistic context mixing, with a smoothed unigram model as a baseline.

A text is encoded as *tokens*: its lowercased words and an end-of-text marker, each followed by a space. A token's
*prefix* (its first two bytes) is predicted from the last three bytes of the previous word. Each byte of its *suffix*
is predicted from the token's preceding one, three and five bytes, and from all its preceding bytes. The cost of a
prefix (with its left context) or a suffix is therefore the same wherever it occurs, so the model trains on distinct
prefixes and words weighted by their counts, which is much cheaper than processing every bit of the corpus.

These prefixes and words are called *units*. No context is pruned: the units' bytes are hash-partitioned into shards
by context, then counted and scored within each shard.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    when,
)

from cotejo.llm import context_mixing
from cotejo.llm.arrays import (
    lengths_to_offsets,
    distinct,
    find,
    mix64,
    is_run_start,
    lengths_to_segment_ids,
    slice_by_size,
    concat_ranges,
)
from cotejo.llm.batches import (
    Batches,
    accumulate,
    to_binary_array,
    raw_bytes,
    split_batches,
)
from cotejo.llm.context_mixing import N_PREDICTORS, ContextMixer, Events
from cotejo.llm.corpus import select_texts
from cotejo.llm.words import LOW_BYTE_MASKS, Words, sliding_uint64, split_words
from cotejo.scaling import join_summary
from cotejo.storage import materialize, scratch_folder, scratch_scope, write_table

SMOOTHING = 0.1
_LEFT_CONTEXT_BYTES = 3
_PREFIX_BYTES = 2
_SUFFIX_ORDERS = (1, 3, 5)
_PREFIX_FLAG = np.uint64(1 << 63)

_SLICE_BYTES = 4 << 20
_EVENT_BATCH_SIZE = 1 << 12
_EVENTS_PER_STEP = 1 << 11
_EVENTS_PER_LEARNER = 1 << 20
_SHUFFLE_BATCH_SIZE = 1 << 18

# Costs are quantized to multiples of this value, so totals don't depend on summation order.
_COST_BITS = 2.0**-20
_UNSCORED_UNIT = -1
_EVENT_DTYPE = np.dtype(
    [
        ("value", "u1"),
        ("contexts", "<u8", N_PREDICTORS),
        ("situation", "u1"),
        ("unit", "<i8"),
        ("count", "<i8"),
    ]
)
_COST_DTYPE = np.dtype([("unit", "<i8"), ("cost", "<u4")])
_SHARD_BLOCK_SCHEMA = "shard long, n_records long, records binary"


def _tokenize(texts: pa.Array) -> Words:
    """Split each text into words and append the end-of-text marker, a newline, which cannot collide with a word."""
    words = split_words(texts)
    newline_offsets = np.cumsum(pc.binary_length(texts).to_numpy() + 1) - 1
    starts = np.insert(words.starts, words.bounds[1:], newline_offsets)
    lengths = np.insert(words.lengths, words.bounds[1:], 1)
    return Words(words.data, starts, lengths, words.bounds + np.arange(len(texts) + 1))


def _encode_prefixes(tokens: Words) -> np.ndarray:
    """Pack each token's prefix (low two bytes) and left context (next three, most recent highest) into an integer."""
    windows = sliding_uint64(tokens.data)
    prefixes = windows[tokens.starts] & LOW_BYTE_MASKS[_PREFIX_BYTES]
    prefixes = np.where(tokens.lengths > 1, prefixes, prefixes & 0xFF | ord(" ") << 8)
    n_trailing = np.minimum(tokens.lengths, _LEFT_CONTEXT_BYTES)
    trailing = (
        windows[tokens.starts + tokens.lengths - n_trailing]
        & LOW_BYTE_MASKS[n_trailing]
    ).view(np.int64)
    # Every text ends with the end-of-text marker, so the wraparound also puts one before the first text.
    return np.roll(
        trailing << 8 * (_LEFT_CONTEXT_BYTES - n_trailing), 1
    ) << 8 * _PREFIX_BYTES | prefixes.view(np.int64)


def _prefix_events(prefixes: np.ndarray) -> Iterator[Events]:
    for start in range(0, len(prefixes), _EVENT_BATCH_SIZE // _PREFIX_BYTES):
        batch = prefixes[start : start + _EVENT_BATCH_SIZE // _PREFIX_BYTES]
        rows, positions = np.divmod(
            np.arange(len(batch) * _PREFIX_BYTES), _PREFIX_BYTES
        )
        batch = batch[rows]
        word_context = positions * (0x100 | batch & 0xFF)
        left_contexts = [
            batch >> 8 * (_PREFIX_BYTES + _LEFT_CONTEXT_BYTES - order)
            for order in range(_LEFT_CONTEXT_BYTES + 1)
        ]
        contexts = (np.stack(left_contexts) << 16 | word_context).view(
            np.uint64
        ) | _PREFIX_FLAG
        yield Events(
            (batch >> 8 * positions).astype(np.uint8), contexts, positions, start + rows
        )


def _suffix_events(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> Iterator[Events]:
    """Yield events for suffix bytes. Very long words are split into segments, each resetting the whole-word context."""
    n_segments = lengths // _EVENT_BATCH_SIZE + 1
    word_rows = lengths_to_segment_ids(n_segments)
    offsets = concat_ranges(0, n_segments) * _EVENT_BATCH_SIZE
    sizes = np.minimum(lengths[word_rows] + 1 - offsets, _EVENT_BATCH_SIZE)
    windows = sliding_uint64(data)
    for chunk in slice_by_size(sizes, _EVENT_BATCH_SIZE):
        rows, positions = np.repeat(word_rows[chunk], sizes[chunk]), concat_ranges(
            offsets[chunk], sizes[chunk]
        )
        byte_offsets = starts[rows] + positions
        values = np.where(
            positions < lengths[rows], windows[byte_offsets], ord(" ")
        ).astype(np.uint8)
        byte_hashes = mix64(positions << 8 | values)
        running_hash = np.cumsum(byte_hashes) - byte_hashes
        word_context = running_hash - np.repeat(
            running_hash[lengths_to_offsets(sizes[chunk])[:-1]], sizes[chunk]
        )
        ngram_contexts = [
            windows[byte_offsets - n] & LOW_BYTE_MASKS[n]
            for n in (np.minimum(positions, order) for order in _SUFFIX_ORDERS)
        ]
        is_suffix = positions >= _PREFIX_BYTES
        selectors = _PREFIX_BYTES + (positions[is_suffix] >= _SUFFIX_ORDERS[-1])
        yield Events(
            values[is_suffix],
            np.stack([*ngram_contexts, word_context])[:, is_suffix],
            selectors,
            rows[is_suffix],
        )


def _unit_events(units: pa.RecordBatch) -> Iterator[Events]:
    """Yield the events for a batch of unit counts. Rows with a null ``word`` are prefixes."""
    is_word = units["word"].is_valid().to_numpy(zero_copy_only=False)
    prefix_rows = np.flatnonzero(~is_word)
    word_rows = np.flatnonzero(is_word)
    for events in _prefix_events(units["key"].to_numpy()[prefix_rows]):
        yield events._replace(rows=prefix_rows[events.rows])
    data, bounds = raw_bytes(units["word"].take(word_rows))
    for events in _suffix_events(data, bounds[:-1], np.diff(bounds)):
        yield events._replace(rows=word_rows[events.rows])


def _count_units(batches: Batches) -> Batches:
    for batch in split_batches(batches, _SLICE_BYTES):
        tokens = _tokenize(batch["text"])
        hashes, indices, inverse = distinct(tokens.hashes().view(np.int64))
        lengths = tokens.lengths[indices]
        words = to_binary_array(
            tokens.data[concat_ranges(tokens.starts[indices], lengths)],
            lengths_to_offsets(lengths),
        )
        yield pa.record_batch(
            {"key": hashes, "word": words, "count": np.bincount(inverse)}
        )
        prefixes, counts = np.unique(_encode_prefixes(tokens), return_counts=True)
        yield pa.record_batch(
            {
                "key": prefixes,
                "word": pa.nulls(len(prefixes), pa.binary()),
                "count": counts,
            }
        )


def _partial_unit_counts(texts: DataFrame) -> DataFrame:
    return texts.select("text").mapInArrow(
        _count_units, "key long, word binary, count long"
    )


def _count_table(units: DataFrame) -> np.ndarray:
    """Build the first predictor's lookup table from the unit counts."""

    def count_partition(counts: np.ndarray, batches: Batches) -> None:
        for batch in batches:
            for events in _unit_events(batch):
                context_mixing.count_bytes(
                    counts, events, batch["count"].to_numpy()[events.rows]
                )

    return context_mixing.build_table(
        accumulate(units, count_partition, context_mixing.TABLE_SHAPE, np.int64)
    )


def _pack_by_shard(
    records: np.ndarray, keys: np.ndarray, n_shards: int
) -> pa.RecordBatch:
    """Hash-partition records by key into one row per shard. Records are byte-transposed for much better compression."""
    shards = (mix64(keys) % n_shards).astype(np.min_scalar_type(n_shards))
    order = np.argsort(shards, kind="stable")
    bounds = np.append(np.flatnonzero(is_run_start(shards[order])), len(order))
    record_bytes = (
        records.view(np.uint8).reshape(-1, records.itemsize).take(order, axis=0)
    )
    compressed = [
        pa.compress(record_bytes[start:end].T.copy(), "zstd", asbytes=True)
        for start, end in zip(bounds, bounds[1:])
    ]
    shard_ids = shards[order[bounds[:-1]]].astype(np.int64)
    return pa.record_batch(
        {
            "shard": shard_ids,
            "n_records": np.diff(bounds),
            "records": pa.array(compressed, pa.binary()),
        }
    )


def _unpack_records(blocks: pa.Table, dtype: np.dtype) -> np.ndarray:
    bounds = lengths_to_offsets(blocks["n_records"].to_numpy())
    record_bytes = np.empty((bounds[-1], dtype.itemsize), np.uint8)
    for chunk, compressed in zip(
        np.split(record_bytes, bounds[1:-1]), blocks["records"]
    ):
        byte_planes = np.frombuffer(
            pa.decompress(compressed.as_buffer(), chunk.size, "zstd"), np.uint8
        )
        chunk[:] = byte_planes.reshape(dtype.itemsize, -1).T
    return record_bytes.view(dtype).ravel()


def _records_to_events(records: np.ndarray) -> Events:
    return Events(
        records["value"], records["contexts"].T, records["situation"], records["unit"]
    )


def _rebatch_events(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, n_buffered = [], 0
    for chunk in chunks:
        buffer.append(chunk.view(np.uint8))
        if (n_buffered := n_buffered + len(chunk)) >= _SHUFFLE_BATCH_SIZE:
            yield np.concatenate(buffer).view(_EVENT_DTYPE)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield np.concatenate(buffer).view(_EVENT_DTYPE)


def _shard_count(units: DataFrame, events_per_shard: int) -> int:
    n_events = coalesce(length("word") + 1 - _PREFIX_BYTES, lit(_PREFIX_BYTES))
    return (units.agg(F.sum(n_events)).first()[0] or 0) // events_per_shard + 1


def _map_shards(
    units: DataFrame,
    unit_id: Column,
    n_shards: int,
    func: Callable[[np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Partition the units' events into shards by their second context and apply ``func`` to each shard."""

    def to_records(batches: Batches) -> Iterator[np.ndarray]:
        for batch in batches:
            unit_ids = batch["unit"].to_numpy()
            counts = batch["count"].to_numpy()
            for values, contexts, selectors, rows in _unit_events(batch):
                records = np.empty(len(rows), _EVENT_DTYPE)
                for name, column in zip(
                    _EVENT_DTYPE.names,
                    (values, contexts.T, selectors, unit_ids[rows], counts[rows]),
                ):
                    records[name] = column
                yield records

    def partition_events(batches: Batches) -> Batches:
        return (
            _pack_by_shard(records, records["contexts"][:, 1], n_shards)
            for records in _rebatch_events(to_records(batches))
        )

    sharded = units.select(
        "key", "word", "count", unit_id.cast("long").alias("unit")
    ).mapInArrow(partition_events, _SHARD_BLOCK_SCHEMA)
    return sharded.groupBy("shard").applyInArrow(
        lambda blocks: func(_unpack_records(blocks, _EVENT_DTYPE)), schema
    )


def _fit_mixer(units: DataFrame, table: Broadcast[np.ndarray]) -> np.ndarray:
    """Train online on each shard in random order, then average each parameter weighted by its amount of training."""
    initial_params = context_mixing.initial_parameters()

    def train_shard(records: np.ndarray) -> pa.Table:
        mixer = ContextMixer(table.value, initial_params)
        cells = context_mixing.count_cells(
            _records_to_events(records), records["count"]
        )
        sort_keys = (
            mix64(records["count"] << 8 | records["value"]) + records["situation"]
        )
        for contexts in records["contexts"].T:
            sort_keys = mix64(sort_keys + contexts)
        for indices in np.split(
            np.argsort(sort_keys),
            range(_EVENTS_PER_STEP, len(sort_keys), _EVENTS_PER_STEP),
        ):
            minibatch = records.take(indices)
            mixer.learn(
                _records_to_events(minibatch),
                cells.take(indices, axis=1),
                minibatch["count"],
            )
        return pa.table(
            {
                "sums": [
                    np.stack(
                        [mixer.experience * mixer.parameters, mixer.experience]
                    ).tobytes()
                ]
            }
        )

    def sum_partition(total: np.ndarray, batches: Batches) -> None:
        for batch in batches:
            total += (
                raw_bytes(batch["sums"])[0]
                .view(np.float64)
                .reshape(-1, *total.shape)
                .sum(axis=0)
            )

    shard_sums = _map_shards(
        units,
        lit(_UNSCORED_UNIT),
        _shard_count(units, _EVENTS_PER_LEARNER),
        train_shard,
        "sums binary",
    )
    weighted_sum, total_weight = accumulate(
        shard_sums, sum_partition, (2, len(initial_params)), np.float64
    )
    return np.divide(
        weighted_sum,
        total_weight,
        out=initial_params.astype(np.float64),
        where=total_weight > 0,
    ).astype(np.float32)


class LanguageModel(NamedTuple):
    """Model returned by :func:`fit_language_model`. The ``units`` DataFrame holds the count of each word and prefix."""

    table: Broadcast[np.ndarray]
    parameters: np.ndarray
    units: DataFrame
    n_tokens: int
    n_distinct: int
    n_slots: int
    max_common_words: int


def fit_language_model(
    docs: DataFrame, n_slots: int = 1 << 19, max_common_words: int = 1 << 19
) -> LanguageModel:
    """Train a language model on all tokens in ``docs``. A null text contributes only the end-of-text marker.

    During scoring, a task holds about ``n_slots`` contexts per predictor in memory, and the costs of at most
    ``max_common_words`` words and prefixes are broadcast. Neither setting affects the scores. If ``docs`` is empty,
    every bit has probability 0.5 and every token is out of vocabulary.
    """
    units = materialize(
        _partial_unit_counts(select_texts(docs))
        .groupBy("key", "word")
        .agg(F.sum("count").alias("count")),
        "counts",
    )
    n_tokens, n_distinct = (
        units.filter("word IS NOT NULL").agg(F.sum("count"), count("*")).first()
    )
    table = docs.sparkSession.sparkContext.broadcast(_count_table(units))
    return LanguageModel(
        table,
        _fit_mixer(units, table),
        units,
        n_tokens or 0,
        n_distinct,
        n_slots,
        max_common_words,
    )


def _compute_unit_costs(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``key``, ``uses``, ``bits`` and the training ``count`` (0 for prefixes) for each unit in ``texts``."""
    table, parameters = model.table, model.parameters
    combined = model.units.unionByName(
        _partial_unit_counts(texts).withColumnRenamed("count", "uses"),
        allowMissingColumns=True,
    )
    totals = combined.groupBy("key", "word").agg(
        F.sum("count").alias("count"), F.sum("uses").alias("uses")
    )
    units = materialize(
        totals.fillna(0, ["count"]).withColumn("unit", monotonically_increasing_id()),
        "units",
    )
    n_shards = _shard_count(units, model.n_slots)
    is_used = isnotnull("uses")

    def score_shard(records: np.ndarray) -> pa.Table:
        cells = context_mixing.count_cells(
            _records_to_events(records), records["count"]
        )
        mixer = ContextMixer(table.value, parameters)
        rows_to_score = np.flatnonzero(records["unit"] != _UNSCORED_UNIT)
        costs = np.empty(len(rows_to_score), _COST_DTYPE)
        costs["unit"] = records["unit"][rows_to_score]
        for start in range(0, len(rows_to_score), _EVENT_BATCH_SIZE):
            indices = rows_to_score[start : start + _EVENT_BATCH_SIZE]
            bits = mixer.cost(
                _records_to_events(records.take(indices)), cells.take(indices, axis=1)
            )
            costs["cost"][start : start + len(indices)] = np.rint(bits / _COST_BITS)
        return pa.table(_pack_by_shard(costs, costs["unit"] >> 8, n_shards))

    def sum_by_unit(blocks: pa.Table) -> pa.Table:
        costs = _unpack_records(blocks, _COST_DTYPE)
        unit_ids, _, inverse = distinct(costs["unit"])
        return pa.table(
            {"unit": unit_ids, "bits": np.bincount(inverse, costs["cost"]) * _COST_BITS}
        )

    costs = _map_shards(
        units,
        when(is_used, col("unit")).otherwise(_UNSCORED_UNIT),
        n_shards,
        score_shard,
        _SHARD_BLOCK_SCHEMA,
    )
    bits = costs.groupBy("shard").applyInArrow(sum_by_unit, "unit long, bits double")
    used_units = units.filter(is_used).selectExpr(
        "unit", "key", "uses", "if(word IS NULL, 0, count) AS count"
    )
    # Single-byte words have no suffix events, so their cost defaults to 0.
    return (
        used_units.join(bits.hint("merge"), "unit", "left")
        .fillna(0, ["bits"])
        .drop("unit")
    )


def _rare_magnitude(unit_costs: DataFrame, magnitude: Column, max_common: int) -> int:
    """Return the smallest magnitude threshold exceeded by at most ``max_common`` rows."""
    for bit_length, n_rows in sorted(
        unit_costs.groupBy(magnitude).count().collect(), reverse=True
    ):
        if (max_common := max_common - n_rows) < 0:
            return bit_length
    return 0


def _score_map_side(
    texts: DataFrame, common_units: Broadcast[list[np.ndarray]]
) -> DataFrame:
    """Compute partial scores without a shuffle. Non-broadcast units go in ``rare`` and count as unknown, at zero cost."""

    def score_partition(batches: Batches) -> Batches:
        common_keys = common_units.value[0]
        counts, bits = (np.append(column, 0) for column in common_units.value[1:])
        log_counts = np.log10(counts + SMOOTHING)
        for batch in split_batches(batches, _SLICE_BYTES):
            tokens = _tokenize(batch["text"])
            keys, doc_starts = (
                np.stack([tokens.hashes().view(np.int64), _encode_prefixes(tokens)]),
                tokens.bounds[:-1],
            )
            word_ids, prefix_ids = (
                find(common_keys, values)[inverse]
                for values, _, inverse in map(distinct, keys)
            )
            rare_tokens, unit_types = np.nonzero(
                np.stack([word_ids < 0, prefix_ids < 0], axis=1)
            )
            rare_bounds = np.searchsorted(rare_tokens, tokens.bounds).astype(np.int32)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": tokens.counts,
                    "n_common": np.add.reduceat(
                        counts[word_ids] > 0, doc_starts, dtype=np.int64
                    ),
                    "n_bytes": np.add.reduceat(tokens.lengths + 1, doc_starts),
                    "bits": np.add.reduceat(
                        bits[word_ids] + bits[prefix_ids], doc_starts
                    ),
                    "log_counts": np.add.reduceat(log_counts[word_ids], doc_starts),
                    "rare": pa.ListArray.from_arrays(
                        rare_bounds, keys[unit_types, rare_tokens]
                    ),
                }
            )

    schema = "doc_id long, n_tokens long, n_common long, n_bytes long, bits double, log_counts double, rare array<long>"
    return texts.mapInArrow(score_partition, schema)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each row of ``docs`` with the language model.

    Returns ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score`` and ``bits_per_byte``.
    ``score`` is the text's log10 probability under the mixer, and ``base_score`` under a unigram model with add-0.1
    smoothing. The model is not updated during scoring, so identical texts always get identical scores. A null or empty
    text is scored as just the end-of-text marker. Duplicate rows and rows with a null id are scored like any other.
    """
    texts = select_texts(docs)
    costs_path = scratch_folder(docs.sparkSession, "prices")
    with scratch_scope():
        unit_costs = write_table(_compute_unit_costs(texts, model), costs_path)
    magnitude = length(F.bin("uses"))
    is_rare = magnitude <= _rare_magnitude(
        unit_costs, magnitude, model.max_common_words
    )
    common_units = (
        unit_costs.filter(~is_rare)
        .select("key", "count", "bits")
        .toArrow()
        .sort_by("key")
        .columns
    )
    scored = _score_map_side(
        texts,
        docs.sparkSession.sparkContext.broadcast(
            [column.to_numpy() for column in common_units]
        ),
    )
    scored = materialize(
        scored.withColumn("row", monotonically_increasing_id()), "scores"
    )
    rare_scores = (
        join_summary(
            scored.select("row", explode("rare").alias("key")),
            unit_costs.filter(is_rare),
            ["key"],
            "inner",
        )
        .groupBy("row")
        .agg(
            count_if(col("count") > 0).alias("n_rare_known"),
            F.sum(log10(1 + col("count") / SMOOTHING)).alias("gain"),
            F.sum("bits").alias("rare_bits"),
        )
    )
    log_total = math.log10(model.n_tokens + SMOOTHING * (model.n_distinct + 1))
    return (
        scored.drop("rare")
        .join(rare_scores, "row", "left")
        .fillna(0, ["n_rare_known", "gain", "rare_bits"])
        .select(
            "doc_id",
            "n_tokens",
            expr("n_common + n_rare_known AS n_known"),
            lit(model.n_tokens).cast("long").alias("train_tokens"),
            (expr("log_counts + gain") - col("n_tokens") * log_total).alias(
                "base_score"
            ),
            (-math.log10(2) * expr("bits + rare_bits")).alias("score"),
            expr("(bits + rare_bits) / n_bytes AS bits_per_byte"),
        )
    )
