"""Substring deduplication: find and remove exact and near duplicates of earlier passages.

A text is a sequence of *tokens* (overlapping five-word shingles), and a *passage* is any run of ``min_words``
words. "Earlier" means a smaller ``doc_id``, or a smaller position in the same document.

1. For each of a few hash functions, :mod:`cotejo.llm.compact_windows` groups a text's passages by min-hash.
2. Each window is matched to the earliest window with the same min-hash, its *source*, which resolves most duplicates.
3. An interval join keeps the passages for which enough hash functions agree on the source document.
4. These candidates are verified against an excerpt of the source's tokens.
5. A passage made up of common phrases may have a different source under every hash function. Such
   *suspects* are grouped by a hash of all their tokens, which guarantees that no exact duplicate is missed.
6. The earliest window with a min-hash is not always a passage's true source. So :mod:`cotejo.llm.window_tiles` compares
   each window that has an unresolved passage with all earlier windows in its min-hash bucket, except exact duplicates.
   In hot buckets, it is only compared with windows that share one of its rarest tokens, as every similar passage does.
"""

from __future__ import annotations

from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    first,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cotejo.llm.arrays import (
    lengths_to_offsets,
    coverage,
    find,
    mix64,
    is_run_start,
    slice_by_size,
    concat_ranges,
    true_runs,
)
from cotejo.llm.batches import (
    SLICE_BYTES,
    Batches,
    accumulate,
    to_binary_array,
    map_slices,
    split_batches,
)
from cotejo.llm.compact_windows import (
    compact_windows,
    in_overlap,
    overlaps,
    passage_similarities,
)
from cotejo.llm.corpus import join_findings, text_hash, select_texts
from cotejo.llm.sparse_joins import prefilter_by_key
from cotejo.llm.window_tiles import (
    select_rarest_tokens,
    find_similar_runs,
    flatten_tokens,
    whole_groups,
)
from cotejo.llm.words import shingles, split_words
from cotejo.operators.relational import sums
from cotejo.scaling import default_parallelism, join_summary
from cotejo.storage import materialize, scratch_folder, scratch_scope, write_table

SHINGLE_WORDS = 5
_TOKENS_PER_SPLIT = 1 << 16
_MATCH_BATCH_SIZE = 1 << 17
_SUSPECT_BATCH_SIZE = 1 << 14
_TILE_WINDOWS = 1 << 14
_WINDOWS_PER_TASK = 1 << 16
_FREQUENCY_BUCKETS = 1 << 18

# A window's position in its document, packed into one long that sorts by centre. Its passages start from ``farthest``
# to ``nearest`` tokens before the centre.
_WINDOW_POSITION_DTYPE = np.dtype(
    [("nearest", "u1"), ("farthest", "u1"), ("hash_function", "<u2"), ("centre", "<i4")]
)
# Passages that start in ``[start, end)``. Adding ``shift`` gives the corresponding token position in the source.
_ALIGNMENT_DTYPE = np.dtype([("start", "<i4"), ("end", "<i4"), ("shift", "<i4")])
_PASSAGE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "source_id": pa.int64(),
        "similarity": pa.float64(),
    }
)
_VERIFICATION_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "passages": pa.list_(_PASSAGE_TYPE),
        "start": pa.list_(pa.int64()),
        "content": pa.list_(pa.int64()),
    }
)


class PassageSearchConfig(NamedTuple):
    """Duplicate criteria and MinHash settings for the passage search.

    A passage with similarity ``s`` is verified if any of ``n_hashes`` min-hashes collides, each with probability ``s``:
    by default, 99.97% of passages at the threshold. Sources matched by ``min_agreeing`` hash functions are tried first.
    """

    min_words: int = 50
    threshold: float = 0.8
    n_hashes: int = 5
    min_agreeing: int = 2

    @property
    def width(self) -> int:
        return self.min_words - SHINGLE_WORDS + 1


def _tokenize(texts: pa.Array) -> list[np.ndarray]:
    tokens, offsets = shingles(split_words(texts), SHINGLE_WORDS)
    return np.split(tokens, offsets[1:-1])


def _build_windows(texts: DataFrame, config: PassageSearchConfig) -> DataFrame:
    """Build all windows. Per batch and ``min_hash``, ``leads`` flags the earliest, whose doc id is the ``group`` key."""

    def compute_windows(batch: pa.RecordBatch) -> dict:
        tokens, offsets = shingles(split_words(batch["text"]), SHINGLE_WORDS)
        windows_per_hash = []
        for hash_index in range(config.n_hashes):
            hashes = mix64(tokens, hash_index)
            rows, lefts, centres, rights = compact_windows(
                hashes, offsets, config.width
            )
            extents = np.maximum(config.width - 1 - (rights - centres), 0), np.minimum(
                centres - lefts, config.width - 1
            )
            positions = np.rec.fromarrays(
                [*extents, np.full(len(rows), hash_index), centres],
                _WINDOW_POSITION_DTYPE,
            ).view(np.int64)
            windows_per_hash.append(
                [
                    hashes[offsets[rows] + centres].view(np.int64),
                    batch["doc_id"].to_numpy()[rows],
                    positions,
                ]
            )
        min_hashes, doc_ids, positions = np.hstack(windows_per_hash)
        order = np.lexsort([positions, doc_ids, min_hashes])
        is_group_start = is_run_start(min_hashes[order])
        is_leader = np.empty_like(is_group_start)
        is_singleton = np.empty_like(is_group_start)
        groups = np.empty_like(doc_ids)
        is_leader[order], is_singleton[order] = (
            is_group_start,
            is_group_start & np.roll(is_group_start, -1),
        )
        groups[order] = doc_ids[order][is_group_start][np.cumsum(is_group_start) - 1]
        groups = pa.array(groups, mask=is_singleton)
        return {
            "min_hash": min_hashes,
            "doc_id": doc_ids,
            "place": positions,
            "leads": is_leader,
            "group": groups,
        }

    return map_slices(
        texts,
        compute_windows,
        "min_hash long, doc_id long, place long, leads boolean, group long",
    )


def _match_windows(windows: DataFrame) -> DataFrame:
    """Collect each document's ``matches``: windows whose min-hash occurs earlier, with the first occurrence as source.

    Only one leader per batch and min-hash is ranked globally; its source is then joined to the rest of its group.
    """
    window_spec = (
        Window.partitionBy("min_hash")
        .orderBy("doc_id", "place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    source_cols = {
        "source_id": first("doc_id").over(window_spec),
        "source_place": first("place").over(window_spec),
    }
    is_later = expr("doc_id != source_id OR place != source_place")
    leaders = windows.where("leads").drop("leads").withColumns(source_cols)
    leader_sources = materialize(
        leaders.where(is_later | isnotnull("group")), "sources"
    )
    join_keys = ["min_hash", "group"]
    member_sources = join_summary(
        windows.where("NOT leads"),
        leader_sources.select(*join_keys, *source_cols).dropna().distinct(),
        join_keys,
        "inner",
    )
    matches = (
        leader_sources.select("doc_id", "place", *source_cols)
        .union(member_sources.select("doc_id", "place", *source_cols))
        .where(is_later)
    )
    return matches.groupBy("doc_id").agg(
        collect_set(struct("source_id", "place", "source_place")).alias("matches")
    )


def _start_range(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    centres = positions["centre"].astype(np.int64)
    return centres - positions["farthest"], centres - positions["nearest"] + 1


def _alignment_rows(
    doc_ids: np.ndarray,
    source_ids: pa.Array,
    width: int,
    parent_indices: np.ndarray,
    *columns: np.ndarray,
) -> pa.RecordBatch:
    """Pack alignments into one row per run of equal ``parent_indices``, which index ``doc_ids`` and ``source_ids``."""
    run_starts = np.flatnonzero(is_run_start(parent_indices))
    alignments = np.rec.fromarrays(columns, _ALIGNMENT_DTYPE)
    return pa.record_batch(
        {
            "doc_id": doc_ids[parent_indices[run_starts]],
            "source_id": source_ids.take(parent_indices[run_starts]),
            "alignments": to_binary_array(
                alignments, np.append(run_starts, len(parent_indices))
            ),
            "n_tokens": np.add.reduceat(
                alignments["end"] - alignments["start"] + width - 1,
                run_starts,
                dtype=np.int64,
            ),
        }
    )


def _candidates(matches: DataFrame, config: PassageSearchConfig) -> DataFrame:
    """Return the ``alignments`` to verify per document and source. Rows with a null source hold the suspects."""

    def join_intervals(batch: pa.RecordBatch) -> Batches:
        rows = batch["matches"].value_parent_indices().to_numpy()
        source_ids, positions, source_positions = (
            column.to_numpy() for column in batch["matches"].flatten().flatten()
        )
        shifts = (
            source_positions.view(_WINDOW_POSITION_DTYPE)["centre"]
            - positions.view(_WINDOW_POSITION_DTYPE)["centre"]
        )
        order = np.lexsort([shifts, source_ids, rows])
        source_ids = source_ids[order]
        shifts = shifts[order]
        positions = positions[order]
        source_positions = source_positions[order]
        doc_ids, (starts, ends) = batch["doc_id"].to_numpy(), _start_range(
            positions.view(_WINDOW_POSITION_DTYPE)
        )
        suspects = overlaps(
            rows, starts, ends, config.n_hashes - config.min_agreeing + 1
        )
        yield _alignment_rows(
            doc_ids,
            pa.nulls(len(doc_ids), pa.int64()),
            config.width,
            *suspects,
            np.zeros_like(suspects[0]),
        )

        is_new_pair = is_run_start(rows) | is_run_start(source_ids)
        pair_ids = np.cumsum(is_new_pair) - 1
        is_new_shift = is_new_pair | is_run_start(shifts)
        is_candidate = in_overlap(pair_ids, starts, ends, config.min_agreeing)
        source_starts, source_ends = _start_range(
            source_positions.view(_WINDOW_POSITION_DTYPE)
        )
        starts = np.maximum(starts, source_starts - shifts)
        ends = np.minimum(ends, source_ends - shifts)
        # Overlapping passages in the same document are trivially similar, so they don't count as duplicates.
        is_candidate &= (starts < ends) & (
            (source_ids != doc_ids[rows]) | (shifts <= -config.min_words)
        )
        # Merge intervals with the same shift and overlapping tokens so they are verified together.
        diagonals = (np.cumsum(is_new_shift) - 1)[is_candidate]
        diagonals, starts, ends = overlaps(
            diagonals, starts[is_candidate], ends[is_candidate] + config.width, 1
        )
        parent_indices = pair_ids[is_new_shift][diagonals]
        shifts = shifts[is_new_shift][diagonals]
        doc_pairs = doc_ids[rows[is_new_pair]], pa.array(source_ids[is_new_pair])
        yield _alignment_rows(
            *doc_pairs,
            config.width,
            parent_indices,
            starts,
            ends - config.width,
            shifts,
        )

    def generate_candidates(batches: Batches) -> Batches:
        for batch in batches:
            for rows in slice_by_size(
                batch["matches"].value_lengths().to_numpy(), _MATCH_BATCH_SIZE
            ):
                yield from join_intervals(batch[rows])

    return matches.mapInArrow(
        generate_candidates,
        "doc_id long, source_id long, alignments binary, n_tokens long",
    )


def _excerpt_positions(alignments: np.ndarray, width: int) -> np.ndarray:
    """Return the source token positions covered by at least one alignment."""
    starts = alignments["start"] + alignments["shift"]
    ends = alignments["end"] + alignments["shift"] + width - 1
    min_start = starts.min()
    return min_start + np.flatnonzero(
        coverage(starts - min_start, ends - min_start, ends.max() - min_start)
    )


def _with_texts(
    df: DataFrame, texts: DataFrame, ids: DataFrame, may_be_hot: bool
) -> DataFrame:
    """Join each row to every distinct ``text`` of its document.

    The only column of ``ids`` is the join key. It is used to filter out unneeded texts before the shuffle.
    """
    (join_key,), ids = ids.columns, materialize(ids.distinct(), "ids")
    texts = prefilter_by_key(texts.withColumnRenamed("doc_id", join_key), ids, join_key)
    versions = texts.groupBy(join_key).agg(collect_set("text").alias("text"))
    joined = (
        join_summary(df, versions, [join_key], "inner")
        if may_be_hot
        else df.join(versions.hint("merge"), join_key)
    )
    return joined.withColumn("text", explode("text"))


def _with_excerpts(candidates: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """Add the source ``excerpt``. Requests are split into bounded shards, and a source is tokenized once per shard."""

    def extract_excerpts(batches: Batches) -> Batches:
        for input_batch in batches:
            sizes = (
                8 * input_batch["n_tokens"].to_numpy()
                + pc.binary_length(input_batch["text"]).to_numpy()
            )
            for batch in (
                input_batch[rows] for rows in slice_by_size(sizes, SLICE_BYTES)
            ):
                requests = pa.RecordBatch.from_struct_array(batch["requests"].flatten())
                tokens = _tokenize(batch["text"])
                excerpts = []
                for row, packed in zip(
                    batch["requests"].value_parent_indices().to_pylist(),
                    requests["alignments"],
                ):
                    positions = _excerpt_positions(
                        np.frombuffer(packed.as_buffer(), _ALIGNMENT_DTYPE), width
                    )
                    excerpts.append(
                        tokens[row][positions[positions < len(tokens[row])]].tobytes()
                    )
                yield requests.append_column("excerpt", pa.array(excerpts, pa.binary()))

    shard_counts = candidates.groupBy("source_id").agg(
        ceil(F.sum("n_tokens") / _TOKENS_PER_SPLIT).alias("n_shares")
    )
    requests = (
        join_summary(candidates, shard_counts, ["source_id"], "inner")
        .groupBy("source_id", pmod(xxhash64("doc_id"), col("n_shares")))
        .agg(
            collect_list(struct("doc_id", "source_id", "alignments")).alias("requests"),
            *sums("n_tokens"),
        )
    )
    schema = "doc_id long, source_id long, alignments binary, excerpt binary"
    requests_with_text = _with_texts(
        requests, texts, candidates.select("source_id"), may_be_hot=True
    )
    return requests_with_text.select("requests", "n_tokens", "text").mapInArrow(
        extract_excerpts, schema
    )


def _may_be_similar(
    tokens: np.ndarray,
    excerpt: np.ndarray,
    alignments: np.ndarray,
    config: PassageSearchConfig,
) -> np.ndarray:
    """Return a mask of the alignments that share enough tokens with the excerpt to possibly reach the threshold."""
    min_start = alignments["start"].min()
    ends = alignments["end"] + config.width - 1
    prefix_counts = lengths_to_offsets(
        find(np.sort(excerpt), tokens[min_start : ends.max()]) >= 0
    )
    n_shared = prefix_counts.take(ends - min_start, mode="clip") - prefix_counts.take(
        alignments["start"] - min_start, mode="clip"
    )
    n_shared = np.minimum(n_shared, config.width)
    return n_shared / (2 * config.width - n_shared) >= config.threshold


def _similar_passages(
    tokens: np.ndarray,
    candidate: dict,
    resolved: np.ndarray,
    config: PassageSearchConfig,
) -> list[tuple]:
    """Return runs of passages, as ``_PASSAGE_TYPE`` rows, whose similarity to the candidate's excerpt meets the threshold.

    Marks their starts in ``resolved`` in place. Alignments are checked longest first; fully resolved ones are skipped.
    """
    alignments = np.frombuffer(candidate["alignments"], _ALIGNMENT_DTYPE)
    alignments = alignments[
        np.argsort(alignments["start"] - alignments["end"], kind="stable")
    ]
    excerpt = np.frombuffer(candidate["excerpt"], np.uint64)
    offsets = np.searchsorted(
        _excerpt_positions(alignments, config.width),
        alignments["start"] + alignments["shift"],
    )
    passes_prefilter = _may_be_similar(tokens, excerpt, alignments, config)
    runs = []
    for (start, end, _), offset in zip(
        alignments[passes_prefilter].tolist(), offsets[passes_prefilter].tolist()
    ):
        size = min(
            end - start + config.width - 1, len(tokens) - start, len(excerpt) - offset
        )
        if size >= config.width and not resolved[start:end].all():
            doc_tokens = tokens[start : start + size]
            source_tokens = excerpt[offset : offset + size]
            if doc_tokens.tobytes() == source_tokens.tobytes():
                resolved[start : start + size - config.width + 1] = True
                runs.append(
                    (
                        start,
                        start + size + SHINGLE_WORDS - 1,
                        candidate["source_id"],
                        1.0,
                    )
                )
                continue
            scores = passage_similarities(doc_tokens, source_tokens, config.width)
            for run_start, run_end in zip(*true_runs(scores >= config.threshold)):
                resolved[start + run_start : start + run_end] = True
                span = start + run_start, start + run_end + config.min_words - 1
                runs.append(
                    (*span, candidate["source_id"], scores[run_start:run_end].min())
                )
    return runs


def _unresolved_suspects(
    tokens: np.ndarray, packed: bytes, resolved: np.ndarray, config: PassageSearchConfig
) -> list[np.ndarray]:
    """Return the start positions and content hashes of the suspects not marked in ``resolved``."""
    suspects = np.frombuffer(packed, _ALIGNMENT_DTYPE)
    starts = concat_ranges(suspects["start"], suspects["end"] - suspects["start"])
    starts = starts[starts + config.width <= len(tokens)]
    if not len(starts := starts[~resolved[starts]]):
        return [starts, starts]
    passage_tokens = sliding_window_view(tokens, config.width)
    multipliers = mix64(np.arange(config.width)) | 1
    chunks = np.split(
        starts, range(_SUSPECT_BATCH_SIZE, len(starts), _SUSPECT_BATCH_SIZE)
    )
    return [
        starts,
        np.concatenate([passage_tokens[chunk] @ multipliers for chunk in chunks]).view(
            np.int64
        ),
    ]


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, config: PassageSearchConfig
) -> DataFrame:
    """Return each document's verified ``passages`` and the ``start`` and ``content`` hash of its unresolved suspects."""

    def verify(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            rows = []
            for tokens, doc_candidates in zip(
                _tokenize(batch["text"]), batch["candidates"].to_pylist()
            ):
                resolved = np.zeros(len(tokens), bool)
                passages = []
                with_source = (
                    candidate
                    for candidate in doc_candidates
                    if candidate["source_id"] is not None
                )
                for candidate in sorted(
                    with_source, key=itemgetter("source_id", "excerpt")
                ):
                    passages += _similar_passages(tokens, candidate, resolved, config)
                suspects = b"".join(
                    candidate["alignments"]
                    for candidate in doc_candidates
                    if candidate["source_id"] is None
                )
                rows.append(
                    (
                        passages,
                        *_unresolved_suspects(tokens, suspects, resolved, config),
                    )
                )
            yield pa.record_batch(
                [batch["doc_id"], batch["text_hash"], *map(list, zip(*rows))],
                schema=_VERIFICATION_SCHEMA,
            )

    with_excerpts = _with_excerpts(
        candidates.where("source_id IS NOT NULL"), texts, config.width
    )
    per_document = (
        with_excerpts.unionByName(
            candidates.where("source_id IS NULL"), allowMissingColumns=True
        )
        .groupBy("doc_id")
        .agg(
            collect_list(struct("source_id", "alignments", "excerpt")).alias(
                "candidates"
            )
        )
    )
    candidates_with_text = _with_texts(
        per_document, texts, candidates.select("doc_id"), may_be_hot=False
    )
    return candidates_with_text.select("*", text_hash()).mapInArrow(
        verify, from_arrow_schema(_VERIFICATION_SCHEMA)
    )


def _repeated_suspects(verification_results: DataFrame, min_words: int) -> DataFrame:
    """Return the runs of suspects whose content hash matches an earlier suspect."""
    suspects = verification_results.select(
        "doc_id", "text_hash", inline(arrays_zip("start", "content"))
    )
    position = struct("doc_id", "start")
    content_stats = suspects.groupBy("content").agg(
        F.min(position).alias("earliest"), count("*").alias("n")
    )
    duplicates = join_summary(
        suspects, content_stats.where("n > 1"), ["content"], "inner"
    ).where(position != col("earliest"))
    pair_keys = ["doc_id", "text_hash", "source_id"]
    return (
        duplicates.withColumn("source_id", col("earliest.doc_id"))
        .withColumn(
            "run",
            col("start")
            - row_number().over(Window.partitionBy(*pair_keys).orderBy("start")),
        )
        .groupBy(*pair_keys, "run")
        .agg(
            F.min("start").alias("start"),
            (F.max("start") + min_words).alias("end"),
            lit(1.0).alias("similarity"),
        )
        .drop("run")
    )


def _flag_unresolved_matches(
    matches: DataFrame, runs: DataFrame, config: PassageSearchConfig
) -> DataFrame:
    """Flag passages not covered by ``runs`` as ``unsettled``. A window with any is a probe window, flagged ``seeks``.

    Windows whose passages are all exact duplicates are dropped, since their originals represent them. A window that
    overlaps the earliest window with its min-hash cannot have a source, so it is not a probe.
    """

    def flag_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        match_rows, run_rows = (
            batch[name].value_parent_indices().to_numpy()
            for name in ("matches", "runs")
        )
        windows = pa.RecordBatch.from_struct_array(batch["matches"].flatten())
        starts, ends = _start_range(
            windows["place"].to_numpy().view(_WINDOW_POSITION_DTYPE)
        )
        run_starts, run_ends, similarities = (
            column.to_numpy() for column in batch["runs"].flatten().flatten()
        )
        run_starts, run_ends = (
            run_rows << 32 | run_starts,
            run_rows << 32 | run_ends - config.min_words + 1,
        )
        passages = concat_ranges(match_rows << 32 | starts, ends - starts)
        offsets = lengths_to_offsets(ends - starts)

        def is_uncovered(run_starts: np.ndarray, run_ends: np.ndarray) -> np.ndarray:
            return np.equal(
                *(
                    np.searchsorted(np.sort(endpoints), passages, "right")
                    for endpoints in (run_starts, run_ends)
                )
            )

        is_unresolved = is_uncovered(run_starts, run_ends)
        is_original = is_uncovered(
            run_starts[similarities == 1], run_ends[similarities == 1]
        )
        doc_ids = batch["doc_id"].to_numpy()[match_rows]
        centres, source_centres = (
            windows[name].to_numpy().view(_WINDOW_POSITION_DTYPE)["centre"]
            for name in ("place", "source_place")
        )
        is_disjoint = (windows["source_id"].to_numpy() != doc_ids) | (
            source_centres <= centres - config.min_words
        )
        return (
            windows.append_column("doc_id", pa.array(doc_ids))
            .append_column("unsettled", to_binary_array(is_unresolved, offsets))
            .append_column(
                "seeks",
                pa.array(
                    is_disjoint & np.logical_or.reduceat(is_unresolved, offsets[:-1])
                ),
            )
            .filter(np.logical_or.reduceat(is_original, offsets[:-1]))
        )

    def flag_batches(batches: Batches) -> Batches:
        for batch in batches:
            for rows in slice_by_size(
                batch["matches"].value_lengths().to_numpy(), _SUSPECT_BATCH_SIZE
            ):
                yield flag_batch(batch[rows])

    runs_by_doc = runs.groupBy("doc_id").agg(
        collect_list(struct("start", "end", "similarity")).alias("runs")
    )
    schema = "source_id long, place long, source_place long, doc_id long, unsettled binary, seeks boolean"
    return matches.join(runs_by_doc.hint("merge"), "doc_id", "left").mapInArrow(
        flag_batches, schema
    )


def _build_minhash_buckets(flagged_matches: DataFrame) -> DataFrame:
    """Put each min-hash's windows, from the earliest through the last probe, in a ``group`` and flag hot buckets."""
    source_keys = ["source_id", "source_place"]
    is_hot = count("*") > _TILE_WINDOWS
    last_probe_id = F.max(when(col("seeks"), col("doc_id")))
    probed_buckets = (
        flagged_matches.groupBy(*source_keys)
        .agg(is_hot.alias("is_hot"), last_probe_id.alias("last"))
        .where("last IS NOT NULL")
    )
    bucket_cols = xxhash64(*source_keys).alias("group"), "is_hot"
    later_windows = join_summary(
        flagged_matches, probed_buckets, source_keys, "inner"
    ).where("doc_id <= last")
    earliest_windows = probed_buckets.select(*source_keys, lit(b""), *bucket_cols)
    return later_windows.select(
        "doc_id", "place", expr("IF(seeks, unsettled, X'') AS unsettled"), *bucket_cols
    ).union(earliest_windows)


def _with_tokens(
    buckets: DataFrame, texts: DataFrame, config: PassageSearchConfig
) -> DataFrame:
    """Convert bucketed windows to :mod:`cotejo.llm.window_tiles` input rows, each with a unique ``window`` id.

    A non-probe window is dropped if its batch contains an earlier duplicate, which is an equivalent source.
    """
    multipliers = mix64(np.arange(2 * config.width - 1)) | 1

    def extract_window_tokens(batch: pa.RecordBatch) -> dict:
        tokens, offsets = shingles(split_words(batch["text"]), SHINGLE_WORDS)
        rows, windows = (
            batch["windows"].value_parent_indices().to_numpy(),
            batch["windows"].flatten(),
        )
        positions = windows.field("place").to_numpy().view(_WINDOW_POSITION_DTYPE)
        starts, ends = _start_range(positions)
        # A window may come from a longer version of the document.
        in_bounds = ends + config.width - 1 <= np.diff(offsets)[rows]
        rows, windows, starts, counts = (
            rows[in_bounds],
            windows.filter(in_bounds),
            starts[in_bounds],
            (ends - starts)[in_bounds],
        )
        centres = positions["centre"][in_bounds].astype(np.int64)
        sizes = counts + config.width - 1
        window_tokens = tokens[concat_ranges(offsets[rows] + starts, sizes)]
        window_offsets = lengths_to_offsets(sizes)
        unresolved_flags = windows.field("unsettled")
        is_probe = pc.binary_length(unresolved_flags).to_numpy() > 0
        weighted = (
            window_tokens
            * multipliers[concat_ranges(starts - centres + config.width - 1, sizes)]
        )
        content_hashes = (
            np.add.reduceat(weighted, window_offsets[:-1]).view(np.int64)
            ^ windows.field("group").to_numpy()
        )
        order = np.lexsort([centres, batch["doc_id"].to_numpy()[rows], content_hashes])
        keep_mask = is_probe.copy()
        keep_mask[order] |= is_run_start(content_hashes[order])
        columns = {
            **{name: batch[name].take(rows) for name in ("doc_id", "text_hash")},
            **{name: windows.field(name) for name in ("group", "is_hot")},
            "centre": pa.array(centres),
            "start": pa.array(starts),
            "tokens": to_binary_array(
                (window_tokens >> 32).astype(np.uint32), window_offsets
            ),
            "unsettled": pc.if_else(
                is_probe,
                unresolved_flags,
                to_binary_array(
                    np.zeros(counts.sum(), bool), lengths_to_offsets(counts)
                ),
            ),
            "seeks": pa.array(is_probe),
        }
        return {name: column.filter(keep_mask) for name, column in columns.items()}

    window_struct = struct("place", "unsettled", "group", "is_hot")
    per_document = buckets.groupBy("doc_id").agg(
        collect_list(window_struct).alias("windows")
    )
    windows_with_text = _with_texts(
        per_document, texts, buckets.select("doc_id"), may_be_hot=False
    ).select("*", text_hash())
    schema = (
        "doc_id long, text_hash long, group long, is_hot boolean, "
        "centre long, start long, tokens binary, unsettled binary, seeks boolean"
    )
    return map_slices(windows_with_text, extract_window_tokens, schema).withColumn(
        "window", monotonically_increasing_id()
    )


def _group_by_rarest_tokens(
    windows: DataFrame, config: PassageSearchConfig
) -> DataFrame:
    """Split buckets by prefix filtering: one ``group`` for each of a passage's rarest tokens. No similar pair is lost.

    Windows that share only a common phrase end up in singleton groups and are dropped. Groups that are still large are
    split into tiles: probe windows are replicated to every tile, and each other window is hashed to just one.
    """

    def count_tokens(counts: np.ndarray, batches: Batches) -> None:
        for batch in batches:
            counts += np.bincount(
                flatten_tokens(batch)[0] % len(counts), minlength=len(counts)
            )

    counts = accumulate(
        windows.select("tokens"), count_tokens, _FREQUENCY_BUCKETS, np.int64
    )
    ranks = windows.sparkSession.sparkContext.broadcast(
        np.argsort(np.argsort(counts, kind="stable")).astype("i4") + 1
    )

    def assign_group_keys(batches: Batches) -> Batches:
        for batch in split_batches(batches, column="tokens"):
            rows, tokens, is_probe = select_rarest_tokens(
                batch, ranks.value, config.width, config.threshold
            )
            window_ids = batch.select(["window", "doc_id"]).take(rows)
            groups = batch["group"].to_numpy()[rows] ^ tokens
            yield window_ids.append_column("group", pa.array(groups)).append_column(
                "seeks", pa.array(is_probe)
            )

    group_keys = materialize(
        windows.mapInArrow(
            assign_group_keys, "window long, doc_id long, group long, seeks boolean"
        ),
        "keys",
    )
    group_stats = group_keys.groupBy("group").agg(
        count("*").alias("n"), expr("max(IF(seeks, doc_id, NULL)) AS last")
    )
    members = join_summary(
        group_keys, group_stats.where("n > 1 AND last IS NOT NULL"), ["group"], "inner"
    ).where("doc_id <= last")
    members = members.select(
        "window", "group", "seeks", ceil(col("n") / _TILE_WINDOWS).alias("n_tiles")
    )
    tiles = expr(
        "IF(seeks, sequence(0, n_tiles - 1), array(pmod(xxhash64(doc_id, centre), n_tiles)))"
    )
    return (
        windows.drop("group", "seeks")
        .join(members.hint("merge"), "window")
        .withColumn("tile", explode(tiles))
        .withColumn("group", xxhash64("group", "tile"))
        .select(*windows.columns)
    )


def _find_repeats_in_buckets(
    windows: DataFrame, config: PassageSearchConfig
) -> DataFrame:
    """Return the runs of unresolved passages that duplicate an earlier passage in the same bucket."""

    def compare_windows(batches: Batches) -> Batches:
        for batch in whole_groups(batches):
            if runs := list(
                find_similar_runs(
                    batch, config.width, config.threshold, config.min_words
                )
            ):
                rows, run_starts, run_ends, source_ids, similarities = map(
                    np.array, zip(*runs)
                )
                doc_keys = batch.select(["doc_id", "text_hash"]).take(rows)
                run_cols = (
                    run_starts,
                    run_ends + config.min_words - 1,
                    source_ids,
                    similarities,
                )
                yield pa.record_batch(
                    [*doc_keys.columns, *run_cols],
                    [*doc_keys.column_names, *_PASSAGE_TYPE.names],
                )

    grouped_windows = windows.where("NOT is_hot")
    hot_windows = windows.where("is_hot")
    if not hot_windows.isEmpty():
        grouped_windows = grouped_windows.union(
            _group_by_rarest_tokens(hot_windows, config)
        )
    return (
        grouped_windows.drop("is_hot", "window")
        .repartition(
            max(default_parallelism(windows), windows.count() // _WINDOWS_PER_TASK),
            "group",
        )
        .sortWithinPartitions("group", "doc_id", "centre", "text_hash")
        .mapInArrow(
            compare_windows,
            "doc_id long, text_hash long, start long, end long, source_id long, similarity double",
        )
    )


def find_repeated_passages(
    docs: DataFrame, config: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Return repeated passage runs: ``doc_id``, ``text_hash``, ``start``, ``end``, ``source_id``, minimum ``similarity``.

    ``start`` and the exclusive ``end`` are word offsets. Words are split on ASCII whitespace, and A to Z are lowercased.
    Runs may overlap. The earliest occurrence of a passage is never reported, and occurrences overlapping it may not be.

    Null texts, texts shorter than a passage and rows without an id are ignored. Rows that share an id are treated
    as versions of one document and do not count as duplicates of each other at the same position.
    """
    if not 1 < config.width <= 256:
        raise ValueError(
            f"min_words must be above {SHINGLE_WORDS} and at most {255 + SHINGLE_WORDS}"
        )
    texts = select_texts(docs).where("doc_id IS NOT NULL")
    runs_path, buckets_path = (
        scratch_folder(docs.sparkSession, label) for label in ("runs", "crowds")
    )
    with scratch_scope():
        matches_path = scratch_folder(docs.sparkSession, "matches")
        with scratch_scope():
            matches = write_table(
                _match_windows(materialize(_build_windows(texts, config), "windows")),
                matches_path,
            )
        candidates = materialize(_candidates(matches, config), "candidates")
        verification_results = materialize(
            _verify_candidates(candidates, texts, config), "verdicts"
        )
        verified_runs = verification_results.select(
            "doc_id", "text_hash", inline("passages")
        )
        runs = write_table(
            verified_runs.unionByName(
                _repeated_suspects(verification_results, config.min_words)
            ),
            runs_path,
        )
        # A run in one version of a document does not resolve passages in its other versions.
        multi_version_docs = (
            verification_results.groupBy("doc_id").count().where("count > 1")
        )
        resolved_runs = join_summary(runs, multi_version_docs, ["doc_id"], "left_anti")
        buckets = write_table(
            _build_minhash_buckets(
                materialize(
                    _flag_unresolved_matches(matches, resolved_runs, config), "holders"
                )
            ),
            buckets_path,
        )
    windows = materialize(_with_tokens(buckets, texts, config), "tokens")
    return runs.unionByName(_find_repeats_in_buckets(windows, config))


def _stretches(runs: DataFrame) -> DataFrame:
    """Merge each document's overlapping word ranges into disjoint ``runs`` and collect their distinct ``sources``."""
    doc_keys = ["doc_id", "text_hash"]
    window_spec = Window.partitionBy(*doc_keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs.withColumn("opens", when(col("start") > prev_max_end, 1))
        .withColumn("stretch", count("opens").over(window_spec))
        .groupBy(*doc_keys, "stretch")
        .agg(
            expr("struct(min(start) AS start, max(end) AS end) AS run"),
            collect_set("source_id").alias("sources"),
        )
        .groupBy(*doc_keys)
        .agg(
            collect_list("run").alias("runs"),
            expr("array_distinct(flatten(collect_list(sources))) AS sources"),
        )
    )


def _remove_passages_from_batch(batch: pa.RecordBatch) -> dict:
    words = split_words(batch["text"])
    texts = batch["text"].cast(pa.binary()).to_pylist()
    n_removed = np.zeros(len(batch), np.int64)
    offset = 0
    for row, (text, starts, ends) in enumerate(
        zip(texts, batch["starts"].to_pylist(), batch["ends"].to_pylist())
    ):
        if starts:
            byte_offsets = np.append(
                words.starts[words.bounds[row] : words.bounds[row + 1]] - offset,
                len(text),
            )
            run_starts, run_ends = true_runs(
                coverage(np.array(starts), np.array(ends), len(byte_offsets) - 1) > 0
            )
            texts[row] = b"".join(
                text[a:b]
                for a, b in zip(
                    [0, *byte_offsets[run_ends]], [*byte_offsets[run_starts], len(text)]
                )
            )
            n_removed[row] = (run_ends - run_starts).sum()
        offset += len(text or b"") + 1
    return {
        "doc_id": batch["doc_id"],
        "n_words": words.counts,
        "n_removed_words": n_removed,
        "source_doc_ids": batch["source_doc_ids"],
        "text": pa.array(texts, pa.string()),
    }


def remove_repeated_passages(
    docs: DataFrame, config: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed_words``, ``source_doc_ids`` and the deduplicated ``text`` per row.

    Words reported by :func:`find_repeated_passages` are removed along with their trailing whitespace. Everything else
    is unchanged, and a null text stays null.
    """
    findings = _stretches(find_repeated_passages(docs, config))
    annotated_docs = join_findings(
        docs.select("doc_id", "text"), materialize(findings, "passages")
    ).selectExpr(
        "bigint(doc.doc_id) AS doc_id",
        "doc.text",
        "finding.runs.start AS starts",
        "finding.runs.end AS ends",
        "coalesce(sort_array(finding.sources), array()) AS source_doc_ids",
    )
    schema = "doc_id long, n_words long, n_removed_words long, source_doc_ids array<long>, text string"
    return map_slices(annotated_docs, _remove_passages_from_batch, schema)
