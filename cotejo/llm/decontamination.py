"""Benchmark decontamination: detect documents that quote or paraphrase benchmark items using latent semantic retrieval.

Corpus and benchmark passages are embedded in a shared :mod:`cotejo.llm.latent_space`. For each pair with high cosine
similarity, the surrounding text is verified against the full item using the longest common subsequence (LCS) of their
terms, which tolerates substitutions, insertions and deletions, and by searching for the item's answer.
Surrounding words can lower the similarity of an exact quote, so candidates are also retrieved by n-gram hash.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_distinct,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cotejo.errors import require_columns
from cotejo.llm.arrays import find, is_run_start, lengths_to_segment_ids, concat_ranges
from cotejo.llm.batches import Batches, split_batches
from cotejo.llm.corpus import join_findings, text_hash, select_texts
from cotejo.llm.latent_space import (
    BLOCK_TERMS,
    PASSAGE_TERMS,
    LatentSpace,
    Passages,
    fit_latent_space,
)
from cotejo.llm.words import rolling_hashes
from cotejo.operators.relational import union_all
from cotejo.storage import materialize

_COSINE_BATCH_SIZE = 1 << 20
_CLOSING_TERMS = 4
_PREFILTER_BITS = 22
_MATCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "item_id": pa.int64(),
        "cosine": pa.float64(),
        "overlap": pa.float64(),
        "answer_found": pa.bool_(),
    }
)


class ContaminationCriteria(NamedTuple):
    """Thresholds for deciding whether a document leaks a benchmark item.

    Passages with a cosine similarity of at least ``min_cosine`` are candidates. The *overlap* is the fraction of the
    item's terms that occur in order within a window of at most twice its length. A candidate is a leak if its overlap
    reaches ``min_overlap`` (``min_overlap_with_answer`` if the answer appears nearby), or if it quotes
    ``min_quoted_terms`` consecutive terms. Matches of fewer than ``min_terms`` terms are ignored, since they occur by
    chance. Quotes of ``min_quoted_terms`` terms, and shorter items quoted in full, bypass the cosine threshold.
    """

    min_cosine: float = 0.3
    min_overlap: float = 0.7
    min_overlap_with_answer: float = 0.5
    min_quoted_terms: int = 13
    min_terms: int = 6


def common_subsequence_length(item: Sequence[int], text: Sequence[int]) -> int:
    """Return the length of the longest common subsequence, using a bit-parallel algorithm (Hyyrö, 2004)."""
    term_masks: dict[int, int] = {}
    for position, term in enumerate(item):
        term_masks[term] = term_masks.get(term, 0) | 1 << position
    row = full_mask = (1 << len(item)) - 1
    for mask in filter(None, map(term_masks.get, text)):
        matched = row & mask
        row = ((row + matched) | (row - matched)) & full_mask
    return len(item) - row.bit_count()


def _shares_ngram(text: np.ndarray, source: np.ndarray, n_terms: int) -> bool:
    """Return whether ``text`` contains ``n_terms`` consecutive terms of ``source``."""
    return n_terms > 0 and bool(
        np.isin(rolling_hashes(source, n_terms), rolling_hashes(text, n_terms)).any()
    )


def _verify_leak(
    text: np.ndarray,
    item: np.ndarray,
    answer: np.ndarray,
    criteria: ContaminationCriteria,
) -> tuple[float, bool] | None:
    """Return ``(overlap, answer_found)`` if the candidate text leaks the item, otherwise None."""
    text_terms = text.tolist()
    item_terms = item.tolist()
    min_lcs_length = min(
        criteria.min_overlap_with_answer * len(item), criteria.min_quoted_terms
    )
    if common_subsequence_length(item_terms, text_terms) < max(
        min_lcs_length, criteria.min_terms
    ):
        return None
    starts = range(0, max(len(text_terms) - len(item), 1), max(len(item) // 4, 1))
    lcs_length = max(
        common_subsequence_length(item_terms, text_terms[start : start + 2 * len(item)])
        for start in starts
    )
    overlap = lcs_length / len(item)
    answer_found = _shares_ngram(text, answer, len(answer))
    threshold = (
        criteria.min_overlap_with_answer if answer_found else criteria.min_overlap
    )
    is_leak = (
        overlap >= threshold and lcs_length >= criteria.min_terms
    ) or _shares_ngram(text, item, criteria.min_quoted_terms)
    return (overlap, answer_found) if is_leak else None


class _NgramIndex:
    """Inverted index of the n-gram hashes of the benchmark items at ``item_rows``."""

    def __init__(self, items: Passages, item_rows: np.ndarray, width: int):
        counts = np.diff(items.bounds)[item_rows] - width + 1
        positions = concat_ranges(items.bounds[item_rows], counts)
        hashes = rolling_hashes(items.terms, width)[positions]
        ngram_rows = item_rows[lengths_to_segment_ids(counts)]
        order = np.argsort(hashes, kind="stable")
        order = order[is_run_start(hashes[order]) | is_run_start(ngram_rows[order])]
        self._width = width
        self._queries = _passages_at(items, ngram_rows[order], positions[order])
        self._hashes, self._first, self._counts = np.unique(
            hashes[order], return_index=True, return_counts=True
        )
        self._sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        self._sieve[self._hashes >> 64 - _PREFILTER_BITS] = True

    def search(self, passages: Passages) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the document passage and the item passage in which each matching n-gram starts."""
        hashes = rolling_hashes(passages.terms, self._width)
        positions = np.flatnonzero(self._sieve[hashes >> 64 - _PREFILTER_BITS])
        entries = find(self._hashes, hashes[positions])
        rows = np.searchsorted(passages.bounds, positions, "right") - 1
        is_match = (entries >= 0) & (
            positions + self._width <= passages.bounds[rows + 1]
        )
        offsets = self._first[entries[is_match]]
        counts = self._counts[entries[is_match]]
        passage_ids = _passages_at(passages, rows[is_match], positions[is_match])
        return (
            np.repeat(passage_ids, counts),
            self._queries[concat_ranges(offsets, counts)],
        )


def _passages_at(
    passages: Passages, rows: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return the index of the last passage containing each term position, given the row of each term."""
    starts, ends = (
        np.searchsorted(passages.rows, rows, side) for side in ("left", "right")
    )
    return np.minimum(
        starts + (positions - passages.bounds[rows]) // BLOCK_TERMS, ends - 1
    )


class _BenchmarkIndex:
    """Search index for one block of benchmark items, using their passages as queries.

    Each query is scaled so that its dot product with a passage embedding estimates the cosine similarity of the two
    TF-IDF vectors. A query scores 1 against its own passage, regardless of how much is lost in the projection.
    """

    def __init__(
        self, items: pa.Table, space: LatentSpace, criteria: ContaminationCriteria
    ):
        self._space = space
        self.item_ids = items["item_id"].to_pylist()
        self.items, self._answers = (
            Passages(items[name].combine_chunks()) for name in ("text", "answer")
        )
        embeddings = space.coordinates(self.items)
        self._queries = (
            embeddings
            / np.square(embeddings).sum(axis=1, keepdims=True).clip(min=1e-12)
        ).T
        lengths = np.diff(self.items.bounds)
        widths = np.minimum(lengths, criteria.min_quoted_terms or lengths) * (
            lengths >= criteria.min_terms
        )
        self._quotations = [
            _NgramIndex(self.items, np.flatnonzero(widths == width), width)
            for width in np.unique(widths[widths > 0])
        ]

    def answer(self, item_row: int) -> np.ndarray:
        answer_terms = self._answers.terms_of(item_row)
        return (
            answer_terms
            if len(answer_terms)
            else self.items.terms_of(item_row)[-_CLOSING_TERMS:]
        )

    def search(
        self, passages: Passages, min_cosine: float
    ) -> Iterator[tuple[int, int, int, int, float]]:
        """Yield ``(row, item_row, start, end, max_cosine)`` per run of passages matching an item by cosine or n-gram."""
        embeddings = self._space.coordinates(passages)
        n_queries = len(self.items.rows)
        if not (len(embeddings) and n_queries):
            return
        batch_size = max(1, _COSINE_BATCH_SIZE // n_queries)
        candidates = []
        cosines = []
        for start in range(0, len(embeddings), batch_size):
            similarities = (
                embeddings[start : start + batch_size] @ self._queries
            ).ravel()
            hits = np.flatnonzero(similarities >= min_cosine)
            candidates.append(start * n_queries + hits)
            cosines.append(similarities[hits])
        batch_size = _COSINE_BATCH_SIZE // max(1, len(self._queries))
        for ngram_index in self._quotations:
            passage_ids, query_ids = ngram_index.search(passages)
            ngram_pairs = np.unique(passage_ids * n_queries + query_ids)
            for pairs in np.split(
                ngram_pairs, range(batch_size, len(ngram_pairs), batch_size)
            ):
                candidates.append(pairs)
                cosines.append(
                    (
                        embeddings[pairs // n_queries]
                        * self._queries.T[pairs % n_queries]
                    ).sum(axis=1)
                )
        passage_ids, query_ids = np.divmod(np.concatenate(candidates), n_queries)
        order = np.lexsort([passage_ids, self.items.rows[query_ids]])
        item_rows = self.items.rows[query_ids[order]]
        passage_ids = passage_ids[order]
        rows = passages.rows[passage_ids]
        starts = passages.starts[passage_ids]
        is_start = (
            is_run_start(item_rows)
            | is_run_start(rows)
            | (np.diff(starts, prepend=0) > PASSAGE_TERMS)
        )
        max_cosines = np.maximum.reduceat(
            np.concatenate(cosines)[order], np.flatnonzero(is_start)
        ).clip(max=1)
        yield from zip(
            rows[is_start],
            item_rows[is_start],
            starts[is_start],
            starts[np.roll(is_start, -1)] + PASSAGE_TERMS,
            max_cosines,
        )


def _search_block(
    texts: DataFrame,
    items: pa.Table,
    space: Broadcast[tuple],
    criteria: ContaminationCriteria,
) -> DataFrame:
    def search_partition(batches: Batches) -> Batches:
        index = _BenchmarkIndex(items, LatentSpace(*space.value), criteria)
        for batch in split_batches(batches):
            passages, matches = Passages(batch["text"]), []
            for row, item_row, start, end, cosine in index.search(
                passages, criteria.min_cosine
            ):
                item_terms = index.items.terms_of(item_row)
                answer = index.answer(item_row)
                margin = 2 * len(item_terms) + len(answer)
                window = passages.terms_of(row)[max(start - margin, 0) : end + margin]
                if leak := _verify_leak(window, item_terms, answer, criteria):
                    doc_key = (
                        batch["doc_id"][row].as_py(),
                        batch["text_hash"][row].as_py(),
                    )
                    matches.append(
                        (
                            *doc_key,
                            index.item_ids[item_row],
                            round(float(cosine), 3),
                            *leak,
                        )
                    )
            if matches:
                yield pa.record_batch(
                    list(map(list, zip(*matches))), schema=_MATCH_SCHEMA
                )

    return texts.select("*", text_hash()).mapInArrow(
        search_partition, from_arrow_schema(_MATCH_SCHEMA)
    )


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
    rank: int = 128,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Return one row per leak: ``doc_id``, ``text_hash``, ``item_id``, ``cosine``, ``overlap`` and ``answer_found``.

    ``benchmark`` has an integer ``item_id``, a ``text`` and an optional ``answer``, which defaults to the item's last
    four terms. Case and punctuation are ignored. The benchmark is sent to the tasks in blocks of about
    ``block_bytes``, and each block requires a full scan of the documents.

    Null or empty texts and items never match. Items are deduplicated, and a document produces one row for each
    location at which it leaks an item.
    """
    require_columns(benchmark, ["item_id", "text"], "the benchmark")
    texts = select_texts(docs)
    answer = col("answer") if "answer" in benchmark.columns else lit(None)
    items = benchmark.select(
        col("item_id").cast("long"), "text", answer.cast("string").alias("answer")
    ).distinct()
    space = docs.sparkSession.sparkContext.broadcast(
        tuple(fit_latent_space([texts, items], rank))
    )
    n_bytes = (
        items.agg(
            F.sum(octet_length(concat_ws(" ", "item_id", "text", "answer")))
        ).first()[0]
        or 0
    )
    n_blocks = n_bytes // block_bytes + 1
    block_id = pmod(xxhash64(*items.columns), lit(n_blocks))
    block_matches = (
        _search_block(texts, items.where(block_id == i).toArrow(), space, criteria)
        for i in range(n_blocks)
    )
    return union_all([materialize(matches, "matches") for matches in block_matches])


def _worst_leaks(matches: DataFrame) -> DataFrame:
    top_match = F.min(
        struct(
            -col("overlap"),
            "item_id",
            -col("cosine"),
            "overlap",
            "cosine",
            "answer_found",
        )
    )
    summary = matches.groupBy("doc_id", "text_hash").agg(
        count_distinct("item_id").alias("n_items"), top_match.alias("w")
    )
    return materialize(
        summary.select(
            "*", "w.item_id", "w.cosine", "w.overlap", "w.answer_found"
        ).drop("w"),
        "leaks",
    )


def flag_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the columns of the highest-overlap match for each row.

    Ties are broken by the lowest ``item_id``. Duplicate rows and rows with a null id are checked by their text like
    any other row. ``options`` are forwarded to :func:`benchmark_matches`.
    """
    leaks = _worst_leaks(benchmark_matches(docs, benchmark, **options))
    return join_findings(select_texts(docs), leaks).selectExpr(
        "doc.doc_id",
        "finding IS NOT NULL AS contaminated",
        "coalesce(finding.n_items, 0) AS n_items",
        "finding.item_id",
        "finding.cosine",
        "coalesce(finding.overlap, 0) AS overlap",
        "coalesce(finding.answer_found, false) AS answer_found",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop rows that leak an item, keeping all columns. ``options`` are forwarded to :func:`benchmark_matches`."""
    leaks = _worst_leaks(benchmark_matches(docs, benchmark, **options))
    return join_findings(docs, leaks, "left_anti").select("doc.*")
