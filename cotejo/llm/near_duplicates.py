"""Near-duplicate document detection using circulant MinHash LSH and exact Jaccard verification.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Representatives with the same band key share a *bucket*, whose minimum id is its *leader*. Buckets with the same
   leader form a *neighbourhood*, so each set is shuffled once per neighbourhood rather than per band or per pair.
3. Each neighbourhood is partitioned into *tiles* of bounded size, and its most central member, the *anchor*, is
   replicated to every tile. A task compares the full sets in a tile and emits one row per member, never per pair.
4. Members connected to the anchor are already in the same component. Only the unanchored members (flagged ``stray``)
   need comparing with other tiles, and only if enough of their shingles occur elsewhere for a match to be possible.
   The work is therefore linear for a large group of near-duplicates, or of documents that share only boilerplate.
"""

from __future__ import annotations

import hashlib
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from cotejo.llm.arrays import is_run_start
from cotejo.llm.batches import Batches, map_slices, raw_bytes, split_batches
from cotejo.llm.components import connected_components
from cotejo.llm.corpus import select_texts
from cotejo.llm.minhash import (
    CirculantMinHash,
    bands_needed,
    cluster_similar_sets,
    shingle_sets,
)
from cotejo.llm.sparse_joins import join_sparse
from cotejo.scaling import default_parallelism, join_summary
from cotejo.storage import materialize

_BAND_ROWS = 5
_TILE_SHINGLES = 1 << 19
_RANGES_PER_CORE = 8


def _sketch(texts: DataFrame, shingle_words: int, n_bands: int) -> DataFrame:
    def compute_sketches(batches: Batches) -> Batches:
        minhash = CirculantMinHash(n_bands, _BAND_ROWS)
        for batch in split_batches(batches):
            sets = shingle_sets(batch["text"], shingle_words)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(hashes) for hashes in sets],
                    "set_digest": [
                        hashlib.blake2b(hashes, digest_size=16).hexdigest()
                        for hashes in sets
                    ],
                    "bands": list(minhash.band_keys(sets)),
                }
            )

    return texts.mapInArrow(
        compute_sketches,
        "doc_id long, n_shingles long, set_digest string, bands array<long>",
    )


def _candidate_neighbourhoods(representatives: DataFrame) -> DataFrame:
    """Return the ``leaders`` and total size (``centrality``) of the buckets each document shares with others."""
    doc_bands = representatives.select("doc_id", explode("bands").alias("band"))
    buckets = doc_bands.groupBy("band").agg(
        F.min("doc_id").alias("leader"), count("*").alias("size")
    )
    return (
        join_summary(doc_bands, buckets.filter("size > 1"), ["band"], "inner")
        .groupBy("doc_id")
        .agg(collect_set("leader").alias("leaders"), F.sum("size").alias("centrality"))
    )


def _with_shingle_sets(
    candidates: DataFrame, texts: DataFrame, shingle_words: int
) -> DataFrame:
    def add_shingle_sets(batch: pa.RecordBatch) -> dict:
        sets = shingle_sets(batch["text"], shingle_words)
        passthrough = {
            name: batch[name] for name in ("doc_id", "leaders", "centrality")
        }
        return {
            **passthrough,
            "n_shingles": [len(s) for s in sets],
            "shingles": [s.tobytes() for s in sets],
        }

    candidate_texts = join_sparse(texts, candidates, "doc_id", "inner")
    schema = "doc_id long, leaders array<long>, centrality long, n_shingles long, shingles binary"
    return map_slices(candidate_texts, add_shingle_sets, schema).distinct()


def _tile_count(tile_size: int) -> Column:
    return ceil(greatest(count("*") / tile_size, F.sum("n_shingles") / _TILE_SHINGLES))


def _tile_id(n_tiles_col: str) -> Column:
    return pmod(xxhash64("doc_id"), F.col(n_tiles_col))


def _all_tile_ids(n_tiles_col: str) -> Column:
    return sequence(lit(0), F.col(n_tiles_col) - 1)


def _roots(members: pa.Table, threshold: Fraction) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted member ids and, for each, the minimum id in its connected component within ``members``."""
    members = members.sort_by("doc_id")
    ids = members["doc_id"].to_numpy()
    sets = [
        np.frombuffer(buffer, np.uint64) for buffer in members["shingles"].to_pylist()
    ]
    return ids, ids[cluster_similar_sets(sets, threshold)]


def _link_within_tiles(
    sets: DataFrame, threshold: Fraction, tile_size: int
) -> DataFrame:
    """Cluster each tile and return one row per member and tile.

    ``root`` is the member's component within the tile, ``split`` marks neighbourhoods with multiple tiles, and
    ``stray`` marks members that are not connected to the anchor.
    """

    def cluster_tile(tile: pa.Table) -> pa.Table:
        ids, roots = _roots(tile, threshold)
        anchored = np.isin(roots, roots[ids == tile["anchor"][0].as_py()])
        split = tile["n_tiles"].to_numpy() > 1
        return pa.table(
            {
                "leader": tile["leader"],
                "doc_id": ids,
                "root": roots,
                "split": split,
                "stray": ~anchored,
            }
        )

    members = sets.withColumn("leader", explode("leaders"))
    tile_layout = members.groupBy("leader").agg(
        _tile_count(tile_size).alias("n_tiles"),
        F.max(struct("centrality", "doc_id"))["doc_id"].alias("anchor"),
    )
    tile_ids = when(
        F.col("doc_id") == F.col("anchor"), _all_tile_ids("n_tiles")
    ).otherwise(array(_tile_id("n_tiles")))
    return (
        join_summary(members, tile_layout, ["leader"], "inner", may_be_small=True)
        .select(
            "leader",
            "n_tiles",
            "anchor",
            "doc_id",
            "shingles",
            explode(tile_ids).alias("tile"),
        )
        .groupBy("leader", "tile")
        .applyInArrow(
            cluster_tile,
            "leader long, doc_id long, root long, split boolean, stray boolean",
        )
    )


def _deduplicate_shingles(
    shingles: np.ndarray, set_ids: np.ndarray, is_exclusive: np.ndarray
) -> list[np.ndarray]:
    """Return the sorted distinct shingles, the id of a set containing each, and whether it occurs only in that set."""
    order = np.argsort(shingles)
    is_first = is_run_start(shingles[order])
    first_idx = order[is_first]
    return [
        shingles[first_idx],
        set_ids[first_idx],
        is_exclusive[first_idx] & np.append(is_first[1:], True)[is_first],
    ]


def _filter_by_shared_shingles(
    sets: DataFrame, threshold: Fraction, n_partitions: int
) -> DataFrame:
    """Drop sets that share too few shingles with the union of all other sets to meet the threshold with any of them."""

    def partition_shingles(batches: Batches) -> Batches:
        for batch in split_batches(batches, 8 * _TILE_SHINGLES, "shingles"):
            shingles = raw_bytes(batch["shingles"])[0].view(np.int64)
            set_ids = np.repeat(
                batch["set_id"].to_numpy(), batch["n_shingles"].to_numpy()
            )
            deduplicated = _deduplicate_shingles(
                shingles, set_ids, np.ones(len(shingles), bool)
            )
            table = pa.table(
                [deduplicated[0] % n_partitions, *deduplicated],
                ["part", "shingle", "holder", "alone"],
            )
            grouped = table.group_by("part").aggregate(
                [(name, "list") for name in table.column_names[1:]]
            )
            yield from grouped.to_batches()

    def count_exclusive_shingles(partition: pa.Table) -> pa.Table:
        _, set_ids, is_exclusive = _deduplicate_shingles(
            *(
                np.asarray(col.combine_chunks().flatten())
                for col in partition.columns[1:]
            )
        )
        return pa.table(
            list(np.unique(set_ids[is_exclusive], return_counts=True)),
            ["set_id", "n_own"],
        )

    sets = sets.withColumn("set_id", xxhash64("shingles"))
    exclusive_counts = (
        sets.mapInArrow(
            partition_shingles,
            "part long, shingle_list array<long>, holder_list array<long>, alone_list array<boolean>",
        )
        .groupBy("part")
        .applyInArrow(count_exclusive_shingles, "set_id long, n_own long")
        .groupBy("set_id")
        .agg(F.sum("n_own").alias("n_own"))
    )
    n_shared = F.col("n_shingles") - coalesce("n_own", lit(0))
    can_meet_threshold = (
        n_shared * threshold.denominator >= F.col("n_shingles") * threshold.numerator
    )
    return (
        sets.join(exclusive_counts, "set_id", "left")
        .filter(can_meet_threshold)
        .drop("set_id", "n_own")
    )


def _link_across_tiles(
    sets: DataFrame, tile_roots: DataFrame, threshold: Fraction, tile_size: int
) -> DataFrame:
    """Return edges found by comparing each unanchored tile of a split neighbourhood with its other tiles."""

    def link_tile_pair(tile_pair: pa.Table) -> pa.Table:
        members = pa.Table.from_struct_array(
            tile_pair["members"].combine_chunks().flatten()
        ).sort_by("doc_id")
        previous_roots = members["root"].to_numpy()
        ids, roots = _roots(members, threshold)
        edges = np.unique(
            np.stack([previous_roots, previous_roots[np.searchsorted(ids, roots)]]),
            axis=1,
        )
        return pa.table(list(edges[:, edges[0] != edges[1]]), ["doc_id", "root"])

    unresolved_leaders = (
        tile_roots.filter("split AND stray").select("leader").distinct()
    )
    candidates = join_summary(
        tile_roots, unresolved_leaders, ["leader"], "left_semi", may_be_small=True
    )
    candidates = candidates.groupBy("leader", "doc_id").agg(
        F.min("root").alias("root"), F.max("stray").alias("stray")
    )
    candidate_sets = sets.select("doc_id", "n_shingles", "shingles").join(
        candidates, "doc_id", "left_semi"
    )
    n_shingles = candidate_sets.agg(F.sum("n_shingles")).first()[0]
    if n_shingles is None:
        return tile_roots.select("doc_id", "root").limit(0)

    n_partitions = max(
        _RANGES_PER_CORE * default_parallelism(sets), n_shingles // _TILE_SHINGLES
    )
    members = materialize(
        candidates.join(
            _filter_by_shared_shingles(candidate_sets, threshold, n_partitions),
            "doc_id",
        ),
        "crowd",
    )
    tile_counts = members.groupBy("leader", "stray").agg(
        _tile_count(tile_size).alias("n")
    )
    tile_layout = tile_counts.groupBy("leader").agg(
        expr("sum(if(stray, n, 0)) AS n_stray"),
        expr("sum(if(stray, 0, n)) AS n_anchored"),
    )
    # Unanchored tiles are numbered first and paired with every tile. Anchored tiles pair only with unanchored ones.
    tile_id = when(F.col("stray"), _tile_id("n_stray")).otherwise(
        F.col("n_stray") + _tile_id("n_anchored")
    )
    return (
        join_summary(
            members,
            tile_layout.filter("n_stray > 0"),
            ["leader"],
            "inner",
            may_be_small=True,
        )
        .groupBy(
            "leader",
            tile_id.alias("tile"),
            expr("n_stray + if(stray, n_anchored, 0) AS n_met"),
        )
        .agg(collect_list(struct("doc_id", "root", "shingles")).alias("members"))
        .withColumn("met", explode(_all_tile_ids("n_met")))
        .select(
            "leader",
            least("tile", "met").alias("low"),
            greatest("tile", "met").alias("high"),
            "members",
        )
        .groupBy("leader", "low", "high")
        .applyInArrow(link_tile_pair, "doc_id long, root long")
    )


def near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-6,
    tile_size: int = 256,
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Two documents match if the Jaccard similarity of their shingle sets is at least ``threshold``. Text is split into
    words on ASCII whitespace, and only A to Z are lowercased. ``component_id`` is the minimum id in the document's
    connected component, and ``kept`` is true if that is its own id. Every match is verified on the full sets of
    64-bit shingle hashes. LSH misses a pair exactly at the threshold with probability ``miss_rate``, and more similar
    pairs far less often. ``tile_size`` limits how many documents are compared at once without dropping candidates.

    A text with fewer than ``shingle_words`` words forms a single shingle. Rows with null or blank text or a null id
    never match and are kept. Rows that share an id are treated as one document with the union of their matches.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    texts = select_texts(docs)
    sketches = materialize(
        _sketch(texts, shingle_words, bands_needed(threshold, _BAND_ROWS, miss_rate)),
        "sketches",
    )

    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    representatives = valid_sketches.groupBy("set_digest").agg(
        F.min("doc_id").alias("doc_id"),
        first("bands").alias("bands"),
        count("*").alias("n_copies"),
    )
    exact_roots = representatives.filter("n_copies > 1").select(
        "set_digest", F.col("doc_id").alias("root")
    )
    exact_edges = (
        join_summary(valid_sketches, exact_roots, ["set_digest"], "inner")
        .select("doc_id", "root")
        .distinct()
    )

    candidates = materialize(_candidate_neighbourhoods(representatives), "candidates")
    sets = materialize(_with_shingle_sets(candidates, texts, shingle_words), "sets")
    tile_roots = materialize(
        _link_within_tiles(sets, exact_threshold, tile_size), "tiles"
    )
    edges = exact_edges.union(tile_roots.select("doc_id", "root")).union(
        _link_across_tiles(sets, tile_roots, exact_threshold, tile_size)
    )
    components = connected_components(edges.filter("doc_id != root")).toDF(
        "doc_id", "component_id"
    )

    component = coalesce("component_id", "doc_id")
    return join_summary(
        sketches.select("doc_id", "n_shingles"), components, ["doc_id"]
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep the row with the minimum id in each :func:`near_duplicate_groups` group, preserving all columns.

    If several rows share that id, the one whose JSON representation sorts first is kept. All rows with a null id
    are kept.
    """
    groups = near_duplicate_groups(docs, threshold, shingle_words).filter(
        "doc_id IS NOT NULL"
    )
    duplicate_ids = (
        groups.groupBy("doc_id", "kept")
        .count()
        .filter("NOT kept OR count > 1")
        .drop("count")
    )
    duplicates = materialize(duplicate_ids, "duplicates")
    keyed_docs = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), struct("*").alias("doc")
    )
    unique_docs = join_sparse(keyed_docs, duplicates, "doc_id", "left_anti")
    tied_ids = duplicates.filter("kept")
    if tied_ids.isEmpty():
        return unique_docs.select("doc.*")
    tied_docs = join_sparse(keyed_docs, tied_ids, "doc_id", "left_semi")
    return unique_docs.union(
        tied_docs.groupBy("doc_id").agg(min_by("doc", to_json("doc")))
    ).select("doc.*")
