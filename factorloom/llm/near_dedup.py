"""Near-duplicate clustering using ProbMinHash signatures, LSH banding and exact verification.

Documents that match in a band share a bucket. Bucket sizes are not capped, and all-pairs enumeration is avoided:

1. Documents with identical shingles are deduplicated to one representative.
2. Each bucket's members are verified against its most central member (the leader), and the resulting edges are merged
   into clusters. This resolves a group of near duplicates of any size with a few comparisons per member.
3. A leader's buckets that still span several clusters form its neighbourhood. Members outside the leader's cluster
   (outsiders) are compared with all other members in tiles of bounded size. Tiles emit only edges that merge clusters.
4. The comparisons run in rounds (waves) of increasing size, and clusters are merged after each. An outsider that joins
   the leader's cluster skips later waves, so its cost depends on how rare its matches are, not on their number.

As a result, near duplicates that share a bucket always end up in the same cluster.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.functions.expressions import alias_exprs, with_columns
from factorloom.llm.arrays import slice_batches
from factorloom.llm.components import connected_components
from factorloom.llm.corpus import (
    sanitize_utf8,
    select_with_doc_id,
    select_documents_by_id,
    stored_result,
)
from factorloom.llm.probminhash import (
    Shingles,
    WeightedSet,
    probability_jaccard,
    compute_signatures,
    similarity_upper_bounds,
)
from factorloom.operators.skew import look_up, with_group_aggregates
from factorloom.sources.scratch import materialize

# Absorbs floating-point error, so that a similarity exactly at the threshold still matches.
_TOLERANCE = 1e-9

# Signatures are computed in small batches so that their arrays stay in the CPU cache.
_SKETCH_BYTES = 2**18

# Minimum size assumed for a text when sizing tiles, which limits the number of short texts per tile.
_MIN_TEXT_BYTES = 4096

# Each wave multiplies the cumulative number of members an outsider has been compared with by this factor.
_WAVE_GROWTH = 4


@dataclass(frozen=True)
class Similarity:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Two texts are near duplicates if their count-weighted shingles of ``shingle_words`` lowercase words have a
    probability Jaccard similarity of at least ``threshold``. With the default banding, a pair with similarity 0.8
    shares a bucket with probability 0.99994. ``tile_bytes`` is the target text size on each side of a tile, and does
    not affect the results.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 32
    band_slots: int = 6
    seed: int = 0
    tile_bytes: int = 2**21

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or not 1 <= self.band_slots <= 32:
            raise ValueError(
                "threshold must lie above 0 and up to 1, band_slots from 1 to 32"
            )
        if min(self.shingle_words, self.n_bands, self.tile_bytes) < 1:
            raise ValueError("shingle_words, n_bands and tile_bytes must be positive")

    @property
    def n_slots(self) -> int:
        """The length of a signature."""
        return self.n_bands * self.band_slots

    @property
    def slot_bits(self) -> int:
        """The number of bits kept per slot, chosen so that a band packs into a single long."""
        return 63 // self.band_slots

    def links(self, first: WeightedSet, second: WeightedSet) -> bool:
        """Return whether the exact similarity of two shingle sets reaches the threshold."""
        return probability_jaccard(first, second) >= self.threshold - _TOLERANCE


def find_near_duplicate_clusters(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Assign each ``doc_id`` to a near-duplicate cluster.

    ``class_id`` is the smallest ``doc_id`` in the connected component, and ``kept`` is true for that document.

    Texts are not truncated. A text shorter than one shingle matches only texts with the same words, and null, empty
    and blank texts form one cluster. Rows with the same ``doc_id`` are treated as one document that can match on any
    of its texts. Rows with a null ``doc_id`` are dropped, and empty input returns an empty result.
    """
    texts = select_with_doc_id(docs, sanitize_utf8())
    clusters = stored_result(
        docs.sparkSession, lambda: _cluster_texts(texts, similarity)
    )
    return clusters.withColumn("kept", F.col("doc_id") == F.col("class_id"))


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one full row per cluster: the one with the smallest ``doc_id``, with ties broken by the smallest text."""
    return select_documents_by_id(
        docs, find_near_duplicate_clusters(docs, similarity).filter("kept")
    )


def _cluster_texts(texts: DataFrame, similarity: Similarity) -> DataFrame:
    sketches = materialize(
        texts.mapInArrow(
            partial(_compute_sketches, similarity),
            "doc_id long, fingerprint binary, bands array<long>",
        )
    )
    sketches = materialize(
        with_group_aggregates(
            sketches, ["fingerprint"], "doc_id", twin="min(doc_id)"
        ).drop("fingerprint")
    )
    members = materialize(_find_bucket_members(sketches.filter("doc_id = twin")))
    candidate_texts = materialize(
        texts.join(members.select("doc_id"), "doc_id", "left_semi")
    )

    leader_pairs = (
        members.filter("doc_id != leader")
        .selectExpr("doc_id", "leader AS other")
        .distinct()
    )
    edges = _verified(leader_pairs, candidate_texts, similarity).union(
        sketches.select("doc_id", "twin")
    )
    roots = connected_components(edges)

    neighbours = _prune_candidates(
        materialize(_build_neighbourhoods(_attach_cluster_id(members, roots))),
        candidate_texts,
        similarity,
    )
    roots = _merge_in_waves(
        materialize(neighbours.join(candidate_texts, "doc_id")), roots, similarity
    )
    return _attach_cluster_id(sketches.select("doc_id").distinct(), roots)


def _attach_cluster_id(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = rows.join(roots.toDF("doc_id", "class_id"), "doc_id", "left")
    return with_columns(joined, class_id="coalesce(class_id, doc_id)")


def _find_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return the members of all non-singleton buckets. The ``leader`` is the one with the largest total bucket size."""
    doc_buckets = sketches.selectExpr("doc_id", "posexplode(bands)").selectExpr(
        "doc_id", "xxhash64(pos, col) AS bucket"
    )
    shared_buckets = with_group_aggregates(
        doc_buckets, ["bucket"], "doc_id", having="size > 1", size="count(*)"
    )
    with_centrality = materialize(
        with_columns(shared_buckets, company="sum(size) OVER (PARTITION BY doc_id)")
    )
    with_leader = with_group_aggregates(
        with_centrality,
        ["bucket"],
        "doc_id",
        leader="max_by(doc_id, struct(company, doc_id))",
    )
    return with_leader.select("bucket", "leader", "doc_id")


def _build_neighbourhoods(members: DataFrame) -> DataFrame:
    """Return the members of each ``leader``'s multi-cluster buckets. ``is_outsider`` flags those outside its cluster."""
    mixed_buckets = with_group_aggregates(
        members,
        ["bucket"],
        "doc_id",
        having="is_mixed",
        is_mixed="min(class_id) < max(class_id)",
        main_class="max(if(doc_id = leader, class_id, NULL))",
    )
    return mixed_buckets.selectExpr(
        "leader", "doc_id", "class_id", "class_id != main_class AS is_outsider"
    ).distinct()


def _prune_candidates(
    neighbours: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Prune neighbourhoods whose outsiders exceed one tile, at linear cost and without losing any matches.

    A document's ``odds`` is the weight of its shingles found in no other cluster, divided by its remaining weight.
    Documents in different clusters have a similarity of at most 1 / (1 + the sum of their odds), and every remaining
    candidate pair includes an outsider. This bound eliminates neighbourhoods that are large only because of shared
    boilerplate.
    """
    is_oversized_expr = (
        f"count_if(is_outsider) > {similarity.tile_bytes // _MIN_TEXT_BYTES}"
    )
    flagged = materialize(
        with_group_aggregates(
            neighbours, ["leader"], "doc_id", is_crowded=is_oversized_expr
        )
    )
    docs_to_check = (
        flagged.filter("is_crowded")
        .select("doc_id", "class_id")
        .distinct()
        .join(texts, "doc_id")
    )
    shingles = docs_to_check.mapInArrow(
        partial(_explode_shingles, similarity),
        "doc_id long, class_id long, shingle long, share double",
    )
    shared_shingles = with_group_aggregates(
        shingles,
        ["shingle"],
        "doc_id",
        having="is_common",
        is_common="min(class_id) < max(class_id)",
    )
    odds = shared_shingles.groupBy("doc_id").agg(
        *alias_exprs(odds="greatest(1 / sum(share) - 1, 0)")
    )
    with_min_odds = with_group_aggregates(
        flagged.join(odds, "doc_id", "left"),
        ["leader"],
        "doc_id",
        least_odds="min(odds)",
        least_outsider_odds="min(if(is_outsider, odds, NULL))",
    )
    upper_bound = F.expr(
        "1 / (1 + odds + if(is_outsider, least_odds, least_outsider_odds))"
    )
    can_match = upper_bound >= similarity.threshold - 2 * _TOLERANCE
    return with_min_odds.filter(~F.col("is_crowded") | can_match).select(
        *neighbours.columns
    )


def _merge_in_waves(
    neighbours: DataFrame, roots: DataFrame, similarity: Similarity
) -> DataFrame:
    """Merge clusters until each remaining outsider has been compared with its whole neighbourhood, and return the roots."""
    members = materialize(_assign_tile_axis(neighbours, "column", similarity))
    max_columns = members.selectExpr("max(n_columns)").first()[0] or 0
    start = 0
    stop = 1
    while start < max_columns:
        outsiders = members.filter(f"is_outsider AND n_columns > {start}")
        wave = members.filter(f"column >= {start} AND column < {stop}")
        tiles = _tiles(outsiders, wave, range(start, stop), similarity).groupBy(
            "leader", "row", "column"
        )
        edges = materialize(
            tiles.applyInArrow(
                lambda tile: _link_clusters(tile, similarity), "node long, root long"
            )
        )
        if edges.isEmpty():
            # Few outsiders are likely to merge later, so extra waves would cost more than they save. Finish in one.
            start, stop = stop, max_columns
            continue
        roots = connected_components(roots.union(edges))
        start = stop
        stop = _WAVE_GROWTH * stop
        if start < max_columns:
            members = materialize(
                _update_cluster_ids(members.filter(f"n_columns > {start}"), roots)
            )
    return roots


def _update_cluster_ids(members: DataFrame, roots: DataFrame) -> DataFrame:
    with_cluster = _attach_cluster_id(members.drop("class_id"), roots)
    with_leader_cluster = look_up(
        with_cluster, roots.toDF("leader", "main_class"), ["leader"], "doc_id", "left"
    )
    return with_columns(
        with_leader_cluster, is_outsider="class_id != coalesce(main_class, leader)"
    ).drop("main_class")


def _assign_tile_axis(
    neighbours: DataFrame, axis: str, similarity: Similarity
) -> DataFrame:
    """Hash-partition each neighbourhood's documents into as many tile rows or columns as their text size requires."""
    n_partitions_expr = f"ceil(sum(greatest(octet_length(text), {_MIN_TEXT_BYTES})) / {similarity.tile_bytes})"
    with_axis_size = with_group_aggregates(
        neighbours,
        ["leader"],
        "doc_id",
        **{f"n_{axis}s": f"least(count(*), {n_partitions_expr})"},
    )
    return with_columns(
        with_axis_size, **{axis: f"pmod(xxhash64(doc_id, leader), n_{axis}s)"}
    )


def _tiles(
    outsiders: DataFrame, wave: DataFrame, columns: range, similarity: Similarity
) -> DataFrame:
    """Replicate each neighbourhood across a tile grid, with outsiders as rows and the wave's members as columns."""
    row_docs = _assign_tile_axis(outsiders, "row", similarity)
    column_docs = look_up(
        wave, row_docs.select("leader", "n_rows").distinct(), ["leader"], "doc_id"
    )
    explode_columns_expr = (
        f"explode(sequence({columns.start}, least({columns.stop}, n_columns) - 1))"
    )
    sides = (
        with_columns(row_docs, in_row="true", column=explode_columns_expr),
        with_columns(
            column_docs, in_row="false", row="explode(sequence(0, n_rows - 1))"
        ),
    )
    return DataFrame.union(
        *(
            side.select("leader", "row", "column", "in_row", "class_id", "text")
            for side in sides
        )
    )


def _verified(pairs: DataFrame, texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Keep the pairs whose exact similarity reaches the threshold. ``other`` can be a hot key, while ``doc_id`` cannot."""
    pairs_with_texts = look_up(
        pairs, texts.toDF("other", "other_text"), ["other"], "doc_id"
    ).join(texts, "doc_id")
    return pairs_with_texts.mapInArrow(
        partial(_verify_pairs, similarity), "doc_id long, other long"
    )


def _compute_sketches(
    similarity: Similarity, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shifts = similarity.slot_bits * np.arange(similarity.band_slots)
    for batch in slice_batches(batches, "text", max_bytes=_SKETCH_BYTES):
        shingles = Shingles.of(batch["text"], similarity.shingle_words)
        slots = (
            compute_signatures(shingles, similarity.n_slots, similarity.seed).view(
                np.int64
            )
            & 2**similarity.slot_bits - 1
        )
        bands = (slots.reshape(-1, similarity.band_slots) << shifts).sum(axis=1)
        fingerprints = [
            hashlib.sha256(np.concatenate(shingle_set)).digest()[:16]
            for shingle_set in shingles
        ]
        band_lists = pa.FixedSizeListArray.from_arrays(bands, similarity.n_bands).cast(
            pa.list_(pa.int64())
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "fingerprint": fingerprints,
                "bands": band_lists,
            }
        )


def _explode_shingles(
    similarity: Similarity, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        shingles = Shingles.of(batch["text"], similarity.shingle_words)
        row_indices = np.repeat(np.arange(len(shingles)), np.diff(shingles.offsets))
        normalized_weights = (
            shingles.weights
            / np.add.reduceat(shingles.weights, shingles.offsets[:-1])[row_indices]
        )
        id_columns = {
            name: batch[name].take(row_indices) for name in ("doc_id", "class_id")
        }
        yield pa.record_batch(
            {**id_columns, "shingle": shingles.hashes, "share": normalized_weights}
        )


def _verify_pairs(
    similarity: Similarity, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", "other_text"):
        left_shingles, right_shingles = (
            Shingles.of(batch[name], similarity.shingle_words)
            for name in ("text", "other_text")
        )
        yield batch.select(["doc_id", "other"]).filter(
            [similarity.links(*pair) for pair in zip(left_shingles, right_shingles)]
        )


def _link_clusters(tile: pa.Table, similarity: Similarity) -> pa.Table:
    """Return edges that merge all clusters connected by a matching pair in the tile.

    Only pairs whose similarity upper bound reaches the threshold are verified exactly.
    """
    batches = slice_batches(tile.to_batches(), "text")
    shingle_sets = [
        shingle_set
        for batch in batches
        for shingle_set in Shingles.of(batch["text"], similarity.shingle_words)
    ]
    in_row = tile["in_row"].to_numpy()
    cluster_ids = tile["class_id"].to_numpy()
    rows = np.flatnonzero(in_row)
    columns = np.flatnonzero(~in_row)
    merged_into = {}
    if len(rows) and len(columns):
        upper_bounds = similarity_upper_bounds(
            [shingle_sets[i] for i in rows], [shingle_sets[i] for i in columns]
        )
        for row, is_candidate in zip(
            rows, upper_bounds >= similarity.threshold - 2 * _TOLERANCE
        ):
            for column in columns[
                is_candidate & (cluster_ids[columns] != cluster_ids[row])
            ]:
                if cluster_ids[column] != cluster_ids[row] and similarity.links(
                    shingle_sets[row], shingle_sets[column]
                ):
                    merged_into[cluster_ids[column]] = cluster_ids[row]
                    cluster_ids = np.where(
                        cluster_ids == cluster_ids[column],
                        cluster_ids[row],
                        cluster_ids,
                    )
    return pa.table(
        {
            "node": pa.array(merged_into.keys(), pa.int64()),
            "root": pa.array(merged_into.values(), pa.int64()),
        }
    )
