"""Find near-duplicate documents with an LSH forest and verify them on their full shingle sets.

1. Compute a MinHash signature for each document, and deduplicate identical shingle sets.
2. Sort the signatures once per tree, each starting at a different offset. Leaves that share a
   prefix of depth 4 form an LSH bucket, or *region*. Search depth adapts to the region's size: in a
   sparse region every pair is a candidate, while in a dense one each document is paired only with
   the neighbour that has the longest common prefix, up to depth 12.
3. Verify the candidate pairs with enough matching signature values, and each block of every *crowd*
   (the dense regions that share a minimum id).
4. Skip crowds that already form a single connected component. For the rest, `prefix_filter` finds
   all remaining edges, so a similar pair is never missed because its region is dense.

With the default 32 trees, a pair at similarity 0.8 shares no region or fails the signature check
about once in a million, regardless of the other documents. Cost is linear in the number of exact
duplicates, near duplicates and pages generated from one template. Block-by-block comparison is only
needed for a crowd whose texts each omit different parts of the same original, and so fall just
below the similarity threshold.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    bitwise_not,
    bool_and,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    first,
    inline,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from loanstream.llm.components import connected_components, with_components
from loanstream.llm.prefix_filter import build_cross_component_tiles
from loanstream.llm.shingles import (
    BLOCK_BYTES,
    SimilarityConfig,
    estimate_document_bytes,
    link_tiles,
    build_shingle_sets,
)
from loanstream.llm.skew import join_skewed_lookup
from loanstream.llm.workers import (
    map_batches,
    transform_isolated_columns,
    sanitise_text,
    map_text_column,
)
from loanstream.runtime.scratch import (
    broadcast_if_small,
    materialize,
    materialize_with_count,
)

SKETCH_SCHEMA = "n_shingles long, digest binary, signature array<long>"

_MIN_DEPTH = 4
_EXTRA_DEPTH = 8
_SHINGLE_BATCH_SIZE = 2048
_ESTIMATE_DEVIATIONS = 5
_ALTERNATE_BYTES_MASK = 0x00FF00FF00FF00FF
_PAIRS_BLOCK = -1
_LEAF_SCHEMA = "region long, doc_id long, depth long, nearest long"


@dataclass(frozen=True)
class LSHForestConfig:
    """LSH forest settings. A signature has four 16-bit values for each of the ``trees`` sort orders.

    A region with more than ``sparse_leaves`` leaves is dense. This affects cost but not recall.
    """

    trees: int = 32
    sparse_leaves: int = 8
    seed: int = 0

    def least_agreement(self, similarity: SimilarityConfig) -> int:
        """Return the signature match count below which a pair is almost certainly not similar."""
        signature_length = self.trees * _MIN_DEPTH
        threshold = similarity.percent / 100
        return math.floor(
            signature_length * threshold
            - _ESTIMATE_DEVIATIONS
            * (signature_length * threshold * (1 - threshold)) ** 0.5
        )


@dataclass(frozen=True)
class Candidates:
    """Near-duplicate candidates generated by the LSH forest.

    - ``pairs``: distinct id pairs (``one``, ``other``) that pass the signature check, each assigned
      to a ``group`` with a bounded number of nearby pairs.
    - ``crowds``: each ``doc_id`` in a dense region. Regions with the same minimum id are merged into
      one ``crowd``, so near duplicates belong to a few crowds rather than one per tree.
    """

    pairs: DataFrame
    crowds: DataFrame


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    forest: LSHForestConfig = LSHForestConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Each connected component is identified by its minimum id, and that document is kept. Null and
    empty texts have no shingles and match nothing. Rows with a null id also match nothing and are
    kept. Rows with the same id are treated as one document with the union of their edges. Texts
    are never truncated, other columns are ignored, and empty input gives empty output.
    """
    texts = docs.select(col("doc_id").cast("long"), sanitise_text().alias("text"))
    sketched = map_text_column(
        texts, partial(sketch, similarity, forest), SKETCH_SCHEMA
    )
    sketches = materialize(sketched.drop("text"))
    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    digest_groups = valid_sketches.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"),
        count("*").alias("copies"),
        first("signature").alias("signature"),
    )
    distinct_sets = materialize(digest_groups)
    duplicate_sets = distinct_sets.filter("copies > 1").drop("signature")
    with_exact_matches = join_skewed_lookup(
        valid_sketches, duplicate_sets, "digest", "copies", col("doc_id")
    )

    signatures = distinct_sets.select(col("first_id").alias("doc_id"), "signature")
    candidates = find_candidates(signatures, similarity, forest)
    near_duplicate_edges = _verify_candidates(
        texts, candidates, similarity, block_bytes
    )
    edges = near_duplicate_edges.union(
        with_exact_matches.filter("copies > 1").select("doc_id", "first_id")
    )
    return with_components(sketches.select("doc_id", "n_shingles"), "doc_id", edges)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per `find_near_duplicates` component, plus every row with a null id."""
    by_id = (
        find_near_duplicates(docs, similarity)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
    )
    id_stats = materialize(
        by_id.agg(count("*").alias("rows"), bool_and("kept").alias("kept"))
    )
    ids_to_drop = broadcast_if_small(id_stats.filter("NOT kept").select("doc_id"))
    has_duplicate_ids = not id_stats.filter("kept AND rows > 1").isEmpty()

    def deduplicate(df: DataFrame) -> DataFrame:
        retained = df.join(ids_to_drop, "doc_id", "left_anti")
        if not has_duplicate_ids:
            return retained
        first_row = min_by(struct(*df.columns), sanitise_text()).alias("first")
        deduplicated = (
            retained.filter("doc_id IS NOT NULL")
            .groupBy("doc_id")
            .agg(first_row)
            .select("first.*")
        )
        return deduplicated.unionByName(retained.filter("doc_id IS NULL"))

    return transform_isolated_columns(docs, ["doc_id", "text"], deduplicate)


def find_candidates(
    signatures: DataFrame, similarity: SimilarityConfig, forest: LSHForestConfig
) -> Candidates:
    """Generate LSH candidates from a materialized DataFrame of ``doc_id`` and ``signature``."""
    candidate_leaves = materialize(
        map_batches(_sorted_leaves(signatures, forest), _shared, _LEAF_SCHEMA)
    )
    region_stats = candidate_leaves.groupBy("region").agg(
        count("*").alias("size"), F.min("doc_id").alias("first")
    )
    regions = materialize(region_stats.filter("size > 1"))
    leaves = materialize(
        join_skewed_lookup(candidate_leaves, regions, "region", "size", col("doc_id"))
    )

    dense_leaves = leaves.filter(col("size") > forest.sparse_leaves)
    nearest = max_by("nearest", struct("depth", "region"))
    neighbour_pairs = dense_leaves.groupBy("doc_id").agg(
        array("doc_id", nearest).alias("ids")
    )
    sparse_leaves = leaves.filter(col("size") <= forest.sparse_leaves)
    sparse_groups = sparse_leaves.groupBy("region").agg(
        collect_list("doc_id").alias("ids")
    )
    ids = sort_array(array_distinct("ids")).alias("ids")
    pairs = (
        sparse_groups.union(neighbour_pairs)
        .select(ids)
        .distinct()
        .select("ids", posexplode("ids").alias("place", "one"))
        .withColumn("other", explode(F.slice("ids", col("place") + 2, size("ids"))))
        .groupBy("one", "other")
        .agg(F.min(col("ids")[0]).alias("group"))
    )
    for id_col in ("one", "other"):
        pairs = pairs.join(signatures.toDF(id_col, f"{id_col}_signature"), id_col)
    filter_pairs = partial(
        _filter_by_signature_agreement, forest.least_agreement(similarity)
    )
    return Candidates(
        map_batches(pairs, filter_pairs, "group long, one long, other long"),
        materialize(
            dense_leaves.select(col("first").alias("crowd"), "doc_id").distinct()
        ),
    )


def _sorted_leaves(signatures: DataFrame, forest: LSHForestConfig) -> DataFrame:
    """Return one row per ``doc_id`` and tree, sorted by ``region`` and the ``path`` below it."""

    def get_band(offset: int) -> Column:
        return col("signature")[(col("tree") + offset) % forest.trees]

    low_byte_mask = lit(_ALTERNATE_BYTES_MASK)
    path = (
        get_band(1)
        .bitwiseAND(low_byte_mask)
        .bitwiseOR(get_band(2).bitwiseAND(bitwise_not(low_byte_mask)))
    )
    by_tree = signatures.select("*", posexplode("signature").alias("tree", "prefix"))
    region = xxhash64("tree", "prefix").alias("region")
    leaves = by_tree.select(region, path.alias("path"), "doc_id")
    # Range partitioning avoids skew by splitting even the largest region across tasks.
    return leaves.repartitionByRange(*leaves.columns).sortWithinPartitions(
        *leaves.columns
    )


def _verify_candidates(
    texts: DataFrame,
    candidates: Candidates,
    similarity: SimilarityConfig,
    block_bytes: int,
) -> DataFrame:
    """Return enough edges to connect all similar candidate pairs and similar pairs within crowds."""
    endpoints = candidates.pairs.select(
        "group", explode(array("one", "other")).alias("doc_id")
    )
    memberships = endpoints.unionByName(
        candidates.crowds, allowMissingColumns=True
    ).groupBy("doc_id")
    assignments = memberships.agg(
        collect_set("group").alias("groups"), F.min("crowd").alias("crowd")
    )
    candidate_docs = materialize(texts.join(broadcast_if_small(assignments), "doc_id"))
    roots = connected_components(
        link_tiles(_assign_initial_tiles(candidate_docs, block_bytes), similarity)
    )

    component = coalesce("root", "doc_id").alias("component")
    crowds_with_roots = candidates.crowds.join(
        roots.toDF("doc_id", "root"), "doc_id", "left"
    )
    crowds = crowds_with_roots.select("crowd", "doc_id", component)
    crowd_stats = crowds.groupBy("crowd").agg(
        count("*").alias("size"),
        (F.min("component") < F.max("component")).alias("mixed"),
    )
    unresolved_crowds, unresolved_count = materialize_with_count(
        crowd_stats.filter("mixed")
    )
    if not unresolved_count:
        return roots
    flagged_members = join_skewed_lookup(
        crowds, unresolved_crowds, "crowd", "size", col("doc_id")
    )
    unresolved_members = (
        flagged_members.filter("mixed").select("doc_id", "component").distinct()
    )
    unresolved_docs = materialize(
        candidate_docs.select("doc_id", "text").join(unresolved_members, "doc_id")
    )
    return roots.union(
        link_tiles(
            build_cross_component_tiles(unresolved_docs, similarity, block_bytes),
            similarity,
        )
    )


def _assign_initial_tiles(candidate_docs: DataFrame, block_bytes: int) -> DataFrame:
    """Assign each document to a tile for each of its pair ``groups`` and to one block of its crowd."""
    n_blocks = ceil(F.sum(estimate_document_bytes()) / block_bytes).alias("blocks")
    block_counts = materialize(
        candidate_docs.filter("crowd IS NOT NULL").groupBy("crowd").agg(n_blocks)
    )

    def build_tile(group: Column, block: Column) -> Column:
        return struct(group.alias("group"), block.alias("low"), block.alias("high"))

    pair_tiles = transform(
        "groups", lambda group: build_tile(group, lit(_PAIRS_BLOCK).cast("long"))
    )
    crowd_tile = build_tile(col("crowd"), pmod(xxhash64("doc_id"), col("blocks")))
    with_block_counts = join_skewed_lookup(
        candidate_docs, block_counts, "crowd", "blocks", col("doc_id")
    )
    tiles = inline(array_append(pair_tiles, crowd_tile))
    return with_block_counts.select(
        col("doc_id").alias("component"), "text", tiles
    ).dropna(subset="group")


def sketch(
    similarity: SimilarityConfig, forest: LSHForestConfig, texts: pa.Array
) -> dict[str, pa.Array]:
    """Compute each text's shingle count, shingle set digest and signature (`SKETCH_SCHEMA`)."""
    signature_length = forest.trees * _MIN_DEPTH
    multipliers, increments = np.random.default_rng(forest.seed).integers(
        0, 2**32, (2, signature_length), np.uint32
    )
    multipliers |= 1
    shingle_sets = build_shingle_sets(texts, similarity.width)
    minhashes = np.full((len(shingle_sets), signature_length), 2**32 - 1, np.uint32)
    for doc_minhashes, shingles in zip(minhashes, shingle_sets, strict=True):
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            permuted = (
                shingles[start : start + _SHINGLE_BATCH_SIZE, None].astype(np.uint32)
                * multipliers
            )
            permuted += increments
            np.minimum(doc_minhashes, permuted.min(axis=0), out=doc_minhashes)
    signatures = (((minhashes ^ (minhashes >> 15)) * multipliers) >> 16).astype(
        np.uint16
    )
    offsets = np.arange(len(shingle_sets) + 1, dtype=np.int32) * forest.trees
    return {
        "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
        "digest": pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
        "signature": pa.ListArray.from_arrays(
            offsets, signatures.view(np.int64).ravel()
        ),
    }


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield leaves that may share a region, with the ``nearest`` neighbour and common prefix ``depth``.

    A region can span batches, so the first and last leaf of each batch are always emitted.
    """
    for batch in batches:
        regions, paths, ids = np.stack(batch.columns)
        prefix_depths = _MIN_DEPTH + _leading_zero_bytes(paths[1:] ^ paths[:-1])
        prefix_depths = np.pad(prefix_depths * (regions[1:] == regions[:-1]), 1)
        prev_depth = prefix_depths[:-1]
        next_depth = prefix_depths[1:]
        depth = np.maximum(prev_depth, next_depth)
        nearest = ids[
            np.arange(len(ids))
            + np.where(next_depth > prev_depth, 1, -np.sign(prev_depth))
        ]
        keep_mask = depth > 0
        keep_mask[[0, -1]] = True
        leaves = {"region": regions, "doc_id": ids, "depth": depth, "nearest": nearest}
        yield pa.record_batch(leaves).filter(keep_mask)


def _leading_zero_bytes(values: np.ndarray) -> np.ndarray:
    byte_limits = np.uint64(1) << np.arange(0, 64, 8, dtype=np.uint64)
    return _EXTRA_DEPTH - np.searchsorted(
        byte_limits, values.view(np.uint64), side="right"
    )


def _filter_by_signature_agreement(
    least: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left = _unpack_signatures(batch["one_signature"])
        right = _unpack_signatures(batch["other_signature"])
        yield batch.select(["group", "one", "other"]).filter(
            (left == right).sum(axis=1) >= least
        )


def _unpack_signatures(signatures: pa.Array) -> np.ndarray:
    return signatures.flatten().to_numpy().view(np.uint16).reshape(len(signatures), -1)
