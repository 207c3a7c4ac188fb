"""Use prefix filtering to find every missing link between components without comparing all pairs.

Shingles are ordered globally by ascending document frequency. The overlap of two sets is bounded by
the number of shingles either has left from their first shared shingle onwards. A set can therefore
only match through its *prefix*, roughly its rarest fifth, and each prefix shingle gives an upper
bound (``room``) on the size of a matching set (Xiao et al., "Efficient similarity joins for near
duplicate detection", 2008).

Pages that share a template have their unique shingles first, so they become candidates only if they
have few enough for a link to be possible. Documents that share a prefix shingle form a candidate
group if they span several components. Each group is compared in tiles of two size-bounded blocks.
"""

import math
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from loanstream.llm.shingles import (
    BLOCK_BYTES,
    SimilarityConfig,
    estimate_document_bytes,
    build_shingle_sets,
)
from loanstream.llm.skew import join_skewed_lookup
from loanstream.llm.words import prefix_sums
from loanstream.llm.workers import prepare_workers
from loanstream.runtime.scratch import materialize

_SHINGLE_COUNT_SCHEMA = "block long, shingle long, holders long"
_POSTING_SCHEMA = "shingle long, doc_id long, component long, size long, room long"


def build_cross_component_tiles(
    members: DataFrame, config: SimilarityConfig, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Build rows for `link_tiles` such that every similar cross-component pair shares a tile.

    ``members`` is a materialized table of ``doc_id``, ``component`` and ``text``. Within a group,
    a new link must involve a *minority* set (outside the largest component) and a *core* set
    (``size <= room``, which always holds for the smaller set of a similar pair). Only block pairs
    that contain both are compared.
    """
    with_bytes = members.withColumn("bytes", estimate_document_bytes())
    candidates = materialize(
        _assign_candidate_groups(members, config, block_bytes).join(
            with_bytes, "doc_id"
        )
    )
    layouts = materialize(_plan_block_layouts(candidates, block_bytes))

    # Blocks are numbered by category so each category is compared with a contiguous block range.
    is_minority = col("component") != col("largest")
    is_core = col("core")
    category = when(is_minority, is_core.cast("int")).otherwise(3 - is_core.cast("int"))
    starts = col("starts")
    block_id = starts[category] + pmod(
        xxhash64("doc_id"), starts[category + 1] - starts[category]
    )
    first = starts[lit([1, 0, 0, 1])[category]]
    stop = starts[lit([3, 4, 2, 2])[category]]
    paired_blocks = when(
        first < stop, array_remove(sequence(first, stop - 1), block_id)
    )
    return (
        join_skewed_lookup(candidates, layouts, "group", "group_bytes", col("doc_id"))
        .withColumn("met", explode(paired_blocks))
        .withColumns({"low": least(block_id, "met"), "high": greatest(block_id, "met")})
    )


def _plan_block_layouts(candidates: DataFrame, block_bytes: int) -> DataFrame:
    """Return the ``largest`` component and the block ``starts`` of each multi-component group.

    Categories are ordered: minority non-core, minority core, largest core, largest non-core.
    """
    size = col("bytes")
    core_size = col("core_bytes")
    component_sizes = candidates.groupBy("group", "component").agg(
        F.sum(size).alias("bytes"),
        F.sum(size * col("core").cast("long")).alias("core_bytes"),
    )
    groups = component_sizes.groupBy("group").agg(
        F.sum(size).alias("bytes"),
        F.sum(core_size).alias("core_bytes"),
        F.max(struct(size, "component", core_size)).alias("main"),
    )
    main_size = col("main.bytes")
    main_core_size = col("main.core_bytes")
    category_sizes = [
        size - main_size - core_size + main_core_size,
        core_size - main_core_size,
        main_core_size,
        main_size - main_core_size,
    ]
    starts = accumulate(
        (ceil(nbytes / block_bytes) for nbytes in category_sizes), initial=lit(0)
    )
    return groups.filter(size > main_size).select(
        "group",
        col("main.component").alias("largest"),
        array(*starts).alias("starts"),
        size.alias("group_bytes"),
    )


def _assign_candidate_groups(
    members: DataFrame, config: SimilarityConfig, block_bytes: int
) -> DataFrame:
    """Assign each ``doc_id`` to the ``group`` of every prefix shingle that may yield a new link.

    The group key is the id of the document with the largest ``room`` for that shingle. Shingles of
    near-duplicates mostly share a key, so a document joins a few groups rather than one per shingle.
    """
    postings = materialize(_build_postings(members, config, block_bytes))
    bound_with_tiebreak = shiftleft("room", 24) + pmod(xxhash64("doc_id"), lit(1 << 24))
    shingle_stats = postings.groupBy("shingle").agg(
        max_by("doc_id", bound_with_tiebreak).alias("group"),
        F.min("size").alias("least_size"),
        F.max("room").alias("most_room"),
        count("*").alias("holders"),
        (F.min("component") < F.max("component")).alias("mixed"),
    )
    cross_component = materialize(
        shingle_stats.filter("mixed AND least_size <= most_room").drop("mixed")
    )
    joined = join_skewed_lookup(
        postings, cross_component, "shingle", "holders", col("doc_id")
    )
    candidates = joined.filter("least_size <= room AND size <= most_room")
    return candidates.groupBy("group", "doc_id").agg(
        expr("bool_or(size <= room)").alias("core")
    )


def _build_postings(
    members: DataFrame, config: SimilarityConfig, block_bytes: int
) -> DataFrame:
    """Build an inverted index (`_POSTING_SCHEMA`) of prefix shingles that occur in multiple sets.

    Counts are pre-aggregated by block, so even a shingle in every document emits one row per block.
    """
    prepare_workers(members.sparkSession)
    num_blocks = math.ceil(
        (members.agg(F.sum(estimate_document_bytes())).first()[0] or 1) / block_bytes
    )
    blocks = members.withColumn("block", pmod(xxhash64("doc_id"), lit(num_blocks)))
    flatten = partial(_flatten_shingle_sets, width=config.width)

    def count_shingles(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        shingles, counts = np.unique(flatten(rows)[0], return_counts=True)
        block = np.full(len(shingles), key[0].as_py())
        return pa.table({"block": block, "shingle": shingles, "holders": counts})

    def select_prefixes(rows: pa.Table, shared: pa.Table) -> pa.Table:
        return _select_prefix_shingles(
            rows, *flatten(rows), shared.sort_by("shingle"), config.percent
        )

    block_counts = materialize(
        blocks.groupBy("block").applyInArrow(count_shingles, _SHINGLE_COUNT_SCHEMA)
    )
    totals = (
        block_counts.groupBy("shingle")
        .agg(F.sum("holders").alias("holders"))
        .filter("holders > 1")
    )
    shared = block_counts.drop("holders").join(totals, "shingle").groupBy("block")
    return (
        blocks.groupBy("block")
        .cogroup(shared)
        .applyInArrow(select_prefixes, _POSTING_SCHEMA)
    )


def _flatten_shingle_sets(rows: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows' concatenated shingle sets and the size of each set."""
    sets = build_shingle_sets(rows["text"].combine_chunks(), width)
    return np.concatenate(sets).view(np.int64), np.array(
        [len(shingles) for shingles in sets]
    )


def _select_prefix_shingles(
    rows: pa.Table,
    shingles: np.ndarray,
    sizes: np.ndarray,
    shared: pa.Table,
    threshold_pct: int,
) -> pa.Table:
    distinct, codes = np.unique(shingles, return_inverse=True)
    doc_freq = np.ones(len(distinct), np.int64)
    doc_freq[np.searchsorted(distinct, shared["shingle"].to_numpy())] = shared[
        "holders"
    ].to_numpy()
    doc_indices = np.repeat(np.arange(len(sizes)), sizes)
    codes = codes[np.lexsort((codes, doc_freq[codes], doc_indices))]
    remaining = prefix_sums(sizes)[doc_indices + 1] - np.arange(len(codes))
    size = sizes[doc_indices]
    max_match_size = remaining * (100 + threshold_pct) // threshold_pct - size
    is_shared_prefix = (doc_freq[codes] > 1) & (
        100 * max_match_size >= threshold_pct * size
    )
    return pa.table(
        {
            "shingle": distinct[codes[is_shared_prefix]],
            "doc_id": rows["doc_id"].take(doc_indices[is_shared_prefix]),
            "component": rows["component"].take(doc_indices[is_shared_prefix]),
            "size": size[is_shared_prefix],
            "room": max_match_size[is_shared_prefix],
        }
    )
