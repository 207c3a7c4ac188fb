"""Build shingle sets and link documents within each tile by exact Jaccard similarity."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import octet_length

from loanstream.llm.words import hash_strings, prefix_sums, split_words, hash_windows
from loanstream.llm.workers import map_batches, slice_by_bytes

BLOCK_BYTES = 2 << 20
TILE_KEY = ("group", "low", "high")

_DOCUMENT_OVERHEAD_BYTES = 512
_OUTPUT_ROWS = 10_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle ``width`` in words and the minimum Jaccard similarity ``percent`` to link documents.

    Jaccard similarity is the intersection size divided by the union size. ASCII letters are
    lowercased, and a text with fewer than ``width`` words is a single shingle.
    """

    width: int = 5
    percent: int = 80


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct shingles of each text as sorted 64-bit hashes."""
    words = split_words(pc.ascii_lower(texts))
    word_hashes = hash_strings(words.vocabulary)[words.codes]
    window_hashes = hash_windows(word_hashes, width)
    sets = []
    for start, stop in pairwise(words.bounds.tolist()):
        if stop - start >= width:
            shingles = np.sort(window_hashes[start : stop - width + 1])
            sets.append(shingles[np.append(True, shingles[1:] != shingles[:-1])])
        else:
            sets.append(hash_windows(word_hashes[start:stop], max(stop - start, 1)))
    return sets


def estimate_document_bytes() -> Column:
    """Estimate a row's contribution to block size: its ``text`` bytes plus a fixed overhead."""
    return octet_length("text").cast("long") + _DOCUMENT_OVERHEAD_BYTES


def link_tiles(tiled_df: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return edges that give the same connected components as all similar pairs within each tile.

    Input rows need ``text``, their current ``component`` id and the `TILE_KEY` columns. Each tile
    must fit in memory and emits at most one edge per component.
    """
    partitioned_df = tiled_df.select(*TILE_KEY, "component", "text").repartition(
        *TILE_KEY
    )
    sorted_df = partitioned_df.sortWithinPartitions(*TILE_KEY)
    return map_batches(
        sorted_df, partial(_link_sorted_batches, similarity), "one long, other long"
    )


def find_component_roots(
    sets: Sequence[np.ndarray], components: np.ndarray, min_percent: int
) -> np.ndarray:
    """Return each set's smallest reachable component id, skipping only already connected pairs.

    Two sets have the same symmetric difference as their diffs from `_diff_from_consensus`. Diffs
    are small when the sets are similar, and an inverted index over them gives the exact distances
    from one set to all others at once.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    roots = components.copy()
    set_ids, codes = _diff_from_consensus(sets, sizes)
    diff_sizes = np.bincount(set_ids, minlength=len(sets))
    posting_counts = np.bincount(codes)
    codes_by_set = codes[np.argsort(set_ids, kind="stable")]
    set_offsets = prefix_sums(diff_sizes)
    postings = set_ids[np.argsort(codes)]
    posting_offsets = prefix_sums(posting_counts)
    for probe in range(len(sets) - 1):
        if (roots[probe + 1 :] == roots[probe]).all():
            continue
        probe_codes = codes_by_set[set_offsets[probe] : set_offsets[probe + 1]]
        offsets = prefix_sums(posting_counts[probe_codes])
        entries = np.arange(offsets[-1]) + np.repeat(
            posting_offsets[probe_codes] - offsets[:-1], posting_counts[probe_codes]
        )
        shared_counts = np.bincount(postings[entries], minlength=len(sets))
        distance = diff_sizes + diff_sizes[probe] - 2 * shared_counts
        total_size = sizes + sizes[probe]
        matched_roots = roots[
            100 * (total_size - distance) >= min_percent * (total_size + distance)
        ]
        if matched_roots.min() < matched_roots.max():
            roots[np.isin(roots, matched_roots)] = matched_roots.min()
    return roots


def _diff_from_consensus(
    sets: Sequence[np.ndarray], sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return set ids and codes for the minority shingles a set has and majority ones it lacks."""
    _, codes, doc_freqs = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    set_ids = np.repeat(np.arange(len(sets)), sizes)
    is_majority = 2 * doc_freqs > len(sets)
    is_minority = ~is_majority[codes]
    is_missing = np.ones((len(sets), is_majority.sum()), bool)
    is_missing[set_ids[~is_minority], prefix_sums(is_majority)[codes[~is_minority]]] = (
        False
    )
    missing_rows, missing_cols = np.nonzero(is_missing)
    return np.append(set_ids[is_minority], missing_rows), np.append(
        codes[is_minority], np.flatnonzero(is_majority)[missing_cols]
    )


def _link_sorted_batches(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_shingled_rows() -> Iterator[tuple]:
        for rows in (
            batch[chunk] for batch in batches for chunk in slice_by_bytes(batch["text"])
        ):
            columns = rows.drop_columns("text").to_pydict().values()
            yield from zip(
                *columns,
                build_shingle_sets(rows["text"], similarity.width),
                strict=True,
            )

    def to_record_batch(edges: set[tuple[int, int]]) -> pa.RecordBatch:
        return pa.record_batch(list(zip(*edges, strict=True)), ["one", "other"])

    edge_buffer = set()
    for _, tile in groupby(iter_shingled_rows(), key=itemgetter(0, 1, 2)):
        *_, components, sets = zip(*tile, strict=True)
        roots = find_component_roots(
            sets, np.array(components), similarity.percent
        ).tolist()
        edge_buffer.update(
            edge for edge in zip(components, roots, strict=True) if edge[0] != edge[1]
        )
        if len(edge_buffer) >= _OUTPUT_ROWS:
            yield to_record_batch(edge_buffer)
            edge_buffer = set()
    if edge_buffer:
        yield to_record_batch(edge_buffer)
