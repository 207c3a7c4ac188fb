"""Count selected phrases per language in one pass over the corpus.

Text is split into segments at `PHRASE_DELIMITERS`, then into words at spaces and tabs. A *phrase*
is a word n-gram within a segment, with ASCII letters lowercased and words joined by single spaces.

Tasks select phrases with a Bloom filter of bounded size, which avoids broadcasting a phrase table
or shuffling text. Membership depends only on a phrase's words, so false positives are still counted
exactly and only add run time.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, expr, lit, pmod

from loanstream.llm.words import hash_strings, mix_bits
from loanstream.llm.workers import map_batches, slice_by_bytes

Tables = Iterator[pa.Table]

PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
FILTER_CELLS = 1 << 21
KEYS_PER_TASK = 1 << 20

_SPACE, _BREAK = b" \n"
_NORMALIZATION_TABLE = bytes.maketrans(
    PHRASE_DELIMITERS + b"\t", b"\n" * len(PHRASE_DELIMITERS) + b" "
).lower()
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_KEY_BITS, _SIZE_BITS = 40, 5
_BIT_SHIFTS = (22, 28, 34)
_MAX_BUFFERED_ROWS = 400_000
_WORDS_PER_ROW = 256
_KEY_SCHEMA = "key long, size int"
_NO_NEIGHBOUR = 0
_SIDES = ("before", "after")
_COUNT_SCHEMA = (
    "lang string, phrase string, count long, "
    "before_min long, before_max long, after_min long, after_max long"
)


@dataclass(frozen=True)
class PhraseFilter:
    """A blocked Bloom filter of about ``count`` phrases, with word lengths in ``sizes``.

    Each key sets three bits in a single 64-bit cell.
    """

    cells: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int64))
    sizes: frozenset[int] = frozenset()
    count: int = 0

    @classmethod
    def of(cls, keys: DataFrame, max_cells: int = FILTER_CELLS) -> "PhraseFilter":
        """Build from ``key`` and ``size`` rows, collecting at most ``max_cells`` (a power of 2)."""
        bits = " | ".join(
            f"shiftleft(1L, int(shiftright(key, {s}) & 63))" for s in _BIT_SHIFTS
        )
        merged = keys.groupBy(pmod("key", lit(max_cells)).cast("int")).agg(
            bit_or(expr(bits)), bit_or(expr("shiftleft(1, size)"))
        )
        indices, masks, size_masks = (
            column.to_numpy() for column in merged.toArrow().columns
        )
        cells = np.zeros(min(1 << len(indices).bit_length(), max_cells), np.int64)
        np.bitwise_or.at(cells, indices % len(cells), masks)
        size_bitset = int(np.bitwise_or.reduce(size_masks))
        return cls(
            cells, frozenset(n for n in range(32) if size_bitset >> n & 1), len(indices)
        )

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the keys that may be in the filter."""
        cells = self.cells.take(keys & (len(self.cells) - 1))
        first_shift, *other_shifts = _BIT_SHIFTS
        matches = np.flatnonzero((cells >> (keys >> first_shift & 63) & 1).astype(bool))
        for shift in other_shifts:
            matches = matches[cells[matches] >> (keys[matches] >> shift & 63) & 1 > 0]
        return matches

    def mistakes_per_word(self) -> float:
        """Return the expected number of false positives per word scanned."""
        fill_ratios = np.bitwise_count(self.cells.view(np.uint64)) / 64
        return len(self.sizes) * float(np.mean(fill_ratios ** len(_BIT_SHIFTS)))


def word_counts(texts: DataFrame) -> DataFrame:
    """Return the ``count`` of each one-word ``phrase``. ``lang`` and ``text`` must be non-null."""

    def count_words(words: "_Words") -> Tables:
        yield words.spell(np.arange(len(words.hashes)), 1)

    partial_counts = _scan(
        texts,
        count_words,
        "lang string, phrase string, count long",
        _combine_partial_counts,
    )
    return partial_counts.groupBy("lang", "phrase").agg(F.sum("count").alias("count"))


def phrase_keys(phrases: DataFrame) -> DataFrame:
    """Return the Bloom filter ``key`` and ``size`` for each ``lang`` and ``phrase``."""

    def compute_keys(words: "_Words") -> Tables:
        starts = np.flatnonzero(words.opens)
        for size in np.unique(words.room[starts]).tolist():
            keys = words.keys(size)[starts[words.room[starts] == size]]
            yield pa.table({"key": keys, "size": np.full(len(keys), size, np.int32)})

    return _scan(
        phrases.select("lang", col("phrase").alias("text")), compute_keys, _KEY_SCHEMA
    )


def frequent_extensions(
    texts: DataFrame, prefixes: PhraseFilter, occurrences: float, min_count: int
) -> DataFrame:
    """Return `phrase_keys` for one-word extensions of ``prefixes`` that may reach ``min_count``.

    Only sorted runs of keys are shuffled, and the task count scales with the expected
    ``occurrences``. Colliding keys have their counts summed, so there are no false negatives.
    """
    num_tasks = math.ceil(occurrences / KEYS_PER_TASK)
    max_buffered_keys = KEYS_PER_TASK // 2
    range_width = (1 << _KEY_BITS + _SIZE_BITS) // num_tasks + 1

    def build_sorted_runs(words: "_Words") -> Tables:
        packed_keys = [
            words.keys(size + 1)[words.find(prefixes, size, size + 1)] << _SIZE_BITS
            | size + 1
            for size in prefixes.sizes
        ]
        keys, counts = np.unique(np.concatenate(packed_keys), return_counts=True)
        offsets = np.flatnonzero(
            np.diff(keys // range_width, prepend=-1, append=num_tasks)
        ).astype(np.int32)
        lists = (
            pa.ListArray.from_arrays(offsets, values)
            for values in (keys, counts.astype("i4"))
        )
        yield pa.table(
            [keys[offsets[:-1]] // range_width, *lists], ["task", "keys", "counts"]
        )

    def filter_frequent_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = [np.empty((2, 0), np.int64)]
        for batch in batches:
            buffer.append(
                np.stack([batch[name].flatten() for name in ("keys", "counts")])
            )
            if sum(run.shape[1] for run in buffer[1:]) > max_buffered_keys:
                buffer = [_merge_key_counts(buffer)]
        keys, counts = _merge_key_counts(buffer)
        keys, sizes = np.divmod(keys[counts >= min_count], 1 << _SIZE_BITS)
        yield pa.record_batch({"key": keys, "size": sizes.astype(np.int32)})

    partial_counts = _scan(
        texts, build_sorted_runs, "task long, keys array<long>, counts array<int>"
    )
    partitioned = partial_counts.repartitionById(num_tasks, col("task").cast("int"))
    return map_batches(partitioned, filter_frequent_keys, _KEY_SCHEMA)


def phrase_counts(
    texts: DataFrame, word_count: int, phrases: PhraseFilter, prefixes: PhraseFilter
) -> DataFrame:
    """Return the exact ``count`` of each phrase and each one-word extension of ``prefixes``.

    A phrase is ``enclosed`` if it is always preceded, or always followed, by the same word.
    Neighbouring words are compared by their 64-bit hashes.

    Each task emits a row for nearly every common phrase, and both tasks and phrases grow with the
    corpus. Small partitions are therefore coalesced, based on the corpus ``word_count``, until each
    task reads far more than it emits.
    """
    rows_per_task = min(phrases.count + prefixes.count + 1, _MAX_BUFFERED_ROWS // 2)
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(word_count // (_WORDS_PER_ROW * rows_per_task), parallelism)
    if num_tasks < texts.rdd.getNumPartitions():
        texts = texts.coalesce(num_tasks)

    def count_phrases(words: "_Words") -> Tables:
        for size in phrases.sizes | {size + 1 for size in prefixes.sizes}:
            is_match = np.zeros(len(words.hashes), bool)
            is_match[words.find(phrases, size, size)] = True
            is_match[words.find(prefixes, size - 1, size)] = True
            starts = np.flatnonzero(is_match)
            matches = words.spell(starts, size)
            for side, hashes in zip(
                _SIDES, words.neighbours(starts, size), strict=True
            ):
                for agg_name in ("min", "max"):
                    matches = matches.append_column(
                        f"{side}_{agg_name}", pa.array(hashes)
                    )
            yield matches

    same_before, same_after = (
        (F.min(f"{side}_min") == F.max(f"{side}_max"))
        & (F.min(f"{side}_min") != _NO_NEIGHBOUR)
        for side in _SIDES
    )
    grouped = _scan(
        texts, count_phrases, _COUNT_SCHEMA, _combine_partial_counts
    ).groupBy("lang", "phrase")
    return grouped.agg(
        F.sum("count").alias("count"), (same_before | same_after).alias("enclosed")
    )


class _Words:
    """The words in a record batch, parsed directly from its bytes.

    For each word, ``opens`` flags whether it starts a segment, and ``room`` is the number of words
    remaining in the segment, including itself.
    """

    def __init__(self, rows: pa.RecordBatch) -> None:
        texts = rows["text"].cast(pa.binary()).to_pylist()
        content = b"\n".join([b"", *texts, b"\n" * 16]).translate(_NORMALIZATION_TABLE)
        data = np.frombuffer(content, np.uint8)
        is_delimiter = data == _BREAK
        offsets = np.flatnonzero(np.diff(is_delimiter | (data == _SPACE))) + 1
        starts = offsets[::2].copy()
        ends = offsets[1::2].copy()
        # Build a zero-copy string array in which words and separators alternate.
        buffers = [
            None,
            pa.py_buffer(np.append(offsets, len(data))),
            pa.py_buffer(content),
        ]
        self._strings = pa.Array.from_buffers(pa.large_string(), len(offsets), buffers)
        self.hashes = self._word_hashes(content, starts, ends - starts)

        # Most delimiters directly follow a word. Only the rest need a binary search.
        is_segment_start = np.append(True, is_delimiter.take(ends))
        is_delimiter[ends] = False
        is_segment_start[np.searchsorted(starts, np.flatnonzero(is_delimiter))] = True
        segment_starts = np.flatnonzero(is_segment_start)
        self.opens = is_segment_start[:-1]
        self.room = np.repeat(segment_starts[1:], np.diff(segment_starts)) - np.arange(
            len(starts)
        )

        text_ends = np.cumsum([len(text) + 1 for text in texts])
        languages = rows["lang"].dictionary_encode()
        counts = np.diff(np.searchsorted(starts, text_ends), prepend=0)
        self._languages = languages.dictionary
        self._language_codes = np.repeat(languages.indices.to_numpy(), counts)
        self._rolling = [
            np.repeat(hash_strings(self._languages)[languages.indices], counts)
        ]

    def keys(self, size: int) -> np.ndarray:
        """Return the rolling hash key of each ``size``-word window, ignoring segment boundaries."""
        while len(self._rolling) <= size:
            next_hashes = self.hashes[len(self._rolling) - 1 :]
            self._rolling.append(
                (self._rolling[-1][: len(next_hashes)] + next_hashes) * _HASH_MULTIPLIER
            )
        return (self._rolling[size] >> np.uint64(64 - _KEY_BITS)).view(np.int64)

    def find(self, phrase_filter: PhraseFilter, size: int, room: int) -> np.ndarray:
        """Return starts of ``size``-word matches with at least ``room`` segment words remaining."""
        if size not in phrase_filter.sizes:
            return np.empty(0, np.int64)
        starts = phrase_filter.holds(self.keys(size))
        return starts[self.room[starts] >= room]

    def spell(self, starts: np.ndarray, size: int) -> pa.Table:
        """Return the ``lang`` and ``phrase`` at each start index, with a ``count`` of 1."""
        parts = [self._strings.take(2 * (starts + offset)) for offset in range(size)]
        space = pa.scalar(" ", pa.large_string())
        lang = pa.DictionaryArray.from_arrays(
            self._language_codes[starts], self._languages
        )
        phrase = pc.binary_join_element_wise(*parts, space) if size > 1 else parts[0]
        ones = np.ones(len(starts), np.int64)
        return pa.table(
            {"lang": lang, "phrase": phrase.cast(pa.string()), "count": ones}
        )

    def neighbours(
        self, starts: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of the words before and after each phrase within its segment."""
        hash_at = partial(self.hashes.view(np.int64).take, mode="clip")
        before = np.where(self.opens[starts], _NO_NEIGHBOUR, hash_at(starts - 1))
        return before, np.where(
            self.room[starts] > size, hash_at(starts + size), _NO_NEIGHBOUR
        )

    def _word_hashes(
        self, content: bytes, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Hash each word, with a vectorised fast path for the common case of up to 16 bytes."""
        uint64_view = np.ndarray(len(content) - 7, "<u8", content, strides=(1,))
        hashes = mix_bits(
            uint64_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
        )
        hashes += lengths.view(np.uint64)
        hashes *= _HASH_MULTIPLIER
        over_8_bytes = np.flatnonzero(lengths > 8)
        hashes[over_8_bytes] ^= uint64_view[
            starts[over_8_bytes] + lengths[over_8_bytes] - 8
        ]
        over_16_bytes = over_8_bytes[lengths[over_8_bytes] > 16]
        hashes[over_16_bytes] = hash_strings(self._strings.take(2 * over_16_bytes))
        return mix_bits(hashes)


def _scan(
    texts: DataFrame,
    mapper: Callable[[_Words], Tables],
    schema: str,
    combiner: Callable[[Tables], Tables] = iter,
) -> DataFrame:
    """Apply ``mapper`` to each slice of the texts, then ``combiner`` to each task's output."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = (
            batch[part] for batch in batches for part in slice_by_bytes(batch["text"])
        )
        for table in combiner(
            table for rows in slices for table in mapper(_Words(rows))
        ):
            yield from table.combine_chunks().to_batches()

    return map_batches(texts.select("lang", "text"), process_partition, schema)


def _merge_key_counts(runs: list[np.ndarray]) -> np.ndarray:
    """Merge stacked ``[keys, counts]`` arrays, summing the counts of duplicate keys."""
    keys, counts = np.hstack(runs)
    order = np.argsort(keys)
    group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    return np.stack(
        [keys[order[group_starts]], np.add.reduceat(counts[order], group_starts)]
    )


def _combine_partial_counts(tables: Tables) -> Tables:
    """Combine counts map-side so a task emits each phrase once, unless the buffer fills up."""
    buffer = []
    for table in tables:
        buffer.append(_aggregate_by_phrase(table))
        if sum(map(len, buffer)) > _MAX_BUFFERED_ROWS:
            buffer = [_aggregate_by_phrase(pa.concat_tables(buffer))]
            if 2 * len(buffer[0]) > _MAX_BUFFERED_ROWS:
                yield buffer.pop()
    if buffer:
        yield _aggregate_by_phrase(pa.concat_tables(buffer))


def _aggregate_by_phrase(table: pa.Table) -> pa.Table:
    """Group by ``lang`` and ``phrase``, summing ``count`` and taking the min or max of the rest."""
    aggregations = [
        ("count", "sum"),
        *((name, name[-3:]) for name in table.column_names[3:]),
    ]
    grouped = table.group_by(["lang", "phrase"], use_threads=False).aggregate(
        aggregations
    )
    decoded = grouped.set_column(0, "lang", grouped["lang"].cast(pa.string()))
    return decoded.rename_columns(table.column_names)
