"""Vectorised tokenization and hashing for batches of texts."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts, where text i is ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def per_text(self) -> Iterator[np.ndarray]:
        return (self.codes[start:stop] for start, stop in pairwise(self.bounds))

    def total(self, value_by_code: pa.Array) -> np.ndarray:
        """Sum the token values in each text, given one value per vocabulary entry."""
        return segment_sums(
            value_by_code.to_numpy(zero_copy_only=False)[self.codes], self.bounds
        )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace. The input must not contain nulls."""
    tokens = pc.ascii_split_whitespace(texts)
    is_non_empty = pc.binary_length(tokens.values).to_numpy() > 0
    encoded = tokens.values.filter(is_non_empty).dictionary_encode()
    bounds = prefix_sums(is_non_empty)[tokens.offsets.to_numpy()]
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), bounds)


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the cumulative sums of ``values`` with a leading zero."""
    totals = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=totals[1:])
    return totals


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integer ``values`` between each pair of consecutive offsets in ``bounds``."""
    return np.diff(prefix_sums(values)[bounds])


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    byte_strings = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * _HASH_MULTIPLIER
    return values ^ (values >> np.uint64(29))


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive hashes."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = np.zeros(num_windows, np.uint64)
    for shift in range(width):
        combined *= _HASH_MULTIPLIER
        combined += hashes[shift : shift + num_windows]
    return mix_bits(combined)
