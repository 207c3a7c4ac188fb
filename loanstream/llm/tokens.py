"""Encode text as token ids using the `tokenizers` library."""

import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from loanstream.llm.words import split_words
from loanstream.llm.workers import get_or_build_cached

ID_TYPE = np.dtype("<u4")
CACHE_BYTES = 32 << 20

_CACHE_SCHEMA = pa.schema({"word": pa.large_string(), "ids": pa.large_binary()})
_ENCODE_BATCH = 8192
_RUN_WORDS = 2048
_MARK = "\x01"
_SPACING_PROBE = " One  two,\tthree\n\n4 5's\r\n\x0b(six)\x0c é "


@dataclass(frozen=True)
class Encoder:
    """A serialised tokenizer that is shipped to executors, and its end-of-document token id."""

    definition: str
    end_id: int

    @classmethod
    def from_file(
        cls, filename: str, end_id: int, folder: str | None = None
    ) -> "Encoder":
        """Load ``filename`` from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        path = Path(folder or os.environ["TOKENIZER_DIR"]) / filename
        return cls(path.read_text(encoding="utf-8"), end_id)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and text offsets."""
        ids, offsets = get_or_build_cached(self.definition, _CachingTokenizer).encode(
            texts
        )
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


class _CachingTokenizer:
    """Caches token ids per word if the tokenizer drops whitespace; otherwise encodes full texts."""

    def __init__(self, definition: str) -> None:
        # Disable tokenizer parallelism because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        text_ids, *word_ids = self._ids(
            [_SPACING_PROBE, *_SPACING_PROBE.split()]
        ).to_pylist()
        self._drops_white_space = text_ids == b"".join(word_ids)
        self._mark_ids = self._tokenizer.encode(_MARK, add_special_tokens=False).ids
        self._known = _CACHE_SCHEMA.empty_table()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self._drops_white_space:
            return _unpack_ids(self._ids(texts.to_pylist()))
        words = split_words(texts)
        ids, word_offsets = _unpack_ids(
            self._word_ids(words.vocabulary).take(words.codes)
        )
        return ids, word_offsets[words.bounds]

    def _word_ids(self, vocabulary: pa.Array) -> pa.Array:
        # Build the hash table on the smaller batch vocabulary and probe it with the cached words.
        vocab_indices = pc.index_in(self._known["word"], vocabulary)
        cache_hits = vocab_indices.drop_null().to_numpy()
        cache_misses = np.flatnonzero(
            np.bincount(cache_hits, minlength=len(vocabulary)) == 0
        )
        new_words = vocabulary.take(cache_misses).cast(pa.large_string())
        word_list = new_words.to_numpy(zero_copy_only=False).tolist()
        chunks = (
            word_list[start : start + _RUN_WORDS]
            for start in range(0, len(word_list), _RUN_WORDS)
        )
        new_ids = pa.concat_arrays(
            [pa.array([], pa.large_binary()), *map(self._run_ids, chunks)]
        )
        ids = pa.concat_arrays(
            [*self._known["ids"].filter(vocab_indices.is_valid()).chunks, new_ids]
        )
        if len(cache_misses) and self._known.nbytes < CACHE_BYTES:
            new_entries = pa.table([new_words, new_ids], schema=_CACHE_SCHEMA)
            self._known = pa.concat_tables([self._known, new_entries])
        return ids.take(np.argsort(np.append(cache_hits, cache_misses)))

    def _run_ids(self, words: list[str]) -> pa.Array:
        """Return each word's token ids, encoding one delimited string to reduce tokenizer calls.

        Falls back to per-word encoding if the delimiter is not a single token, or if that token
        also occurs in one of the words.
        """
        if len(self._mark_ids) == 1:
            ids, _ = _unpack_ids(self._ids([f" {_MARK} ".join([*words, ""])]))
            delimiter_indices = np.flatnonzero(ids == self._mark_ids[0])
            if len(delimiter_indices) == len(words):
                end_offsets = delimiter_indices - np.arange(len(delimiter_indices))
                return pack_ids(
                    np.delete(ids, delimiter_indices), np.append(0, end_offsets)
                )
        return self._ids(words)

    def _ids(self, texts: list[str]) -> pa.Array:
        id_lists = pa.array(
            [
                encoding.ids
                for start in range(0, len(texts), _ENCODE_BATCH)
                for encoding in self._tokenizer.encode_batch_fast(
                    texts[start : start + _ENCODE_BATCH], add_special_tokens=False
                )
            ],
            pa.list_(pa.uint32()),
        )
        return pack_ids(id_lists.values.to_numpy(), id_lists.offsets.to_numpy())


def pack_ids(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Split ``ids`` at ``bounds`` and pack each slice as little-endian unsigned 32-bit integers."""
    byte_offsets = bounds.astype(np.int64) * ID_TYPE.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(ids.astype(ID_TYPE, copy=False)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def _unpack_ids(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    _, byte_offsets, data = packed.buffers()
    offsets = np.frombuffer(byte_offsets, np.int64, len(packed) + 1) // ID_TYPE.itemsize
    return np.frombuffer(data, ID_TYPE, offsets[-1]), offsets
