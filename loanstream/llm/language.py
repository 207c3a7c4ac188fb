"""Compression-based language identification: text compresses best with its language's dictionary.

Each language has a zstandard raw-content dictionary of its most frequent words. A text's letters
are compressed in short chunks so that matches come from the dictionary rather than earlier text.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    lit,
    lower,
    regexp_extract_all,
    sort_array,
    struct,
    xxhash64,
)

from loanstream.llm.skew import top_n_per_group
from loanstream.llm.workers import sanitise_text, map_text_column
from loanstream.runtime.scratch import materialize, materialize_with_count

UNDETERMINED = "und"
RESULT_SCHEMA = (
    "best_lang string, score double, margin double, rejected boolean, lang_id string"
)

_LETTER_RUN_PATTERN = r"[\p{L}\p{M}]{1,24}"
_NON_LETTER_PATTERN = r"[^\p{L}\p{M} ][^\p{L}\p{M}]*"
_CHUNK_BYTES = 2048
_COMPRESSION_LEVEL = 5
# Padding makes zstandard compress very short chunks, which it would otherwise store uncompressed.
_PADDING = b" " + bytes(64)


@dataclass(frozen=True)
class LanguageModel:
    """One compression dictionary per language, ordered by document count descending."""

    dictionaries: dict[str, bytes]


def fit_languages(
    docs: DataFrame,
    texts_per_language: int = 1000,
    words_per_language: int = 6000,
    sample_texts: int = 200_000,
) -> LanguageModel:
    """Build dictionaries from ``text`` and ``lang``, using a sample of untruncated texts.

    The sample has at most ``texts_per_language`` texts per language and ``sample_texts`` in total,
    allocated round-robin across languages. Rows with a null language or no letters are ignored, and
    texts are deduplicated.
    """
    texts = docs.select(col("lang").cast("string"), sanitise_text().alias("text"))
    valid_texts = texts.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    hashed_texts = valid_texts.withColumn("draw", xxhash64("text"))
    hashes, hash_count = materialize_with_count(
        hashed_texts.groupBy("lang", "draw").count()
    )
    ranked = top_n_per_group(hashes, "lang", ["draw"], texts_per_language, hash_count)
    sample_keys = materialize(
        ranked.orderBy("rank", "lang").limit(sample_texts).select("lang", "draw")
    )

    sample = hashed_texts.join(
        broadcast(sample_keys), ["lang", "draw"], "left_semi"
    ).distinct()
    words = array_distinct(
        regexp_extract_all(lower("text"), lit(_LETTER_RUN_PATTERN), 0)
    )
    counts, word_count = materialize_with_count(
        sample.select("lang", explode(words).alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    order = [desc("count"), "word"]
    top_words = top_n_per_group(counts, "lang", order, words_per_language, word_count)
    # Put the most frequent words last, where a match takes the fewest bits to encode.
    sorted_words = sort_array(collect_list(struct("rank", "word")), asc=False)["word"]
    contents = top_words.groupBy("lang").agg(
        array_join(sorted_words, " ").alias("content")
    )
    doc_counts = hashes.groupBy("lang").agg(F.sum("count").alias("documents"))
    languages = sorted(
        contents.join(doc_counts, "lang").collect(),
        key=lambda r: (-r.documents, r.lang),
    )
    return LanguageModel({row.lang: f" {row.content} ".encode() for row in languages})


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_margin: float = 0.02
) -> DataFrame:
    """Add the `RESULT_SCHEMA` prediction columns in a single pass with no shuffle.

    ``best_lang`` has the smallest compressed size, with ties going to the language with more
    documents. ``margin`` is the runner-up's relative size increase, and ``score`` is the best
    language's probability, assuming each extra byte halves the odds. If the margin is below
    ``min_margin``, the row is ``rejected`` and ``lang_id`` is `UNDETERMINED`; otherwise ``lang_id``
    is ``best_lang``.

    The result is undetermined with score 0 if the text is null or has no letters, or if the model
    has no languages. Texts are not truncated. Rows are classified independently, so duplicates,
    null ids and empty input need no special handling.
    """
    return map_text_column(
        docs, partial(_identify_batch, model, min_margin), RESULT_SCHEMA
    )


def compressed_sizes(texts: pa.Array, model: LanguageModel) -> np.ndarray:
    """Return the compressed size in bytes of each text under each language's dictionary."""
    chunks, row_indexes = [], []
    letters = pc.replace_substring_regex(pc.utf8_lower(texts), _NON_LETTER_PATTERN, " ")
    for row, text in enumerate(letters.cast(pa.binary()).to_pylist()):
        for start in range(0, len(text), _CHUNK_BYTES):
            chunks.append(b" " + text[start : start + _CHUNK_BYTES] + _PADDING)
            row_indexes.append(row)
    sizes = np.zeros((len(texts), len(model.dictionaries)))
    for column, content in enumerate(model.dictionaries.values()):
        compress = _build_compressor(content).compress
        np.add.at(
            sizes[:, column], row_indexes, [len(compress(chunk)) for chunk in chunks]
        )
    return sizes


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=_CHUNK_BYTES,
        dict_size=len(content),
        min_match=4,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _identify_batch(
    model: LanguageModel, min_margin: float, texts: pa.Array
) -> dict[str, pa.Array]:
    has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
        zero_copy_only=False
    )
    scorable = has_letter & bool(model.dictionaries)
    best_index, (score, margin) = np.zeros(len(texts), np.int64), np.zeros(
        (2, len(texts))
    )
    if scorable.any():
        sizes = compressed_sizes(texts.filter(scorable), model)
        sorted_sizes = np.sort(sizes, axis=1)
        best_index[scorable] = sizes.argmin(axis=1) + 1
        score[scorable] = 1 / np.exp2(sorted_sizes[:, :1] - sorted_sizes).sum(axis=1)
        margin[scorable] = (
            sorted_sizes[:, 1] / sorted_sizes[:, 0] - 1 if sizes.shape[1] > 1 else 1.0
        )
    languages = pa.array([UNDETERMINED, *model.dictionaries])
    rejected = ~scorable | (margin < min_margin)
    return {
        "best_lang": languages.take(best_index),
        "score": score,
        "margin": margin,
        "rejected": rejected,
        "lang_id": languages.take(np.where(rejected, 0, best_index)),
    }
