"""Queries that run each operator on a full table with its production parameters.

The data directory contains the ``documents``, ``labels`` and ``embeddings`` Parquet tables.
Classifiers exclude one fold, marked ``held_out``, from training so it can be used for evaluation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2, size

from loanstream.llm import (
    language,
    line_rules,
    minhash,
    mixing,
    packing,
    quality,
    toxicity,
)
from loanstream.llm.collocations import mine_collocations
from loanstream.llm.embedding_dedup import cluster_similar_vectors
from loanstream.llm.learning import in_fold
from loanstream.llm.secret_scan import (
    BASE_PATTERNS,
    filter_findings_by_kind,
    scan_secrets,
    format_spans,
)
from loanstream.llm.shingles import SimilarityConfig
from loanstream.llm.token_files import TokenFiles, ids_checksum
from loanstream.llm.tokens import Encoder
from loanstream.runtime.scratch import create_scratch_folder
from loanstream.sources.tables import table_path

TOKENIZER = "word_bpe_49k.json"
SOURCE_WEIGHTS = (3, 1, 2)
MIX_CONFIG = mixing.MixConfig(total_share=1.5, max_epochs=2)
QUALITY_THRESHOLD = 0.3


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, table_name))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and checksum."""
    docs = read_corpus_table(spark, data_dir)
    capacity = packing.SequenceCapacity()
    pieces_df = packing.split_into_pieces(
        docs, Encoder.from_file(TOKENIZER, 0), capacity.longest_piece
    )
    checksums_df = pieces_df.withColumn("ids_crc32", crc32("token_ids")).drop(
        "token_ids"
    )
    return packing.pack_pieces(checksums_df, packing.shard_count(docs), capacity).drop(
        "row_no"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score toxicity, thresholded at 0.5 for ``predicted`` and per language for ``flagged``."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(5, 0)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    model = toxicity.fit_toxicity(docs, labels)
    thresholds = toxicity.calibrate_thresholds(model, docs, labels)
    predicted = (
        (col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted")
    )
    return toxicity.score_toxicity(docs, model, thresholds).select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "threshold", "flagged"
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and return each document's offset and checksum."""
    token_files = TokenFiles(spark, create_scratch_folder(spark, "tokens"))
    token_files.write(
        read_corpus_table(spark, data_dir), Encoder.from_file(TOKENIZER, 1)
    )
    return (
        token_files.read()
        .withColumn("ids_crc32", ids_checksum(spark))
        .drop("token_ids")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges at cosine similarity >= 0.9 and its connected component."""
    return cluster_similar_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), 0.9
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count, its slots in the mix and its source's target."""
    weights = mixing.cyclic_weights(*SOURCE_WEIGHTS)
    mix = mixing.plan_mix(read_corpus_table(spark, data_dir), weights, MIX_CONFIG)
    return mix.usage().select(
        "doc_id", "size", "source_size", "target", "taken", "slots"
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts, failed lines per rule, and whether it is kept."""
    texts_df = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return line_rules.assess_lines(texts_df).drop("text", "clean_text")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag low-margin predictions as ``rejected``."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(4, 2)
    model = language.fit_languages(docs.filter(~held_out))
    predicted = col("best_lang").alias("lang_pred")
    return language.identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), predicted, "score", "margin", "rejected"
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster using four-word shingles."""
    return minhash.find_near_duplicates(
        read_corpus_table(spark, data_dir), SimilarityConfig(4, 80)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it is at least 0.3."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(5, 0)
    model = quality.fit_quality(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    scored_df = quality.score_quality(docs, model)
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", predicted)


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2000 collocations per language with 2-5 words and at least 100 occurrences."""
    return mine_collocations(read_corpus_table(spark, data_dir))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a hash of its base spans, and all its spans."""
    secrets = col("secrets")

    def count_findings(kind: str) -> Column:
        return (
            size(filter_findings_by_kind(secrets, kind)).cast("long").alias(f"n_{kind}")
        )

    return scan_secrets(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *map(count_findings, BASE_PATTERNS),
        sha2(format_spans(filter_findings_by_kind(secrets, *BASE_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(secrets).alias("spans"),
        count_findings("literal"),
        count_findings("propagated"),
    )
