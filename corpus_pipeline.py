"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is materialized to Parquet before the next reads it, so losing an executor reruns one
task instead of recomputing upstream stages. Every stage handles text of any length without
truncation and returns empty output for empty input. All stages except the last preserve their
input columns, regardless of column names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from loanstream.llm import line_rules, minhash, mixing, packing, toxicity
from loanstream.llm.queries import (
    MIX_CONFIG,
    SOURCE_WEIGHTS,
    TOKENIZER,
    read_corpus_table,
)
from loanstream.llm.tokens import Encoder
from loanstream.runtime.scratch import materialize


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and drop documents that fail the quality rules.

    Null and empty texts are dropped. Documents exactly at a threshold, null ids and duplicate rows
    are kept.
    """
    cleaned_df = line_rules.clean_documents(docs)
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn("n_chars", length("text").cast("long"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score at or above their language's toxicity threshold.

    Null text is scored as empty. Rows with a null id or language and duplicate rows are also scored.
    """
    return toxicity.drop_toxic(docs, read_corpus_table(spark, sf_dir, "labels"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents sharing at least 80% of their 5-word shingles, keeping the lowest id.

    Rows with no words or no id are kept. Among rows with the same id, the minimum text is kept.
    """
    return minhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and interleave documents so that the source weights hold throughout the output.

    Rows with no words are dropped. A null source is treated as its own source, and duplicate rows
    count as separate documents.
    """
    return mixing.mix_documents(
        docs, mixing.cyclic_weights(*SOURCE_WEIGHTS), MIX_CONFIG
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids and position in a 2048-token sequence.

    Every row is packed with nearby rows in the mix, and null text is treated as empty. ``row_no``
    distinguishes duplicates, and no sequence contains a chunk twice. Other columns are dropped.
    """
    return packing.pack_documents(docs, Encoder.from_file(TOKENIZER, 0))


STAGES = [
    ("quality_rules", clean_lines),
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
