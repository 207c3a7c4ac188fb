"""Mix sources to target weights on a low-discrepancy schedule, using only DataFrame operations.

Each source's documents are reshuffled for every epoch, concatenated and split into blocks with a
fixed word count. Slot k of the schedule is assigned to the source whose cumulative weight interval
contains the k-th van der Corput point, and a source's n-th slot holds its n-th block. Any range of
the schedule therefore approximates the target mix, and the full schedule matches it to the word.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    regexp_count,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    try_divide,
    xxhash64,
)

from loanstream.llm.words import WORD_PATTERN
from loanstream.llm.workers import transform_isolated_columns, sanitise_text
from loanstream.operators.scans import block_scan, position_block, sum_before
from loanstream.runtime.scratch import (
    broadcast_if_small,
    materialize,
    materialize_with_count,
)

MAX_SOURCES = 100_000

_STRETCH_WORDS = 1 << 23


@dataclass(frozen=True)
class MixConfig:
    """Settings to sample ``total_share`` of all words, with at most ``max_epochs`` per source."""

    total_share: float = 1.0
    max_epochs: int = 2
    block_words: int = 2048
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix of sources.

    - ``sources``: each ``source`` with its ``source_no``, ``source_size``, ``weight``, ``target``.
    - ``documents``: each input row's ``doc_id``, ``size`` in words, ``source_no`` and ``row_no``.
    - ``schedule``: the document spans in each ``slot``, ordered by ``position``. A span starts at
      ``first_word`` and has length ``words``. Slot numbers are increasing but not consecutive.
    """

    sources: DataFrame
    documents: DataFrame
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return each document with its source's size and target, ``taken`` words and ``slots``."""
        doc_totals = self.schedule.groupBy("row_no").agg(
            F.sum("words").alias("taken"),
            sort_array(collect_set("slot")).alias("slots"),
        )
        targets = broadcast(self.sources.select("source_no", "source_size", "target"))
        usage = self.documents.join(doc_totals, "row_no", "left").fillna(0, ["taken"])
        return usage.withColumn("slots", coalesce("slots", array())).join(
            targets, "source_no"
        )


def cyclic_weights(*weights: float) -> Column:
    """Assign weights round-robin to the sources, sorted by code point with null last."""
    return lit([float(weight) for weight in weights])[col("source_no") % len(weights)]


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Column:
    """Look up each source's weight by name, falling back to ``default``."""
    lookup = map_from_arrays(
        lit(list(weights)), lit([float(w) for w in weights.values()])
    )
    return coalesce(lookup[col("source")], lit(default))


def plan_mix(
    docs: DataFrame, weight: Column, config: MixConfig = MixConfig()
) -> MixPlan:
    """Build a deterministic mix plan for documents with a ``source`` column.

    Null is treated as a regular source. Null or empty texts have size 0 and are never sampled, and
    long texts span several blocks. Every row is a separate document, including duplicates and rows
    with a null id. Each epoch is ordered by a hash of the seed, the epoch and the row; ties, such
    as duplicates, keep their input order. Other columns are ignored, and empty input produces an
    empty plan. Raises `ValueError` if there are more than `MAX_SOURCES` sources.
    """
    doc_sizes, row_count = materialize_with_count(
        docs.select(
            "doc_id",
            col("source").cast("string"),
            regexp_count(sanitise_text(), lit(WORD_PATTERN)).cast("long").alias("size"),
            _fingerprint().alias("fingerprint"),
            monotonically_increasing_id().alias("row_no"),
        )
    )
    sizes, source_count = materialize_with_count(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    if source_count > MAX_SOURCES:
        raise ValueError(
            f"{source_count} sources are more than the limit of {MAX_SOURCES}"
        )
    sources = materialize(
        _with_quotas(_with_targets(sizes, weight, config), config.block_words)
    )
    source_lookup = broadcast_if_small(
        sources.select(col("source").alias("name"), "source_no")
    )
    same_source = col("source").eqNullSafe(col("name"))
    documents = doc_sizes.join(source_lookup, same_source).drop("name", "source")
    spans = _block_spans(documents, sources, row_count, config)
    schedule = spans.join(_ranked_slots(sources, source_count), ["source_no", "block"])
    return MixPlan(sources, documents, schedule)


def mix_documents(
    docs: DataFrame, weight: Column, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return one row per document and epoch sampled by `plan_mix`, in schedule order.

    Documents are ordered by the position of their first word, so any range of rows approximates the
    target mix. A document that crosses its source's target is kept whole if at least half of it is
    scheduled. Rows without words are dropped, long texts are not split, and the input columns are
    preserved. Null ids are treated like any other id. Rows with the same id, source and text are
    deduplicated, and the remaining row is emitted at all of their scheduled positions.
    """
    plan = plan_mix(docs, weight, config)
    position = F.min(col("slot") * config.block_words + col("position")).alias("place")
    samples = plan.schedule.groupBy("row_no", "epoch").agg(
        position, F.sum("words").alias("words")
    )
    selected = samples.join(plan.documents, "row_no").filter("2 * words >= size")
    positions, count = materialize_with_count(
        selected.select(_document_key().alias("identity"), "place")
    )
    if not count:
        return docs.limit(0)
    end = positions.agg(F.max("place")).first()[0] + 1
    has_duplicates = (
        not plan.documents.groupBy(_document_key())
        .count()
        .filter("count > 1")
        .isEmpty()
    )

    def order_by_schedule(df: DataFrame) -> DataFrame:
        keyed = df.withColumn("fingerprint", _fingerprint()).withColumn(
            "identity", _document_key()
        )
        deduplicated = keyed.dropDuplicates(["identity"]) if has_duplicates else keyed
        # Positions grow with the corpus but are narrow. A shuffle hash join avoids sorting texts.
        scheduled = deduplicated.join(positions.hint("shuffle_hash"), "identity")
        # Positions are evenly distributed, so fixed-width range partitions need no sampling pass.
        partition_id = floor(col("place") / _STRETCH_WORDS).cast("int")
        partitioned = scheduled.repartitionById(
            math.ceil(end / _STRETCH_WORDS), partition_id
        )
        return partitioned.sortWithinPartitions("place")

    return transform_isolated_columns(
        docs, ["doc_id", "text", "source"], order_by_schedule
    )


def van_der_corput(index: Column, bits: int) -> Column:
    """Reverse the bits of ``index`` to get its van der Corput point, scaled by 2 ** ``bits``."""
    reversed_bits = (
        shiftleft(shiftright(index, bit).bitwiseAND(1), bits - 1 - bit)
        for bit in range(bits)
    )
    return reduce(lambda acc, x: acc.bitwiseOR(x), reversed_bits)


def _fingerprint() -> Column:
    return xxhash64("source", col("source").isNull(), "text")


def _document_key() -> Column:
    return struct("doc_id", "fingerprint")


def _with_targets(sizes: DataFrame, weight: Column, config: MixConfig) -> DataFrame:
    """Allocate the word budget by weight, redistributing the shortfall of capped sources.

    Uses water-filling: with sources sorted by cap / weight, capping the first n gives a candidate
    level, in words per unit of weight, for the rest. The final level is the highest candidate.
    """
    source_no = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weighted = sizes.withColumn("source_no", source_no).withColumn("weight", weight)
    cap = col("source_size") * config.max_epochs
    global_window = Window.partitionBy()
    saturation_window = Window.orderBy(
        try_divide(cap, "weight").asc_nulls_last(), "source_no"
    )
    capped_words = F.sum(cap).over(saturation_window) - cap
    remaining_weight = F.sum("weight").over(
        Window.orderBy(try_divide(cap, "weight").desc_nulls_first(), desc("source_no"))
    )
    budget = F.sum("source_size").over(global_window) * config.total_share
    with_level = weighted.withColumn(
        "level", try_divide(budget - capped_words, remaining_weight)
    )
    level = coalesce(F.max("level").over(global_window), lit(0.0))
    return with_level.withColumn("target", least(cap, level * col("weight"))).drop(
        "level"
    )


def _with_quotas(sources: DataFrame, block_words: int) -> DataFrame:
    """Add each source's integer word quota and its interval of points, one point per block."""
    num_blocks = ceil(col("quota") / block_words)
    end = F.sum(num_blocks).over(Window.orderBy("source_no"))
    quotas = sources.withColumn("quota", F.round("target").cast("long"))
    return quotas.withColumns({"first_point": end - num_blocks, "end_point": end})


def _ranked_slots(sources: DataFrame, source_count: int) -> DataFrame:
    """Return each ``slot`` with its ``source_no`` and its rank within that source as ``block``."""
    num_points = sources.agg(F.max("end_point")).first()[0] or 0
    bits = max(num_points.bit_length(), 1)
    bin_width = num_points // max(source_count, 1) + 1
    point = col("point")

    def to_bin(position: Column) -> Column:
        return floor(position / bin_width)

    # Fixed-width bins turn the range join into an equi-join with about two rows per source.
    bins = explode(sequence(to_bin(col("first_point")), to_bin(col("end_point"))))
    intervals = sources.select(
        "source_no", "first_point", "end_point", bins.alias("cell")
    )
    slots = (
        sources.sparkSession.range(1 << bits)
        .select(col("id").alias("slot"), van_der_corput(col("id"), bits).alias("point"))
        .withColumn("cell", to_bin(point))
        .join(broadcast(intervals), "cell")
        .filter((col("first_point") <= point) & (point < col("end_point")))
        .select("source_no", "slot")
    )
    scan_block = position_block("slot", 1 << (bits + 1) // 2)
    ranked = block_scan(
        slots, ["source_no"], ["slot"], scan_block, rank=sum_before(lit(1))
    )
    return ranked.withColumnRenamed("rank", "block")


def _block_spans(
    documents: DataFrame, sources: DataFrame, row_count: int, config: MixConfig
) -> DataFrame:
    """Split each document into one span per ``block`` of its source that it overlaps."""
    quotas = broadcast(
        sources.filter("quota > 0").select("source_no", "source_size", "quota")
    )
    last_epoch = ceil(col("quota") / col("source_size")) - 1
    samples = (
        documents.filter("size > 0")
        .join(quotas, "source_no")
        .withColumn("epoch", explode(sequence(lit(0), last_epoch)))
        .withColumn(
            "draw", xxhash64(lit(config.seed), "epoch", "doc_id", "fingerprint")
        )
    )
    scan_block = shiftright("draw", 63 - row_count.bit_length() // 2)
    with_offsets = block_scan(
        samples,
        ["source_no", "epoch"],
        ["draw", "row_no"],
        scan_block,
        before=sum_before(col("size")),
    )
    begin = col("epoch") * col("source_size") + col("before")
    end = least(begin + col("size"), col("quota"))
    block_words = config.block_words
    blocks = explode(
        sequence(floor(begin / block_words), floor((end - 1) / block_words))
    )
    block_begin = col("block") * block_words
    span_begin = greatest(begin, block_begin)
    return (
        with_offsets.filter(begin < end)
        .withColumn("block", blocks)
        .select(
            "source_no",
            "block",
            (span_begin - block_begin).alias("position"),
            "doc_id",
            "row_no",
            "epoch",
            (span_begin - begin).alias("first_word"),
            (least(end, block_begin + block_words) - span_begin).alias("words"),
        )
    )
