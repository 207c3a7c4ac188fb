"""Running aggregates by address state, kept in Spark's state store and written on every trigger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    sha2,
    struct,
    unhex,
    when,
)

from loanstream.functions.numbers import sum_counts, total
from loanstream.functions.text import normalize_category
from loanstream.operators.parsing import parse_loans
from loanstream.operators.totals import (
    FUNDING_FIELDS,
    with_funded_amount,
    aggregate_by_state,
)
from loanstream.schema import TOTAL
from loanstream.streaming.job import LARGE_STATE_SETTINGS, StreamJob
from loanstream.streaming.tables import MergedTable, merge_by_aggregation, merge_by_max

# 2**14 registers give a standard error of 0.8% and use 8 KiB per sketch.
_HLL_PRECISION = 14


class StateTotals(StreamJob):
    """Maintain a running record count and funded total per state, without archiving the loans."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.totals = MergedTable(
            self.output / "totals",
            f"state string, record_count bigint, funded_total {TOTAL}, bad_amount_count bigint, "
            "last_arrived_at timestamp",
            merge_by_max("state", "record_count"),
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        loans = parse_loans(messages, "msg_value", FUNDING_FIELDS)
        return aggregate_by_state(
            loans, extra=[F.max("arrived_at").alias("last_arrived_at")]
        )

    def process(self, df: DataFrame, trigger_id: int) -> None:
        self.totals.add(df, trigger_id)

    def result(self) -> DataFrame:
        """Return one row per state with at least one record."""
        return self.totals.read()


class DistinctBorrowers(StreamJob):
    """Estimate distinct loan and member counts per state using mergeable HyperLogLog sketches."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.sketches = MergedTable(
            self.output / "sketches",
            "state string, record_count bigint, loans binary, members binary",
            merge_by_max("state", "record_count"),
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        records = parse_loans(
            messages, "msg_value", ("address_state", "loan_id", "member")
        )
        # HLL sketches ignore empty strings, so blank IDs do not need to be filtered out.
        return records.groupBy(normalize_category("address_state").alias("state")).agg(
            count("*").alias("record_count"),
            hll_sketch_agg("loan_id", _HLL_PRECISION).alias("loans"),
            hll_sketch_agg("member", _HLL_PRECISION).alias("members"),
        )

    def process(self, df: DataFrame, trigger_id: int) -> None:
        self.sketches.add(df, trigger_id)

    def result(self) -> DataFrame:
        """Return one row per state, plus a grand total row with a null state."""
        by_state_df = self.sketches.read()
        overall_df = by_state_df.agg(
            sum_counts("record_count").alias("record_count"),
            hll_union_agg("loans").alias("loans"),
            hll_union_agg("members").alias("members"),
        )
        return by_state_df.unionByName(overall_df, allowMissingColumns=True).select(
            "state",
            "record_count",
            hll_sketch_estimate("loans").alias("distinct_loans"),
            hll_sketch_estimate("members").alias("distinct_members"),
        )


class DedupTotals(StreamJob):
    """Compute per-state totals over deduplicated lines, regardless of when duplicates arrive.

    The state store keeps a SHA-256 digest per line on disk, so a trigger's cost depends only on
    its own input. ``dropDuplicates`` would shuffle all copies of a line to one task and lose the
    duplicate count. A single grouping-sets aggregation avoids both problems: its per-line rows
    identify new lines, and its per-state rows hold the totals including duplicates.
    """

    output_mode = "update"
    settings = LARGE_STATE_SETTINGS

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.totals = MergedTable(
            self.output / "totals",
            f"state string, distinct_count bigint, funded_total {TOTAL}, "
            f"with_repeats struct<record_count bigint, funded {TOTAL}>",
            merge_by_aggregation("state", with_repeats=F.max),
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        # In a streaming query, current_timestamp() is the trigger time and is stable on replay.
        loans = with_funded_amount(
            parse_loans(messages, "msg_value", FUNDING_FIELDS)
        ).select(
            normalize_category("address_state").alias("state"),
            unhex(sha2("msg_value", 256)).alias("digest"),
            "funded_amount",
            current_timestamp().alias("trigger_time"),
        )
        return loans.groupingSets(
            [["state"], ["state", "digest"]], "state", "digest"
        ).agg(
            count("*").alias("record_count"),
            total("funded_amount").alias("funded"),
            F.max("funded_amount").alias("line_amount"),
            (F.min("trigger_time") == F.max("trigger_time")).alias("first_seen_now"),
        )

    def process(self, df: DataFrame, trigger_id: int) -> None:
        is_state_row = col("digest").isNull()
        is_new_line = ~is_state_row & col("first_seen_now")
        raw_totals = struct(
            *(
                F.max(when(is_state_row, col(name)))
                for name in ("record_count", "funded")
            )
        )
        updates = df.groupBy("state").agg(
            count_if(is_new_line).alias("distinct_count"),
            total(when(is_new_line, col("line_amount"))).alias("funded_total"),
            raw_totals.alias("with_repeats"),
        )
        self.totals.add(updates, trigger_id)

    def result(self) -> DataFrame:
        """Return each state's count and funded total for distinct lines and for duplicates."""
        raw_totals = col("with_repeats")
        return self.totals.read().select(
            "state",
            "distinct_count",
            (raw_totals.record_count - col("distinct_count")).alias("repeat_count"),
            "funded_total",
            (raw_totals.funded - col("funded_total"))
            .cast(TOTAL)
            .alias("repeated_funded"),
        )
