"""Ingest loan files from a landing directory, without a broker."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from loanstream.operators.parsing import (
    SPLIT,
    LineFormat,
    classify_lines,
    drop_unparsed,
    filter_rejected,
)
from loanstream.operators.totals import aggregate_lines, with_batch_id
from loanstream.runtime.scratch import cached
from loanstream.schema import DEFAULT_STATE, LOAN_COLUMNS, TOTAL
from loanstream.sources.archive import Archive
from loanstream.streaming.job import StreamJob
from loanstream.streaming.tables import MergedTable, TriggerLog, merge_by_aggregation

_LOAD_PREFIX = "files-"
_REJECT_SCHEMA = "file_id bigint, line string, reason string"
_FILE_STATS_SCHEMA = (
    "file_id bigint, line_count bigint, record_count bigint, state_count bigint, "
    f"funded_total {TOTAL}"
)


class FileIngest(StreamJob):
    """Archive each file in a `LandingFolder` once, and record its statistics for one state.

    A file's loans are written to the batch in which it arrived, under ``loans`` unless ``archive``
    overrides the path. Rejected lines go to ``rejects`` and statistics to ``file_stats``.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        state: str = DEFAULT_STATE,
        archive: str | None = None,
        line_format: LineFormat = SPLIT,
    ) -> None:
        super().__init__(spark, output)
        self.state = state
        self.line_format = line_format
        self.archive = Archive(spark, archive or f"{self.output}/loans")
        self.rejects = TriggerLog(self.output / "rejects", _REJECT_SCHEMA)
        self.figures = MergedTable(
            self.output / "file_stats",
            _FILE_STATS_SCHEMA,
            merge_by_aggregation("file_id"),
        )

    def has_output(self) -> bool:
        return super().has_output() or self.archive.has_load(_LOAD_PREFIX)

    def prepare(self, messages: DataFrame) -> DataFrame:
        classified = classify_lines(
            with_batch_id(messages), "line", line_format=self.line_format
        )
        rejected_text = when(col("reason").isNotNull(), col("line")).alias("line")
        return classified.select(
            "batch_id", "file_id", "reason", rejected_text, *LOAN_COLUMNS
        )

    def process(self, rows: DataFrame, trigger_id: int) -> None:
        load_id = f"{_LOAD_PREFIX}{trigger_id}"
        with cached(rows):
            # Only completed loads are compacted, so a replayed trigger can skip a compacted load.
            if not (self.may_repeat and self.archive.has_compacted(load_id)):
                self.archive.write(drop_unparsed(rows), load_id)
            self.rejects.write(filter_rejected(rows), trigger_id)
            self.figures.add(aggregate_lines(rows, ["file_id"], self.state), trigger_id)

    def result(self) -> DataFrame:
        """Return per-file line and record counts, and the state's record count and funded total."""
        return self.figures.read()
