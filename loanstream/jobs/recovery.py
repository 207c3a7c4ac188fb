"""Recovery jobs that archive loans the stream missed, skipped or rejected.

Each job deduplicates against the archive by message partition and offset, so the jobs are
idempotent and can safely process overlapping messages.
"""

from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
)

from loanstream.operators.file_repair import reread_as_csv
from loanstream.operators.offsets import (
    build_offset_predicate,
    filter_from_offsets,
    get_committed_offsets,
)
from loanstream.operators.parsing import (
    classify_lines,
    drop_unparsed,
    parse_loans,
    find_rejected_lines,
)
from loanstream.operators.runs import find_missed_messages
from loanstream.operators.totals import with_batch_id, sum_state_funding
from loanstream.runtime.folders import Folder
from loanstream.runtime.scratch import broadcast_if_small, materialize
from loanstream.schema import (
    COMMIT_SCHEMA,
    DEFAULT_STATE,
    LOAN_COLUMNS,
    MESSAGE_KEY,
    REJECT_SCHEMA,
)
from loanstream.sources.archive import Archive
from loanstream.sources.topics import Topic

INGEST_GROUP = "loan-ingest"

_MAX_PUSHDOWN_PARTITIONS = 128
_REJECT_COLUMNS = (*MESSAGE_KEY, "arrived_at", "msg_value", "reason")


def quarantine_rejects(messages: DataFrame, quarantine: Folder) -> DataFrame:
    """Quarantine each rejected message once, with its reason, and return the full table."""
    _append_new_rejects(find_rejected_lines(messages, "msg_value"), quarantine)
    return read_quarantine(quarantine)


def read_quarantine(quarantine: Folder) -> DataFrame:
    """Read the rejected messages quarantined by a recovery job or by ingestion."""
    return quarantine.read(REJECT_SCHEMA)


def recover_rejects(
    rejects: DataFrame, archive: Archive, quarantine: Folder
) -> DataFrame:
    """Reparse rejects as strict CSV, archive the valid loans and quarantine the rest.

    Returns the recovered loans with their original rejection reason.
    """
    reparsed = materialize(
        with_batch_id(reread_as_csv(rejects.select(*_REJECT_COLUMNS)))
    )
    recovered = reparsed.filter("recovered")
    archive.add_missing(recovered, "recovered")
    _append_new_rejects(reparsed.filter(~col("recovered")), quarantine)
    return recovered.select(*MESSAGE_KEY, "reason", *LOAN_COLUMNS)


def backfill_downtime(
    messages: DataFrame, runs: DataFrame, archive: Archive
) -> DataFrame:
    """Archive loans that arrived during consumer downtime, and return them with ``resumed_at``."""
    missed = with_batch_id(
        parse_loans(find_missed_messages(messages, runs), "msg_value")
    )
    loans = materialize(
        missed.select("batch_id", *MESSAGE_KEY, "resumed_at", *LOAN_COLUMNS)
    )
    archive.add_missing(loans, "backfill")
    return loans.drop("batch_id")


def replay(
    topic: Topic,
    commits: DataFrame,
    archive: Archive,
    commit_log: Folder,
    consumer_group: str = INGEST_GROUP,
    state: str = DEFAULT_STATE,
) -> DataFrame:
    """Archive records starting at a consumer group's committed offsets, then commit new offsets.

    The starting offsets are the latest in ``commits`` or written to ``commit_log`` by previous
    replays. Returns one row per partition with its start offset, totals and next offset.
    """
    all_commits = commits.unionByName(commit_log.read(COMMIT_SCHEMA))
    group_commits = all_commits.filter(col("group_name") == consumer_group)
    committed_offsets = broadcast_if_small(
        get_committed_offsets(group_commits).drop("group_name")
    )
    # Safe to collect: a topic has at most a few thousand partitions.
    start_offsets = dict(
        committed_offsets.select("partition_id", "next_offset").dropna().collect()
    )
    messages = topic.read(commits.sparkSession, start_offsets)
    pushdown_predicate = build_offset_predicate(
        dict(islice(start_offsets.items(), _MAX_PUSHDOWN_PARTITIONS))
    )
    pending_messages = filter_from_offsets(
        messages.filter(pushdown_predicate), committed_offsets
    )
    classified = classify_lines(with_batch_id(pending_messages), "msg_value")
    replayed = materialize(
        classified.select("batch_id", *MESSAGE_KEY, "reason", *LOAN_COLUMNS)
    )
    archive.add_missing(drop_unparsed(replayed), "replay")

    partitions = topic.partition_ids(replayed).join(
        committed_offsets, "partition_id", "left"
    )
    summary = materialize(_replay_summary(replayed, partitions, state))
    # The new commit must sort after the previous one, even with clock skew.
    min_commit_time = timestamp_micros(unix_micros("committed_at") + 1)
    new_commits = summary.filter("message_count > 0").select(
        "partition_id",
        lit(consumer_group).alias("group_name"),
        "next_offset",
        greatest(current_timestamp(), min_commit_time).alias("committed_at"),
    )
    commit_log.append(new_commits)
    return summary.drop("committed_at")


def _replay_summary(
    replayed: DataFrame, partitions: DataFrame, state: str
) -> DataFrame:
    partition_stats = replayed.groupBy("partition_id").agg(
        count("*").alias("message_count"),
        count_if(col("reason").isNull()).alias("record_count"),
        sum_state_funding(state),
        (F.max("msg_offset") + 1).alias("end_offset"),
    )
    metric_columns = ("message_count", "record_count", "funded_total")
    return partitions.join(partition_stats, "partition_id", "left").select(
        "partition_id",
        col("next_offset").alias("start_offset"),
        *(coalesce(name, lit(0)).alias(name) for name in metric_columns),
        coalesce("end_offset", "next_offset").alias("next_offset"),
        "committed_at",
    )


def _append_new_rejects(rejects: DataFrame, quarantine: Folder) -> None:
    new_rejects = rejects.join(
        read_quarantine(quarantine), list(MESSAGE_KEY), "left_anti"
    )
    quarantine.append(new_rejects.select(*_REJECT_COLUMNS))
