"""Tests that streams match batch results regardless of triggers, delivery order or crashes."""

import random
from collections import defaultdict

import pytest
from pyspark.errors import StreamingQueryException
from loanstream.errors import MissingProgressError
from loanstream.operators.loan_versions import status_changes
from loanstream.plans import streams
from loanstream.plans.expected import expand_sql, load_sql_statements
from loanstream.runtime.scratch import materialize
from loanstream.sources.topics import FolderTopic
from loanstream.streaming import customers
from loanstream.streaming.alerts import IncomeAlerts, LateMessages, RepeatBorrowers
from loanstream.streaming.customers import CustomerAlerts
from loanstream.streaming.ingest import LoanIngest
from loanstream.streaming.states import DedupTotals, DistinctBorrowers, StateTotals
from loanstream.streaming.timelines import (
    BatchLedger,
    BatchStateStats,
    PublisherSessions,
    SlidingFunding,
)
from loanstream.streaming.upsert import LatestLoans
from tests.builders import (
    FOOTER,
    publish_messages,
    collect_dicts,
    make_loan_line,
    make_message,
    collect_sorted_tuples,
)
from tests.comparing import run_sql
from tests.crashing import crash_after_trigger

JOBS = {
    "loan_stream_ingest": LoanIngest,
    "micro_batch_ledger": BatchLedger,
    "batch_state_stats": BatchStateStats,
    "latest_loan_upsert": LatestLoans,
    "stream_state_totals": StateTotals,
    "stream_sliding_funding": SlidingFunding,
    "stream_dedup_totals": DedupTotals,
    "stream_publisher_sessions": PublisherSessions,
    "stream_late_messages": LateMessages,
    "stream_income_alerts": IncomeAlerts,
    "stream_repeat_borrowers": RepeatBorrowers,
    "stream_customer_alerts": CustomerAlerts,
}


def run_with_crash_and_restart(job_factory, topic_dir, messages):
    """Publish three batches: crash the job on the second and publish the third before restart."""
    topic = FolderTopic(str(topic_dir), max_files_per_trigger=1)
    batch_size = len(messages) // 3
    publish_messages(topic_dir, messages[:batch_size])
    publish_messages(topic_dir, messages[batch_size : 2 * batch_size])
    crash_after_trigger(job_factory(), topic, 1)
    publish_messages(topic_dir, messages[2 * batch_size :])
    return job_factory().drain(topic)


def test_customer_alerts_fetch_statuses_only_for_loans_in_trigger(
    spark, tmp_path, monkeypatch
):
    def make_status_message(offset, loan_id, loan_status, **timestamps):
        return make_message(
            offset,
            make_loan_line(loan_id=loan_id, loan_status=loan_status),
            **timestamps,
        )

    def status_changes_spy(versions):
        materialized_df = materialize(versions)
        input_counts.append(materialized_df.count())
        return status_changes(materialized_df)

    topic = FolderTopic(str(tmp_path / "topic"))
    input_counts = []
    monkeypatch.setattr(customers, "status_changes", status_changes_spy)
    publish_messages(
        topic.path,
        [make_status_message(n, str(n), "Late", arrived=10) for n in range(3000)],
    )
    CustomerAlerts(spark, str(tmp_path / "out")).drain(topic)
    publish_messages(
        topic.path,
        [
            make_status_message(3000, "1234", "Late", arrived=20),
            make_status_message(3001, "1235", "Charged Off", arrived=20),
            make_status_message(3002, "7", "In Grace", arrived=20, created=9),
            make_status_message(3003, "007", "Late", arrived=20),
        ],
    )
    alerts_df = (
        CustomerAlerts(spark, str(tmp_path / "out"))
        .drain(topic)
        .filter("msg_offset >= 3000")
    )
    assert collect_sorted_tuples(alerts_df, "loan_id", "previous_status") == [
        ("007", None),
        ("1235", "Late"),
    ]
    assert input_counts == [3000, 4 + 3]


def test_distinct_estimates_merge_across_triggers_and_states(spark, tmp_path):
    rng = random.Random(0)
    loans = [
        (
            rng.choice(["IL", "il", "CA", ""]),
            str(rng.randrange(6_000)),
            rng.choice(["", "1", "01"]),
        )
        for _ in range(9_000)
    ] + [("XX", "", "")]
    messages = [
        make_message(
            offset, make_loan_line(address_state=state, loan_id=loan_id, member=member)
        )
        for offset, (state, loan_id, member) in enumerate(loans)
    ]
    result_df = run_with_crash_and_restart(
        lambda: DistinctBorrowers(spark, str(tmp_path / "out")),
        tmp_path / "topic",
        messages,
    )
    ids_by_state = defaultdict(list)
    for state, *ids in loans:
        ids_by_state[state.upper()].append(ids)
        ids_by_state[None].append(ids)
    estimates = {row["state"]: row for row in collect_dicts(result_df)}
    assert estimates.keys() == ids_by_state.keys()
    for state, records in ids_by_state.items():
        loan_count, member_count = (len(set(ids) - {""}) for ids in zip(*records))
        assert estimates[state]["record_count"] == len(records)
        assert estimates[state]["distinct_loans"] == pytest.approx(loan_count, rel=0.03)
        assert estimates[state]["distinct_members"] == member_count


def test_distinct_estimates_on_stored_topic_are_within_tolerance(spark, data_dir):
    exact_counts = run_sql(
        data_dir,
        expand_sql(
            "SELECT state, count(*), count(DISTINCT nullif(loan_id, '')), "
            "count(DISTINCT nullif(member, '')) FROM topic_records GROUP BY ROLLUP (state)"
        ),
    )
    rows = collect_sorted_tuples(streams.approx_distinct_borrowers(spark, data_dir))
    estimates = {row[0]: row[1:] for row in rows}
    assert len(estimates) == exact_counts.num_rows
    for state, record_count, *distinct_counts in (
        row.values() for row in exact_counts.to_pylist()
    ):
        assert estimates[state] == (
            record_count,
            *(pytest.approx(n, rel=0.03) for n in distinct_counts),
        )


def test_late_records_are_routed_to_side_table(spark, tmp_path):
    publish_messages(
        tmp_path / "topic",
        [
            make_message(0, make_loan_line(), arrived=600, created=0),
            make_message(1, make_loan_line(), arrived=600.000001, created=0),
            make_message(2, FOOTER, arrived=9_000, created=0),
        ],
    )
    job = SlidingFunding(spark, str(tmp_path / "out"))
    windows_df = job.drain(FolderTopic(str(tmp_path / "topic")))
    assert collect_sorted_tuples(windows_df, "record_count") == [(1,)] * 5
    assert collect_sorted_tuples(job.too_late.read(), "msg_offset", "msg_value") == [
        (1, make_loan_line())
    ]


def test_records_without_loan_id_are_quarantined(spark, tmp_path):
    messages = [
        make_message(0, make_loan_line(loan_id=" ")),
        make_message(1, make_loan_line(loan_id="7")),
    ]
    publish_messages(tmp_path / "topic", messages)
    job = LatestLoans(spark, str(tmp_path / "out"))
    assert collect_sorted_tuples(
        job.drain(FolderTopic(str(tmp_path / "topic"))), "loan_id"
    ) == [("7",)]
    assert collect_sorted_tuples(job.without_id.read(), "msg_offset") == [(0,)]


def test_late_message_job_fails_on_out_of_order_offsets(spark, tmp_path):
    publish_messages(tmp_path / "topic", [make_message(5, "", created=500)])
    publish_messages(tmp_path / "topic", [make_message(4, "", created=0)])
    with pytest.raises(StreamingQueryException, match="offset order"):
        LateMessages(spark, str(tmp_path / "out")).drain(
            FolderTopic(str(tmp_path / "topic"), max_files_per_trigger=1)
        )


def test_job_fails_when_output_exists_without_checkpoint(spark, tmp_path):
    publish_messages(tmp_path / "topic", [make_message(0, make_loan_line())])
    topic = FolderTopic(str(tmp_path / "topic"))
    BatchLedger(spark, str(tmp_path / "out")).drain(topic)
    (tmp_path / "out" / "progress").rename(tmp_path / "mislaid")
    with pytest.raises(MissingProgressError):
        BatchLedger(spark, str(tmp_path / "out")).drain(topic)


def test_job_leaves_session_settings_unchanged(spark, tmp_path):
    (tmp_path / "topic").mkdir()
    original_conf = spark.conf.getAll
    job = DedupTotals(spark, str(tmp_path / "out"))
    assert job.drain(FolderTopic(str(tmp_path / "topic"))).isEmpty()
    assert spark.conf.getAll == original_conf
