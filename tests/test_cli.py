"""End-to-end CLI tests, from publishing a file to reading the archive."""

import pytest

from loanstream.cli import build_parser, main
from loanstream.schema import RUN_SCHEMA
from tests.builders import (
    FOOTER,
    make_header_line,
    make_loan_fields,
    make_loan_line,
    write_parquet,
)


@pytest.fixture
def run(spark, capsys, tmp_path):
    def run_command(command):
        main(command.format(tmp_path).split())
        return capsys.readouterr().out

    spaced_line = ", ".join(make_loan_fields())
    lines = [
        make_header_line(),
        make_loan_line(),
        make_loan_line(address_state="CA"),
        spaced_line,
        FOOTER,
    ]
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "loans.csv").write_text("\n".join(lines))
    return run_command


def test_publish_to_archive_end_to_end(run, tmp_path):
    assert "$9500.00" in run("totals {0}/files --state ca")
    run("publish {0}/files --folder {0}/topic")
    assert "$9500.00" in run("ingest {0}/out --folder {0}/topic --max-files 1 --drain")
    run("verify {0}/out")
    assert run("preview {0}/out/loans").count("36 months") == 2

    assert "short" in run("recover {0}/out/rejects {0}/out/loans {0}/still_rejected")
    write_parquet(tmp_path / "runs.parquet", [], RUN_SCHEMA)
    run("backfill {0}/runs.parquet {0}/out/loans --folder {0}/topic")
    run("replay {0}/commits {0}/out/loans --folder {0}/topic")
    assert "$19000.00" in run("report {0}/out/loans").splitlines()[-3]
    assert "19000.00" in run("compact {0}/out/loans {0}/compacted")
    assert "19000.00" in run("compact-days {0}/out/loans --before 9999-01-01")
    assert "/load=trigger-0" in run("replaced {0}/out/loans")
    assert "parquet" not in run("damaged {0}/out/loans")
    assert "failed_columns" in run("validate {0}/out/loans {0}/typed")
    alerts = run("watch-incomes {0}/out/loans {0}/alerts --folder {0}/topic --drain")
    assert "income_limit" in alerts
    assert "CA" in run("watch state-totals {0}/totals --folder {0}/topic --drain")


def test_files_are_ingested_without_a_broker(run):
    assert "19000.00" in run("ingest-files {0}/files {0}/out --parser csv --drain")


def test_query_command_saves_results(run, spark, data_dir, tmp_path):
    run(f"query {data_dir} state_funding_totals --save {{0}}/totals")
    assert spark.read.parquet(str(tmp_path / "totals")).count() > 1


def test_ingest_requires_kafka_or_folder_source():
    parser = build_parser()
    assert (
        parser.parse_args("ingest out --kafka broker:9092 loans".split()).interval == 20
    )
    with pytest.raises(SystemExit):
        parser.parse_args(["ingest", "out"])
