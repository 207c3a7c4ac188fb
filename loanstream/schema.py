"""Field positions in a raw loan line and schemas of the derived tables."""

# The nine archived fields and their 0-based positions in a loan line.
LOAN_POSITIONS = {
    "address_state": 23,
    "annual_income": 13,
    "funded_amt": 3,
    "grade": 8,
    "home_ownership": 12,
    "int_rate": 6,
    "loan_amt": 2,
    "policy_code": 51,
    "term": 5,
}
LOAN_COLUMNS = tuple(LOAN_POSITIONS)

# Fields used for monitoring and modelling but not stored in the archive.
DETAIL_POSITIONS = {
    "loan_id": 0,
    "member": 1,
    "job_title": 10,
    "issue_month": 15,
    "loan_status": 16,
    "debt_ratio": 24,
    "late_2y": 25,
    "inquiries_6m": 27,
    "public_records": 31,
    "revolving_use": 33,
    "principal_owed": 36,
    "principal_paid": 40,
    "interest_paid": 41,
    "late_fees": 42,
    "recoveries": 43,
    "recovery_fees": 44,
    "last_paid_month": 45,
}

# Text that marks a line as a file's header or footer.
HEADER_MARKER = "member_id"
FOOTER_MARKER = "Total amount funded in policy code"

MIN_FIELDS = 52
BATCH_SECONDS = 20
DEFAULT_STATE = "IL"

GRADES = ("A", "B", "C", "D", "E", "F", "G")
SHORT_TERM, LONG_TERM = TERMS = ("36 months", "60 months")

AMOUNT = "decimal(18,2)"
TOTAL = "decimal(28,2)"
GRAND_TOTAL = "decimal(38,2)"

MESSAGE_KEY = ("partition_id", "msg_offset")
LINE_KEY = ("file_id", "line_no")
WRITE_KEY = ("written_at", "batch_no")
ARCHIVE_COLUMNS = ("batch_no", "written_at", *LOAN_COLUMNS)

LOAN_SCHEMA = ", ".join(f"{name} string" for name in LOAN_COLUMNS)
MESSAGE_SCHEMA = (
    "partition_id bigint, msg_offset bigint, msg_key string, msg_value string, "
    "created_at timestamp, arrived_at timestamp"
)
REJECT_SCHEMA = "partition_id bigint, msg_offset bigint, arrived_at timestamp, msg_value string, reason string"
LINE_SCHEMA = "file_id bigint, line_no bigint, line string"
ARCHIVE_SCHEMA = f"batch_no bigint, written_at timestamp, {LOAN_SCHEMA}"
PAYLOAD_SCHEMA = (
    "capture_id bigint, key_bytes binary, value_bytes binary, arrived_at timestamp"
)
COMMIT_SCHEMA = (
    "partition_id bigint, group_name string, next_offset bigint, committed_at timestamp"
)
RUN_SCHEMA = "run_id bigint, started_at timestamp, stopped_at timestamp"
