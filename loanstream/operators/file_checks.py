"""Data quality checks on loan files: comma repair, parser mismatches, headers and footer totals."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    get,
    max_by,
    min_by,
    octet_length,
    regexp_extract,
    size,
    split,
    transform,
    when,
)

from loanstream.functions import tokens
from loanstream.functions.csv_fields import is_simply_quoted
from loanstream.functions.numbers import to_number, total
from loanstream.functions.text import clean_field, join_matching_names
from loanstream.operators.columns import with_columns_evaluated_once
from loanstream.operators.parsing import CSV, classify_lines, parse_loans
from loanstream.schema import (
    FOOTER_MARKER,
    GRAND_TOTAL,
    HEADER_MARKER,
    LINE_KEY,
    LOAN_COLUMNS,
    LOAN_POSITIONS,
)

_FOOTER = rf"(?s)\A{FOOTER_MARKER} ([0-9]+):(.*)\z"


def may_be_header(line: Column) -> Column:
    """Check whether the line contains the header marker, ignoring quotes and percent signs."""
    # The marker's underscore is followed by its next letter or by an ignored character. Checking
    # for those pairs first short-circuits the regex for most lines.
    is_candidate = line.contains("_i") | line.contains('_"') | line.contains("_%")
    return is_candidate & line.rlike('["%]*+'.join(map(re.escape, HEADER_MARKER)))


def comma_repair_audit(lines: DataFrame) -> DataFrame:
    """Return lines changed by comma repair, with edit counts and token counts before and after."""
    line = col("line")
    masked = col("masked")
    repaired = col("repaired")
    candidates = lines.filter(tokens.has_stray_comma(line))
    with_repairs = candidates.withColumn("masked", tokens.mask_comma_space(line))
    with_repairs = with_columns_evaluated_once(
        with_repairs, repaired=tokens.strip_letter_comma(masked)
    )
    # Each mask shortens the line by one byte, and each deletion by two.
    masked_count = octet_length(line) - octet_length(masked)
    deleted_count = (octet_length(masked) - octet_length(repaired)) / 2
    return with_repairs.filter(repaired != line).select(
        *LINE_KEY,
        repaired,
        masked_count.cast("long").alias("masked_count"),
        deleted_count.cast("long").alias("deleted_count"),
        tokens.token_count(line).alias("tokens_before"),
        tokens.token_count(repaired).alias("tokens_after"),
    )


def parser_disagreements(lines: DataFrame) -> DataFrame:
    """Return records whose archived fields differ between the split and strict CSV parsers."""
    split_names = {name: f"split_{name}" for name in LOAN_COLUMNS}
    # Both parsers split a simply quoted line on the same commas, so skip those lines.
    candidates = with_columns_evaluated_once(
        lines, simple=is_simply_quoted(col("line"))
    ).filter(~col("simple"))
    split_parsed = parse_loans(candidates, "line").withColumnsRenamed(split_names)
    both_parsed = parse_loans(split_parsed, "line", line_format=CSV)
    mismatch_flags = {
        name: col(name) != col(split_names[name]) for name in LOAN_COLUMNS
    }
    return (
        with_columns_evaluated_once(
            both_parsed, differing_columns=join_matching_names(mismatch_flags)
        )
        .filter(col("differing_columns") != "")
        .select(
            *LINE_KEY,
            "differing_columns",
            col("split_address_state").alias("split_state"),
            col("address_state").alias("csv_state"),
        )
    )


def footer_control_totals(lines: DataFrame) -> DataFrame:
    """Compare the last footer's total with the sum of the records, per file and policy code."""
    is_record = col("reason").isNull()
    is_footer = col("reason").isNotNull() & col("line").rlike(_FOOTER)
    classified = classify_lines(lines, "line", ("policy_code", "funded_amt"))
    entries = classified.filter(is_record | is_footer).select(
        "file_id",
        coalesce("policy_code", regexp_extract("line", _FOOTER, 1)).alias(
            "policy_code"
        ),
        coalesce("funded_amt", regexp_extract("line", _FOOTER, 2)).alias("amount_text"),
        when(~is_record, col("line_no")).alias("footer_line_no"),
    )
    amount = to_number("amount_text")
    from_record = col("footer_line_no").isNull()
    totals = entries.groupBy("file_id", "policy_code").agg(
        max_by(amount, "footer_line_no").alias("stated_total"),
        count_if(from_record).alias("record_count"),
        total(when(from_record, amount)).alias("parsed_total"),
    )
    difference = col("stated_total") - col("parsed_total")
    return totals.withColumn("difference", difference.cast(GRAND_TOTAL))


def header_layout_check(lines: DataFrame) -> DataFrame:
    """Check that each file's first header has the archived columns at their expected positions."""
    line, names = col("line"), col("names")
    header_fields = when(may_be_header(line), transform(split(line, ","), clean_field))
    is_moved = {
        name: ~get(names, pos).eqNullSafe(name) for name, pos in LOAN_POSITIONS.items()
    }
    # A bitmask of moved columns keeps the aggregate fixed-width, so Spark can use hash aggregation.
    bits = {name: 1 << index for index, name in enumerate(LOAN_COLUMNS)}
    moved_bits = sum(
        when(is_moved[name], bit).otherwise(0) for name, bit in bits.items()
    )
    header_line_no = when(array_contains(names, HEADER_MARKER), col("line_no"))
    header_stats = (
        with_columns_evaluated_once(lines, names=header_fields)
        .groupBy("file_id")
        .agg(
            count(header_line_no).alias("header_count"),
            F.min(header_line_no).alias("header_line_no"),
            min_by(size(names), header_line_no).cast("long").alias("field_count"),
            min_by(moved_bits, header_line_no).alias("moved_bits"),
        )
    )
    bitmask = col("moved_bits")
    moved_columns = join_matching_names(
        {name: bitmask.bitwiseAND(bit) != 0 for name, bit in bits.items()}
    )
    status = (
        when(bitmask.isNull(), "no_header")
        .when(bitmask != 0, "drifted")
        .otherwise("ok")
    )
    return header_stats.withColumns(
        {"moved_columns": when(bitmask.isNotNull(), moved_columns), "status": status}
    ).drop("moved_bits")
