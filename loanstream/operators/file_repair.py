"""Recover loan records that fixed-position, line-by-line parsing misses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from loanstream.functions.csv_fields import csv_fields
from loanstream.functions.text import clean_field, count_occurrences
from loanstream.operators.columns import with_columns_evaluated_once
from loanstream.operators.file_checks import may_be_header
from loanstream.operators.parsing import (
    CSV,
    TOKENS,
    clean_fields,
    project_fields,
    split_lines,
)
from loanstream.operators.scans import (
    BLOCK_POSITIONS,
    block_scan,
    first_after,
    last_before,
    position_block,
)
from loanstream.runtime.scratch import broadcast_if_small, materialize
from loanstream.schema import HEADER_MARKER, LINE_KEY, LOAN_COLUMNS, LOAN_POSITIONS


def rejoin_broken_lines(
    lines: DataFrame, block_size: int = BLOCK_POSITIONS
) -> DataFrame:
    """Reassemble multiline records that were split by a line break inside a quoted field.

    An opening line starts with a quote and has an odd quote count. The file's next line with any
    quote closes the record if it also has an odd count and does not start with one. Intact lines
    contribute only their line numbers; their text is not shuffled.
    """
    line = col("line")
    line_no = col("line_no")
    quote_count = col("quotes")
    role = col("role")
    classified = with_columns_evaluated_once(
        lines, quotes=count_occurrences(line, '"')
    ).withColumn(
        "role",
        when(quote_count == 0, "inner")
        .when(quote_count % 2 == 0, "intact")
        .when(line.startswith('"'), "opener")
        .otherwise("closer"),
    )
    quoted_line_no = when(role != "inner", line_no)
    with_adjacent = block_scan(
        classified.select(
            *LINE_KEY, "role", when(role != "intact", line).alias("line")
        ),
        ["file_id"],
        ["line_no"],
        position_block("line_no", block_size),
        quoted_above=last_before(quoted_line_no),
        below_opener=last_before(when(role != "inner", role == "opener")),
        above_closer=first_after(when(role != "inner", role == "closer")),
    )
    has_opener = (role == "opener") | (
        role.isin("inner", "closer") & col("below_opener")
    )
    has_closer = (role == "closer") | (
        role.isin("inner", "opener") & col("above_closer")
    )
    first_line_no = when(role == "opener", line_no).otherwise(col("quoted_above"))
    sorted_fragments = sort_array(collect_list(struct(line_no, line)))
    return (
        with_adjacent.filter(has_opener & has_closer)
        .groupBy("file_id", first_line_no.alias("first_line_no"))
        .agg(
            F.max(line_no).alias("last_line_no"),
            count("*").alias("piece_count"),
            array_join(sorted_fragments.getField("line"), " ").alias("joined_line"),
        )
    )


def read_by_header(lines: DataFrame, block_size: int = BLOCK_POSITIONS) -> DataFrame:
    """Parse each line as CSV, resolving columns from the nearest preceding header in its file.

    Lines with no preceding header use the default positions. Every line is kept, with either the
    nine loan columns or a ``reason``: ``malformed``, ``header``, ``incomplete_header`` or ``short``.
    """
    line = col("line")
    fields = col("fields")
    positions = col("positions")
    reason = (
        when(fields.isNull(), "malformed")
        .when(col("own_positions").isNotNull(), "header")
        .when(array_min(positions) < 0, "incomplete_header")
        .when(array_max(positions) >= size(fields), "short")
    )
    field_exprs = {
        name: when(col("reason").isNull(), clean_field(get(fields, positions[index])))
        for index, name in enumerate(LOAN_COLUMNS)
    }
    tokenized = with_columns_evaluated_once(
        _with_positions(lines, block_size), fields=csv_fields(line)
    )
    classified = tokenized.withColumn("reason", reason)
    return classified.withColumns(field_exprs).select(
        *LINE_KEY, line, "reason", *LOAN_COLUMNS
    )


def reread_as_csv(rejects: DataFrame, column: str = "msg_value") -> DataFrame:
    """Reparse rejected lines as strict CSV.

    Adds the nine loan columns and ``recovered``, which is true for a well-formed, non-header line
    with enough fields. A line counts as a header only if its second field is the header marker.
    """
    tokens = col(TOKENS)
    is_header = clean_field(CSV.field_of(tokens, "member")) == HEADER_MARKER
    tokenized = split_lines(rejects, column, CSV)
    flagged = tokenized.withColumn("recovered", CSV.is_complete(tokens) & ~is_header)
    return clean_fields(project_fields(flagged, line_format=CSV))


def _with_positions(lines: DataFrame, block_size: int) -> DataFrame:
    """Add the ``positions`` that apply to each line and, for a header, its ``own_positions``.

    The first pass finds the line ranges whose header differs from the default positions. The
    second range-joins each line to the ranges in its block, which avoids sorting the line text.
    """
    default_positions = lit(list(LOAN_POSITIONS.values()))
    own_positions = col("own_positions")
    headers = materialize(
        _mark_headers(lines).filter(own_positions.isNotNull()).drop("line")
    )
    block = position_block("line_no", block_size)
    with_previous = block_scan(
        headers, ["file_id"], ["line_no"], block, previous=last_before(own_positions)
    )
    layout_changes = with_previous.filter(
        own_positions != coalesce("previous", default_positions)
    ).drop("previous")
    with_end = block_scan(
        layout_changes, ["file_id"], ["line_no"], block, end=first_after(col("line_no"))
    )
    file_ends = lines.groupBy("file_id").agg(F.max("line_no").alias("file_end"))
    blocks = sequence(block, coalesce("end", "file_end"), lit(block_size))
    line_ranges = (
        with_end.filter(own_positions != default_positions)
        .join(file_ends, "file_id")
        .select(
            col("file_id").alias("of_file"),
            explode(blocks).alias("of_block"),
            col("line_no").alias("start"),
            coalesce("end", "file_end").alias("end"),
            own_positions.alias("positions"),
        )
    )
    line_no = col("line_no")
    join_condition = (
        (col("file_id") == col("of_file"))
        & (block == col("of_block"))
        & (line_no > col("start"))
        & (line_no <= col("end"))
    )
    joined = _mark_headers(lines).join(
        broadcast_if_small(line_ranges), join_condition, "left"
    )
    return joined.select(
        *LINE_KEY,
        "line",
        own_positions,
        coalesce("positions", default_positions).alias("positions")
    )


def _mark_headers(lines: DataFrame) -> DataFrame:
    """Add ``own_positions``: each loan column's index (-1 if missing) for headers, else null."""
    line, names = col("line"), col("names")
    header_fields = when(may_be_header(line), transform(csv_fields(line), clean_field))
    column_indexes = [
        (array_position(names, name) - 1).cast("int") for name in LOAN_COLUMNS
    ]
    positions = when(array_contains(names, HEADER_MARKER), array(*column_indexes))
    return with_columns_evaluated_once(lines, names=header_fields).select(
        *LINE_KEY, line, positions.alias("own_positions")
    )
