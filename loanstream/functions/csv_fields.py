"""Strict CSV parsing of a single line.

``from_csv`` tolerates malformed quoting and does not report the field count. Audits need to check
both, so the grammar is defined explicitly here.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

# A field is quoted (with inner quotes doubled), unquoted (up to the next comma) or empty. Possessive
# quantifiers keep matching linear and prevent stack overflows on long fields.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",][^,]*+|'
_LINE_PATTERN = rf"\A(?:,(?>{_FIELD_PATTERN}))*+\z"


def csv_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    prefixed_line = concat(lit(","), line)
    return when(is_simply_quoted(line), split(line, ",")).when(
        prefixed_line.rlike(_LINE_PATTERN),
        regexp_extract_all(prefixed_line, lit(f",({_FIELD_PATTERN})"), 1),
    )


def is_simply_quoted(line: Column) -> Column:
    """Check for the common case where every field is quoted, with no embedded quotes or commas."""
    inner_text = substring(line, 2, length(line) - 2)
    contents = replace(inner_text, lit('","'))
    has_outer_quotes = line.startswith('"') & line.endswith('"') & (line != '"')
    return has_outer_quotes & ~contents.contains('"') & ~contents.contains(",")
