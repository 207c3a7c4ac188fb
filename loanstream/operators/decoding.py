"""Decode binary message payloads into text lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    is_valid_utf8,
    length,
    make_valid_utf8,
    octet_length,
)


def decode_utf8(payload: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD and preserving the rest."""
    return make_valid_utf8(payload.cast("string"))


def decode_payloads(payloads: DataFrame, column: str = "value_bytes") -> DataFrame:
    """Replace a binary column with its text, a UTF-8 validity flag, and byte and char counts."""
    payload = col(column)
    return (
        payloads.withColumn("line", decode_utf8(payload))
        .withColumns(
            {
                "well_formed": is_valid_utf8(payload.cast("string")),
                "byte_count": octet_length(payload).cast("long"),
                "char_count": length("line").cast("long"),
            }
        )
        .drop(column)
    )
