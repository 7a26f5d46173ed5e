"""Document column expressions shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    regexp_count,
    struct,
    when,
    xxhash64,
)

#: Word delimiters: space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def text_or_empty(column: str) -> Column:
    """Cast the column to a string, replacing null with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def to_utf8_bytes(column: str) -> Column:
    """Return the text as valid UTF-8 bytes. Invalid byte sequences become the replacement character."""
    return make_valid_utf8(text_or_empty(column)).cast("binary")


def word_count(column: str) -> Column:
    return regexp_count(text_or_empty(column), lit(f"[^{WHITE_SPACE}]+")).cast("long")


def document_key(id_col: str, text_col: str) -> Column:
    """Build a compact, non-null join key that distinguishes rows even if their ids are null or duplicated.

    Its `document` field is the hash of the id, or of the text if the id is null.
    """
    content_hash = xxhash64(text_or_empty(text_col))
    document_hash = when(isnull(id_col), content_hash).otherwise(xxhash64(id_col))
    return struct(document_hash.alias("document"), content_hash.alias("content"))
