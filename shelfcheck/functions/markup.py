"""SQL expressions for lossless conversion between values and HTML table cells."""

from __future__ import annotations

# Escape line breaks too, so each table row stays on a single line in the file.
_HTML_ESCAPES = (
    ("&", "&amp;"),
    ("<", "&lt;"),
    (">", "&gt;"),
    ("\n", "&#10;"),
    ("\r", "&#13;"),
)


def sql_string_literal(text: str) -> str:
    """Quote and escape `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def escape(text: str) -> str:
    for character, entity in _HTML_ESCAPES:
        text = f"replace({text}, {sql_string_literal(character)}, {sql_string_literal(entity)})"
    return text


def unescape(markup: str) -> str:
    for character, entity in reversed(_HTML_ESCAPES):
        markup = f"replace({markup}, {sql_string_literal(entity)}, {sql_string_literal(character)})"
    return markup


def number(value: str) -> str:
    """Format whole numbers as integers, and other values with enough precision to round-trip."""
    return f"if(try_cast({value} AS bigint) = {value}, string(try_cast({value} AS bigint)), string({value}))"


def cell(content: str) -> str:
    """Wrap already escaped content in a table cell. Null and empty values render differently."""
    return f"""coalesce('<td>' || {content} || '</td>', '<td class="null"></td>')"""


def extract_cell_values(row: str) -> str:
    """Extract the cell values of an HTML table row as an array of strings."""
    cells = f"regexp_extract_all({row}, '<td([^>]*>[^<]*)')"
    return f"transform({cells}, rest -> if(startswith(rest, '>'), {unescape('substr(rest, 2)')}, NULL))"
