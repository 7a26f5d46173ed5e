"""Render exceptions as HTML pages, one per run date and region, and parse pages back into DataFrames.

A page is represented as lines with a sort key, so that a large region can be rendered, sorted
and parsed in parallel.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    lit,
    regexp_extract,
    size,
    sort_array,
    struct,
    when,
)

from shelfcheck.functions.markup import (
    cell,
    extract_cell_values,
    escape,
    sql_string_literal,
    number,
)
from shelfcheck.operators.exceptions import (
    EXCEPTION_SUBJECT,
    EXCEPTION_VALUES,
    SECTIONS,
    Section,
)
from shelfcheck.operators.frames import union_by_name
from shelfcheck.operators.ordered import running_totals
from shelfcheck.workspace import checkpoint

PAGE_TITLE = "Overnight listing checks"
PAGE_HEADING = "Exceptions for"
QUIET_MARKER = "NO CHANGE TODAY"
FILE_SUFFIX = "_exceptions.html"

PAGE_KEY = ("run_date", "region")

#: Sort key for the lines of a page, nulls first.
LINE_ORDER = (
    "section",
    "part",
    "online_store",
    "leading_owner",
    "customers_id",
    "brand_owner",
    "availability",
    "search_term",
)

_OPENING, _BODY, _CLOSING = range(3)
_CELL_COLUMNS = (*EXCEPTION_SUBJECT, *EXCEPTION_VALUES)
_NUMBER_TYPES = {"customers_id": "bigint", **dict.fromkeys(EXCEPTION_VALUES, "double")}
_STYLE = (
    "body{font-family:sans-serif}table{border-collapse:collapse}"
    "th,td{border:1px solid #999;padding:2px 8px;white-space:pre-wrap}td.null{background:#eee}"
)
_PAGE_START = (
    f'<!DOCTYPE html>\n<html>\n<head><meta charset="utf-8"><title>{PAGE_TITLE}</title>'
    f"<style>{_STYLE}</style></head>\n<body>\n"
)
_PAGE_END = "</body>\n</html>"

#: Placeholder that replaces a region's page when a rerun no longer finds that region.
WITHDRAWN_PAGE = f"{_PAGE_START}<h1>Withdrawn: this region is no longer in the catalogue</h1>\n{_PAGE_END}\n"


def _render_table_rows(exceptions: DataFrame, per_customer: bool) -> DataFrame:
    def format_value(name: str) -> str:
        return number(name) if name in _NUMBER_TYPES else escape(name)

    def row_sql(section: Section) -> str:
        cells = ", ".join(
            f"{name}_cell" for name in section.check(per_customer).columns
        )
        return f"""WHEN {section.number} THEN concat('<tr data-section="{section.number}">', {cells}, '</tr>')"""

    owner_sorted_sections = ", ".join(
        str(section.number) for section in SECTIONS if section.ordered_by_owner
    )
    formatted = exceptions.selectExpr(
        "*",
        f"{_BODY} AS part",
        f"if(section IN ({owner_sorted_sections}), brand_owner, NULL) AS leading_owner",
        *(f"{cell(format_value(name))} AS {name}_cell" for name in _CELL_COLUMNS),
    )
    return formatted.selectExpr(
        *PAGE_KEY,
        *LINE_ORDER,
        f"CASE section {' '.join(map(row_sql, SECTIONS))} END AS line",
    )


def _render_page_layout(pages: DataFrame, per_customer: bool) -> DataFrame:
    """Render all lines except the table rows. `pages` needs a `filled` array of its non-empty sections."""
    title = f"'<h1>{PAGE_HEADING} ' || {escape('region')} || ', ' || string(run_date) || '</h1>'"
    lines = [(0, _OPENING, f"{sql_string_literal(_PAGE_START)} || {title}")]
    for section in SECTIONS:
        heading = f'<h2 data-section="{section.number}">{section.heading}</h2>'
        check = section.check(per_customer)
        header_cells = "".join(
            f"<th>{check.labels.get(name, name)}</th>" for name in check.columns
        )
        with_table = sql_string_literal(
            f"{heading}<table><thead><tr>{header_cells}</tr></thead><tbody>"
        )
        without_table = sql_string_literal(f"{heading}<p>{QUIET_MARKER}</p>")
        has_rows = f"array_contains(filled, {section.number})"
        lines.append(
            (section.number, _OPENING, f"if({has_rows}, {with_table}, {without_table})")
        )
        lines.append(
            (section.number, _CLOSING, f"if({has_rows}, '</tbody></table>', NULL)")
        )
    lines.append((len(SECTIONS) + 1, _CLOSING, sql_string_literal(_PAGE_END)))
    structs = ", ".join(
        f"struct({section}, {part}, {text})" for section, part, text in lines
    )
    return pages.selectExpr(
        *PAGE_KEY, f"inline(array({structs})) AS (section, part, line)"
    ).filter("line IS NOT NULL")


def render_page_lines(
    exceptions: DataFrame, pages: DataFrame, per_customer: bool = False
) -> DataFrame:
    """Render one row per HTML `line`, with its `LINE_ORDER` columns, for each `PAGE_KEY` in `pages`.

    Exceptions that match no page are dropped. `exceptions` is read twice, so pass a stored or
    checkpointed DataFrame. `per_customer` must match how the exceptions were computed, as it
    determines the columns of two sections.
    """
    join_keys = list(PAGE_KEY)
    non_empty_sections = exceptions.groupBy(*join_keys).agg(
        collect_set("section").alias("filled")
    )
    layout = _render_page_layout(
        pages.join(non_empty_sections, join_keys, "left"), per_customer
    )
    return union_by_name(
        [
            _render_table_rows(
                exceptions.join(pages, join_keys, "left_semi"), per_customer
            ),
            layout,
        ]
    )


def region_reports(
    exceptions: DataFrame,
    regions: DataFrame,
    run_date: date,
    per_customer: bool = False,
) -> DataFrame:
    """Render each region's page as a single `html` value, for example to send by email.

    Each value must fit in one task's memory. `shelfcheck.sources.page_folder` writes the same
    pages as files without that limit.
    """
    pages = regions.select(lit(run_date).alias("run_date"), "region")
    lines = render_page_lines(checkpoint(exceptions), pages, per_customer)
    sorted_lines = sort_array(collect_list(struct(*LINE_ORDER, "line")))
    row_section = when(col("part") == _BODY, col("section"))
    return lines.groupBy("region").agg(
        concat(lit(f"{run_date}_"), "region", lit(FILE_SUFFIX)).alias("file_name"),
        array_join(sorted_lines["line"], "\n").alias("html"),
        count(row_section).alias("n_exceptions"),
        (len(SECTIONS) - size(collect_set(row_section))).alias("n_quiet"),
    )


def _parse_section_lines(lines: DataFrame) -> DataFrame:
    section = regexp_extract("line", r'^<(?:h2|tr) data-section="(\d+)"', 1).try_cast(
        "int"
    )
    parsed = lines.withColumns(
        {"section": section, "is_row": col("line").startswith("<tr")}
    )
    return parsed.filter("section IS NOT NULL")


def parse_page_sections(lines: DataFrame) -> DataFrame:
    """Parse rendered pages into one row per section, with its `heading`, `n_rows` and `no_change` flag."""
    heading_line = when(~col("is_row"), col("line"))
    return (
        _parse_section_lines(lines)
        .groupBy(*PAGE_KEY, "section")
        .agg(
            F.max(regexp_extract(heading_line, ">(.*)</h2>", 1)).alias("heading"),
            count_if("is_row").alias("n_rows"),
            bool_or(heading_line.contains(QUIET_MARKER)).alias("no_change"),
        )
    )


def parse_page_exceptions(lines: DataFrame, per_customer: bool = False) -> DataFrame:
    """Parse the exceptions from rendered pages, each with its `position` within its section.

    `lines` must include `block`, which orders a file's input splits, and `line_order`,
    which orders the lines within a block.
    """
    table_rows = _parse_section_lines(lines).filter("is_row").withColumn("n", lit(1))
    numbered = running_totals(
        table_rows, (*PAGE_KEY, "section"), "line_order", ["n"], band=col("block")
    )
    layouts = [section.check(per_customer).columns for section in SECTIONS]

    def cell_value_sql(name: str) -> str:
        indices = ", ".join(
            str(layout.index(name)) if name in layout else "NULL" for layout in layouts
        )
        return f"{_NUMBER_TYPES.get(name, 'string')}(get(cells, element_at(array({indices}), section))) AS {name}"

    value_exprs = (
        cell_value_sql(name) for name in _CELL_COLUMNS if name not in PAGE_KEY
    )
    parsed = numbered.selectExpr("*", f"{extract_cell_values('line')} AS cells")
    return parsed.selectExpr(*PAGE_KEY, "section", "n_so_far AS position", *value_exprs)
