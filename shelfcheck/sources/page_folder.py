"""Storage for report pages, laid out as `<run date>/<run date>_<region>_exceptions.html`."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from urllib.parse import unquote_plus

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    format_string,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    to_date,
    translate,
    url_decode,
    url_encode,
)

from shelfcheck.operators.pages import (
    FILE_SUFFIX,
    LINE_ORDER,
    WITHDRAWN_PAGE,
    render_page_lines,
)
from shelfcheck.sources.files import write_files
from shelfcheck.sources.folders import Folder

# Regions come from the data and may contain characters such as "/", so they are URL-encoded in
# file names. This character replaces "%", which file systems and browsers would decode again.
_ESCAPE_CHAR = "~"

# Directory with an empty marker file for each fully written page, mirroring the page's path.
# If the page is later withdrawn, its marker contains "withdrawn".
_COMPLETION_MARKER = "_complete"


def _page_path() -> Column:
    encoded_region = replace(url_encode("region"), lit("*"), lit("%2A"))
    date_col = col("run_date").cast("string")
    return format_string(
        f"%s/%s_%s{FILE_SUFFIX}",
        date_col,
        date_col,
        translate(encoded_region, "%", _ESCAPE_CHAR),
    )


class PageFolder:
    """Reads and writes report pages as UTF-8 files, tracking completion with marker files."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def write(
        self,
        exceptions_df: DataFrame,
        run_date: date,
        regions: Collection[str],
        per_customer: bool,
    ) -> None:
        """Write or overwrite the pages for `regions`, even those with no exceptions. Other pages are unchanged."""
        region_codes = lit(sorted(set(regions))).cast("array<string>")
        pages_df = (
            self.spark.tvf.explode(region_codes)
            .toDF("region")
            .withColumn("run_date", lit(run_date))
        )
        lines_df = render_page_lines(exceptions_df, pages_df, per_customer)
        write_files(
            lines_df.withColumn("file", _page_path()),
            LINE_ORDER,
            self.folder,
            on_written=self._record,
        )

    def withdraw_others(self, run_date: date, regions: Collection[str]) -> None:
        """Replace the run date's completed pages outside `regions` with a withdrawal notice listing no exceptions."""
        for region, path in self._complete_pages(run_date).items():
            if region not in regions:
                self.folder.write_text(path, WITHDRAWN_PAGE)
                self.folder.write_text(f"{_COMPLETION_MARKER}/{path}", "withdrawn")

    def complete_regions(self, run_date: date) -> set[str]:
        """Return the regions whose page for the run date exists and is marked complete."""
        return set(self._complete_pages(run_date))

    def read_lines(self) -> DataFrame:
        """Read the lines of all pages in the format expected by `parse_page_sections` and `parse_page_exceptions`."""
        lines_df = self.spark.read.text(
            self.folder.path, recursiveFileLookup=True, pathGlobFilter=f"*{FILE_SUFFIX}"
        )
        date_col, region_col = (
            regexp_extract("_metadata.file_name", f"^(.*?)_(.*){FILE_SUFFIX}$", n)
            for n in (1, 2)
        )
        return lines_df.select(
            to_date(date_col).alias("run_date"),
            url_decode(translate(region_col, _ESCAPE_CHAR, "%")).alias("region"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("line_order"),
            col("value").alias("line"),
        )

    def _complete_pages(self, run_date: date) -> dict[str, str]:
        prefix = f"{run_date}/{run_date}_"
        markers = set(self.folder.glob(f"{_COMPLETION_MARKER}/{prefix}*{FILE_SUFFIX}"))
        return {
            unquote_plus(
                path.removeprefix(prefix)
                .removesuffix(FILE_SUFFIX)
                .replace(_ESCAPE_CHAR, "%")
            ): path
            for path in self.folder.glob(f"{prefix}*{FILE_SUFFIX}")
            if f"{_COMPLETION_MARKER}/{path}" in markers
            and not self.folder.read_text(f"{_COMPLETION_MARKER}/{path}")
        }

    def _record(self, page_path: str) -> None:
        self.folder.touch(f"{_COMPLETION_MARKER}/{page_path}")
