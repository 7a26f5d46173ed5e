"""The daily report job: check a day's snapshots and publish one page per region."""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import takewhile

from pyspark.sql import DataFrame

from shelfcheck.dates import DateRange, get_comparison_date_range
from shelfcheck.functions.codes import normalise_region_codes
from shelfcheck.functions.comparison import DEFAULT_THRESHOLDS, Thresholds
from shelfcheck.operators.catalog import catalog_counts, discover_regions
from shelfcheck.operators.exceptions import EXCEPTION_SCHEMA, daily_exceptions
from shelfcheck.operators.schedule import customers_due
from shelfcheck.schemas import (
    CUSTOMERS,
    ONLINE_STORES,
    PRODUCT_HISTORY,
    PRODUCTS,
    SCHEDULE,
    SEARCH_HISTORY,
)
from shelfcheck.sources import Source
from shelfcheck.sources.page_folder import PageFolder
from shelfcheck.sources.tables import PartitionedTable

log = logging.getLogger(__name__)

# Output subfolders: exceptions partitioned by run date, and per-date marker files recording the settings used.
_EXCEPTIONS, _CHECKED = "_exceptions", "_checked"

# Dates in the same batch share table scans, but an interruption loses the work for the whole batch.
_DATES_PER_PASS = 7


def read_catalog(source: Source) -> DataFrame:
    """Read the source's catalogue tables and return their `catalog_counts`."""
    return catalog_counts(
        source.read(PRODUCTS), source.read(ONLINE_STORES), source.read(CUSTOMERS)
    )


@dataclass(frozen=True)
class ReportSummary:
    """Summary of a report run. `customers_due` is None if it was not requested."""

    regions: list[str]
    customers_due: DataFrame | None


@dataclass(frozen=True)
class ReportJob:
    """Runs the eleven checks on `source` and writes the report pages under `output_folder`.

    Attributes:
        regions: the regions to publish pages for; defaults to those found in the catalogue.
        metadata: the source of the catalogue and schedule tables; defaults to `source`.
        per_customer: whether the two customer sections are computed per customer instead of per store.
    """

    source: Source
    output_folder: str
    regions: Collection[str] | None = None
    metadata: Source | None = None
    thresholds: Thresholds = DEFAULT_THRESHOLDS
    per_customer: bool = False

    @property
    def pages(self) -> PageFolder:
        return PageFolder(self.source.spark, self.output_folder)

    def run(self, run_date: date, list_customers_due: bool = True) -> ReportSummary:
        """Write the pages for the run date, overwriting existing ones.

        If the regions come from the catalogue, pages for regions no longer in it are unpublished.
        The list of customers due is informational; the schedule never filters the data being checked.
        """
        due_customers_df = None
        if list_customers_due:
            due_customers_df = customers_due(
                (self.metadata or self.source).read(SCHEDULE), run_date
            )
            log.info(
                "%d customers are due a report on %s",
                due_customers_df.count(),
                run_date,
            )
        regions = self._page_regions()
        self._check(DateRange.of(run_date), regions)
        self._publish(run_date, regions)
        if self.regions is None:
            self.pages.withdraw_others(run_date, regions)
        return ReportSummary(regions, due_customers_df)

    def resume(self, run_dates: DateRange) -> list[date]:
        """Write any missing or incomplete pages for the run dates and return the dates that were updated."""
        return list(self.resume_stepwise(run_dates))

    def resume_stepwise(self, run_dates: DateRange) -> Iterator[date]:
        """Like `resume`, but yield each run date once its pages are complete, so the caller can stop early.

        Exceptions are persisted before their pages are written, and a date already checked with the
        same settings is not checked again.
        """
        regions, pages = self._page_regions(), self.pages
        missing_regions = {
            day: set(regions) - pages.complete_regions(day) for day in run_dates
        }

        def needs_check(day: date) -> bool:
            return bool(missing_regions.get(day)) and not self._is_checked(day, regions)

        for day in filter(missing_regions.get, run_dates):
            if unchecked_dates := list(
                takewhile(
                    needs_check, DateRange(day, day + timedelta(_DATES_PER_PASS - 1))
                )
            ):
                self._check(DateRange(day, unchecked_dates[-1]), regions)
            self._publish(day, missing_regions[day])
            yield day

    def _page_regions(self) -> list[str]:
        if self.regions is not None:
            return normalise_region_codes(self.regions)
        # Safe to collect: regions are two-character codes, so their cardinality is bounded.
        regions = [
            row.region
            for row in discover_regions(
                read_catalog(self.metadata or self.source)
            ).collect()
        ]
        log.info("regions found in the catalogue: %s", regions)
        return regions

    @property
    def _exceptions(self) -> PartitionedTable:
        return PartitionedTable(
            self.source.spark,
            f"{self.output_folder}/{_EXCEPTIONS}",
            EXCEPTION_SCHEMA,
            "run_date",
        )

    def _settings(self, regions: list[str]) -> str:
        return repr((regions, self.thresholds, self.per_customer))

    def _is_checked(self, run_date: date, regions: list[str]) -> bool:
        folder = self.pages.folder
        marker_path = f"{_CHECKED}/{run_date}"
        return folder.exists(marker_path) and folder.read_text(
            marker_path
        ) == self._settings(regions)

    def _check(self, run_dates: DateRange, regions: list[str]) -> None:
        days = get_comparison_date_range(run_dates)
        folder = self.pages.folder
        product_df = self.source.read(
            PRODUCT_HISTORY.without("loaded_at"), days, self.regions
        )
        # The two search checks each scan the search history separately.
        search_df = self.source.rereadable(
            self.source.read(SEARCH_HISTORY.without("loaded_at"), days, self.regions)
        )
        exceptions_df = daily_exceptions(
            product_df,
            search_df,
            run_dates,
            regions,
            self.thresholds,
            self.per_customer,
        )

        marker_paths = [f"{_CHECKED}/{day}" for day in run_dates]
        for marker_path in filter(folder.exists, marker_paths):
            folder.write_text(marker_path, "being checked again")
        self._exceptions.replace(exceptions_df, run_dates)
        for marker_path in marker_paths:
            folder.write_text(marker_path, self._settings(regions))

    def _publish(self, run_date: date, regions: Collection[str]) -> None:
        self.pages.write(
            self._exceptions.read([run_date]), run_date, regions, self.per_customer
        )
        log.info(
            "wrote %d pages for %s below %s", len(regions), run_date, self.output_folder
        )
