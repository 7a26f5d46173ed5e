"""Base class for sources, with shared schema validation and code column normalization."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfcheck.dates import DateRange
from shelfcheck.functions.codes import (
    matches_region,
    lower_code,
    title_code,
    upper_code,
)
from shelfcheck.schemas import METADATA_TABLES, Table

_CODE_NORMALIZERS = {
    "region": upper_code,
    "market": upper_code,
    "availability": lower_code,
    "frequency": lower_code,
    "day": title_code,
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from a source table or has the wrong type."""


def validate_schema(
    table: Table,
    actual_schema: StructType,
    compatible_types: Mapping[str, Collection[str]],
) -> None:
    """Raise a `SchemaError` listing every missing column and type mismatch. Extra columns are allowed.

    `compatible_types` maps a declared type to the other types accepted for it.
    """
    actual_types = {field.name.lower(): field.dataType for field in actual_schema}
    errors = []
    for field in table.schema:
        declared = field.dataType.typeName()
        actual = actual_types.get(field.name)
        if actual is None:
            errors.append(f"column {field.name} is missing")
        elif actual.typeName() not in (declared, *compatible_types.get(declared, ())):
            errors.append(
                f"column {field.name} is {actual.simpleString()}, not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError(f"{table.name}: {'; '.join(errors)}")


def conform(df: DataFrame) -> DataFrame:
    """Normalize the case of code columns and trim their trailing spaces. This is idempotent."""
    columns = set(df.columns)
    return df.withColumns(
        {
            name: normalize(name)
            for name, normalize in _CODE_NORMALIZERS.items()
            if name in columns
        }
    )


class Source(ABC):
    """A data source that provides some or all of the six input tables."""

    spark: SparkSession

    @abstractmethod
    def read_raw(self, table: Table, date_range: DateRange | None = None) -> DataFrame:
        """Read the declared columns without normalization. History tables can be filtered by `date_range`."""

    def read(
        self,
        table: Table,
        date_range: DateRange | None = None,
        regions: Collection[str] | None = None,
    ) -> DataFrame:
        """Like `read_raw`, with codes normalized for the operators. History tables can be filtered by `regions`."""
        df = self.read_raw(table, date_range)
        if regions is not None:
            df = df.filter(
                matches_region(
                    "market" if "market" in table.columns else "region", regions
                )
            )
        return conform(df)

    def rereadable(self, df: DataFrame) -> DataFrame:
        """Prepare a DataFrame from this source for repeated scans. The default is a no-op."""
        return df

    def read_metadata(self) -> dict[str, DataFrame]:
        """Return the normalized catalogue, store, customer and report schedule tables, keyed by table name."""
        return {table.name: self.read(table) for table in METADATA_TABLES}
