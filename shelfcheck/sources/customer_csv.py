"""Read and write one gzip-compressed UTF-8 CSV file per customer, named `customer=<id>/rows.csv.gz`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, spark_partition_id, struct, to_csv
from pyspark.sql.types import StructType

from shelfcheck.sources.files import line_writer
from shelfcheck.sources.folders import Folder

# RFC 4180 quoting, no whitespace trimming, UTC timestamps. Nulls and empty strings both become empty fields.
_CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}

_SUCCESS_MARKER = "_SUCCESS"

# Overwrite the whole export and disable Spark's success marker; we write it after renaming the files.
_OVERWRITE_NO_MARKER_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


def write_customer_csv(df: DataFrame, path: str) -> None:
    """Write one CSV file with a header per `customers_id`, overwriting the export at `path`.

    A large customer's rows are formatted and compressed in parallel. The `_SUCCESS` marker is written
    last, so an interrupted export has none. Raises `FileExistsError` if `path` contains unrelated files.
    """
    folder = Folder(df.sparkSession, path)
    if folder.count("*") > folder.count(f"{{customer=*,{_SUCCESS_MARKER},_temporary}}"):
        raise FileExistsError(f"{path} holds files that are not part of an export")

    df = df.filter("customers_id IS NOT NULL")
    customer_col = col("customers_id").alias("customer")
    header_df = df.select(
        customer_col, lit(-1).alias("place"), lit(",".join(df.columns)).alias("line")
    ).distinct()
    # Keep rows from the same input partition together for better compression.
    body_df = df.select(
        customer_col, spark_partition_id(), to_csv(struct(*df.columns), _CSV_OPTIONS)
    )
    writer = line_writer(header_df.union(body_df), "customer", ["place"], compress=True)
    writer.options(**_OVERWRITE_NO_MARKER_OPTIONS).mode("overwrite").text(path)
    for part_file in folder.glob("customer=*/part-*"):
        folder.rename(part_file, f"{part_file.partition('/')[0]}/rows.csv.gz")
    folder.touch(_SUCCESS_MARKER)


def read_customer_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a completed export, failing on any record that does not match the schema."""
    if not Folder(spark, path).exists(_SUCCESS_MARKER):
        raise FileNotFoundError(f"{path} holds no complete export")
    # If `charToEscapeQuoteEscaping` is unset, the parser treats NUL as that escape character and drops it.
    reader = spark.read.schema(schema).options(
        charToEscapeQuoteEscaping='"', **_CSV_OPTIONS
    )
    return reader.csv(
        path, header=True, multiLine=True, mode="FAILFAST", recursiveFileLookup=True
    )
