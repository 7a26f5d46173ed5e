"""Write text files with explicit names and ordered lines, handling skew in file sizes."""

from __future__ import annotations

import gzip
import itertools
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from shelfcheck.session import shuffle_partitions
from shelfcheck.sources.folders import Folder


def write_files(
    lines_df: DataFrame,
    sort_cols: Sequence[str],
    folder: Folder,
    compress: bool = False,
    on_written: Callable[[str], None] = lambda path: None,
) -> None:
    """Write each `line` to its `file`, a path relative to `folder`, and call `on_written` with each completed path.

    Files are staged and renamed only once complete, overwriting any existing file, so readers
    never see a partial write.
    """
    with folder.staging() as staging_dir:
        line_writer(
            lines_df.withColumn("file", F.hex("file")), "file", sort_cols, compress
        ).text(f"{folder.path}/{staging_dir}")
        for staged_path in sorted(folder.glob(f"{staging_dir}/file=*/part-*")):
            target_path = bytes.fromhex(
                staged_path.split("/")[1].removeprefix("file=")
            ).decode()
            folder.publish(staged_path, target_path)
            on_written(target_path)


def line_writer(
    lines_df: DataFrame, partition_col: str, sort_cols: Sequence[str], compress: bool
) -> DataFrameWriter:
    """Return a writer whose `text` method writes one file of sorted `line` values per partition directory.

    Lines are range partitioned, so a large file is sorted, encoded and compressed in parallel
    chunks. One task per file then only concatenates the chunks. Concatenated gzip members form
    a valid gzip file.
    """
    encode = partial(gzip.compress, compresslevel=6, mtime=0) if compress else bytes

    # A nested function is pickled by value, so executors do not need this package installed.
    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_counter = itertools.count(TaskContext.get().partitionId() << 32)
        for batch in filter(len, batches):
            runs = pc.run_end_encode(batch["file"])
            bounds = itertools.pairwise([0, *runs.run_ends.to_pylist()])
            contents = [
                encode(b"\n".join(batch["line"][start:end].to_pylist()))
                for start, end in bounds
            ]
            chunk_ids = [next(chunk_counter) for _ in contents]
            yield pa.record_batch(
                {"file": runs.values, "piece": chunk_ids, "content": contents}
            )

    chunks_df = (
        lines_df.orderBy(partition_col, *sort_cols)
        .selectExpr(f"string({partition_col}) AS file", "binary(line) AS line")
        .mapInArrow(encode_chunks, "file string, piece bigint, content binary")
        .withColumnRenamed("file", partition_col)
        .repartition(shuffle_partitions(lines_df.sparkSession), partition_col)
        .sortWithinPartitions(partition_col, "piece")
        .selectExpr(partition_col, "string(content)")
    )
    # The text writer copies values byte for byte and appends a separator to each, so the newline
    # must be encoded like the chunks. Latin-1 lets the string option represent arbitrary bytes.
    separator_options = {
        "lineSep": encode(b"\n").decode("latin-1"),
        "encoding": "ISO-8859-1",
    }
    return chunks_df.write.partitionBy(partition_col).options(
        maxRecordsPerFile=0, **separator_options
    )
