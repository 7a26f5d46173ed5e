"""Remove boilerplate lines shared by many documents, such as menus, footers and licence notices."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode_outer,
    get,
    isnull,
    length,
    lit,
    posexplode_outer,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
)

from shelfcheck.llm.columns import WHITE_SPACE, document_key, text_or_empty
from shelfcheck.operators.frames import unique_column_name
from shelfcheck.operators.joins import Lookup
from shelfcheck.workspace import checkpoint


def trimmed_lower(line: Column) -> Column:
    """Trim leading and trailing whitespace, and lowercase ASCII letters."""
    return translate(
        btrim(line, lit(WHITE_SPACE)), string.ascii_uppercase, string.ascii_lowercase
    )


def drop_common_lines(
    docs: DataFrame,
    min_documents: int = 10,
    min_chars: int = 1,
    normalise: Callable[[Column], Column] = trimmed_lower,
    with_counts: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every line whose normalised form appears in at least `min_documents` documents.

    Texts are split on line feeds, and lines shorter than `min_chars` after normalisation are always
    kept. Every row is kept, even if all its lines are removed. `with_counts` adds `n_lines` (before
    removal) and `n_dropped`. A null or empty text counts as one empty line, and a text with nothing
    removed is unchanged. Rows with the same id count as one document, as do rows with a null id and
    the same text.

    Lines are shuffled as 128-bit hashes, after map-side aggregation. Only the positions to drop
    are joined back to the texts.
    """
    key_col, dropped_col, lines_col = (
        unique_column_name(prefix, docs) for prefix in ("key", "dropped", "lines")
    )
    key_expr = document_key(id_col, text_col)
    lines_expr = split(text_or_empty(text_col), "\n")

    line_hashes = checkpoint(
        docs.select(key_expr.alias("key"), lines_expr.alias("lines"))
        .select("key", posexplode_outer("lines").alias("position", "line"))
        # Exploding a single-element array stops Spark from re-evaluating the normalisation in the filter.
        .select(
            "key",
            "position",
            explode_outer(array(normalise(col("line")))).alias("line"),
        )
        .filter(length("line") >= min_chars)
        .selectExpr("key", "position", "unhex(left(sha2(line, 256), 32)) AS hash")
    )
    common_hashes = (
        line_hashes.groupBy("hash")
        .agg(
            count_distinct("key.document").alias("n_documents"),
            count("*").alias("n_lines"),
        )
        .filter(col("n_documents") >= min_documents)
        .drop("n_documents")
    )
    drop_positions = (
        Lookup(common_hashes, ["hash"], weight="n_lines")
        .join(line_hashes, "left_semi")
        .groupBy(col("key").alias(key_col))
        .agg(collect_set("position").alias(dropped_col))
    )

    n_lines = size(lines_col)
    retained_lines = transform(
        array_except(sequence(lit(0), n_lines - 1), dropped_col),
        lambda pos: get(lines_col, pos),
    )
    output_cols = {
        text_col: when(isnull(dropped_col), col(text_col)).otherwise(
            array_join(retained_lines, "\n")
        )
    }
    if with_counts:
        output_cols["n_lines"] = n_lines.cast("long")
        output_cols["n_dropped"] = coalesce(array_size(dropped_col), lit(0)).cast(
            "long"
        )
    joined = Lookup(drop_positions, [key_col]).join(
        docs.withColumn(key_col, key_expr), "left"
    )
    # Explode a single-element array again, or Spark would re-split the text for each retained line.
    return (
        joined.withColumn(lines_col, explode_outer(array(lines_expr)))
        .withColumns(output_cols)
        .drop(key_col, dropped_col, lines_col)
    )
