"""CSV I/O: parsing potentially malformed raw files and writing lossless exports."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    count,
    forall,
    get,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_replace,
    size,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructType

from swipewatch.functions.text import is_well_quoted, parse_as, split_fields, unquote
from swipewatch.operators.skew import Groups, salted_left_join
from swipewatch.schema import LINE_KEY, SOURCE_NAMES
from swipewatch.sources.scratch import materialize

_EXPORT_FORMAT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all files under ``path`` (may be a glob) as ``file_name``, ``line_no`` (1-based) and ``line_text``.

    Large files are read in parallel blocks, and per-block line counts are enough to number the lines in place.
    The files are scanned only once, because a second scan might split them differently.
    """
    raw_lines = materialize(
        spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("serial"),
            regexp_replace("value", r"\r\z", "").alias("line_text"),
        )
    )
    blocks = raw_lines.groupBy("file_name", "block").agg(
        count("*").alias("lines"), F.max("serial").alias("last")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("file_name").orderBy("block"))
    offsets = materialize(
        blocks.select("file_name", "block", (last_line_no - col("last")).alias("shift"))
    )
    return raw_lines.join(offsets, ["file_name", "block"]).select(
        "file_name", (col("serial") + col("shift")).alias("line_no"), "line_text"
    )


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse each non-empty data line into ``schema``, resolving columns by the header of its file.

    In addition to the raw line and parsed values, the result has ``empty_fields`` (the names of the empty
    columns) and ``status``, which is the first of these that applies:

    * ``bad_header``: line 1 is missing or does not name every column exactly once; all values are null.
    * ``malformed``: invalid quoting, or the field count differs from the header's; all values are null.
    * ``bad_value``: a non-empty field fails to parse; that value is null.
    * ``ok``.
    """
    line = col("line_text")
    fields = col("_fields")
    data = lines.where((col("line_no") != 1) & (line != ""))
    by_file = Groups.of(data, "file_name", identity=LINE_KEY)
    tokenized = salted_left_join(
        data, _parse_headers(lines, schema), by_file
    ).withColumn("_fields", split_fields(line))

    is_well_formed = is_well_quoted(line, fields) & (size(fields) == col("_width"))
    line_error = when(col("_width").isNull(), "bad_header").when(
        ~is_well_formed, "malformed"
    )
    ordered_fields = transform(
        "_positions", lambda position: unquote(get(fields, position))
    )
    aligned = tokenized.withColumn("_damage", line_error).withColumn(
        "_texts", when(col("_damage").isNull(), ordered_fields)
    )

    raw_values = {
        field.name: get("_texts", index) for index, field in enumerate(schema)
    }
    parsed = aligned.withColumns(
        {
            field.name: parse_as(
                nullif(raw_values[field.name], lit("")), field.dataType
            )
            for field in schema
        }
    )
    non_string_cols = [field.name for field in schema if field.dataType != StringType()]
    parse_errors = [
        when((raw_values[name] != "") & col(name).isNull(), "bad_value")
        for name in non_string_cols
    ]
    empty_fields = [
        when(raw_value == "", name) for name, raw_value in raw_values.items()
    ]
    return parsed.select(
        *LINE_KEY,
        "line_text",
        coalesce("_damage", *parse_errors, lit("ok")).alias("status"),
        *schema.names,
        array_compact(array(*empty_fields)).alias("empty_fields"),
    )


def _parse_headers(lines: DataFrame, schema: StructType) -> DataFrame:
    """Return the field count and the position of each schema column for every file with a valid header."""
    line, names = col("line_text"), col("_names")
    required = [SOURCE_NAMES[name] for name in schema.names]

    def appears_once(name: Column) -> Column:
        return size(F.filter(names, lambda header_name: header_name == name)) == 1

    return (
        lines.where(col("line_no") == 1)
        .withColumn("_fields", split_fields(line))
        .withColumn("_names", transform("_fields", unquote))
        .where(
            is_well_quoted(line, col("_fields")) & forall(lit(required), appears_once)
        )
        .select(
            "file_name",
            size(names).alias("_width"),
            array(
                *(array_position(names, name).cast("int") - 1 for name in required)
            ).alias("_positions"),
        )
    )


def write_csv(rows: DataFrame, path: str, compression: str = "none") -> None:
    """Write RFC 4180 files with headers, preserving whitespace, microseconds and empty strings versus nulls."""
    rows.write.options(**_EXPORT_FORMAT).csv(path, compression=compression)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by :func:`write_csv`."""
    # Use a null sentinel that no field can match, so only unquoted empty fields are read as null.
    reader = spark.read.options(
        **_EXPORT_FORMAT, nullValue=uuid4().hex, multiLine=True, mode="FAILFAST"
    )
    return reader.csv(path, schema, enforceSchema=False)
