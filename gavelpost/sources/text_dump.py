"""Read and write tab-separated dumps in the dialect that SQL databases use for bulk export.

Files are UTF-8 and start with a header. Null is ``\\N``, and a backslash escapes tabs, line breaks
and itself. A record is therefore always one line, which makes large files splittable across Spark
tasks and lets a malformed record be quarantined without affecting adjacent records.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    get,
    is_valid_utf8,
    isnull,
    lit,
    octet_length,
    raise_error,
    replace,
    size,
    sort_array,
    split,
    transform,
    when,
)
from pyspark.sql.types import DataType

SEPARATOR = "\t"
NULL_MARKER = r"\N"
ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r", "\0": r"\0"}

_BACKSLASH = "\\"


def write_dump(df: DataFrame, path: str, min_files: int = 4) -> None:
    """Write a table as a text dump, split into several files even if it has only one partition."""
    string_cols = [
        (
            _escape(col(name)) if data_type == "string" else col(name).cast("string")
        ).alias(name)
        for name, data_type in df.dtypes
    ]
    rows_per_file = max(1, df.count() // min_files)
    df.select(string_cols).write.option("maxRecordsPerFile", rows_per_file).csv(
        path,
        sep=SEPARATOR,
        header=True,
        quote="",
        nullValue=NULL_MARKER,
        emptyValue="",
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_dump(spark: SparkSession, path: str, schema: Mapping[str, str]) -> DataFrame:
    """Read a dump with declared column types.

    Adds a ``raw_text`` column with the original line and a ``problem`` column with any parse
    error. A header with reordered columns fails the read, since its records could otherwise parse
    successfully into the wrong columns.
    """
    line = col("value")
    raw_df = (
        spark.read.text(path)
        .where(~_is_header(line, list(schema)))
        .select(line.alias("raw_text"), split(line, SEPARATOR).alias("fields"))
    )
    fields = {name: get("fields", index) for index, name in enumerate(schema)}
    parsed_df = raw_df.withColumns(
        {name: _parse_field(fields[name], schema[name]) for name in schema}
    )

    parse_error = when(~is_valid_utf8("raw_text"), "not UTF-8")
    parse_error = parse_error.when(
        size("fields") != len(schema), f"expected {len(schema)} fields"
    )
    for name, data_type in schema.items():
        if data_type != "string":
            cast_failed = isnull(name) & (fields[name] != NULL_MARKER)
            parse_error = parse_error.when(cast_failed, f"{name} is not a {data_type}")
    return parsed_df.select(*schema, "raw_text", parse_error.alias("problem"))


def _is_header(line: Column, columns: list[str]) -> Column:
    header = SEPARATOR.join(columns)
    is_reordered = sort_array(split(line, SEPARATOR)) == lit(sorted(columns))
    return (
        when(octet_length(line) != len(header), False)
        .when(line == header, True)
        .when(
            is_reordered,
            raise_error(f"the dump's columns must be in the order {columns}"),
        )
        .otherwise(False)
    )


def _parse_field(text: Column, data_type: str) -> Column:
    """Parse a field, returning null for the null marker or a value that does not fit the type."""
    if data_type == "string":
        return when(text != NULL_MARKER, _unescape(text))
    if data_type.startswith("decimal"):
        scale = DataType.fromDDL(data_type).scale
        exceeds_scale = text.rlike(rf"\.\d{{{scale}}}0*[1-9]")
        return when(~exceeds_scale, text.try_cast(data_type))
    return when(text != NULL_MARKER, text.try_cast(data_type))


def _escape(text: Column) -> Column:
    for char, escaped in {_BACKSLASH: _BACKSLASH * 2, **ESCAPES}.items():
        text = replace(text, lit(char), lit(escaped))
    return text


def _unescape(text: Column) -> Column:
    def unescape_part(part: Column) -> Column:
        for char, escaped in ESCAPES.items():
            part = replace(part, lit(escaped), lit(char))
        return part

    parts = split(text, r"\\\\")
    unescaped = array_join(transform(parts, unescape_part), _BACKSLASH)
    return when(text.contains(_BACKSLASH), unescaped).otherwise(text)
