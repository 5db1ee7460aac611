"""Read CSV files with per-file headers and multiline quoted fields.

Spark's CSV source applies one header to a whole folder, cannot number records, and reads each
multiline file in a single task. Instead, ``csv_splits`` splits files into records, and this module
parses the records into fields and maps them to columns using each file's header.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill.functions.text import null_if_missing
from tunemill.sources.csv_splits import (
    FIELD_PATTERN,
    QUOTED_CONTENT_PATTERN,
    read_raw_records,
)
from tunemill.sources.scratch import materialize

SURPLUS_FIELDS = "surplus fields"

HeaderPredicate = Callable[[Column], Column]


def header_in(*names: str) -> HeaderPredicate:
    """Return a predicate that matches a header equal to one of ``names``."""
    return lambda header: header.isin(*names)


@dataclass(frozen=True)
class CsvLayout:
    """Rules for mapping a file's headers to output columns.

    Headers are lowercased and spaces are replaced with ``_``. Each column maps to the first header
    that matches its predicate. A file missing any of the ``required`` headers is rejected.
    """

    encoding: str
    columns: Mapping[str, HeaderPredicate]
    required: tuple[str, ...]


@dataclass(frozen=True)
class CsvScan:
    """The result of a CSV scan. Each DataFrame keeps the input columns that identify the file.

    ``files`` has each file's ``outcome`` (read, empty or missing_column) and the matched header in
    ``<column>_header``. ``records`` has ``record_no``, the layout's columns as strings and a
    ``has_<column>`` flag for each. ``rejected`` has a ``reason`` and the raw ``fields`` for each
    rejected file, each record with extra fields and each line of a record with an unclosed quote.
    """

    files: DataFrame
    records: DataFrame
    rejected: DataFrame


def split_fields(record: Column) -> Column:
    """Split a CSV record into an array of unquoted fields."""

    def unquote_field(field: Column) -> Column:
        content, suffix = (
            F.regexp_extract(field, rf'(?s)\A"({QUOTED_CONTENT_PATTERN})"(.*)', n)
            for n in (1, 2)
        )
        value = F.concat(F.replace(content, F.lit('""'), F.lit('"')), suffix)
        return F.when(field.startswith('"'), value).otherwise(field)

    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({FIELD_PATTERN}),"), 1
    )
    return F.when(record.contains('"'), F.transform(fields, unquote_field)).otherwise(
        F.split(record, ",")
    )


def _with_header_metadata(
    files_df: DataFrame, records_df: DataFrame, layout: CsvLayout
) -> DataFrame:
    """Add each file's ``header``, missing headers (``lacks``) and positions (``at_<column>``)."""
    headers_df = records_df.filter("record_no = 0 AND NOT unclosed").selectExpr(
        "uri", "fields AS header"
    )
    normalized_names = F.transform(
        "header", lambda name: F.replace(F.lower(name), F.lit(" "), F.lit("_"))
    )
    positions = {
        f"at_{name}": F.array_position(F.transform("names", predicate), True).cast(
            "int"
        )
        for name, predicate in layout.columns.items()
    }
    missing_headers = F.array_except(F.lit(list(layout.required)), "names")
    return (
        files_df.join(headers_df, "uri", "left")
        .withColumn("names", normalized_names)
        .withColumns(
            {**positions, "width": F.array_size("names"), "lacks": missing_headers}
        )
    )


def scan_csv(files_df: DataFrame, layout: CsvLayout) -> CsvScan:
    """Read the layout's columns from ``files_df`` (``uri``, ``size``) using each file's header.

    Values are returned as untrimmed strings. Missing-value markers, absent columns and the missing
    trailing fields of a short record become null.
    """
    source_columns = files_df.drop("uri", "size").columns
    fields = F.when(F.col("unclosed"), F.array("text")).otherwise(
        split_fields(F.col("text"))
    )
    raw_df = read_raw_records(files_df, layout.encoding)
    records_df = materialize(raw_df.withColumn("fields", fields).drop("text"))
    outcome = F.when(F.col("header").isNull(), "empty").when(
        F.size("lacks") > 0, "missing_column"
    )
    headers_df = _with_header_metadata(files_df, records_df, layout).withColumn(
        "outcome", outcome.otherwise("read")
    )
    headers_df = materialize(headers_df)

    data_df = records_df.filter("record_no > 0 OR unclosed").join(headers_df, "uri")
    valid_df = data_df.filter(
        "outcome = 'read' AND NOT unclosed AND size(fields) <= width"
    ).select(
        *source_columns,
        "record_no",
        *(F.expr(f"at_{name} > 0 AS has_{name}") for name in layout.columns),
        *(
            null_if_missing(F.expr(f"get(fields, at_{name} - 1)")).alias(name)
            for name in layout.columns
        ),
    )
    malformed_df = data_df.filter(
        "unclosed OR outcome = 'read' AND size(fields) > width"
    ).selectExpr(
        *source_columns,
        "record_no",
        f"if(unclosed, 'unclosed quote', '{SURPLUS_FIELDS}') reason",
        "fields",
    )
    rejected_files_df = headers_df.filter("outcome != 'read'").selectExpr(
        *source_columns,
        "0L",
        "coalesce('file lacks ' || array_join(lacks, ', '), 'empty file')",
        "header",
    )
    matched_headers = (
        f"get(names, at_{name} - 1) AS {name}_header" for name in layout.columns
    )
    return CsvScan(
        headers_df.selectExpr(*source_columns, "outcome", *matched_headers),
        valid_df,
        malformed_df.union(rejected_files_df),
    )


def write_csv(df: DataFrame, folder: str) -> None:
    """Overwrite a folder with CSV files with headers, keeping quotes, newlines and whitespace."""
    df.write.csv(
        folder,
        mode="overwrite",
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_written_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of ``write_csv`` as string columns. Each part file is one task's output."""
    return spark.read.csv(folder, header=True, escape='"', multiLine=True, lineSep="\n")
