"""Read and write folders of RFC 4180 CSV files with a header row.

Embedded quotes are doubled, backslashes are literal, surrounding whitespace is preserved and a
quoted field may span lines. Spark's defaults differ on every one of these.
"""

import csv
import io
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice, zip_longest
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import DataType, DoubleType, IntegralType, StringType, StructType

from starsift.functions.expressions import (
    with_derived_columns,
    quote_identifier,
    alias_expressions,
)
from starsift.functions.numbers import parse_count, parse_number
from starsift.schemas import InputError
from starsift.session import ONE_TASK_PER_FILE, session_settings
from starsift.sources import filesystem
from starsift.workspace import store

_CSV_OPTIONS = dict(
    header=True,
    escape='"',
    ignoreLeadingWhiteSpace=False,
    ignoreTrailingWhiteSpace=False,
)

# Without an explicit charToEscapeQuoteEscaping, the reader uses NUL for it and drops that character.
_READ_OPTIONS = dict(
    _CSV_OPTIONS, multiLine=True, enforceSchema=False, charToEscapeQuoteEscaping='"'
)

# Data files, plus the marker and checksum files written by output committers.
_SPARK_OUTPUT_GLOB = "{part-*.csv,_*,.*.crc,.spark-staging-*}"

_RECORDS_PER_BATCH = 5000

# Limit the characters per field so an unclosed quote is reported before it exhausts the task's memory.
_MAX_FIELD_SIZE = 1 << 26


def write_csv(rows: DataFrame, folder: str) -> None:
    """Write CSV files, overwriting previous output. An empty DataFrame produces one header-only file.

    A path that contains anything else is rejected, so a mistyped argument cannot delete other data.
    """
    spark = rows.sparkSession
    unexpected_count = filesystem.count_entries(
        spark, folder
    ) - filesystem.count_entries(spark, folder, _SPARK_OUTPUT_GLOB)
    if unexpected_count or filesystem.is_file(spark, folder):
        raise FileExistsError(f"{folder} holds something other than earlier CSV output")
    rows.write.csv(
        folder, mode="overwrite", emptyValue="", lineSep="\n", **_CSV_OPTIONS
    )


def write_csv_unless_empty(rows: DataFrame, folder: str) -> bool:
    """Call :func:`write_csv` unless ``rows`` is empty, in which case previous output is preserved.

    Returns whether anything was written.
    """
    if rows.isEmpty():
        return False
    write_csv(rows, folder)
    return True


def read_written_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`write_csv`, selecting the columns of ``schema`` that are present."""
    # Set lineSep explicitly: auto-detection also normalises CRLF inside quoted fields.
    return _cast_to_schema(
        spark.read.options(**_READ_OPTIONS).csv(folder, lineSep="\n"), schema
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files from any source without dropping records, selecting the ``schema`` columns in the header.

    A file may mix LF and CRLF line endings, and short records are padded with nulls. Parsing is eager,
    and :class:`InputError` identifies a file with malformed quoting, extra fields in a record or a
    mismatched header. Use :mod:`starsift.sources.landed_files` for files whose headers differ.
    """
    text_df = spark.read.text(path, lineSep="\n")
    lines = text_df.selectExpr(
        "_metadata.file_path AS file", "make_valid_utf8(value) AS line"
    )
    header_row = lines.filter(r"line RLIKE r'[^\r]'").first()
    if header_row is None:
        raise InputError(f"{path} is unreadable: it has no header")
    header = next(filter(None, csv.reader(_restore_line_endings([header_row.line]))))
    names = [name for name in schema.names if name in header]
    output_schema = ", ".join(
        f"{quote_identifier(name)} string" for name in [*names, "_problem"]
    )
    error_observation = Observation()
    # Files cannot be split: detecting whether a line is inside quotes requires parsing from the start.
    with session_settings(spark, ONE_TASK_PER_FILE):
        parsed_df = _partition_by_file(lines).mapInArrow(
            partial(_parse_files, header=header, names=names), output_schema
        )
        cells = store(
            parsed_df.observe(
                error_observation, *alias_expressions(problem="min(_problem)")
            ),
            "csv-records",
        )
    if error_message := error_observation.get["problem"]:
        raise InputError(error_message)
    return _cast_to_schema(cells, schema)


def cast_cell(cell: str, kind: DataType) -> str:
    """Build a SQL expression that casts a string cell to ``kind``, yielding null for invalid values."""
    if isinstance(kind, StringType):
        return cell
    if isinstance(kind, DoubleType):
        return parse_number(cell)
    value_expr = parse_count(cell) if isinstance(kind, IntegralType) else cell
    return f"try_cast({value_expr} AS {kind.simpleString()})"


def _cast_to_schema(cells: DataFrame, schema: StructType) -> DataFrame:
    def cast_column(cell: str, kind: DataType) -> str:
        if isinstance(kind, DoubleType):
            return f"if({cell} IN ('Infinity', '-Infinity'), double({cell}), {cast_cell(cell, kind)}) AS {cell}"
        return f"{cast_cell(cell, kind)} AS {cell}"

    return cells.selectExpr(
        *(
            cast_column(quote_identifier(f.name), f.dataType)
            for f in schema
            if f.name in cells.columns
        )
    )


def _partition_by_file(lines: DataFrame) -> DataFrame:
    """Keep each file's lines ordered in one partition, shuffling only if the split size could not be overridden."""
    if all(
        lines.sparkSession.conf.get(key) == value
        for key, value in ONE_TASK_PER_FILE.items()
    ):
        return lines
    indexed_df = with_derived_columns(
        lines,
        split="_metadata.file_block_start",
        position="monotonically_increasing_id()",
    )
    return (
        indexed_df.repartition("file")
        .sortWithinPartitions("file", "split", "position")
        .select(*lines.columns)
    )


def _parse_files(
    batches: Iterator[pa.RecordBatch], header: list[str], names: list[str]
) -> Iterator[pa.RecordBatch]:
    """Yield batches of the columns in ``names``, plus one ``_problem`` row for each malformed file."""
    csv.field_size_limit(_MAX_FIELD_SIZE)
    arrow_schema = pa.schema(dict.fromkeys([*names, "_problem"], pa.string()))
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_numpy(zero_copy_only=False) for column in batch))
    )
    for file_path, lines in groupby(rows, itemgetter(0)):
        records = _parse_and_validate_records((line for _, line in lines), header)
        try:
            while chunk := list(islice(records, _RECORDS_PER_BATCH)):
                arrays = {
                    column[0]: pa.array(column[1:], pa.string())
                    for column in zip_longest(header, *chunk)
                }
                output_arrays = [
                    pc.if_else(pc.equal(arrays[name], ""), None, arrays[name])
                    for name in names
                ]
                yield pa.record_batch(
                    [*output_arrays, pa.nulls(len(chunk), pa.string())], arrow_schema
                )
        except InputError as error:
            yield pa.RecordBatch.from_pylist(
                [{"_problem": f"{file_path} is unreadable: {error}"}], arrow_schema
            )


def _parse_and_validate_records(
    lines: Iterable[str], header: list[str]
) -> Iterator[list[str]]:
    records = filter(None, csv.reader(_restore_line_endings(lines), strict=True))
    record_no = 0
    try:
        if next(records, header) != header:
            raise InputError("its header does not conform to that of the other files")
        for record_no, record in enumerate(records, 1):
            if len(record) > len(header):
                raise InputError(
                    f"record {record_no} has {len(record)} cells and the header {len(header)}"
                )
            yield record
    except csv.Error as error:
        raise InputError(
            f"a quote in record {record_no + 1} is not closed properly ({error})"
        ) from None


def _restore_line_endings(lines: Iterable[str]) -> Iterator[str]:
    """Yield lines with their trailing line feed restored, also splitting after bare carriage returns."""
    for line in lines:
        yield from (
            io.StringIO(f"{line}\n", newline="") if "\r" in line else [f"{line}\n"]
        )
