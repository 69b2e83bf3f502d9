"""Parse raw review CSV files from external collectors, with each file's content in ``csv_text``.

Each file has its own header and may be malformed. Spark's CSV reader assumes one header for all
files and cannot reject individual files, so records and fields are parsed with SQL expressions.
"""

from pyspark.sql import DataFrame, SparkSession

from starsift.functions.expressions import (
    with_derived_columns,
    with_columns_no_pushdown,
    literal,
    format_sql_literals,
    alias_expressions,
)
from starsift.functions.missing import null_if_missing
from starsift.schemas import RAW_REVIEWS, REQUIRED_RAW_COLUMNS
from starsift.sources.csv_folders import cast_cell

# A doubled quote matches as two adjacent quoted segments. All quantifiers are possessive, so
# matching takes linear time and constant stack depth regardless of file size.
_CELL_PATTERN = r'(?:"[^"]*+")*+(?!")[^,\r\n]*+'
_RECORD_PATTERN = rf"(?=[^\r\n]){_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"
_FILE_PATTERN = rf"\A{_CELL_PATTERN}(?:[,\r\n]{_CELL_PATTERN})*+\z"

_BYTE_ORDER_MARK = "\ufeff"


def load_folder(spark: SparkSession, *paths: str) -> DataFrame:
    """Load the given files or folders as one row per file, with the ``review_files`` schema plus ``path``.

    ``file_id`` hashes the path, modification time and length, so a file redelivered under the same
    name is treated as new. Files are opened only if ``csv_text`` is used.
    """
    return spark.read.load(list(paths), "binaryFile").selectExpr(
        "xxhash64(path, modificationTime, length) AS file_id",
        "CAST(modificationTime AS TIMESTAMP_NTZ) AS landed_at",
        "make_valid_utf8(string(content)) AS csv_text",
        "path",
    )


def audit_files(files_df: DataFrame) -> DataFrame:
    """Report each file's validation status, missing and unknown columns, and record count.

    ``status`` is ``unreadable`` (no text, no header, or truncated inside a quoted field),
    ``missing_columns`` or ``ok``. The other audit columns are null for unreadable files.
    """
    unknown_expr = (
        f"array_except(header, array({format_sql_literals(RAW_REVIEWS.names)}))"
    )
    return _inspect_files(files_df).select(
        "file_id",
        *alias_expressions(
            status="""CASE WHEN NOT readable THEN 'unreadable'
                           WHEN size(absent) > 0 THEN 'missing_columns' ELSE 'ok' END""",
            absent_columns="if(readable, array_join(sort_array(absent), ','), NULL)",
            unknown_columns=f"if(readable, array_join(sort_array({unknown_expr}), ','), NULL)",
            records=f"if(readable, regexp_count(content, r'{_RECORD_PATTERN}') - 1L, NULL)",
        ),
    )


def refused(files_df: DataFrame) -> DataFrame:
    """Return the files that :func:`records` skips, with the rejection reason."""
    return (
        audit_files(files_df)
        .filter("status != 'ok'")
        .select("file_id", "status", "absent_columns")
    )


def records(files_df: DataFrame) -> DataFrame:
    """Parse all valid files into typed raw reviews, with ``file_id`` and ``record_no``.

    Fields are mapped by header name. Missing columns, missing trailing fields, missing-value
    markers and invalid numbers become null; all other text is preserved.
    """
    index_exprs = ", ".join(
        f"int(array_position(header, {literal(name)})) - 1"
        for name in RAW_REVIEWS.names
    )
    records_df = (
        _inspect_files(files_df)
        .filter("readable AND size(absent) = 0")
        .selectExpr("file_id", "content", f"array({index_exprs}) AS places")
        .selectExpr(
            "file_id",
            "places",
            f"posexplode(regexp_extract_all(content, r'{_RECORD_PATTERN}', 0)) AS (record_no, record)",
        )
        .filter("record_no > 0")
    )
    typed_df = with_columns_no_pushdown(
        with_derived_columns(records_df, cells=_split_record("record")),
        **{
            f.name: cast_cell(f"get(cells, places[{i}])", f.dataType)
            for i, f in enumerate(RAW_REVIEWS)
        },
    )
    return typed_df.selectExpr(
        "file_id",
        "record_no",
        *(f"{null_if_missing(f.name, f.dataType)} AS {f.name}" for f in RAW_REVIEWS),
    )


def _inspect_files(files_df: DataFrame) -> DataFrame:
    """Derive each file's ``content``, ``header``, missing required columns (``absent``) and ``readable`` flag."""
    content_df = files_df.selectExpr(
        "file_id",
        f"if(startswith(csv_text, '{_BYTE_ORDER_MARK}'), substring(csv_text, 2), csv_text) AS content",
    )
    inspected_df = with_columns_no_pushdown(
        with_derived_columns(
            content_df, first_record=f"regexp_extract(content, r'{_RECORD_PATTERN}', 0)"
        ),
        header=_split_record("first_record"),
        readable=f"coalesce(first_record != '' AND content RLIKE r'{_FILE_PATTERN}', false)",
    )
    return with_derived_columns(
        inspected_df,
        absent=f"array_except(array({format_sql_literals(REQUIRED_RAW_COLUMNS)}), header)",
    )


def _split_record(record: str) -> str:
    """Build a SQL expression that splits a record into unquoted fields. Most have no quotes and use a plain split."""
    fields_expr = f"regexp_extract_all(concat({record}, ','), r'({_CELL_PATTERN}),', 1)"
    unquote_expr = """if(cell LIKE '"%"', replace(substring(cell, 2, length(cell) - 2), '""', '"'), cell)"""
    return f"""if(contains({record}, '"'), transform({fields_expr}, cell -> {unquote_expr}), split({record}, ','))"""
