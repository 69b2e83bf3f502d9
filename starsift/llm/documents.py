"""Shared helpers for reading document tables and filtering them by operator results.

A document is a row with an integer ``doc_id`` and a ``text``. Unless an operator states otherwise:

- Null text is treated as an empty string, and text is never truncated.
- Each input row produces a result, so duplicate rows give duplicate results and empty input gives empty output.
- Rows with the same id but different text are separate documents, ordered by a hash of the text.
- Null ids are preserved, but a non-null id always takes precedence.
- Other columns are never read, so their names cannot collide with intermediate columns.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    nullif,
    struct,
    xxhash64,
)

from starsift.operators.joins import broadcast_if_small
from starsift.session import session_settings
from starsift.workspace import store

NULL_ID_RANK = 2**63 - 1

# Non-null composite key used to identify and sort documents.
DOC_KEY_COLUMNS = ["doc_rank", "doc_hash"]

# Arrow batches can reach 64 MB by default, and the Python worker and executor each buffer them several times.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def select_with_doc_key(
    documents: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    """Select ``doc_id``, :data:`DOC_KEY_COLUMNS`, the full ``text`` and any ``extra_columns``."""
    doc_rank, doc_hash = _doc_key_exprs()
    return documents.select(
        col("doc_id").cast("long").alias("doc_id"),
        doc_rank.alias("doc_rank"),
        doc_hash.alias("doc_hash"),
        text_or_empty().alias("text"),
        *extra_columns,
    )


def materialize_with_small_batches(df: DataFrame, label: str) -> DataFrame:
    """Run :func:`store` with small Arrow batches to limit worker memory when full texts are passed to Python."""
    with session_settings(df.sparkSession, _SMALL_ARROW_BATCH_CONF):
        return store(df, label)


def rank_to_doc_id(doc_rank: Column) -> Column:
    """Convert a ``doc_rank`` back to its nullable ``doc_id``."""
    return nullif(doc_rank, lit(NULL_ID_RANK))


def exclude_documents(documents: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Remove documents whose key is in the materialized table ``excluded_keys``, preserving the input schema."""
    return _join_on_doc_key(documents, excluded_keys, "left_anti")


def survivors(documents: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return the documents marked as ``kept`` in ``keep_flags``, preserving the input schema.

    ``keep_flags`` must have one row per input row. Retained rows are deduplicated by document key.
    """
    key_stats = keep_flags.groupBy(*DOC_KEY_COLUMNS).agg(
        bool_or("kept").alias("kept"), count("*").alias("copies")
    )
    excluded_keys = store(
        key_stats.filter("copies > 1 OR NOT kept"), "dropped-documents"
    )
    duplicate_keys = excluded_keys.filter("kept")
    if duplicate_keys.isEmpty():
        return exclude_documents(documents, excluded_keys)
    return exclude_documents(documents, excluded_keys).union(
        _deduplicate_by_doc_key(
            _join_on_doc_key(documents, duplicate_keys, "left_semi")
        )
    )


def _doc_key_exprs() -> tuple[Column, Column]:
    doc_rank = coalesce(col("doc_id").cast("long"), lit(NULL_ID_RANK))
    return doc_rank, xxhash64(doc_rank, text_or_empty())


def _join_on_doc_key(documents: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
    keys = broadcast_if_small(lookup_df.select(*DOC_KEY_COLUMNS))
    doc_rank, doc_hash = _doc_key_exprs()
    return documents.join(
        keys, (doc_rank == keys["doc_rank"]) & (doc_hash == keys["doc_hash"]), how
    )


def _deduplicate_by_doc_key(documents: DataFrame) -> DataFrame:
    keyed_docs = documents.select(
        struct(*_doc_key_exprs()).alias("identity"), struct("*").alias("row")
    )
    row_number = F.row_number().over(
        Window.partitionBy("identity").orderBy(xxhash64(col("row").cast("string")))
    )
    return keyed_docs.withColumn("copy", row_number).filter("copy = 1").select("row.*")
