"""Exact deduplication with salted aggregation to handle skew, using only Spark built-ins.

Duplicates are aggregated within each task, then per digest and salt, then across salts. The text is part of the
grouping key at all three stages, so the digest only affects partitioning and collisions never merge distinct texts.
The full corpus is shuffled once: only the per-salt aggregates of large groups carry text into later shuffles.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    sha2,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    when,
    xxhash64,
)

from starsift.llm.documents import DOC_KEY_COLUMNS, select_with_doc_key, survivors
from starsift.workspace import store

_MIN_ROWS_TO_SALT = 16
_MAX_SALTED_DIGESTS = 100_000


def group_exact_duplicates(
    documents: DataFrame, digest: Callable[[str], Column] = xxhash64
) -> DataFrame:
    """Assign each document to a group of identical texts, returning one row per input row.

    Output columns: ``doc_id``, ``keep_id`` (the group's largest id), ``group_size``, ``kept``, ``text_sha256``
    and the document key. Exactly one row per group is marked ``kept``, even with duplicate rows or tied ids.
    Null and empty texts are treated as equal. A null id is kept only if its group has no non-null id.
    See :mod:`starsift.llm.documents` for other edge cases.
    """
    salted_df = _salt_hot_keys(
        select_with_doc_key(documents).withColumn("digest", digest("text"))
    )
    partial_groups = store(_aggregate_per_salt(salted_df), "salt-winners")

    unsalted_groups = partial_groups.filter("salt IS NULL").withColumns(
        {"group_size": col("copies"), "wins": lit(True)}
    )
    groups = unsalted_groups.withColumn("keep_id", col("winner_id")).unionByName(
        _merge_across_salts(partial_groups)
    )
    members = groups.select("*", posexplode("members").alias("place", "member"))
    return members.select(
        "member.doc_id",
        "keep_id",
        "group_size",
        (col("wins") & (col("place") == 0)).alias("kept"),
        "text_sha256",
        *(f"member.{name}" for name in DOC_KEY_COLUMNS),
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Deduplicate ``documents`` by text, keeping the row selected by :func:`group_exact_duplicates`."""
    return survivors(documents, group_exact_duplicates(documents))


def _salt_hot_keys(df: DataFrame) -> DataFrame:
    """Salt the most frequent digests, using about sqrt(n) salts for a digest with n rows.

    Salting by partition id lets each task combine its duplicates into one row and also spreads fully identical rows.
    All other digests have under 16 rows or under 1/100,000 of the table, and get a null salt.
    """
    hot_keys = (
        df.groupBy("digest")
        .count()
        .filter(col("count") >= _MIN_ROWS_TO_SALT)
        .orderBy(desc("count"), "digest")
        .limit(_MAX_SALTED_DIGESTS)
    )
    salt = pmod(spark_partition_id(), ceil(sqrt("count")))
    return df.join(broadcast(hot_keys), "digest", "left").withColumn("salt", salt)


def _aggregate_per_salt(df: DataFrame) -> DataFrame:
    """Collect members per text and salt, largest id first. Spark's partial aggregation is the map-side combine."""
    members = sort_array(collect_list(struct("doc_id", *DOC_KEY_COLUMNS)), asc=False)
    return (
        df.groupBy("digest", "salt", "text")
        .agg(
            members.alias("members"),
            F.max("doc_id").alias("winner_id"),
            count("*").alias("copies"),
        )
        .withColumns(
            {
                "text_sha256": sha2("text", 256),
                "text": when(col("salt").isNotNull(), col("text")),
            }
        )
    )


def _merge_across_salts(partial_groups: DataFrame) -> DataFrame:
    """Return salted groups with ``group_size``, ``keep_id`` and ``wins`` computed across all salts of each text."""
    salted_groups = partial_groups.filter("salt IS NOT NULL")
    totals = salted_groups.groupBy("digest", "text").agg(
        F.max(struct("winner_id", "salt")).alias("best"),
        F.sum("copies").alias("group_size"),
        collect_list("salt").alias("salts"),
    )
    results_per_salt = totals.withColumn("salt", explode("salts")).select(
        "digest",
        "salt",
        "text",
        "group_size",
        col("best.winner_id").alias("keep_id"),
        (col("salt") == col("best.salt")).alias("wins"),
    )
    return salted_groups.join(
        results_per_salt.hint("merge"), ["digest", "salt", "text"]
    )
