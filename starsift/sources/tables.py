"""Read input tables stored as Parquet, JSON Lines or CSV."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starsift.schemas import require_columns
from starsift.sources import csv_folders, filesystem
from starsift.sources.versioned import VersionedTable

_JSON_SUFFIXES = (".json", ".jsonl")


def read_table(
    spark: SparkSession, path: str, schema: StructType, optional: Iterable[str] = ()
) -> DataFrame:
    """Read a file or folder, raising if the path or a required column of ``schema`` is missing.

    Versioned tables are detected from the folder contents. Otherwise the extension determines the format:
    ``.parquet``, ``.json`` or ``.jsonl``, defaulting to CSV with a header. JSON Lines files have no header
    to validate, so missing keys become null. A malformed JSON line is treated as a failed fetch in a
    payload feed, and is an error in any other table.
    """
    if not filesystem.exists(spark, path):
        raise FileNotFoundError(f"No input at {path}")
    normalised_path = path.rstrip("/")
    if (versioned_table := VersionedTable(spark, path)).exists():
        df = versioned_table.read()
    elif normalised_path.endswith(_JSON_SUFFIXES):
        return spark.read.json(
            path,
            schema=schema,
            mode="PERMISSIVE" if "payload" in schema.names else "FAILFAST",
        )
    elif normalised_path.endswith(".parquet"):
        df = spark.read.parquet(path)
    else:
        df = csv_folders.read_csv(spark, path, schema)
    require_columns(df, set(schema.names) - set(optional), path)
    return df.to(StructType([field for field in schema if field.name in df.columns]))


def repartition_if_needed(df: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition across all cores before expensive per-row work if the scan would leave most cores idle.

    This happens with a small file or a single large Parquet row group. A table with enough
    partitions is returned unchanged, so large inputs avoid the shuffle. Hash partitioning by
    ``unique_key`` is cheaper than round-robin partitioning.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = df.rdd.getNumPartitions()
    if (
        parallelism / 2 <= num_partitions <= parallelism
        and len(df.inputFiles()) < parallelism / 2
    ):
        num_partitions = df.selectExpr("spark_partition_id()").distinct().count()
    return (
        df
        if num_partitions >= parallelism / 2
        else df.repartition(parallelism, *unique_key)
    )
