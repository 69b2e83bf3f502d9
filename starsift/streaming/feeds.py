"""Streaming file sources for payload records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_feed(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int = 1000
) -> DataFrame:
    """Stream records from Parquet files as they arrive in a folder, processing each file once."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def replay_as_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    landing_folder: str,
    num_batches: int = 3,
) -> DataFrame:
    """Replay an archived Parquet table in about ``num_batches`` micro-batches to backfill a live table.

    Micro-batches consist of whole files. A table with enough files is read in place; otherwise it
    is first repartitioned by its first column, the line id, and written to ``landing_folder``.
    """
    archive_df = spark.read.schema(schema).parquet(path)
    num_files = len(archive_df.inputFiles())
    if num_files >= num_batches:
        return read_feed(spark, path, schema, num_files // num_batches)
    parallelism = spark.sparkContext.defaultParallelism
    archive_df.repartition(num_batches * parallelism, schema.names[0]).write.parquet(
        landing_folder
    )
    return read_feed(spark, landing_folder, schema, parallelism)
