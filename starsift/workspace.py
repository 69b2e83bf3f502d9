"""Storage for intermediate results that must survive executor loss.

All files are written under the shared folder configured in ``spark.checkpoint.dir``.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from starsift.session import session_settings

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Delete a query's shuffle files as soon as it finishes instead of waiting for garbage collection.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, setting it as the checkpoint directory if needed.

    Only a local session may leave it unset, in which case a temporary folder is created and removed on exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="starsift-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if (
        checkpoint_dir is None
        or urlparse(folder).path.rstrip("/") not in checkpoint_dir
    ):
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/starsift/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, truncating the lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def store(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to the shared folder as Parquet and read them back.

    Unlike a checkpoint, the copy is compressed, supports column pruning and has a known size.
    """
    spark = rows.sparkSession
    folder = make_scratch_path(spark, prefix)
    with session_settings(spark, SHUFFLE_CLEANUP_SETTINGS):
        rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within a ``with`` block, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
