"""Inspect paths on any file system that Spark can read."""

import re

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether the path or glob matches any file or folder."""
    return bool(_glob(spark, path))


def count_entries(spark: SparkSession, folder: str, pattern: str = "*") -> int:
    """Count the files and folders directly in ``folder`` that match a glob."""
    return len(_glob(spark, f"{escape_glob(folder)}/{pattern}"))


def listing(spark: SparkSession, folder: str) -> list[tuple[str, int, int]]:
    """Return the name, size and modification time of each entry directly in ``folder``, sorted by name."""
    entries = _glob(spark, f"{escape_glob(folder)}/*")
    return sorted(
        (entry.getPath().getName(), entry.getLen(), entry.getModificationTime())
        for entry in entries
    )


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file."""
    return any(entry.isFile() for entry in _glob(spark, escape_glob(path)))


def list_subfolders_containing(
    spark: SparkSession, folder: str, file_name: str
) -> list[str]:
    """Return the sorted names of the direct subfolders that contain ``file_name``."""
    files = _glob(spark, f"{escape_glob(folder)}/*/{file_name}")
    return sorted(file.getPath().getParent().getName() for file in files)


def require_input_outside_output(
    spark: SparkSession, input_path: str, output_folder: str
) -> None:
    """Raise if the output folder equals or contains the input, comparing fully qualified paths."""

    def qualify_path(path: str) -> str:
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        return fs.makeQualified(hadoop_path).toString().rstrip("/") + "/"

    if qualify_path(input_path).startswith(qualify_path(output_folder)):
        raise FileExistsError(f"The output folder {output_folder} holds the input")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _glob(spark: SparkSession, pattern: str):
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return fs.globStatus(hadoop_path) or []


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
