"""Small file questions, answered by the file system that the session uses for the path."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _at(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def exists(spark: SparkSession, path: str) -> bool:
    system, place = _at(spark, path)
    return system.exists(place)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """The size of a file or of all files in a folder; 0 if there is none."""
    system, place = _at(spark, path)
    return system.getContentSummary(place).getLength() if system.exists(place) else 0


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Paths directly under a folder, by name; a missing folder holds none."""
    system, place = _at(spark, path)
    if not system.exists(place):
        return []
    return sorted(entry.getPath().toString() for entry in system.listStatus(place))


def write_marker(spark: SparkSession, path: str) -> None:
    """An empty file whose presence says that something is done."""
    system, place = _at(spark, path)
    system.create(place, True).close()


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller itself made earlier in the same run."""
    system, place = _at(spark, path)
    system.delete(place, True)
