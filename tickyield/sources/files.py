"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.mkdirs(hadoop_path)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. It has no content, so it can never be partially written."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.create(hadoop_path).close()


def move(spark: SparkSession, path: str, target: str) -> None:
    """Rename a file or directory within one file system."""
    file_system, hadoop_path = _resolve(spark, path)
    if not file_system.rename(hadoop_path, _resolve(spark, target)[1]):
        raise OSError(f"cannot move {path} to {target}")


def get_qualified_url(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URL of a path, in the format of Spark's ``_metadata.file_path``."""
    file_system, hadoop_path = _resolve(spark, path)
    return (
        _resolve(spark, file_system.makeQualified(hadoop_path).toString())[1]
        .toUri()
        .toString()
    )
