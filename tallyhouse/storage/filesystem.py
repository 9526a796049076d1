"""Hadoop file system operations that Spark's readers and writers do not provide."""

from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_HADOOP_FS_PACKAGE = "org.apache.hadoop.fs"

# NUL cannot appear in a path, so it is a safe delimiter.
_SEPARATOR = "\0"


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for ``path``."""
    raw_path = getattr(spark._jvm, f"{_HADOOP_FS_PACKAGE}.Path")(path)
    file_system = raw_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(raw_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its scheme. The path need not exist."""
    return resolve_hadoop_path(spark, path)[1].toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the absolute paths of files and folders matching a path or glob pattern."""
    file_system, path = resolve_hadoop_path(spark, pattern)
    return _statuses_to_paths(spark, file_system.globStatus(path))


def java_array_to_strings(spark: SparkSession, array: JavaObject) -> list[str]:
    """Convert a Java array of paths to strings, avoiding a Py4J call per element."""
    return scala_seq_to_strings(
        getattr(spark._jvm, "scala.Predef").genericWrapArray(array)
    )


def scala_seq_to_strings(paths: JavaObject) -> list[str]:
    """Convert a Scala sequence of paths to strings in a single Py4J call."""
    return [path for path in paths.mkString(_SEPARATOR).split(_SEPARATOR) if path]


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, or an empty list if it does not exist."""
    file_system, path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    entries = _statuses_to_paths(spark, file_system.listStatus(path))
    return sorted(entry.rpartition("/")[2] for entry in entries)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and any missing parents."""
    file_system, path = resolve_hadoop_path(spark, folder)
    if not file_system.mkdirs(path):
        raise OSError(f"could not create {folder}")


def create_file(spark: SparkSession, file_path: str, content: bytes) -> None:
    """Create a small file, failing if it exists."""
    file_system, path = resolve_hadoop_path(spark, file_path)
    with closing(file_system.create(path, False)) as stream:
        stream.write(content)


def create_marker(spark: SparkSession, file_path: str) -> None:
    """Create an empty file, failing if it exists."""
    create_file(spark, file_path, b"")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder within the same file system."""
    file_system, path = resolve_hadoop_path(spark, source)
    if not file_system.rename(path, resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def _statuses_to_paths(spark: SparkSession, statuses: JavaObject | None) -> list[str]:
    if not (size := len(statuses or ())):
        return []
    # Some file systems return an array of a FileStatus subclass, which Py4J rejects as an argument.
    base_array = spark._sc._gateway.new_array(
        getattr(spark._jvm, f"{_HADOOP_FS_PACKAGE}.FileStatus"), size
    )
    getattr(spark._jvm, "java.lang.System").arraycopy(statuses, 0, base_array, 0, size)
    return java_array_to_strings(
        spark,
        getattr(spark._jvm, f"{_HADOOP_FS_PACKAGE}.FileUtil").stat2Paths(base_array),
    )
