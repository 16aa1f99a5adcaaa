"""File system operations missing from the DataFrame API, for any Hadoop-compatible storage."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    # Looking up the fully qualified name takes one JVM call instead of one per name segment.
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a directory if it does not exist, and return its fully qualified URI."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def partition_names(spark: SparkSession, path: str, column: str) -> list[str]:
    """Return the sorted partition values of ``column`` without listing or reading data files."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    names = (entry.getPath().getName() for entry in file_system.listStatus(hadoop_path))
    prefix = f"{column}="
    return sorted(
        name.removeprefix(prefix) for name in names if name.startswith(prefix)
    )


def find_data_file(spark: SparkSession, folder: str) -> str | None:
    """Return the path of any one data file in ``folder``, or ``None`` if there are none."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return None
    entries = file_system.listStatusIterator(hadoop_path)
    while entries.hasNext():
        path = entries.next().getPath()
        if not path.getName().startswith(("_", ".")):
            return path.toString()
    return None


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return ``None`` if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file via a temp file and rename, so a failure keeps the old file."""
    parent_dir, _, name = path.rpartition("/")
    temp_path = f"{parent_dir}/_{name}.{uuid.uuid4().hex}"
    write_bytes(spark, temp_path, text.encode())
    (file_system, source), (_, target) = resolve_hadoop_path(
        spark, temp_path
    ), resolve_hadoop_path(spark, path)
    fs_package = spark._jvm.org.apache.hadoop.fs
    rename_enum = getattr(fs_package, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    context = fs_package.FileContext.getFileContext(
        file_system.getUri(), file_system.getConf()
    )
    context.rename(
        file_system.makeQualified(source), file_system.makeQualified(target), options
    )
