"""File operations missing from the DataFrame API, for any file system that Spark supports."""

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the names in a folder that match a glob pattern, or an empty list if the folder does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    return [
        status.getPath().getName()
        for status in file_system.listStatus(hadoop_path, glob_filter)
    ]


def fingerprint_path(spark: SparkSession, path: str) -> str:
    """Return a metadata-only fingerprint that changes when a file under the path is added, removed or rewritten."""
    listing = spark.read.format("binaryFile").load(path)
    count, digest = listing.selectExpr(
        "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()
    return f"{count}:{digest}"


def move_into(spark: SparkSession, path: str, folder: str, name: str) -> None:
    """Move a file or folder to ``folder/name``, creating the destination folder if needed."""
    file_system, source = resolve_hadoop_path(spark, path)
    _, target = resolve_hadoop_path(spark, f"{folder}/{name}")
    if not (
        file_system.mkdirs(target.getParent()) and file_system.rename(source, target)
    ):
        raise OSError(f"Could not move {path} into {folder}.")


def write_file(spark: SparkSession, path: str, content: str | bytes = "") -> None:
    """Create a small file. Fails if it exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content.encode() if isinstance(content, str) else content)
    finally:
        stream.close()


def read_file(spark: SparkSession, path: str) -> str:
    """Read a small file as text."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()
