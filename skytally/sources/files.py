"""File format options, directory listings and text file I/O for any Spark-supported file system."""

import uuid
from bisect import bisect_left
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# CSV is headerless, with quotes doubled as in RFC 4180. A null is an empty field, '' is `""`.
_CSV_OPTIONS = {
    "header": "false",
    "escape": '"',
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

WRITE_OPTIONS = {
    "parquet": {},
    "csv": {
        **_CSV_OPTIONS,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        # The writer quotes a first field that starts with the comment character, which prevents
        # readers from mistaking a leading U+FEFF for a byte order mark.
        "comment": "\ufeff",
    },
}
# On local disk, Hadoop writes a checksum file per data file and may spawn a process for each.
# With thousands of small files, this takes a third of the time. Other file systems are unaffected.
WITHOUT_LOCAL_CHECKSUMS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
READ_OPTIONS = {
    "parquet": {},
    # Spark reads `""` as null unless `nullValue` is set, so use a sentinel that no file contains.
    "csv": {**_CSV_OPTIONS, "multiLine": "true", "nullValue": uuid.uuid4().hex},
}


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified `path`, including its scheme, as it appears in Spark listings."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_file_version(spark: SparkSession, path: str) -> str | None:
    """Return a version ID from the file's modification time and size, or None for a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return (
        f"{status.getModificationTime()}-{status.getLen()}" if status.isFile() else None
    )


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_partition_values(spark: SparkSession, folder: str, column: str) -> list[str]:
    """Return the sorted partition values of `column`, or an empty list if `folder` is missing."""
    names = names_in(spark, folder)
    return [
        name.removeprefix(f"{column}=")
        for name in names
        if name.startswith(f"{column}=")
    ]


def next_partition_number(spark: SparkSession, folder: str, column: str) -> int:
    """Return the highest `<column>=<number>` partition value plus one, or 1 if there are none."""
    return 1 + max(map(int, list_partition_values(spark, folder, column)), default=0)


def count_numbered_files(spark: SparkSession, folder: str) -> int:
    """Count the files named 1, 2, 3, ... in `folder`, using binary search to avoid a listing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)

    def is_missing(number: int) -> bool:
        return not fs.exists(hadoop_path.suffix(f"/{number}"))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return (
        bisect_left(range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing)
        - 1
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    temp_path = f"{path}.{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())
    move(spark, temp_path, path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename `source` to `target`, which must not already exist."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    if not fs.exists(target_path.getParent()):
        fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _resolve_hadoop_path(spark, source)[1], target_path
    ):
        raise OSError(
            f"Cannot move {source} to {target}. Is another job writing there?"
        )


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
