"""File system operations that the DataFrame API does not provide. None of them deletes data.

They use the Hadoop API with the session's credentials, so they work on any storage it can read.
"""

from pyspark.sql import SparkSession

DONE_MARKER = "_FINISHED"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a single file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, parent: str) -> list[str]:
    """Return the sorted entry names in ``parent``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, parent)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(entry.getPath().getName() for entry in entries)


def size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files in a folder and its subfolders."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def get_path_identity(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path. For a file, append its mtime, since it may be replaced."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return (
        f"{status.getPath()}@{status.getModificationTime() if status.isFile() else ''}"
    )


def ensure_exists(spark: SparkSession, folder: str) -> None:
    """Create a folder if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def move_data_files(spark: SparkSession, source: str, target: str) -> None:
    """Move Spark's part files from ``source`` to ``target``, preserving the partition layout."""
    ensure_exists(spark, target)
    for name in list_names(spark, source):
        if "=" in name:
            move_data_files(spark, f"{source}/{name}", f"{target}/{name}")
        elif name.startswith("part-"):
            fs, hadoop_path = _get_fs_and_path(spark, f"{source}/{name}")
            if not fs.rename(
                hadoop_path, _get_fs_and_path(spark, f"{target}/{name}")[1]
            ):
                raise OSError(f"could not move {source}/{name} to {target}")


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder has a completion marker."""
    return exists(spark, f"{folder}/{DONE_MARKER}")


def find_latest_complete(spark: SparkSession, parent: str) -> str:
    """Return the path of the completed folder in ``parent`` whose name sorts last."""
    for name in reversed(list_names(spark, parent)):
        if is_complete(spark, f"{parent}/{name}"):
            return f"{parent}/{name}"
    raise FileNotFoundError(f"nothing has been written to {parent}")


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Mark a folder as complete. Creating one empty file is atomic on every file system."""
    fs, marker_path = _get_fs_and_path(spark, f"{folder}/{DONE_MARKER}")
    fs.create(marker_path, False).close()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
