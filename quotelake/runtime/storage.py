"""File and directory operations for any Hadoop-compatible file system."""

from contextlib import closing

from pyspark.sql import SparkSession

from quotelake.errors import QuoteLakeError


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, with ``.`` and ``..`` resolved so paths can be compared."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def has_entries(spark: SparkSession, folder: str) -> bool:
    """Return whether a directory exists and is non-empty."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    return fs.exists(hadoop_path) and fs.listStatusIterator(hadoop_path).hasNext()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def modification_times(spark: SparkSession, folder: str) -> dict[str, int]:
    """Map each immediate subdirectory to its mtime (when an entry was last added or removed)."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    dir_statuses = (status for status in statuses if status.isDirectory())
    return {
        status.getPath().getName(): status.getModificationTime()
        for status in dir_statuses
    }


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as input_stream:
        return input_stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting it if it exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as output_stream:
        output_stream.write(text.encode())


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.create(hadoop_path).close()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, failing if ``target`` already exists."""
    fs, source_path = _get_filesystem_and_path(spark, source)
    _, target_path = _get_filesystem_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise QuoteLakeError(f"cannot rename {source} to {target}")


class ManagedFolder:
    """A directory created by the current run. A run may only delete directories it created."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._files, self._location = _get_filesystem_and_path(spark, path)
        if self._files.exists(self._location) or not self._files.mkdirs(self._location):
            raise QuoteLakeError(f"cannot create a new folder at {path}")

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._files.delete(self._location, True)

    def remove_on_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        self._files.deleteOnExit(self._location)
