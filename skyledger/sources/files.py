"""Directory and marker file utilities built on the Hadoop FileSystem API."""

from dataclasses import dataclass
from functools import cache, cached_property

from pyspark import SparkContext
from pyspark.sql import SparkSession


@cache
def _hadoop_path_class(context: SparkContext):
    return context._jvm.org.apache.hadoop.fs.Path


@dataclass(frozen=True)
class Folder:
    """A directory on local disk, HDFS or an object store. The path may not exist yet."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _hadoop_path(self):
        return _hadoop_path_class(self.spark.sparkContext)(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def absolute_path(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def names(self) -> list[str]:
        """List the names of the immediate files and subdirectories in sorted order."""
        if not self._file_system.exists(self._hadoop_path):
            return []
        entries = self._file_system.listStatus(self._hadoop_path)
        return sorted(entry.getPath().getName() for entry in entries)

    def mark(self, name: str) -> None:
        """Create an empty marker file. Creation is atomic, so it can safely record progress."""
        self._file_system.create((self / name)._hadoop_path, True).close()

    def delete(self) -> None:
        """Delete the directory recursively."""
        self._file_system.delete(self._hadoop_path, True)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry in this directory."""
        if not self._file_system.rename(
            (self / name)._hadoop_path, (self / new_name)._hadoop_path
        ):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")


class PersistentCounter:
    """A monotonically increasing counter, persisted across runs as the name of a marker file.

    The marker has its own hidden subdirectory, so reading it never lists a table's data files.
    """

    def __init__(self, folder: Folder, label: str):
        self._folder = folder / f"_{label}"

    def get(self) -> int | None:
        """Return the current value, or None if the counter has not been set."""
        return max(map(int, self._folder.names()), default=None)

    def has_reached(self, value: int) -> bool:
        """Return whether the counter is at least `value`."""
        current = self.get()
        return current is not None and current >= value

    def advance(self, value: int) -> None:
        """Set the counter to `value` unless it is already at or above that value."""
        current = self.get()
        if current is None:
            self._folder.mark(str(value))
        elif current < value:
            self._folder.rename(str(current), str(value))
