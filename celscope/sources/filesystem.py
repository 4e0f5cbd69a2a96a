"""Basic file operations for any Hadoop-compatible file system."""

from collections.abc import Callable

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. All names are relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location).rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._new_path(self.location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, name: str) -> str:
        """Return the full path of an entry, for use with Spark's readers and writers."""
        return f"{self.location}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether a file or directory with this name exists."""
        return self._files.exists(self._entry(name))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._files.getContentSummary(self._entry(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, content: str, staging_name: str) -> None:
        """Create a new file atomically by writing it to ``staging_name`` and renaming it."""
        stream = self._files.create(self._entry(staging_name), False)
        try:
            stream.write(content.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._files.rename(
            self._entry(staging_name), self._entry(name)
        ):
            raise FileExistsError(f"{self.path(name)} was created by another writer")

    def create_temporary(self, name: str) -> Callable[[], None]:
        """Create a directory that is deleted on application exit, and return a callback that deletes it early."""
        if self.exists(name):
            raise FileExistsError(self.path(name))
        temp_dir = self._entry(name)
        self._files.mkdirs(temp_dir)
        self._files.deleteOnExit(temp_dir)

        def delete_temp_dir() -> None:
            self._files.delete(temp_dir, True)
            self._files.cancelDeleteOnExit(temp_dir)

        return delete_temp_dir

    def _entry(self, name: str):
        return self._new_path(self.path(name))
