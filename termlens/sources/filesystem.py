"""File operations that the DataFrame API lacks, for any file system that Spark supports."""

from collections.abc import Callable

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. Entry names are paths relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._new_path(path)
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(hadoop_path).toString()

    def locate(self, name: str) -> str:
        """Return the fully qualified path of an entry."""
        return f"{self.path}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the named file or folder exists."""
        return self._fs.exists(self._entry(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the names matching a glob pattern, in ascending order."""
        return [self._name_of(status) for status in self._matches(pattern)]

    def last(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob pattern, or ``None``."""
        matches = self._matches(pattern)
        return self._name_of(matches[-1]) if matches else None

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file, failing if it already exists."""
        stream = self._fs.create(self._entry(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def create_folder(self, name: str) -> None:
        """Create a folder, failing if it already exists."""
        self._require_absent(name)
        self._fs.mkdirs(self._entry(name))

    def create_temporary(self, name: str) -> Callable[[], None]:
        """Create a folder deleted on application exit, and return a callback to delete it early."""
        self.create_folder(name)
        temp_path = self._entry(name)
        self._fs.deleteOnExit(temp_path)

        def cleanup() -> None:
            self._fs.cancelDeleteOnExit(temp_path)
            self._fs.delete(temp_path, True)

        return cleanup

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, failing if the destination already exists."""
        self._require_absent(new_name)
        if not self._fs.rename(self._entry(name), self._entry(new_name)):
            raise OSError(
                f"could not move {self.locate(name)} to {self.locate(new_name)}"
            )

    def _entry(self, name: str):
        return self._new_path(self.locate(name))

    def _matches(self, pattern: str):
        return self._fs.globStatus(self._entry(pattern)) or []

    def _name_of(self, status) -> str:
        return status.getPath().toString().removeprefix(f"{self.path}/")

    def _require_absent(self, name: str) -> None:
        if self.exists(name):
            raise FileExistsError(self.locate(name))
