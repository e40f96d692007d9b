"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class Files:
    """A wrapper around the Hadoop file system for `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self, location: str) -> str:
        """Return `location` as a fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(location)).toString()

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in `folder`, or an empty list if it does not exist."""
        path = self._path(folder)
        if not self._system.exists(path):
            return []
        entries = self._system.listStatus(path)
        return sorted(
            entries[index].getPath().getName() for index in range(len(entries))
        )

    def last_name(self, folder: str, prefix: str) -> str | None:
        """Return the lexicographically last name in `folder` that starts with `prefix`, or None."""
        matches = self._system.globStatus(self._path(f"{folder}/{prefix}*"))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def count_data_files(self, folder: str) -> int:
        """Count the files under `folder` recursively, excluding the top-level `_SUCCESS` marker."""
        file_count = self._system.getContentSummary(self._path(folder)).getFileCount()
        return file_count - self._system.exists(self._path(f"{folder}/_SUCCESS"))

    def exists(self, location: str) -> bool:
        """Return whether a file or folder exists at `location`."""
        return self._system.exists(self._path(location))

    def is_folder(self, location: str) -> bool:
        """Return whether `location` is a folder. The path must exist."""
        return self._system.getFileStatus(self._path(location)).isDirectory()

    def size(self, location: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._system.getContentSummary(self._path(location)).getLength()

    def modified_at(self, location: str) -> int:
        """Return the modification time of `location` in milliseconds since the epoch."""
        return self._system.getFileStatus(self._path(location)).getModificationTime()

    def read_text(self, file: str) -> str:
        """Read the contents of a small text file."""
        stream = self._system.open(self._path(file))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, file: str, text: str) -> None:
        """Create a small text file. Fails if it exists."""
        self.write_bytes(file, text.encode())

    def write_bytes(self, file: str, content: bytes) -> None:
        """Create a small file. Fails if it exists."""
        stream = self._system.create(self._path(file), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, file: str, target: str) -> None:
        """Rename a file or folder in a single operation. Fails if `target` exists."""
        path = self._path(target)
        self._system.mkdirs(path.getParent())
        if self._system.exists(path) or not self._system.rename(self._path(file), path):
            raise FileExistsError(target)

    def remove_folder(self, folder: str) -> None:
        """Recursively delete a folder created by this run."""
        self._system.delete(self._path(folder), True)
