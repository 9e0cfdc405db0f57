"""Basic file operations for the jobs, on any file system that Spark can access."""

from pyspark.sql import SparkSession


class Location:
    """A file or folder, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def address(self) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self.exists() and self._system.getFileStatus(self._path).isDirectory()

    def stamp(self) -> tuple[int, int]:
        """Return the size and modification time, which identify a version of the file."""
        status = self._system.getFileStatus(self._path)
        return status.getLen(), status.getModificationTime()

    def children(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if it is missing."""
        if not self.exists():
            return []
        return sorted(
            child.getPath().getName() for child in self._system.listStatus(self._path)
        )

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion when the Spark application exits."""
        self._system.deleteOnExit(self._path)

    def move_to(self, target: "Location") -> None:
        """Move the file or folder to ``target``, which must not exist yet."""
        self._system.mkdirs(target._path.getParent())
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not create {target._path.toString()}")

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a new text file atomically by writing a temporary file and renaming it."""
        temp_path = self._path.suffix(".draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._path):
            raise OSError(f"could not create {self._path.toString()}")


def join_path(folder: str, *segments: str) -> str:
    """Append path segments to a folder path or URI."""
    return "/".join((str(folder).rstrip("/"), *segments))
