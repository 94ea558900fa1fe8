"""Hadoop FileSystem helpers for small metadata operations that do not need a Spark job."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop file system, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._file_system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())
        self._made_here: set[str] = set()

    def _child(self, name: str):
        return self._hadoop_path(self._root, name)

    def subfolder(self, name: str) -> "Folder":
        """Return the subdirectory with the given name."""
        return Folder(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether the directory exists."""
        return self._file_system.exists(self._root)

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._root)
        return sorted(entry.getPath().getName() for entry in entries)

    def contains(self, name: str) -> bool:
        """Return whether the directory contains an entry with the given name."""
        return self._file_system.exists(self._child(name))

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._file_system.mkdirs(self._root)

    def new_name(self, prefix: str) -> str:
        """Generate a unique entry name and register it as owned by this instance."""
        name = f"{prefix}-{uuid4().hex}"
        self._made_here.add(name)
        return name

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._file_system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a small file. Fails if it already exists."""
        stream = self._file_system.create(self._child(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Fails if it already exists.

        The existence check prevents accidental overwrites but does not lock out concurrent writers.
        """
        temp_name = self.new_name("_draft")
        self.write_bytes(temp_name, text.encode())
        if self.contains(name) or not self._file_system.rename(
            self._child(temp_name), self._child(name)
        ):
            self.discard(temp_name)
            raise FileExistsError(f"{self.path}/{name}")
        self._made_here.remove(temp_name)
        self._made_here.add(name)

    def move(self, name: str, target: "Folder") -> None:
        """Move an entry to another directory. Fails if the destination entry already exists."""
        target.create()
        if target.contains(name) or not self._file_system.rename(
            self._child(name), target._child(name)
        ):
            raise OSError(f"Cannot move {self.path}/{name} to {target.path}.")

    def discard(self, name: str) -> None:
        """Delete an entry owned by this instance. No-op for any other entry."""
        if name in self._made_here:
            self._made_here.remove(name)
            self._file_system.delete(self._child(name), True)
