"""File operations on any file system accessible to the Spark session."""

import uuid

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for ``root``. All other paths are relative to ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._root = root.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._hadoop_path(root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _path(self, path: str):
        return self._hadoop_path(f"{self._root}/{path}")

    def is_mounted(self) -> bool:
        """Return whether the root is on a local or mounted file system rather than a distributed store."""
        return self._system.getUri().getScheme() == "file"

    def exists(self, path: str = "") -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str = "") -> bool:
        return self._system.isFile(self._path(path))

    def size(self, path: str = "") -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def sizes(self, path: str = "") -> dict[str, int]:
        """Return the size in bytes of each entry listed by ``children``."""
        return {child: self.size(f"{path}/{child}") for child in self.children(path)}

    def set_modified(self, path: str, mtime_ms: int) -> None:
        self._system.setTimes(self._path(path), mtime_ms, -1)

    def children(self, path: str = "") -> list[str]:
        """List a directory's entry names in sorted order, excluding those that Spark treats as hidden."""
        if not self.exists(path):
            return []
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._path(path))
        )
        return sorted(child for child in names if not child.startswith(("_", ".")))

    def make_folder(self, path: str = "") -> None:
        if not self.exists(path):
            self._system.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not exist yet."""
        if self.exists(target):
            raise FileExistsError(
                f"{self._root}/{target} was written by somebody else."
            )
        self.make_folder(target.rpartition("/")[0])
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not move {source} to {target} in {self._root}.")

    def remove(self, path: str) -> None:
        self._system.delete(self._path(path), True)

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Atomically create a small text file by writing a temporary file and renaming it."""
        temp_path = f"_draft-{uuid.uuid4().hex}"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)
