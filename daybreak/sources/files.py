"""File system utilities backed by Spark's Hadoop configuration."""

import uuid

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system that contains ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._temporary: list[str] = []

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._system.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        """Return whether ``path`` is a directory."""
        return self._system.isDirectory(self._path(path))

    def qualified(self, path: str) -> str:
        """Return ``path`` as a fully qualified URI, independent of the working directory."""
        return self._system.makeQualified(self._path(path)).toString()

    def names(self, directory: str) -> list[str]:
        """List the entry names in ``directory``, or return an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return [
            status.getPath().getName()
            for status in self._system.listStatus(self._path(directory))
        ]

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into memory."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode(errors="replace")
        finally:
            stream.close()

    def create_text(self, path: str, content: str) -> None:
        """Create a UTF-8 text file with :meth:`create`."""
        self.create(path, content.encode())

    def create(self, path: str, content: bytes) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            raise FileExistsError(path)

    def move(self, source: str, target: str) -> None:
        """Move a file or directory to ``target``, which must not exist."""
        target_path = self._path(target)
        self._system.mkdirs(target_path.getParent())
        if self._system.exists(target_path) or not self._system.rename(
            self._path(source), target_path
        ):
            raise OSError(f"cannot move {source} to {target}")

    def move_rest(self, source: str, target: str) -> None:
        """Move a directory of files, or resume an interrupted :meth:`move` with the files missing from ``target``."""
        if not self.exists(target):
            self.move(source, target)
            return
        for name in set(self.names(source)).difference(self.names(target)):
            self.move(f"{source}/{name}", f"{target}/{name}")

    def temporary_folder(self, parent_dir: str) -> str:
        """Create a temporary directory in ``parent_dir`` that is deleted on application exit."""
        temp_dir = f"{parent_dir.rstrip('/')}/daybreak-{uuid.uuid4().hex}"
        self._system.mkdirs(self._path(temp_dir))
        self._system.deleteOnExit(self._path(temp_dir))
        self._temporary.append(temp_dir)
        return temp_dir

    def remove_temporary_folders(self) -> None:
        """Delete this instance's temporary directories without waiting for application exit."""
        while self._temporary:
            self._system.delete(self._path(self._temporary.pop()), True)
