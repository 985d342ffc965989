"""Directory listing and marker file utilities for any Hadoop-compatible file system."""

from contextlib import closing
from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory, addressed by a path or URI."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    def sibling(self, name: str) -> "Location":
        return Location(
            self.spark, self.path.rstrip("/").removesuffix(self.name) + name
        )

    @cached_property
    def _hadoop(self):
        """The Hadoop ``FileSystem`` and ``Path``, accessed via the JVM because PySpark has no Python API for them."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def absolute(self) -> str:
        """Return the fully qualified path, including the scheme, as a catalog stores it."""
        fs, path = self._hadoop
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self._hadoop
        return fs.exists(path)

    def children(self, pattern: str = "*") -> list["Location"]:
        """List entries matching a glob pattern, sorted by name. The list is empty if this is not a directory."""
        fs, path = (self / pattern)._hadoop
        return [
            self / name
            for name in sorted(
                status.getPath().getName() for status in fs.globStatus(path) or ()
            )
        ]

    def holders(self, pattern: str, marker: str) -> list["Location"]:
        """List the :meth:`children` that contain a file named ``marker``."""
        fs, path = (self / pattern / marker)._hadoop
        markers = fs.globStatus(path) or ()
        return [
            self / name
            for name in sorted(
                status.getPath().getParent().getName() for status in markers
            )
        ]

    def require_replaceable(self, *prefixes: str) -> None:
        """Raise unless the path is missing, empty or contains only Spark output, so a typo cannot cause data loss.

        ``prefixes`` lists the entry name prefixes to allow in addition to part files and marker files.
        """
        fs, path = self._hadoop
        if not fs.exists(path):
            return
        allowed_glob = "{" + ",".join(["part-", "_", ".", *prefixes]) + "}*"
        match_counts = [
            len(fs.globStatus((self / pattern)._hadoop[1]))
            for pattern in ("*", allowed_glob)
        ]
        if (
            not fs.getFileStatus(path).isDirectory()
            or match_counts[0] != match_counts[1]
        ):
            raise FileExistsError(
                f"{self.path} holds something other than an earlier output and is not replaced"
            )

    def make_folder(self) -> None:
        fs, path = self._hadoop
        fs.mkdirs(path)

    def touch(self) -> None:
        """Create an empty marker file, along with any missing parent directories."""
        fs, path = self._hadoop
        fs.createNewFile(path)

    def write_text(self, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_file = self.sibling(f".{self.name}.{uuid4().hex}")
        fs, path = temp_file._hadoop
        with closing(fs.create(path, False)) as stream:
            stream.write(text.encode())
        temp_file.rename(self)

    def read_text(self) -> str:
        fs, path = self._hadoop
        with closing(fs.open(path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def rename(self, target: "Location") -> None:
        """Rename this file or directory to ``target``, which must not already exist."""
        fs, path = self._hadoop
        if target.exists() or not fs.rename(path, target._hadoop[1]):
            raise OSError(f"cannot rename {self.path} to {target.path}")


class ManagedFolder:
    """A directory with a unique, random name. This is the only kind of path the library deletes."""

    def __init__(self, parent: Location, prefix: str):
        self.location = parent / f"{prefix}_{uuid4().hex}"

    def remove(self) -> None:
        fs, path = self.location._hadoop
        fs.delete(path, True)
