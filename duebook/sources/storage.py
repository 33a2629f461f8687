"""Directory listing and small-file I/O on shared storage, using the Hadoop FileSystem API."""

from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A path on any storage that Spark can read, such as HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = str(path)
        self._path = self._java("org.apache.hadoop.fs.Path")(self._text)
        self._files = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self._text}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path exists and is a file."""
        return self.exists() and self._files.getFileStatus(self._path).isFile()

    def names(self) -> list[str]:
        """List sorted entry names, excluding those Spark ignores; empty if the path is missing."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def last_name(self, pattern: str) -> str | None:
        """Return the last name in sort order matching a glob, fetching only it from the JVM."""
        matches = self._files.globStatus((self / pattern)._path)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def data_files(self) -> list[str]:
        """List the files in this directory, or just this path if it is a file."""
        return (
            [self._text]
            if self.is_file()
            else [f"{self}/{name}" for name in self.names()]
        )

    def first_line(self) -> str:
        """Read a UTF-8 file up to its first line feed."""
        scanner = self._java("java.util.Scanner")(self._files.open(self._path), "UTF-8")
        with closing(scanner):
            line = scanner.findWithinHorizon(r"\A[^\n]*", 0)
            if io_error := scanner.ioException():
                raise OSError(f"could not read {self}: {io_error}")
        return line or ""

    def create(self, line: str) -> None:
        """Atomically create a one-line file by writing and renaming a temporary file."""
        tmp_file = (
            SharedPath(self._spark, self._path.getParent().toString())
            / f"_{uuid4().hex}"
        )
        with closing(self._files.create(tmp_file._path)) as stream:
            stream.write(bytearray(line, "utf-8"))
        tmp_file.move_to(self)

    def move_to(self, target: "SharedPath") -> None:
        """Rename this file or directory to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(str(target))
        self._files.mkdirs(target._path.getParent())
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator["SharedPath"]:
        """Create a uniquely named subdirectory and delete only that subdirectory on exit."""
        tmp_dir = self / f"{prefix}-{uuid4().hex}"
        self._files.mkdirs(tmp_dir._path)
        try:
            yield tmp_dir
        finally:
            self._files.delete(tmp_dir._path, True)

    def _java(self, class_name: str):
        return getattr(self._spark._jvm, class_name)
