"""File and folder operations on any Hadoop file system (local, HDFS, S3), using the session's credentials."""

import contextlib
import re
import uuid

from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession


class Location:
    """A path to a file or folder that may or may not exist."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = self._java("org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def _java(self, class_name: str) -> JavaClass:
        return getattr(self._spark._jvm, class_name)

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def absolute_path(self) -> str:
        """Return the absolute path without scheme or host."""
        return self._fs.makeQualified(self._path).toUri().getPath()

    def is_on_local_disk(self) -> bool:
        return self._fs.getUri().getScheme() == "file"

    def qualified(self) -> str:
        """Return the fully qualified path, including scheme and host, for use with Spark readers."""
        return self._fs.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the full URI, normalizing the ``s3a`` and ``s3n`` schemes to ``s3`` for non-Hadoop tools."""
        return re.sub(
            r"^s3[an]:",
            "s3:",
            self._fs.makeQualified(self._path).toUri().toASCIIString(),
        )

    def make_folder(self) -> None:
        if not self._fs.mkdirs(self._path):
            raise OSError(f"could not create the folder {self._path}")

    def children(self) -> list[str]:
        """Return the sorted names of the direct children, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        # Join the paths in the JVM so a large listing takes a few Py4J calls instead of three per entry.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._fs.listStatus(self._path)
        )
        joined = self._java("scala.Predef").genericWrapArray(paths).mkString("\0")
        return sorted(path.rpartition("/")[2] for path in joined.split("\0") if path)

    def create_marker(self) -> None:
        """Create an empty marker file, failing if another writer has already created it."""
        if not self._fs.createNewFile(self._path):
            raise FileExistsError(f"{self._path} already exists")

    def publish(self, content: str | bytes) -> None:
        """Write a small file atomically by renaming a temporary file, failing if the path already exists."""
        self.require_absent()
        temp_path = self._path.suffix(f".draft-{uuid.uuid4().hex}")
        with contextlib.closing(self._fs.create(temp_path, False)) as output:
            output.write(content.encode() if isinstance(content, str) else content)
        if not self._fs.rename(temp_path, self._path):
            raise FileExistsError(f"another writer created {self._path} first")

    def read(self, n_bytes: int = 2**31 - 1) -> bytes:
        """Read a small file in full, or the first ``n_bytes`` of any file."""
        with contextlib.closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readNBytes(n_bytes))

    def require_present(self) -> None:
        if not self.exists():
            raise FileNotFoundError(f"{self._path} does not exist")

    def require_absent(self) -> None:
        if self.exists():
            raise FileExistsError(f"{self._path} already exists")
