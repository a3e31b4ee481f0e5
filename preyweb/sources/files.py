"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark can read."""

from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Matches the files and folders created by a complete or partial Spark write.
_SPARK_OUTPUT_GLOB = "{part-*,status=*,_SUCCESS,_temporary,.spark-staging-*,.*.crc}"


class StorePath:
    """A file or folder on the local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location.rstrip("/")
        self._path = self._hadoop_path(self._location)
        self._store = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> "StorePath":
        return StorePath(self._spark, f"{self._location}/{name}")

    def uri(self) -> str:
        return self._store.makeQualified(self._path).toUri().toString()

    def qualified(self) -> str:
        """Return the absolute path with its scheme. Unlike `uri`, it is not percent-encoded."""
        return self._store.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._store.exists(self._path)

    def is_file(self) -> bool:
        return self._store.getFileStatus(self._path).isFile()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._store.getContentSummary(self._path).getLength()

    def count(self, pattern: str) -> int:
        """Count the paths under this folder that match the glob pattern."""
        return len(self._matches(pattern))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match the glob pattern, relative to this folder."""
        depth = pattern.count("/") + 1
        paths = (status.getPath().toString() for status in self._matches(pattern))
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def fingerprint(self) -> str:
        """Hash the relative path, size and modification time of every file under this path."""
        root = self._store.getFileStatus(self._path)
        prefix = root.getPath().toString()
        pending = [root]
        file_metadata = []
        while pending:
            status = pending.pop()
            if status.isDirectory():
                pending += self._store.listStatus(status.getPath())
            else:
                relative_path = status.getPath().toString().removeprefix(prefix)
                file_metadata.append(
                    (relative_path, status.getLen(), status.getModificationTime())
                )
        return sha256(repr(sorted(file_metadata)).encode()).hexdigest()

    def read_text(self) -> str:
        stream = self._store.open(self._path)
        try:
            return self._spark._jvm.org.apache.commons.io.IOUtils.toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._store.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def make_folder(self) -> None:
        self._store.mkdirs(self._path)

    def make_empty_folder(self) -> None:
        """Create an empty folder. Raise if the path is an existing file or a non-empty folder."""
        if self.exists() and (self.is_file() or self.count("*")):
            raise FileExistsError(f"{self} is not an empty folder")
        self.make_folder()

    def move_to(self, target: "StorePath") -> None:
        if not self._store.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def _matches(self, pattern: str):
        return (
            self._store.globStatus(self._hadoop_path(f"{self._location}/{pattern}"))
            or []
        )

    def _hadoop_path(self, location: str):
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(location)


class ManagedFolder(StorePath):
    """A new, uniquely named folder. This is the only `StorePath` type that supports deletion."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{label}-{uuid4().hex}")

    def remove(self) -> None:
        self._store.delete(self._path, True)


def safe_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer. Raise if `path` holds anything other than Spark output."""
    folder = StorePath(df.sparkSession, path)
    if folder.exists() and (
        folder.is_file() or folder.count("*") > folder.count(_SPARK_OUTPUT_GLOB)
    ):
        raise FileExistsError(
            f"{path} holds something other than the output of an earlier run"
        )
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")
