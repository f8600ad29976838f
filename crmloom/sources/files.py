"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or folder, addressed by path or URI."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if it is missing."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def files_like(self, pattern: str) -> dict[str, int]:
        """Return modification times by URI for files that match a glob relative to this path."""
        matches = self._system.globStatus((self / pattern)._path) or []
        return {
            match.getPath().toUri().toString(): match.getModificationTime()
            for match in matches
            if match.isFile()
        }

    def is_local(self) -> bool:
        """Return whether the path is on a locally mounted, rather than distributed, file system."""
        return self.uri().startswith("file:")

    def modified_at(self) -> int:
        """Return the modification time of the file, or of the folder's list of entries."""
        return self._system.getFileStatus(self._path).getModificationTime()

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a folder."""
        return self._system.getFileStatus(self._path).isFile()

    def size(self) -> int:
        """Return the total size in bytes, including any subfolders."""
        return self._system.getContentSummary(self._path).getLength()

    def read_bytes(self) -> bytes:
        """Read a small file as bytes."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self) -> str:
        """Read a small file as UTF-8 text."""
        return self.read_bytes().decode()

    def parquet_columns(self) -> list[str]:
        """Return the column names from a Parquet file's footer."""
        reader_class = getattr(
            self.spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader"
        )
        reader = reader_class.open(self.spark._jsc.hadoopConfiguration(), self._path)
        try:
            schema = reader.getFileMetaData().getSchema()
            return [schema.getFieldName(i) for i in range(schema.getFieldCount())]
        finally:
            reader.close()

    def publish(self, content: bytes) -> None:
        """Create a small file atomically, so that readers never see a partial write."""
        temp_path = self._path.suffix(f".{uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._path):
            raise OSError(f"Could not create {self.path}")

    def move_to(self, target: "Location") -> None:
        """Move this file or folder to ``target``, which must not already exist."""
        self._system.mkdirs(target._path.getParent())
        if not self._system.rename(self._path, target._path):
            raise OSError(f"Could not move {self.path} to {target.path}")


class TemporaryFolder(Location):
    """A new folder under ``root`` that is deleted when the Spark application exits."""

    def __init__(self, spark: SparkSession, root: str, prefix: str) -> None:
        super().__init__(spark, f"{root.rstrip('/')}/{prefix}-{uuid4().hex}")
        if self.exists():
            raise FileExistsError(self.path)
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Remove the folder now rather than at exit."""
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)
