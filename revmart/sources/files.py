"""Directory listing and small text file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or local disk. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def uri(self, child: str = ".") -> str:
        """Return the fully qualified URI of ``child``."""
        return self._fs.makeQualified(self._locate(child)).toString()

    def has(self, child: str) -> bool:
        """Return whether the file or folder ``child`` exists."""
        return self._fs.exists(self._locate(child))

    def names(self, child: str = ".") -> list[str]:
        """Return the sorted entry names in the subfolder ``child``, or an empty list if it does not exist."""
        if not self.has(child):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._locate(child))
        )

    def size(self, child: str) -> int:
        """Return the total size in bytes of all files in the subfolder ``child``."""
        return self._fs.getContentSummary(self._locate(child)).getLength()

    def read_text(self, child: str) -> str:
        """Read the small text file ``child`` into memory."""
        stream = self._fs.open(self._locate(child))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, child: str, text: str) -> None:
        """Create the file ``child`` atomically by writing a temporary file and renaming it.

        Raises:
            FileExistsError: The file already exists.
        """
        temp_path = self._locate(f"{child}.{uuid.uuid4().hex}.draft")
        target_path = self._locate(child)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._fs.exists(target_path) and self._fs.rename(temp_path, target_path):
            return
        if self._fs.exists(target_path):
            raise FileExistsError(f"{self.path}/{child} was written by another job")
        raise OSError(f"Could not create {self.path}/{child}")

    def _locate(self, child: str):
        return self._hadoop_path(f"{self.path}/{child}")
