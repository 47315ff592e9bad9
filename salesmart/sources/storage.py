"""File operations using the Hadoop FileSystem API, supporting any URI that Spark can access."""

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

# Tables consist mostly of random ids, which compress poorly with Spark's default codec.
COMPRESSION = "zstd"


def join_uri(uri: str, *parts: str) -> str:
    return "/".join([str(uri).rstrip("/"), *parts])


class Storage:
    """Wrapper for the file system containing ``uri``: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, uri: str):
        sc = spark.sparkContext
        self._jvm = sc._jvm
        self._settings = sc._jsc.hadoopConfiguration()
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(str(uri)).getFileSystem(self._settings)

    def exists(self, uri: str) -> bool:
        return self._files.exists(self._path(uri))

    def last_match(self, pattern: str) -> str | None:
        """Return the last URI in sort order matching a glob such as ``folder/*.json``, if any."""
        matches = self._files.globStatus(self._path(pattern))
        return matches[-1].getPath().toString() if matches else None

    def folders(self, uri: str) -> list[str]:
        """Return sorted names of immediate subdirectories, or an empty list if ``uri`` is missing."""
        entries = self._files.listStatus(self._path(uri)) if self.exists(uri) else []
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def data_files(self, uri: str) -> Iterator[str]:
        """Yield non-empty files at or under ``uri``, skipping hidden paths as Spark does."""
        entries = self._files.listStatusIterator(self._path(uri))
        while entries.hasNext():
            entry = entries.next()
            path = entry.getPath().toString()
            if path.rpartition("/")[2].startswith(("_", ".")):
                continue
            if entry.isDirectory():
                yield from self.data_files(path)
            elif entry.getLen():
                yield path

    def read_start(self, uri: str, num_bytes: int) -> bytes:
        """Read up to ``num_bytes`` from the start of a file, decompressing based on its extension."""
        codec_factory = getattr(
            self._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        codec = codec_factory(self._settings).getCodec(self._path(uri))
        stream = self._files.open(self._path(uri))
        try:
            return bytes(
                (codec.createInputStream(stream) if codec else stream).readNBytes(
                    num_bytes
                )
            )
        finally:
            stream.close()

    def size(self, uri: str) -> int:
        """Return the total size in bytes of a file or directory tree."""
        return self._files.getContentSummary(self._path(uri)).getLength()

    def read_text(self, uri: str) -> str:
        stream = self._files.open(self._path(uri))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, uri: str, text: str) -> None:
        """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
        target_path = self._path(uri)
        temp_path = self._path(f"{uri}.{uuid.uuid4().hex}.tmp")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(uri)
