"""Path operations on any Hadoop-compatible file system configured for Spark."""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession


class StoragePath:
    """A file or directory path with the operations needed to publish results."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._conf = spark._jsc.hadoopConfiguration()
        self._path = self._hadoop("fs.Path")(path)
        self._fs = self._path.getFileSystem(self._conf)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self._spark, f"{self}/{name}")

    @property
    def parent(self) -> StoragePath:
        return StoragePath(
            self._spark, self._fs.makeQualified(self._path).getParent().toString()
        )

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.isDirectory(self._path)

    def names(self) -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list if this is not a directory."""
        if not self.is_folder():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def new_folder(self, prefix: str) -> OwnedFolder:
        """Create a uniquely named subdirectory."""
        return OwnedFolder(self, prefix)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write `text` to this file, which must not exist yet."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def with_ending(self, text: str) -> StoragePath:
        """Move this file's contents to a new file with `text` appended, and return its path.

        The file system must support concat or be locally mounted.
        """
        extended = StoragePath(self._spark, f"{self}.extended")
        if self.can_relink():
            suffix_file = StoragePath(self._spark, f"{self}.ending")
            suffix_file.write_text(text)
            extended.relink([self, suffix_file])
        else:
            # Rename first so Hadoop does not validate the file against its stale checksum.
            os.rename(self.mounted_path(), extended.mounted_path())
            with open(extended.mounted_path(), "ab") as file:
                file.write(text.encode())
        return extended

    def mounted_path(self) -> str | None:
        """Return the local OS path, or None if the file system is not locally mounted."""
        uri = self._fs.makeQualified(self._path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def has_checksum_file(self) -> bool:
        """Check for a `.crc` sidecar file, which Hadoop writes on locally mounted file systems."""
        return (self.parent / f".{self._path.getName()}.crc").exists()

    def can_relink(self) -> bool:
        return self._fs.hasPathCapability(self._path, "fs.capability.paths.concat")

    def relink(self, parts: Sequence[StoragePath]) -> None:
        """Create this file by concatenating the blocks of `parts`.

        The parts must be non-empty files in the same directory as this file.
        """
        self.write_text("")
        self._fs.concat(
            self._path, self._array("fs.Path", [part._path for part in parts])
        )

    def move_to(self, target: StoragePath, *, replace: bool = False) -> None:
        """Rename this path atomically. An existing target is an error unless `replace` is set."""
        option = self._hadoop("fs.Options$Rename").valueOf(
            "OVERWRITE" if replace else "NONE"
        )
        context = self._hadoop("fs.FileContext").getFileContext(
            self._fs.getUri(), self._conf
        )
        context.rename(
            self._path, target._path, self._array("fs.Options$Rename", [option])
        )

    def _hadoop(self, class_name: str):
        return getattr(self._spark._jvm, f"org.apache.hadoop.{class_name}")

    def _array(self, class_name: str, items: Sequence):
        array = self._spark.sparkContext._gateway.new_array(
            self._hadoop(class_name), len(items)
        )
        for index, item in enumerate(items):
            array[index] = item
        return array


class OwnedFolder(StoragePath):
    """A uniquely named directory created by this run, and the only kind of path it may delete."""

    def __init__(self, parent: StoragePath, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(parent._spark, f"{parent}/{self.name}")
        self.make_folder()

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)
