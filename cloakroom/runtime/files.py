"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

import os
import secrets

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a local disk, depending on its path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._spark = spark
        self._hadoop_path = self._java("org.apache.hadoop.fs.Path")
        self._system = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def create(self) -> None:
        self._system.mkdirs(self._at(""))

    def names(self) -> list[str]:
        """List the folder's entry names, or return an empty list if it does not exist."""
        if not self.has(""):
            return []
        # Fetching one joined string from the JVM is much faster than a Py4J call per entry.
        statuses = self._system.listStatus(self._at(""))
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        objects = self._new_array("java.lang.Object", len(paths))
        self._java("java.lang.System").arraycopy(paths, 0, objects, 0, len(paths))
        joined = self._java("org.apache.commons.lang3.StringUtils").joinWith(
            "\0", objects
        )
        return [path.rpartition("/")[2] for path in joined.split("\0") if path]

    def has(self, name: str) -> bool:
        return self._system.exists(self._at(name))

    def read_text(self, name: str) -> str:
        """Read a small text file, or return an empty string if it does not exist."""
        if not self.has(name):
            return ""
        stream = self._system.open(self._at(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def _java(self, class_name: str):
        return getattr(self._spark._jvm, class_name)

    def _new_array(self, class_name: str, length: int):
        return self._spark.sparkContext._gateway.new_array(
            self._java(class_name), length
        )


class OwnedFolder(Folder):
    """A folder created by the current run. Only owned folders can be modified or deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}{secrets.token_hex(8)}")
        if self.has(""):
            raise FileExistsError(self.path)
        self.create()

    def write_text(self, name: str, text: str) -> None:
        stream = self._system.create(self._at(name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, path: str) -> bool:
        """Atomically rename the folder. Return False if a non-empty folder exists at `path`."""
        target = self._hadoop_path(path)
        source, target = map(self._system.makeQualified, (self._at(""), target))
        try:
            if source.toUri().getScheme() == "file":
                # Hadoop's local file system would copy into a concurrently created target.
                os.rename(source.toUri().getPath(), target.toUri().getPath())
            else:
                context_cls = self._java("org.apache.hadoop.fs.FileContext")
                no_options = self._new_array("org.apache.hadoop.fs.Options$Rename", 0)
                context = context_cls.getFileContext(
                    self._system.getUri(), self._system.getConf()
                )
                context.rename(source, target, no_options)
        except (OSError, Py4JJavaError):
            if self.has("") and self._system.exists(target):
                return False
            raise
        self.path = path
        return True

    def remove(self) -> None:
        self._system.delete(self._at(""), True)

    def remove_on_exit(self) -> None:
        self._system.deleteOnExit(self._at(""))
