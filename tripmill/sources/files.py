"""Directory listings and small control files on any filesystem accessible to the session.

All access uses the session's Hadoop configuration, so endpoints and credentials match those used
by Spark's readers.
"""

import json
import uuid
from collections.abc import Iterable
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory on shared storage. Entry names are relative paths and may contain slashes."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._storage = self._locate("").getFileSystem(hadoop_conf)

    def _locate(self, name: str) -> JavaObject:
        return self._path_class(self.child(name))

    def child(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.path}/{name}" if name else self.path

    def exists(self, name: str = "") -> bool:
        """Return whether an entry exists. Defaults to checking the directory itself."""
        return self._storage.exists(self._locate(name))

    def names(self, name: str = "") -> list[str]:
        """List a subdirectory's direct children, sorted. Return an empty list if it is missing."""
        if not self.exists(name):
            return []
        statuses = self._storage.listStatus(self._locate(name))
        return sorted(status.getPath().getName() for status in statuses)

    def any_data_file(self, name: str) -> str | None:
        """Return the first data file found in a subdirectory, or None, without a full listing."""
        if not self.exists(name):
            return None
        statuses = self._storage.listStatusIterator(self._locate(name))
        while statuses.hasNext():
            file_name = statuses.next().getPath().getName()
            if not file_name.startswith(("_", ".")):
                return f"{name}/{file_name}"
        return None

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a subdirectory."""
        return self._storage.getContentSummary(self._locate(name)).getLength()

    def read_json(self, name: str) -> Any:
        """Read and parse a JSON control file."""
        stream = self._storage.open(self._locate(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> bool:
        """Atomically create a JSON control file. Return False if it already exists."""
        target_path = self._locate(name)
        temp_path = self._path_class(
            target_path.getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._storage.create(temp_path, False)
        try:
            stream.write(bytearray(json.dumps(content, sort_keys=True).encode()))
        finally:
            stream.close()
        return not self._storage.exists(target_path) and self._storage.rename(
            temp_path, target_path
        )

    def write(self, name: str, content: Iterable[bytes]) -> None:
        """Write a small file, such as a map or an image, overwriting any existing file."""
        stream = self._storage.create(self._locate(name), True)
        try:
            for chunk in content:
                stream.write(bytearray(chunk))
        finally:
            stream.close()

    def json_names(self, name: str = "") -> list[str]:
        """Return the sorted names of a subdirectory's JSON files, without the extension."""
        return [
            item.removesuffix(".json")
            for item in self.names(name)
            if item.endswith(".json")
        ]
