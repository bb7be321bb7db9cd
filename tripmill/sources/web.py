"""Read Parquet files over HTTP, which Spark's built-in reader does not support.

Only the footer is read at planning time. Each row group is then fetched in a separate task, so
large files download in parallel and a failed task retries only its own row group.
"""

import io
import sys
from collections.abc import Iterator
from http import HTTPStatus
from urllib.parse import urlsplit
from urllib.request import Request, urlopen

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TIMEOUT_SECONDS = 60
_SKIP_BYTES = 2**20


def is_http_url(location: str) -> bool:
    """Return whether the location is an HTTP or HTTPS URL."""
    return urlsplit(location).scheme in ("http", "https")


class WebFile(io.RawIOBase):
    """Seekable file-like object that issues one HTTP range request per read."""

    def __init__(self, url: str):
        self._url, self._position = url, 0
        with urlopen(Request(url, method="HEAD"), timeout=_TIMEOUT_SECONDS) as response:
            self._size = int(response.headers.get("Content-Length", 0))

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        origins = {io.SEEK_SET: 0, io.SEEK_CUR: self._position, io.SEEK_END: self._size}
        self._position = origins[whence] + offset
        return self._position

    def readinto(self, buffer: bytearray) -> int:
        start = self._position
        length = min(len(buffer), self._size - self._position)
        if length <= 0:
            return 0
        request = Request(
            self._url, headers={"Range": f"bytes={start}-{start + length - 1}"}
        )
        with urlopen(request, timeout=_TIMEOUT_SECONDS) as response:
            if response.status != HTTPStatus.PARTIAL_CONTENT:
                # Servers without range support return the whole file, so skip to the start offset.
                for skipped in range(0, start, _SKIP_BYTES):
                    response.read(min(_SKIP_BYTES, start - skipped))
            content = response.read(length)
        if len(content) < length:
            raise OSError(f"{self._url} broke off before byte {start + length}")
        buffer[:length] = content
        self._position += length
        return length


def read_web_parquet(spark: SparkSession, url: str) -> DataFrame:
    """Read a Parquet file from a URL, keeping timezone-naive timestamps as ``timestamp_ntz``."""
    footer = pq.ParquetFile(WebFile(url))
    schema = from_arrow_schema(footer.schema_arrow, prefer_timestamp_ntz=True)
    arrow_schema = to_arrow_schema(schema)
    num_groups = footer.num_row_groups

    def fetch_row_groups(
        id_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        parquet_file = pq.ParquetFile(WebFile(url), pre_buffer=True)
        group_ids = [
            group_id for batch in id_batches for group_id in batch["id"].to_pylist()
        ]
        for record_batch in parquet_file.iter_batches(row_groups=group_ids):
            yield record_batch.cast(arrow_schema)

    return spark.range(num_groups, numPartitions=max(num_groups, 1)).mapInArrow(
        fetch_row_groups, schema
    )
