"""Tests for reading from a publisher's web server, using mocked HTTP responses and file URLs."""

import io
from http import HTTPStatus
from urllib.error import HTTPError

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.builders import at, rows, table, trip, values
from tripmill.plans.ingest import ingest_months
from tripmill.schemas import PICKUP
from tripmill.sources import web

URL_TEMPLATE = "https://publisher.invalid/{month}.parquet"


@pytest.fixture
def serve(monkeypatch):
    """Return a helper that mocks ``urlopen`` in this process and records GET response sizes."""

    def mock_server(
        content: bytes, knows_ranges: bool = True, truncated_bytes: int = 0
    ) -> list[int]:
        response_sizes = []

        def fake_urlopen(request, timeout):
            body, status = content, HTTPStatus.OK
            if knows_ranges and request.has_header("Range"):
                start, end = map(
                    int, request.get_header("Range")[len("bytes=") :].split("-")
                )
                body = content[start : end + 1]
                status = HTTPStatus.PARTIAL_CONTENT
            if request.get_method() == "GET":
                response_sizes.append(len(body))
            response = io.BytesIO(body[: len(body) - truncated_bytes])
            response.status, response.headers = status, {
                "Content-Length": str(len(body))
            }
            return response

        monkeypatch.setattr(web, "urlopen", fake_urlopen)
        return response_sizes

    return mock_server


@pytest.mark.parametrize("knows_ranges", [True, False])
def test_web_file_supports_random_access(serve, knows_ranges):
    content = bytes(range(251)) * 10_000
    response_sizes = serve(content, knows_ranges)
    file = web.WebFile(URL_TEMPLATE)
    file.seek(-7, io.SEEK_END)
    assert (file.read(100), file.read(1)) == (content[-7:], b"")
    file.seek(5)
    assert file.read(3) + file.read(2) == content[5:10]
    assert (response_sizes == [7, 3, 2]) == knows_ranges


def test_truncated_download_raises_error(serve):
    serve(b"0123456789", truncated_bytes=1)
    with pytest.raises(OSError, match="broke off"):
        web.WebFile(URL_TEMPLATE).read(4)


def test_every_row_group_is_fetched_by_its_own_task(spark, tmp_path):
    source = table(trip("2016-03-13 02:30:00.5", vendorid=n) for n in range(10))
    pickup_index = source.schema.get_field_index(PICKUP)
    source = source.set_column(
        pickup_index, PICKUP, source[PICKUP].cast(pa.timestamp("ns"))
    )
    source = source.append_column("unfilled", pa.nulls(10))
    pq.write_table(source, tmp_path / "published.parquet", row_group_size=4)
    fetched = web.read_web_parquet(spark, (tmp_path / "published.parquet").as_uri())
    fetched.write.parquet(str(tmp_path / "landed"))
    landed = spark.read.parquet(str(tmp_path / "landed"))
    assert len(landed.inputFiles()) == 3 and landed.columns == source.column_names
    assert rows(landed, "vendorid", PICKUP) == [
        (n, at("2016-03-13 02:30:00.5")) for n in range(10)
    ]


def test_http_errors_and_error_pages_mark_month_as_failed(lake, serve, monkeypatch):
    def raise_forbidden(request, timeout):
        raise HTTPError(request.full_url, HTTPStatus.FORBIDDEN, "Forbidden", {}, None)

    serve(b"<html>Try again later</html>")
    assert values(
        ingest_months(lake.landing, ["2016-01"], URL_TEMPLATE), "outcome"
    ) == ["failed"]
    monkeypatch.setattr(web, "urlopen", raise_forbidden)
    assert rows(ingest_months(lake.landing, ["2016-01"], URL_TEMPLATE)) == [
        ("2016-01", "missing", "failed", 2, None)
    ]
