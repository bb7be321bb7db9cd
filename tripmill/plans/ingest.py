"""Ingest monthly raw files into the landing area.

A publisher that rejects a request often returns a short error page instead of the file. File size
is therefore checked twice: before a fetch, to skip existing files, and again after it.
"""

import logging
from collections.abc import Iterable
from functools import partial
from http import HTTPStatus
from http.client import HTTPException
from io import SEEK_END
from typing import Any

from py4j.protocol import Py4JJavaError
from pyarrow import ArrowException
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    min_by,
    substring_index,
    when,
)

from tripmill.functions.months import validate_months, months_of_year
from tripmill.schemas import FETCH_RESPONSES, SOURCE_MONTH
from tripmill.sources.concurrency import run_concurrently
from tripmill.sources.files import Folder
from tripmill.sources.landing import SUFFIX, LandingArea
from tripmill.sources.tables import read_table
from tripmill.sources.web import WebFile, is_http_url, read_web_parquet
from tripmill.sources.workspace import create_small_df

log = logging.getLogger(__name__)

MIN_FILE_BYTES = 1_000_000
MAX_ATTEMPTS = 2

# Exceptions raised by a rejected request, a connection failure or a non-Parquet response body.
_FETCH_FAILURES = (
    OSError,
    HTTPException,
    ArrowException,
    PySparkException,
    Py4JJavaError,
)


def admission_report(
    listing: DataFrame,
    responses: DataFrame,
    months: Iterable[str],
    min_bytes: int = MIN_FILE_BYTES,
) -> DataFrame:
    """Derive each month's ingestion outcome from the landing area listing and fetch responses.

    A month whose existing file exceeds ``min_bytes`` is ``skipped``. Any other month is ``fetched``
    on the first attempt that stores at least ``min_bytes``, or ``failed`` after two attempts. An
    undersized response still overwrites the file, which ``stored_bytes`` reflects.
    """
    months = validate_months(months)
    months_df = create_small_df(
        listing.sparkSession,
        ({SOURCE_MONTH: month} for month in months),
        {SOURCE_MONTH: "string"},
    )
    files = listing.filter(
        col("object_key").isin([month + SUFFIX for month in months])
    ).select(substring_index("object_key", SUFFIX, 1).alias(SOURCE_MONTH), "size_bytes")
    attempt = col("attempt")
    body = col("body_bytes")
    good_attempt = when(body >= min_bytes, attempt)
    downloads = (
        responses.filter(
            col(SOURCE_MONTH).isin(months) & attempt.between(1, MAX_ATTEMPTS)
        )
        .filter((col("http_status") == HTTPStatus.OK.value) & body.isNotNull())
        .groupBy(SOURCE_MONTH)
        .agg(
            F.min(good_attempt).alias("good_attempt"),
            coalesce(min_by(body, good_attempt), max_by(body, attempt)).alias(
                "last_body"
            ),
        )
    )
    size = col("size_bytes")
    is_valid = size > min_bytes
    file_status = (
        when(is_valid, "valid").when(size.isNull(), "missing").otherwise("undersized")
    )
    succeeded = col("good_attempt").isNotNull()
    outcome = when(is_valid, "skipped").when(succeeded, "fetched").otherwise("failed")
    attempts = when(is_valid, 0).otherwise(coalesce("good_attempt", lit(MAX_ATTEMPTS)))
    return (
        months_df.join(files, SOURCE_MONTH, "left")
        .join(downloads, SOURCE_MONTH, "left")
        .select(
            SOURCE_MONTH,
            file_status.alias("found"),
            outcome.alias("outcome"),
            attempts.alias("attempts"),
            when(is_valid, size)
            .otherwise(coalesce("last_body", size))
            .alias("stored_bytes"),
        )
    )


def admitted_months(report: DataFrame) -> set[str]:
    """Return the months in an admission report that have a valid file."""
    admitted_df = report.filter(col("outcome") != "failed")
    return {month for (month,) in admitted_df.select(SOURCE_MONTH).collect()}


def ingest_months(
    landing: LandingArea,
    months: Iterable[str],
    publisher: str | None = None,
    min_bytes: int = MIN_FILE_BYTES,
) -> DataFrame:
    """Fetch missing or undersized monthly files and return the admission report.

    ``publisher`` is a URL, path or URI template with a ``{month}`` placeholder. Files are copied
    on the executors. Without a publisher, the landing area is only validated.
    """
    months = validate_months(months)
    listing = landing.listing()
    sizes = dict(listing.collect())
    pending = [
        month
        for month in months
        if publisher and sizes.get(month + SUFFIX, 0) <= min_bytes
    ]
    responses = []
    for attempt in range(1, MAX_ATTEMPTS + 1):
        results = run_concurrently(
            landing.spark, partial(_fetch, landing, publisher, attempt), pending
        )
        responses += results.values()
        pending = [
            month
            for month in pending
            if results[month].get("body_bytes", -1) < min_bytes
        ]
    responses_df = create_small_df(landing.spark, responses, FETCH_RESPONSES)
    return admission_report(listing, responses_df, months, min_bytes)


def _fetch(
    landing: LandingArea, publisher: str, attempt: int, month: str
) -> dict[str, Any]:
    response = {SOURCE_MONTH: month, "attempt": attempt}
    spark = landing.spark
    source = publisher.format(month=month)
    try:
        if is_http_url(source):
            df, size = read_web_parquet(spark, source), WebFile(source).seek(
                0, SEEK_END
            )
        else:
            df, size = spark.read.parquet(source), Folder(spark, source).size("")
        landing.store(month, df, size)
    except _FETCH_FAILURES as error:
        log.warning("%s: fetch %d failed: %s", month, attempt, error)
        return response
    return {**response, "http_status": HTTPStatus.OK.value, "body_bytes": size}


def ingest_month_files(
    spark: SparkSession, data_dir: str, months: Iterable[str] | None = None
) -> DataFrame:
    """Build the admission report from the listing and responses recorded in ``data_dir``."""
    return admission_report(
        read_table(spark, data_dir, "landing_objects"),
        read_table(spark, data_dir, "fetch_responses"),
        months_of_year() if months is None else months,
    )
