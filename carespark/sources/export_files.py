"""Reading the files an export manifest lists, straight from the tasks.

Exports are served as NDJSON files behind URLs.  The listing stays a Spark
table: each task gets its share of the files and yields one row per line,
(file, line_no, value).  Lines are returned as written, including empty and
malformed ones, so validation happens later in Spark.
"""

from __future__ import annotations

import errno
import time
import urllib.request
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carespark.sources.manifests import listed_files

BATCH_BYTES = 8 << 20
FILES_IN_TURN = 4
"""Tasks per core: enough to even out files of different size."""


def _opened(request: urllib.request.Request, tries: int = 4):
    """The response, or None when the file does not exist; other failures are tried again, then raised."""
    for left in range(tries - 1, -1, -1):
        try:
            return urllib.request.urlopen(request, timeout=300)
        except OSError as error:
            reason = getattr(error, "reason", error)
            if getattr(error, "code", None) in (404, 410) or isinstance(reason, FileNotFoundError) or getattr(reason, "errno", None) == errno.ENOENT:
                return None
            if not left or getattr(error, "code", None) in (400, 401, 403):
                raise
            time.sleep(2 ** (tries - left))


def _line_batches(url: str, response) -> Iterator[pa.RecordBatch]:
    first, size, values = 0, 0, []
    for raw in response:
        values.append(raw.decode("utf-8").removesuffix("\n").removesuffix("\r"))
        size += len(raw)
        if size >= BATCH_BYTES:
            yield _batch(url, first, values)
            first, size, values = first + len(values), 0, []
    yield _batch(url, first, values)


def _batch(url: str, first: int, values: list[str]) -> pa.RecordBatch:
    numbers = pa.array(range(first, first + len(values)), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array([url] * len(values), pa.string()), numbers, pa.array(values, pa.string())], ["file", "line_no", "value"])


def downloaded(files: DataFrame, token: str | None = None, ignore_missing: bool = True) -> DataFrame:
    """Lines of the files at the ``url`` of each row.

    Files that do not exist give no lines, or an error unless
    ``ignore_missing``; any other failed download stops the job.
    """

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for url in batch.column("url").to_pylist():
                request = urllib.request.Request(url, headers={"Accept": "application/fhir+ndjson"})
                if token:
                    request.add_header("Authorization", f"Bearer {token}")
                response = _opened(request)
                if response is None and not ignore_missing:
                    raise FileNotFoundError(url)
                if response is not None:
                    with response:
                        yield from _line_batches(url, response)

    tasks = FILES_IN_TURN * files.sparkSession.sparkContext.defaultParallelism
    return files.select("url").repartition(tasks, "url").mapInArrow(fetch, "file string, line_no long, value string")


def read_listed_files(spark: SparkSession, manifests: DataFrame, token: str | None = None, ignore_missing: bool = True) -> DataFrame:
    """Lines of every file the manifests list, with the listed resource type."""
    listed = listed_files(manifests).select(F.col("type").alias("resource_type"), "url")
    lines = downloaded(listed, token, ignore_missing)
    return lines.join(listed.withColumnRenamed("url", "file"), "file").select("resource_type", "file", "line_no", "value")
