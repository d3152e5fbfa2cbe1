"""Read all records from an offset-paginated JSON API. Requests run on the executors."""

import itertools
import re
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from datetime import date
from http import HTTPStatus

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffinhouse.functions.json_fields import posexplode_json_array
from tiffinhouse.functions.times import timestamp_literal
from tiffinhouse.runtime.files import Directory
from tiffinhouse.runtime.session import configure_session
from tiffinhouse.sources.schemas import API_RECORDS_SCHEMA, to_ddl

# Lets executors run the classes below without having this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAGE_SIZE = 50
SORT_PARAMS = {"sort": "id", "sort_direction": "asc"}

_EMPTY_PAGE_PATTERN = re.compile(r"\s*\[\s*\]\s*")


@dataclass(frozen=True)
class HttpEndpoint:
    """Fetches a page over HTTP; `headers` may hold the API key.

    Timeouts, connection errors and 429 or 5xx responses are retried per page with exponential
    backoff. Any other error status raises immediately, as does a failure on the last attempt.
    """

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 60
    attempts: int = 4
    pause_seconds: float = 1

    def __call__(self, parameters: Mapping[str, str | int]) -> str:
        request_url = f"{self.url}?{urllib.parse.urlencode(parameters)}"
        request = urllib.request.Request(request_url, headers=dict(self.headers))
        for attempt in itertools.count(1):
            try:
                with urllib.request.urlopen(
                    request, timeout=self.timeout_seconds
                ) as response:
                    return response.read().decode()
            except OSError as error:
                if attempt >= self.attempts or not _is_retryable(error):
                    raise
            time.sleep(self.pause_seconds * 2 ** (attempt - 1))


def _is_retryable(error: OSError) -> bool:
    if not isinstance(error, urllib.error.HTTPError):
        return True
    return error.code >= 500 or error.code == HTTPStatus.TOO_MANY_REQUESTS


@dataclass(frozen=True)
class PagedApi:
    """A paginated resource of unknown size. `fetch` returns JSON arrays, empty past the last page.

    Chunks of `pages_per_turn` consecutive pages are assigned round-robin to the `readers`, each of
    which stops at its first empty page. A failed request or non-array response fails the task.
    Spark retries the task and then fails the job, so a snapshot is never silently incomplete.
    """

    fetch: Callable[[Mapping[str, str | int]], str]
    parameters: Mapping[str, str] = field(default_factory=dict)
    page_size: int = PAGE_SIZE
    readers: int = 8
    pages_per_turn: int = 20

    def asking(self, parameters: Mapping[str, str]) -> "PagedApi":
        """Return a copy with additional request parameters."""
        return replace(self, parameters={**self.parameters, **parameters})

    def pages(
        self, reader_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the `page_offset` and `body` of the pages assigned to each input reader `id`."""
        for batch in reader_batches:
            for reader_id in batch["id"].to_pylist():
                for chunk_index in itertools.count(reader_id, self.readers):
                    pages = dict(self._turn(chunk_index))
                    if pages:
                        yield pa.record_batch(
                            {"page_offset": [*pages], "body": [*pages.values()]}
                        )
                    if len(pages) < self.pages_per_turn:
                        break

    def _turn(self, chunk_index: int) -> Iterator[tuple[int, str]]:
        for page in range(
            chunk_index * self.pages_per_turn, (chunk_index + 1) * self.pages_per_turn
        ):
            page_params = {"limit": self.page_size, "offset": page * self.page_size}
            body = self.fetch({**SORT_PARAMS, **self.parameters, **page_params})
            if _EMPTY_PAGE_PATTERN.fullmatch(body):
                return
            if not body.lstrip().startswith("["):
                raise ValueError(
                    f"the page at offset {page_params['offset']} is not a JSON array"
                )
            yield page_params["offset"], body


def read_records(spark: SparkSession, api: PagedApi) -> DataFrame:
    """Return each record's `page_offset`, `position` within the page, and JSON `payload`."""
    readers_df = configure_session(spark).range(api.readers, numPartitions=api.readers)
    pages_df = readers_df.mapInArrow(api.pages, "page_offset bigint, body string")
    return pages_df.select(
        "page_offset", posexplode_json_array("body").alias("position", "payload")
    )


def append_api_snapshot(
    spark: SparkSession, api: PagedApi, log_path: str, read_at: date
) -> None:
    """Append a snapshot of the API to the read log at `log_path` for later staging."""
    first_seq = 0
    if Directory(spark, log_path).names():
        log_df = spark.read.schema(to_ddl(API_RECORDS_SCHEMA)).parquet(log_path)
        first_seq = log_df.agg(F.coalesce(F.max("read_seq") + 1, F.lit(0))).first()[0]
    read_seq = F.col("page_offset") + F.col("position") + first_seq
    metadata_columns = {"read_seq": read_seq, "read_at": timestamp_literal(read_at)}
    snapshot_df = read_records(spark, api).withColumns(metadata_columns)
    snapshot_df.select(*API_RECORDS_SCHEMA).write.mode("append").parquet(log_path)
