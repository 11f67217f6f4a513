"""Client for the scheduler's HTTP API that maps DataFrames of requests to their responses."""

import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from http.client import HTTPException
from itertools import batched
from typing import Any, Protocol
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# The maximum page size that the API supports.
PAGE_SIZE = 1500

# HTTP statuses that may succeed on retry, either unchanged or with new credentials.
TRANSIENT_ERRORS = (408, 429, 500, 502, 503, 504)
AUTH_ERRORS = (401, 403)

_RESPONSE_SCHEMA = "fetched_at timestamp, http_status int, body string"
_RESPONSES_PER_BATCH = 256

Record = dict[str, Any]


class Service(Protocol):
    """A picklable transport that handles GET requests."""

    def get(self, path: str) -> tuple[int | None, str | None]:
        """Return the status and body, or ``(None, None)`` if no response was received."""


@dataclass(frozen=True)
class Routes:
    """Path templates for the API endpoints, with placeholders for request parameters.

    ``page`` may use ``{project_asset_id}``, ``{environment}``, ``{page_number}`` and ``{size}``,
    ``document`` may use ``{pipeline_name}``, and ``collection`` may use ``{collection_name}``.
    """

    projects: str
    page: str
    document: str
    collection: str


@dataclass(frozen=True)
class HttpService:
    """HTTP transport. ``headers`` hold credentials and are omitted from ``repr`` and redirects."""

    base_url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 30.0

    def get(self, path: str) -> tuple[int | None, str | None]:
        """Send one GET request."""
        request = urllib.request.Request(self.base_url.rstrip("/") + path)
        for name, value in self.headers.items():
            request.add_unredirected_header(name, value)
        try:
            try:
                response = urllib.request.urlopen(request, timeout=self.timeout_seconds)
            except urllib.error.HTTPError as http_error:
                response = http_error
            with response:
                return response.status, response.read().decode(errors="replace")
        except (OSError, HTTPException):
            return None, None


@dataclass(frozen=True)
class SchedulerClient:
    """Sends requests sequentially within each of ``parallelism`` tasks to limit load on the API.

    Transient failures and responses that fail JSON validation are retried with exponential
    backoff. Every attempt produces a row, so failures are recorded.
    """

    service: Service
    routes: Routes
    parallelism: int = 16
    attempts: int = 3
    pause_seconds: float = 1.0

    def project_lists(self, requests_df: DataFrame) -> DataFrame:
        """Fetch the list of projects once for each row."""
        return self._send(
            requests_df, self.routes.projects, lambda body: type(body) is list
        )

    def pages(self, pages_df: DataFrame) -> DataFrame:
        """Fetch the page for each ``(project_asset_id, environment, page_number)``."""
        return self._send(
            pages_df, self.routes.page, lambda body: type(body["content"]) is list
        )

    def documents(self, names_df: DataFrame) -> DataFrame:
        """Fetch the configuration document of each ``pipeline_name``."""
        return self._send(
            names_df,
            self.routes.document,
            lambda body: body["pipelineName"] is not None,
        )

    def collections(self, names_df: DataFrame) -> DataFrame:
        """Fetch the record of each ``collection_name``."""
        return self._send(
            names_df, self.routes.collection, lambda body: type(body) is dict
        )

    def _send(
        self, requests_df: DataFrame, route: str, validator: Callable[[Any], bool]
    ) -> DataFrame:
        schema = StructType(
            [*requests_df.schema, *StructType.fromDDL(_RESPONSE_SCHEMA)]
        )
        arrow_schema = to_arrow_schema(schema)

        def build_path(row: Record) -> str:
            params = {name: quote(str(value), safe="") for name, value in row.items()}
            return route.format(size=PAGE_SIZE, **params)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (row for batch in batches for row in batch.to_pylist())
            responses = (
                row | response
                for row in rows
                for response in self._call(build_path(row), validator)
            )
            for chunk in batched(responses, _RESPONSES_PER_BATCH):
                yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

        return requests_df.repartition(self.parallelism).mapInArrow(
            fetch_partition, schema
        )

    def _call(self, path: str, validator: Callable[[Any], bool]) -> Iterator[Record]:
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.pause_seconds * 2 ** (attempt - 1))
            status, body = self.service.get(path)
            yield {"fetched_at": datetime.now(UTC), "http_status": status, "body": body}
            if status is None or status in TRANSIENT_ERRORS:
                continue
            if status >= 400 or _is_valid_response(body, validator):
                return


def _is_valid_response(body: str | None, validator: Callable[[Any], bool]) -> bool:
    try:
        # parse_constant=int rejects NaN and Infinity, which are not valid JSON.
        return validator(json.loads(body, parse_constant=int))
    except (TypeError, ValueError, KeyError, RecursionError):
        return False
