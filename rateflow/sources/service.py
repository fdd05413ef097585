"""HTTP client that calls an exchange rate API from the executors."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame


@dataclass(frozen=True)
class RateService:
    """Client for an API that returns one date's rates per GET request.

    ``url`` is a template with a ``{date}`` and an optional ``{process}`` placeholder. It often contains an API key, so
    it is never displayed or persisted. At most ``connections`` requests run concurrently, each followed by a pause.
    """

    url: str = field(repr=False)
    connections: int = 8
    pause_seconds: float = 0
    timeout_seconds: float = 30
    open_url: Callable = urlopen

    def call(self, requests_df: DataFrame) -> DataFrame:
        """Send a request for each ``process_name, rate_date`` and add the response's ``http_status`` and ``body``.

        Both are null if the connection fails. Every action on the result calls the API again, as does a
        retried task, so materialize the result before using it.
        """
        # Keep self out of the serialized closure so the executors don't need this library installed.
        url = self.url
        open_url = self.open_url
        pause = self.pause_seconds
        timeout = self.timeout_seconds

        def fetch(request_url: str) -> tuple[int, bytes]:
            try:
                response = open_url(request_url, timeout=timeout)
            except HTTPError as error:
                response = error
            with response:
                return response.status, response.read()

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                schema = pa.schema(
                    [*batch.schema, ("http_status", pa.int32()), ("body", pa.string())]
                )
                for row in batch.to_pylist():
                    try:
                        status, body = fetch(
                            url.format(
                                date=row["rate_date"],
                                process=quote(row["process_name"], ""),
                            )
                        )
                        row |= {
                            "http_status": status,
                            "body": body.decode(errors="replace"),
                        }
                    except (OSError, HTTPException):
                        row |= {"http_status": None, "body": None}
                    yield pa.RecordBatch.from_pylist([row], schema)
                    time.sleep(pause)

        partitioned_df = requests_df.select("process_name", "rate_date").repartition(
            self.connections, "process_name", "rate_date"
        )
        return partitioned_df.mapInArrow(
            fetch_partition,
            "process_name string, rate_date date, http_status int, body string",
        )
