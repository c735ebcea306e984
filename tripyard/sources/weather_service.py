"""Asking a weather service for the conditions at a place and hour, from the executors."""

import sys
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import datetime, timezone
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Answers that are worth another try: too many requests, and passing server faults.
RETRY_STATUSES = (429, 500, 502, 503, 504)

# Answers that say the key is no good, so that no other request will fare better.
REFUSED_STATUSES = (401, 403)

ATTEMPT_COLUMNS = (
    ("w_lat", "double", pa.float64()),
    ("w_lon", "double", pa.float64()),
    ("w_epoch_hour", "bigint", pa.int64()),
    ("fetched_at", "timestamp_ntz", pa.timestamp("us")),
    ("status", "int", pa.int32()),
    ("body", "string", pa.string()),
)

# Sending this module along with its tasks spares installing the package on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def http_get(url: str, timeout_sec: float) -> tuple[int, str]:
    """The status and body of a GET request."""
    try:
        response = urlopen(url, timeout=timeout_sec)
    except HTTPError as refusal:
        response = refusal
    with response:
        return response.status, response.read().decode(errors="replace")


@dataclass(frozen=True)
class WeatherService:
    """Where to ask and how patiently. `connections` bounds the calls that run at the same time.

    A request names its hour as `dt`, in seconds since 1970. A service that has no history is asked
    only about the present hour.
    """

    base_url: str
    api_key: str = field(repr=False)
    timeout_sec: float = 10.0
    retries: int = 3
    backoff_sec: float = 0.5
    connections: int = 8
    has_history: bool = True
    get: Callable[[str, float], tuple[int, str]] = http_get

    def attempts(self, lat: float, lon: float, epoch_hour: int) -> Iterator[dict]:
        """Ask about one bucket until there is a final answer, yielding every attempt.

        An attempt that times out or cannot connect has no status.
        """
        bucket = {"lat": lat, "lon": lon, "dt": epoch_hour * 3600}
        query = urlencode({**bucket, "appid": self.api_key, "units": "metric"})
        url = f"{self.base_url.rstrip('/')}/weather?{query}"
        for retry in range(self.retries + 1):
            if retry:
                time.sleep(self.backoff_sec * 2 ** (retry - 1))
            fetched_at = datetime.now(timezone.utc).replace(tzinfo=None)
            try:
                status, body = self.get(url, self.timeout_sec)
            except (OSError, HTTPException):
                status, body = None, None
            yield {"fetched_at": fetched_at, "status": status, "body": body}
            if status is not None and status not in RETRY_STATUSES:
                return

    def fetch(self, buckets: DataFrame) -> DataFrame:
        """One row per attempt for each bucket. Every action repeats the calls, so write it once.

        The job fails as soon as the service refuses the key.
        """
        layout = pa.schema(
            [(name, arrow_type) for name, _, arrow_type in ATTEMPT_COLUMNS]
        )

        def call(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = []
                for bucket in batch.to_pylist():
                    rows += (
                        {**bucket, **attempt}
                        for attempt in self.attempts(*bucket.values())
                    )
                    if (status := rows[-1]["status"]) in REFUSED_STATUSES:
                        raise PermissionError(
                            f"The weather service refuses the key: {status}"
                        )
                yield pa.RecordBatch.from_pylist(rows, layout)

        if not self.has_history:
            buckets = buckets.filter(f"w_epoch_hour = {int(time.time() // 3600)}")
        requests = buckets.select("w_lat", "w_lon", "w_epoch_hour").repartition(
            self.connections
        )
        return requests.mapInArrow(
            call, ", ".join(f"{name} {kind}" for name, kind, _ in ATTEMPT_COLUMNS)
        )
