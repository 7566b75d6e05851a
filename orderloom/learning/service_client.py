"""Sentiment service client with batching, rate limiting and retries.

A service is any callable from a list of texts to their scores, from -1 (negative) to 1 (positive).
This module runs on executors. It imports nothing from the package, so it can be pickled by value.
"""

import json
import random
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from http import HTTPStatus
from http.client import HTTPException

Service = Callable[[Sequence[str]], Sequence[float]]


class ServiceBusyError(Exception):
    """A retryable failure. `retry_after` is the minimum wait in seconds, if the service set one."""

    def __init__(self, message: str, retry_after: float = 0.0):
        super().__init__(message)
        self.retry_after = retry_after


class TextRejectedError(Exception):
    """A non-retryable rejection caused by the request's size or one of its texts."""


@dataclass(frozen=True)
class ServiceLimits:
    """Rate, batch and retry limits. `requests_per_second` is shared across all `connections`."""

    requests_per_second: float = 10.0
    connections: int = 4
    texts_per_request: int = 100
    attempts: int = 6
    first_wait_seconds: float = 1.0


@dataclass(frozen=True)
class HttpService:
    """An HTTP service that accepts a POST of `{"texts": [...]}` and returns `{"scores": [...]}`."""

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 60.0

    def __call__(self, texts: Sequence[str]) -> Sequence[float]:
        body = json.dumps({"texts": list(texts)}).encode()
        headers = {"Content-Type": "application/json", **self.headers}
        request = urllib.request.Request(self.url, body, headers)
        try:
            with urllib.request.urlopen(
                request, timeout=self.timeout_seconds
            ) as response:
                return json.load(response)["scores"]
        except urllib.error.HTTPError as error:
            raise _classify_http_error(error) from None
        except (OSError, HTTPException) as error:
            raise ServiceBusyError(str(error)) from error


def _classify_http_error(error: urllib.error.HTTPError) -> Exception:
    retryable_codes = (HTTPStatus.REQUEST_TIMEOUT, HTTPStatus.TOO_MANY_REQUESTS)
    if error.code in retryable_codes or error.code >= HTTPStatus.INTERNAL_SERVER_ERROR:
        retry_after = error.headers.get("Retry-After", "")
        return ServiceBusyError(
            str(error), float(retry_after) if retry_after.isdigit() else 0.0
        )
    rejection_codes = (
        HTTPStatus.BAD_REQUEST,
        HTTPStatus.REQUEST_ENTITY_TOO_LARGE,
        HTTPStatus.UNPROCESSABLE_ENTITY,
    )
    return TextRejectedError(str(error)) if error.code in rejection_codes else error


class RateLimitedConnection:
    """A single service connection, throttled to its share of the overall rate limit."""

    def __init__(self, service: Service, limits: ServiceLimits):
        self._service = service
        self._limits = limits
        self._not_before = time.monotonic()

    def score(self, texts: Sequence[str]) -> list[tuple[float | None, str | None]]:
        """Return `(score, None)` for each text, or `(None, reason)` if the service rejects it."""
        batch_size = self._limits.texts_per_request
        batches = (
            texts[start : start + batch_size]
            for start in range(0, len(texts), batch_size)
        )
        return [result for batch in batches for result in self._narrow_down(batch)]

    def _narrow_down(
        self, texts: Sequence[str]
    ) -> list[tuple[float | None, str | None]]:
        """Score a batch, recursively bisecting it on rejection to isolate the rejected texts."""
        try:
            scores = self._persist(texts)
        except TextRejectedError as error:
            if len(texts) == 1:
                return [(None, str(error))]
            mid = len(texts) // 2
            return self._narrow_down(texts[:mid]) + self._narrow_down(texts[mid:])
        if len(scores) != len(texts):
            raise ValueError(
                f"The service gave {len(scores)} scores for {len(texts)} texts"
            )
        return [(float(score), None) for score in scores]

    def _persist(self, texts: Sequence[str]) -> Sequence[float]:
        for attempt in range(self._limits.attempts - 1):
            try:
                return self._send(texts)
            except ServiceBusyError as error:
                # Add jitter so connections that failed together don't all retry at the same time.
                backoff = (
                    self._limits.first_wait_seconds
                    * 2**attempt
                    * random.uniform(1, 1.5)
                )
                time.sleep(max(backoff, error.retry_after))
        return self._send(texts)

    def _send(self, texts: Sequence[str]) -> Sequence[float]:
        time.sleep(max(self._not_before - time.monotonic(), 0))
        min_interval = self._limits.connections / self._limits.requests_per_second
        self._not_before = time.monotonic() + min_interval
        return self._service(texts)
