"""Tests for the sentiment client and scoring job. Services are stubbed to avoid network calls."""

import io
import json
import urllib.error
from pathlib import Path

import pytest

from orderloom.cli import main
from orderloom.learning import service_client
from orderloom.learning.service_client import (
    RateLimitedConnection,
    HttpService,
    ServiceBusyError,
    ServiceLimits,
    TextRejectedError,
)
from orderloom.learning.service_scoring import (
    score_new_comments,
    score_store,
    with_scores,
)
from orderloom.schemas.source import ITEM, ORDER
from tests.comparing import rows_of


class FakeClock:
    def __init__(self):
        self.now = 0.0

    def monotonic(self):
        return self.now

    def sleep(self, seconds):
        self.now += seconds


@pytest.fixture
def clock(monkeypatch):
    monkeypatch.setattr(service_client, "time", FakeClock())
    return service_client.time


def test_enforces_per_connection_rate_limit(clock):
    calls = []

    def service(texts):
        calls.append((clock.now, len(texts)))
        return [0] * len(texts)

    limits = ServiceLimits(requests_per_second=2, connections=4, texts_per_request=2)
    RateLimitedConnection(service, limits).score(list("abcde"))
    assert calls == [(0, 2), (2, 2), (4, 1)]


def test_retries_with_backoff_until_max_attempts(clock):
    times = []

    def service(texts):
        times.append(clock.now)
        raise ServiceBusyError("busy", retry_after=30 if len(times) == 1 else 0)

    with pytest.raises(ServiceBusyError):
        RateLimitedConnection(service, ServiceLimits(attempts=4)).score(["a"])
    assert (
        times[:2] == [0, 30]
        and 2 <= times[2] - times[1] <= 3
        and 4 <= times[3] - times[2] <= 6
    )


def test_rejected_text_does_not_fail_rest_of_batch(clock):
    def service(texts):
        if "bad" in texts:
            raise TextRejectedError("too odd")
        return [len(text) for text in texts]

    results = RateLimitedConnection(service, ServiceLimits()).score(["a", "bad", "cc"])
    assert results == [(1, None), (None, "too odd"), (2, None)]


def test_http_service_posts_texts(monkeypatch):
    def fake_urlopen(request, timeout):
        assert request.get_header("X-key") == "made-up"
        return io.BytesIO(
            json.dumps({"scores": [len(json.loads(request.data)["texts"])]}).encode()
        )

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    assert HttpService("https://service.invalid", {"X-Key": "made-up"})(["é"]) == [1]


@pytest.mark.parametrize(
    "status, error",
    [
        (429, ServiceBusyError),
        (503, ServiceBusyError),
        (413, TextRejectedError),
        (401, urllib.error.HTTPError),
    ],
)
def test_http_status_maps_to_exception_type(monkeypatch, status, error):
    def fake_urlopen(request, timeout):
        raise urllib.error.HTTPError(
            request.full_url, status, "no", {"Retry-After": "3"}, None
        )

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    with pytest.raises(error):
        HttpService("https://service.invalid")(["a"])


def test_cli_scores_each_distinct_comment(spark, tmp_path):
    for table, column in ((ORDER, "comment"), (ITEM, "l_comment")):
        df = spark.createDataFrame([{column: "fine"}, {column: ""}, {}], table.schema)
        df.write.parquet(f"{tmp_path}/{table.name}.parquet")
    response_file = tmp_path / "answer.json"
    response_file.write_text('{"scores": [0.5]}')

    path_args = ["--input", str(tmp_path), "--output", f"{tmp_path}/scores"]
    assert main(["score-comments", *path_args, "--url", response_file.as_uri()]) == 0

    scores = score_store(spark, f"{tmp_path}/scores").read()
    assert rows_of(scores, "comment", "score") == [("fine", 0.5)]


def test_failed_job_resumes_without_resending_texts(spark, tmp_path):
    store = score_store(spark, f"{tmp_path}/scores")
    log_path = str(tmp_path / "sent")
    first_commit = f"{store.location}/commits/00000001.json"
    texts = ["x" * length for length in [*range(1, 20), 30_000]]
    comments = spark.createDataFrame([(text,) for text in texts * 2], ["comment"])
    limits = ServiceLimits(requests_per_second=1000, connections=2, attempts=1)

    def service(batch):
        with open(log_path, "a") as log_file:
            log_file.writelines(f"{len(text)}\n" for text in batch)
        return [len(text) for text in batch]

    def fail_after_first_commit(batch):
        if Path(first_commit).exists():
            raise ServiceBusyError("down for the night")
        return service(batch)

    with pytest.raises(Exception, match="down for the night"):
        score_new_comments(
            comments, store, fail_after_first_commit, limits, texts_per_step=8
        )
    assert 0 < score_new_comments(comments, store, service, limits) < len(texts)
    assert score_new_comments(comments, store, service, limits) == 0

    assert sorted(map(int, Path(log_path).read_text().split())) == [
        len(text) for text in texts
    ]
    assert (
        rows_of(with_scores(comments, store), "score = length(comment)")
        == [(True,)] * 40
    )
