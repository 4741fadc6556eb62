"""Delivery of put payloads to a remote time-series store.

Payloads are built on the JVM side; executors send them in batches through
an injected transport, one client per partition, retrying a failed request
with back-off, during which other requests go on, and failing the task (and so the job, after Spark's own task
retries) when it keeps failing.  A retried request may arrive twice, so the
receiving store must treat a repeated point as the same write, which a
time-series store keyed by (metric, time, tags) does.
"""

from __future__ import annotations

import heapq
import os
import time
import urllib.request
import uuid
from collections.abc import Callable, Iterable
from itertools import islice

from pyspark.sql import DataFrame

Transport = Callable[[list[str]], None]

#: Failed requests that a task holds back at most, until they are due again.
MOST_WAITING = 100


class FileTransport:
    """Records each request as one JSON-lines file in a folder.

    ``fail_first`` makes the first attempt of every request fail, to
    exercise the retry path.
    """

    def __init__(self, folder: str, fail_first: bool = False):
        self.folder = folder.removeprefix("file://")
        self.fail_first = fail_first
        self._seen: set[str] = set()

    def __call__(self, payloads: list[str]) -> None:
        key = str(hash(tuple(payloads)))
        if self.fail_first and key not in self._seen:
            self._seen.add(key)
            raise ConnectionError("simulated failure on first attempt")
        os.makedirs(self.folder, exist_ok=True)
        name = os.path.join(self.folder, f"request-{uuid.uuid4().hex}.jsonl")
        tmp = name + ".part"
        with open(tmp, "w") as fh:
            fh.write("\n".join(payloads) + "\n")
        os.replace(tmp, name)


class HttpTransport:
    """POSTs a JSON array of points to a time-series store's put endpoint."""

    def __init__(self, url: str, timeout_s: float = 30.0):
        self.url = url
        self.timeout_s = timeout_s

    def __call__(self, payloads: list[str]) -> None:
        body = ("[" + ",".join(payloads) + "]").encode()
        req = urllib.request.Request(self.url, data=body, headers={"Content-Type": "application/json"}, method="POST")
        with urllib.request.urlopen(req, timeout=self.timeout_s) as resp:
            if resp.status >= 300:
                raise ConnectionError(f"put failed with status {resp.status}")


def send_with_retry(transport: Transport, batches: Iterable[list[str]], retries: int, backoff_s: float) -> None:
    """Send every batch; while a failed one waits for its next try, others are sent."""
    waiting: list[tuple[float, int, int, list[str]]] = []  # a heap: when due, the batch's number, failures so far

    def attempt(number: int, failures: int, batch: list[str]) -> None:
        try:
            transport(batch)
        except Exception:
            if failures == retries:
                raise
            due = time.monotonic() + backoff_s * 2**failures
            heapq.heappush(waiting, (due, number, failures + 1, batch))

    def attempt_next() -> None:
        due, *request = heapq.heappop(waiting)
        time.sleep(max(0.0, due - time.monotonic()))
        attempt(*request)

    for number, batch in enumerate(batches):
        while waiting and (len(waiting) == MOST_WAITING or waiting[0][0] <= time.monotonic()):
            attempt_next()
        attempt(number, 0, batch)
    while waiting:
        attempt_next()


def _sender(transport: Transport, batch_size: int, retries: int, backoff_s: float):
    def send_partition(rows: Iterable) -> None:
        payloads = (row[0] for row in rows)
        batches = iter(lambda: list(islice(payloads, batch_size)), [])
        send_with_retry(transport, batches, retries, backoff_s)

    return send_partition


def deliver_payloads(
    payloads: DataFrame,
    transport: Transport,
    batch_size: int = 500,
    retries: int = 3,
    backoff_s: float = 0.2,
) -> None:
    """Send the ``payload`` column from the executors in batches of ``batch_size``.

    No request carries a point twice as long as the input has one row per
    point.
    """
    payloads.select("payload").foreachPartition(_sender(transport, batch_size, retries, backoff_s))
