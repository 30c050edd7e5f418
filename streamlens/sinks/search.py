"""Bulk indexing into a search cluster over its HTTP ``_bulk`` API.

Requests are built and sent from executors, one partition at a time, with
at most ``bulk_size`` actions each.  Every action carries a stable document
id, so resending a failed item (or a whole retried task) overwrites instead
of creating a duplicate.  Each item of every response is checked.
"""

from __future__ import annotations

import json
import sys
import time
import urllib.request
from collections.abc import Callable, Iterable

from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Shipped by value: executors need only the standard library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Transport = Callable[[str, bytes], dict]


def http_transport(timeout: float = 30.0, headers: dict[str, str] | None = None) -> Transport:
    """POST a body and return the decoded JSON response."""
    base = {"Content-Type": "application/x-ndjson", **(headers or {})}

    def send(url: str, body: bytes) -> dict:
        req = urllib.request.Request(url, data=body, headers=base, method="POST")
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return json.loads(resp.read().decode("utf-8"))
    return send


def bulk_body(actions: list[tuple[str, str, str]]) -> bytes:
    """NDJSON for (index, doc_id, source) actions."""
    lines = []
    for index, doc_id, source in actions:
        lines.append(json.dumps({"index": {"_index": index, "_id": doc_id}}))
        lines.append(source)
    return ("\n".join(lines) + "\n").encode("utf-8")


def send_bulk(actions: list[tuple[str, str, str]], url: str, transport: Transport,
              max_attempts: int = 5, backoff: float = 0.5) -> None:
    """Send one bulk request and resend only the failed items."""
    pending = list(actions)
    for attempt in range(max_attempts):
        response = transport(url, bulk_body(pending))
        items = response.get("items", [])
        failed = [a for a, item in zip(pending, items)
                  if not 200 <= next(iter(item.values())).get("status", 500) < 300]
        if len(items) != len(pending):
            failed = pending
        if not failed:
            return
        pending = failed
        time.sleep(backoff * (2 ** attempt))
    raise RuntimeError(f"{len(pending)} bulk actions still failing after {max_attempts} attempts")


def _index_partition(rows: Iterable, hosts: list[str], bulk_size: int, transport: Transport) -> None:
    batch: list[tuple[str, str, str]] = []
    n = 0
    for row in rows:
        batch.append((row["index"], row["doc_id"], row["source"]))
        if len(batch) == bulk_size:
            send_bulk(batch, hosts[n % len(hosts)].rstrip("/") + "/_bulk", transport)
            batch, n = [], n + 1
    if batch:
        send_bulk(batch, hosts[n % len(hosts)].rstrip("/") + "/_bulk", transport)


def index_documents(actions: DataFrame, hosts: list[str], bulk_size: int = 40, writers: int = 5,
                    transport: Transport | None = None) -> None:
    """Index (doc_id, index, source) rows with ``writers`` concurrent
    partitions and requests of at most ``bulk_size`` actions."""
    send = transport or http_transport()
    (actions.select("doc_id", "index", "source").repartition(writers)
     .foreachPartition(lambda rows: _index_partition(rows, hosts, bulk_size, send)))
